"""The daily job and its stages: landing, cleaning, data contract validation, reporting and delivery."""
