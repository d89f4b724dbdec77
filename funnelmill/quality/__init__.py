"""Data quality checks beyond the data contract: input issues, their sources and their downstream impact."""
