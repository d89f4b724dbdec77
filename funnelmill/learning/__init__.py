"""Models trained on lead data for scoring, grading, forecasting, segmentation and recommendations."""
