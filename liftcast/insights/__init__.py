"""Reports on athletes, exercises and the data quality of workout logs."""
