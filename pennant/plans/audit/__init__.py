"""Data quality checks across days and tables, which catch issues that single-snapshot validation cannot."""
