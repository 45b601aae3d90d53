"""Data quality checks for crawls, landed data and sensors."""
