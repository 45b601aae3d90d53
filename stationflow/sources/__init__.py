"""Data sources: the web service, stored responses and CSV files."""
