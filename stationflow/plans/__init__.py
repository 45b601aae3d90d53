"""Pipeline jobs that write data: ingestion, processing and table maintenance."""
