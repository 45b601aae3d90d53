"""Data sinks: CSV landing folders and warehouse tables."""
