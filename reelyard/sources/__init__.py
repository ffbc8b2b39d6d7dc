"""Data I/O: stored tables, text file ingestion, validation and export."""
