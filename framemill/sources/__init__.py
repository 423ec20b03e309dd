"""Data sources: filesystem folders, and Parquet tables of file metadata or content."""
