"""Output sinks: one file per row, or Parquet tables with atomic commits."""
