"""Sources and sinks: Parquet tables, JSON profile dumps, job documents and shortlist CSV files."""
