"""Readers and writers: Parquet tables by name, census comma files, the
decimal-comma results sheet, and a cluster smoke check."""
