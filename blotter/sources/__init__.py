"""Readers and writers: Parquet tables with declared schemas, CSV at the edges."""
