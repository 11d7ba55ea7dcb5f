"""Readers and writers: Parquet tables, CSV zones, archives and the catalog."""
