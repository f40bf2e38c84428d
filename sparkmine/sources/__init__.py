"""Readers and writers: Parquet tables, CSV reports and text reports."""
