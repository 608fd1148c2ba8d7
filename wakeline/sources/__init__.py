"""Readers and writers for Parquet tables, ZIP archives, CSV folders, text files and job-maintained tables."""
