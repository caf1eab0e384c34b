"""Readers and writers: Parquet exports, workbooks, staging CSV, processed tables."""
