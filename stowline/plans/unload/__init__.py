"""Unload a source database to Parquet and text files, and profile the landed data."""
