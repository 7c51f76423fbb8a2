"""Readers and writers for databases, files and tables persisted between job runs."""
