"""PySpark jobs for database unloads, backup and fleet planning, and word proximity."""

__version__ = "0.1.0"
