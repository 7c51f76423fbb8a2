"""Structured Streaming jobs that process input incrementally and persist results to tables.

Late data is never dropped, so there are no watermarks: state is kept on disk, in RocksDB or in the
output tables, and each micro-batch writes only the keys that it changed.
"""
