"""DuckDB reference queries for the jobs on landed data."""

LANDED_DATASET_REPORT = """
WITH columns (column_name, column_no, data_type) AS (
    VALUES ('entry_id', 1, 'bigint'), ('object_id', 2, 'bigint'), ('owner_name', 3, 'string'),
        ('table_name', 4, 'string'), ('tablespace_name', 5, 'string'), ('status', 6, 'string'),
        ('num_rows', 7, 'bigint'), ('size_mb', 8, 'decimal(14,2)'),
        ('last_analyzed', 9, 'timestamp_ntz'), ('changed_at', 10, 'timestamp_ntz'),
        ('remarks', 11, 'string')
), cells AS (
    SELECT entry_id, unnest(range(1, 12)) AS place, unnest([
        entry_id::VARCHAR, object_id::VARCHAR, owner_name, table_name, tablespace_name, status,
        num_rows::VARCHAR, size_mb::VARCHAR, strftime(last_analyzed, '%Y-%m-%d %H:%M:%S'),
        strftime(changed_at, '%Y-%m-%d %H:%M:%S'), remarks]) AS cell
    FROM catalog_entries)
SELECT columns.*, count(entry_id) AS row_count, count(entry_id) - count(cell) AS null_count,
    first(cell ORDER BY entry_id) AS first_value
FROM columns LEFT JOIN cells ON place = column_no GROUP BY ALL"""

CSV_EXPORT_ROUND_TRIP = """
SELECT entry_id, table_name, tablespace_name, num_rows, size_mb, changed_at, remarks
FROM catalog_entries"""
