"""Shared pieces of the plain-SQL statements that state each report's result.

The statements are written for DuckDB over an export's relations registered
as views under their names; the test suite runs them beside the Spark jobs.
"""

from __future__ import annotations


def half_up(num: str, den: str, scale: int) -> str:
    """SQL for round(num / den, log10(scale)) half up, in exact integer arithmetic."""
    return (
        f"CASE WHEN ({den}) > 0 THEN ((2 * CAST({num} AS HUGEINT) * {scale} + ({den})) "
        f"// (2 * CAST({den} AS HUGEINT)))::DOUBLE / {scale} END"
    )


GB = "1073741824"
MB = "1048576"

# The statistics columns of one description row, as the statistics report and
# the table statistics bookkeeping table hold them.
TABLE_STATS_COLUMNS = f"""dbname, format, split_part(name, '.', -1) AS table_name, location,
       sizeInBytes, numFiles,
       {half_up('sizeInBytes', GB, 1000)} AS sizeInGB,
       {half_up('sizeInBytes', MB + ' * numFiles', 100)} AS avgFileSizeInMB,
       '[' || array_to_string(partitionColumns, ', ') || ']' AS partitionColumns,
       CASE WHEN len(partitionColumns) > 0 THEN 1 ELSE 0 END::INTEGER AS partitionFlag"""
