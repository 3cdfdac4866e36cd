"""Storage reports over exported listings, checked against their SQL statement."""

from __future__ import annotations

import pytest

from lakescope.plans import storage as J
from tests.sqlcheck import assert_same

CASES = [
    (J.file_stats, J.FILE_STATS_SQL),
    (J.file_stats_strict, J.FILE_STATS_STRICT_SQL),
    (J.partition_files, J.PARTITION_FILES_SQL),
    (J.partition_skew, J.PARTITION_SKEW_SQL),
    (J.partition_count, J.PARTITION_COUNT_SQL),
    (J.partition_count_by_table, J.PARTITION_COUNT_BY_TABLE_SQL),
    (J.storage_totals, J.STORAGE_TOTALS_SQL),
    (J.files_per_table, J.FILES_PER_TABLE_SQL),
    (J.files_by_size, J.FILES_BY_SIZE_SQL),
    (J.largest_partition_per_table, J.LARGEST_PARTITION_SQL),
    (J.partition_skew_ratio, J.PARTITION_SKEW_RATIO_SQL),
    (J.top_files_per_table, J.TOP_FILES_PER_TABLE_SQL),
    (J.storage_by_month, J.STORAGE_BY_MONTH_SQL),
    (J.stale_tables, J.STALE_TABLES_SQL),
    (J.file_size_histogram, J.FILE_SIZE_HISTOGRAM_SQL),
    (J.hidden_and_marker_files, J.HIDDEN_AND_MARKER_FILES_SQL),
    (J.log_size_per_table, J.LOG_SIZE_PER_TABLE_SQL),
    (J.checkpoint_coverage, J.CHECKPOINT_COVERAGE_SQL),
    (J.directory_sizes, J.DIRECTORY_SIZES_SQL),
    (J.partition_values_per_table, J.PARTITION_VALUES_PER_TABLE_SQL),
    (J.path_anomalies, J.PATH_ANOMALIES_SQL),
    (J.duplicate_listings, J.DUPLICATE_LISTINGS_SQL),
    (J.partition_count_strict_by_table, J.PARTITION_COUNT_STRICT_BY_TABLE_SQL),
    (J.stale_partitions, J.STALE_PARTITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


def test_files_by_size_order(spark, medium_dir):
    from tests.sqlcheck import rows_of_spark, rows_of_sql

    got = rows_of_spark(J.files_by_size(spark, medium_dir))
    _, want = rows_of_sql(J.FILES_BY_SIZE_SQL, medium_dir)
    assert got == want
