"""Catalog and description reports, checked against their SQL statement."""

from __future__ import annotations

import pytest

from lakescope.plans import tables as J
from tests.sqlcheck import assert_same, rows_of_spark, rows_of_sql

CASES = [
    (J.table_stats, J.TABLE_STATS_SQL),
    (J.list_databases, J.LIST_DATABASES_SQL),
    (J.list_tables, J.LIST_TABLES_SQL),
    (J.catalog_tables_all, J.CATALOG_TABLES_ALL_SQL),
    (J.namesake_collisions, J.NAMESAKE_COLLISIONS_SQL),
    (J.catalog_storage_summary, J.CATALOG_STORAGE_SUMMARY_SQL),
    (J.stale_bookkeeping_rows, J.STALE_BOOKKEEPING_ROWS_SQL),
    (J.table_stats_change, J.TABLE_STATS_CHANGE_SQL),
    (J.table_locations, J.TABLE_LOCATIONS_SQL),
    (J.database_details, J.DATABASE_DETAILS_SQL),
    (J.table_detail, J.TABLE_DETAIL_SQL),
    (J.profiled_table_count, J.PROFILED_TABLE_COUNT_SQL),
    (J.small_file_tables, J.SMALL_FILE_TABLES_SQL),
    (J.retention_settings, J.RETENTION_SETTINGS_SQL),
    (J.top_tables, J.TOP_TABLES_SQL),
    (J.tables_per_database, J.TABLES_PER_DATABASE_SQL),
    (J.database_storage_summary, J.DATABASE_STORAGE_SUMMARY_SQL),
    (J.untracked_locations, J.UNTRACKED_LOCATIONS_SQL),
    (J.profile_errors, J.PROFILE_ERRORS_SQL),
    (J.partition_columns_mismatch, J.PARTITION_COLUMNS_MISMATCH_SQL),
    (J.file_inventory, J.FILE_INVENTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_ordered_reports(spark, request, which):
    folder = request.getfixturevalue(which)
    for job, sql in [(J.top_tables, J.TOP_TABLES_SQL), (J.tables_per_database, J.TABLES_PER_DATABASE_SQL)]:
        assert rows_of_spark(job(spark, folder)) == rows_of_sql(sql, folder)[1]
