"""Bookkeeping jobs and profiles, checked against their SQL statement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lakescope.plans import profiles as PR
from lakescope.plans.maintenance import TABLE_ROW_COUNTS_SQL
from tests.sqlcheck import rows_of_spark, rows_of_sql


def test_a_table_profile_keeps_all_reports(spark, medium_dir, scratch):
    PR.profile_table(spark, medium_dir, f"{scratch}/reports")
    rows = rows_of_spark(spark.read.parquet(f"{scratch}/reports/row_count"))
    where = f"WHERE dbname = '{PR.PROFILE_TABLE_DATABASE}' AND table_name = '{PR.PROFILE_TABLE}'"
    want = rows_of_sql(f"SELECT location, row_count, RowCountInMM FROM ({TABLE_ROW_COUNTS_SQL}) {where}", medium_dir)[1]
    assert rows == want and rows[0][1] > 0
    kept = {name: spark.read.parquet(f"{scratch}/reports/{name}").count() for name in ("file_details", "partition_skew", "vacuum", "errors")}
    assert kept["errors"] == 0 and kept["vacuum"] == 1 and kept["file_details"] >= kept["partition_skew"] > 0


def test_every_root_without_files_is_an_error(spark, medium_dir):
    snap = PR.Snapshot.from_export(spark, medium_dir)
    # made-up namesakes in two catalogs, one of which has no storage
    one = snap.details.where("format = 'delta'").limit(1).withColumns({"dbname": F.lit("d"), "name": F.lit("d.t")})
    lost = one.withColumns({"name": F.lit("other.d.t"), "location": F.lit("dbfs:/lost/")})
    snap.details = one.unionByName(lost)
    errors = PR.profile_table_reports(snap, "d", "t")["errors"].collect()
    assert [(r.object, r.stage) for r in errors] == [("dbfs:/lost", "list")]
