"""Inventory loading, resuming after a stop, refreshing, and the tree listing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakescope.plans import inventory as INV
from tests.sqlcheck import assert_same, rows_of_spark


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_load_file_inventory(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    assert_same(INV.load_file_inventory(spark, folder, f"{scratch}/out"), INV.LOAD_FILE_INVENTORY_SQL, folder)


def test_quarantine_keeps_reasons(spark, odd_dir, scratch):
    INV.load_file_inventory(spark, odd_dir, f"{scratch}/out")
    bad = spark.read.parquet(f"{scratch}/out/quarantine")
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_resume_equals_one_run(spark, medium_dir, scratch):
    listing = INV.LakeExport(spark, medium_dir).listing
    stopped = INV.write_inventory(listing, f"{scratch}/a", batches=6, stop_after=3)
    assert len([b for b in stopped.committed() if b >= 0]) == 3
    resumed = INV.read_inventory(INV.write_inventory(listing, f"{scratch}/a"))
    whole = INV.read_inventory(INV.write_inventory(listing, f"{scratch}/b"))
    assert INV.write_inventory(listing, f"{scratch}/a").batches == 6
    assert sorted(rows_of_spark(resumed)) == sorted(rows_of_spark(whole))
    # a third run finds everything committed and changes nothing
    again = INV.write_inventory(listing, f"{scratch}/a")
    assert sorted(rows_of_spark(INV.read_inventory(again))) == sorted(rows_of_spark(whole))


def test_resume_job_matches_sql(spark, medium_dir, scratch):
    assert_same(INV.resume_file_inventory(spark, medium_dir, f"{scratch}/r"), INV.LOAD_FILE_INVENTORY_SQL, medium_dir)


def test_refresh_statuses(spark):
    # made-up inventory rows for the test
    previous = spark.createDataFrame(
        [
            ("r", "r/a", "a", 1, 10, "a", 0, 0),
            ("r", "r/b", "b", 2, 10, "b", 0, 0),
            ("r", "r/c", "c", 3, 10, "c", 0, 0),
        ],
        "tablePath string, path string, name string, size bigint, modificationTime bigint, "
        "subPath string, partitionDir int, deltaLogDir int",
    )
    listing = spark.createDataFrame(
        [("r/a", "a", 1, 10, "r"), ("r/b", "b", 5, 10, "r"), ("r/d", "d", 4, 20, "r")],
        "path string, name string, size bigint, modificationTime bigint, tablePath string",
    )
    out = INV.refresh_inventory(previous, listing, 99)
    status = {r["path"]: (r["status"], r["retiredAt"], r["size"]) for r in out.collect()}
    assert status == {
        "r/a": ("unchanged", None, 1),
        "r/b": ("changed", None, 5),
        "r/c": ("retired", 99, 3),
        "r/d": ("new", None, 4),
    }
    again = {r["path"]: r["status"] for r in INV.refresh_inventory(out, listing, 100).collect()}
    assert again == {"r/a": "unchanged", "r/b": "unchanged", "r/c": "retired", "r/d": "unchanged"}


def test_refresh_from_a_second_listing(spark, medium_dir):
    out = INV.incremental_inventory_refresh(spark, medium_dir).select("path", "status")
    assert_same(out, INV.INCREMENTAL_INVENTORY_REFRESH_SQL, medium_dir)
    assert {r.status for r in out.distinct().collect()} == {"new", "changed", "unchanged", "retired", "not listed"}
