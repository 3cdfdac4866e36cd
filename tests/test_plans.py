"""Physical plans keep the properties the design relies on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from lakescope.plans import profiles, storage, tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_listing_scan_is_filtered_and_pruned(spark, medium_dir):
    plan = plan_of(storage.storage_totals(spark, medium_dir))
    assert "Or(GreaterThan(size,0),Not(StringEndsWith(name,/)))" in plan
    scan_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "modificationTime" not in scan_schema


def test_per_table_aggregates_are_partial(spark, medium_dir):
    plan = plan_of(storage.storage_totals(spark, medium_dir))
    assert plan.count("HashAggregate") >= 4
    assert "SortAggregate" not in plan


def test_one_table_profile_pushes_the_root_filter(spark, medium_dir):
    snap = profiles.Snapshot.from_export(spark, medium_dir)
    root = "dbfs:/mnt/lake/telemetry/device_readings"
    listing = snap.listing.where(F.col("tablePath").isin(root, root + "/"))
    assert "In(tablePath" in plan_of(profiles.trimmed_files(listing))
