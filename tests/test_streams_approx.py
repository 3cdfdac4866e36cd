"""Streaming jobs against their batch results, and sketches within their bounds."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from lakescope.plans import approx as A
from lakescope.plans import storage as J
from lakescope.plans import streams as ST
from tests.sqlcheck import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_streaming_storage_totals(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    assert_same(ST.run_storage_totals(spark, folder, scratch), J.STORAGE_TOTALS_SQL, folder)
    # a restart over the same checkpoint consumes nothing new and counts nothing twice
    assert_same(ST.run_storage_totals(spark, folder, scratch), J.STORAGE_TOTALS_SQL, folder)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_streaming_live_files(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    assert_same(ST.run_live_files(spark, folder, scratch), ST.STREAMING_LIVE_FILES_SQL, folder)
    assert_same(ST.run_live_files(spark, folder, scratch), ST.STREAMING_LIVE_FILES_SQL, folder)


def test_streaming_commit_rate_counts_each_commit_once(spark, medium_dir, scratch):
    got = ST.run_commit_rate(spark, medium_dir, scratch)
    total = got.agg(F.sum("commits")).first()[0]
    want = duck(medium_dir).sql(
        "SELECT count(DISTINCT (split_part(commit_path, '/_delta_log/', 1), commit_path)) "
        "FROM log_actions WHERE commitInfo.timestamp IS NOT NULL"
    ).fetchall()[0][0]
    assert total == want


EXACT_PARTITIONS = """WITH f AS (SELECT DISTINCT tablePath, path FROM fs_listing WHERE size > 0 OR NOT ends_with(name, '/')),
s AS (SELECT tablePath, split_part(substr(path, length(tablePath) + 2), '/', 1) AS sub FROM f
      WHERE starts_with(path, tablePath || '/'))
SELECT tablePath, count(DISTINCT sub) FROM s
WHERE NOT (ends_with(sub, 'parquet') OR sub = '_delta_log') GROUP BY tablePath"""


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_approx_partition_count_within_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    want = dict(duck(folder).sql(EXACT_PARTITIONS).fetchall())
    got = dict(rows_of_spark(A.approx_partition_count_by_table(spark, folder)))
    assert set(got) == set(want)
    for table, exact in want.items():
        if exact <= 10:
            assert got[table] == exact
        else:
            assert abs(got[table] - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_approx_distinct_files_within_two_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = duck(folder).sql(
        "SELECT count(DISTINCT path) FROM fs_listing WHERE size > 0 OR NOT ends_with(name, '/')"
    ).fetchall()[0][0]
    got = A.approx_distinct_files(spark, folder).first()["files"]
    assert abs(got - exact) <= 0.02 * exact


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_approx_quantiles_rank_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    sizes = {}
    for table, size in con.sql(
        "SELECT DISTINCT ON (tablePath, path) tablePath, size FROM fs_listing WHERE size > 0 OR NOT ends_with(name, '/')"
    ).fetchall():
        sizes.setdefault(table, []).append(size)
    for row in A.approx_file_size_quantiles(spark, folder).collect():
        values = sizes[row["tablePath"]]
        n = len(values)
        assert row["files"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert sum(1 for s in values if s <= v) >= (q - 0.01) * n
            assert sum(1 for s in values if s < v) <= (q + 0.01) * n


def test_duckdb_available():
    assert duckdb.__version__


def _log_rows(spark, rows):
    from lakescope import schemas

    return spark.createDataFrame(rows, schemas.LOG_ACTIONS)


def _commit(root, version, ts):
    return (f"{root}/_delta_log/{version:020d}.json", None, None, None, None, (ts, "WRITE", None))


def _add(root, version, path, size):
    return (f"{root}/_delta_log/{version:020d}.json", (path, size, None, None, None), None, None, None, None)


def _remove(root, version, path):
    return (f"{root}/_delta_log/{version:020d}.json", None, (path, None, None, None), None, None, None)


def test_commit_rate_counts_late_commits_too(spark, scratch):
    import os

    hour = 3_600_000
    export = os.path.join(scratch, "export")
    log_dir = os.path.join(export, "log_actions.parquet")
    # made-up commits: first batch at 10:00 and 10:10, second batch late (07:00) and on time (10:30)
    _log_rows(spark, [_commit("r", 1, 10 * hour), _commit("r", 2, 10 * hour + 600_000)]).coalesce(1).write.mode("append").parquet(
        log_dir
    )
    first = ST.run_commit_rate(spark, export, os.path.join(scratch, "run"))
    assert {r["commits"] for r in first.collect()} == {2}
    _log_rows(spark, [_commit("r", 0, 7 * hour), _commit("r", 3, 10 * hour + 1_800_000)]).coalesce(1).write.mode("append").parquet(
        log_dir
    )
    got = {(r["hour_start"].hour, r["commits"]) for r in ST.run_commit_rate(spark, export, os.path.join(scratch, "run")).collect()}
    assert got == {(7, 1), (10, 3)}
