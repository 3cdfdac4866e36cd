"""Profiles of a real scratch warehouse: catalog listing, storage listing, log replay."""

from __future__ import annotations

import json
import os

import pytest


def write_log(root: str, commits: list[list[dict]]) -> None:
    os.makedirs(os.path.join(root, "_delta_log"), exist_ok=True)
    for version, actions in enumerate(commits):
        with open(os.path.join(root, "_delta_log", f"{version:020d}.json"), "w") as fh:
            for action in actions:
                fh.write(json.dumps(action) + "\n")


HAND_LOG = [
    [{"protocol": {"minReaderVersion": 1, "minWriterVersion": 2}},
     {"metaData": {"id": "x", "partitionColumns": [], "createdTime": 1}},
     {"add": {"path": "a", "size": 10}}, {"add": {"path": "b", "size": 20}},
     {"commitInfo": {"timestamp": 1000, "operation": "WRITE"}}],
    [{"remove": {"path": "a"}}, {"add": {"path": "c", "size": 5}},
     {"commitInfo": {"timestamp": 2000, "operation": "WRITE"}}],
    [{"add": {"path": "a", "size": 10}}, {"remove": {"path": "b"}},
     {"commitInfo": {"timestamp": 3000, "operation": "WRITE"}}],
]


@pytest.fixture()
def warehouse(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS lake_sales")
    spark.sql("CREATE DATABASE IF NOT EXISTS lake_vacant")
    orders = os.path.join(scratch, "orders")
    spark.range(100).selectExpr("id", "CAST(id % 3 AS STRING) AS status").write.partitionBy("status").parquet(orders)
    spark.sql(f"CREATE TABLE IF NOT EXISTS lake_sales.orders (id BIGINT, status STRING) USING parquet "
              f"PARTITIONED BY (status) LOCATION '{orders}'")
    logged = os.path.join(scratch, "logged")
    parts = os.path.join(scratch, "parts")
    spark.range(12).repartition(4).write.parquet(parts)
    pieces = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    os.makedirs(logged)
    sizes = {}
    for name, piece in zip(("a", "b", "c", "orphan"), pieces):
        os.rename(os.path.join(parts, piece), os.path.join(logged, name))
        sizes[name] = os.path.getsize(os.path.join(logged, name))
    commits = json.loads(json.dumps(HAND_LOG))
    for actions in commits:
        for action in actions:
            if "add" in action:
                action["add"]["size"] = sizes[action["add"]["path"]]
    write_log(logged, commits)
    spark.conf.set("lakescope.test.logged_live_bytes", str(sizes["a"] + sizes["c"]))
    spark.sql(f"CREATE TABLE IF NOT EXISTS lake_sales.logged (id BIGINT) USING parquet LOCATION '{logged}'")
    spark.sql("CREATE OR REPLACE VIEW lake_sales.orders_view AS SELECT * FROM lake_sales.orders")
    spark.range(1).createOrReplaceTempView("session_only")
    yield scratch
    for t in ("lake_sales.orders_view",):
        spark.sql(f"DROP VIEW IF EXISTS {t}")
    for t in ("lake_sales.orders", "lake_sales.logged"):
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    spark.sql("DROP DATABASE IF EXISTS lake_sales")
    spark.sql("DROP DATABASE IF EXISTS lake_vacant")


def test_profile_of_a_table_written_from_test_data(spark, medium_dir, scratch):
    from lakescope.profile import profile_table
    from tests.sqlcheck import duck

    spark.sql("CREATE DATABASE IF NOT EXISTS wh_sales")
    location = os.path.join(scratch, "lineitem")
    lineitem = spark.read.parquet(os.path.join(medium_dir, "lineitem.parquet"))
    lineitem.write.partitionBy("l_returnflag", "l_linestatus").parquet(location)
    spark.sql(f"CREATE TABLE wh_sales.lineitem USING parquet LOCATION '{location}'")
    spark.sql("MSCK REPAIR TABLE wh_sales.lineitem")
    try:
        reports = profile_table(spark, "wh_sales", "lineitem", strict=True)
        con = duck(medium_dir)
        rows, flags = con.sql(
            f"SELECT count(*), count(DISTINCT l_returnflag) FROM read_parquet('{medium_dir}/lineitem.parquet')"
        ).fetchall()[0]
        assert reports["row_count"].first()["RowCountInMM"] == round(rows / 1e6 + 1e-12, 2)
        assert reports["partition_count"].first()["partitions_count"] == flags
        skew = reports["partition_skew"].collect()
        assert len(skew) == flags and all(r["subPath"].startswith("l_returnflag=") for r in skew)
        summary = reports["summary"].first()
        assert summary["format"] == "parquet" and summary["partitionFlag"] == 1
        # the local file system writes a hidden checksum file beside each data file,
        # and partitions count every physical file, live or not
        assert 2 * summary["numFiles"] == sum(r["filesPerPartition"] for r in skew)
        assert summary["totalFileCount"] > summary["numFiles"]
    finally:
        spark.sql("DROP TABLE IF EXISTS wh_sales.lineitem")
        spark.sql("DROP DATABASE IF EXISTS wh_sales")


def test_live_lake_profile_and_views(spark, warehouse):
    from lakescope.profile import profile_lake
    from lakescope.sinks.views import register_views

    reports = profile_lake(spark, databases=["lake_sales"])
    names = sorted(r["table_name"] for r in reports["vacuum"].collect())
    assert names == ["logged", "orders"]
    assert reports["errors"].count() == 0
    views = register_views(reports, prefix="lake_")
    assert "lake_vacuum" in views
    assert spark.sql("SELECT count(*) FROM lake_vacuum").first()[0] == 2
