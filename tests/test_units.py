"""Hand-made inputs with expected results worked out by hand."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lakescope import schemas
from lakescope.operators import inventory as I
from lakescope.operators import stats as S

MB = 1 << 20
ROOT = "file:/lake/sales"

# A small made-up lake: table, path below the root, size in MiB.
LAKE = [
    ("orders", "yr=2023/a.parquet", 512),
    ("orders", "yr=2023/b.parquet", 256),
    ("orders", "yr=2024/c.parquet", 128),
    ("orders", "yr=2024/d.parquet", 0),
    ("orders", "_delta_log/00000000000000000000.json", 1),
    ("orders", "_delta_log/00000000000000000001.json", 1),
    ("dim", "e.parquet", 64),
    ("dim", "_delta_log/00000000000000000000.json", 1),
    ("blank", "_delta_log/00000000000000000000.json", 1),
]


@pytest.fixture()
def lake(spark):
    files = spark.createDataFrame(
        [(f"{ROOT}/{t}/{p}", p.split("/")[-1], s * MB, 0, f"{ROOT}/{t}") for t, p, s in LAKE], schemas.FILES
    )
    details = spark.createDataFrame(
        [
            ("delta", None, "sales.orders", None, f"{ROOT}/orders", None, None, ["yr"], 2, 640 * MB, None, 1, 2, "sales"),
            ("delta", None, "sales.dim", None, f"{ROOT}/dim", None, None, [], 1, 64 * MB, None, 1, 2, "sales"),
            ("delta", None, "sales.gone", None, f"{ROOT}/gone", None, None, [], 1, 32 * MB, None, 1, 2, "sales"),
            ("delta", None, "sales.blank", None, f"{ROOT}/blank", None, None, [], 0, 0, None, 1, 2, "sales"),
        ],
        schemas.DETAILS,
    )
    return files, details


def test_table_stats_and_vacuum(lake):
    files, details = lake
    stats = S.table_stats(details)
    got = {r["table_name"]: (r["numFiles"], r["sizeInGB"], r["avgFileSizeInMB"], r["partitionFlag"]) for r in stats.collect()}
    assert got == {
        "orders": (2, 0.625, 320.0, 1),
        "dim": (1, 0.063, 64.0, 0),
        "gone": (1, 0.031, 32.0, 0),
        "blank": (0, 0.0, None, 0),
    }
    vac = S.vacuum_opportunities(stats, S.storage_totals(I.listed_files(files)))
    assert {r["table_name"]: (r["totalFileSize"], r["totalFileCount"]) for r in vac.collect()} == {
        "orders": (0.877, 6),
        "dim": (0.063, 2),
        "blank": (0.001, 1),
    }
    top = [r["table_name"] for r in S.top_tables(stats).collect()]
    assert top == ["orders", "dim", "gone", "blank"]


def test_partition_skew_and_count(lake):
    files, _ = lake
    skew = [tuple(r)[1:] for r in S.partition_skew(I.listed_files(files)).collect()]
    assert skew == [("yr=2023", 768.0, 2, 384.0), ("yr=2024", 128.0, 2, 64.0)]
    assert S.partition_count(I.listed_files(files)).first()["partitions_count"] == 2


CLASSIFY = [
    ("x.parquet", "x.parquet", 0, 0, 0),
    ("a=1/x.parquet", "a=1", 1, 1, 0),
    ("a=1/b=2/x.parquet", "a=1", 1, 1, 0),
    ("a=__HIVE_DEFAULT_PARTITION__/x.parquet", "a=__HIVE_DEFAULT_PARTITION__", 1, 1, 0),
    ("_delta_log/x.checkpoint.parquet", "_delta_log", 0, 0, 1),
    ("_SUCCESS", "_SUCCESS", 1, 0, 0),
    (".x.parquet.crc", ".x.parquet.crc", 1, 0, 0),
    ("_change_data/x.parquet", "_change_data", 1, 0, 0),
    ("a=1.csv", "a=1.csv", 1, 0, 0),
    ("fmt=parquet/x.parquet", "fmt=parquet", 0, 1, 0),
]


def test_path_classification(spark):
    root = "dbfs:/t"
    files = spark.createDataFrame([(f"{root}/{p}", "n", 1, 0, root) for p, *_ in CLASSIFY], schemas.FILES)
    lenient = {r["path"][len(root) + 1:]: (r["subPath"], r["partitionDir"], r["deltaLogDir"]) for r in I.file_stats(files).collect()}
    strict = {r["path"][len(root) + 1:]: r["partitionDir"] for r in I.file_stats(files, strict=True).collect()}
    for rel, sub, flag, strict_flag, log_flag in CLASSIFY:
        assert lenient[rel] == (sub, flag, log_flag), rel
        assert strict[rel] == strict_flag, rel


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("rows,want", [(0, 0.0), (4_999, 0.0), (5_000, 0.01), (60_000, 0.06), (145_000, 0.15)])
def test_row_count_millions(spark, rows, want):
    assert S.row_count_millions(spark.range(rows)).first()["RowCountInMM"] == want


def _half_up(n: int, d: int, k: int) -> float:
    q = Fraction(n, d) * 10**k
    return float(int(q + Fraction(1, 2))) / 10**k


def test_duplicate_free_inventory(spark):
    # made-up listing rows: a repeated file and a directory entry
    rows = [("r/a", "a", 1, 0, "r"), ("r/a", "a", 1, 0, "r"), ("r/d", "d/", 0, 0, "r")]
    files = I.listed_files(spark.createDataFrame(rows, schemas.FILES))
    assert files.count() == 1
    assert files.where(F.col("path") == "r/a").count() == 1


def test_log_errors_flag_gaps_and_new_readers(spark):
    # made-up log rows: versions 0 and 3 of one table, a newer reader protocol on another
    rows = [
        ("r1/_delta_log/00000000000000000000.json", None, None, None, (1, 2), None),
        ("r1/_delta_log/00000000000000000003.json", None, None, None, None, (5, "WRITE", None)),
        ("r2/_delta_log/00000000000000000000.json", None, None, None, (3, 7), None),
    ]
    from lakescope.operators.deltalog import describe_from_log

    log = spark.createDataFrame(rows, schemas.LOG_ACTIONS)
    out = describe_from_log(log)
    messages = sorted((r["object"], r["message"]) for r in out["errors"].collect())
    assert messages == [
        ("r1", "commit version 1 is missing"),
        ("r1", "commit version 2 is missing"),
        ("r2", "reader protocol version 3 is not supported"),
    ]
    assert {r["location"]: r["version"] for r in out["details"].collect()} == {"r1": 3, "r2": 0}


def test_attach_to_nested_roots(spark):
    # made-up paths: nested roots, a URI root, a file outside every root and a path equal to a root
    files = spark.createDataFrame(
        [("r/a/x",), ("r/a/b/y",), ("s3://bk/t/p=1/z",), ("q/other",), ("r/a",)], "path string"
    )
    roots = spark.createDataFrame([("r/a",), ("r/a/b",), ("s3://bk/t",)], "root string")
    got = sorted((r["root"], r["path"]) for r in I.attach_to_roots(files, roots).collect())
    assert got == [("r/a", "r/a/b/y"), ("r/a", "r/a/x"), ("r/a/b", "r/a/b/y"), ("s3://bk/t", "s3://bk/t/p=1/z")]


def test_scope_and_combine(spark):
    from lakescope.operators.frames import combine, with_scope

    # made-up per-database table lists
    a = with_scope(spark.createDataFrame([("t1",)], "tableName string"), database="db_a")
    b = with_scope(spark.createDataFrame([("t2",), ("t2",)], "tableName string"), database="db_b")
    out = combine(spark, [a, b], schemas.TABLES)
    assert sorted(map(tuple, out.collect())) == [("db_a", "t1"), ("db_b", "t2"), ("db_b", "t2")]
    assert combine(spark, [], schemas.TABLES).schema == schemas.TABLES
