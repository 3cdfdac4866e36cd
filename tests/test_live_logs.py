"""Reading logs from storage: which files are chosen, sidecar files, deletion vectors and row counts."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from lakescope.sources.tables import live_row_counts, read_table

UUID = "80a083e8-7026-4e79-81be-64bd76c43a11"


def add(path: str, hidden: int | None = None) -> dict:
    vector = {"storageType": "u", "pathOrInlineDv": "x", "cardinality": hidden} if hidden else None
    return {"path": path, "size": 1, "deletionVector": vector}


@pytest.fixture()
def table(scratch) -> str:
    """A made-up table: 4 files of 10 rows in a checkpoint with two sidecar files, then a commit that hides rows of one and swaps another."""
    root = os.path.join(scratch, "a b")
    log = os.path.join(root, "_delta_log")
    os.makedirs(os.path.join(log, "_sidecars"))
    for name in ("a", "b", "c d", "e", "f"):
        pq.write_table(pa.table({"n": range(10)}), os.path.join(root, f"{name}.parquet"))
    kind = pa.struct([("path", pa.string()), ("size", pa.int64()), ("deletionVector", pa.struct([("cardinality", pa.int64())]))])
    for k, names in enumerate((["a", "b"], ["c%20d", "e"])):
        adds = pa.array([{"path": f"{n}.parquet", "size": 1, "deletionVector": {"cardinality": 3} if n == "b" else None} for n in names], kind)
        pq.write_table(pa.table({"add": adds}), os.path.join(log, "_sidecars", f"{k}.parquet"))
    protocol = {"minReaderVersion": 3, "minWriterVersion": 7, "readerFeatures": ["deletionVectors", "v2Checkpoint"]}
    lines = [{"protocol": protocol}, *({"sidecar": {"path": f"{k}.parquet", "sizeInBytes": 1}} for k in range(2))]
    files = {
        f"{7:020d}.checkpoint.{UUID}.json": lines,
        f"{7:020d}.json": [{"broken": "this commit is covered and must not be read"}],
        f"{8:020d}.json": [{"remove": {"path": "a.parquet"}}, {"add": add("a.parquet", 4)}, {"remove": {"path": "e.parquet"}}, {"add": add("f.parquet")}],
    }
    for name, actions in files.items():
        with open(os.path.join(log, name), "w") as out:
            out.writelines(json.dumps(action) + "\n" for action in actions)
    return root


def test_rows_are_counted_from_footers(spark, table, scratch):
    plain, cut, lost = (os.path.join(scratch, name) for name in ("plain", "cut", "lost"))
    for root, version, name in ((plain, 0, "p.parquet"), (cut, 3, "p.parquet"), (lost, 0, "gone.parquet")):
        os.makedirs(os.path.join(root, "_delta_log"))
        pq.write_table(pa.table({"n": range(25)}), os.path.join(root, "p.parquet"))
        with open(os.path.join(root, "_delta_log", f"{version:020d}.json"), "w") as out:
            out.write(json.dumps({"add": add(name)}) + "\n")
    counts, errors = live_row_counts(spark, [table, plain, cut, lost, os.path.join(scratch, "nothing")])
    found = {os.path.basename(r.tablePath): (r.row_count, r.deleted_rows) for r in counts.collect()}
    assert found == {"a b": (33, 7), "plain": (25, 0), "cut": (None, None), "lost": (None, None)}
    assert {(r.object, r.stage) for r in errors.collect()} == {(cut, "log"), (f"{lost}/gone.parquet", "count")}
    assert read_table(spark, path=plain).count() == 25
    with pytest.raises(ValueError, match="deletion vectors"):
        read_table(spark, path=table)


def test_only_current_files_are_read(spark, scratch):
    root = os.path.join(scratch, "days")
    os.makedirs(os.path.join(root, "_delta_log"))
    live = ["day=2026-01-01/x [1].parquet", "day=2026-01-02/{y}*.parquet"]
    for k, name in enumerate([*live, "day=2026-01-02/old.parquet"]):
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        pq.write_table(pa.table({"n": range(k + 1)}), os.path.join(root, name))
    with open(os.path.join(root, "day=2026-01-02", "removed.parquet"), "w") as out:
        out.write("made up: a damaged file that no version names any more")
    with open(os.path.join(root, "_delta_log", f"{0:020d}.json"), "w") as out:
        out.writelines(json.dumps({"add": add(name)}) + "\n" for name in live)
    rows = read_table(spark, path=root)
    assert sorted((str(r.day), r.n) for r in rows.collect()) == [("2026-01-01", 0), ("2026-01-02", 0), ("2026-01-02", 1)]
    assert "Join" not in rows._jdf.queryExecution().toString()
    with open(os.path.join(root, "_delta_log", f"{1:020d}.json"), "w") as out:
        out.writelines(json.dumps({"remove": {"path": name}}) + "\n" for name in live)
    os.remove(os.path.join(root, "day=2026-01-02", "removed.parquet"))
    assert read_table(spark, path=root).count() == 0
