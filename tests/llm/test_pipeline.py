"""The stages of the corpus pipeline, each on a made-up corpus, and the whole run."""

from __future__ import annotations

import pytest

import corpus_pipeline as C

from .corpus import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(prose(77, 60))
ITEM = " ".join(prose(88, 20))


def documents(spark, texts: dict[int, str | None]):
    return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t)) for i, t in texts.items()], SCHEMA)


@pytest.fixture()
def folder(spark, scratch) -> str:
    """Good prose, shouted junk, a near copy, a shared passage, a benchmark item, and empty texts."""
    good = {i: " ".join(prose(i, 150)) + "." for i in range(40)}
    junk = {i: "### BUY $$$ %%% " * (20 + i % 5) + f"@@{i}" for i in range(40, 70)}
    special = {
        100: good[0] + " more",
        101: " ".join([*prose(101, 80), PASSAGE]),
        102: " ".join([*prose(102, 80), PASSAGE]),
        103: " ".join([*prose(103, 80), ITEM, *prose(104, 80)]),
        104: None,
        105: "",
    }
    documents(spark, good | junk | special).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(70)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_takes_out_its_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in C.STAGES[:-1]:
        rows = stage(spark, docs, folder)
        assert rows.schema.names == docs.schema.names, name
        kept[name] = {r.doc_id: r for r in rows.collect()}
    every = {r.doc_id for r in docs.collect()}
    assert not {*range(40, 70)} & kept["quality"].keys() and {*range(40), 101, 102, 103} <= kept["quality"].keys()
    assert 100 not in kept["near duplicates"] and {*range(40), 101, 102, 103, 104, 105} <= kept["near duplicates"].keys()
    cut = kept["repeated passages"]
    assert cut[102].text.split() == prose(102, 80) and cut[102].n_chars == len(cut[102].text)
    assert PASSAGE in cut[101].text and cut[104].text in (None, "")
    assert every - kept["benchmark items"].keys() == {103}


def test_the_whole_run_packs_what_is_left(spark, folder):
    rows = C.run(spark, folder).collect()
    found = {r.doc_id for r in rows}
    assert {*range(40), 101, 102} <= found and not {100, 103, *range(40, 70)} & found
    assert all(len(r.ids) == r.length for r in rows)
