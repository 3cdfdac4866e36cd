"""Removal of long word passages that already stand in an earlier document.

The corpus is seen as a de Bruijn graph whose edges are all runs of ``window``
words. Writing down every edge would multiply the corpus, so consecutive edges
that share their smallest inner word k-mer travel as one path:

1. each document becomes a short list of such paths (``_paths``);
2. joins find, for every path, the first document that holds it, and the nodes
   (k-mers) at which different paths meet. A path that repeats as a whole, which
   is nearly all repeated text, is settled here without listing its edges;
3. only where the graph branches are single edges listed, once per distinct
   path, and matched by their words;
4. the source coordinates (document, word position) of all repeated edges are
   joined back to the texts, which are cut there.

A path or edge held by any number of copies is one row after partial
aggregation, and joins on hot paths have no aggregation behind them in their
stage, so that adaptive execution can split them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakescope.llm.words import SpanHash, Words, pieces, split_words

#: Words of a node. Longer than the stock phrases that many unrelated texts share.
NODE_WORDS = 12


def _edges(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, SpanHash]:
    """Start of every window that lies in one text, the smallest k-mer hash in it, and the span hashes."""
    spans = SpanHash(words.hashes())
    n = len(words.start)
    k = min(NODE_WORDS, window)
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), spans
    at = np.arange(n - k + 1)
    low, width, wanted = spans(at, at + k), 1, window - k + 1
    while width < wanted:  # low[i] is the minimum over `width` k-mers from i
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start = np.arange(n - window + 1)
    start = start[text[start] == text[start + window - 1]]
    return start, low[start], spans


def _paths(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "body"):
            words = split_words(batch.column("body"))
            start, node, spans = _edges(words, window)
            if not len(start):
                continue
            new = np.ones(len(start), bool)
            new[1:] = (np.diff(start) != 1) | (node[1:] != node[:-1])
            at = np.flatnonzero(new)
            count = np.diff(np.append(at, len(start)))
            first = start[at]
            text = np.searchsorted(words.first, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(text)),
                    batch.column("version").take(pa.array(text)),
                    pa.array(node[at].view(np.int64)),
                    pa.array(spans(first, first + count + window - 1).view(np.int64)),
                    pa.array((first - words.first[text]) << 31 | count),
                ],
                ["id", "version", "node", "path", "at"],
            )

    return run


def _single_edges(window: int):
    """Edges of the listed paths of each text, by words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "body"):
            words = split_words(batch.column("body"))
            start, node, spans = _edges(words, window)
            lists = batch.column("open")
            at = lists.flatten().to_numpy(zero_copy_only=False)
            if not len(at):
                continue
            text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            count = at & (2**31 - 1)
            inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            text = np.repeat(text, count)
            first = np.repeat(at >> 31, count) + inner + words.first[text]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(text)),
                    batch.column("version").take(pa.array(text)),
                    pa.array(node[np.searchsorted(start, first)].view(np.int64)),
                    pa.array(spans(first, first + window).view(np.int64)),
                    pa.array((first - words.first[text]) << 31 | 1),
                ],
                ["id", "version", "node", "edge", "at"],
            )

    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "body"):
            words = split_words(batch.column("body"))
            n = len(words.start)
            change = np.zeros(n + 1, np.int64)
            for column in ("paths", "edges"):
                lists = batch.column(column)
                at = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                first = (at >> 31) + np.repeat(words.first[:-1], sizes)
                np.add.at(change, first, 1)
                np.add.at(change, first + (at & (2**31 - 1)) + window - 1, -1)
            gone = np.cumsum(change)[:n] > 0
            removed = np.append(0, np.cumsum(gone))[words.first]
            texts = batch.column("body")
            if gone.any():
                raw, out = words.data, []
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    if removed[i] == removed[i + 1]:
                        out.append(texts[i].as_py())
                        continue
                    keep = np.ones(words.text_at[i + 1] - words.text_at[i], bool)
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b], [0]])))
                    for x, y in edges.reshape(-1, 2):  # up to the next kept word, so one gap stays
                        to = words.start[a + y] if a + y < b else words.text_at[i + 1]
                        keep[words.start[a + x] - words.text_at[i] : to - words.text_at[i]] = False
                    out.append(raw[words.text_at[i] : words.text_at[i + 1]][keep].tobytes().decode())
                texts = pa.array(out, pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), texts, pa.array(np.diff(words.first)), pa.array(np.diff(removed))],
                ["row", "text", "n_words", "n_removed"],
            )

    return run


def remove_repeats(
    docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 50, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Cut from each text the words that an earlier document already holds in a run of ``window`` words.

    A word goes if it lies in any run of ``window`` consecutive words whose same
    words also start somewhere in a document with a smaller id. Runs are judged
    on the input, so what is cut elsewhere does not matter. Words are compared
    exactly; white space between them is not.

    Returns ``id``, ``text`` (what is left, with its own white space; null
    stays null), ``n_words`` and ``n_removed``, one row per input row. Texts
    shorter than the window, empty or null lose nothing. Repeats within one
    document stay, and so do rows that share an id, since none is earlier.
    Rows without an id are never earlier than others and lose nothing. Of the other
    columns of ``docs``, those named in ``carry`` are returned too.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("body"), F.struct(id, *carry).alias("row"))
    docs = docs.withColumn("version", F.hash("body"))
    known = docs.where("id IS NOT NULL")
    paths = known.select("id", "version", "body").mapInArrow(
        _paths(window), "id long, version int, node long, path long, at long"
    ).where("node IS NOT NULL AND path IS NOT NULL")
    held = paths.groupBy("node", "path").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    meeting = held.groupBy("node").agg(F.min("first").alias("low"), F.max("last").alias("high"), F.count("*").alias("n"))
    meeting = meeting.where("low < high AND n > 1").select("node", F.lit(True).alias("branches"))
    shared = (
        held.join(meeting, "node", "left")
        .where("first < last OR branches")
        .select("node", "path", "first", F.coalesce("branches", F.lit(False)).alias("branches"))
    )
    found = paths.join(shared, ["node", "path"]).where("id > first OR branches")
    found = found.groupBy("id", "version").agg(
        F.collect_list(F.expr("IF(id > first, at, NULL)")).alias("paths"),
        F.collect_list(F.expr("IF(id = first, at, NULL)")).alias("open"),
    )
    # Both uses of the texts below keep the same columns, so that Spark shuffles the texts once and reads them twice;
    # so do both uses of `held`, which the filter on `paths` is for.
    texts = known.join(found, ["id", "version"], "left").select("id", "version", "row", "body", "paths", "open")
    edges = texts.where("size(open) > 0").mapInArrow(
        _single_edges(window), "id long, version int, node long, edge long, at long"
    )
    # Grouped by another key than the join's, so that the join has its own shuffle and a hot edge can be split.
    earliest = edges.groupBy("edge").agg(F.min("node").alias("node"), F.min("id").alias("first"), F.max("id").alias("last"))
    edges = edges.join(earliest.where("first < last"), ["node", "edge"]).where("id > first")
    edges = edges.groupBy("id", "version").agg(F.collect_list("at").alias("edges"))
    none = F.array().cast("array<long>")
    texts = texts.join(edges, ["id", "version"], "left").unionByName(docs.where("id IS NULL"), allowMissingColumns=True)
    schema = T.StructType([docs.schema["row"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return (
        texts.select("row", "body", *(F.coalesce(c, none).alias(c) for c in ("paths", "edges", "open")))
        .mapInArrow(_cut(window), schema)
        .select(f"row.{id}", F.col("text").alias(text), "n_words", "n_removed", *(f"row.{c}" for c in carry))
    )
