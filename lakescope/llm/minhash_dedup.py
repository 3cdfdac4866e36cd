"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A locality-sensitive index needs many tables, each keyed by several minimum
hashes. Computing them all anew costs tables x hashes. Here two small
collections of ``side`` short bands are computed instead, and every pair of
bands, one from each collection, keys a table: side^2 tables for 2 x side
bands. A pair of texts is a candidate if it agrees in any table, which happens
with probability (1 - (1 - s^hashes)^side)^2 at similarity s.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakescope.llm.components import components, saved
from lakescope.llm.words import SpanHash, mix, pieces, split_words

#: Bands in each collection and minimum hashes in a band: 1 in 600 pairs at similarity 0.8 is missed, 1 in 40,000 at 0.9.
SIDE, HASHES = 7, 2
#: Shingles in a block, and common shingles counted at a time, when texts of one band are compared block by block.
#: A text counts for TEXT_WEIGHT more than it has, so that a block never holds more than about a thousand texts.
BLOCK, COLUMNS, TEXT_WEIGHT = 1 << 19, 4096, 1 << 9


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in a row, and the offset at which each text's begin, plus the end."""
    words = split_words(texts, fold_case=True)
    spans = SpanHash(words.hashes())
    n = np.diff(words.first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + words.first[text]
    shingle = spans(start, start + np.minimum(n, size)[text])
    at = np.append(0, np.cumsum(count))
    sets = [np.unique(shingle[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.append(0, np.cumsum([len(x) for x in sets])).astype(np.int64)


def _signatures(size: int, side: int, hashes: int):
    salts = np.random.default_rng(7).integers(0, 2**63, (2 * side, hashes), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            shingles, at = _shingle_sets(batch.column("text"), size)
            full = np.flatnonzero(np.diff(at))
            bands = np.zeros((2 * side + 1, batch.num_rows), np.uint64)
            if len(full):
                cuts = at[:-1][full]
                for band, row in enumerate(salts):
                    for salt in row:
                        lowest = np.minimum.reduceat((shingles ^ (shingles >> np.uint64(29))) * salt, cuts)
                        bands[band, full] = mix(bands[band, full] + lowest)
                bands[-1, full] = np.add.reduceat(mix(shingles), cuts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(at)), *(pa.array(x.view(np.int64)) for x in bands)],
                ["id", "n_shingles", *(f"band{i}" for i in range(2 * side)), "digest"],
            )

    return run


def _similar(size: int, percent: int):
    """Keep the pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text_a"):
            for batch in pieces(iter([part]), "text_b"):
                sets = {}
                for side in ("a", "b"):  # a text in many pairs is cut into shingles once
                    coded = batch.column(f"text_{side}").dictionary_encode()
                    shingles, at = _shingle_sets(coded.dictionary, size)
                    sets[side] = [shingles[at[i] : at[i + 1]] for i in coded.indices.to_numpy(zero_copy_only=False)]
                keep = []
                for a, b in zip(sets["a"], sets["b"], strict=True):
                    small, large = sorted((len(a), len(b)))
                    if 100 * small < percent * large:
                        keep.append(False)
                        continue
                    same = len(a) + len(b) - len(np.union1d(a, b))
                    keep.append(100 * same >= percent * (len(a) + len(b) - same))
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _bridges(size: int, percent: int):
    """Links between the components of one block pair, as few as join them."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        probe = group.column("probe").to_numpy()
        component = group.column("component").to_numpy()
        shingles, at = _shingle_sets(group.column("body").combine_chunks(), size)
        n = np.diff(at)
        row = np.repeat(np.arange(len(n)), n)
        place = np.cumsum(np.where(probe, 1, 0)) * probe + np.cumsum(np.where(probe, 0, 1)) * ~probe - 1
        inner = probe[row]
        common = np.intersect1d(shingles[inner], shingles[~inner])
        where = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
        held = common[where] == shingles if len(common) else np.zeros(len(shingles), bool)
        same = np.zeros((int(probe.sum()), int((~probe).sum())), np.float32)
        for low in range(0, len(common), COLUMNS):
            sides = []
            for side, count in ((inner, same.shape[0]), (~inner, same.shape[1])):
                hit = held & side & (where >= low) & (where < low + COLUMNS)
                matrix = np.zeros((count, COLUMNS), np.float32)
                matrix[place[row[hit]], where[hit] - low] = 1
                sides.append(matrix)
            same += sides[0] @ sides[1].T
        linked = 100 * same >= percent * (n[probe][:, None] + n[~probe][None, :] - same)
        root = {c: c for c in component.tolist()}
        found = []
        for own, hits in zip(component[probe].tolist(), linked, strict=True):
            for other in np.unique(component[~probe][hits]).tolist():
                ends = []
                for end in (own, other):
                    while root[end] != end:
                        root[end] = end = root[root[end]]
                    ends.append(end)
                if ends[0] != ends[1]:
                    root[max(ends)] = min(ends)
                    found.append(ends)
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    percent: int = 80,
    side: int = SIDE,
    hashes: int = HASHES,
) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    Words are lower-cased (A to Z) and cut at white space; a text's set holds
    its distinct runs of ``shingle_words`` words, or the whole text as one run
    if it is shorter. Two texts are linked if their sets share at least
    ``percent`` % of their union, and groups are chains of links.

    Returns one row per input row: ``id``, ``n_shingles``, ``component_id``
    (the smallest id in the group) and ``kept``, true for that document. Texts
    that are null or have no words have 0 shingles and stand alone. Rows
    without an id are left out. Rows that repeat an id are one document: a link
    of any of them links them all. Other columns of ``docs`` are ignored.

    Texts with equal sets are one row from the first aggregation on. In each
    table, texts are compared with the table key's first text only, which
    settles most groups with one comparison for each text. Texts that share a key and
    are still apart are then compared in blocks, without writing down pairs.
    """
    docs = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(text).alias("text"))
    bands = [f"band{i}" for i in range(2 * side)]
    schema = ", ".join(["id long", "n_shingles long", *(f"{b} long" for b in bands), "digest long"])
    signed = saved(docs.mapInArrow(_signatures(shingle_words, side, hashes), schema))
    same = ["digest", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*same, *bands).agg(F.min("id").alias("id"))
    tables = F.explode(
        F.array(*(F.xxhash64(F.lit(i * side + j), f"band{i}", f"band{side + j}") for i in range(side) for j in range(side)))
    )
    keys = saved(classes).select("id", tables.alias("key"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        texts = docs.select("id", "text")
        left = pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
        both = left.join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
        return saved(both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(shingle_words, percent), "a long, b long"))

    lead = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").select("key", "a")
    links = confirmed(keys.join(lead, "key").where("id > a").select("a", F.col("id").alias("b")).distinct())

    # Texts that share a key but are still apart may be linked through others than the key's first.
    group = components(links)
    labelled = keys.join(lead.select("key"), "key").join(group, "id", "left")
    labelled = labelled.select("key", "id", F.coalesce("component", "id").alias("component"))
    apart = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = saved(labelled.join(apart.select("key"), "key").select("id", "component").distinct())
    band = F.explode(F.array(*(F.xxhash64(F.lit(i), f"band{i}") for i in range(side)))).alias("band")
    members = apart.join(classes.select("id", (F.col("n_shingles") + TEXT_WEIGHT).alias("weight"), band), "id")
    weight = members.groupBy("band", "component").agg(F.sum("weight").alias("weight")).groupBy("band")
    largest = weight.agg(F.max_by("component", "weight").alias("main"), F.sum("weight").alias("n"), F.max("weight").alias("most"))
    members = members.join(largest.where("n > most"), "band").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    members = members.withColumn("probes", F.ceil((F.col("n") - F.col("most")) / BLOCK)).withColumn("hash", F.xxhash64("id"))
    # Every text outside a band's largest component is compared with all texts of the band, blocks against blocks.
    every = members.selectExpr("*", "false AS probe", "pmod(hash, blocks) AS block", "explode(sequence(0L, probes - 1)) AS against")
    probes = members.where("component <> main").selectExpr(
        "*", "true AS probe", "explode(sequence(0L, blocks - 1)) AS block", "pmod(hash, probes) AS against"
    )
    sides = every.unionByName(probes).select("id", "component", "band", "probe", "block", "against")
    bodies = docs.select("id", F.col("text").alias("body")).join(apart.select("id"), "id", "left_semi")
    bridges = sides.join(bodies, "id").groupBy("band", "block", "against")
    bridges = saved(bridges.applyInArrow(_bridges(shingle_words, percent), "a long, b long"))
    group = components(links.union(bridges))

    heads = classes.select(*same, "id").join(group, "id", "left")
    heads = heads.select(*same, F.coalesce("component", "id").alias("component"))
    return (
        signed.select("id", *same)
        .join(heads, same, "left")
        .select(
            F.col("id").alias(id),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            (F.col("id") == F.coalesce("component", "id")).alias("kept"),
        )
    )
