"""Near-duplicate embeddings through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots) in order.
Close vectors see nearly the same pivots, so an inverted list per pivot brings
them together. Pairs there are counted by the pivots they share: two vectors
that link name each other's nearest pivot, so they share two, or one that is the
nearest of both. Only such pairs are compared. No two pivots lie close
together, so that the members of a crowded region name the same ones. Lists are
cut into blocks and compared block against block, so that a pivot in the middle
of such a region is shared work for many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakescope.llm.components import components, saved

#: Pivots that describe a vector, at most.
NEAREST = 8
#: Least distance of pivots, as a multiple of that of the farthest vectors to be linked (1 - cosine).
#: Nearer ones would split crowded regions, farther ones compare more pairs that are no links.
APART = 5
#: Vectors in a block of a pivot's list.
BLOCK = 1024
#: Distances of vectors to pivots that a task holds at once.
CELLS = 1 << 21


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spread(sample: np.ndarray, most: float) -> np.ndarray:
    """The vectors of the sample whose cosine to every one taken before is below ``most``."""
    free, taken = np.ones(len(sample), bool), []
    for i in range(len(sample)):
        if free[i]:
            taken.append(i)
            free &= sample @ sample[i] < most
    return sample[taken]


def _describe(pivots: np.ndarray, nearest: int, least: float):
    """Name each vector's nearest pivots.

    A pivot is left out (the nearest stands in its place) if it cannot be the
    nearest of any vector that links with this one. In a crowded region around
    a pivot, that one is then the only list where its members meet.
    """
    reach, nearest = np.sqrt(2 * (1 - least)), min(nearest, len(pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, step := max(1, CELLS // len(pivots))):
                batch = whole.slice(at, step)
                near = _matrix(batch.column("vector")) @ pivots.T
                order = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest]
                near = np.take_along_axis(near, order, axis=1)
                by_rank = np.lexsort((order, -near), axis=1)
                order, near = (np.take_along_axis(x, by_rank, axis=1) for x in (order, near))
                first = order[:, :1]
                between = np.stack([np.einsum("ij,ij->i", pivots[order[:, k]], pivots[first[:, 0]]) for k in range(nearest)], axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * between, 0))
                order = np.where(near >= near[:, :1] - reach * apart - 1e-9, order, first)
                permutation = pa.FixedSizeListArray.from_arrays(pa.array(order.astype(np.int32).ravel()), nearest)
                columns = [*batch.columns, permutation.cast(pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "pivots"])

    return run


def _compare(least: float):
    """Links within a block, or between two blocks, of one pivot's list.

    Shared pivots are counted first, and cosines computed for vectors that have
    a candidate. A pair that meets in several lists counts in the first pivot that
    both name, so no pair counts twice and none has to be written down.
    """

    def run(group: pa.Table) -> pa.Table:
        pivot, low, high = (group.column(c)[0].as_py() for c in ("pivot", "low", "high"))
        named = group.column("pivots").combine_chunks()
        named = named.flatten().to_numpy().reshape(len(named), -1)
        labels, local = np.unique(named, return_inverse=True)
        seen = np.zeros((len(named), len(labels)), np.float32)
        seen[np.arange(len(named))[:, None], local.reshape(named.shape)] = 1
        before = seen[:, labels < pivot]
        links = (seen @ seen.T >= 2) | (named[:, :1] == named[:, 0])
        links &= before @ before.T == 0
        np.fill_diagonal(links, False)
        if low != high:
            part = group.column("part").to_numpy()
            links &= part[:, None] != part[None, :]
        likely = np.flatnonzero(links.any(axis=1))
        group, links = group.take(pa.array(likely)), links[np.ix_(likely, likely)]
        if not len(likely):
            return pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "other")})
        vectors, ids, copies = _matrix(group.column("vector")), *(group.column(c).to_numpy() for c in ("id", "copies"))
        links &= np.clip(vectors @ vectors.T, -1, 1) >= least
        count = links @ copies
        group_of = np.arange(len(ids))
        order = np.argsort(ids)
        links = links[np.ix_(order, order)]
        while True:  # the smallest position reachable, one link further each time
            lowest = np.minimum(group_of, np.where(links, group_of[None, :], len(ids)).min(axis=1, initial=len(ids)))
            if (lowest == group_of).all():
                break
            group_of = lowest
        reach = np.empty(len(ids), np.int64)
        reach[order] = ids[order][group_of]
        found = count > 0
        return pa.table({"id": ids[found], "links": count[found].astype(np.int64), "other": reach[found]})

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    cosine: float = 0.95,
    nearest: int = NEAREST,
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine``.

    Returns one row per input row: ``id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links) and
    ``kept``, true for that vector. Vectors that are null, empty, zero or hold
    a null, NaN or infinite component link with nothing, and vectors of
    different length are never linked. Rows without an id are left out. Ids
    must be unique. Other columns are ignored.

    Equal vectors are compared as one. The pivots come from a sample of the
    vectors, two for each square root of their number and at least 64; everything
    else covers all rows. The search is approximate: few links are missed, and
    none is wrong.
    """
    rows = vectors.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    usable = F.expr(
        "coalesce(forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
        " AND exists(vector, x -> x <> 0), false)"
    )
    distinct = saved(rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    groups = []
    for size, n in distinct.groupBy(F.size("vector")).count().collect():  # one row for each vector length
        of_size = distinct.where(F.size("vector") == size)
        sample = of_size.orderBy(F.xxhash64("id"), "id").limit(max(64, 2 * math.isqrt(n))).select("vector").toArrow()
        pivots = _spread(_matrix(sample.column("vector")), max(1 - APART * (1 - cosine), cosine / 2))
        schema = f"vector {dict(distinct.dtypes)['vector']}, id long, copies long, pivots array<int>"
        described = saved(of_size.mapInArrow(_describe(pivots, nearest, cosine), schema))
        lists = described.withColumn("pivot", F.explode(F.array_distinct("pivots")))
        blocks = lists.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        lists = lists.join(blocks, "pivot").withColumn("part", F.expr("pmod(xxhash64(id), blocks)"))
        lists = lists.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        pairs = lists.select("*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        groups.append(
            pairs.groupBy("pivot", "low", "high").applyInArrow(_compare(cosine), "id long, links long, other long")
        )
    if not groups:
        return rows.select(
            F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
        )
    found = groups[0]
    for more in groups[1:]:
        found = found.union(more)
    found = saved(found)
    heads = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components(found.select(F.col("id").alias("a"), F.col("other").alias("b"))), "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return rows.join(heads, "vector", "left").select(
        F.col("id").alias(id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"),
    )
