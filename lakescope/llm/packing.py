"""Packing of tokenized documents into fixed-length training sequences.

Shortest-pack-first over the length histogram: documents longer than a
sequence are cut, and what remains is known by its length only. Lengths are
placed longest first, each into the open pack with the least room that still
takes it; a pack is a pattern of lengths with a count, so the work depends on
the number of lengths, not of documents. Patterns are then joined back to the
pieces by their rank among the pieces of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakescope.llm.components import saved
from lakescope.llm.words import pieces

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The special token that texts may hold; its id follows the vocabulary's.
SPECIAL = "<|endoftext|>"
#: The id that ends every document.
END = 0
#: Pieces of one length are ranked in this many groups, so that no task ranks all pieces of a common length.
RANK_GROUPS = 256


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    import base64

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def _cut(vocabulary: str, length: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        encoding = _encoding(vocabulary)
        narrow = "<u2" if encoding.n_vocab <= 1 << 16 else "<u4"
        for batch in pieces(batches, "text"):
            row, start, size, crc, total, kept = [], [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END).astype("<u4")
                for at in range(0, len(ids), length):
                    piece = ids[at : at + length]
                    row.append(i)
                    start.append(at)
                    size.append(len(piece))
                    crc.append(zlib.crc32(piece.tobytes()))
                    total.append(len(ids))
                    if with_ids:
                        kept.append(piece.astype(narrow).tobytes())
            columns = {
                "id": batch.column("id").take(pa.array(row)),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(size, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
                "doc_tokens": pa.array(total, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn ids kept in two or four bytes each into arrays."""
    for batch in batches:
        held, lengths = batch.column("ids").to_pylist(), batch.column("length").to_numpy()
        wide = [np.frombuffer(ids, f"<u{len(ids) // n}").astype(np.int32) for ids, n in zip(held, lengths, strict=True)]
        at = np.append(0, np.cumsum(lengths)).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate([*wide, np.zeros(0, np.int32)])))
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", ids)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zlib

    for batch in batches:
        ids = batch.column("ids")
        values, at = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
        found = {"ids_crc32": [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], "length": np.diff(at)}
        columns = [pa.array(found[name], pa.int64()) if name in found else batch.column(name) for name in batch.schema.names if name != "ids"]
        yield pa.RecordBatch.from_arrays(columns, [name for name in batch.schema.names if name != "ids"])


def digests(packed: DataFrame) -> DataFrame:
    """Packed pieces without their ids, ``length`` and ``ids_crc32`` taken anew from the ids that stand in the sequences."""
    return packed.mapInArrow(_digest, packed.drop("ids").schema)


def pack_lengths(histogram: dict[int, int], length: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths that fill a sequence, as (count, lengths), covering the histogram exactly."""
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    rooms: list[int] = []
    done = []

    def put(room: int, count: int, pattern: tuple[int, ...]) -> None:
        if room == 0:
            done.append((count, pattern))
            return
        if room not in open_packs:
            insort(rooms, room)
            open_packs[room] = []
        open_packs[room].append((count, pattern))

    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                fits = length // size
                whole, rest = divmod(left, fits)
                if whole:
                    put(length - fits * size, whole, (size,) * fits)
                if rest:
                    put(length - rest * size, 1, (size,) * rest)
                break
            room = rooms[at]
            count, pattern = open_packs[room].pop()
            if not open_packs[room]:
                del open_packs[room], rooms[at]
            used = min(left, count)
            if count > used:
                put(room, count - used, pattern)
            put(room - size, used, (*pattern, size))
            left -= used
    return done + [pack for packs in open_packs.values() for pack in packs]


def pack_documents(
    docs: DataFrame, vocabulary: str, length: int = 1024, id: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens.

    ``vocabulary`` is the path of a byte-level vocabulary in tiktoken's rank
    format, which every worker can read. Each document is its token ids and one
    end id; ``SPECIAL`` in a text is one token. Documents are
    cut every ``length`` ids, and only their last pieces share sequences.

    Returns one row per piece: ``id``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    with ``with_ids`` the ``ids``. Null and empty texts are one end id. Rows
    that repeat an id are packed like any others. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    cut = saved(docs.mapInArrow(_cut(vocabulary, length, with_ids), schema))
    group = F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(RANK_GROUPS)).alias("part")
    counts = cut.groupBy("length", group).count().collect()  # at most `length` x RANK_GROUPS rows
    histogram: dict[int, int] = {}
    begins = []
    for size, part, n in sorted(counts):
        begins.append((size, part, histogram.get(size, 0)))
        histogram[size] = histogram.get(size, 0) + n
    places, sequence, taken = [], 0, dict.fromkeys(histogram, 0)
    for count, pattern in pack_lengths(histogram, length):
        offset = 0
        runs: dict[int, int] = {}
        for size in pattern:
            runs[size] = runs.get(size, 0) + 1
        for size, times in runs.items():  # ranks [first, first + count * times) of this length fill `count` sequences
            places.append((size, taken[size], times, sequence, offset))
            taken[size] += count * times
            offset += size * times
        sequence += count
    begins = spark.createDataFrame(begins, "length long, part long, begin long")
    places = spark.createDataFrame(places, "length long, first long, times long, sequence long, offset_0 long")
    # The pattern of a rank: ranges of one length follow each other, so the last one that begins at or before it.
    ranges = places.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "times", "sequence", "offset_0"))).alias("ranges"))
    placed = _placed(cut.withColumn("part", group), begins, ranges, id, with_ids)
    if not with_ids:
        return placed
    wide = [f"`{f.name}` {'array<int>' if f.name == 'ids' else f.dataType.simpleString()}" for f in placed.schema.fields]
    return placed.mapInArrow(_widen, ", ".join(wide))


def _placed(cut: DataFrame, begins: DataFrame, ranges: DataFrame, id: str, with_ids: bool) -> DataFrame:
    within = Window.partitionBy("length", "part").orderBy("id", "start", "ids_crc32")
    ranked = cut.withColumn("rank", F.row_number().over(within) - 1).join(F.broadcast(begins), ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("begin")).join(F.broadcast(ranges), "length")
    ranked = ranked.withColumn("to", F.expr("element_at(filter(ranges, r -> r.first <= rank), -1)"))
    return ranked.select(
        F.col("id").alias(id),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        F.expr("to.sequence + (rank - to.first) DIV to.times").alias("sequence_id"),
        F.expr("to.offset_0 + (rank - to.first) % to.times * length").alias("offset"),
        *(["ids"] * with_ids),
    )
