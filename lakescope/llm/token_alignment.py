"""Alignment of two tokenizers' tokens of the same texts, and how often each pair of tokens meets.

Diagonal run skipping: each tokenizer gives an array of byte offsets at which
its tokens end. Where the texts are cut alike, equal ends lie at a constant
shift between the two arrays. Exponential probing compares ever longer slices
at the current shift and jumps over such a stretch; where it stops, the tokens
up to the next common end form a group, and their numbers set the new shift.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakescope.llm.packing import SPLIT
from lakescope.llm.words import pieces
from lakescope.session import new_run_dir

#: What a link ends: the first tokenizer's token, the second one's, or both and with them a group.
ENDS_A, ENDS_B, ENDS_BOTH = 0, 1, 2


class Tokenizer(NamedTuple):
    """``encode`` turns texts into lists or arrays of ids; ``tokens`` holds the bytes of each id."""

    encode: Callable[[list[str]], list]
    tokens: list[bytes]
    sizes: np.ndarray


@cache
def byte_level(path: str) -> Tokenizer:
    """A byte-level vocabulary in tiktoken's rank format. A space is set before every text; special tokens are plain text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("aligned", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Tokenizer(lambda texts: [encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts], tokens, np.array([*map(len, tokens)]))


@cache
def word_pieces(path: str) -> Tokenizer:
    """A SentencePiece model that puts a space before every text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), tokens, np.array([*map(len, tokens)]))


def align(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that share bytes, as indices into both lists, in text order.

    ``a`` and ``b`` are ascending token ends of the same bytes, so their last entries are equal.
    """
    first, second = [], []  # where each stretch of one-to-one pairs begins, or a single pair
    n, m = len(a), len(b)
    a, b = [*a, -1], [*b, -2]  # ends that differ, so that no stretch runs beyond the last token
    i = j = 0
    while i < n:
        x, y = a[i], b[j]
        first.append(i)
        second.append(j)
        if x == y:
            i, j, step = i + 1, j + 1, 1
            while a[i : i + step] == b[j : j + step]:  # the shift is j - i all along
                i, j, step = i + step, j + step, step * 2
            while step > 1:
                step //= 2
                if a[i : i + step] == b[j : j + step]:
                    i, j = i + step, j + step
            continue
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
            first.append(i)
            second.append(j)
        i, j = i + 1, j + 1
    first, second = np.array(first, np.int64), np.array(second, np.int64)
    length = np.maximum(np.diff(first, append=n), np.diff(second, append=m))
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(first, length) + within, np.repeat(second, length) + within


def _links(byte_path: str, piece_path: str, bits: int):
    """One row for each slice of texts: its links as numbers into the list of its distinct pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_level(byte_path), word_pieces(piece_path)
        for batch in pieces(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            coded = [side.encode(texts) for side in sides]
            for k, text in enumerate(texts):  # the byte-level vocabulary keeps every byte, the other one may not
                if not text or b"".join(map(sides[1].tokens.__getitem__, coded[1][k])) != b" " + text.encode():
                    coded[0][k] = coded[1][k] = []
            a = np.concatenate([np.zeros(0, np.int64), *coded[0]]).astype(np.int64)
            b = np.fromiter(chain.from_iterable(coded[1]), np.int64)
            ends = [np.cumsum(side.sizes[ids]) for side, ids in zip(sides, (a, b), strict=True)]
            at_a, at_b = align(ends[0].tolist(), ends[1].tolist())
            until = ends[0][at_a] - ends[1][at_b]
            last = np.cumsum([len(ids) for ids in coded[0]])  # a text's last link is that of its last token
            n_links = np.diff(np.searchsorted(at_a, last), prepend=0)
            pairs, link, times = np.unique(a[at_a] << bits | b[at_b], return_inverse=True, return_counts=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "slice": [uuid.uuid4().hex],
                    "ids": pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                    "n_links": pa.array([n_links], pa.list_(pa.int64())),
                    "links": [link.astype("<u2" if len(pairs) <= 1 << 16 else "<u4").tobytes()],
                    "ends": [np.where(until < 0, ENDS_A, np.where(until > 0, ENDS_B, ENDS_BOTH)).astype(np.uint8).tobytes()],
                    "pairs": pa.array([pairs], pa.list_(pa.int64())),
                    "times": pa.array([times], pa.list_(pa.int64())),
                }
            )

    return run


@cache
def _written(size: int) -> list[str]:
    """Every id below ``size`` followed by ',', then by '|', then by ';'."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


def _groups(pair: np.ndarray, ends: np.ndarray, bits: int, size: int) -> tuple[str, int, int, int]:
    """A text's groups in writing, and the numbers of its tokens and groups."""
    if not len(pair):
        return "", 0, 0, 0
    closes = ends == ENDS_BOTH
    group = np.cumsum(closes) - closes
    tokens, order = [], []
    for side, (closing, ids) in enumerate(((ends != ENDS_B, pair >> bits), (ends != ENDS_A, pair & ((1 << bits) - 1)))):
        tokens.append(ids[closing] + closes[closing] * (side + 1) * size)
        order.append(group[closing] * 2 + side)
    place = np.argsort(np.concatenate(order), kind="stable")
    text = "".join(map(_written(size).__getitem__, np.concatenate(tokens)[place].tolist()))
    return text[:-1], len(tokens[0]), len(tokens[1]), int(closes.sum())


def _scored(bits: int, size: int):
    def run(slices: pa.Table, found: pa.Table) -> pa.Table:
        rows = []
        count, best = np.zeros(found.num_rows, np.int64), np.zeros(found.num_rows, bool)
        if found.num_rows:
            place = found.column("place").to_numpy()
            count[place], best[place] = found.column("count").to_numpy(), found.column("best").to_numpy()
        for one in slices.to_pylist():
            ends, pairs = np.frombuffer(one["ends"], np.uint8), np.array(one["pairs"], np.int64)
            link = np.frombuffer(one["links"], "<u2" if len(pairs) <= 1 << 16 else "<u4")
            at = 0
            for doc, n in zip(one["ids"], one["n_links"], strict=True):
                own = link[at : at + n]
                groups, n_a, n_b, n_groups = _groups(pairs[own], ends[at : at + n], bits, size)
                rows.append((doc, groups, n_a, n_b, n_groups, n, int(best[own].sum()), int(count[own].sum())))
                at += n
        names = ("id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.table({name: pa.array(column, pa.string() if name == "groups" else pa.int64()) for name, column in zip(names, columns, strict=True)})

    return run


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a SentencePiece model (B), and count which tokens meet.

    ``byte_path`` is a vocabulary in tiktoken's rank format and ``piece_path`` a
    SentencePiece model; every worker can read both. Tokens are cut into groups
    where both tokenizers end a token. Two tokens are linked if they share bytes.

    Returns one row per input row: ``id``, ``groups`` (ids as ``a1,a2|b1;a3|b2``),
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``count_sum``, which adds for every
    link how many links of all texts join the same two ids, and ``n_best``, the
    links whose B token meets no other A token more often. Texts that are null or
    empty, or that a tokenizer changes, have no tokens: '' and zeros. Repeated
    rows count each time. Other columns are ignored.

    Links are written once to the shared work folder. Only the distinct pairs of
    each slice of texts, about 2 MB, are shuffled to be counted and brought back.
    """
    spark = docs.sparkSession
    sizes = [len(side.tokens) for side in (byte_level(byte_path), word_pieces(piece_path))]
    bits = sizes[1].bit_length()
    folder = new_run_dir(spark, "aligned-tokens")
    schema = "slice string, ids array<long>, n_links array<long>, links binary, ends binary, pairs array<long>, times array<long>"
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    rows.mapInArrow(_links(byte_path, piece_path, bits), schema).write.option("compression", "zstd").parquet(folder)
    each = spark.read.schema(schema).parquet(folder).select("slice", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "of"))
    counts = each.groupBy(F.col("of.pairs").alias("pair")).agg(F.sum("of.times").alias("count"))
    piece = F.col("pair").bitwiseAND((1 << bits) - 1).alias("piece")
    most = counts.groupBy(piece).agg(F.max("count").alias("most"))  # one row per entry of the piece vocabulary
    counts = counts.withColumn("piece", piece).join(F.broadcast(most), "piece").selectExpr("pair", "count", "count = most AS best")
    found = each.select("slice", "place", F.col("of.pairs").alias("pair")).join(counts, "pair").select("slice", "place", "count", "best")
    slices = spark.read.schema(schema).parquet(folder).drop("times")
    kept = slices.groupBy("slice").cogroup(found.groupBy("slice"))
    columns = "id long, groups string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    return kept.applyInArrow(_scored(bits, max(sizes)), columns).withColumnRenamed("id", id)
