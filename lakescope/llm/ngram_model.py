"""An interpolated modified Kneser-Ney n-gram model, counted in Spark and memory-mapped by workers.

The text is read once for each length of n-grams, the longest first. Tasks add up
what they see under a hash of each n-gram and send sorted, compressed arrays to the
shard that the hash names. Each shard merges what it gets into sorted arrays and
writes them to the shared folder.

Shorter n-grams need to know how many different n-grams lie around them. An
n-gram seen c times adds 1/c each time, so that it counts once in the end, and
tasks look c up in the arrays stored before. No n-gram has to carry its words.

Scoring tasks map the files and find counts by binary search, so a worker's own
memory does not grow with the model.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakescope.llm.words import mix, pieces, split_words
from lakescope.session import new_run_dir

#: Hashes of what stands before the first word and after the last.
START, END = np.uint64(0x5DEECE66D1234567), np.uint64(0xA3EC647659359ACD)
#: Words in the longest n-grams.
ORDER = 3
#: Distinct n-grams held in memory before a task sends them on.
BUFFER = 3_000_000
#: Bytes of text whose counts one shard takes, about: a task holds a shard in memory to merge it.
SHARD_TEXT = 64 << 20
#: Bits left out of the key of two words or more. The 40 that stay tell the n-grams of one shard
#: apart, and shards keep their size, so an unseen n-gram is taken for a seen one about once in
#: 100,000 times however large the text is. Single words keep all 64 bits.
SPARED_BITS = 24

# What is known of an n-gram: how often it occurs, its Kneser-Ney count, and of what follows it the
# sum of these counts and how many of them are 1, 2 and more. The longest have the first only.
_WIDTH = 6
_ONCE = np.array([1, 1, 1, 1, 0, 0], np.uint8)

_BLOB = "shard int, keys binary, sums binary"
_TALLY = "shard int, tally array<long>"


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, compressed."""
    return zstd.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def _unpack(blob: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstd.ZstdDecompressor().decompress(blob), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _number(length: int) -> type:
    """Word counts are exact; of longer n-grams seven digits are enough."""
    return np.float64 if length == 1 else np.float32


def _spared(length: int) -> int:
    return 0 if length == 1 else SPARED_BITS


@lru_cache(maxsize=1)
def _starts(shards: int) -> np.ndarray:
    """The first hash of each shard: shards take equal ranges, so that hashes in order are grouped by shard."""
    return np.array([-(-(i << 64) // shards) for i in range(shards)], np.uint64)


def _by_shard(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Where each shard's hashes lie among hashes in order."""
    cuts = np.append(np.searchsorted(hashes, _starts(shards)), len(hashes))
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        yield i, slice(int(cuts[i]), int(cuts[i + 1]))


def _keys(hashes: np.ndarray, shards: int, length: int) -> np.ndarray:
    """Where in their shard's range hashes lie, as a fraction of 2^64 (the product drops the shard), less the spared bits."""
    return hashes * np.uint64(shards) >> np.uint64(_spared(length))


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return new


def _summed(keys: np.ndarray, values: list[np.ndarray], kind: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their values, taken one column at a time to save memory."""
    order = np.argsort(keys, kind=kind)
    keys = keys[order]
    at = np.flatnonzero(_changes(keys))
    sums = np.empty((len(values[0]), len(at)), values[0].dtype)
    for i in range(len(sums)):
        sums[i] = np.add.reduceat(np.concatenate([v[i] for v in values])[order], at, dtype=np.float64)
    return keys[at], sums


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    at = np.flatnonzero(_changes(keys))
    return keys[at], np.diff(at, append=len(keys)).astype(np.float32)[None]


class Tokens(NamedTuple):
    """Texts as one start, their words and one end; grams[k - 1] holds the hash of the k words that end at each place."""

    grams: list[np.ndarray]
    place: np.ndarray  # -1 at a start, then from 0
    first: np.ndarray  # where each text's start is, plus the end of all


def tokenize(texts: pa.Array, order: int) -> Tokens:
    """Words, A to Z in lower case, with as many starts before them as the longest n-grams need."""
    words = split_words(texts, fold_case=True)
    size = np.diff(words.first) + order
    first = np.append(0, np.cumsum(size))
    place = np.arange(first[-1]) - np.repeat(first[:-1] + order - 1, size)
    tokens = np.full(first[-1], START)
    inner = place >= 0
    inner[first[1:] - 1] = False
    tokens[inner] = words.hashes()
    tokens[first[1:] - 1] = END
    grams = [tokens]
    for k in range(1, order):
        grams.append(mix(grams[-1] * np.uint64(0x9E3779B97F4A7C15) + np.roll(tokens, k)))
    kept = place >= -1
    return Tokens([g[kept] for g in grams], place[kept], first - np.arange(len(first)) * (order - 2))


class Model(NamedTuple):
    """Where the arrays are, and the totals of the training text; discounts[k - 1] is for n-grams of k words."""

    folder: str
    shards: int
    order: int
    tokens: int = 0
    words: int = 0
    word_total: int = 0
    discounts: tuple[tuple[float, float, float], ...] = ()
    spare: float = 1.0


class Arrays:
    """A model's files, mapped when first needed."""

    def __init__(self, model: Model):
        self.model, self.maps = model, {}
        self.files, self.path = fs.FileSystem.from_uri(model.folder)

    def width(self, length: int) -> int:
        return 1 if length == self.model.order else _WIDTH

    def _bytes(self, name: str) -> np.ndarray | None:
        path = f"{self.path}/{name}"
        if not self.files.get_file_info(path).size:  # missing: no n-gram fell into this shard
            return None
        if isinstance(self.files, fs.LocalFileSystem):
            return np.asarray(np.memmap(path, np.uint8, "r"))
        with tempfile.NamedTemporaryFile() as copy:  # a store that cannot be mapped: a copy that vanishes with the mapping
            with self.files.open_input_stream(path) as source:
                while block := source.read(1 << 24):
                    copy.write(block)
            copy.flush()
            return np.asarray(np.memmap(copy.name, np.uint8, "r"))

    def shard(self, length: int, shard: int) -> list[tuple[np.ndarray, ...]]:
        """Upper and lower parts of keys with their values: n-grams with large values, which are few and often wanted, those with small ones, and those seen once."""
        if (length, shard) not in self.maps:
            data, parts = self._bytes(f"{length}-{shard}"), []
            if data is not None:
                at, (once, small, large) = 24, data[:24].view(np.int64).tolist()
                width, low = self.width(length), np.uint32 if length == 1 else np.uint8
                sizes = [large * width, once, small, large, once, small, large, small * width]
                for n, kind in zip(sizes, [_number(length), *[np.uint32] * 3, *[low] * 3, np.uint8], strict=True):
                    parts.append(data[at : (at := at + n * np.dtype(kind).itemsize)].view(kind))
                values = [np.broadcast_to(_ONCE[:width], (once, width)), parts[7].reshape(-1, width), parts[0].reshape(-1, width)]
                parts = [*zip(parts[1:4], parts[4:7], values, strict=True)][::-1]
            self.maps[length, shard] = parts
        return self.maps[length, shard]

    def look_up(self, length: int, hashes: np.ndarray, width: int = _WIDTH) -> np.ndarray:
        """The first ``width`` numbers known of each n-gram, zeros where it was never seen."""
        order = np.argsort(hashes)
        distinct = hashes[order]
        new = _changes(distinct)
        distinct = distinct[new]
        back = np.empty(len(hashes), np.int64)
        back[order] = np.cumsum(new) - 1
        out = np.zeros((len(distinct), min(width, self.width(length))), _number(length))
        for i, own in _by_shard(distinct, self.model.shards):
            high, low = _split(_keys(distinct[own], self.model.shards, length), length)
            left = np.arange(own.start, own.stop)
            for known_high, known_low, values in self.shard(length, i):
                if len(known_high) and len(left):
                    at, hit = _find(known_high, known_low, high, low)
                    out[left[hit]] = values[at[hit], :width]
                    miss = ~hit
                    left, high, low = left[miss], high[miss], low[miss]
        return out.take(back, 0)


def _split(keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The upper 32 bits of keys and the rest."""
    return (keys >> np.uint64(32 - _spared(length))).astype(np.uint32), keys.astype(np.uint32 if length == 1 else np.uint8)


def _find(high: np.ndarray, low: np.ndarray, wanted_high: np.ndarray, wanted_low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is, and whether it is there at all; keys are in order."""
    at = np.minimum(np.searchsorted(high, wanted_high), len(high) - 1)
    same = high.take(at) == wanted_high
    hit = same & (low.take(at) == wanted_low)
    left = np.flatnonzero(same & ~hit)
    while len(left):  # keys with the same upper part lie side by side
        at[left] += 1
        left = left[at[left] < len(high)]
        left = left[high[at[left]] == wanted_high[left]]
        hit[left] = low[at[left]] == wanted_low[left]
        left = left[~hit[left]]
    return at, hit


def _observed(arrays: Arrays, length: int, text: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a length, in order of their hashes, and what the text adds to what is known of them."""
    real = text.place >= 0
    if length == arrays.model.order:
        return _counted(text.grams[length - 1][real])
    longer = np.zeros((2, len(real)))
    longer[:, real] = arrays.look_up(length + 1, text.grams[length][real], 2).T  # the longest have one number, which serves as both
    share = np.divide(1.0, longer[0], out=np.zeros(len(real)), where=longer[0] > 0)
    count = longer[1]
    values = np.zeros((_WIDTH, len(real)), _number(length))
    values[0] = real
    values[1] = np.where(text.place < length - 1, real, share)  # nothing stands before a start: count occurrences
    for column, amount in enumerate((count, count == 1, count == 2, count >= 3), 2):
        values[column, :-1] = (share * amount)[1:]
    return _summed(text.grams[length - 1], [values])


_open: dict[Model, Arrays] = {}


def _arrays(model: Model) -> Arrays:
    """A worker serves many tasks, which share the mapped files of one step."""
    if model not in _open:
        _open.clear()
        _open[model] = Arrays(model)
    return _open[model]


def _count(model: Model, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            hashes, values = _summed(np.concatenate([h for h, _ in held]), [v for _, v in held], "stable")  # fast on ordered runs
            held.clear()
            for shard, own in _by_shard(hashes, model.shards):
                keys = _keys(hashes[own], model.shards, length)
                blobs = [[shard], [_pack(np.diff(keys, prepend=np.uint64(0)))], [_pack(values[:, own].T.ravel())]]
                yield pa.RecordBatch.from_arrays([pa.array(b, t) for b, t in zip(blobs, (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["shard", "keys", "sums"])

        for batch in pieces(batches, "text"):
            if batch.num_rows:
                held.append(_observed(_arrays(model), length, tokenize(batch.column("text"), model.order)))
            if sum(len(h) for h, _ in held) >= BUFFER:
                yield from flush()
        if held:
            yield from flush()

    return run


def _write(folder: str, name: str, parts: list[np.ndarray]) -> None:
    """Write under another name first, so that a repeated or stopped task leaves whole files only."""
    files, path = fs.FileSystem.from_uri(folder)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        for values in parts:
            out.write(np.ascontiguousarray(values).tobytes())
    files.move(part, f"{path}/{name}")


def _merge(model: Model, length: int):
    """Store a shard. Returns how many Kneser-Ney counts are 1, 2, 3 and 4, how many there are, their sum, and all occurrences."""
    width = 1 if length == model.order else _WIDTH

    def run(group: pa.Table) -> pa.Table:
        shard = group.column("shard")[0].as_py()
        keys = np.concatenate([np.cumsum(_unpack(b.as_py(), np.uint64), dtype=np.uint64) for b in group.column("keys")])
        keys, sums = _summed(keys, [_unpack(b.as_py(), _number(length)).reshape(-1, width).T for b in group.column("sums")], "stable")
        np.rint(sums, out=sums)
        group_of = np.where(sums[0] == 1, 0, np.where(sums.max(axis=0) < 256, 1, 2))
        _, small, large = (sums[:, group_of == i].T for i in range(3))
        high, low = zip(*(_split(keys[group_of == i], length) for i in range(3)), strict=True)
        sizes = np.array([len(h) for h in high], np.int64)
        _write(model.folder, f"{length}-{shard}", [sizes, large, *high, *low, small.astype(np.uint8)])
        count = sums[min(1, width - 1)]
        tally = [*(int((count == k).sum()) for k in (1, 2, 3, 4)), int((count > 0).sum()), *(int(n.sum(dtype=np.float64)) for n in (count, sums[0]))]
        return pa.table({"shard": pa.array([shard], pa.int32()), "tally": pa.array([tally], pa.list_(pa.int64()))})

    return run


def discounts(tallies: list[int]) -> tuple[float, float, float]:
    """What to take from counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n = [max(x, 0) for x in tallies[:4]]
    if not n[0] or not n[1]:
        return 0.5, 0.75, 0.75
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else 0.75 * k for k in (1, 2, 3)]
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))


def train(docs: DataFrame, text: str = "text", folder: str | None = None, order: int = ORDER) -> Model:
    """Count all texts and write the model under ``folder``, by default a new one in the shared checkpoint folder.

    A text is its words, A to Z in lower case, and one end; null counts as empty.
    ``order`` is the length of the longest n-grams, 2 or more.
    """
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "ngram-model")
    folder = folder if ":" in folder else f"file://{folder}"
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_TEXT + 1)
    model = Model(folder, shards, order)
    texts, found = docs.select(F.col(text).alias("text")), []
    for length in range(order, 0, -1):
        merged = texts.mapInArrow(_count(model, length), _BLOB).groupBy("shard").applyInArrow(_merge(model, length), _TALLY)
        sums = [F.sum(F.col("tally")[i]) for i in range(7)]
        tally = [n or 0 for n in merged.agg(*sums).first()]
        found.insert(0, discounts(tally))
    ones, twos, *_, words, total, tokens = tally
    spare = found[0][0] * ones + found[0][1] * twos + found[0][2] * (words - ones - twos)
    return model._replace(
        tokens=tokens, words=words, word_total=total, discounts=tuple(found), spare=spare / total if total else 1.0
    )


def _discounted(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return counts - np.array([0.0, *by])[np.minimum(counts, 3).astype(int)]


def token_scores(arrays: Arrays, text: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Training count of each token, and its log10 probability after the tokens before it; both are 0 at starts."""
    model, real = arrays.model, np.flatnonzero(text.place >= 0)
    known = arrays.look_up(1, text.grams[0])
    count = known[:, 0]
    chance = _discounted(known[real, 1], model.discounts[0]) / max(model.word_total, 1) + model.spare / (model.words + 1)
    for length in range(2, model.order + 1):
        total, *kinds = known[:, 2:].T.astype(np.float64)[:, real - 1]
        if length < model.order:
            known = arrays.look_up(length, text.grams[length - 1])
            own = known[real, 1]
        else:
            own = arrays.look_up(length, text.grams[length - 1][real])[:, 0]
        spare = sum(n * by for n, by in zip(kinds, model.discounts[length - 1], strict=True))
        spare[total == 0] = 1.0
        total = np.maximum(total, 1)
        chance = _discounted(own, model.discounts[length - 1]) / total + spare / total * chance
    score = np.zeros(len(text.place))
    score[real] = np.log10(chance)
    return count * (text.place >= 0), score


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            if not batch.num_rows:
                continue
            text = tokenize(batch.column("text"), model.order)
            count, score = token_scores(_arrays(model), text)
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.words + 1))) * (text.place >= 0)
            at = text.first[:-1]
            sums = [np.diff(text.first) - 1, np.add.reduceat((count > 0).astype(np.int64), at), np.add.reduceat(base, at), np.add.reduceat(score, at)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"]
            )

    return run


def score_texts(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text under the model.

    Returns, for every row, ``id``, ``n_tokens`` (words and one end), ``n_known``
    (those in the training text), ``base_score`` (by word frequency alone, with 0.1
    added to each count), ``score`` and ``perplexity``. Null counts as
    empty, which is one end. Other columns are ignored.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    scored = rows.mapInArrow(_score(model), "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))).withColumnRenamed("id", id)
