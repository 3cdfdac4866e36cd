"""Language of a text by word-first backoff.

Every word is looked up in a table of known words, which holds its log
frequency in each language. A word that is not there is judged by its
character n-grams, the longest first: the first length at which any of them is
known decides. A text's language is the one with the greatest sum over words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakescope.llm.components import saved
from lakescope.llm.words import pieces

#: Labelled documents that a model is fitted on, chosen by a hash of their id.
FIT_ROWS = 10_000
#: Known words, and known n-grams of each length, kept by frequency. This bounds the model's size.
ENTRIES = 100_000
#: Longest n-gram tried for an unknown word. Word starts and ends count as characters, except on their own.
LONGEST = 5
#: The answer for texts without letters.
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")
#: Words judged by n-grams that a worker remembers before it starts afresh, and bytes of text judged at a time.
HELD_WORDS, SLICE_BYTES = 200_000, 1 << 20


def _grams(word: str, length: int) -> list[str]:
    word = f"<{word}>" if length > 1 else word
    return [word[i : i + length] for i in range(len(word) - length + 1)]


def _batch(lang: list[str | None], length: int, counts: Counter[str]) -> pa.RecordBatch:
    columns = [pa.array(lang, pa.string()), pa.array([length] * len(lang), pa.int32()), pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "length", "gram", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of labelled texts with their counts, as n-grams of length 0."""
    for batch in pieces(batches, "text"):
        words: dict[str, Counter[str]] = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            words[lang].update(_WORD.findall((text.as_py() or "").lower()))
        for lang, found in words.items():
            yield _batch([lang] * len(found), 0, found)


def _count_grams(longest: int):
    """The n-grams of counted words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams: dict[tuple[str, int], Counter[str]] = defaultdict(Counter)
            for lang, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "gram", "n")), strict=True):
                for length in range(1, longest + 1):
                    held = grams[lang, length]
                    for gram in _grams(word, length):
                        held[gram] += n
            for (lang, length), found in grams.items():
                yield _batch([lang] * len(found), length, found)

    return run


class Languages(NamedTuple):
    """``tables[k]`` maps n-grams of length k, and words for k = 0, to rows of ``logs``, which has a column for each of ``names``."""

    names: list[str]
    tables: list[dict[str, int]]
    logs: np.ndarray


def learn_languages(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    fit_rows: int = FIT_ROWS,
    entries: int = ENTRIES,
    longest: int = LONGEST,
) -> Languages:
    """Count the words and n-grams of documents whose language ``lang`` is known.

    At most ``fit_rows`` documents are read, and the ``entries`` most frequent
    words and n-grams of each length are kept. Rows without a language are
    ignored. Without any labelled text there are no languages.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    chosen = known.select(F.col(id).alias("id")).orderBy(F.xxhash64(id), id).limit(fit_rows).distinct()
    rows = known.select(F.col(id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    schema = "lang string, length int, gram string, n long"
    words = rows.select("lang", "text").mapInArrow(_count_words, schema)
    words = saved(words.groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")))
    grams = words.mapInArrow(_count_grams(longest), schema).groupBy("lang", "length", "gram").agg(F.sum("n").alias("n"))
    counts = words.union(saved(grams))
    each = counts.groupBy("length", "gram").agg(F.sum("n").alias("n"), F.collect_list(F.struct("lang", "n")).alias("by"))
    names = [r.lang for r in words.select("lang").distinct().orderBy("lang").collect()]
    tables, logs, at = [], [np.zeros((0, len(names)), np.float32)], 0
    for length in range(longest + 1):
        found = each.where(F.col("length") == length).orderBy(F.desc("n"), "gram").limit(entries).toArrow().combine_chunks()
        by = found.column("by").combine_chunks()
        parts = by.flatten()
        n = np.zeros((len(found), len(names)))
        column = pc.index_in(parts.field("lang"), pa.array(names, pa.string())).to_numpy(zero_copy_only=False)
        n[pc.list_parent_indices(by).to_numpy(), column] = parts.field("n").to_numpy()
        tables.append({gram: at + row for row, gram in enumerate(found.column("gram").to_pylist())})
        logs.append(np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * (len(found) + 1))).astype(np.float32))
        at += len(found)
    return Languages(names, tables, np.concatenate(logs))


def _judge(words: list[str], model: Languages) -> np.ndarray:
    """Log frequencies of unknown words, each the mean over its known n-grams of the greatest length at which it has any."""
    found, left = np.zeros((len(words), len(model.names)), np.float32), np.arange(len(words))
    for length in range(len(model.tables) - 1, 0, -1):
        table = model.tables[length]
        rows = [[table[gram] for gram in _grams(words[i], length) if gram in table] for i in left]
        size = np.array([*map(len, rows)], np.int64)
        hit = size > 0
        if hit.any():
            logs = model.logs[[row for own in rows for row in own]]
            found[left[hit]] = np.add.reduceat(logs, (np.cumsum(size) - size)[hit]) / size[hit, None]
        left = left[~hit]
    return found


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model.value
        names, known, fixed = languages.names, dict(languages.tables[0]), len(languages.logs)
        logs = languages.logs
        for batch in pieces(batches, "text", SLICE_BYTES):
            words = [_WORD.findall((text or "").lower()) for text in batch.column("text").to_pylist()]
            every = list(chain.from_iterable(words))
            if len(logs) - fixed > HELD_WORDS:
                known, logs = dict(languages.tables[0]), languages.logs
            new = list(set(every).difference(known))
            logs = np.concatenate([logs, _judge(new, languages)])
            known.update(zip(new, range(len(logs) - len(new), len(logs)), strict=True))
            size = np.array([*map(len, words)], np.int64)
            judged = (size > 0) & bool(names)
            found = np.full(len(words), UNKNOWN, object)
            scores = np.zeros(len(words))
            if judged.any():
                rows = np.fromiter(map(known.__getitem__, every), np.int64, len(every))
                total = np.add.reduceat(logs[rows], (np.cumsum(size) - size)[judged], dtype=float)
                found[judged] = np.array(names, object)[total.argmax(axis=1)]
                scores[judged] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame, model: Languages, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` for every row; only the text enters a prediction.

    The score is the probability of the language if all of the model's are as
    likely beforehand; of equals the first in alphabetical order is taken. Texts
    that are null, empty or without letters get ``UNKNOWN`` and 0, and so does
    every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(_predict(shared), "id long, lang_pred string, score double").withColumnRenamed("id", id)
