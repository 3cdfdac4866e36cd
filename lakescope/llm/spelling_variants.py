"""Spelling variants of words: counted words joined with those one letter away, and led back to the usual form.

Asymmetric q-chunks: of two words one edit apart, the longer contributes two
disjoint chunks, its halves, and the other its grams at the places where such a
chunk can lie, which one edit moves by one at most. One half survives the edit.
Common halves would bring far too many words together, so the broken half is
halved again: of its quarters one survives too, and a join key is a whole half
with a quarter of the other. Pairs that share a key are verified by distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakescope.llm.components import saved
from lakescope.llm.words import pieces

#: Letters that make up a word: A to Z and the Latin-1 block from U+00C0 on.
LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task gathers before it hands on their counts.
HELD_WORDS = 200_000

_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def _count(least_length: int):
    run = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict({"word": pa.array([w.translate(_LOWER) for w in held], pa.string()), "n": pa.array(held.values(), pa.int64())})
            held.clear()
            return batch

        for batch in pieces(batches, "text"):
            for text in batch.column("text"):
                held.update(run.findall(text.as_py() or ""))
            if len(held) >= HELD_WORDS:
                yield rows()
        yield rows()

    return counted


def count_words(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Lower-cased words (A to Z only) with their number of occurrences ``n`` in all texts.

    A word is a longest run of ``LETTERS``. Shorter and rarer words are left out.
    Null and empty texts have no words.
    """
    counted = docs.select(F.col(text).alias("text")).mapInArrow(_count(least_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _keys(length: Column, shift: int) -> Column:
    """Keys of a word, cut as one of ``length`` letters is cut, with all that lies behind the broken quarter moved by ``shift``."""
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]

    def key(quarter: int) -> Column:
        before = F.substring("word", F.lit(1), cuts[quarter])
        after = F.substring("word", cuts[quarter + 1] + shift + 1, length)
        return F.xxhash64(length, F.lit(quarter), before, after)

    return F.array(*(key(quarter) for quarter in range(4)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, each pair once: (a, a_n, b, b_n)."""
    length = F.char_length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_keys(length, 0)).alias("key"))
    # A word meets those of its own length, cut alike, and those one letter longer, whose ends lie one place further on.
    grams = F.explode(F.concat(_keys(length, 0), _keys(length + 1, -1)))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), grams.alias("key"))
    once = (F.char_length("a") > F.char_length("b")) | (F.col("a") < F.col("b"))
    pairs = chunks.join(grams, "key").where(once & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by following ``form``. The way ahead doubles with every join."""
    ahead = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            return ahead
        ahead = saved(ahead.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")))


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Lead every word back to its usual spelling.

    ``words`` has one row per distinct ``word`` with its count ``n``, as
    ``count_words`` returns; other columns are ignored. A word's ``form`` is
    the most frequent word one edit away (of equals the first in code-point
    order) if it occurs at least ``times`` times as often, which must be more
    than once, so forms never lead in a circle.

    Returns ``word``, ``form`` and its count ``form_n`` (both null without
    one), ``root``, the last word on the way from form to form (the word itself
    without a form), ``n`` and ``n_near``, the number of words one edit away.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    words = saved(words.select("word", "n"))
    pairs = saved(near_words(words))
    both = pairs.union(pairs.select("b", "b_n", "a", "a_n")).toDF("word", "n", "other", "other_n")
    usual = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("usual")
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), usual)
    leads = -F.col("usual.rank") >= times * F.col("n")
    near = saved(near.select("word", "n_near", F.when(leads, F.col("usual.form")).alias("form"), F.when(leads, -F.col("usual.rank")).alias("form_n")))
    return (
        words.join(near, "word", "left")
        .join(_roots(near.where("form IS NOT NULL")), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
