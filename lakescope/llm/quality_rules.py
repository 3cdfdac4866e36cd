"""Text quality as a sparse ensemble of readable rules over text statistics.

Every path in a small forest of decision trees is a conjunction such as
``symbols > 0.08 AND distinct_words <= 0.4``. A lasso-penalised logistic
regression over these rules drops most and weighs the rest, and the result is
one Spark column expression, so scoring needs neither a model nor Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakescope.llm.components import saved
from lakescope.llm.words import pieces, split_words

#: Labelled rows used to fit the rules, chosen by a hash of their id.
FIT_ROWS = 20_000

STATISTICS = (
    "n_words",
    "word_bytes",
    "longest_word",
    "lines",
    "upper",
    "digits",
    "stops",
    "symbols",
    "other_bytes",
    "distinct_words",
    "symbol_words",
)

_KIND = np.full(256, 5, np.uint8)  # 0 lower, 1 upper, 2 digit, 3 full stop or comma, 4 other symbol, 5 beyond ASCII, 6 space
_KIND[:128] = [
    6 if c.isspace() or ord(c) < 32 else 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 if c in ".,'" else 4
    for c in map(chr, range(128))
]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words = split_words(batch.column("text"))
        kind, rows = _KIND[words.data], batch.num_rows

        def count(hit, at=words.text_at):
            return np.diff(np.append(0, np.cumsum(hit))[at]).astype(float)

        n = np.diff(words.first).astype(float)
        size = words.end - words.start
        inked = np.maximum(count(kind != 6), 1)
        hashes, longest, distinct = words.hashes(), np.zeros(rows), np.zeros(rows)
        for i in np.flatnonzero(n):
            own = slice(words.first[i], words.first[i + 1])
            longest[i], distinct[i] = size[own].max(), len(np.unique(hashes[own]))
        per_word = np.maximum(n, 1)
        columns = [
            n,
            np.diff(np.append(0, np.cumsum(size))[words.first]) / per_word,
            longest,
            count(words.data == 10) / per_word,
            *(count(kind == k) / inked for k in (1, 2, 3, 4, 5)),
            distinct / per_word,
            count(kind[words.end - 1] == 4, words.first) / per_word,
        ]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, columns)], ["row", *STATISTICS])


def _carried_statistics(text: str):
    """Statistics of a text that is itself carried along, so that it reaches Python once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.column("row") for batch in batches)
        yield from _statistics(pa.RecordBatch.from_arrays([row, row.field(text)], ["row", "text"]) for row in rows)

    return run


def text_statistics(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """The statistics of each text beside a struct ``row`` of the columns to carry along, one row per input row.

    Null counts as empty, and an empty text has zeros throughout.
    """
    row = F.struct(*carry).alias("row")
    rows = docs.select(row) if text in carry else docs.select(row, F.col(text).alias("text"))
    schema = T.StructType([rows.schema["row"], *(T.StructField(c, T.DoubleType()) for c in STATISTICS)])
    return rows.mapInArrow(_carried_statistics(text) if text in carry else _statistics, schema)


class Rules(NamedTuple):
    """Weighted conjunctions in SQL; the score is the logistic function of their sum."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """The score over the statistics columns."""
        total = " + ".join([f"{self.intercept!r}D", *(f"IF({rule}, {w!r}D, 0D)" for rule, w in self.weights.items())])
        return F.expr(f"1D / (1D + exp(-({total})))")


def tree_rules(description: str) -> Iterator[str]:
    """The path to every node of a tree, from the model's printed form."""
    path: list[str] = []
    for indent, feature, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", description, re.M):
        depth = len(indent)
        path = [p for p in path if p[0] < depth]
        path.append((depth, f"{STATISTICS[int(feature)]} {sign} {float(limit)!r}D"))
        yield " AND ".join(sorted({p[1] for p in path}))


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.001,
    fit_rows: int = FIT_ROWS,
) -> Rules:
    """Learn rules from documents with a 0/1 ``quality`` in ``labels``.

    At most ``fit_rows`` labelled documents are read. If only one label occurs, or
    none, there are no rules and the score is the smoothed share of label 1.
    """
    chosen = labels.where("quality IN (0, 1)").orderBy(F.xxhash64(id), id).limit(fit_rows)
    chosen = chosen.select(F.col(id).alias("id"), F.col("quality").cast("double").alias("label"))
    known = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = saved(text_statistics(known, ["label"]).select("row.label", *STATISTICS).repartition(4))
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return Rules(float(np.log((good + 1) / (n - good + 1))), {})
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, featureSubsetStrategy="onethird", subsamplingRate=0.5)
    rules = sorted({rule for tree in forest.fit(rows).trees for rule in tree_rules(tree.toDebugString)})
    names = [f"rule{i}" for i in range(len(rules))]
    holds = rows.select("label", *(F.expr(rule).cast("double").alias(name) for rule, name in zip(rules, names, strict=True)))
    holds = VectorAssembler(inputCols=names, outputCol="features").transform(holds)
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(holds)
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients, strict=True) if w}
    return Rules(float(model.intercept), weights)


def score_quality(docs: DataFrame, rules: Rules, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score``, from 0 to 1, for every row, empty and null texts too. Only the text enters a score."""
    return text_statistics(docs, [id], text).select(f"row.{id}", rules.score().alias("score"))


def keep_good(docs: DataFrame, rules: Rules, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``least``."""
    return text_statistics(docs, docs.columns, text).where(rules.score() >= least).select("row.*")
