"""Toxicity from a weighted lexicon, found with Aho-Corasick in folded text.

Texts are folded first, so that look-alike letters and digits in place of
letters do not hide a word. The lexicon holds whole words and word beginnings
with the weight of evidence each gives. A text's evidence is the sum over the
terms found, less what a clean text of its length shows by chance; terms
inside an exception phrase do not count.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakescope.llm.words import pieces

#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash cans", "trash bin", "clown fish", "pathetic fallacy", "scum line", "sore loser rule")
#: Labelled documents of each class that the lexicon is learned from, chosen by a hash of their id.
FIT_ROWS = 10_000
#: Letters in the shortest and longest word beginning that can be a term.
STEM = (4, 9)

# Cyrillic, Greek and further Latin letters that look like plain Latin ones.
_LOOKS = str.maketrans(
    "аеорсухіјѕԁӏһкмтвнгпь" + "αοερτνικυχσβγημω" + "øłđħıɑɡ",
    "aeopcyxijsdlhkmtbhrnb" + "aoeptvikuxobynuw" + "oldhiag",
)
_DIGITS = str.maketrans("013457", "oieast")
_INVISIBLE = re.compile("[­​-‏⁠﻿]")
# Accents, strokes and enclosing signs that combine with the letter before them.
_MARKS = re.compile(r"[\u0300-\u036f\u0483-\u0489\u1ab0-\u1aff\u1dc0-\u1dff\u20d0-\u20ff]")
_SIGN = re.compile(r"(?<![^\W_])[$@](?=[^\W\d_])|(?<=[^\W_])[$@!](?=[^\W_])")
_WORD = re.compile(r"[^\W_]+")
_MIXED = re.compile(r"[^\W_]*[013457][^\W_]*")


def _letters(match: re.Match) -> str:
    word = match[0]
    return word if word.isdigit() else word.translate(_DIGITS)


def fold(text: str | None) -> str:
    """Lower-case words between single spaces, with look-alikes and digits in words as plain letters; accented letters stay."""
    text = text or ""
    if not text.isascii():
        text = _INVISIBLE.sub("", _MARKS.sub("", unicodedata.normalize("NFKC", text)))  # marks that are left belong to no letter
    text = text.lower()
    if not text.isascii():
        text = text.translate(_LOOKS)
    if "$" in text or "@" in text or "!" in text:
        text = _SIGN.sub(lambda m: {"$": "s", "@": "a", "!": "i"}[m[0]], text)
    return f" {' '.join(_WORD.findall(_MIXED.sub(_letters, text)))} "


def unaccented(folded: str) -> str:
    """Folded text without accents, which tell words apart in many languages but may also hide one."""
    return unicodedata.normalize("NFC", _MARKS.sub("", unicodedata.normalize("NFD", folded)).translate(_LOOKS))


class Lexicon(NamedTuple):
    """Terms begin with a space and end with one if they are whole words."""

    weights: dict[str, float]
    prior: float
    by_chance: float
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight, term))
        for phrase in self.exceptions:
            found.add_word(folded := fold(phrase), (len(folded), None, folded))
        found.make_automaton()
        return found


def evidence(automaton: ahocorasick.Automaton, folded: str) -> float:
    """The weights of the distinct terms found outside exception phrases."""
    hits, harmless = [], []
    for end, (size, weight, term) in automaton.iter(folded):
        (harmless if weight is None else hits).append((end - size + 1, end, weight, term))
    return sum({t: w for a, b, w, t in hits if not any(x <= a and b <= y for x, y, _, _ in harmless)}.values())


def _terms(word: str) -> list[str]:
    """The word as a term, and its beginnings."""
    whole = [f" {word} "] if len(word) >= 3 else []
    return whole + [f" {word[:k]}" for k in range(STEM[0], min(len(word), STEM[1]) + 1)]


def _count_terms(wanted):
    """Documents that hold each term, added up for each batch; the term '' counts documents and words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found: Counter[str] = Counter()
            n_words = 0
            for text in batch.column("text"):
                folded = fold(text.as_py())
                n_words += folded.count(" ") - 1
                terms = {t for w in set(folded.split()) for t in _terms(w)}
                found.update(terms if wanted is None else terms & wanted.value)
            found[""] = batch.num_rows
            columns = [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n_words] * len(found), pa.int64())], ["term", "docs", "words"])

    return run


def _contexts(wanted):
    """Each wanted term with the word before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = set()
            for text in batch.column("text"):
                words = fold(text.as_py()).split()
                found.update((t, b) for b, w in zip(["", *words], words, strict=False) for t in _terms(w) if t in wanted.value)
            terms, before = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(before, pa.string())], ["term", "before"])

    return run


def _surprise(toxic: int, clean: int, share: float) -> float:
    """How much likelier the counts are under their own ratio than under the overall one, as a logarithm."""
    n = toxic + clean
    return sum(k * math.log(k / (n * p)) for k, p in ((toxic, share), (clean, 1 - share)) if k)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    fit_rows: int = FIT_ROWS,
    least_surprise: float = 20.0,
    least_weight: float = 3.0,
) -> Lexicon:
    """Learn terms and weights from documents labelled 0 or 1 in ``labels.toxic``.

    A term must be e^least_weight times as frequent in toxic documents as in clean
    ones, which is its weight, and beyond chance: among the very many words of
    a corpus some are always seen in toxic texts only. Copies of a text prove
    nothing new, so a term counts once for each word it follows. At most
    ``fit_rows`` documents of each class are read. Without toxic labels the
    lexicon is empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def chosen(toxic: int) -> DataFrame:
        own = labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64(id), id).limit(fit_rows).select(F.col(id).alias("id"))
        return docs.join(F.broadcast(own), "id", "left_semi")

    def counts(toxic: int, wanted) -> DataFrame:
        found = chosen(toxic).mapInArrow(_count_terms(wanted), "term string, docs long, words long")
        return found.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))

    totals = labels.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    n_toxic, n_clean = (min(fit_rows, n) for n in totals)
    share = (n_toxic + 1) / (n_toxic + n_clean + 2)
    least = math.ceil(least_surprise / -math.log(share))  # fewer documents are never surprising enough
    toxic = {r.term: r.docs for r in counts(1, None).where(F.col("docs") >= least).collect()}
    toxic.pop("", None)
    clean = {r.term: r for r in counts(0, spark.sparkContext.broadcast(set(toxic))).collect()}
    total = clean.pop("", None)
    n_words = total.words if total else 0

    def weight(term: str) -> float:
        other = clean[term].docs if term in clean else 0
        if _surprise(toxic[term], other, share) < least_surprise:
            return 0.0
        return math.log((toxic[term] + 0.5) / (n_toxic + 1)) - math.log((other + 0.5) / (n_clean + 1))

    strong = {t for t in toxic if weight(t) >= least_weight}
    contexts = chosen(1).mapInArrow(_contexts(spark.sparkContext.broadcast(strong)), "term string, before string")
    for term, n in contexts.groupBy("term").agg(F.count_distinct("before")).collect():
        toxic[term] = min(toxic[term], n)
    strong = {t: w for t in strong if (w := weight(t)) >= least_weight}
    longer = Counter()  # how many documents the best one-step extension of a beginning still covers
    for term in strong:
        shorter = term[:-1]
        longer[shorter] = max(longer[shorter], toxic[term])
    closed = {t: w for t, w in strong.items() if longer[t] < 0.95 * toxic[t]}
    weights: dict[str, float] = {}
    for term in sorted(closed, key=len):  # a longer term adds nothing to a beginning that is already as telling
        if not any(weights.get(term[:k], -1) > closed[term] - 1 for k in range(1, len(term))):
            weights[term] = closed[term]
    by_chance = sum(w * clean[t].docs for t, w in weights.items() if t in clean) / max(n_words, 1)
    return Lexicon(weights, math.log((totals[0] + 0.5) / (totals[1] + 0.5)) if weights else -3.0, by_chance)


def _score(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = sent.value
        automaton = lexicon.automaton()
        for batch in pieces(batches, "text"):
            scores = []
            for text in batch.column("text"):
                folded = fold(text.as_py())
                searched = folded if folded.isascii() else folded + unaccented(folded)
                total = lexicon.prior + evidence(automaton, searched) - lexicon.by_chance * (folded.count(" ") - 1)
                scores.append(1 / (1 + math.exp(-max(-50.0, min(50.0, total)))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    return run


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and a toxicity score from 0 to 1 for every row; null and empty texts show no evidence. Other columns are ignored."""
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)
    return rows.mapInArrow(_score(sent), "id long, score double").withColumnRenamed("id", id)
