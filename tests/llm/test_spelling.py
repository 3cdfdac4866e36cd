"""Spelling variants against a brute-force comparison of all words."""

from __future__ import annotations

import random

import pytest

from lakescope.llm.spelling_variants import count_words, group_variants, near_words

from .corpus import frame


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def grouped(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: [o for o in words if abs(len(o) - len(w)) < 2 and distance(w, o) == 1] for w in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda o: (-words[o], o), default=None)
        form[word] = best if best and words[best] >= 2 * n else None
    found = {}
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, n, len(near[word]), words[form[word]] if form[word] else None)
    return found


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = {"aaaaa": 4, "aaaaaa": 4, "aaaaaaa": 9, "ééééé": 3, "ééééÿ": 30}
    while len(words) < 600:
        word = "".join(rng.choice("abé") for _ in range(rng.choice([5, 6, 7, 12])))
        words[word] = rng.choice([3, 4, 8, 8, 30, 100])
    rows = group_variants(spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == grouped(words)
    assert len(rows) == len(words) and any(r.root != r.form for r in rows if r.form)


def test_words_are_counted_over_all_texts(spark):
    texts = [None, "", "Hello hello HELLO hell0 world", "worldÉs World world-world", "x" * 70_000, "h×llo h×llo,H×LLO", "łódkami"]
    rows = {r.word: r.n for r in count_words(frame(spark, texts)).collect()}
    assert rows == {"hello": 3, "world": 4, "h×llo": 3}
    assert count_words(frame(spark, texts), least_length=70_000, least_count=1).count() == 1


def test_empty_tables_and_unsafe_forms(spark):
    none = count_words(frame(spark, [None]))
    assert near_words(none).count() == group_variants(none).count() == 0
    with pytest.raises(ValueError):
        group_variants(none, times=1)
