"""Duplicate removal against brute force over small made-up corpora."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from lakescope.llm.components import components
from lakescope.llm.embedding_dedup import near_duplicate_vectors
from lakescope.llm.minhash_dedup import near_duplicates
from lakescope.llm.substring_dedup import remove_repeats

from .corpus import SCHEMA, frame, odd_texts, prose, words


def roots(ids, links):
    """The smallest id that each id reaches."""
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def expected_cut(texts, window):
    first, out = {}, []
    for i, text in enumerate(texts):
        own = words(text)
        for k in range(len(own) - window + 1):
            first.setdefault(tuple(own[k : k + window]), i)
    for i, text in enumerate(texts):
        own, gone = words(text), set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((len(own), len(gone), [w for k, w in enumerate(own) if k not in gone]))
    return out


@pytest.mark.parametrize("window", [6, 50])
def test_repeats_are_cut_like_brute_force(spark, window):
    rng = random.Random(window)
    base = [prose(i, 400) for i in range(12)]
    texts = []
    for _ in range(60):
        own = prose(rng.random(), rng.choice([0, 20, 200]))
        for _ in range(rng.choice([0, 1, 3])):
            source, at = rng.choice(base), rng.randrange(300)
            own += source[at : at + rng.choice([window - 1, window, window + 1, 90])]
        texts.append(rng.choice([" ", "\n", "  "]).join(own))
    texts += [*odd_texts(), *odd_texts(), " ".join("a b a b a".split() * 30), " ".join("a b a b a".split() * 20), texts[3], texts[3]]
    got = {r.doc_id: r for r in remove_repeats(frame(spark, texts), window=window).collect()}
    for i, (n, removed, left) in enumerate(expected_cut(texts, window)):
        assert (got[i].n_words, got[i].n_removed, words(got[i].text)) == (n, removed, left)
        if not removed:
            assert got[i].text == texts[i]


def test_branching_paths_of_a_tiny_vocabulary(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.choice([0, 5, 40]))) for _ in range(200)]
    got = {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in remove_repeats(frame(spark, texts), window=7).collect()}
    assert got == dict(enumerate(expected_cut(texts, 7)))


def shingles(text, size=4):
    own = words(text, fold_case=True)
    return {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} or ({tuple(own)} if own else set())


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(9)
    texts = []
    for i in range(25):
        own = prose(i, rng.choice([3, 30, 120]))
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(own)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    texts += [*odd_texts(), "One two THREE four five", "one two three four five", "word", texts[0], texts[0]]
    sets = [shingles(t) for t in texts]
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    root = roots(range(len(texts)), links)
    got = {tuple(r) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == {(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_the_corpus_keeps_texts_alike_by_four_words_only(spark):
    texts = [prose(1, 84), prose(1, 84), prose(2, 84), prose(2, 84)]
    texts[1][20], texts[1][60] = "one", "other"
    texts[3][40] = "other"
    texts = [" ".join(t) for t in texts]

    def alike(a, b, size):
        a, b = shingles(a, size), shingles(b, size)
        return 100 * len(a & b) >= 80 * len(a | b)

    assert alike(*texts[:2], 4) and not alike(*texts[:2], 5) and alike(*texts[2:], 5)
    kept = corpus_pipeline.without_near_duplicates(spark, frame(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for size, count in ((16, 60), (5, 10)):
        for base in rng.normal(size=(count, size)):
            rows += [list(map(float, base + rng.normal(size=size) * rng.choice([0.0, 0.05, 0.2]))) for _ in range(rng.choice([1, 3, 9]))]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf"), *[1.0] * 15], rows[0], [2 * x for x in rows[0]]]
    sound = {i: np.array(r) for i, r in enumerate(rows) if r and None not in r and np.isfinite(r).all() and any(r)}
    links = defaultdict(set)
    for a, x in sound.items():
        for b, y in sound.items():
            if a != b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.95:
                links[a].add(b)
    root = roots(range(len(rows)), [(a, b) for a in links for b in links[a]])
    table = spark.createDataFrame([(i, r, 1) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, id int")
    got = {tuple(r) for r in near_duplicate_vectors(table).collect()}
    assert got == {(i, len(links[i]), root[i], root[i] == i) for i in range(len(rows))}


def test_links_in_a_crowded_region_are_found(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(30_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[::3] = 0.96**0.5 * rows[0] + 0.04**0.5 * rows[::3]  # a third of all, at a cosine of about 0.96 to each other
    rows[1::30] = 0.96 * rows[2::30] + 0.28 * rows[1::30]  # and pairs far from all others
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = np.concatenate([(part @ unit.T >= 0.95).sum(axis=1) - 1 for part in np.array_split(unit, 30)])
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), 64).cast(pa.list_(pa.float64()))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(rows)), "embedding": vectors}))
    found = near_duplicate_vectors(table).toPandas().sort_values("vec_id")
    assert (found.n_links.to_numpy() <= links).all()
    for part in (slice(0, None, 3), slice(1, None, 30)):
        assert found.n_links.to_numpy()[part].sum() >= 0.99 * links[part].sum() > 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3), (8, 7), (7, 8)]
    rng.shuffle(links)
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 100) for i in range(100, 141)} | {(i, 7) for i in (7, 8, *range(200, 260))}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(none).count() == near_duplicates(none).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
