"""Scores and searches over small made-up corpora: brute force where there is one, held-out accuracy where not."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakescope.llm.decontamination import best_match, budget, find_items, normal_words
from lakescope.llm.license_scan import find_licenses
from lakescope.llm.ngram_model import _by_shard, _find, _keys, discounts, score_texts, train
from lakescope.llm.quality_rules import fit_rules, keep_good, score_quality
from lakescope.llm.toxicity import evidence, fold, learn_lexicon, score_toxicity, unaccented

from .corpus import SCHEMA, frame, odd_texts, prose, words


def distance(item, text):
    """The least edit distance of the item to any run of words, and where it ends."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(500):
        item, text = ([rng.choice("abcd") for _ in range(rng.randint(low, 80))] for low in (1, 0))
        assert best_match(item, text) == distance(item, text)


def test_every_item_within_budget_is_found(spark):
    rng = random.Random(5)
    items = [" ".join(prose(1000 + i, rng.choice([3, 6, 15, 40]))) for i in range(25)]
    texts = odd_texts()
    for i in range(120):
        own = prose(i, 150)
        copy = words(items[i % 25])
        for _ in range(i % 7):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[], ["new"], [copy[at], "new"]]) if len(copy) > 2 else copy[at : at + 1]
        own[i : i + 1] = copy
        texts.append(", ".join(own).title())
    found = find_items(frame(spark, texts), spark.createDataFrame([*enumerate(items), (90, None), (None, "x")], "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.distance for r in found.collect()}
    want = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            own = normal_words(item)
            if (near := distance(own, normal_words(text))[0]) <= budget(len(own)):
                want[i, k] = near
    assert got == want and len(want) > 40


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = ["Blue whale", "水は何度で沸騰しますか", "น้ำเดือดที่อุณหภูมิเท่าไร", "?!"]
    texts = ["A blue, whale.", "blue old whale", "問題:水は何度で沸騰しますか。答え", "水は何度でも沸騰しますか", "ถาม น้ำเดือดที่อุณหภูมิเท่าไร ตอบ", "水"]
    found = find_items(frame(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    got = {(r.doc_id, r.item_id): (r.distance, r.first_word) for r in found.collect()}
    assert got == {(0, 0): (0, 1), (2, 1): (0, 2), (3, 1): (1, 0), (4, 2): (0, 3)}


def test_model_beats_word_frequencies(spark, scratch):
    rng = random.Random(8)
    phrases = [prose(i, 6, 60) for i in range(40)]
    texts = [" ".join(w for _ in range(12) for w in rng.choice(phrases)) for _ in range(200)]
    model = train(frame(spark, [*texts[:150], None, ""]), folder=f"{scratch}/model")
    count = Counter(t for text in [*texts[:150], None, ""] for t in [*words(text, True), "\n"])
    rows = {r.doc_id: r for r in score_texts(frame(spark, [*texts, *odd_texts()]), model).collect()}
    total = sum(count.values())
    assert (model.tokens, model.words) == (total, len(count))
    for i, text in enumerate([*texts, *odd_texts()]):
        own = [*words(text, True), "\n"]
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in own)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(t in count for t in own))
        assert rows[i].base_score == pytest.approx(base)
    assert sum(rows[i].score for i in range(150, 200)) > 0.7 * sum(rows[i].base_score for i in range(150, 200))


def kneser_ney(texts, order):
    """Modified Kneser-Ney by its definition: the probability of a word after a history, and all known words."""
    grams = [Counter() for _ in range(order + 1)]
    for text in texts:
        tokens = ["<s>"] * (order - 1) + [*words(text, True), "\n"]
        for k in range(1, order + 1):
            grams[k].update(tuple(tokens[i - k + 1 : i + 1]) for i in range(order - 1, len(tokens)))
    adjusted = [Counter() for _ in range(order)] + [grams[order]]
    for k in range(1, order):
        adjusted[k].update(g[1:] for g in grams[k + 1] if g[1] != "<s>")
        adjusted[k].update({g: n for g, n in grams[k].items() if g[0] == "<s>"})
    take = [None] + [(0.0, *discounts([sum(n == j for n in a.values()) for j in (1, 2, 3, 4)])) for a in adjusted[1:]]
    follow = [defaultdict(list) for _ in range(order + 1)]
    for k in range(1, order + 1):
        for g, n in adjusted[k].items():
            follow[k][g[:-1]].append(n)

    def chance(history, word):
        k = len(history) + 1
        lower = chance(history[1:], word) if history else 1 / (len(grams[1]) + 1)
        if not (counts := follow[k].get(history)):
            return lower
        n = adjusted[k][*history, word]
        return (n - take[k][min(n, 3)] + sum(take[k][min(c, 3)] for c in counts) * lower) / sum(counts)

    return chance, [g[0] for g in grams[1]]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_the_definition(spark, scratch, order):
    rng = random.Random(order)
    phrases = [prose(i, 6, 60) for i in range(12)]
    texts = [" ".join(w for _ in range(5) for w in rng.choice(phrases)) for _ in range(60)]
    seen = [*texts[:40], None, "", "word", texts[0]]
    chance, known = kneser_ney(seen, order)
    model = train(frame(spark, seen).repartition(5), folder=f"{scratch}/model-{order}", order=order)
    scored = [*texts, *odd_texts()]
    rows = {r.doc_id: r.score for r in score_texts(frame(spark, scored), model).collect()}
    for i, text in enumerate(scored):
        tokens = ["<s>"] * (order - 1) + [*words(text, True), "\n"]
        own = sum(math.log10(chance(tuple(tokens[j - order + 1 : j]), tokens[j])) for j in range(order - 1, len(tokens)))
        assert rows[i] == pytest.approx(own, rel=1e-6)
    for history in (["<s>"] * order, texts[0].split(), ["never", "seen", "before"]):  # all known words and one unknown
        assert sum(chance(tuple(history[:order][1:]), w) for w in [*known, "unheard"]) == pytest.approx(1)


@pytest.mark.parametrize("shards", [1, 7, 51, 4096])
def test_one_sort_of_hashes_groups_them_by_shard(shards):
    edges = [(i << 64) // shards + d for i in range(shards + 1) for d in (-1, 0, 1)]
    hashes = np.unique(np.array([e for e in edges if 0 <= e < 2**64] + [random.Random(i).getrandbits(64) for i in range(5000)], np.uint64))
    found = list(_by_shard(hashes, shards))
    assert [i for i, own in found for _ in hashes[own]] == [int(h) * shards >> 64 for h in hashes]
    for _, own in found:
        keys = _keys(hashes[own], shards, 1)
        assert (keys[1:] > keys[:-1]).all()  # distinct, and in order without a second sort


def test_keys_with_equal_upper_parts_are_told_apart():
    rng = random.Random(2)
    known, wanted = (sorted({(rng.randrange(40), rng.randrange(30)) for _ in range(400)}) for _ in range(2))
    at, hit = _find(*(np.array(part, np.uint32) for pairs in (known, wanted) for part in zip(*pairs, strict=True)))
    assert hit.tolist() == [pair in known for pair in wanted]
    assert [known[i] for i in at[hit]] == [pair for pair in wanted if pair in known]


def test_quality_rules_hold_on_unseen_documents(spark):
    good = [" ".join(prose(i, 60)) for i in range(150)]
    bad = [" ".join(f"{w}###" for w in prose(i, 60)) for i in range(60)] + ["BUY NOW!! " * 20] * 60
    docs = frame(spark, [*good, *bad, *odd_texts()])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(270)], "doc_id long, quality int")
    rules = fit_rules(docs, labels.where("doc_id % 3 <> 1"))
    scores = {r.doc_id: r.score for r in score_quality(docs, rules).collect()}
    assert len(scores) == 278 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i < 150) for i in range(1, 270, 3))
    kept = keep_good(docs, rules)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}
    none = fit_rules(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}


def test_toxic_words_are_learned_and_found_in_disguise(spark):
    rng = random.Random(3)
    texts = []
    for i in range(400):
        own = prose(i, 80)
        if i % 4 == 0:  # made-up insults: a whole word, and a stem with changing ends
            own.insert(rng.randrange(80), rng.choice(["blorgo", f"snarfel{rng.choice('aeiou')}{rng.choice('xyz')}"]))
        texts.append(" ".join(own))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    lexicon = learn_lexicon(frame(spark, texts), labels.where("doc_id % 5 <> 0"))
    more = ["you BL0RGO", "you blörgo", "a snarfelux", "a kind word", "the blorgo fish", *odd_texts()]
    scores = {r.doc_id: r.score for r in score_toxicity(frame(spark, [*texts, *more]), lexicon._replace(exceptions=("blorgo fish",))).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(0, 400, 5))
    assert [scores[i] >= 0.5 for i in range(400, 413)] == [True, True, True, *[False] * 10]
    nothing = learn_lexicon(frame(spark, texts), labels.limit(0))
    assert not nothing.weights and evidence(nothing.automaton(), fold("blorgo")) == 0


@pytest.mark.parametrize("text", ["blörgo", "BLÖRGO", "blσrgo", "bl\u0336o\u0336rgo", "bløгɡo", "ｂｌｏｒｇｏ", "b\u200blorgo", "bl0rg0"])
def test_disguised_letters_are_folded(text):
    assert unaccented(fold(f"you {text}!")) == " you blorgo "


def test_folding_keeps_other_scripts_and_numbers():
    assert fold("한국어 日本語 1047 naïve") == " 한국어 日本語 1047 naïve "
    assert unaccented(fold("한국어 naïve")) == " 한국어 naive "
    assert fold(None) == fold(" \t") == "  "


def test_license_wording_decides(spark):
    texts = [
        "Some text.\nLicensed under CC BY-NC 4.0.\nMore text.",
        "Licensed under CC BY 4.0.",
        "This work is licensed under the GNU General Public License, version 2.",
        "word " * 3000 + "Released under the MIT License. " + "word " * 3000,
        "A driving licence is needed for this public road.",
        "/* Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software and associated\n"
        " * documentation files (the \"Software\"), to deal in the Software\n * without restriction */\nLicensed under CC BY 4.0.\nEnd",
        "Under the old oak, in 2.0 seconds: licensed under the Apache License, Version 2.0, since version 2.0",
        *odd_texts(),
    ]
    got = {(r.doc_id, r.license): (r.start, r.missing, r.added) for r in find_licenses(frame(spark, texts)).collect()}
    assert set(got) == {(0, "CC-BY-NC-4.0"), (1, "CC-BY-4.0"), (2, "GPL-2.0"), (3, "MIT"), (5, "MIT-text"), (5, "CC-BY-4.0"), (6, "Apache-2.0")}
    assert got[5, "MIT-text"][1:] == got[6, "Apache-2.0"][1:] == ([], [])
    assert got[0, "CC-BY-NC-4.0"] == (11, [], [])


def test_versions_and_clauses_name_the_license(spark):
    notices = {
        "Licensed under CC BY 3.0.": "CC-BY-3.0",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "This work is licensed under the GNU General Public License, version 1.": "GPL-1.0",
        "Licensed under the BSD 2-Clause License.": "BSD-2-Clause",
        "Released under the BSD License.": "BSD",
        "Released under the ISC License.": "ISC-name",
        "Licensed under CC BY-NC-ND 2.0.": "CC-BY-NC-ND-2.0",
        "Licensed under CC BY.": "CC-BY",
    }
    rows = find_licenses(frame(spark, [f"Text before.\n{notice}\n12 lines follow." for notice in notices])).collect()
    assert {r.doc_id: r.license for r in rows} == dict(enumerate(notices.values()))


def test_common_notices_and_neighbours_are_found(spark):
    header = (
        "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License"
        " as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\n"
    )
    texts = [
        "Copyright 2020 Some Body. All rights reserved.",
        "// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;",
        header,
        "Licensed under the Apache License, Version 2.0. Released under the MIT License.",
        "The driving license is here. " + "word " * 75 + "This work is licensed under the GNU General Public License, version 3. " + "word " * 300,
    ]
    got = sorted((r.doc_id, r.start, r.license) for r in find_licenses(frame(spark, texts)).collect())
    assert got == [
        (0, 26, "All-rights-reserved"),
        (1, 3, "Apache-2.0 OR MIT"),
        (2, 2, "GPL-2.0-or-later"),
        (3, 0, "Apache-2.0"),
        (3, 48, "MIT"),
        (4, 404, "GPL-3.0"),
    ]


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_items(none, items).count() == find_items(frame(spark, odd_texts()), items).count() == 0
    assert find_licenses(none).count() == score_texts(none, train(none, folder=f"{scratch}/none")).count() == 0
    labels = none.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    assert score_quality(none, fit_rules(none, labels)).count() == 0
    assert score_toxicity(none, learn_lexicon(none, labels)).count() == 0
