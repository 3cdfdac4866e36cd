"""Packing and sharding, checked by exact round trips and their own laws."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakescope.llm.packing import digests, pack_documents, pack_lengths
from lakescope.llm.slot_sharding import assign_shards, balance, read_map

from .corpus import SCHEMA, frame, odd_texts, prose

TEXTS = [*odd_texts(), *(" ".join(prose(i, 40 * (i % 13))) for i in range(150)), "it's 12 <|endoftext|> x", "same", "same"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_packed_sequences_hold_every_token_once(spark, vocabulary):
    rows = pack_documents(frame(spark, TEXTS), vocabulary, length=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = [x for _, part, _ in sorted(by_doc[i]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {n for _, _, n in by_doc[i]} == {len(ids)}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert sum(r.length for r in rows) > 0.97 * 256 * len(by_sequence)


def test_digests_come_from_the_packed_ids(spark, vocabulary):
    packed = pack_documents(frame(spark, TEXTS), vocabulary, length=256)
    plain = packed.drop("ids")
    assert digests(packed).schema == plain.schema
    assert sorted(digests(packed).collect()) == sorted(plain.collect())
    changed = packed.withColumn("ids", F.expr("transform(ids, x -> x + 1)"))
    assert {r.ids_crc32 for r in digests(changed).collect()}.isdisjoint(r.ids_crc32 for r in plain.collect())


def test_the_corpus_ends_as_token_ids(spark):
    rows = corpus_pipeline.packed(spark, frame(spark, TEXTS), "").collect()
    assert sum(r.length for r in rows) == sum(len(r.ids) for r in rows) > 0


def test_patterns_cover_the_histogram():
    histogram = {100: 7, 60: 5, 40: 9, 33: 1, 1: 3}
    packs, placed = pack_lengths(histogram, 100), Counter()
    for count, pattern in packs:
        assert sum(pattern) <= 100
        for size in pattern:
            placed[size] += count
    assert placed == histogram
    assert sum(count for count, _ in packs) == 15  # 7 full, 5 of 60 + 40, 2 of 40 + 40, and 33; the 1s fit beside them


def test_shards_are_near_equal_and_numbered_without_gaps(spark, scratch):
    texts = [*TEXTS, *TEXTS[8:] * 20]
    rows = assign_shards(frame(spark, texts), scratch, shards=4, slots=512).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size, places = Counter(), defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        size[r.shard] += r["size"]
        places[r.shard].append(r.slot)
    assert max(size.values()) - min(size.values()) < 0.001 * sum(size.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_a_later_map_moves_few_slots(spark, scratch):
    docs = frame(spark, TEXTS[8:] * 20)
    assign_shards(docs, scratch, shards=4, slots=512).count()
    before = read_map(spark, scratch, 1)
    assign_shards(docs.union(frame(spark, TEXTS[8:], 10_000)), scratch, shards=4, slots=512, version=2).count()
    after = read_map(spark, scratch, 2)
    assert sum(before[s] != after[s] for s in before) < 25
    grown = balance(dict.fromkeys(range(512), 10), 5, before, 512)
    assert 90 <= sum(before[s] != grown[s] for s in before) <= 140


def test_empty_tables(spark, scratch, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    assert assign_shards(none, scratch).count() == 0
    assert pack_documents(none, vocabulary).count() == 0
