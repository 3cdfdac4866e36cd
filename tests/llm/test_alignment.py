"""Token alignment against a plain comparison of all byte ranges."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakescope.llm.token_alignment import align, align_tokens

from .corpus import frame, odd_texts, prose


@given(st.integers(0, 10_000), st.integers(1, 300), st.floats(0, 1), st.floats(0, 1))
@settings(max_examples=300, deadline=None)
def test_links_are_all_overlaps(seed, n, keep_a, keep_b):
    rng = random.Random(seed)
    a, b = ([i for i in range(1, n) if rng.random() < keep] + [n] for keep in (keep_a, keep_b))
    if seed % 3 == 0:  # a long stretch in which both are cut alike
        a, b = ([*ends, *range(n + 1, n + 200)] for ends in (a, b))
    spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
    overlaps = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
    assert list(zip(*(side.tolist() for side in align(a, b)), strict=True)) == overlaps


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [i for i in range(256) if i not in shown]
    return {chr(i): i for i in shown} | {chr(256 + k): i for k, i in enumerate(hidden)}


def expected(texts: list[str | None], folder: str) -> dict[int, tuple]:
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, linked, found = byte_letters(), {}, {}
    for doc, text in enumerate(texts):
        first = a.encode(" " + (text or ""), add_special_tokens=False).ids
        second = b.encode(text or "")
        raw_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in first]
        raw_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in second]
        if not text or not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            linked[doc], found[doc] = [], ("", 0, 0, 0)
            continue
        ends = [list(accumulate(map(len, raw))) for raw in (raw_a, raw_b)]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = defaultdict(lambda: ([], []))
        for side, ids in enumerate((first, second)):
            for end, token in zip(ends[side], ids, strict=True):
                groups[next(c for c in common if c >= end)][side].append(token)
        linked[doc] = [(first[i], second[j]) for i, j in zip(*align(*ends), strict=True)]
        written = ";".join("|".join(",".join(map(str, side)) for side in groups[c]) for c in common)
        found[doc] = (written, len(first), len(second), len(common))
    count = Counter(pair for pairs in linked.values() for pair in pairs)
    most = Counter()
    for (_, piece), n in count.items():
        most[piece] = max(most[piece], n)
    return {
        doc: (*found[doc], len(pairs), sum(count[p] == most[p[1]] for p in pairs), sum(count[p] for p in pairs)) for doc, pairs in linked.items()
    }


def test_documents_are_aligned(spark):
    folder = os.environ["TOKENIZER_DIR"]
    odd = [t for t in odd_texts() if not t or len(t) < 1000]
    texts = [*odd, "a▁b", "<|endoftext|> <s> 12 😀", "dé́jà vu 　 \t", "same text", "same text", *(" ".join(prose(i, 30)) for i in range(20))]
    rows = align_tokens(frame(spark, texts).repartition(3), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(texts, folder)
    assert len(rows) == len(texts)
    long = align_tokens(frame(spark, odd_texts()[4:6]), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").collect()
    assert all(r.n_groups > 100 for r in long)
    assert align_tokens(frame(spark, []), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").count() == 0
