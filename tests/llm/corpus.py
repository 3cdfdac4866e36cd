"""Small made-up corpora for the tests, odd rows included."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, id string, node int, key int"


def words(text: str | None, fold_case: bool = False) -> list[str]:
    text = text or ""
    if fold_case:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall("[^\x20\x09-\x0d]+", text)


def prose(seed: int, n: int, vocabulary: int = 2000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{int(vocabulary * rng.random() ** 2)}é"[: rng.choice([4, 9])] for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, white space only, one word, no white space, very long, non-breaking spaces, control characters."""
    return [None, "", " \t\r\n\x0b\x0c ", "word", "x" * 70_000, " ".join(prose(1, 9000)), "a b c d e f", "a\x00b \x1f c d"]


def frame(spark, texts: list[str | None], first: int = 0):
    """A documents table whose other columns have names that operators use inside."""
    rows = [(i, text, "x", None, 7) for i, text in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)
