"""Search for benchmark items inside documents, allowing for edits.

An item may appear with some words changed, added or left out. Pigeonhole: cut
into one piece more than the errors allowed, at least one piece must stand in
the document unchanged. All pieces of all items are looked for at once; around
each hit, Myers' bit-parallel algorithm measures the edit distance in words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyarrow import fs
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakescope.llm.components import saved
from lakescope.llm.words import pieces
from lakescope.session import new_run_dir

#: Errors allowed for each word of an item. Items of up to six words must then stand in the document unchanged.
ERROR_RATE = 0.15
#: Bytes of item text that are searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20

#: Letters and signs of scripts that put no spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = (
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e50-\u0e59\u0e81-\u0edf\u1000-\u1049\u1050-\u109f\u1780-\u17d3\u17e0-\u17e9"
    "\u3005-\u3007\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W_{_UNSPACED}]+")


def normal_words(text: str | None) -> list[str]:
    """Lower-case words without punctuation; in scripts without spaces, every character is one."""
    return _WORD.findall((text or "").lower())


def budget(n_words: int, error_rate: float = ERROR_RATE) -> int:
    """Word edits allowed for an item."""
    return int(n_words * error_rate)


def best_match(item: list[str], words: list[str]) -> tuple[int, int]:
    """The least edit distance of the item to any run of the words, and where the first such run ends.

    Myers' algorithm: bit i of the two masks says whether the distance rises or
    falls by one from item word i - 1 to i, so one text word takes a few
    operations on whole integers.
    """
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, distance = full, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match = places.get(word, 0)
        diagonal = (((match & rises) + rises) ^ rises) | match | falls
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


class Items:
    """Items ready to be searched for: an automaton of their pieces."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, self.automaton = [], ahocorasick.Automaton()
        found = defaultdict(list)
        for id, text in items:
            words = normal_words(text)
            if not words:
                continue
            errors = budget(len(words), error_rate)
            for k in range(errors + 1):
                a, b = (len(words) * x // (errors + 1) for x in (k, k + 1))
                found[f" {' '.join(words[a:b])} "].append((len(self.items), a))
            self.items.append((id, words, errors))
        for piece, places in found.items():
            self.automaton.add_word(piece, (piece.count(" "), places))
        if found:
            self.automaton.make_automaton()

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, distance, first word, word count) of each item that the text holds, at its best place."""
        if not text or not self.items:
            return []
        words, regions = None, defaultdict(set)
        line = f" {' '.join(normal_words(text))} "
        spaces = upto = 0
        for end, (size, places) in self.automaton.iter(line):
            spaces, upto = spaces + line.count(" ", upto, end + 1), end + 1
            at = spaces - size
            for item, offset in places:
                regions[item].add(at - offset)
        found = []
        for item, starts in regions.items():
            id, own, errors = self.items[item]
            words = words or line.split()
            best, upto = None, -1
            for start in sorted(starts):
                if start <= upto:
                    continue
                if best and not best[0]:
                    break
                low = max(0, start - errors)
                upto = start + errors  # other hits this near lie in the same stretch
                distance, end = best_match(own, words[low : upto + len(own) + errors])
                if distance <= errors and (best is None or distance < best[0]):
                    first = low + end - best_match(own[::-1], words[low : low + end][::-1])[1]
                    best = (distance, first, low + end - first)
            if best:
                found.append((id, *best))
        return found


def _search(folder: str, error_rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        block = dataset(path, pa.schema([("item", pa.int64()), ("text", pa.string())]), "parquet", files).to_table()
        items = Items(list(zip(*(c.to_pylist() for c in block.columns), strict=True)), error_rate)
        for batch in pieces(batches, "text"):
            ids, texts = batch.column("id"), batch.column("text")
            found = [(i, *hit) for i in range(batch.num_rows) for hit in items.search(texts[i].as_py())]
            row, *columns = zip(*found, strict=True) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                ["id", "item_id", "distance", "first_word", "n_words"],
            )

    return run


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Every benchmark item that a document holds, whole, with at most ``error_rate`` word edits per word.

    Words are compared in lower case and without punctuation. Returns one row
    per document and item: ``id``, ``item_id``, ``distance`` (word edits at the
    best place), ``first_word`` and ``n_words`` (the place, counted in such
    words). Documents without a match give no row. Items that are null or have
    no words are not looked for, and null texts hold nothing. An item of up to six
    words must be there unchanged. Rows that repeat an id are searched each by itself. Other columns are ignored.

    The items are written to the shared checkpoint folder in blocks of about
    ``block_bytes``. Each is read by the workers in one pass over the documents,
    which are never shuffled.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).dropna()
    items = saved(items.withColumn("number", F.monotonically_increasing_id()))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, folder = size // block_bytes + 1, new_run_dir(spark, "items")
    folder = folder if ":" in folder else f"file://{folder}"
    items = items.withColumn("block", F.pmod(F.xxhash64("number"), F.lit(blocks))).drop("number")
    found = None
    for block in range(blocks):
        items.where(F.col("block") == block).select("item", "text").write.parquet(f"{folder}/{block}")
        part = docs.mapInArrow(_search(f"{folder}/{block}", error_rate), "id long, item_id long, distance long, first_word long, n_words long")
        found = part if found is None else found.union(part)
    return found.withColumnRenamed("id", id)
