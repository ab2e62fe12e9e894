"""Benchmark passages in training documents, by multi-pattern search over words.

The patterns are the windows of ``window`` consecutive words of each benchmark item; an
item with fewer words is one pattern. Documents are searched as Wu and Manber search
characters, with words for symbols: a table of word pairs tells how far the search may
jump, since most pairs occur in no pattern; where it can't jump, the last words select a
bucket of patterns, and only a direct comparison counts as an occurrence.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
in lower case. Null texts have no words. Repeated items count once; an item without id
marks words but can't be listed.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.shared_files import share_file
from cardrisk.llm.words import slices
from cardrisk.session import ship_package

WINDOW = 10
#: Words of benchmark text whose search tables a task holds at once.
BLOCK_WORDS = 200_000
SUFFIX = 4
FOUND = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"
_SYMBOLS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def text_words(text: bytes) -> list[bytes]:
    return text.lower().translate(_SYMBOLS).split()


class PassageSearch:
    """Search tables for patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.pair = length, min(2, length)
        self.jumps: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, items in patterns.items():
            self.buckets[pattern[-SUFFIX:]].append((list(pattern), items))
            for end in range(self.pair, length + 1):
                block, left = pattern[end - self.pair : end], length - end
                self.jumps[block] = min(left, self.jumps.get(block, length))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        length, pair, jumps = self.length, self.pair, self.jumps
        furthest, end, total = length - pair + 1, length, len(words)
        suffix = min(SUFFIX, length)
        while end <= total:
            jump = jumps.get(tuple(words[end - pair : end]), furthest)
            if jump:
                end += jump
                continue
            for pattern, items in self.buckets.get(tuple(words[end - suffix : end]), ()):
                if words[end - length : end] == pattern:
                    yield end - length, end, items
            end += 1


def searches(items: list[tuple[str | None, bytes]], window: int) -> list[PassageSearch]:
    """One set of tables for each pattern length that occurs."""
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = text_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            patterns[length][tuple(words[start : start + length])].update({item} - {None})
    return [PassageSearch(found, length) for length, found in patterns.items()]


@lru_cache(1)
def _searches(block: str, window: int) -> list[PassageSearch]:
    with open(SparkFiles.get(block), "rb") as file:
        return searches(pickle.load(file), window)


def share_blocks(benchmark: DataFrame, item: str, text: str) -> list[str]:
    """Give the benchmark to the executors in files of bounded size. The driver and
    each task hold one of them at a time, whatever the size of the benchmark."""
    filled = benchmark.where(F.col(text).isNotNull())
    rows = filled.select(F.col(item).cast("string"), F.encode(F.col(text), "UTF-8"))
    spark, names, block, size = benchmark.sparkSession, [], [], 0

    def close() -> None:
        names.append(share_file(spark, lambda file: pickle.dump(block, file)))

    for name, content in rows.toLocalIterator():
        block.append((name, bytes(content)))
        size += len(text_words(block[-1][1]))
        if size >= BLOCK_WORDS:
            close()
            block, size = [], 0
    if block:
        close()
    return names


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of word ranges as ordered ranges that don't touch."""
    union: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if union and start <= union[-1][1]:
            union[-1] = (union[-1][0], max(end, union[-1][1]))
        else:
            union.append((start, end))
    return union


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text: str = "text",
    item: str = "item_id",
    found: str = "found",
) -> DataFrame:
    """``docs`` with a struct ``found``: the number of words, the word ranges that
    benchmark passages cover, and the ids of their items."""
    ship_package(docs.sparkSession)
    blocks = share_blocks(benchmark, item, text)
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ("items", pa.list_(pa.string())),
        ]
    )

    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for a, b in slices(texts):
            documents = [text_words(t or b"") for t in texts.slice(a, b - a).cast(pa.binary()).to_pylist()]
            spans, items = [[] for _ in documents], [set() for _ in documents]
            for block in blocks:
                for tables in _searches(block, window):
                    for i, words in enumerate(documents):
                        for start, end, names in tables.occurrences(words):
                            spans[i].append((start, end))
                            items[i] |= names
            rows += [
                {
                    "n_words": len(words),
                    "spans": [{"start": s, "end": e} for s, e in merged(spans[i])],
                    "items": sorted(items[i]),
                }
                for i, words in enumerate(documents)
            ]
        return pa.array(rows, kind)

    return docs.withColumn(found, F.arrow_udf(search, FOUND)(F.col(text)))
