"""Hashed character n-grams of words, for whole batches at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardrisk.llm.words import WordTable, ranges

#: An odd multiplier with well-spread bits, 2^64 divided by the golden ratio.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray, bits: int) -> np.ndarray:
    """The upper ``bits`` of each value times the multiplier: a bucket number."""
    return ((values ^ values >> np.uint64(32)) * SPREAD >> np.uint64(64 - bits)).astype(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order. Sorting beats hashing on batches of this size."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def word_grams(
    words: pa.Array, sizes: range, bits: int, kept: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word and the word they belong to, in word order.
    A space before and after the word counts as a character of it. ``kept`` marks the
    buckets of interest."""
    text = f" {' '.join(words.to_pylist())} "
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    space = points == 32
    before = np.cumsum(space)
    rolling = points.copy()
    buckets, owners = [], []
    for size in range(2, sizes.stop):
        rolling = rolling[:-1] * SPREAD + points[size - 1 :]
        if size in sizes:
            inside = before[size - 2 : len(points) - 1] == before[: len(rolling)]
            inside &= ~(space[: len(rolling)] & space[size - 1 :] & (size == 2))
            at = np.flatnonzero(inside)
            bucket = mixed(rolling[at] + np.uint64(size), bits)
            if kept is not None:
                wanted = kept[bucket]
                at, bucket = at[wanted], bucket[wanted]
            buckets.append(bucket)
            owners.append(before[at] - 1)
    bucket, owner = np.concatenate(buckets), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return bucket[order], owner[order]


def document_grams(
    table: WordTable, sizes: range, bits: int, kept: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The different n-gram buckets of each document: document numbers and buckets."""
    bucket, owner = word_grams(pc.utf8_lower(table.words), sizes, bits, kept)
    lengths = np.bincount(owner, minlength=len(table.words))
    starts = np.cumsum(lengths) - lengths
    document = np.repeat(np.arange(len(table.bounds) - 1), np.diff(table.bounds))
    codes = table.codes
    some = lengths[codes] > 0
    pairs = distinct(document[some] * len(table.words) + codes[some])
    document, codes = pairs // max(len(table.words), 1), pairs % max(len(table.words), 1)
    pairs = np.repeat(document, lengths[codes]) << bits | bucket[ranges(starts[codes], lengths[codes])]
    pairs = distinct(pairs)
    return pairs >> bits, pairs & ((1 << bits) - 1)
