"""Words of whole Arrow batches, as codes into the batch's distinct words.

Python tasks look at each distinct word of a batch once and then work on integer codes,
so their cost follows the vocabulary and not the text. Batches are cut by bytes, which
bounds the memory of a task whatever the length of single documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def cuts(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` in total size; a row beyond it is alone."""
    block = np.cumsum(sizes, dtype=np.int64) // limit
    bounds = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in zip(bounds, bounds[1:], strict=False) if b > a)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes."""
    return cuts(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), limit)


def by_slices(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Run an array function on slices of bounded text size and join the results."""

    def run(texts: pa.Array, *more: pa.Array) -> pa.Array:
        parts = [
            function(texts.slice(a, b - a), *(x.slice(a, b - a) for x in more))
            for a, b in slices(texts)
        ]
        return pa.concat_arrays(parts) if parts else function(texts, *more)

    return run


class WordTable:
    """``words`` are the distinct words, ``codes`` the text as indexes into them;
    document ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, lists: pa.Array):
        self.bounds = lists.offsets.to_numpy().astype(np.int64)
        encoded = lists.values.dictionary_encode()
        self.words: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy(zero_copy_only=False)
        empty = pc.index(self.words, "").as_py()
        if empty >= 0:  # from white space at the ends of a text
            filled = self.codes != empty
            self.codes = self.codes[filled]
            self.bounds = np.concatenate([[0], np.cumsum(filled)])[self.bounds]


def word_table(texts: pa.Array) -> WordTable:
    """Words between ASCII white space. A null text is empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    return WordTable(pc.ascii_split_whitespace(texts))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all ranges ``start .. start + length``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array as one array, and the bounds of its items."""
    words = words.cast(pa.large_binary())
    if words.offset:
        words = words.take(pa.array(np.arange(len(words))))
    bounds = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
    data = words.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds
