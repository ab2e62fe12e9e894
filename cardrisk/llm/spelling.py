"""Spelling variants: words one edit apart, grouped under their most frequent form.

Two words are near if one inserted, deleted or replaced character turns one into the
other. Their common beginning and their common end then reach the longer length less
one, so one of the two covers half of the shorter word. Words that share such a half are
laid out as padded matrices of code points, and blocks of these are compared densely. A
half that very many words share is split into blocks of ``BLOCK`` words, each pair of
which is a task's work of its own.

Words are runs of Latin letters; of capitals only A to Z are lowered. Null and empty
texts have no words, and repeated rows count each time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.words import cuts, ranges, slices, word_table
from cardrisk.session import cut_lineage, ship_package

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_CHARS = 6
LEAST_COUNT = 5
#: A near word is a word's form if it occurs at least so many times as often.
DOMINANCE = 5
BLOCK = 2048
ROWS_PER_TASK = 50_000
#: Cells of the matrices that are compared at once.
CELLS = 1 << 20


def word_counts(docs: DataFrame, text: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """``word, n`` for every word of at least ``least_chars`` characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                table = word_table(batch.column(0).slice(a, b - a))
                times = np.bincount(table.codes, minlength=len(table.words)).tolist()
                # The lower() of bytes leaves all but A to Z alone.
                parts = "\n".join(table.words.to_pylist()).encode().lower().decode().split("\n")
                counts: Counter[str] = Counter()
                for part, n in zip(parts, times, strict=False):
                    for word in WORD.findall(part):
                        if len(word) >= least_chars:
                            counts[word] += n
                yield pa.record_batch([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    ship_package(docs.sparkSession)
    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def padded(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the words, a row each: aligned left and right, and their lengths."""
    lengths = np.array([len(w) for w in words])
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    inside = np.arange(lengths.max(initial=0)) < lengths[:, None]
    left, right = np.zeros((2, *inside.shape), np.uint32)
    left[inside] = points
    right[inside[:, ::-1]] = points
    return left, right, lengths


def _equal_run(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns of each row are equal."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def single_edits(words: list[str], group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i, j`` of the words one edit apart within each group. Groups lie together."""
    place = np.arange(len(words))
    last = np.flatnonzero(np.diff(group, append=group[-1:] + 1))
    partners = last[np.searchsorted(last, place)] - place
    lengths = np.array([len(w) for w in words])
    found = [np.zeros((2, 0), np.int64)]
    for a, b in cuts(partners * lengths, CELLS):
        i, j = np.repeat(place[a:b], partners[a:b]), ranges(place[a:b] + 1, partners[a:b])
        if not len(i):
            continue
        left, right, size = padded(words[a : j.max() + 1])
        x, y = i - a, j - a
        shorter, longer = np.minimum(size[x], size[y]), np.maximum(size[x], size[y])
        common = np.minimum(_equal_run(left[x], left[y]), shorter)
        common += np.minimum(_equal_run(right[x, ::-1], right[y, ::-1]), shorter)
        near = (common >= longer - 1) & (longer - shorter <= 1)
        found.append(np.stack([i[near], j[near]]))
    return tuple(np.concatenate(found, axis=1))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, n`` for all pairs of the distinct ``words (word, n)`` one edit apart,
    in both directions; ``n`` is that of the near word."""
    # A pair meets at the length of its shorter word.
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    halves = F.explode(F.expr("map(0, left(word, size div 2), 1, right(word, size div 2))")).alias("side", "half")
    key = ["size", "side", "half"]
    members = words.select("word", "n", shorter).select("*", halves)
    crowds = members.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1")
    members = members.join(crowds, key).withColumn("blocks", F.ceil(F.col("members") / BLOCK))
    members = members.withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    others = F.expr("filter(sequence(0, blocks - 1), other -> other != block or blocks = 1)")
    tiles = members.withColumn("other", F.explode(others))
    tile = F.xxhash64(*key, F.least("block", "other"), F.greatest("block", "other"))
    tiles = cut_lineage(tiles.select("word", "n", "size", tile.alias("tile")))
    tasks = tiles.count() // ROWS_PER_TASK + 1

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "ascending"), ("tile", "ascending")])
        i, j = single_edits(rows["word"].to_pylist(), rows["tile"].to_numpy())
        one, other = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
        near = rows.take(other)
        return pa.table([rows["word"].take(one), near["word"], near["n"]], ["word", "near", "n"])

    dealt = tiles.withColumn("task", F.pmod("tile", F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(compare, "word string, near string, n long").distinct()


def _with_roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each ``word, form``: the last form that forms lead to. Each form
    is ``DOMINANCE`` times as frequent as the one before, so five doublings of the steps
    reach beyond any count that a long can hold."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(5):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def variant_groups(
    docs: DataFrame, text: str = "text", least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT
) -> DataFrame:
    """Every word of at least ``least_chars`` characters and ``least_count`` occurrences:
    ``word, form, root, n, n_near, form_n``.

    The form is the most frequent near word, of equally frequent ones the first in
    code-point order, if it is ``DOMINANCE`` times as frequent as the word. The root is
    the form's form and so on; a word without form is its own root.
    """
    words = cut_lineage(word_counts(docs, text, least_chars).where(F.col("n") >= least_count))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best")
    )
    joined = words.join(near, "word", "left").withColumn("form_n", -F.col("best.n"))
    follows = F.col("form_n") >= F.col("n") * DOMINANCE
    named = joined.select(
        "word",
        F.when(follows, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, F.col("form_n")).alias("form_n"),
    )
    named = cut_lineage(named)
    rooted = named.join(_with_roots(named.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
