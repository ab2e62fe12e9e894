"""Hard negatives: for an anchor and a row of the same label, the most similar rows of
other labels that are about as similar as that row.

Rows and anchors are compared in blocks, and only what can still reach the result leaves
a block. The scores are then shuffled once, keyed by anchor and ordered by descending
score and id within each partition. A pass over this order opens a window at each
positive and gives the negatives that follow to all windows still open, so it holds a few
positives at a time and never the rows of an anchor.

Rows with a null id, label or vector, or with a null or non-finite component, take no
part. Equal scores are ordered by id, repeated rows count once, and shorter vectors count
as filled up with zeros. Scores are whole numbers, so they order alike on every machine;
their size must stay below 2^46.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.words import ranges
from cardrisk.session import cut_lineage, ship_package

POSITIVES = 5
NEGATIVES = 5
#: A negative has at least this share of the positive's score, in percent.
LEAST_PERCENT = 80
#: A component counts in steps of one part in so many.
STEPS = 256
ROWS_PER_BLOCK = 1 << 15
ANCHORS_PER_BLOCK = 1 << 10
#: Scores that a task holds at once.
SCORES = 1 << 21


def usable(rows: DataFrame, row_id: str, vector: str, label: str) -> DataFrame:
    """``id, label, vector`` in whole steps, of the rows that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    kept = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    return kept.select(F.col(row_id).alias("id"), F.col(label).alias("label"), steps.alias("vector")).dropDuplicates(["id"])


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    result = np.zeros((len(lists), width))
    result[np.repeat(np.arange(len(lists)), lengths), ranges(np.zeros_like(lengths), lengths)] = lists.flatten().to_numpy()
    return result


def _first(scores: np.ndarray, fits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``most`` highest fitting scores of each row, where equal
    scores rank by column."""
    size = scores.shape[1]
    keys = np.where(fits, scores.astype(np.int64) * size - np.arange(size), np.iinfo(np.int64).min)
    best = np.argpartition(keys, -most, axis=1)[:, -most:] if size > most else np.tile(np.arange(size), (len(keys), 1))
    row = np.repeat(np.arange(len(keys)), best.shape[1])
    kept = fits[row, best.ravel()]
    return row[kept], best.ravel()[kept]


def _compared(anchors: DataFrame, rows: DataFrame, choose: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``anchor, id, score`` of the pairs that ``choose`` takes from each pair of blocks.
    It is called with scores, whether labels are equal, whether ids differ, and the bounds
    of the anchors' windows."""
    kind = rows.schema["id"].dataType.simpleString()
    row_blocks, anchor_blocks = rows.count() // ROWS_PER_BLOCK + 1, anchors.count() // ANCHORS_PER_BLOCK + 1

    def dealt(side: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1])
        return side.toDF(*side.columns).select("*", F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias(names[0]), every)

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("id")
        found = []
        if len(some) and len(others):
            width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy().max() for t in (some, others)), 1)
            right = _matrix(others["vector"], width).T
            labels, ids = others["label"].to_numpy(), others["id"].to_numpy()
            step = max(SCORES // len(others), 1)
            for start in range(0, len(some), step):
                part = some.slice(start, step)
                scores = _matrix(part["vector"], width) @ right
                same = part["label"].to_numpy()[:, None] == labels
                own = part["id"].to_numpy()[:, None] == ids
                row, column = choose(scores, same, ~own, part["windows"].to_pylist())
                found.append((part["id"].to_numpy()[row], ids[column], scores[row, column].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (others["id"].type, others["id"].type, pa.int64()), strict=True)],
                        ["anchor", "id", "score"])

    cell = ["row_block", "anchor_block"]
    left = dealt(anchors, anchor_blocks, row_blocks, ("anchor_block", "row_block")).groupBy(*cell)
    right = dealt(rows, row_blocks, anchor_blocks, ("row_block", "anchor_block")).groupBy(*cell)
    return left.cogroup(right).applyInArrow(compare, f"anchor {kind}, id {kind}, score long")


def _positives(scores, same, other, windows):
    return _first(scores, same & other, POSITIVES)


def _negatives(scores, same, other, windows):
    """For each positive the first rows of its window."""
    bounds = np.full((len(windows), POSITIVES), np.nan)
    for row, positives in enumerate(windows):
        bounds[row, : len(positives)] = positives
    pairs = [np.zeros(0, np.int64)]
    for positive in bounds.T[:, :, None]:
        fits = ~same & (LEAST_PERCENT * positive <= 100 * scores) & (scores <= positive)
        row, column = _first(scores, fits, NEGATIVES)
        pairs.append(row * scores.shape[1] + column)
    return np.divmod(np.unique(np.concatenate(pairs)), scores.shape[1])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads ``anchor, score, negative, id`` in this order, scores falling."""
    anchor, windows = None, []
    for batch in batches:
        found = []
        for at, score, negative, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != anchor:
                anchor, windows = at, []
            if not negative:
                windows.append([row, score, 0])
                continue
            windows = [w for w in windows if w[2] < NEGATIVES and LEAST_PERCENT * w[1] <= 100 * score]
            for window in windows:
                window[2] += 1
                found.append((anchor, window[0], window[2], row, window[1], score))
        kinds = [batch.schema.field(i).type for i in (0, 3)]
        types = [kinds[0], kinds[1], pa.int32(), kinds[1], pa.int64(), pa.int64()]
        columns = list(zip(*found, strict=True)) or [[]] * 6
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def hard_negatives(
    rows: DataFrame, anchors: Column, row_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on ``row_id``. Scores are inner products. The positives of an
    anchor are the ``POSITIVES`` rows of its label with the highest scores; each gets up to
    ``NEGATIVES`` rows of other labels that score no more than it and at least
    ``LEAST_PERCENT`` of it, the highest first.
    """
    ship_package(rows.sparkSession)
    known = cut_lineage(usable(rows, row_id, vector, label))
    chosen = known.withColumnRenamed("id", row_id).where(anchors).withColumnRenamed(row_id, "id")
    no_windows = F.array().cast("array<long>").alias("windows")
    found = _compared(chosen.select("*", no_windows), known, _positives)
    rank = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    positives = cut_lineage(found.withColumn("rank", rank).where(F.col("rank") <= POSITIVES).drop("rank"))
    windows = positives.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("windows"))
    negatives = _compared(chosen.join(windows, "id"), known, _negatives)
    pairs = positives.withColumn("negative", F.lit(False)).union(negatives.withColumn("negative", F.lit(True)))
    # Positives stand before negatives of the same score, whose windows they open.
    order = ["anchor", F.desc("score"), "negative", "id"]
    ordered = pairs.repartition("anchor").sortWithinPartitions(*order).select("anchor", "score", "negative", "id")
    kind = known.schema["id"].dataType.simpleString()
    columns = f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long"
    return ordered.mapInArrow(_windows, columns)
