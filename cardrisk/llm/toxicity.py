"""Toxicity of whole texts, by a linear classifier over character n-grams.

A feature is the presence of an n-gram, scaled by its naive Bayes log-count ratio: how
much more often toxic texts hold it than others. Logistic regression then weighs the
scaled features. N-grams that few toxic texts hold, or that tell little either way, are left
out, so that a long text doesn't collect chance evidence.

Null and empty texts have no features and get the score of the intercept alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.grams import document_grams
from cardrisk.llm.words import by_slices, slices, word_table
from cardrisk.session import ship_package

SIZES = range(5, 10)
BITS = 22
#: At most so many labelled rows are fitted.
FIT_ROWS = 10_000
MIN_ROWS = 5
MIN_RATIO = 1.0


@dataclass
class ToxicityModel:
    """``weights`` of the n-gram ``buckets``, each times its log-count ratio."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def table(self) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.buckets] = self.weights
        return table

    def scores(self, texts: pa.Array) -> np.ndarray:
        document, bucket = document_grams(word_table(texts), SIZES, BITS, self.table != 0)
        margin = np.bincount(document, self.table[bucket], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(margin + self.intercept, -50, 50)))


def _with_buckets(sample: DataFrame, kept: np.ndarray) -> DataFrame:
    """``label, buckets`` with those of the kept n-gram buckets that each text has."""
    shared = sample.sparkSession.sparkContext.broadcast(kept)

    @by_slices
    def buckets(texts: pa.Array) -> pa.Array:
        mask = np.zeros(1 << BITS, bool)
        mask[shared.value] = True
        document, bucket = document_grams(word_table(texts), SIZES, BITS, mask)
        bounds = np.searchsorted(document, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(bucket.astype(np.int32)))

    def run(texts: pa.Array) -> pa.Array:
        return buckets(texts)

    return sample.select("label", F.arrow_udf(run, "array<int>")("text").alias("buckets"))


def _candidates(sample: DataFrame) -> np.ndarray:
    """N-grams of at least ``MIN_ROWS`` toxic rows that look telling beside as many clean
    rows. Most n-grams are left out here, which keeps the rest of the fit small."""

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in slices(batch.column(1)):
                document, bucket = document_grams(word_table(batch.column(1).slice(a, b - a)), SIZES, BITS)
                yield pa.record_batch({"toxic": labels[a:b][document], "bucket": bucket})

    toxic = F.col("label") == 1
    toxic_rows, clean_rows = sample.agg(F.count_if(toxic), F.count_if(~toxic)).first()
    some = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (1 << 20) * toxic_rows / max(clean_rows, 1)
    rows = sample.where(toxic | some).select(toxic.cast("long"), "text")
    counts = rows.mapInArrow(present, "toxic long, bucket long").groupBy("bucket")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows")).where(F.col("toxic") >= MIN_ROWS)
    ratio = F.abs(F.log((F.col("toxic") + 1) / (F.col("rows") - F.col("toxic") + 1)))
    return counts.where(ratio > 0.7 * MIN_RATIO).select("bucket").toArrow()["bucket"].to_numpy()


def train(sample: DataFrame, rounds: int = 100, penalty: float = 1e-3) -> ToxicityModel:
    """Fit ``text, label`` rows, label 1 for toxic. The sample must be bounded: the
    n-grams that several toxic rows have pass through the driver."""
    ship_package(sample.sparkSession)
    rows = _with_buckets(sample, _candidates(sample)).toArrow()
    lists, labels = rows["buckets"].combine_chunks(), rows["label"].to_numpy() > 0
    row = np.repeat(np.arange(len(labels), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    buckets, feature = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    toxic, clean = (np.bincount(feature[labels[row] == side], minlength=len(buckets)) for side in (True, False))
    ratio = np.log((toxic + 1) / (labels.sum() + 2)) - np.log((clean + 1) / ((~labels).sum() + 2))

    telling = np.abs(ratio) > MIN_RATIO
    row, feature = row[telling[feature]], (np.cumsum(telling) - 1)[feature[telling[feature]]]
    buckets, ratio = buckets[telling], ratio[telling]
    value, weights, intercept = ratio[feature], np.zeros(len(buckets)), 0.0
    steps, intercept_steps = np.full(len(buckets), 1e-8), 1e-8
    for _ in range(rounds):
        margin = intercept + np.bincount(row, weights[feature] * value, minlength=len(labels))
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels) / max(len(labels), 1)
        slope = np.bincount(feature, error[row] * value, minlength=len(buckets)) + penalty * weights
        steps += slope**2
        intercept_steps += error.sum() ** 2
        weights -= 0.1 * slope / np.sqrt(steps)
        intercept -= 0.1 * error.sum() / np.sqrt(intercept_steps)
    return ToxicityModel(buckets, weights * ratio, float(intercept))


def with_score(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @by_slices
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    def run(texts: pa.Array) -> pa.Array:
        return score_texts(texts)

    return docs.withColumn(score, F.arrow_udf(run, "double")(F.col(text)))
