"""Quality of whole texts, by supervised subword embeddings.

Each word, pair of neighbouring words and character n-gram hashes to a learned vector. A
document is the average of its vectors, and a softmax over two outputs says how likely
it is of good quality. Vectors and outputs are trained together by stochastic gradient
descent. A word that repeats the one before it becomes a mark of its own, so that
repetition is seen whatever the word.

Null and empty texts have no vectors and get the score of the output bias alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.grams import SPREAD, mixed, word_grams
from cardrisk.llm.words import WordTable, by_slices, ranges, word_table
from cardrisk.session import ship_package

SIZES = range(3, 5)
BITS = 18
DIMENSIONS = 8
#: At most so many labelled rows are fitted.
FIT_ROWS = 6_000
REPEAT = np.uint64(1)


class DocumentFeatures:
    """Buckets of a batch: those of each distinct word (its own and its n-grams), and
    those of each pair of neighbouring words."""

    def __init__(self, table: WordTable):
        words = table.words
        own, owner = word_grams(words, SIZES, BITS)
        whole = np.zeros(len(words), np.uint64)
        np.add.at(whole, owner, own.astype(np.uint64) * SPREAD + SPREAD)
        self.document = np.repeat(np.arange(len(table.bounds) - 1), np.diff(table.bounds))
        codes = table.codes
        again = np.zeros(len(codes), bool)
        again[1:] = (codes[1:] == codes[:-1]) & (self.document[1:] == self.document[:-1])
        # A repeated word is word number len(words), with one bucket and no n-grams.
        self.codes = np.where(again, len(words), codes)
        hashes = np.append(whole, REPEAT)
        buckets = np.concatenate([own, mixed(hashes, BITS)])
        owner = np.concatenate([owner, np.arange(len(hashes))])
        order = np.argsort(owner, kind="stable")
        self.buckets, self.lengths = buckets[order], np.bincount(owner, minlength=len(hashes))
        self.starts = np.cumsum(self.lengths) - self.lengths
        text = hashes[self.codes]
        self.pairs = mixed(text[1:] * SPREAD + text[:-1], BITS)
        self.pair_document = np.where(self.document[1:] == self.document[:-1], self.document[1:], -1)

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        """Document and bucket of every feature, as often as it occurs."""
        lengths = self.lengths[self.codes]
        inside = self.pair_document >= 0
        document = np.concatenate([np.repeat(self.document, lengths), self.pair_document[inside]])
        return document, np.concatenate([self.buckets[ranges(self.starts[self.codes], lengths)], self.pairs[inside]])

    def means(self, values: np.ndarray, documents: int) -> np.ndarray:
        """The average of a value of each bucket over the features of each document."""
        per_word = np.add.reduceat(values[self.buckets], self.starts)
        inside = self.pair_document >= 0
        total = np.bincount(self.document, per_word[self.codes], minlength=documents)
        total += np.bincount(self.pair_document[inside], values[self.pairs[inside]], minlength=documents)
        count = np.bincount(self.document, self.lengths[self.codes], minlength=documents)
        count += np.bincount(self.pair_document[inside], minlength=documents)
        return total / np.maximum(count, 1)


@dataclass
class QualityModel:
    """The vectors, each already multiplied by the difference of the two outputs: the
    softmax of an average needs no more."""

    evidence: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        table = word_table(texts)
        margin = np.zeros(len(texts))
        if len(table.codes):
            margin = DocumentFeatures(table).means(self.evidence, len(texts))
        return 1 / (1 + np.exp(-np.clip(margin + self.bias, -50, 50)))


def _features(sample: DataFrame) -> pa.Table:
    """``label``, and each row's buckets with their shares, computed by the executors."""
    kind = pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])

    @by_slices
    def features(texts: pa.Array) -> pa.Array:
        table = word_table(texts)
        if not len(table.codes):
            return pa.array([{"buckets": [], "shares": []}] * len(texts), kind)
        document, bucket = DocumentFeatures(table).all()
        pairs, times = np.unique(document << BITS | bucket, return_counts=True)
        document, bucket = pairs >> BITS, pairs & ((1 << BITS) - 1)
        shares = times / np.bincount(document, times)[document]
        bounds = pa.array(np.searchsorted(document, np.arange(len(texts) + 1)).astype(np.int32))
        columns = [bucket.astype(np.int32), shares.astype(np.float32)]
        lists = [pa.ListArray.from_arrays(bounds, pa.array(column)) for column in columns]
        return pa.StructArray.from_arrays(lists, fields=list(kind))

    def run(texts: pa.Array) -> pa.Array:
        return features(texts)

    found = F.arrow_udf(run, "buckets array<int>, shares array<float>")("text")
    return sample.select("label", found.alias("f")).select("label", "f.*").toArrow()


def train(sample: DataFrame, steps: int = 1000, rate: float = 2.0, batch: int = 32, seed: int = 7) -> QualityModel:
    """Fit ``text, label`` rows, label 1 for good quality. The sample must be bounded:
    its features pass through the driver."""
    ship_package(sample.sparkSession)
    rows = _features(sample)
    labels = (rows["label"].to_numpy() > 0).astype(int)
    lists = rows["buckets"].combine_chunks()
    buckets, bounds = lists.flatten().to_numpy(), lists.offsets.to_numpy().astype(np.int64)
    shares = rows["shares"].combine_chunks().flatten().to_numpy()
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    outputs, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    order = np.zeros(0, np.int64)
    for step in range(steps if len(labels) else 0):
        if not len(order):
            order = rng.permutation(len(labels))
        chosen, order = order[:batch], order[batch:]
        lengths = np.diff(bounds)[chosen]
        at = ranges(bounds[chosen], lengths)
        row, bucket, share = np.repeat(np.arange(len(chosen)), lengths), buckets[at], shares[at]
        parts = vectors[bucket] * share[:, None]
        means = np.stack([np.bincount(row, part, minlength=len(chosen)) for part in parts.T], 1)
        logits = means @ outputs + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = odds / odds.sum(1, keepdims=True) - np.eye(2)[labels[chosen]]
        pace = rate * (1 - step / steps)
        toward = (error @ outputs.T).astype(np.float32)
        outputs -= (pace / batch * (means.T @ error)).astype(np.float32)
        bias -= (pace / batch * error.sum(0)).astype(np.float32)
        np.subtract.at(vectors, bucket, pace * share[:, None] * toward[row])
    return QualityModel((vectors @ (outputs[:, 1] - outputs[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def with_score(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is of good quality."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @by_slices
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    def run(texts: pa.Array) -> pa.Array:
        return score_texts(texts)

    return docs.withColumn(score, F.arrow_udf(run, "double")(F.col(text)))
