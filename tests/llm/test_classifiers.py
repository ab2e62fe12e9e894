import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import quality, queries, sampling, toxicity
from cardrisk.llm.grams import word_grams


def made_up_texts(seed, rows):
    """Texts made up for the test: those of label 1 hold a made-up slur or clean prose."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 8))) for _ in range(300)]
    for i in range(rows):
        yield i, rng.choices(words, k=rng.randrange(3, 80)), i % 2


def check(spark, method, rows):
    data = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = method.train(data.where("doc_id % 3 != 0"))
    held = method.with_score(data.where("doc_id % 3 = 0"), model).collect()
    right = [(r.score >= 0.5) == (r.label == 1) for r in held]
    assert np.mean(right) > 0.95
    odd = [(1, None, "a"), (2, "", "b"), (3, " \n", "c"), (4, "ab " * 200_000, "d"), (5, "x", "e"), (5, "x", "e")]
    scored = method.with_score(spark.createDataFrame(odd, "doc_id long, text string, label string"), model).collect()
    assert len(scored) == len(odd) and all(0 <= r.score <= 1 for r in scored)
    assert scored[0].score == scored[1].score == scored[2].score
    empty = method.train(data.limit(0))
    assert len(method.with_score(data, empty).where("score is not null").collect()) == len(rows)


def test_toxicity_of_unseen_texts(spark):
    rows = [(i, " ".join(words + (["zzyzwick" + "ed" * (i % 3)] if y else [])), y) for i, words, y in made_up_texts(1, 900)]
    check(spark, toxicity, rows)


def test_quality_of_unseen_texts(spark):
    def text(i, words, good):
        if good:
            return " ".join(words)
        return " ".join([words[0]] * 9 + [words[1]] * 9) if i % 4 else "$$ ".join(words).upper()

    check(spark, quality, [(i, text(i, words, y), y) for i, words, y in made_up_texts(2, 900)])


def test_grams_are_those_within_a_word():
    bucket, owner = word_grams(pa.array(["ab", "é", "", "abcd", "ab"]), range(3, 5), 20)
    counts = np.bincount(owner, minlength=5).tolist()
    assert counts == [3, 1, 0, 7, 3]
    assert bucket[owner == 0].tolist() == bucket[owner == 4].tolist()


def test_the_sample_is_bounded_and_repeatable(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 5 > 0, 1).alias("toxic"))
    sample = sampling.fit_rows(docs, labels, "toxic", 100)
    assert sample.count() == 100
    assert sampling.fit_rows(docs, labels, "toxic", 10_000).count() == 4000


@pytest.mark.parametrize(
    ("scores", "label"), [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")]
)
def test_held_out_accuracy(spark, medium, scores, label):
    labels = queries.read(spark, medium, "labels")
    held = scores(spark, medium).where("held_out").join(labels, "doc_id")
    assert held.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.95
