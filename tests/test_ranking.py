"""Exact ranks, running totals and the area under the ROC curve, against brute force."""

import random
import time

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import encoding, training


@pytest.fixture(params=["true", "false"])
def exchange_reuse(spark, request):
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_ranks_are_complete_whether_or_not_shuffles_are_reused(spark, exchange_reuse):
    rows = spark.range(0, 300_000, 1, 8).select(F.lit("x").alias("g"), (F.col("id") * 7919 % 300_007).alias("v"))
    ranked = encoding.global_rank(rows, "g", [F.asc("v")], "rank")
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (300_000, 0, 299_999)


def test_auc_counts_pairs_also_for_saturated_scores(spark):
    rng = random.Random(3)
    rows = []
    for group in ("a", "b"):
        for _ in range(400):
            label = int(rng.random() < 0.2)
            rows.append((group, 1 - 1e-13 * rng.randrange(1, 50) * (2 - label), label))
    rows.append(("one class", 0.5, 1))
    found = {r.g: r.auc for r in training.exact_auc(spark.createDataFrame(rows, "g string, s double, y int"), "s", "y", ["g"]).collect()}
    for group in ("a", "b"):
        positive = [s for g, s, y in rows if g == group and y]
        negative = [s for g, s, y in rows if g == group and not y]
        wins = sum((p > n) + 0.5 * (p == n) for p in positive for n in negative)
        assert found[group] == pytest.approx(wins / len(positive) / len(negative))
    assert found["one class"] is None
