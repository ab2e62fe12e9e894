"""Forests over many one-hot features."""

from pyspark.sql import functions as F

from cardrisk.operators import sparse_forest, training
from cardrisk.operators.reasons import forest_nodes, fraud_share

CARDS = 60_000


def transactions(spark):
    """Each card pays once. High amounts are fraud, and so is the shop "bad"."""
    n = F.col("id")
    shop, amount = F.when(n % 10 == 3, "bad").otherwise("good"), (n * 7919 % 1000).cast("double")
    return spark.range(CARDS).select(
        n.cast("string").alias("trans_num"), n.cast("string").alias("cardNum"), F.lit("food").alias("category"),
        shop.alias("merchant"), F.lit(40.0).alias("age"), (n * 31 % 97).cast("double").alias("distance"), amount.alias("amt"),
        ((amount > 900) | (shop == "bad")).cast("int").alias("is_fraud"),
    )


def test_a_forest_takes_very_many_cards(spark):
    rows = transactions(spark)
    model = training.fit_model(rows)
    assert model.stages[-1].numFeatures == CARDS + 1 + 2 + 3
    assert model.stages[-1].getNumTrees == 20
    scores = training.scored(model, rows)
    assert training.exact_auc(scores, "fraud_margin", "is_fraud").first().auc > 0.95
    importances = model.stages[-1].featureImportances.toArray()
    assert importances[:CARDS].sum() < 0.1 and importances[-1] > 0.1 and importances[CARDS + 1 : CARDS + 3].sum() > 0.1


def test_a_forest_depends_on_the_rows_alone(spark):
    rows = transactions(spark).limit(2000).persist()
    trees = forest_nodes(training.fit_model(rows), rows)
    assert trees == forest_nodes(training.fit_model(rows.repartition(5)), rows)
    for nodes in trees.values():
        for node in nodes.values():
            if node.leftChild >= 0:
                left, right = nodes[node.leftChild], nodes[node.rightChild]
                assert left.rawCount + right.rawCount == node.rawCount and min(left.rawCount, right.rawCount) > 0
                assert fraud_share(left) != fraud_share(right)


def test_the_rows_of_a_card_are_counted_together(spark, monkeypatch):
    parts = []

    def sums(rows, *settings, count=sparse_forest._sums):
        if not parts:
            places = rows.select("s0", F.spark_partition_id().alias("part")).distinct()
            parts.extend(row["count"] for row in places.groupBy("s0").count().collect())
        return count(rows, *settings)

    monkeypatch.setattr(sparse_forest, "_sums", sums)
    rows = transactions(spark).limit(3000)
    training.fit_model(rows.withColumn("cardNum", F.substring("trans_num", -2, 2)))
    # a card may lie on the border of two tasks
    assert sum(parts) < len(parts) + training.FIT_TASKS
