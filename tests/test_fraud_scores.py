import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cardrisk.operators.reasons import forest_nodes, fraud_share, with_reasons
from cardrisk.plans import fraud_scores, modeling
from cardrisk.plans.monitoring import scoreable_transactions


def walk(nodes, features, block):
    """Changes of the fraud share from the root to a leaf, by block of features."""
    sums, node = np.zeros(6), nodes[0]
    while node.leftChild >= 0:
        value, limits = features[node.split.featureIndex], node.split.leftCategoriesOrThreshold
        left = value in limits if node.split.numCategories >= 0 else value <= limits[0]
        child = nodes[node.leftChild if left else node.rightChild]
        sums[block[node.split.featureIndex]] += fraud_share(child) - fraud_share(node)
        node = child
    return sums


def test_reasons_are_those_of_the_paths_through_the_trees(spark, small):
    model, rows = modeling.trained_model(spark, small), scoreable_transactions(spark, small)
    found, names = with_reasons(model, rows)
    assert names == ["cardNum", "category", "merchant", "age", "distance", "amt"]
    trees = forest_nodes(model, rows)
    sizes = [len(labels) for _, labels in modeling.encoding.model_vocabulary(model)]
    block = np.repeat(np.arange(6), [*sizes, 1, 1, 1])
    for row in found.withColumn("x", vector_to_array("features")).collect():
        expected = sum(walk(nodes, row.x, block) for nodes in trees.values()) / len(trees)
        assert row.reasons == pytest.approx(expected, abs=1e-12)
        assert row.base + sum(row.reasons) == pytest.approx(row.p_fraud, abs=1e-9)


def test_explained_verdicts(spark, medium):
    found = fraud_scores.explain_verdicts(spark, medium).toPandas()
    reasons = found.filter(like="by_")
    assert len(found) and found.trans_num.is_unique
    assert np.allclose(found.base + reasons.sum(axis=1), found.fraud_score, atol=1e-9)
    assert (reasons.idxmax(axis=1) == "by_" + found.top_reason).all()
    assert found.by_amt[found.amt > 1000].mean() > found.by_amt.mean()


def test_calibration_is_the_best_rising_function(spark, medium):
    found = fraud_scores.calibrate_fraud_probability(spark, medium).toPandas().sort_values("raw_score")
    known = found[found.role == "calibration"]
    groups = known.groupby("raw_score").is_fraud.agg(["sum", "count"])
    frauds, rows = (np.append(0, groups[c].cumsum()) for c in ("sum", "count"))
    ends = np.arange(1, len(rows))
    # The best fit at a score: the largest, over all starts, of the least mean up to an end.
    best = np.full(len(groups), -np.inf)
    for start in range(len(groups)):
        means = (frauds[ends[start:]] - frauds[start]) / (rows[ends[start:]] - rows[start])
        best[start:] = np.maximum(best[start:], np.minimum.accumulate(means[::-1])[::-1])
    fitted = known.groupby("raw_score").fraud_probability.agg(["min", "max"])
    assert np.allclose(fitted["min"], best) and np.allclose(fitted["max"], best)
    assert (np.diff(found.fraud_probability) >= -1e-12).all()
    holdout = found[found.role == "holdout"]
    errors = [((holdout[c] - holdout.is_fraud) ** 2).mean() for c in ("fraud_probability", "raw_score")]
    assert errors[0] < errors[1]


def test_the_calibration_is_saved_with_the_model(spark, small):
    first = fraud_scores.calibrate_fraud_probability(spark, small)
    model = modeling.model_store(spark, small, "-calibrated").load()
    again = model.transform(modeling.split_rows(spark, small).where(F.col("bucket") >= 50))
    assert sorted(r[0] for r in again.select("fraud_probability").collect()) == sorted(r.fraud_probability for r in first.collect())
