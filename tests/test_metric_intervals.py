import numpy as np
import pytest

from cardrisk.operators import training
from cardrisk.plans import modeling

SCHEMA = "trans_num string, is_fraud int, prediction double, fraud_margin double"


def metrics(rows):
    label, flagged, score = (np.array(c, float) for c in zip(*((r[1], r[2], r[3]) for r in rows), strict=True))
    wins = (score[label == 1][:, None] > score[label == 0]) + 0.5 * (score[label == 1][:, None] == score[label == 0])
    return {
        "accuracy": (label == flagged).mean(), "precision": label[flagged == 1].mean(),
        "recall": flagged[label == 1].mean(), "auc": wins.mean(),
    }


def test_intervals_agree_with_plain_resampling(spark):
    """Scores made up for the test; some transactions have two rows."""
    rng = np.random.default_rng(1)
    label = rng.random(600) < 0.2
    score = np.round(rng.normal(size=600) + label, 1)
    rows = [(str(i % 500), int(y), float(s > 1), float(s)) for i, (y, s) in enumerate(zip(label, score, strict=True))]
    by_id = {}
    for row in rows:
        by_id.setdefault(row[0], []).append(row)
    groups = list(by_id.values())
    draws = [metrics([r for i in rng.integers(len(groups), size=len(groups)) for r in groups[i]]) for _ in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.metric: r for r in training.metric_intervals(df).collect()}
    for name, value in metrics(rows).items():
        row, values = found[name], [d[name] for d in draws]
        assert row.estimate == pytest.approx(value)
        assert np.percentile(values, 1) <= row.low <= np.percentile(values, 5)
        assert np.percentile(values, 95) <= row.high <= np.percentile(values, 99)
    assert found["recall"].cases == sum(label) and found["auc"].hits is None
    again = training.metric_intervals(df.repartition(7)).collect()
    assert {r.metric: r[1:] for r in again} == {k: r[1:] for k, r in found.items()}


def test_undefined_metrics_have_no_interval(spark):
    df = spark.createDataFrame([("a", 0, 0.0, 0.1), ("b", 0, 0.0, 0.2)], SCHEMA)
    found = {r.metric: (r.estimate, r.low, r.high) for r in training.metric_intervals(df, resamples=50).collect()}
    assert found == {"accuracy": (1, 1, 1), **dict.fromkeys(("precision", "recall", "auc"), (None,) * 3)}


def test_estimates_are_those_of_the_holdout(spark, small):
    found = {r.metric: r for r in modeling.holdout_metric_intervals(spark, small).collect()}
    scored = training.scored(modeling.saved_model(spark, small), modeling.test_rows(spark, small))
    expected = training.holdout_metrics(scored).first()
    assert (found["precision"].estimate, found["recall"].estimate) == (expected.precision, expected.recall)
    assert found["auc"].estimate == pytest.approx(expected.auc) and found["accuracy"].cases == expected.test_rows
