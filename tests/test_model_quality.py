"""Model quality on the largest test scale, where there are enough frauds to measure."""

from tests.conftest import tables

from cardrisk.plans import modeling


def test_forest_quality_and_importances(spark):
    big = tables("sf0.1")
    metrics = modeling.train_fraud_model(spark, big).first()
    assert metrics.true_pos + metrics.false_pos + metrics.false_neg + metrics.true_neg == metrics.test_rows
    assert metrics.true_pos + metrics.false_neg == metrics.test_fraud
    assert metrics.auc >= 0.75
    assert metrics.recall >= 0.4
    blocks = {r.block: r.importance for r in modeling.feature_importances(spark, big).collect()}
    assert abs(sum(blocks.values()) - 1) < 1e-9 and min(blocks.values()) >= 0
    assert max(blocks, key=blocks.get) in ("amt", "distance")


def test_backtest_and_reload(spark, medium):
    rows = modeling.model_backtest_by_month(spark, tables("sf0.1")).collect()
    assert rows and all(r.auc >= 0.7 for r in rows)
    agree = modeling.model_reload_agreement(spark, medium).first()
    assert agree.disagreements == 0 and agree.max_probability_diff == 0.0


def test_threshold_curve_never_rises(spark, medium):
    rows = sorted(modeling.threshold_precision_recall_curve(spark, medium).collect(), key=lambda r: r.threshold)
    assert len(rows) == 19
    for a, b in zip(rows, rows[1:]):
        assert b.flagged <= a.flagged and b.true_pos <= a.true_pos and (b.recall or 0) <= (a.recall or 0)
