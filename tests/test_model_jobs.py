"""Laws of the model jobs whose exact results depend on a fitted model."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import balancing
from cardrisk.plans import modeling
from cardrisk.session import fresh_dir
from cardrisk.sources.models import ModelNotFoundError, ModelStore


@pytest.fixture(scope="module")
def decision(spark, small):
    return balancing.imbalance_decision(modeling.train_rows(spark, small)).first()


def test_centroids_cover_the_majority_class(spark, small, decision):
    rows = modeling.kmeans_majority_centroids(spark, small).collect()
    majority = modeling.train_rows(spark, small).where(F.col("is_fraud") == decision.label_to_reduce).count()
    assert decision.is_imbalanced and 1 <= len(rows) <= decision.num_clusters
    assert sum(r.members for r in rows) == majority


def test_nearest_rows_are_real_rows_of_the_reduced_class(spark, small, decision):
    chosen = modeling.nearest_row_balancing(spark, small).collect()
    train = Counter((r.trans_num, r.is_fraud) for r in modeling.train_rows(spark, small).collect())
    assert not Counter((r.trans_num, r.label) for r in chosen) - train
    sources = Counter((r.source, r.label) for r in chosen)
    assert 1 <= sources["nearest", decision.label_to_reduce] <= decision.num_clusters
    assert sources["kept", 1 - decision.label_to_reduce] == decision.num_clusters


@pytest.mark.parametrize("job", [modeling.centroid_forest_holdout, modeling.logistic_regression_holdout])
def test_holdout_cells_add_up(spark, small, job):
    row = job(spark, small).first()
    assert row.true_pos + row.false_pos + row.false_neg + row.true_neg == row.test_rows
    assert row.test_rows == modeling.test_rows(spark, small).count()
    assert row.true_pos + row.false_neg == row.test_fraud
    assert row.auc is None or 0 <= row.auc <= 1


def test_retraining_replaces_the_vocabulary(spark, small):
    found = {(r.feature, r.value, r.idx) for r in modeling.retrain_replaces_models(spark, small).collect()}
    whole = {(r.feature, r.value, r.idx) for r in modeling.categorical_vocabulary(spark, small).collect()}
    assert found == whole


def test_a_failed_run_keeps_the_saved_model(spark, small, monkeypatch):
    store = ModelStore(spark, fresh_dir(spark, "failing"))
    with pytest.raises(ModelNotFoundError, match="run a training job first"):
        store.load()
    modeling.train_and_save(spark, small, store)
    version = store.latest_version()

    def fail(self, path):
        raise OSError("made up for the test: no space left")

    monkeypatch.setattr("cardrisk.sources.models.HadoopFiles.touch", fail)
    with pytest.raises(OSError, match="no space"):
        modeling.train_and_save(spark, small, store)
    assert store.latest_version() == version


def test_the_model_location_does_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    roots = set()
    for folder in (tmp_path, tmp_path.parent):
        monkeypatch.chdir(folder)
        roots.add(modeling.model_store(spark, "file:///data/cards").root)
    assert len(roots) == 1
