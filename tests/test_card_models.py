import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from cardrisk.plans import modeling


def made_up_timeline(spark):
    rng, start = random.Random(3), dt.datetime(2025, 6, 30, 22)
    rows = []
    for i in range(400):
        at = start + dt.timedelta(seconds=rng.choice([0, 5, 1800, 3600, 9000]) + 40 * i)
        rows.append((f"{i:04}", rng.choice([1, 1, 1, 2, 3]), at, rng.choice(["a", "b", "c", None]), rng.choice([1.5, 20.0, None])))
    return spark.createDataFrame(rows, "trans_num string, cc_num long, transaction_time timestamp_ntz, merchant string, amt double")


@pytest.fixture(scope="module")
def compared(spark, small):
    """A good and a poor model, and labelled rows to compare them on."""
    rows = modeling.split_rows(spark, small).persist()
    good = modeling.training.fit_model(rows)
    swapped = rows.withColumn("is_fraud", 1 - F.col("is_fraud"))
    return good, modeling.training.fit_model(swapped), rows


def new_store(spark, model):
    store = modeling.ModelStore(spark, modeling.fresh_dir(spark, "promotion-test"))
    return store, store.save(model)


def test_only_a_better_model_is_promoted(spark, compared):
    good, poor, rows = compared
    store, first = new_store(spark, good)
    quality = modeling.promote_if_better(store, poor, rows)
    assert quality["new"] < quality["saved"] and store.latest_version() == first
    store, first = new_store(spark, poor)
    quality = modeling.promote_if_better(store, good, rows)
    assert quality["new"] > quality["saved"] and store.latest_version() != first
    again = modeling.promote_if_better(store, poor, rows)
    assert again["saved"] == quality["new"]


def test_without_both_classes_the_saved_model_stays(spark, compared):
    good, poor, rows = compared
    store, first = new_store(spark, poor)
    for some in (rows.where("is_fraud = 0"), rows.limit(0)):
        assert modeling.promote_if_better(store, good, some) == {"saved": None, "new": None}
        assert store.latest_version() == first


def test_one_of_two_runs_at_once_succeeds_the_saved_model(spark, compared):
    good, poor, _ = compared
    store, first = new_store(spark, poor)
    store.files.create_new(f"{store.root}/succeeded/{first}")
    assert store.replace(good, measured_against=first) is None and store.latest_version() == first
    store, first = new_store(spark, poor)
    second = store.replace(good, measured_against=first)
    assert second == store.latest_version()
    assert store.replace(poor, measured_against=first) is None and store.latest_version() == second


def test_a_failed_run_leaves_the_saved_model(spark, compared, monkeypatch):
    good, poor, rows = compared
    store, first = new_store(spark, poor)
    monkeypatch.setattr(type(store.files), "touch", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
    with pytest.raises(OSError, match="disk full"):
        modeling.promote_if_better(store, good, rows)
    assert store.latest_version() == first


def test_promotion_reports_both_models(spark, medium):
    rows = {r.model: r for r in modeling.promote_better_model(spark, medium).collect()}
    assert rows.keys() == {"saved", "new"} and rows["new"].train_rows > rows["saved"].train_rows
    assert rows["new"].serving == (rows["new"].auc > rows["saved"].auc) != rows["saved"].serving
