import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from cardrisk.operators import balancing, encoding
from cardrisk.plans import modeling
from tests.compare import assert_same_rows

CASES = [
    (modeling.train_test_split, modeling.TRAIN_TEST_SPLIT_SQL),
    (modeling.categorical_vocabulary, modeling.CATEGORICAL_VOCABULARY_SQL),
    (modeling.one_hot_slots, modeling.ONE_HOT_SLOTS_SQL),
    (modeling.feature_width, modeling.FEATURE_WIDTH_SQL),
    (modeling.class_counts, modeling.CLASS_COUNTS_SQL),
    (modeling.imbalance_decision, modeling.IMBALANCE_DECISION_SQL),
    (modeling.class_weights, modeling.CLASS_WEIGHTS_SQL),
    (modeling.holdout_confusion_counts, modeling.HOLDOUT_CONFUSION_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, medium, odd, job, sql):
    for folder in (medium, odd):
        assert_same_rows(job(spark, folder), sql, folder)


@pytest.mark.parametrize(
    "n0,n1,expected",
    [
        (95, 5, (True, 0, 5)),
        (71, 29, (True, 0, 29)),
        (70, 30, (False, 0, 0)),
        (50, 50, (False, 0, 0)),
        (5, 95, (True, 1, 5)),
        (99, 1, (True, 0, 1)),
    ],
)
def test_imbalance_decision_cases(spark, n0, n1, expected):
    rows = spark.createDataFrame([(0,)] * n0 + [(1,)] * n1, "is_fraud int")
    got = balancing.imbalance_decision(rows).first()
    assert tuple(got) == expected


@pytest.mark.parametrize("n0,n1", [(100, 0), (0, 100), (0, 0)])
def test_imbalance_decision_fails_on_empty_class(spark, n0, n1):
    rows = spark.createDataFrame([(0,)] * n0 + [(1,)] * n1, "is_fraud int")
    with pytest.raises(Exception):
        balancing.imbalance_decision(rows).collect()


def test_encoder_matches_slot_layout(spark):
    # fit on c, c, b, a: c is most frequent, a before b on ties
    train = spark.createDataFrame(
        [("1", "c", "m", 1.0, 2.0, 3.0, "t1"), ("1", "c", "m", 1.0, 2.0, 3.0, "t2"),
         ("2", "b", "n", 1.0, 0.0, 3.0, "t3"), ("2", "a", None, 1.0, 2.0, 3.0, "t4")],
        "cardNum string, category string, merchant string, age double, distance double, amt double, trans_num string",
    )
    vocab = encoding.vocabulary(train)
    cat = {r.value: r.idx for r in vocab.where("feature = 'category'").collect()}
    assert cat == {"c": 0, "a": 1, "b": 2}
    enc = encoding.encoder(train, vocab=vocab)
    unseen = spark.createDataFrame([("9", "zz", None, 1.0, 2.0, 3.0, "t9")], train.schema)
    v = enc.transform(unseen).first().features
    assert v.size == 2 + 3 + 2 + 3
    assert list(v.toArray()[:7]) == [0.0] * 7
    # the vector's non-zero entries equal the slot report
    want = {(r.trans_num, r.slot, r.value) for r in encoding.slot_entries(train, vocab).collect()}
    got = set()
    for r in enc.transform(train).collect():
        a = r.features.toArray()
        got |= {(r.trans_num, i, float(x)) for i, x in enumerate(a) if x != 0}
    assert got == want


def test_split_is_stable_and_complete(spark, medium):
    a = modeling.train_test_split(spark, medium)
    b = modeling.train_test_split(spark, medium).repartition(3)
    assert a.count() == a.select("trans_num").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_undersample_keeps_all_fraud_and_about_as_many_genuine(spark, medium):
    got = {r.label: r.rows for r in modeling.undersample_majority(spark, medium).collect()}
    n1 = modeling.train_rows(spark, medium).where("is_fraud = 1").count()
    assert got[1] == n1
    assert abs(got[0] - n1) <= 4 * n1 ** 0.5 + 1


def test_centroid_set_keeps_fraud_rows(spark, medium):
    got = {r.label: r.rows for r in modeling.centroid_balanced_set(spark, medium).collect()}
    decision = modeling.imbalance_decision(spark, medium).first()
    n1 = modeling.train_rows(spark, medium).where("is_fraud = 1").count()
    assert got[1] == n1
    assert 1 <= got[0] <= decision.num_clusters


def vectors(spark, genuine, fraud):
    """Rows of both classes with distinct two-slot vectors."""
    rows = [(label, Vectors.dense([float(i), float(i * i % 97)])) for label, n in ((0, genuine), (1, fraud)) for i in range(n)]
    return spark.createDataFrame(rows, ["is_fraud", "features"])


def test_as_many_centres_as_minority_rows_beyond_a_thousand(spark):
    rows = vectors(spark, 2900, 1100)
    decision = balancing.imbalance_decision(rows).first()
    sizes = {r.is_fraud: r["count"] for r in balancing.centroid_balanced(rows, decision).groupBy("is_fraud").count().collect()}
    assert decision["num_clusters"] == sizes[1] == 1100
    assert 1050 <= sizes[0] <= 1100


def test_clustering_in_cells_is_about_as_close_as_over_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [
        (i, Vectors.sparse(53, [int(rng.integers(50)), 50, 51, 52], [1.0, *(float(x) for x in rng.lognormal(3, 1, 3))]))
        for i in range(6000)
    ]
    table = spark.createDataFrame(rows, ["id", "features"])
    whole = KMeans(k=240, maxIter=30, seed=42).fit(table).summary.trainingCost
    monkeypatch.setattr(balancing, "CELL_ROWS", 1500)
    centres = balancing.kmeans_centres(table, 240, row_id="id").collect()
    assert 230 <= len(centres) <= 240 and len({c.cluster for c in centres}) == len(centres)
    assert sum(c.members for c in centres) == 6000
    assert sum(c.error for c in centres) < 1.1 * whole
    vectors = {i: v.toArray() for i, v in rows}
    for c in centres:
        centre = np.zeros(c.width)
        centre[c.slots] = c["values"]
        distance = ((vectors[c.nearest] - centre) ** 2).sum()
        assert distance <= c.error / c.members + 1e-6


def test_balanced_classes_stay_as_they_are(spark):
    rows = vectors(spark, 50, 50)
    balanced = balancing.centroid_balanced(rows, balancing.imbalance_decision(rows).first())
    assert balanced.groupBy("is_fraud").count().where("count = 50").count() == 2


def test_undersampling_draws_for_each_repeated_row(spark):
    train = spark.createDataFrame([("same", 0, 1.0)] * 4000 + [("f", 1, 1.0)] * 1000, "trans_num string, is_fraud int, amt double")
    sizes = {r.is_fraud: r["count"] for r in balancing.undersampled(train).groupBy("is_fraud").count().collect()}
    assert sizes[1] == 1000 and 850 < sizes[0] < 1150
