"""Model jobs: split, vocabulary, balancing, training, evaluation and model upkeep.

Training rows are training-feature rows with label 0 or 1 and every numeric feature,
split 70/30 by a seeded hash of the transaction id. Only training rows fit anything
(vocabulary, balancing, classifier); holdout rows are real transactions that the model
never saw.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.functions.timestamps import transaction_timestamp
from cardrisk.operators import balancing, encoding, training
from cardrisk.operators import features as feats
from cardrisk.plans import inputs
from cardrisk.plans.features import stand_in_prediction
from cardrisk.plans.sql import SPLIT_ROWS, TRAINING_FEATURES
from cardrisk.session import cut_lineage, fresh_dir, job_dir
from cardrisk.sources.models import HadoopFiles, ModelStore

# Folder layout version of saved models; bump when the model's stages change.
MODEL_LAYOUT = "v2"


# ----------------------------------------------------------------------------- rows


def split_rows(
    spark: SparkSession, tables_dir: str, history: DataFrame | None = None, holders: DataFrame | None = None
) -> DataFrame:
    """Complete labelled training-feature rows with ``bucket`` and ``split``, from the
    given inputs or else from the tables."""
    hist = history if history is not None else inputs.history(spark, tables_dir)
    rows = feats.training_features_with_time(
        hist, holders if holders is not None else inputs.cardholders(spark, tables_dir)
    )
    return encoding.with_split(encoding.complete_labelled(rows))


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir).where(F.col("split") == "train")


def test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir).where(F.col("split") == "test")


# ----------------------------------------------------------------------------- split


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or holdout assignment of every distinct transaction id."""
    ids = inputs.history(spark, tables_dir).select("trans_num").distinct()
    return encoding.with_split(ids).select("trans_num", "bucket", "split")


TRAIN_TEST_SPLIT_SQL = """
SELECT trans_num, b AS bucket, CASE WHEN b < 70 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT trans_num,
             CAST(CAST('0x' || substr(md5('42:' || trans_num), 1, 8) AS BIGINT) % 100 AS INTEGER) AS b
      FROM card_txns)
"""

# ----------------------------------------------------------------------------- vocabulary

_VOCAB = """
kv AS (SELECT 'cardNum' AS feature, cardNum AS value FROM train
       UNION ALL SELECT 'category', category FROM train
       UNION ALL SELECT 'merchant', merchant FROM train),
vc AS (SELECT feature, value, count(*) AS n FROM kv WHERE value IS NOT NULL GROUP BY 1, 2),
vocab AS (SELECT feature, value, n,
                 CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS INTEGER) AS idx
          FROM vc),
sz AS (SELECT count(*) FILTER (WHERE feature = 'cardNum') AS nc,
              count(*) FILTER (WHERE feature = 'category') AS nk,
              count(*) FILTER (WHERE feature = 'merchant') AS nm FROM vocab)
"""


def categorical_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoder's frozen vocabulary: card, category and merchant values of the
    training rows, most frequent first."""
    return encoding.vocabulary(train_rows(spark, tables_dir))


CATEGORICAL_VOCABULARY_SQL = f"""
WITH {SPLIT_ROWS}, {_VOCAB}
SELECT feature, value, n, idx FROM vocab
"""


def one_hot_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero (slot, value) entries of every training row's feature vector.

    The training rows and their vocabulary are each used several times (counts, block
    offsets, the rank join), so both are materialised once in the checkpoint folder.
    """
    train = cut_lineage(train_rows(spark, tables_dir))
    return encoding.slot_entries(train, cut_lineage(encoding.vocabulary(train)))


ONE_HOT_SLOTS_SQL = f"""
WITH {SPLIT_ROWS}, {_VOCAB}
SELECT t.trans_num, v.idx AS slot, 1.0 AS value FROM train t JOIN vocab v ON v.feature = 'cardNum' AND v.value = t.cardNum
UNION ALL
SELECT t.trans_num, CAST(sz.nc + v.idx AS INTEGER), 1.0 FROM train t, sz JOIN vocab v ON v.feature = 'category' AND v.value = t.category
UNION ALL
SELECT t.trans_num, CAST(sz.nc + sz.nk + v.idx AS INTEGER), 1.0 FROM train t, sz JOIN vocab v ON v.feature = 'merchant' AND v.value = t.merchant
UNION ALL
SELECT t.trans_num, CAST(sz.nc + sz.nk + sz.nm AS INTEGER), t.age FROM train t, sz WHERE t.age <> 0
UNION ALL
SELECT t.trans_num, CAST(sz.nc + sz.nk + sz.nm + 1 AS INTEGER), t.distance FROM train t, sz WHERE t.distance <> 0
UNION ALL
SELECT t.trans_num, CAST(sz.nc + sz.nk + sz.nm + 2 AS INTEGER), t.amt FROM train t, sz WHERE t.amt <> 0
"""


def feature_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary sizes and the feature vector width the classifier expects."""
    sizes = encoding.block_sizes(encoding.vocabulary(train_rows(spark, tables_dir)))
    return sizes.select(
        F.col("cardNum").alias("cards"),
        F.col("category").alias("categories"),
        F.col("merchant").alias("merchants"),
        (F.col("cardNum") + F.col("category") + F.col("merchant") + 3).cast("int").alias("width"),
    )


FEATURE_WIDTH_SQL = f"""
WITH {SPLIT_ROWS}, {_VOCAB}
SELECT CAST(nc AS INTEGER) AS cards, CAST(nk AS INTEGER) AS categories, CAST(nm AS INTEGER) AS merchants,
       CAST(nc + nk + nm + 3 AS INTEGER) AS width FROM sz
"""

# ----------------------------------------------------------------------------- class statistics


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label classes of all training-feature rows; NULL and unexpected labels apart."""
    return balancing.class_counts(inputs.training_rows(spark, tables_dir))


CLASS_COUNTS_SQL = f"""
WITH {TRAINING_FEATURES}
SELECT count(*) FILTER (WHERE is_fraud = 0) AS label_0, count(*) FILTER (WHERE is_fraud = 1) AS label_1,
       count(*) FILTER (WHERE is_fraud IS NULL) AS label_null,
       count(*) FILTER (WHERE is_fraud NOT IN (0, 1)) AS label_other, count(*) AS total
FROM tf
"""


def imbalance_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the training classes are imbalanced, which to shrink and to how many."""
    return balancing.imbalance_decision(train_rows(spark, tables_dir))


IMBALANCE_DECISION_SQL = f"""
WITH {SPLIT_ROWS},
n AS (SELECT count(*) FILTER (WHERE is_fraud = 0) AS n0, count(*) FILTER (WHERE is_fraud = 1) AS n1 FROM train)
SELECT least(n0, n1) / (n0 + n1) < 0.30 AS is_imbalanced,
       CAST(CASE WHEN least(n0, n1) / (n0 + n1) < 0.30 AND n1 > n0 THEN 1 ELSE 0 END AS INTEGER) AS label_to_reduce,
       CAST(CASE WHEN least(n0, n1) / (n0 + n1) < 0.30 THEN least(n0, n1) ELSE 0 END AS INTEGER) AS num_clusters
FROM n
"""


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class weights giving both classes equal total weight."""
    return balancing.class_weights(train_rows(spark, tables_dir))


CLASS_WEIGHTS_SQL = f"""
WITH {SPLIT_ROWS}
SELECT CAST(is_fraud AS INTEGER) AS label, count(*) AS rows,
       (SELECT count(*) FROM train) / (2.0 * count(*)) AS weight
FROM train GROUP BY is_fraud
"""


def holdout_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout counts and confusion matrix of a stand-in prediction (amount over 200)."""
    rows = test_rows(spark, tables_dir).withColumn("prediction", stand_in_prediction(F.col("amt")))
    cm = training.confusion_metrics(rows)
    return cm.select(
        "test_rows",
        (F.col("true_pos") + F.col("true_neg")).alias("correct"),
        "true_pos",
        "false_pos",
        "false_neg",
        "true_neg",
        "precision",
        "recall",
    )


HOLDOUT_CONFUSION_COUNTS_SQL = f"""
WITH {SPLIT_ROWS},
p AS (SELECT is_fraud AS y, CASE WHEN amt > 200 THEN 1 ELSE 0 END AS p FROM test)
SELECT count(*) AS test_rows, count(*) FILTER (WHERE p = y) AS correct,
       count(*) FILTER (WHERE p = 1 AND y = 1) AS true_pos, count(*) FILTER (WHERE p = 1 AND y = 0) AS false_pos,
       count(*) FILTER (WHERE p = 0 AND y = 1) AS false_neg, count(*) FILTER (WHERE p = 0 AND y = 0) AS true_neg,
       CASE WHEN count(*) FILTER (WHERE p = 1) > 0
            THEN (count(*) FILTER (WHERE p = 1 AND y = 1)) / (count(*) FILTER (WHERE p = 1)) END AS precision,
       CASE WHEN count(*) FILTER (WHERE y = 1) > 0
            THEN (count(*) FILTER (WHERE p = 1 AND y = 1)) / (count(*) FILTER (WHERE y = 1)) END AS recall
FROM p
"""

# ----------------------------------------------------------------------------- balancing


def _encoded_train(spark: SparkSession, tables_dir: str):
    train = cut_lineage(train_rows(spark, tables_dir).withColumn("row_id", F.monotonically_increasing_id()))
    vocab = encoding.vocabulary(train)
    enc = encoding.encoder(train, vocab=vocab)
    return train, enc, enc.transform(train)


def kmeans_majority_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means centres of the majority class's training vectors (k = minority rows):
    per centre its members and its age, distance and amount coordinates. Balanced
    classes have nothing to reduce and give no centres."""
    train, enc, encoded = _encoded_train(spark, tables_dir)
    decision = balancing.imbalance_decision(train).first()
    if not decision["is_imbalanced"]:
        columns = "cluster int, members long, age double, distance double, amt double, nonzero_slots int"
        return spark.createDataFrame([], columns)
    label, k = int(decision["label_to_reduce"]), int(decision["num_clusters"])
    centres = balancing.kmeans_centres(encoded.where(F.col("is_fraud") == label), k)
    filled = F.map_from_arrays("slots", "values")
    numeric = [
        F.coalesce(F.element_at(filled, F.col("width") - len(encoding.NUMERIC) + i), F.lit(0.0)).alias(name)
        for i, name in enumerate(encoding.NUMERIC)
    ]
    return centres.select("cluster", "members", *numeric, F.size("slots").alias("nonzero_slots"))


def centroid_balanced_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class sizes of the centroid-balanced set: every fraud vector kept, the
    genuine vectors replaced by their cluster centres."""
    train, enc, encoded = _encoded_train(spark, tables_dir)
    decision = balancing.imbalance_decision(train).first()
    balanced = balancing.centroid_balanced(encoded, decision)
    return balanced.groupBy(F.col("is_fraud").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def nearest_row_balancing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced training set made of real rows only: every fraud row, and for each
    genuine-class centre the real genuine row nearest to it. One row per kept row:
    trans_num, label and where it came from."""
    train, enc, encoded = _encoded_train(spark, tables_dir)
    decision = balancing.imbalance_decision(train).first()
    if not decision["is_imbalanced"]:
        return train.select("trans_num", F.col("is_fraud").cast("int").alias("label"), F.lit("kept").alias("source"))
    label, k = int(decision["label_to_reduce"]), int(decision["num_clusters"])
    centres = balancing.kmeans_centres(encoded.where(F.col("is_fraud") == label), k, row_id="row_id")
    chosen = centres.select(F.col("nearest").alias("row_id"), F.lit("nearest").alias("source"))
    kept = train.where(F.col("is_fraud") == 1 - label).select("row_id", F.lit("kept").alias("source"))
    ids = chosen.unionByName(kept)
    return train.join(ids, "row_id").select("trans_num", F.col("is_fraud").cast("int").alias("label"), "source")


def undersample_majority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class sizes after keeping every fraud row and a seeded sample of genuine rows."""
    sample = balancing.undersampled(train_rows(spark, tables_dir))
    return sample.groupBy(F.col("is_fraud").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))


# ----------------------------------------------------------------------------- models


def model_store(spark: SparkSession, tables_dir: str, kind: str = "") -> ModelStore:
    """The location of one kind of model for an input folder, below the shared checkpoint
    folder."""
    folder = HadoopFiles(spark).qualified(tables_dir)
    key = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:16]
    return ModelStore(spark, job_dir(spark, "models", MODEL_LAYOUT, key + kind))


def fit_and_evaluate(spark, tables_dir, history=None, strategy="weight", classifier="forest", holders=None):
    """Fit on training rows and measure on the holdout; return (model, metrics).

    The split rows feed the vocabulary, the weights, the fit and the holdout scoring, so
    they are kept in memory for the job (a lost executor recomputes its share) and
    released once the one-row metrics table is written.
    """
    return fit_and_measure(split_rows(spark, tables_dir, history, holders), strategy=strategy, classifier=classifier)


def fit_and_measure(rows: DataFrame, **settings) -> tuple[PipelineModel, DataFrame]:
    """(model, holdout metrics) of rows with a ``split``; ``settings`` as of ``fit_model``."""
    spark, rows = rows.sparkSession, rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = training.fit_model(rows.where(F.col("split") == "train"), **settings)
        predictions = training.scored(model, rows.where(F.col("split") == "test"))
        path = fresh_dir(spark, "metrics")
        training.holdout_metrics(predictions).coalesce(1).write.parquet(path)
    finally:
        rows.unpersist()
    return model, spark.read.parquet(path)


def train_and_save(
    spark: SparkSession, tables_dir: str, store: ModelStore | None = None, history=None, holders=None
) -> DataFrame:
    """Fit the fraud model, save encoder and classifier together as a new committed
    version (only after the fit succeeded), and keep the holdout metrics with it."""
    store = store or model_store(spark, tables_dir)
    version = save_with_metrics(store, *fit_and_evaluate(spark, tables_dir, history, holders=holders))
    return spark.read.parquet(f"{store.root}/metrics/{version}")


def save_with_metrics(store: ModelStore, model: PipelineModel, metrics: DataFrame) -> str:
    """Save a fitted model as a new version, with its holdout metrics beside it."""
    version = store.save(model)
    metrics.write.parquet(f"{store.root}/metrics/{version}")
    return version


def saved_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The latest committed model for ``tables_dir``. Fails if none was trained."""
    return model_store(spark, tables_dir).load()


def trained_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved model, for reports that may train the first one themselves."""
    if model_store(spark, tables_dir).latest_version() is None:
        train_and_save(spark, tables_dir)
    return saved_model(spark, tables_dir)


def train_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the class-weighted forest, save it, and report holdout quality."""
    return train_and_save(spark, tables_dir)


def centroid_forest_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest trained on the centroid-balanced set, measured on real holdout rows."""
    return fit_and_evaluate(spark, tables_dir, strategy="centroid")[1]


def logistic_regression_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted logistic regression on the same features and holdout."""
    return fit_and_evaluate(spark, tables_dir, classifier="logistic")[1]


def model_reload_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the holdout with a freshly fitted model and with the same model after a
    save and a load in a new session; count disagreements."""
    model, _ = fit_and_evaluate(spark, tables_dir)
    path = fresh_dir(spark, "reload-check")
    model.write().save(path)
    reloaded = PipelineModel.read().session(spark.newSession()).load(path)
    holdout = test_rows(spark, tables_dir)
    first = training.scored(model, holdout)
    keep = holdout.columns
    both = training.scored(
        reloaded, first.select(*keep, F.col("p_fraud").alias("p1"), F.col("prediction").alias("v1"))
    )
    return both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v1") != F.col("prediction")).alias("disagreements"),
        F.coalesce(F.max(F.abs(F.col("p1") - F.col("p_fraud"))), F.lit(0.0)).alias("max_probability_diff"),
    )


THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the saved model's fraud probability over the alert
    thresholds 0.05, 0.10, ..., 0.95, in one pass over the holdout."""
    scored = training.scored(trained_model(spark, tables_dir), test_rows(spark, tables_dir))
    cols = [F.count_if(F.col("is_fraud") == 1).alias("frauds")]
    for i, t in enumerate(THRESHOLDS):
        flagged = F.col("p_fraud") >= F.lit(t)
        cols += [F.count_if(flagged).alias(f"f{i}"), F.count_if(flagged & (F.col("is_fraud") == 1)).alias(f"t{i}")]
    wide = scored.agg(*cols)
    stacked = wide.select(
        "frauds",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"f{i}").alias("flagged"), F.col(f"t{i}").alias("true_pos")) for i, t in enumerate(THRESHOLDS)])
        ).alias("r"),
    ).select("frauds", "r.*")
    return stacked.select(
        "threshold",
        "flagged",
        "true_pos",
        F.when(F.col("flagged") > 0, F.col("true_pos") / F.col("flagged")).alias("precision"),
        F.when(F.col("frauds") > 0, F.col("true_pos") / F.col("frauds")).alias("recall"),
    )


def model_backtest_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all complete labelled rows of 2024; score the 2025 rows month by month."""
    rows = cut_lineage(
        encoding.complete_labelled(inputs.training_rows(spark, tables_dir)).where(F.col("transaction_time").isNotNull())
    )
    year = F.year("transaction_time")
    model = training.fit_model(rows.where(year == 2024))
    scored = training.scored(model, rows.where(year == 2025)).withColumn(
        "month", F.date_format("transaction_time", "yyyy-MM")
    )
    counts = scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        F.count_if(F.col("prediction") == 1).alias("flagged"),
        F.count_if((F.col("prediction") == 1) & (F.col("is_fraud") == 1)).alias("true_pos"),
    )
    auc = training.exact_auc(scored, "fraud_margin", "is_fraud", ["month"])
    return counts.join(auc, "month").select("month", "rows", "frauds", "flagged", "true_pos", "auc")


FEATURE_BLOCKS = ["card", "category", "merchant", "age", "distance", "amt"]


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the saved forest relies on each feature block (importances sum to 1)."""
    model = trained_model(spark, tables_dir)
    sizes = [len(labels) for _, labels in encoding.model_vocabulary(model)]
    importances = model.stages[-1].featureImportances.toArray()
    bounds = np.cumsum([0, *sizes, 1, 1, 1])
    rows = [(b, float(importances[bounds[i] : bounds[i + 1]].sum())) for i, b in enumerate(FEATURE_BLOCKS)]
    return spark.createDataFrame(rows, "block string, importance double")


def retrain_replaces_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on 2024 history, then retrain on all history into the same location; the
    vocabulary held by the saved model afterwards."""
    store = ModelStore(spark, fresh_dir(spark, "retrain"))
    history = inputs.history(spark, tables_dir)
    in_2024 = F.year(transaction_timestamp()) == 2024
    train_and_save(spark, tables_dir, store, history.where(in_2024))
    train_and_save(spark, tables_dir, store, history)
    rows = [
        (feature, value, idx)
        for feature, labels in encoding.model_vocabulary(store.load())
        for idx, value in enumerate(labels)
    ]
    schema = T.StructType(
        [T.StructField("feature", T.StringType()), T.StructField("value", T.StringType()), T.StructField("idx", T.IntegerType())]
    )
    return spark.createDataFrame(rows, schema)



#: The last months of the history, on which a new model has to prove itself.
PROMOTION_DATE = "2025-04-01"


def promote_if_better(store: ModelStore, new: PipelineModel, rows: DataFrame) -> dict[str, float | None]:
    """Let ``new`` replace the model that serves in ``store`` if it ranks the fraud among
    ``rows`` better. Returns the area under the ROC curve of both: null where ``rows`` lack
    a class, in which case the serving model stays."""
    version = store.latest_version()
    quality = {
        name: training.exact_auc(training.scored(model, rows), "fraud_margin", "is_fraud").select("auc").first()
        for name, model in (("saved", store.load()), ("new", new))
    }
    quality = {name: row and row.auc for name, row in quality.items()}
    if None not in quality.values() and quality["new"] > quality["saved"]:
        store.replace(new, measured_against=version)
    return quality


def promote_better_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain on newer history and let the new model serve only if it ranks the newest
    transactions better than the saved one, which never saw 2025."""
    at = F.col("transaction_time")
    rows = encoding.complete_labelled(inputs.training_rows(spark, tables_dir)).where(at.isNotNull())
    rows = cut_lineage(rows)
    newest = rows.where(at >= F.lit(PROMOTION_DATE).cast("timestamp_ntz"))
    parts = {"saved": rows.where(F.year(at) == 2024), "new": rows.where(at < F.lit(PROMOTION_DATE).cast("timestamp_ntz"))}
    store = ModelStore(spark, fresh_dir(spark, "promotion"))
    first = store.save(training.fit_model(parts["saved"]))
    quality = promote_if_better(store, training.fit_model(parts["new"]), newest)
    serving = "saved" if store.latest_version() == first else "new"
    counts = newest.agg(F.count("*").alias("eval_rows"), F.count_if(F.col("is_fraud") == 1).alias("eval_frauds")).first()
    table = [(name, parts[name].count(), *counts, quality[name], name == serving) for name in parts]
    schema = "model string, train_rows bigint, eval_rows bigint, eval_frauds bigint, auc double, serving boolean"
    return spark.createDataFrame(table, schema)


def holdout_metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's holdout metrics with 95% confidence intervals, to tell differences
    between models from chance."""
    return training.metric_intervals(training.scored(trained_model(spark, tables_dir), test_rows(spark, tables_dir)))
