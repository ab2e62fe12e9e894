"""Fitting the fraud classifier and measuring it on holdout rows.

The fitted model is one ``PipelineModel``: indexer, one-hot encoder, assembler and
classifier. Scoring therefore applies exactly the training vocabulary and layout, and
saving or loading moves encoder and classifier together.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.operators import balancing
from cardrisk.operators.encoding import (
    CATEGORICAL,
    NUMERIC,
    encoder,
    filled_slots,
    model_vocabulary,
    running_total,
    vocabulary,
)
from cardrisk.operators.sparse_forest import fit_forest

# Random forest settings: 20 trees of depth 5 with up to 700 bins per feature.
FOREST_TREES = 20
FOREST_DEPTH = 5
FOREST_BINS = 700
FOREST_SEED = 42
# Features offered to each split. The vector holds thousands of sparse one-hot slots and
# three numeric features; MLlib's default (square root of the width) offers each numeric
# feature to only about 1 split in 50, so the trees memorise card and merchant slots.
# A third of the features keeps amount, distance and age in play at most splits.
FOREST_FEATURE_SUBSET = "onethird"
# Logistic regression: at most 100 iterations, no regularisation, standardised inputs.
LR_MAX_ITER = 100
# A fit takes FIT_TASKS tasks, and one more for each ROWS_PER_FIT_TASK rows.
FIT_TASKS = 16
ROWS_PER_FIT_TASK = 100_000
# A row is flagged as fraud when its fraud probability reaches this value.
ALERT_THRESHOLD = 0.5


def forest(weight_col: str | None = None) -> RandomForestClassifier:
    rf = RandomForestClassifier(
        numTrees=FOREST_TREES,
        maxDepth=FOREST_DEPTH,
        maxBins=FOREST_BINS,
        seed=FOREST_SEED,
        featureSubsetStrategy=FOREST_FEATURE_SUBSET,
        featuresCol="features",
        labelCol="label",
    )
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def logistic_regression(weight_col: str | None = None) -> LogisticRegression:
    lr = LogisticRegression(
        maxIter=LR_MAX_ITER,
        regParam=0.0,
        standardization=True,
        threshold=ALERT_THRESHOLD,
        featuresCol="features",
        labelCol="label",
    )
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def labelled_vectors(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("label", F.col("is_fraud").cast("double"))


def fit_tasks(df: DataFrame) -> int:
    return FIT_TASKS + df.count() // ROWS_PER_FIT_TASK


def spread_for_fit(df: DataFrame) -> DataFrame:
    """Deal and order the rows of an iterative fit by their ``features``.

    MLlib samples rows by partition. With partitions that depend on nothing but the rows,
    the same rows give the same model on every cluster.
    """
    key = F.xxhash64("features")
    return df.repartition(fit_tasks(df), key).sortWithinPartitions(key)


def fit_model(
    train: DataFrame,
    strategy: str = "weight",
    classifier: str = "forest",
    categorical: list[str] = CATEGORICAL,
    vocab: DataFrame | None = None,
    numeric: list[str] = NUMERIC,
    preparation: Transformer | None = None,
) -> PipelineModel:
    """Fit encoder and classifier on ``train`` (training feature rows with labels 0/1).

    ``strategy`` picks the class balancing (see ``cardrisk.operators.balancing``).
    ``preparation`` is applied to the rows first and becomes part of the model.
    """
    train = preparation.transform(train) if preparation else train
    enc = encoder(train, categorical, vocab if vocab is not None else vocabulary(train, categorical), numeric)
    encoded = enc.transform(train)
    if strategy == "weight":
        data, weight = balancing.with_class_weight(encoded), "weight"
    elif strategy == "centroid":
        decision = balancing.imbalance_decision(train).first()
        data = balancing.centroid_balanced(encoded, decision) if decision["is_imbalanced"] else encoded
        weight = None
    elif strategy == "sample":
        data, weight = balancing.undersampled(encoded), None
    elif strategy == "none":
        data, weight = encoded, None
    else:
        raise ValueError(f"unknown balancing strategy {strategy!r}")
    if classifier == "forest" and strategy != "centroid":
        sizes = [len(labels) for _, labels in model_vocabulary(enc)]
        slots = filled_slots(categorical, sizes)
        fitted = fit_forest(forest(weight), data, slots, numeric, sum(sizes) + len(numeric), fit_tasks(data))
    else:
        estimator = forest(weight) if classifier == "forest" else logistic_regression(weight)
        fitted = estimator.fit(spread_for_fit(labelled_vectors(data)))
    return PipelineModel(stages=[*([preparation] if preparation else []), *enc.stages, fitted])


def fraud_probability(probability: str = "probability") -> Column:
    return F.get(vector_to_array(F.col(probability)), 1)


def scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` (0/1 verdict), ``p_fraud`` (fraud probability) and
    ``fraud_margin``, the classifier's unrounded score, which ranks rows whose
    probabilities round to 0 or 1."""
    out = model.transform(rows).withColumn("p_fraud", fraud_probability())
    out = out.withColumn("fraud_margin", fraud_probability("rawPrediction"))
    return out.withColumn("prediction", F.when(F.col("p_fraud") >= ALERT_THRESHOLD, 1.0).otherwise(0.0))


def exact_auc(df: DataFrame, score: str, label: str, groups: list[str] | None = None) -> DataFrame:
    """Area under the ROC curve per group: the share of pairs of a positive and a negative
    row in which the positive one has the higher score, equal scores counting half. NULL
    for a group without both classes.

    Rows with the same score are combined first; the negatives below each score come from
    a running total over ranges of scores, so no task holds a whole group.
    """
    groups = groups or ["_all"]
    rows = df.withColumn("_all", F.lit(1))
    counts = rows.groupBy(*groups, F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    counts = running_total(counts, groups, [F.asc("_score")], F.col("_neg"), "_upto")
    wins = F.col("_pos") * (F.col("_upto") - 0.5 * F.col("_neg"))
    sums = counts.groupBy(*groups).agg(F.sum(wins).alias("_wins"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n")))
    return sums.select(*(g for g in groups if g != "_all"), auc.alias("auc"))


def confusion_metrics(df: DataFrame, label: str = "is_fraud", prediction: str = "prediction") -> DataFrame:
    """One row: test_rows, test_fraud, confusion cells, precision and recall."""
    y = F.col(label)
    p = F.col(prediction)
    counts = df.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(y == 1).alias("test_fraud"),
        F.count_if((p == 1) & (y == 1)).alias("true_pos"),
        F.count_if((p == 1) & (y == 0)).alias("false_pos"),
        F.count_if((p != 1) & (y == 1)).alias("false_neg"),
        F.count_if((p != 1) & (y == 0)).alias("true_neg"),
    )
    tp, fp, fn = F.col("true_pos"), F.col("false_pos"), F.col("false_neg")
    return counts.withColumn("precision", F.when(tp + fp > 0, tp / (tp + fp))).withColumn(
        "recall", F.when(tp + fn > 0, tp / (tp + fn))
    )


METRIC_COLUMNS = [
    "test_rows",
    "test_fraud",
    "true_pos",
    "false_pos",
    "false_neg",
    "true_neg",
    "precision",
    "recall",
    "auc",
]


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Confusion metrics and AUC of scored holdout rows, as one row."""
    cm = confusion_metrics(predictions).withColumn("_k", F.lit(1))
    auc = exact_auc(predictions, "fraud_margin", "is_fraud").withColumn("_k", F.lit(1))
    return cm.join(auc, "_k").select(*METRIC_COLUMNS)


#: Resamples behind a confidence interval: its ends then lie within about half a percent
#: point of the 2.5th and 97.5th percentile.
RESAMPLES = 1000


def _resampled_times(row_id: str, resample: str) -> Column:
    """How often a resample draws a row: Poisson with mean 1, by a hash, so that rows are
    drawn alike on every run and need not know of each other."""
    draw = F.shiftrightunsigned(F.xxhash64(F.col(row_id), F.col(resample)), 11) / float(1 << 53)
    chance, below, times = math.exp(-1), math.exp(-1), F.lit(0)
    for n in range(1, 12):
        times += (draw >= below).cast("int")
        chance /= n
        below += chance
    return times


def metric_intervals(predictions: DataFrame, row_id: str = "trans_num", resamples: int = RESAMPLES) -> DataFrame:
    """``metric, hits, cases, estimate, low, high``: accuracy, precision, recall and auc of
    scored rows with their 95% bootstrap intervals, all resamples in one pass.

    Rows with the same id are drawn together. Resample 0 is the data itself. Resamples in
    which a metric is undefined don't count.
    """
    numbers = F.explode(F.sequence(F.lit(0), F.lit(resamples))).alias("resample")
    drawn = predictions.select(row_id, "is_fraud", "prediction", "fraud_margin", numbers)
    times = F.when(F.col("resample") == 0, 1).otherwise(_resampled_times(row_id, "resample"))
    drawn = drawn.withColumn("times", times).where("times > 0")
    fraud = F.when(F.col("is_fraud") == 1, F.col("times")).otherwise(0)
    scores = drawn.groupBy("resample", "fraud_margin", (F.col("prediction") == 1).alias("flagged")).agg(
        F.sum(fraud).alias("pos"), F.sum(F.col("times") - fraud).alias("neg")
    )
    scores = running_total(scores, ["resample"], [F.asc("fraud_margin")], F.col("neg"), "upto")

    def total(value: Column, name: str) -> Column:
        return F.sum(value).alias(name)

    flagged, pos, neg = F.col("flagged"), F.col("pos"), F.col("neg")
    sums = scores.groupBy("resample").agg(
        total(pos, "p"), total(neg, "n"), total(F.when(flagged, pos).otherwise(0), "tp"),
        total(F.when(flagged, neg).otherwise(0), "fp"), total(pos * (F.col("upto") - 0.5 * neg), "wins"),
    )
    parts = {
        "accuracy": ("tp + n - fp", "p + n"), "precision": ("tp", "tp + fp"), "recall": ("tp", "p"), "auc": ("wins", "p * n")
    }
    rows = F.array(*(
        F.struct(F.lit(name).alias("metric"), F.expr(a).cast("double").alias("hits"), F.expr(b).cast("double").alias("cases"))
        for name, (a, b) in parts.items()
    ))
    values = sums.select("resample", F.explode(rows).alias("m")).select("resample", "m.*")
    values = values.withColumn("value", F.when(F.col("cases") > 0, F.col("hits") / F.col("cases")))
    own = F.col("resample") == 0

    def whole(name: str) -> Column:
        counted = F.when(F.col("metric") != "auc", F.max(F.when(own, F.col(name))))
        return counted.cast("long").alias(name)

    ends = F.percentile(F.when(~own, F.col("value")), F.array(F.lit(0.025), F.lit(0.975)))
    found = values.groupBy("metric").agg(
        whole("hits"), whole("cases"), F.max(F.when(own, F.col("value"))).alias("estimate"), ends.alias("ends")
    )
    known = F.col("estimate").isNotNull()
    low, high = (F.when(known, F.get("ends", F.lit(i))).alias(name) for i, name in enumerate(("low", "high")))
    return found.select("metric", "hits", "cases", "estimate", low, high)
