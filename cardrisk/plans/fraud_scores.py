"""Fraud scores that people can work with: as probabilities, and with their reasons."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import training
from cardrisk.operators.reasons import with_reasons
from cardrisk.plans.modeling import FEATURE_BLOCKS, model_store, split_rows, trained_model
from cardrisk.plans.monitoring import scoreable_transactions
from cardrisk.session import cut_lineage

#: Rows with a split bucket below the first number teach the forest, those below the
#: second its calibration.
FOREST_BUCKETS, CALIBRATION_BUCKETS = 50, 70


def calibrated(model: PipelineModel, rows: DataFrame) -> PipelineModel:
    """``model`` with a last stage that turns its fraud score into ``fraud_probability``:
    the non-decreasing function of the score that fits the labels of ``rows`` best. The
    model should not have learnt from these rows."""
    fit = IsotonicRegression(
        featuresCol="probability", featureIndex=1, labelCol="label", predictionCol="fraud_probability"
    )
    scored = training.labelled_vectors(model.transform(rows)).select("probability", "label")
    return PipelineModel(stages=[*model.stages, fit.fit(scored)])


def calibrate_fraud_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud probabilities at face value for labelled transactions that the forest never
    saw. Class weights inflate the forest's own score. Forest and calibration are saved as
    one model."""
    rows = cut_lineage(split_rows(spark, tables_dir))
    bucket = F.col("bucket")
    forest = training.fit_model(rows.where(bucket < FOREST_BUCKETS))
    unseen = rows.where(bucket >= FOREST_BUCKETS)
    model = calibrated(forest, unseen.where(bucket < CALIBRATION_BUCKETS))
    model_store(spark, tables_dir, "-calibrated").save(model)
    role = F.when(bucket < CALIBRATION_BUCKETS, "calibration").otherwise("holdout")
    return model.transform(unseen).select(
        "trans_num", role.alias("role"), F.col("is_fraud").cast("int").alias("is_fraud"),
        training.fraud_probability().alias("raw_score"), "fraud_probability",
    )


def explain_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the saved model suspects each new transaction: how much each of its features
    raised or lowered the fraud score, from the score that all transactions start with."""
    rows, _ = with_reasons(trained_model(spark, tables_dir), scoreable_transactions(spark, tables_dir))
    by = [F.get("reasons", F.lit(i)).alias(f"by_{block}") for i, block in enumerate(FEATURE_BLOCKS)]
    top = F.get(F.array(*map(F.lit, FEATURE_BLOCKS)), F.array_position("reasons", F.array_max("reasons")).cast("int") - 1)
    return rows.select("trans_num", "amt", F.col("p_fraud").alias("fraud_score"), "base", *by, top.alias("top_reason"))
