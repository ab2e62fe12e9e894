"""Feature tables shared by training, batch scoring and stream scoring.

One function derives the features for all three paths, so the model is always scored on
exactly the features it was trained on: card key, cardholder age at the transaction,
merchant category, merchant name, home-to-merchant distance and amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.geo import merchant_distance
from cardrisk.functions.text import age_at, clean_merchant, verdict_label
from cardrisk.functions.timestamps import feed_transaction_time, transaction_timestamp
from cardrisk.operators.joins import salted_join
from cardrisk.sources.schemas import SCORING_FEATURE_COLUMNS, TRAINING_FEATURE_COLUMNS, VERDICT_COLUMN, VERDICT_REPORT_COLUMNS

__all__ = [
    "with_transaction_time",
    "join_cardholders",
    "training_features",
    "training_features_with_time",
    "scoring_features",
    "scoring_features_with_lineage",
    "verdict_report",
]


def with_transaction_time(txns: DataFrame) -> DataFrame:
    """History rows with their wall-clock ``transaction_time``."""
    return txns.withColumn("transaction_time", transaction_timestamp("trans_date", "trans_time"))


def join_cardholders(rows: DataFrame, holders: DataFrame, row_id: str) -> DataFrame:
    """Inner join on ``cc_num``; rows of unknown cards drop, several records multiply.

    The fleet card's share of rows is split across tasks (see ``salted_join``).
    """
    return salted_join(rows, holders, "cc_num", F.col(row_id))


def _derived(joined: DataFrame) -> DataFrame:
    return (
        joined.withColumn("cardNum", F.col("cc_num").cast("string"))
        .withColumn("age", age_at(F.col("transaction_time"), F.col("dob")))
        .withColumn("merchant", clean_merchant(F.col("merchant")))
        .withColumn("distance", merchant_distance(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long")))
    )


def training_features_with_time(txns: DataFrame, holders: DataFrame) -> DataFrame:
    """Training features plus ``cc_num`` and ``transaction_time`` for time-based jobs."""
    rows = with_transaction_time(txns).select(
        "trans_num", "cc_num", "transaction_time", "category", "merchant", "amt", "merch_lat", "merch_long", "is_fraud"
    )
    homes = holders.select("cc_num", "lat", "long", "dob")
    return _derived(join_cardholders(rows, homes, "trans_num")).select(
        *TRAINING_FEATURE_COLUMNS, "cc_num", "transaction_time"
    )


def training_features(txns: DataFrame, holders: DataFrame) -> DataFrame:
    """Per labelled transaction and matching cardholder record: the model's inputs.

    Columns: trans_num, cardNum, age, category, merchant, distance, amt, is_fraud.
    History repeats stay repeated; a card with several records yields one row per record.
    """
    return training_features_with_time(txns, holders).select(*TRAINING_FEATURE_COLUMNS)


def scoring_features_with_lineage(lines: DataFrame, holders: DataFrame) -> DataFrame:
    """Scoring features plus the line's ``feed_seq``, ``received_at`` and ``cc_num``,
    and the cardholder record's ``updated_at``."""
    rows = lines.drop("first", "last").withColumn(
        "transaction_time", feed_transaction_time("trans_date", "trans_time")
    )
    people = holders.select("cc_num", "first", "last", "lat", "long", "dob", "updated_at")
    return _derived(join_cardholders(rows, people, "feed_seq")).select(
        *SCORING_FEATURE_COLUMNS, "feed_seq", "received_at", "cc_num", "updated_at"
    )


def scoring_features(lines: DataFrame, holders: DataFrame) -> DataFrame:
    """Scoring features of parsed feed lines; names come from the cardholder record."""
    return scoring_features_with_lineage(lines, holders).select(*SCORING_FEATURE_COLUMNS)


def verdict_report(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """The report's columns (no distance) and the verdict text of ``prediction``."""
    return scored.withColumn(VERDICT_COLUMN, verdict_label(F.col(prediction))).select(*VERDICT_REPORT_COLUMNS)
