"""Loading the inputs of a job from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import features
from cardrisk.sources import feed_lines, tables


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_card_txns(spark, tables_dir)


def unique_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.unique_transactions(history(spark, tables_dir))


def cardholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_cardholders(spark, tables_dir)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_txn_feed(spark, tables_dir)


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_lines.parse_transaction_lines(feed(spark, tables_dir))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training features with ``cc_num`` and ``transaction_time``."""
    return features.training_features_with_time(history(spark, tables_dir), cardholders(spark, tables_dir))


def scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring features with line lineage (feed_seq, received_at, cc_num, updated_at)."""
    return features.scoring_features_with_lineage(parsed_lines(spark, tables_dir), cardholders(spark, tables_dir))
