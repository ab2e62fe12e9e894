"""Readers for the three input tables.

Each reader binds columns by name and casts them to the declared type, so a table with
extra columns or a different column order still reads correctly. Only a projection is
added on top of the scan: Catalyst prunes unused columns and pushes filters down to the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to their declared types."""
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_cardholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardholder master: one or more record versions per card."""
    return bind(spark.read.parquet(table_path(tables_dir, "cardholders")), schemas.CARDHOLDERS)


def read_card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled transaction history, exactly as exported (repeats included)."""
    return bind(spark.read.parquet(table_path(tables_dir, "card_txns")), schemas.CARD_TXNS)


def read_txn_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed lines with their arrival sequence number and time."""
    return bind(spark.read.parquet(table_path(tables_dir, "txn_feed")), schemas.TXN_FEED)


def read_verdict_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts in the order in which the scoring stream wrote them."""
    return bind(spark.read.parquet(table_path(tables_dir, "verdict_log")), schemas.VERDICT_LOG)


def unique_transactions(txns: DataFrame) -> DataFrame:
    """One row per ``trans_num``.

    The history export re-sends some rows; copies are equal in every column, so any copy
    may stand for the transaction. The aggregate is keyed by the uniformly distributed
    transaction id and combines map-side, so it neither skews nor ships the copies.
    """
    return txns.dropDuplicates(["trans_num"])


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw transaction lines from headerless text files, shaped like the feed table.

    Every line is kept (no header is skipped; a header line is rejected by the parser
    with its own reason). ``received_at`` is the file's modification time and
    ``feed_seq`` numbers lines by file split and position, which is stable for the same
    files and split size.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_modification_time").alias("received_at")
    )
    return lines.select(
        F.monotonically_increasing_id().alias("feed_seq"), F.col("received_at").cast("timestamp"), "value"
    )
