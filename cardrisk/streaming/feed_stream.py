"""Structured Streaming jobs over the arriving transaction feed.

The feed is any stream of rows (feed_seq, received_at, value), here files landing in a
folder. The jobs are:

* first-arrival dedupe: each transaction id is passed on once, from its copy with the
  smallest ``feed_seq``; later copies, in any later micro-batch, are dropped. The first
  line of every id lives in the query's checkpointed state store, not in a table that
  is re-read, and the result is appended to a first-arrival table.
* running aggregates (hourly volume, per-card totals, velocity alerts) read the
  first-arrival table as a stream, drop its repeated emissions with the native dedupe
  state, and run a streaming aggregation in update mode whose changed rows are appended
  to a changelog table, one folder per micro-batch; the current table is the latest
  version of every key.
* scoring: every micro-batch is scored by the batch scorer and written to verdict and
  reject tables, one folder per micro-batch.

Per-batch folders are written with overwrite, so a micro-batch replayed after a failure
or restart replaces its own output instead of adding to it: no row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrisk.functions.timestamps import feed_transaction_time
from cardrisk.sources import feed_lines
from cardrisk.sources.schemas import PARSED_FEED_LINES, TXN_FEED

BATCH_COLUMN = "batch"


def read_feed_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Feed rows of the Parquet files matching ``pattern`` in ``folder``, as a stream. A
    table that is itself a folder of files, as Spark writes it, counts as one match."""
    reader = spark.readStream.schema(TXN_FEED)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # braces make a path pattern of any name; a plain path would have to be a folder
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def first_arrival_updates(lines: DataFrame) -> DataFrame:
    """Per transaction id, its line with the smallest ``feed_seq`` so far.

    A native streaming aggregation: the first line of every id is kept in the
    checkpointed state store. In update mode a micro-batch emits the ids it touched;
    an id touched again by a later copy is emitted again with the same first line, so
    a later copy is never passed on.
    """
    cols = PARSED_FEED_LINES.fieldNames()
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("feed_seq"))
    return (
        lines.where(F.col("trans_num").isNotNull())
        .groupBy("trans_num")
        .agg(first.alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def first_arrival_table(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Read the first-arrival table: one row per id (repeated emissions collapse)."""
    cols = PARSED_FEED_LINES.fieldNames()
    rows = spark.read.schema(PARSED_FEED_LINES).parquet(silver_dir)
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("feed_seq"))
    return rows.groupBy("trans_num").agg(first.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def read_first_arrivals(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The first-arrival table as a stream, each id once (native dedupe state)."""
    stream = spark.readStream.schema(PARSED_FEED_LINES).parquet(silver_dir)
    return stream.dropDuplicates(["trans_num"])


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_dedupe(feed: DataFrame, silver_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's first arrivals to the first-arrival table. A replayed
    batch appends identical rows, which reading the table collapses."""

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("append").parquet(silver_dir)

    updates = first_arrival_updates(feed_lines.parse_transaction_lines(feed))
    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_changelog(
    updates: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation in update mode; append each micro-batch's changed
    rows to ``out_dir/batch=<id>`` (overwritten when a batch is replayed)."""

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/{BATCH_COLUMN}={batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def current_table(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Latest version of every key in a changelog table."""
    try:
        log = spark.read.parquet(out_dir)
    except Exception as err:  # nothing written yet: an empty stream
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def event_time() -> Column:
    """Local wall-clock event time of a parsed line (date as written + time text)."""
    return feed_transaction_time("trans_date", "trans_time")


def hourly_updates(lines: DataFrame) -> DataFrame:
    """Per (hour, card) running count and amount; distinct cards per hour are counted
    from these pairs when the table is read, since streaming aggregates cannot count
    distinct values."""
    timed = lines.withColumn("event_time", event_time()).where(F.col("event_time").isNotNull())
    return timed.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "cc_num").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amt").alias("amount")
    )


HOURLY_PAIRS_SCHEMA = "hour_start timestamp_ntz, cc_num bigint, txns bigint, amount double"


def hourly_volume(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("hour_start").agg(
        F.sum("txns").alias("txns"), F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("cards")
    )


def card_total_updates(lines: DataFrame) -> DataFrame:
    """Per card running transactions, spend, latest event time and latest arrival."""
    return lines.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amt").alias("amount"),
        F.max(event_time()).alias("last_event_time"),
        F.max("received_at").alias("last_received_at"),
    )


CARD_TOTALS_SCHEMA = "cc_num bigint, txns bigint, amount double, last_event_time timestamp_ntz, last_received_at timestamp"

VELOCITY_WINDOW = "10 minutes"
VELOCITY_MIN_TXNS = 3


def velocity_alerts(lines: DataFrame) -> DataFrame:
    """Per card and fixed ten-minute event-time window with enough transactions for an
    alert: running count and amount."""
    timed = lines.withColumn("event_time", event_time()).where(F.col("event_time").isNotNull())
    windows = timed.groupBy("cc_num", F.window("event_time", VELOCITY_WINDOW).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amt").alias("amount")
    )
    return windows.where(F.col("txns") >= VELOCITY_MIN_TXNS)


VELOCITY_SCHEMA = "cc_num bigint, window_start timestamp_ntz, txns bigint, amount double"


def start_scoring(
    feed: DataFrame,
    score: Callable[[DataFrame, str, str], None],
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each micro-batch with ``score(batch, verdicts_path, rejects_path)``."""

    def each(df: DataFrame, batch_id: int) -> None:
        score(df, f"{out_dir}/verdicts/{BATCH_COLUMN}={batch_id}", f"{out_dir}/rejects/{BATCH_COLUMN}={batch_id}")

    writer = feed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
