"""Stream jobs over the feed table: each runs Structured Streaming queries over the
feed file to completion (``availableNow``) with their own checkpoints, then returns the
table they maintain. The running aggregates read the first-arrival table written by the
dedupe query. In production the same start functions run continuously over a landing
folder of feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.plans import inputs
from cardrisk.plans.modeling import trained_model
from cardrisk.plans.scoring import score_batch
from cardrisk.plans.sql import CLASSIFIED_FEED, FEED_TIME
from cardrisk.session import fresh_dir
from cardrisk.sources.schemas import VERDICT_REPORT_COLUMNS
from cardrisk.streaming import feed_stream as fs

FEED_FILE = "txn_feed.parquet"


def feed_as_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.read_feed_stream(spark, tables_dir, FEED_FILE)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _first_arrivals(spark: SparkSession, tables_dir: str) -> str:
    out = fresh_dir(spark, "stream-dedupe")
    _finish(fs.start_dedupe(feed_as_stream(spark, tables_dir), f"{out}/table", f"{out}/checkpoint"))
    return f"{out}/table"


def stream_dedupe_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction once, from its first arrival, as maintained by the stream."""
    return fs.first_arrival_table(spark, _first_arrivals(spark, tables_dir))


def _changelog(spark, tables_dir, name, updates_of) -> str:
    silver = _first_arrivals(spark, tables_dir)
    out = fresh_dir(spark, name)
    updates = updates_of(fs.read_first_arrivals(spark, silver))
    _finish(fs.start_changelog(updates, f"{out}/table", f"{out}/checkpoint"))
    return f"{out}/table"


def stream_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly transactions, amount and distinct cards by event time, late lines included."""
    table = _changelog(spark, tables_dir, "stream-hourly", fs.hourly_updates)
    pairs = fs.current_table(spark, table, ["hour_start", "cc_num"], fs.HOURLY_PAIRS_SCHEMA)
    return fs.hourly_volume(pairs)


def stream_card_spend_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-card transactions, spend, last event time and last arrival."""
    table = _changelog(spark, tables_dir, "stream-card-totals", fs.card_total_updates)
    return fs.current_table(spark, table, ["cc_num"], fs.CARD_TOTALS_SCHEMA).select(
        "cc_num", "txns", "amount", "last_event_time", "last_received_at"
    )


def stream_card_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with three or more transactions in one fixed ten-minute window."""
    table = _changelog(spark, tables_dir, "stream-velocity", fs.velocity_alerts)
    alerts = fs.current_table(spark, table, ["cc_num", "window_start"], fs.VELOCITY_SCHEMA)
    return alerts.select("cc_num", "window_start", "txns", "amount")


def score_transaction_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the feed scored as a stream with the saved model."""
    model = trained_model(spark, tables_dir)
    out = fresh_dir(spark, "stream-scoring")

    def score(batch: DataFrame, verdicts_path: str, rejects_path: str) -> None:
        holders = inputs.cardholders(spark, tables_dir)
        score_batch(model, batch, holders, verdicts_path, rejects_path, mode="overwrite")

    _finish(fs.start_scoring(feed_as_stream(spark, tables_dir), score, out, f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/verdicts").select(*VERDICT_REPORT_COLUMNS)


# Expected results of the stream jobs, stated over the whole feed at once.
_FIRST_ARRIVALS = f"""
{CLASSIFIED_FEED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY feed_seq) AS rn
           FROM lines WHERE trans_num IS NOT NULL),
firsts AS (SELECT * EXCLUDE (rn), {FEED_TIME} AS t FROM ranked WHERE rn = 1)
"""

STREAM_DEDUPE_FEED_SQL = f"""
WITH {_FIRST_ARRIVALS}
SELECT feed_seq, received_at, cc_num, first, last, trans_num, trans_date, trans_time, unix_time,
       category, merchant, amt, merch_lat, merch_long
FROM firsts
"""

STREAM_HOURLY_VOLUME_SQL = f"""
WITH {_FIRST_ARRIVALS}
SELECT date_trunc('hour', t) AS hour_start, count(*) AS txns, sum(amt) AS amount, count(DISTINCT cc_num) AS cards
FROM firsts WHERE t IS NOT NULL GROUP BY 1
"""

STREAM_CARD_SPEND_TOTALS_SQL = f"""
WITH {_FIRST_ARRIVALS}
SELECT cc_num, count(*) AS txns, sum(amt) AS amount, max(t) AS last_event_time, max(received_at) AS last_received_at
FROM firsts GROUP BY cc_num
"""

STREAM_CARD_VELOCITY_ALERTS_SQL = f"""
WITH {_FIRST_ARRIVALS}
SELECT cc_num, time_bucket(INTERVAL 10 MINUTE, t) AS window_start, count(*) AS txns, sum(amt) AS amount
FROM firsts WHERE t IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3
"""
