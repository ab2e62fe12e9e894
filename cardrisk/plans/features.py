"""Feature, timestamp and feed-parsing jobs.

Each job is a function of ``(spark, tables_dir)`` that returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over the raw tables; the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import timestamps
from cardrisk.functions.geo import merchant_distance
from cardrisk.functions.text import clean_merchant
from cardrisk.operators.asof import latest_version_as_of
from cardrisk.operators import features as feats
from cardrisk.plans import inputs
from cardrisk.plans.sql import CLASSIFIED_FEED, FEED_TIME, SCORING_FEATURES, TRAINING_FEATURES, UNIQUE_TXNS, haversine
from cardrisk.sources import feed_lines


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history row and matching cardholder record: card key, age, category,
    merchant, distance from home, amount and label."""
    return feats.training_features(inputs.history(spark, tables_dir), inputs.cardholders(spark, tables_dir))


TRAINING_FEATURES_SQL = f"""
WITH {TRAINING_FEATURES}
SELECT trans_num, cardNum, age, category, merchant, distance, amt, is_fraud FROM tf
"""


def transaction_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wall-clock transaction time per distinct transaction of the history."""
    return inputs.unique_history(spark, tables_dir).select(
        "trans_num", timestamps.transaction_timestamp().alias("transaction_time")
    )


TRANSACTION_TIMESTAMP_SQL = f"""
WITH {UNIQUE_TXNS}
SELECT trans_num, transaction_time FROM utx
"""


def unknown_card_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose card is missing from the cardholder master.

    A left anti join: it keeps no cardholder columns, so the hot fleet card causes no
    output blow-up, and AQE can split a skewed partition of the history side.
    """
    holders = inputs.cardholders(spark, tables_dir).select("cc_num").distinct()
    history = inputs.history(spark, tables_dir)
    return history.join(holders, "cc_num", "left_anti").select(*history.columns)


UNKNOWN_CARD_TRANSACTIONS_SQL = """
SELECT * FROM card_txns t WHERE NOT EXISTS (SELECT 1 FROM cardholders h WHERE h.cc_num = t.cc_num)
"""


def parse_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw feed lines as typed 12-field transactions."""
    return inputs.parsed_lines(spark, tables_dir)


PARSE_TRANSACTION_LINES_SQL = f"""
WITH {CLASSIFIED_FEED}
SELECT * FROM lines
"""


def reject_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that cannot be parsed, each with the first reason that applies."""
    return feed_lines.reject_feed_lines(inputs.feed(spark, tables_dir))


REJECT_FEED_LINES_SQL = f"""
WITH {CLASSIFIED_FEED}
SELECT feed_seq, value, reason FROM fclass WHERE reason IS NOT NULL
"""


def feed_transaction_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local transaction date of each parsed line, read as written (offset ignored)."""
    return inputs.parsed_lines(spark, tables_dir).select(
        "feed_seq",
        F.col("trans_date").alias("trans_date_text"),
        timestamps.feed_transaction_date("trans_date").alias("trans_date"),
    )


FEED_TRANSACTION_DATE_SQL = f"""
WITH {CLASSIFIED_FEED}
SELECT feed_seq, trans_date AS trans_date_text,
       CASE WHEN regexp_full_match(substr(trans_date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_cast(substr(trans_date, 1, 10) AS DATE) END AS trans_date
FROM lines
"""


def scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring features of the parsed feed lines joined to every matching cardholder
    record; names come from the record, not the line."""
    return feats.scoring_features(inputs.parsed_lines(spark, tables_dir), inputs.cardholders(spark, tables_dir))


SCORING_FEATURES_SQL = f"""
WITH {SCORING_FEATURES}
SELECT cardNum, trans_num, transaction_time, first, last, age, category, merchant, distance, amt FROM sf
"""

# Stand-in prediction used to check the report without a model: large amounts are fraud.
STAND_IN_FRAUD_AMOUNT = 200.0


def stand_in_prediction(amt: Column) -> Column:
    return F.when(amt > STAND_IN_FRAUD_AMOUNT, F.lit(1.0)).when(amt.isNotNull(), F.lit(0.0))


def verdict_report_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict report built from scoring features and a stand-in prediction
    (fraud when the amount exceeds 200), checking columns and verdict text."""
    rows = feats.scoring_features(inputs.parsed_lines(spark, tables_dir), inputs.cardholders(spark, tables_dir))
    return feats.verdict_report(rows.withColumn("prediction", stand_in_prediction(F.col("amt"))))


VERDICT_REPORT_FIXED_SQL = f"""
WITH {SCORING_FEATURES}
SELECT cardNum, trans_num, transaction_time, first, last, age, category, merchant, amt,
       CASE WHEN amt > 200 THEN 'Fraud' WHEN amt IS NOT NULL THEN 'Not Fraud' END AS fraud_or_non_fraud
FROM sf
"""


def late_arriving_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines received more than an hour after the transaction's own instant."""
    lines = inputs.parsed_lines(spark, tables_dir)
    event_at = timestamps.feed_event_instant("trans_date", "trans_time")
    lateness = F.floor((F.unix_micros("received_at") - F.unix_micros("event_at")) / F.lit(1_000_000)).cast("bigint")
    return (
        lines.withColumn("event_at", event_at)
        .where(F.col("event_at").isNotNull())
        .withColumn("lateness_seconds", lateness)
        .where(F.col("lateness_seconds") > 3600)
        .select("feed_seq", "trans_num", "event_at", "received_at", "lateness_seconds")
    )


LATE_ARRIVING_FEED_LINES_SQL = f"""
WITH {CLASSIFIED_FEED},
ev AS (
  SELECT feed_seq, trans_num, received_at, {FEED_TIME} AS local_time,
         regexp_extract(trans_date, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1) AS z
  FROM lines),
ev2 AS (
  SELECT *, CASE WHEN z = 'Z' THEN 0
                 WHEN z <> '' THEN (CASE WHEN z[1] = '-' THEN -1 ELSE 1 END)
                      * (CAST(z[2:3] AS INTEGER) * 3600 + CAST(z[5:6] AS INTEGER) * 60) END AS off
  FROM ev),
ev3 AS (
  SELECT feed_seq, trans_num, received_at,
         to_timestamp(epoch(local_time) - off) AS event_at
  FROM ev2 WHERE local_time IS NOT NULL AND off IS NOT NULL)
SELECT feed_seq, trans_num, event_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(event_at)) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM ev3
WHERE floor((epoch_us(received_at) - epoch_us(event_at)) / 1000000.0) > 3600
"""


def dedupe_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction id of the valid lines: its first arrival, the number of
    copies and the last arrival time. One map-side-combined aggregate keyed by the
    uniformly distributed transaction id."""
    lines = inputs.parsed_lines(spark, tables_dir).where(F.col("trans_num").isNotNull())
    return lines.groupBy("trans_num").agg(
        F.min_by(F.struct("feed_seq", "received_at"), F.col("feed_seq")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.max("received_at").alias("last_received_at"),
    ).select("trans_num", "first.feed_seq", "first.received_at", "copies", "last_received_at")


DEDUPE_FEED_LINES_SQL = f"""
WITH {CLASSIFIED_FEED}
SELECT trans_num, min(feed_seq) AS feed_seq, arg_min(received_at, feed_seq) AS received_at,
       count(*) AS copies, max(received_at) AS last_received_at
FROM lines WHERE trans_num IS NOT NULL GROUP BY trans_num
"""


def clean_merchant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw merchant spelling of the history and the feed, its cleaned form (double
    quotes removed), where it occurs, and how many spellings share the cleaned form."""
    hist = inputs.history(spark, tables_dir).select(
        F.col("merchant").alias("raw"), F.lit(True).alias("h"), F.lit(False).alias("f")
    )
    feed = inputs.parsed_lines(spark, tables_dir).select(
        F.col("merchant").alias("raw"), F.lit(False).alias("h"), F.lit(True).alias("f")
    )
    names = (
        hist.unionByName(feed)
        .where(F.col("raw").isNotNull())
        .groupBy("raw")
        .agg(F.max("h").alias("in_history"), F.max("f").alias("in_feed"))
        .withColumn("cleaned", clean_merchant(F.col("raw")))
    )
    collisions = names.groupBy("cleaned").agg(F.count(F.lit(1)).alias("collisions"))
    return names.join(collisions, "cleaned").select("raw", "cleaned", "in_history", "in_feed", "collisions")


CLEAN_MERCHANT_NAMES_SQL = f"""
WITH {CLASSIFIED_FEED},
raw AS (
  SELECT merchant AS raw, true AS h, false AS f FROM card_txns WHERE merchant IS NOT NULL
  UNION ALL
  SELECT merchant, false, true FROM lines WHERE merchant IS NOT NULL),
names AS (
  SELECT raw, replace(raw, '"', '') AS cleaned, bool_or(h) AS in_history, bool_or(f) AS in_feed
  FROM raw GROUP BY raw)
SELECT raw, cleaned, in_history, in_feed, count(*) OVER (PARTITION BY cleaned) AS collisions FROM names
"""


def point_in_time_cardholder_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with the cardholder record that was current when it happened
    (latest ``updated_at`` at or before the transaction time, read as UTC), and the
    distance from that record's home."""
    txns = inputs.unique_history(spark, tables_dir).withColumn("t", timestamps.transaction_timestamp())
    events = txns.where(F.col("t").isNotNull()).select(
        "trans_num",
        "cc_num",
        "merch_lat",
        "merch_long",
        (timestamps.epoch_seconds_ntz(F.col("t")) * F.lit(1_000_000)).alias("t_us"),
    )
    versions = (
        inputs.cardholders(spark, tables_dir)
        .dropDuplicates(["cc_num", "updated_at"])
        .select("cc_num", F.unix_micros("updated_at").alias("v_us"), "updated_at", "lat", "long")
    )
    joined = latest_version_as_of(events, versions, "cc_num", "t_us", "v_us", ["updated_at", "lat", "long"])
    home_lat, home_long = F.col("_version.lat"), F.col("_version.long")
    return joined.where(F.col("_version").isNotNull()).select(
        "trans_num",
        "cc_num",
        F.col("_version.updated_at").alias("version_updated_at"),
        home_lat.alias("home_lat"),
        home_long.alias("home_long"),
        merchant_distance(home_lat, home_long, F.col("merch_lat"), F.col("merch_long")).alias("distance"),
    )


POINT_IN_TIME_CARDHOLDER_JOIN_SQL = f"""
WITH {UNIQUE_TXNS},
e AS (SELECT trans_num, cc_num, merch_lat, merch_long, epoch_us(transaction_time) AS t_us
      FROM utx WHERE transaction_time IS NOT NULL),
v AS (SELECT DISTINCT ON (cc_num, updated_at) cc_num, updated_at, lat, long, epoch_us(updated_at) AS v_us FROM cardholders)
SELECT e.trans_num, e.cc_num, v.updated_at AS version_updated_at, v.lat AS home_lat, v.long AS home_long,
       round({haversine('v.lat', 'v.long', 'e.merch_lat', 'e.merch_long')}, 2) AS distance
FROM e ASOF JOIN v ON e.cc_num = v.cc_num AND e.t_us >= v.v_us
"""
