"""Card activity analytics: velocity, gaps, sessions, running statistics, travel speed,
new merchants, repeated charges and rolling spend.

All of them read the history once per transaction id and order a card's transactions by
(transaction_time, trans_num). Ordered per-card work uses the chunked scans of
``cardrisk.operators.sequences`` so that a very busy card is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.functions.geo import haversine_km
from cardrisk.functions.timestamps import epoch_seconds_ntz, transaction_timestamp
from cardrisk.operators import sequences as seq
from cardrisk.plans import inputs
from cardrisk.plans.sql import UNIQUE_TXNS, haversine
from cardrisk.session import cut_lineage

# A card's transactions ordered by time, then id; rows without a time are left out.
_ORDERED = f"""
{UNIQUE_TXNS},
k AS (SELECT * FROM utx WHERE transaction_time IS NOT NULL)
"""


def timed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct history transactions that have a valid transaction time."""
    return (
        inputs.unique_history(spark, tables_dir)
        .withColumn("transaction_time", transaction_timestamp())
        .where(F.col("transaction_time").isNotNull())
    )


def card_velocity_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each transaction: count and amount of the card's transactions in the hour
    up to and including it."""
    return _velocity(timed_transactions(spark, tables_dir))


def _velocity(timed: DataFrame) -> DataFrame:
    rows = seq.chunked(timed)
    scored = seq.with_recent_window(
        rows, 3600, {"txns_1h": F.count(F.lit(1)), "amount_1h": F.sum("amt")}
    )
    return scored.select("trans_num", "cc_num", "txns_1h", "amount_1h")


CARD_VELOCITY_1H_SQL = f"""
WITH {_ORDERED}
SELECT trans_num, cc_num,
       count(*) OVER w AS txns_1h, sum(amt) OVER w AS amount_1h
FROM k
WINDOW w AS (PARTITION BY cc_num ORDER BY epoch(transaction_time) RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)
"""


def time_since_previous_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each transaction: seconds since the card's previous transaction."""
    return _gaps(timed_transactions(spark, tables_dir))


def _gaps(timed: DataFrame) -> DataFrame:
    rows = seq.with_previous(seq.chunked(timed), ["_ts"])
    return rows.select("trans_num", "cc_num", (F.col("_ts") - F.col("_prev._ts")).cast("bigint").alias("seconds_since_prev"))


TIME_SINCE_PREVIOUS_TRANSACTION_SQL = f"""
WITH {_ORDERED}
SELECT trans_num, cc_num,
       CAST(epoch(transaction_time) - epoch(lag(transaction_time) OVER (PARTITION BY cc_num ORDER BY transaction_time, trans_num)) AS BIGINT)
         AS seconds_since_prev
FROM k
"""


def amount_vs_card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard score of each amount against the card's own earlier amounts."""
    return _amount_scores(timed_transactions(spark, tables_dir))


def _amount_scores(timed: DataFrame) -> DataFrame:
    rows = seq.chunked(timed.where(F.col("amt").isNotNull()))
    stats = seq.with_prior_stats(rows, "amt")
    z = F.when(F.col("prior_std") > 0, (F.col("amt") - F.col("prior_mean")) / F.col("prior_std"))
    return stats.select("trans_num", "cc_num", "prior_count", "prior_mean", "prior_std", z.alias("zscore"))


AMOUNT_VS_CARD_HISTORY_SQL = f"""
WITH {_ORDERED},
a AS (
  SELECT trans_num, cc_num, amt,
         count(amt) OVER w AS prior_count, avg(amt) OVER w AS prior_mean, stddev_samp(amt) OVER w AS prior_std
  FROM k WHERE amt IS NOT NULL
  WINDOW w AS (PARTITION BY cc_num ORDER BY transaction_time, trans_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT trans_num, cc_num, prior_count, prior_mean,
       CASE WHEN prior_count >= 2 THEN prior_std END AS prior_std,
       CASE WHEN prior_count >= 2 AND prior_std > 0 THEN (amt - prior_mean) / prior_std END AS zscore
FROM a
"""


def card_rolling_7d_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's daily spend and its rolling seven-day total.

    Daily totals come from a map-side-combined aggregate; the rolling sum then runs
    over at most one row per card and day, so a busy card costs no more than a quiet
    one in that window.
    """
    daily = (
        timed_transactions(spark, tables_dir)
        .where(F.col("amt").isNotNull())
        .withColumn("day", F.to_date("transaction_time"))
        .groupBy("cc_num", "day")
        .agg(F.sum("amt").alias("day_amount"), F.count(F.lit(1)).alias("day_txns"))
    )
    day_number = F.unix_date("day")
    w = Window.partitionBy("cc_num").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select("cc_num", "day", "day_amount", "day_txns", F.sum("day_amount").over(w).alias("rolling_7d_amount"))


CARD_ROLLING_7D_SPEND_SQL = f"""
WITH {_ORDERED},
d AS (SELECT cc_num, CAST(transaction_time AS DATE) AS day, sum(amt) AS day_amount, count(*) AS day_txns
      FROM k WHERE amt IS NOT NULL GROUP BY 1, 2)
SELECT cc_num, day, day_amount, day_txns,
       sum(day_amount) OVER (PARTITION BY cc_num ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
         AS rolling_7d_amount
FROM d
"""

# Pairs farther apart than this many kilometres ...
TRAVEL_MIN_KM = 500.0
# ... and needing a speed above this many kilometres per hour are flagged.
TRAVEL_MAX_KMH = 800.0


def impossible_travel_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive transactions of a card at merchants too far apart for the time
    between them (over 500 km and over 800 km/h; no time at all is infinitely fast)."""
    rows = seq.chunked(
        timed_transactions(spark, tables_dir).where(F.col("merch_lat").isNotNull() & F.col("merch_long").isNotNull())
    )
    prev = seq.with_previous(rows, ["_ts", "merch_lat", "merch_long"]).where(F.col("_prev").isNotNull())
    km = haversine_km(F.col("_prev.merch_lat"), F.col("_prev.merch_long"), F.col("merch_lat"), F.col("merch_long"))
    seconds = (F.col("_ts") - F.col("_prev._ts")).cast("bigint")
    pairs = prev.select(
        "cc_num", F.col("_prev._id").alias("prev_trans_num"), "trans_num", km.alias("km"), seconds.alias("seconds")
    )
    fast = (F.col("seconds") == 0) | (F.col("km") / (F.col("seconds") / 3600.0) > TRAVEL_MAX_KMH)
    return pairs.where((F.col("km") > TRAVEL_MIN_KM) & fast)


IMPOSSIBLE_TRAVEL_PAIRS_SQL = f"""
WITH {_ORDERED},
p AS (
  SELECT cc_num, trans_num, merch_lat, merch_long, transaction_time,
         lag(trans_num) OVER w AS prev_trans_num, lag(merch_lat) OVER w AS plat,
         lag(merch_long) OVER w AS plong, lag(transaction_time) OVER w AS ptime
  FROM k WHERE merch_lat IS NOT NULL AND merch_long IS NOT NULL
  WINDOW w AS (PARTITION BY cc_num ORDER BY transaction_time, trans_num)),
q AS (
  SELECT cc_num, prev_trans_num, trans_num, {haversine('plat', 'plong', 'merch_lat', 'merch_long')} AS km,
         CAST(epoch(transaction_time) - epoch(ptime) AS BIGINT) AS seconds
  FROM p WHERE prev_trans_num IS NOT NULL)
SELECT * FROM q WHERE km > 500 AND (seconds = 0 OR km / (seconds / 3600.0) > 800)
"""


def first_time_merchant_for_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag transactions at a merchant the card has not used before.

    The first transaction of each (card, merchant) is found by a map-side-combined
    ``min`` and marked by a join on the transaction id, which is unique and evenly
    spread; no window holds a whole card.
    """
    return _new_merchants(timed_transactions(spark, tables_dir))


def _new_merchants(timed: DataFrame) -> DataFrame:
    rows = timed.where(F.col("merchant").isNotNull())
    firsts = (
        rows.groupBy("cc_num", "merchant")
        .agg(F.min(F.struct("transaction_time", "trans_num")).alias("first"))
        .select(F.col("first.trans_num").alias("trans_num"), F.lit(True).alias("is_new_merchant"))
    )
    return rows.join(firsts, "trans_num", "left").select(
        "trans_num", "cc_num", "merchant", F.coalesce("is_new_merchant", F.lit(False)).alias("is_new_merchant")
    )


FIRST_TIME_MERCHANT_FOR_CARD_SQL = f"""
WITH {_ORDERED}
SELECT trans_num, cc_num, merchant,
       row_number() OVER (PARTITION BY cc_num, merchant ORDER BY transaction_time, trans_num) = 1 AS is_new_merchant
FROM k WHERE merchant IS NOT NULL
"""

REPEAT_WINDOW_SECONDS = 86_400


def repeated_charges(rows: DataFrame, window_seconds: int = REPEAT_WINDOW_SECONDS) -> DataFrame:
    """Pairs of rows (cc_num, merchant, amt, trans_num, transaction_time) of one card at
    the same merchant for the same amount, the second at most ``window_seconds`` after
    the first in (time, id) order.

    A band join: each charge is keyed by (card, merchant, amount, day number); the later
    charge of a pair lies in the same day or the next, so later charges are matched
    against their own day and the day before. Only pairs at most two days apart are
    ever compared.
    """
    ts = epoch_seconds_ntz(F.col("transaction_time"))
    keyed = rows.select(
        "cc_num", "merchant", "amt", "trans_num", "transaction_time",
        ts.alias("ts"), F.floor(ts / window_seconds).cast("long").alias("day"),
    )
    first = keyed.select(
        "cc_num", "merchant", "amt", "day",
        F.col("trans_num").alias("first_trans_num"), F.col("transaction_time").alias("t1"), F.col("ts").alias("ts1"),
    )
    second = keyed.select(
        "cc_num", "merchant", "amt", F.explode(F.array(F.col("day"), F.col("day") - 1)).alias("day"),
        F.col("trans_num").alias("second_trans_num"), F.col("transaction_time").alias("t2"), F.col("ts").alias("ts2"),
    )
    later = (F.col("t2") > F.col("t1")) | ((F.col("t2") == F.col("t1")) & (F.col("second_trans_num") > F.col("first_trans_num")))
    return (
        first.join(second, ["cc_num", "merchant", "amt", "day"])
        .where(later & ((F.col("ts2") - F.col("ts1")) <= window_seconds))
        .select(
            "cc_num", "merchant", "amt", "first_trans_num", "second_trans_num",
            (F.col("ts2") - F.col("ts1")).cast("bigint").alias("seconds_apart"),
        )
    )


def repeated_charge_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of charges on one card at the same merchant for the same amount, the
    second at most 24 hours after the first: likely double billing."""
    rows = timed_transactions(spark, tables_dir).where(F.col("merchant").isNotNull() & F.col("amt").isNotNull())
    return repeated_charges(rows)


REPEATED_CHARGE_DETECTION_SQL = f"""
WITH {_ORDERED},
r AS (SELECT * FROM k WHERE merchant IS NOT NULL AND amt IS NOT NULL)
SELECT a.cc_num, a.merchant, a.amt, a.trans_num AS first_trans_num, b.trans_num AS second_trans_num,
       CAST(epoch(b.transaction_time) - epoch(a.transaction_time) AS BIGINT) AS seconds_apart
FROM r a JOIN r b ON a.cc_num = b.cc_num AND a.merchant = b.merchant AND a.amt = b.amt
WHERE (b.transaction_time > a.transaction_time OR (b.transaction_time = a.transaction_time AND b.trans_num > a.trans_num))
  AND epoch(b.transaction_time) - epoch(a.transaction_time) <= 86400
"""

SESSION_GAP_SECONDS = 1800


def card_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per card, split by gaps longer than 30 minutes."""
    rows = seq.with_session_start(seq.chunked(timed_transactions(spark, tables_dir)), SESSION_GAP_SECONDS)
    return rows.groupBy("cc_num", "session_start").agg(
        F.max("transaction_time").alias("session_end"),
        F.count(F.lit(1)).alias("txns"),
        F.sum("amt").alias("amount"),
    )


CARD_SESSIONS_SQL = f"""
WITH {_ORDERED},
g AS (
  SELECT *, CASE WHEN lag(transaction_time) OVER w IS NULL
                   OR epoch(transaction_time) - epoch(lag(transaction_time) OVER w) > 1800 THEN 1 ELSE 0 END AS new
  FROM k WINDOW w AS (PARTITION BY cc_num ORDER BY transaction_time, trans_num)),
s AS (SELECT *, sum(new) OVER (PARTITION BY cc_num ORDER BY transaction_time, trans_num ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT cc_num, min(transaction_time) AS session_start, max(transaction_time) AS session_end,
       count(*) AS txns, sum(amt) AS amount
FROM s GROUP BY cc_num, sid
"""


def card_behaviour_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per timed transaction with the card-behaviour signals side by side:
    transactions and amount of the card's last hour, seconds since its previous
    transaction, the amount's standard score against the card's history, and whether the
    merchant is new for the card. Signals that need an amount or a merchant are NULL for
    transactions without one. All joins are on the unique, evenly spread transaction id.

    The repeats are dropped once for all signals, and numbers in the order of the ids stand
    for these, so that the shuffles of the signals carry no long texts.
    """
    timed = timed_transactions(spark, tables_dir).select("trans_num", "cc_num", "transaction_time", "merchant", "amt")
    ordered = timed.repartitionByRange("trans_num").sortWithinPartitions("trans_num")
    numbered = cut_lineage(ordered.withColumn("number", F.monotonically_increasing_id()))
    base = numbered.select("number", "cc_num", F.col("trans_num").alias("id")).withColumnRenamed("number", "trans_num")
    timed = numbered.drop("trans_num").withColumnRenamed("number", "trans_num")
    velocity = _velocity(timed).drop("cc_num")
    gap = _gaps(timed).drop("cc_num")
    score = _amount_scores(timed).select("trans_num", "prior_count", "zscore")
    novelty = _new_merchants(timed).select("trans_num", "is_new_merchant")
    return (
        base.join(velocity, "trans_num", "left")
        .join(gap, "trans_num", "left")
        .join(score, "trans_num", "left")
        .join(novelty, "trans_num", "left")
        .select(
            F.col("id").alias("trans_num"),
            "cc_num",
            "txns_1h",
            "amount_1h",
            "seconds_since_prev",
            "prior_count",
            "zscore",
            "is_new_merchant",
        )
    )
