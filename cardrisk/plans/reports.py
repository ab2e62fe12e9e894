"""Fraud and spending reports over the labelled history.

History reports count each transaction once: the export's repeated rows are removed
first by an aggregate on the transaction id. Reports over the feature table keep its
multiplicities (a card with two cardholder records counts its transactions twice, as the
model sees them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.functions.timestamps import transaction_timestamp
from cardrisk.operators import aggregates as agg
from cardrisk.operators.cardholders import current_cardholders
from cardrisk.operators.joins import heavy_hitters
from cardrisk.plans import inputs
from cardrisk.plans.sql import TRAINING_FEATURES, UNIQUE_TXNS


def _timed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.unique_history(spark, tables_dir).withColumn("transaction_time", transaction_timestamp())


def _rate_report(df: DataFrame, key) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(
            agg.rows().alias("txns"),
            agg.labelled().alias("labelled"),
            agg.frauds().alias("frauds"),
            F.sum("amt").alias("amount"),
        )
        .withColumn("fraud_rate", agg.fraud_rate())
    )


def fraud_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, labelled rows, frauds, fraud rate and amount per category text."""
    return _rate_report(inputs.unique_history(spark, tables_dir), "category").select(
        "category", "txns", "labelled", "frauds", "fraud_rate", "amount"
    )


_RATE_COLUMNS = """
count(*) AS txns,
count(*) FILTER (WHERE is_fraud IN (0, 1)) AS labelled,
count(*) FILTER (WHERE is_fraud = 1) AS frauds,
CASE WHEN count(*) FILTER (WHERE is_fraud IN (0, 1)) > 0
     THEN (count(*) FILTER (WHERE is_fraud = 1)) / (count(*) FILTER (WHERE is_fraud IN (0, 1))) END AS fraud_rate
"""

FRAUD_RATE_BY_CATEGORY_SQL = f"""
WITH {UNIQUE_TXNS}
SELECT category, {_RATE_COLUMNS}, sum(amt) AS amount FROM utx GROUP BY category
"""


def fraud_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and fraud rate per local hour of day (NULL hour for no time)."""
    rows = _timed_history(spark, tables_dir).withColumn("hour", F.hour("transaction_time").cast("int"))
    return _rate_report(rows, "hour").select("hour", "txns", "labelled", "frauds", "fraud_rate", "amount")


FRAUD_RATE_BY_HOUR_SQL = f"""
WITH {UNIQUE_TXNS}
SELECT CAST(hour(transaction_time) AS INTEGER) AS hour, {_RATE_COLUMNS}, sum(amt) AS amount
FROM utx GROUP BY 1
"""


def fraud_rate_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per ten-year band of cardholder age at the transaction."""
    rows = inputs.training_rows(spark, tables_dir).withColumn(
        "age_band", (F.floor(F.col("age") / 10) * 10).cast("int")
    )
    return (
        rows.groupBy("age_band")
        .agg(agg.rows().alias("txns"), agg.labelled().alias("labelled"), agg.frauds().alias("frauds"))
        .withColumn("fraud_rate", agg.fraud_rate())
    )


FRAUD_RATE_BY_AGE_BAND_SQL = f"""
WITH {TRAINING_FEATURES}
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, {_RATE_COLUMNS} FROM tf GROUP BY 1
"""

# Distance bands in kilometres: label and inclusive lower bound, in increasing order.
DISTANCE_BANDS = [("0-25", 0), ("25-50", 25), ("50-100", 50), ("100-250", 100), ("250-500", 250), ("500+", 500)]


def distance_band(distance):
    expr = None
    for (label, _), (_, upper) in zip(DISTANCE_BANDS, DISTANCE_BANDS[1:]):
        cond = distance < upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(distance.isNotNull(), F.lit(DISTANCE_BANDS[-1][0]))


def fraud_rate_by_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate and mean amount per band of home-to-merchant distance."""
    rows = inputs.training_rows(spark, tables_dir).withColumn("band", distance_band(F.col("distance")))
    return (
        rows.groupBy("band")
        .agg(
            agg.rows().alias("txns"),
            agg.labelled().alias("labelled"),
            agg.frauds().alias("frauds"),
            F.avg("amt").alias("avg_amt"),
        )
        .withColumn("fraud_rate", agg.fraud_rate())
        .select("band", "txns", "labelled", "frauds", "fraud_rate", "avg_amt")
    )


FRAUD_RATE_BY_DISTANCE_BAND_SQL = f"""
WITH {TRAINING_FEATURES}
SELECT CASE WHEN distance < 25 THEN '0-25' WHEN distance < 50 THEN '25-50'
            WHEN distance < 100 THEN '50-100' WHEN distance < 250 THEN '100-250'
            WHEN distance < 500 THEN '250-500' WHEN distance IS NOT NULL THEN '500+' END AS band,
       {_RATE_COLUMNS}, avg(amt) AS avg_amt
FROM tf GROUP BY 1
"""


def card_spend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: transactions, total/mean/largest amount, first and last time, frauds."""
    return (
        _timed_history(spark, tables_dir)
        .groupBy("cc_num")
        .agg(
            agg.rows().alias("txns"),
            F.sum("amt").alias("total_amt"),
            F.avg("amt").alias("avg_amt"),
            F.max("amt").alias("max_amt"),
            F.min("transaction_time").alias("first_time"),
            F.max("transaction_time").alias("last_time"),
            agg.frauds().alias("frauds"),
        )
    )


CARD_SPEND_PROFILE_SQL = f"""
WITH {UNIQUE_TXNS}
SELECT cc_num, count(*) AS txns, sum(amt) AS total_amt, avg(amt) AS avg_amt, max(amt) AS max_amt,
       min(transaction_time) AS first_time, max(transaction_time) AS last_time,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds
FROM utx GROUP BY cc_num
"""


def merchant_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant text: volume, distinct cards, frauds, fraud rate and amount."""
    return (
        inputs.unique_history(spark, tables_dir)
        .groupBy("merchant")
        .agg(
            agg.rows().alias("txns"),
            F.count_distinct("cc_num").alias("distinct_cards"),
            agg.labelled().alias("labelled"),
            agg.frauds().alias("frauds"),
            F.sum("amt").alias("amount"),
        )
        .withColumn("fraud_rate", agg.fraud_rate())
        .select("merchant", "txns", "distinct_cards", "labelled", "frauds", "fraud_rate", "amount")
    )


MERCHANT_RISK_SUMMARY_SQL = f"""
WITH {UNIQUE_TXNS}
SELECT merchant, count(*) AS txns, count(DISTINCT cc_num) AS distinct_cards,
       count(*) FILTER (WHERE is_fraud IN (0, 1)) AS labelled,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       CASE WHEN count(*) FILTER (WHERE is_fraud IN (0, 1)) > 0
            THEN (count(*) FILTER (WHERE is_fraud = 1)) / (count(*) FILTER (WHERE is_fraud IN (0, 1))) END AS fraud_rate,
       sum(amt) AS amount
FROM utx GROUP BY merchant
"""

TOP_MERCHANTS = 20


def top_merchants_by_fraud_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 merchants with the largest fraudulent amount (ties by name).

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its best 20), so
    only 20 rows per task reach the final merge; the rank is numbered over those 20.
    """
    top = (
        inputs.unique_history(spark, tables_dir)
        .where((F.col("is_fraud") == 1) & F.col("merchant").isNotNull() & F.col("amt").isNotNull())
        .groupBy("merchant")
        .agg(F.sum("amt").alias("fraud_amount"), agg.rows().alias("frauds"))
        .orderBy(F.desc("fraud_amount"), F.asc("merchant"))
        .limit(TOP_MERCHANTS)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("fraud_amount"), F.asc("merchant"))).cast("int")
    return top.select(rank.alias("rank"), "merchant", "fraud_amount", "frauds")


TOP_MERCHANTS_BY_FRAUD_AMOUNT_SQL = f"""
WITH {UNIQUE_TXNS},
m AS (SELECT merchant, sum(amt) AS fraud_amount, count(*) AS frauds FROM utx
      WHERE is_fraud = 1 AND merchant IS NOT NULL AND amt IS NOT NULL GROUP BY merchant)
SELECT CAST(row_number() OVER (ORDER BY fraud_amount DESC, merchant) AS INTEGER) AS rank,
       merchant, fraud_amount, frauds
FROM m ORDER BY rank LIMIT 20
"""


def daily_transaction_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction date: transactions, amount, frauds and active cards."""
    return (
        _timed_history(spark, tables_dir)
        .withColumn("day", F.to_date("transaction_time"))
        .groupBy("day")
        .agg(
            agg.rows().alias("txns"),
            F.sum("amt").alias("amount"),
            agg.frauds().alias("frauds"),
            F.count_distinct("cc_num").alias("cards"),
        )
    )


DAILY_TRANSACTION_VOLUME_SQL = f"""
WITH {UNIQUE_TXNS}
SELECT CAST(transaction_time AS DATE) AS day, count(*) AS txns, sum(amt) AS amount,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds, count(DISTINCT cc_num) AS cards
FROM utx GROUP BY 1
"""


def fraud_heatmap_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, frauds and cards per one-degree cell of merchant location."""
    return (
        inputs.unique_history(spark, tables_dir)
        .where(F.col("merch_lat").isNotNull() & F.col("merch_long").isNotNull())
        .withColumn("cell_lat", F.floor("merch_lat").cast("int"))
        .withColumn("cell_long", F.floor("merch_long").cast("int"))
        .groupBy("cell_lat", "cell_long")
        .agg(agg.rows().alias("txns"), agg.frauds().alias("frauds"), F.count_distinct("cc_num").alias("cards"))
    )


FRAUD_HEATMAP_GRID_SQL = f"""
WITH {UNIQUE_TXNS}
SELECT CAST(floor(merch_lat) AS INTEGER) AS cell_lat, CAST(floor(merch_long) AS INTEGER) AS cell_long,
       count(*) AS txns, count(*) FILTER (WHERE is_fraud = 1) AS frauds, count(DISTINCT cc_num) AS cards
FROM utx WHERE merch_lat IS NOT NULL AND merch_long IS NOT NULL GROUP BY 1, 2
"""


def amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per category."""
    return (
        inputs.unique_history(spark, tables_dir)
        .where(F.col("amt").isNotNull() & F.col("category").isNotNull())
        .groupBy("category")
        .agg(agg.rows().alias("n"), agg.approx_percentiles("amt", [0.5, 0.9, 0.99]).alias("q"))
        .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def distance_quantiles_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile distance of fraud and genuine rows."""
    return (
        inputs.training_rows(spark, tables_dir)
        .where(F.col("distance").isNotNull() & F.col("is_fraud").isin(0, 1))
        .groupBy("is_fraud")
        .agg(agg.rows().alias("n"), agg.approx_percentiles("distance", [0.5, 0.95, 0.99]).alias("q"))
        .select("is_fraud", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def distinct_cards_per_merchant_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and an HLL estimate of distinct cards per merchant (repeats counted)."""
    return (
        inputs.history(spark, tables_dir)
        .where(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(agg.rows().alias("txns"), agg.approx_distinct("cc_num").alias("approx_cards"))
    )


def approx_distinct_cards_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and an HLL estimate of active cards per transaction date (repeats counted)."""
    return (
        inputs.history(spark, tables_dir)
        .withColumn("day", F.to_date(transaction_timestamp()))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(agg.rows().alias("txns"), agg.approx_distinct("cc_num").alias("approx_cards"))
    )


def night_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: transactions, those between 22:00 and 05:59, their share and frauds."""
    hour = F.hour("transaction_time")
    night = (hour >= 22) | (hour <= 5)
    return (
        _timed_history(spark, tables_dir)
        .where(F.col("transaction_time").isNotNull())
        .groupBy("cc_num")
        .agg(
            agg.rows().alias("txns"),
            F.count_if(night).alias("night_txns"),
            F.count_if(night & (F.col("is_fraud") == 1)).alias("night_frauds"),
        )
        .withColumn("night_share", F.col("night_txns") / F.col("txns"))
        .select("cc_num", "txns", "night_txns", "night_share", "night_frauds")
    )


NIGHT_SPEND_SHARE_SQL = f"""
WITH {UNIQUE_TXNS}
SELECT cc_num, count(*) AS txns,
       count(*) FILTER (WHERE hour(transaction_time) >= 22 OR hour(transaction_time) <= 5) AS night_txns,
       (count(*) FILTER (WHERE hour(transaction_time) >= 22 OR hour(transaction_time) <= 5)) / count(*) AS night_share,
       count(*) FILTER (WHERE (hour(transaction_time) >= 22 OR hour(transaction_time) <= 5) AND is_fraud = 1) AS night_frauds
FROM utx WHERE transaction_time IS NOT NULL GROUP BY cc_num
"""

HEAVY_HITTER_SHARE = 0.01


def heavy_hitter_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards that each hold at least 1% of all distinct transactions.

    At most 100 cards can qualify, so the list is broadcast to test which of them the
    cardholder master knows.
    """
    heavy = heavy_hitters(inputs.unique_history(spark, tables_dir), "cc_num", HEAVY_HITTER_SHARE)
    known = (
        inputs.cardholders(spark, tables_dir)
        .select("cc_num")
        .join(F.broadcast(heavy.select("cc_num")), "cc_num", "left_semi")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    return heavy.join(F.broadcast(known), "cc_num", "left").select(
        "cc_num", F.col("rows").alias("txns"), "share", F.coalesce("known", F.lit(False)).alias("known")
    )


HEAVY_HITTER_CARDS_SQL = f"""
WITH {UNIQUE_TXNS},
c AS (SELECT cc_num, count(*) AS txns FROM utx GROUP BY cc_num),
t AS (SELECT count(*) AS total FROM utx)
SELECT c.cc_num, c.txns, c.txns / t.total AS share,
       EXISTS (SELECT 1 FROM cardholders h WHERE h.cc_num = c.cc_num) AS known
FROM c, t WHERE c.txns >= 0.01 * t.total
"""


def cardholder_fraud_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card with fraud: count, amount and span of its frauds, and the current
    cardholder name (NULL for cards missing from the master)."""
    frauds = (
        _timed_history(spark, tables_dir)
        .where(F.col("is_fraud") == 1)
        .groupBy("cc_num")
        .agg(
            agg.rows().alias("frauds"),
            F.sum("amt").alias("fraud_amount"),
            F.min("transaction_time").alias("first_fraud"),
            F.max("transaction_time").alias("last_fraud"),
        )
    )
    names = current_cardholders(inputs.cardholders(spark, tables_dir)).select("cc_num", "first", "last")
    return frauds.join(names, "cc_num", "left").select(
        "cc_num", "frauds", "fraud_amount", "first_fraud", "last_fraud", "first", "last"
    )


CARDHOLDER_FRAUD_HISTORY_SQL = f"""
WITH {UNIQUE_TXNS},
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY updated_at DESC) AS rn FROM cardholders) WHERE rn = 1),
f AS (SELECT cc_num, count(*) AS frauds, sum(amt) AS fraud_amount,
             min(transaction_time) AS first_fraud, max(transaction_time) AS last_fraud
      FROM utx WHERE is_fraud = 1 GROUP BY cc_num)
SELECT f.*, cur.first, cur.last FROM f LEFT JOIN cur ON f.cc_num = cur.cc_num
"""


def fraud_rate_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fraud rate per category and its change from the category's previous
    month with data, to watch drift. The window runs over one row per category and
    month, so its size does not grow with the number of transactions."""
    monthly = (
        _timed_history(spark, tables_dir)
        .where(F.col("transaction_time").isNotNull())
        .withColumn("month", F.date_format("transaction_time", "yyyy-MM"))
        .groupBy("category", "month")
        .agg(agg.rows().alias("txns"), agg.labelled().alias("labelled"), agg.frauds().alias("frauds"))
        .withColumn("fraud_rate", agg.fraud_rate())
    )
    previous = F.lag("fraud_rate").over(Window.partitionBy("category").orderBy("month"))
    return monthly.withColumn("rate_change", F.col("fraud_rate") - previous).select(
        "category", "month", "txns", "labelled", "frauds", "fraud_rate", "rate_change"
    )


FRAUD_RATE_BY_CATEGORY_MONTH_SQL = f"""
WITH {UNIQUE_TXNS},
m AS (SELECT category, strftime(transaction_time, '%Y-%m') AS month, {_RATE_COLUMNS}
      FROM utx WHERE transaction_time IS NOT NULL GROUP BY 1, 2)
SELECT category, month, txns, labelled, frauds, fraud_rate,
       fraud_rate - lag(fraud_rate) OVER (PARTITION BY category ORDER BY month) AS rate_change
FROM m
"""
