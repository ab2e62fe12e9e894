"""Watching the running system: verdict delay, input drift, compromised merchants, and
the transactions that analysts or a repeat run must look at again."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.functions import timestamps
from cardrisk.operators import encoding, training
from cardrisk.operators.encoding import NUMERIC, running_total
from cardrisk.operators.joins import salted_join
from cardrisk.plans import inputs
from cardrisk.plans.modeling import model_store, train_rows, trained_model
from cardrisk.plans.scoring import complete, verdicts
from cardrisk.plans.sql import CLASSIFIED_FEED, FEED_TIME, SCORING_FEATURES, SPLIT_ROWS, UNIQUE_TXNS
from cardrisk.session import cut_lineage
from cardrisk.sources import tables
from cardrisk.sources.schemas import VERDICT_REPORT_COLUMNS
from cardrisk.sources.snapshots import SnapshotTable


def verdict_latency_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour: transactions, those with a verdict, and the median, 95th
    percentile and largest delay from the transaction to its first verdict in seconds.

    Delays are whole seconds, so the percentiles come from counts per second and no task
    sorts the transactions of an hour.
    """
    lines = inputs.parsed_lines(spark, tables_dir).where(F.col("trans_num").isNotNull())
    line = F.struct("received_at", "trans_date", "trans_time")
    first = lines.groupBy("trans_num").agg(F.min_by(line, F.col("feed_seq")).alias("l")).select("trans_num", "l.*")
    first = first.withColumn("event_at", timestamps.feed_event_instant()).where(F.col("event_at").isNotNull())
    log = tables.read_verdict_log(spark, tables_dir).where(F.col("fraud_or_non_fraud").isNotNull())
    scored = log.groupBy("trans_num").agg(F.min("scored_at").alias("scored_at"))
    delay = F.floor((F.unix_micros("scored_at") - F.unix_micros("event_at")) / 1_000_000).cast("long")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    delays = first.join(scored, "trans_num", "left").groupBy(hour.alias("hour_start"), delay.alias("delay"))
    delays = delays.agg(F.count("*").alias("n"))
    known = F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)
    every = Window.partitionBy("hour_start")
    delays = delays.withColumn("upto", F.sum(known).over(every.orderBy("delay"))).withColumn("scored", F.sum(known).over(every))

    def percentile(percent: int, name: str):
        return F.min(F.when(F.col("upto") * 100 >= F.col("scored") * percent, F.col("delay"))).alias(name)

    return delays.groupBy("hour_start").agg(
        F.sum("n").alias("transactions"),
        F.max("scored").alias("scored"),
        percentile(50, "median_seconds"),
        percentile(95, "p95_seconds"),
        F.max("delay").alias("max_seconds"),
    )


VERDICT_LATENCY_BY_HOUR_SQL = f"""
WITH {CLASSIFIED_FEED},
first AS (SELECT *, {FEED_TIME} AS local_time, regexp_extract(trans_date, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1) AS z
          FROM lines WHERE trans_num IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY feed_seq) = 1),
ev AS (SELECT *, CASE WHEN z = 'Z' THEN 0
                      WHEN z <> '' THEN (CASE WHEN z[1] = '-' THEN -1 ELSE 1 END)
                           * (CAST(z[2:3] AS INTEGER) * 3600 + CAST(z[5:6] AS INTEGER) * 60) END AS off FROM first),
v AS (SELECT trans_num, min(scored_at) AS scored_at FROM verdict_log WHERE fraud_or_non_fraud IS NOT NULL GROUP BY 1),
d AS (SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
             CAST(floor((epoch_us(scored_at) - epoch_us(to_timestamp(epoch(local_time) - off))) / 1000000.0) AS BIGINT) AS delay
      FROM ev LEFT JOIN v USING (trans_num) WHERE local_time IS NOT NULL AND off IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY delay NULLS LAST) AS i,
             count(delay) OVER (PARTITION BY hour_start) AS n FROM d)
SELECT hour_start, count(*) AS transactions, count(delay) AS scored,
       min(delay) FILTER (WHERE i = (n + 1) // 2) AS median_seconds,
       min(delay) FILTER (WHERE i = (95 * n + 99) // 100) AS p95_seconds, max(delay) AS max_seconds
FROM r GROUP BY 1
"""

LEAST_SHARE = 0.0001


def feature_drift_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability index of age, distance, amount and category between the
    training rows and the feed: 0 for equal shares, above 0.2 usually a reason to retrain.
    Numbers are compared in the tenths of the training rows."""
    train = train_rows(spark, tables_dir).select(*NUMERIC, "category", F.lit(True).alias("train"))
    feed = inputs.scoring_rows(spark, tables_dir).where(complete()).select(*NUMERIC, "category", F.lit(False))
    rows = train.union(feed)
    numbers = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC))
    values = rows.select("train", F.explode(numbers).alias("v")).select("train", "v.*")
    sides = F.count_if(F.col("train")).alias("p"), F.count_if(~F.col("train")).alias("q")
    values = values.groupBy("feature", "value").agg(*sides)
    values = cut_lineage(running_total(values, ["feature"], [F.asc("value")], F.col("p"), "upto"))
    totals = values.groupBy("feature").agg(F.sum("p").alias("all"))
    # A value lies in the band of the edges below it: those that earlier values reach.
    band = F.floor(F.try_divide((F.col("upto") - F.col("p")) * 10, F.col("all")))
    band = F.least(band, F.lit(9)).cast("string").alias("band")
    banded = values.join(F.broadcast(totals), "feature").select("feature", band, "p", "q")
    groups = rows.groupBy(F.col("category").alias("band")).agg(*sides)
    both = banded.unionByName(groups.withColumn("feature", F.lit("category"))).groupBy("feature", "band")
    both = both.agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    return _stability(both)


def _stability(bands: DataFrame) -> DataFrame:
    sums = bands.groupBy("feature").agg(F.sum("p").alias("train_rows"), F.sum("q").alias("feed_rows"))
    p, q = (F.greatest(F.try_divide(c, n), F.lit(LEAST_SHARE)) for c, n in (("p", "train_rows"), ("q", "feed_rows")))
    shares = bands.join(F.broadcast(sums), "feature").withColumn("part", (q - p) * F.log(q / p))
    filled = (F.col("train_rows") > 0) & (F.col("feed_rows") > 0)
    return shares.groupBy("feature", "train_rows", "feed_rows").agg(F.sum("part").alias("psi")).select(
        "feature", "train_rows", "feed_rows", F.when(filled, F.col("psi")).alias("psi")
    )


FEATURE_DRIFT_INDEX_SQL = f"""
WITH {SPLIT_ROWS}, {SCORING_FEATURES},
feed AS (SELECT * FROM sf WHERE age IS NOT NULL AND distance IS NOT NULL AND amt IS NOT NULL),
v AS (SELECT f, t, unnest([age, distance, amt]) AS x, unnest(['age', 'distance', 'amt']) AS feature
      FROM (SELECT age, distance, amt, 1 AS t, 0 AS f FROM train UNION ALL SELECT age, distance, amt, 0, 1 FROM feed)),
r AS (SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS i, count(*) OVER (PARTITION BY feature) AS n
      FROM v WHERE t = 1),
e AS (SELECT feature, r.x AS edge FROM r, range(1, 10) j(j) WHERE r.i = (j.j * r.n + 9) // 10),
b AS (SELECT v.feature, CAST((SELECT count(*) FROM e WHERE e.feature = v.feature AND e.edge < v.x) AS VARCHAR) AS band, t, f FROM v
      UNION ALL SELECT 'category', category, 1, 0 FROM train UNION ALL SELECT 'category', category, 0, 1 FROM feed),
c AS (SELECT feature, band, sum(t) AS t, sum(f) AS f FROM b GROUP BY ALL),
s AS (SELECT *, sum(t) OVER (PARTITION BY feature) AS nt, sum(f) OVER (PARTITION BY feature) AS nf FROM c),
g AS (SELECT *, greatest(t / nt, 0.0001) AS p, greatest(f / nf, 0.0001) AS q FROM s)
SELECT feature, CAST(nt AS BIGINT) AS train_rows, CAST(nf AS BIGINT) AS feed_rows, sum((q - p) * ln(q / p)) AS psi
FROM g GROUP BY ALL
"""

THEFT_DAYS = 30


def common_points_of_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant the cards that shopped there, and how many of them did so in the 30
    days before their first fraud at another merchant: likely places of card theft."""
    rows = inputs.unique_history(spark, tables_dir).withColumn("at", timestamps.transaction_timestamp())
    rows = rows.where(F.col("at").isNotNull()).select("trans_num", "cc_num", "merchant", "is_fraud", "at")
    frauds = rows.where("is_fraud = 1").groupBy("cc_num")
    first = frauds.agg(F.min(F.struct("at", "trans_num", "merchant")).alias("fraud")).select("cc_num", "fraud")
    bought = rows.where("is_fraud = 0 and merchant is not null")
    before = salted_join(bought, first, "cc_num", F.col("trans_num")).where(
        (F.col("at") < F.col("fraud.at"))
        & (F.col("at") >= F.col("fraud.at") - F.expr(f"interval {THEFT_DAYS} days"))
        & ~F.col("merchant").eqNullSafe(F.col("fraud.merchant"))
    )
    victims = before.select("merchant", "cc_num").distinct().groupBy("merchant").agg(F.count("*").alias("victims"))
    cards = bought.select("merchant", "cc_num").distinct().groupBy("merchant").agg(F.count("*").alias("cards"))
    found = cards.join(victims, "merchant", "left").withColumn("victims", F.coalesce("victims", F.lit(0)).cast("long"))
    return found.select("merchant", "cards", "victims", (F.col("victims") / F.col("cards")).alias("victim_share"))


COMMON_POINTS_OF_PURCHASE_SQL = f"""
WITH {UNIQUE_TXNS},
x AS (SELECT * FROM utx WHERE transaction_time IS NOT NULL),
f AS (SELECT cc_num, transaction_time AS f, merchant AS fm FROM x WHERE is_fraud = 1
      QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY transaction_time, trans_num) = 1),
p AS (SELECT x.merchant, x.cc_num, f IS NOT NULL AND transaction_time < f AND transaction_time >= f - INTERVAL 30 DAY
             AND x.merchant IS DISTINCT FROM fm AS hit
      FROM x LEFT JOIN f USING (cc_num) WHERE is_fraud = 0 AND x.merchant IS NOT NULL)
SELECT merchant, count(DISTINCT cc_num) AS cards, count(DISTINCT cc_num) FILTER (WHERE hit) AS victims,
       count(DISTINCT cc_num) FILTER (WHERE hit) / count(DISTINCT cc_num) AS victim_share
FROM p GROUP BY merchant
"""


def preview_encoded_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five training rows in full, with the vocabulary index of each categorical value."""
    train = cut_lineage(train_rows(spark, tables_dir))
    words = cut_lineage(encoding.vocabulary(train))
    rows = cut_lineage(train.limit(5))
    for feature, slot in (("cardNum", "card_slot"), ("category", "category_slot"), ("merchant", "merchant_slot")):
        own = words.where(F.col("feature") == feature).select(F.col("value").alias(feature), F.col("idx").alias(slot))
        rows = rows.join(own, feature, "left")
    kept = ["trans_num", "cardNum", "age", "category", "merchant", "distance", "amt", "is_fraud"]
    return rows.select(*kept, "card_slot", "category_slot", "merchant_slot")


def scoreable_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scoring row per transaction id of the feed: that of its first complete line
    and, among these, of the newest cardholder record."""
    rows = inputs.scoring_rows(spark, tables_dir).where(complete() & F.col("trans_num").isNotNull())
    order = F.struct("feed_seq", -F.unix_micros("updated_at"))
    picked = rows.groupBy("trans_num").agg(F.min_by(F.struct(*rows.columns), order).alias("r"))
    return picked.select("r.*")


QUEUE_LENGTH = 100


def daily_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 transactions of each UTC arrival day that the saved model suspects most."""
    scored = training.scored(trained_model(spark, tables_dir), scoreable_transactions(spark, tables_dir))
    scored = scored.withColumn("day", timestamps.utc_date(F.col("received_at")))
    scored = cut_lineage(
        scored.select("day", "trans_num", "cardNum", "first", "last", "category", "merchant", "amt", F.col("p_fraud").alias("fraud_score"))
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("fraud_score"), "trans_num"))
    queue = scored.withColumn("rank", rank).where(F.col("rank") <= QUEUE_LENGTH)
    sizes = scored.groupBy("day").agg(F.count("*").alias("candidates"))
    people = ["cardNum", "first", "last", "category", "merchant", "amt"]
    return queue.join(sizes, "day").select("day", "rank", "trans_num", *people, "fraud_score", "candidates")


VERDICT_TABLE_SCHEMA = (
    "verdict_seq long, trans_num string, scored_at timestamp, fraud_or_non_fraud string, cardNum string, "
    "transaction_time timestamp_ntz, first string, last string, age double, category string, merchant string, amt double"
)


def append_missing_verdicts(table: SnapshotTable, rows: DataFrame, model: PipelineModel, log: DataFrame) -> None:
    """Bring the verdict table up to date: first with the rows of the log it doesn't hold,
    then with a verdict for each of ``rows`` whose transaction has none. Backfilled verdicts
    have no ``verdict_seq``. A second run finds nothing to add and writes nothing."""

    def append(batch: DataFrame) -> None:
        batch = cut_lineage(batch)
        if not batch.isEmpty():
            filled = table.read().limit(0).unionByName(batch, allowMissingColumns=True)
            table.merge(filled, lambda everything: everything)

    append(log.join(table.read().select("verdict_seq"), "verdict_seq", "left_anti"))
    done = table.read().where(F.col("fraud_or_non_fraud").isNotNull()).select("trans_num")
    append(verdicts(model, rows.join(done, "trans_num", "left_anti")))


def backfill_missing_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for the feed transactions that the scoring stream missed. They are added to
    a lasting verdict table for the input folder, which also holds the stream's verdicts."""
    model, rows = trained_model(spark, tables_dir), scoreable_transactions(spark, tables_dir)
    table = verdict_table(spark, tables_dir)
    append_missing_verdicts(table, rows, model, tables.read_verdict_log(spark, tables_dir))
    return table.read().where(F.col("verdict_seq").isNull()).select(*VERDICT_REPORT_COLUMNS)


def verdict_table(spark: SparkSession, tables_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{model_store(spark, tables_dir, '-verdicts').root}", VERDICT_TABLE_SCHEMA)
