"""Table upkeep jobs: ingest with quarantine, upserts and partitioned backfills.

Each writes durable tables below the shared checkpoint folder and is safe to rerun:
ingest overwrites its outputs with the same content, upserts depend only on the set of
rows merged, and a month's backfill replaces that month's partition only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.text import verdict_label
from cardrisk.functions.timestamps import transaction_timestamp
from cardrisk.operators.cardholders import current_cardholders
from cardrisk.operators import features as feats
from cardrisk.plans import inputs
from cardrisk.plans.features import stand_in_prediction
from cardrisk.session import cut_lineage, fresh_dir
from cardrisk.sources import schemas
from cardrisk.sources.snapshots import SnapshotTable
from cardrisk.plans.sql import SCORING_FEATURES, TRAINING_FEATURES

# ----------------------------------------------------------------------------- ingest

INGESTED_COLUMNS = [
    "trans_num",
    "cc_num",
    "transaction_time",
    "category",
    "merchant",
    "amt",
    "merch_lat",
    "merch_long",
    "is_fraud",
]


def ingest_history(txns: DataFrame, out_dir: str) -> None:
    """Write the typed, deduplicated history and the quarantine of unusable rows.

    A row is unusable when its transaction time is missing or invalid (``time``), its
    amount is missing (``amount``) or its label is not 0 or 1 (``label``); the first
    failed check is the reason. Both outputs hold one row per transaction id.
    """
    timed = txns.withColumn("transaction_time", transaction_timestamp())
    reason = (
        F.when(F.col("transaction_time").isNull(), F.lit("time"))
        .when(F.col("amt").isNull(), F.lit("amount"))
        .when(~F.coalesce(F.col("is_fraud").isin(0, 1), F.lit(False)), F.lit("label"))
    )
    checked = timed.withColumn("reason", reason).dropDuplicates(["trans_num"])
    checked.where(F.col("reason").isNull()).select(*INGESTED_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/history")
    checked.where(F.col("reason").isNotNull()).select(*schemas.CARD_TXNS.fieldNames(), "reason").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")


def ingest_card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, deduplicated transaction table (rows that cannot be used are quarantined)."""
    out = fresh_dir(spark, "ingest")
    ingest_history(inputs.history(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/history")


INGEST_CARD_HISTORY_SQL = """
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(split_part(trans_date, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  AND regexp_full_match(trans_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(split_part(trans_date, ' ', 1) || ' ' || trans_time, '%Y-%m-%d %H:%M:%S') END
              AS transaction_time
  FROM (SELECT DISTINCT * FROM card_txns))
SELECT trans_num, cc_num, transaction_time, category, merchant, amt, merch_lat, merch_long, is_fraud
FROM t WHERE transaction_time IS NOT NULL AND amt IS NOT NULL AND is_fraud IN (0, 1)
"""

# ----------------------------------------------------------------------------- cardholders


def cardholder_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, root, schemas.ddl(schemas.CARDHOLDERS))


def merge_cardholders(table: SnapshotTable, batch: DataFrame) -> str:
    """Merge record versions into the current table; the latest ``updated_at`` wins,
    so an older version never replaces a newer one, in any batch order."""
    return table.merge(batch, current_cardholders)


def upsert_cardholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cardholder table after merging the master extract."""
    table = cardholder_table(spark, fresh_dir(spark, "cardholders"))
    merge_cardholders(table, inputs.cardholders(spark, tables_dir))
    return table.read()


UPSERT_CARDHOLDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY updated_at DESC) AS rn FROM cardholders) WHERE rn = 1
"""

# ----------------------------------------------------------------------------- verdicts

def verdict_table(spark: SparkSession, root: str) -> SnapshotTable:
    columns = ", ".join(
        [
            "cardNum string",
            "trans_num string",
            "transaction_time timestamp_ntz",
            "first string",
            "last string",
            "age double",
            "category string",
            "merchant string",
            "amt double",
            "fraud_or_non_fraud string",
            "feed_seq bigint",
            "updated_at timestamp",
        ]
    )
    return SnapshotTable(spark, root, columns)


def _first_verdict(rows: DataFrame) -> DataFrame:
    """One verdict per transaction: from its earliest line, latest cardholder record."""
    order = F.struct(F.col("feed_seq"), (-F.unix_micros("updated_at")).alias("u"))
    cols = rows.columns
    return (
        rows.groupBy("trans_num")
        .agg(F.min_by(F.struct(*cols), order).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def merge_verdicts(table: SnapshotTable, verdict_rows: DataFrame) -> str:
    """Merge a batch of verdicts by transaction id; a transaction already in the table
    keeps its verdict (its earliest line wins), so a replayed batch changes nothing."""
    return table.merge(verdict_rows, _first_verdict)


def stand_in_verdicts(lines: DataFrame, holders: DataFrame) -> DataFrame:
    """Verdict rows of parsed lines with a stand-in prediction (amount over 200 is
    fraud), plus the line's ``feed_seq`` and the cardholder record's ``updated_at``."""
    rows = feats.scoring_features_with_lineage(lines, holders)
    verdict = verdict_label(stand_in_prediction(F.col("amt")))
    report = [c for c in schemas.VERDICT_REPORT_COLUMNS if c != schemas.VERDICT_COLUMN]
    return rows.select(*report, verdict.alias(schemas.VERDICT_COLUMN), "feed_seq", "updated_at")


# Number of feed_seq ranges the feed is merged in, as successive scoring batches.
VERDICT_BATCHES = 4


def upsert_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict table fed by successive scoring batches of the feed (by feed_seq range),
    one verdict per transaction. The first batch comes again at the end, as after a restart,
    and changes nothing."""
    table = verdict_table(spark, fresh_dir(spark, "verdicts"))
    lines = inputs.parsed_lines(spark, tables_dir)
    holders = inputs.cardholders(spark, tables_dir)
    lo, hi = inputs.feed(spark, tables_dir).agg(F.min("feed_seq"), F.max("feed_seq")).first()
    if lo is not None:
        step = (hi - lo) // VERDICT_BATCHES + 1
        for start in [*range(lo, hi + 1, step), lo]:
            batch = lines.where((F.col("feed_seq") >= start) & (F.col("feed_seq") < start + step))
            merge_verdicts(table, stand_in_verdicts(batch.where(F.col("trans_num").isNotNull()), holders))
    return table.read().select(*schemas.VERDICT_REPORT_COLUMNS)


UPSERT_VERDICTS_SQL = f"""
WITH {SCORING_FEATURES},
v AS (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY feed_seq, updated_at DESC) AS rn
      FROM sf WHERE trans_num IS NOT NULL)
SELECT cardNum, trans_num, transaction_time, first, last, age, category, merchant, amt,
       CASE WHEN amt > 200 THEN 'Fraud' WHEN amt IS NOT NULL THEN 'Not Fraud' END AS fraud_or_non_fraud
FROM v WHERE rn = 1
"""

# ----------------------------------------------------------------------------- backfill

FEATURE_TABLE_SCHEMA = (
    "trans_num string, cardNum string, age double, category string, merchant string, "
    "distance double, amt double, is_fraud int, month string"
)


def backfill_features(features: DataFrame, table_path: str, months: list[str | None] | None = None) -> None:
    """Write training features partitioned by transaction month.

    Dynamic partition overwrite replaces exactly the months present in the written
    rows: ``months=None`` backfills every month in one pass; a list re-runs only those
    months and leaves every other partition untouched.
    """
    rows = features.withColumn("month", F.date_format("transaction_time", "yyyy-MM"))
    if months is not None:
        wanted = F.col("month").isin(*[m for m in months if m is not None])
        if None in months:
            wanted = wanted | F.col("month").isNull()
        rows = rows.where(wanted)
    (
        rows.select(*[c.split(" ")[0] for c in FEATURE_TABLE_SCHEMA.split(", ")])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(table_path)
    )


def read_feature_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(table_path)


def backfill_feature_table_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the training feature table month by month, then one month once more. Each
    run replaces the partition of its month only."""
    path = fresh_dir(spark, "feature-table")
    rows = cut_lineage(inputs.training_rows(spark, tables_dir))
    months = [r.month for r in rows.select(F.date_format("transaction_time", "yyyy-MM").alias("month")).distinct().collect()]
    for month in months + months[:1]:
        backfill_features(rows, path, [month])
    if not months:
        backfill_features(rows, path)
    return read_feature_table(spark, path).select(
        "month", "trans_num", "cardNum", "age", "category", "merchant", "distance", "amt", "is_fraud"
    )


BACKFILL_FEATURE_TABLE_BY_MONTH_SQL = f"""
WITH {TRAINING_FEATURES}
SELECT strftime(transaction_time, '%Y-%m') AS month, trans_num, cardNum, age, category, merchant, distance, amt, is_fraud
FROM tf
"""
