"""Data-quality reports: repeats, spelling variants and cardholder key problems.

They surface what the training join and the reports would otherwise absorb silently:
re-sent history rows, categories that differ only in case or spaces, cards with several
cardholder records (which multiply joined rows) and cards that never transact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.text import normalize_category
from cardrisk.operators.aggregates import rows
from cardrisk.operators.cardholders import key_conflicts
from cardrisk.plans import inputs
from cardrisk.plans.sql import UNIQUE_TXNS


def duplicate_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids that the history holds more than once, with their copy count."""
    return (
        inputs.history(spark, tables_dir)
        .groupBy("trans_num")
        .agg(rows().alias("copies"), F.first("cc_num").alias("cc_num"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_TRANSACTION_REPORT_SQL = """
SELECT trans_num, count(*) AS copies, any_value(cc_num) AS cc_num
FROM card_txns GROUP BY trans_num HAVING count(*) > 1
"""


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw category spelling, its normalised form and the number of spellings that
    share it. The second aggregate runs over distinct spellings only, a tiny table."""
    spellings = (
        inputs.unique_history(spark, tables_dir)
        .where(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("raw"))
        .agg(rows().alias("rows"))
        .withColumn("normalized", normalize_category(F.col("raw")))
    )
    variants = spellings.groupBy("normalized").agg(rows().alias("variants"))
    return spellings.join(variants, "normalized").select("raw", "normalized", "rows", "variants")


CATEGORY_VARIANTS_SQL = f"""
WITH {UNIQUE_TXNS},
s AS (SELECT category AS raw, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS normalized, count(*) AS rows
      FROM utx WHERE category IS NOT NULL GROUP BY category)
SELECT raw, normalized, rows, count(*) OVER (PARTITION BY normalized) AS variants FROM s
"""


def cardholder_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with more than one distinct cardholder record."""
    return key_conflicts(inputs.cardholders(spark, tables_dir))


CARDHOLDER_KEY_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM cardholders),
v AS (SELECT cc_num, count(*) AS versions, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
             count(DISTINCT (coalesce(CAST(lat AS VARCHAR), '~'), coalesce(CAST(long AS VARCHAR), '~'))) > 1 AS moved
      FROM d GROUP BY cc_num HAVING count(*) >= 2),
r AS (SELECT cc_num, count(*) AS rows FROM cardholders GROUP BY cc_num)
SELECT v.cc_num, v.versions, r.rows, v.first_updated_at, v.last_updated_at, v.moved
FROM v JOIN r ON v.cc_num = r.cc_num
"""


def cardholders_without_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards of the cardholder master that never appear in the history."""
    # distinct first: combined map-side, so the fleet card's many rows become one per task
    txn_cards = inputs.history(spark, tables_dir).select("cc_num").distinct()
    return (
        inputs.cardholders(spark, tables_dir)
        .distinct()
        .join(txn_cards, "cc_num", "left_anti")
        .groupBy("cc_num")
        .agg(rows().alias("versions"))
    )


CARDHOLDERS_WITHOUT_TRANSACTIONS_SQL = """
SELECT cc_num, count(*) AS versions FROM (SELECT DISTINCT * FROM cardholders) d
WHERE NOT EXISTS (SELECT 1 FROM card_txns t WHERE t.cc_num = d.cc_num)
GROUP BY cc_num
"""
