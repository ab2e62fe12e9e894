"""Fraud risk that spreads between cards and merchants, to find rings of connected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.plans import inputs
from cardrisk.session import cut_lineage

#: Steps between two looks at the change. Each halves what is missing of every risk.
STEPS = 5
#: Largest relative change over ``STEPS`` steps at which the risks count as settled.
SETTLED = 1e-7


def _shares(rows: DataFrame, key: str) -> DataFrame:
    fraud = F.count_if(F.coalesce(F.col("is_fraud") == 1, F.lit(False)))
    return rows.groupBy(key).agg(F.count("*").alias("txns"), (fraud / F.count("*")).alias("fraud_share"))


def spread_risk(rows: DataFrame) -> DataFrame:
    """``kind, name, txns, fraud_share, risk`` of each card and merchant of the transactions
    ``rows (cc_num, merchant, is_fraud)``.

    A merchant's risk is the mean risk of its cards, by transactions. A card's risk is half
    its own fraud share and half the mean risk of its merchants, by transactions over the
    number of the merchant's cards, so that busy merchants say little. Sums over a busy
    merchant or card are combined in each task before they meet.
    """
    cards, merchants = cut_lineage(_shares(rows, "cc_num")), cut_lineage(_shares(rows, "merchant"))
    links = cut_lineage(rows.groupBy("cc_num", "merchant").agg(F.count("*").alias("w")))
    sizes = links.groupBy("merchant").agg(F.count("*").alias("k"), F.sum("w").alias("all"))
    links = links.join(sizes, "merchant").withColumn("said", F.col("w") / F.col("k"))
    heard = links.groupBy("cc_num").agg(F.sum("said").alias("heard"))
    links = cut_lineage(
        links.join(heard, "cc_num").select(
            "cc_num", "merchant", (F.col("w") / F.col("all")).alias("to_merchant"), (F.col("said") / F.col("heard")).alias("to_card")
        )
    )

    def at_merchants(risks: DataFrame) -> DataFrame:
        told = links.join(risks.select("cc_num", "risk"), "cc_num")
        return told.groupBy("merchant").agg(F.sum(F.col("to_merchant") * F.col("risk")).alias("risk"))

    risks = cards.select("cc_num", (F.col("fraud_share") / 2).alias("own"), (F.col("fraud_share") / 2).alias("risk"))
    change = 1.0
    while change > SETTLED:
        before = risks.select("cc_num", F.col("risk").alias("before"))
        for _ in range(STEPS):
            told = links.join(at_merchants(risks), "merchant").groupBy("cc_num")
            told = told.agg(F.sum(F.col("to_card") * F.col("risk")).alias("told"))
            risks = risks.select("cc_num", "own").join(told, "cc_num").select(
                "cc_num", "own", (F.col("own") + F.col("told") / 2).alias("risk")
            )
        risks = cut_lineage(risks)
        grown = F.try_divide(F.col("risk") - F.col("before"), F.col("risk"))
        change = risks.join(before, "cc_num").agg(F.max(F.abs(grown))).first()[0] or 0.0

    def named(kind: str, shares: DataFrame, found: DataFrame, key: str) -> DataFrame:
        name = F.col(key).cast("string").alias("name")
        return shares.join(found.select(key, "risk"), key).select(F.lit(kind).alias("kind"), name, "txns", "fraud_share", "risk")

    return named("card", cards, risks, "cc_num").union(named("merchant", merchants, at_merchants(risks), "merchant"))


def fraud_risk_by_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk of every card and merchant by the fraud around it, so that rings stand out
    before their own frauds do."""
    rows = inputs.unique_history(spark, tables_dir).where(F.col("merchant").isNotNull())
    return spread_risk(rows.select("cc_num", "merchant", "is_fraud"))
