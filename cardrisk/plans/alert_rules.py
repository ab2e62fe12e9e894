"""Simple alert rules: combinations of category, time of day, amount and distance under
which fraud is far more frequent than overall."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.text import normalize_category
from cardrisk.plans.modeling import split_rows
from cardrisk.plans.reports import distance_band
from cardrisk.plans.sql import SPLIT_ROWS
from cardrisk.session import cut_lineage

ATTRIBUTES = ["category", "part_of_day", "amt_band", "distance_band"]
COUNTS = ["train_rows", "train_frauds", "holdout_rows", "holdout_frauds"]
#: A rule needs so many training frauds, such a part of all of them, and so many times the
#: fraud share of all training rows.
LEAST_FRAUDS, LEAST_PART, LEAST_LIFT = 3, "0.02", 5


def amount_band(amt: Column) -> Column:
    band = F.when(amt < 10, "<10").when(amt < 50, "10-50").when(amt < 200, "50-200")
    return band.when(amt < 500, "200-500").when(amt.isNotNull(), "500+")


def _of(attributes: tuple[str, ...]) -> Column:
    """The rule that sets only these attributes of a row."""
    return F.struct(*((F.col(a) if a in attributes else F.lit(None).cast("string")).alias(a) for a in ATTRIBUTES))


def _more_general() -> Column:
    """All rules that leave out some, but not all, of a rule's conditions."""
    some = [c for size in range(1, len(ATTRIBUTES)) for c in combinations(ATTRIBUTES, size)]
    own = F.struct(*ATTRIBUTES)
    return F.array_distinct(F.filter(F.array(*map(_of, some)), lambda rule: ~rule.eqNullSafe(own)))


def fraud_rules(rows: DataFrame) -> DataFrame:
    """Rules with their counts, from rows with the attributes, ``is_fraud`` and ``split``.

    Rows are counted once per combination of all four attributes; the rules add up these
    counts. A rule stays only if no more general one has an equal or higher fraud share.
    Shares are compared as products of whole numbers.
    """
    train, fraud = F.col("split") == "train", F.col("is_fraud") == 1
    cells = cut_lineage(rows.groupBy(*ATTRIBUTES).agg(*(
        F.count_if(condition).cast("decimal(19,0)").alias(name)
        for name, condition in zip(COUNTS, (train, train & fraud, ~train, ~train & fraud), strict=True)
    )))
    sets = [(c, _of(c)) for size in range(1, len(ATTRIBUTES) + 1) for c in combinations(ATTRIBUTES, size)]
    matching = F.array(*(F.when(F.greatest(*(F.col(a).isNull().cast("int") for a in c), F.lit(0)) == 0, rule) for c, rule in sets))
    rules = cells.select(F.explode(F.array_compact(matching)).alias("rule"), *COUNTS).groupBy("rule")
    rules = rules.agg(*(F.sum(c).cast("decimal(19,0)").alias(c) for c in COUNTS))
    total = cells.agg(F.sum("train_rows").cast("decimal(19,0)").alias("n"), F.sum("train_frauds").cast("decimal(19,0)").alias("f"))
    n, f = total.select("n").scalar(), total.select("f").scalar()
    frequent = (F.col("train_frauds") >= LEAST_FRAUDS) & (F.col("train_frauds") >= F.lit(LEAST_PART).cast("decimal(3,2)") * f)
    strong = rules.where(frequent & (F.col("train_frauds") * n >= LEAST_LIFT * f * F.col("train_rows")))
    wider = strong.select(F.col("rule").alias("wide"), F.col("train_rows").alias("n"), F.col("train_frauds").alias("f"))
    narrow = strong.select("rule", "train_rows", "train_frauds", "rule.*")
    narrow = narrow.select("rule", "train_rows", "train_frauds", F.explode(_more_general()).alias("wide"))
    needless = narrow.join(wider, "wide").where(F.expr("f * train_rows >= train_frauds * n")).select("rule")
    found = strong.join(needless, "rule", "left_anti")
    return found.select("rule.*", *(F.col(c).cast("long").alias(c) for c in COUNTS))


def fraud_alert_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rules found on the training rows, with what they match among the holdout."""
    hour = F.hour("transaction_time")
    rows = split_rows(spark, tables_dir).where(F.col("transaction_time").isNotNull())
    return fraud_rules(rows.select(
        normalize_category(F.col("category")).alias("category"),
        F.when((hour >= 22) | (hour <= 5), "night").otherwise("day").alias("part_of_day"),
        amount_band(F.col("amt")).alias("amt_band"),
        distance_band(F.col("distance")).alias("distance_band"),
        "is_fraud", "split",
    ))


FRAUD_ALERT_RULES_SQL = f"""
WITH {SPLIT_ROWS},
r AS (SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category,
             CASE WHEN hour(transaction_time) BETWEEN 6 AND 21 THEN 'day' ELSE 'night' END AS part_of_day,
             CASE WHEN amt < 10 THEN '<10' WHEN amt < 50 THEN '10-50' WHEN amt < 200 THEN '50-200'
                  WHEN amt < 500 THEN '200-500' ELSE '500+' END AS amt_band,
             CASE WHEN distance < 25 THEN '0-25' WHEN distance < 50 THEN '25-50' WHEN distance < 100 THEN '50-100'
                  WHEN distance < 250 THEN '100-250' WHEN distance < 500 THEN '250-500' ELSE '500+' END AS distance_band,
             bucket < 70 AS train, is_fraud = 1 AS fraud
      FROM lab WHERE transaction_time IS NOT NULL),
c AS (SELECT category, part_of_day, amt_band, distance_band,
             grouping(category) AS g1, grouping(part_of_day) AS g2, grouping(amt_band) AS g3, grouping(distance_band) AS g4,
             count(*) FILTER (WHERE train) AS train_rows, count(*) FILTER (WHERE train AND fraud) AS train_frauds,
             count(*) FILTER (WHERE NOT train) AS holdout_rows, count(*) FILTER (WHERE NOT train AND fraud) AS holdout_frauds
      FROM r GROUP BY CUBE (category, part_of_day, amt_band, distance_band)),
k AS (SELECT * FROM c WHERE g1 + g2 + g3 + g4 < 4 AND (g1 = 1 OR category IS NOT NULL)),
t AS (SELECT train_rows AS n, train_frauds AS f FROM c WHERE g1 + g2 + g3 + g4 = 4)
SELECT category, part_of_day, amt_band, distance_band, train_rows, train_frauds, holdout_rows, holdout_frauds
FROM k, t
WHERE train_frauds >= 3 AND 50 * train_frauds >= f AND train_frauds * n >= 5 * f * train_rows
  AND NOT EXISTS (
    SELECT 1 FROM k w
    WHERE w.g1 + w.g2 + w.g3 + w.g4 > k.g1 + k.g2 + k.g3 + k.g4
      AND (w.g1 = 1 OR w.category = k.category) AND (w.g2 = 1 OR w.part_of_day = k.part_of_day)
      AND (w.g3 = 1 OR w.amt_band = k.amt_band) AND (w.g4 = 1 OR w.distance_band = k.distance_band)
      AND w.train_frauds * k.train_rows >= k.train_frauds * w.train_rows)
"""
