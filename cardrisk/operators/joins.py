"""Skew-aware equi-joins.

Transactions join the cardholder master on the card number, and one card (a fleet card
shared by many drivers) can carry a large share of all transactions. A plain shuffle
join sends every row of that card to one task. Here such hot keys are found first and
split: their rows on the large side get a salt derived from a row id, and the matching
rows of the small side are copied once per salt value, so the hot key's work spreads
over as many tasks as its size needs. Cold keys join exactly as before (salt 0).

A key is hot when it has more rows than one join task should receive
(``rows_per_salt``), whatever its share: then no task receives more than about
``rows_per_salt`` rows of one key at any scale. The hot-key table is the only thing
broadcast; it holds at most ``total rows / rows_per_salt`` keys (about 335,000 keys,
a few megabytes, for 6.7e11 rows at the default). The salt is a hash of a stable id,
not ``rand()``, so a recomputed task after an executor loss routes every row exactly as
the first attempt did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key that owns at least this share of rows is reported as a heavy hitter.
HOT_KEY_SHARE = 0.01
# Rows of one key that one join task should receive at most; larger keys are salted.
ROWS_PER_SALT = 2_000_000


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (aggregated map-side before the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def heavy_hitters(df: DataFrame, key: str, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Key values holding at least ``min_share`` of all rows, with ``rows`` and ``share``.

    At most ``1 / min_share`` rows come out, so the result is safe to broadcast.
    """
    counts = key_counts(df, key)
    total = df.select(F.count(F.lit(1))).scalar()
    return (
        counts.withColumn("total", total)
        .where(F.col("rows") >= F.lit(min_share) * F.col("total"))
        .select(key, "rows", (F.col("rows") / F.col("total")).alias("share"))
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    salt_source: Column,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key``, splitting keys of ``big`` that have
    more than ``rows_per_salt`` rows.

    ``salt_source`` is a column of ``big`` that is stable across recomputation (a
    transaction id or sequence number). ``how`` is ``inner`` or ``left``.
    """
    salts = (
        key_counts(big, key)
        .where(F.col("rows") > rows_per_salt)
        .select(key, F.ceil(F.col("rows") / F.lit(rows_per_salt)).cast("int").alias("_salts"))
    )
    hot = F.broadcast(salts)
    big_salted = big.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(salt_source), F.col("_salts")).cast("int")),
    )
    small_salted = small.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
        ),
    )
    return big_salted.join(small_salted.drop("_salts"), [key, "_salt"], how).drop("_salt", "_salts")
