"""Aggregate expressions shared by the reports.

All are algebraic (counts, sums, min/max) or mergeable sketches, so Spark combines them
map-side before the shuffle: a key that owns a large share of the rows, like the fleet
card, still sends only one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard error of the HLL sketches behind approximate distinct counts: with
# 2^14 registers the error is about 0.8%, so a 5% bound holds with a wide margin, and
# small sets stay exact because the sketch keeps individual hashes until it fills up.
HLL_LG_CONFIG_K = 14
# Rank accuracy of approximate percentiles: the returned value's rank is within
# n / PERCENTILE_ACCURACY of the requested rank.
PERCENTILE_ACCURACY = 10_000


def rows() -> Column:
    return F.count(F.lit(1))


def labelled() -> Column:
    return F.count_if(F.col("is_fraud").isin(0, 1))


def frauds() -> Column:
    return F.count_if(F.col("is_fraud") == 1)


def fraud_rate(frauds_col: str = "frauds", labelled_col: str = "labelled") -> Column:
    return F.when(F.col(labelled_col) > 0, F.col(frauds_col) / F.col(labelled_col))


def approx_distinct(col: str) -> Column:
    """Mergeable distinct-count estimate (HLL sketch), exact for small sets."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_CONFIG_K))


def approx_percentiles(col: str, quantiles: list[float]) -> Column:
    return F.percentile_approx(F.col(col), quantiles, PERCENTILE_ACCURACY)
