"""Text and label expressions shared by training and scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAUD = "Fraud"
NOT_FRAUD = "Not Fraud"


def clean_merchant(merchant: Column) -> Column:
    """Remove every double-quote character; case, spaces and punctuation stay."""
    return F.translate(merchant, '"', "")


def normalize_category(category: Column) -> Column:
    """Category with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(category, r"^\s+|\s+$", ""))


def verdict_label(prediction: Column) -> Column:
    """``Fraud`` for prediction 1.0, ``Not Fraud`` for any other number, NULL for NULL."""
    return F.when(prediction == 1.0, F.lit(FRAUD)).when(prediction.isNotNull(), F.lit(NOT_FRAUD))


def age_at(transaction_time: Column, dob: Column) -> Column:
    """Cardholder age in years at the transaction: whole days / 365, 2 places."""
    return F.round(F.datediff(F.to_date(transaction_time), dob) / F.lit(365.0), 2)


def split_bucket(trans_num: Column, seed: int = 42) -> Column:
    """Bucket 0..99 from a seeded MD5 of the transaction id.

    The first 8 hex digits of ``md5('<seed>:' || trans_num)`` read as an unsigned
    integer, modulo 100. It depends only on the id, never on row order or partitioning,
    so the split is the same on any cluster and on every rerun.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), trans_num)), 1, 8), 16, 10)
    return (h.cast("bigint") % 100).cast("int")


def split_name(bucket: Column, train_percent: int = 70) -> Column:
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))
