"""Headered comma-separated files, exchanged without losing values.

Writing keeps surrounding spaces (Spark's writer trims them unless told not to), quotes
fields with double quotes and doubles inner quotes, and writes NULL as an empty field.
Reading binds columns by their header names, not their positions, and casts them to the
declared types, so a file with reordered or extra columns still reads correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.sources.schemas import UNLABELLED_TXNS

_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_headered_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (
        df.write.mode(mode)
        .options(**_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .csv(path)
    )


def read_headered_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder, binding ``schema``'s columns by header name.

    A quoted value may hold line breaks, so Spark reads each file in one task: deliver
    large tables as many files.
    """
    raw = (
        spark.read.options(**_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"columns missing from {path}: {missing}")
    return raw.select(
        [F.nullif(F.col(f"`{f.name}`"), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_unlabelled_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Scoring input delivered as headered CSV: the history's columns without a label."""
    return read_headered_csv(spark, path, UNLABELLED_TXNS)
