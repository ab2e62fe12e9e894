"""Writing results and looking at a few of them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardrisk.sources.csv_files import write_headered_csv


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a full result table as Parquet or as headered CSV (values kept exactly)."""
    if fmt == "parquet":
        df.write.mode(mode).parquet(path)
    elif fmt == "csv":
        write_headered_csv(df, path, mode)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def preview_rows(df: DataFrame, n: int = 20, order_by: str = "trans_num") -> DataFrame:
    """The first ``n`` rows by ``order_by``: the same rows on every run.

    Planned as a distributed top-n (each task keeps its best ``n``), so only ``n`` rows
    per task travel to the final merge.
    """
    return df.orderBy(order_by).limit(n)
