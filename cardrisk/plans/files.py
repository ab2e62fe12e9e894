"""The whole work from files: train on headered CSV, score plain text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.plans.modeling import train_and_save
from cardrisk.plans.scoring import score_batch
from cardrisk.sources import csv_files, schemas, tables
from cardrisk.sources.models import ModelStore


def train_and_score(spark: SparkSession, history_csv: str, holders_csv: str, lines: str, out: str) -> DataFrame:
    """Train on a labelled history and a cardholder file, save the model below ``out``, and
    score the lines of a text file with it. Verdicts and rejected lines with their
    reasons are written below ``out``; returns the verdicts."""
    history = csv_files.read_headered_csv(spark, history_csv, schemas.CARD_TXNS)
    holders = csv_files.read_headered_csv(spark, holders_csv, schemas.CARDHOLDERS)
    store = ModelStore(spark, f"{out}/model")
    train_and_save(spark, out, store, history, holders)
    score_batch(store.load(), tables.read_feed_text(spark, lines), holders, f"{out}/verdicts", f"{out}/rejects")
    return spark.read.parquet(f"{out}/verdicts")
