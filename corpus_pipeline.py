"""Prepares the documents table for language-model training.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes every
result as Parquet into the shared checkpoint folder and hands the next stage what it
reads back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import bpe, decontamination, lines, sampling, simhash, toxicity
from cardrisk.llm.queries import read, tokenizer_file
from cardrisk.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go. Each row is judged by its text
    alone; null and empty texts have no toxic words and stay."""
    originals, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = toxicity.train(sampling.fit_rows(originals, labels, "toxic", toxicity.FIT_ROWS))
    scored = toxicity.with_score(docs, model, score="_toxicity")
    empty = F.coalesce(F.trim("text"), F.lit("")) == ""
    return scored.where(empty | (F.col("_toxicity") < 0.5)).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of lines that repeat or nearly repeat across documents, one occurrence stays. Every
    document stays, if need be with an empty text; null texts stay null, and rows without
    id as they are. A column ``n_chars`` follows the text."""
    cleaned = lines.without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents the one with the smallest id stays.

    Null and empty texts are one group. Rows that repeat both id and text are one document.
    Rows without id are grouped like all others, and stay only where no row of their group
    has an id.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("print"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), doc_id="key")
    first = groups.where("doc_id = component_id").select(F.xxhash64("doc_id").alias("_key"))
    return docs.withColumn("_key", F.xxhash64(key)).join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go. Each row is judged by itself;
    null and empty texts hold none and stay."""
    found = decontamination.find_passages(docs, read(spark, tables_dir, "benchmark"), found="_found")
    return found.where(F.size("_found.spans") == 0).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training data: token ids of each document, and the text they decode to. Null and
    empty texts give no ids and an empty text."""
    encoded = bpe.encode_and_decode(docs, tokenizer_file(), tokens="_tokens")
    return encoded.select("doc_id", "lang", "source", "_tokens.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, folder = read(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
