"""Runnable corpus jobs, each ``(spark, tables_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import (
    bpe,
    decontamination,
    licences,
    lines,
    neighbours,
    personal_data,
    quality,
    sampling,
    shards,
    simhash,
    token_counts,
    toxicity,
)

WORD_TOKENIZER = "word_bpe_49k.json"
SHARDS = 24
#: Documents with more tokens don't fit into one training sequence.
CONTEXT_TOKENS = 2048


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text:
    equal digests on two runs or clusters show that tokenisation agrees."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, tokenizer_file()).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("tokens.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items, to keep test
    questions out of the training data."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read(spark, tables_dir, "benchmark"))
    covered = F.aggregate("found.spans", F.lit(0), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "found.n_words",
        covered.cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest member."""
    groups = simhash.near_duplicates(read(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def _fold_scores(spark: SparkSession, tables_dir: str, method, label: str, folds: int, held_out: int) -> DataFrame:
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held = sampling.id_remainder("doc_id", folds) == held_out
    labels = read(spark, tables_dir, "labels").where(~held)
    model = method.train(sampling.fit_rows(docs, labels, label, method.FIT_ROWS))
    scored = method.with_score(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of good quality of every document. A third of the documents, by a
    hash of their ids, never teach the model and can measure it."""
    return _fold_scores(spark, tables_dir, quality, "quality", folds=3, held_out=1)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic. A fifth of the documents, by a hash
    of their ids, never teach the model and can measure it."""
    return _fold_scores(spark, tables_dir, toxicity, "toxic", folds=5, held_out=0)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat others, and how
    many lines it lost."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs, removed="lines_removed")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts per kind and a digest of the
    fixed-format matches."""
    kinds = list(personal_data.FORMATS)
    names = F.array(*map(F.lit, kinds))

    def joined(spans: str) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
        )

    def count(rank: int) -> Column:
        return F.size(F.filter("matches", lambda s: s["rank"] == rank)).cast("long")

    found = personal_data.with_personal_data(read(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(kinds)),
        F.sha2(joined("matches"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others, for
    example to look for label errors."""
    table = read(spark, tables_dir, "embeddings")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and the slot in it of every document, with shards near equal in bytes,
    for training readers that take a shard each."""
    placed = shards.kd_shards(read(spark, tables_dir, "documents"), SHARDS)
    no_growth = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", no_growth)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document's notices name, and where the notices stand."""
    found = licences.with_notices(read(spark, tables_dir, "documents").select("doc_id", "text"))
    names = F.array_join(F.array_sort(F.array_distinct("notices.licence")), ",")
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), names.alias("licences"), "notices")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed a training sequence."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file())
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", size, "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
