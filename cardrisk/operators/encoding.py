"""Train/holdout split, categorical vocabulary and the feature-vector layout.

The feature vector is, in order: one-hot blocks of card, category and merchant, then
age, distance and amount, unscaled. Each block has one slot per value seen in training;
a value not seen in training (or NULL) sets no slot of its block.

The vocabulary is ranked with DataFrame operations (most frequent first, ties by value
in code-point order) and then frozen into a ``StringIndexerModel``. Building the indexer
from that ranking keeps the model, the vocabulary report and the slot report in exact
agreement.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.text import split_bucket, split_name
from cardrisk.operators.joins import salted_join
from cardrisk.session import cut_lineage

CATEGORICAL = ["cardNum", "category", "merchant"]
NUMERIC = ["age", "distance", "amt"]
SPLIT_SEED = 42
TRAIN_PERCENT = 70


def index_col(c: str) -> str:
    return f"{c}_idx"


def vector_col(c: str) -> str:
    return f"{c}_vec"


def complete_labelled(rows: DataFrame) -> DataFrame:
    """Rows usable for fitting or evaluation: label 0 or 1 and every numeric feature."""
    cond = F.col("is_fraud").isin(0, 1)
    for c in NUMERIC:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def with_split(rows: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' or 'test') from a seeded hash of the id."""
    bucket = split_bucket(F.col("trans_num"), seed)
    return rows.withColumn("bucket", bucket).withColumn("split", split_name(F.col("bucket"), train_percent))


def vocabulary(train: DataFrame, categorical: list[str] = CATEGORICAL) -> DataFrame:
    """(feature, value, n, idx) for every non-NULL categorical value of ``train``.

    Counting is a map-side-combined aggregate. The index is a global rank within each
    feature; it is computed with a range-partitioned sort rather than a window over
    the whole feature, so a very large vocabulary (card numbers) is ranked by many tasks.
    """
    stacked = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in categorical])
        ).alias("kv")
    ).select("kv.feature", "kv.value")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return global_rank(counts, "feature", [F.desc("n"), F.asc("value")], "idx")


def global_rank(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """0-based rank of each row within ``group`` by ``order`` (a total order)."""
    ranked = running_total(df, [group], order, F.lit(1), name)
    return ranked.withColumn(name, (F.col(name) - 1).cast("int"))


def running_total(df: DataFrame, groups: list[str], order: list[Column], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the group up to and including each row.

    The rows are dealt to tasks by ranges of the order and written to the checkpoint
    folder with the number of their range, which so stays the same for both uses: the
    sums within a range, and the totals of the ranges before it.
    """
    keys = [*(F.asc(g) for g in groups), *order]
    parts = cut_lineage(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = parts.groupBy("_part", *groups).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    summed = parts.withColumn(name, F.sum(value).over(within))
    # one row per range and group
    return summed.join(before, ["_part", *groups]).withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before")


def indexers_from_vocabulary(vocab: DataFrame, categorical: list[str] = CATEGORICAL) -> list[StringIndexerModel]:
    """Freeze a ranked vocabulary into one indexer per feature; a value not in the
    vocabulary (or NULL) gets index ``len(labels)``.

    MLlib keeps an indexer's labels in the model object, so this is the one place the
    vocabulary is brought to the driver, exactly as ``StringIndexer.fit`` would.
    """
    rows = vocab.orderBy("feature", "idx").select("feature", "value").collect()
    labels = {c: [] for c in categorical}
    for r in rows:
        labels[r.feature].append(r.value)
    return [
        StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=index_col(c), handleInvalid="keep")
        for c in categorical
    ]


def encoder(
    train: DataFrame,
    categorical: list[str] = CATEGORICAL,
    vocab: DataFrame | None = None,
    numeric: list[str] = NUMERIC,
) -> PipelineModel:
    """Fitted encoder: indexers, one-hot encoder and assembler into ``features``.

    Each indexer keeps one extra index for unseen values; dropping the last one-hot slot
    then leaves exactly one slot per seen value and an all-zero block for the rest.
    """
    indexers = indexers_from_vocabulary(vocab if vocab is not None else vocabulary(train, categorical), categorical)
    indexed = PipelineModel(stages=indexers).transform(train.limit(0))
    one_hot = OneHotEncoder(
        inputCols=[index_col(c) for c in categorical],
        outputCols=[vector_col(c) for c in categorical],
        dropLast=True,
    ).fit(indexed)
    assembler = VectorAssembler(inputCols=[vector_col(c) for c in categorical] + numeric, outputCol="features")
    return PipelineModel(stages=[*indexers, one_hot, assembler])


def filled_slots(categorical: list[str], sizes: list[int]) -> list[Column]:
    """Per indexed feature the one-hot slot that a row fills, NULL for a value not seen."""
    slots, base = [], 0
    for c, size in zip(categorical, sizes):
        index = F.col(index_col(c)).cast("int")
        slots.append(F.when(index < size, index + base))
        base += size
    return slots


def model_vocabulary(model: PipelineModel) -> list[tuple[str, list[str]]]:
    """(feature, labels) of each indexer stage of a fitted model, in vector order."""
    return [(st.getInputCol(), list(st.labels)) for st in model.stages if isinstance(st, StringIndexerModel)]


def block_sizes(vocab: DataFrame, categorical: list[str] = CATEGORICAL) -> DataFrame:
    """One row: vocabulary size per categorical feature (0 when empty)."""
    counts = vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    pivoted = counts.groupBy().pivot("feature", categorical).agg(F.first("n"))
    return pivoted.select(*[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in categorical])


def slot_entries(rows: DataFrame, vocab: DataFrame, categorical: list[str] = CATEGORICAL) -> DataFrame:
    """(trans_num, slot, value) for every non-zero entry of each row's feature vector,
    computed from the vocabulary ranks instead of materialising wide vectors.

    Each categorical value joins its (feature, value) rank. The join is salted on hot
    values (the fleet card), and block offsets are scalar subqueries over the
    vocabulary, so nothing is collected to the driver.
    """
    sizes = {c: vocab.where(F.col("feature") == c).select(F.count(F.lit(1))).scalar() for c in categorical}
    base = {}
    running = F.lit(0).cast("bigint")
    for c in categorical:
        base[c] = running
        running = running + sizes[c]
    entries = [
        F.struct(
            F.concat(F.lit(c), F.lit("\u0000"), F.col(c).cast("string")).alias("fv"),
            base[c].alias("base"),
            F.lit(None).cast("double").alias("x"),
        )
        for c in categorical
    ] + [
        F.struct(F.lit(None).cast("string").alias("fv"), (running + j).alias("base"), F.col(c).cast("double").alias("x"))
        for j, c in enumerate(NUMERIC)
    ]
    exploded = rows.select("trans_num", F.explode(F.array(*entries)).alias("e")).select("trans_num", "e.*")
    ranks = vocab.select(F.concat("feature", F.lit("\u0000"), "value").alias("fv"), "idx")
    onehot = salted_join(exploded.where(F.col("fv").isNotNull()), ranks, "fv", F.col("trans_num")).select(
        "trans_num", (F.col("base") + F.col("idx")).cast("int").alias("slot"), F.lit(1.0).alias("value")
    )
    numeric = exploded.where(F.col("fv").isNull() & F.col("x").isNotNull() & (F.col("x") != 0)).select(
        "trans_num", F.col("base").cast("int").alias("slot"), F.col("x").alias("value")
    )
    return onehot.unionByName(numeric)
