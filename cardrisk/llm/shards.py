"""Shards of nearly equal size, by k-d tree partitioning of document metadata.

The table is split again and again: each part along the metadata dimension in which it is
widest, at the weighted median of its bytes, until every part is one shard. Documents of
a shard are therefore alike in length, source or language. A part that makes an odd
number of shards is split in proportion.

The median is found from sums over histogram bins, first of the dimension and then, within
the bin that holds the median, of a hash of the id; so a value that a third of all rows
share is split like any other. Only the splits, one less than there are shards, pass
through the driver.

Nulls in a dimension come before all other values; a null text has no bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.session import cut_lineage

DIMENSIONS = ["length", "source", "lang"]
BINS = 4096
#: Parts of a shard that are numbered separately.
CHUNKS = 1024


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows of numbers as a local table, which no executor has to compute."""

    def literal(value: float) -> str:
        return f"{value!r}D" if isinstance(value, float) else str(int(value))

    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    columns = [column.split(" ") for column in schema.split(", ")]
    table = spark.sql(f"SELECT * FROM VALUES {values}").toDF(*(name for name, _ in columns))
    return table.select(*(F.col(name).cast(kind) for name, kind in columns))


def _reached(rows: DataFrame, key: str) -> dict[int, tuple[int, int]]:
    """For each part the first value of ``key`` at which its ``goal`` of bytes is reached,
    and the bytes before it."""
    sums = rows.groupBy("part", "goal", key).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("part").orderBy(key))
    sums = sums.withColumn("upto", upto).where(F.col("upto") >= F.col("goal"))
    first = F.min(F.struct(key, F.col("upto") - F.col("size"), "size")).alias("first")
    return {r.part: tuple(r.first) for r in sums.groupBy("part").agg(first).collect()}


def _halves(rows: DataFrame, parts: dict[int, int]) -> list[tuple]:
    """How to split the parts that hold several shards: ``part, dimension, low, span, bin,
    bound``. The rows below the bin go first, and those in it whose hash is below the
    bound."""
    spark, width = rows.sparkSession, len(DIMENSIONS)
    spans = [F.struct(F.min(d), F.max(d)).alias(d) for d in DIMENSIONS]
    plans = {}
    for row in rows.groupBy("part").agg(F.sum("size").alias("size"), *spans).collect():
        shards = parts[row.part]
        if shards > 1:
            widest = max(range(width), key=lambda d: row[DIMENSIONS[d]][1] - row[DIMENSIONS[d]][0])
            low, high = row[DIMENSIONS[widest]]
            plans[row.part] = (widest, low, max(high - low, 1e-300), row.size * (shards // 2) // shards)
    if not plans:
        return []
    table = _table(spark, [(p, *plan) for p, plan in plans.items()], "part int, dimension int, low double, span double, goal long")
    binned = rows.join(F.broadcast(table), "part").withColumn("bin", _bin())
    bins = _reached(binned, "bin")
    rest = [(p, bins[p][0], goal - bins[p][1]) for p, (*_, goal) in plans.items()]
    edge = F.broadcast(_table(spark, rest, "part int, bin int, goal long"))
    bounds = _reached(binned.drop("goal").join(edge, ["part", "bin"]), "hash")
    splits = []
    for part, _, goal in rest:
        hashed, before, size = bounds[part]
        splits.append((part, *plans[part][:3], bins[part][0], hashed + (goal - before > size / 2)))
    return splits


def _bin() -> Column:
    place = (F.get(F.array(*DIMENSIONS), F.col("dimension")) - F.col("low")) / F.col("span")
    return F.floor(place * (BINS - 1)).cast("int")


def _placed(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with their ``shard``. The splits of each level are data and not code, so
    Spark compiles one plan for all levels."""
    spark, order, parts = rows.sparkSession, [0], {0: shards}
    rows = cut_lineage(rows.withColumn("part", F.lit(0)))
    while splits := _halves(rows, parts):
        table = []
        for split in splits:
            part, low = split[0], len(parts)
            parts |= {low: parts[part] // 2, low + 1: parts[part] - parts[part] // 2}
            order[order.index(part) : order.index(part) + 1] = [low, low + 1]
            table.append((*split, low))
        kind = "part int, dimension int, low double, span double, edge int, bound int, below int"
        joined = rows.join(F.broadcast(_table(spark, table, kind)), "part", "left")
        first = (_bin() < F.col("edge")) | ((_bin() == F.col("edge")) & (F.col("hash") < F.col("bound")))
        part = F.when(F.col("below").isNull(), F.col("part")).otherwise(F.col("below") + F.when(first, 0).otherwise(1))
        rows = cut_lineage(joined.select(*(part.alias(c) if c == "part" else c for c in rows.columns)))
    numbers = _table(spark, [(p, i) for i, p in enumerate(order)], "part int, shard int")
    return rows.join(F.broadcast(numbers), "part")


def kd_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; slots count from 0 without
    gaps in each shard. The size is that of the text in UTF-8 and of an 8-byte length."""

    def hashed(column: str) -> Column:
        return F.when(F.col(column).isNull(), -1.0).otherwise(F.crc32(F.col(column).cast("string")) / 2**32)

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        (F.log2(size) / 32).alias("length"),
        *(hashed(c).alias(c) for c in ("source", "lang")),
        F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)).cast("int").alias("hash"),
    )
    placed = _placed(rows, shards).withColumn("chunk", F.col("hash") % CHUNKS)
    chunks = placed.groupBy("shard", "chunk").agg(F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32", "size")) - 1
    chunks = chunks.select("shard", "chunk", earlier.alias("earlier"))
    slots = placed.withColumn("within", within).join(chunks, ["shard", "chunk"])
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("within")).alias("slot"))
