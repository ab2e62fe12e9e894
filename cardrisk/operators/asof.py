"""As-of join: each event gets the latest version of its key at or before its time.

Events and versions are merged into one time-ordered stream per key, and every event
takes the most recent version before it (a forward fill). No pair of event and version
is ever formed, so the cost is linear in events plus versions whatever the number of
versions per key. The stream is cut into time chunks per key as in
``cardrisk.operators.sequences``, so a key with very many events (the fleet card) is
spread over many tasks; the latest version of earlier chunks is carried over through a
small per-(key, chunk) summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_MICROS = 3600 * 1_000_000


def latest_version_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    payload: list[str],
    chunk_micros: int = CHUNK_MICROS,
) -> DataFrame:
    """Add struct ``_version`` (``version_time`` and ``payload``) to every event: the
    version with the greatest ``version_time`` <= ``event_time``, NULL when none.

    Both time columns are microseconds since the epoch. A version at exactly the
    event's time counts as current.
    """
    record = F.struct(F.col(version_time).alias(version_time), *[F.col(c) for c in payload])
    ev = events.select(
        "*",
        F.col(event_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(versions.select(record.alias("r")).schema["r"].dataType).alias("_rec"),
    )
    vs = versions.select(key, F.col(version_time).alias("_t"), F.lit(0).alias("_kind"), record.alias("_rec"))
    merged = ev.unionByName(vs, allowMissingColumns=True).withColumn(
        "_chunk", F.floor(F.col("_t") / F.lit(chunk_micros)).cast("long")
    )
    order = Window.partitionBy(key, "_chunk").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    local = merged.withColumn("_local", F.last("_rec", ignorenulls=True).over(order))
    carried = (
        vs.withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_micros)).cast("long"))
        .groupBy(key, "_chunk")
        .agg(F.max_by("_rec", "_t").alias("_last"))
    )
    # chunks that hold events need the latest version of any earlier chunk
    event_chunks = ev.select(key, F.floor(F.col("_t") / F.lit(chunk_micros)).cast("long").alias("_chunk")).distinct()
    timeline = event_chunks.unionByName(carried.select(key, "_chunk")).distinct().join(carried, [key, "_chunk"], "left")
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = timeline.withColumn("_carry", F.last("_last", ignorenulls=True).over(before)).select(key, "_chunk", "_carry")
    return (
        local.where(F.col("_kind") == 1)
        .join(carry, [key, "_chunk"], "left")
        .withColumn("_version", F.coalesce("_local", "_carry"))
        .drop("_t", "_kind", "_rec", "_chunk", "_local", "_carry")
    )
