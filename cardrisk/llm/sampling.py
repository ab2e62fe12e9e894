"""Which rows a text classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that share the work on a sample, which is small but costly per row.
FIT_TASKS = 32


def id_remainder(doc_id: str, folds: int) -> Column:
    """A fixed fold of each row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def fit_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int, doc_id: str = "doc_id") -> DataFrame:
    """``text, label`` of at most ``limit`` labelled rows, the same on every run: those
    with the smallest hashes of their ids. Rows without label don't count."""
    known = labels.where(F.col(label).isNotNull()).select(doc_id, F.col(label).cast("int").alias("label"))
    # The hashes are even, so this leaves about one and a half times the limit to sort.
    share = 1.5 * limit / max(known.count(), 1)
    known = known.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)) < share * (1 << 20))
    chosen = known.orderBy(F.xxhash64(doc_id), doc_id).limit(limit)
    found = docs.select(doc_id, "text").join(F.broadcast(chosen), doc_id)
    return found.repartition(FIT_TASKS, doc_id).select("text", "label")
