"""Near-duplicate documents by SimHash fingerprints, linked through pigeonring chains.

A fingerprint of 64 bits is a ring of ``SEGMENTS`` segments. If two fingerprints differ
in at most d bits, then from some segment on every chain of l consecutive segments
differs in at most l * d / SEGMENTS bits. The first segments of such a chain must
therefore be equal, which gives the join key; pairs that leave the budget anywhere along
the chain are dropped before the full comparison.

Equal fingerprints are one node from the start. Where many different fingerprints share
a key, as in large groups of near copies, their pairs are not formed: such fingerprints
are dealt out to all values one bit away, and those that meet at a value are linked to
one of them, which finds the same groups in linear size.

Null and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.graph import connected_groups
from cardrisk.llm.words import slices
from cardrisk.session import cut_lineage, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENTS = 8
#: Fingerprints under one key above which pairs are not formed.
CROWD = 32


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set where more than half of the shingle hashes have it set. A text with
    fewer words than a shingle is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    starts = range(max(1, len(words) - shingle_words + 1))
    shingles = (b" ".join(words[i : i + shingle_words]) for i in starts)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    packed = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(packed.view("<i8")[0])


def with_fingerprint(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    text: str = "text",
    fingerprint: str = "fingerprint",
) -> DataFrame:
    """``docs`` with the fingerprint of each whole text, as a signed long."""

    def run(texts: pa.Array) -> pa.Array:
        values = [
            text_fingerprint(value, shingle_words)
            for a, b in slices(texts)
            for value in texts.slice(a, b - a).cast(pa.binary()).to_pylist()
        ]
        return pa.array(values, pa.int64())

    ship_package(docs.sparkSession)
    return docs.withColumn(fingerprint, F.arrow_udf(run, "long")(F.col(text)))


def _turned(fingerprint: Column, bits: int) -> Column:
    """The ring, starting ``bits`` further on."""
    if not bits:
        return fingerprint
    return F.shiftleft(fingerprint, bits).bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - bits))


def _within_budget(difference: Column, max_bits: int) -> Column:
    """Each chain from the first segment stays within its share of ``max_bits``."""
    width, fits = 64 // SEGMENTS, F.lit(True)
    for length in range(1, SEGMENTS + 1):
        chain = F.shiftrightunsigned(difference, 64 - width * length)
        fits &= F.bit_count(chain) <= length * max_bits // SEGMENTS
    return fits


def linked_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints, given as ``node, fingerprint``,
    that connect exactly those that differ in at most ``max_bits`` bits, directly or
    through others."""
    if max_bits != 2:
        raise ValueError("crowded keys are linked exactly for a distance of two bits only")
    width = 64 // SEGMENTS
    equal = (SEGMENTS - 1) // max_bits
    turns = F.array(
        *(
            F.struct(F.lit(i).alias("turn"), _turned(F.col("fingerprint"), i * width).alias("ring"))
            for i in range(SEGMENTS)
        )
    )
    rings = nodes.select("node", F.explode(turns).alias("r")).select("node", "r.*")
    rings = rings.withColumn("head", F.shiftrightunsigned("ring", 64 - width * equal))
    key = ["turn", "head"]
    crowds = rings.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1")
    rings = rings.join(crowds, key)
    few = rings.where(F.col("size") <= CROWD).select(*key, "node", "ring")
    pairs = few.join(few.toDF(*key, "other", "other_ring"), key).where("node < other")
    pairs = pairs.where(_within_budget(F.col("ring").bitwiseXOR(F.col("other_ring")), max_bits))
    crowded = rings.where(F.col("size") > CROWD).select("node").distinct().join(nodes, "node")
    pairs = pairs.select(F.col("node").alias("a"), F.col("other").alias("b"))
    return pairs.union(_linked_in_crowds(crowded))


def _linked_in_crowds(nodes: DataFrame) -> DataFrame:
    """Two fingerprints at most two bits apart have a common value at most one bit from
    both, and all that share such a value are at most two bits apart."""
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    near = nodes.select("node", F.explode(flips).alias("flip"), "fingerprint")
    near = near.select("node", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    # At most 65 distinct fingerprints lie around a value.
    first = near.withColumn("first", F.min("node").over(Window.partitionBy("value")))
    return first.where("node != first").select("node", "first").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each row: the component is the smallest
    id among the documents that links lead to, the document included."""
    prints = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = cut_lineage(with_fingerprint(prints, shingle_words).drop("text"))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_groups(linked_fingerprints(nodes, max_bits))
    component = F.coalesce("group", F.col("nodes.node")).alias("component_id")
    named = nodes.alias("nodes").join(groups, "node", "left").select("fingerprint", component)
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
