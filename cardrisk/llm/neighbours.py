"""Nearest neighbours by inner product, from a forest of random-projection trees.

Vectors get one more component that brings all to the same length, so that a large inner
product means a small angle. Each tree halves a bounded sample again and again, at the
median of its projections on the line between two random members. Every vector of the
table is then dealt to one leaf of each tree. A query walks all trees through one shared
priority queue, always on to the branch with the least distance to the boundaries it
crossed, until it has ``probes`` leaves; all vectors in these are compared exactly.

Vectors that are null, zero, of another length than most or hold null or non-finite
components take no part. Of equal vectors, only as many as a result can hold are
compared: the ones with the smallest ids, which win ties.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import cut_lineage, ship_package

TREES = 4
SAMPLE = 20_000
#: Halvings from root to leaf. As trees don't deepen with the table, the share of it that a
#: query is compared with, and so the recall, is the same at every size.
DEPTH = 5
#: Smaller groups of sample members are not split.
LEAF = 32
#: Chosen for a recall over 0.9 on vectors without any structure.
PROBES = 36
#: Vectors of one leaf that a task compares at once.
BLOCK = 4_000


@dataclass
class Forest:
    """Inner nodes are numbered from 0; ``left`` and ``right`` are nodes, or leaves as
    negative numbers from -1 down."""

    roots: list[int]
    normals: np.ndarray
    offsets: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            inner = np.flatnonzero(node >= 0)
            while len(inner):
                at = node[inner]
                side = np.einsum("ij,ij->i", vectors[inner], self.normals[at]) < self.offsets[at]
                node[inner] = np.where(side, self.left[at], self.right[at])
                inner = inner[node[inner] >= 0]
            found[:, tree] = node
        return found

    def probes_of(self, query: np.ndarray, probes: int) -> list[int]:
        """The leaves nearest to a query, over all trees."""
        margins = self.normals @ query - self.offsets if len(self.normals) else self.offsets
        queue, leaves = [(0.0, root) for root in self.roots], []
        heapq.heapify(queue)
        while queue and len(leaves) < probes:
            crossed, node = heapq.heappop(queue)
            while node >= 0:
                near, far = (self.left, self.right) if margins[node] < 0 else (self.right, self.left)
                heapq.heappush(queue, (max(crossed, abs(margins[node])), int(far[node])))
                node = int(near[node])
            leaves.append(node)
        return leaves


def grow(sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 11) -> Forest:
    rng = np.random.default_rng(seed)
    normals, offsets, sides = [], [], []
    made = 0

    def split(members: np.ndarray, depth: int) -> int:
        nonlocal made
        if depth and len(members) > LEAF:
            a, b = sample[rng.choice(members, 2, replace=False)]
            length = np.linalg.norm(a - b)
            normal = (a - b) / length if length else rng.standard_normal(sample.shape[1])
            heights = sample[members] @ normal
            offset = np.median(heights)
            below = heights < offset
            if below.any():
                node = len(normals)
                normals.append(normal)
                offsets.append(offset)
                sides.append((0, 0))
                sides[node] = split(members[below], depth - 1), split(members[~below], depth - 1)
                return node
        made += 1
        return -made

    roots = [split(np.arange(len(sample)), depth) for _ in range(trees)]
    pairs = np.array(sides, np.int64).reshape(-1, 2)
    return Forest(roots, np.array(normals), np.array(offsets), pairs[:, 0], pairs[:, 1])


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the component that brings them to the longest length."""
    rest = np.maximum(longest**2 - (vectors**2).sum(1), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def best_of(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of these vectors for each query. The products of a matrix product
    differ in the last digits by place, so the ones that count are summed anew."""
    rough = queries @ vectors.T
    rough[own[:, None] == ids[None, :]] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
    query, vector = np.nonzero((rough >= (least - slack)[:, None]) & np.isfinite(rough))
    score = (queries[query] * vectors[vector]).sum(1)
    found = pd.DataFrame({"query_id": own[query], "vec_id": ids[vector], "score": score})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def usable(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id, v`` of all vectors that take part."""
    values = F.col(vector).cast("array<double>")
    vectors = table.select(F.col(vec_id).alias("vec_id"), values.alias("v")).where("vec_id is not null")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(finite & F.exists("v", lambda x: x != 0))
    sizes = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return vectors.where(F.size("v") == (sizes.size if sizes else 0))


def nearest(
    table: DataFrame,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    probes: int = PROBES,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each row of
    ``queries``, without itself, among all rows of ``table``."""
    ship_package(table.sparkSession)
    vectors = usable(table, vec_id, vector)
    copy = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    vectors = cut_lineage(vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    rows, longest = vectors.agg(F.count("*"), F.coalesce(F.max(length), F.lit(1.0))).first()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < (1 << 20) * SAMPLE / max(rows, 1)
    sample = vectors.where(share).select("v").limit(2 * SAMPLE).toPandas()["v"]
    members = _level(np.stack(sample), longest) if len(sample) else np.zeros((0, 1))
    forest = table.sparkSession.sparkContext.broadcast(grow(members))
    blocks = max(1, round(rows / 2**DEPTH / BLOCK))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = forest.value.leaves_of(_level(np.stack(batch["v"]), longest))
                yield batch.assign(leaf=list(leaves)).explode("leaf").astype({"leaf": "int64"})

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                level = (np.append(v * (longest / np.linalg.norm(v)), 0.0) for v in batch["v"])
                leaves = [forest.value.probes_of(v, probes) for v in level]
                yield batch.assign(leaf=leaves).explode("leaf").astype({"leaf": "int64"})

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found, ids, matrix = [], there["vec_id"].to_numpy(), np.stack(there["v"])
        for start in range(0, len(asked), 1000):
            part = asked.iloc[start : start + 1000]
            found.append(best_of(np.stack(part["v"]), matrix, ids, part["vec_id"].to_numpy(), k))
        return pd.concat(found)

    kind = "vec_id long, v array<double>, leaf long"
    dealt = vectors.mapInPandas(deal, kind).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    asked = usable(queries, vec_id, vector).mapInPandas(walk, kind)
    asked = asked.withColumn("block", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, blocks - 1)))))
    pairs = asked.groupBy("leaf", "block").cogroup(dealt.groupBy("leaf", "block"))
    found = pairs.applyInPandas(compare, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
