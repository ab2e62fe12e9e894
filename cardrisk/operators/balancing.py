"""Class balancing of the training rows.

Fraud is rare, so the classifier needs help to learn it. Four strategies are offered:

``weight``    every training row, weighted so both classes carry equal total weight
              (the default: no row is dropped or invented);
``centroid``  every fraud row is kept and the genuine rows
              are replaced by the centres of a k-means clustering of them, with k the
              number of fraud rows;
``nearest``   like ``centroid``, but each centre is replaced by the real genuine row
              nearest to it, so the model never trains on synthetic vectors;
``sample``    every fraud row and a seeded random sample of genuine rows of about the
              same size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import cut_lineage, ship_package

# Share of the smaller class below which the classes count as imbalanced.
IMBALANCE_THRESHOLD = 0.30
KMEANS_MAX_ITER = 30
KMEANS_SEED = 42
# Rows that a task clusters by itself, and how they are found: k-means in a few features.
CELL_ROWS = 10_000
CELL_ITER = 5
WIDE_FEATURES = 3
MOST_PARTS = 16
SAMPLE_SEED = 42


def class_counts(rows: DataFrame) -> DataFrame:
    """One row: label_0, label_1, label_null, label_other and total."""
    label = F.col("is_fraud")
    return rows.agg(
        F.count_if(label == 0).alias("label_0"),
        F.count_if(label == 1).alias("label_1"),
        F.count_if(label.isNull()).alias("label_null"),
        F.count_if(label.isNotNull() & ~label.isin(0, 1)).alias("label_other"),
        F.count(F.lit(1)).alias("total"),
    )


def imbalance_decision(train: DataFrame, threshold: float = IMBALANCE_THRESHOLD) -> DataFrame:
    """One row: is_imbalanced, label_to_reduce, num_clusters.

    The smaller class's share is compared with ``threshold`` by true division; when
    imbalanced, the larger class is reduced to as many rows as the smaller one has.
    Fails when a class is empty: there is nothing to balance against.
    """
    n = train.agg(F.count_if(F.col("is_fraud") == 0).alias("n0"), F.count_if(F.col("is_fraud") == 1).alias("n1"))
    n0, n1 = F.col("n0"), F.col("n1")
    imbalanced = F.least(n0, n1) / (n0 + n1) < threshold
    checked = F.when((n0 == 0) | (n1 == 0), F.raise_error(F.lit("a training class is empty"))).otherwise(imbalanced)
    return n.select(
        checked.cast("boolean").alias("is_imbalanced"),
        F.when(imbalanced & (n1 > n0), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("label_to_reduce"),
        F.when(imbalanced, F.least(n0, n1)).otherwise(F.lit(0)).cast("int").alias("num_clusters"),
    )


def class_weights(train: DataFrame) -> DataFrame:
    """(label, rows, weight) for labels 0 and 1; weight = total / (2 * rows)."""
    counts = train.groupBy(F.col("is_fraud").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    # one row per label
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("label", "rows", (total / (2 * F.col("rows"))).alias("weight"))


def with_class_weight(train: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Attach each row's class weight (a two-row table, broadcast)."""
    weights = class_weights(train).select(F.col("label").alias("is_fraud"), F.col("weight").alias(weight_col))
    return train.join(F.broadcast(weights), "is_fraud")


def _shares(rows: np.ndarray, spread: np.ndarray, k: int) -> np.ndarray:
    """How many of ``k`` centres each cell gets, from one to one for each row. With three wide
    features the squared error is least if these follow its power 3 / 5."""
    shares, weight, rows, k = np.zeros(len(rows)), np.maximum(spread, 1e-9) ** 0.6, rows - 1, k - len(rows)
    while (open_ := shares < rows).any() and k - shares.sum() > 1e-6:
        shares = np.minimum(rows, shares + open_ * weight * (k - shares.sum()) / weight[open_].sum())
    edges = np.floor(np.cumsum(shares) + 1e-6).astype(np.int64)
    return 1 + np.diff(edges, prepend=0)


def _dealt_to_cells(rows: DataFrame, k: int) -> DataFrame:
    """Rows with a ``cell`` of about ``CELL_ROWS`` rows that are close in the widest features.
    There are at most ``k`` cells, so for very few centres they are larger."""
    number, variance = rows.select(F.count("*"), Summarizer.variance(F.col("features"))).first()
    cells, most = min(number // CELL_ROWS, k // 2), max(2 * CELL_ROWS, -(-2 * number // k))
    if number <= most or cells < 2:
        return rows.withColumn("cell", F.lit(0).cast("long"))
    widest = np.argsort(-variance.toArray(), kind="stable")[:WIDE_FEATURES]
    sliced = VectorSlicer(inputCol="features", outputCol="wide", indices=sorted(widest.tolist())).transform(rows)
    fit = KMeans(k=cells, maxIter=CELL_ITER, seed=KMEANS_SEED, featuresCol="wide", predictionCol="near")
    order = F.xxhash64("wide")
    near = fit.fit(sliced.select("wide").repartition(max(16, cells // 10), order).sortWithinPartitions(order)).transform(sliced)
    # cells of many rows are cut further along the widest feature
    along = F.get(vector_to_array("wide"), sorted(widest.tolist()).index(int(widest[0])))
    near, along = cut_lineage(near.withColumn("along", along).drop("wide")), F.col("along")
    limits = F.percentile_approx(along, [i / MOST_PARTS for i in range(1, MOST_PARTS)])
    sizes = near.groupBy("near").agg(F.ceil(F.count("*") / most).alias("parts"), limits.alias("limits"))
    share = F.size(F.filter("limits", lambda limit: limit < along)) / MOST_PARTS
    part = F.floor(share * F.least("parts", F.lit(MOST_PARTS)))
    cell = F.shiftleft(F.col("near").cast("long"), 32) + part
    return near.join(F.broadcast(sizes), "near").withColumn("cell", cell).drop("near", "along", "parts", "limits")


class _Cell:
    """Sparse vectors as their filled slots, renumbered, and the values there."""

    def __init__(self, vectors: pa.StructArray):
        rows = vectors.to_pylist()
        filled = [(v["indices"] if v["type"] == 0 else range(len(v["values"])), v["values"]) for v in rows]
        most = max(1, *(len(values) for _, values in filled))
        slots, self.values = np.full((len(rows), most), -1), np.zeros((len(rows), most))
        for i, (where, values) in enumerate(filled):
            slots[i, : len(values)], self.values[i, : len(values)] = where, values
        self.width = rows[0]["size"] or len(rows[0]["values"])
        self.known, at = np.unique(slots, return_inverse=True)
        self.at, self.norms = at.reshape(slots.shape), (self.values**2).sum(axis=1)

    def distances(self, centres: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
        """Squared distances to centres, which are columns."""
        dot = sum(self.values[rows, j, None] * centres[self.at[rows, j]] for j in range(self.at.shape[1]))
        return np.maximum(self.norms[rows, None] + (centres**2).sum(axis=0) - 2 * dot, 0)

    def means(self, cluster: np.ndarray, k: int) -> np.ndarray:
        flat = np.bincount((self.at * k + cluster[:, None]).ravel(), self.values.ravel(), len(self.known) * k)
        return flat.reshape(-1, k) / np.bincount(cluster, minlength=k)

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        step = max(1, 4_000_000 // centres.shape[1])
        parts = [self.distances(centres, slice(i, i + step)) for i in range(0, len(self.at), step)]
        return tuple(np.concatenate([f(part, axis=1) for part in parts]) for f in (np.argmin, np.min))

    def clustered(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Centres as columns, and each row's cluster and squared distance to its centre."""
        rng, cluster, far = np.random.default_rng(KMEANS_SEED), np.zeros(len(self.at), np.int64), None
        # k-means++: far rows are likelier to start a cluster
        for i in range(k):
            row = rng.choice(len(self.at), p=None if far is None else far / far.sum())
            start = np.bincount(self.at[row], self.values[row], len(self.known))
            away = self.distances(start[:, None])[:, 0]
            closer = away < (np.inf if far is None else far)
            cluster, far = np.where(closer, i, cluster), away if far is None else np.minimum(away, far)
            far[far < 1e-9 * self.norms] = 0
            if not far.any():
                break
        for _ in range(KMEANS_MAX_ITER):
            used, cluster = np.unique(cluster, return_inverse=True)
            centres, before = self.means(cluster, len(used)), cluster
            cluster, far = self.nearest(centres)
            if (cluster == before).all():
                break
        used, cluster = np.unique(cluster, return_inverse=True)
        return centres[:, used], cluster, far


CENTRES = "cluster int, members long, slots array<int>, values array<double>, width int, nearest long, error double"


def kmeans_centres(rows: DataFrame, k: int, row_id: str | None = None) -> DataFrame:
    """Cluster the ``features`` of ``rows`` into at most ``k`` centres: their number, members,
    filled slots with values, vector width, the member nearest to each by ``row_id``, and the
    squared error of the members.

    The rows are first dealt to cells of close rows. Each cell gets its share of the centres
    and is clustered by a task of its own, so no place holds all centres.
    """
    ship_package(rows.sparkSession)
    named = rows.select("features", (F.col(row_id) if row_id else F.lit(0)).cast("long").alias("id"))
    dealt = cut_lineage(_dealt_to_cells(named, k))
    about = dealt.groupBy("cell").agg(F.count("*").alias("rows"), Summarizer.variance(F.col("features")).alias("v"))
    spread = F.aggregate(vector_to_array("v"), F.lit(0.0), lambda total, x: total + x)
    cells = about.select("cell", "rows", (spread * F.col("rows")).alias("spread")).orderBy("cell").collect()
    shares = _shares(*(np.array([cell[c] for cell in cells], float) for c in ("rows", "spread")), k)
    first = np.cumsum(shares) - shares
    planned = {cell.cell: (int(n), int(start)) for cell, n, start in zip(cells, shares, first, strict=True)}

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        n, start = planned[key[0].as_py()]
        table = table.take(pc.sort_indices(table, [("print", "ascending"), ("id", "ascending")]))
        cell = _Cell(table["features"].combine_chunks())
        centres, cluster, far = cell.clustered(n)
        order = np.lexsort((far, cluster))
        nearest = table["id"].to_numpy()[order[np.flatnonzero(np.diff(cluster[order], prepend=-1))]]
        filled = [np.flatnonzero(c) for c in centres.T]
        columns = {
            "cluster": pa.array(start + np.arange(len(filled)), pa.int32()),
            "members": np.bincount(cluster),
            "slots": pa.array([cell.known[f] for f in filled], pa.list_(pa.int32())),
            "values": [c[f] for c, f in zip(centres.T, filled, strict=True)],
            "width": pa.array([cell.width] * len(filled), pa.int32()),
            "nearest": nearest,
            "error": np.bincount(cluster, far),
        }
        return pa.table(columns)

    return cut_lineage(dealt.withColumn("print", F.xxhash64("features")).groupBy("cell").applyInArrow(run, CENTRES))


def centroid_rows(centres: DataFrame, label: int) -> DataFrame:
    """Centres as synthetic rows (is_fraud, features)."""
    vector = F.udf(lambda width, slots, values: SparseVector(width, slots, values), VectorUDT())
    return centres.select(F.lit(label).alias("is_fraud"), vector("width", "slots", "values").alias("features"))


def centroid_balanced(encoded: DataFrame, decision_row) -> DataFrame:
    """Keep the other class's rows; replace the reduced class by its k-means centres.
    Balanced classes stay as they are.

    Real rows go first in the union, so the ``features`` column keeps the assembler's
    slot metadata, which tells the forest which slots are one-hot.
    """
    if not decision_row["is_imbalanced"]:
        return encoded.select("is_fraud", "features")
    label = int(decision_row["label_to_reduce"])
    centres = kmeans_centres(encoded.where(F.col("is_fraud") == label), int(decision_row["num_clusters"]))
    kept = encoded.where(F.col("is_fraud") == 1 - label).select("is_fraud", "features")
    return kept.unionByName(centroid_rows(centres, label))


def undersampled(train: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    """Every fraud row and each genuine row kept with probability n1 / n0, on its own.

    The draw is a hash of the seed, the row and its number among equal rows, so it is the
    same on every rerun and on any partitioning.
    """
    n0, n1 = train.agg(F.count_if(F.col("is_fraud") == 0), F.count_if(F.col("is_fraud") == 1)).first()
    values = F.xxhash64(*train.columns)
    copy = F.row_number().over(Window.partitionBy("trans_num", values).orderBy("trans_num"))
    numbered = train.withColumn("_copy", copy)
    draw = F.pmod(F.xxhash64(F.lit(seed), values, F.col("_copy")), F.lit(1 << 30)) / float(1 << 30)
    keep = (F.col("is_fraud") == 1) | ((F.col("is_fraud") == 0) & (draw < n1 / max(n0, 1)))
    return numbered.where(keep).drop("_copy")
