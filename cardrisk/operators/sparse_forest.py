"""Growing a random forest over one-hot features without ever filling in their zeros.

MLlib's own fit looks at every slot of every row, so its time and memory grow with the rows
times the width of the vectors, and the width grows with the cards. Here a row counts only
for the slots that it fills: what lies on the other side of a split is the node's total
less these rows. The trees grow a level at a time. Each level is one pass over the rows,
whose counts per node and possible split are added up by Spark; the driver gets the best
split of each node. All counts are whole numbers, so the same rows give the same forest on
every cluster.

The result is an ordinary MLlib model.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.session import fresh_dir, ship_package

# Each split is offered this share of the features.
OFFERED = 1 / 3
# Rows that are counted at once, and rows of one task.
BLOCK_ROWS = 250_000
# How often a tree draws a row: Poisson with mean 1.
DRAWN_AT_MOST = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))

CELLS = "tree int, node int, feature int, bin int, n0 long, n1 long"
NODES = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount long,"
    " gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def _mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Evenly spread numbers from 0 to 1 (splitmix64)."""
    x = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


class Tree:
    """Nodes by number: what each tests, where its rows go and its drawn rows per class."""

    def __init__(self, n0: int, n1: int):
        self.counts: list[tuple[int, int]] = []
        self.feature, self.bin, self.left, self.gain = [], [], [], []
        self._add_leaf(n0, n1)
        self.open = [0]

    def _add_leaf(self, n0: int, n1: int) -> None:
        self.counts.append((n0, n1))
        for values, leaf in ((self.feature, -1), (self.bin, 0), (self.left, -1), (self.gain, -1.0)):
            values.append(leaf)

    def split(self, node: int, feature: int, bin_: int, gain: float, side: tuple[int, int], is_slot: bool) -> None:
        """``side`` counts the rows that fill the slot, which go right, or those up to the
        limit, which go left."""
        self.feature[node], self.bin[node], self.gain[node], self.left[node] = feature, bin_, gain, len(self.counts)
        other = tuple(all_ - one for all_, one in zip(self.counts[node], side))
        for counts in (other, side) if is_slot else (side, other):
            self._add_leaf(*counts)

    def next_level(self) -> None:
        """The children of the last level that can be split."""
        children = [child for node in self.open if self.left[node] >= 0 for child in (self.left[node], self.left[node] + 1)]
        self.open = [child for child in children if min(self.counts[child]) > 0]

    def nodes_of(self, slots: np.ndarray, bins: np.ndarray, width: int, depth: int) -> np.ndarray:
        """The node that each row has reached. The rows are the columns of ``slots`` and ``bins``."""
        feature, bin_, left = np.array(self.feature), np.array(self.bin), np.array(self.left)
        at, first = np.zeros(bins.shape[1], dtype=np.int64), width - len(bins)
        for _ in range(depth):
            tested = feature[at]
            filled = (slots == tested).any(axis=0)
            value = bins[np.clip(tested - first, 0, None), np.arange(len(at))]
            right = np.where(tested >= first, value > bin_[at], filled)
            at = np.where(tested >= 0, left[at] + right, at)
        return at


def _columns(tree: int, node, feature, bin_, n0, n1) -> list[np.ndarray]:
    return [np.broadcast_to(values, len(n0)) for values in (tree, node, feature, bin_, n0, n1)]


def _table(parts: Iterator[list[np.ndarray]]) -> pd.DataFrame:
    names = [column.split()[0] for column in CELLS.split(", ")]
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))), columns=names)


def _count_block(
    rows: pd.DataFrame, trees: list[Tree], limits: list[np.ndarray], width: int, depth: int | None, seed: int
) -> Iterator[list[np.ndarray]]:
    """Drawn rows per class on one side of each split offered to the nodes of the last level:
    those that fill a slot, or those up to a limit. Without ``depth``, those of each tree."""
    x, slots = (np.ascontiguousarray(rows.filter(regex=names).to_numpy().T) for names in ("^x", "^s"))
    bins = np.stack([np.searchsorted(limit, values) for limit, values in zip(limits, x)])
    fraud, key, first = rows["fraud"].to_numpy(), rows["key"].to_numpy(), width - len(limits)
    # the values of a column, renumbered, give small tables of counts
    filled = [np.unique(column, return_inverse=True) for column in slots]
    for number, tree in enumerate(trees):
        times = np.searchsorted(DRAWN_AT_MOST, _mixed(key, seed + number), side="right")
        if depth is None:
            yield _columns(number, 0, -1, 0, [(times * ~fraud).sum()], [(times * fraud).sum()])
            continue
        if not tree.open:
            continue
        open_, drawn = np.array(tree.open), np.flatnonzero(times)
        place = np.full(len(tree.counts), -1)
        place[open_] = np.arange(len(open_))
        at = place[tree.nodes_of(slots[:, drawn], bins[:, drawn], width, depth)]
        drawn, at = drawn[at >= 0], at[at >= 0]

        def counts(codes: np.ndarray, size: int) -> np.ndarray:
            """Drawn rows by open node, code and class."""
            cells = (at * size + codes[drawn]) * 2 + fraud[drawn]
            return np.bincount(cells, times[drawn], len(open_) * size * 2).astype(np.int64).reshape(-1, size, 2)

        def offered(n: np.ndarray, features: np.ndarray, is_slot: bool) -> list[np.ndarray]:
            node, code = np.nonzero(n.any(axis=2))
            feature = features[code]
            chosen = (feature >= 0) & (_mixed(open_[node] * width + feature, seed + len(trees) + number) < OFFERED)
            node, code = node[chosen], code[chosen]
            return _columns(number, open_[node], feature[chosen], 0 if is_slot else code, *n[node, code].T)

        for values, codes in filled:
            yield offered(counts(codes, len(values)), values, is_slot=True)
        for j, limit in enumerate(limits):
            up_to = counts(bins[j], len(limit) + 1).cumsum(axis=1)[:, :-1]
            yield offered(up_to, np.full(len(limit), first + j), is_slot=False)


def _sums(rows: DataFrame, *settings) -> DataFrame:
    """The counts of all blocks of rows, added up."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block: list[pd.DataFrame] = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= BLOCK_ROWS:
                yield _table(_count_block(pd.concat(block), *settings))
                block = []
        if block:
            yield _table(_count_block(pd.concat(block), *settings))

    return rows.mapInPandas(count, CELLS).groupBy("tree", "node", "feature", "bin").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def _limits(some: DataFrame, numeric: int, bins: int) -> list[np.ndarray]:
    """For each numeric feature the distinct limits that cut its values into ``bins`` equal shares."""

    def cut(values: pd.DataFrame) -> pd.DataFrame:
        x = np.sort(values["x"].to_numpy())
        place = (len(x) - 1) * (np.arange(bins - 1) / (bins - 1))
        below, above = np.floor(place), np.ceil(place)
        low, high = x[below.astype(int)], x[above.astype(int)]
        limits = np.where(low == high, low, (above - place) * low + (place - below) * high)
        return pd.DataFrame({"feature": values["feature"].iloc[0], "limit": np.unique(limits)})

    stacked = some.select(F.posexplode(F.array(*(f"x{j}" for j in range(numeric)))).alias("feature", "x")).where("x is not null")
    found = stacked.groupBy("feature").applyInPandas(cut, "feature int, limit double").toPandas()
    limits = [np.sort(found["limit"][found["feature"] == j].to_numpy()) for j in range(numeric)]
    return [limit if len(limit) else np.array([0.0]) for limit in limits]


def _impurity(w0: Column, w1: Column) -> Column:
    """Gini impurity times the weight of the rows."""
    return 2 * w0 * w1 / (w0 + w1)


def _best_splits(cells: DataFrame, trees: list[Tree], weights: tuple[float, float]) -> list:
    """The split of each node that lowers the impurity most."""
    totals = [(t, node, *map(int, tree.counts[node])) for t, tree in enumerate(trees) for node in tree.open]
    totals = cells.sparkSession.createDataFrame(totals, "tree int, node int, t0 long, t1 long")
    n0, n1, t0, t1 = (F.col(c) * w for c, w in zip(("n0", "n1", "t0", "t1"), weights * 2))
    lower = _impurity(t0, t1) - _impurity(n0, n1) - _impurity(t0 - n0, t1 - n1)
    sides = (F.col("n0") + F.col("n1") > 0) & (F.col("n0") + F.col("n1") < F.col("t0") + F.col("t1"))
    splits = cells.join(F.broadcast(totals), ["tree", "node"]).where(sides).withColumn("gain", lower / (t0 + t1))
    best = F.max(F.struct("gain", -F.col("feature"), -F.col("bin"), "n0", "n1")).alias("best")
    return splits.where("gain > 1e-12").groupBy("tree", "node").agg(best).collect()


def _saved_nodes(number: int, tree: Tree, limits: list[np.ndarray], width: int, weights: tuple[float, float]) -> list[tuple]:
    rows, first = [], width - len(limits)
    for node, (n0, n1) in enumerate(tree.counts):
        w0, w1 = float(n0 * weights[0]), float(n1 * weights[1])
        feature, left = tree.feature[node], tree.left[node]
        limit = float(limits[feature - first][tree.bin[node]]) if feature >= first else 0.5
        split = (feature, [limit], -1) if feature >= 0 else (-1, [], -1)
        gini = 2 * w0 * w1 / (w0 + w1) ** 2 if w0 + w1 else 0.0
        right = left + 1 if left >= 0 else -1
        rows.append((number, (node, float(w1 > w0), gini, [w0, w1], int(n0 + n1), float(tree.gain[node]), left, right, split)))
    return rows


def _as_model(estimator: RandomForestClassifier, data: DataFrame, width: int) -> RandomForestClassificationModel:
    """An MLlib model of the given nodes: a forest of the estimator, fitted to two rows and
    saved, of which the nodes and the width are replaced."""
    spark, folder = data.sparkSession, fresh_dir(data.sparkSession, "forest")
    columns = [estimator.getLabelCol(), estimator.getFeaturesCol()]
    columns += [estimator.getWeightCol()] if estimator.isSet("weightCol") else []
    two = [(float(label), Vectors.dense([0.0]), 1.0)[: len(columns)] for label in (0, 1)]
    estimator.fit(spark.createDataFrame(two, columns).coalesce(1)).write().save(f"{folder}/plain")
    about = json.loads(spark.read.text(f"{folder}/plain/metadata").first()[0])
    about["numFeatures"] = width
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{folder}/model/metadata")
    spark.read.parquet(f"{folder}/plain/treesMetadata").write.parquet(f"{folder}/model/treesMetadata")
    data.coalesce(1).write.parquet(f"{folder}/model/data")
    return RandomForestClassificationModel.load(f"{folder}/model")


def fit_forest(
    estimator: RandomForestClassifier, rows: DataFrame, slots: list[Column], numeric: list[str], width: int, fit_tasks: int
) -> RandomForestClassificationModel:
    """Fit ``estimator`` to ``rows`` with ``is_fraud`` 0 or 1 and, if it uses weights, one
    weight per class.

    ``slots`` give the one-hot slots that a row fills, null for none; the columns ``numeric``
    are the last features of the ``width``. Equal rows are drawn together.
    """
    spark = rows.sparkSession
    ship_package(spark)
    weight = F.col(estimator.getWeightCol()) if estimator.isSet("weightCol") else F.lit(1.0)
    columns = [F.coalesce(slot, F.lit(-1)).cast("long").alias(f"s{i}") for i, slot in enumerate(slots)]
    columns += [F.col(name).cast("double").alias(f"x{i}") for i, name in enumerate(numeric)]
    fraud = F.col("is_fraud") == 1
    rows = rows.select(*columns, fraud.alias("fraud"), weight.alias("weight"), F.xxhash64("trans_num", *columns).alias("key"))
    # with the rows of a card together, few counts per card leave a task
    rows = rows.repartitionByRange(fit_tasks, rows.columns[0], "key").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n0, n1, *weights = rows.agg(
            F.count_if(~F.col("fraud")), F.count_if("fraud"),
            F.max(F.when(~F.col("fraud"), F.col("weight"))), F.max(F.when(F.col("fraud"), F.col("weight"))),
        ).first()
        weights = tuple(w or 1.0 for w in weights)
        bins, seed, size = estimator.getMaxBins(), estimator.getSeed(), estimator.getNumTrees()
        # limits at equal shares of about as many rows as MLlib takes for them
        some = rows.where(F.pmod("key", F.lit(1 << 30)) < (1 << 30) * min(1.0, bins * bins / max(n0 + n1, 1)))
        limits = _limits(some, len(numeric), bins)
        rows = rows.drop("weight")
        trees = [Tree(0, 0) for _ in range(size)]
        for root in _sums(rows, trees, limits, width, None, seed).collect():
            trees[root.tree] = Tree(root.n0, root.n1)
        # a tree that drew nothing takes all rows as they are
        trees = [tree if sum(tree.counts[0]) else Tree(n0, n1) for tree in trees]
        for depth in range(estimator.getMaxDepth()):
            for split in _best_splits(_sums(rows, trees, limits, width, depth, seed), trees, weights):
                gain, feature, bin_, *one = split.best
                trees[split.tree].split(split.node, -feature, -bin_, gain, tuple(one), is_slot=-feature < width - len(numeric))
            for tree in trees:
                tree.next_level()
            if not any(tree.open for tree in trees):
                break
    finally:
        rows.unpersist()
    nodes = [node for number, tree in enumerate(trees) for node in _saved_nodes(number, tree, limits, width, weights)]
    return _as_model(estimator, spark.createDataFrame(nodes, NODES), width)
