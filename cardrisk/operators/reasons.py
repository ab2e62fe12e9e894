"""Why a forest gives a transaction its fraud score.

On its way from a tree's root to a leaf, a transaction meets nodes with ever other fraud
shares. Each change of the share counts for the feature that the node above tests. The
changes along a path depend on its leaf alone, so a tree becomes one nested ``CASE`` over
the transaction's columns with the sums of each leaf as its values. The trees have a fixed
size, whatever the number of transactions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardrisk.operators.encoding import index_col, model_vocabulary
from cardrisk.operators.training import scored
from cardrisk.session import fresh_dir


def forest_nodes(model: PipelineModel, rows: DataFrame) -> dict[int, dict[int, Row]]:
    """The nodes of each tree by their numbers, from the table that a saved forest is."""
    folder = fresh_dir(rows.sparkSession, "forest")
    model.stages[-1].write().save(folder)
    trees: dict[int, dict[int, Row]] = {}
    for row in rows.sparkSession.read.parquet(f"{folder}/data").collect():
        trees.setdefault(row.treeID, {})[row.nodeData.id] = row.nodeData
    return trees


def fraud_share(node: Row) -> float:
    return node.impurityStats[1] / sum(node.impurityStats)


def _tests(model: PipelineModel) -> tuple[list[tuple[int, str]], list[str]]:
    """For each slot of the feature vector the number of its feature and its value as SQL,
    and the names of the features."""
    slots = []
    vocabulary = model_vocabulary(model)
    for feature, (name, labels) in enumerate(vocabulary):
        slots += [(feature, f"int({index_col(name)} = {i})") for i in range(len(labels))]
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    numeric = assembler.getInputCols()[len(vocabulary) :]
    slots += [(len(vocabulary) + i, f"`{name}`") for i, name in enumerate(numeric)]
    return slots, [*(name for name, _ in vocabulary), *numeric]


def _path_sums(nodes: dict[int, Row], slots: list[tuple[int, str]], number: int, sums: list[float]) -> str:
    """SQL for the sums per feature at the leaf that a transaction reaches from a node."""
    node = nodes[number]
    if node.leftChild < 0:
        return f"array({', '.join(f'double({x!r})' for x in sums)})"
    feature, value = slots[node.split.featureIndex]
    limits = node.split.leftCategoriesOrThreshold
    left = f"{value} <= double({limits[0]!r})"
    if node.split.numCategories >= 0:
        left = f"{value} in ({', '.join(str(int(x)) for x in limits)})"
    branches = []
    for child in (node.leftChild, node.rightChild):
        changed = list(sums)
        changed[feature] += fraud_share(nodes[child]) - fraud_share(node)
        branches.append(_path_sums(nodes, slots, child, changed))
    return f"CASE WHEN {left} THEN {branches[0]} ELSE {branches[1]} END"


def with_reasons(model: PipelineModel, rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Scored rows with ``base``, the fraud share where all trees begin, and ``reasons``,
    what each feature adds to it; and the names of these features. Base and reasons add up
    to ``p_fraud``."""
    trees = forest_nodes(model, rows)
    slots, names = _tests(model)
    paths = F.array(*(F.expr(_path_sums(nodes, slots, 0, [0.0] * len(names))) for nodes in trees.values()))
    base = sum(fraud_share(nodes[0]) for nodes in trees.values()) / len(trees)
    found = scored(model, rows).withColumn("_paths", paths).withColumn("base", F.lit(base))

    def mean(feature: int):
        return F.aggregate("_paths", F.lit(0.0), lambda total, path: total + path[feature]) / len(trees)

    return found.withColumn("reasons", F.array(*map(mean, range(len(names))))).drop("_paths"), names
