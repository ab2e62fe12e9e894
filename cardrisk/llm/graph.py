"""Connected groups of a graph whose links are rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cardrisk.session import cut_lineage, ship_package

#: Links that a task joins by itself.
TASK_LINKS = 1_000_000


def smallest_linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the nodes 0, 1, ... the smallest one that the links ``a, b`` lead to."""
    group = np.arange(max(a.max(), b.max()) + 1)
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        onto = np.arange(len(group))
        np.minimum.at(onto, np.maximum(x, y), np.minimum(x, y))
        while (onto[onto] != onto).any():
            onto = onto[onto]
        group = onto[group]


def _joined_in_tasks(links: DataFrame, tasks: int) -> DataFrame:
    """Links ``a, b`` that connect the same nodes: each task hangs all nodes of a group that
    it sees on the smallest one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if sum(map(len, held)):
            rows = pa.Table.from_batches(held)
            nodes, at = np.unique([rows["a"].to_numpy(), rows["b"].to_numpy()], return_inverse=True)
            least = smallest_linked(*at.reshape(2, -1))
            hung = np.flatnonzero(least != np.arange(len(nodes)))
            yield pa.record_batch([pa.array(nodes[hung]), pa.array(nodes[least[hung]])], ["a", "b"])

    ship_package(links.sparkSession)
    return links.repartition(tasks).mapInArrow(run, "a long, b long")


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for each node with a link to another; the group is the smallest
    node that links lead to.

    ``links`` has two columns of nodes, in either order and with repeats. If nodes are whole
    numbers, tasks first join ``TASK_LINKS`` links each, and fewer links are done then. Each
    round hangs the larger neighbours of every node, and then the smaller ones, on the
    smallest neighbour, until only stars are left; the rounds grow with the logarithm
    of the longest chain. Links stay distributed, and each round ends in the shared
    checkpoint folder.
    """
    first, second = links.columns
    both = F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    links = cut_lineage(links.where(F.col(first) != F.col(second)).select(*both).distinct())
    if links.schema["a"].dataType == links.schema["b"].dataType == LongType():
        tasks = max(1, -(-links.count() // TASK_LINKS))
        links = cut_lineage(_joined_in_tasks(links, tasks))
        if tasks == 1:
            return links.toDF("node", "group")
        links = links.distinct()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("group"))
        before = state
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _nearest(around).select("a", F.least("a", "least").alias("least"))
        larger = around.join(least, "a").where("b > a")
        larger = larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _nearest(larger)
        moved = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), "least")
        links = cut_lineage(moved.union(least).toDF("a", "b").distinct())
