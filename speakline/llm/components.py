"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.llm.batches import begin_task
from speakline.session import write_table


class Forest:
    """Union-find over the numbers below `size`; the root of a tree is its smallest member."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, node: int) -> int:
        parent = self.parent
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    def join(self, a: int, b: int) -> bool:
        """Whether the two were in different trees before."""
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b

    def roots(self) -> np.ndarray:
        return np.fromiter(map(self.root, range(len(self.parent))), np.int64, len(self.parent))


def _thinned(batches):
    """The links of a partition without those that close circles, as links to each tree's smallest node."""
    begin_task()
    links = [np.stack([b["node"].to_numpy(), b["to"].to_numpy()], 1) for b in batches if b.num_rows]
    if not links:
        return
    nodes, places = np.unique(np.concatenate(links), return_inverse=True)
    forest = Forest(len(nodes))
    for a, b in places.reshape(-1, 2).tolist():
        forest.join(a, b)
    roots = forest.roots()
    own = roots != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[roots[own]])], ["node", "to"])


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has links: `node` and `component`, its smallest node.

    `links` holds two columns of whole numbers, in any direction; repeats and links of a node with itself do no
    harm. Each task first thins out its own links; then stars grow around the smallest nodes, alternating between
    all and only the smaller neighbours, until nothing changes. Rounds grow with the logarithm of the
    longest chain, and each is written out, so a lost executor costs no earlier round.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node > to")
    edges = write_table(pairs.mapInArrow(_thinned, "node bigint, to bigint"), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.hash("node", "to").cast("bigint"))).first()
        if now == state or not now[0]:
            return edges.select("node", F.col("to").alias("component")).union(
                edges.select(F.col("to").alias("node"), F.col("to").alias("component"))
            ).distinct()
        state = now
        around = edges.union(edges.select("to", "node"))
        least = around.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = around.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node")
        moved = small.where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = write_table(moved.union(least.select("node", "least")).distinct(), "links")
