"""Distributed connected components using union-find, for graphs too large for one machine.

Each task contracts the links in its partition into stars, then every node is relinked to its
grandparent. These are the small-star and large-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), with union-find as a stronger small-star.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framemill.operators.skew import join_lookup
from framemill.storage.scratch import materialize

LINK_SCHEMA = "node long, parent long"

# A task flushes its forest at this size; later passes merge components split across forests.
FOREST_NODES = 1 << 20


class UnionFind:
    """Disjoint sets of integers, each represented by its smallest member."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self._parents)

    def find(self, node: int) -> int:
        root = node
        while root in self._parents:
            root = self._parents[root]
        while node != root:
            self._parents[node], node = root, self._parents[node]
        return root

    def union(self, left: int, right: int) -> None:
        low, high = sorted((self.find(left), self.find(right)))
        if low != high:
            self._parents[high] = low

    def stars(self) -> pa.RecordBatch:
        """Return a link from every non-root node to the root of its set."""
        nodes = list(self._parents)
        return build_link_batch(nodes, [self.find(node) for node in nodes])


def build_link_batch(nodes: list[int], parents: list[int]) -> pa.RecordBatch:
    columns = {
        "node": pa.array(nodes, pa.int64()),
        "parent": pa.array(parents, pa.int64()),
    }
    return pa.record_batch(columns)


def connected_components(
    links: DataFrame, forest_nodes: int = FOREST_NODES
) -> DataFrame:
    """Given (`node`, `parent`) links, map each node to the smallest node in its component.

    The smallest node itself has no row. Each pass is materialized in the caller's scratch scope.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forest, previous_node = UnionFind(), None
        for batch in batches:
            for node, parent in zip(
                *(column.to_numpy().tolist() for column in batch.columns)
            ):
                if len(forest) >= forest_nodes and node != previous_node:
                    yield forest.stars()
                    forest = UnionFind()
                forest.union(node, parent)
                previous_node = node
        yield forest.stars()

    # Contract within each partition before shuffling, so even high-degree nodes have few parents.
    links = links.select("node", "parent").mapInArrow(contract_partition, LINK_SCHEMA)
    while True:
        by_node = links.repartition("node").sortWithinPartitions("node")
        stars = materialize(
            by_node.mapInArrow(contract_partition, LINK_SCHEMA), "stars"
        )
        if _are_disjoint_stars(stars):
            return stars
        min_parents = stars.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        with_grandparents = join_lookup(stars, min_parents, "parent", "left")
        links = with_grandparents.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = stars.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.sum("is_child") + 1 - F.min("is_child")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0
