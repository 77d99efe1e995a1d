"""Find connected components by running union-find within each partition and merging the resulting forests."""

import pyarrow as pa
from pyspark.sql import DataFrame

from tillrank.llm.batches import Batches, map_partitions
from tillrank.operators.components import connected_components
from tillrank.workspace import written

# A forest of this size uses about 100 MB of memory.
MAX_FOREST_NODES = 1_000_000


class UnionFind:
    """Disjoint sets of integers, each represented by its smallest member."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        root = node
        while root in self.parents:
            root = self.parents[root]
        while node != root:
            self.parents[node], node = root, self.parents[node]
        return root

    def union(self, a: int, b: int) -> None:
        min_root, max_root = sorted((self.find(a), self.find(b)))
        if min_root != max_root:
            self.parents[max_root] = min_root

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root."""
        nodes = list(self.parents)
        return pa.record_batch(
            {
                "a": pa.array(nodes, pa.int64()),
                "b": pa.array(map(self.find, nodes), pa.int64()),
            }
        )


def find_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another by the bigint edge columns ``a`` and ``b``.

    Each task contracts its edges to star graphs, which have fewer edges than nodes. Distributed contraction then
    merges the stars across tasks.
    """
    star_edges = map_partitions(
        links.select("a", "b"), _contract_to_stars, "a bigint, b bigint"
    )
    return written(connected_components(star_edges), "groups")


def _contract_to_stars(links: Batches) -> Batches:
    forest = UnionFind()
    for batch in links:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            forest.union(a, b)
        if len(forest.parents) >= MAX_FOREST_NODES:
            yield forest.stars()
            forest = UnionFind()
    yield forest.stars()
