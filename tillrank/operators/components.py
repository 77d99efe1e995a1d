"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tillrank.workspace import checkpoint, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a representative node.

    ``edges`` must have non-null columns ``a`` and ``b``. Each iteration contracts every node into the
    node with the smallest hash in its neighbourhood. This removes a constant fraction of the nodes for any
    topology, so even a long chain needs only a logarithmic number of progressively smaller iterations.
    """
    contractions = []
    edges = _symmetrize_edges(edges)
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        edges = _symmetrize_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges.filter("a < b"), "a", leaders), "b", leaders
            )
        )
    if not contractions:
        return edges.selectExpr("a AS node", "b AS component")
    labels = contractions.pop()
    while contractions:
        labels = _replace_with_leaders(contractions.pop(), "leader", labels)
    return labels.selectExpr("node", "leader AS component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = edges.filter("a <> b").selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    # A checkpoint would inherit the joins' size estimate, whose digit count triples with every iteration.
    return written(directed_edges.distinct(), "edges")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("a AS node", "explode(array(a, b)) AS leader")
    return checkpoint(
        candidates.groupBy("node").agg(
            min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
        )
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    leader_lookup = leaders.selectExpr(f"node AS {column}", "leader AS _moved")
    return (
        df.join(leader_lookup, column, "left")
        .withColumn(column, coalesce("_moved", column))
        .drop("_moved")
    )
