"""Exact top-k maximum inner product search over integer vectors, implemented as a Voronoi kNN join.

An extra coordinate maps all data vectors onto a sphere, where a larger inner product means a shorter distance
(Bachrach et al., 2014). Queries and data are assigned to the cell of their nearest pivot. Cell statistics bound each
group's k-th distance, so data rows are replicated only to groups that may need them. Each group is scored by matrix
multiplication in tiles of bounded size. Unclustered data cannot be pruned, so the tiles then cover all pairs.

Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded. Duplicate rows count as
separate queries and candidates, but rows with the same id as the query are excluded from its candidates. Ties are
broken by smallest id. Scores are clamped to the bigint range. Empty input produces empty output.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    floor,
    monotonically_increasing_id,
    size,
    transform,
    when,
)

from tillrank.llm import voronoi
from tillrank.llm.batches import Batches, map_partitions
from tillrank.llm.corpus import hash_sample
from tillrank.operators.ranking import validate_limits, top_per_group
from tillrank.workspace import written

# The broadcast cell-to-group routing table has at most MAX_PIVOTS ** 2 rows.
MAX_PIVOTS = 512

_SAMPLE_PER_PIVOT = 32
_MAX_WITNESSES_PER_CELL = 256
_SCORE_BATCH_SIZE = 2**21
_BIGINT = np.iinfo(np.int64)
_SCORE_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column | str, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down. Non-finite components become null."""
    return transform(
        embedding, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int = 256,
    tile_queries: int = 4096,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` rows of ``data`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have the columns ``vec_id`` and ``vector`` (an integer array). Pivots are chosen from a sample of at
    most 32 data rows per pivot. A task holds about ``tile_queries`` queries and ``tile_rows`` data rows at a time.
    """
    validate_limits(k=k)
    if not 0 < pivots <= MAX_PIVOTS:
        raise ValueError(f"pivots must be from 1 to {MAX_PIVOTS}")
    queries = _filter_valid_vectors(queries)
    data = _filter_valid_vectors(data)
    if k == 0 or queries.isEmpty() or data.isEmpty():
        scores = data.sparkSession.createDataFrame([], _SCORE_SCHEMA)
    else:
        sphere = _Sphere.around(data)
        sample = hash_sample(data, _SAMPLE_PER_PIVOT * pivots, 0, "vec_id").toArrow()[
            "vector"
        ]
        centres = voronoi.choose_pivots(
            sphere.lift_data(sample), math.ceil(len(sample) / _SAMPLE_PER_PIVOT)
        )
        queries = _assign_cells(queries, sphere.lift_queries, centres)
        data = _assign_cells(data, sphere.lift_data, centres)
        query_routes, data_routes = _plan_routes(
            queries, data, centres, k, tile_queries, tile_rows
        )
        query_tiles = _replicate_to_tiles(
            queries, query_routes, own="query_block", every="data_block"
        )
        data_tiles = _replicate_to_tiles(
            data, data_routes, own="data_block", every="query_block"
        )
        tiles = query_tiles.cogroup(data_tiles)
        scores = tiles.applyInArrow(
            lambda left, right: _tile_top_k(left, right, sphere, k), _SCORE_SCHEMA
        )
    top_k = top_per_group(scores, ["query"], k, [desc("score"), "vec_id"], "rank")
    return top_k.select("query_id", col("rank").cast("int"), "vec_id", "score")


@dataclass(frozen=True)
class _Sphere:
    """Bounding sphere of the data vectors, defined by their maximum dimensionality and maximum L2 norm."""

    dimensions: int
    radius: float

    @classmethod
    def around(cls, data: DataFrame) -> "_Sphere":
        squared_norm = expr(
            "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
        )
        dimensions, max_squared_norm = data.agg(
            F.max(size("vector")), F.max(squared_norm)
        ).first()
        return cls(dimensions, math.sqrt(max_squared_norm) or 1.0)

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Stack vectors as zero-padded rows. Extra query dimensions are dropped, as they would only multiply zeros."""
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros(
            (len(lengths), lengths.max(initial=self.dimensions)), np.int64
        )
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return matrix[:, : self.dimensions]

    def lift_data(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        points = self.matrix(vectors) / self.radius
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: pa.Array) -> np.ndarray:
        points = np.pad(self.matrix(vectors).astype(float), [(0, 0), (0, 1)])
        return points / np.maximum(np.linalg.norm(points, axis=1), 1)[:, None]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return written(
        typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"),
        "vectors",
    )


def _assign_cells(
    df: DataFrame, project: Callable[[pa.Array], np.ndarray], centres: np.ndarray
) -> DataFrame:
    """Add each row's Voronoi ``cell``, its ``distance`` from that cell's pivot, and a unique row id (``number``)."""

    def assign_partition(batches: Batches) -> Batches:
        for batch in batches:
            distances = voronoi.pairwise_distances(project(batch["vector"]), centres)
            nearest = {
                "cell": distances.argmin(axis=1),
                "distance": distances.min(axis=1),
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"]} | nearest
            )

    assigned = map_partitions(
        df,
        assign_partition,
        "vec_id bigint, vector array<bigint>, cell bigint, distance double",
    )
    return written(
        assigned.withColumn("number", monotonically_increasing_id()), "voronoi-cells"
    )


def _summarise_cells(df: DataFrame, n_cells: int) -> voronoi.CellSummary:
    summary = voronoi.CellSummary(np.zeros(n_cells, np.int64), np.zeros(n_cells))
    for cell, count, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        summary.counts[cell], summary.radii[cell] = count, radius
    return summary


def _plan_routes(
    queries: DataFrame,
    data: DataFrame,
    centres: np.ndarray,
    k: int,
    tile_queries: int,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Build cell-to-group routing tables for queries and data, with ``min_distance`` thresholds and block counts."""
    query_stats = _summarise_cells(queries, len(centres))
    data_stats = _summarise_cells(data, len(centres))
    pivot_distances = voronoi.pairwise_distances(centres, centres)
    # Self-matches are excluded, so the bound needs k + 1 candidates with distinct ids.
    nearest = top_per_group(
        data.drop("vector"),
        ["cell"],
        min(k + 1, _MAX_WITNESSES_PER_CELL),
        ["distance", "number"],
    )
    candidates = nearest.dropDuplicates(["vec_id"]).toArrow()
    bounds = voronoi.compute_pruning_bounds(
        pivot_distances,
        query_stats,
        candidates["cell"].to_numpy(),
        candidates["distance"].to_numpy(),
        k + 1,
    )

    query_routes, data_routes = [], []
    for group, cells in enumerate(
        voronoi.group_cells(pivot_distances, query_stats, tile_queries)
    ):
        min_distances = bounds[cells].min(axis=0)
        data_cells = np.flatnonzero(
            (data_stats.counts > 0) & (data_stats.radii >= min_distances)
        )
        n_blocks = math.ceil(query_stats.counts[cells].sum() / tile_queries), math.ceil(
            data_stats.counts[data_cells].sum() / tile_rows
        )
        query_routes += [(cell, group, 0.0, *n_blocks) for cell in cells]
        data_routes += [
            (cell, group, float(min_distances[cell]), *n_blocks)
            for cell in data_cells.tolist()
        ]
    columns = ["cell", "group", "min_distance", "query_blocks", "data_blocks"]
    tables = (
        pa.table(list(map(list, zip(*routes))), columns)
        for routes in (query_routes, data_routes)
    )
    return tuple(map(data.sparkSession.createDataFrame, tables))


def _replicate_to_tiles(
    df: DataFrame, routes: DataFrame, own: str, every: str
) -> GroupedData:
    """Hash each row to one block on its own side of the join and replicate it to every block on the other side.

    Hashing the unique row id spreads duplicate rows across blocks.
    """
    routed = df.join(broadcast(routes), "cell").filter("distance >= min_distance")
    block_exprs = [
        f"pmod(xxhash64(number), {own}s) AS {own}",
        f"explode(sequence(0, {every}s - 1)) AS {every}",
    ]
    tiled = routed.selectExpr("number", "vec_id", "vector", "group", *block_exprs)
    return tiled.groupBy("group", "query_block", "data_block")


def _tile_top_k(queries: pa.Table, data: pa.Table, sphere: _Sphere, k: int) -> pa.Table:
    """Return the top ``k`` data rows for each query within one tile."""
    data = data.sort_by("vec_id")
    query_keys = queries["number"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    ids = data["vec_id"].to_numpy()
    query_matrix, data_matrix = _cast_for_exact_matmul(
        sphere.matrix(queries["vector"]), sphere.matrix(data["vector"])
    )
    results = [np.empty((4, 0), np.int64)]
    batch_size = math.ceil(_SCORE_BATCH_SIZE / max(len(data_matrix), 1))
    for start in range(0, len(query_matrix) if len(data_matrix) else 0, batch_size):
        batch = slice(start, start + batch_size)
        scores = (
            (query_matrix[batch] @ data_matrix.T)
            .clip(_BIGINT.min, _BIGINT.max)
            .astype(np.int64)
        )
        query, row = np.nonzero(_top_k_mask(scores, query_ids[batch, None] != ids, k))
        results.append(
            np.stack(
                [
                    query_keys[batch][query],
                    query_ids[batch][query],
                    ids[row],
                    scores[query, row],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["query", "query_id", "vec_id", "score"])


def _cast_for_exact_matmul(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast to doubles for speed if every sum of products fits in 53 bits; otherwise fall back to Python integers."""
    doubles = [matrix.astype(float) for matrix in matrices]
    bound = matrices[0].shape[1] * math.prod(
        np.abs(matrix).max(initial=0) for matrix in doubles
    )
    return doubles if bound < 2**53 else [matrix.astype(object) for matrix in matrices]


def _top_k_mask(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest eligible scores in each row, breaking ties by lowest column index."""
    kth_index = max(0, scores.shape[1] - k)
    threshold = np.partition(
        np.where(eligible, scores, _BIGINT.min), kth_index, axis=1
    )[:, kth_index, None]
    above = eligible & (scores > threshold)
    tied = eligible & (scores == threshold)
    return above | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1)[:, None]
    )
