"""Approximate nearest neighbor search over all points, using an inverted file (IVF) index.

The vector space is partitioned into cells around pivots. Each point is indexed in its nearest cell and probes the
few nearest cells. Pivots are sampled from the points, so dense regions get more cells; a cell that is still too large
is split into tiles, all of which are searched. When there are many pivots, each point's nearest pivots are found by
applying the same search recursively, so a point is only ever compared with a bounded number of others at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tunelake.operators.joins import lookup_join
from tunelake.operators.kernels import matrix_to_list_array, to_matrix, nearest_indices
from tunelake.operators.ranking import top_per_group
from tunelake.storage.scratch import materialize

CELL_POINTS = 1000
MAX_BROADCAST_PIVOTS = 4000
MIN_SEARCHED_CELLS = 12
TILE_POINTS = 20_000

_NEIGHBORS_SCHEMA = pa.schema(
    {
        "id": pa.string(),
        "neighbor": pa.list_(pa.string()),
        "distance": pa.list_(pa.float64()),
    }
)


def nearest_neighbors(
    points: DataFrame, size: int, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Find ``size`` approximate nearest neighbors for each point, given a unique string ``id`` and a ``vector``.

    Returns ``id``, ``position``, ``neighbor`` and the exact ``distance``. Duplicate vectors are queried once, and at
    most ``size + 1`` copies are kept as candidates, since no result needs more.
    """
    points = materialize(points)
    candidates = materialize(top_per_group(points, ["vector"], ["id"], size + 1))
    distinct_points = candidates.where(col("position") == 1)
    neighbor_lists = _find_nearest_points(
        distinct_points, candidates, distinct_points, size + 1, tile_points
    )
    neighbors_by_vector = neighbor_lists.join(candidates, "id").select("vector", "near")
    neighbors_excluding_self = F.slice(
        F.filter("near", lambda x: x["neighbor"] != col("id")), 1, size
    )
    return (
        lookup_join(points, neighbors_by_vector, ["vector"])
        .select("id", posexplode(neighbors_excluding_self).alias("index", "near"))
        .select(
            "id", (col("index") + 1).alias("position"), "near.neighbor", "near.distance"
        )
    )


def _find_nearest_points(
    queries: DataFrame,
    candidates: DataFrame,
    distinct_points: DataFrame,
    size: int,
    tile_points: int,
) -> DataFrame:
    """Return each query ``id`` with its nearest candidates as ``near``, sampling pivots from ``distinct_points``."""
    pivots = materialize(_sample_pivots(distinct_points))
    num_cells = pivots.count()
    # With more cells, more of them are adjacent to each point. Scaling the probe count keeps recall at about 97%.
    num_probes = max(MIN_SEARCHED_CELLS, 2 * num_cells.bit_length(), size)

    def assign_nearest_cells(df: DataFrame, k: int) -> DataFrame:
        if num_cells <= MAX_BROADCAST_PIVOTS:
            assignments = _with_nearest_pivots(df, pivots.toArrow(), k)
        else:
            nearest_pivots = _find_nearest_points(df, pivots, pivots, k, tile_points)
            assignments = df.select("id", "vector").join(
                nearest_pivots.select("id", col("near.neighbor").alias("cells")), "id"
            )
        return materialize(assignments).select(
            explode("cells").alias("cell"), "id", "vector"
        )

    tile_neighbors = _search_cells(
        assign_nearest_cells(queries, num_probes),
        assign_nearest_cells(candidates, 1),
        size,
        tile_points,
    )
    top_neighbors = F.slice(
        sort_array(flatten(collect_list(arrays_zip("distance", "neighbor")))), 1, size
    )
    return tile_neighbors.groupBy("id").agg(top_neighbors.alias("near"))


def _sample_pivots(points: DataFrame) -> DataFrame:
    """Uniformly sample about one pivot per `CELL_POINTS` points, using a higher rate for small inputs."""
    num_points = points.count()
    num_cells = max(math.isqrt(num_points) // 2, num_points // CELL_POINTS, 1)
    pivot = min_by(struct("id", "vector"), xxhash64("id")).alias("pivot")
    return (
        points.groupBy(pmod(xxhash64("id"), lit(num_cells)))
        .agg(pivot)
        .select("pivot.*")
    )


def _with_nearest_pivots(points: DataFrame, pivots: pa.Table, k: int) -> DataFrame:
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots.sort_by("id"))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_indices = nearest_indices(
                to_matrix(batch["vector"]),
                to_matrix(broadcast_pivots.value["vector"]),
                k,
            )
            yield batch.append_column(
                "cells",
                matrix_to_list_array(
                    broadcast_pivots.value["id"].to_numpy()[cell_indices]
                ),
            )

    return points.select("id", "vector").mapInArrow(
        assign_cells, "id string, vector array<double>, cells array<string>"
    )


def _search_cells(
    query_cells: DataFrame, candidate_cells: DataFrame, size: int, tile_points: int
) -> DataFrame:
    """Return the nearest candidates and their distances for each query in each tile of the cells it probes."""

    def search_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(pc.invert(tile["resides"]))
        candidates = tile.filter(tile["resides"])
        if not queries.num_rows or not candidates.num_rows:
            return _NEIGHBORS_SCHEMA.empty_table()
        query_vectors = to_matrix(queries["vector"])
        candidate_vectors = to_matrix(candidates["vector"])
        indices = nearest_indices(query_vectors, candidate_vectors, size)
        distances = np.linalg.norm(
            query_vectors[:, None] - candidate_vectors[indices], axis=2
        )
        neighbors = candidates["id"].to_numpy()[indices]
        return pa.table(
            [
                queries["id"],
                matrix_to_list_array(neighbors),
                matrix_to_list_array(distances),
            ],
            schema=_NEIGHBORS_SCHEMA,
        )

    def count_tiles(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / tile_points).alias(count_col))

    def hash_to_tile(count_col: str) -> Column:
        return pmod(xxhash64("id"), count_col)

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    grid = materialize(
        count_tiles(query_cells, "row").join(
            count_tiles(candidate_cells, "column"), "cell"
        )
    )
    tiled_queries = (
        query_cells.join(grid, "cell")
        .withColumn("row", hash_to_tile("row"))
        .withColumn("column", explode_tiles("column"))
    )
    tiled_candidates = (
        candidate_cells.join(grid, "cell")
        .withColumn("column", hash_to_tile("column"))
        .withColumn("row", explode_tiles("row"))
    )
    tiled_points = tiled_queries.withColumn("resides", lit(False)).unionByName(
        tiled_candidates.withColumn("resides", lit(True))
    )
    return tiled_points.groupBy("cell", "row", "column").applyInArrow(
        search_tile, from_arrow_schema(_NEIGHBORS_SCHEMA)
    )
