"""Graph algorithms implemented as iterative joins and aggregations.

Each task collects a bounded number of edges, even for high-degree nodes. Every iteration is materialized to the
shared scratch directory, so losing an executor costs at most the current iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tunelake.functions.numbers import floor_div, total
from tunelake.operators.joins import lookup_join
from tunelake.operators.kernels import (
    as_blob,
    coalesce_batches,
    is_row_argmax,
    of_blob,
    split_by_group,
)
from tunelake.operators.ranking import with_row_number
from tunelake.storage.scratch import materialize

# Approximate number of edges per tile. A tile's edges all point into one page (a range of node IDs), and each
# page's labels are serialized as a single value.
EDGES_PER_TILE = 1 << 20
PAGE_NODES = 1 << 21
MAX_BROADCAST_PAGES = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of ``(a, b)`` edges, returning ``(node, root)`` for every non-root node.

    The root is the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014) until neither changes the graph. The steps shorten paths geometrically and never add edges.
    """
    links = (
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b"), least("a", "b"))
        .toDF("node", "root")
    )
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        links = materialize(
            next(steps)(links)
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        unchanged_steps = unchanged_steps + 1 if links.filter("moved").isEmpty() else 0
    return links.drop("moved")


def _min_neighbors(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if it has a smaller one."""
    return lookup_join(
        links, _min_neighbors(links).toDF("root", "least"), ["root"], "left"
    ).select(
        "node",
        coalesce("least", "root").alias("root"),
        isnotnull("least").alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbor and reconnect its other smaller neighbors to that minimum."""
    is_rewired = col("root") != col("least")
    return lookup_join(links, _min_neighbors(links), ["node"]).select(
        when(is_rewired, col("root")).otherwise(col("node")).alias("node"),
        col("least").alias("root"),
        is_rewired.alias("moved"),
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over ``(source, target, weight)`` edges, starting from uniform scores.

    The node set is the set of targets; use a zero-weight edge to include a node with no other incoming edges.
    Dangling nodes (no outgoing weight) distribute their score uniformly across all nodes.
    Returns ``node``, ``score``, ``in_weight`` and ``out_weight``.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    transition_prob = zeroifnull(try_divide("weight", "out_weight")).alias("share")
    transitions = materialize(
        lookup_join(edges, out_weights, ["source"]).select(
            "source", "target", transition_prob
        )
    )
    in_weights = edges.groupBy(col("target").alias("source")).agg(
        F.sum("weight").alias("in_weight")
    )
    num_nodes = max(in_weights.count(), 1)

    # A score is the sum of incoming contributions plus a uniform base score that brings the total to 1.
    contributions = in_weights.select("source", lit(0.0).alias("flow"))
    base_score = 1 / num_nodes
    contribution_sum = F.sum(damping * col("share") * col("score")).alias("flow")
    for _ in range(iterations):
        scores = contributions.select(
            "source", (col("flow") + base_score).alias("score")
        )
        contributions = materialize(
            transitions.join(scores, "source")
            .groupBy(col("target").alias("source"))
            .agg(contribution_sum)
        )
        base_score = (1 - contributions.agg(total("flow")).first()[0]) / num_nodes

    return (
        contributions.select("source", (col("flow") + base_score).alias("score"))
        .join(in_weights, "source")
        .join(out_weights, "source", "left")
        .fillna({"out_weight": 0})
        .withColumnRenamed("source", "node")
    )


def propagate_labels(edges: DataFrame, node_ids: DataFrame | None = None) -> DataFrame:
    """Detect communities in undirected ``(a, b, weight)`` edges. Returns ``(node, label)``; each label is a node.

    A node adopts the highest-weight label among its neighbors if it outweighs the current label, until convergence.
    Each iteration skips a quarter of the nodes, resampled by hash, to break label oscillation.

    If ``node_ids`` (the output of `assign_node_ids`) is given, edge endpoints must already be those IDs. Edges are
    shuffled once into materialized tiles; each iteration only joins the labels to them.
    """
    if node_ids is None:
        node_ids = assign_node_ids(edges.select(explode(array("a", "b"))))
        for endpoint in ("a", "b"):
            edges = (
                edges.withColumnRenamed(endpoint, "node")
                .join(node_ids.toDF("node", endpoint), "node")
                .drop("node")
            )
    edges = materialize(edges.select("a", "b", "weight"))
    pages = node_ids.count() // PAGE_NODES + 1
    num_partitions = max(
        2 * edges.count() // (pages * EDGES_PER_TILE) + 1,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    tiles = materialize(_build_edge_tiles(edges, num_partitions, pages))
    labels = node_ids.select("number", col("number").alias("label"))
    for iteration in count():
        skip_update = pmod(xxhash64("node", lit(iteration)), lit(4)) == 0
        labels = materialize(
            _sum_label_weights(tiles, labels, num_partitions, pages)
            .withColumn("is_own", lit(False))
            .union(labels.select("number", "label", lit(0), lit(True)))
            .groupBy("number", "label")
            .agg(F.sum("votes").alias("votes"), bool_or("is_own").alias("is_own"))
            .groupBy("number")
            .agg(
                max_by("label", "is_own").alias("own"),
                min_by("label", struct(-col("votes"), ~col("is_own"), "label")).alias(
                    "best"
                ),
            )
            .join(node_ids, "number")
            .withColumn("label", when(skip_update, col("own")).otherwise(col("best")))
        )
        if labels.filter(col("own") != col("best")).isEmpty():
            break
    assignments = labels.select("node", col("label").alias("number"))
    return lookup_join(
        assignments, node_ids.toDF("label", "number"), ["number"]
    ).select("node", "label")


def assign_node_ids(nodes: DataFrame) -> DataFrame:
    """Assign 1-based IDs to the sorted distinct values of one integer or string column, as ``(node, number)``."""
    return with_row_number(
        nodes.toDF("node").dropna().distinct(), ["node"], "number"
    ).select("node", "number")


def _build_edge_tiles(edges: DataFrame, num_partitions: int, pages: int) -> DataFrame:
    """Serialize the edges, in both directions, into one ``links`` blob per node partition and neighbor ``page``."""
    nodes_per_page = PAGE_NODES
    edges_per_tile = EDGES_PER_TILE

    def partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, edges_per_tile):
            a, b, weight = (column.to_numpy() for column in chunk.columns)
            node_id, (page, slot) = np.append(a, b), np.divmod(
                np.append(b, a), nodes_per_page
            )
            links = pa.table(
                {
                    "number": node_id,
                    "slot": slot.astype(np.int32),
                    "weight": np.tile(weight, 2),
                }
            )
            tile_ids, fragments = zip(
                *split_by_group(links, node_id % num_partitions * pages + page)
            )
            yield pa.record_batch(
                {"tile": tile_ids, "links": list(map(as_blob, fragments))}
            )

    def merge_fragments(fragments: pa.Table) -> pa.Table:
        links = pa.concat_tables(map(of_blob, fragments["links"])).combine_chunks()
        sorted_links = links.take(np.argsort(links["number"].to_numpy(), kind="stable"))
        return pa.table(
            {
                "page": [fragments["tile"][0].as_py() % pages],
                "links": [as_blob(sorted_links)],
            }
        )

    tile_fragments = edges.mapInArrow(partition_edges, "tile bigint, links binary")
    return tile_fragments.groupBy("tile").applyInArrow(
        merge_fragments, "page bigint, links binary"
    )


def _sum_label_weights(
    tiles: DataFrame, labels: DataFrame, num_partitions: int, pages: int
) -> DataFrame:
    """Sum edge weights by node and neighbor label within each tile.

    With a single page the sums are final, so only each node's top label and current label are emitted.
    """
    nodes_per_page = PAGE_NODES

    def serialize_page(page_rows: pa.Table) -> pa.Table:
        slots = page_rows["number"].to_numpy() % nodes_per_page
        slot_labels = np.zeros(slots.max() + 1, dtype=np.int64)
        slot_labels[slots] = page_rows["label"].to_numpy()
        return pa.table(
            {
                "page": page_rows["page"][:1],
                "labels": [as_blob(pa.table({"label": slot_labels}))],
            }
        )

    def sum_tile_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for links, page in zip(
                map(of_blob, batch["links"]), map(of_blob, batch["labels"])
            ):
                slot_labels = page["label"].to_numpy()
                labeled_links = links.append_column(
                    "label", page["label"].take(links["slot"])
                )
                sums = labeled_links.group_by(
                    ["number", "label"], use_threads=False
                ).aggregate([("weight", "sum")])
                node_id, label, votes = (
                    sums[name].to_numpy() for name in ("number", "label", "weight_sum")
                )
                selection = slice(None)
                if pages == 1:
                    selection = is_row_argmax(
                        node_id // num_partitions, label, votes
                    ) | (label == slot_labels[node_id])
                columns = [
                    node_id[selection],
                    label[selection],
                    votes[selection].astype(float),
                ]
                yield pa.record_batch(columns, names=["number", "label", "votes"])

    paged_labels = labels.select(
        "number", "label", floor_div(col("number"), nodes_per_page).alias("page")
    )
    label_blobs = paged_labels.groupBy("page").applyInArrow(
        serialize_page, "page bigint, labels binary"
    )
    labeled_tiles = tiles.join(
        broadcast(label_blobs) if pages <= MAX_BROADCAST_PAGES else label_blobs, "page"
    )
    return labeled_tiles.mapInArrow(
        sum_tile_weights, "number bigint, label bigint, votes double"
    )
