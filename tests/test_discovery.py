"""Test similarity search, graph algorithms and sketches against brute-force results on synthetic data."""

from __future__ import annotations

import bisect
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    md5,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)

from tests.support.compare import to_sorted_rows, run_sql
from tests.support.exports import (
    NEW_YEAR_MS,
    make_edge_case_tables,
    make_event_df,
    events,
    make_df,
    instant,
    write_export,
)
from tunelake.discovery.artists import artist_flow_rank, detect_artist_communities
from tunelake.discovery.similarity import (
    approx_similar_listeners,
    approx_similar_tracks,
)
from tunelake.expected import load_expected_sql
from tunelake.functions.time import DAY_MS
from tunelake.operators import graphs, neighbors, similar_sets
from tunelake.operators.cooccurrence import (
    build_block_pairs,
    build_pruned_block_pairs,
    top_cooccurring_items,
)
from tunelake.operators.fuzzy import generate_candidate_pairs, edit_distance_join
from tunelake.operators.graphs import connected_components, propagate_labels
from tunelake.operators.neighbors import nearest_neighbors
from tunelake.quality.catalog_repair import unmatched_song_repair
from tunelake.quality.lag import PERCENTILES, approx_lag_percentiles
from tunelake.reports.reach import approx_artist_reach
from tunelake.schemas import AUTHS, LISTENS


@pytest.mark.parametrize(
    ("block_items", "shard_entries"), [(7, 10**6), (7, 150), (100, 150)]
)
def test_top_cooccurring_items_are_exact_across_block_and_shard_sizes(
    slicing_spark, block_items, shard_entries
):
    rng = random.Random(0)
    items = [f"item {i}" for i in range(45)]
    baskets = [
        set(rng.choices(items, [1 / rank for rank in range(1, 46)], k=8))
        for _ in range(100)
    ] + [set(items)]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in sorted(items):
        ranked_items = sorted(
            (-count, other)
            for (source, other), count in pair_counts.items()
            if source == item and count >= 2
        )
        expected += [
            (item, position, other, -count)
            for position, (count, other) in enumerate(ranked_items[:3], 1)
        ]

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = top_cooccurring_items(
        make_df(slicing_spark, basket_items, basket="int", item="string"),
        3,
        2,
        block_items,
        shard_entries,
    )
    assert (
        sorted(actual_df.select("item", "position", "other", "shared").collect())
        == expected
    )


@pytest.mark.parametrize("shard_entries", [10**6, 500])
def test_significant_cooccurrence_outranks_popular_items(spark, shard_entries):
    basket_items = [(user, f"star {i}") for user in range(100) for i in range(25)]
    basket_items += [(user, "Ona") for user in range(6)] + [
        (user, "Bel") for user in range(1, 7)
    ]
    actual_df = top_cooccurring_items(
        make_df(spark, basket_items, basket="int", item="string"),
        20,
        2,
        30,
        shard_entries,
        chance_rate=0.01,
    )
    assert to_sorted_rows(
        actual_df.filter("strength > 1").select("item", "position", "other", "strength")
    ) == [
        (item, 1, other, math.ceil(1000 * (5 - 0.36) / 0.6))
        for item, other in (("Bel", "Ona"), ("Ona", "Bel"))
    ]


def test_block_pairs_for_hot_key_are_spread_across_partitions(spark):
    blocks_df = spark.range(200).select(
        lit("shared account").alias("basket"), col("id").alias("block")
    )
    partition_sizes = [
        count
        for _, count in build_block_pairs(blocks_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 200 * 201 // 2 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


def test_prunes_block_pairs_with_only_one_basket(spark, monkeypatch):
    basket_blocks = [
        *(("shared account", block) for block in range(20)),
        ("fan", 3),
        ("fan", 7),
    ]
    basket_blocks = make_df(spark, basket_blocks, basket="string", block="int")
    assert to_sorted_rows(
        build_pruned_block_pairs(basket_blocks, 2).select(
            "basket", "block", "other_block"
        )
    ) == [
        (basket, *tile)
        for basket in ("fan", "shared account")
        for tile in ((3, 3), (3, 7), (7, 7))
    ]
    monkeypatch.setattr("tunelake.operators.cooccurrence.MAX_BROADCAST_TILES", 2)
    assert build_pruned_block_pairs(basket_blocks, 2).count() == 20 * 21 // 2 + 3


def test_label_propagation_converges(spark):
    chain_df = make_df(
        spark,
        [(node, node + 1, 100 - node) for node in range(14)],
        a="int",
        b="int",
        weight="int",
    )
    assert propagate_labels(chain_df).groupBy("label").count().first()["count"] == 15


@pytest.mark.parametrize("page_nodes", [graphs.PAGE_NODES, 4])
def test_label_propagation_matches_brute_force_across_page_sizes(
    spark, monkeypatch, page_nodes
):
    monkeypatch.setattr(graphs, "PAGE_NODES", page_nodes)
    rng = random.Random(1)
    nodes = [f"node {i}" for i in range(36)]
    node_pairs = [
        (a, b)
        for a, b in combinations(range(36), 2)
        if rng.random() < (0.7 if a % 3 == b % 3 else 0.1)
    ]
    edges = [(nodes[a], nodes[b], rng.randint(1, 2)) for a, b in node_pairs]
    schedule_col = array(
        *(pmod(xxhash64("node", lit(iteration)), lit(4)) for iteration in range(30))
    )
    update_schedule = dict(
        make_df(spark, list(zip(nodes)), node="string")
        .select("node", schedule_col)
        .collect()
    )
    labels = dict(zip(nodes, nodes))
    for iteration in range(30):
        votes = {node: Counter({labels[node]: 0.5}) for node in nodes}
        for a, b, weight in edges:
            votes[a][labels[b]] += weight
            votes[b][labels[a]] += weight
        labels |= {
            node: max(sorted(votes[node]), key=votes[node].get)
            for node in nodes
            if update_schedule[node][iteration]
        }
    assert (
        dict(
            propagate_labels(
                make_df(spark, edges, a="string", b="string", weight="int")
            ).collect()
        )
        == labels
    )


def test_edge_tiles_emit_at_most_two_votes_per_node_regardless_of_degree(spark):
    nodes_df = spark.range(1, 301)
    edges_df = (
        nodes_df.toDF("a")
        .crossJoin(nodes_df.toDF("b"))
        .filter("a < b")
        .withColumn("weight", lit(1))
    )
    labels_df = nodes_df.select(
        col("id").alias("number"), (col("id") % 100).alias("label")
    )
    assert (
        300
        <= graphs._sum_label_weights(
            graphs._build_edge_tiles(edges_df, 4, 1), labels_df, 4, 1
        ).count()
        <= 600
    )


def test_connected_components_handles_long_chain(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (300, 300),
        (400, 401),
        (401, 400),
    ]
    roots = connected_components(make_df(spark, edges, a="int", b="int")).collect()
    star_component = [(leaf, 500) for leaf in (*range(501, 600), 999)]
    assert sorted(roots) == [
        *((node, 0) for node in range(1, 200)),
        (401, 400),
        *star_component,
    ]


def test_flow_rank_matches_dense_power_iteration(slicing_spark, tmp_path):
    extra_listens = [
        {"user_id": "8", "session_id": "9", "ts": ts, "artist": name}
        for ts, name in enumerate(["Ona", "Sink"])
    ]
    extra_listens.append(
        {"user_id": "9", "session_id": "9", "ts": 5, "artist": "Alone"}
    )
    listens = make_edge_case_tables()[LISTENS] + events(LISTENS, extra_listens)
    valid_listens = sorted(
        (
            row["user_id"],
            row["session_id"],
            row["ts"],
            row["kafka_partition"],
            row["kafka_offset"],
            row["artist"],
        )
        for row in listens
        if None not in (row["user_id"], row["session_id"], row["artist"], row["ts"])
        and 0 <= row["ts"] < 253_370_764_800_000
    )
    artists = sorted({row[-1] for row in valid_listens})
    weights = np.zeros((len(artists), len(artists)))
    for previous, current in pairwise(valid_listens):
        if previous[:2] == current[:2] and previous[-1] != current[-1]:
            weights[artists.index(previous[-1]), artists.index(current[-1])] += 1
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(len(artists), 1 / len(artists))
    for _ in range(20):
        scores = 0.15 / len(artists) + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )

    actual = sorted(
        artist_flow_rank(
            slicing_spark, write_export(tmp_path, listen_events=listens)
        ).collect()
    )
    assert [row.artist for row in actual] == artists
    assert [row.score for row in actual] == pytest.approx(scores, rel=1e-9)
    assert [(row.in_weight, row.out_weight) for row in actual] == list(
        zip(weights.sum(axis=0), weights.sum(axis=1))
    )


def test_detects_communities_despite_hub_artist_and_hub_listener(spark):
    rng = random.Random(0)
    true_communities = [[f"{genre} {i}" for i in range(12)] for genre in "abc"]
    plays = [
        (str(user), artist)
        for user in range(150)
        for artist in ["Star", *rng.sample(true_communities[user % 3], 6)]
    ]
    plays += [("all", artist) for members in true_communities for artist in members] + [
        ("0", "Rare"),
        (None, "Guest"),
        ("1", None),
    ]
    actual = detect_artist_communities(
        make_event_df(
            spark, LISTENS, [{"user_id": user, "artist": name} for user, name in plays]
        )
    ).collect()
    communities = defaultdict(set)
    for row in actual:
        communities[row.community].add(row.artist)

    assert all(row.community in communities[row.community] for row in actual)
    assert all(row.community_size == len(communities[row.community]) for row in actual)
    communities_without_hub = sorted(
        filter(None, (sorted(members - {"Star"}) for members in communities.values()))
    )
    assert communities_without_hub == [["Rare"], *map(sorted, true_communities)]


def test_community_assignment_uses_all_edges_of_an_artist(spark):
    sizes = {"small": 22, "large": 60}
    plays = [
        (f"{genre} {user}", f"{genre} {n}")
        for genre in sizes
        for user in range(10)
        for n in range(sizes[genre])
    ]
    plays += [
        (f"{genre} {user}", "Between")
        for genre, user_count in [("small", 5), ("large", 4)]
        for user in range(user_count)
    ]
    plays += [(f"other {i}", f"other {i}") for i in range(2000)]
    actual = detect_artist_communities(
        make_event_df(
            spark, LISTENS, [{"user_id": user, "artist": name} for user, name in plays]
        )
    ).collect()
    community_by_artist = {
        row.artist: (row.community, row.community_size) for row in actual
    }
    assert (community_by_artist["Between"], community_by_artist["small 0"]) == (
        ("large 0", 61),
        ("small 0", 22),
    )


@pytest.mark.parametrize("part_elements", [similar_sets.PART_ELEMENTS, 6])
def test_similar_listeners_have_exact_scores_and_high_recall(
    spark, tmp_path, monkeypatch, part_elements
):
    monkeypatch.setattr(similar_sets, "PART_ELEMENTS", part_elements)
    rng = random.Random(0)
    song_sets = {
        f"fan {n}": set(rng.sample(range(n % 10 * 20, n % 10 * 20 + 30), 20))
        for n in range(100)
    }
    song_sets |= {f"farm {n}": set(range(18)) for n in range(30)} | {
        "": set(range(36)),
        "everything": set(range(300)),
    }
    ineligible_sets = {
        "few": set(range(9)),
        "also few": set(range(9)),
        None: set(range(18)),
    }
    plays = [
        (user, str(song))
        for user, songs in {**song_sets, **ineligible_sets}.items()
        for song in songs
    ]
    listens = [
        {"user_id": user, "artist": "Ona", "song": song}
        for user, song in [*plays, *plays[::3], ("few", None)]
    ]
    overlaps = (
        (a, b, len(song_sets[a] & song_sets[b]), len(song_sets[a] | song_sets[b]))
        for a, b in combinations(sorted(song_sets), 2)
    )
    expected = {
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in overlaps
        if 2 * overlap >= union_size
    }

    actual = to_sorted_rows(
        approx_similar_listeners(
            spark, write_export(tmp_path, listen_events=events(LISTENS, listens))
        )
    )
    false_negatives = expected - set(actual)
    assert len(actual) == len(expected) - len(false_negatives)
    assert len(false_negatives) <= 0.03 * sum(jaccard < 1 for *_, jaccard in expected)
    assert all(jaccard < 1 for *_, jaccard in false_negatives)


def check_neighbour_accuracy(actual, vectors):
    """Assert k-NN invariants and return the fraction of rows within the true fifth-nearest-neighbor distance."""
    neighbors_by_point = defaultdict(list)
    all_vectors = np.array(list(vectors.values()))
    hits = []
    for point, position, neighbor, distance in sorted(actual):
        neighbors_by_point[point].append((position, neighbor, distance))
    assert neighbors_by_point.keys() == vectors.keys()
    for point, rows in neighbors_by_point.items():
        positions, neighbor_ids, distances = zip(*rows)
        true_distances = np.sort(np.linalg.norm(all_vectors - vectors[point], axis=1))[
            1:6
        ]
        assert positions == tuple(range(1, len(true_distances) + 1))
        assert len(set(neighbor_ids) - {point}) == len(rows)
        assert list(distances) == sorted(distances)
        assert distances == pytest.approx(
            [
                math.dist(vectors[point], vectors[neighbor_id])
                for neighbor_id in neighbor_ids
            ]
        )
        hits += [distance <= true_distances[-1] + 1e-12 for distance in distances]
    return np.mean(hits)


@pytest.mark.parametrize("broadcast_pivots", [neighbors.MAX_BROADCAST_PIVOTS, 10])
def test_nearest_neighbors_recall_with_uniform_and_duplicate_points(
    spark, monkeypatch, broadcast_pivots
):
    monkeypatch.setattr(neighbors, "MAX_BROADCAST_PIVOTS", broadcast_pivots)
    uniform_vectors = np.random.default_rng(0).random((3000, 12)).tolist()
    vectors = {
        f"T{i}": vector
        for i, vector in enumerate(uniform_vectors + [[0.5] * 12] * 1500)
    }
    actual_df = nearest_neighbors(
        make_df(spark, vectors.items(), id="string", vector="array<double>"),
        5,
        tile_points=150,
    )
    assert check_neighbour_accuracy(actual_df.collect(), vectors) >= 0.95


def test_nearest_neighbors_recall_with_two_levels_of_cell_pruning(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "CELL_POINTS", 20)
    monkeypatch.setattr(neighbors, "MAX_BROADCAST_PIVOTS", 100)
    vectors = {
        f"T{i}": row.tolist()
        for i, row in enumerate(np.random.default_rng(0).random((7000, 8)))
    }
    actual_df = nearest_neighbors(
        make_df(spark, vectors.items(), id="string", vector="array<double>"), 5
    )
    assert check_neighbour_accuracy(actual_df.collect(), vectors) >= 0.9


def test_nearest_neighbors_handles_fewer_than_k_points(spark):
    vectors = {"a": [0.0, 0.0], "b": [-0.0, 0.0], "c": [3.0, 4.0]}
    actual_df = nearest_neighbors(
        make_df(spark, vectors.items(), id="string", vector="array<double>"), 5
    )
    assert check_neighbour_accuracy(actual_df.collect(), vectors) == 1


def test_similar_tracks_use_first_valid_analysis_line_per_track(spark, awkward_dir):
    vectors = {}
    for line in (
        run_sql(awkward_dir, load_expected_sql("analysis_fields"))
        .sort_by("line_id")
        .to_pylist()
    ):
        if (
            line["fields"]
            and line["fields"][29]
            and all(x is not None and 0 <= x <= 1 for x in line["numbers"][6:18])
        ):
            vectors.setdefault(line["fields"][29], line["numbers"][6:18])
    assert (
        check_neighbour_accuracy(
            approx_similar_tracks(spark, awkward_dir).collect(), vectors
        )
        == 1
    )


def edits(source, target):
    if source == target or abs(len(source) - len(target)) > 2:
        return abs(len(source) - len(target))
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("crowd", [0, 1000])
def test_edit_distance_join_returns_all_pairs_within_max_edits(spark, crowd):
    rng = random.Random(0)
    queries, targets = (
        {
            (rng.choice("kl"), "".join(rng.choices("aab😀é", k=rng.randrange(10))))
            for _ in range(400)
        }
        for _ in "qt"
    )
    pairs = (
        (key, query, target, edits(query, target))
        for key, query in queries
        for target_key, target in targets
        if target_key == key
    )
    input_dfs = make_df(spark, queries, key="string", query="string"), make_df(
        spark, targets, key="string", target="string"
    )
    actual_df = edit_distance_join(*input_dfs, max_edits=2, crowd=crowd)
    assert sorted(actual_df.collect()) == sorted(
        pair for pair in pairs if pair[-1] <= 2
    )


def test_candidate_pairs_are_pruned_for_titles_with_common_prefix(spark):
    def make_titles_df(start_id, column_name):
        title = concat(
            lit("symphony number "), substring(md5(col("id").cast("string")), 1, 8)
        )
        return spark.range(start_id, start_id + 3000).select(
            lit("ona").alias("key"), title.alias(column_name)
        )

    assert (
        generate_candidate_pairs(
            make_titles_df(0, "query"), make_titles_df(3000, "target"), max_edits=2
        ).count()
        < 0.05 * 3000**2
    )


def test_song_repair_matches_brute_force(spark, awkward_dir):
    def normalize(text):
        return re.sub(
            " +", " ", re.sub(r'["\\]', "", text).encode().lower().decode()
        ).strip(" ")

    tables = make_edge_case_tables()
    entries = [
        (row["artist_name"], row["title"], row["song_id"])
        for row in tables["song_catalog"]
    ]
    entries, expected = list(filter(all, entries)), []
    for (artist, song), listen_count in Counter(
        (row["artist"], row["song"]) for row in tables[LISTENS]
    ).items():
        if None not in (artist, song) and (artist, song) not in {
            entry[:2] for entry in entries
        }:
            titles = [
                (song_id, title)
                for artist_name, title, song_id in entries
                if normalize(artist_name) == normalize(artist)
            ]
            candidates = [
                (edits(normalize(song), normalize(title)), song_id, title)
                for song_id, title in titles
            ]
            distance, song_id, title = min(
                (entry for entry in candidates if entry[0] <= 2),
                default=(None, None, None),
            )
            expected.append((artist, song, listen_count, song_id, title, distance))
    assert sorted(unmatched_song_repair(spark, awkward_dir).collect()) == sorted(
        expected
    )


def test_artist_reach_approximates_distinct_count(spark, tmp_path):
    plays = [
        ("Ona", str(user), day)
        for day in (0, 1, 40)
        for user in range(100 * day, 100 * day + 8000)
    ]
    plays += [
        ("Bel", "", 0),
        ("Bel", "", 1),
        ("Bel", None, 0),
        (None, "7", 0),
        ("Bel", "8", -30_000),
    ]
    listens = [
        {"artist": artist, "user_id": user, "ts": NEW_YEAR_MS + day * DAY_MS}
        for artist, user, day in plays
    ]
    reach = approx_artist_reach(
        spark, write_export(tmp_path, listen_events=events(LISTENS, listens))
    ).collect()
    assert {
        (row.artist, row.month_start and row.month_start.month): row[2:]
        for row in reach
    } == {
        ("Ona", 1): (16_000, pytest.approx(8100, rel=0.04)),
        ("Ona", 2): (8000, pytest.approx(8000, rel=0.04)),
        ("Ona", None): (24_000, pytest.approx(12_000, rel=0.04)),
        ("Bel", 1): (2, 1),
        ("Bel", None): (2, 1),
    }


def test_lag_percentiles_are_within_rank_error_tolerance(spark, tmp_path):
    lags = sorted(random.Random(0).sample(range(-1000, 10**9), 30_000))
    listens = [
        {"ts": NEW_YEAR_MS - lag, "kafka_timestamp": instant(NEW_YEAR_MS + 0.9)}
        for lag in lags
    ]
    tables = {
        LISTENS: events(LISTENS, [*listens, {}, {"ts": -1}]),
        AUTHS: events(AUTHS, [{"ts": NEW_YEAR_MS + 5}]),
    }
    auth_stats, listen_stats = sorted(
        approx_lag_percentiles(spark, write_export(tmp_path, **tables)).collect()
    )
    assert auth_stats[2:] == (1, -5, -5, -5)
    assert listen_stats.events == len(lags)
    for name, quantile in PERCENTILES.items():
        rank = bisect.bisect_left(lags, listen_stats[name])
        assert lags[rank] == listen_stats[name]
        assert abs(rank - quantile * len(lags)) <= 0.001 * len(lags)
