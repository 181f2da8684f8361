from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, size, transform

from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tunelake.expected import load_expected_sql
from tunelake.llm import search
from tunelake.llm.queries import nearest_embeddings
from tunelake.llm.search import (
    BLOCK_ROWS,
    MAX_SCORE,
    NO_SCORE,
    BlockIndex,
    quantise_vector,
    top_matches,
)


def brute_force(vectors, query_ids, k=5):
    rows = []
    for query_id in query_ids:
        dot_products = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        scores = [
            (-max(min(product, MAX_SCORE), -MAX_SCORE), vec_id)
            for vec_id, product in dot_products.items()
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize("largest", [1, 300, 700_000_000, 4_000_000_000])
def test_multi_segment_search_matches_brute_force_with_ties_ragged_vectors_and_large_values(
    spark, monkeypatch, largest
):
    monkeypatch.setattr(search, "SEGMENT_ROWS", 200)
    monkeypatch.setattr(search, "QUERY_GROUP_ROWS", 30)
    monkeypatch.setattr(search, "FIRST_GROUP_ROWS", 20)
    monkeypatch.setattr(search, "COMPONENTS_PER_PASS", 64)
    rng = random.Random(largest)
    vectors = {
        vec_id: [rng.randint(-largest, largest) for _ in range(rng.randrange(7))]
        for vec_id in range(-300, 600)
    }
    vectors |= {
        vec_id: [largest, -largest, largest - vec_id % 2] for vec_id in range(0, 600, 2)
    }
    df = spark.createDataFrame(
        list(vectors.items()), "vec_id bigint, vector array<bigint>"
    )
    matches_df = top_matches(df, df.filter("vec_id % 9 = 0"))
    assert sorted(to_sorted_rows(matches_df)) == brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 9 == 0]
    )


def test_handles_invalid_rows_duplicates_and_empty_tables(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [-1.0]),
        (2, [9.0]),
        (None, [1.0]),
        (3, None),
    ]
    rows += [
        (4, [1.0, None]),
        (5, [math.nan]),
        (6, [math.inf]),
        (7, [3e38]),
        (8, [1e9]),
        (9, [-1e9]),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<float>").withColumns(
        {
            "vector": quantise_vector(col("vector")),
            "score": lit("mine"),
            "segment": lit("mine"),
            "floor": lit(9),
        }
    )
    valid_vectors = {
        0: [256, -1],
        1: [128, 128],
        2: [-256],
        8: [256 * 10**9],
        9: [-256 * 10**9],
    }
    assert sorted(to_sorted_rows(top_matches(df, df))) == brute_force(
        valid_vectors, valid_vectors
    )
    assert (
        top_matches(df, df.limit(0)).count()
        == top_matches(df.limit(0), df).count()
        == 0
    )


def test_wide_vectors_use_smaller_segments_and_are_scored_against_narrow_vectors(
    spark, tmp_path
):
    rng = random.Random(1)
    widths = [*[8] * 500, *[4096] * 600, 200_000]
    vectors = {
        vec_id: rng.choices(range(-9, 10), k=width)
        for vec_id, width in enumerate(widths)
    }
    pq.write_table(
        pa.table({"vec_id": list(vectors), "vector": list(vectors.values())}),
        tmp_path / "vectors.parquet",
    )
    df = spark.read.parquet(str(tmp_path))
    segments_df, _ = search._batch_vectors(df, "segment", search.SEGMENT_ROWS)
    padded_size = size("segment_rows") * array_max(
        transform("segment_rows.vector", lambda vector: size(vector))
    )
    assert (
        segments_df.agg(F.max(padded_size)).first()[0]
        <= search.SEGMENT_ROWS * search.NARROW_WIDTH
    )
    assert sorted(
        to_sorted_rows(top_matches(df, df.filter("vec_id % 550 = 0")))
    ) == brute_force(vectors, [0, 550, 1100])


@pytest.mark.parametrize("largest", [2896, 2897, 4097])
def test_scores_are_exact_around_float32_precision_limit(largest):
    vectors = dict(enumerate([largest - i % 3, largest - i // 3] for i in range(9)))
    rows = pa.array(
        [
            {"vec_id": vec_id, "vector": vector, "floor": NO_SCORE}
            for vec_id, vector in vectors.items()
        ]
    )
    expected = [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in brute_force(vectors, vectors)
    ]
    assert BlockIndex(rows).search(rows, 5).T.tolist() == expected


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-100, 100, (40, 32))[
        rng.integers(40, size=8000)
    ] + rng.integers(-4, 5, (8000, 32))
    rows = pa.array(
        [
            {"vec_id": vec_id, "vector": vector, "floor": NO_SCORE}
            for vec_id, vector in enumerate(vectors.tolist())
        ]
    )
    index = BlockIndex(rows)
    actual = zip(*(column.tolist() for column in index.search(rows[:20], 5)))
    expected = brute_force(dict(enumerate(vectors.tolist())), range(20))
    assert list(actual) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]
    assert index.scored_blocks < 0.25 * 20 * 8000 / BLOCK_ROWS


def test_nearest_embeddings_report_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_results_equal(
        nearest_embeddings(spark, data_dir),
        run_sql(data_dir, load_expected_sql("nearest_embeddings")),
    )
