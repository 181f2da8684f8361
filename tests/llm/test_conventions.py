"""Test how all document operators handle edge-case rows and column name collisions, and test their shared helpers."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tests.support.compare import to_sorted_rows
from tunelake.llm import tasks
from tunelake.llm.bpe import encode_texts
from tunelake.llm.corpus import stored
from tunelake.llm.decontamination import find_contamination
from tunelake.llm.language_model import score_documents
from tunelake.llm.near_duplicates import near_duplicate_groups
from tunelake.llm.passages import find_passages
from tunelake.llm.quality import importance_sample
from tunelake.llm.repeats import find_repeats
from tunelake.llm.token_counts import count_tokens
from tunelake.llm.tokenizer_files import BYTE_BPE, PIECE_BPE, resolve_tokenizer_path
from tunelake.llm.words import split_words
from tunelake.storage.scratch import materialize, create_scratch_folder

FIRST, SECOND, THIRD = (random_text(random.Random(seed), 80) for seed in range(3))
ROWS = [
    (7, FIRST),
    (None, FIRST),
    (1, SECOND),
    (1, SECOND),
    (1, THIRD),
    (None, None),
    (-3, ""),
]
CONFLICTING_COLUMNS = "key rows spans start end words size digest count group source root n_tokens score selected token_ids"

# Each case is (operator, SQL expression over its output, expected value for each row in ROWS).
CASES = {
    "quality": (
        lambda docs: importance_sample(docs, docs.filter("doc_id = 7")),
        "draw <= 6 AND (log_weight = 0) = (coalesce(text, '') = '')",
        [True] * 7,
    ),
    "repeats": (
        lambda docs: find_repeats(docs, batches=2),
        "size(spans)",
        [1, 1, 1, 1, 0, 0, 0],
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs, documents(docs.sparkSession, [SECOND], "item_id")
        ),
        "size(spans)",
        [0, 0, 1, 1, 0, 0, 0],
    ),
    "near_duplicates": (
        near_duplicate_groups,
        "component_id",
        [7, 7, 1, 1, 1, None, -3],
    ),
    "passages": (find_passages, "passages.source_id", [[], [7], [], [], [], [], []]),
    "language_model": (
        lambda docs: score_documents(docs, col("doc_id") == 1, table_bits=12),
        "array(n_tokens, train_tokens)",
        [[81, 243]] * 5 + [[1, 243]] * 2,
    ),
    "token_counts": (
        lambda docs: count_tokens(
            docs,
            resolve_tokenizer_path(PIECE_BPE),
            str(create_scratch_folder(docs.sparkSession)),
        ),
        "n_tokens > 0",
        [True] * 5 + [False] * 2,
    ),
    "encoding": (
        lambda docs: encode_texts(docs, resolve_tokenizer_path(BYTE_BPE)),
        "size(token_ids) > 0",
        [1] * 5 + [0] * 2,
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark, name):
    operator, check_expr, expected = CASES[name]
    docs = spark.createDataFrame(
        [(*row, i) for i, row in enumerate(ROWS)],
        "doc_id bigint, text string, place int",
    )
    result = operator(
        docs.withColumns(
            {column: lit("mine") for column in CONFLICTING_COLUMNS.split()}
        )
    )
    assert len(set(result.columns)) == len(result.columns)
    rows = (
        result.orderBy("place")
        .selectExpr("doc_id", "text", "key", "size", "source", check_expr)
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (*row, "mine", "mine", "mine", value) for row, value in zip(ROWS, expected)
    ]


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_no_rows(spark, name):
    operator, check_expr, _ = CASES[name]
    assert operator(documents(spark, [])).selectExpr(check_expr).collect() == []


def test_word_hashes_are_consistent_and_collision_free():
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "x" * length + suffix
            for length in range(40)
            for suffix in ("", "\x00", "y")
        ),
        "ab",
        "c",
        "a bc",
    ]
    words = split_words(pa.array(texts))
    expected = [(text or "").encode().lower().split() for text in texts]
    actual = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert actual == sum(expected, []) and np.diff(words.offsets).tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_two_stage_aggregation_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr(tasks, "PAGE_GROUPS_PER_TASK", 1)
    pages = spark.createDataFrame(
        [(i % 2, [0, 5], [1, i]) for i in range(100)], tasks.COUNTS_SCHEMA
    )
    totals = tasks.sum_count_pages(pages, 2 * tasks.PAGE_CELLS).reshape(2, -1)
    assert (
        totals[:, [0, 5]].tolist() == [[50, 2450], [50, 2500]] and totals.sum() == 5050
    )


def test_stored_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    @stored
    def double_ids(df):
        materialized = materialize(df)
        intermediate_files.extend(
            Path(file.removeprefix("file:")) for file in materialized.inputFiles()
        )
        return materialized.select(col("id") * 2)

    original_conf = spark.conf.getAll
    assert to_sorted_rows(double_ids(spark.range(3))) == [(0,), (2,), (4,)]
    assert (
        intermediate_files
        and not any(map(Path.exists, intermediate_files))
        and spark.conf.getAll == original_conf
    )
