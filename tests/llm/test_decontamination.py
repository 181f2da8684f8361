from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import array, col, lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    random_text,
    positions_to_spans,
)
from tests.support.compare import assert_results_equal, run_sql
from tunelake.expected import load_expected_sql
from tunelake.llm import decontamination
from tunelake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
    word_count,
)
from tunelake.llm.queries import benchmark_overlap
from tunelake.session import overridden


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, items):
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        size = min(len(item_words), 10)
        windows = [
            item_words[i : i + size]
            for i in range(len(item_words) - size + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return len(words), positions_to_spans(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("broadcast_bytes", [1 << 28, 0])
def test_contamination_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    items = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(rng, length, vocabulary=3)
            for length in (5, 9, 10, 10, 11, 40, 200)
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "äöü ÄÖÜ",
        "Two_WORDS!",
        *(random_text(rng, rng.randrange(300), vocabulary=3) for _ in range(60)),
    ]
    texts.append(f"{random_text(rng, 5000)} {items[-1].upper().replace(' ', ',-')}")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        contamination = find_contamination(
            documents(spark, texts), documents(spark, items, "item_id")
        )
    result = collect_by_doc_id(
        contamination.withColumn("n_words", word_count()),
        "n_words",
        "spans",
        "item_ids",
    )
    assert result == [brute_force(text, items) for text in texts]


def test_removes_contaminated_spans_or_documents(spark):
    items = spark.createDataFrame(
        [(1, "red fox"), (1, "red fox"), (None, "blue jay")],
        "item_id bigint, text string",
    )
    docs = documents(spark, ["  A Red, fox! Ran; a blue jay", "red hen", None])
    assert collect_by_doc_id(
        remove_contaminated_spans(docs, items), "text", "item_ids"
    ) == [
        ("  A Ran; a ", [1]),
        ("red hen", []),
        (None, []),
    ]
    assert collect_by_doc_id(drop_contaminated(docs, items), "doc_id") == [1, 2]
    assert collect_by_doc_id(drop_contaminated(docs, items.limit(0)), "doc_id") == [
        0,
        1,
        2,
    ]


def test_plan_uses_broadcast_join_and_tokenizes_each_text_once(spark, data_root):
    texts = spark.read.parquet(
        str(data_root / "sf0.01" / "documents.parquet")
    ).withColumnRenamed("doc_id", "key")
    windows = spark.range(1).select(
        array(lit("the"), col("id").cast("string")).alias("window")
    )
    plan = (
        decontamination.find_window_matches(texts, windows, 10)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_single_word_item_does_not_cause_join_explosion_on_frequent_word(spark):
    # Joining each occurrence of "the" to every window that starts with it would take six billion comparisons.
    texts = documents(spark, [f"{'the ' * 300_000}7 cat. Yes"], "key")
    same_prefix_windows = spark.range(20_000).select(
        array(lit("the"), col("id").cast("string"), lit("cat")).alias("window")
    )
    windows = same_prefix_windows.union(
        spark.createDataFrame(
            [(["yes"],), (["yes", "please"],)], "window array<string>"
        )
    )
    matches = decontamination.find_window_matches(texts, windows, 10)
    assert sorted(matches.collect()) == [
        (0, 299_999, ["the", "7", "cat"]),
        (0, 300_002, ["yes"]),
    ]


def test_report_matches_reference_sql(spark, data_root):
    folder = str(data_root / "sf0.01")
    report = benchmark_overlap(spark, folder).toArrow()
    assert any(report["contaminated"].to_pylist())
    assert_results_equal(
        report, run_sql(folder, load_expected_sql("benchmark_overlap"))
    )
