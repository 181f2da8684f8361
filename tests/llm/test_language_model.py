from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    read_sample_texts,
)
from tests.support.compare import assert_results_equal, run_sql
from tunelake.expected import load_expected_sql
from tunelake.llm import language_model
from tunelake.llm.context_mixing import (
    NUM_GATES,
    NUM_INPUTS,
    Mixer,
    Predictors,
    count_events,
)
from tunelake.llm.language_model import byte_events, score_documents
from tunelake.llm.queries import language_model_scores


@pytest.fixture(scope="module")
def trained(data_root):
    """Predictors and a mixer trained on 800 sample texts, plus the byte events of 100 held-out texts."""
    texts = pa.array(read_sample_texts(data_root / "sf0.01"))
    batches = [
        np.unique(byte_events(texts[i : i + 100])[0], return_counts=True)
        for i in range(0, 800, 100)
    ]
    counts = np.zeros(16 << 18, dtype=np.int64)
    mixer = Mixer()
    for batch in batches:
        count_events(counts, *batch)
    leave_one_out_predictors = Predictors.of_counts(counts, leave_out=1)
    for batch in batches:
        mixer.learn(leave_one_out_predictors, *batch)
    return Predictors.of_counts(counts), mixer, byte_events(texts[900:])[0]


def test_next_byte_probabilities_sum_to_one(trained):
    predictors, mixer, events = trained
    for event in events[:3000:60]:
        continuations = (event << 8 >> 8) | np.arange(256, dtype=np.uint64) << 56
        assert np.exp2(-mixer.costs(predictors, continuations)).sum() == pytest.approx(
            1, abs=1e-6
        )


def test_trained_mixer_outperforms_uniform_and_single_context_baselines(trained):
    predictors, mixer, events = trained
    baselines = [
        Mixer(),
        *(Mixer(np.tile(one_hot, (NUM_GATES, 1))) for one_hot in np.eye(NUM_INPUTS)),
    ]
    assert mixer.costs(predictors, events).mean() < 0.98 * min(
        baseline.costs(predictors, events).mean() for baseline in baselines
    )


def test_cached_costs_match_computed_costs(trained, monkeypatch):
    monkeypatch.setattr(language_model, "_REMEMBERED_BITS", 8)
    predictors, mixer, events = trained
    cache = language_model._EventCostCache(predictors, mixer)
    cached_costs = np.concatenate(
        [cache.costs(batch) for batch in np.array_split(events, 7)]
    )
    assert np.array_equal(cached_costs, mixer.costs(predictors, events))


@pytest.mark.parametrize("broadcast_words", [1 << 20, 100])
def test_baseline_matches_reference_sql_and_model_compresses_held_out_text(
    spark, data_root, monkeypatch, broadcast_words
):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", broadcast_words)
    folder = str(data_root / "sf0.01")
    held_out_ids = [
        doc_id for doc_id in range(1000) if zlib.crc32(str(doc_id).encode()) % 5 == 1
    ]
    sql = f"WITH held_out AS (SELECT unnest({held_out_ids}) AS doc_id) SELECT * FROM (\n{load_expected_sql('unigram_baseline')})"
    report = language_model_scores(spark, folder).toArrow()
    assert_results_equal(
        report.drop_columns(["score", "bits_per_byte"]), run_sql(folder, sql)
    )
    assert np.median(report.filter(report["held_out"])["bits_per_byte"]) < 2.4


def test_held_out_texts_are_excluded_from_training_and_shuffled_text_costs_more_bits(
    spark, data_root
):
    texts = read_sample_texts(data_root / "sf0.01")[:300]
    # Synthetic text: the characters of the first sample in random order.
    shuffled = "".join(random.Random(1).sample(texts[0], len(texts[0])))
    docs = documents(spark, [*texts, *[shuffled] * 50])
    costs = collect_by_doc_id(
        score_documents(docs, col("doc_id").between(1, 299), table_bits=17),
        "bits_per_byte",
    )
    assert len(set(costs[300:])) == 1 and costs[300] > 2 * costs[0]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = score_documents(
        documents(spark, EDGE_CASE_TEXTS), lit(False), table_bits=12
    )
    rows = collect_by_doc_id(
        scores,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "bits_per_byte",
        "score",
    )
    assert [row[0] for row in rows] == [
        len((text or "").encode().split()) + 1 for text in EDGE_CASE_TEXTS
    ]
    assert all(row[1:5] == pytest.approx((0, 0, 0, 8), abs=1e-9) for row in rows)
    assert [row[5] for row in rows[:3]] == pytest.approx([math.log10(1 / 256)] * 3)
