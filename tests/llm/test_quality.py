from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_by_doc_id, random_text
from tunelake.llm.corpus import read_corpus_table
from tunelake.llm.quality import (
    positive_label_fraction,
    importance_sample,
    filter_to_sample,
    sample_positive_documents,
)
from tunelake.llm.queries import quality_sample


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_selection_predicts_held_out_labels(spark, data_root, folder):
    docs, labels = (
        read_corpus_table(spark, str(data_root / folder), name)
        for name in ("documents", "labels")
    )
    train = labels.filter("doc_id % 4 > 0")
    held_out = labels.filter("doc_id % 4 = 0")
    sample = importance_sample(
        docs,
        sample_positive_documents(docs, train),
        min_share=positive_label_fraction(train),
    )
    selection_rates = dict(
        sample.join(held_out, "doc_id")
        .groupBy("quality")
        .agg(avg(col("selected").cast("int")))
        .collect()
    )
    assert selection_rates[1] > 0.98 and selection_rates[0] < 0.05


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs = documents(spark, ["left", "right"] * 20_000)
    target = documents(spark, ["left"] * 60_000)
    selected_by_text = (
        importance_sample(docs, target, size=1500).filter("selected").groupBy("text")
    )
    (_, n_left, left_log_weight), (_, n_right, right_log_weight) = sorted(
        selected_by_text.agg(count("*"), F.min("log_weight")).collect()
    )
    assert n_left + n_right == 1500 and left_log_weight - right_log_weight > 0.8
    assert math.log(n_left / n_right) == pytest.approx(
        left_log_weight - right_log_weight, abs=0.2
    )


def test_sampling_order_depends_on_seed_not_partitioning(slicing_spark):
    rng = random.Random(1)
    docs = documents(
        slicing_spark, [random_text(rng, 20, vocabulary=30) for _ in range(200)]
    )
    target = docs.filter("doc_id < 50")
    baseline, repartitioned, reseeded = (
        collect_by_doc_id(importance_sample(df, target, seed=seed), "draw")
        for df, seed in ((docs, 0), (docs.repartition(3), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded and sorted(baseline) == list(
        range(1, 201)
    )


def test_empty_target_keeps_all_documents(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    labels = spark.createDataFrame(
        [(None, None), (3, None), (4, 0)], "doc_id bigint, quality int"
    )
    assert (
        positive_label_fraction(labels) == positive_label_fraction(labels.limit(0)) == 0
    )
    assert (
        collect_by_doc_id(
            filter_to_sample(docs, sample_positive_documents(docs, labels)), "text"
        )
        == EDGE_CASE_TEXTS
    )


def test_target_size_is_capped_and_blank_texts_have_zero_log_weight(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    target = sample_positive_documents(
        docs, docs.withColumn("quality", lit(1)), max_docs=6
    )
    assert target.count() == 6
    assert collect_by_doc_id(importance_sample(docs, target), "log_weight")[:3] == [
        0,
        0,
        0,
    ]


def test_report_selection_rate_matches_positive_label_fraction_on_small_sample(
    spark, data_root
):
    assert (
        830
        <= sum(
            collect_by_doc_id(
                quality_sample(spark, str(data_root / "sf0.01")), "selected"
            )
        )
        <= 880
    )
