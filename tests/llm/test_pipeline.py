from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_by_doc_id,
    random_text,
)
from tunelake.llm.bpe import decode_tokens
from tunelake.llm.tokenizer_files import BYTE_BPE, resolve_tokenizer_path
from tunelake.storage.scratch import materialize


def write_tables(spark, folder, texts, labels=(), items=()):
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": lit("web"),
        "n_chars": F.length("text").cast("bigint"),
    }
    tables = {
        "documents": documents(spark, texts).withColumns(metadata_columns),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": documents(spark, items, "item_id"),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return tables["documents"]


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = [random_text(rng, 400, vocabulary=30) for _ in range(100)]
    passage, item, prefix, suffix, contaminated_prefix = (
        random_text(rng, length, vocabulary=30) for length in (70, 12, 300, 300, 300)
    )
    # Synthetic low-quality documents.
    low_quality = [
        random_text(rng, 400, vocabulary=30).upper().replace(" ", "$$$ ")
        for _ in range(30)
    ]
    injected = [
        clean[0],
        apply_random_edits(rng, clean[1], 2),
        f"{prefix}.{passage}",
        f"{passage},{suffix}",
        f"{contaminated_prefix} {item}",
    ]
    labels = [*((doc_id, 1) for doc_id in range(100)), *[(130, 0)] * 40]
    write_tables(spark, tmp_path, [*clean, *injected, *low_quality], labels, [item])
    result = decode_tokens(run(spark, str(tmp_path)), resolve_tokenizer_path(BYTE_BPE))
    expected = [*enumerate(clean), (102, f"{prefix}."), (103, f",{suffix}")]
    assert collect_by_doc_id(result, "doc_id", "decoded", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_stages_preserve_schema_on_edge_case_duplicate_and_empty_input(
    spark, tmp_path, texts
):
    docs = write_tables(spark, tmp_path, texts)
    docs = docs.union(docs).union(
        docs.filter("doc_id = 5").withColumn("doc_id", lit(None))
    )
    docs = docs.withColumns(
        {
            name: lit("mine")
            for name in ("key", "spans", "kept_bytes", "selected", "root")
        }
    )
    input_dtypes = docs.dtypes
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
    # "ONE" is dropped as a duplicate of "one", and the last two texts become empty because they repeat internally.
    expected = [
        (text, "mine") for text in [*texts[:4], *texts[5:-2], *[""] * len(texts[-2:])]
    ]
    assert collect_by_doc_id(docs, "text", "spans") == expected
    assert STAGES[-1][1](spark, docs, str(tmp_path)).count() == len(expected)
