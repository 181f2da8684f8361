"""Turn raw documents into training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tunelake.llm.bpe import encode_texts
from tunelake.llm.corpus import read_corpus_table, workspace
from tunelake.llm.decontamination import drop_contaminated
from tunelake.llm.near_duplicates import drop_near_duplicates
from tunelake.llm.quality import (
    positive_label_fraction,
    filter_to_sample,
    sample_positive_documents,
)
from tunelake.llm.repeats import strip_repeats
from tunelake.llm.tokenizer_files import BYTE_BPE, resolve_tokenizer_path
from tunelake.operators.partitions import ensure_parallelism
from tunelake.storage.scratch import create_scoped_folder, materialize


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling towards positively labelled documents. Keep all rows if none are positive."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return filter_to_sample(
        docs,
        sample_positive_documents(docs, labels),
        min_share=positive_label_fraction(labels),
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document of each group.

    Documents match at a Jaccard similarity of at least 80% over five-word shingles. Texts with no words never match.
    """
    return drop_near_duplicates(docs, words=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of repeated substrings of at least 200 bytes and recompute ``n_chars``.

    A text may become empty. Null texts remain null.
    """
    return strip_repeats(docs, length=200).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), size=10
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add byte-level BPE ``token_ids`` and ``n_tokens``, and replace ``text`` with the decoded tokens.

    Null texts are treated as empty strings.
    """
    encoded = encode_texts(
        ensure_parallelism(docs), resolve_tokenizer_path(BYTE_BPE), decode_into="text"
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", select_quality),
    ("ngram_jaccard_join", keep_one_of_each),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in the shared scratch folder, after which the previous output is deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = create_scoped_folder(spark)
        with workspace(spark):
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
