"""Summary reports that run each operator with production settings on a directory of `corpus.TABLE_SCHEMAS` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tunelake.llm.bpe import encode_texts
from tunelake.llm.corpus import output_file_count, read_corpus_table, text_or_empty
from tunelake.llm.decontamination import find_contamination, word_count
from tunelake.llm.language_model import score_documents
from tunelake.llm.near_duplicates import near_duplicate_groups
from tunelake.llm.passages import remove_passages
from tunelake.llm.quality import (
    positive_label_fraction,
    importance_sample,
    sample_positive_documents,
)
from tunelake.llm.repeats import remove_repeats
from tunelake.llm.search import quantise_vector, top_matches
from tunelake.llm.spans import total_span_length
from tunelake.llm.token_counts import count_tokens
from tunelake.llm.tokenizer_files import BYTE_BPE, PIECE_BPE, resolve_tokenizer_path
from tunelake.operators.partitions import ensure_parallelism
from tunelake.storage.scratch import create_scratch_folder

CONTEXT_TOKENS = 4096


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _with_byte_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_bytes", octet_length(text_or_empty()).cast("bigint"))


def _list_sha256(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight against the positively labelled documents, and whether it is sampled."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    sample = importance_sample(
        docs,
        sample_positive_documents(docs, labels),
        min_share=positive_label_fraction(labels),
    )
    return sample.select("doc_id", "log_weight", "draw", "selected")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of duplicated 200-byte substrings; report removal counts and a remaining-text digest."""
    return remove_repeats(
        _with_byte_length(_read_documents(spark, data_dir)), length=200
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    docs = _read_documents(spark, data_dir).withColumn("n_words", word_count())
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark"), size=10
    ).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        _list_sha256(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (size("spans") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using an 85% Jaccard threshold on four-word shingles."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), words=4, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact or edited copies of passages from earlier documents; report removal counts and source documents."""
    docs = _read_documents(spark, data_dir)
    report = remove_passages(docs).select(
        "doc_id",
        (size("passages") + col("n_copiers") > 0).alias("shares_passage"),
        size("passages").cast("bigint").alias("n_passages"),
        total_span_length("spans").alias("n_removed_words"),
        sort_array(array_distinct("passages.source_id")).alias("source_doc_ids"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    return report.repartition(output_file_count(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a context-mixing model and a unigram baseline, both trained on an 80% split."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    scores = score_documents(
        _read_documents(spark, data_dir).withColumn("held_out", held_out),
        ~col("held_out"),
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count tokens and flag documents that exceed the context window. Starts from an empty cache by default."""
    docs = _with_byte_length(_read_documents(spark, data_dir))
    counts = count_tokens(
        docs,
        resolve_tokenizer_path(PIECE_BPE),
        cache_dir or str(create_scratch_folder(spark)),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the top five other embeddings by inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector(col("embedding"), scale=256).alias("vector")
    )
    return top_matches(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE; report digests of the token ids and the decoded text."""
    return encode_texts(
        ensure_parallelism(_read_documents(spark, data_dir)),
        resolve_tokenizer_path(BYTE_BPE),
        decode_into="text",
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _list_sha256(col("token_ids")).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
