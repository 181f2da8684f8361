"""Count tokens, caching results by content digest so that the same tokenizer never encodes a text twice."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex

from tunelake.llm.corpus import Corpus, stored, workspace
from tunelake.llm.tasks import (
    Batches,
    to_utf8_bytes,
    make_record_batch,
    broadcast_worker_resource,
    split_batches,
)
from tunelake.operators.joins import lookup_join
from tunelake.operators.partitions import get_shuffle_partitions
from tunelake.storage.paths import SharedPath
from tunelake.storage.scratch import materialize

CACHE_SCHEMA = "digest binary, n_tokens bigint"

_TokenCounter = Callable[[list[bytes]], list[int]]


def count_tokens(
    docs: DataFrame,
    model: Path,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``n_tokens`` using a sentencepiece ``.model`` or tokenizers ``.json`` file, without adding special tokens.

    Counts are cached in a shared folder, keyed by `tokenizer_version` and the SHA-256 of the normalised content. Cache
    misses are deduplicated, encoded and appended to the cache; concurrent appends are safe.
    The content is the full text, with null treated as empty, after applying ``normalise`` if provided.

    Empty text has 0 tokens. See `corpus` for how null or duplicate ids, extra columns and empty tables are handled.
    """
    corpus = Corpus(docs)
    content = coalesce(normalise(col("text")), lit("")) if normalise else col("text")
    return corpus.attach(
        _get_token_counts(
            corpus.texts.select("key", content.alias("text")), model, cache_dir
        )
    )


def tokenizer_version(model: Path) -> str:
    """Return a digest of the model file and the tokenizer library version, which together determine token counts."""
    library = tokenizers if model.suffix == ".json" else sentencepiece
    return hashlib.sha256(
        f"{library.__name__} {library.__version__}\n".encode() + model.read_bytes()
    ).hexdigest()


@stored
def _get_token_counts(contents: DataFrame, model: Path, cache_dir: str) -> DataFrame:
    spark = contents.sparkSession
    cache_path = SharedPath(spark, f"{cache_dir}/tokenizer={tokenizer_version(model)}")
    cache_path.make_folder()
    reader = spark.read.schema(CACHE_SCHEMA)
    digests = materialize(
        contents.select("key", unhex(sha2("text", 256)).alias("digest"))
    )
    with workspace(spark):
        distinct_digests = digests.groupBy("digest").agg(F.min("key").alias("key"))
        cache_misses = materialize(
            distinct_digests.join(
                reader.parquet(str(cache_path)), "digest", "left_anti"
            )
        )
        if not cache_misses.isEmpty():
            _encoded(contents, cache_misses, model).write.mode("append").parquet(
                str(cache_path)
            )
    cached_counts = (
        reader.parquet(str(cache_path))
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return lookup_join(digests, cached_counts, ["digest"]).select("key", "n_tokens")


def _encoded(contents: DataFrame, cache_misses: DataFrame, model: Path) -> DataFrame:
    counter_factory = (
        _tokenizers_counter if model.suffix == ".json" else _sentencepiece_counter
    )
    get_counter = broadcast_worker_resource(
        contents.sparkSession, counter_factory, model.read_bytes()
    )

    def count_partition_tokens(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            yield make_record_batch(
                chunk["digest"],
                np.array(get_counter()(to_utf8_bytes(chunk["text"])), dtype=np.int64),
            )

    # An explicit partition count stops AQE from coalescing partitions by byte size, which underestimates the work.
    partitioned_misses = cache_misses.repartition(
        get_shuffle_partitions(cache_misses), "key"
    ).hint("shuffle_hash")
    return (
        contents.join(partitioned_misses, "key")
        .select("digest", "text")
        .mapInArrow(count_partition_tokens, CACHE_SCHEMA)
    )


def _sentencepiece_counter(model: bytes) -> _TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(processor.encode(text)) for text in texts]


def _tokenizers_counter(model: bytes) -> _TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False))
        for text in texts
    ]
