"""Select documents similar to a target corpus using importance resampling (DSIR).

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A bag-of-n-grams model over
hashed unigrams and bigrams is fitted to both the target and the raw corpus. A document's importance weight is its
likelihood ratio under the two models. Weighted sampling without replacement uses the Gumbel top-k trick.

Both models have a fixed size and are aggregated map-side, so computing the weights does not shuffle any text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tunelake.llm.corpus import Corpus, stored
from tunelake.llm.tasks import (
    COUNTS_SCHEMA,
    Batches,
    make_record_batch,
    encode_count_pages,
    split_batches,
    sum_count_pages,
)
from tunelake.llm.words import GOLDEN, WHITESPACE, row_sums, split_words, mix64
from tunelake.operators.partitions import ensure_parallelism
from tunelake.operators.ranking import with_row_number
from tunelake.storage.scratch import materialize

BUCKET_BITS = 13

# Strength of the prior that smooths the target model towards the raw model, in pseudo-counts per bucket.
PRIOR_COUNT = 16

# Target count deviations within this many standard deviations of the expected value are treated as sampling noise.
NOISE_DEVIATIONS = 3

# A token is a run of alphanumerics or a run of symbols. Case is preserved because all-caps text is a quality signal.
TOKEN_KINDS = bytes(
    0 if value in WHITESPACE else 1 if value > 127 or chr(value).isalnum() else 2
    for value in range(256)
)


def sample_positive_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int = 200_000
) -> DataFrame:
    """Build a target corpus from the documents with ``quality`` 1, hash-sampled to at most ``max_docs`` ids.

    The limit keeps the id set small enough to broadcast. Null ids and null labels match no documents.
    """
    positive_ids = labels.filter(col("quality") == 1).select("doc_id").distinct()
    return docs.join(
        broadcast(positive_ids.orderBy(xxhash64("doc_id")).limit(max_docs)),
        "doc_id",
        "left_semi",
    )


def positive_label_fraction(labels: DataFrame) -> float:
    """Return the fraction of non-null ``quality`` labels equal to 1, or 0 if there are none."""
    return labels.agg(avg((col("quality") == 1).cast("int"))).first()[0] or 0.0


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    size: int | None = None,
    min_share: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Compute importance weights against the target's ``text`` and flag ``size`` sampled documents as ``selected``.

    Also adds ``log_weight`` and ``draw``, the document's 1-based rank when sampling without replacement.
    ``size`` defaults to the number of documents at least as likely under the target model as under the raw model,
    with a minimum of ``min_share`` of the corpus, because a small target underweights good documents outside it.
    The noise is derived from a hash of the document and ``seed``, so reruns and task retries are deterministic.

    Null or empty text has log weight 0. If the target is empty, all log weights are 0 and every document is selected
    by default. Ties go to the earlier document. Duplicate rows of a document are sampled together in a single draw.
    See `corpus` for the handling of null or duplicate ids, extra columns and empty tables.
    """
    corpus = Corpus(docs)
    return corpus.attach(_draw_sample(corpus.texts, target, size, min_share, seed))


def filter_to_sample(
    docs: DataFrame,
    target: DataFrame,
    size: int | None = None,
    min_share: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Return only the rows selected by `importance_sample`, with their columns unchanged."""
    corpus = Corpus(docs)
    return corpus.without(
        _draw_sample(corpus.texts, target, size, min_share, seed).filter(
            ~col("selected")
        )
    )


@stored
def _draw_sample(
    texts: DataFrame, target: DataFrame, size: int | None, min_share: float, seed: int
) -> DataFrame:
    log_ratios = _log_ratios(_bucket_counts(target), _bucket_counts(texts))

    def compute_log_weights(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            buckets, offsets = ngram_buckets(batch["text"])
            yield make_record_batch(
                batch["key"], row_sums(log_ratios[buckets].sum(axis=0), offsets)
            )

    weights = materialize(
        ensure_parallelism(texts.select("key", "text")).mapInArrow(
            compute_log_weights, "key bigint, log_weight double"
        )
    )
    if size is None:
        size = max(
            weights.filter(col("log_weight") >= 0).count(),
            math.ceil(min_share * weights.count()),
        )
    # Integer sort keys can be ranked without a single-partition sort, and 1e-6 precision is far finer than the noise.
    sort_key = (-1e6 * (col("log_weight") + _gumbel_noise(seed))).cast("bigint")
    ranked = with_row_number(
        weights.withColumn("place", sort_key), ["place", "key"], "draw"
    )
    return ranked.select(
        "key", "log_weight", "draw", (col("draw") <= size).alias("selected")
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64("key", lit(seed)), 12) + 0.5) / float(
        1 << 52
    )
    return -log(-log(uniform))


def _log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Return each bucket's log probability ratio of the target model to the raw model."""
    raw_probs = (raw + 1) / (raw + 1).sum()
    prior = PRIOR_COUNT * len(raw)
    counts = _denoise_counts(target, raw_probs)
    return np.log((counts / raw_probs + prior) / (counts.sum() + prior))


def _denoise_counts(target: np.ndarray, raw_probs: np.ndarray) -> np.ndarray:
    """Shrink target counts towards those implied by the median bucket ratio (non-negative garrote, Breiman 1995).

    Otherwise, sampling noise in a small target would penalise every document outside it in proportion to its length.
    """
    scaled_raw_counts = raw_probs * target.sum()
    expected = scaled_raw_counts * np.median((target + 0.5) / (scaled_raw_counts + 0.5))
    residual = target - expected
    squared_threshold = NOISE_DEVIATIONS**2 * expected
    return target - np.divide(
        squared_threshold,
        residual,
        out=residual.copy(),
        where=residual**2 > squared_threshold,
    )


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                ngram_buckets(batch["text"])[0].ravel(), minlength=len(counts)
            )
        yield from encode_count_pages(counts)

    return sum_count_pages(
        ensure_parallelism(docs.select("text")).mapInArrow(count_ngrams, COUNTS_SCHEMA),
        1 << BUCKET_BITS,
    )


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a two-row array of hash buckets (each token and the bigram ending at it) and the per-text offsets.

    Bigrams of two identical tokens share one bucket, so repetition need not be learned separately for each word.
    """
    words = split_words(texts, TOKEN_KINDS, lower=False)
    tokens = words.hashes()
    prev_tokens = np.concatenate([np.zeros(1, dtype=np.uint64), tokens])
    prev_tokens[words.offsets] = 0
    bigrams = mix64(prev_tokens[:-1] * GOLDEN + tokens) * (prev_tokens[:-1] != tokens)
    return (np.stack([tokens, bigrams]) >> (64 - BUCKET_BITS)).view(
        np.int64
    ), words.offsets
