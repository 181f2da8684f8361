"""Score documents with a context-mixing language model and a unigram baseline.

Text is tokenized on ASCII whitespace, with A-Z lower-cased and one end token appended. The `context_mixing` model
reads the words joined by single spaces and terminated by a line feed, so both scores are log probabilities of the
same sequence. There are three passes, none of which shuffles text:

1. Aggregate predictor counts and word counts over all training text.
2. Train one mixer per task with online learning on that task's training text, then average the mixers.
3. Score all documents with the frozen model, so held-out text never updates it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    log10,
    log2,
    posexplode,
    zeroifnull,
)

from tunelake.functions.numbers import total
from tunelake.llm.context_mixing import MAX_ORDER, Mixer, Predictors, count_events
from tunelake.llm.corpus import Corpus, stored
from tunelake.llm.tasks import (
    COUNTS_SCHEMA,
    Batches,
    to_utf8_bytes,
    make_record_batch,
    encode_count_pages,
    split_batches,
    sum_count_pages,
)
from tunelake.llm.words import (
    GOLDEN,
    sliding_uint64_view,
    to_list_array,
    lengths_to_offsets,
    row_sums,
    split_words,
)
from tunelake.operators.partitions import ensure_parallelism
from tunelake.storage.scratch import materialize

# Maximum number of most frequent words whose counts are broadcast. All other words are looked up with a join.
BROADCAST_WORDS = 1 << 20

# Duplicate events or words within this many bytes of text are processed once, weighted by their count.
_BUFFER_BYTES = 1 << 22

# Each scoring task caches event costs in a table of 2 ** _REMEMBERED_BITS slots.
_REMEMBERED_BITS = 22

_END, _BEFORE_START = b"\n", b"\t"


class _Unigrams(NamedTuple):
    counts: DataFrame
    ends: int
    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame, is_training: Column, table_bits: int = 19
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and add these columns to all rows:

    * ``score``, the model's log10 probability of the text, and ``bits_per_byte`` over the normalized text;
    * ``n_tokens``, of which ``n_known`` occur in training, and ``train_tokens``, the training token count N;
    * ``base_score``, the sum of log10((c + 0.5) / (N + 0.5 * (V + 1))) over tokens, where c is the token's training
      count and V is the vocabulary size.

    Contexts hash into 2 ** ``table_bits`` slots of 128 bytes; for a diverse corpus, use as many as executors can hold.
    Online learning is order-dependent, so ``score`` varies slightly with the input partitioning.

    Null, empty or wordless text consists of only the end token. Training rows are not deduplicated. With no training
    rows, each byte costs 8 bits. See `corpus` for the handling of null or duplicate ids, extra columns and empty tables.
    """
    corpus = Corpus(docs)
    return corpus.attach(
        _scores(
            corpus.texts,
            ensure_parallelism(docs.where(is_training).select("text")),
            table_bits,
        )
    )


def byte_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one event (a byte with its preceding context) per byte of normalized text, and the per-text offsets."""
    normalized_texts = [
        b" ".join(text.lower().split()) + _END for text in to_utf8_bytes(texts)
    ]
    padded_bytes = (_BEFORE_START * 7).join([b"", *normalized_texts])
    events = sliding_uint64_view(padded_bytes)[:-7][
        np.frombuffer(padded_bytes, dtype=np.uint8)[7:] != ord(_BEFORE_START)
    ]
    events &= ~np.uint64(0) << 8 * (7 - MAX_ORDER)
    return events, lengths_to_offsets([len(text) for text in normalized_texts])


def _count_distinct_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct events in ``texts`` and their counts, in hash order rather than byte order."""
    hashes, counts = np.unique(byte_events(texts)[0] * GOLDEN, return_counts=True)
    return hashes * np.uint64(pow(int(GOLDEN), -1, 1 << 64)), counts


def _count_contexts(training: DataFrame, table_bits: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(16 << table_bits, dtype=np.int64)
        for chunk in split_batches(batches, _BUFFER_BYTES):
            count_events(counts, *_count_distinct_events(chunk["text"]))
        yield from encode_count_pages(counts)

    return sum_count_pages(
        training.mapInArrow(count_partition, COUNTS_SCHEMA), 16 << table_bits
    )


def _train_mixer(training: DataFrame, counts: np.ndarray) -> Mixer:
    """Train the mixer on leave-one-out bit predictions, so it does not overfit to contexts seen only once."""
    broadcast_predictors = training.sparkSession.sparkContext.broadcast(
        tuple(Predictors.of_counts(counts, leave_out=1))
    )

    def train_partition(batches: Batches) -> Batches:
        mixer = Mixer()
        for chunk in split_batches(batches, _BUFFER_BYTES):
            mixer.learn(
                Predictors(*broadcast_predictors.value),
                *_count_distinct_events(chunk["text"]),
            )
        if mixer.outcomes.any():
            yield make_record_batch(pa.array([mixer.summands()]))

    summands = training.mapInArrow(train_partition, "summands array<double>").select(
        posexplode("summands")
    )
    sums = (
        summands.groupBy("pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
        .sort_by("pos")["sum"]
        .to_numpy()
    )
    broadcast_predictors.destroy()
    return Mixer.of_sums(sums) if len(sums) else Mixer()


def _count_unigrams(training: DataFrame) -> _Unigrams:
    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            hashes = np.concatenate(
                [
                    split_words(chunk["text"]).hashes()
                    for chunk in split_batches([batch])
                ]
            )
            yield make_record_batch(
                *np.unique(hashes.view(np.int64), return_counts=True)
            )

    partial_counts = training.mapInArrow(count_partition, "word bigint, count bigint")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_end_tokens = training.count()
    n_words, n_distinct = counts.agg(total("count"), count("*")).first()
    return _Unigrams(
        counts, n_end_tokens, n_words + n_end_tokens, n_distinct + (n_end_tokens > 0)
    )


@stored
def _scores(texts: DataFrame, training: DataFrame, table_bits: int) -> DataFrame:
    unigrams = _count_unigrams(training)
    partial_scores = _score_with_frequent_words(
        texts, training, table_bits, unigrams.counts
    )
    rare_word_stats = (
        partial_scores.select("key", explode("rare_words").alias("word"))
        .join(unigrams.counts.hint("shuffle_hash"), "word", "left")
        .groupBy("key")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(zeroifnull("count") + 0.5)).alias("rare_logs"),
        )
    )
    n_tokens = col("n_words") + 1
    log_counts = (
        col("frequent_logs") + zeroifnull("rare_logs") + math.log10(unigrams.ends + 0.5)
    )
    return partial_scores.join(rare_word_stats, "key", "left").select(
        "key",
        n_tokens.alias("n_tokens"),
        (col("n_frequent") + zeroifnull("rare_known") + int(unigrams.ends > 0)).alias(
            "n_known"
        ),
        lit(unigrams.tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - n_tokens * math.log10(unigrams.tokens + 0.5 * (unigrams.distinct + 1))
        ).alias("base_score"),
        (-math.log10(2) * col("bits")).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _score_with_frequent_words(
    texts: DataFrame, training: DataFrame, table_bits: int, words: DataFrame
) -> DataFrame:
    """Return each text's cost in bits, the baseline contribution of its frequent words, and its few rare words."""
    context_counts = _count_contexts(training, table_bits)
    mixer = _train_mixer(training, context_counts)
    top_words = _most_frequent_words(words).toArrow()
    tables = (
        tuple(Predictors.of_counts(context_counts)),
        top_words["word"].to_numpy(),
        top_words["count"].to_numpy(),
    )
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(tables)

    def score_partition(batches: Batches) -> Batches:
        predictors, frequent_words, frequent_counts = broadcast_tables.value
        cost_cache = _EventCostCache(Predictors(*predictors), mixer)
        frequent_index = pd.Index(frequent_words)
        log_counts = np.append(np.log10(frequent_counts + 0.5), 0.0)
        for chunk in split_batches(batches):
            events, offsets = byte_events(chunk["text"])
            tokens = split_words(chunk["text"])
            hashes = tokens.hashes().view(np.int64)
            word_indices = frequent_index.get_indexer(hashes)
            rare_positions = np.flatnonzero(word_indices < 0)
            rare_offsets = np.searchsorted(rare_positions, tokens.offsets)
            yield make_record_batch(
                chunk["key"],
                row_sums(cost_cache.costs(events), offsets),
                np.diff(offsets),
                np.diff(tokens.offsets),
                np.diff(tokens.offsets - rare_offsets),
                row_sums(log_counts[word_indices], tokens.offsets),
                to_list_array(hashes[rare_positions], rare_offsets),
            )

    schema = (
        "key bigint, bits double, n_bytes bigint, n_words bigint, n_frequent bigint, frequent_logs double, "
        "rare_words array<bigint>"
    )
    partial_scores = materialize(
        ensure_parallelism(texts.select("key", "text")).mapInArrow(
            score_partition, schema
        )
    )
    broadcast_tables.destroy()
    return partial_scores


def _most_frequent_words(words: DataFrame) -> DataFrame:
    """Return the words with counts above the lowest power-of-two threshold that keeps at most `BROADCAST_WORDS`."""
    histogram = words.groupBy(ceil(log2("count")).alias("power")).count().collect()
    eligible_bins = (
        row
        for row in histogram
        if sum(size for power, size in histogram if power >= row.power)
        <= BROADCAST_WORDS
    )
    return words.where(
        ceil(log2("count")) >= min((row.power for row in eligible_bins), default=64)
    )


class _EventCostCache:
    """Direct-mapped cache of event costs. A miss computes the cost and overwrites the event's slot."""

    def __init__(self, predictors: Predictors, mixer: Mixer) -> None:
        self._predictors, self._mixer = predictors, mixer
        self._remembered = np.zeros(
            1 << _REMEMBERED_BITS, dtype=[("event", np.uint64), ("cost", np.float64)]
        )
        self._remembered["cost"][0] = mixer.costs(
            predictors, np.zeros(1, dtype=np.uint64)
        )[0]

    def costs(self, events: np.ndarray) -> np.ndarray:
        entries = self._remembered.take(self._places(events))
        miss_indices = np.flatnonzero(entries["event"] != events)
        codes, new_events = pd.factorize(events[miss_indices])
        new_entries = np.rec.fromarrays(
            [new_events, self._mixer.costs(self._predictors, new_events)],
            dtype=self._remembered.dtype,
        )
        self._remembered.put(self._places(new_events), new_entries)
        entries["cost"][miss_indices] = new_entries["cost"][codes]
        return entries["cost"]

    @staticmethod
    def _places(events: np.ndarray) -> np.ndarray:
        return (events * GOLDEN >> (64 - _REMEMBERED_BITS)).view(np.int64)
