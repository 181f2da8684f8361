"""Detect and remove benchmark contamination in training documents, using only built-in Spark functions.

Each benchmark item is split into windows of ``size`` consecutive words (n-grams); a shorter item is a single window.
The window hashes are broadcast and probed at every document position during the scan, and each match is verified
word by word. Only verified matches are shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tunelake.functions.numbers import total
from tunelake.llm.corpus import Corpus, stored, unused_name, text_or_empty
from tunelake.llm.spans import merge_spans, empty_if_null
from tunelake.operators.joins import lookup_join
from tunelake.operators.partitions import ensure_parallelism
from tunelake.storage.scratch import materialize

# The ASCII characters that are neither letters nor digits.
_WORD_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_GAP = f"[{_WORD_SEPARATORS}]"
_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Above this estimated size in bytes, the windows are joined with a shuffle instead of being broadcast.
MAX_BROADCAST_BYTES = 1 << 28
_BYTES_PER_STORED_WORD = 16
_BYTES_PER_PREFIX = 64


def word_count() -> Column:
    """Count the words in ``text``."""
    return regexp_count(text_or_empty(), lit(_WORD)).cast("bigint")


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Add ``spans``, the maximal word ranges covered by benchmark windows, and the sorted matching ``item_ids``.

    ``items`` has ``item_id`` and ``text``. On either side, null, empty or wordless text produces no windows or
    matches. Item ids are deduplicated; an item with a null id contributes spans but is not listed. Empty ``items``
    produces no matches. See `corpus` for the handling of null or duplicate ids, extra columns and empty tables.
    """
    corpus = Corpus(docs)
    annotated_docs = corpus.attach(_find_contaminated_spans(corpus.texts, items, size))
    return annotated_docs.withColumns(
        {name: empty_if_null(name) for name in ("spans", "item_ids")}
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving all columns unchanged."""
    corpus = Corpus(docs)
    return corpus.without(_find_contaminated_spans(corpus.texts, items, size))


def remove_contaminated_spans(
    docs: DataFrame, items: DataFrame, size: int = 10
) -> DataFrame:
    """Run `find_contamination` and remove each contaminated word and its trailing separators from ``text``."""
    words_col = unused_name("words")
    words = regexp_extract_all("text", lit(f"{_WORD}{_GAP}*"), 0)
    starts = array_prepend(col("spans")["end"], 0)
    ends = array_append(col("spans")["start"], F.size(words_col))
    clean_words = flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(words_col, start + 1, end - start)
        )
    )
    clean_text = concat(
        regexp_extract("text", f"^{_GAP}*", 0), array_join(clean_words, "")
    )
    is_contaminated = F.size("spans") > 0
    annotated_docs = find_contamination(docs, items, size).withColumn(
        words_col, when(is_contaminated, words)
    )
    return annotated_docs.withColumn(
        "text", when(is_contaminated, clean_text).otherwise(col("text"))
    ).drop(words_col)


def _words() -> Column:
    return regexp_extract_all(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase), lit(_WORD), 0
    )


def _explode_start_positions(rows: DataFrame, id_col: str, min_words: int) -> DataFrame:
    """Tokenize into ``words`` and emit a row per ``start`` with ``min_words`` remaining, or start 0 if too short."""
    last_start = greatest(F.size("words") - min_words, lit(0))
    # Use explode_outer, or Spark would infer a filter for empty arrays and tokenize each text twice.
    starts = explode_outer(sequence(lit(0), last_start))
    return rows.select(id_col, _words().alias("words")).withColumn("start", starts)


def _slice_words(length: int | Column) -> Column:
    return F.slice("words", col("start") + 1, length)


@stored
def _find_contaminated_spans(
    texts: DataFrame, items: DataFrame, size: int
) -> DataFrame:
    item_windows = _explode_start_positions(items, "item_id", size).select(
        "item_id", _slice_words(size).alias("window")
    )
    item_windows = materialize(item_windows.filter(F.size("window") > 0).distinct())
    matches = materialize(
        find_window_matches(
            texts, materialize(item_windows.select("window").distinct()), size
        )
    )
    spans = merge_spans(
        matches.select("key", "start", (col("start") + F.size("window")).alias("end"))
    )
    matched_items = lookup_join(
        matches.select("key", "window").distinct(), item_windows, ["window"]
    )
    return spans.join(
        matched_items.groupBy("key").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        ),
        "key",
    )


def find_window_matches(texts: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Return ``key``, ``start`` and ``window`` for every occurrence of the distinct windows of up to ``size`` words.

    Each position first looks up its prefix (``head``), which is as long as the shortest window, to get the lengths
    of the windows with that prefix. It then looks up one hash per length. Even if a one-word item reduces the prefix
    to "the", a position therefore needs at most ``size`` more lookups, rather than one per window with that prefix.
    """
    window_bytes = octet_length(
        array_join("window", "")
    ) + _BYTES_PER_STORED_WORD * F.size("window")
    prefix_length, estimated_bytes = windows.agg(
        F.min(F.size("window")), total(window_bytes + _BYTES_PER_PREFIX)
    ).first()
    prefix_length = prefix_length or size
    by_prefix = windows.groupBy(
        xxhash64(F.slice("window", 1, prefix_length)).alias("head")
    )
    prefixes = materialize(
        by_prefix.agg(collect_set(F.size("window")).alias("lengths"))
    )
    hashed_windows = windows.withColumn("digest", xxhash64("window"))
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        prefixes = broadcast(prefixes)
        hashed_windows = broadcast(hashed_windows)
    candidate = F.slice("ahead", 1, col("length"))
    return (
        _explode_start_positions(
            ensure_parallelism(texts.select("key", "text")), "key", prefix_length
        )
        .select(
            "key",
            "start",
            _slice_words(size).alias("ahead"),
            xxhash64(_slice_words(prefix_length)).alias("head"),
        )
        .join(prefixes, "head")
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= F.size("ahead"))
        .join(
            hashed_windows,
            (xxhash64(candidate) == col("digest")) & (candidate == col("window")),
        )
        .select("key", "start", "window")
    )
