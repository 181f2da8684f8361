"""Utilities for half-open ``[start, end)`` byte or word ranges within documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)

from tunelake.llm.tasks import to_utf8_bytes, with_computed_columns

Span = tuple[int, int]


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(key, start, end)`` rows into a sorted ``spans`` array per key."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span_id = count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", span_id)
        .groupBy("key", "span")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
        )
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def empty_if_null(array_col: str) -> Column:
    """Replace null with an empty array."""
    return coalesce(array_col, array())


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def remove_spans(
    docs: DataFrame,
    spans_col: str = "spans",
    locate: Callable[[bytes, list[Span]], Sequence[Span]] | None = None,
    with_bytes: bool = True,
) -> DataFrame:
    """Remove each row's sorted spans from its text. Spans must be byte offsets, or be converted to them by ``locate``.

    ``with_bytes`` adds a ``kept_bytes`` column with the exact remaining bytes. ``text`` holds the same content minus
    any partial UTF-8 characters at span boundaries. Null text stays null.
    """

    def remove_from_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        texts = to_utf8_bytes(chunk["text"])
        kept_bytes = texts.copy()
        for row_idx, row_spans in enumerate(chunk[spans_col].to_pylist()):
            if row_spans:
                text, ranges = texts[row_idx], [
                    (span["start"], span["end"]) for span in row_spans
                ]
                starts, ends = zip(*(locate(text, ranges) if locate else ranges))
                parts = [
                    text[start:end] for start, end in zip((0, *ends), (*starts, None))
                ]
                kept_bytes[row_idx] = b"".join(parts)
                texts[row_idx] = "".join(
                    part.decode(errors="ignore") for part in parts
                ).encode()
        is_null = chunk["text"].is_null().to_numpy(zero_copy_only=False)
        remaining_text = pa.array(texts, pa.binary(), mask=is_null).view(pa.string())
        return (
            [remaining_text, pa.array(kept_bytes, pa.binary())]
            if with_bytes
            else [remaining_text]
        )

    return with_computed_columns(
        docs,
        "text string, kept_bytes binary" if with_bytes else "text string",
        remove_from_chunk,
    )
