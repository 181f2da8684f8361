"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "two words",
    "!!! ... ???",
    "ÄÖÜ äöü İstanbul K ß 漢字 🙂 e\u0301\u00a0x\u2028y\x85z",
    "nul\x00 and\x1c\x1f controls\x0b\x0c",
    "a" * 3000,
    "again " * 700,
]


def random_words(rng: random.Random, count: int, vocabulary: int = 50_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(rng: random.Random, count: int, vocabulary: int = 50_000) -> str:
    return " ".join(random_words(rng, count, vocabulary))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word insertions, deletions or substitutions to the text."""
    words = text.split()
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_removed] = random_words(rng, n_added, 10**9)
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], id_col: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(texts)), f"{id_col} bigint, text string"
    )


def collect_by_doc_id(df: DataFrame, *column_names: str) -> list:
    """Collect one column as values, or several as tuples, ordered by ``doc_id``. Structs become tuples."""

    def structs_to_tuples(value: object) -> object:
        if isinstance(value, dict):
            return tuple(value.values())
        return list(map(structs_to_tuples, value)) if isinstance(value, list) else value

    table = df.toArrow().sort_by("doc_id")
    columns = [structs_to_tuples(table[name].to_pylist()) for name in column_names]
    return columns[0] if len(column_names) == 1 else list(zip(*columns))


def read_sample_texts(data_dir: Path) -> list[str]:
    return (
        pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ``(start, end)`` spans."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
