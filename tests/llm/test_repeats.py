from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_by_doc_id,
    random_text,
    positions_to_spans,
    read_sample_texts,
)
from tunelake.llm import repeats, suffix_index
from tunelake.llm.corpus import Corpus
from tunelake.llm.queries import repeated_bytes
from tunelake.llm.repeats import find_repeats, remove_repeats, find_repeated_spans
from tunelake.llm.suffix_index import SuffixIndex


def brute_force(texts, length=200):
    docs = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[start : start + length]
        for doc in docs
        for start in range(len(doc) - length + 1)
    )
    repeat_starts = (
        [
            pos
            for pos in range(len(doc) - length + 1)
            if counts[doc[pos : pos + length]] > 1
        ]
        for doc in docs
    )
    return [
        positions_to_spans(
            pos
            for start, end in positions_to_spans(starts)
            for pos in range(start, end + length - 1)
        )
        for starts in repeat_starts
    ]


def make_repetitive_texts(seed):
    rng = random.Random(seed)
    passage = random_text(rng, 120)
    line = random_text(rng, 20)
    original = random_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        *(apply_random_edits(rng, original, 4) for _ in range(5)),
    ]
    for _ in range(60):
        start = rng.randrange(500)
        texts.append(
            f"{random_text(rng, 40)} {line} {random_text(rng, 30)}|{passage[start : start + rng.randrange(150, 400)]}|"
        )
    texts += [
        "".join(rng.choices(["ab", "ab", "ab", "é\x00"], k=400)) for _ in range(5)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("length", "batches"), [(200, 4), (32, 1), (50, 3)])
def test_spans_match_brute_force(spark, length, batches):
    texts = make_repetitive_texts(length)
    assert collect_by_doc_id(
        find_repeats(documents(spark, texts), length, batches), "spans"
    ) == brute_force(texts, length)


def test_splitting_oversized_groups_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_SORTED_STRETCHES", 2)
    texts = make_repetitive_texts(1)
    assert collect_by_doc_id(
        find_repeats(documents(spark, texts), batches=2), "spans"
    ) == brute_force(texts)


def test_match_requires_min_length_within_one_document(spark):
    rng = random.Random(2)
    long_enough, too_short, split_text, very_long = (
        random_text(rng, count) for count in (50, 50, 50, 300_000)
    )
    texts = [
        f"<{long_enough[:200]}>",
        f"[{long_enough[:200]}]",
        f"<{too_short[:199]}>",
        f"[{too_short[:199]}]",
    ]
    texts += [
        split_text[:100],
        split_text[100:200],
        split_text[:200],
        f"{very_long}#{very_long[:250]}",
    ]
    spans = collect_by_doc_id(find_repeats(documents(spark, texts), batches=2), "spans")
    assert spans == [[(1, 201)]] * 2 + [[]] * 5 + [
        [(0, 250), (len(very_long) + 1, len(very_long) + 251)]
    ]


def test_splitting_multibyte_character_keeps_exact_bytes_and_valid_text(spark):
    shared_text = random_text(random.Random(3), 60)
    result_df = remove_repeats(
        documents(spark, [f"a{shared_text}éb", f"c{shared_text}èd", None]), batches=1
    )
    assert collect_by_doc_id(result_df, "text", "kept_bytes") == [
        ("ab", b"a\xa9b"),
        ("cd", b"c\xa8d"),
        (None, b""),
    ]


def test_index_compacts_levels_in_powers_of_two_and_can_be_reopened(spark, tmp_path):
    texts = make_repetitive_texts(4)
    keyed_df = Corpus(documents(spark, texts)).texts
    level_sizes = []
    for batch in range(5):
        index = SuffixIndex(spark, str(tmp_path))
        index.add(keyed_df.filter(col("key") % 5 == batch))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    for file in (tmp_path / index.levels[0].name).glob("*.parquet"):
        prefixes = pq.read_table(file)["prefix"].to_pylist()
        assert prefixes == sorted(set(prefixes))
    spans_by_key = {
        row.key: list(map(tuple, row.spans))
        for row in find_repeated_spans(keyed_df, index).collect()
    }
    assert [spans_by_key.get(key, []) for key in range(len(texts))] == brute_force(
        texts
    )
    assert not spark.catalog.listTables(pattern="suffix_level*")
    with pytest.raises(ValueError, match="200 bytes"):
        SuffixIndex(spark, str(tmp_path), length=100)


def test_incremental_batch_does_not_reprocess_earlier_matches(spark, tmp_path):
    rng = random.Random(60)
    duplicate_text = random_text(rng, 100)
    repetitive_texts = make_repetitive_texts(6)
    texts = [
        duplicate_text,
        duplicate_text,
        *rng.sample(repetitive_texts, len(repetitive_texts)),
    ]
    keyed_df = Corpus(documents(spark, texts)).texts
    index = SuffixIndex(spark, str(tmp_path))
    index.add(keyed_df.filter("key < 40"))
    since_batch = index.batches
    index.add(keyed_df.filter("key >= 40"))
    new_spans = {
        row.key: list(map(tuple, row.spans))
        for row in find_repeated_spans(keyed_df, index, since_batch).collect()
    }
    previous_spans = dict(enumerate(brute_force(texts[:40])))
    combined_spans = (
        new_spans.get(key, []) + previous_spans.get(key, [])
        for key in range(len(texts))
    )
    assert [
        positions_to_spans(pos for span in spans for pos in range(*span))
        for spans in combined_spans
    ] == brute_force(texts)
    assert previous_spans[0] and 0 not in new_spans and min(new_spans) < 40


def test_merge_scan_avoids_shuffle_and_sort_and_failed_batch_can_be_retried(
    spark, tmp_path, monkeypatch
):
    texts = make_repetitive_texts(5)
    keyed_df = Corpus(documents(spark, texts)).texts
    index = SuffixIndex(spark, str(tmp_path))
    index.add(keyed_df.filter("key < 40"))

    def raise_with_plan(old, new):
        raise RuntimeError(
            suffix_index._merge_scan(new, old)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="SortMergeJoin"
    ) as exc_info:
        patch.setattr(suffix_index, "_merged", raise_with_plan)
        index.add(keyed_df.filter("key >= 40"))
    assert "Exchange" not in str(exc_info.value) and "Sort [" not in str(exc_info.value)
    index.add(keyed_df.filter("key >= 40"))
    spans_by_key = {
        row.key: list(map(tuple, row.spans))
        for row in find_repeated_spans(keyed_df, index).collect()
    }
    assert [spans_by_key.get(key, []) for key in range(len(texts))] == brute_force(
        texts
    )


def test_repeated_bytes_report_matches_brute_force_on_sample_data(spark, data_root):
    texts = read_sample_texts(data_root / "sf0.01")
    expected = []
    for text, spans in zip(texts, brute_force(texts)):
        kept_bytes = bytearray(text.encode())
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        n_bytes = len(text.encode())
        expected.append(
            (
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    report_df = repeated_bytes(spark, str(data_root / "sf0.01"))
    assert (
        collect_by_doc_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
