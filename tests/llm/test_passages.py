from __future__ import annotations

import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count_if, lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_by_doc_id,
    random_text,
    read_sample_texts,
)
from tunelake.llm.chaining import (
    GAP_COST,
    Match,
    align_chain,
    find_best_chains,
    compute_chain_scores,
    find_covering_passages,
    extend,
)
from tunelake.llm.passages import find_passages, remove_passages
from tunelake.llm.queries import copied_passages
from tunelake.llm.seed_pairs import shared_windows
from tunelake.llm.window_search import MatchBounds, assign_tiles
from tunelake.session import overridden


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def changed(text, positions, prefix="new"):
    return " ".join(
        f"{prefix}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


@pytest.mark.parametrize("seed", range(5))
def test_fenwick_chaining_matches_quadratic_recurrence(seed):
    rng = random.Random(seed)
    matches = sorted(
        Match(rng.randrange(400), rng.randrange(400), rng.randrange(1, 30))
        for _ in range(150)
    )
    expected = []
    for match in matches:
        predecessor_scores = [
            score - GAP_COST * (match.x - x + match.y - y - 2 * length)
            for score, (x, y, length) in zip(expected, matches)
            if x + length <= match.x and y + length <= match.y
        ]
        expected.append(match.length + max([0, *predecessor_scores]))
    assert compute_chain_scores(matches)[0] == pytest.approx(expected)
    assert (
        sorted(match for chain in find_best_chains(matches) for match in chain)
        == matches
    )


@pytest.mark.parametrize("seed", range(20))
def test_gap_alignment_matches_edit_distance(seed):
    rng = random.Random(seed)
    source = random_text(rng, 60, vocabulary=8)
    words = apply_random_edits(rng, source, seed % 7).split()
    assert extend(words, source.split(), to_end=True) == (
        len(words),
        60,
        edit_distance(words, source.split()),
    )


def test_unrelated_text_in_gap_splits_chain():
    words = [*range(50), *range(200, 230), *range(50, 100)]
    source = [*range(50), *range(300, 320), *range(50, 100)]
    actual = list(align_chain([Match(10, 10, 20), Match(90, 80, 20)], words, source))
    assert actual == [(0, 50, 0, 50, 0), (80, 130, 70, 120, 0)]


def test_finds_edited_passages_with_exact_edit_counts_and_no_false_positives(spark):
    rng = random.Random(1)
    passages = [random_text(rng, rng.randrange(70, 900)) for _ in range(60)]
    texts = [
        f"{random_text(rng, 100)} {passage} {random_text(rng, 50)}"
        for passage in passages
    ]
    texts += [
        f"{random_text(rng, 30)} {apply_random_edits(rng, text, len(text.split()) // 14)} {random_text(rng, 90)}"
        for text in passages
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *(f"{random_text(rng, 200)} {passage[:150]}" for passage in passages),
    ]
    actual = collect_by_doc_id(find_passages(documents(spark, texts)), "passages")
    assert not any(actual[:60]) and not any(actual[120:])
    assert sum(map(bool, actual[60:120])) >= 59
    n_covered = sum(
        len({pos for start, end, *_ in row for pos in range(start, end)})
        for row in actual[60:120]
    )
    assert 0.97 <= n_covered / sum(len(passage.split()) for passage in passages) <= 1.01
    for doc_id in range(60, 70):
        for start, end, source_id, source_start, source_end, edits in actual[doc_id]:
            pair = (
                texts[doc_id].split()[start:end],
                texts[source_id].split()[source_start:source_end],
            )
            assert (source_id, edits) == (doc_id - 60, edit_distance(*pair))


def test_removes_exact_fifty_word_copies_when_earlier_texts_quote_every_fragment(spark):
    rng = random.Random(2)
    passage = random_text(rng, 50).split()
    quotes = [
        f"{random_text(rng, 30)} {' '.join(passage[i : i + 20])} {random_text(rng, 30)}"
        for i in range(0, 35, 5)
    ]
    texts = [
        *quotes,
        *(f"Start{i}\n{' '.join(passage).upper()}  end{i}" for i in range(200)),
    ]
    deduplicated = collect_by_doc_id(remove_passages(documents(spark, texts)), "text")
    assert deduplicated == [
        *texts[: len(quotes) + 1],
        *(f"Start{i}\nend{i}" for i in range(1, 200)),
    ]


def test_removes_edited_copies_when_earlier_texts_contain_every_phrase(
    spark, monkeypatch
):
    monkeypatch.setattr("tunelake.llm.window_search.TILE_WINDOWS", 8)
    rng, distractors = random.Random(5), []
    originals = [random_text(rng, size) for size in [50] * 9 + [400]]
    for words in map(str.split, originals):
        quotes = [" ".join(words[i : i + 20]) for i in range(0, len(words) - 15, 5)]
        distractors += [
            f"{random_text(rng, 30)} {quote} {random_text(rng, 30)}" for quote in quotes
        ]
        distractors += [
            f"{' '.join(words[:12])} {random_text(rng, 26)} {' '.join(words[38:50])}"
            for _ in range(20)
        ]
    copies = [changed(text, range(24, len(text.split()) - 5, 30)) for text in originals]
    actual = collect_by_doc_id(
        remove_passages(documents(spark, [*distractors, *originals, *copies])),
        "text",
        "passages",
    )
    assert actual[:-10] == [(text, []) for text in [*distractors, *originals]]
    assert sum(len(text.split()) for text, _ in actual[-10:]) == 0
    for source_id, (size, edits) in enumerate(
        [(50, 1)] * 9 + [(400, 13)], len(distractors)
    ):
        assert actual[source_id + 10][1] == [(0, size, source_id, 0, size, edits)]


@pytest.mark.parametrize(("asking", "answering"), [(20, 30_000), (30_000, 20)])
def test_tiling_does_not_replicate_large_side_of_hot_key(spark, asking, answering):
    key = col("id")
    words = col("id").cast("string").cast("binary")
    constant_columns = {
        "pair": 1,
        "start": 0,
        "n_asking": asking,
        "n_answering": answering,
    }
    windows = spark.range(asking + answering).withColumns(
        {
            "key": key,
            "asks": key >= answering,
            "answers": key < answering,
            "words": words,
            "is_open": words,
        }
        | {name: lit(value) for name, value in constant_columns.items()}
    )
    side_counts = count_if("answers"), count_if(~col("answers"))
    tile_sizes = [
        tile[2:]
        for tile in assign_tiles(windows)
        .groupBy("row", "column")
        .agg(*side_counts)
        .collect()
    ]
    assert (
        sum(n_sources * n_queries for n_sources, n_queries in tile_sizes)
        == asking * answering
    )
    assert sum(map(sum, tile_sizes)) < 1.01 * (asking + answering)
    assert max(map(sum, tile_sizes)) < 0.3 * (asking + answering)


def find_shared_windows(spark, texts, covered_spans=()):
    keyed_docs = documents(spark, texts).select(col("doc_id").alias("key"), "text")
    spans = spark.createDataFrame(
        list(covered_spans), "key bigint, spans array<struct<start: int, end: int>>"
    )
    return shared_windows(keyed_docs, spans, seed_words=5, min_words=40, reach=131)


def make_text_per_seed(phrase):
    """Return one text per five-word seed of a repeated phrase, so each seed first occurs in a different document."""
    words = phrase.split()
    return [" ".join((words * 5)[i : i + 5]) for i in range(len(words))]


@pytest.mark.parametrize("phrase", ["tick tock ", "one two three "])
def test_repeated_phrase_has_bounded_window_count_when_seeds_first_occur_in_different_documents(
    spark, phrase
):
    texts = [*make_text_per_seed(phrase), phrase * 200, phrase * 200]
    size = 200 * len(phrase.split())
    windows = (
        find_shared_windows(spark, texts)
        .where("asks")
        .select("pair", "start", "length")
        .toPandas()
    )
    assert len(windows) < 2 * size
    assert windows["pair"].nunique() == len(phrase.split()) ** 2
    assert {
        pos
        for _, start, length in windows.to_numpy()
        for pos in range(start, start + length)
    } == set(range(size))


def test_finds_full_passage_when_all_seeds_are_in_repeated_phrases(spark):
    rng, distractors, originals, copies = random.Random(9), [], [], []
    for offset in range(1, 33):
        prefix = f"{random_text(rng, 2)} "
        suffix = f"{random_text(rng, 3)} "
        passage = f"{prefix * 10}{random_text(rng, 19)} {suffix * 7}"
        distractors += [*make_text_per_seed(prefix), *make_text_per_seed(suffix)]
        originals.append(passage)
        copies.append(
            f"{random_text(rng, offset)} {changed(passage, (20, 25, 30, 35, 38))}"
        )
    actual = collect_by_doc_id(
        find_passages(documents(spark, [*distractors, *originals, *copies])), "passages"
    )
    assert not any(actual[:-32])
    assert actual[-32:] == [
        [(offset, offset + 60, len(distractors) + offset - 1, 0, 60, 5)]
        for offset in range(1, 33)
    ]


def test_query_and_source_windows_are_independent_of_batch_size(spark, monkeypatch):
    texts = [random_text(random.Random(10), 100)] * 30
    covered_spans = [(key, [(0, 100)]) for key in range(1, 30) if key not in (7, 20)]
    expected = sorted(find_shared_windows(spark, texts, covered_spans).collect())
    monkeypatch.setattr("tunelake.llm.seed_pairs.WINDOWS_PER_STEP", 4)
    windows = sorted(find_shared_windows(spark, texts, covered_spans).collect())
    assert windows == expected
    assert {window.key for window in windows if window.asks} == {7, 20}
    assert {window.key for window in windows if window.answers} == set(range(20))
    query_counts, source_counts = (
        Counter(window.pair for window in windows if window[side])
        for side in ("asks", "answers")
    )
    assert all(
        window[1:3] == (query_counts[window.pair], source_counts[window.pair])
        for window in windows
    )


@pytest.mark.parametrize("files", [1, 3])
def test_output_file_count_depends_on_corpus_size_not_partition_count(
    spark, monkeypatch, tmp_path, files
):
    rng = random.Random(8)
    originals = [random_text(rng, 60) for _ in range(60)]
    texts = [*originals, *(changed(text, range(6, 55, 7)) for text in originals)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    if files > 1:
        monkeypatch.setattr(
            "tunelake.llm.corpus.FILE_TEXT_BYTES", sum(map(len, texts)) // files + 1
        )
    original_write = DataFrameWriter.parquet
    file_counts = []

    def write_and_count_files(writer, path):
        original_write(writer, path)
        file_counts.append(len(list(Path(path.removeprefix("file:")).glob("part-*"))))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_files)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        copied_passages(spark, str(tmp_path)).write.parquet(str(tmp_path / "report"))
    assert max(file_counts) == files
    report = collect_by_doc_id(
        spark.read.parquet(str(tmp_path / "report")),
        "n_removed_words",
        "source_doc_ids",
    )
    assert report == [(0, [])] * 60 + [(60, [source_id]) for source_id in range(60)]


def coverable_positions(words, source):
    bounds = MatchBounds(
        [np.array(side, dtype=np.uint32).tobytes() for side in (source, words)], 5, 40
    )
    candidates = bounds.hopeful(
        np.array([1]), np.array([[0]]), np.array([0]), bounds.is_word
    )
    return {pos for *_, mask in candidates for pos in np.flatnonzero(mask).tolist()}


def test_match_bounds_keep_aligned_positions_and_prune_unalignable_gap():
    rng, n_aligned = random.Random(7), 0

    def random_hashes(count):
        return [rng.getrandbits(32) for _ in range(count)]

    for _ in range(500):
        source = random_hashes(rng.randrange(85, 300))
        words = source.copy()
        for pos in rng.sample(range(len(source) - 40), 4):
            words[pos : pos + rng.randrange(12)] = random_hashes(rng.randrange(12))
        passages = list(find_covering_passages(words, source, range(len(words)), 5, 40))
        assert {
            pos for start, end, *_ in passages for pos in range(start, end)
        } <= coverable_positions(words, source)
        n_aligned += bool(passages)
    assert n_aligned > 300

    prefix = random_hashes(100)
    suffix = random_hashes(10)
    assert coverable_positions(
        prefix + random_hashes(20) + suffix, prefix + random_hashes(20) + suffix
    ) == set(range(100))


def brute_force_passage_positions(words, source):
    """Return the word positions covered by a passage, checking every pair of seeds.

    A seed-to-seed span qualifies if its length minus its edit distance is at least 40 and its edit rate is below 20%.
    """
    starts = product(range(len(words) - 4), range(len(source) - 4))
    seeds = [(x, y) for x, y in starts if words[x : x + 5] == source[y : y + 5]]
    covered = set()
    for (x, y), (last_x, last_y) in product(seeds, seeds[::-1]):
        length = max(last_x - x, last_y - y) + 5
        if length >= 40 and not covered.issuperset(range(x, last_x + 5)):
            edits = edit_distance(words[x : last_x + 5], source[y : last_y + 5])
            if length - edits >= 40 and 5 * edits < length:
                covered.update(range(x, last_x + 5))
    return covered


def test_short_heavily_edited_passages_cover_all_brute_force_positions(spark):
    rng, texts = random.Random(6), []
    for i in range(300):
        size = rng.randrange(50, 81)
        step = rng.randrange(6, 11)
        passage = random_text(rng, size)
        copy = (
            apply_random_edits(rng, passage, size // step)
            if i % 2
            else changed(passage, range(step - 1, size, step))
        )
        texts += [
            f"{random_text(rng, 15)} {text} {random_text(rng, 15)}"
            for text in (passage, copy)
        ]
    expected = [
        brute_force_passage_positions(copy.split(), source.split())
        for source, copy in zip(texts[::2], texts[1::2])
    ]
    actual = collect_by_doc_id(find_passages(documents(spark, texts)), "passages")
    covered = [
        {pos for start, end, *_ in row for pos in range(start, end)}
        for row in actual[1::2]
    ]
    n_fully_covered = sum(
        required <= detected
        for required, detected in zip(expected, covered)
        if required
    )
    n_expected = sum(map(bool, expected))
    assert n_fully_covered == n_expected > 250
    assert not any(actual[::2])
    for text, passages in zip(texts, actual):
        for start, end, source_id, source_start, source_end, edits in passages:
            pair = (
                text.split()[start:end],
                texts[source_id].split()[source_start:source_end],
            )
            assert edits == edit_distance(*pair) <= max(map(len, pair)) - 40


def test_removes_edited_paragraph_moved_between_two_copied_paragraphs(spark):
    rng, texts = random.Random(4), []
    for _ in range(10):
        first = random_text(rng, 300)
        second = random_text(rng, 300)
        moved = random_text(rng, 100)
        texts += [
            f"{first} {second} {moved}",
            f"{first} {changed(moved, range(12, 100, 25))} {second}",
        ]
    deduplicated = collect_by_doc_id(remove_passages(documents(spark, texts)), "text")
    assert deduplicated[::2] == texts[::2]
    assert [len(text.split()) for text in deduplicated[1::2]] == [0] * 10


def test_fully_removes_copies_of_long_and_periodic_texts(spark):
    long_text = random_text(random.Random(3), 100_000)
    texts = [long_text, "ha " * 2000, None]
    assert collect_by_doc_id(remove_passages(documents(spark, texts * 2)), "text") == [
        *texts,
        "",
        "",
        None,
    ]


def test_report_on_sample_is_bounded_by_exact_ngram_matches(spark, data_root):
    def flag_earlier_overlap(size):
        first_doc_by_ngram = {}
        for doc_id, text in enumerate(read_sample_texts(data_root / "sf0.01")):
            words = text.encode().lower().split()
            first_doc_ids = [
                first_doc_by_ngram.setdefault(tuple(words[i : i + size]), doc_id)
                for i in range(len(words) - size + 1)
            ]
            yield min(first_doc_ids, default=doc_id) < doc_id

    columns = ("n_removed_words", "source_doc_ids", "shares_passage")
    removed_counts, source_ids, shares_passage = zip(
        *collect_by_doc_id(copied_passages(spark, str(data_root / "sf0.01")), *columns)
    )
    all_source_ids = set().union(*source_ids)
    assert list(shares_passage) == [
        n_removed > 0 or doc_id in all_source_ids
        for doc_id, n_removed in enumerate(removed_counts)
    ]
    assert all(
        lower <= bool(n_removed) <= upper
        for lower, n_removed, upper in zip(
            flag_earlier_overlap(50), removed_counts, flag_earlier_overlap(10)
        )
    )
    assert 50 < sum(map(bool, removed_counts)) < 500
