from __future__ import annotations

import hashlib
import random
import sys
from array import array

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    random_text,
    read_sample_texts,
)
from tunelake.llm import token_counts
from tunelake.llm.bpe import Encoder, decode_tokens, encode_texts
from tunelake.llm.queries import token_counts as token_count_report
from tunelake.llm.queries import token_round_trip
from tunelake.llm.token_counts import count_tokens
from tunelake.llm.tokenizer_files import BYTE_BPE, PIECE_BPE, resolve_tokenizer_path

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a<|endoftext|> b <|endoftext|><|endof <s></s><unk>",
    "it's  THEY'RE\n\n 12,5 ▁x ",
    "z" * 50_000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE)))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(resolve_tokenizer_path(BYTE_BPE).read_bytes())


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_BPE))
    )


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.text()
    | st.lists(
        st.sampled_from([*"ae't s\n1é\u00a0", "'ll", "th", "<|endoftext|>"])
    ).map("".join)
)
def test_token_ids_match_reference_tokenizer_for_arbitrary_text(encoder, library, text):
    assert (
        array("i", encoder.encode(text)).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_pre_tokenization_matches_reference_tokenizer_across_unicode(encoder, library):
    code_points = [
        cp
        for cp in range(sys.maxunicode + 1)
        if cp < 0xD800 or 0xE000 <= cp < 0x20000 or not cp % 97
    ]
    for code_point in filter(lambda cp: not 0xD800 <= cp < 0xE000, code_points):
        text = "a{0}a 1{0}1 !{0}! {0} {0}{0}a{0}'s".format(chr(code_point))
        expected = [
            text[start:end]
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert encoder._words(text) == expected, hex(code_point)


def test_encoding_matches_reference_tokenizer_and_round_trips(spark, library):
    model_path = resolve_tokenizer_path(BYTE_BPE)
    texts = [*TEXTS, random_text(random.Random(1), 200_000)]
    result_df = decode_tokens(
        encode_texts(documents(spark, texts), model_path), model_path
    )
    expected = [
        (library.encode(text or "", add_special_tokens=False).ids, text or "")
        for text in texts
    ]
    assert collect_by_doc_id(result_df, "token_ids", "decoded") == expected


def test_decoding_matches_reference_tokenizer_for_arbitrary_ids(spark, library):
    rng = random.Random(2)
    sequences = [
        [rng.randrange(rng.choice([256, 52_000])) for _ in range(30)]
        for _ in range(100)
    ]
    df = spark.createDataFrame(
        list(enumerate([*sequences, None, [None, -5, 64]])),
        "doc_id int, token_ids array<int>",
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "a",
    ]
    assert (
        collect_by_doc_id(
            decode_tokens(df, resolve_tokenizer_path(BYTE_BPE)), "decoded"
        )
        == expected
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(
            documents(spark, ["a"]), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_cache_appends_only_distinct_misses_and_isolates_tokenizers(
    spark, tmp_path, monkeypatch, library, pieces
):
    def get_counts_and_cache_size(texts, model=PIECE_BPE, **options):
        counts_df = count_tokens(
            documents(spark, texts),
            resolve_tokenizer_path(model),
            str(tmp_path),
            **options,
        )
        return (
            collect_by_doc_id(counts_df, "n_tokens"),
            spark.read.parquet(str(tmp_path)).count(),
        )

    n_distinct = len(TEXTS) - 1
    expected = [len(pieces.encode(text or "")) for text in TEXTS]
    assert get_counts_and_cache_size(TEXTS * 3) == (expected * 3, n_distinct)
    assert get_counts_and_cache_size([*TEXTS, "new", "new"]) == (
        [*expected, 1, 1],
        n_distinct + 1,
    )
    expected_byte_bpe = [
        len(library.encode(text or "", add_special_tokens=False)) for text in TEXTS
    ]
    assert get_counts_and_cache_size(TEXTS, BYTE_BPE) == (
        expected_byte_bpe,
        2 * n_distinct + 1,
    )
    monkeypatch.delattr(token_counts, "_encoded")
    assert get_counts_and_cache_size(["  new "], normalise=trim) == (
        [1],
        2 * n_distinct + 1,
    )


def test_reports_match_reference_tokenizers_on_sample_data(
    spark, data_root, library, pieces
):
    data_dir = str(data_root / "sf0.01")
    texts = read_sample_texts(data_root / "sf0.01")
    expected_counts = [
        (len(text.encode()), len(ids), len(ids) > 4096)
        for text, ids in zip(texts, pieces.encode(texts))
    ]
    assert (
        collect_by_doc_id(
            token_count_report(spark, data_dir), "n_bytes", "n_tokens", "over_limit"
        )
        == expected_counts
    )

    def build_expected_row(ids):
        parts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    expected = [
        build_expected_row(library.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert (
        collect_by_doc_id(
            token_round_trip(spark, data_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
