"""Byte-level BPE encoding and decoding of a text column, using the vocabulary in a ``tokenizers`` JSON file.

Each word starts as a doubly linked list of bytes. A priority queue holds the merge ranks of adjacent symbols. Merges
are applied lowest rank first, skipping entries made stale by earlier merges, so a word of n bytes takes O(n log n)
time. Decoding concatenates vocabulary entries. Both are narrow transformations and need no shuffle.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from tunelake.llm.tasks import (
    to_utf8_bytes,
    broadcast_worker_resource,
    with_computed_columns,
)
from tunelake.llm.words import to_list_array, lengths_to_offsets

# Pre-tokenization pattern that byte-level tokenizers use to split text into words. Merges never cross word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for each worker's token id cache: number of words, and word length in characters.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 40


def encode_texts(
    docs: DataFrame, model: Path, decode_into: str | None = None
) -> DataFrame:
    """Encode the full ``text`` as ``token_ids``. Special tokens in the text map to their ids; none are inserted.

    ``decode_into`` names an extra column for the decoded ids, avoiding the separate workers `decode_tokens` needs.

    Null or empty text yields no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded independently, so
    duplicate rows, null ids and empty tables pass through. Existing columns with the output names are replaced.
    """
    get_tokenizer = broadcast_worker_resource(
        docs.sparkSession,
        lambda content: (Encoder(content), _load_vocabulary(content)),
        _validate_tokenizer(model),
    )

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder, vocab = get_tokenizer()
        rows = [
            encoder.encode(text.decode(errors="replace"))
            for text in to_utf8_bytes(batch["text"])
        ]
        ids = to_list_array(
            np.frombuffer(b"".join(rows), dtype=np.int32),
            lengths_to_offsets([len(row) // 4 for row in rows]),
        )
        return [ids, _concat_tokens(vocab, ids)] if decode_into else [ids]

    return with_computed_columns(
        docs,
        "token_ids array<int>" + (f", {decode_into} string" if decode_into else ""),
        encode_batch,
    )


def decode_tokens(
    df: DataFrame, model: Path, output_column: str = "decoded"
) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into ``output_column``, replacing that column if it exists.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_vocab = broadcast_worker_resource(
        df.sparkSession, _load_vocabulary, _validate_tokenizer(model)
    )
    return with_computed_columns(
        df,
        f"{output_column} string",
        lambda batch: [_concat_tokens(get_vocab(), batch["token_ids"])],
    )


def _concat_tokens(vocab: pa.Array, token_ids: pa.ListArray) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    tokens = vocab.take(np.where((ids >= 0) & (ids < len(vocab)), ids, len(vocab) - 1))
    joined = pc.binary_join(
        to_list_array(
            tokens,
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
        ),
        b"",
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


class Encoder(dict[str, bytes]):
    """BPE encoder that caches each word's token ids as packed 32-bit integers, computed on first lookup."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        config = json.loads(model)
        vocab = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._byte_ids = [vocab[char] for char in _bytes_to_unicode()]
        self._special = {
            token["content"]: array("i", [token["id"]]).tobytes()
            for token in config["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._word_pattern = regex.compile(WORD_PATTERN)
        self._library_splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(WORD_PATTERN), "isolated"
        )

    def encode(self, text: str) -> bytes:
        return b"".join(
            (
                self._special[part]
                if index % 2
                else b"".join(map(self.__getitem__, self._words(part)))
            )
            for index, part in enumerate(self._special_pattern.split(text))
        )

    def _words(self, text: str) -> list[str]:
        """Split text into words, falling back to ``tokenizers`` if it contains unassigned code points.

        Regex engines disagree on whether recently added Unicode characters are letters.
        """
        if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
            return self._word_pattern.findall(text)
        return [word for word, _ in self._library_splitter.pre_tokenize_str(text)]

    def __missing__(self, word: str) -> bytes:
        ids = array(
            "i", self.merge([self._byte_ids[byte] for byte in word.encode()])
        ).tobytes()
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges in rank order, leftmost first on ties. A merged symbol replaces the left symbol of its pair."""
        get_merge, count = self._merges.get, len(symbols)
        queue = [
            (merge, left)
            for left, merge in enumerate(map(get_merge, zip(symbols, symbols[1:])))
            if merge
        ]
        heapify(queue)
        # Index ``count`` (also index -1) is a sentinel for both ends of the list and never merges.
        nodes: list[int | None] = [*symbols, None]
        prev_indices = list(range(-1, count))
        next_indices = list(range(1, count + 1))
        while queue:
            merge, left = heappop(queue)
            right = next_indices[left]
            if get_merge((nodes[left], nodes[right])) is not merge:
                continue
            nodes[left], nodes[right] = merge[1], None
            prev_index = prev_indices[left]
            next_index = next_indices[right]
            next_indices[left], prev_indices[next_index] = next_index, left
            if candidate := get_merge((nodes[prev_index], nodes[left])):
                heappush(queue, (candidate, prev_index))
            if candidate := get_merge((nodes[left], nodes[next_index])):
                heappush(queue, (candidate, left))
        return [symbol for symbol in nodes if symbol is not None]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _load_vocabulary(model: bytes) -> pa.Array:
    """Return the bytes of each token, indexed by id, with a trailing empty entry for unknown ids."""
    config = json.loads(model)
    char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in config["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )


def _validate_tokenizer(model: Path) -> bytes:
    """Return the contents of a tokenizer file, raising ``ValueError`` if it uses unsupported features."""
    content = model.read_bytes()
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_config = config["model"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model_config.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (pre_tokenizer.get("type"), model_config["type"]) != ("ByteLevel", "BPE") or any(
        unsupported_options
    ):
        raise ValueError(f"{model.name} is not a plain byte-level BPE tokenizer")
    return content
