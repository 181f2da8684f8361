"""Vectorized tokenization, n-gram hashing and minimizers for a batch of texts.

Rows are concatenated into one flat array; ``offsets`` holds the start of each row and the end of the last one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tunelake.llm.tasks import to_utf8_bytes

WHITESPACE = b" \t\n\v\f\r"

# Maps each byte value to a character class. A word is a maximal run of bytes in the same nonzero class.
NON_WHITESPACE_TABLE = bytes(value not in WHITESPACE for value in range(256))

# The odd multipliers of the SplitMix64 generator.
GOLDEN, _STIR_A, _STIR_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64
)

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
_WINDOWS_PER_CHUNK = 1 << 15


class Words(NamedTuple):
    """Tokenized texts: each word's byte range in the concatenated ``data``, and the word offsets of each text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, num_tail_chunks)
        byte_offsets = (concat_ranges(num_tail_chunks) + 1) * 8
        tail_chunks = (
            chunks[self.starts[word_idx] + byte_offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(tail_chunks + byte_offsets.view(np.uint64) * GOLDEN)
        )
        return mix64(hashes)


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows in a ``row`` that share a minimizer (``anchor``). Positions index the flat array."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values in double precision. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=np.float64
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and their offsets."""
    rows = to_utf8_bytes(texts)
    return b"".join(rows), lengths_to_offsets([len(row) for row in rows])


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """View the eight bytes starting at each position as a little-endian integer, zero-padded at the end."""
    return np.ndarray(len(data), dtype="<u8", buffer=data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit values."""
    values = (values ^ values >> 30) * _STIR_A
    values = (values ^ values >> 27) * _STIR_B
    return values ^ values >> 31


def split_words(
    texts: pa.Array, class_table: bytes = NON_WHITESPACE_TABLE, lower: bool = True
) -> Words:
    """Tokenize each text. By default, split on ASCII whitespace and lowercase A-Z."""
    data, offsets = concat_texts(texts)
    byte_classes = np.frombuffer(data.translate(class_table), dtype=np.uint8)
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    in_word = byte_classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(
        data.lower() if lower else data, starts, ends, np.searchsorted(starts, offsets)
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` values starting at each position, zero-padded at the end."""
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    ngrams = hashes.copy()
    for offset in range(1, size):
        ngrams *= GOLDEN
        ngrams += padded[offset : offset + len(hashes)]
    return mix64(ngrams)


def minimizer_runs(
    values: np.ndarray, offsets: np.ndarray, window_size: int, num_candidates: int
) -> MinimizerRuns:
    """Group the sliding windows of each row into runs that share a minimizer.

    A window's minimizer is the position with the smallest hash among its first ``num_candidates``, with ties going
    to the leftmost. It depends only on the window's content, so identical windows select the same relative position,
    while only about two in ``num_candidates`` positions are ever selected.
    """
    num_windows = max(int(offsets[-1]) - window_size + 1, 0)
    minimizers = np.empty(num_windows, dtype=np.uint32)
    for start in range(0, num_windows, _WINDOWS_PER_CHUNK):
        stop = min(start + _WINDOWS_PER_CHUNK, num_windows) + num_candidates - 1
        minima = values[start:stop] * GOLDEN & ~_PREFIX_MASKS[4] | np.arange(
            start, stop, dtype=np.uint64
        )
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        minimizers[start : start + len(minima)] = minima.astype(np.uint32)

    is_boundary = np.ones(num_windows + 1, dtype=bool)
    np.not_equal(minimizers[1:], minimizers[:-1], out=is_boundary[1:-1])
    is_boundary[
        np.concatenate([offsets, offsets - window_size + 1]).clip(0, num_windows)
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    run_starts = boundaries[:-1]
    row = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = run_starts + window_size <= offsets[row + 1]
    return MinimizerRuns(
        row[in_bounds],
        run_starts[in_bounds],
        np.diff(boundaries)[in_bounds],
        minimizers[run_starts[in_bounds]].astype(np.int64),
    )
