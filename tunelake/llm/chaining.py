"""Collinear chaining of seed matches between two documents, and word-level alignment along a chain.

Positions are word offsets: ``x`` in the document and ``y`` in its source.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Chaining penalty per word skipped in either document. Each matched word scores 1.
GAP_COST = 0.1

# Alignment penalty per edit. Each word scores 1, so the score rises while fewer than one word in five differs.
EDIT_COST = 5

# X-drop threshold: stop extending an alignment once it falls this far below its best score.
MAX_DROP = 40

# Words trimmed from the end of each match before chaining, since matches next to an insertion can overlap by chance.
TRIM_WORDS = 2


class Match(NamedTuple):
    x: int
    y: int
    length: int


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def merge_seed_matches(seeds: Iterable[tuple[int, int, int]]) -> list[Match]:
    """Merge overlapping or adjacent ``(x, y, length)`` seeds on the same diagonal, and sort them by position."""
    runs: list[list[int]] = []
    for diagonal, x, length in sorted((x - y, x, length) for x, y, length in seeds):
        if runs and runs[-1][0] == diagonal and x <= runs[-1][2]:
            runs[-1][2] = max(runs[-1][2], x + length)
        else:
            runs.append([diagonal, x, x + length])
    return sorted(
        Match(x, x - diagonal, max(end - x - TRIM_WORDS, 1))
        for diagonal, x, end in runs
    )


class MaxFenwickTree:
    """Fenwick tree of (score, match index) entries, with O(log n) updates and prefix-maximum queries."""

    def __init__(self, size: int) -> None:
        self._tree = [(float("-inf"), -1)] * (size + 1)

    def store(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def best_of_first(self, count: int) -> tuple[float, int]:
        best = self._tree[0]
        while count:
            best = max(best, self._tree[count])
            count &= count - 1
        return best


def compute_chain_scores(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each of the sorted matches, and its predecessor's index or -1.

    A sweep along x inserts each match into a Fenwick tree once past its end, keyed by its end in y. Gap costs are
    linear, so the stored score can include this match's term of any later gap cost, and one prefix maximum is enough.
    """
    pending = sorted(
        range(len(matches)),
        key=lambda index: matches[index].x + matches[index].length,
        reverse=True,
    )
    y_ends = sorted(match.y + match.length for match in matches)
    tree = MaxFenwickTree(len(matches))
    scores = []
    predecessors = []
    for match in matches:
        while (candidate := matches[pending[-1]]).x + candidate.length <= match.x:
            index = pending.pop()
            adjusted_score = scores[index] + GAP_COST * (
                candidate.x + candidate.y + 2 * candidate.length
            )
            tree.store(
                bisect_left(y_ends, candidate.y + candidate.length),
                (adjusted_score, index),
            )
        adjusted_score, index = tree.best_of_first(bisect_right(y_ends, match.y))
        prefix_score = adjusted_score - GAP_COST * (match.x + match.y)
        scores.append(match.length + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else -1)
    return scores, predecessors


def find_best_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition the sorted matches into collinear chains, highest score first."""
    scores, predecessors = compute_chain_scores(matches)
    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def guaranteed_aligned_words(chain: Sequence[Match]) -> Iterator[int]:
    """Yield the word positions in a chain's matches and in gaps short enough that `align_chain` always bridges them."""
    for match, next_match in zip(chain, [*chain[1:], None]):
        x = match.x + match.length
        y = match.y + match.length
        is_bridged = (
            next_match
            and EDIT_COST * max(next_match.x - x, next_match.y - y) <= MAX_DROP
        )
        yield from range(match.x, next_match.x if is_bridged else x)


def align_chain(
    chain: Sequence[Match], words: Sequence[int], source: Sequence[int]
) -> Iterator[Alignment]:
    """Align the gaps of a chain and extend its ends, splitting it at any gap that cannot be aligned."""
    end_x = end_y = 0
    is_open = False
    for match, next_match in zip(
        chain, [*chain[1:], Match(len(words), len(source), 0)]
    ):
        if not is_open:
            backward_x, backward_y, edits = extend(
                words[end_x : match.x][::-1], source[end_y : match.y][::-1]
            )
            start_x = match.x - backward_x
            start_y = match.y - backward_y
        x = match.x + match.length
        y = match.y + match.length
        forward_x, forward_y, forward_edits = extend(
            words[x : next_match.x],
            source[y : next_match.y],
            to_end=next_match.length > 0,
        )
        end_x = x + forward_x
        end_y = y + forward_y
        edits = edits + forward_edits
        is_open = next_match.length > 0 and (end_x, end_y) == (
            next_match.x,
            next_match.y,
        )
        if not is_open:
            yield Alignment(start_x, end_x, start_y, end_y, edits)


def extend(
    words: Sequence[int], source: Sequence[int], to_end: bool = False
) -> tuple[int, int, int]:
    """Return the lengths and edit distance of the best-aligned prefixes. ``to_end`` prefers an end-to-end alignment."""
    best, best_score = (0, 0, 0), 0.0
    for x, y, edits in _align_prefixes(words, source):
        if to_end and (x, y) == (len(words), len(source)):
            return x, y, edits
        score = (x + y) / 2 - EDIT_COST * edits
        if score > best_score:
            best, best_score = (x, y, edits), score
    return best


def find_covering_passages(
    words: list[int],
    source: list[int],
    target_positions: Sequence[int],
    seed_length: int,
    min_matched: int,
) -> Iterator[Alignment]:
    """Yield passages covering as many sorted ``target_positions`` as possible, trying each maximal match as a start.

    Each passage starts and ends with a seed, has at least ``min_matched`` more words than edits, and has fewer than
    one edit per `EDIT_COST` words.
    """
    matches = _find_maximal_matches(words, source, seed_length)
    ends = {(x + length, y + length) for x, y, length in matches}
    ends_descending = sorted(ends, reverse=True)

    def is_valid_passage(length: int, edits: int) -> bool:
        return length - edits >= min_matched and EDIT_COST * edits < length

    def find_furthest_end(x: int, y: int, position: int) -> int:
        """Return the furthest match end past ``position`` that is close enough to this start's diagonal, or 0."""
        min_x = max(x + min_matched, position + 1)
        min_y = y + min_matched
        for end_x, end_y in ends_descending if min_y <= len(source) else ():
            if end_x < min_x:
                break
            if end_y >= min_y and is_valid_passage(
                max(end_x - x, end_y - y), abs(end_x - x - end_y + y)
            ):
                return end_x
        return 0

    for x, y, _ in matches:
        target_positions = target_positions[bisect_left(target_positions, x) :]
        if not target_positions:
            return
        if furthest_end := find_furthest_end(x, y, target_positions[0]):
            longest, covered_end = None, target_positions[0]
            for dx, dy, edits in _align_prefixes(words[x:], source[y:]):
                if (
                    x + dx > covered_end
                    and (x + dx, y + dy) in ends
                    and is_valid_passage(max(dx, dy), edits)
                ):
                    longest = Alignment(x, x + dx, y, y + dy, edits)
                    covered_end = x + dx
                    if covered_end == furthest_end:
                        break
            if longest:
                yield longest
                target_positions = target_positions[
                    bisect_left(target_positions, covered_end) :
                ]


def _find_maximal_matches(
    words: list[int], source: list[int], min_length: int
) -> list[Match]:
    """Return all maximal exact matches of at least ``min_length`` words, sorted by position."""
    seed_positions: dict[tuple[int, ...], list[int]] = {}
    for y, seed in enumerate(zip(*(source[offset:] for offset in range(min_length)))):
        seed_positions.setdefault(seed, []).append(y)
    matches = []
    for x, seed in enumerate(zip(*(words[offset:] for offset in range(min_length)))):
        for y in seed_positions.get(seed, ()):
            if not x or not y or words[x - 1] != source[y - 1]:
                length = min_length
                max_length = min(len(words) - x, len(source) - y)
                while length < max_length and words[x + length] == source[y + length]:
                    length += 1
                matches.append(Match(x, y, length))
    return matches


def _align_prefixes(
    words: Sequence[int], source: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield both prefix lengths and their edit distance at the end of each exact match, or of both sequences.

    For each successive edit distance, this tracks the furthest-reaching point on each diagonal (Ukkonen, 1985) and
    applies X-drop pruning to diagonals more than `MAX_DROP` below the best score (Zhang et al., 2000).
    """
    length, source_length = len(words), len(source)
    frontier, edits, best_score = {0: 0}, 0, 0.0
    while frontier:
        next_frontier: dict[int, int] = {}
        cost = EDIT_COST * edits
        for diagonal, start in frontier.items():
            x, y = start, start - diagonal
            while x < length and y < source_length and words[x] == source[y]:
                x, y = x + 1, y + 1
            if x > start or (x == length and y == source_length):
                yield x, y, edits
            score = (x + y) / 2 - cost
            if score > best_score:
                best_score = score
            elif score < best_score - MAX_DROP:
                continue
            if x < length:
                if y < source_length and (
                    diagonal not in next_frontier or next_frontier[diagonal] <= x
                ):
                    next_frontier[diagonal] = x + 1
                if (
                    diagonal + 1 not in next_frontier
                    or next_frontier[diagonal + 1] <= x
                ):
                    next_frontier[diagonal + 1] = x + 1
            if y < source_length and (
                diagonal - 1 not in next_frontier or next_frontier[diagonal - 1] < x
            ):
                next_frontier[diagonal - 1] = x
        frontier, edits = next_frontier, edits + 1
