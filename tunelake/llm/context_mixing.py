"""Vectorised logistic context mixing (Mahoney, 2005).

An *event* packs a byte and the five preceding it into a 64-bit integer, with the newest byte most significant. That
byte's eight bits are predicted one at a time. Each context hashes to a slot of counts, which gives the log odds of
the bit. A mixer computes their weighted sum, with a gate selecting the weights by the confidence of the longer
contexts. An adaptive probability map then calibrates the sum against observed outcomes.

Each slot covers one nibble, so a single lookup fetches four predictions. They are stored as log odds of the observed
bits, so the loss of a mixed value s is simply log(1 + exp(-s)).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from tunelake.llm.words import GOLDEN

# Context lengths in bytes. One additional context uses only the preceding bytes that belong to the current word.
ORDERS = (1, 2, 3, 4, 5)
NUM_INPUTS = len(ORDERS) + 1
MAX_ORDER = max(ORDERS)

# Number of confidence levels for a slot. Each level corresponds to four times the count of the previous one.
CONFIDENCE_LEVELS = 7
NUM_GATES = 2 * CONFIDENCE_LEVELS**2

# Log odds are quantised in steps of 1/8 and stored as integers from -127 to 127.
QUANTISATION_STEP = 1 / 8
QUANTISATION_LEVELS = 255

_COUNT_PRIOR = 0.25
_WEIGHT_PRIOR = 200.0
_MAP_PRIOR = 100.0
_EVENTS_PER_STEP = 1 << 17


def compute_cell_indices(events: np.ndarray, table_bits: int) -> np.ndarray:
    """Return the count table index of each nibble in each context, with shape (inputs, nibbles, events)."""
    history = events << 8
    current_byte = (events >> 56).astype(np.uint32)
    word_length = np.zeros(len(events), dtype=np.uint8)
    in_word = np.ones(len(events), dtype=bool)
    for prev_byte in events.view(np.uint8).reshape(-1, 8).T[-2::-1][:MAX_ORDER]:
        in_word &= prev_byte > ord(" ")
        word_length += in_word
    contexts = [
        *(history >> (64 - 8 * order) for order in ORDERS),
        history >> 8 >> (56 - 8 * word_length),
    ]
    cells = np.empty((NUM_INPUTS, 2, len(events)), dtype=np.uint32)
    high_nibble = current_byte >> 4
    low_nibble = current_byte & 15
    high_nibble_hash = (high_nibble + 1) * np.uint32(GOLDEN >> 32)
    for index, context in enumerate(contexts):
        context_hash = (
            (context * np.uint64(NUM_INPUTS) + np.uint64(index + 1)) * GOLDEN >> 32
        ).astype(np.uint32)
        cells[index, 0] = context_hash >> (32 - table_bits) << 4 | high_nibble
        cells[index, 1] = (context_hash ^ high_nibble_hash) >> (
            32 - table_bits
        ) << 4 | low_nibble
    return cells


def count_events(
    counts: np.ndarray, events: np.ndarray, frequencies: np.ndarray
) -> None:
    """Add distinct events, weighted by ``frequencies``, to a table with sixteen counts per slot."""
    for start in range(0, len(events), _EVENTS_PER_STEP):
        chunk = slice(start, start + _EVENTS_PER_STEP)
        for cells in compute_cell_indices(
            events[chunk], len(counts).bit_length() - 5
        ).reshape(2 * NUM_INPUTS, -1):
            np.add.at(counts, cells, frequencies[chunk])


class Predictors(NamedTuple):
    """The log odds of each cell's four bits, packed into four bytes, and the confidence level of each slot."""

    log_odds: np.ndarray
    degrees: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray, leave_out: int = 0) -> Predictors:
        """Build predictors from a count table. ``leave_out=1`` gives leave-one-out predictions for counted events."""
        slots = counts.reshape(-1, 16)
        log_odds = np.empty((len(slots), 16, 4), dtype=np.int8)
        branch_counts = slots.astype(np.float32)
        for bit in (3, 2, 1, 0):
            sibling_counts = branch_counts.reshape(len(slots), -1, 2)[
                :, :, ::-1
            ].reshape(branch_counts.shape)
            odds = (np.maximum(branch_counts - leave_out, 0) + _COUNT_PRIOR) / (
                sibling_counts + _COUNT_PRIOR
            )
            log_odds[:, :, bit] = _quantise_log_odds(np.log(odds)).repeat(
                8 >> bit, axis=1
            )
            branch_counts = branch_counts[:, ::2] + branch_counts[:, 1::2]
        slot_totals = np.maximum(branch_counts.ravel() - leave_out, 0)
        confidence = (
            np.ceil(np.log2(slot_totals + 1) / 2)
            .clip(max=CONFIDENCE_LEVELS - 1)
            .astype(np.uint8)
        )
        return cls(log_odds.view(np.uint32).ravel(), confidence)

    def by_gate(
        self, events: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Group nibbles by gate, yielding the gate, the event indices and each input's log odds for their bits."""
        for start in range(0, len(events), _EVENTS_PER_STEP):
            cells = compute_cell_indices(
                events[start : start + _EVENTS_PER_STEP],
                len(self.degrees).bit_length() - 1,
            )
            for nibble in (0, 1):
                max_order_confidence, word_confidence = self.degrees.take(
                    cells[-2:, nibble] >> 4
                )
                gates = (
                    max_order_confidence * CONFIDENCE_LEVELS + word_confidence
                ) * 2 + nibble
                order = np.argsort(gates, kind="stable")
                sizes = np.bincount(gates)
                packed = self.log_odds.take(cells[:, nibble]).take(order, axis=1)
                ends = np.cumsum(sizes)
                for gate in np.flatnonzero(sizes):
                    group = slice(ends[gate] - sizes[gate], ends[gate])
                    yield gate, start + order[group], packed[:, group].view(
                        np.int8
                    ) * np.float32(QUANTISATION_STEP)


def _quantise_log_odds(log_odds: np.ndarray) -> np.ndarray:
    return np.rint(log_odds / QUANTISATION_STEP).clip(-127, 127).astype(np.int8)


def _levels(logits: np.ndarray) -> np.ndarray:
    return _quantise_log_odds(logits).astype(np.intp) + QUANTISATION_LEVELS // 2


@dataclass
class Mixer:
    """Per-gate weights, their precision matrices (``firmness``), and outcome counts for each quantised logit."""

    weights: np.ndarray = field(
        default_factory=lambda: np.full((NUM_GATES, NUM_INPUTS), 1 / NUM_INPUTS)
    )
    firmness: np.ndarray = field(
        default_factory=lambda: np.tile(
            _WEIGHT_PRIOR * np.eye(NUM_INPUTS), (NUM_GATES, 1, 1)
        )
    )
    outcomes: np.ndarray = field(
        default_factory=lambda: np.zeros((NUM_GATES, QUANTISATION_LEVELS))
    )

    def learn(
        self, predictors: Predictors, events: np.ndarray, frequencies: np.ndarray
    ) -> None:
        """Train on distinct events weighted by ``frequencies``, taking an online Newton step after each group."""
        for gate, event_indices, inputs in predictors.by_gate(events):
            logits = self.weights[gate].astype(np.float32) @ inputs
            error = 1 / (1 + np.exp(logits.clip(max=30)))
            sample_weights = frequencies[event_indices].astype(np.float32).repeat(4)
            self.firmness[gate] += (
                inputs * (sample_weights * error * (1 - error))
            ) @ inputs.T
            step = np.linalg.solve(
                self.firmness[gate], inputs @ (sample_weights * error)
            )
            self.weights[gate] += step / max(1.0, 4 * np.abs(step).max())
            self.outcomes[gate] += np.bincount(
                _levels(logits), sample_weights, QUANTISATION_LEVELS
            )

    def summands(self) -> np.ndarray:
        """Return statistics to sum across mixers, from which `of_sums` builds their precision-weighted average."""
        return np.concatenate(
            [self.firmness @ self.weights[:, :, None], self.firmness, self.outcomes],
            axis=None,
        )

    @classmethod
    def of_sums(cls, sums: np.ndarray) -> Mixer:
        weighted_sums, precision, outcomes = np.split(
            sums, [NUM_GATES * NUM_INPUTS, NUM_GATES * NUM_INPUTS * (NUM_INPUTS + 1)]
        )
        precision = precision.reshape(NUM_GATES, NUM_INPUTS, NUM_INPUTS)
        weights = np.linalg.solve(
            precision, weighted_sums.reshape(NUM_GATES, NUM_INPUTS, 1)
        )[:, :, 0]
        return cls(weights, precision, outcomes.reshape(NUM_GATES, QUANTISATION_LEVELS))

    def costs(self, predictors: Predictors, events: np.ndarray) -> np.ndarray:
        """Return the coding cost, in bits, of each event's byte."""
        # Logits refer to the observed bit, so the count at s gives the successes for s and the count at -s its failures.
        prior_probs = 1 / (
            1
            + np.exp(
                -QUANTISATION_STEP
                * (np.arange(QUANTISATION_LEVELS) - QUANTISATION_LEVELS // 2)
            )
        )
        calibrated_probs = (self.outcomes + _MAP_PRIOR * prior_probs) / (
            self.outcomes + self.outcomes[:, ::-1] + _MAP_PRIOR
        )
        bit_costs = -np.log2(calibrated_probs)
        costs = np.zeros(len(events))
        # Rounding weights to multiples of 1/1024 keeps all sums exact, so costs do not depend on how events are batched.
        weights = (np.rint(self.weights * 1024) / 1024).astype(np.float32)
        for gate, event_indices, inputs in predictors.by_gate(events):
            bits = bit_costs[gate].take(_levels(weights[gate] @ inputs))
            costs[event_indices] += bits[0::4] + bits[1::4] + bits[2::4] + bits[3::4]
        return costs
