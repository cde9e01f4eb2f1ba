"""Recompression: iteratively replace runs and pairs of symbols with new symbols.

The initial symbols are words. Run compression merges each run of identical symbols. Pair
compression partitions symbols into left and right sets and merges each adjacent left-right pair.
The partition and the new symbol ids are hashes of the previous ids, so all tasks assign globally
consistent ids without shuffling a dictionary.

Only the symbols at the boundaries of a word window can merge with the surrounding text. Its
interior symbols are the same wherever those words occur. A few adjacent interior symbols from the
last round are hashed together to form the window's anchor. Identical windows therefore have
identical anchors, and overlapping windows usually share one.
"""

from typing import NamedTuple

import numpy as np

from tillcast.llm.batches import runs

# Runs are rare in prose, so two pair compression rounds follow each run compression round.
_ROUNDS_PER_PHASE = 3
_WINDOWS_PER_BATCH = 1 << 16


class Level(NamedTuple):
    """A sequence of symbols; symbol i covers the words from ``edges[i]`` to ``edges[i + 1]``."""

    names: np.ndarray
    edges: np.ndarray


class Round(NamedTuple):
    """A round's output level, with the parent index and merge flags of each input symbol."""

    level: Level
    parents: np.ndarray
    may_merge_left: np.ndarray
    may_merge_right: np.ndarray


def _hash_pair(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ mixed >> 32) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> 29


def _merged(
    level: Level, is_group_start: np.ndarray, is_run: bool
) -> tuple[Level, np.ndarray]:
    starts = np.flatnonzero(is_group_start)
    sizes = np.diff(starts, append=len(level.names))
    symbol_ids = level.names[starts]
    merged_idx = np.flatnonzero(sizes > 1)
    right_operand = (
        sizes[merged_idx].astype(np.uint64)
        if is_run
        else level.names[starts[merged_idx] + 1]
    )
    symbol_ids[merged_idx] = _hash_pair(symbol_ids[merged_idx], right_operand)
    offsets = np.append(level.edges[starts], level.edges[-1])
    return Level(symbol_ids, offsets), np.cumsum(is_group_start) - 1


def compress_runs(level: Level) -> Round:
    """Replace each run of identical symbols with a hash of the symbol and the run length."""
    is_group_start = np.append(True, level.names[1:] != level.names[:-1])
    may_merge = np.ones(len(level.names), bool)
    return Round(*_merged(level, is_group_start, is_run=True), may_merge, may_merge)


def compress_pairs(level: Level, seed: int) -> Round:
    """Replace each adjacent left-right pair with a hash of its two symbols."""
    is_right = (_hash_pair(level.names, seed) >> 63).astype(bool)
    is_group_start = np.append(True, is_right[:-1] | ~is_right[1:])
    return Round(*_merged(level, is_group_start, is_run=False), is_right, ~is_right)


def _select_anchors(
    level: Level, low: np.ndarray, high: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the anchor of each window interior, given as the symbol range ``[low, high)``.

    An anchor starts at the smallest symbol id that leaves room for ``min_words`` words, and is
    extended one symbol at a time until it covers that many.
    """
    symbol_ids, offsets = level
    max_start = offsets[high] - min_words
    starts = low.copy()
    active = np.arange(len(low))
    candidate = low
    while len(active):
        in_bounds = offsets[candidate + 1] <= max_start[active]
        active = active[in_bounds]
        candidate = candidate[in_bounds] + 1
        is_smaller = symbol_ids[candidate] < symbol_ids[starts[active]]
        starts[active[is_smaller]] = candidate[is_smaller]

    run_starts, run_lengths = runs(starts)
    starts = starts[run_starts]
    anchors = symbol_ids[starts]
    active = np.arange(len(starts))
    num_symbols = 1
    while len(
        active := active[
            offsets[starts[active] + num_symbols] - offsets[starts[active]] < min_words
        ]
    ):
        anchors[active] = _hash_pair(
            anchors[active], symbol_ids[starts[active] + num_symbols]
        )
        num_symbols += 1
    return np.repeat(anchors, run_lengths)


def compute_window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return the anchor of the window at each start offset in a sequence of 64-bit word hashes.

    An anchor covers at least a third of its window, so it rarely repeats outside duplicated text.
    A window whose interior would become too short is anchored a round earlier. ``starts`` must be
    sorted ascending. Anchors are independent of context, so long texts are processed in batches.
    """
    anchors = np.empty(len(starts), np.uint64)
    for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch_starts = starts[offset : offset + _WINDOWS_PER_BATCH]
        batch_hashes = word_hashes[batch_starts[0] : batch_starts[-1] + window]
        anchors[offset : offset + len(batch_starts)] = _recompress(
            batch_hashes, batch_starts - batch_starts[0], window
        )
    return anchors


def _recompress(word_hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    min_words = max(1, window // 3)
    # Symbols roughly double in length with each phase, and should stay a fraction of the window.
    num_phases = max(1, (window // 12).bit_length())
    anchors = np.empty(len(starts), np.uint64)
    level = Level(word_hashes, np.arange(len(word_hashes) + 1))
    pending = np.arange(len(starts))
    low = starts
    high = starts + window
    for round_idx in range(num_phases * _ROUNDS_PER_PHASE):
        step = (
            compress_pairs(level, round_idx)
            if round_idx % _ROUNDS_PER_PHASE
            else compress_runs(level)
        )
        next_low = step.parents[low] + step.may_merge_left[low]
        next_high = step.parents[high - 1] + 1 - step.may_merge_right[high - 1]
        too_short = step.level.edges[next_high] - step.level.edges[next_low] < min_words
        anchors[pending[too_short]] = _select_anchors(
            level, low[too_short], high[too_short], min_words
        )
        level = step.level
        pending = pending[~too_short]
        low = next_low[~too_short]
        high = next_high[~too_short]
    anchors[pending] = _select_anchors(level, low, high, min_words)
    return anchors
