"""Find repeated fixed-length substrings (windows) in a block of text using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built as in Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform" (2013). Suffixes that share a prefix form a suffix array
interval, and a breadth-first backward search visits the boundaries between suffixes in increasing LCP order. The search
stops at the window length, so any unvisited boundary lies between identical windows.
"""

import numpy as np

from deskpulse.llm.arrays import changes, lengths_to_row_indices, concat_ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a circular text by prefix doubling, sorting on at least the first `depth` bytes."""
    size = len(text)
    prefix_keys = np.ndarray(
        size, ">u8", np.resize(text, size + 7), strides=(1,)
    ).astype(np.uint64)
    suffix_array = np.argsort(prefix_keys).astype(np.int32)
    rank = np.empty(size, np.int32)
    rows = np.arange(size, dtype=np.int32)
    positions = suffix_array
    keys = prefix_keys[suffix_array]
    sorted_bytes = 8
    while sorted_bytes < depth and len(rows):
        is_group_start = changes(keys)
        group_ranks = np.maximum.accumulate(rows * is_group_start)
        rank[positions] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        keys = group_ranks[tied].astype(np.int64) << 32 | rank.take(
            positions + sorted_bytes, mode="wrap"
        )
        sort_order = np.argsort(keys, kind="stable")
        positions = positions[sort_order]
        keys = keys[sort_order]
        suffix_array[rows] = positions
        sorted_bytes *= 2
    return suffix_array


class RunLengthBwt:
    """A run-length encoded BWT. The LF mapping shifts all rows in a run by the same offset."""

    def __init__(self, last_column: np.ndarray) -> None:
        is_run_start = changes(last_column)
        self.size = len(last_column)
        self.run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        starts = np.flatnonzero(is_run_start).astype(np.int32)
        lengths = np.diff(starts, append=np.int32(self.size))
        symbols = last_column[starts]

        by_symbol = np.argsort(symbols, kind="stable")
        self.image_end = np.empty_like(starts)
        self.image_end[by_symbol] = np.cumsum(lengths[by_symbol])
        self.image_start = self.image_end - lengths
        self.shift = self.image_start - starts

        is_same_symbol = ~changes(symbols[by_symbol])[1:]
        previous_runs = by_symbol[:-1][is_same_symbol]
        next_runs = by_symbol[1:][is_same_symbol]
        self.previous_alike = np.full_like(starts, -1)
        self.next_alike = np.full_like(starts, len(starts))
        self.previous_alike[next_runs], self.next_alike[previous_runs] = (
            previous_runs,
            next_runs,
        )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint suffix array intervals to the intervals of all their one-byte left extensions."""
        first_runs = self.run_of.take(starts)
        last_runs = self.run_of.take(ends - 1)
        counts = last_runs - first_runs + 1
        runs = concat_ranges(first_runs, counts)
        new_starts = self.image_start.take(runs)
        new_ends = self.image_end.take(runs)
        end_offsets = np.cumsum(counts)
        new_starts[end_offsets - counts] = starts + self.shift.take(first_runs)
        new_ends[end_offsets - 1] = ends + self.shift.take(last_runs)
        is_first_for_symbol = self.previous_alike.take(runs) < np.repeat(
            first_runs, counts
        )
        is_last_for_symbol = self.next_alike.take(runs) > np.repeat(last_runs, counts)
        return np.sort(new_starts.compress(is_first_for_symbol)), np.sort(
            new_ends.compress(is_last_for_symbol)
        )


def compute_lcp_array(bwt: RunLengthBwt, max_length: int) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, capped at `max_length` bytes."""
    lcp = np.full(bwt.size + 1, max_length, np.min_scalar_type(max_length))
    lcp[[0, -1]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([bwt.size], np.int32)
    for length in range(max_length):
        starts, ends = bwt.extend(starts, ends)
        unvisited = np.flatnonzero(lcp.take(ends) == max_length)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:-1]


def find_repeated_ranges(
    text: np.ndarray,
    offsets: np.ndarray,
    segment_weights: np.ndarray,
    window_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find windows of `window_length` bytes that occur more than once, counting each segment `segment_weights` times.

    Returns the segment index, start and end of each run of repeated windows.
    """
    suffix_array = build_suffix_array(text, window_length)
    lcp = compute_lcp_array(RunLengthBwt(text.take(suffix_array - 1)), window_length)

    window_counts = np.maximum(np.diff(offsets) - window_length + 1, 0)
    windows = concat_ranges(offsets[:-1], window_counts)
    segments = lengths_to_row_indices(window_counts)
    substring_ids = np.empty(len(text), np.int32)
    substring_ids[suffix_array] = np.cumsum(lcp < window_length, dtype=np.int32)
    is_repeated = (
        np.bincount(substring_ids[windows], segment_weights[segments])[
            substring_ids[windows]
        ]
        > 1
    )
    windows = windows[is_repeated]
    segments = segments[is_repeated]

    is_run_start = changes(windows - np.arange(len(windows))) | changes(segments)
    is_run_end = np.roll(is_run_start, -1)
    base = offsets[segments[is_run_start]]
    return (
        segments[is_run_start],
        windows[is_run_start] - base,
        windows[is_run_end] + window_length - base,
    )
