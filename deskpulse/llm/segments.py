"""Split texts into overlapping segments so that identical windows get the same anchor regardless of position.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings. Consecutive windows usually share
an anchor, in which case they are grouped into one segment. Every window belongs to exactly one segment.
"""

from typing import NamedTuple

import numpy as np

from deskpulse.llm.arrays import changes, lengths_to_row_indices, concat_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_SIZE = 1 << 15


class Segments(NamedTuple):
    """Parallel arrays of each segment's source row index, start offset in the concatenated bytes, length and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the anchors at those positions.

    Data is hashed in chunks so that working memory does not grow with text length.
    """
    powers, inverse_powers = (
        np.cumprod(np.full(_CHUNK_SIZE + window, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.zeros(_CHUNK_SIZE + window, np.uint64)
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        chunk = data[start : start + _CHUNK_SIZE + window - 1]
        np.cumsum(
            chunk * powers[1 : len(chunk) + 1], out=prefix_sums[1 : len(chunk) + 1]
        )
        count = len(chunk) - anchor_bytes + 1
        hashes = (
            prefix_sums[anchor_bytes : anchor_bytes + count] - prefix_sums[:count]
        ) * inverse_powers[:count]
        minimizers = _sliding_minimum(hashes, window - anchor_bytes + 1)
        changed = np.flatnonzero(changes(minimizers))
        positions.append(start + changed)
        anchors.append(minimizers[changed])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    changed = changes(anchors)
    return positions[changed], anchors[changed].view(np.int64)


def may_overlap_itself(segment: bytes, window: int) -> bool:
    """Return whether a segment may contain two identical windows.

    This is only possible if the substring shared by all its windows occurs again later in the segment.
    """
    last_start = len(segment) - window
    return segment.find(segment[last_start:window], last_start + 1) >= 0


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Segments:
    """Split concatenated texts into segments that are shorter than two windows and never cross a text boundary."""
    positions, anchors = _find_anchor_changes(data, window, anchor_bytes)
    boundaries = np.sort(np.concatenate([positions, offsets]))
    boundaries = boundaries[changes(boundaries)]
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    starts = boundaries[:-1]
    stops = np.minimum(boundaries[1:], offsets[row_indices + 1] - window + 1)

    # Cap the number of windows per segment, because the anchor never changes in periodic text.
    max_windows = window - anchor_bytes + 1
    segment_counts = np.maximum(stops - starts + max_windows - 1, 0) // max_windows
    run_indices = lengths_to_row_indices(segment_counts)
    starts = starts[run_indices] + max_windows * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    lengths = np.minimum(stops[run_indices] - starts, max_windows) + window - 1
    return Segments(
        row_indices[run_indices],
        starts,
        lengths,
        anchors[np.searchsorted(positions, starts, "right") - 1],
    )
