"""Find all maximal-scoring segments of sequences in linear time (Ruzzo and Tompa, ISMB 1999)."""

from typing import NamedTuple

import numpy as np


class Segments(NamedTuple):
    """Ordered segments as parallel arrays: sequence index, start, exclusive stop, total score."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    scores: np.ndarray


def find_maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Return each sequence's highest-scoring segment and, recursively, those on either side of it.

    Sequence ``i`` is ``scores[offsets[i]:offsets[i + 1]]``. Segments begin and end on positive
    scores, so only those are visited; prefix sums account for the rest.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positions = np.flatnonzero(scores > 0)
    rows = offsets.searchsorted(positions, "right") - 1
    # Each entry holds row, start, stop, the prefix sums before and after the segment, and the index
    # of the last earlier segment with a lower starting sum. These links keep the scan linear.
    segments: list[tuple[int, int, int, float, float, int]] = []
    columns = (
        rows.tolist(),
        positions.tolist(),
        prefix_sums[positions].tolist(),
        prefix_sums[positions + 1].tolist(),
    )
    for row, position, start_sum, stop_sum in zip(*columns, strict=True):
        start = position
        prev_index = len(segments) - 1 if segments and segments[-1][0] == row else -1
        while prev_index >= 0:
            _, prev_start, _, prev_start_sum, prev_stop_sum, prev_link = segments[
                prev_index
            ]
            if prev_start_sum < start_sum:
                if prev_stop_sum >= stop_sum:
                    break
                start, start_sum = prev_start, prev_start_sum
                del segments[prev_index:]
            prev_index = prev_link
        segments.append((row, start, position + 1, start_sum, stop_sum, prev_index))
    rows, starts, stops = (
        np.array([segment[:3] for segment in segments], np.int64).reshape(-1, 3).T
    )
    return Segments(rows, starts, stops, prefix_sums[stops] - prefix_sums[starts])
