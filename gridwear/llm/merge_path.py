"""Alignment of two tokenisations of the same bytes using merge path (Odeh et al. 2012).

Merging the two sorted lists of token end offsets visits every overlap in order. A binary search
along a diagonal gives the merge position after any number of steps, which splits the merge into
independent partitions of equal size. All partitions then advance in lockstep, one vectorised step
at a time, whether the input is one large text or many small ones.
"""

from typing import NamedTuple

import numpy as np

STEPS_PER_PARTITION = 64


class TokenLinks(NamedTuple):
    """The indices of each pair of overlapping tokens, in order, and whether their ends coincide.

    A link whose ends coincide closes a group: the shortest run of tokens that covers the same
    bytes in both tokenisations.
    """

    a: np.ndarray
    b: np.ndarray
    closes: np.ndarray


def split_diagonals(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, count how many of the first d merged ends are from A. Ties go to A."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_consumed = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[is_consumed]] = mid[is_consumed] + 1
        high[active[~is_consumed]] = mid[~is_consumed]
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, steps: int = STEPS_PER_PARTITION
) -> TokenLinks:
    """Find overlapping tokens, given strictly increasing end offsets with the same final value."""
    total_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, total_steps, steps)
    a_cursor = split_diagonals(a_ends, b_ends, diagonals)
    a_indices = np.empty((steps, len(a_cursor)), np.int32)
    is_tie = np.empty((steps, len(a_cursor)), bool)
    for step in range(steps):
        a_end = a_ends.take(a_cursor, mode="clip")
        b_end = b_ends.take(diagonals + step - a_cursor, mode="clip")
        a_indices[step], is_tie[step] = a_cursor, a_end == b_end
        a_cursor = a_cursor + (a_end <= b_end)

    # Concatenate the partitions, since a group can span them until a tie closes it. The step after
    # a tie, even in the next partition, only consumes B's copy of that offset and is not an overlap.
    a_indices = a_indices.T.ravel()[:total_steps]
    is_tie = is_tie.T.ravel()[:total_steps]
    overlap_steps = np.flatnonzero(~np.append(False, is_tie)[:-1])
    return TokenLinks(
        a_indices[overlap_steps].astype(np.intp),
        overlap_steps - a_indices[overlap_steps],
        is_tie[overlap_steps],
    )
