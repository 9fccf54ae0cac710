"""Fast checks for whether two strings are within a small edit distance."""

from os.path import commonprefix

import numpy as np

# A single edit removes at most two character bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def pair_sketch(line: bytes) -> int:
    """Hash character bigrams into 64 buckets and return the count parities as a signed long."""
    code_points = np.frombuffer(
        f"\n{line.decode(errors='replace')}\n".encode("utf-32-le"), "<u4"
    )
    bigrams = code_points[:-1].astype(np.uint64) << 21 | code_points[1:]
    return int(
        np.bitwise_xor.reduce(1 << (bigrams * _GOLDEN_RATIO >> 58)).view(np.int64)
    )


def banded_distance(first: str, second: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance, or ``None`` if it exceeds ``max_distance``.

    Uses Myers' bit-parallel recurrence on a diagonal band of ``2 * max_distance + 1`` cells. See
    Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
    """
    length_diff = len(first) - len(second)
    if abs(length_diff) > max_distance:
        return None
    for _ in ("prefix", "suffix"):
        common_length = len(commonprefix([first, second]))
        first = first[common_length:][::-1]
        second = second[common_length:][::-1]

    band_width = 2 * max_distance + 1
    band_mask = (1 << band_width) - 1
    row_chars = [None] * max_distance + list(first)
    # Vertical deltas: whether each band cell is one less (v_neg) or one more (v_pos) than the cell above.
    v_neg = (1 << max_distance) - 1
    v_pos = band_mask ^ v_neg
    distance = abs(length_diff)
    final_diagonal_bit = 1 << (max_distance + length_diff)
    for column, char in enumerate(second):
        band_chars = enumerate(row_chars[column : column + band_width])
        match_mask = sum(1 << bit for bit, row_char in band_chars if row_char == char)
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal_bit
        if distance > max_distance:
            return None
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        v_neg = diag_zero >> 1 & h_pos
        v_pos = (h_neg | ~(diag_zero >> 1 | h_pos)) & band_mask
    return distance
