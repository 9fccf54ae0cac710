"""An FM-index over an integer sequence, with vectorized multi-pattern search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (FOCS 2000). The
wavelet tree is stored level by level, as in Claude and Navarro, "The Wavelet Matrix" (SPIRE 2012).
"""

import numpy as np

from reelmood.llm.batches import find_runs


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = popcounts.cumsum() - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """Answers symbol rank queries. Levels split on the lowest bit first, so the leaves are sorted."""

    def __init__(self, symbols: np.ndarray, symbol_bits: int) -> None:
        self._levels = []
        for bit in range(symbol_bits):
            is_set = (symbols >> bit & 1).astype(bool)
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols in the sequence, plus equal symbols before each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for bit, level in enumerate(self._levels):
            is_set = level[positions] if symbols is None else symbols >> bit & 1
            ones_before = level.rank(positions)
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """Searches a ``text`` of positive symbols below ``alphabet_size`` without storing the text."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, sample_every: int = 16
    ) -> None:
        symbol_bits = max(1, (alphabet_size - 1).bit_length())
        text = np.pad(text, (0, 1))
        suffix_array = _suffix_array(text, symbol_bits)
        self._preceding = WaveletTree(text[suffix_array - 1], symbol_bits)
        is_sampled = suffix_array % sample_every == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._rows = len(text)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for each slice of ``symbols`` and return its first row and row count."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._rows)
        remaining = lengths.copy()
        active = remaining.nonzero()[0]
        while len(active):
            remaining[active] -= 1
            query_symbols = symbols[starts[active] + remaining[active]]
            low[active], high[active] = self._preceding.rank(
                np.stack([low[active], high[active]]), query_symbols
            )
            active = active[(low[active] < high[active]) & (remaining[active] > 0)]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._preceding.rank(rows[~is_sampled])
            steps += 1
        return positions


def _suffix_array(text: np.ndarray, symbol_bits: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only suffixes that are still tied.

    The last symbol must be unique.
    """
    prefix_length = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + len(text)]
    suffix_array = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied_rows = np.arange(len(text))
    while len(tied_rows):
        sort_order = keys.argsort()
        suffix_array[tied_rows] = sorted_suffixes = suffix_array[tied_rows][sort_order]
        run_starts, run_lengths = find_runs(keys[sort_order])
        ranks[sorted_suffixes] = tied_rows[run_starts].repeat(run_lengths)
        tied_rows = tied_rows[(run_lengths > 1).repeat(run_lengths)]
        keys = (
            ranks[suffix_array[tied_rows]] << 32
            | ranks[suffix_array[tied_rows] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
