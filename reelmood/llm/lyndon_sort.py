"""Suffix array construction by Lyndon prefix grouping, without recursion or symbol renaming.

The algorithm is from Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array
Construction" (CPM 2016). It processes groups sequentially, so this implementation vectorizes across
texts: each array operation advances every text by one group.
"""

from typing import NamedTuple

import numpy as np

from reelmood.llm.batches import concat_ranges, find_runs


class _Step(NamedTuple):
    """The suffixes of one finalized group per text."""

    members: np.ndarray
    # The suffix array indices that the members will occupy.
    slots: np.ndarray
    # The group's first slot, plus the number of times the Lyndon prefix immediately repeats.
    tiers: np.ndarray
    # The next smaller suffix, which follows those repeats.
    exits: np.ndarray


def suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as offsets into ``data``.

    ``data`` holds the concatenated bytes of the texts, and ``lengths`` the length of each.
    """
    starts = lengths.cumsum() - lengths
    # Prefix each text with a sentinel smaller than any byte. It also terminates the previous text.
    symbols = np.insert(data.astype(np.uint16) + 1, starts, 0)
    text_ids = np.arange(len(lengths), dtype=np.min_scalar_type(len(lengths))).repeat(
        lengths + 1
    )
    steps = _group_descending(
        symbols, text_ids, starts + np.arange(len(lengths)), lengths
    )
    ranks = _emit_ascending(steps, len(symbols))
    non_sentinels = symbols.nonzero()[0]
    order = np.empty(len(data), np.int64)
    order[ranks[non_sentinels] - text_ids[non_sentinels] - 1] = np.arange(len(data))
    return order


class _SuffixGroups:
    """An ordered partition of the suffixes. Each group is identified by its head (first slot)."""

    def __init__(self, symbols: np.ndarray, text_ids: np.ndarray) -> None:
        num_symbols = len(symbols)
        order = symbols.argsort(kind="stable")
        order = order[text_ids[order].argsort(kind="stable")]
        self.head_of_suffix = np.empty(num_symbols, np.int32)
        self.head_of_slot = np.empty(num_symbols, np.int32)
        self._size = np.empty(num_symbols, np.int32)
        # The pool stores each group's initial members in position order. Suffixes that move to
        # another group are filtered out on read.
        self._pool = np.empty(2 * num_symbols, np.int32)
        self._pool_start = np.empty(num_symbols, np.int32)
        self._pool_length = np.empty(num_symbols, np.int32)
        self._pooled = 0
        self._found(
            order,
            np.arange(num_symbols),
            text_ids.astype(np.int64) << 16 | symbols[order],
        )

    def members(self, heads: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in each of the given groups, in position order."""
        lengths = self._pool_length[heads]
        initial_members = self._pool[
            concat_ranges(self._pool_start[heads], lengths)
        ].astype(np.int64)
        return initial_members[
            self.head_of_suffix[initial_members] == heads.repeat(lengths)
        ]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups right after their old ones, in ascending ``repeats`` order."""
        keys = self.head_of_suffix[suffixes].astype(np.int64) << 32 | repeats
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, num_moved = find_runs(keys >> 32)
        old_heads = keys[starts] >> 32
        num_remaining = self._size[old_heads] - num_moved
        self._size[old_heads] = num_remaining
        self._found(
            suffixes[order], concat_ranges(old_heads + num_remaining, num_moved), keys
        )

    def _found(self, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> None:
        starts, sizes = find_runs(keys)
        heads = slots[starts]
        self.head_of_suffix[suffixes] = self.head_of_slot[slots] = heads.repeat(sizes)
        self._size[heads] = self._pool_length[heads] = sizes
        self._pool_start[heads] = self._pooled + starts
        self._pool[self._pooled : self._pooled + len(suffixes)] = suffixes
        self._pooled += len(suffixes)


def _group_descending(
    symbols: np.ndarray,
    text_ids: np.ndarray,
    sentinels: np.ndarray,
    lengths: np.ndarray,
) -> list[_Step]:
    """Refine first-symbol groups into longest-Lyndon-prefix groups, in descending order.

    Unvisited suffixes form a linked list, so a member's left neighbor outside its group is its
    previous smaller suffix. That suffix's prefix is extended by the group's prefix once per
    adjacent member.
    """
    groups = _SuffixGroups(symbols, text_ids)
    left = np.arange(-1, len(symbols), dtype=np.int32)
    right = np.arange(1, len(symbols) + 2, dtype=np.int32)
    steps = []
    tails = sentinels + lengths
    while (is_active := tails > sentinels).any():
        tails = tails[is_active]
        sentinels = sentinels[is_active]
        heads = groups.head_of_slot[tails].astype(np.int64)
        sizes = tails - heads + 1
        members = groups.members(heads)
        neighbors = left[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = neighbors[1:] != members[:-1]
        run_starts, repeats = find_runs(is_run_start.cumsum())
        run_ends = run_starts + repeats - 1
        previous_smaller = neighbors[run_starts].astype(np.int64)
        next_smaller = right[members[run_ends]]
        right[previous_smaller], left[next_smaller] = next_smaller, previous_smaller
        groups.promote(previous_smaller, repeats)
        tiers = heads.repeat(sizes) + run_ends.repeat(repeats) - np.arange(len(members))
        steps.append(
            _Step(
                members,
                concat_ranges(heads, sizes),
                tiers,
                next_smaller.repeat(repeats),
            )
        )
        tails = heads - 1
    return steps


def _emit_ascending(steps: list[_Step], num_symbols: int) -> np.ndarray:
    """Rank all suffixes, inducing each group's order from already ranked next smaller suffixes."""
    ranks = np.zeros(num_symbols + 1, np.int32)
    for members, slots, tiers, next_smaller in reversed(steps):
        ranks[members[(tiers << 32 | ranks[next_smaller]).argsort(kind="stable")]] = (
            slots
        )
    return ranks
