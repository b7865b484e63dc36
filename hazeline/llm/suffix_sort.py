"""Deep-shallow suffix sorting (Manzini and Ferragina), for many buckets of suffixes at once.

Suffixes are first grouped by their first two bytes. Multikey quicksort then sorts them to a shallow
depth, which resolves most of them. The remaining ties have long common prefixes and are inserted into blind
tries: a trie tests only the bits where its members differ, so a suffix is compared in full with just one other.
Every step is vectorised across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hazeline.llm.arrays import mark_run_starts, sliding_uint64_keys

SHALLOW_BYTES = 16

_WORD_BYTES = 8
_COMPARE_BATCH_SIZE = 2048
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def _multikey_quicksort(
    words: np.ndarray,
    starts: np.ndarray,
    group_ids: np.ndarray,
    ranks: np.ndarray,
    depth: int,
) -> None:
    """Increment `ranks` in place by the number of smaller suffixes in the same group, comparing `depth` bytes."""
    suffix_idx = np.random.default_rng(0).permutation(len(starts))
    group_ids = group_ids[suffix_idx]
    key_offsets = np.zeros(group_ids.max() + 1, np.int64)
    while len(suffix_idx):
        keys = words[starts[suffix_idx] + key_offsets[group_ids]]
        group_pivots = np.empty(len(key_offsets), np.uint64)
        group_pivots[group_ids] = keys
        pivots = group_pivots[group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        sizes = np.bincount(partition_ids, minlength=3 * len(key_offsets))
        rank_offsets = np.zeros_like(sizes)
        rank_offsets[1::3], rank_offsets[2::3] = sizes[::3], sizes[::3] + sizes[1::3]
        ranks[suffix_idx] += rank_offsets[partition_ids]
        # Only the partition equal to the pivot advances to the next word.
        key_offsets = np.repeat(key_offsets, 3)
        key_offsets[1::3] += _WORD_BYTES
        needs_sort = (sizes > 1) & (key_offsets < depth)
        active = np.flatnonzero(needs_sort[partition_ids])
        suffix_idx = suffix_idx[active]
        group_ids = (np.cumsum(needs_sort) - 1)[partition_ids[active]]
        key_offsets = key_offsets[needs_sort]


class _BlindTries:
    """One binary Patricia trie for each group of suffixes.

    `_links` holds the roots, followed by two children per internal node. A link is an internal node's index or,
    for a leaf, the bitwise complement of a suffix index. An internal node stores only the bit position it tests.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
    ):
        self._data = data
        self._starts = starts
        self._group = group_ids
        self._depth = depth
        self._roots, self._nodes = group_ids.max() + 1, 0
        self._tested_bit = np.zeros(len(starts), np.int64)
        self._links = np.zeros(self._roots + 2 * len(starts), np.int64)
        suffix_idx = np.arange(len(starts))
        self._links[group_ids] = ~suffix_idx
        pending = suffix_idx[self._links[group_ids] != ~suffix_idx]
        while len(pending):
            pending = self._insert(pending)

    def _bit(self, suffix_idx: np.ndarray, bit_pos: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffix_idx] + (bit_pos >> 3)] >> (7 - (bit_pos & 7))
            & 1
        )

    def _descend(self, suffix_idx: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Return the link where each suffix reaches a leaf or a node that tests a bit at or after its `stop_bit`."""
        link = self._group[suffix_idx]
        active = np.arange(len(suffix_idx))
        while len(active := active[self._links[link[active]] >= 0]):
            node = self._links[link[active]]
            can_descend = self._tested_bit[node] < stop_bit[active]
            active = active[can_descend]
            node = node[can_descend]
            link[active] = (
                self._roots
                + 2 * node
                + self._bit(suffix_idx[active], self._tested_bit[node])
            )
        return link

    def _first_difference(
        self, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Return the first differing bit of each pair of suffixes, or -1 if they are equal to the full depth."""
        prefixes = sliding_window_view(self._data, self._depth)
        diff_bits = np.empty(len(left_idx), np.int64)
        for start in range(0, len(left_idx), _COMPARE_BATCH_SIZE):
            batch = slice(start, start + _COMPARE_BATCH_SIZE)
            left_starts = self._starts[left_idx[batch]]
            right_starts = self._starts[right_idx[batch]]
            byte_pos = (prefixes[left_starts] != prefixes[right_starts]).argmax(axis=1)
            diff_mask = (
                self._data[left_starts + byte_pos] ^ self._data[right_starts + byte_pos]
            )
            diff_bits[batch] = np.where(
                diff_mask, 8 * byte_pos + _LEADING_ZEROS[diff_mask], -1
            )
        return diff_bits

    def _insert(self, suffix_idx: np.ndarray) -> np.ndarray:
        """Insert one suffix per link and return those still pending. A suffix equal to a leaf needs no new node."""
        leaf = ~self._links[
            self._descend(suffix_idx, np.full(len(suffix_idx), 8 * self._depth))
        ]
        diff_bits = self._first_difference(suffix_idx, leaf)
        suffix_idx = suffix_idx[diff_bits >= 0]
        diff_bits = diff_bits[diff_bits >= 0]
        link, selected = np.unique(
            self._descend(suffix_idx, diff_bits), return_index=True
        )
        node = self._nodes + np.arange(len(link))
        branch = self._bit(suffix_idx[selected], diff_bits[selected])
        self._tested_bit[node] = diff_bits[selected]
        self._links[self._roots + 2 * node + branch] = ~suffix_idx[selected]
        self._links[self._roots + 2 * node + 1 - branch] = self._links[link]
        self._links[link] = node
        self._nodes += len(link)
        return np.delete(suffix_idx, selected)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of suffixes to its left in the trie."""
        suffix_idx = np.arange(len(self._starts))
        link = self._group
        ranks = np.zeros(len(suffix_idx), np.int64)
        while (is_internal := self._links[link] >= 0).any():
            suffix_idx = suffix_idx[is_internal]
            node = self._links[link[is_internal]]
            branch = self._bit(suffix_idx, self._tested_bit[node])
            ranks[suffix_idx] += (
                branch * np.bincount(node[branch == 0], minlength=self._nodes)[node]
            )
            link = self._roots + 2 * node + branch
        return ranks


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank the suffixes of `data` at `starts` by their first `depth` bytes (at least 8, all within `data`).

    `buckets` must be sorted. Sorting a bucket's suffixes by rank gives its suffix array.
    Two suffixes have the same rank only if they are in the same bucket and their first `depth` bytes are equal.
    """
    words = sliding_uint64_keys(data)
    prefixes = (words[starts] >> np.uint64(48)).astype(np.uint16)
    order = np.argsort(prefixes, kind="stable")
    is_group_start = mark_run_starts(prefixes[order], buckets[order])
    group_ids = np.empty(len(starts), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    ranks = np.flatnonzero(is_group_start)[group_ids]
    _multikey_quicksort(
        words,
        starts,
        group_ids,
        ranks,
        min(SHALLOW_BYTES, depth // _WORD_BYTES * _WORD_BYTES),
    )
    has_ties = np.bincount(ranks) > 1
    tied_idx = np.flatnonzero(has_ties[ranks])
    if len(tied_idx):
        ranks[tied_idx] += _BlindTries(
            data, starts[tied_idx], (np.cumsum(has_ties) - 1)[ranks[tied_idx]], depth
        ).ranks()
    return ranks
