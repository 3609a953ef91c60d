"""Non-recursive suffix array construction by grouping (Baier, "Linear-time suffix sorting", 2016).

Phase one groups suffixes by their longest Lyndon prefix. It starts with one group per leading byte and
processes the groups in descending order. Each member's prefix is appended to that of its previous smaller
suffix, which moves to a new group directly above its old one. Phase two processes the groups in ascending
order and sorts each by the suffixes that follow its prefix, all of which have already been ranked.

Many short texts are sorted as a batch: each step processes the next group of every text, which keeps the
arrays large enough to vectorize efficiently. After the initial sort, sorting only happens within a step.
"""

from typing import NamedTuple

import numpy as np

from perilbook.llm.arrays import parent_indices, concat_ranges, find_runs


def build_suffix_arrays(data: bytes, sizes: np.ndarray) -> np.ndarray:
    """Return each text's suffix array as offsets into ``data``, the concatenation of texts of the given sizes."""
    total_size = len(data)
    ranks = np.full(total_size + 1, -1)
    for step in reversed(_group_by_lyndon_prefix(data, sizes)):
        order = np.argsort(
            step.tiers * (total_size + 1) + ranks[step.followers], kind="stable"
        )
        ranks[step.members[order]] = step.slots
    positions = np.empty(total_size, np.int64)
    positions[ranks[:total_size]] = np.arange(total_size)
    return positions


class _Step(NamedTuple):
    """One finalized group per text, with the suffix array indices (``slots``) that its ``members`` occupy.

    Each member consists of repetitions of the group's prefix followed by the smaller suffix in
    ``followers``. ``tiers`` is a sort key that orders members with fewer repetitions first.
    """

    members: np.ndarray
    tiers: np.ndarray
    followers: np.ndarray
    slots: np.ndarray


def _group_by_lyndon_prefix(data: bytes, sizes: np.ndarray) -> list[_Step]:
    sentinel = len(data)
    upper_bounds = np.cumsum(sizes)[sizes > 0]
    lower_bounds = upper_bounds - sizes[sizes > 0]
    groups = _Groups(parent_indices(sizes) << 8 | np.frombuffer(data, np.uint8))

    # Positions in unprocessed groups form a doubly linked list in text order, so members of the highest group
    # link directly to their previous and next smaller suffix, or to another member. ``sentinel`` means no link.
    prev_links = np.arange(-1, sentinel)
    next_links = np.arange(1, sentinel + 2)
    prev_links[lower_bounds] = next_links[upper_bounds - 1] = sentinel

    steps = []
    while len(upper_bounds):
        group_starts = groups.ending_at[upper_bounds]
        members, labels = groups.members(group_starts)
        heads = np.flatnonzero(groups.of[prev_links[members]] != labels)
        tails = np.append(heads[1:], len(members)) - 1
        repeats = tails - heads + 1
        prev_smaller = prev_links[members[heads]]
        next_smaller = next_links[members[tails]]
        next_links[prev_smaller], prev_links[next_smaller] = next_smaller, prev_smaller

        sort_keys = labels + np.repeat(tails, repeats) - np.arange(len(members))
        steps.append(
            _Step(
                members,
                sort_keys,
                np.repeat(next_smaller, repeats),
                concat_ranges(group_starts, upper_bounds - group_starts),
            )
        )
        has_prev_smaller = prev_smaller != sentinel
        groups.promote(prev_smaller[has_prev_smaller], repeats[has_prev_smaller])
        has_more_groups = group_starts > lower_bounds
        upper_bounds = group_starts[has_more_groups]
        lower_bounds = lower_bounds[has_more_groups]
    return steps


class _Groups:
    """An ordered partition of suffix positions. Each group is labelled by its first suffix array index."""

    def __init__(self, keys: np.ndarray):
        num_positions = len(keys)
        self.of = np.full(num_positions + 1, -1)
        self.ending_at, self._size, self._list_start, self._list_size = np.zeros(
            (4, num_positions + 1), np.int64
        )
        # Member lists retain stale entries for moved positions. Each position causes at most one move.
        self._lists = np.empty(2 * num_positions, np.int64)
        self._listed = 0
        order = np.argsort(keys, kind="stable")
        self._open(*find_runs(keys[order]), order)

    def members(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current members of the given groups in text order, and each member's label."""
        sizes = self._list_size[labels]
        positions = self._lists[concat_ranges(self._list_start[labels], sizes)]
        labels = np.repeat(labels, sizes)
        is_member = self.of[positions] == labels
        return positions[is_member], labels[is_member]

    def promote(self, positions: np.ndarray, repeats: np.ndarray) -> None:
        """Split positions into new groups at the top of their old ones, by ascending prefix repeat count."""
        old_labels = self.of[positions]
        order = np.argsort(old_labels * len(self.of) + repeats, kind="stable")
        old_labels = old_labels[order]
        repeats = repeats[order]
        run_starts, moved_counts = find_runs(old_labels)
        split_labels = old_labels[run_starts]
        self._size[split_labels] = remaining_counts = (
            self._size[split_labels] - moved_counts
        )
        split_points = split_labels + remaining_counts
        self.ending_at[split_points[remaining_counts > 0]] = split_labels[
            remaining_counts > 0
        ]
        run_starts, sizes = find_runs(old_labels, repeats)
        self._open(
            concat_ranges(split_points, moved_counts)[run_starts],
            sizes,
            positions[order],
        )

    def _open(self, labels: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> None:
        self.of[members] = np.repeat(labels, sizes)
        self.ending_at[labels + sizes] = labels
        self._size[labels] = self._list_size[labels] = sizes
        self._list_start[labels] = self._listed + np.cumsum(sizes) - sizes
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)
