"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from functools import cached_property


class IndexedSequence(tuple):
    """A sequence with a cached index of item positions, for reuse across many alignments."""

    def only_place(self, item: Hashable, within: range) -> int | None:
        """Return the item's position if it occurs exactly once in the range, otherwise ``None``."""
        positions = self._places.get(item, ())
        first = bisect_left(positions, within.start)
        return (
            positions[first]
            if bisect_left(positions, within.stop, first) == first + 1
            else None
        )

    @cached_property
    def _places(self) -> dict[Hashable, list[int]]:
        positions = defaultdict(list)
        for pos, item in enumerate(self):
            positions[item].append(pos)
        return positions


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the aligned blocks, in order, as ``(start in left, start in right, length)``.

    The common prefix and suffix are matched first. Between them, the longest common subsequence of unique items is
    matched, and the remaining gaps are aligned in the same way. Only the shorter side of a gap is scanned, so the
    length of an input that is already an :class:`IndexedSequence` has little effect on the cost.
    """
    left, right = (
        items if isinstance(items, IndexedSequence) else IndexedSequence(items)
        for items in (left, right)
    )
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_gap, right_gap = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(None, -1))):
            while (
                left_gap and right_gap and left[left_gap[end]] == right[right_gap[end]]
            ):
                matches.append((left_gap[end], right_gap[end]))
                left_gap, right_gap = left_gap[rest], right_gap[rest]
        shorter = (
            left[left_gap.start : left_gap.stop]
            if len(left_gap) < len(right_gap)
            else right[right_gap.start : right_gap.stop]
        )
        positions = [
            (left.only_place(item, left_gap), right.only_place(item, right_gap))
            for item in set(shorter)
        ]
        if anchors := _longest_increasing_subsequence(
            sorted(pair for pair in positions if None not in pair)
        ):
            matches += anchors
            bounds = [
                (left_gap.start - 1, right_gap.start - 1),
                *anchors,
                (left_gap.stop, right_gap.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
                if c > a + 1
            ]

    blocks: list[list[int]] = []
    for left_pos, right_pos in sorted(matches):
        if (
            blocks
            and left_pos - blocks[-1][0] == right_pos - blocks[-1][1] == blocks[-1][2]
        ):
            blocks[-1][2] += 1
        else:
            blocks.append([left_pos, right_pos, 1])
    return [tuple(block) for block in blocks]


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs whose second elements increase, using patience sorting.

    Each pair goes on the first pile whose top is larger, with a back-pointer to the top of the previous pile.
    """
    pile_tops: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda node: node[0][1])
        pile_tops[pile : pile + 1] = [(pair, pile_tops[pile - 1] if pile else None)]
    subsequence, node = [], pile_tops[-1] if pile_tops else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
