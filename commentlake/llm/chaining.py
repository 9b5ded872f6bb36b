"""Seed chaining and alignment between a text and a single source. All positions are word offsets."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from commentlake.llm.edit_distances import edit_distance

# Chaining penalty per word skipped in either text. Each matched word scores 1.
GAP_COST = 0.25
# Extension penalty per edit. Each word scores 1, so an extension only grows while at least half its words match.
EDIT_COST = 2
# X-drop threshold: an extension stops once its score falls this far below its best score.
MAX_DROP = 6

# Number of words an extension reads from each text before stopping if none of them match.
_MAX_LOOKAHEAD = MAX_DROP // (EDIT_COST - 1) + 1


class Fragment(NamedTuple):
    """An exact match of consecutive words between the text and the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """A text span aligned to a source span with ``edits`` insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """Fenwick tree for prefix maximums over ``size`` elements, with O(log n) updates and queries."""

    def __init__(self, size: int, initial_value):
        self._tree = [initial_value] * (size + 1)

    def offer(self, index: int, value) -> None:
        """Set the element at the zero-based ``index`` to ``value`` if ``value`` is greater."""
        tree, index = self._tree, index + 1
        # Each node's range contains the previous one's, so stop at the first node that is already >= value.
        while index < len(tree) and tree[index] < value:
            tree[index] = value
            index += index & -index

    def best(self, count: int):
        """Return the maximum of the first ``count`` elements, or the initial value if none has been set."""
        maximum = self._tree[0]
        while count:
            if self._tree[count] > maximum:
                maximum = self._tree[count]
            count &= count - 1
        return maximum


def compute_chain_scores(
    fragments: Sequence[Fragment],
) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each of the sorted ``fragments``, and its predecessor index or -1.

    A predecessor must end at or before the fragment's start in both texts. The gap cost separates into one term per
    fragment, so a sweep over the text finds the best predecessor with a prefix-maximum query on source end positions.
    """
    source_ends = sorted(
        {source_start + length for _, source_start, length in fragments}
    )
    tree = MaxFenwickTree(len(source_ends), (-math.inf, -1))
    ends = (
        (start + length, src_start + length, index)
        for index, (start, src_start, length) in enumerate(fragments)
    )
    pending = sorted(ends, reverse=True)
    scores = []
    predecessors = []
    for start, source_start, length in fragments:
        while pending[-1][0] <= start:
            end, source_end, index = pending.pop()
            adjusted_score = scores[index] + GAP_COST * (end + source_end)
            tree.offer(bisect_left(source_ends, source_end), (adjusted_score, index))
        adjusted_score, index = tree.best(bisect_right(source_ends, source_start))
        gain = adjusted_score - GAP_COST * (start + source_start)
        scores.append(length + gain if gain > 0 else length)
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def chain_fragments(
    fragments: Sequence[Fragment], min_words: int = 1
) -> Iterator[list[Fragment]]:
    """Yield disjoint collinear chains of the sorted ``fragments`` that match at least ``min_words``, best first."""
    scores, predecessors = compute_chain_scores(fragments)
    unused = set(range(len(fragments)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain, matched_words = [], 0
        while index in unused:
            unused.remove(index)
            chain.append(fragments[index])
            matched_words += fragments[index].length
            index = predecessors[index]
        if matched_words >= min_words:
            yield chain[::-1]


def align_chain(
    chain: Sequence[Fragment], words: Sequence, source: Sequence, max_gap_edits: int
) -> list[list[Alignment]]:
    """Align ``chain``, split it at gaps over ``max_gap_edits``, and extend each segment by up to that many edits.

    Each segment is a list of exact-match spans whose ``edits`` values are cumulative.
    """
    segments = []
    for fragment in chain:
        edits = (
            _count_gap_edits(segments[-1][-1], fragment, words, source, max_gap_edits)
            if segments
            else math.inf
        )
        bounds = (
            fragment.start,
            fragment.end,
            fragment.source_start,
            fragment.source_end,
        )
        if edits <= max_gap_edits:
            segments[-1].append(Alignment(*bounds, segments[-1][-1].edits + edits))
        else:
            segments.append([Alignment(*bounds, 0)])
    extended = []
    for segment in segments:
        if not extended or segment[-1].end > extended[-1][-1].end:
            extended.append(_extend_alignment(segment, words, source, max_gap_edits))
    return extended


def _count_gap_edits(
    prev: Alignment, fragment: Fragment, words: Sequence, source: Sequence, limit: int
) -> float:
    """Return the edit distance of the gap between two matches, or infinity if a cheap lower bound exceeds ``limit``."""
    gap = words[prev.end : fragment.start]
    source_gap = source[prev.source_end : fragment.source_start]
    if (
        abs(len(gap) - len(source_gap)) > limit
        or len(gap) > limit
        and len(set(gap) - set(source_gap)) > limit
    ):
        return math.inf
    return edit_distance(gap, source_gap)


def _extend_alignment(
    segment: list[Alignment], words: Sequence, source: Sequence, max_edits: int
) -> list[Alignment]:
    def extend(
        start: int, source_start: int, edits: int, step: int
    ) -> Iterator[Alignment]:
        for length, source_length, extra_edits in _xdrop_extend(
            words, source, start, source_start, step, max_edits
        ):
            pos = start + step * (length - 1)
            source_pos = source_start + step * (source_length - 1)
            yield Alignment(
                pos, pos + 1, source_pos, source_pos + 1, edits + step * extra_edits
            )

    first, last = segment[0], segment[-1]
    left_extension = list(
        extend(first.start - 1, first.source_start - 1, first.edits, -1)
    )
    return [
        *reversed(left_extension),
        *segment,
        *extend(last.end, last.source_end, last.edits, 1),
    ]


def _xdrop_extend(
    words: Sequence,
    source: Sequence,
    start: int,
    source_start: int,
    step: int,
    max_edits: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (text length, source length, edits) for each longer, best-scoring extension in direction ``step``.

    Uses greedy X-drop alignment (Zhang et al., 2000), which tracks the furthest point on each diagonal per edit count.
    """
    if set(_get_lookahead(words, start, step)).isdisjoint(
        _get_lookahead(source, source_start, step)
    ):
        return
    max_length = len(words) - start if step > 0 else start + 1
    max_source_length = len(source) - source_start if step > 0 else source_start + 1
    best_score = 0
    best_length = 0
    edits = 0
    next_frontier = {0: 0}
    while next_frontier and edits <= max_edits:
        frontier, next_frontier = next_frontier, {}
        for diagonal, length in frontier.items():
            limit = (
                max_source_length - diagonal
                if max_source_length - diagonal < max_length
                else max_length
            )
            source_pos = source_start + step * diagonal
            while (
                length < limit
                and words[start + step * length] == source[source_pos + step * length]
            ):
                length += 1
            score = length + diagonal / 2 - EDIT_COST * edits
            if length > limit or score <= best_score - MAX_DROP:
                continue
            if score >= best_score and length > best_length:
                best_score, best_length = score, length
                yield length, length + diagonal, edits
            if next_frontier.get(diagonal, -1) <= length:
                next_frontier[diagonal] = length + 1
            if next_frontier.get(diagonal - 1, -1) <= length:
                next_frontier[diagonal - 1] = length + 1
            if next_frontier.get(diagonal + 1, -1) < length:
                next_frontier[diagonal + 1] = length
        edits += 1


def _get_lookahead(words: Sequence, start: int, step: int) -> Sequence:
    return (
        words[start : start + _MAX_LOOKAHEAD]
        if step > 0
        else words[max(start + 1 - _MAX_LOOKAHEAD, 0) : start + 1]
    )
