"""Finds candidate cut points in a token stream and selects those that split it into windows at minimum cost."""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import regex

_SENTENCE_END = regex.compile(r"""[.!?…]["')\]”’]*\Z""")
_UNAMBIGUOUS_SENTENCE_END = regex.compile(r"[\n。！？]\Z")


@dataclass(frozen=True)
class CutCosts:
    """The window length and the penalties for cutting inside a document, measured in padding tokens.

    A cut between documents is free and one between sentences costs ``sentence_penalty``. A mid-sentence cut costs
    ``truncation_penalty`` and is allowed every ``stride`` tokens, so that sentences of any length can be packed.
    """

    window: int = 2048
    sentence_penalty: int = 32
    truncation_penalty: int = 128
    stride: int = 64

    def __post_init__(self):
        if not (
            1 <= self.stride <= self.window
            and 0 <= self.sentence_penalty <= self.truncation_penalty
        ):
            raise ValueError(
                "Expected 1 <= stride <= window and 0 <= sentence_penalty <= truncation_penalty"
            )


class SentenceBoundaryDetector:
    """Finds sentence boundaries in token IDs: a newline, a CJK terminator, or end punctuation before whitespace."""

    def __init__(self, ids: Mapping[bytes, int]):
        self._closes, self._closes_anyway, self._opens = np.zeros(
            (3, max(ids.values()) + 2), bool
        )
        for token, token_id in ids.items():
            text = token.decode(errors="replace")
            self._closes[token_id] = bool(_SENTENCE_END.search(text))
            self._closes_anyway[token_id] = bool(_UNAMBIGUOUS_SENTENCE_END.search(text))
            self._opens[token_id] = text[0].isspace()

    def find(self, ids: np.ndarray) -> np.ndarray:
        """Return the positions in ``ids`` that immediately follow the end of a sentence."""
        candidates = np.flatnonzero(
            (self._closes | self._closes_anyway).take(ids[:-1], mode="clip")
        )
        return (
            candidates[
                self._closes_anyway[ids[candidates]]
                | self._opens.take(ids[candidates + 1], mode="clip")
            ]
            + 1
        )


def find_candidate_cuts(
    document_ends: np.ndarray, sentence_ends: np.ndarray, costs: CutCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate cut positions, from 0 to the last of ``document_ends``, and their penalties."""
    boundaries = np.sort(np.concatenate([[0], document_ends, sentence_ends]))
    boundaries = boundaries[np.diff(boundaries, prepend=-1) > 0]
    cut_counts = np.append(-(-np.diff(boundaries) // costs.stride), 1)
    steps = np.arange(cut_counts.sum()) - np.repeat(
        np.cumsum(cut_counts) - cut_counts, cut_counts
    )
    positions = np.repeat(boundaries, cut_counts) + steps * costs.stride
    penalties = np.where(steps > 0, costs.truncation_penalty, costs.sentence_penalty)
    penalties[np.searchsorted(positions, np.append(0, document_ends))] = 0
    return positions, penalties


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the subset of ``positions``, including the first and last, that minimizes padding plus ``penalties``.

    The token count does not depend on the cuts, so each window can be charged its full length instead of its padding.
    The best predecessor of a position is then the cheapest cut within ``window_size`` tokens, which a monotonic queue
    keeps at its front, so the search runs in linear time. Ties go to the later cut.
    """
    # Each entry is (cost, position, entry of the previous cut).
    queue = deque([(0, int(positions[0]), None)])
    for position, penalty in islice(
        zip(positions.tolist(), penalties.tolist()), 1, None
    ):
        while queue[0][1] < position - window_size:
            queue.popleft()
        cost = queue[0][0] + window_size + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, queue[0]))
    cuts, entry = [], queue[-1]
    while entry:
        _, position, entry = entry
        cuts.append(position)
    return np.array(cuts[::-1])
