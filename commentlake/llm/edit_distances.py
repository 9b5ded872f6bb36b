"""Word-level Levenshtein distance using the bit-parallel algorithm of Myers (1999).

``vp``/``vn`` and ``hp``/``hn`` are the bit vectors of positive/negative vertical and horizontal deltas in the dynamic
programming matrix, and ``d0`` marks zero diagonal deltas.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

# Matching windows are reported once per this many source words.
REPORT_INTERVAL = 16


def edit_distance(first: Sequence, second: Sequence) -> int:
    """Return the minimum number of insertions, deletions and substitutions that turn one sequence into the other."""
    if not first:
        return len(second)
    match_masks = {}
    for pos, word in enumerate(first):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(first)) - 1
    vp, vn = full_mask, 0
    for word in second:
        eq = match_masks.get(word, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return len(second) + vp.bit_count() - vn.bit_count()


def find_matching_windows(
    windows: np.ndarray, source: Sequence[int], max_edits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``source`` positions with the indices of the ``windows`` within ``max_edits`` of a span ending there.

    The span may end up to ``REPORT_INTERVAL`` words before the reported position. All windows are searched in
    parallel, packed as bit lanes of a single integer.
    """
    num_windows, width = windows.shape
    flag_bit = width.bit_length()
    lanes = np.zeros((num_windows, max(width, flag_bit + 1) + 1), bool)

    def pack_lanes(bits: np.ndarray | bool) -> int:
        lanes[:, :width] = bits
        return int.from_bytes(np.packbits(lanes, bitorder="little"), "little")

    window_words = set(windows.ravel().tolist())
    get_match_mask = cache(lambda word: pack_lanes(windows == word))
    full_mask = pack_lanes(True)
    low_bits = pack_lanes(np.arange(width) == 0)
    # ``counters`` holds one counter per lane, starting at its high bit. The flag bit is set iff the window matches.
    high_bits = low_bits << width - 1
    vp = full_mask
    vn = 0
    counters = high_bits * ((1 << flag_bit) + max_edits - width)
    seen_flags = 0
    for end, word in enumerate(source, start=1):
        eq = get_match_mask(word) | vn if word in window_words else vn
        d0 = (((eq & vp) + vp) ^ vp | eq) & full_mask
        hp, hn = vn | full_mask ^ (d0 | vp), vp & d0
        counters += (hn & high_bits) - (hp & high_bits)
        hp = hp << 1 & full_mask
        vp = hn << 1 & full_mask | full_mask ^ (d0 | hp)
        vn = hp & d0
        seen_flags |= counters
        if end % REPORT_INTERVAL == 0 or end == len(source):
            if matches := seen_flags >> flag_bit + width - 1 & low_bits:
                match_bytes = np.frombuffer(
                    matches.to_bytes(lanes.size // 8 + 1, "little"), np.uint8
                )
                yield end, np.flatnonzero(
                    np.unpackbits(match_bytes, bitorder="little")[:: lanes.shape[1]]
                )
            seen_flags = 0
