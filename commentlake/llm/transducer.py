"""Byte-pair merges as a finite-state transducer, and an incremental UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding of its own bytes.
A nondeterministic transducer can therefore guess token boundaries and validate against only the previous token. The
determinised transducer tracks all live candidates in one state and emits their common prefix. Lookahead is bounded by
the vocabulary alone (Berglund and van der Merwe, 2023), so a piece of any length is encoded in one pass. The full state
space would not fit in memory, so states are built lazily.
"""

from collections.abc import Mapping
from functools import lru_cache

import numpy as np

# An input symbol is a byte, plus END_OF_PIECE if merges must not extend past it. END_OF_TEXT emits the id -1.
END_OF_PIECE = 256
END_OF_TEXT = 512
# The transducer resets after building this many transitions, which bounds its memory usage.
MAX_TRANSITIONS = 500_000

_ID_BYTES = 4
_SYMBOLS_AT_ONCE = 1 << 17
_SMALL_BATCH_PIECES = 32
_HASH_TABLE_SIZE = 1_048_573  # A prime well above MAX_TRANSITIONS plus what one batch of symbols can add.
# A key packs a state and a symbol. A transition packs its target state and the offset and count of the ids it emits.
_SYMBOL_BITS = 10
_COUNT_BITS = 14
_OUTPUT_BITS = 40


class MergeTransducer:
    """Encodes pieces of text to token ids, equivalent to merging the lowest-ranked pair first (leftmost on ties).

    A piece that is itself in the vocabulary is encoded as that token, even if no sequence of merges produces it.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = {
            rank.to_bytes(_ID_BYTES, "little"): token for token, rank in ranks.items()
        }
        self._prefixes = {
            prefix: prefix
            for token in ranks
            for prefix in (token[: n + 1] for n in range(len(token)))
        }
        self._is_encoding = lru_cache(MAX_TRANSITIONS // 8)(self._check_encoding)
        self._start_afresh()

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the token ids for a symbol stream made up of complete pieces."""
        state, emitted = 0, [np.empty(0, np.int32)]
        for start in range(0, len(symbols), _SYMBOLS_AT_ONCE):
            if self._built > MAX_TRANSITIONS:
                saved_state = self._states[state]
                self._start_afresh()
                state = self._number(saved_state)
            path = self._walk(symbols[start : start + _SYMBOLS_AT_ONCE], state)
            state = int(path[-1] >> _OUTPUT_BITS)
            outputs = path[path & (1 << _COUNT_BITS) - 1 != 0] & (1 << _OUTPUT_BITS) - 1
            offsets = outputs >> _COUNT_BITS
            counts = outputs & (1 << _COUNT_BITS) - 1
            shifts = np.repeat(offsets - (np.cumsum(counts) - counts), counts)
            emitted.append(
                np.frombuffer(self._outputs, "<i4")[shifts + np.arange(len(shifts))]
            )
        return np.concatenate(emitted)

    def _walk(self, symbols: np.ndarray, initial_state: int) -> np.ndarray:
        """Return the transition taken at each symbol. Every piece starts in state 0, so all advance in lockstep."""
        path = np.empty(len(symbols), np.int64)
        cursors = np.append(0, np.flatnonzero(symbols[:-1] >= END_OF_PIECE) + 1)
        states = np.where(cursors == 0, initial_state, 0)
        while len(cursors) > _SMALL_BATCH_PIECES:
            path[cursors] = transitions = self._look_up(
                states << _SYMBOL_BITS | symbols[cursors]
            )
            states = transitions >> _OUTPUT_BITS
            cursors = cursors + 1
            active = np.flatnonzero((states != 0) & (cursors < len(symbols)))
            states, cursors = states[active], cursors[active]
        for start, state in zip(cursors.tolist(), states.tolist()):
            for cursor in range(start, len(symbols)):
                path[cursor] = transition = self._transition(
                    state << _SYMBOL_BITS | symbols.item(cursor)
                )
                if not (state := transition >> _OUTPUT_BITS):
                    break
        return path

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up the transitions for an array of keys. Nearly all are found on the first probe."""
        slots = keys % _HASH_TABLE_SIZE
        transitions = self._transitions[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        missed_keys, inverse = np.unique(keys[misses], return_inverse=True)
        transitions[misses] = np.array(
            [self._transition(key) for key in missed_keys.tolist()], np.int64
        )[inverse]
        return transitions

    def _start_afresh(self) -> None:
        # A state is a flag, true if the current piece has emitted nothing yet, followed by the candidates. Each
        # candidate is two items: the pending ids and the prefix of the token that follows them.
        self._states, self._numbers, self._built = [(True,)], {(True,): 0}, 0
        self._outputs = bytearray(b"\xff" * _ID_BYTES)
        self._keys, self._transitions = np.full(
            _HASH_TABLE_SIZE, -1, np.int32
        ), np.zeros(_HASH_TABLE_SIZE, np.int64)
        self._keys[END_OF_TEXT], self._transitions[END_OF_TEXT] = END_OF_TEXT, 1

    def _transition(self, key: int) -> int:
        """Return the transition for ``key`` from the open-addressing hash table, building it on a miss."""
        slot = key % _HASH_TABLE_SIZE
        while (stored_key := self._keys.item(slot)) not in (key, -1):
            slot = (slot + 1 + key % 1021) % _HASH_TABLE_SIZE
        if stored_key != key:
            target, output = self._advance(
                self._states[key >> _SYMBOL_BITS], bytes([key & 0xFF])
            )
            if key & END_OF_PIECE:
                target, output = self._states[0], output + self._final_output(target)
            offset = len(self._outputs) // _ID_BYTES
            count = len(output) // _ID_BYTES
            self._outputs += output
            self._built += 1
            self._keys[slot] = key
            self._transitions[slot] = (
                self._number(target) << _OUTPUT_BITS | offset << _COUNT_BITS | count
            )
        return self._transitions.item(slot)

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _advance(self, state: tuple, byte: bytes) -> tuple[tuple, bytes]:
        """Consume a byte that extends or starts a token. Return the next state and the ids common to all candidates."""
        extended = (
            (ids, self._prefixes.get(prefix + byte))
            for ids, prefix in zip(state[1::2], state[2::2])
        )
        candidates = [(ids, prefix) for ids, prefix in extended if prefix]
        candidates.append((common_ids := self._completed(state), self._prefixes[byte]))
        for ids, _ in candidates:
            while not ids.startswith(common_ids):
                common_ids = common_ids[:-_ID_BYTES]
        pending = (
            part
            for ids, prefix in candidates
            for part in (ids[len(common_ids) :], prefix)
        )
        return (state[0] and not common_ids, *pending), common_ids

    def _completed(self, state: tuple) -> bytes:
        """Return the pending ids, assuming a token ends here.

        Exactly one candidate ends in a token that can validly follow the previous token.
        """
        for ids, prefix in zip(state[1::2], state[2::2]):
            if prefix in self._ranks:
                ids += self._ranks[prefix].to_bytes(_ID_BYTES, "little")
                if self._is_encoding(ids[-2 * _ID_BYTES :]):
                    return ids
        return b""

    def _final_output(self, state: tuple) -> bytes:
        nothing_emitted, ids, prefix = state[:3]
        if nothing_emitted and not ids and prefix in self._ranks:
            return self._ranks[prefix].to_bytes(_ID_BYTES, "little")
        return self._completed(state)

    def _check_encoding(self, ids: bytes) -> bool:
        """Return whether applying BPE merges to the bytes of one or two tokens reproduces those tokens."""
        tokens = [
            self._tokens[ids[offset : offset + _ID_BYTES]]
            for offset in range(0, len(ids), _ID_BYTES)
        ]
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        get_rank, no_merge = self._ranks.get, float("inf")
        ranks = [
            get_rank(left + right, no_merge) for left, right in zip(parts, parts[1:])
        ]
        while (min_rank := min(ranks, default=no_merge)) != no_merge:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            for left in range(max(index - 1, 0), min(index + 1, len(ranks))):
                ranks[left] = get_rank(parts[left] + parts[left + 1], no_merge)
        return parts == tokens


class Utf8StreamDecoder:
    """Decodes UTF-8 incrementally, buffering a partial character until all of its bytes have arrived.

    The buffer is the only state. Invalid bytes become U+FFFD, exactly as if the input were decoded in a single call.
    """

    # Lead bytes whose second byte has a narrower range than 0x80 to 0xBF (the Unicode Standard, table 3-7).
    _SECOND_BYTES = {
        0xE0: range(0xA0, 0xC0),
        0xED: range(0x80, 0xA0),
        0xF0: range(0x90, 0xC0),
        0xF4: range(0x80, 0x90),
    }
    _CONTINUATION = range(0x80, 0xC0)

    def __init__(self):
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Decode ``chunk`` and return the characters that it completes."""
        content = self._unfinished + chunk
        # UTF-8 is self-synchronising: the state after a chunk depends only on its last three bytes.
        self._unfinished = b""
        for byte in content[-3:]:
            self._unfinished = self._step(self._unfinished, byte)
        return content[: len(content) - len(self._unfinished)].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the input, treating any partial character as invalid."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")

    @classmethod
    def _step(cls, state: bytes, byte: int) -> bytes:
        allowed = (
            cls._SECOND_BYTES.get(state[0], cls._CONTINUATION)
            if len(state) == 1
            else cls._CONTINUATION
        )
        if state and byte in allowed:
            is_complete = len(state) == 1 + (state[0] >= 0xE0) + (state[0] >= 0xF0)
            return b"" if is_complete else state + bytes([byte])
        return bytes([byte]) if 0xC2 <= byte <= 0xF4 else b""
