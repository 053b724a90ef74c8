"""Range asymmetric numeral system over token ids, with a static frequency table.

A block's ids are dealt out in turn to a fixed number of interleaved coder
states, so that numpy codes one id of every state at a time.
"""

from __future__ import annotations

import numpy as np

BITS = 20
LANES = 1024
_LOW = np.uint64(1 << 31)
_MASK = np.uint64((1 << BITS) - 1)


def shares(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to 2^BITS, with at least 1 for every id that occurs."""
    seen = np.flatnonzero(counts)
    if len(seen) > 1 << BITS:
        raise ValueError(f"{len(seen)} different ids, more than the {1 << BITS} that the table can hold")
    out = np.zeros(len(counts), np.int64)
    if len(seen):
        spare = (1 << BITS) - len(seen)
        part = counts[seen] / counts[seen].sum() * spare
        out[seen] = 1 + part.astype(np.int64)
        rest = (1 << BITS) - out.sum()
        out[seen[np.argsort(part.astype(np.int64) - part, kind="stable")[:rest]]] += 1
    return out


class Coder:
    def __init__(self, frequencies: np.ndarray) -> None:
        self.width = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.width) - self.width
        self.id_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final states and the 32-bit words that the decoder reads in order."""
        state = np.full(LANES, _LOW, np.uint64)
        width, start = self.width[ids], self.start[ids]
        words = []
        for i in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            w = width[i : i + LANES]
            x = state[: len(w)]
            full = x >= w << np.uint64(63 - BITS)
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> np.uint64(32), x)
            q = x // w
            state[: len(w)] = (q << np.uint64(BITS)) + (x - q * w) + start[i : i + LANES]
        return state, np.concatenate([np.zeros(0, np.uint32), *reversed(words)])

    def decode(self, n: int, state: np.ndarray, words: np.ndarray) -> np.ndarray:
        out = np.empty(n, np.uint32)
        state, read = state.copy(), 0
        words = words.astype(np.uint64)
        for i in range(0, n, LANES):
            x = state[: min(LANES, n - i)]
            slot = x & _MASK
            ids = self.id_at[slot]
            out[i : i + LANES] = ids
            x = self.width[ids] * (x >> np.uint64(BITS)) + slot - self.start[ids]
            short = np.flatnonzero(x < _LOW)
            x[short] = (x[short] << np.uint64(32)) | words[read : read + len(short)]
            read += len(short)
            state[: len(x)] = x
        return out
