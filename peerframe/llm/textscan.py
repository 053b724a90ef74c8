"""Vectorised word scanning of Arrow text columns.

Words are the longest runs of characters other than space and the controls
tab to carriage return. All work happens on the UTF-8 bytes of a whole batch
at once: word borders come from a byte table and word hashes from one running
polynomial sum, so no Python loop touches single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(lower: bool = False) -> np.ndarray:
    """A 64-bit code for each byte; with lower, A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def byte_table(members: bytes | tuple[int, ...]) -> np.ndarray:
    """A table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


class Powers:
    """Powers of the hash base and of its inverse, extended as texts need them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))


class Chunk:
    """Consecutive texts of a batch as one byte array.

    `at` holds the byte offset of each text and the end of the last.
    """

    def __init__(self, first: int, data: np.ndarray, at: np.ndarray, powers: Powers) -> None:
        self.first, self.data, self.at, self.powers = first, data, at, powers
        inside = ~byte_table(SPACES)[data]
        self.inside = inside
        begins, ends = inside.copy(), inside.copy()
        np.greater(inside[1:], inside[:-1], out=begins[1:])
        np.greater(inside[:-1], inside[1:], out=ends[:-1])
        full = at[:-1] < at[1:]
        heads, tails = at[:-1][full], at[1:][full] - 1
        begins[heads] = inside[heads]
        ends[tails] = inside[tails]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        # Index of each text's first word, and the number of words at the end.
        self.words_at = np.searchsorted(self.starts, at)

    def __len__(self) -> int:
        return len(self.at) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words_at)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Number of marked bytes of each text."""
        at = self.at.tolist()
        return np.array([np.count_nonzero(marked[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)], np.int64)

    def running(self, codes: np.ndarray) -> np.ndarray:
        """Running polynomial sum, from which `spans` reads the hash of any span."""
        self.powers.reach(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * self.powers.up[: len(self.data)], out=total[1:])
        return total

    def spans(self, running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte spans; equal bytes have equal hashes wherever they stand."""
        return mix((running[ends] - running[starts]) * self.powers.down[starts])

    def text_of(self, items_at: np.ndarray) -> np.ndarray:
        """For items listed text by text, the index of each item's text."""
        return np.repeat(np.arange(len(self)), np.diff(items_at))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` consecutive items (texts' borders are the caller's matter)."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(0xFF51AFD7ED558CCD) + hashes[i : i + n]
    return mix(out)


def chunks(texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of about `size` bytes; a longer text is a chunk of its own.

    Null texts count as empty.
    """
    powers = Powers()
    parts = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    first = 0
    for part in parts:
        part = part.cast(pa.large_string())
        if part.null_count:
            part = part.fill_null("")
        if not len(part):
            continue
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        i = 0
        while i < len(part):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
            at = offsets[i : j + 1] - offsets[i]
            yield Chunk(first + i, data[offsets[i] : offsets[j]], at, powers)
            i = j
        first += len(part)
