"""Fast exact tokenization with a byte-level BPE tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa

from peerframe.llm.textscan import Chunk, byte_codes, byte_table, chunks

# Last bytes of the white space characters outside ASCII.
_WIDE_SPACE_ENDS = (*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
# Signs that start a new token after a letter, and that no special token holds.
_SIGNS = b'.,;:!?"*#$%&()-/=+@'


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_characters() -> list[str]:
    """The printable character by which byte-level BPE names each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PieceTokenizer:
    """Token ids of whole texts, equal to encoding each text in one call.

    The tokenizer's own pattern always breaks before white space that follows
    a word and before a sign that follows a letter. Texts are cut there into
    pieces. Each distinct piece is encoded once and looked up later; a single
    Latin word goes to the BPE model directly.
    """

    def __init__(self, path: str, most_bytes: int = 1 << 27) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.names = np.array([ord(c) for c in byte_characters()], "<u4")
        self.known: dict[bytes, bytes] = {}
        self.room = self.most_bytes = most_bytes

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For chunks of the texts: index of the first, all ids (uint32), and where each text's ids begin and end."""
        codes, tables = byte_codes(), [byte_table(x) for x in (_WIDE_SPACE_ENDS, _LETTERS, _SIGNS)]
        for chunk in chunks(texts):
            starts = self._cuts(chunk, *tables)
            ends = np.append(starts[1:], len(chunk.data)) if len(starts) else starts
            keys = chunk.spans(chunk.running(codes), starts, ends)
            order = np.argsort(keys)
            ranked = keys[order]
            is_new = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
            first, which = order[is_new], np.empty(len(keys), np.int64)
            which[order] = np.cumsum(is_new) - 1
            data = chunk.data.tobytes()
            found = self._lookup([data[i:j] for i, j in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
            sizes = np.fromiter(map(len, found), np.int64, len(found)) >> 2
            begin = np.cumsum(sizes) - sizes
            n = sizes[which]
            upto = np.append(0, np.cumsum(n))
            flat = np.frombuffer(b"".join(found), np.uint32)
            ids = flat[np.arange(upto[-1]) + np.repeat(begin[which] - upto[:-1], n)]
            yield chunk.first, ids, upto[np.searchsorted(starts, chunk.at)]

    @staticmethod
    def _cuts(chunk: Chunk, wide: np.ndarray, letters: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Where pieces start.

        A word that ends in white space outside ASCII stays joined to what
        follows, since the tokenizer takes a run of white space as a whole.
        """
        data, ends = chunk.data, chunk.ends
        joined = wide[data[ends - 1]]
        doubtful = np.flatnonzero(joined)
        last = ends[doubtful]
        joined[doubtful] = (data[np.maximum(last - 2, 0)] == 0xC2) | ((data[np.maximum(last - 3, 0)] & 0xFC) == 0xE0)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[ends[~joined]] = True
        at = np.flatnonzero(signs[data[1:]]) + 1
        before = data[at - 1]
        # The two-byte letters from À to ÿ start with 0xC3.
        latin = (at > 1) & (data[np.maximum(at - 2, 0)] == 0xC3) & (before != 0x97) & (before != 0xB7)
        is_cut[at[letters[before] | latin]] = True
        is_cut[chunk.at] = True
        return np.flatnonzero(is_cut[:-1])

    def _lookup(self, pieces: list[bytes]) -> list[bytes]:
        known = self.known
        if self.room < 0:
            self.forget()
        new = [piece for piece in pieces if piece not in known]
        if new:
            data = b"".join(new)
            lengths = np.fromiter(map(len, new), np.int64, len(new))
            ends = np.cumsum(lengths)
            # A task's memory holds the piece, its ids and their place in the table.
            self.room -= 2 * len(data) + 200 * len(new)
            named = self.names[np.frombuffer(data, np.uint8)].tobytes().decode("utf-32-le")
            words = self._latin_words(np.frombuffer(data, np.uint8), ends - lengths, ends)
            tokenize = self.model.tokenize
            starts, ends = (ends - lengths).tolist(), ends.tolist()
            for i in np.flatnonzero(words).tolist():
                ids = [t.id for t in tokenize(named[starts[i] : ends[i]])]
                known[new[i]] = pack(f"<{len(ids)}I", *ids)
            others = [new[i] for i in np.flatnonzero(~words).tolist()]
            encoded = self.tokenizer.encode_batch([p.decode() for p in others], add_special_tokens=False)
            for piece, encoding in zip(others, encoded, strict=True):
                known[piece] = pack(f"<{len(encoding.ids)}I", *encoding.ids)
        return [known[p] for p in pieces]

    @staticmethod
    def _latin_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which pieces are letters below U+0240 only, after one space at most."""
        follows = np.append(0, data[:-1])
        wide = (data >= 0xC3) & (data <= 0xC8)
        # Times and division signs stand among the letters from À to ÿ.
        within = (data >= 0x80) & (data < 0xC0) & (follows >= 0xC3) & (follows <= 0xC8)
        within &= ~((follows == 0xC3) & ((data == 0x97) | (data == 0xB7)))
        others = np.append(0, np.cumsum(~(byte_table(_LETTERS)[data] | wide | within)))
        begins = starts + (data[starts] == 0x20)
        return (begins < ends) & (others[ends] == others[begins])

    def forget(self) -> None:
        """Free the memory of the pieces known so far."""
        self.known.clear()
        self.room = self.most_bytes


@lru_cache(maxsize=1)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of a file, kept for the next tasks of the same process; each task forgets its pieces when it ends."""
    return PieceTokenizer(path)
