"""Byte-level BPE as a finite-state transducer, and decoding of token streams.

A sequence of tokens is what BPE makes of its bytes exactly if every two
neighbours are what BPE makes of theirs. So the merges describe a transducer
that reads bytes and guesses where tokens end: a guess lives on while its
tokens fit and its open bytes begin some token. `MergeTransducer` turns it into
a deterministic one state by state, as texts need them. A state holds all
living guesses, and a token is emitted once they agree on it, at most a few
bytes after its end.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, islice
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from peerframe.llm.storage import free_buffers

# Contractions, words, numbers, signs and white space: the vocabulary's merges stay within one match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BATCH_TEXT = 1 << 21
DECODED_IDS = 1 << 19
DECODED_BYTES = 1 << 16
UNKNOWN = "�".encode()


def rank_file(folder: str | None = None) -> str:
    """The multilingual vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause Python's search for reference cycles, for code that makes very many objects and no cycles."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


class MergeTransducer:
    """Ids of single pieces of text, equal to merging the pair of lowest rank again and again.

    `most_steps` bounds the transitions kept; beyond it, they are built anew.
    """

    def __init__(self, ranks: dict[bytes, int], most_steps: int = 3 << 17) -> None:
        self.ranks, self.most_steps = ranks, most_steps
        self.inner = len(ranks)
        self.edges: dict[int, dict[bytes, list[bytes]]] = {0: {}, -1: {}}
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.guesses: list[tuple] = []
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        # A guess: ids not emitted yet, last whole token, bytes of the open one.
        self._state((((), b"", b""),))

    def _state(self, guesses: tuple) -> int:
        number = self.numbers.get(guesses)
        if number is None:
            number = self.numbers[guesses] = len(self.guesses)
            self.guesses.append(guesses)
        return number << 8

    def _fit(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens can be neighbours: no merge across their border comes before those that build them."""
        ranks, inner = self.ranks, self.inner
        lefts, rights = self._edge(left, -1), self._edge(right, 0)
        i, j = len(lefts) - 1, len(rights) - 1
        while True:
            x, y = lefts[i], rights[j]
            next_left = ranks[lefts[i - 1]] if i else inner
            next_right = ranks[rights[j - 1]] if j else inner
            across = ranks.get(x + y, inner)
            # Of equal merges the leftmost comes first.
            if across < next_left and across <= next_right and across < inner:
                return False
            if next_left == next_right == inner:
                return True
            if next_left <= next_right:
                i -= 1
            else:
                j -= 1

    def _edge(self, token: bytes, side: int) -> list[bytes]:
        """The token, and the parts at its first (0) or last (-1) byte from which it is merged, down to that byte."""
        known = self.edges[side]
        edge = known.get(token)
        if edge is None:
            edge = known[token] = [token]
            if len(token) > 1:
                edge += self._edge(self._halves(token)[side], side)
        return edge

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts that the last merge of a token joins."""
        ranks, parts = self.ranks, [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
            i = min((ranks[pair], i) for i, pair in pairs if pair in ranks)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Follow all guesses by one byte and emit what they agree on."""
        alive, ended, read = [], [], byte.to_bytes()
        beginnings, ranks = self.beginnings, self.ranks
        for ids, last, opened in self.guesses[state >> 8]:
            opened += read
            if opened in beginnings:
                guess = ids, last, opened
                alive.append(guess)
                if opened in ranks:
                    ended.append(guess)
        # The bytes so far have one encoding, so of all guesses exactly one can end a token here.
        while len(ended) > 1 and ended[0][1] and not self._fit(ended[0][1], ended[0][2]):
            del ended[0]
        ids, _, token = ended[0]
        alive.append(((*ids, ranks[token]), token, b""))
        agreed: tuple[int, ...] = ()
        while (head := alive[0][0][:1]) and all(ids[:1] == head for ids, _, _ in alive):
            agreed += head
            alive = [(ids[1:], last, opened) for ids, last, opened in alive]
        step = self.steps[state | byte] = self._state(tuple(alive)), agreed
        return step

    def encode(self, piece: bytes) -> list[int]:
        if len(self.steps) > self.most_steps:
            self._clear()
        state, found, steps = 0, [], self.steps
        for byte in piece:
            step = steps.get(state | byte) or self._step(state, byte)
            state = step[0]
            if step[1]:
                found += step[1]
        return [*found, *self.guesses[state >> 8][-1][0]]


class TextEncoder:
    """Ids of whole texts. Pieces that texts repeat are looked up; `most_bytes` bounds what is kept of them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, most_bytes: int = 1 << 27) -> None:
        import regex

        self.split = regex.compile(pattern)
        self.transducer = MergeTransducer(ranks)
        self.known: dict[str, bytes] = {}
        self.room = self.most_bytes = most_bytes

    def _learn(self, pieces: set[str]) -> None:
        if self.room < 0:
            self.known.clear()
            self.room = self.most_bytes
        # Pieces that begin alike pass through the same states, which are then still in the processor's cache.
        with no_cycle_search():
            for piece in sorted(pieces - self.known.keys()):
                ids = self.transducer.encode(piece.encode())
                self.known[piece] = pack(f"<{len(ids)}i", *ids)
                self.room -= 200 + len(piece) + 4 * len(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        found = [self.split.findall(text) if len(text) <= BATCH_TEXT else [] for text in texts]
        self._learn({*chain.from_iterable(found)})
        known = self.known
        return [
            b"".join([known[piece] for piece in pieces]) if pieces or not text else self._encode_long(text)
            for text, pieces in zip(texts, found, strict=True)
        ]

    def _encode_long(self, text: str) -> bytes:
        pieces, ids = (match.group() for match in self.split.finditer(text)), []
        while block := list(islice(pieces, BATCH_TEXT >> 4)):
            self._learn({*block})
            ids.append(b"".join([self.known[piece] for piece in block]))
        return b"".join(ids)


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every document: doc_id, ids.

    Null and empty texts have no ids. Rows stay as they are, repeated or
    without doc_id; other columns are dropped. `ranks_path` must exist on
    every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(read_ranks(ranks_path), pattern)
        for batch in batches:
            first, texts, held = 0, [], 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= BATCH_TEXT or row == batch.num_rows:
                    found = encoder.encode(texts)
                    upto = np.cumsum([0, *map(len, found)]) >> 2
                    ids = pa.Array.from_buffers(pa.int32(), int(upto[-1]), [None, pa.py_buffer(b"".join(found))])
                    lists = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), ids)
                    yield pa.record_batch([batch.column(0).slice(first, row - first), lists], ["doc_id", "ids"])
                    first, texts, held = row, [], 0
        free_buffers()

    kept = docs.select("doc_id", "text")
    schema = T.StructType([kept.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return kept.mapInArrow(run, schema)


def decode_stream(parts: Iterable[bytes]) -> Iterator[str]:
    """Text of bytes that arrive in parts cut anywhere.

    The decoder's state is the beginning of a character whose end has not come
    yet; it is given out with the part that completes it. Bytes that are not
    UTF-8 give the replacement character.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for part in parts:
        yield decoder.decode(part)
    yield decoder.decode(b"", True)


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Replace column `ids` by `text`, the text that the ids stand for.

    Null ids give a null text; ids outside the vocabulary and null ones in a
    list give the replacement character.
    """
    at = tokens.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_path)
        names = [UNKNOWN] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            names[rank] = token
        vocabulary = pa.array(names, pa.binary())
        for batch in batches:
            columns = batch.columns
            columns[at] = pa.concat_arrays([texts_of(part, vocabulary) for part in parts_of(columns[at])])
            yield pa.record_batch(columns, [*batch.schema.names[:at], "text", *batch.schema.names[at + 1 :]])
        free_buffers()

    fields = list(tokens.schema.fields)
    fields[at] = T.StructField("text", T.StringType())
    return tokens.mapInArrow(run, T.StructType(fields))


def parts_of(lists: pa.ListArray, size: int = DECODED_IDS) -> Iterator[pa.ListArray]:
    """Cut a column of lists into stretches of about `size` ids; a longer list is one of its own."""
    offsets, first = np.asarray(lists.offsets), 0
    while first < len(lists) or not first:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield lists.slice(first, last - first)
        first = last


def texts_of(lists: pa.ListArray, vocabulary: pa.BinaryArray) -> pa.Array:
    """Texts of lists of token ids; the vocabulary's last entry stands for all ids that it doesn't have."""
    offsets = np.asarray(lists.offsets)
    ids = lists.values[offsets[0] : offsets[-1]].fill_null(-1).to_numpy(zero_copy_only=False)
    unknown = len(vocabulary) - 1
    found = vocabulary.take(pa.array(np.where((ids >= 0) & (ids < unknown), ids, unknown))).cast(pa.large_binary())
    _, bytes_at, data = found.buffers()
    ends = np.frombuffer(bytes_at, np.int64)[offsets - offsets[0]].tolist()
    data = memoryview(data or b"")
    texts = [
        "".join(decode_stream(data[k : min(k + DECODED_BYTES, j)] for k in range(i, j, DECODED_BYTES)))
        for i, j in zip(ends, ends[1:])
    ]
    return pa.array(texts, pa.string(), mask=np.asarray(lists.is_null()))
