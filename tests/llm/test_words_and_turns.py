"""Spelling variants, the conversation trie and the BPE transducer against plain Python versions, on made-up rows."""

import collections
import hashlib
import itertools
import random

import numpy as np
import pytest
import tiktoken

from peerframe.llm import bpe_transducer, conversation_trie, spelling


@pytest.fixture(scope="module")
def ranks():
    return bpe_transducer.read_ranks(bpe_transducer.rank_file())


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding("own", pat_str=bpe_transducer.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_transducer_equals_merging_by_rank(ranks, encoding, monkeypatch):
    rnd, tokens = random.Random(3), list(ranks)
    texts = ["", "a" * 5000, " " * 3000 + "x", "   á \U0001f600é的一是 don't 12 34.5%\n\n  end"]
    texts += [b"".join(rnd.choices(tokens, k=6)).decode(errors="replace") for _ in range(3000)]
    monkeypatch.setattr(bpe_transducer, "BATCH_TEXT", 4000)
    encoder = bpe_transducer.TextEncoder(ranks, most_bytes=100_000)
    encoder.transducer.most_steps = 2000
    for i in range(0, len(texts), 50):
        found = [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode(texts[i : i + 50])]
        assert found == [encoding.encode_ordinary(text) for text in texts[i : i + 50]]


def test_encode_and_decode_documents(spark, encoding):
    texts = [None, "", "one", "one", "Größe 的 " * 300, "\U0001f600" * 50]
    docs = spark.createDataFrame([(None if t == "" else i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    path = bpe_transducer.rank_file()
    tokens = bpe_transducer.encode(docs.coalesce(1), path)
    rows = tokens.collect()
    assert [r.ids for r in rows] == [encoding.encode_ordinary(t or "") for t in texts]
    assert [r.text for r in bpe_transducer.decode(tokens, path).collect()] == [t or "" for t in texts]
    assert bpe_transducer.decode(bpe_transducer.encode(docs.limit(0), path), path).count() == 0
    odd = spark.createDataFrame([(1, None), (2, [10**6, None])], "doc_id long, ids array<int>")
    assert [r.text for r in bpe_transducer.decode(odd.coalesce(1), path).collect()] == [None, "��"]


def test_stream_decoding_holds_back_unfinished_characters():
    data = "aé的\U0001f600z".encode()
    for size in (1, 2, 3, 5):
        parts = list(bpe_transducer.decode_stream(data[i : i + size] for i in range(0, len(data), size)))
        assert "".join(parts) == data.decode() and "�" not in "".join(parts)
    assert "".join(bpe_transducer.decode_stream([b"a\xe7", b"z\xf0\x9f"])) == "a�z�"


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_brute_force(spark):
    rnd = random.Random(5)
    words = {"aaaaaaa", "aaaaaaaa", "baaaaaaa", "x" * 3000, "x" * 3001, "àaaaaaa"}
    words |= {"".join(rnd.choices("ab", k=rnd.choice((7, 8, 9)))) for _ in range(150)}
    words |= {"".join(rnd.choices("abcdé", k=8)) for _ in range(200)}
    counts = {word: rnd.choice((2, 3, 30, 400, 400, 5000)) for word in sorted(words)}
    near = collections.defaultdict(list)
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    want = {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    table = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    for shard_words in (100_000, 20):
        got = spelling.variants(table, shard_words=shard_words).collect()
        assert len(got) == len(want) and {r.word: tuple(r)[1:] for r in got} == want
    assert spelling.variants(table.limit(0)).count() == 0


def test_letter_runs_are_whole(spark):
    # Made-up text; the run of 7 letters has an upper-case É, which stays.
    docs = spark.createDataFrame([(1, "short ABCDEFG1abcdefgh ÉTAGÈRE"), (2, None), (None, "abcdefgh")], "doc_id long, text string")
    runs = [r.run for r in spelling.letter_runs(docs).collect()]
    assert sorted(runs) == ["abcdefg", "abcdefgh", "abcdefgh", "ÉtagÈre"]
    counts = spelling.word_counts(spelling.letter_runs(docs).withColumnRenamed("run", "word")).collect()
    assert [tuple(r) for r in counts] == [("abcdefgh", 2)]


def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ending = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
        ending[tuple(turns)].append(c)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(found) - 1) * len(path[-1][1].encode()) if path else 0
    return [
        (
            min(found), len(path), min(members[path[:-1]]) if path else None, len(found), children[path], leaves[path],
            saved[path], hashlib.sha256(",".join(map(str, sorted(ending[path]))).encode()).hexdigest(),
        )
        for path, found in members.items()
    ]


def test_trie_matches_brute_force(spark, monkeypatch):
    # Made-up turns: few different ones, so that many conversations begin alike.
    rnd = random.Random(8)
    talks = {c: [(rnd.choice(("user", "")), rnd.choice(("é", "yes", ""))) for _ in range(rnd.randint(1, 6))] for c in range(150)}
    talks |= {c: [("system", "Hello")] * 5 for c in range(200, 260)} | {300: [("system", "Hello")] * 40}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, t in talks.items() for i, (role, text) in enumerate(t)]
    rnd.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, keys string")
    found = conversation_trie.sequences(table)
    empty = spark.createDataFrame([(900, [], [])], found.schema)
    want = sorted(map(str, trie(talks | {900: []})))
    monkeypatch.setattr(conversation_trie, "ID_BLOCK", 7)
    for shard_turns in (1_000_000, 60):
        got = conversation_trie.nodes(found.unionByName(empty), shard_turns).collect()
        assert sorted(str(tuple(r)) for r in got) == want
    assert conversation_trie.nodes(conversation_trie.sequences(table.limit(0))).count() == 0


def test_double_array_walks_only_what_was_packed():
    labels, lengths = np.array([5, 1, 5, 9, 0, 9]), np.array([2, 2, 1, 1])
    packed = conversation_trie.DoubleArray(labels, np.array([0, 2, 4, 5]), lengths)
    at = packed.walk(np.zeros(3, np.int64), np.array([5, 5, 9]))
    assert at[0] == at[1] != at[2] and packed.walk(at[:2], np.array([1, 9])).min() > 0
    with pytest.raises(KeyError):
        packed.walk(at[2:], np.array([1]))
