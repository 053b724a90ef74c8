"""Corpus operators against plain Python versions, on small made-up rows with odd ones among them."""

import base64
import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peerframe.llm import chat, decontaminate, maintext, mixture, ngram_join, personal, quality, rans, separators
from peerframe.llm import tokenfiles, webarchive
from peerframe.llm.tokenizing import tokenizer_file

WORDS = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, extra string"


def prose(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdeé"), 5)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 400)
    near = [*long[:200], "changed", *long[201:]]
    texts = [None, "", "  \n ", "one", "one", "two words", "A b C d e", "a B c D e", " ".join(long), " ".join(near)]
    texts += [" ".join(prose(i, 120)) for i in range(5, 15)] + [" ".join(long), "x  y <|endoftext|> #2 \x1c é,  \n\n"]
    return [(i, t, [None, "b", "a"][i % 3], "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, none, rows):
    sets = {}
    for i, text, *_ in rows:
        w = WORDS.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    kept = ngram_join.keep_one(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if root[i] == i)
    assert ngram_join.near_duplicates(none).count() == 0


def test_bit_maps_never_rule_out_similar_sets():
    rng = np.random.default_rng(7)
    pairs = []
    for n in (1, 30, 500, 520, 5000, 40000):
        for share in (0.5, 0.8, 0.95, 1.0):
            own = rng.integers(0, 1 << 63, n).astype(np.uint64)
            kept = own[: max(1, int(n * share))]
            pairs.append((ngram_join.distinct(own), ngram_join.distinct(kept)))
    differ = ngram_join.differing_bits(*([ngram_join.bit_map(p[i]) for p in pairs] for i in (0, 1)))
    for (x, y), d in zip(pairs, differ.tolist(), strict=True):
        assert d <= len(np.setxor1d(x, y))
        assert ngram_join.can_reach(len(x) + len(y), d, 80) or len(y) < 0.8 * len(x)
    # Half a long text is told apart from the whole.
    assert not ngram_join.can_reach(60000, differ[-4], 80)
    assert len(ngram_join.differing_bits([], [])) == 0


def test_token_files_round_trip(docs, none, rows):
    from tokenizers import Tokenizer

    plain, start = Tokenizer.from_file(tokenizer_file()), 0
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokenfiles.encode_documents(docs).collect()}
    for i, text, *_ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert tokenfiles.encode_documents(none).count() == 0


def test_range_coder_round_trip_and_damage():
    ids = np.random.default_rng(3).zipf(1.3, 9000) % 700
    coder = rans.Coder(rans.shares(np.bincount(ids)))
    writer = tokenfiles.BlockWriter(coder, 4)
    writer.add(7, ids[:8000])
    writer.add(None, ids[8000:])
    data = b"".join(b + tokenfiles.END for b in writer.close())
    (at,) = tokenfiles.checkpoints(memoryview(data))
    part, first, doc_ids, null, lengths, back = tokenfiles.decode_block(memoryview(data), at, coder)
    assert (part, first, list(null), list(lengths)) == (4, 0, [False, True], [8000, 1000]) and (back == ids).all()
    with pytest.raises(ValueError, match="damaged"):
        tokenfiles.decode_block(memoryview(data[:5000] + b"?" + data[5001:]), at, coder)


def test_separator_scan_crosses_blocks(spark, docs, scratch_dir):
    path = os.path.join(scratch_dir, "flat")
    separators.write_flat(docs.coalesce(1), path, tokenizer_file())
    whole = separators.count_tokens(spark, path).orderBy("document").collect()
    assert whole == separators.count_tokens(spark, path, block_ids=7).orderBy("document").collect()
    assert len(whole) == docs.count() and whole[0].n_tokens == 0


def test_large_partitions_are_written_as_many_files(spark, scratch_dir):
    texts = [(i, " ".join(prose(i % 7, 60000))) for i in range(12)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    separators.write_flat(docs, f"{scratch_dir}/one", tokenizer_file(), file_rows=0)
    separators.write_flat(docs, f"{scratch_dir}/many", tokenizer_file(), file_rows=2)
    one, many = (separators.count_tokens(spark, f"{scratch_dir}/{x}").collect() for x in ("one", "many"))
    assert sorted(r.n_tokens for r in one) == sorted(r.n_tokens for r in many) and len(many) == 12
    assert len({r.file for r in one}) == 1 and len({r.file for r in many}) > 1


def test_large_partitions_are_written_as_many_archives(spark, scratch_dir):
    texts = [(i, " ".join(prose(i % 7, 60000))) for i in range(12)]
    pages = spark.createDataFrame(texts, "page_id long, html string").coalesce(1).selectExpr("page_id", "'u' AS url", "concat(html, page_id) AS html")
    webarchive.write_archive(pages, f"{scratch_dir}/archive", batch_bytes=1 << 17)
    sizes = [r.length for r in webarchive.read_raw(spark, f"{scratch_dir}/archive").collect()]
    assert len(sizes) > 1 and max(sizes) < webarchive.FILE_ROWS * (1 << 18)
    found = {r.page_id: bytes(r.payload).decode() for r in webarchive.read_archive(spark, f"{scratch_dir}/archive").collect()}
    assert found == {i: f"{text}{i}" for i, text in texts}


def test_mix_reaches_targets(docs, none, rows):
    got = mixture.mix_sizes(docs, (3, 1, 2), 1.5).collect()
    assert {r.doc_id: r["size"] for r in got} == {i: len(WORDS.findall(t or "")) for i, t, *_ in rows}
    taken, target, largest = collections.Counter(), {}, collections.Counter()
    for r in got:
        assert r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r["size"])
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    mixed = mixture.mix(docs, (3, 1, 2), 1.5)
    assert mixed.columns == docs.columns and sum(len(WORDS.findall(r.text or "")) for r in mixed.collect()) == sum(taken.values())
    assert mixture.mix_sizes(none, (1,), 1.5).count() == 0


def test_quality_learns_and_keeps_clean_text(spark, none):
    good = [(i, " ".join(prose(i, 90)) + "\n" + " ".join(prose(i + 500, 20)), 1) for i in range(60)]
    bad = [(i + 100, " ".join(w + "***" for w in prose(i, 90)), 0) for i in range(60)]
    rows = spark.createDataFrame([*good, *bad, (900, None, 1), (901, "same words here " * 40, 1)], "doc_id long, text string, y int")
    labels = rows.where("doc_id % 2 = 0").select("doc_id", F.col("y").alias("quality"))
    got = {r.doc_id: r for r in quality.judge(rows, quality.train(rows, labels)).collect()}
    assert all(got[i].kept == bool(y) for i, _, y in [*good, *bad])
    assert got[900].base_failed and got[900].n_words == 0 and got[901].n_repeat_words == 120 and got[901].base_failed
    assert quality.judge(none, quality.train(none, labels)).count() == 0


def test_one_of_each_group_stays_without_or_with_repeated_ids(spark):
    a, b = " ".join(prose(70, 40)), " ".join(prose(71, 40))
    rows = [(None, a, "s", "x"), (None, b, "s", "x"), (1, a, "s", "x"), (2, a, "s", "x"), (5, b, "s", "x"), (5, b, "s", "y"), (6, None, "s", "x")]
    kept = ngram_join.keep_one(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(0, a), (0, b), (1, a), (5, b), (6, "")])


def test_short_benchmark_items_are_found_unchanged(spark):
    docs = spark.createDataFrame([(1, "say Two Words. now"), (2, "two other words")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "two words"), (8, " ")], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.find_items(docs, items).collect()] == [(1, 7, 0, 3)]
    assert decontaminate.drop_leaks(docs, items).count() == 2 and decontaminate.drop_leaks(docs, items, 1).count() == 1


def test_benchmark_items_are_found_when_edited(spark, docs):
    items = [prose(i + 50, 24) for i in range(20)]
    texts = []
    for i, item in enumerate(items):
        edited = [*item[:9], "new", *item[10:]] if i % 2 else item
        texts.append((i, " ".join([*prose(i, 30), *edited, *prose(i + 9, 30)]).upper() if i == 4 else " ".join([*prose(i, 30), *edited])))
    table = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (99, None), (98, "too short")], "item_id long, text string")
    found = decontaminate.find_items(spark.createDataFrame(texts, "doc_id long, text string"), table).collect()
    found = {(r.doc_id, r.item_id): r.edits for r in found}
    assert {k for k in found if k[0] != 4} == {(i, i) for i in range(20) if i != 4} and found[1, 1] == 1 and found[2, 2] == 0
    assert decontaminate.find_items(docs, table).count() == 0
    assert decontaminate.drop_leaks(docs, table.limit(0)).count() == docs.count()


@pytest.mark.parametrize("n", [8, 12, 14, 15, 20, 27, 60])
def test_items_are_found_wherever_they_are_edited(n):
    """Recall by item length, with edits at every place and, for the worst case, spread evenly."""
    rng, most = np.random.default_rng(n), decontaminate.allowed_edits(n, 0.15)
    items, texts = [prose(n + 1000 * k, n) for k in range(10)], []
    for k, item in enumerate(items):
        for at in range(n):
            places = {at, *rng.integers(0, n, max(0, most - 1)).tolist()} if at % 2 else {n * i // (most + 1) for i in range(1, most + 1)}
            edited = list(item)
            for place in sorted(places if most else (), reverse=True):
                edited[place : place + 1] = [["new"], [], [item[place], "new"]][rng.integers(3)]
            texts.append(" ".join([*prose(at + 100, 20), *edited, *prose(at + 200, 20)]))
    index = decontaminate.Items([(k, " ".join(item)) for k, item in enumerate(items)], 8, 0.15)
    found = {}
    for chunk in decontaminate.chunks(pa.array(texts)):
        for text, item, edits, _ in index.search(decontaminate.word_hashes(chunk), chunk.words_at):
            assert item == (chunk.first + text) // n and edits <= most
            found[chunk.first + text] = edits
    assert len(found) >= (0.95 if most else 1) * len(texts)


def test_search_equals_comparing_every_item_with_every_text():
    items = [prose(i, 20) for i in range(8)]
    texts = [[*prose(50, 9), *items[i][:7], *["x"] * gap, *items[i][7 + gap :], "end"] for i in range(8) for gap in range(6)]
    index = decontaminate.Items([(i, " ".join(x)) for i, x in enumerate(items)], 1, 0.15)
    for chunk in decontaminate.chunks(pa.array([None, "", *map(" ".join, texts)])):
        words, at = decontaminate.word_hashes(chunk), chunk.words_at
        want = set()
        for t in range(len(chunk)):
            for i, item in enumerate(index.words):
                edits, end = decontaminate.edit_distance_within(item, words[at[t] : at[t + 1]])
                want |= {(t, i, edits, end)} if edits <= 3 else set()
        assert set(index.search(words, at)) == want and len(want) == 8 * 4


def test_personal_data_base_patterns_and_field(spark):
    # Made-up addresses and numbers.
    text = "é a.b@c.example x@y 10.0.0.256 10.0.0.1 or 4111 1111 1111 1111 +1 (212) 555-0147 call (020) 7946-0812 now"
    (row, empty) = personal.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    base = "email:2:15,ip:31:39,card:43:62"
    assert (row.n_email, row.n_ip, row.n_card) == (1, 1, 1)
    assert row.spans.startswith(base) and "phone" in row.spans
    assert empty.spans == "" and empty.base_sha256 == hashlib.sha256(b"").hexdigest()


# Made-up numbers and addresses, in sentences that the field was not trained on.
PRIVATE = """
Reach our office at {555-0134}.
If it rings, call {555-0119}, then wait.
Her new number is {(503) 555-0142}.
Call us at {(020) 7946-0812} now
please phone {0131 4960 221} after six
fax {030/5550-199}; we answer soon
Questions? Write to {lee(at)example.com}, please.
It was sent by {maria.w[at]example.net}.
ask {j_smith(at)mail.example.org} for a copy
our clerk ({bo(at)example.org}) knows
The router {2001:db8::1} did not answer.
packets went to {2001:db8:85a3::8a2e:370:7334}, then back
we pinged {fe80::1} and {2001:db8:0:0:1:0:0:1}.
traffic from {fd12:3456:789a::1}.
My mobile: {0171 555 0188}
ring {555.010.2233} or {555.010.2234}
"""
HARMLESS = """
In 1997 there were 12,500 of them, 40% more than in 1990.
The match ended 4-2 after 120 minutes.
Train 504 leaves at 17:45 from platform 9.
See pages 210-245 and table 3.4.
Release 4.11.2 of 2023-02-01 fixes 31 bugs.
The house at 1600 Long Street was sold for 350,000 dollars in 2004.
It took 1:02:33 to run 21.1 km.
The population is 1204500.
"""


def marked(line: str) -> tuple[str, list[tuple[int, int]]]:
    """The line without braces, and the spans that they enclosed."""
    spans = [(m.start() - 2 * i, m.end() - 2 * i - 2) for i, m in enumerate(re.finditer("{[^}]*}", line))]
    return re.sub("[{}]", "", line), spans


def test_field_finds_new_personal_data():
    field, found, n = personal.Field(), 0, 0
    for text, spans in map(marked, filter(None, PRIVATE.splitlines())):
        (got,) = personal.field_spans([text], field, [personal.base_spans(text)])
        found += sum(any(a < end and start < b for _, start, end in got) for a, b in spans)
        n += len(spans)
    assert found >= 0.9 * n
    lines = HARMLESS.split("\n")
    assert sum(map(len, personal.field_spans(lines, field, [[] for _ in lines]))) <= 1


def test_field_spans_are_exact_and_never_overlap():
    field, exact, n = personal.Field(), 0, 0
    lines = list(filter(None, (PRIVATE + HARMLESS).splitlines()))
    texts = ["\n".join(lines[i:] + lines[:i]) for i in range(0, len(lines), 5)] + lines
    for text, spans in map(marked, texts):
        (got,) = personal.field_spans([text], field, [personal.base_spans(text)])
        places = sorted((start, end) for _, start, end in got)
        assert all(a[1] <= b[0] for a, b in zip(places, places[1:]))
        exact += len(set(places) & set(spans))
        n += len(spans)
    assert exact >= 0.9 * n
    text = "x " * 50 + "call (020) 7946-0812 now" + " y" * 50 + " 12 " + "z" * 90
    parts = list(personal.stretches(text))
    assert len(parts) == 2 and "call (020) 7946-0812 now y" in text[slice(*parts[0])] and parts[1][1] == len(text)


def test_main_text_by_minimum_cut():
    page = """<nav><a href=/>Home</a></nav><div id=x><h1>A title</h1><p>First &amp; long paragraph with many words that go on
    and on until this sentence ends.</p><p>Short.</p><p>Second long paragraph with many words, which also ends in due time.</p></div>
    <section class="reader-comments"><p>I like this very much, it is a nice text about many things.</p></section><footer>2024</footer>"""
    text = maintext.main_text(page)
    assert "First & long paragraph with many words that go on and on" in text and "Short." in text
    assert "like this" not in text and "Home" not in text and maintext.main_text(None) == ""
    rng = np.random.default_rng(0)
    for _ in range(200):
        n = int(rng.integers(1, 8))
        leans, edges = rng.normal(size=n).tolist(), [(i, int(rng.integers(0, n)), float(rng.random())) for i in range(n)]
        edges = [e for e in edges if e[0] != e[1]]

        def cost(side, leans=leans, edges=edges):
            return sum(abs(x) for x, s in zip(leans, side) if (x > 0) != bool(s)) + sum(w for i, j, w in edges if side[i] != side[j])

        best = min(cost([k >> i & 1 for i in range(n)]) for k in range(2**n))
        assert cost([int(s) for s in maintext.minimum_cut(leans, edges)]) == pytest.approx(best)


SENTENCE = "This sentence of the article has a good many words, so that it reads like prose and ends well."
ARTICLE = f"<h1>Title</h1><p>{SENTENCE}</p><p>Short one.</p><p>{SENTENCE} {SENTENCE}</p>"


@pytest.mark.parametrize(
    "page",
    [
        "<body class='right-sidebar'><article>{}</article>{}",
        "<body><div class='content with-sidebar'><div>{}</div></div>{}",
        "<body><div class='sidebar-layout'><div>{}</div>{}</div>",
        "<body><article class='post has-related'>{}</article>{}",
        "<body><article class='post related'>{}</article>{}",
        "<body><form id='page'><div>{}</div>{}</form>",
        "<body class='sidebar'><main>{}</main>{}",
    ],
)
def test_names_of_wrappers_do_not_hide_the_article(page):
    beside = f"""<div class="sidebar"><a href=/x>Link</a><p>Sign up now.</p></div><div id="comments"><p>Reader: {SENTENCE}</p></div>
    <div class="share">Share this</div><footer>Imprint</footer>"""
    text = maintext.main_text(page.format(ARTICLE, beside))
    assert text.removeprefix("Title ") == f"{SENTENCE} Short one. {SENTENCE} {SENTENCE}"


@pytest.mark.parametrize(
    "hidden",
    [
        "<svg class=icon />",
        "<svg viewBox='0 0 1 1'><path d='M0 0'/><title>Icon</title></svg>",
        "<svg><path d='M0 0'>",
        "<div><select><option>One</div>",
        "<div><button>Menu</div>",
        "<div><object data=x>Film</div>",
        "<p><button>Menu</p>",
        "<a href=/><object>Film</a>",
        "<template><div><p>Unseen</p></div></template>",
        "<script>'<p>'</script>",
    ],
)
def test_hidden_elements_end_where_they_should(hidden):
    page = f"<body><article><p>{SENTENCE}</p>{hidden}<p>{SENTENCE}</p></article><svg></svg><select></select><button></button><object></object>"
    assert maintext.main_text(page) == f"{SENTENCE} {SENTENCE}"
    inside = f"<article><p>Before {'<svg />' if 'icon' in hidden else '<button>Menu</button>'} after.</p></article>"
    assert maintext.main_text(inside) == "Before after."


def test_chat_keeps_similar_names_apart(spark):
    # Made-up turns of two speakers whose names differ only in a space.
    turns = spark.createDataFrame([(1, 0, "a b", "x"), (1, 1, "a_b", "y")], "conv_id long, turn long, role string, text string")
    got = chat.rotate(turns).collect()
    assert len(got) == 4 and len({r.perspective for r in got}) == 2 and not any(" " in r.speaker for r in got)
    assert chat.rotate(turns.limit(0)).count() == 0


def test_archives_round_trip(spark):
    big = "<p>ä</p>" * 30000
    rows = [(1, "http://a b", big), (2, None, big), (3, "u", None), (4, "u", ""), (5, "u", "x\r\n\r\nWARC/1.1\r\n"), (5, "u", "other")]
    rows += [(7, "u", big + "x"), (7, "v", big + "x"), (6, "u", big + "x"), (None, "u", "none"), (None, "u", "none")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = webarchive.archive_pages(pages).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    want = [(i, len((h or "").encode()), digest(h), {1: 2, 3: 4, 6: 7}.get(i)) for i, _, h in rows]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(key, want)) == sorted(key((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to)) for r in got)
    assert all(r.record_type == ("response" if r.refers_to is None else "revisit") for r in got)
    assert webarchive.archive_pages(pages.limit(0)).count() == 0


def test_revisits_name_a_record_of_the_archive(spark, scratch_dir):
    path = f"{scratch_dir}/archive"
    pages = spark.createDataFrame([(i, None, "same" * (i % 2)) for i in range(9)], "page_id long, url string, html string")
    webarchive.write_archive(pages, path)
    headers = [h for f in webarchive.read_raw(spark, path).collect() for h, _ in webarchive.records(bytes(f.content))]
    responses = {h["WARC-Record-ID"] for h in headers if h["WARC-Type"] == "response"}
    assert len(responses) == 2 and len({h["WARC-Record-ID"] for h in headers}) == 9
    assert {h["WARC-Refers-To"] for h in headers if h["WARC-Type"] == "revisit"} == responses


def test_chat_rotates_every_speaker(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, None, "<|im_end|>")]
    got = chat.rotate(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == 12 and {r.perspective for r in got} == {"ann", "bob", "unknown"}
    for r in got:
        assert r.trained == (r.speaker == r.perspective) == (r.mask_end > r.mask_start)
        assert r.rendered.count("<|im_end|>") == 1
