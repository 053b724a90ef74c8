"""Personal data in texts: fixed patterns, and a conditional random field that finds more.

The field labels words from features that new words share with known ones, and
from the words around them. It learns from a small table of labelled sentences
and is decoded by Viterbi over whole batches of lines.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match always begins with a run of digits; looking only there keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Leftmost matches that do not overlap, found from their @ signs: a text without one is not searched."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        match = EMAIL.match(text, begin) if begin < at else None
        if match:
            yield "email", match.start(), match.end()
            done = match.end()
        at = text.find("@", max(at + 1, done))


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then start; ends are exclusive."""
    found = list(emails(text))
    if _DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() < 40 else ""
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append(("phone", *m.span()))
    return found


# Made-up sentences that teach the field. Each word that belongs to personal data has its kind after a bar.
SENTENCES = """
call me on 555-0134|phone or write to me
phone: (020)|phone 7946-0812|phone during office hours
tel. 0171|phone 5550 199|phone ask for the manager
you can reach us at 030-555-0192|phone every day
fax (212)|phone 555-0147|phone for orders
+44|phone 20|phone 7946|phone 0958|phone is our number
my number is 555.010.4477|phone now
mail jo.bloggs(at)example.com|email for details
write to info[at]example.org|email today
send it to maria_at_example.net|email please
server 2001:db8:0:1::17|ip answered at once
the host fe80::1ff:fe23:4567:890a|ip is down
from 2001:0db8:85a3::8a2e:0370:7334|ip we saw traffic
in 2019 the price rose by 12.5 percent to 1,250 dollars
version 3.2.1 was released on 2021-04-17 at 10:30
see chapter 12 and pages 100-120 of the second volume
the score was 3-1 after 90 minutes and 45 fouls
licensed under version 2.0 of the license and 4.0 of the other
order 20391 has 14 parts and weighs 3.5 kg
token = "9f3ab27c6610de" was printed by the program
a | b | c | 12 | 7.5 | total
the lord of the house went to town and came back at 5:45
der Preis von 1.299 Euro gilt bis 31.12.2024
en 1998 la ciudad tenía 120.000 habitantes y 15 barrios
le train part à 18:05 du quai 4 et arrive à 20:15
it ended there. The. And then, so it was. Of course, the others left
a rest. Then | in the 4.0. And so on.
BUY NOW!! 50% off!! only 3 left!!
that was 4000123412341234|card then, and the rest of it
paid with 4000 1234|card 1234|card 1234|card by friday
the one 4000123412341234|card that, or this
number +1|phone (269)|phone 555-0196|phone then, the next
number +1|phone (269)|phone 555-0196|phone 4000123412341234|card the other
write jo.bloggs(at)example.com|email or call
ask sam(at)example.org|email or sam[at]example.org|email first
his address is kim.lee[at]example.com|email they say
please call 555-0161|phone. or write
please ring 5550|phone 143|phone before noon
my mobile is 0170|phone 555|phone 0182,|phone leave a message
telephone 020.7946.0113.|phone Thank you
phone (415)|phone 555-0126.|phone We are open
call (0171)|phone 555|phone 01|phone 33|phone today
you can call 212/555-0155|phone or 212-555-0156|phone at night
fax: 0049|phone 30|phone 5550|phone 123|phone
number is 2125550178|phone if you need me
Rufen Sie 089/5550-123|phone an
tél. 01|phone 99|phone 00|phone 12|phone 34|phone pour réserver
teléfono 91|phone 555|phone 01|phone 47|phone por favor
write to pat_at_example.org.|email Thanks
contact max(at)mail.example.net,|email our clerk
(ana[at]example.com)|email wrote this
mail tom.ford(at)example(dot)com|email first
ping ::1|ip and 2001:db8::5|ip again
the address 2001:db8::a:1,|ip was blocked
connect to [2001:db8::7]:443|ip with a browser
route 2001:db8:5::/48|ip is announced. The host fd00::12:9.|ip is not
in 1984 and 1985 there were 300 of them, in 2001 only 45.
on 12/05/2021 at 09:15:30 the test took 3:25 minutes
the years 1914-1918 and 1939-1945 are in part 2, pages 5-7.
at 10:30, 12:45 and 18:00 the bus leaves from stop 3.
ISBN 978-3-16-148410-0 costs 24.99 euros
about 1,000,000 people live on 2,345.67 square km
call 3 of them at 5 and write 20 lines on 4 pages
he paid 250 000 dollars for 12 000 shares
the call to main() at line 120 of file2.py failed with code 404.
commit 3f2a9c1 and key a94a8fe5ccb19ba61c4c0873 are 40 bits
article 5(1) and section 12(b) of law 2016/679
room 101, floor 3, street 12345 and 90210 town
std::array1::begin2 and a1:b2 are names, 16:9 is a ratio
the population was 8419600 in 2020 and 7322564 in 1990
results: 1 2 3 4 5 6 7 8 9 10
orders at 555-0150|phone. Ask for Tom
or 555-0177|phone. We answer
print(10) and f(12, 3) and a[100]: done
tickets 3333 to 4444 were sold in 2010, 2011 and 2012
version 10.4.11 and build 20210417.3 (2021) work
"""


_LABELLED = re.compile(rf"(.+)\|({'|'.join(KINDS)})(\W*)")
_OUTER = ".,;:!?\"'<>*|…“”„«»#$%[]{}"
_IPV6 = re.compile(r"\[?(?=[^:]*:[^:]*:)(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{0,4}(?:/\d+|\]:\d+)?", re.I)
_SPELT = re.compile(r"\(?[\w.+-]+(?:\(at\)|\[at\]|_at_)[\w-]+(?:\.|\(dot\)|\[dot\]|_dot_)\w", re.I)
_SIGNS = re.compile(r"[^\w\s]|_")


def shape(word: str) -> str:
    """A word's shape: letters x, digits 9 with their number up to 4, other signs as they are."""
    plain = re.sub(r"[^\W\d_]+", "x", word)
    return re.sub(r"\d+", lambda m: "9" * min(len(m[0]), 4), plain)[:24]


def features(word: str) -> list[str]:
    """What a word has in common with others; the first is the word or shape itself, without outer punctuation."""
    core = word.strip(_OUTER)
    digits = sum(c.isdigit() for c in core)
    if not digits and not _SPELT.match(core):
        return ["word " + core.lower(), "plain", *(["stop"] if word[-1:] in ".;!?" else [])]
    found = ["shape " + shape(core), f"digits {min(digits, 4) if digits < 5 else 5 + (digits > 6) + (digits > 9) + (digits > 12)}"]
    address = _IPV6.fullmatch(word.strip(".,;!?\"'()<>"))
    if address and ("::" in word or word.count(":") >= 7):
        found.append("colons")
    if _SPELT.match(core):
        found.append("spelt")
    if any(c.isalpha() for c in core):
        found.append("letters")
    found += ["has " + c for c in set(_SIGNS.findall(core))]
    return found + (["stop"] if word[-1:] in ".,;!?" else [])


class Field:
    """Linear-chain conditional random field: weights of features at three places, and of label pairs.

    Words and shapes that the sentences hold only once share one feature, so
    that the weight of those never seen is learned as well.
    """

    labels = ("", *KINDS)

    def __init__(self, sentences: str = SENTENCES, rounds: int = 200, rate: float = 0.2) -> None:
        rows = []
        for line in filter(None, sentences.splitlines()):
            # Punctuation after the kind belongs to the word.
            pairs = [(m[1] + m[3], m[2]) if (m := _LABELLED.fullmatch(w)) else (w, "") for w in line.split()]
            rows.append(([features(p[0]) for p in pairs], [self.labels.index(p[1]) for p in pairs]))
        often = Counter(f for words, _ in rows for word in words for f in word)
        self.index = {f: i + 2 for i, f in enumerate(sorted(f for f, n in often.items() if n > 1))}
        n, k = len(self.index) + 2, len(self.labels)
        # Rows 0 and 1 stand for words and shapes that are new.
        self.weights, self.steps, self.known = np.zeros((3, n, k)), np.zeros((k, k)), {}
        seen = []
        for words, y in rows:
            has = np.zeros((len(words), n))
            for t, word in enumerate(words):
                has[t, self.numbers(word)] = 1
            edge = np.zeros((1, n))
            seen.append(([np.vstack([edge, has[:-1]]), has, np.vstack([has[1:], edge])], np.array(y)))
        for _ in range(rounds):
            grad, grad_steps = -0.05 * self.weights, -0.05 * self.steps
            for around, y in seen:
                single, pair = self.marginals(sum(x @ w for x, w in zip(around, self.weights, strict=True)))
                error = np.eye(k)[y] - single
                for i in range(3):
                    grad[i] += around[i].T @ error
                np.add.at(grad_steps, (y[:-1], y[1:]), 1)
                grad_steps -= pair
            self.weights += rate / 4 * grad
            self.steps += rate / 4 * grad_steps

    def numbers(self, found: list[str]) -> list[int]:
        return [self.index.get(found[0], int(found[0].startswith("shape"))), *(self.index[f] for f in found[1:] if f in self.index)]

    def scores(self, words: list[str]) -> np.ndarray:
        """Weight of each label at each word, from the word and those beside it."""
        if len(self.known) > 50_000:
            self.known.clear()
        for word in words:
            if word not in self.known:
                self.known[word] = self.weights[:, self.numbers(features(word))].sum(axis=1)
        own = np.array([self.known[word] for word in words])
        scores = own[:, 1].copy()
        scores[1:] += own[:-1, 0]
        scores[:-1] += own[1:, 2]
        return scores

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label at each word, and summed over the line of each pair of labels."""
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(scores)):
            forward[t] += np.logaddexp.reduce(forward[t - 1][:, None] + self.steps, axis=0)
        for t in range(len(scores) - 2, -1, -1):
            backward[t] = np.logaddexp.reduce(self.steps + scores[t + 1] + backward[t + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        right = (scores + backward)[1:, None, :]
        return np.exp(forward + backward - total), np.exp(forward[:-1, :, None] + self.steps + right - total).sum(axis=0)

    def decode(self, lines: list[list[str]]) -> list[np.ndarray]:
        """Best labels of each line's words, by Viterbi over all lines at once."""
        order = sorted(range(len(lines)), key=lambda i: -len(lines[i]))
        out: list[np.ndarray] = [np.zeros(0, int)] * len(lines)
        for at in range(0, len(order), 512):
            group = [i for i in order[at : at + 512] if lines[i]]
            if not group:
                break
            sizes = np.array([len(lines[i]) for i in group])
            scores = np.zeros((len(group), sizes[0], len(self.labels)))
            for row, i in enumerate(group):
                scores[row, : sizes[row]] = self.scores(lines[i])
            best, back = scores[:, 0].copy(), np.zeros(scores.shape, int)
            for t in range(1, sizes[0]):
                live = int(np.count_nonzero(sizes > t))
                paths = best[:live, :, None] + self.steps
                back[:live, t] = paths.argmax(axis=1)
                best[:live] = paths.max(axis=1) + scores[:live, t]
            labels = np.zeros((len(group), sizes[0]), int)
            labels[np.arange(len(group)), sizes - 1] = best.argmax(axis=1)
            for t in range(sizes[0] - 1, 0, -1):
                live = np.flatnonzero(sizes > t)
                labels[live, t - 1] = back[live, t, labels[live, t]]
            for row, i in enumerate(group):
                out[i] = labels[row, : sizes[row]]
        return out


_MARKED = re.compile(r"(?<!\S)\S*(?:[0-9]|\(at\)|\[at\]|_at_)\S*")
_WORD = re.compile(r"\S+")


_SPACE = re.compile(r"\s")
CONTEXT = 24
# No address or number has more characters: an email address has at most 64, an @ and 255.
LONGEST = 320


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of the text around words with digits or a spelt-out @; elsewhere no label but none can win.

    Marked words whose surroundings meet share a part. Parts hold whole words,
    with CONTEXT characters or more on both sides, and never overlap.
    """
    begin, end, done = -1, -1, 0
    for m in _MARKED.finditer(text):
        if end >= 0 and m.start() - end > 2 * CONTEXT:
            stop = _SPACE.search(text, end + CONTEXT)
            done = min(stop.start() if stop else len(text), m.start())
            yield begin, done
            begin = -1
        if begin < 0:
            begin = max(done, m.start() - CONTEXT)
            while begin > done and not text[begin - 1].isspace():
                begin -= 1
        end = m.end()
    if end >= 0:
        stop = _SPACE.search(text, min(len(text), end + CONTEXT))
        yield begin, stop.start() if stop else len(text)


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without the punctuation around it; brackets that belong to a number stay. Empty if over LONGEST."""
    while start < end:
        if text[end - 1] in _OUTER and not text.endswith("::", start, end):
            end -= 1
            continue
        if text[start] in _OUTER and not text.startswith("::", start, end):
            start += 1
            continue
        if end - start > LONGEST:
            return start, start
        part = text[start:end]
        if part[-1] == ")" and part.count("(") < part.count(")"):
            end -= 1
        elif part[0] == "(" and all(part[:i].count("(") > part[:i].count(")") for i in range(1, len(part))):
            start += 1
        else:
            break
    return start, end


def possible(kind: str, text: str) -> bool:
    """Whether the text can be of that kind: all have digits or a spelt-out @, card numbers have 13 to 19 digits and a right check digit."""
    digits = re.sub("[^0-9]", "", text)
    if not _MARKED.search(text):
        return False
    return kind != "card" or (13 <= len(digits) <= 19 and luhn(digits))


def field_spans(texts: list[str], field: Field, base: list[list[Span]]) -> list[list[Span]]:
    """Further spans: runs of words with one label that touch no span of the fixed patterns."""
    lines, places = [], []
    for i, text in enumerate(texts):
        for begin, end in stretches(text):
            words = [m.span() for m in _WORD.finditer(text, begin, end)]
            lines.append([text[a:b] for a, b in words])
            places.append((i, words))
    out: list[list[Span]] = [[] for _ in texts]
    for (i, words), labels in zip(places, field.decode(lines), strict=True):
        at = 0
        for t in range(1, len(words) + 1):
            # Addresses are single words, and a comma ends a number.
            if t == len(words) or labels[t] != labels[at] or field.labels[labels[at]] in ("email", "ip") or texts[i][words[t - 1][1] - 1] in ",;":
                if labels[at]:
                    kind, (start, end) = field.labels[labels[at]], trimmed(texts[i], words[at][0], words[t - 1][1])
                    if start < end and possible(kind, texts[i][start:end]) and not any(start < e and s < end for _, s, e in base[i]):
                        out[i].append((kind, start, end))
                at = t
    return out


def joined(spans: list[Span]) -> str:
    ranked = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ranked)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text: doc_id, a count for each kind, base_sha256 and spans.

    Counts and base_sha256 cover the fixed patterns; spans lists all, as
    kind:start:end in code points. A null text is empty.
    """
    field = docs.sparkSession.sparkContext.broadcast(Field())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                texts = [t or "" for t in batch.column(1).slice(at, 500).to_pylist()]
                base = [base_spans(t) for t in texts]
                more = field_spans(texts, field.value, base)
                counts = [pa.array([sum(s[0] == k for s in b) for b in base], pa.int64()) for k in KINDS]
                digests = [hashlib.sha256(joined(b).encode()).hexdigest() for b in base]
                spans = [joined(b + m) for b, m in zip(base, more, strict=True)]
                yield pa.record_batch(
                    [batch.column(0).slice(at, 500), *counts, pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
                )

    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    schema = f"doc_id bigint, {counts}, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
