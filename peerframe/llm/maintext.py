"""Main text of web pages by a minimum cut.

A page is a row of text blocks. Each has a cost for being called content and
one for being called boilerplate, which become the capacities to the two ends
of a flow network; neighbours in the page and in the same container are joined
by edges that make it costly to part them. The minimum cut is the labelling of
the whole page that costs least.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown as part of the page: the first run to their end tag whatever they hold.
RAW = frozenset("script style title textarea iframe".split())
HIDDEN = frozenset("noscript template object svg select button".split())
# A drawing or a list of choices cannot hold these: they end one that was left open.
FLOW = frozenset("p div article main section h1 h2 h3 h4 h5 h6 ul ol table blockquote".split())
# Elements that do not break a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and roles that are boilerplate with all they hold.
ASIDE = frozenset("nav aside footer dialog menu menubar navigation complementary contentinfo search banner".split())
# Containers, and words in their class or id, that tell what they hold.
CONTENT = frozenset("article main articlebody post entry story".split())
BOILERPLATE = frozenset(
    "nav aside footer form dialog menu menubar navigation navbar sidebar complementary contentinfo search breadcrumb"
    " breadcrumbs pagination pager ad ads advert adverts advertisement sponsored sponsor promo banner cookie cookies"
    " consent notice notices alert popup modal overlay newsletter subscribe signup login share sharing social related"
    " recommended widget copyright".split()
)
# Readers write prose too, so that prose says little against these words.
READERS = frozenset("comment comments respond disqus".split())
# These hold the title of an article when they stand inside one.
HEADERS = frozenset("header masthead".split())

TOLD = 9.0
UNSEEN = -2 * TOLD
DOUBT = 4.0
SAME_CONTAINER = 1.5
ADJACENT = 0.2

# A tag that another one interrupts outside quotes is text, so failed searches stay short. A declaration may run to the end.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>\"']|<(?![a-zA-Z/!?])|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)
_WORDS = re.compile(r"[a-z]+")
# Names such as with-sidebar tell what stands beside the text.
_BESIDE = re.compile(r"(?:has|with|without|no)[-_]")


@dataclass
class Container:
    """What an element and those around it say: told by elements and roles, doubts by names in class and id."""

    parent: Container | None = None
    told: float = 0.0
    content: bool = False
    doubts: tuple[str, ...] = ()
    around: frozenset[str] = frozenset()


@dataclass
class Block:
    place: Container
    container: Container
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def described(name: str, attributes: str, parent: Container) -> Container:
    """The container that an element with these attributes opens."""
    content, aside, doubts = name in CONTENT, name in ASIDE, ["form"] if name == "form" else []
    for key, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and "display:none" in value.replace(" ", "")):
            return Container(parent, UNSEEN, around=parent.around)
        if key == "role":
            aside, content = aside or value in ASIDE, content or value in CONTENT
        elif key in ("class", "id") and name not in ("html", "body"):
            for part in value.split():
                words = set(_WORDS.findall(part))
                if _BESIDE.match(part):
                    continue
                if words & (BOILERPLATE | READERS) or (words & HEADERS and not words & CONTENT):
                    doubts.append(part)
                elif words & CONTENT:
                    content = True
    told = UNSEEN if parent.told == UNSEEN else TOLD if name == "main" else -TOLD if aside or parent.told < 0 else 0.0
    if name == "header":
        doubts.append(name)
    around = parent.around.union(doubts) if doubts else parent.around
    return Container(parent, told, content, tuple(doubts), around)


def blocks(page: str) -> list[Block]:
    """Text blocks in page order. Elements that are never closed end with their parent."""
    found: list[Block] = []
    stack = [("", Container())]
    places: defaultdict[str, list[int]] = defaultdict(list)
    # Where in the stack the outermost hidden element stands; 0 if none is open.
    links, at, current, hidden = 0, 0, None, 0

    def add(text: str) -> None:
        nonlocal current
        if text and not hidden:
            if current is None:
                current = Block(stack[-1][1], stack[-1][1])
                found.append(current)
            current.parts.append(text)
            current.link_chars += len(text) if links else 0

    def open_element(name: str, container: Container) -> None:
        places[name].append(len(stack))
        stack.append((name, container))

    def innermost(name: str) -> int:
        """Where in the stack the last open element of that name stands; 0 if there is none."""
        known = places[name]
        while known and (known[-1] >= len(stack) or stack[known[-1]][0] != name):
            known.pop()
        return known[-1] if known else 0

    while match := _TOKEN.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        name, closing = match[2].lower(), match[1]
        if name in RAW and not closing and not (hidden and match[3].endswith("/")):
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if hidden and not closing:
            outermost = stack[hidden][0]
            if name in FLOW and outermost in ("svg", "select") and innermost("foreignobject") < hidden:
                del stack[hidden:]
                hidden = 0
            elif name == outermost and name in ("select", "button"):
                continue
        if (hidden or name in HIDDEN) and not closing:
            if name not in VOID and not match[3].endswith("/"):
                hidden = hidden or len(stack)
                open_element(name, stack[-1][1])
            continue
        if hidden and closing:
            opened = innermost(name)
            if opened >= hidden:
                del stack[opened:]
                hidden = hidden if len(stack) > hidden else 0
                continue
            # Paragraphs and inline elements outside are not on the stack; they too are parents that end here.
            if not opened and name != "p" and (name in VOID or name not in INLINE):
                continue
            del stack[hidden:]
            hidden = 0
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            continue
        current, links = None, 0
        if closing:
            if opened := innermost(name):
                del stack[opened:]
        elif name not in VOID:
            container = described(name, match[3], stack[-1][1])
            if name != "p":
                open_element(name, container)
            elif container.doubts or container.content or container.told != stack[-1][1].told:
                current = Block(stack[-1][1], container)
                found.append(current)
    add(page[at:])
    return found


def prose(block: Block, text: str) -> float:
    """How much a text by itself leans to content: its length, sentences and links."""
    words = text.count(" ") + 1
    sentence = text[-1:] in ".!?…\"'”»"
    return min(words, 40) / 8 - 1.0 + (1.0 if sentence else -0.5) - 6 * block.link_chars / max(1, len(text))


def layout_names(pairs: list[tuple[Block, str]]) -> set[str]:
    """Doubtful names that hold most of the page's prose: they tell how the page is laid out, not what they hold."""
    total, under = 0.0, defaultdict(float)
    for block, text in pairs:
        if block.container.told >= 0 and (weight := prose(block, text)) > 0:
            total += weight
            for name in block.container.around:
                under[name] += weight
    return {n for n, w in under.items() if w >= DOUBT and w >= total * (0.9 if READERS & set(_WORDS.findall(n)) else 0.5)}


def told_by(container: Container, layout: set[str], known: dict[int, float]) -> float:
    """What containers say about their text: TOLD for content, -TOLD for boilerplate, -DOUBT if a name hints at it."""
    above = []
    while not container.told and container.parent is not None and id(container) not in known:
        above.append(container)
        container = container.parent
    said = known.get(id(container), container.told)
    for container in reversed(above):
        doubts = [set(_WORDS.findall(d)) for d in container.doubts if d not in layout]
        if said > 0:
            doubts = [d for d in doubts if d & (BOILERPLATE | READERS)]
        if any(d & READERS or d == {"header"} for d in doubts):
            said = -TOLD
        elif doubts:
            said = 0.0 if container.content and said >= 0 else min(said, -DOUBT)
        elif container.content and said > -TOLD:
            said = TOLD if said >= 0 else 0.0
        known[id(container)] = said
    return said


def minimum_cut(leans: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node whether it lies on the content side of the minimum cut.

    A node that leans further than all its edges can pull is settled at once,
    and its edges then pull its neighbours. Only what stays open needs a
    maximum flow, found by shortest augmenting paths.
    """
    n = len(leans)
    pull, open_weight = list(leans), [0.0] * n
    joined: list[dict[int, float]] = [{} for _ in range(n)]
    for i, j, w in edges:
        joined[i][j] = joined[i].get(j, 0.0) + w
        joined[j][i] = joined[j].get(i, 0.0) + w
        open_weight[i] += w
        open_weight[j] += w
    side: list[bool | None] = [None] * n
    queue = deque(range(n))
    while queue:
        i = queue.popleft()
        if side[i] is None and abs(pull[i]) >= open_weight[i] - 1e-9:
            side[i] = pull[i] > 0
            for j, w in joined[i].items():
                if side[j] is None:
                    pull[j] += w if side[i] else -w
                    open_weight[j] -= w
                    queue.append(j)
    rest = [i for i in range(n) if side[i] is None]
    if rest:
        source, sink = n, n + 1
        room = {i: {j: w for j, w in joined[i].items() if side[j] is None} for i in rest}
        room |= {source: {}, sink: {}}
        for i in rest:
            a, b = (source, i) if pull[i] > 0 else (i, sink)
            room[a][b] = abs(pull[i])
            room[b].setdefault(a, 0.0)
        while True:
            came, queue = {source: source}, deque([source])
            while queue and sink not in came:
                i = queue.popleft()
                for j, w in room[i].items():
                    if w > 1e-9 and j not in came:
                        came[j] = i
                        queue.append(j)
            if sink not in came:
                break
            path, j = [], sink
            while j != source:
                path.append((came[j], j))
                j = came[j]
            flow = min(room[i][j] for i, j in path)
            for i, j in path:
                room[i][j] -= flow
                room[j][i] = room[j].get(i, 0.0) + flow
        for i in rest:
            side[i] = i in came
    return [bool(x) for x in side]


def main_text(page: str | None) -> str:
    """Text of the page's content blocks, joined by single spaces; empty if there is none."""
    pairs = [(b, t) for b in blocks(page or "") if (t := b.text())]
    edges, last = [], {}
    for i, (block, _) in enumerate(pairs):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if id(block.place) in last:
            edges.append((last[id(block.place)], i, SAME_CONTAINER))
        last[id(block.place)] = i
    layout, known, leans = layout_names(pairs), {}, []
    for block, text in pairs:
        told = told_by(block.container, layout, known)
        leans.append(told if abs(told) >= TOLD else told + prose(block, text))
    kept = minimum_cut(leans, edges)
    return " ".join(text for (_, text), keep in zip(pairs, kept, strict=True) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars. A null html has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(x.as_py()) for x in part.column(2)]
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.record_batch(columns, ["page_id", "url", "text", "n_chars"])

    schema = "page_id bigint, url string, text string, n_chars bigint"
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, schema)
