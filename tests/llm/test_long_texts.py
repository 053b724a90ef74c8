"""Very long made-up texts take time that grows with their length; a search that starts anew everywhere would take hours."""

import random
import re
import time

import pytest

from peerframe.llm import maintext, personal

LENGTH = 300_000
SECONDS = 20
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


@pytest.mark.parametrize("part", ["中文字", "7", "1.1.", "1)", "(1", "1!!", "a@", "+1(", "a1 "])
def test_personal_data_in_long_texts(part):
    text, start = part * (LENGTH // len(part)), time.monotonic()
    personal.field_spans([text], personal.Field(), [personal.base_spans(text)])
    assert time.monotonic() - start < SECONDS


@pytest.mark.parametrize("part", ["<a ", '<a "', "<a '\"", "<!", "<div></li>", "<div>x", "<svg><g>", "<p>x", "<select></p>"])
def test_main_text_of_long_pages(part):
    start = time.monotonic()
    maintext.main_text(part * (LENGTH // len(part)))
    assert time.monotonic() - start < SECONDS


def test_deeply_nested_pages_keep_their_text():
    page = "<div>" * 5000 + "<p>The whole story was told here, in one long sentence of many words.</p>"
    assert maintext.main_text(page) == "The whole story was told here, in one long sentence of many words."


def test_signs_inside_tags():
    story = "The ship left the harbour at dawn, and nobody on the shore saw it go."
    assert maintext.main_text(f"<p title='a > b' data-x=\"<p>\" data-y=1<2>{story}</p>") == story


def test_addresses_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("0125..x ", k=40))
        want = [m.span() for m in ADDRESS.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s[1:] for s in personal.base_spans(text) if s[0] == "ip"] == want
