"""Removing markup: the same text as a plain pattern gives, and no slower on broken pages."""

import html
import random
import re
import time

from epiframe.llm.language import visible_text

PLAIN = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
# Made up for the test: the parts that decide where markup begins and ends.
PARTS = ["<", ">", "<script>", "</SCRIPT >", "<style a='>'>", "</style>", "<!--", "-->", "<!-->", "<b>", "&amp;", "text", "\n", "<scripts>", "-", "/"]


def test_visible_text_matches_a_plain_pattern():
    draw = random.Random(6)
    for _ in range(20_000):
        page = "".join(draw.choices(PARTS, k=draw.randint(0, 12)))
        assert visible_text(page) == html.unescape(PLAIN.sub(" ", page)), page


def test_broken_markup_takes_no_longer_than_text():
    start = time.process_time()
    for part in ("<", "<script", "<!--", "<style>"):
        visible_text(part * 200_000)
    assert time.process_time() - start < 10
