"""Articles in slightly broken markup and under misleading names. All pages are made up for the tests."""

import html
import random
from html.parser import HTMLParser

import pytest

from landfall.llm.html_text import main_text

BODY = "<p>First paragraph of some length, about one thing.</p><p>Second paragraph, about another thing.</p>"
TEXT = "First paragraph of some length, about one thing.\n\nSecond paragraph, about another thing."


@pytest.mark.parametrize("page, want", [
    (f"<body><article><p data-x=it's>Opening.</p>{BODY}</article></body>", f"Opening.\n\n{TEXT}"),
    (f'<body><article><p class=x">Opening.</p>{BODY}</article></body>', f"Opening.\n\n{TEXT}"),
    (f'<body><article><div class="post-header"><h1>Headline</h1></div>{BODY}</article></body>', f"Headline\n\n{TEXT}"),
    (f'<body><article class="social-studies">{BODY}</article></body>', TEXT),
    (f'<body><div class="widget">{BODY}</div><div class="sidebar"><p>Elsewhere</p></div></body>', TEXT),
    (f'<body><article>{BODY}<div class="comments"><div><p>I disagree.</p></div></div><div class="ad">Buy</div></article></body>', TEXT),
    (f'<body><article><p title="a > b" lang=en>Opening.</p>{BODY}</article></body>', f"Opening.\n\n{TEXT}"),
])
def test_article_is_kept(page, want):
    assert main_text(page, []) == want


class Words(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found = []

    def handle_data(self, data):
        self.found += data.split()


def test_words_equal_those_of_a_parser():
    rng = random.Random(9)
    values = ["it's", 'x"', '"a b"', "'a > b'", '"it\'s"', "", "a=b", "'\"'"]
    for _ in range(300):
        attributes = lambda: "".join(f" data-{k}={rng.choice(values)}" for k in range(rng.randint(0, 3)) )
        text = lambda: html.escape(" ".join(rng.choices(["word", "it's", "a<b", "&", '"so"', "é"], k=rng.randint(1, 6))))
        page = "".join(f"<p{attributes()} >{text()}</p>" for _ in range(rng.randint(1, 5)))
        parser = Words()
        parser.feed(page)
        parser.close()
        assert main_text(page, []).split() == parser.found, page
