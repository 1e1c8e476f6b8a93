"""Text that must survive extraction, on made-up pages."""

import time

import pytest

from tracegraph.llm import html_content

BODY = "The team set out before dawn and reached the hut at noon. Nobody was hurt, and the storm had passed by then."
FRAME = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>{}<footer>Imprint and terms</footer>'


@pytest.fixture(scope="module")
def model(spark):
    pages = [(FRAME.format(f"<article><h1>Storm</h1><p>{BODY}</p><div class=ad>Buy boots</div></article>"),)] * 20
    return html_content.train(spark.createDataFrame(pages, "html string"))


@pytest.mark.parametrize("inside, expected", [
    (f"<p>{BODY}</p><table><tr><th>Hut</th><td>2100 m</td></tr></table>", f"{BODY}\nHut\n2100 m"),
    (f'<div id="search-and-rescue"><p>{BODY}</p></div>', BODY),
    (f"<p>{BODY}</p><p>One <img src=x> two, press <button>Go</button> now.</p>", f"{BODY}\nOne two, press Go now."),
    (f'<p>{BODY}</p><div class="comment-list"><p>First! Great read.</p></div>', BODY),
    (f'<p>{BODY}</p><div class="site ad-slot-3">Buy boots</div>', BODY),
])
def test_parts_of_an_article(model, inside, expected):
    assert html_content.main_texts([FRAME.format(f"<article>{inside}</article>")], model) == [expected]


def test_page_without_tags(model):
    assert html_content.main_texts(["Just  some\ntext &amp; more", "", "<html><body>A <b>bold</b> word"], model) == [
        "Just some text & more", "", "A bold word"]


def test_deeply_nested_page(model):
    depth = 100_000
    start = time.monotonic()
    elements = html_content.parse("<div>" * depth + "deep" + "</span></section></div>" * depth)
    assert len(elements) == depth + 1 and elements[-1].runs == [[0, ["deep"]]]
    assert time.monotonic() - start < 20
