import time

import pytest

from recobro.llm.html_text import extract_main_text, main_text

FIRST = "The river rose again last night, and people in the lower town moved their things upstairs."
SECOND = "By noon the water had gone, leaving mud &amp; branches in <b>every</b>\n street; nobody was hurt."
TEXT = f"{FIRST} By noon the water had gone, leaving mud & branches in every street; nobody was hurt."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<nav><a>Home</a></nav><article><h1>Flood</h1><p>{FIRST}</p><p>{SECOND}</p></article><footer>About us</footer>", f"Flood {TEXT}"),
        (f"<div class=menu><a>Home</a><a>News</a></div><div id=story><p>{FIRST}<p>{SECOND}</div><div class='comments'><p>{FIRST}</div>", TEXT),
        (f"<main><p>{FIRST}</p><script>var a = '<p>x</p>';</script><aside>Buy now</aside><p>{SECOND}</p><form>Name</form></main>", TEXT),
        ("<p>short &eacute;</p>", "short é"),
        ("<div><p>open <b>tags", "open tags"),
        ("", ""), (None, ""), ("<nav>only a menu</nav>", ""), ("plain text", "plain text"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


STORY = f"<p>{FIRST}</p><p>{SECOND}</p>"


@pytest.mark.parametrize(
    "html",
    [
        f"<div class='elementor-widget-container'><p>{FIRST}</p></div><div class='elementor-widget-text-editor'><p>{SECOND}</p></div>",
        f"<div class='row no-sidebar'><article>{STORY}</article></div><div class='cookie-banner'>We use cookies</div>",
        f"<div class='page-with-sidebar'><div>{STORY}</div><div class='sidebar'><p>Read also</div></div>",
        f"<div class='sidebar'><article>{STORY}</article></div><footer>About us</footer>",
        f"<div class=widget><p>{FIRST}</p></div><div class=widget><p>{SECOND}</p></div><div class='site-header'>News</div>",
        f"<form id=page><div class=menu><a>Home</a></div><div>{STORY}</div></form>",
        f"<main>{STORY}<div class='related-posts'><article><p>{FIRST}</p></article></div></main>",
        f"<div>{STORY}</div><div id=comments class='comments-area'><article><p>{FIRST * 3}</p></article></div>",
    ],
)
def test_layout_names_do_not_hide_the_article(html):
    assert main_text(html) == TEXT


@pytest.mark.parametrize(
    "html",
    [
        "<div>word " * 100_000,
        "<b>word " * 50_000 + "<div>word</div></i>" * 20_000,
        "<div class=ad>word " * 50_000 + "<header>word</header>" * 10_000,
        f"<article>{STORY}</article>" + "".join(f"<div class='ad ad-{k}'>word" for k in range(50_000)),
    ],
)
def test_unclosed_tags_are_read_in_linear_time(html):
    start = time.process_time()
    assert main_text(html)
    assert time.process_time() - start < 20


def test_every_row_comes_back(spark):
    long_text = " ".join([FIRST] * 3000)
    rows = [(1, "u", f"<p>{long_text}</p>", "x"), (1, "u", None, "x"), (None, None, "<p>a</p>", None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.n_chars, r.text == long_text) for r in got) == [(0, False), (1, False), (len(long_text), True)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
