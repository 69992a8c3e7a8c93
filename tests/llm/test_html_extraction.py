"""Tests for malformed HTML parsing and per-host consensus. All pages are synthetic."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import index_by_id, generate_text
from wardlens.llm import queries
from wardlens.llm.html_extraction import extract_main_text
from wardlens.llm.page_outline import Outline
from wardlens.operators.skew import BROADCAST_LIMIT_KEY
from wardlens.session import create_local_dataframe

COLUMNS = "page_id bigint, url string, html string"
LONG_TEXT = generate_text(0, 60)
MENU = "<ul>" + "<li><a href=/>Another page</a>" * 3 + "</ul>"
BOILERPLATE_HTML = (
    f"<header><h1>Site</h1></header><nav><a href='/a>b'>Home</a></nav><aside><p>{LONG_TEXT}</aside>"
    f'<div id="cookie-bar">{LONG_TEXT}</div><div class="x ad-slot">{LONG_TEXT}</div><div hidden>{LONG_TEXT}</div>'
    f"<form><label>{LONG_TEXT}</label><input></form><footer>{LONG_TEXT}</footer>"
    f'<section class="commentList"><article><p>{LONG_TEXT}</p><p>{LONG_TEXT}</p></article></section>'
)


def extract_single_page_text(html: str) -> str:
    outline = Outline(html)
    return outline.text_at(path) if (path := outline.best_path()) else ""


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("plain 1 < 2 &amp;amp; text", ["plain 1 < 2 &amp; text"]),
        ("<P>one<p>two <b>bo</b>ld<br>end", ["one", "two bold end"]),
        ("<p> a\n\t b&nbsp;&#x1F600; &lt;i&gt; </p><p> </p>", ["a b 😀 <i>"]),
        (
            "<title>t</title><script>a='</p><p>'</script><!-- <p>c --><p>x<style>p{}",
            ["x"],
        ),
        (
            "<article><h1>T</h1><div><p>long text<p>more</div></article>",
            ["T", "long text", "more"],
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d<hr>e</div></span></div>",
            ["a", "b", "c", "d", "e"],
        ),
        (f"<ul><li><a href=/>{LONG_TEXT}</a></ul><div><p>story</div>", ["story"]),
        (
            f"{BOILERPLATE_HTML}<article><p>story</p></article>{BOILERPLATE_HTML}",
            ["story"],
        ),
        (
            f"<article><p>one{BOILERPLATE_HTML}<p>t<span class=ad>buy <b>it</b></span>wo",
            ["one", "two"],
        ),
        (
            f"<form><div class=sidebar-layout><main><p>story</main>{BOILERPLATE_HTML}</div>",
            ["story"],
        ),
        (
            "<form><div class=ad-wrap><article><h1>T</h1><p>story</article></div>",
            ["T", "story"],
        ),
        (
            "<article><p>one<div class=ad>buy</div><div class=ad>it</div><p>two",
            ["one", "two"],
        ),
        ("<article><header><h1>T</h1></header><h2 id=cookies>a<p>b", ["T", "a", "b"]),
        (
            f"<title>T - Site</title><div><h1>T</h1><div><p>{LONG_TEXT}</div></div><p>x",
            ["T", LONG_TEXT],
        ),
        (f"<div><div>{MENU * 9}<p>short story</p>{MENU}</div></div>", ["short story"]),
        (
            f"<table><tr><td>left<td>{LONG_TEXT}<br>end<td><p>right</table>",
            [f"{LONG_TEXT} end"],
        ),
        (
            f"<div><p>top</div><div><p>{LONG_TEXT}</div><div><p>bottom</div>",
            [LONG_TEXT],
        ),
        (
            f"<div class=c1>{LONG_TEXT}</div><div class=c2>other</div><div class=c1>b</div>",
            [LONG_TEXT, "b"],
        ),
        (BOILERPLATE_HTML, []),
        ("<p>cut <a href='x", ["cut"]),
    ],
)
def test_extracts_main_text_from_single_page(html, blocks):
    assert extract_single_page_text(html) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "<!--", "<a b='", "</p>", "<script ", "<p>x"]
)
def test_long_nested_or_malformed_pages_parse_in_linear_time(piece):
    assert extract_single_page_text("<article>text" + piece * 100_000).startswith(
        "text"
    )


@settings(max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > / p div b a li svg main h1 td nav class= ad x &".split()
        )
    )
)
def test_parses_arbitrary_malformed_html(parts):
    assert (
        extract_single_page_text("".join(parts))
        == extract_single_page_text("".join(parts)).strip()
    )


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_host_consensus_overrides_page_level_path(spark, configure, broadcast_limit):
    configure({BROADCAST_LIMIT_KEY: broadcast_limit})

    def make_page(class_suffix: int, article: str, comment: str) -> str:
        return f'<div class="z k-{class_suffix}"><p>{article}</p></div><div class="q"><p>{comment}</p></div>'

    misleading = make_page(77, "Brief.", LONG_TEXT)
    rows = [
        (n, f"https://News.example/{n}", make_page(n, LONG_TEXT, "Nice."))
        for n in range(6)
    ]
    rows += [
        (6, "http://user@news.example:80", misleading),
        (7, "http://b.example", misleading),
    ]
    rows += [
        (8, None, misleading),
        (9, "http://news.example", "<main><p>Other layout.</main>"),
    ]
    rows += [(10, "http://news.example", None), (11, "no url", "")]
    actual = index_by_id(
        extract_main_text(create_local_dataframe(spark, rows, COLUMNS))
    )
    assert actual[6][3:] == ("Brief.", "body div.k-.z", True)
    assert [actual[n].text for n in range(7, 12)] == [
        LONG_TEXT,
        LONG_TEXT,
        "Other layout.",
        "",
        "",
    ]
    assert not any(actual[n].by_consensus for n in range(7, 12))


def test_page_texts_report_extracts_sample_articles(spark, sample_dir):
    actual = index_by_id(queries.page_texts(spark, sample_dir))
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert len(actual) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        assert actual[page["page_id"]][1:4] == (page["url"], text, len(text))
