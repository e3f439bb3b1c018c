"""Test main-text extraction on synthetic HTML pages with a variety of layouts."""

import html
import random
import re

import pytest

from deskpulse.llm.main_text import extract_main_text, extract_page_text
from deskpulse.llm.queries import page_texts, read_table
from tests.checks import assert_rows_equal
from tests.llm.corpora import make_prose, table

TITLE, HEADING = "A title", "A heading"
LINES = [make_prose(1, 60), "Short.", make_prose(2, 45), make_prose(3, 80)]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_prose(n, 3)}</a>' for n in range(30))
    + "</ul>"
)
NOTICE = make_prose(10, 35)
ADVERT = make_prose(11, 20)
TEASER = make_prose(12, 40)
COMMENTS = "".join(
    f"<div><div>Reader {n}</div><p>{make_prose(20 + n, 70)}</p></div>"
    for n in range(12)
)
COMMENTS_WITH_CLASS = COMMENTS.replace("<div><div>", '<div class="r"><div>')
COMMENTS_WITHOUT_AUTHOR = re.sub(r"<div>Reader \d+</div>", "", COMMENTS_WITH_CLASS)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header><h1>{TITLE}</h1></header>
        {BODY}<footer>{ADVERT}</footer></article><section>{COMMENTS}</section></main><aside><p>{TEASER}</aside>
        <form><p>{NOTICE}</p><input></form><footer><p>{NOTICE}</p></footer>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieBar"><p>{NOTICE}</p></div><div class="post">
        <h1>{TITLE}</h1><p class="byline">By someone</p>{BODY}<div class="ad-slot"><p>{ADVERT}</p></div>
        <div id="comments">{COMMENTS}</div></div><div class="sidebar"><p>{TEASER}</p></div></div>""",
    "nameless": f"""<div class="a">{LINKS}</div><div class="b"><p>{NOTICE}</p></div><div class="c"><div class="d">
        <h1>{TITLE}</h1><div class="e">{ADVERT}</div>{BODY}</div><div class="f"><h3>More</h3><p>{TEASER}</p>
        {LINKS}</div><div class="g"><h3>Talk</h3>{COMMENTS}</div></div><div class="h">{ADVERT}</div>""",
    "classless": f"""<div>{LINKS}</div><div><p>{NOTICE}</p></div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><h3>More</h3><p>{TEASER}</p></div><div>{COMMENTS}</div><div><p>{ADVERT}</p></div>""",
    "table": f"""<table><tr><td>{LINKS}<p>{TEASER}<td><h1>{TITLE}</h1>{"<br><br>".join(LINES)}
        <tr><td colspan=2>{ADVERT}</table>""",
    "inside a form": f"""<form><div>{LINKS}</div><div class="x"><h1>{TITLE}</h1>{BODY}</div>
        <div>{ADVERT}</div></form>""",
    "paragraphs as divs": f"""<div class="a">{NOTICE}</div><div class="b"><h1><a href="/">{TITLE}</a></h1>
        {"".join(f'<div class="c">{line}</div>' for line in LINES)}</div><div class="d">{COMMENTS}</div>""",
    "title apart": f"""<div class="a"><div class="b"><h1>{TITLE}</h1><div>Monday</div></div>
        <div class="c">{BODY}</div></div><div class="d"><p>{TEASER}</p></div>""",
    "split by an advert": f"""<div class="a"><h1>{TITLE}</h1><div class="b"><p>{LINES[0]}<p>{LINES[1]}</div>
        <div class="c">{ADVERT}</div><div class="b"><p>{LINES[2]}<p>{LINES[3]}</div></div>
        <div class="d">{NOTICE}</div>""",
    "remarks in the article": f"""<article><h1>{TITLE}</h1>{BODY}<section><h2>Talk</h2>{COMMENTS}</section></article>""",
    "remarks in main": f"""<main><div><h1>{TITLE}</h1>{BODY}</div><div class="a">{COMMENTS_WITHOUT_AUTHOR}</div></main>""",
    "sections": f"""<article><h1>{TITLE}</h1><section><p>{LINES[0]}<p>{LINES[1]}</section>
        <section id="end"><p>{LINES[2]}<p>{LINES[3]}</section></article><article><h2>Next</h2><p>{TEASER}</article>""",
    "one long remark": f"""<div class="a"><h1>{TITLE}</h1>{BODY}</div>
        <div class="b"><h3>Talk</h3><div><b>Reader</b><p>{make_prose(30, 400)}</p></div></div>""",
    "remarks as list items": f"""<div class="a"><h1>{TITLE}</h1>{BODY}
        <ol>{COMMENTS.replace("<div><div>", "<li><div>").replace("</p></div>", "</li>")}</ol></div>""",
    "second-level title": f"""<title>{TITLE} | Site</title><div class="a"><h1>Site</h1><p>{ADVERT}</p></div>
        <div class="b"><h2>{TITLE}</h2>{BODY}</div><div class="c"><p>{NOTICE}</p></div>""",
    "title in the sidebar": f"""<div class="a"><h1>{TITLE}</h1>{BODY}</div>
        <div class="b"><h1>About</h1><p>{TEASER}</p></div>""",
    "links under a heading": f"<article><h1>{TITLE}</h1>{BODY}<h3>Read on</h3>{LINKS}</article>",
    "adverts among paragraphs": f"""<article><h1>{TITLE}</h1><p>{LINES[0]}<p>{LINES[1]}
        <div class="a"><p>{ADVERT} <a href="/">Buy</a></p></div><p>{LINES[2]}<p>{LINES[3]}</p>
        <span class="ad">{ADVERT}</span></article>""",
    "custom elements": f"""<site-header><p>{NOTICE}</p></site-header> <app-story><h1>{TITLE}</h1>{BODY}</app-story>
        <app-comments><p>{TEASER}</p></app-comments>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article(layout):
    assert extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split(
        "\n"
    ) == [TITLE, *LINES]


@pytest.mark.parametrize(
    "layout",
    ["semantic", "named", "nameless", "classless", "table", "paragraphs as divs"],
)
def test_extracts_article_without_title(layout):
    assert (
        extract_page_text(re.sub("<h1>.*?</h1>", "", LAYOUTS[layout])).split("\n")
        == LINES
    )


def test_prefers_short_article_over_longer_comments():
    page = f'<div class="a"><p>{LINES[1]}<p>{LINES[2]}</div><div class="b">{COMMENTS_WITH_CLASS}</div>'
    assert extract_page_text(page).split("\n") == LINES[1:3]


@pytest.mark.parametrize("box", ["article", 'div role="main"', 'div class="x"', "div"])
def test_prefers_single_sentence_under_title_over_boilerplate(box):
    sentence = make_prose(4, 8)
    page = f"""<div><p>{NOTICE}</p></div><{box}><h1>{TITLE}</h1><p>{sentence}</p></{box.split()[0]}>
        <div>{COMMENTS.replace("</p>", f"</p><p>{TEASER}</p>")}</div><div><h3>More</h3><p>{TEASER}</p></div>"""
    assert extract_page_text(page).split("\n") == [TITLE, sentence]


def test_extracts_body_when_summary_follows_title():
    page = f"""<div class="a"><div class="b"><h1>{TITLE}</h1><p>{make_prose(5, 25)}</p></div>
        <div class="c">{BODY}</div></div><div class="d"><p>{TEASER}</p></div>"""
    lines = extract_page_text(page).split("\n")
    assert (lines[0], lines[-len(LINES) :]) == (TITLE, LINES)


def test_merges_sections_into_one_article():
    sections = "".join(
        f'<section class="b"><h2>{HEADING}</h2><p>{line}</p></section>'
        for line in LINES
    )
    page = f'<div class="a"><h1>{TITLE}</h1>{sections}</div><div class="c"><p>{TEASER}</p></div>'
    assert extract_page_text(page) == f"\n{HEADING}\n".join([TITLE, *LINES])


def test_keeps_short_blocks_within_article():
    page = f"""<div>{LINKS}</div><div class="x">{BODY}<h2>{HEADING}</h2><ul><li>one<li>two</ul>
        <div class="code"><pre>x = <span class="comment">1</span></pre></div><blockquote><p>said</blockquote>
        <table><tr><td>1<td>2</table><p><a href="/">Only a link</a></p></div>"""
    assert extract_page_text(page).split("\n") == [
        *LINES,
        HEADING,
        "one",
        "two",
        "x = 1",
        "said",
        "1",
        "2",
        "Only a link",
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt; &#233;&#x1F642; &copy &nosuch;",
            "a &amp; <b> é🙂 © &nosuch;",
        ),
        ("<P>  a\n\t<B>b</B>c&nbsp; d </P>", "a bc d"),
        (
            "<p title='>'>1 < 2<script>x = '</p><p>no'</script><style>p{}</style><!-- <p>no --> yes",
            "1 < 2 yes",
        ),
        (
            '<p>a<span hidden>no</span><button>no</button><svg/>b<p style="display: none">no',
            "ab",
        ),
        ("<title>no</title></div>bare</b> text<p", "bare text"),
        (
            '<p>at <local-time>noon</local-time><span class="sr-only">no</span> today',
            "at noon today",
        ),
        ("<p>cut off<!-- never closed <p>no", "cut off"),
        (f"<nav>{NOTICE}</nav><div>{LINKS}</div><footer>{NOTICE}</footer>", ""),
    ],
    ids=range(8),
)
def test_converts_markup_to_plain_text(markup, text):
    assert extract_page_text(markup) == text


def test_preserves_word_order_in_random_malformed_html():
    tags = "a article aside b div form h1 h2 header li main my-box ol p section span td title".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", '<{} class="x" href="/" role="main">')
    ]
    for seed in range(2000):
        rng = random.Random(seed)
        page = "".join(
            f"{rng.choice(fragments)}{rng.choice(['', f' {n} '])}" for n in range(60)
        )
        numbers = list(map(int, extract_page_text(page).split()))
        assert numbers == sorted(set(numbers))


def test_handles_edge_case_rows(spark):
    paragraphs = [make_prose(n, 12) for n in range(20_000)]
    rows = [
        (1, None, ""),
        (2, "", ""),
        (None, "<p>x", "x"),
        *[(3, "<p>twice", "twice")] * 2,
    ]
    rows += [
        (4, "<p><b>".join(["", *paragraphs]), "\n".join(paragraphs)),
        (5, "<div>" * 20_000 + "deep", "deep"),
    ]
    pages_df = table(
        spark, [row[:2] for row in rows], "page_id long, html string", "text"
    )
    assert_rows_equal(extract_main_text(pages_df), rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(page_texts(spark, sample_dir), expected)
