import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    prose,
    read_table,
    with_clashing_columns,
)
from wattvault.llm.html_blocks import parse_page
from wattvault.llm.html_extraction import select_content_blocks, extract_main_text
from wattvault.llm.queries import main_texts
from wattvault.runtime import create_small_dataframe

FIRST, LAST = prose(1, 80), prose(2, 60)
BODY = (
    f"<p>{FIRST}</p><h2>Part two</h2><p>Yes.</p><ul><li>first<li>second</ul>"
    "<table><tr><td>1<td>2</table><blockquote><p>Quoted</p></blockquote>"
    f"<p><a href=x>{LAST}</a></p>"
)
ARTICLE = f"The headline {FIRST} Part two Yes. first second 1 2 Quoted {LAST}"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{n}>{prose(n, 6)}</a></li>" for n in range(8))
    + "</ul>"
)
NOTICE = prose(3, 25)
ADVERT = prose(4, 15)
LEGAL = prose(5, 20)


def make_comments_html(open_tag: str, close_tag: str) -> str:
    """Generate synthetic reader comments whose combined length exceeds the article's."""
    comments = (
        f"{open_tag}<b>reader{n}</b><p>{prose(n, 45)}</p>{close_tag}"
        for n in range(10, 16)
    )
    return "".join(comments)


LAYOUTS = {
    "semantic": f"""
        <header><h1>A site with a long name</h1></header><nav>{LINKS}</nav><main><article>
        <header><h1>The headline</h1></header>{BODY}<aside>{ADVERT}</aside></article>
        <section>{make_comments_html("<article>", "</article>")}</section></main><footer>{LEGAL}</footer>""",
    "named boxes": f"""
        <div class="page has-sidebar"><div id=cookieBar>{NOTICE}</div><div class=post>
        <h1>The headline</h1><div class=entry>{BODY}<div class=ad-slot>{ADVERT}</div></div>
        <div id=comments>{make_comments_html("<div>", "</div>")}</div><form><label>Name</label></form></div>
        <div class=sidebar><p>{NOTICE}</p></div></div>""",
    "meaningless classes": f"""<div class=xa>{LINKS}</div><div class=xb><p>{NOTICE}</p></div>
        <div class=xc><div class=xd><h1>The headline</h1>{BODY}<div class=xe>{ADVERT}</div></div>
        <div class=xf>{make_comments_html("<div class=xg>", "</div>")}</div></div>
        <div class=xh>{LEGAL}</div>""",
    "bare boxes": f"""<div>{LINKS}</div><div><p>{NOTICE}</p></div><div><h1>The headline</h1>{BODY}
        </div><div>{make_comments_html("<div>", "</div>")}</div><div><p>{LEGAL}</p><p>{ADVERT}</p></div>""",
    "no headline tag": f"""<div>{LINKS}</div><div><h2>The headline</h2>{BODY}</div>
        <div>{make_comments_html("<div>", "</div>")}</div><div>{LEGAL}</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>The headline</h1>{BODY}<td>{ADVERT}
        <tr><td colspan=3>{LEGAL}</table>""",
    "one form around all": f"<form><nav>{LINKS}</nav><div><h1>The headline</h1>{BODY}</div></form>",
    "unclosed menu": f"<nav>{LINKS}<article><h1>The headline</h1>{BODY}</article><footer>{LEGAL}",
    "wrapper named like furniture": f"""
        <div class=header><h1>Site</h1></div><div class=sidebar-left><div><h1>The headline</h1>
        {BODY}</div><div class=sidebar>{NOTICE}</div></div>""",
    "site name as headline": f"""<div><h1>Site</h1><p>Our motto</p></div><div>{LINKS}</div>
        <div><h2>The headline</h2>{BODY}</div><div>{LEGAL}</div>""",
    "one teaser": f"<div><h1>The headline</h1>{BODY}</div><div><article>{ADVERT}</article></div>",
    "nested articles": f"<article><h1>The headline</h1>{BODY}{make_comments_html('<article>', '</article>')}",
    "flat": f"{LINKS.replace('ul>', 'ol>')}<h1>The headline</h1>{BODY}<div>{LEGAL}</div>",
}


def main_text(page: str) -> str:
    return " ".join(
        block.text for block in select_content_blocks(parse_page(page), 0.5)
    )


def extract_article_text(page: str | None) -> str:
    """Extract the text inside the page's first ``<article>`` element."""
    match = re.search("(?s)<article>(.*?)(</article>|$)", page or "")
    return (
        " ".join(html.unescape(re.sub("<[^>]*>", " ", match[1])).split())
        if match
        else ""
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<head><title>Site</title><style>p{}</style><script>var t='</p>';</script></head>"
    assert main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize(
    "wrapper", ["<div>{}</div>", "<div class=p><p>{}</p></div>", "{}<br><br>"]
)
def test_preserves_short_and_long_paragraphs(wrapper):
    paragraphs = [FIRST, "No.", LAST, "Two words"]
    page = f"<div>{LINKS}</div><div>{''.join(map(wrapper.format, paragraphs))}</div><div>{ADVERT}"
    assert main_text(page) == " ".join(paragraphs)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a &amp;\n\t b&#233; &lt;i&gt; w<b>hol</b>e<br>line </p>",
            "a & bé <i> whole line",
        ),
        ("<p>a<!-- <p>no --><span hidden>no</span><button><p>no</p></button> b", "a b"),
        (
            "<p>a <span class=ad>no</span>b<pre><span class=comment># c</span></pre>",
            "a b # c",
        ),
        ("<p>a<span class=share>no</p><p>b", "a b"),
        ("just text", "just text"),
        ("a<![odd]> &#" + "9" * 5000 + ";", "a \ufffd"),
        (f"<nav>{LINKS}</nav><footer>{LEGAL}</footer>", ""),
        (LINKS, ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_decodes_and_normalizes_text(page, expected):
    assert main_text(page) == expected


@given(
    st.lists(
        st.sampled_from(
            [*re.findall("<[^>]*>", "".join(LAYOUTS.values())), *"<>&![ a."]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(parts):
    text = main_text("".join(parts))
    assert text == " ".join(text.split())


def test_ratio_heuristics_extract_articles_without_semantic_markup(sample_corpus):
    pages = [row["html"] for row in read_table(sample_corpus, "pages")]
    stripped_pages = [
        re.sub("(?<=[</])(article|nav|footer|div)[^<>]*>", "div>", page)
        for page in pages
    ]
    n_correct = sum(
        main_text(stripped) == extract_article_text(page)
        for stripped, page in zip(stripped_pages, pages)
    )
    assert n_correct >= 0.98 * len(pages)


def test_query_returns_article_text_for_every_page(spark, corpus):
    pages = [row for row in read_table(corpus, "pages") if row["page_id"] is not None]
    texts = [extract_article_text(row["html"]) for row in pages]
    expected = [
        (row["page_id"], row["url"], text, len(text)) for row, text in zip(pages, texts)
    ]
    assert_same_rows(main_texts(spark, corpus).dropna(subset="page_id"), expected)


def test_preserves_other_columns(spark):
    pages_df = with_clashing_columns(
        create_small_dataframe(spark, {"html": "string", "TEXT": "int"}, [("a", 1)])
    )
    assert_clashing_columns_kept(extract_main_text(pages_df))
    assert_same_rows(extract_main_text(pages_df).select("text"), [("a",)])
