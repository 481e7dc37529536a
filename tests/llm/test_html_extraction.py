"""Tests for HTML article extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import collect_sorted_rows
from zellige.llm.html_extraction import extract_article_text, extract_articles
from zellige.operators.columns import create_literal_df

FIRST_PARAGRAPH = (
    "The harbour, built in stone, has sheltered boats for centuries, and it still does."
)
SECOND_PARAGRAPH = (
    "Fishermen, traders and visitors meet there at dawn, when the catch comes in."
)
ARTICLE_HTML = (
    f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>Yes.</p>"
)
H2_ARTICLE_HTML = ARTICLE_HTML.replace("h1", "h2")
EXPECTED_TEXT = f"Harbour\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}\n\nYes."
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, with a long, long title</a></li>" * 8
    + "</ul>"
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <h1> <br/> <![x <!-- & &#0; < x, <svg/>".split()
HTML_FRAGMENTS += (
    "<article> </article> </h1> <ad-slot> </ad-slot> <span> </span> <b/>".split()
)
COMMENTS_HTML = (
    "<p>Well, I think, frankly, that this is, all in all, quite wrong, and long.</p>"
    * 9
)


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENTS_HTML}</footer>",
        f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"<div class='post'>{ARTICLE_HTML}</div><div id='readerComments'><article>{COMMENTS_HTML}</article></div>",
        f"<main><article>{ARTICLE_HTML}<div class='ad-slot'>Buy, now!</div><form><p>Subscribe</p></form></article></main>",
        f"<form><div class='has-sidebar'><main>{ARTICLE_HTML}</main><aside>{COMMENTS_HTML}</aside></div></form>",
        f"<div class='layout-sidebar'><div>{ARTICLE_HTML}</div><h3>More</h3>{LINK_LIST_HTML}</div>",
        f"<div class='post'><div class='post-header'><h2>Harbour</h2>By us</div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>Yes.</div>",
        f"<div><h1>Harbour</h1><section><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</section><section><p>Yes.</section></div>",
        f"<h1>Harbour</h1><article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>Yes.</article><div><p>{FIRST_PARAGRAPH}</div>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<td>Weather</table>",
        f"<article><header><h1>Harbour</h1>By us</header><section><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND_PARAGRAPH}<p>Yes.",
        f"<h1>Harbour</h1><div class='part'><p>{FIRST_PARAGRAPH}</div><div class='ad'>Buy</div><div class='part'><p>{SECOND_PARAGRAPH}<p>Yes.",
        f"<div>Harbour<br><br>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<hr>Yes.</div><div class='cookie-notice'>{COMMENTS_HTML}</div>",
        f"<title>T</title><script>'</p>'</script><style>p{{}}</style><!-- c -->{ARTICLE_HTML}<p hidden>No</p>{LINK_LIST_HTML}",
        f"<nav>{LINK_LIST_HTML}</nav><div class='entry-content share-enabled'>{H2_ARTICLE_HTML}</div>",
        f"<nav>{LINK_LIST_HTML}</nav><article class='post comments-open'>{H2_ARTICLE_HTML}</article>",
        f"<div class='content-sidebar-wrap'><article>{H2_ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside></div>",
        f"<div>{H2_ARTICLE_HTML}</div><div class='sidebar'><article>{COMMENTS_HTML}</article><aside>Weather</aside></div>",
        f"<div class='sidebar-left'><div role='main'>{H2_ARTICLE_HTML}</div><aside>{COMMENTS_HTML}</aside></div>",
        f"<article>{ARTICLE_HTML} <span class='ad'><span>Buy,</span> now!</span></article>",
        f"<article><cookie-banner><p>We use cookies, you know.</cookie-banner>{ARTICLE_HTML}</article>",
        f"<div>{ARTICLE_HTML}</div><span id='comments'>{COMMENTS_HTML}</span>",
        f"<article>{ARTICLE_HTML}</article><section><h3>9 thoughts</h3>{COMMENTS_HTML}</section>",
        f"<main><article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML * 9}</div></main>",
        f"<div>{H2_ARTICLE_HTML}</div><div><div><article><h1><a href='/x'>Elsewhere</a></h1>Go</article></div></div>",
    ],
)
def test_extracts_article_across_layouts(html):
    assert extract_article_text(html) == EXPECTED_TEXT


def test_keeps_high_scoring_sibling_and_drops_link_list():
    html = f"<div>{f'<p>{FIRST_PARAGRAPH}' * 9}</div><div>{LINK_LIST_HTML}</div><div>{f'<p>{SECOND_PARAGRAPH}' * 3}</div><div>{SECOND_PARAGRAPH}</div>"
    assert (
        extract_article_text(html).split("\n\n")
        == [FIRST_PARAGRAPH] * 9 + [SECOND_PARAGRAPH] * 3
    )


def test_decodes_entities_and_normalizes_whitespace_without_dropping_blocks():
    html = "<article><p> a &amp;amp; b&#233;\n\t<b>c<br>d<p>e<i>f</b>g</i></p><ul><li>h<li><a href=x>i</a></ul>j"
    assert extract_article_text(html) == "a &amp; bé c d\n\nefg\n\nh\n\ni\n\nj"


def test_keeps_inline_elements_with_boilerplate_names_in_prose_and_code():
    html = "<div>See <span class='menu'>File</span> <x-ad>now</x-ad><pre><div><span class='comment'># why</span></pre>"
    assert extract_article_text(f"<article>{html}</article>") == "See File now\n\n# why"


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert (
        extract_article_text(
            "<i>" * 50_000 + "<b>" * 50_000 + "</i>" * 50_000 + FIRST_PARAGRAPH
        )
        == FIRST_PARAGRAPH
    )
    assert extract_article_text("<div>" * 5000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert (
        extract_article_text(f"<p><b>{FIRST_PARAGRAPH}" * 5000).count(FIRST_PARAGRAPH)
        == 5000
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None, database=None, max_examples=300)
def test_malformed_html_never_raises(fragments):
    assert "\n\n\n" not in extract_article_text("".join(fragments))


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, ARTICLE_HTML, None),
        (3, f"<nav>{LINK_LIST_HTML}</nav>", None),
    ]
    pages = create_literal_df(
        spark, [*rows, rows[0]], "page_id bigint, html string, text string"
    )
    expected = [(1, ""), (1, ""), (2, ""), (3, ""), (None, EXPECTED_TEXT)]
    assert (
        collect_sorted_rows(extract_articles(pages).select("page_id", "text"))
        == expected
    )
    assert extract_articles(pages.limit(0)).isEmpty()
