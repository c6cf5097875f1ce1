"""Tests for main-text extraction from single pages and by host-level consensus."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import LARGE_SCALE_CONF, configured, read_parquet_rows, table
from tillwatch.llm import queries
from tillwatch.llm.pages.containers import Page
from tillwatch.llm.pages.extraction import extract_main_text

# All pages and reader comments in this module are synthetic test data.
PAGES_SCHEMA = "page_id long, url string, html string"
FIRST_PARAGRAPH = "The first paragraph tells what happened."
SECOND_PARAGRAPH = "The second one explains why it matters."
HTML_FRAGMENTS = [
    "<div>",
    "<div class=post>",
    "<div class=ad>",
    "<h1>",
    "<h2>",
    "<header>",
    "<article>",
    "<p>",
    "<td>",
    "<nav>",
]


def extract_single_page_text(markup):
    return Page(markup).main_text(())[0]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("", ""),
        ("just text", "just text"),
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x1F600; \n c &lt;i&gt;</p>",
            "a &amp; b é😀 c <i>",
        ),
        ("<p>un<b>bro</b>ken<br>next<p><b>open<p>last", "unbroken\nnext\nopen\nlast"),
        (
            "<article>a<ul><li>b<li>c<ol><li>d</ol></ul>e<table><tr><td>f<td>g</table></article>",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            '<title>T</title><script>var t="</p>"</script><style>p{}</style><!-- <p>x --><p>a</span></div>b',
            "ab",
        ),
        (
            '<p>a<span class="ad"> buy</span><span hidden>x</span> b<button>c</button><p style="display: none">d',
            "a b",
        ),
        (
            '<pre>x <span class="comment"># y</span></pre><h2 id="related-work">Related</h2>',
            "x # y\nRelated",
        ),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ('<article><p>a<p>a<p><a href="/">source</a></article>', "a\na\nsource"),
        ("<p>cut off <a href=", "cut off"),
        (
            '<article>a<nav data-base=/news/>Home</nav><nav/><div class="ad"/>b<label>Email</label>',
            "a\nb",
        ),
        (
            '<![odd[ x ]]><?php ?><P title="a > b">1 < 2<SCRIPT src=a />, 3<!-- open',
            "1 < 2, 3",
        ),
    ],
)
def test_parses_text_blocks_and_decodes_entities(markup, expected):
    assert extract_single_page_text(markup) == expected


@pytest.mark.parametrize(
    "template",
    [
        "<header><h1>Site</h1></header><main><article><header><h1>Title</h1></header><p>{}<aside>More</aside><p>{}"
        "<article>A reply that is longer than all the rest of this page put together</article></article></main>",
        '<div class="cookie-notice">We use cookies</div><div class="page has-sidebar"><div class="post"><h1>Title</h1>'
        '<div class="entry-content"><p>{}<div class="adSlot">Buy</div><p>{}</div></div><div id="sidebar">About</div>'
        '<div id="comments"><p>A comment that is longer than all the rest of this page put together</div></div>',
        '<form id="page"><div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div>'
        "<div><h1>Title</h1><p>{}<p>{}</div><div>Imprint</div></form>",
        '<a name="top"><b><article><h1><a href="/">Title</a></h1><p>{}</b><noscript><p>No</noscript><p>{}</article>End',
        "<table><tr><td>Left column<td><h2>Title</h2>{}<br><br>{}<td>Right column</table>",
        "<div><section><h2>Title</h2><p>{}</section><form>Sign up</form><section><p>{}</section></div><p>Imprint",
        "<div><header><h1>Title</h1></header><p>{}<p>{}</div><div>Imprint</div>",
        "<div><header><h1>Site</h1></header><h2>Title</h2><p>{}<p>{}</div>",
        "<main><h1>Title</h1><aside>More</aside><div><article><p>{}<p>{}</article></div><div>Nice.</div></main>",
        '<div class="post"><h2>Title</h2><div class="entry-content"><p>{}<p>{}</div><div>Nice.</div></div>',
        "<div><h1>Site</h1><article><h2>Title</h2><p>{}<p>{}</article></div>",
    ],
)
def test_extracts_only_article_from_common_layouts(template):
    assert (
        extract_single_page_text(template.format(FIRST_PARAGRAPH, SECOND_PARAGRAPH))
        == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "template",
    [
        '<div class="post comments-open">{}</div><div class="footer">Imprint</div>',
        '<div class="layout sidebar-right"><div class="col">{}</div><div class="sidebar">About us</div></div>',
        '<div class="content-sidebar-wrap"><article>{}</article><aside>About us</aside></div>',
        '<div class="wrap sidebar-left"><article>{}</article><div class="comments">'
        + f"<p>{SECOND_PARAGRAPH}" * 40,
        '<div class="widget Blog"><div class="post">{}</div></div><div class="widget"><h2>About</h2>Us</div>',
        '<form id="whole"><div class="body">{}</div></form>',
    ],
)
def test_finds_article_inside_wrapper_with_boilerplate_name(template):
    article_text = " ".join([FIRST_PARAGRAPH] * 6)
    assert (
        extract_single_page_text(
            template.format(f"<h2>Title</h2><p>{article_text}</p>")
        )
        == f"Title\n{article_text}"
    )


@pytest.mark.parametrize(
    "furniture",
    [
        '<div class="sidebar"><h3>About</h3><p>{}<div class="widget">Tags</div></div>',
        '<div id="comments"><h3>Two comments</h3><article>{}</article></div>',
        '<div class="post-comments"><h3>Replies</h3><div class="content">{}</div></div>',
        '<form class="newsletter"><h3>Sign up</h3>{}</form>',
    ],
)
def test_ignores_boilerplate_when_article_is_short_or_missing(furniture):
    furniture = furniture.format(" ".join([SECOND_PARAGRAPH] * 20))
    assert extract_single_page_text(furniture) == ""
    assert extract_single_page_text(f"<div>Brief.</div>{furniture}") == "Brief."


@pytest.mark.parametrize(
    "name", ["adbox", "adsbygoogle", "commentlist", "cookiebar", "discussion", "topnav"]
)
def test_removes_boilerplate_inside_article_by_class_name(name):
    assert (
        extract_single_page_text(
            f'<article><p>{FIRST_PARAGRAPH}<div class="{name}">Not this</div><p>{SECOND_PARAGRAPH}'
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "marking",
    ['id="discussion"', 'class="commentary"', 'class="address"', 'class="footnote"'],
)
def test_keeps_article_sections_with_boilerplate_like_names(marking):
    assert (
        extract_single_page_text(
            f"<article><p>{FIRST_PARAGRAPH}<section {marking}>{SECOND_PARAGRAPH}</section>"
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "body", ["<div>{}</div><div>{}</div>", "<table><tr><td>{}</table><p>{}"]
)
def test_extracts_full_article_when_one_paragraph_or_cell_dominates(body):
    long_paragraph = " ".join([FIRST_PARAGRAPH] * 20)
    page = f'<div class="z"><h2>Title</h2>{body.format(long_paragraph, SECOND_PARAGRAPH)}</div><div>Imprint</div>'
    assert (
        extract_single_page_text(page) == f"Title\n{long_paragraph}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "template",
    [
        "<h1>Site</h1><article>{}</article>",
        "<div><div><h1>Site</h1></div><article>{}</article></div>",
        "<main><h2>News</h2><article>{}</article></main>",
        '<div><header><h1><a href="/">Site</a></h1></header>{}</div>',
    ],
)
def test_site_or_category_heading_is_not_used_as_headline(template):
    assert (
        extract_single_page_text(
            template.format(f"<p>{FIRST_PARAGRAPH}<h2>Why</h2><p>{SECOND_PARAGRAPH}")
        )
        == f"{FIRST_PARAGRAPH}\nWhy\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "marking",
    ['aria-label="Advertisement"', 'aria-label="Reader comments"', "data-ad-slot=7"],
)
def test_removes_boilerplate_by_aria_label_or_data_attribute(marking):
    assert (
        extract_single_page_text(
            f"<article><p>{FIRST_PARAGRAPH}<div {marking}>Not this</div><p>{SECOND_PARAGRAPH}"
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "marking",
    ['aria-label="Side effects"', 'aria-label="How to bake cookies"', "data-address=7"],
)
def test_keeps_sections_with_non_boilerplate_attributes(marking):
    assert (
        extract_single_page_text(
            f"<article><p>{FIRST_PARAGRAPH}<section {marking}>{SECOND_PARAGRAPH}</section>"
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS,
                *[f"</{tag}>" for tag in ("div", "h1", "header", "article")],
            ]
        ),
        max_size=40,
    )
)
@settings(max_examples=1000, deadline=None, database=None)
def test_malformed_html_never_duplicates_or_reorders_words(fragments):
    words = extract_single_page_text(
        "".join(
            f"{fragment}{i} " if i % 3 else fragment
            for i, fragment in enumerate(fragments)
        )
    ).split()
    assert words == sorted(set(words), key=int)


def test_removes_sibling_teaser_and_keeps_article_continuation():
    teaser = '<article><h2><a href="/next">Next</a></h2><p>Read on</article>'
    page = f"<main><article><h1>Title</h1><p>{FIRST_PARAGRAPH}</article>{teaser}<article><p>{SECOND_PARAGRAPH}</article></main>"
    assert (
        extract_single_page_text(page)
        == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_finds_article_by_headline_despite_opaque_class_names_and_longer_comments():
    article_text = " ".join([FIRST_PARAGRAPH] * 6)
    article = f'<div class="a"><h1>Title</h1><p>{article_text}</div>'
    comments = f'<div class="c"><p>{SECOND_PARAGRAPH}</div>' * 20
    assert (
        extract_single_page_text(
            f'<div class="page-with-ads">{article}<div>{comments}</div></div>'
        )
        == f"Title\n{article_text}"
    )


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert (
        extract_single_page_text("<article>" + f"<p>{FIRST_PARAGRAPH}" * 30_000).count(
            FIRST_PARAGRAPH
        )
        == 30_000
    )
    assert (
        extract_single_page_text(
            "<div><b>" * 20_000 + FIRST_PARAGRAPH + "</i>" * 20_000
        )
        == FIRST_PARAGRAPH
    )
    assert (
        extract_single_page_text("&#" + "9" * 5000 + "<a b='" * 100_000)
        == "\N{REPLACEMENT CHARACTER}"
    )


def make_page_without_hints(page_number, article, comment):
    return f'<div class="w"><div class="x" id="n{page_number}"><p>{article}</div><div class="y"><p>{comment}</div></div>'


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_CONF])
def test_host_consensus_selects_article_over_longer_comment(spark, plan):
    misleading_page = make_page_without_hints(7, "Brief.", SECOND_PARAGRAPH)
    rows = [
        (
            n,
            f"https://news.example/{n}",
            make_page_without_hints(n, FIRST_PARAGRAPH, "Nice."),
        )
        for n in range(10, 50)
    ]
    rows += [
        (1, "http://reader@NEWS.example:8080/brief", misleading_page),
        (2, "https://other.example/", misleading_page),
        (3, None, misleading_page),
        (4, "https://news.example/about", f"<section>{SECOND_PARAGRAPH}</section>"),
        (
            5,
            "https://news.example/withdrawn",
            make_page_without_hints(8, "", SECOND_PARAGRAPH),
        ),
    ]
    with configured(spark, plan):
        actual = (
            extract_main_text(table(spark, rows, PAGES_SCHEMA))
            .orderBy("page_id")
            .collect()
        )
    assert [(row.text, row.by_consensus) for row in actual] == [
        ("Brief.", True),
        *[(SECOND_PARAGRAPH, False)] * 3,
        ("", True),
        *[(FIRST_PARAGRAPH, True)] * 40,
    ]


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, None, "old", "mine"),
        *[(1, "no url", "<p>é😀", "old", "mine")] * 2,
    ]
    actual = (
        extract_main_text(
            table(spark, rows, f"{PAGES_SCHEMA}, text string, host string")
        )
        .orderBy("page_id")
        .collect()
    )
    assert [(row.host, row.text, row.n_chars) for row in actual] == [
        ("mine", "", 0),
        *[("mine", "é😀", 2)] * 2,
    ]
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_returns_article_text_for_each_sample_page(spark, sample_book):
    def extract_article_text(markup):
        fragments = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_parquet_rows(sample_book, "pages")
    }
    assert {
        row.page_id: row.text
        for row in queries.page_main_text(spark, sample_book).collect()
    } == expected
