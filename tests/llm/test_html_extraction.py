"""Test article extraction from pages with and without semantic markup. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.corpus import read_table
from ordermill.llm.html_extraction import (
    BlockLabel,
    extract_main_text,
    classify_by_context,
    extract_page_text,
)

FIRST_PARAGRAPH = (
    "The harbour was closed for the winter, and the boats lay in a row on the shore. "
    * 3
)
SECOND_PARAGRAPH = (
    "It is not known when the ice will melt, but the crews are at work on the nets. "
    * 3
)
BODY = f"<h1>Harbour news</h1><p>{FIRST_PARAGRAPH}<p>Quite so.</p><h2>The outlook</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = "\n\n".join(
    [
        "Harbour news",
        FIRST_PARAGRAPH.strip(),
        "Quite so.",
        "The outlook",
        SECOND_PARAGRAPH.strip(),
    ]
)

NAV_LINKS = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>All of the news from the coast</a></ul>"
)
COOKIE_NOTICE = (
    "We use cookies to make the site work for you, and to learn what it is used for. "
    * 3
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{NAV_LINKS}</nav></header><div>{COOKIE_NOTICE}</div>
        <main><article>{BODY}<aside>{COOKIE_NOTICE}</aside><footer>By us</footer></article>
        <section id=comments><article><p>{COOKIE_NOTICE}</article></section></main>""",
    "named": f"""<body class="nav-open"><div class="top-menu">{NAV_LINKS}</div>
        <div id="cookieBanner">{COOKIE_NOTICE}</div><div class="entry-content">{BODY}
        <div class='ad'>Buy it now.</div></div><div class="comment-list"><p>{COOKIE_NOTICE}</div>""",
    "bare": f"""<div>Sign in</div>{NAV_LINKS}<div>{BODY}</div>{NAV_LINKS}<div>Tel 555 0100</div>
        <div>{"boats nets ice crews harbour " * 9}</div>""",
    "wrapped": f"<form><div class='has-sidebar'>{NAV_LINKS}{BODY}<aside>{COOKIE_NOTICE}</aside></div></form>",
    "hidden": f"""<title>{COOKIE_NOTICE}</title><style>p {{}}</style><script>x = "</p><p>{COOKIE_NOTICE}"</script>
        <!-- <p>{COOKIE_NOTICE} --><P HIDDEN>{COOKIE_NOTICE}</P>{BODY}<p style="display: none">{COOKIE_NOTICE}</p>
        <form><p>{COOKIE_NOTICE}</p></form><svg><text>{COOKIE_NOTICE}</text></svg>""",
    "title apart": "<main><div class=page-header>"
    + BODY.replace("</h1>", "</h1></div><article>"),
    "cut off": f"<table><tr><td>{NAV_LINKS}<td><a name=top><b>{BODY}<a href='/unfinished",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_unescapes_entities_once_and_normalizes_whitespace():
    page = """<article><header><h1><a href=/>A &amp;amp; B</a></h1>By us</header>
        <p title="a>b"> 1 < 2&nbsp;&#x263A;\n\tun<i>broken</i><br>line<br> <br>x | y &am
        </article>"""
    assert extract_page_text(page) == "A &amp; B\n\n1 < 2 ☺ unbroken line\n\nx | y &am"


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ("GSSG", "++++"),
        ("GSB", "+--"),
        ("GSLSB", "+++--"),
        ("BLB", "---"),
        ("SG", "-+"),
    ],
)
def test_ambiguous_blocks_are_resolved_by_nearest_classified_neighbors(labels, kept):
    labels_by_initial = {label.name[0]: label for label in BlockLabel}
    keep_flags = classify_by_context(
        [labels_by_initial[letter] for letter in labels], BlockLabel.BAD
    )
    assert "".join("+" if keep else "-" for keep in keep_flags) == kept


HTML_FRAGMENTS = [
    *"""< > </ p a article nav br script =' " <!-- &#""".split(),
    " ",
    "9" * 5000,
]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(page):
    text = extract_page_text(f"<article>{page}")
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_extracts_all_article_blocks_from_sample_pages(spark, medium_source):
    for page in extract_main_text(read_table(spark, medium_source, "pages")).collect():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        expected = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        assert (page.text, page.n_chars) == (expected, len(expected))


def test_handles_edge_case_pages(spark):
    deeply_nested_html = "<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" * 10_000
    pages = [
        (None, "old"),
        ("", "old"),
        (NAV_LINKS, None),
        (deeply_nested_html, None),
        *[("<main>😀", None)] * 2,
    ]
    extracted = extract_main_text(
        spark.createDataFrame(pages, "html string, text string")
    )
    assert extracted.columns == ["html", "text", "n_chars"]
    expected_lengths = [0, 0, 0, (len(FIRST_PARAGRAPH) + 1) * 10_000 - 2, 1, 1]
    assert [
        row.n_chars for row in extracted.select("n_chars").collect()
    ] == expected_lengths
    assert extract_main_text(extracted.limit(0)).collect() == []
