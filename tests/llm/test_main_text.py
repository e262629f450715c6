"""Tests for main text extraction from HTML. All pages defined here are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.builders import rows, table
from tests.llm.corpora import with_clashing_columns
from tripmart.llm.html_blocks import split_blocks
from tripmart.llm.main_text import content_blocks, main_text
from tripmart.llm.queries import extract_page_texts

FIRST_PARAGRAPH = " ".join(
    ["The ferry to the island is late when the wind is in the north."] * 4
)
SECOND = " ".join(
    ["Die Fähre ist nicht pünktlich, wenn der Wind von Norden kommt."] * 4
)
READER_COMMENT = " ".join(
    ["I was on that ferry and it was not the best of days for a trip."] * 4
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport"))
    + "</ul>"
)


def extract_content_texts(page):
    return [block.text for block in content_blocks(split_blocks(page))]


def test_classifies_by_density_and_neighbours_without_markup_hints():
    page = f"""<div>{MENU}</div><div>Sale ends Friday</div>
        <div><h2>Ferries</h2><p>By Kim</p><p>{FIRST_PARAGRAPH}</p><p>Why?</p><p>{SECOND}</p><p>The end.</p></div>
        <div>{"boats piers tickets harbours islands " * 9}</div><div>© 2025 Example</div>"""
    assert extract_content_texts(page) == [
        "Ferries",
        "By Kim",
        FIRST_PARAGRAPH,
        "Why?",
        SECOND,
        "The end.",
    ]


def test_drops_link_only_blocks_and_short_blocks_between_boilerplate():
    page = f'<p>{FIRST_PARAGRAPH}</p>{MENU}<p>More</p><p><a href="/x">{SECOND}</a></p>'
    assert extract_content_texts(page) == [FIRST_PARAGRAPH]


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{READER_COMMENT}</p></{tag}>"
            for tag in "nav aside footer form script style noscript".split()
        ),
        f'<section id="comments"><article><p>{READER_COMMENT}</p></article></section>',
        f'<div class="box cookieBanner">{READER_COMMENT}</div>',
        f'<div role="complementary">{READER_COMMENT}</div>',
        f'<p style="display: none">{READER_COMMENT}</p>',
        f"<!-- <p>{READER_COMMENT}</p> -->",
    ],
    ids=lambda markup: markup[:14],
)
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_drops_boilerplate_elements_containing_prose(furniture, wrapper):
    page = f"<header>{READER_COMMENT}</header><{wrapper}><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND}</p></{wrapper}>"
    assert extract_content_texts(page) == [FIRST_PARAGRAPH, SECOND]


def test_keeps_article_title_and_non_prose_blocks():
    page = f"""<body class="has-sidebar">{MENU}<article><header><h1>Tides</h1></header>
        <p>5 | 7 | 9</p><div class="ad">Buy</div><p>low</p><p>high</p></article><p>Imprint</p>"""
    assert extract_content_texts(page) == ["Tides", "5 | 7 | 9", "low", "high"]


def test_keeps_full_page_form_but_drops_full_page_footer():
    assert extract_content_texts(
        f"<form><nav>{READER_COMMENT}</nav><p>{FIRST_PARAGRAPH}</p></form>"
    ) == [FIRST_PARAGRAPH]
    assert (
        extract_content_texts(
            f"<footer><p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p></footer>"
        )
        == []
    )


def test_article_takes_precedence_over_main_element():
    assert extract_content_texts(
        f"<main><article>{FIRST_PARAGRAPH}</article><h2>Readers write</h2><p>{READER_COMMENT}</p></main>"
    ) == [FIRST_PARAGRAPH]
    assert extract_content_texts(
        f"<main><p>Hm</p><p>{FIRST_PARAGRAPH}</p></main><p>{READER_COMMENT}</p>"
    ) == ["Hm", FIRST_PARAGRAPH]


def test_limits_content_to_title_container_unless_it_holds_only_a_lead():
    comments = f"<div><p>{READER_COMMENT}</p></div>"
    assert extract_content_texts(
        f"<div><h1>Ferries</h1><p>{FIRST_PARAGRAPH}</p></div>{comments}"
    ) == ["Ferries", FIRST_PARAGRAPH]
    lead = "<div><h1>Ferries</h1><p>Late again.</p></div>"
    assert extract_content_texts(
        f"{lead}<div><p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p></div>"
    ) == ["Ferries", "Late again.", FIRST_PARAGRAPH, SECOND]


def test_teaser_article_does_not_replace_main_content():
    assert extract_content_texts(
        f"<div><p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p></div>{MENU}<article>Next: piers</article>"
    ) == [FIRST_PARAGRAPH, SECOND]


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = """<article><p><b>Fish &amp;amp;\n\tch<i>ip</i>s&nbsp;&#233;&#x1F600;<br>a < b</span>
        <p>next <span class="ad">Buy!</span>line<![odd]><script>x = "</p>"</script>"""
    assert extract_content_texts(page) == ["Fish &amp; chips é😀 a < b", "next line"]


def test_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        "<",
        MENU,
        "<div>" * 5000 + FIRST_PARAGRAPH,
        *[f"<p>{FIRST_PARAGRAPH}" * 5000] * 2,
    ]
    pages_df = with_clashing_columns(
        table(spark, [(page,) for page in pages], {"html": "string"})
    )
    texts = [row[0] for row in pages_df.select(main_text("html")).collect()]
    assert texts == [
        "",
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        *[" ".join([FIRST_PARAGRAPH] * 5000)] * 2,
    ]
    assert pages_df.limit(0).select(main_text("html")).isEmpty()


def test_query_extracts_article_text_from_sample_pages(spark, small_dir):
    expected = []
    for page in pq.read_table(f"{small_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(extract_page_texts(spark, small_dir)) == sorted(expected)
