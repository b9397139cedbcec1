import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starload.llm.queries import page_texts
from starload.llm.webpages import extract_main_text, parse_main_text
from tests.llm.layouts import MARKUP_STYLES, generate_page_and_article
from tests.llm.support import with_conflicting_columns, generate_text
from tests.support import collect_tuples

ONE = generate_text(1, 60)
TWO = generate_text(2, 40)
THREE = generate_text(3, 25)
LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(4, 8).split()
)
ARTICLE_HTML = f"<h1>A title</h1><p>{ONE}</p><p>{TWO}</p><p>End.</p>"
ARTICLE_TEXT = f"A title {ONE} {TWO} End."


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{THREE}</header><nav><ul>{LINKS_HTML}</ul></nav><article>{ARTICLE_HTML}</article><aside>{THREE}</aside>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>We use cookies.</div><div>{ARTICLE_HTML}</div><div>(c) <a href=/>Site</a></div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<td><a href=/>Buy now</a> cheap</table>",
        f'<div class="post">{ARTICLE_HTML}</div><section id="comments"><p>{generate_text(5, 300)}<p>{generate_text(6, 300)}</section>',
        f'<div><h1>A title</h1><p>{ONE}<div class="ad-slot">{THREE}</div><p>{TWO}<form>{THREE}</form><p>End.</div>',
        f"<article><header><h1>A title</h1></header><div><p>{ONE}<p>{TWO}</div><p>End.<footer>Share</footer></article>",
        f"<div><h1>A title</h1><p>{ONE}</p><ul>{LINKS_HTML}</ul><p>{TWO}</p><p>End.</p></div>",
        f'<div class="has-sidebar"><main>{ARTICLE_HTML}<p hidden>{THREE}<p style="display: none">{THREE}</main></div>',
        f"<title>{THREE}</title><script>x = '</p><p>{THREE}'</script><!-- <p>{THREE} --><DIV title='a>b'>{ARTICLE_HTML}</DIV>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>A title<br>{ONE}<br><br>{TWO}<br>End.</div>",
        f"<div>{ARTICLE_HTML}</div><div>{f'<div><p>Reader<p>{generate_text(7, 90)}</div>' * 6}</div><ul>{LINKS_HTML}</ul>",
        f"<ul>{LINKS_HTML}</ul><div><h1>A title</h1><div><p>{ONE}<p>{TWO}<p>End.</div></div><div><p>{THREE}</div>",
        f"<header><h1>Site</h1>{LINKS_HTML}</header><form><div>{ARTICLE_HTML}</div><div id=sidebar>{THREE}</div></form>",
        f"<article>{ARTICLE_HTML}<div class=commentList><p>{THREE}</div><div ID=SIDE_BAR><p>{THREE}</div></article>",
        f'<article>{ARTICLE_HTML}<div role="dialog">{THREE}</div><p aria-hidden="true">{THREE}</article>',
        f"<article><video src=a.mp4>Your browser cannot play this.</video>{ARTICLE_HTML}</article>",
        f'<div class="post has-comments category-social">{ARTICLE_HTML}</div><div id=comments><p>{generate_text(8, 400)}</div>',
    ],
)
def test_extracts_article_and_removes_boilerplate(page):
    assert parse_main_text(f"<html><body>{page}</body></html>") == ARTICLE_TEXT


@pytest.mark.parametrize("marking", MARKUP_STYLES)
def test_extracts_articles_from_generated_layouts(marking):
    pages = [generate_page_and_article(seed, marking) for seed in range(1000, 1300)]
    assert sum(
        parse_main_text(page) == article for page, article in pages
    ) >= 0.98 * len(pages)


@pytest.mark.parametrize("opening", ["<h4>Step 1</h4>", "<p>And then?</p>"])
def test_repeated_article_sections_are_not_classified_as_comments(opening):
    sections = f"<div>{opening}<p>{TWO}</p></div>" * 3
    page = f"<ul>{LINKS_HTML}</ul><div><div><h1>A title</h1><p>{THREE}</div><div><p>{ONE}</p>{sections}</div></div>"
    assert (
        parse_main_text(page)
        == f"A title {THREE} {ONE}" + f" {re.sub('<.*?>', '', opening)} {TWO}" * 3
    )


def test_includes_sibling_sections_that_meet_threshold():
    sections = [
        f"<p>{ONE}<p>{TWO}<p>{ONE}",
        f"<p>{THREE}",
        "<a href=/>Read more</a> here",
    ]
    page = f"<ul>{LINKS_HTML}</ul>" + "<p>Buy</p>".join(
        f"<div class=part>{section}</div>" for section in sections
    )
    assert parse_main_text(page) == f"{ONE} {TWO} {ONE} {THREE}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>fish &amp; chips&#33; &#x1F600; &lt;b&gt; &amp;amp;",
            "fish & chips! 😀 <b> &amp;",
        ),
        (
            "<p>un<b>believ</b>able \n\t and <a href=x>linked</a>.<p>Next",
            "unbelievable and linked. Next",
        ),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("<p>cut off <a href='x", "cut off"),
        ("<nav>only a menu</nav>", ""),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert parse_main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <a> </a> <div> </div> <nav> <li> <b> </b> <!-- < > = " x &#'.split()
        )
    )
)
def test_arbitrary_markup_returns_normalized_text(fragments):
    text = parse_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extract_main_text_handles_edge_cases(frame):
    nested_page = "<div>" * 50_000 + "deep"
    long_page = "<p>word " * 100_000
    rows = [
        (page_id, page, 1)
        for page_id, page in enumerate([None, "", nested_page, long_page])
    ]
    pages_df = with_conflicting_columns(
        frame("page_id long, html string, text int", *rows)
    )
    extracted_df = extract_main_text(pages_df.union(pages_df)).select(
        "page_id", "text", "n_chars"
    )
    expected_texts = ["", "", "deep", ("word " * 100_000).strip()]
    assert sorted(collect_tuples(extracted_df)) == sorted(
        [(page_id, text, len(text)) for page_id, text in enumerate(expected_texts)] * 2
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in pq.read_table(f"{sample}/pages.parquet").to_pylist()
    }
    assert (
        dict(collect_tuples(page_texts(spark, sample).select("page_id", "text")))
        == expected
    )
