"""Tests for main text extraction with wrapper induction. All pages are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from changewatch.llm import jobs
from changewatch.llm.article import extract_article_text
from changewatch.llm.dom import align, parse_page
from changewatch.llm.extraction import extract_main_text, induce_wrappers
from tests.llm.support import (
    assert_extra_columns_preserved,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def alone(markup):
    return extract_article_text(parse_page(markup), {})


def extract_texts(spark, html_pages, host="news.example.org"):
    pages = spark.createDataFrame(
        [(n, f"https://{host}/{n}", markup) for n, markup in enumerate(html_pages)],
        PAGE_SCHEMA,
    )
    pages = pages.withColumn("headers", F.create_map(F.lit("server"), F.lit("test")))
    return [
        text
        for _, text in rows(
            extract_main_text(pages, induce_wrappers(pages)), "page_id", "text"
        )
    ]


def test_alignment_preserves_order_and_skips_unmatched_nodes():
    seed = parse_page(
        "<div class=a></div><div class=b><h1></h1><p></p></div><ul></ul>"
    ).layout
    page = parse_page(
        "<div class=new></div><div class=a></div><div class=b><p></p><p></p></div><ol></ol>"
    ).layout
    pairs = {
        page[page_index][1]: seed[seed_index][1]
        for page_index, seed_index in align(page, seed).items()
    }
    assert pairs == {label: label for label in ("body.", "div.a", "div.b", "p.")}


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;\n\t c<b>d</b> <P>e<br>f",
            "a &amp; b é cd\ne\nf",
        ),
        (
            '<script>var t="</p><p>x";</script><style>p{}</style><!-- <p>y --><p title="a>b">1 < 2</p>',
            "1 < 2",
        ),
        (
            "<article><header><h1>T</h1></header><p>a<button>x</button> b<aside>y</aside><p hidden>z<p>c",
            "T\na b\nc",
        ),
        (
            "<article><p>a</p><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>tail</article>",
            "a\nb\nc\nd\ne\ntail",
        ),
        (
            "<form class=has-sidebar><h1>T</h1><p>the body text</p><div class=sidebar>s</div></form>",
            "T\nthe body text",
        ),
        ("<nav>menu</nav><article></article><footer>foot</footer>", ""),
        (
            "<nav>a long menu</nav><article class=has-comments><h1>T</h1><h2 id=social-life>S</h2>",
            "T\nS",
        ),
        (
            "<table><tr><td>site</tr><tr><td><h1>T</h1><p>body<td><p>a long side<tr><td>foot</table>",
            "T\nbody",
        ),
        (
            "<h2>T</h2><div class=a><p>the body</div><div class=b><p>more</div><div class=c><div><p>me",
            "T\nthe body\nmore",
        ),
        (
            "<article><p>the body<div class=a><div class=b><p>me</div><div class=b><p>you</div></div>",
            "the body",
        ),
        (
            "<article><p>a<ul><li>b<ul><li>c<li>d</ul><li>e</ul><div class=n>f</div><div class=n>g",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        ("plain text", "plain text"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>cut <a href='off", "cut"),
    ],
    ids=range(14),
)
def test_extracts_single_page_without_wrapper(markup, text):
    assert alone(markup) == text


@pytest.mark.parametrize("count", [32, 33, 40, 500])
@pytest.mark.parametrize("lead_words", [1, 60])
@pytest.mark.parametrize("holder", ["{}", "<div class=body>{}</div>"])
@pytest.mark.parametrize(
    "part", ["<div>{text}</div>", "<div id=sec-{number}><p>{text}</p></div>"]
)
def test_extracts_all_article_sections_and_excludes_comments(
    part, holder, lead_words, count
):
    lead = generate_text("lead", lead_words)
    texts = [generate_text(number, 20) for number in range(count)]
    body = holder.format(
        "".join(
            part.format(number=number, text=text)
            for number, text in enumerate(texts, 1)
        )
    )
    comments = "<div class=comments>first</div><div class=a><div id=c-1001>me</div><div id=c-1002>you</div></div>"
    assert alone(f"<article><h1>T</h1><p>{lead}</p>{body}{comments}</article>").split(
        "\n"
    ) == ["T", lead, *texts]


def test_layout_does_not_grow_with_article_length():
    def build_layout(count):
        return parse_page("<article>" + "<div><p>text</div>" * count).layout

    assert build_layout(33) == build_layout(500)


@pytest.mark.usefixtures("like_a_cluster", "losses")
def test_removes_constant_and_rotating_boilerplate_without_markup_hints(spark):
    def make_page(number):
        optional_notice = "<div class=x0>Closed on Sundays</div>" if number % 3 else ""
        comments = "".join(
            f"<div class=x7><h4>name{number}{n}</h4><p>{generate_text((number, n), 20)}</div>"
            for n in range(4)
        )
        return f"""{optional_notice}<div class=x1><p>{generate_text("terms", 400)}</div>
            <div class=x2><h1>Title {number}</h1>
              <div class=x3><p>{generate_text(number, 30)}<div class=x4>Offer {number % 2}</div><p>Same last line</div>
              <div class=x5><a href=/{number}>Next: {generate_text(-number, 5)}</a></div>
              <div class=x6><h3>What readers say</h3>{comments}</div></div>"""

    assert generate_text("terms", 400) in alone(make_page(0))
    expected = [
        f"Title {number}\n{generate_text(number, 30)}\nSame last line"
        for number in range(12)
    ]
    assert extract_texts(spark, map(make_page, range(12))) == expected


def test_preserves_article_text_of_duplicates_and_revisions(spark):
    def make_page(body, number):
        return f"<div class=ad>{generate_text(number)}</div><article><h1>Title</h1><p>{body}</p></article>"

    bodies = ["first", "first", "first", "revised"]
    assert extract_texts(spark, map(make_page, bodies, range(4))) == [
        f"Title\n{body}" for body in bodies
    ]


def make_article_html(number, notice=""):
    return f"<article><h1>Title {number}</h1><p>{generate_text(number, 12)}</p>{notice}</article>"


def expected_article_texts(numbers):
    return [f"Title {number}\n{generate_text(number, 12)}" for number in numbers]


@pytest.mark.parametrize(
    ("numbers", "notice"),
    [
        (range(2000), lambda number: "Closed on Sundays" if number < 30 else ""),
        (range(240), lambda number: f"Offer {number % 120}"),
        ([*range(5), *[5] * 500], lambda number: "Closed on Sundays"),
    ],
    ids=["small section", "many notices", "copied page"],
)
def test_removes_boilerplate_regardless_of_share_of_host_pages(spark, numbers, notice):
    html_pages = [
        make_article_html(number, f"<div class=x1>{notice(number)}</div>")
        for number in numbers
    ]
    assert extract_texts(spark, html_pages) == expected_article_texts(numbers)


def test_removes_notice_present_on_minority_of_pages(spark):
    html_pages = [
        make_article_html(
            number, "" if number % 3 else "<div class=x1>Closed on Sundays</div>"
        )
        for number in range(12)
    ]
    assert extract_texts(spark, html_pages) == expected_article_texts(range(12))


@pytest.mark.parametrize("common_tag", ["article", "div"])
def test_induces_separate_template_for_second_layout(spark, common_tag):
    def make_common_page(number):
        return f"<div class=x1><p><a href=/>See {number}</a></div>" + make_article_html(
            number
        ).replace("article", common_tag)

    def make_rare_page(number):
        terms = f"<div class=y1><p>{generate_text('terms', 400)}</div>"
        return f"{terms}<div class=y2><h1>Title {number}</h1><p>{generate_text(number, 12)}<div class=y3>Closed</div></div>"

    assert extract_texts(
        spark, [*map(make_common_page, range(20)), *map(make_rare_page, range(20, 25))]
    ) == expected_article_texts(range(25))


def test_preserves_paragraphs_shared_across_revisions(spark):
    versions = [
        [*(generate_text(number, 10) for number in range(40)), f"ending {version}"]
        for version in range(3)
    ]
    html_pages = [
        "<article><h1>T</h1><div>" + "</div><div>".join(texts) for texts in versions
    ]
    assert extract_texts(spark, html_pages) == [
        "\n".join(["T", *texts]) for texts in versions
    ]


def test_wrappers_generalize_to_unseen_pages(spark):
    page_rows = [
        (
            number,
            "http://h",
            make_article_html(number, "<div class=x1>Closed on Sundays</div>"),
        )
        for number in range(6)
    ]
    wrappers = induce_wrappers(spark.createDataFrame(page_rows[:4], PAGE_SCHEMA))
    extracted_df = extract_main_text(
        spark.createDataFrame(page_rows[4:], PAGE_SCHEMA), wrappers
    )
    assert [
        text for _, text in rows(extracted_df, "page_id", "text")
    ] == expected_article_texts([4, 5])


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    long_page = "<article><div>" + long_text.replace("\n", "</div><div>")
    edge_cases = [
        (1, None, "<p>a"),
        (2, "::", "<p>b"),
        (3, "http://h", None),
        (4, "http://h", ""),
        (5, "http://h", long_page),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(
            [*edge_cases, edge_cases[0], (None, "h/x", "<p>c")], PAGE_SCHEMA
        )
    )
    extracted_df = extract_main_text(pages, induce_wrappers(pages))
    assert rows(extracted_df, "page_id", "text") == [
        (None, "c"),
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, ""),
        (4, ""),
        (5, long_text),
    ]
    assert_extra_columns_preserved(extracted_df)
    assert extract_texts(spark, []) == []


def test_sample_extraction_matches_article_elements(spark, sample_source):
    def get_article_text(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_table_rows(sample_source, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, get_article_text(markup), len(get_article_text(markup)))
        for page_id, url, markup in pages
    ]
    assert rows(jobs.extract_articles(spark, sample_source)) == sorted(expected)
