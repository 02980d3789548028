"""All pages in this module are synthetic test data."""

from __future__ import annotations

import html
import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm.corpus import read_table
from crewledger.llm.jobs import page_main_texts
from crewledger.llm.main_text import (
    UNDECLARED,
    MainTextModel,
    max_sum_span,
    fit_main_text,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    sample,
    with_conflicting_columns,
)
from tests.support import rows_of, get_sample_data_path

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
OTHER = generate_text(3, 90)
STORY_HTML = (
    f"<h1>Head&shy;line</h1><p>{FIRST}<div class='ad-slot'>{OTHER}</div>"
    f"<p>{SECOND} <a href='/x?a>b'>li<b>nk</b></a></p>"
)
STORY_TEXT = f"Head\xadline {FIRST} {SECOND} link"
LINKS_HTML = "".join(f"<div><a href='/{i}'>section {i}</a></div>" for i in range(6))


def make_pages_df(spark, pages):
    return make_df(
        spark,
        [(i or None, page) for i, page in enumerate(pages)],
        page_id=pa.int64(),
        html=pa.string(),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_main_text(read_table(spark, get_sample_data_path("sf0.01"), "pages"))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=14))
def test_max_sum_span_matches_brute_force(scores):
    start, end = max_sum_span(scores)
    assert sum(scores[start:end]) == max(
        [0, *(sum(scores[a:b]) for a, b in combinations(range(len(scores) + 1), 2))]
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<title>{OTHER}</title><header>{OTHER}</header><article>{STORY_HTML}</article><p>{OTHER}</p><footer>{OTHER}",
        f"<main><article>{STORY_HTML}</article><section id='comments'><article><p>{OTHER}</p></article></section></main>",
        f"<body class='nav-open'><div class='page has-sidebar'>{STORY_HTML}</div><div class=sideBar><p>{OTHER}</div>",
        f"<div>{LINKS_HTML}</div><div>{STORY_HTML}</div><div>{LINKS_HTML}</div><div><div>All rights reserved</div></div>",
        f"<form><nav>{LINKS_HTML}</nav><article>{STORY_HTML}<form><label>{OTHER}</label></form></article></form>",
        f"<nav>{LINKS_HTML}<main>{STORY_HTML}<script>'</p>{OTHER}'</script><style>p{{}}</style><!-- <p>{OTHER} --></main>",
        f"<p class='cookie-notice'>{OTHER}<div hidden>{OTHER}</div></b></span>{STORY_HTML}<aside><b></p>{OTHER}</aside>",
        f"<div>{STORY_HTML}</div><div><article><a href='/next'>Next story</a> soon</article></div>",
        f"<div class='layout-sidebar-left'><div class=c1>{STORY_HTML}</div><div class=c2><p>{OTHER}</p></div></div>",
        f"<main><div><p>{OTHER}</p></div><table><tr><td>{LINKS_HTML}<td>{STORY_HTML}<td>{SECOND}</table></main>",
        f"<ARTICLE><header>{STORY_HTML.replace('</h1>', '</h1><p>by someone</p></header>')}</ARTICLE>",
    ],
)
def test_removes_boilerplate_around_and_inside_article(model, page):
    assert model.extract(pa.array([page])).to_pylist() == [STORY_TEXT]


@pytest.mark.parametrize(
    ("layout", "words"),
    [
        ("<main><div><h1>Title</h1><p>{}</p></div><div>{}</div></main>", 70),
        ("<div><div><h1>Title</h1><p>{}</p></div><div>{}</div></div>", 70),
        ("<main><article><h1>Title</h1><p>{}</p></article><div>{}</div></main>", 70),
        ("<h1>Title</h1><p>{}</p><article>{}</article>", 70),
        ("<article><h1>Title</h1><p>{}</p></article><div>{}</div>", 210),
        ("<table><tr><td><h1>Title</h1><p>{}</p><td>{}</table>", 210),
    ],
)
def test_extracts_both_lead_and_body(model, layout, words):
    body = [generate_text(seed, 35) for seed in range(words // 35)]
    page = layout.format(SECOND, "".join(f"<p>{paragraph}</p>" for paragraph in body))
    for extractor in (model, MainTextModel()):
        assert extractor.extract(pa.array([page])).to_pylist() == [
            " ".join(["Title", SECOND, *body])
        ]


@pytest.mark.parametrize(
    "story",
    [
        "<h1>Title</h1><article><p>{}</p></article>",
        "<div><div><h1>Title</h1><p>{}</p></div></div>",
    ],
)
def test_teaser_with_headline_does_not_replace_main_text(model, story):
    page = (
        story.format(generate_text(4, 500))
        + f"<article><h1>Next</h1><p>{generate_text(5, 15)}</p></article>"
    )
    assert model.extract(pa.array([page])).to_pylist() == [
        f"Title {generate_text(4, 500)}"
    ]


def test_extracts_short_article_and_long_trailing_text(model):
    page = f"<article><h1>Title</h1><p>In brief</p></article><div><p>{generate_text(4, 500)}</p></div>"
    assert model.extract(pa.array([page])).to_pylist() == [
        f"Title In brief {generate_text(4, 500)}"
    ]


def test_handles_short_blocks_html_entities_and_whitespace(model):
    table = "<table><tr><td>f<td>&lt;g&gt;</table>"
    page = f"<article><p>A</p><ul><li>b&nbsp; &amp;amp;\n\tc<li>&#x64;<br>e</ul>{table}</article>"
    assert model.extract(pa.array([page])).to_pylist() == ["A b &amp; c d e f <g>"]


def test_learns_tag_weights_from_labelled_pages(spark):
    short_blocks = "".join(f"<div>{generate_text(seed, 5)}</div>" for seed in range(8))
    fitted_model = fit_main_text(
        make_pages_df(
            spark, [f"<nav>{LINKS_HTML}</nav><article>{short_blocks}</article>"] * 40
        )
    )
    assert (
        MainTextModel().weight("div", UNDECLARED) < -5
        and -1 < fitted_model.weight("div", UNDECLARED) < 0
    )
    assert fitted_model.extract(pa.array([short_blocks]))[0].as_py() == " ".join(
        generate_text(seed, 5) for seed in range(8)
    )


def test_learns_css_class_weights_from_labelled_pages(spark):
    boilerplate = f"<div class='x7'>{OTHER}</div>"
    body = f"<div class='x8'>{FIRST}</div>"
    fitted_model = fit_main_text(
        make_pages_df(
            spark, [f"{boilerplate}<article><h1>Title</h1>{body}</article>"] * 40
        )
    )
    assert MainTextModel().extract(pa.array([boilerplate + body])).to_pylist() == [
        f"{OTHER} {FIRST}"
    ]
    assert fitted_model.extract(pa.array([boilerplate + body])).to_pylist() == [FIRST]


def test_learned_weights_apply_to_pages_with_article_tag(spark):
    body, boilerplate = (
        f"<p class='{css_class}'>{generate_text(4, 300)}</p>"
        for css_class in ("x8", "x7")
    )
    fitted_model = fit_main_text(
        make_pages_df(
            spark, [f"<article><h1>Title</h1>{body}</article>{boilerplate}"] * 40
        )
    )
    lead = f"<article><h1>Title</h1><p>{FIRST}</p></article>"
    texts = fitted_model.extract(
        pa.array([lead + body, lead + boilerplate])
    ).to_pylist()
    assert texts == [f"Title {FIRST} {generate_text(4, 300)}", f"Title {FIRST}"]


def test_extracts_same_text_without_article_tags(model):
    tagged_pages = [row["html"] for row in sample("pages")]
    untagged_pages = [page.replace("article>", "div>") for page in tagged_pages]
    assert model.extract(pa.array(untagged_pages)) == model.extract(
        pa.array(tagged_pages)
    )


def test_handles_edge_case_pages_and_empty_input(spark):
    edge_case_pages = [
        "<nav>only a menu</nav>",
        "<",
        "<a href='" * 5000,
        "<div>" * 20_000 + "deep",
        "<![if x]><?php x ?><p>ok",
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [*EDGE_CASE_TEXTS, *edge_case_pages]),
        "name",
        "zone",
        "text",
    )
    pages_df = pages_df.union(pages_df.where("page_id = 3"))
    texts = [
        text
        for _, text in rows_of(
            pages_df.select("page_id", fit_main_text(pages_df).main_text("html"))
        )
    ]
    assert (
        texts[:5] == ["", "", "", "x", "x"] and texts[11] == EDGE_CASE_TEXTS[10].strip()
    )
    assert (texts[-5], *texts[-2:]) == ("", "deep", "ok")
    empty_df = make_pages_df(spark, [])
    assert empty_df.select(fit_main_text(empty_df).main_text("html")).collect() == []


def test_extracts_exact_article_text_from_sample_data(spark):
    def extract_article_text(page: str) -> str:
        inner_html = re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner_html)).split())

    expected = [
        (row["page_id"], row["url"], text, len(text))
        for row in sample("pages")
        for text in [extract_article_text(row["html"])]
    ]
    assert rows_of(page_main_texts(spark, get_sample_data_path("sf0.01"))) == sorted(
        expected
    )
