"""Test that main-text extraction handles malformed markup and wrapper elements. All pages are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from crewledger.llm.main_text import MainTextModel

STORY = "One two three four five."

MARKUP_FRAGMENTS = [
    *"<![ <![foo <![CDATA[ ]]> <! <? > <h1> </h1> <h1/> <main> </main> <article> </article> <nav> </nav> <header> <p> "
    "</p> <li> <form> </div> <script> </script> <a> </a> &#x110000; &#xD800; \x00".split(),
    "word ",
    "<div class=ad>",
    "<span role=main>",
    f"&#{'9' * 5000};",
    f"<a href='&#{'1' * 5000}'>",
]


def extract_texts(*pages: str) -> list[str]:
    return MainTextModel().extract(pa.array(pages)).to_pylist()


def test_random_markup_always_yields_normalized_text():
    rng = random.Random(0)
    pages = [
        "".join(rng.choices(MARKUP_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(5000)
    ]
    texts = extract_texts(*pages)
    assert len(texts) == len(pages) and all(
        text == " ".join(text.split()) for text in texts
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<![foo bar]>", ""),
        ("<![ ]>", ""),
        (f"&#{'9' * 5000};", "\ufffd"),
        (f"&#{'0' * 5000}65;", "A"),
    ],
    ids=["unknown section", "nameless section", "huge reference", "padded reference"],
)
def test_malformed_markup_parsing_matches_browser_behavior(markup, text):
    assert extract_texts(f"<article><p>{STORY}{markup} {STORY}</p></article>") == [
        f"{STORY}{text} {STORY}"
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='content-sidebar-wrap'><article><p>{}</p></article><aside>More links</aside></div>",
        "<form id='page'><nav>Home</nav><article><p>{}</p></article></form>",
        "<article class='post comments-open'><p>{}</p></article>",
        "<div><p>{}</p></div><div id='comments'><article><p>A reply that is longer than the story</p></article></div>",
        "<article><p>{}</p></article><div class='related'><article>A teaser that is longer than it</article></div>",
    ],
)
def test_extracts_main_text_without_headline_regardless_of_wrapper(layout):
    assert extract_texts(layout.format(STORY)) == [STORY]
