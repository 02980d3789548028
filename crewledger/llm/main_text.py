"""The main text of web pages, by maximum subsequence segmentation after Pasternack and Roth (2009).

Words score positive and tags negative, and one pass finds the stretch of a page with the highest total. How much a
token scores is learned from labelled pages: those that declare their main text with an article or main element.
The scan always covers the whole page. A declaration vouches for the text in it, and the learned weights decide how
much of the rest belongs to it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from crewledger.llm.page_tokens import INLINE_TAGS, LINK_WORDS, WORDS, Page
from crewledger.llm.ragged import to_list
from crewledger.llm.tasks import (
    apply_arrow_udf,
    prepare_workers,
    iter_array_slices,
    sanitize_text,
)

# Where a token lies: in the text that its page declares, beyond the page's focus, or neither.
INSIDE = "inside"
OUTSIDE = "outside"
UNDECLARED = "undeclared"

# The elements that give running text its structure.
_PROSE_TAGS = INLINE_TAGS | set(
    "blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)

# A token's share of main text starts from a guess that counts as so many sightings.
_PRIOR_PSEUDOCOUNT = 20

# A tag costs between these numbers of words, as it is always or never seen in main text.
_LEAST_TAG_COST, _GREATEST_TAG_COST = 0.01, 9.0

# Beyond the focus, words and tags keep this share of their weight, and stepping out of it costs so many words.
_OUTSIDE_SHARE, _BORDER_COST = 0.25, 25.0

# Pages can invent tag and class names without end. Those beyond so many keep the guess.
_MAX_FEATURES = 10_000

_COUNTS_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "context": pa.string(),
        "in_main_text": pa.int64(),
        "seen": pa.int64(),
    }
)


@dataclass(frozen=True)
class MainTextModel:
    """How often a token was in the main text and how often it was seen, by its name alone and with its box."""

    sightings: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def weight(self, name: str, zone: str, box: str = "") -> float:
        if zone == INSIDE:
            return 1.0 if name in (WORDS, LINK_WORDS) else -_LEAST_TAG_COST
        if zone == OUTSIDE:
            return _OUTSIDE_SHARE * self.weight(name, UNDECLARED, box)
        share = _prior_probability(name)
        for context in _contexts(box):
            in_main_text, seen = self.sightings.get((name, context), (0, 0))
            share = (in_main_text + _PRIOR_PSEUDOCOUNT * share) / (
                seen + _PRIOR_PSEUDOCOUNT
            )
        if name in (WORDS, LINK_WORDS):
            return share
        return max(3 * math.log(share) - _LEAST_TAG_COST, -_GREATEST_TAG_COST)

    def main_text(self, html: Column | str) -> Column:
        """The text of the best stretch of a whole page, with references decoded and white space as single blanks.

        Each row is read alone. A page that is null, empty or all furniture gives an empty text. Of stretches with
        equal totals the first wins, and a stretch is widened to whole blocks. If it misses the page's focus, the best
        stretch of that is kept too. Broken markup is read leniently, and a reference to no character gives U+FFFD.
        """
        return apply_arrow_udf(self.extract, sanitize_text(html), "string")

    def extract(self, pages: pa.Array) -> pa.Array:
        """``main_text`` for use inside a task."""
        weight, texts = cache(self.weight), []
        for page in map(Page.parse, to_list(pages)):
            tokens = page.tokens
            scores = [
                token.count * weight(token.name, _zone(page, at), token.box)
                for at, token in enumerate(tokens)
            ]
            places = sorted(
                {
                    at
                    for stretch in _candidate_spans(page, scores)
                    for at in _expand_to_blocks(page, *stretch)
                }
            )
            text = "".join(
                " " if tokens[at].text is None else tokens[at].text for at in places
            )
            texts.append(" ".join(text.split()))
        return pa.array(texts, pa.string())


def fit_main_text(pages: DataFrame, max_pages: int = 5_000) -> MainTextModel:
    """Count tokens in the labelled pages among about ``max_pages``, drawn by a hash of ``page_id``.

    Pages without a declaration teach nothing. Where there are no others, the model consists of its guesses.
    """
    prepare_workers()
    drawn = pmod(xxhash64("page_id"), lit(max(pages.count(), 1))) < max_pages
    counts = (
        pages.where(drawn)
        .select(sanitize_text("html").alias("html"))
        .mapInArrow(
            _count_tokens,
            "name string, context string, in_main_text bigint, seen bigint",
        )
        .groupBy("name", "context")
        .agg(F.sum("in_main_text").alias("in_main_text"), F.sum("seen").alias("seen"))
        .orderBy(desc("seen"), "name", "context")
        .take(_MAX_FEATURES)
    )
    return MainTextModel(
        {(row.name, row.context): (row.in_main_text, row.seen) for row in counts}
    )


def max_sum_span(scores: Sequence[float]) -> tuple[int, int]:
    """The start and end of the first stretch with the highest sum; an empty one if no score is positive."""
    best = (0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for place, score in enumerate(scores):
        if total <= 0:
            start, total = place, 0.0
        total += score
        if total > best_total:
            best, best_total = (start, place + 1), total
    return best


def _candidate_spans(page: Page, scores: list[float]) -> Iterator[tuple[int, int]]:
    """The best stretch of a page, and that of its focus where the two lie apart."""
    focus, charged = page.focus, list(scores)
    for border in (focus.start - 1, focus.stop):
        if 0 <= border < len(scores):
            charged[border] -= _BORDER_COST
    start, end = max_sum_span(charged)
    yield start, end
    if end <= focus.start or focus.stop <= start:
        start, end = max_sum_span(scores[focus.start : focus.stop])
        yield focus.start + start, focus.start + end


def _expand_to_blocks(page: Page, start: int, end: int) -> range:
    """A stretch widened to whole blocks, with the tag that ends the last one."""
    tokens = page.tokens
    while 0 < start < end and tokens[start - 1].text is not None:
        start -= 1
    while start < end < len(tokens) and tokens[end - 1].text is not None:
        end += 1
    return range(start, end)


def _zone(page: Page, place: int) -> str:
    """The start tag of the declared element counts as inside, so that it does not cut off a headline above."""
    if place not in page.focus:
        return OUTSIDE
    return INSIDE if page.declared and place >= page.declared.start - 1 else UNDECLARED


def _contexts(box: str) -> tuple[str, ...]:
    """From the general to the specific. The declaration is the label, so it is no context to learn by."""
    return (UNDECLARED, f"box {box}") if box else (UNDECLARED,)


def _prior_probability(name: str) -> float:
    if name in (LINK_WORDS, "a"):
        return 0.25 if name == LINK_WORDS else 0.6
    return 0.9 if name == WORDS or name in _PROSE_TAGS else 0.1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in (
        part for batch in batches for part in iter_array_slices(batch["html"])
    ):
        in_main_text, seen = Counter(), Counter()
        for page in map(Page.parse, to_list(pages)):
            for place, token in enumerate(page.tokens if page.declared else ()):
                for context in _contexts(token.box):
                    seen[token.name, context] += token.count
                    in_main_text[token.name, context] += token.count * (
                        place in page.declared
                    )
        rows = [
            dict(zip(_COUNTS_SCHEMA.names, (*feature, in_main_text[feature], count)))
            for feature, count in seen.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _COUNTS_SCHEMA)
