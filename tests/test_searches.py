"""Tests for temporal and fuzzy joins, checked against a brute-force pairwise comparison."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product
from random import Random

import pyarrow as pa
import pytest

from crewledger.operators.similarity import match_within_one_edit
from crewledger.operators.temporal import as_of_join, validity_join
from tests.support import rows_of

TIMES = [
    None,
    datetime(1900, 1, 1),
    datetime(9999, 12, 31),
    *[
        datetime(2025, 3, day) + timedelta(microseconds=offset)
        for day in range(20, 32)
        for offset in (0, 1)
    ],
]


def generate_random_rows(seed, num_rows, num_time_columns):
    rng = Random(seed)
    keys = [1, 1, 1, 1, 2, 3, seed, None]
    return [
        (i, rng.choice(keys), *rng.choices(TIMES, k=num_time_columns))
        for i in range(num_rows)
    ]


def make_df(session, rows, *columns):
    return session.createDataFrame(
        pa.table(dict(zip(columns, zip(*rows), strict=True)))
    )


def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_as_of_join_matches_latest_event_at_or_before_timestamp(at_scale):
    rows = generate_random_rows(4, 200, 1)
    events = generate_random_rows(5, 50, 1)

    def get_expected_value(key, time):
        prior_events = [
            (event_time, value)
            for value, event_key, event_time in events
            if key and event_key == key and event_time and time and event_time <= time
        ]
        return max(prior_events)[1] if prior_events else None

    joined_df = as_of_join(
        make_df(at_scale, rows, "id", "key", "time"),
        make_df(at_scale, events, "value", "key", "time"),
        "key",
        "time",
        "id",
    )
    assert rows_of(joined_df, "id", "value") == [
        (i, get_expected_value(key, time)) for i, key, time in rows
    ]


@pytest.mark.parametrize("max_listed", [0, 15, 1000])
def test_validity_join_matches_covering_period_with_latest_start(spark, max_listed):
    rows = generate_random_rows(4, 200, 1)
    periods = generate_random_rows(5, 70, 2)

    def get_expected_value(key, time):
        candidates = [
            (start, value, end)
            for value, period_key, start, end in periods
            if key and time and period_key == key and start
        ]
        covering_periods = [
            (start, value)
            for start, value, end in candidates
            if start <= time and (end is None or time < end)
        ]
        return max(covering_periods)[1] if covering_periods else None

    left_df = make_df(spark, rows, "id", "key", "time")
    periods_df = make_df(spark, periods, "value", "key", "start", "end")
    joined_df = validity_join(
        left_df, periods_df, "key", "time", "start", "end", max_listed=max_listed
    )
    assert rows_of(joined_df, "id", "value") == [
        (i, get_expected_value(key, time)) for i, key, time in rows
    ]


def test_each_candidate_within_one_edit_is_counted_exactly_once(spark):
    texts = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("aé", repeat=length)
    ]
    rng = Random(0)
    probes = [
        (block, text) for block in (1, 2, 3) for text in [*texts, "xyz", None]
    ] * 2
    candidates = [
        (rng.choice([1, 2, None]), rng.choice([*texts, None]), i) for i in range(80)
    ]

    expected = []
    for block, text in sorted({probe for probe in probes if probe[1]}):
        distances = [
            (edit_distance(text, candidate), i)
            for candidate_block, candidate, i in candidates
            if candidate_block == block and candidate
        ]
        matches = [match for match in distances if match[0] <= 1]
        expected += [(block, text, len(matches), *min(matches))] if matches else []
    probes_df = make_df(spark, probes, "block", "text")
    candidates_df = make_df(spark, candidates, "block", "text", "id")
    assert (
        rows_of(match_within_one_edit(probes_df, candidates_df, "block", "text", "id"))
        == expected
    )


def test_long_strings_are_compared_without_truncation(spark):
    text = "".join(Random(0).choices("ab🙂", k=100_000))
    variants = [
        text[:-1] + "x",
        "x" + text,
        text[:50_000] + text[50_001:],
        "x" + text[1:-1] + "x",
        text + "xx",
    ]
    candidates_df = make_df(
        spark,
        [(1, variant, i) for i, variant in enumerate(variants)],
        "block",
        "text",
        "id",
    )
    result_df = match_within_one_edit(
        make_df(spark, [(1, text)], "block", "text"),
        candidates_df,
        "block",
        "text",
        "id",
    )
    assert rows_of(result_df, "text", "candidates", "distance", "id") == [
        (text, 3, 1, 0)
    ]
