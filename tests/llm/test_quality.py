from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from crewledger.llm.corpus import bounded_sample, known_labels
from crewledger.llm.jobs import quality_rule_verdicts, quality_scores
from crewledger.llm.linear_models import logistic, fit_logistic_regression
from crewledger.llm.quality_ranking import (
    QUALITY_THRESHOLD,
    fit_ranker,
    measure,
    preferences_from_labels,
)
from crewledger.llm.quality_rules import (
    Rule,
    Threshold,
    apply_rules,
    learn_rules,
    sequential_covering,
)
from tests.llm.support import (
    documents,
    make_df,
    held_out_accuracy,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    collect_records,
    sample,
    with_conflicting_columns,
)
from tests.support import get_query_plan, rows_of, get_sample_data_path


def reference_counts(text: str | None) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = list(zip(*[words[offset:] for offset in range(5)]))
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
    }


@pytest.fixture(scope="module")
def shouting(spark):
    """Return documents and partial labels; every fifth text is uppercase with exclamation marks (label 0)."""
    texts = [generate_text(i, 30 + i) for i in range(100)]
    rows = [
        (doc_id, text if doc_id % 5 else text.upper().replace(" ", "!! "))
        for doc_id, text in enumerate(texts)
    ]
    return documents(spark, rows), make_labels_df(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(60)]
    )


def test_edge_case_statistics_match_reference_counts(spark):
    verdicts = collect_records(
        apply_rules(
            with_conflicting_columns(
                documents(spark, make_edge_case_rows()), "statistics", "KEPT"
            ),
            [],
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in verdicts) == Counter(
        make_edge_case_rows()
    )
    for row in verdicts:
        counts = reference_counts(row["text"])
        assert counts.items() <= row["statistics"].items()
        should_fail = (
            counts["n_words"] < 10
            or 100 * counts["n_repeat_words"] > 20 * counts["n_words"]
        )
        assert (row["base_failed"], row["kept"]) == (should_fail, not should_fail)


def test_rule_verdicts_match_sample_quality_labels(spark):
    verdicts = {
        row["doc_id"]: row
        for row in collect_records(
            quality_rule_verdicts(spark, get_sample_data_path("sf0.01"))
        )
    }
    for row in sample("documents"):
        assert reference_counts(row["text"]).items() <= verdicts[row["doc_id"]].items()
    eval_labels = [
        row for row in sample("labels") if not verdicts[row["doc_id"]]["base_failed"]
    ]
    assert sum(
        verdicts[row["doc_id"]]["kept"] != row["quality"] for row in eval_labels
    ) <= 0.01 * len(eval_labels)


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in ("a", "b", "c", "noise")}
    is_bad = (features["a"] > 0.6) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    train_features = {name: values[:3000] for name, values in features.items()}
    rules = sequential_covering(
        train_features, is_bad[:3000] ^ (rng.random(3000) < 0.03)
    )
    is_rejected = np.any([rule.covers(features) for rule in rules], axis=0)
    assert np.mean(is_rejected[3000:] == is_bad[3000:]) > 0.98
    assert sorted(
        sorted({t.signal for t in rule.thresholds}) for rule in rules[:2]
    ) == [["a", "b"], ["c"]]


def test_learned_rules_reject_unlabelled_low_quality_documents(spark, shouting):
    docs_df, labels_df = shouting
    rejected_df = apply_rules(docs_df, learn_rules(docs_df, labels_df)).where(
        ~col("kept")
    )
    assert rows_of(rejected_df, "doc_id") == [(doc_id,) for doc_id in range(0, 100, 5)]


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        Rule((Threshold("digit_share", True, 0.1),)),
        Rule((Threshold("symbols_per_word", True, 0.1),)),
    ]
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 12) + " #1234567890" * 3),
            (2, generate_text(1, 12) + " ###"),
            (3, generate_text(1, 12)),
        ],
    )
    reasons = rows_of(apply_rules(docs_df, rules), "doc_id", "rejected_by")
    assert reasons == [
        (1, "digit_share > 0.1"),
        (2, "symbols_per_word > 0.1"),
        (3, None),
    ]


def test_logistic_regression_recovers_weights_from_noisy_comparisons():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < logistic(differences @ true_weights)
    assert fit_logistic_regression(
        differences * np.where(first_wins, 1, -1)[:, None], 1e-6
    ) == pytest.approx(true_weights, abs=0.1)


def test_ranker_drops_unlabelled_low_quality_documents_without_shuffle(spark, shouting):
    docs_df, labels_df = shouting
    docs_df = with_conflicting_columns(docs_df, "score", "statistics", "label")
    ranker = fit_ranker(measure(docs_df), preferences_from_labels(labels_df))
    filtered_df = ranker.keep_good(docs_df)
    assert ranker.reject_share == pytest.approx(0.2)
    assert rows_of(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(100) if doc_id % 5
    ]
    assert filtered_df.columns == docs_df.columns and "Exchange" not in get_query_plan(
        filtered_df
    )


@pytest.mark.parametrize(("share", "left"), [(0.0, 100), (0.1, 90), (1.0, 0)])
def test_ranker_drops_documents_below_given_quantile(shouting, share, left):
    docs_df, labels_df = shouting
    n_retained = (
        fit_ranker(measure(docs_df), preferences_from_labels(labels_df), share)
        .keep_good(docs_df)
        .count()
    )
    assert left <= n_retained <= left + 2


def test_ranker_handles_edge_case_rows_and_preferences(spark):
    stats_df = measure(documents(spark, make_edge_case_rows()))
    preferences_df = make_df(
        spark,
        [(4, 7), (4, 9), (3, 3), (None, 1), (99, 1)],
        winner=pa.int64(),
        loser=pa.int64(),
    )
    scores = rows_of(
        stats_df.select(
            "doc_id", fit_ranker(stats_df, preferences_df).score(col("statistics"))
        )
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[0] == dict(scores)[1]
        and dict(scores)[7] < QUALITY_THRESHOLD <= dict(scores)[4]
    )


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)], [(1, 0), (2, 0)]])
@pytest.mark.parametrize("count", [0, 3])
def test_empty_or_single_class_labels_filter_nothing(spark, known, count):
    docs_df = documents(spark, [(n, generate_text(n, 40)) for n in range(count)])
    known = make_labels_df(spark, known)
    assert (
        learn_rules(docs_df, known) == []
        and apply_rules(docs_df, []).where("kept").count() == count
    )
    assert (
        fit_ranker(measure(docs_df), preferences_from_labels(known))
        .keep_good(docs_df)
        .count()
        == count
    )


def test_bounded_sample_returns_rows_with_smallest_hashes(spark):
    df = spark.range(20_000)
    assert bounded_sample(df, 50).collect() == df.orderBy(xxhash64("id")).take(50)
    assert bounded_sample(df, 30_000).count() == 20_000


def test_known_labels_excludes_conflicting_and_invalid_labels(spark):
    labels_df = make_labels_df(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (2, 1),
            (3, None),
            (None, 1),
            (4, 7),
            (5, 0),
            (5, None),
        ],
    )
    assert rows_of(known_labels(labels_df, "label")) == [(1, 1), (5, 0)]


def test_quality_scores_are_accurate_on_held_out_sample_data(spark):
    scores_df = quality_scores(spark, get_sample_data_path("sf0.01"))
    assert held_out_accuracy(scores_df, "quality") >= 0.98
    for row in collect_records(scores_df):
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
