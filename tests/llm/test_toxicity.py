"""Tests for toxicity scoring. The insults and surrounding sentences are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewledger.llm import toxicity
from crewledger.llm.corpus import in_fold
from crewledger.llm.jobs import quality_scores, toxicity_scores
from crewledger.llm.sentences import Sentences
from crewledger.llm.string_kernel import DECAY, MAX_SKIPPED, ORDER, SubsequenceKernel
from crewledger.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from tests.llm.support import (
    documents,
    held_out_accuracy,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    collect_records,
    sample,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_query_plan,
    rows_of,
    get_sample_data_path,
)

INSULTS = ["nitwit", "blockhead", "dimwitted", "numbskull"]


def reference_kernel(left: str, right: str) -> float:
    def get_subsequence_weights(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), ORDER):
            if (skipped := indices[-1] - indices[0] + 1 - ORDER) <= MAX_SKIPPED:
                weights["".join(padded[index] for index in indices)] += DECAY**skipped
        return weights

    x = get_subsequence_weights(left)
    y = get_subsequence_weights(right)
    return sum(x[key] * y[key] for key in x) / (
        math.hypot(*x.values()) * math.hypot(*y.values()) or 1
    )


def generate_toxic_text(seed: int, num_words: int, insult: str) -> str:
    tokens = generate_text(seed, num_words).split()
    tokens.insert(random.Random(seed).randrange(num_words), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    """Return a toxicity model fitted on labelled sentences."""
    rows = [
        (
            n,
            (
                generate_toxic_text(n, 8, INSULTS[n % 4])
                if n % 3 == 0
                else generate_text(n, 8)
            ),
        )
        for n in range(450)
    ]
    return fit_toxicity(
        documents(spark, rows),
        make_labels_df(spark, [(n, int(n % 3 == 0)) for n in range(450)]),
        landmarks=64,
    )


def test_kernel_matches_reference_implementation():
    words = ["", "a", "ab", "aaaaaa", "nitwit", "nitxwit", "twin", "ñañaña", "日本語本"]
    expected = [
        [reference_kernel(word, landmark) for landmark in words[1:]] for word in words
    ]
    assert SubsequenceKernel(words[1:], power=1)(words) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_sentences_contain_distinct_normalized_words():
    sentences = Sentences.of(pa.array(["One, two TWO! B.a.d x y z w", "", "end"]))
    vocabulary = sentences.words.vocabulary.to_pylist()
    words = sentences.words
    actual = [
        {vocabulary[code] for code in codes}
        for codes in np.split(words.codes, words.offsets[1:-1])
    ]
    assert actual == [{"one", "two"}, {"bad", "xyzw", "y", "z", "w"}, {"end"}]
    assert sentences.offsets.tolist() == [0, 2, 2, 3]


@pytest.mark.parametrize(
    "insult",
    [
        *INSULTS,
        "NITWIT!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "nitxwit",
        "blockkhead",
        "numb_skull",
        "dimw1itted",
    ],
)
def test_detects_obfuscated_insults(model, insult):
    scores = model.score_texts(
        pa.array([generate_toxic_text(seed, 10, insult) for seed in range(1000, 1020)])
    )
    assert min(scores.to_pylist()) >= TOXICITY_THRESHOLD


@pytest.mark.parametrize("insult", INSULTS)
def test_detects_insults_split_by_spaces_at_any_position(model, insult):
    splits = (
        points
        for count in range(1, len(insult))
        for points in combinations(range(1, len(insult)), count)
    )
    variants = [
        " ".join(insult[start:end] for start, end in zip((0, *points), (*points, None)))
        for points in splits
    ]
    scores = model.score_texts(
        pa.array(
            [
                generate_toxic_text(1000 + n, 10, variant)
                for n, variant in enumerate(variants)
            ]
        )
    )
    assert min(scores.to_pylist()) >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "insult", ["NIT - wit!", "nit. wit", "ni tx wit", "blo ckk head", "numb\nskulls"]
)
def test_detects_insults_that_are_both_split_and_obfuscated(model, insult):
    scores = model.score_texts(
        pa.array(
            [
                f"{'ba ' * word_offset}{insult}"
                for word_offset in (*range(20), 2**15 - 300)
            ]
        )
    )
    assert min(scores.to_pylist()) >= TOXICITY_THRESHOLD


def test_fragments_are_joined_anywhere_in_a_text_but_not_across_texts():
    def has_joined_word(*texts: str) -> bool:
        return (
            "ñitwit"
            in Sentences.of(pa.array(texts), ["ñitwit"]).words.vocabulary.to_pylist()
        )

    assert all(
        has_joined_word(f"{'bá ' * word_offset}ñi tw it")
        for word_offset in (0, *range(2**15 - 3, 2**15 + 1))
    )
    assert not has_joined_word("ba ñit", "wit ba") and not has_joined_word("", "- -")


def test_filter_preserves_harmless_and_edge_case_rows(spark, model):
    harmless_rows = [
        *make_edge_case_rows(),
        *[(100 + n, generate_text(2000 + n, 300)) for n in range(30)],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*harmless_rows, (99, "what a nitwit")]), "score", "label"
    )
    filtered_df = model.keep_harmless(docs_df)
    assert Counter(rows_of(filtered_df.select("doc_id", "text"))) == Counter(
        harmless_rows
    )
    assert filtered_df.columns == docs_df.columns and "Exchange" not in get_query_plan(
        filtered_df
    )


def test_detects_insult_at_end_of_very_long_text(model):
    clean_text = generate_text(5, 400_000)
    assert [
        s >= TOXICITY_THRESHOLD
        for s in model.score_texts(
            pa.array([clean_text, f"{clean_text} nitwit"])
        ).tolist()
    ] == [False, True]


def test_near_duplicate_toxic_documents_do_not_cause_false_positives(spark):
    clean_text = " ".join(
        f"rare{letter}word{letter}." if n % 5 == 4 else f"{letter}ym{letter}"
        for n, letter in enumerate("cjqxz" * 4)
    )
    rows = [
        (
            n,
            (
                generate_toxic_text(n, 60, INSULTS[n % 4])
                if n % 3 == 0
                else generate_text(n, 60)
            ),
        )
        for n in range(300)
    ]
    duplicates = [
        (300 + 3 * n, f"{clean_text} nitwit. {generate_text(n, 3)}") for n in range(150)
    ]
    labels_df = make_labels_df(
        spark, [(n, int(n % 3 == 0)) for n, _ in rows + duplicates]
    )
    model = fit_toxicity(documents(spark, rows + duplicates), labels_df, landmarks=64)
    assert [
        s >= TOXICITY_THRESHOLD
        for s in model.score_texts(pa.array([clean_text, duplicates[0][1]])).tolist()
    ] == [False, True]


@pytest.mark.parametrize(("bound", "toxic"), [(100, 50), (7_000, 3_200)])
def test_max_sentences_controls_training_set_size(spark, bound, toxic):
    rows = [
        (n, generate_toxic_text(n, 8, "nitwit") if n % 2 else generate_text(n, 8))
        for n in range(6_400)
    ]
    labels_df = make_labels_df(spark, [(n, n % 2) for n, _ in rows])
    with patch.object(toxicity, "_fit_machine", wraps=toxicity._fit_machine) as fit_spy:
        fit_toxicity(
            documents(spark, rows), labels_df, landmarks=16, max_sentences=bound
        )
    examples = fit_spy.call_args.args[0]
    assert (
        0.98 * toxic <= len(examples.toxic) / 3 <= toxic
        and bound < len(examples.harmless) <= 2 * bound
    )


@pytest.mark.parametrize(
    "known", [[], [(4, 1)], [(4, 0)], [(0, 1), (1, 0)], [(2, 1), (4, 0)]]
)
def test_filter_keeps_all_rows_when_either_class_has_no_words(spark, known):
    docs_df = documents(spark, make_edge_case_rows()[:6])
    assert (
        fit_toxicity(docs_df, make_labels_df(spark, known))
        .keep_harmless(docs_df)
        .count()
        == 6
    )


def test_fit_handles_edge_case_rows_and_empty_input(spark):
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(12)])
    for rows in (make_edge_case_rows(), []):
        docs_df = with_conflicting_columns(documents(spark, rows), "label", "draw")
        scores = rows_of(
            docs_df.select(fit_toxicity(docs_df, labels_df, landmarks=16).score("text"))
        )
        assert len(scores) == len(rows) and all(0 <= score <= 1 for (score,) in scores)


def test_held_out_accuracy_on_sample_data_meets_threshold(spark):
    assert (
        held_out_accuracy(
            toxicity_scores(spark, get_sample_data_path("sf0.01")), "toxic"
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    ("job", "fold", "folds"), [(quality_scores, 2, 4), (toxicity_scores, 0, 5)]
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, job, fold, folds):
    labels = collect_records(
        spark.createDataFrame(sample("labels", "sf0.001")).withColumn(
            "flip", in_fold(fold, folds)
        )
    )
    flipped_labels = [
        row | {name: row[name] ^ row["flip"] for name in ("quality", "toxic")}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(sample("documents", "sf0.001")),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(
        job(spark, str(tmp_path)), job(spark, get_sample_data_path("sf0.001"))
    )
