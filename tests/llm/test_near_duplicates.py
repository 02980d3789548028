from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from crewledger.llm.jobs import near_duplicate_classes
from crewledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from crewledger.llm.weighted_minhash import weighted_samples
from crewledger.operators.components import connected_components
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    with_conflicting_columns,
)
from tests.support import rows_of, get_sample_data_path


def reference_duplicate_classes(
    rows: list[tuple[int | None, str | None]], idf_floor: float = 0.5
) -> Counter:
    """Compute (doc_id, class_id, class_size) rows using exact weighted Jaccard on all pairs sharing a shingle."""
    texts = list({text or "" for _, text in rows})
    tokenized = [text.lower().encode().split() for text in texts]
    counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
        for words in tokenized
    ]
    inverted_index = defaultdict(list)
    for text_id, shingles in enumerate(counts):
        for shingle in shingles:
            inverted_index[shingle].append(text_id)
    base_idf = {
        shingle: math.log((1 + len(texts)) / len(text_ids), 1 + len(texts))
        for shingle, text_ids in inverted_index.items()
    }
    idf = {
        shingle: idf_floor + (1 - idf_floor) * value
        for shingle, value in base_idf.items()
    }
    total_weights = [
        sum(count * idf[shingle] for shingle, count in shingles.items())
        for shingles in counts
    ]
    components = list(range(len(texts)))
    for left, right in {
        pair
        for text_ids in inverted_index.values()
        for pair in combinations(text_ids, 2)
    }:
        overlap = sum(
            count * idf[shingle]
            for shingle, count in (counts[left] & counts[right]).items()
        )
        if overlap / (total_weights[left] + total_weights[right] - overlap) >= 0.8:
            components = [
                components[left] if component == components[right] else component
                for component in components
            ]
    component_by_text = dict(zip(texts, components))
    members = defaultdict(list)
    for doc_id, text in rows:
        members[component_by_text[text or ""]].append(doc_id)
    return Counter(
        (
            doc_id,
            min(
                (member_id for member_id in doc_ids if member_id is not None),
                default=None,
            ),
            len(doc_ids),
        )
        for doc_ids in members.values()
        for doc_id in doc_ids
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def families() -> list[tuple[int | None, str | None]]:
    """Return edge-case rows plus groups of related documents.

    About a third are exact duplicates. The other groups are a large cluster of variants on both sides
    of the similarity threshold, a chain of successive edits, and documents that share a passage.
    """
    base = generate_text(1, 400)
    chain = [generate_text(2, 300)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 3, step))
    variants = [apply_random_edits(base, 1 + i % 9, 100 + i) for i in range(45)]
    subvariants = [
        apply_random_edits(variant, 1 + i % 5, 200 + i)
        for i, variant in enumerate(variants)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 80)} {generate_text(300 + i, 60)}" for i in range(30)
    ]
    texts = [
        *[base] * 80,
        *variants,
        *subvariants,
        *chain,
        *shared_prefix_texts,
        base.upper(),
        "one two",
        "One  two",
        "two one",
    ]
    return [
        *make_edge_case_rows(),
        *zip(random.Random(0).sample(range(100, 1000), len(texts)), texts),
    ]


@pytest.mark.parametrize("size", [3, 40, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = np.arange(size + 1, dtype=np.uint64)
    weights_a = rng.uniform(1, 20, size)
    weights_b = np.append(weights_a * rng.uniform(0.5, 1.6, size), 4.0)
    similarity = np.minimum(weights_a, weights_b[:-1]).sum() / (
        np.maximum(weights_a, weights_b[:-1]).sum() + 4
    )
    collision_rate = np.mean(
        weighted_samples(elements[:-1], weights_a, 8000)
        == weighted_samples(elements, weights_b, 8000)
    )
    assert collision_rate == pytest.approx(similarity, abs=0.02)


def test_duplicate_classes_match_all_pairs_reference(spark, families):
    docs_df = with_conflicting_columns(
        documents(spark, families), "digest", "size", "class_id"
    )
    expected = reference_duplicate_classes(families)
    assert len({size for _, _, size in expected}) >= 5
    assert Counter(rows_of(duplicate_classes(docs_df))) == expected


def test_tiling_preserves_duplicate_classes(at_scale, families):
    classes_df = duplicate_classes(
        documents(at_scale, families),
        SimilarityConfig(tile_size=3000, chunk_bytes=100_000),
    )
    assert Counter(rows_of(classes_df)) == reference_duplicate_classes(families)


def test_tiling_adds_few_edges_for_cluster_just_below_threshold(spark, monkeypatch):
    def make_variant(seed: int) -> str:
        rng = random.Random(seed)
        words = generate_text(1, 200).split()
        for offset in range(0, 200, 50):
            words[offset + rng.randrange(5, 45)] = f"edit{seed}"
        return " ".join(words)

    def connected_components_spy(edges_df, *endpoint_cols):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df, *endpoint_cols)

    edge_counts = []
    docs_df = documents(
        spark, enumerate([generate_text(1, 200), *map(make_variant, range(150))])
    )
    monkeypatch.setattr(
        "crewledger.llm.near_duplicates.connected_components", connected_components_spy
    )
    for config in (SimilarityConfig(), SimilarityConfig(tile_size=3000)):
        assert rows_of(duplicate_classes(docs_df, config)) == [
            (n, n, 1) for n in range(151)
        ]
    single_tile_edges, multi_tile_edges = edge_counts
    assert 150 <= single_tile_edges <= multi_tile_edges < 1.2 * single_tile_edges


def test_idf_floor_keeps_large_cluster_in_one_class(spark):
    cluster = [
        generate_text(1, 200),
        *[apply_random_edits(generate_text(1, 200), 3, seed) for seed in range(99)],
    ]
    rows = list(
        enumerate([*cluster, *[generate_text(seed, 50) for seed in range(100, 300)]])
    )
    docs_df = documents(spark, rows)
    assert rows_of(duplicate_classes(docs_df)) == [
        (n, 0, 100) if n < 100 else (n, n, 1) for n in range(300)
    ]
    no_floor_classes = Counter(
        rows_of(duplicate_classes(docs_df, SimilarityConfig(idf_floor=0)))
    )
    assert (
        no_floor_classes == reference_duplicate_classes(rows, idf_floor=0)
        and max(size for *_, size in no_floor_classes) < 50
    )


@pytest.mark.parametrize(
    "settings",
    [{"threshold": 0}, {"threshold": 80}, {"idf_floor": 1}, {"idf_floor": -0.1}],
)
def test_rejects_out_of_range_settings(settings):
    with pytest.raises(ValueError, match="needs a threshold"):
        SimilarityConfig(**settings)


def test_deduplication_keeps_one_complete_row_per_class(spark, families):
    docs_df = with_conflicting_columns(
        documents(spark, families), "digest", "row", "rank"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_counts = Counter()
    for (_, class_id, size), n_rows in reference_duplicate_classes(families).items():
        expected_counts[class_id] += n_rows / size
    actual = rows_of(deduplicated_df.select("doc_id", "text"))
    assert deduplicated_df.columns == docs_df.columns and set(actual) <= set(families)
    assert Counter(doc_id for doc_id, _ in actual) == {
        class_id: round(count) for class_id, count in expected_counts.items()
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 30)), (2, generate_text(2, 30))]]
)
def test_handles_input_without_duplicates(spark, rows):
    assert rows_of(duplicate_classes(documents(spark, rows))) == [
        (doc_id, doc_id, 1) for doc_id, _ in rows
    ]
    assert rows_of(drop_near_duplicates(documents(spark, rows))) == rows


def test_sample_data_classes_match_all_pairs_reference(spark):
    expected = reference_duplicate_classes(
        [(row["doc_id"], row["text"]) for row in sample("documents")]
    )
    assert (
        Counter(rows_of(near_duplicate_classes(spark, get_sample_data_path("sf0.01"))))
        == expected
    )
