"""Cluster exact and near-duplicate documents by the weighted Jaccard similarity of their TF-IDF shingles.

1. Collapse exact duplicates into one text.
2. Prune texts that cannot reach the threshold: at least that fraction of a text's weight must come from shingles
   shared with other texts. Sample the rest with ``weighted_minhash`` and assign each to one LSH bucket per band.
3. Choose each bucket's pivot: the text with the highest fraction of shared weight. Buckets with the same pivot form a
   candidate group (``cell``), so any two texts that share a bucket share a cell, without enumerating pairs.
4. Split each cell into tiles. A task verifies a tile by exact similarity, pivot first, and returns one edge per text.
   In a multi-tile cell, texts left unconnected to the pivot are then compared across tiles, unless their weight
   bounds already rule out a match.
5. Compute the connected components of the edges to get the duplicate clusters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from crewledger.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from crewledger.llm.shingle_weights import WeightedShingles, map_weighted_shingles
from crewledger.llm.tasks import sanitize_text
from crewledger.llm.weighted_minhash import band_keys, weighted_samples
from crewledger.operators.components import connected_components
from crewledger.operators.joins import lookup_join
from crewledger.operators.ranking import top_per_key
from crewledger.operators.skew import HotKeys
from crewledger.storage.scratch import (
    freeing_shuffles,
    materialize_with_cleanup,
    materialize,
    materialize_with_metrics,
)

# Weights are 32-bit floats, so a similarity within this tolerance of the threshold counts as a match.
_ROUNDING_TOLERANCE = 1e-6

# Fixed overhead added to a text's shared shingle count when sizing tiles. This also bounds the texts per tile.
_SIZE_PER_TEXT = 200

_SKETCH_SCHEMA = "digest binary, total double, shared double, size bigint, shingles binary, weights binary, buckets array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    With 25 bands of 5 rows, LSH misses a pair with a similarity of 0.8 about once in 20,000 times. ``chunk_bytes``
    sets how much text is weighted per chunk and ``tile_size`` how many shingles are verified per tile; neither
    changes the result.

    ``idf_floor`` is the weight of the most common shingle relative to a unique one. Under plain IDF (a floor of 0),
    a heavily duplicated text has negligible weight compared with the edits in its copies. With a floor of 0.5, texts
    that share 8/9 of their shingles reach 0.8 regardless of cluster and corpus size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    chunk_bytes: int = 8 * 2**20
    tile_size: int = 250_000
    idf_floor: float = 0.5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.idf_floor <= 0.99):
            raise ValueError(
                f"{self} needs a threshold above 0 and up to 1, and an IDF floor from 0 to 0.99"
            )


def duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's lowest id (``class_id``) and row count (``class_size``).

    Null text is treated as empty, and all texts without words form one cluster. Duplicate rows and rows with a null
    id count as regular members; ``class_id`` is null only if every id in the cluster is null. Empty input returns no
    rows, and extra columns are ignored.
    """

    def assign_clusters() -> DataFrame:
        doc_digests = _document_digests(documents)
        clusters = _cluster_texts(documents, doc_digests, similarity)
        return lookup_join(doc_digests, clusters, "digest").select(
            "doc_id", "class_id", "class_size"
        )

    with freeing_shuffles(documents.sparkSession):
        return materialize_with_cleanup(documents.sparkSession, assign_clusters)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each ``duplicate_classes`` cluster, preserving all columns."""

    def find_duplicate_digests() -> DataFrame:
        return (
            _cluster_texts(documents, _document_digests(documents), similarity)
            .where(~col("leads"))
            .select("digest")
        )

    with freeing_shuffles(documents.sparkSession):
        duplicate_digests = materialize_with_cleanup(
            documents.sparkSession, find_duplicate_digests
        )
    rows = documents.select(struct("*").alias("row"), _digest("text").alias("digest"))
    exact_deduped = top_per_key(
        rows, "digest", [col("row.doc_id").asc_nulls_last()], 1, "rank"
    )
    return exact_deduped.join(duplicate_digests, "digest", "left_anti").select("row.*")


def _digest(text_col: str) -> Column:
    return unhex(substring(sha2(sanitize_text(text_col), 256), 1, 32))


def _document_digests(documents: DataFrame) -> DataFrame:
    return materialize(
        documents.select(
            "doc_id",
            _digest("text").alias("digest"),
            octet_length("text").alias("size"),
        )
    )


def _cluster_texts(
    documents: DataFrame, doc_digests: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct text's ``digest``, ``class_id``, ``class_size`` and representative flag (``leads``)."""
    spark = documents.sparkSession
    digest_stats = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        F.max("size").alias("size"),
    )
    texts, metrics = materialize_with_metrics(
        digest_stats, count=count("*"), size=F.sum(col("size") + _SIZE_PER_TEXT)
    )
    sketches = map_weighted_shingles(
        documents.select(
            _digest("text").alias("digest"), sanitize_text("text").alias("text")
        ),
        metrics["count"],
        max(
            ceil((metrics["size"] or 0) / similarity.chunk_bytes),
            spark.sparkContext.defaultParallelism,
        ),
        similarity.shingle_words,
        similarity.idf_floor,
        partial(_sketch, similarity),
        _SKETCH_SCHEMA,
    )
    components = connected_components(
        _similarity_edges(materialize(sketches), similarity), "digest", "anchor"
    )
    clustered = materialize(
        texts.join(components.select(col("node").alias("digest"), "group_id"), "digest")
    )
    representative = F.min(struct(col("first_id").isNull(), "first_id", "digest"))
    cluster_stats = clustered.groupBy("group_id").agg(
        representative.alias("leader"), F.sum("copies").alias("members")
    )
    return texts.join(
        lookup_join(clustered.select("digest", "group_id"), cluster_stats, "group_id"),
        "digest",
        "left",
    ).select(
        "digest",
        coalesce("leader.first_id", "first_id").alias("class_id"),
        coalesce("members", "copies").alias("class_size"),
        (coalesce("leader.digest", "digest") == col("digest")).alias("leads"),
    )


def _sketch(similarity: SimilarityConfig, chunk: WeightedShingles) -> pa.Table:
    """Compute the LSH buckets, shared shingles and total weight of each text that could have a near duplicate."""
    total_weight = np.bincount(chunk.owners, chunk.weights)
    shared_weight = np.bincount(chunk.owners, chunk.weights * chunk.shared)
    is_candidate = (
        shared_weight >= (similarity.threshold - _ROUNDING_TOLERANCE) * total_weight
    )
    indices = np.flatnonzero(is_candidate[chunk.owners])
    indices = indices[np.argsort(chunk.owners[indices], kind="stable")]
    hashes = chunk.hashes[indices]
    weights = chunk.weights[indices]
    is_shared = chunk.shared[indices]
    offsets = lengths_to_offsets(np.bincount(chunk.owners)[is_candidate])
    buckets = [
        band_keys(
            weighted_samples(
                hashes[span], weights[span], similarity.bands * similarity.rows
            ),
            similarity.rows,
        )
        for span in map(slice, offsets, offsets[1:])
    ]
    shared_offsets = lengths_to_offsets(is_shared)[offsets]
    return pa.table(
        {
            "digest": chunk.digests.filter(is_candidate),
            "total": total_weight[is_candidate],
            "shared": shared_weight[is_candidate],
            "size": np.diff(shared_offsets) + _SIZE_PER_TEXT,
            "shingles": to_binary(hashes[is_shared], shared_offsets),
            "weights": to_binary(weights[is_shared], shared_offsets),
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
        }
    )


def _similarity_edges(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (``digest``, ``anchor``) edges connecting all similar texts that share a cell."""

    def count_tiles(members: DataFrame, output_col: str) -> DataFrame:
        return members.groupBy("cell").agg(
            F.ceil(F.sum("size") / similarity.tile_size).alias(output_col)
        )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        vectors = sketches.select("digest", "total", "shared", "shingles", "weights")
        tiles = assignments.join(vectors, "digest").groupBy("cell", "block", "batch")
        schema = "cell binary, blocks bigint, digest binary, size bigint, total double, shared double, anchor binary"
        return tiles.applyInArrow(
            lambda tile: _link_tile(tile, similarity.threshold), schema
        )

    cells = _assign_cells(sketches)
    hot = HotKeys(cells, "cell")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    hashed_block = array(pmod(xxhash64("digest"), "blocks"))
    block_assignments = lookup_join(
        cells, count_tiles(cells, "blocks"), "cell", "inner", hot
    ).withColumn(
        "block",
        explode(when(col("digest") == col("cell"), all_blocks).otherwise(hashed_block)),
    )
    is_unmatched = (col("blocks") > 1) & (col("anchor") != col("cell"))
    edges, metrics = materialize_with_metrics(
        verify_tiles(block_assignments.withColumn("batch", lit(0))),
        strays=count_if(is_unmatched),
    )
    if not metrics["strays"]:
        return edges

    unmatched = edges.where(is_unmatched)
    # Exclude the pivot, since every text has already been compared with it.
    candidates = _filter_by_weight_bound(
        edges.where(col("digest") != col("cell")), unmatched, similarity.threshold, hot
    )
    probes = _filter_by_weight_bound(unmatched, candidates, similarity.threshold, hot)
    grid = count_tiles(candidates, "blocks").join(
        count_tiles(probes, "batches"), "cell"
    )

    def assign_tiles(texts: DataFrame, **position: Column) -> DataFrame:
        return lookup_join(
            texts.drop("total", "shared"), grid, "cell", "inner", hot
        ).withColumns(position)

    digest_hash = xxhash64("digest")
    all_batches = sequence(lit(0), col("batches") - 1)
    tiled_candidates = assign_tiles(
        candidates, block=pmod(digest_hash, "blocks"), batch=explode(all_batches)
    )
    tiled_probes = assign_tiles(
        probes, block=explode(all_blocks), batch=pmod(digest_hash, "batches")
    )
    return edges.unionByName(verify_tiles(tiled_candidates.unionByName(tiled_probes)))


def _filter_by_weight_bound(
    texts: DataFrame, candidates: DataFrame, threshold: float, hot: HotKeys
) -> DataFrame:
    """Keep the texts whose weight bounds allow a match with a candidate in the same cell.

    The best case is that all of a text's shared weight overlaps, which gives an upper bound on the total weight of
    any text it can match.
    """
    total_weight = col("total")
    max_match_weight = (
        col("shared") * (1 + 1 / (threshold - 2 * _ROUNDING_TOLERANCE)) - total_weight
    )
    bounds = candidates.groupBy("cell").agg(
        F.min(total_weight).alias("lightest"), F.max(max_match_weight).alias("farthest")
    )
    return materialize(
        lookup_join(texts, bounds, "cell", "inner", hot)
        .where(
            (col("lightest") <= max_match_weight) & (total_weight <= col("farthest"))
        )
        .select("cell", "digest", "size", "total", "shared")
    )


def _assign_cells(sketches: DataFrame) -> DataFrame:
    entries = sketches.select(
        "digest",
        "size",
        (col("shared") / col("total")).alias("share"),
        explode("buckets").alias("bucket"),
    )
    pivots = (
        entries.groupBy("bucket")
        .agg(
            F.max(struct("share", "digest"))["digest"].alias("cell"),
            count("*").alias("texts"),
        )
        .where(col("texts") > 1)
    )
    return materialize(
        lookup_join(entries, pivots, "bucket", "inner")
        .select("cell", "digest", "size")
        .distinct()
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Set each text's ``anchor`` to the first text of its connected component in the tile, ordering the pivot first."""
    total_weight = tile["total"].to_numpy()
    shared_weight = tile["shared"].to_numpy()
    weights, offsets = from_binary(tile["weights"], np.float32)
    shingle_ids = np.unique(
        from_binary(tile["shingles"], np.uint64)[0], return_inverse=True
    )[1]
    lengths = np.diff(offsets)
    dense_weights = np.zeros(len(shingle_ids), np.float32)

    def meets_threshold(
        overlap: np.ndarray, text_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        return overlap >= (threshold - _ROUNDING_TOLERANCE) * (
            total_weight[text_idx] + total_weight[candidates] - overlap
        )

    def find_neighbors(text_idx: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_weight[text_idx], shared_weight[candidates]),
                text_idx,
                candidates,
            )
        ]
        if len(candidates) == 0:
            return candidates
        span = slice(offsets[text_idx], offsets[text_idx + 1])
        candidate_entries = concat_ranges(offsets[candidates], lengths[candidates])
        dense_weights[shingle_ids[span]] = weights[span]
        min_weights = np.minimum(
            dense_weights[shingle_ids[candidate_entries]], weights[candidate_entries]
        )
        dense_weights[shingle_ids[span]] = 0
        return candidates[
            meets_threshold(
                np.add.reduceat(
                    min_weights,
                    lengths_to_offsets(lengths[candidates])[:-1],
                    dtype=float,
                ),
                text_idx,
                candidates,
            )
        ]

    anchors = np.full(len(tile), -1)
    for root in np.argsort(
        pc.not_equal(tile["digest"], tile["cell"]).to_numpy(), kind="stable"
    ):
        if anchors[root] < 0:
            anchors[root], stack = root, [root]
            while stack:
                neighbors = find_neighbors(stack.pop(), np.flatnonzero(anchors < 0))
                anchors[neighbors] = root
                stack.extend(neighbors)
    texts = tile.select(["cell", "blocks", "digest", "size", "total", "shared"])
    return texts.append_column("anchor", tile["digest"].take(anchors))
