"""Near-duplicate detection using HyperMinHash, with every link verified against the full shingle sets.

1. Sketch each document and deduplicate documents with identical shingle sets.
2. Assign the remaining documents to LSH buckets by banding the compressed registers, skipping oversized buckets.
3. Within each bucket, build candidate clusters from collision-corrected similarity estimates.
4. Re-read only the candidates' texts and link them within each cluster by exact Jaccard similarity.

Pages that share a template can fall into more oversized buckets than they are allowed to skip. They
then form a single candidate cluster, in which pages are paired only by their rarest shingles, so the
cost stays roughly linear.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundarium.llm.buckets import find_candidate_clusters
from fundarium.llm.hyperminhash import (
    BUCKETS,
    REGISTER_BYTES,
    choose_band_params,
    may_reach_threshold,
    sketch_sets,
)
from fundarium.llm.linking import LinkPredicate
from fundarium.llm.shingles import JaccardConfig, SketchedCorpus, flatten_sets
from fundarium.llm.texts import sizes_to_offsets, to_binary_array
from fundarium.operators.joins import broadcast_if_few
from fundarium.sources.scratch import Scratch

_SKETCH_BYTES = BUCKETS * REGISTER_BYTES


@dataclass(frozen=True)
class NearDuplicateConfig(JaccardConfig):
    """Similarity criteria and target false negative rate for near-duplicate detection.

    LSH bands are sized so that a pair exactly at the similarity threshold is missed with a probability
    of about ``max_miss``, or a few tens of times that for texts of a few dozen words. The probability
    drops quickly for more similar pairs.
    """

    max_miss: float = 1e-6


def _compute_sketches(sets: list[np.ndarray]) -> pa.Array:
    return to_binary_array(
        sketch_sets(*flatten_sets(sets), len(sets)).ravel(),
        sizes_to_offsets([BUCKETS] * len(sets)),
    )


def _make_similarity_filter(similarity: float) -> LinkPredicate:
    def are_linked(payloads: pa.Array) -> np.ndarray:
        sizes, sketches = payloads.flatten()
        registers = np.frombuffer(b"".join(sketches.to_pylist()), "<u2").reshape(
            len(sizes), -1
        )
        return may_reach_threshold(registers, sizes.to_numpy(), similarity)

    return are_linked


def _split_into_bands(sketches: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Split each sketch's registers into LSH bands."""
    registers_per_band, spare_bands = choose_band_params(
        config.similarity, config.max_miss
    )
    band_bytes = REGISTER_BYTES * registers_per_band
    bands = (
        F.substring("sketch", start, band_bytes)
        for start in range(1, _SKETCH_BYTES - band_bytes + 2, band_bytes)
    )
    return sketches.select(
        "node",
        F.xxhash64("digest").alias("sketch_id"),
        F.lit(0).alias("family"),
        F.array(*bands).alias("parts"),
        F.lit(spare_bands).alias("spare"),
        F.struct("n_shingles", "sketch").alias("payload"),
        F.lit(_SKETCH_BYTES).alias("bytes"),
    )


def find_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Group ``documents`` (doc_id, text) into connected components of near duplicates, comparing full texts.

    Texts are tokenized on ASCII whitespace, and A to Z are lowercased. Shingles are compared by
    their 64-bit hashes. The similarity threshold is inclusive.

    Returns one row per input row: doc_id, n_shingles, component_id (the lowest id in the document's
    component, including its own), and ``kept``, which is true if component_id equals doc_id.

    A text with fewer words than the shingle size forms a single shingle. A null text or one without
    words has no shingles and is never linked. Rows that share an id are treated as one document,
    linked through any of their texts. A row with a null id is never linked and is kept with a null
    component_id. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    with Scratch(spark) as scratch:
        corpus = SketchedCorpus(documents, config, _compute_sketches, "binary", scratch)
        make_filter = partial(_make_similarity_filter, config.similarity)
        components = corpus.confirm(
            find_candidate_clusters(
                _split_into_bands(corpus.distinct, config), make_filter, scratch
            )
        )
        is_canonical = F.col("node").eqNullSafe(F.col("component_id")).alias("kept")
        return Scratch(spark).keep(
            components.select(
                F.col("node").alias("doc_id"),
                "n_shingles",
                "component_id",
                is_canonical,
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns, deduplicated on doc_id and text."""
    components = find_near_duplicates(documents, config).filter(
        F.col("doc_id").isNotNull()
    )
    duplicate_ids = (
        components.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_ids = Scratch(documents.sparkSession).keep(duplicate_ids.drop("count"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(
            broadcast_if_few(ids), documents["doc_id"] == ids["doc_id"], how
        )

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )
