"""Exact self-join of documents on the Jaccard similarity of their word n-grams, using parity sketches.

1. Each document's n-grams are XOR-hashed into a bit sketch, and documents with identical sets are deduplicated.
2. Within each band of set sizes, sketches are joined on their parts. Similar sets must match on some parts.
3. Matching pairs whose Hamming distance is compatible with the threshold form candidate clusters.
4. Only the candidate texts are reread and verified on their full sets.

Every filter uses an exact bound rather than an estimate, so there are no false negatives.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundarium.llm.buckets import find_candidate_clusters
from fundarium.llm.link_counts import count_similar_sets
from fundarium.llm.linking import LinkPredicate
from fundarium.llm.parity import SizeBands, hamming_distances, sketch_sets
from fundarium.llm.shingles import JaccardConfig, SketchedCorpus, flatten_sets
from fundarium.llm.texts import sizes_to_offsets, to_long_list_array
from fundarium.operators.joins import join_lookup
from fundarium.sources.scratch import Scratch

_SKETCHES_TYPE = "array<struct<band: long, spare: long, parts: array<long>>>"


def _compute_band_sketches(bands: SizeBands, sets: list[np.ndarray]) -> pa.Array:
    """Compute each set's sketch for every size band that could contain a similar set."""
    set_indices, band_indices = bands.entries(
        np.array([len(shingles) for shingles in sets])
    )
    parts = sketch_sets(
        *flatten_sets([sets[index] for index in set_indices]), bands.parts[band_indices]
    )
    fields = (
        band_indices,
        bands.spare[band_indices],
        to_long_list_array(parts, sizes_to_offsets(bands.parts[band_indices])),
    )
    sketches = pa.StructArray.from_arrays(fields, names=["band", "spare", "parts"])
    return pa.ListArray.from_arrays(
        np.searchsorted(set_indices, np.arange(len(sets) + 1)).astype(np.int32),
        sketches,
    )


def _explode_bands(distinct_sets: DataFrame) -> DataFrame:
    return distinct_sets.select(
        "node", "digest", "n_shingles", F.inline("sketch")
    ).select(
        "node",
        F.xxhash64("digest", "band").alias("sketch_id"),
        F.col("band").alias("family"),
        "parts",
        "spare",
        F.struct("n_shingles", "parts").alias("payload"),
        (8 * F.size("parts").cast("long")).alias("bytes"),
    )


def _make_hamming_filter(least: Fraction) -> LinkPredicate:
    """Build a predicate that prunes pairs by Hamming distance, given the minimum similarity ``least``.

    The symmetric difference of similar sets is at most (1 - least) / (1 + least) of the sum of their sizes.
    """
    max_diff_ratio = (1 - least) / (1 + least)

    def may_be_linked(payloads: pa.Array) -> np.ndarray:
        shingle_counts, parts = payloads.flatten()
        sizes = shingle_counts.to_numpy()
        distances = hamming_distances(
            parts.flatten().to_numpy().reshape(len(shingle_counts), -1)
        )
        min_differences = np.maximum(distances, np.abs(sizes[:, None] - sizes))
        return (
            min_differences * max_diff_ratio.denominator
            <= (sizes[:, None] + sizes) * max_diff_ratio.numerator
        )

    return may_be_linked


def _with_link_counts(
    clustered: DataFrame,
    corpus: SketchedCorpus,
    config: JaccardConfig,
    scratch: Scratch,
) -> DataFrame:
    """Add ``n_links``. Duplicate sets are counted through a weight instead of being compared."""
    sets = corpus.distinct.select(
        "node", F.col("digest").alias("key"), F.col("copies").alias("weight")
    )
    components = clustered.filter("node > component_id").join(sets, "node", "left_semi")
    members = corpus.full_sets(
        components.select("node", F.col("component_id").alias("root")).distinct()
    )
    members = (
        members.withColumnRenamed("digest", "key")
        .join(sets, ["node", "key"])
        .dropDuplicates(["key"])
    )
    similar_counts = count_similar_sets(
        scratch.keep(members), config.least, scratch, config.block_rows
    )

    totals = sets.join(similar_counts, "key", "left").selectExpr(
        "key AS digest", "weight - 1 + coalesce(links, 0) AS n_links"
    )
    link_count = F.coalesce(
        F.when(F.col("node").isNotNull(), F.col("n_links")), F.lit(0)
    )
    return join_lookup(clustered, totals, ["digest"]).withColumn("n_links", link_count)


def jaccard_join(
    documents: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Link ``documents`` (doc_id, text) whose full texts are similar under ``config``, and find connected components.

    Words are split on ASCII whitespace, and A to Z are lowercased. N-grams are compared by
    their 64-bit hashes. The similarity threshold is inclusive. Texts may have any length.

    Returns one row per input row: doc_id, n_shingles, and component_id, the lowest id in the
    document's connected component. ``count_links`` adds n_links, the number of other rows directly
    linked to the row. Exact duplicates, close variants and texts that differ only in words unique to
    them are counted in linear time. Every other text is compared against its component.

    A text with fewer words than an n-gram forms a single n-gram. A null text or one without words has
    no n-grams and no links. Rows that share an id are treated as one document, linked through any of
    their texts. A row with a null id has no links and a null component. Other columns are
    ignored, and empty input produces an empty result.
    """
    spark = documents.sparkSession
    columns = [F.col("node").alias("doc_id"), "n_shingles", "component_id"]
    with Scratch(spark) as scratch:
        corpus = SketchedCorpus(
            documents,
            config,
            partial(_compute_band_sketches, SizeBands(config.least)),
            _SKETCHES_TYPE,
            scratch,
        )
        filter_factory = partial(_make_hamming_filter, config.least)
        clustered = corpus.confirm(
            find_candidate_clusters(
                _explode_bands(corpus.distinct), filter_factory, scratch
            )
        )
        if count_links:
            clustered, columns = _with_link_counts(
                clustered, corpus, config, scratch
            ), [*columns, "n_links"]
        return Scratch(spark).keep(clustered.select(columns))
