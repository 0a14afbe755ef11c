"""Word shingle sets for documents, and exact Jaccard similarity verification.

Each operator provides its own sketching and candidate clustering. This module holds the shared steps:
deduplicating identical sets beforehand, and verifying candidate links on the full sets afterwards.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundarium.llm.columns import BatchFunction, apply_text_udf
from fundarium.llm.hyperminhash import count_intersections
from fundarium.llm.linking import LinkPredicate, link_within_groups
from fundarium.llm.texts import (
    HashedWords,
    sizes_to_offsets,
    to_long_list_array,
    run_starts,
)
from fundarium.operators.joins import join_lookup, broadcast_if_few
from fundarium.sources.scratch import Scratch

# Takes sorted sets of shingle hashes and returns one sketch per set.
Sketcher = Callable[[list[np.ndarray]], pa.Array]


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``similarity``.

    Shingles are ``shingle_words`` words long. ``block_rows`` limits the work per task and does not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    block_rows: int = 512

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.least <= 1:
            raise ValueError(
                "A shingle needs a word or more, and the similarity must be above 0 and at most 1"
            )

    @property
    def least(self) -> Fraction:
        """The similarity threshold as a fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.similarity).limit_denominator(10_000)


def compute_shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A non-empty text with fewer than ``width`` words yields a single shingle. Words are split on ASCII
    whitespace, only A to Z are lowercased, and each word's bytes are hashed with XXH3.
    """
    tokenized = [text.encode().lower().split() for text in texts]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(tokenized)), np.uint64
    )
    words = HashedWords(hashes, sizes_to_offsets([len(tokens) for tokens in tokenized]))
    sets = []
    shingles, shingle_starts = words.grams(range(width))
    for text_idx, (start, end) in enumerate(
        pairwise(np.searchsorted(shingle_starts, words.bounds))
    ):
        if start < end:
            sorted_shingles = np.sort(shingles[start:end])
            sets.append(sorted_shingles[run_starts(sorted_shingles)])
        else:
            word_hashes = words.hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(word_hashes)] if len(word_hashes) else [],
                    np.uint64,
                )
            )
    return sets


def flatten_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of all sets and the set index of each element."""
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(
        np.arange(len(sets)), sizes
    )


def _sets_to_arrow(sets: list[np.ndarray]) -> pa.Array:
    return to_long_list_array(
        np.concatenate(sets), sizes_to_offsets([len(shingles) for shingles in sets])
    )


def _make_shingle_reader(width: int, sketcher: Sketcher) -> BatchFunction:
    def sketch_batch(texts: list[str]) -> tuple:
        sets = compute_shingle_sets(texts, width)
        return (
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            sketcher(sets),
        )

    return sketch_batch


def by_full_sets(least: Fraction) -> LinkPredicate:
    """Return an exact Jaccard link predicate for payloads that hold full shingle sets."""

    def are_linked(sets: pa.Array) -> np.ndarray:
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        overlap = count_intersections(
            sets.flatten().to_numpy(), np.repeat(np.arange(len(sets)), sizes), len(sets)
        )
        return (overlap > 0) & (
            least.denominator * overlap
            >= least.numerator * (sizes[:, None] + sizes - overlap)
        )

    return are_linked


def _get_prefix_shingles(members: DataFrame, least: Fraction) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one it shares with a similar set.

    The overlap of such a pair is limited to that shingle and the more frequent ones. The later a shingle
    comes in the prefix, the smaller ``largest_partner``, the largest set size that can still meet the threshold.
    """
    exploded_df = members.select(
        "member", F.size("payload").alias("size"), F.explode("payload").alias("shingle")
    )
    shared_df = join_lookup(
        exploded_df,
        exploded_df.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct(-F.col("count"), "shingle"))
    )["shingle"]
    ranked_df = (
        shared_df.repartition("member")
        .groupBy("member", "size")
        .agg(by_frequency_desc.alias("shingles"))
    )

    numerator = least.numerator
    denominator = least.denominator
    member_cols = ["member", "group", "root", "load"]
    min_overlap = f"(({numerator}L * size + {denominator - 1}) div {denominator})"
    prefix = F.posexplode(
        F.slice("shingles", F.expr(min_overlap).cast("int"), F.col("size"))
    ).alias("place", "shingle")
    prefix_df = ranked_df.join(members.select(member_cols), "member").select(
        *member_cols, "size", prefix
    )
    max_partner_size = F.expr(
        f"({min_overlap} + place) * {numerator + denominator} div {numerator} - size"
    )
    return prefix_df.withColumn("largest_partner", max_partner_size).drop("place")


def _regroup_by_prefix(
    members: DataFrame, least: Fraction, scratch: Scratch
) -> DataFrame:
    """Regroup sets by their prefix shingles, which separates sets that share only boilerplate.

    This is the prefix and positional filtering of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008), and has no false negatives. If the new groups overlap so much that
    they would cost more to compare than their union, the union is used as a single group.
    """
    group_keys = ["group", "shingle"]
    has_multiple_roots = (F.min("root") < F.max("root")).alias("has_strangers")
    prefix_df = scratch.keep(_get_prefix_shingles(members, least))
    group_stats = (
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest"),
        has_multiple_roots,
    )
    prefix_df = join_lookup(
        prefix_df,
        prefix_df.groupBy(group_keys).agg(*group_stats).filter("has_strangers"),
        group_keys,
        "inner",
    )
    candidates_df = prefix_df.filter("size <= largest AND smallest <= largest_partner")
    candidates_df = scratch.keep(
        candidates_df.select(*group_keys, "member", "root", "load")
    )

    buckets_df = (
        candidates_df.groupBy(group_keys)
        .agg(F.ceil(F.sum("load")).alias("blocks"), has_multiple_roots)
        .filter("has_strangers")
    )
    assignments = join_lookup(candidates_df, buckets_df, group_keys, "inner").groupBy(
        "group", "member", "load"
    )
    assignments = scratch.keep(
        assignments.agg(
            F.collect_set("shingle").alias("shingles"), F.sum("blocks").alias("tiles")
        )
    )
    should_merge = F.sum(F.col("load") * F.col("tiles")) > F.sum("load") * F.ceil(
        F.sum("load")
    )
    assignments = join_lookup(
        assignments,
        assignments.groupBy("group").agg(should_merge.alias("as_one")),
        ["group"],
    )

    shingles = F.when(F.col("as_one"), F.array(F.lit(0))).otherwise(F.col("shingles"))
    regrouped_df = members.join(
        assignments.drop("load"), ["group", "member"]
    ).withColumn("shingle", F.explode(shingles))
    return regrouped_df.select(
        F.xxhash64(*group_keys).alias("group"), "node", "payload", "bytes"
    )


class SketchedCorpus:
    """Shingle sets of ``documents`` (doc_id, text), computed once and materialized as sketches of ``sketch_type``.

    ``rows`` holds each document's id as ``node``, its ``n_shingles``, a ``digest`` of its set, and its
    ``sketch``. ``distinct`` deduplicates the linkable rows by set, keeping the lowest id and the
    row count as ``copies``.
    """

    def __init__(
        self,
        documents: DataFrame,
        config: JaccardConfig,
        sketcher: Sketcher,
        sketch_type: str,
        scratch: Scratch,
    ):
        self._texts = documents.select(
            F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")
        )
        self._rule, self._scratch = config, scratch
        self.rows = scratch.keep(self._read(self._texts, sketcher, sketch_type))
        self._linkable = self.rows.filter("node IS NOT NULL AND n_shingles > 0")
        distinct_df = self._linkable.groupBy("digest", "n_shingles").agg(
            F.min("node").alias("node"),
            F.first("sketch").alias("sketch"),
            F.count("*").alias("copies"),
        )
        self.distinct = scratch.keep(distinct_df)

    def _read(
        self, texts_df: DataFrame, sketcher: Sketcher, sketch_type: str
    ) -> DataFrame:
        reader_factory = partial(
            _make_shingle_reader, self._rule.shingle_words, sketcher
        )
        result_col = apply_text_udf(
            F.col("text"),
            reader_factory,
            f"n_shingles: long, digest: binary, sketch: {sketch_type}",
        )
        return texts_df.withColumn("read", result_col).select(
            *texts_df.drop("text").columns, "read.*"
        )

    def full_sets(self, clusters: DataFrame) -> DataFrame:
        """Re-read the texts in ``clusters`` (node, root) and return group members with full shingle sets as payloads."""
        nodes_df = self._scratch.keep(
            clusters.union(clusters.select("root", "root").distinct()).toDF(
                "node", "group"
            )
        )
        texts_df = self._texts.join(broadcast_if_few(nodes_df), "node").distinct()
        sets_df = self._read(texts_df, _sets_to_arrow, "array<long>").withColumnRenamed(
            "sketch", "payload"
        )
        return self._scratch.keep(sets_df.withColumn("bytes", 8 * F.col("n_shingles")))

    def confirm(self, clusters: DataFrame) -> DataFrame:
        """Return ``rows`` with ``component_id``, the lowest id reachable through verified links within ``clusters``."""
        canonical_df = self.distinct.filter("copies > 1").select(
            "digest", F.col("node").alias("root")
        )
        components_df = link_within_groups(
            self.full_sets(clusters),
            partial(by_full_sets, self._rule.least),
            self._scratch,
            self._rule.block_rows,
            known_links=self._linkable.join(canonical_df, "digest").select(
                "node", "root"
            ),
            regroup=partial(
                _regroup_by_prefix, least=self._rule.least, scratch=self._scratch
            ),
        )
        return self.rows.join(components_df, "node", "left").withColumn(
            "component_id", F.coalesce("root", "node")
        )
