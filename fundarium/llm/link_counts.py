"""Exact counts of similar sets within each group, avoiding pairwise comparison of large numbers of near duplicates.

A group's *consensus* is the set of shingles that occur in most of its sets, and a set's *deviations*
are its symmetric difference from the consensus. Two sets differ in all their deviations except the
shared ones. Given a Jaccard threshold of a/b, define each set's *slack* as
(b - a) * size - (b + a) * deviations. Two sets are then linked if and only if

    slack + slack + 2 * (b + a) * shared deviations >= 0

Sets with the same slack and the same non-unique deviations form an equivalence class (``kind``) and
are compared as a unit. Classes with non-negative slack, the *core*, are all linked to each other, so
their weights are summed without comparing them.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundarium.llm.hyperminhash import count_intersections
from fundarium.llm.linking import LinkPredicate, count_links_within_groups
from fundarium.operators.joins import join_lookup
from fundarium.sources.scratch import Scratch

_SHINGLE_KEYS = ["group", "shingle"]


def _diff_from_consensus(sets: DataFrame, least: Fraction) -> DataFrame:
    """Compute each set's ``deviations`` and ``slack``. A consensus is smaller than twice its group's mean set size."""
    shingle_counts = (
        sets.select("group", F.explode("payload").alias("shingle"))
        .groupBy(_SHINGLE_KEYS)
        .count()
    )
    majority_shingles = join_lookup(
        shingle_counts, sets.groupBy("group").agg(F.count("*").alias("sets")), ["group"]
    ).filter("2 * count > sets")
    consensus = majority_shingles.groupBy("group").agg(
        F.collect_list("shingle").alias("consensus")
    )

    consensus_col = F.coalesce("consensus", F.array())
    deviations = F.concat(
        F.array_except("payload", consensus_col),
        F.array_except(consensus_col, "payload"),
    )
    slack = f"{least.denominator - least.numerator}L * size - {least.denominator + least.numerator}L * size(deviations)"
    with_deviations = join_lookup(sets, consensus, ["group"]).withColumns(
        {"size": F.size("payload"), "deviations": deviations}
    )
    return with_deviations.select(
        "group", "key", "weight", "deviations", F.expr(slack).alias("slack")
    )


def _with_equivalence_classes(sets: DataFrame) -> DataFrame:
    """Add each set's class id, ``kind``: a hash of its group, slack, and deviations ``shared`` with any other set."""
    exploded = sets.select("group", "key", F.explode("deviations").alias("shingle"))
    shared = join_lookup(
        exploded,
        exploded.groupBy(_SHINGLE_KEYS).count().filter("count > 1"),
        _SHINGLE_KEYS,
        "left_semi",
    )
    shared = shared.groupBy("key").agg(
        F.sort_array(F.collect_list("shingle")).alias("shared")
    )
    sets = (
        sets.drop("deviations")
        .join(shared, "key", "left")
        .withColumn("shared", F.coalesce("shared", F.array()))
    )
    return sets.withColumn(
        "kind", F.unhex(F.sha2(F.to_json(F.struct("group", "slack", "shared")), 256))
    )


def _make_slack_predicate(gain: int) -> LinkPredicate:
    def are_linked(payloads: pa.Array) -> np.ndarray:
        slacks, deviations = payloads.flatten()
        slacks = slacks.to_numpy()
        set_indices = np.repeat(
            np.arange(len(payloads)), deviations.value_lengths().to_numpy()
        )
        shared_counts = count_intersections(
            deviations.flatten().to_numpy(), set_indices, len(payloads)
        )
        return slacks[:, None] + slacks + gain * shared_counts.astype(np.int64) >= 0

    return are_linked


def count_similar_sets(
    sets: DataFrame, least: Fraction, scratch: Scratch, block_rows: int
) -> DataFrame:
    """Return ``links`` per ``key``: the total weight of the other sets in its group with similarity >= ``least``.

    ``sets`` is a materialized DataFrame of group, a unique binary key, weight, and a non-empty array
    of shingles as ``payload``. Only classes outside the core are compared, each against all classes
    in its group.
    """
    gain = 2 * (least.denominator + least.numerator)
    sets = scratch.keep(
        _with_equivalence_classes(scratch.keep(_diff_from_consensus(sets, least)))
    )
    classes = sets.groupBy("group", F.col("kind").alias("key")).agg(
        F.sum("weight").alias("weight"),
        F.first(F.struct("slack", "shared")).alias("payload"),
    )
    derived_cols = {
        "bytes": 8 * F.size("payload.shared").cast("long"),
        "in_core": F.col("payload.slack") >= 0,
    }
    classes = scratch.keep(classes.withColumns(derived_cols))

    link_counts = count_links_within_groups(
        classes, partial(_make_slack_predicate, gain), scratch, block_rows
    )
    link_counts = link_counts.selectExpr(
        "key AS kind", "weight AS kind_weight", "links"
    )
    intra_class_links = (
        f"IF(2 * slack + {gain}L * size(shared) >= 0, kind_weight - weight, 0)"
    )
    return join_lookup(sets, link_counts, ["kind"]).selectExpr(
        "key", f"links + {intra_class_links} AS links"
    )
