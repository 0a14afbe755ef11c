"""LSH-style bucketing of sketches into candidate clusters, without enumerating the pairs in each bucket."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundarium.llm.linking import LinkPredicate, prefilter_within_groups
from fundarium.operators.joins import broadcast_if_few
from fundarium.sources.scratch import Scratch

# Buckets larger than this hold duplicates or documents sharing a template, so prefiltering would separate few of them.
_LARGE_BUCKET_THRESHOLD = 64


def find_candidate_clusters(
    sketches_df: DataFrame,
    predicate_factory: Callable[[], LinkPredicate],
    scratch: Scratch,
) -> DataFrame:
    """Map each ``node`` to ``root``, the lowest node in the cluster containing all its candidate matches.

    ``sketches_df`` has one row per sketch: node, a ``sketch_id`` hash, the ``family`` of comparable
    sketches, its ``parts`` (bands), a ``payload`` for the prefilter predicate, and the payload size
    in ``bytes``. Sketches share a *bucket* when they have the same band at the same position.

    Similar sketches must share more than ``spare`` bands. Their smallest shared bucket is then not
    among the ``spare`` largest buckets of either sketch, so each can skip those (prefix filtering),
    and documents that share only some boilerplate are never compared. Buckets with the same lowest
    node are prefiltered together, so a sketch is shuffled a few times instead of once per band.
    """
    sketch_keys = ["node", "sketch_id"]
    bands_df = sketches_df.select(
        *sketch_keys, "family", "spare", F.posexplode("parts").alias("place", "part")
    )
    bands_df = bands_df.select(
        *sketch_keys, "spare", F.xxhash64("family", "place", "part").alias("bucket")
    )

    buckets_df = bands_df.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.bit_xor("sketch_id").alias("members"),
        F.min("node").alias("lowest"),
    )
    by_membership = buckets_df.filter("size > 1").groupBy("size", "members", "lowest")
    buckets_df = scratch.keep(
        by_membership.agg(
            F.min("bucket").alias("bucket"), F.count("*").alias("twins")
        ).drop("members")
    )

    cumulative_bands = F.sum("twins").over(
        Window.partitionBy(*sketch_keys).orderBy(F.desc("size"), "bucket")
    )
    assignments_df = bands_df.join(broadcast_if_few(buckets_df), "bucket").withColumn(
        "is_spare", cumulative_bands <= F.col("spare")
    )
    assignments_df = scratch.keep(
        assignments_df.filter("NOT is_spare").select(*sketch_keys, "lowest").distinct()
    )

    members_df = sketches_df.join(broadcast_if_few(assignments_df), sketch_keys)
    members_df = members_df.select(
        F.struct("lowest", "family").alias("group"), "node", "payload", "bytes"
    )
    return prefilter_within_groups(
        scratch.keep(members_df), predicate_factory, scratch, _LARGE_BUCKET_THRESHOLD
    )
