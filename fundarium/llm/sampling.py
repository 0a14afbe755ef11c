"""Deterministic, size-bounded stratified sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundarium.operators.joins import broadcast_if_few
from fundarium.sources.scratch import Scratch


def sample_per_label(
    df: DataFrame, per_label: int, scratch: Scratch, total: int | None = None
) -> DataFrame:
    """Sample up to ``per_label`` rows per ``label``, keeping the lowest distinct values of the 64-bit hash ``key``.

    If set, ``total`` is a row budget split evenly across labels, with a minimum of one row per label.
    Labels below the limit are kept in full, and null labels are dropped. Frequent labels are
    downsampled during the scan to slightly above the limit, and only those rows' keys are aggregated
    to find the exact cutoff.
    """
    labelled_df = df.filter(F.col("label").isNotNull()).withColumn(
        "class", F.xxhash64("label")
    )
    class_counts = scratch.keep(
        labelled_df.groupBy("class").agg(F.approx_count_distinct("key").alias("keys"))
    )
    if total is not None:
        per_label = min(per_label, max(1, total // max(1, class_counts.count())))

    is_candidate = F.col("key") / 2.0**64 + 0.5 <= (1.25 * per_label + 30) / F.col(
        "keys"
    )
    candidates_df = labelled_df.join(broadcast_if_few(class_counts), "class").filter(
        is_candidate
    )
    candidates_df = scratch.keep(candidates_df.dropDuplicates(["class", "key"]))
    last_key = F.array_max(F.slice(F.sort_array(F.collect_list("key")), 1, per_label))
    cutoffs_df = scratch.keep(
        candidates_df.groupBy("class").agg(last_key.alias("last_key"))
    )
    return (
        candidates_df.join(broadcast_if_few(cutoffs_df), "class")
        .filter("key <= last_key")
        .select(df.columns)
    )
