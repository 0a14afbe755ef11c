"""Entity resolution: find company records that refer to the same business."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.components import connected_components
from fundarium.operators.joins import join_lookup
from fundarium.schema import COMPANIES
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Source, open_tables


def find_duplicate_companies(companies: DataFrame, scratch: Scratch) -> DataFrame:
    """Return companies transitively linked to a lower id by shared tickers or codes.

    ``group_id`` is the lowest company id in the connected component.
    """
    codes = companies.unpivot(
        "company_id", list(COMPANIES.unique), "kind", "code"
    ).filter("code <> ''")

    # Linking each company to the lowest id with the same code connects them all with one edge per company.
    id_ranges = codes.groupBy("kind", "code").agg(
        F.min("company_id").alias("first_holder"),
        F.max("company_id").alias("last_holder"),
    )
    shared_codes = id_ranges.filter("first_holder < last_holder")
    edges = join_lookup(codes, shared_codes, ["kind", "code"], "inner").select(
        "company_id", "first_holder"
    )
    return connected_components(edges, scratch).toDF("company_id", "group_id")


def company_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group companies transitively linked by shared tickers or codes, using the lowest id as ``group_id``."""
    companies = open_tables(spark, source)["companies"]
    with Scratch(spark) as scratch:
        duplicates = Scratch(spark).keep(find_duplicate_companies(companies, scratch))

    grouped = (
        companies.select("company_id").distinct().join(duplicates, "company_id", "left")
    )
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "company_id"))
    with_counts = join_lookup(
        grouped, duplicates.groupBy("group_id").count(), ["group_id"]
    )
    return with_counts.select(
        "company_id",
        "group_id",
        (F.coalesce("count", F.lit(0)) + 1).alias("group_size"),
    )
