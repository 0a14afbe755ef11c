"""Track restatements of annual figures and the validity interval of each version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.dedup import drop_null_keys
from fundarium.operators.joins import union_all
from fundarium.operators.versions import build_version_history
from fundarium.schema import ANNUAL_SPECS, COMPANY_YEAR_KEY, TableSpec
from fundarium.session import parallel_map
from fundarium.sources.scratch import Scratch, new_scratch_path
from fundarium.sources.store import StagedBatch, TableStore
from fundarium.sources.warehouse import Source, open_tables

_VERSION_COLUMNS = (
    *COMPANY_YEAR_KEY,
    "version_no",
    "id",
    "valid_from",
    "valid_to",
    "changed_columns",
)


def history_table_name(spec: TableSpec) -> str:
    """Return the name of the version history table for an annual table."""
    return f"{spec.name}_history"


def build_annual_versions(
    df: DataFrame, spec: TableSpec, scratch: Scratch
) -> DataFrame:
    """Return every version of each company-year in an annual table, with its validity interval and values."""
    value_cols = [
        field.name for field in spec.fields if field.name not in COMPANY_YEAR_KEY
    ]
    records = (
        drop_null_keys(df, COMPANY_YEAR_KEY)
        .select("id", "created_at", *COMPANY_YEAR_KEY, *value_cols)
        .distinct()
    )
    return build_version_history(
        records, COMPANY_YEAR_KEY, ["created_at", "id"], value_cols, scratch
    ).select(*_VERSION_COLUMNS, *value_cols)


def restatement_history(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the version history of the five annual tables to ``out_dir`` and return the version metadata.

    Rows for each company and year are ordered by ``created_at`` and ``id``, with exact duplicates removed.
    The first row is version 1, and a later row starts a new version if any figure or the rating differs
    from the previous row. A version is valid from its ``created_at`` until that of the next version. Rows
    with a null company or year are excluded; rows for unknown companies and invalid rows are included.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, out_dir or new_scratch_path(spark, "histories"))
    with Scratch(spark) as scratch:

        def stage_history(spec: TableSpec) -> StagedBatch:
            return store.stage(
                history_table_name(spec),
                build_annual_versions(tables[spec.name], spec, scratch),
            )

        store.publish(*parallel_map(spark, stage_history, ANNUAL_SPECS))
    return union_all(
        store.read(history_table_name(spec)).select(
            F.lit(spec.name).alias("table_name"), *_VERSION_COLUMNS
        )
        for spec in ANNUAL_SPECS
    )
