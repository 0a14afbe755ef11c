"""Reprocess quarantined rows once their missing parent rows have arrived.

Prices and statements often arrive before the sheet that defines their company. The quarantine retains
their cleaned values and lineage, so they can be recovered without the original files.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.operators.joins import join_lookup, union_all
from fundarium.operators.numbering import with_preceding_sum
from fundarium.plans.loading.candidates import resolve_parents
from fundarium.plans.loading.jobs import create_load
from fundarium.plans.loading.load import Load, quarantine_of, source_order_columns
from fundarium.plans.loading.verdicts import row_outcome
from fundarium.schema import (
    COMPANIES,
    SECTORS,
    STATEMENTS,
    STOCK_PRICES,
    TABLES,
    TableSpec,
)
from fundarium.session import parallel_map
from fundarium.sources.deliveries import Delivery, from_sheet_rows
from fundarium.sources.scratch import Scratch
from fundarium.sources.store import StagedBatch

# Tables whose source sheets reference a company by ticker.
_TICKER_KEYED_TABLES = (*STATEMENTS, STOCK_PRICES)


class Replay(Load):
    """A load that reprocesses all rows quarantined by the loads in its audit directory.

    Rows are validated with the standard rules, in load order and then source order. Recovered rows get
    new ids and timestamps and are removed from the quarantine. Rows now identified as duplicates are
    also removed. The rest remain, with their lineage and current failure reason. A replay is audited
    per original file, and can be interrupted and restarted like any other load.
    """

    def replay(self, tables: Collection[str] = tuple(TABLES)) -> DataFrame:
        """Replay each of ``tables`` that has a quarantine, parent tables first, and return the audit."""
        return self.run(
            self._quarantined,
            [name for name in tables if quarantine_of(TABLES[name]) in self.audit],
        )

    def _quarantined(
        self, tables: Sequence[str], scratch: Scratch
    ) -> dict[str, Delivery]:
        """Read each table's quarantine as a delivery.

        ``row_id`` is not unique across loads, so rows are renumbered and keep the original as ``source_row_id``.
        """

        def build_delivery(table: str) -> Delivery:
            quarantined = self.audit.read(quarantine_of(TABLES[table]))
            order_columns = source_order_columns(TABLES[table])
            numbered = with_preceding_sum(
                quarantined,
                ["load_time", "load_id", *order_columns],
                F.lit(1),
                "place",
                scratch,
            )
            renamed = numbered.withColumnRenamed(
                "row_id", "source_row_id"
            ).withColumnRenamed("place", "row_id")
            return Delivery(scratch.keep(renamed))

        return dict(
            zip(tables, parallel_map(self.spark, build_delivery, tables), strict=True)
        )

    def _candidates(
        self,
        spec: TableSpec,
        rows: DataFrame,
        parents: DataFrame | None,
        scratch: Scratch,
    ) -> DataFrame:
        return resolve_parents(spec, rows, parents)

    def _stage_quarantine(
        self, spec: TableSpec, failed: DataFrame
    ) -> list[StagedBatch]:
        """Stage the rows that failed again, plus any that later loads quarantined while this replay was interrupted.

        After a write error the quarantine is left unchanged, because a restart revalidates all of it.
        """
        if spec.name in self._unsettled:
            return []
        replayed_load_ids = self.ledger(spec).select("load_id").distinct()
        newly_quarantined = join_lookup(
            self.audit.read(quarantine_of(spec)),
            replayed_load_ids,
            ["load_id"],
            "left_anti",
        )
        still_failing = failed.drop("row_id").withColumnRenamed(
            "source_row_id", "row_id"
        )
        return [
            self.audit.stage(
                quarantine_of(spec), newly_quarantined.unionByName(still_failing)
            )
        ]


def replay_after_late_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load statements and prices before sectors and companies, then replay the rows the first load quarantined.

    The four tables match the result of a full load, except for ids and timestamps. Returns each quarantined
    statement or price row with its lineage, the company it now resolves to, and the replay's ``outcome``.
    ``year`` is 0 for prices.
    """
    table_names = [spec.name for spec in _TICKER_KEYED_TABLES]
    for tables in (table_names, [SECTORS.name, COMPANIES.name]):
        load = create_load(spark, data_dir, out_dir)
        load.run(from_sheet_rows(spark, data_dir), tables)
        out_dir = load.warehouse.root
    replay = Replay(load.warehouse, load.audit)
    replay.replay(table_names)
    return union_all(
        replay.ledger(spec).select(
            F.lit(spec.name).alias("table_name"),
            F.col("source_row_id").alias("row_id"),
            (F.lit(0) if spec is STOCK_PRICES else F.col("year")).alias("year"),
            "source_file",
            "ticker",
            "company_id",
            row_outcome().alias("outcome"),
        )
        for spec in _TICKER_KEYED_TABLES
    )
