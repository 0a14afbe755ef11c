"""Load a delivery into the warehouse tables. A load can be safely interrupted and restarted at any point.

Each table goes through three steps, each committed by a single rename:

1. ``judge``: write the ledger, which records every delivered row with its validation outcome;
2. ``insert``: add the accepted rows, with new ids and timestamps, to the table's ``load=<id>`` partition;
3. ``account``: quarantine the failed rows, and write one audit entry per file.

A load restarted with the same id revalidates every table that does not yet have its partition. For the
other tables it only completes the quarantine and audit, using the ledger to identify which rows were new.

If a table cannot be written, the load continues, but its downstream tables are loaded *provisionally*:
they may have rejected rows because a parent row was missing. A restart revalidates them, and previously
inserted rows keep their ids.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundarium.operators.joins import union_all
from fundarium.operators.numbering import assign_ids, add_timestamps
from fundarium.plans.loading.audit import (
    AUDIT_LOG,
    AUDIT_SCHEMA,
    AUDIT_TABLE,
    build_audit_entries,
    build_unreadable_source_entry,
)
from fundarium.plans.loading.candidates import build_candidates
from fundarium.plans.loading.verdicts import (
    OUTCOMES,
    judge,
    validate_whole_files,
    row_outcome,
)
from fundarium.schema import (
    CHILD_TABLES,
    COMPANIES,
    SECTORS,
    STATEMENTS,
    TABLES,
    TableSpec,
)
from fundarium.session import BackgroundJobs, run_concurrently, parallel_map
from fundarium.sources.deliveries import Delivery, DeliverySource
from fundarium.sources.files import MissingSourceError
from fundarium.sources.scratch import Scratch
from fundarium.sources.store import StagedBatch, TableStore, get_load_partition
from fundarium.sources.warehouse import ChangeRejectedError, Warehouse, create_empty_df

logger = logging.getLogger(__name__)

# Given candidate rows, returns the stored rows they may conflict with and the rows from earlier loads
# that were the first occurrence of their key.
HistoryLookup = Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]

# Table stored alongside the warehouse tables, with one partition per retracted load.
RETRACTED_LOADS = "retracted_loads"

_IO_ERRORS = (OSError, PySparkException, Py4JJavaError)
_FINISHED_MARKER = "finished"


def quarantine_of(spec: TableSpec) -> str:
    """Return the name of the quarantine table in the audit directory that holds a table's failed rows."""
    return f"{spec.name}_quarantine"


def read_all_inserted_rows(audit: TableStore, spec: TableSpec) -> DataFrame:
    """Read the rows accepted for a table by all loads in an audit directory, each with its ``row_id``."""
    inserted_glob = audit.path(f"loads/*/{spec.name}_ledger", "outcome=inserted")
    field_ddls = (
        f"{field.name} {'bigint' if field.type == 'int' else field.type}"
        for field in spec.fields
    )
    ddl = ", ".join(["row_id bigint", *field_ddls])
    return (
        audit.spark.read.schema(ddl).parquet(inserted_glob)
        if audit.files.count(inserted_glob)
        else create_empty_df(audit.spark, ddl)
    )


def source_order_columns(spec: TableSpec) -> list[str]:
    """Return the columns that order and uniquely identify a table's candidate rows within one load."""
    return ["row_id", "year"] if spec in STATEMENTS else ["row_id"]


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


class Load:
    """A load into ``warehouse`` that stores its ledgers, quarantine tables and audit in ``audit``.

    With ``whole_files``, an entire file is rejected if any row violates a table constraint. New ids
    start after the highest stored id. With ``never_reuse_ids``, they start after the highest id the
    table has ever held, so a stale reference to a deleted row can never resolve to a different row.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        audit: TableStore,
        load_id: str | None = None,
        load_time: datetime | None = None,
        whole_files: bool = False,
        never_reuse_ids: bool = False,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.audit = audit
        self.load_id = load_id or uuid4().hex
        self.load_time = load_time or datetime.now(UTC)
        self.whole_files = whole_files
        self.never_reuse_ids = never_reuse_ids
        self._unsettled: set[str] = set()
        self._accounted: list[TableSpec] = []
        warehouse.recover()
        audit.recover()

    def run(
        self, source: DeliverySource, tables: Collection[str] = tuple(TABLES)
    ) -> DataFrame:
        """Load ``tables``, parent tables first, and return this load's audit.

        The audit table and its CSV log are overwritten with the entries of tables this load has already
        finished, and the remaining tables' entries are appended. A source read error is audited and
        aborts the load. A table write error is audited, and the load continues.
        """
        if unknown_tables := set(tables) - set(TABLES):
            raise ValueError(f"No such tables: {', '.join(sorted(unknown_tables))}")
        if self.warehouse.has_load(RETRACTED_LOADS, self.load_id):
            raise ChangeRejectedError(
                f"Load {self.load_id} was retracted; load the delivery under a new id"
            )
        finished = [spec for spec in TABLES.values() if self.has_finished(spec)]
        pending = [
            spec
            for name, spec in TABLES.items()
            if name in tables and spec not in finished
        ]
        self._unsettled, self._accounted = set(), []
        try:
            with Scratch(self.spark) as scratch, BackgroundJobs(
                self.spark
            ) as audit_jobs:
                audit_jobs.start(self._write_audit, self.audit.replace, finished)
                with self._auditing_read_errors(pending):
                    deliveries = (
                        source([spec.name for spec in pending], scratch)
                        if pending
                        else {}
                    )
                for dependency_level in ([SECTORS], [COMPANIES], CHILD_TABLES):
                    specs = [spec for spec in dependency_level if spec in pending]
                    parallel_map(
                        self.spark,
                        lambda spec: self._load(
                            spec, deliveries[spec.name], audit_jobs
                        ),
                        specs,
                    )
        finally:
            if self._accounted:
                self._write_audit(self.audit.append, self._accounted)
        return self.audit.read(AUDIT_TABLE, AUDIT_SCHEMA)

    def judge(
        self,
        spec: TableSpec,
        delivery: Delivery,
        history_lookup: HistoryLookup | None = None,
    ) -> None:
        """Validate rows against the full stored table, or ``history_lookup`` if given, and write the ledger."""
        if self._is_inserted(spec):
            return
        parents = self.warehouse.or_empty(spec.parent.name) if spec.parent else None
        with Scratch(self.spark) as scratch:
            candidates = self._candidates(spec, delivery.rows, parents, scratch)
            if spec.unique:
                candidates = scratch.keep(candidates)
            stored, prior_rows = (
                history_lookup(candidates)
                if history_lookup
                else (self._stored_by_others(spec), None)
            )
            if self.whole_files:
                validated = validate_whole_files(candidates, stored, spec, scratch)
            else:
                validated = judge(candidates, stored, spec, earlier=prior_rows)
            ledger = validated.withColumn("outcome", row_outcome())
            self.audit.replace(
                self._record("ledger", spec),
                ledger,
                by="outcome",
                note=validated.schema.json(),
            )

    def insert(self, spec: TableSpec, stored_ids: DataFrame | None = None) -> None:
        """Insert the ledger's accepted rows, with ids above those in the table, or in ``stored_ids`` if given."""
        if self._is_inserted(spec):
            return
        rows = self._with_ids(
            spec,
            self.warehouse.or_empty(spec.name) if stored_ids is None else stored_ids,
        )
        id_map_table = (
            self._record(f"ids_{uuid4().hex}", spec)
            if spec.name in self._unsettled
            else None
        )
        if id_map_table:
            self.audit.replace(
                id_map_table, rows.select(*source_order_columns(spec), spec.id_column)
            )
        self.warehouse.publish(
            self.warehouse.stage_table(
                spec, add_timestamps(rows, self.load_time), self.load_id, id_map_table
            )
        )

    def account(self, spec: TableSpec, delivery: Delivery) -> None:
        """Quarantine the ledger's failed rows and write an audit entry for each of the table's files."""
        self.audit.publish(*self._stage_accounts(spec, delivery))

    def has_finished(self, spec: TableSpec) -> bool:
        """Return whether the table's rows are inserted and audited, and the insert is not provisional."""
        return self.audit.note(self._record("entries", spec)) == _FINISHED_MARKER

    def has_ledger(self, spec: TableSpec) -> bool:
        return self._record("ledger", spec) in self.audit

    def ledger(self, spec: TableSpec, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
        """Return the rows this load validated for the table, with their cleaned values and ``reason``."""
        ledger_table = self._record("ledger", spec)
        schema = StructType.fromJson(json.loads(self.audit.note(ledger_table)))
        return self.audit.read_parts(
            ledger_table, [f"outcome={outcome}" for outcome in outcomes], schema
        )

    def inserted(self, spec: TableSpec) -> DataFrame:
        """Return the ledger's accepted rows, cast to the table's column types."""
        int_casts = {
            field.name: F.col(field.name).cast("int")
            for field in spec.fields
            if field.type == "int"
        }
        return self.ledger(spec, ["inserted"]).withColumns(int_casts)

    def entries(self, specs: Sequence[TableSpec]) -> DataFrame:
        """Return this load's audit entries for the given tables."""
        entry_dfs = [
            self.audit.read(self._record("entries", spec), AUDIT_SCHEMA)
            for spec in specs
        ]
        return union_all(entry_dfs or [create_empty_df(self.spark, AUDIT_SCHEMA)]).hint(
            "rebalance"
        )

    def _candidates(
        self,
        spec: TableSpec,
        rows: DataFrame,
        parents: DataFrame | None,
        scratch: Scratch,
    ) -> DataFrame:
        return build_candidates(spec, rows, parents, scratch)

    def _record(self, kind: str, spec: TableSpec) -> str:
        return f"loads/{get_load_partition(self.load_id)}/{spec.name}_{kind}"

    def _write_audit(
        self, write: Callable[[str, DataFrame], None], specs: Sequence[TableSpec]
    ) -> None:
        entries = self.entries(specs)
        parallel_map(
            self.spark, lambda name: write(name, entries), (AUDIT_TABLE, AUDIT_LOG)
        )

    def _provisional_ids(self, spec: TableSpec) -> DataFrame | None:
        """Return the ids assigned by this load's provisional insert into the table, or None if there was none."""
        id_map_table = self.warehouse.note(spec.name, get_load_partition(self.load_id))
        return self.audit.read(id_map_table) if id_map_table else None

    def _is_inserted(self, spec: TableSpec) -> bool:
        return (
            self.warehouse.has_load(spec.name, self.load_id)
            and self._provisional_ids(spec) is None
        )

    def _stored_by_others(self, spec: TableSpec) -> DataFrame:
        stored = self.warehouse.or_empty(spec.name)
        provisional_ids = self._provisional_ids(spec)
        return (
            stored
            if provisional_ids is None
            else stored.join(provisional_ids, spec.id_column, "left_anti")
        )

    def _with_ids(self, spec: TableSpec, stored: DataFrame) -> DataFrame:
        """Return the accepted rows with ids assigned. Sectors keep the ids from their source."""
        rows = self.inserted(spec)
        order_columns = source_order_columns(spec)
        provisional_ids = self._provisional_ids(spec)
        if spec is SECTORS:
            return rows
        id_floor = self.warehouse.id_floor(spec.name) if self.never_reuse_ids else None
        if provisional_ids is None:
            return assign_ids(rows, stored, spec.id_column, order_columns, id_floor)
        new_rows = assign_ids(
            rows.join(provisional_ids, order_columns, "left_anti"),
            stored,
            spec.id_column,
            order_columns,
            id_floor,
        )
        return rows.join(provisional_ids, order_columns).unionByName(new_rows)

    @contextmanager
    def _auditing_read_errors(self, specs: Sequence[TableSpec]) -> Iterator[None]:
        """Audit a read error for the affected tables, then re-raise it. Those tables remain pending."""
        try:
            yield
        except _IO_ERRORS as error:
            path = getattr(error, "filename", None) or ""
            for spec in (
                [TABLES[error.table]]
                if isinstance(error, MissingSourceError)
                else specs
            ):
                entry = build_unreadable_source_entry(
                    self.spark,
                    spec,
                    path,
                    _summarize_error(error),
                    self.load_id,
                    self.load_time,
                )
                self.audit.replace(self._record("entries", spec), entry)
                self._accounted.append(spec)
            raise

    def _load(
        self, spec: TableSpec, delivery: Delivery, audit_jobs: BackgroundJobs
    ) -> None:
        """Run the load steps for one table, returning as soon as its rows are inserted.

        Quarantine rows and audit entries are staged in the background and published after the insert,
        so child tables do not have to wait for them.
        """
        if spec.parent and spec.parent.name in self._unsettled:
            self._unsettled.add(spec.name)
        with self._auditing_read_errors([spec]):
            self.judge(spec, delivery)
        staging_future = audit_jobs.start(self._stage_accounts, spec, delivery)
        try:
            self.insert(spec)
        except _IO_ERRORS as error:
            logger.error("Could not write %s: %s", spec.name, _summarize_error(error))
            self._unsettled.add(spec.name)
            staging_future = audit_jobs.start(
                self._stage_accounts, spec, delivery, _summarize_error(error)
            )

        def publish_audit_batches() -> None:
            self.audit.publish(*staging_future.result())
            self._accounted.append(spec)

        audit_jobs.start(publish_audit_batches)

    def _stage_accounts(
        self, spec: TableSpec, delivery: Delivery, write_error: str | None = None
    ) -> list[StagedBatch]:
        """Stage the table's quarantine rows and audit entries. A ``write_error`` also marks accepted rows as failed."""
        validated, failed = self.ledger(spec), self.ledger(spec, ["failed"])
        if write_error:
            validated = validated.fillna({"reason": "write_failed"}).withColumn(
                "file_error", F.lit(write_error)
            )
            failed = validated.filter(row_outcome() == "failed")
        entries = build_audit_entries(
            validated, delivery, spec, self.load_id, self.load_time
        )
        marker = None if spec.name in self._unsettled else _FINISHED_MARKER
        quarantine_batches, audit_batch = run_concurrently(
            self.spark,
            lambda: self._stage_quarantine(spec, failed.drop("file_error")),
            lambda: self.audit.stage(
                self._record("entries", spec), entries, note=marker
            ),
        )
        return [*quarantine_batches, audit_batch]

    def _stage_quarantine(
        self, spec: TableSpec, failed: DataFrame
    ) -> list[StagedBatch]:
        lineage_columns = {
            "load_id": F.lit(self.load_id),
            "load_time": F.lit(self.load_time),
        }
        return [
            self.audit.stage(
                quarantine_of(spec),
                failed.withColumns(lineage_columns),
                get_load_partition(self.load_id),
            )
        ]
