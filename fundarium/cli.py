"""Command-line interface. Run with ``python -m fundarium <command>`` or through spark-submit."""

import argparse
import sys
from collections.abc import Collection, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fundarium.operators.totals import TOTAL
from fundarium.plans.loading.audit import read_audit_log, summarize_audit
from fundarium.plans.loading.load import Load
from fundarium.plans.loading.replay import Replay
from fundarium.plans.loading.retraction import retract_load
from fundarium.plans.maintenance.change_records import get_changed_measures, undo_merge
from fundarium.plans.maintenance.merges import CORRECTABLE_TABLES, merge_corrections
from fundarium.plans.maintenance.rebuild import rebuild_clean_tables
from fundarium.plans.quality.report import FailureReport, validate
from fundarium.plans.quality.suite import MIN_ROW_COUNTS, Thresholds
from fundarium.plans.refresh import refresh
from fundarium.plans.screens.publish import SCREENS, publish_screens
from fundarium.schema import TABLES
from fundarium.session import build_session
from fundarium.sources.deliveries import (
    DeliverySource,
    from_paths,
    with_default_measure,
    from_sheet_rows,
    from_source_files,
    with_header_aliases,
)
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import ChangeRejectedError, Warehouse

_NUMERIC_THRESHOLDS = [
    field for field in fields(Thresholds) if field.type in (int, float)
]
_ALL_ROWS = 2**31 - 2


def _show_table(title: str, df: DataFrame, limit: int = _ALL_ROWS) -> None:
    print(title)
    df.show(limit, truncate=False)


def _show_summary(title: str, summary_df: DataFrame) -> None:
    label_col = summary_df.columns[0]
    _show_table(title, summary_df.orderBy(summary_df[label_col] == TOTAL, label_col))


def _build_thresholds(options: argparse.Namespace) -> Thresholds:
    numeric_thresholds = {
        field.name: getattr(options, field.name) for field in _NUMERIC_THRESHOLDS
    }
    return Thresholds(
        **numeric_thresholds, min_rows={**MIN_ROW_COUNTS, **dict(options.min_rows)}
    )


def _start_load(
    load_cls: type[Load], spark: SparkSession, options: argparse.Namespace
) -> Load:
    warehouse = Warehouse(spark, options.tables)
    warehouse.create_tables()
    load_kwargs = {
        "whole_files": options.whole_files,
        "never_reuse_ids": options.never_reuse_ids,
    }
    load = load_cls(
        warehouse, TableStore(spark, options.audit), options.load_id, **load_kwargs
    )
    print(
        f"Starting load {load.load_id}. If it stops, run it again with --load-id {load.load_id}"
    )
    return load


def _resolve_delivery_source(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DeliverySource, list[str]]:
    tables = options.only
    if paths := dict(options.file):
        source = from_paths(spark, paths, options.sheet, options.header_row)
        tables = [*filter(paths.get, tables)]
    elif options.source_files:
        source = from_source_files(
            spark, options.source_files, options.sheet, options.header_row
        )
    else:
        source = from_sheet_rows(spark, options.sheet_rows)
    if options.alias:
        source = with_header_aliases(source, dict(options.alias))
    return (
        with_default_measure(source, options.measure) if options.measure else source
    ), tables


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    _show_summary(
        "Load audit",
        summarize_audit(
            _start_load(Load, spark, options).run(
                *_resolve_delivery_source(spark, options)
            )
        ),
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    source, tables = _resolve_delivery_source(spark, options)
    warehouse = Warehouse(spark, options.tables)
    merge_id = options.merge_id or uuid4().hex
    print(
        f"Starting merge {merge_id}. To take it back, run undo with --merge-id {merge_id}"
    )
    run_time = options.as_of or datetime.now(UTC)
    _show_summary(
        "Merged rows", merge_corrections(warehouse, source, run_time, tables, merge_id)
    )
    updated_df = get_changed_measures(warehouse, merge_id).filter("NOT is_new_row")
    _show_summary(
        "Changed figures", updated_df.groupBy("table_name", "measure").count()
    )


def _undo(spark: SparkSession, options: argparse.Namespace) -> None:
    _show_summary(
        "Undone rows", undo_merge(Warehouse(spark, options.tables), options.merge_id)
    )


def _run_retract(spark: SparkSession, options: argparse.Namespace) -> None:
    stores = Warehouse(spark, options.tables), TableStore(spark, options.audit)
    _show_summary("Retracted rows", retract_load(*stores, options.load_id))


def _run_replay(spark: SparkSession, options: argparse.Namespace) -> None:
    _show_summary(
        "Replay audit",
        summarize_audit(_start_load(Replay, spark, options).replay(options.only)),
    )


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    _show_summary(
        "Validation failures",
        validate(
            spark, options.tables, options.audit, _build_thresholds(options)
        ).summary(),
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    summaries = {
        "Load audit": (
            "load",
            lambda: summarize_audit(read_audit_log(spark, options.audit)),
        ),
        "Validation failures": (
            "validate",
            FailureReport(spark, options.audit).summary,
        ),
    }
    for title, (command, summarize) in summaries.items():
        try:
            _show_summary(title, summarize())
        except FileNotFoundError as exc:
            print(f"{title}: {exc.filename} is missing; run '{command}' first")


def _run_screens(spark: SparkSession, options: argparse.Namespace) -> None:
    for name, (screen, _) in SCREENS.items():
        _show_table(name, screen(spark, options.tables), options.rows)


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    _show_summary(
        "Published rows",
        publish_screens(spark, options.tables, options.results)
        .groupBy("screen")
        .count(),
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    source, tables = _resolve_delivery_source(spark, options)
    refresh(
        _start_load(Load, spark, options),
        source,
        options.results,
        tables,
        _build_thresholds(options),
    )
    _run_report(spark, options)


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    outcomes_df = rebuild_clean_tables(
        spark, options.tables, options.out, options.audit, _build_thresholds(options)
    )
    _show_summary(
        "Rows by outcome", outcomes_df.groupBy("table_name", "outcome").count()
    )
    _show_summary("Validation failures", FailureReport(spark, options.audit).summary())


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"'{text}' lacks its '=' part")
    return key, value


def _parse_table_value(text: str, tables: Collection[str] = TABLES) -> tuple[str, str]:
    table, value = _parse_key_value(text)
    if table not in tables:
        raise argparse.ArgumentTypeError(
            f"'{table}' is none of the tables {', '.join(tables)}"
        )
    return table, value


def _parse_table_count(text: str) -> tuple[str, int]:
    table, count = _parse_table_value(text)
    return table, int(count)


def _parse_name_or_index(text: str) -> int | str:
    return int(text) if text.isdigit() else text


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _folder_option(name: str, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        f"--{name}", required=True, metavar="DIR", help=f"folder of the {description}"
    )
    return parser


def _id_option(operation: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        f"--{operation}-id",
        required=True,
        help=f"id that the {operation} printed when it started",
    )
    return parser


def _insert_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--only",
        nargs="+",
        choices=TABLES,
        default=list(TABLES),
        metavar="TABLE",
        help="tables to load",
    )
    add(
        "--whole-files",
        action="store_true",
        help="reject a file if one row violates its table",
    )
    add(
        "--never-reuse-ids",
        action="store_true",
        help="number new rows above every id that a table ever held",
    )
    add("--load-id", help="id of a stopped load to finish")
    return parser


def _merge_options() -> argparse.ArgumentParser:
    parser = _delivery_options(CORRECTABLE_TABLES)
    add = parser.add_argument
    add(
        "--only",
        nargs="+",
        choices=CORRECTABLE_TABLES,
        default=list(CORRECTABLE_TABLES),
        metavar="TABLE",
        help="tables to correct",
    )
    add(
        "--as-of",
        type=_parse_timestamp,
        metavar="TIME",
        help="ISO time to stamp changes with, UTC if no zone; default: now",
    )
    add("--merge-id", help="name to record the changes under; default: a random one")
    return parser


def _delivery_options(tables: Collection[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    append_kwargs = {"action": "append", "default": []}
    parse_table_path = partial(_parse_table_value, tables=tables)
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add(
        "--file",
        type=parse_table_path,
        metavar="TABLE=PATH",
        help="file, folder or glob for a table",
        **append_kwargs,
    )
    add("--sheet-rows", metavar="DIR", help="folder with a sheet_rows table")
    add("--source-files", metavar="DIR", help="folder with a source_files table")
    add = parser.add_argument
    add(
        "--sheet",
        type=_parse_name_or_index,
        default=0,
        help="a workbook's tab, by name or by place from 0",
    )
    add(
        "--header-row",
        type=int,
        default=1,
        help="row of a workbook that holds the headers",
    )
    add(
        "--alias",
        type=_parse_key_value,
        metavar="HEADER=FIELD",
        help="read a header as a field",
        **append_kwargs,
    )
    add("--measure", help="what statement sheets without a Metric column hold")
    return parser


def _threshold_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    for field in _NUMERIC_THRESHOLDS:
        flag = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            flag, type=field.type, default=field.default, help="default: %(default)s"
        )
    min_rows_kwargs = {
        "type": _parse_table_count,
        "metavar": "TABLE=ROWS",
        "help": "fewest rows that a table may hold",
    }
    parser.add_argument("--min-rows", action="append", default=[], **min_rows_kwargs)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    tables = _folder_option("tables", "stored tables")
    audit = _folder_option("audit", "audit, quarantines and failure report")
    results = _folder_option("results", "published screens")
    output = _folder_option("out", "rebuilt tables")
    loading = argparse.ArgumentParser(
        add_help=False, parents=[_insert_options(), _delivery_options(TABLES)]
    )
    thresholds = _threshold_options()
    display = argparse.ArgumentParser(add_help=False)
    display.add_argument(
        "--rows",
        type=int,
        default=_ALL_ROWS,
        help="most rows to print per screen; default: all",
    )

    parser = argparse.ArgumentParser(
        prog="fundarium", description="Load, check and screen company financials."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler, help_text, parents in (
        ("load", _load, "load deliveries into the tables", [tables, audit, loading]),
        (
            "replay",
            _run_replay,
            "load quarantined rows again",
            [tables, audit, _insert_options()],
        ),
        (
            "merge",
            _run_merge,
            "merge restated statements and corrected prices",
            [tables, _merge_options()],
        ),
        (
            "undo",
            _undo,
            "put back the rows that a merge changed",
            [tables, _id_option("merge")],
        ),
        (
            "retract",
            _run_retract,
            "take a load's rows back out of the tables",
            [tables, audit, _id_option("load")],
        ),
        (
            "validate",
            _run_validate,
            "check the tables and write the failure report",
            [tables, audit, thresholds],
        ),
        ("report", _run_report, "summarize the last load and validation", [audit]),
        ("screens", _run_screens, "print the ten screens", [tables, display]),
        ("publish", _run_publish, "write the ten screens as tables", [tables, results]),
        (
            "refresh",
            _run_refresh,
            "load, validate, publish and report",
            [tables, audit, results, loading, thresholds],
        ),
        (
            "rebuild",
            _run_rebuild,
            "write the tables without rows that break them",
            [tables, output, audit, thresholds],
        ),
    ):
        subparsers.add_parser(name, help=help_text, parents=parents).set_defaults(
            run=handler
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 on missing input or a rejected change; row and rule failures are only reported."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(build_session(), options)
    except FileNotFoundError as exc:
        print(f"fundarium: {exc.strerror}: {exc.filename}", file=sys.stderr)
        return 1
    except ChangeRejectedError as exc:
        print(f"fundarium: {exc}", file=sys.stderr)
        return 1
    return 0
