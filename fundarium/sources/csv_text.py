"""Distributed CSV parsing that preserves per-file headers and record numbers.

Spark's CSV reader applies one header to all files, does not track record numbers, and reads a
multiline file in a single task. This module splits each file into *blocks* of several thousand
``records``. Each block carries the file's ``headers`` and its first record number, ``first_no``, so
blocks can be parsed independently. A file with no records produces a single block with an ``error``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundarium.functions.sheets import NULL_TOKENS, replace_null_tokens
from fundarium.operators.joins import union_all
from fundarium.operators.partitioning import repartition_scan
from fundarium.sources.scratch import Scratch

NO_RECORDS_ERROR = "Unreadable CSV file: no records"

# A quote is special only at the start of a field. All quantifiers are possessive, which keeps matching
# linear in time and constant in stack depth regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'"({_QUOTED_CONTENT_PATTERN})"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BALANCED_QUOTES_PATTERN = (
    rf'\A(?:[^"]++|(?<=[^,\r\n])"|"{_QUOTED_CONTENT_PATTERN}")*+\z'
)

# Prime, so that multiline records with a fixed line count cannot span every block boundary.
_BLOCK_LINES = 10_007


def _split_records(text: Column) -> Column:
    lines = F.array_remove(F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n"), "")
    return F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    ).otherwise(lines)


def _split_fields(record: Column) -> Column:
    def unquote(value: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(value, rf"\A{_QUOTED_FIELD_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(value.startswith('"'), unquoted).otherwise(value)

    values = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(values, unquote)).otherwise(
        F.split(record, ",")
    )


def build_blocks_from_contents(files: DataFrame) -> DataFrame:
    """Split each file's binary ``content`` column into blocks and repartition them across all cores."""
    passthrough_cols = files.drop("content").columns
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), r"\A\x{FEFF}", ""
    )
    records_df = files.select(
        *passthrough_cols, _split_records(F.coalesce(text, F.lit(""))).alias("records")
    )

    def build_block(start: Column) -> Column:
        return F.struct(
            start.alias("first_no"),
            F.slice("records", start, _BLOCK_LINES).alias("records"),
        )

    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size("records"), F.lit(1)), F.lit(_BLOCK_LINES)
    )
    blocks_df = records_df.select(
        *passthrough_cols,
        _split_fields(F.get("records", 0)).alias("headers"),
        F.when(F.size("records") == 0, NO_RECORDS_ERROR).alias("error"),
        F.transform(block_starts, build_block).alias("blocks"),
    )
    return repartition_scan(
        blocks_df.select(
            *passthrough_cols, "headers", "error", F.inline_outer("blocks")
        ),
        always=True,
    )


def _merge_into_chunks(
    fragments_df: DataFrame, key: Sequence[str], chunk_id: Column | str
) -> DataFrame:
    """Concatenate the ``text`` of consecutive lines or chunks in ``place`` order.

    Each resulting chunk also gets its record count, first record and quote state flags.
    """
    text = F.col("text")
    merged_df = fragments_df.groupBy(*key, chunk_id).agg(
        F.min("place").alias("place"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("place", text)))["text"], "\n"
        ).alias("text"),
    )
    return merged_df.withColumn("records", _split_records(text)).select(
        *key,
        "place",
        text,
        F.size("records").alias("size"),
        F.get("records", 0).alias("first_record"),
        (text.contains('"') & ~text.rlike(_BALANCED_QUOTES_PATTERN)).alias(
            "opens_quote"
        ),
        (
            ~text.contains('"')
            | ~F.concat(F.lit('"'), text).rlike(_BALANCED_QUOTES_PATTERN)
        ).alias("stays_open"),
    )


def _group_linked_chunks(chunks_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find adjacent chunks spanned by a multiline quoted field and assign each group a ``run`` id.

    Each chunk either resets the quote state to open or closed, preserves the incoming state, or toggles it.
    """
    file_window = Window.partitionBy(*key).orderBy("place")
    opens_quote = F.col("opens_quote")
    stays_open = F.col("stays_open")
    df = chunks_df.withColumn(
        "reversals", F.count_if(opens_quote & ~stays_open).over(file_window)
    )
    last_reset = F.last(
        F.when(opens_quote == stays_open, opens_quote.cast("int") + F.col("reversals")),
        ignorenulls=True,
    ).over(file_window)
    df = df.withColumn(
        "open_after", (F.coalesce(last_reset, F.lit(0)) + F.col("reversals")) % 2 == 1
    )
    df = df.withColumn("open_before", F.lag("open_after", 1, False).over(file_window))
    df = df.withColumn("run", F.count_if(~F.col("open_before")).over(file_window))
    return df.filter("open_before OR open_after").select(*key, "place", "run")


def build_blocks_from_lines(
    lines_df: DataFrame, key: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Build blocks from lines read in parallel, which supports files of any size.

    Each line has its file's ``key``, its ``text``, and a ``place`` struct holding the input split
    offset and a consecutive line id. Files with no records produce no blocks.
    """
    chunk_id = F.struct(
        F.col("place.split"), F.expr(f"place.line div {_BLOCK_LINES}")
    ).alias("chunk")
    chunks_df = scratch.keep(_merge_into_chunks(lines_df, key, chunk_id))
    if not chunks_df.filter("opens_quote").isEmpty():
        runs_df = scratch.keep(_group_linked_chunks(chunks_df, key))
        join_keys = [*key, "place"]
        merged_df = scratch.keep(
            _merge_into_chunks(chunks_df.join(runs_df, join_keys), key, "run")
        )
        chunks_df = union_all(
            [chunks_df.join(runs_df, join_keys, "left_anti"), merged_df]
        )

    non_empty_df = chunks_df.filter("size > 0")
    file_window = Window.partitionBy(*key).orderBy("place")
    block_starts_df = non_empty_df.select(
        *key,
        "place",
        (F.sum("size").over(file_window) - F.col("size") + 1)
        .cast("int")
        .alias("first_no"),
        _split_fields(F.first("first_record").over(file_window)).alias("headers"),
    )
    blocks_df = non_empty_df.join(scratch.keep(block_starts_df), [*key, "place"])
    return blocks_df.select(
        *key, "headers", "first_no", _split_records(F.col("text")).alias("records")
    )


def parse_csv_blocks(
    blocks_df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Explode blocks into rows with ``row_no`` and ``cells``, skipping the header (row 1). Errors become row 0."""
    passthrough_cols = blocks_df.drop("first_no", "records").columns
    df = blocks_df.select(
        *passthrough_cols,
        "first_no",
        F.posexplode_outer("records").alias("offset", "record"),
    )
    df = df.withColumn(
        "row_no", F.coalesce(F.col("first_no") + F.col("offset"), F.lit(0))
    ).filter("row_no <> 1")
    cells = _split_fields(F.col("record"))
    return df.select(
        *passthrough_cols,
        "row_no",
        (replace_null_tokens(cells, null_tokens) if null_tokens else cells).alias(
            "cells"
        ),
    )
