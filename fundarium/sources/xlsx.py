"""Parse one sheet of an .xlsx workbook (zipped XML) into rows of strings.

This module runs in Python workers. It imports nothing from the package, so it
can be shipped with the job and executors only need PyArrow installed.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

# IDs of the built-in date number formats, as defined by the Office Open XML standard.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
# Characters that XML cannot represent are escaped. For example, a carriage return is stored as "_x000D_".
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384

_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    OSError,
    EOFError,
    RuntimeError,
)
_CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ValueError)
_ROW_TYPES = {
    "row_no": pa.int32(),
    "headers": pa.list_(pa.string()),
    "cells": pa.list_(pa.string()),
    "error": pa.string(),
}
_ROWS_PER_BATCH = 10_000


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, name: str
) -> Iterator[Element]:
    """Yield the ``name`` elements of an XML part, clearing each after use to limit memory usage."""
    suffix = "}" + name
    for _, element in ElementTree.iterparse(archive.open(part_path)):
        if element.tag.endswith(suffix):
            yield element
            element.clear()


def _unescape(text: str | None) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text or "")


def _extract_text(string: Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    nodes = [child for child in string if _local_name(child) in ("t", "r")]
    return "".join(
        _extract_text(node) if _local_name(node) == "r" else _unescape(node.text)
        for node in nodes
    )


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that use a date format."""
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        is_date = re.search(
            "[dy]|mmm",
            _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]).lower(),
        )
        (date_format_ids.add if is_date else date_format_ids.discard)(
            int(custom_format.attrib["numFmtId"])
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _format_date_serial(serial: str, uses_1904_epoch: bool) -> str:
    """Format a date serial as yyyy-MM-dd. The 1900 date system counts the nonexistent 29 February 1900 as day 60."""
    try:
        days = float(serial) // 1
        epoch = (
            date(1904, 1, 1)
            if uses_1904_epoch
            else date(1899, 12, 31 if days < 60 else 30)
        )
        return (epoch + timedelta(days)).isoformat()
    except (OverflowError, ValueError):
        return serial


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def read_sheet(content: bytes, sheet: int | str = 0) -> dict[int, list[str | None]]:
    """Return a sheet's cell values keyed by 1-based row number. ``sheet`` is a name or a 0-based tab index."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    part_paths = {}
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        target = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        part_paths[relationship.attrib["Id"]] = part_paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = target

    tabs = workbook.findall("{*}sheets/{*}sheet")
    matching_tabs = [
        tab for index, tab in enumerate(tabs) if sheet in (index, tab.get("name"))
    ]
    relationship_ids = [
        value
        for tab in matching_tabs
        for attribute, value in tab.items()
        if attribute.endswith("}id")
    ]
    if not relationship_ids:
        raise LookupError(f"no sheet {sheet!r}")

    shared_strings = (
        list(
            map(
                _extract_text,
                _iter_elements(archive, part_paths["sharedStrings"], "si"),
            )
        )
        if "sharedStrings" in part_paths
        else []
    )
    date_styles = (
        _find_date_styles(ElementTree.fromstring(archive.read(part_paths["styles"])))
        if "styles" in part_paths
        else set()
    )
    uses_1904_epoch = any(
        options.get("date1904") in ("1", "true")
        for options in workbook.iterfind("{*}workbookPr")
    )

    def parse_cell(cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        namespace = cell.tag[:-1]
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall(f"{namespace}is")))
        raw_value = cell.findtext(f"{namespace}v")
        if not raw_value:
            return None
        if cell_type == "n":
            return (
                _format_date_serial(raw_value, uses_1904_epoch)
                if cell.get("s", "0") in date_styles
                else raw_value
            )
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        return raw_value.partition("T")[0] if cell_type == "d" else _unescape(raw_value)

    rows, row_no = {}, 0
    for row in _iter_elements(archive, part_paths[relationship_ids[0]], "row"):
        row_no, cells = int(row.get("r", row_no + 1)), []
        for cell in row.findall(f"{row.tag[:-3]}c"):
            column_no = _parse_column_number(cell.get("r", "")) or len(cells) + 1
            if not (0 < row_no <= _MAX_ROWS and 0 < column_no <= _MAX_COLUMNS):
                raise ValueError("a cell lies outside the sheet")
            cells += [None] * (column_no - len(cells))
            cells[column_no - 1] = parse_cell(cell)
        rows[row_no] = cells
    return rows


def _read_data_rows(
    content: bytes | None, sheet: int | str, header_row: int
) -> list[tuple]:
    try:
        rows = read_sheet(content or b"", sheet)
    except (*_ARCHIVE_ERRORS, *_CONTENT_ERRORS) as error:
        return [(0, [], [], f"Unreadable workbook: {error}")]
    headers = rows.get(header_row, [])
    return [
        (row_no, headers, cells, None)
        for row_no, cells in rows.items()
        if row_no > header_row
    ]


def decode_workbooks(
    batches: Iterator[pa.RecordBatch], sheet: int | str, header_row: int
) -> Iterator[pa.RecordBatch]:
    """Expand each file's ``content`` into its data rows, or into a single error row if it is unreadable."""
    for batch in batches:
        contents = enumerate(batch["content"])
        rows = (
            (index, *row)
            for index, content in contents
            for row in _read_data_rows(content.as_py(), sheet, header_row)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            file_indices, *columns = zip(*chunk, strict=True)
            decoded = batch.drop_columns(["content"]).take(list(file_indices))
            for (name, data_type), column in zip(
                _ROW_TYPES.items(), columns, strict=True
            ):
                decoded = decoded.append_column(name, pa.array(column, data_type))
            yield decoded
