"""Helpers for building minimal XLSX workbooks in tests."""

import io
import zipfile
from xml.sax.saxutils import escape

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell style indexes: 0 general, 1 built-in date, 2 custom date, 3 number with a literal "days" suffix.
STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


def make_sheet_xml(*rows: list) -> str:
    """Build sheet XML with inline strings and unstyled numbers, omitting row and cell references."""

    def make_cell_xml(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in rows)


def make_workbook(
    sheets: dict[str, str] | str, shared_strings_xml: str = "", options: str = ""
) -> bytes:
    """Build an XLSX workbook from named sheet XML. Parts are numbered in reverse, so the first sheet has the highest number."""
    sheets = {"Data": sheets} if isinstance(sheets, str) else sheets
    parts = [
        (
            "styles",
            "styles.xml",
            f'<styleSheet xmlns="{MAIN_NAMESPACE}">{STYLES_XML}</styleSheet>',
        )
    ]
    parts.append(
        (
            "sharedStrings",
            "/xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN_NAMESPACE}">{shared_strings_xml}</sst>',
        )
    )
    for sheet_index, rows_xml in enumerate(sheets.values()):
        worksheet_xml = f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts.append(
            (
                "worksheet",
                f"worksheets/sheet{len(sheets) - sheet_index}.xml",
                worksheet_xml,
            )
        )
    relationships_xml = "".join(
        f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NAMESPACE}/{part_type}" Target="{path}"/>'
        for n, (part_type, path, _) in enumerate(parts)
    )
    sheet_list_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>'
        for n, name in enumerate(sheets, 2)
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">{options}<sheets>{sheet_list_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        for _, path, xml in parts:
            archive.writestr(f"xl/{path.removeprefix('/xl/')}", xml)
    return buffer.getvalue()
