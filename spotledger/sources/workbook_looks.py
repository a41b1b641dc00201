"""Read cell styles in a normalized form that is independent of a workbook's style IDs."""

from __future__ import annotations

import zipfile
from typing import NamedTuple
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr

from spotledger.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# The built-in Office Open XML number formats by ID, for the en-US locale.
BUILT_IN_FORMATS = {
    0: "General",
    1: "0",
    2: "0.00",
    3: "#,##0",
    4: "#,##0.00",
    5: '"$"#,##0_);("$"#,##0)',
    6: '"$"#,##0_);[Red]("$"#,##0)',
    7: '"$"#,##0.00_);("$"#,##0.00)',
    8: '"$"#,##0.00_);[Red]("$"#,##0.00)',
    9: "0%",
    10: "0.00%",
    11: "0.00E+00",
    12: "# ?/?",
    13: "# ??/??",
    14: "mm-dd-yy",
    15: "d-mmm-yy",
    16: "d-mmm",
    17: "mmm-yy",
    18: "h:mm AM/PM",
    19: "h:mm:ss AM/PM",
    20: "h:mm",
    21: "h:mm:ss",
    22: "m/d/yy h:mm",
    37: "#,##0_);(#,##0)",
    38: "#,##0_);[Red](#,##0)",
    39: "#,##0.00_);(#,##0.00)",
    40: "#,##0.00_);[Red](#,##0.00)",
    41: r'_(* #,##0_);_(* \(#,##0\);_(* "-"_);_(@_)',
    42: r'_("$"* #,##0_);_("$"* \(#,##0\);_("$"* "-"_);_(@_)',
    43: r'_(* #,##0.00_);_(* \(#,##0.00\);_(* "-"??_);_(@_)',
    44: r'_("$"* #,##0.00_);_("$"* \(#,##0.00\);_("$"* "-"??_);_(@_)',
    45: "mm:ss",
    46: "[h]:mm:ss",
    47: "mmss.0",
    48: "##0.0E+0",
    49: "@",
}
# IDs for a workbook's custom number formats start at this value.
FIRST_CUSTOM_FORMAT_ID = 164


class CellStyle(NamedTuple):
    """A cell's complete formatting, mostly as XML. A ``built_in`` number format is rendered in the user's locale."""

    built_in: int | None = 0
    number_format: str = "General"
    font: str = '<font><sz val="11"/><name val="Calibri"/></font>'
    fill: str = '<fill><patternFill patternType="none"/></fill>'
    border: str = "<border/>"
    alignment: str = ""


DEFAULT_STYLE = CellStyle()
# Style components that the style sheet stores separately and that cell styles reference by index.
INDEXED_STYLE_PARTS = ("font", "fill", "border")


def read_cell_styles(archive: zipfile.ZipFile) -> list[CellStyle]:
    """Return cell styles indexed by style ID. Missing components and dangling references fall back to defaults."""
    style_sheet = ElementTree.fromstring(archive.read("xl/styles.xml"))
    custom_formats = {
        int(fmt.get("numFmtId")): fmt.get("formatCode", "")
        for fmt in style_sheet.findall("{*}numFmts/{*}numFmt")
    }
    lookups = {
        part: dict(
            enumerate(map(_to_canonical_xml, style_sheet.findall(f"{{*}}{part}s/*")))
        )
        for part in INDEXED_STYLE_PARTS
    }

    def parse_style(style: ElementTree.Element) -> CellStyle:
        format_id = int(style.get("numFmtId", 0))
        parts = (
            lookup.get(int(style.get(f"{part}Id", 0)), getattr(DEFAULT_STYLE, part))
            for part, lookup in lookups.items()
        )
        built_in = (
            None
            if format_id in custom_formats
            else format_id if 0 <= format_id < FIRST_CUSTOM_FORMAT_ID else 0
        )
        format_code = custom_formats.get(format_id) or BUILT_IN_FORMATS.get(
            built_in, DEFAULT_STYLE.number_format
        )
        return CellStyle(
            built_in,
            format_code,
            *parts,
            "".join(map(_to_canonical_xml, style.findall("{*}alignment"))),
        )

    return [parse_style(style) for style in style_sheet.findall("{*}cellXfs/{*}xf")]


def read_column_widths(
    archive: zipfile.ZipFile, path: str, columns: list[int | None]
) -> list[float | None]:
    """Return the widths set for ``columns``. Widths precede the row data, so parsing stops before the rows."""
    widths = {}
    for _, element in ElementTree.iterparse(archive.open(path), ["start"]):
        if element.tag.endswith("}sheetData"):
            break
        if element.tag.endswith("}col") and element.get("width"):
            span = range(int(element.get("min")) - 1, int(element.get("max")))
            widths |= {
                column: float(element.get("width"))
                for column in set(columns) - {None}
                if column in span
            }
    return [widths.get(column) for column in columns]


def _to_canonical_xml(element: ElementTree.Element) -> str:
    """Serialize an element in canonical form, dropping extensions and content from other namespaces."""
    namespace, _, tag = element.tag.rpartition("}")
    attributes = "".join(
        f" {name}={quoteattr(value)}"
        for name, value in sorted(element.items())
        if "}" not in name
    )
    inner_xml = "".join(
        _to_canonical_xml(child)
        for child in element
        if child.tag.startswith(namespace) and "extLst" not in child.tag
    )
    return (
        f"<{tag}{attributes}>{inner_xml}</{tag}>"
        if inner_xml
        else f"<{tag}{attributes}/>"
    )
