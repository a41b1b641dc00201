"""Parse worksheets and cells from a workbook's XML parts."""

from __future__ import annotations

import posixpath
import re
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote
from xml.etree import ElementTree

from spotledger.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# The XLSX limits on rows (including the header) and columns per worksheet.
WORKSHEET_ROWS = 1_048_576
WORKSHEET_COLUMNS = 16_384
# The hidden defined name that stores the source file of a workbook's order.
ORDER_DEFINED_NAME = "RunSheetOrder"


class WorkbookMetadata(NamedTuple):
    """Worksheet paths by name, the active sheet, the date system and the order's source file."""

    paths: dict[str, str]
    active: str
    is_1904: bool
    source_file: str | None


def outline(archive: zipfile.ZipFile) -> WorkbookMetadata:
    """Read a workbook's metadata."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {
        rel.get("Id"): posixpath.join("xl", rel.get("Target", "")).lstrip("/")
        for rel in relationships
    }
    sheets = workbook.findall("{*}sheets/{*}sheet")
    paths = {
        sheet.get("name"): targets.get(rel_id)
        for sheet in sheets
        for key, rel_id in sheet.items()
        if key.endswith("}id")
    }
    view = workbook.find("{*}bookViews/{*}workbookView")
    encoded_source = workbook.findtext(
        f"{{*}}definedNames/{{*}}definedName[@name='{ORDER_DEFINED_NAME}']"
    )
    return WorkbookMetadata(
        paths,
        sheets[0 if view is None else int(view.get("activeTab", 0))].get("name"),
        any(
            settings.get("date1904") in ("1", "true")
            for settings in workbook.findall("{*}workbookPr")
        ),
        encoded_source and unquote(encoded_source.replace('"&"', "").strip('"')),
    )


def continuation_sheet_name(name: str, number: int) -> str:
    """Return the name of continuation sheet ``number``, or ``name`` unchanged for the first sheet (0)."""
    return f"{name[:20]} ({number + 1})" if number else name


def iter_sheet_rows(
    archive: zipfile.ZipFile, path: str
) -> Iterator[tuple[int, dict[int, ElementTree.Element]]]:
    """Stream a worksheet's rows, yielding each one-based row number and its cells by zero-based column index."""
    row_number, column_indexes = 0, {}
    for _, row in ElementTree.iterparse(archive.open(path)):
        if row.tag.endswith("}row"):
            row_number = int(row.get("r", row_number + 1))
            column = -1
            cells = {}
            for cell in row:
                if (
                    letters := cell.get("r", "").rstrip("0123456789")
                ) not in column_indexes:
                    column_indexes[letters] = column_number(letters)
                column = column_indexes[letters] if letters else column + 1
                if not (0 <= column < WORKSHEET_COLUMNS and abs(row_number) < 2**31):
                    raise ValueError(
                        f"a cell of row {row_number} lies outside the worksheet"
                    )
                cells[column] = cell
            yield row_number, cells
            row.clear()


def read_shared_strings(archive: zipfile.ZipFile) -> list[str]:
    """Read the shared string table, which cells reference by index."""
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    return [
        extract_string_item(item)
        for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    ]


def extract_string_item(item: ElementTree.Element) -> str:
    """Return a string item's text, concatenating rich text runs and skipping phonetic hints."""
    nodes = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    return "".join(
        unescape_text(node.text or "") for node in nodes if node.tag.endswith("}t")
    )


def unescape_text(text: str) -> str:
    """Decode OOXML escape sequences for UTF-16 code units, such as ``_x000D_``."""

    def decode(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return re.sub("(?:_x[0-9A-Fa-f]{4}_)+", decode, text) if "_x" in text else text


def column_number(letters: str) -> int:
    """Convert column letters to a zero-based index (A is 0)."""
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )
