"""Workbook templates used to write each order's rows.

Row 1 of a template defines the header styles. Row 2 defines each column's style and optional formula.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from urllib.parse import quote
from xml.dom import minidom
from xml.etree.ElementTree import Element
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape, quoteattr

from spotledger.errors import ConfigurationError
from spotledger.functions.cells import fill_formula_right
from spotledger.sinks.zip_entries import (
    Extent,
    CompressedText,
    framed_entry,
    packed,
    write_entry,
)
from spotledger.sources.workbook_looks import (
    FIRST_CUSTOM_FORMAT_ID,
    INDEXED_STYLE_PARTS,
    DEFAULT_STYLE,
    CellStyle,
)
from spotledger.sources.workbook_parts import (
    ORDER_DEFINED_NAME,
    continuation_sheet_name,
    outline,
    iter_sheet_rows,
)
from spotledger.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# The parts of a minimal Office Open XML workbook, excluding the style sheet and worksheet.
_BLANK_WORKBOOK = {
    "[Content_Types].xml": f"""<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">
        <Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">
        <sheets><sheet name="{{name}}" sheetId="1" r:id="rId1"/></sheets><calcPr/></workbook>""",
}


@dataclass(frozen=True)
class Template:
    """A parsed template: workbook parts, the sheet XML around the data rows, and styles and formulas by column."""

    parts: Mapping[str, bytes]
    sheet_name: str
    sheet_path: str
    before_rows: str
    after_rows: str
    styles: Mapping[int, int]
    formulas: Mapping[int, str]

    def worksheet(
        self, archive: zipfile.ZipFile, sheet_index: int, rows_extent: Extent
    ) -> AbstractContextManager:
        """Write worksheet ``sheet_index`` (zero-based). The caller writes the compressed rows in the ``with`` block."""
        head, tail = self._packed_frame
        return framed_entry(archive, self._path(sheet_index), head, rows_extent, tail)

    def finish(
        self, archive: zipfile.ZipFile, sheet_count: int, source_file: str = ""
    ) -> None:
        """Write the remaining parts, registering the worksheets and recording the order's source file."""
        parts = dict(self.parts)

        def append_child(part: str, parent_tag: str, xml: str) -> None:
            parts[part] = parts[part].replace(
                f"</{parent_tag}>".encode(), f"{xml}</{parent_tag}>".encode()
            )

        for index in range(1, sheet_count):
            name = quoteattr(continuation_sheet_name(self.sheet_name, index))
            path = self._path(index)
            rel_id = f"more{index}"
            sheet_xml = f'<sheet xmlns:r="{_RELATIONSHIPS_NS}" name={name} sheetId="{1000 + index}" r:id="{rel_id}"/>'
            rel_xml = f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/{path}"/>'
            content_type_xml = f'<Override PartName="/{path}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
            append_child("xl/workbook.xml", "sheets", sheet_xml)
            append_child("xl/_rels/workbook.xml.rels", "Relationships", rel_xml)
            append_child("[Content_Types].xml", "Types", content_type_xml)
        # String literals in formulas are limited to 255 characters, so concatenate chunks.
        encoded_source = '"&amp;"'.join(re.findall(".{1,255}", quote(source_file)))
        defined_name_xml = f'<definedName name="{ORDER_DEFINED_NAME}" hidden="1">"{encoded_source}"</definedName>'
        append_child("xl/workbook.xml", "definedNames", defined_name_xml)
        for name, part in parts.items():
            write_entry(
                archive,
                name,
                self._packed_parts[name] if part is self.parts[name] else packed(part),
            )

    @cached_property
    def _packed_frame(self) -> tuple[CompressedText, CompressedText]:
        return packed(self.before_rows.encode(), last=False), packed(
            self.after_rows.encode()
        )

    @cached_property
    def _packed_parts(self) -> dict[str, CompressedText]:
        return {name: packed(part) for name, part in self.parts.items()}

    def _path(self, sheet_index: int) -> str:
        return (
            f"xl/worksheets/continued{sheet_index}.xml"
            if sheet_index
            else self.sheet_path
        )


def build_plain_workbook(
    column_count: int, formulas: Mapping[int, str], sheet_name: str = "Run Sheet"
) -> bytes:
    """Build a template with bold headers and the given row 2 formulas, for stations without a custom template."""
    bold_style = DEFAULT_STYLE._replace(
        font=DEFAULT_STYLE.font.replace("<font>", "<font><b/>")
    )
    return build_styled_workbook(
        sheet_name,
        [DEFAULT_STYLE, bold_style],
        [1] * column_count,
        [16] * column_count,
        formulas,
    )


def build_styled_workbook(
    sheet_name: str,
    styles: Sequence[CellStyle],
    header_style_ids: Sequence[int],
    widths: Sequence[float | None],
    formulas: Mapping[int, str],
) -> bytes:
    """Build a template from ``styles``, with a header style ID and an optional width and formula for each column."""
    cols_xml = "".join(
        f'<col min="{i}" max="{i}" width="{w}" customWidth="1"/>'
        for i, w in enumerate(widths, 1)
        if w
    )
    header_cells = "".join(f'<c s="{style_id}"/>' for style_id in header_style_ids)
    formula_cells = "".join(
        f"<c><f>{escape(formulas[i])}</f></c>" if i in formulas else "<c/>"
        for i in range(len(header_style_ids))
    )
    custom_parts = {
        "xl/workbook.xml": _BLANK_WORKBOOK["xl/workbook.xml"].format(name=sheet_name),
        "xl/styles.xml": _build_style_sheet(styles),
        "xl/worksheets/sheet1.xml": f"""<worksheet {_MAIN_XMLNS}>{cols_xml and f"<cols>{cols_xml}</cols>"}
            <sheetData><row>{header_cells}</row><row>{formula_cells}</row></sheetData></worksheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, part in (_BLANK_WORKBOOK | custom_parts).items():
            archive.writestr(path, part)
    return buffer.getvalue()


def load_template(
    content: bytes, number_formats: Mapping[int, str], labels: Sequence[str] = ()
) -> Template:
    """Parse a template, using ``labels`` as headers. Apply ``number_formats`` while preserving other column styling."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: archive.read(name)
            for name in archive.namelist()
            if name != "xl/calcChain.xml"
        }
        metadata = outline(archive)
        sheet_path = metadata.paths[metadata.active]
        sheet_xml = re.sub("<dimension [^>]*>", "", parts.pop(sheet_path).decode())
        prefix, suffix = re.split(
            r"(?s)<sheetData\s*/>|<sheetData>.*</sheetData>", sheet_xml
        )
        rows = dict(
            takewhile(lambda row: row[0] <= 2, iter_sheet_rows(archive, sheet_path))
        )
        header_style_ids, style_ids = (
            {i: int(cell.get("s", 0)) for i, cell in rows.get(n, {}).items()}
            for n in (1, 2)
        )
        parts["xl/styles.xml"], formatted_style_ids = _add_number_formats(
            parts["xl/styles.xml"], style_ids, number_formats
        )
    except (
        zipfile.BadZipFile,
        zlib.error,
        EOFError,
        SyntaxError,
        ExpatError,
        LookupError,
        ValueError,
    ) as error:
        raise ConfigurationError(
            f"The template isn't a usable workbook: {error}"
        ) from error

    # The template's calculation chain doesn't match the new rows, so drop it and force a recalculation on load.
    for name in ("[Content_Types].xml", "xl/_rels/workbook.xml.rels"):
        parts[name] = re.sub(rb"<[^<>]*calcChain[^<>]*/>", b"", parts[name])
    parts["xl/workbook.xml"] = _prepare_workbook_xml(
        parts["xl/workbook.xml"].decode()
    ).encode()

    header_cells = "".join(
        f'<c s="{header_style_ids.get(i, 0)}" t="inlineStr"><is><t>{escape(label)}</t></is></c>'
        for i, label in enumerate(labels)
    )
    return Template(
        parts=parts,
        sheet_name=metadata.active,
        sheet_path=sheet_path,
        before_rows=f"{prefix}<sheetData><row>{header_cells}</row>",
        after_rows=f"</sheetData>{suffix}",
        styles=style_ids | formatted_style_ids,
        formulas=_extract_row_formulas(rows.get(2, {})),
    )


def _extract_row_formulas(cells: Mapping[int, Element]) -> dict[int, str]:
    """Return a row's formulas by column index, expanding shared formulas."""
    formulas, shared_formulas = {}, {}
    for column, cell in cells.items():
        for element in cell.findall("{*}f"):
            entry = (column, element.text)
            origin, text = (
                shared_formulas.setdefault(element.get("si"), entry)
                if element.get("t") == "shared"
                else entry
            )
            formulas |= (
                {column: fill_formula_right(text, column - origin)} if text else {}
            )
    return formulas


def _build_style_sheet(styles: Sequence[CellStyle]) -> str:
    def assign_ids(values: Iterable[str], start: int = 0) -> dict[str, int]:
        return {
            value: index for index, value in enumerate(dict.fromkeys(values), start)
        }

    # Spreadsheet applications reserve the first two fills.
    all_styles = [
        DEFAULT_STYLE,
        DEFAULT_STYLE._replace(fill=DEFAULT_STYLE.fill.replace("none", "gray125")),
        *styles,
    ]
    part_ids = {
        part: assign_ids(getattr(style, part) for style in all_styles)
        for part in INDEXED_STYLE_PARTS
    }
    format_ids = assign_ids(
        (style.number_format for style in styles if style.built_in is None),
        FIRST_CUSTOM_FORMAT_ID,
    )

    def render_style(style: CellStyle) -> str:
        format_id = (
            format_ids[style.number_format]
            if style.built_in is None
            else style.built_in
        )
        attrs = "".join(
            f' {part}Id="{part_ids[part][getattr(style, part)]}" apply{part.title()}="1"'
            for part in part_ids
        )
        return f'<xf xfId="0" numFmtId="{format_id}"{attrs} applyNumberFormat="1" applyAlignment="1">{style.alignment}</xf>'

    sections = {
        "numFmts": [
            f'<numFmt numFmtId="{i}" formatCode={quoteattr(code)}/>'
            for code, i in format_ids.items()
        ]
    }
    sections |= {f"{part}s": list(ids_by_xml) for part, ids_by_xml in part_ids.items()}
    sections |= {
        "cellStyleXfs": ["<xf/>"],
        "cellXfs": [render_style(style) for style in styles],
    }
    content = "".join(
        f'<{tag} count="{len(items)}">{"".join(items)}</{tag}>'
        for tag, items in sections.items()
        if items
    )
    return f"<styleSheet {_MAIN_XMLNS}>{content}</styleSheet>"


def _prepare_workbook_xml(xml: str) -> str:
    """Force recalculation and the 1900 date system, drop the order's defined name, and add ``definedNames`` if absent."""
    xml = re.sub(r"<calcPr[^>]*/>", '<calcPr fullCalcOnLoad="1"/>', xml)
    xml = re.sub(
        rf' date1904="\w+"|<definedNames\s*/>|<definedName name="{ORDER_DEFINED_NAME}".*?</definedName>',
        "",
        xml,
    )
    if "</definedNames>" in xml:
        return xml
    return re.sub(
        r"(?s).*</(?:sheets|externalReferences)>",
        r"\g<0><definedNames></definedNames>",
        xml,
        count=1,
    )


def _add_number_formats(
    xml: bytes, style_ids: Mapping[int, int], formats: Mapping[int, str]
) -> tuple[bytes, dict[int, int]]:
    """Clone each column's style with its number format. Return the updated style sheet and new style IDs by column."""
    document = minidom.parseString(xml)
    root = document.documentElement
    num_fmts_nodes = root.getElementsByTagName("numFmts")
    num_fmts = (
        num_fmts_nodes[0]
        if num_fmts_nodes
        else root.insertBefore(document.createElement("numFmts"), root.firstChild)
    )
    cell_styles = root.getElementsByTagName("cellXfs")[0]
    existing_styles = cell_styles.getElementsByTagName("xf")
    used_ids = (
        int(num_fmt.getAttribute("numFmtId"))
        for num_fmt in num_fmts.getElementsByTagName("numFmt")
    )
    last_id = max([FIRST_CUSTOM_FORMAT_ID - 1, *used_ids])

    for format_id, (column, format_code) in enumerate(formats.items(), last_id + 1):
        num_fmt = num_fmts.appendChild(document.createElement("numFmt"))
        num_fmt.setAttribute("numFmtId", str(format_id))
        num_fmt.setAttribute("formatCode", format_code)
        style = cell_styles.appendChild(
            existing_styles[style_ids.get(column, 0)].cloneNode(deep=True)
        )
        style.setAttribute("numFmtId", str(format_id))
        style.setAttribute("applyNumberFormat", "1")
    num_fmts.setAttribute("count", str(len(num_fmts.getElementsByTagName("numFmt"))))
    cell_styles.setAttribute("count", str(len(existing_styles) + len(formats)))
    return document.toxml("utf-8"), {
        column: style_id
        for style_id, column in enumerate(formats, len(existing_styles))
    }
