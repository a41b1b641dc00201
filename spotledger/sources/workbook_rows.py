"""Stream the run-sheet cells from a single workbook. This module runs on executors."""

from __future__ import annotations

import math
import zipfile
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple
from xml.etree.ElementTree import Element

from spotledger.sources.workbook_parts import (
    WorkbookMetadata,
    continuation_sheet_name,
    extract_string_item,
    read_shared_strings,
    iter_sheet_rows,
    unescape_text,
)
from spotledger.workspace import register_pickle_by_value

register_pickle_by_value(__name__)


class Cell(NamedTuple):
    """A cell with a ``number`` literal or ``text``. A formula's initial ``status`` is ``saved`` or ``unresolved``."""

    number: str | None = None
    text: str | None = None
    status: str | None = None
    style: int = 0

    @property
    def is_filled(self) -> bool:
        """Whether the cell has a value or a formula."""
        return bool(self.number or self.text or self.status)


class UnsavedFormula(NamedTuple):
    """A ``formula`` in ``column`` with no cached value, originally defined in ``row``, ``shift`` columns to the left."""

    column: int
    formula: str
    row: int
    shift: int


EMPTY_CELL = Cell()


class SheetReader:
    """Sequential run-sheet reader. ``resolve_columns`` maps the header cells to the column indexes to read."""

    def __init__(
        self,
        archive: zipfile.ZipFile,
        metadata: WorkbookMetadata,
        resolve_columns: Callable[[dict], list[int | None]],
    ) -> None:
        self.book = archive
        self.contents = metadata
        self.bind = resolve_columns
        self.headings: dict[int, Cell] = {}
        self.columns: list[int | None] = []
        self._texts = read_shared_strings(archive)

    def rows(self, max_sheet_rows: int) -> Iterator[dict]:
        """Yield the selected ``cells`` from row 2 to the last non-empty row, plus the inputs for unsaved formulas.

        A worksheet that reaches ``max_sheet_rows`` may be followed by a continuation sheet.
        """
        last_row_no, blank_rows, last_blank = 0, {}, None
        for sheet_index in count():
            path, shared_formulas, columns, sheet_row_no = (
                self.contents.paths[
                    continuation_sheet_name(self.contents.active, sheet_index)
                ],
                {},
                [],
                0,
            )
            for sheet_row_no, elements in iter_sheet_rows(self.book, path):
                cells, unsaved_formulas = self._read(
                    sheet_row_no, elements, shared_formulas
                )
                columns = columns or self.bind(cells if sheet_row_no == 1 else {})
                if sheet_row_no == 1 and not sheet_index:
                    self.headings, self.columns = cells, columns
                selected_cells, row_no = [
                    cells.get(column, EMPTY_CELL) for column in columns
                ], sheet_index * (max_sheet_rows - 1) + sheet_row_no - 1
                if sheet_row_no > 1 and any(cell.is_filled for cell in cells.values()):
                    if row_no <= last_row_no or sheet_row_no > max_sheet_rows:
                        raise ValueError(f"row {sheet_row_no} is out of place")
                    yield from (
                        {"cells": blank_rows.get(i) or [EMPTY_CELL] * len(columns)}
                        for i in range(last_row_no + 1, row_no)
                    )
                    yield {"cells": selected_cells} | (
                        _build_formula_inputs(
                            sheet_row_no, cells, columns, unsaved_formulas
                        )
                        if unsaved_formulas
                        else {}
                    )
                    last_row_no, blank_rows = row_no, {}
                elif 1 < sheet_row_no <= max_sheet_rows:
                    # Buffer blank rows and emit them only if a non-empty row follows. Identical consecutive rows share one list.
                    blank_rows[row_no] = last_blank = (
                        last_blank if selected_cells == last_blank else selected_cells
                    )
            if (
                sheet_row_no < max_sheet_rows
                or continuation_sheet_name(self.contents.active, sheet_index + 1)
                not in self.contents.paths
            ):
                return

    def _read(
        self, sheet_row_no: int, elements: dict[int, Element], shared_formulas: dict
    ) -> tuple[dict[int, Cell], list[UnsavedFormula]]:
        cells, unsaved_formulas = {}, []
        for column, element in elements.items():
            number = text = formula = status = None
            for child in element:
                if child.tag.endswith("}f"):
                    cell_formula = UnsavedFormula(
                        column, child.text or "", sheet_row_no, 0
                    )
                    formula = (
                        shared_formulas.setdefault(child.get("si"), cell_formula)
                        if child.get("t") == "shared"
                        else cell_formula
                    )
                elif child.tag.endswith("}is"):
                    number, text = None, extract_string_item(child)
                elif child.tag.endswith("}v") and child.text:
                    number, text = self._saved(child.text, element.get("t", "n"))
            if (
                formula
                and (status := "saved" if number or text else "unresolved") != "saved"
            ):
                unsaved_formulas.append(
                    formula._replace(column=column, shift=column - formula.column)
                )
                text = None
            style = element.get("s", "")
            cells[column] = Cell(
                number, text, status, int(style[:9]) if style.isdecimal() else 0
            )
        return cells, unsaved_formulas

    def _saved(self, value: str, cell_type: str) -> tuple[str | None, str | None]:
        if cell_type == "s":
            return None, self._texts[int(value)]
        if cell_type == "b":
            return None, "TRUE" if value == "1" else "FALSE"
        if cell_type != "n" or not math.isfinite(number := float(value)):
            return None, unescape_text(value)
        return repr(number) if "e" in value.lower() else value, None


def _build_formula_inputs(
    sheet_row_no: int,
    cells: dict[int, Cell],
    columns: list[int | None],
    unsaved_formulas: list[UnsavedFormula],
) -> dict:
    """Build a row's formula inputs, including the ``spare_cells`` outside the run sheet that formulas may reference.

    The returned ``columns`` lists the indexes of the selected cells, followed by those of the spare cells.
    """
    spare_columns = [
        column for column in cells.keys() - columns if cells[column].is_filled
    ]
    spare_cells = [cells[column] for column in spare_columns]
    return {
        "file_row": sheet_row_no,
        "unsaved": unsaved_formulas,
        "spare_cells": spare_cells,
        "columns": columns + spare_columns,
    }
