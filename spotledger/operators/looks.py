"""Merge the file-local style IDs of multiple workbooks into one shared style index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.errors import ConfigurationError
from spotledger.operators import pages
from spotledger.operators.frames import extend, total
from spotledger.schemas import CELL_STYLE_TYPE
from spotledger.sources.workbook_looks import DEFAULT_STYLE, CellStyle

# Maximum number of cell styles that spreadsheet applications allow in one workbook.
MAX_LOOKS = 65_490


def collect_distinct_styles(files: DataFrame) -> list[CellStyle]:
    """Collect the styles in the ``looks`` column, deduplicated by value, with the default style first."""
    style_rows = (
        files.selectExpr("inline(map_values(looks))")
        .distinct()
        .orderBy(*CellStyle._fields)
        .take(MAX_LOOKS + 1)
    )
    styles = list(dict.fromkeys([DEFAULT_STYLE, *map(CellStyle._make, style_rows)]))
    if len(styles) > MAX_LOOKS:
        raise ConfigurationError(
            f"The files use more than the {MAX_LOOKS:,} cell styles that one workbook can hold."
        )
    return styles


def build_style_lookup(spark: SparkSession, looks: list[CellStyle]) -> DataFrame:
    """Map each ``look`` to its list index, ``style``. The table is broadcast because ``MAX_LOOKS`` bounds its size."""
    return spark.createDataFrame(
        list(enumerate(map(tuple, looks))), f"style int, look {CELL_STYLE_TYPE}"
    ).hint("broadcast")


def remap_style_ids(
    df: DataFrame, files: DataFrame, looks: list[CellStyle]
) -> DataFrame:
    """Replace each cell's file-local ``style`` ID with the index of that style in ``looks``."""
    file_styles_df = files.selectExpr(
        "sheet_file", "rows_read", "explode(looks) AS (own, look)"
    )
    file_styles_df = file_styles_df.join(
        build_style_lookup(df.sparkSession, looks), "look"
    )
    style_maps_df = total(
        file_styles_df,
        ["sheet_file", "rows_read"],
        styles="map_from_entries(collect_list(struct(own, style)))",
    )
    per_page_df = extend(
        style_maps_df,
        page=f"explode(sequence(0, shiftright(rows_read, {pages.PAGE_BITS})))",
    )
    remapped_cells = "transform(cells, cell -> (cell.number, cell.text, cell.status, styles[cell.style] AS style))"
    return extend(
        pages.join_pages(pages.with_page(df), per_page_df, file="sheet_file"),
        cells=remapped_cells,
    ).select(df.columns)


def with_style_attributes(df: DataFrame) -> DataFrame:
    """Replace ``look`` with columns for its number format, font, fill, borders and alignment."""

    def attribute_expr(element: str, path: str, default: str = "NULL") -> str:
        return f"coalesce(nullif(xpath_string(nullif(look.{element}, ''), '{element}/{path}'), ''), {default})"

    border_styles = (
        attribute_expr("border", f"{side}/@style", "'none'")
        for side in ("left", "right", "top", "bottom")
    )
    fill_color = attribute_expr(
        "fill", 'patternFill[@patternType="solid"]/fgColor/@rgb'
    )
    return extend(
        df,
        number_format="look.number_format",
        font_name=attribute_expr("font", "name/@val"),
        font_size=f"try_cast({attribute_expr('font', 'sz/@val')} AS decimal(5,2))",
        bold="""xpath_boolean(look.font, 'font/b[not(@val="0" or @val="false")]')""",
        fill_color=f"coalesce(upper(lpad({fill_color}, 8, '0')), '')",
        borders=f"concat_ws(',', {', '.join(border_styles)})",
        alignment=attribute_expr("alignment", "@horizontal", "'general'"),
    ).drop("look")
