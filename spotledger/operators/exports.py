"""Parse delivered export files into raw spot rows.

An export contains two CSV tables. Line 1 names the header fields, line 2 holds their values and line 3 is filler. The
detail column names follow, then one record per spot. Columns are resolved by name, separately for each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spotledger.functions import csv_text
from spotledger.functions.billing import resolve_client_name, normalize_party_name
from spotledger.functions.text import literal, to_sql_literals, join_matching_names
from spotledger.operators.frames import extend, top_n_per_group
from spotledger.schemas import (
    EXPORT_COLUMNS,
    OPTIONAL_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    SUBTOTAL_MARKERS,
)

# Field values that are parsed as null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

RECORDS_PER_BLOCK = 1024
# Maximum number of tasks that one file's blocks are distributed across.
TASKS_PER_FILE = 64

ARRIVAL_ORDER = ["arrived_at", "delivery_id"]
NEWEST_FIRST = [f"{key} DESC" for key in ARRIVAL_ORDER]


def filter_export_deliveries(files: DataFrame) -> DataFrame:
    """Return the deliveries that are exports: ``*.csv`` files at the top level of the drop folder."""
    return files.filter(
        "endswith(source_file, '.csv') AND NOT contains(source_file, '/')"
    )


def find_superseded_deliveries(
    files: DataFrame, order: list[str] = NEWEST_FIRST
) -> DataFrame:
    """Return the ``delivery_id`` of every export except the first per file name in ``order`` (by default, the latest)."""
    deliveries = filter_export_deliveries(files)
    return deliveries.select("delivery_id").join(
        get_first_delivery_per_file(deliveries, order), "delivery_id", "left_anti"
    )


def get_first_delivery_per_file(deliveries: DataFrame, order: list[str]) -> DataFrame:
    """Return the first ``delivery_id`` per file name. Only metadata is shuffled, so redeliveries can't bloat a task."""
    return top_n_per_group(
        deliveries.select("source_file", *ARRIVAL_ORDER), ["source_file"], order
    ).select("delivery_id")


def parse_export_headers(deliveries: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``header_width``, ``agency``, ``client``, ``column_names`` and the ``detail`` text.

    An unreadable file has a null ``file_text`` and gets null ``column_names``.
    """
    passthrough_cols = [name for name in deliveries.columns if name != "file_text"]
    parts = extend(deliveries, _lines=r"split(file_text, '\n', 4)").selectExpr(
        *passthrough_cols,
        r"trim(BOTH '\uFEFF\r' FROM _lines[0]) AS _titles",
        "get(_lines, 1) AS _values",
        "IF(_lines IS NULL, NULL, coalesce(get(_lines, 3), '')) AS detail",
    )
    parts = extend(
        parts,
        _values=csv_text.fields("_values"),
        _names=csv_text.extract_first_record("detail"),
    )
    return parts.selectExpr(
        *passthrough_cols,
        f"IF(_titles = '', 0, size({csv_text.fields('_titles')})) AS header_width",
        f"{normalize_party_name('get(_values, 0)')} AS agency",
        f"{resolve_client_name('get(_values, 5)', 'get(_values, 3)')} AS client",
        f"IF(_names = '', array(), {csv_text.fields('_names')}) AS column_names",
        "detail",
    )


def check_layouts(exports: DataFrame) -> DataFrame:
    """Add ``column_count`` and the lists of missing, dropped and unknown columns."""

    def list_missing(names: tuple[str, ...]) -> str:
        return join_matching_names(
            {
                name: f"array_contains(column_names, {literal(name)}) IS NOT TRUE"
                for name in names
            }
        )

    def list_matching(condition: str) -> str:
        return f"concat_ws(',', filter(column_names, name -> {condition}))"

    is_subtotal = " OR ".join(
        f"contains(name, {literal(marker)})" for marker in SUBTOTAL_MARKERS
    )
    return extend(
        exports,
        column_count="array_size(column_names)",
        missing_columns=list_missing(REQUIRED_COLUMNS),
        missing_optional=list_missing(OPTIONAL_COLUMNS),
        dropped_columns=list_matching(is_subtotal),
        unknown_columns=list_matching(
            f"NOT ({is_subtotal} OR name IN ({to_sql_literals(EXPORT_COLUMNS)}))"
        ),
    )


def explode_records(exports: DataFrame, unwanted: DataFrame | None = None) -> DataFrame:
    """Explode ``detail`` into one row per record, with its ``row_no`` and ``fields``.

    Every text, even an empty one, yields a row 0 for its column names. Detail records are numbered from 1, offset by
    ``rows_before`` for a file section. Sections are small and are parsed without a shuffle. For a whole file, one task
    finds the record boundaries and the records are repartitioned in blocks. The ``unwanted`` deliveries are anti-joined
    using that same shuffle, so a whole file is never shuffled as a single row.
    """
    records = exports.selectExpr(
        "* EXCEPT (detail)",
        f"coalesce({csv_text.records('detail')}, array()) AS _records",
    )
    if "rows_before" in records.columns:
        blocks = records.withColumnRenamed("_records", "_lines")
        row_no = "IF(_line > 0, rows_before + _line, 0)"
    else:
        blocks = _distribute_blocks(records, unwanted)
        row_no = "rows_before + coalesce(_line, 0)"
    return blocks.selectExpr(
        "*", "posexplode_outer(_lines) AS (_line, _record)"
    ).selectExpr(
        "* EXCEPT (rows_before, _lines, _line, _record)",
        f"{row_no} AS row_no",
        f"{csv_text.fields('_record')} AS fields",
    )


def parse_raw_records(
    exports: DataFrame, unwanted: DataFrame | None = None
) -> DataFrame:
    """Parse the rows of ``explode_records`` into the ten raw columns. Duplicate column names use the first occurrence."""
    indices = ", ".join(
        f"CAST(array_position(column_names, {literal(name)}) AS int) - 1"
        for name in EXPORT_COLUMNS
    )
    records = explode_records(
        extend(exports, _places=f"array({indices})").drop("column_names"), unwanted
    )
    parsed = extend(
        records,
        **{name: f"get(fields, _places[{i}])" for i, name in enumerate(RAW_COLUMNS)},
    )
    null_exprs = {
        name: f"IF({name} IN ({to_sql_literals(NULL_TOKENS)}), NULL, {name})"
        for name in RAW_COLUMNS
    }
    return extend(parsed, **null_exprs).drop("fields", "_places")


def _distribute_blocks(files: DataFrame, unwanted: DataFrame | None) -> DataFrame:
    block_size = RECORDS_PER_BLOCK
    starts = f"sequence(1, greatest(1, size(_records)), {block_size})"
    blocks = files.selectExpr(
        "* EXCEPT (_records)",
        f"posexplode(transform({starts}, i -> slice(_records, i, {block_size}))) AS (_block, _lines)",
    )
    blocks = extend(blocks, _task=f"_block % {TASKS_PER_FILE}")
    partition_keys = ["delivery_id", "_task"]
    blocks = blocks.repartition(*partition_keys)
    if unwanted is not None:
        unwanted = extend(
            unwanted.select("delivery_id"),
            _task=f"explode(sequence(0, {TASKS_PER_FILE - 1}))",
        )
        blocks = blocks.join(unwanted.hint("shuffle_hash"), partition_keys, "left_anti")
    return extend(blocks, rows_before=f"bigint(_block) * {block_size}").drop(
        "_block", "_task"
    )
