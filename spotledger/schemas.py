"""The run sheet layout and the schemas of the input and output tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

RATE_TYPE = "decimal(24,10)"
# Holds a rate multiplied by a commission fraction without rounding.
FEE_AMOUNT_TYPE = "decimal(32,16)"

# Detail column names as they appear in a traffic system export. Tables use the lowercase forms.
EXPORT_COLUMNS = (
    "id_contrattirighe",
    "Textbox14",
    "duration3",
    "IMPORTO2",
    "nome2",
    "dateschedule",
    "timerange2",
    "airtimep",
    "bookingcode2",
    "rowdescription",
)
RAW_COLUMNS = tuple(name.lower() for name in EXPORT_COLUMNS)
REQUIRED_COLUMNS = (
    "id_contrattirighe",
    "timerange2",
    "dateschedule",
    "IMPORTO2",
    "nome2",
)
OPTIONAL_COLUMNS = tuple(
    name for name in EXPORT_COLUMNS if name not in REQUIRED_COLUMNS
)
# Column name substrings that identify the report's subtotal columns.
SUBTOTAL_MARKERS = ("Textbox97", "tot", "Textbox61", "Textbox53")

# The eight billing terms of an order.
TERMS_SCHEMA = {
    "sales_person": "string",
    "billing_type": "string",
    "revenue_type": "string",
    "agency_flag": "string",
    "agency_fee": "decimal(7,6)",
    "affidavit": "string",
    "estimate": "string",
    "contract": "string",
}


class SheetColumn(NamedTuple):
    """A run sheet column's header label, table column name and data type."""

    label: str
    name: str
    type: str


SHEET_LAYOUT = (
    SheetColumn("Bill Code", "bill_code", "string"),
    SheetColumn("Air Date", "air_date", "date"),
    SheetColumn("End Date", "end_date", "date"),
    SheetColumn("Day", "day_name", "string"),
    SheetColumn("Time In", "time_in", "string"),
    SheetColumn("Time Out", "time_out", "string"),
    SheetColumn("Length", "length_s", "bigint"),
    SheetColumn("Media", "media", "string"),
    SheetColumn("Program", "program", "string"),
    SheetColumn("Lang.", "lang", "string"),
    SheetColumn("Format", "spot_format", "string"),
    SheetColumn("#", "spot_no", "bigint"),
    SheetColumn("Line", "line", "bigint"),
    SheetColumn("Type", "spot_type", "string"),
    SheetColumn("Estimate", "estimate", "string"),
    SheetColumn("Gross Rate", "gross_rate", RATE_TYPE),
    SheetColumn("Make Good", "make_good", "string"),
    SheetColumn("Spot Value", "spot_value", RATE_TYPE),
    SheetColumn("Month", "bill_month", "date"),
    SheetColumn("Broker Fees", "broker_fees", FEE_AMOUNT_TYPE),
    SheetColumn("Priority", "priority", "int"),
    SheetColumn("Station Net", "station_net", FEE_AMOUNT_TYPE),
    SheetColumn("Sales Person", "sales_person", "string"),
    SheetColumn("Revenue Type", "revenue_type", "string"),
    SheetColumn("Billing Type", "billing_type", "string"),
    SheetColumn("Agency?", "agency_flag", "string"),
    SheetColumn("Affidavit?", "affidavit", "string"),
    SheetColumn("Contract", "contract", "string"),
    SheetColumn("Market", "market", "string"),
)
MONEY_COLUMNS = ("gross_rate", "spot_value", "broker_fees", "station_net")

RUN_SHEET_SCHEMA = {
    "source_file": "string",
    "row_no": "bigint",
    "sheet_row": "bigint",
} | {column.name: column.type for column in SHEET_LAYOUT}


def _to_workbook_column(column: SheetColumn) -> SheetColumn:
    if column.name == "length_s":
        return column._replace(name="spot_length", type="double")
    if column.name in ("time_in", "time_out"):
        return column._replace(type="double")
    return column._replace(type="string") if column.name in MONEY_COLUMNS else column


# Finished workbooks store times as fractions of a day, and manually edited money cells may contain arbitrary text.
WORKBOOK_LAYOUT = tuple(_to_workbook_column(column) for column in SHEET_LAYOUT)
WORKBOOK_CELLS_SCHEMA = {column.name: column.type for column in WORKBOOK_LAYOUT}


def _texts(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


TABLES = {
    "export_files": {
        "delivery_id": "bigint",
        "source_file": "string",
        "arrived_at": "timestamp",
        "file_text": "string",
    },
    "raw_spots": {
        "source_file": "string",
        "row_no": "bigint",
        "landed_at": "timestamp",
        **_texts(*RAW_COLUMNS, "textbox97", "totale"),
    },
    "order_headers": _texts(
        "source_file",
        "textbox180",
        "cod_contratto",
        "cod_contratto2",
        "textbox172",
        "textbox181",
        "textbox171",
        "textbox182",
    ),
    "batch_settings": {
        "batch_id": "bigint",
        "started_at": "timestamp",
        "batch_mode": "string",
        **TERMS_SCHEMA,
    },
    "order_terms": {
        "entry_id": "bigint",
        "source_file": "string",
        "batch_id": "bigint",
        "entered_at": "timestamp",
        **TERMS_SCHEMA,
    },
    "net_rates": {
        "source_file": "string",
        "rounded_gross": RATE_TYPE,
        "net_rate": "decimal(18,6)",
    },
    "language_overrides": {
        "source_file": "string",
        "seq": "int",
        **_texts("kind", "match_text", "lang"),
    },
    "language_labels": {
        "label_id": "bigint",
        **_texts("description", "lang"),
        "reviewed_at": "timestamp",
    },
    "sheet_rows": {"sheet_file": "string", "row_no": "bigint", **WORKBOOK_CELLS_SCHEMA},
    "language_rules": {"rule_id": "bigint", **_texts("kind", "rule_text", "lang")},
    "market_map": _texts("market_name", "market_code"),
    "option_lists": {"list_name": "string", "list_pos": "int", "list_value": "string"},
    "workbook_files": {"sheet_file": "string", "content": "binary"},
    "workbook_templates": {"template_file": "string", "content": "binary"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# Stored sheets include the extra columns needed for summaries and workbooks. Landed orders have a null delivery_id.
STORED_SHEET_SCHEMA = {
    **RUN_SHEET_SCHEMA,
    "detected_lang": "string",
    "agency_fee": TERMS_SCHEMA["agency_fee"],
    "delivery_id": "bigint",
}
# For sheets populated from a template, the formulas that produced no result for the spot.
STORED_SHEET_SCHEMA["unresolved"] = "array<struct<label string, formula string>>"

# Workbook cell formatting.
CELL_STYLE_TYPE = "struct<built_in int, number_format string, font string, fill string, border string, alignment string>"

# Common schema for historical and new sheets: the workbook columns, with money as exact decimals.
LEDGER_SCHEMA = TABLES["sheet_rows"] | {
    name: RUN_SHEET_SCHEMA[name] for name in MONEY_COLUMNS
}

_COUNTS_TYPE = "map<string,bigint>"
SUMMARY_TYPE = f"""struct<
    processing struct<processed_at timestamp, input_file string, output_name string, is_preset boolean,
                      market_copied_to_make_good boolean>,
    terms struct<{to_ddl(TERMS_SCHEMA)}>,
    totals struct<total_spots bigint, total_gross decimal(38,10), average_gross double, unique_programs bigint>,
    date_range struct<earliest date, latest date, total_days int>,
    languages struct<detected {_COUNTS_TYPE}, final {_COUNTS_TYPE}>,
    spots_by struct<market {_COUNTS_TYPE}, weekday {_COUNTS_TYPE}, media_and_program_in string>>"""

SUMMARIES_SCHEMA = {"source_file": "string", "summary": SUMMARY_TYPE}
# An order can have as many media codes and programs as spots, so their counts are stored as rows outside the summary.
SPOT_COUNTS_SCHEMA = {
    "source_file": "string",
    "dimension": "string",
    "label": "string",
    "spots": "bigint",
}

# Error details for a drop folder file that could not be read.
READ_ERROR_TYPE = "struct<is_gone boolean, reason string>"
NO_READ_ERROR = f"CAST(NULL AS {READ_ERROR_TYPE})"

OUTCOME_SCHEMA = {
    "source_file": "string",
    "batch_id": "bigint",
    "success": "boolean",
    "error_code": "string",
    "error_message": "string",
    "rows_read": "bigint",
    "rows_written": "bigint",
}
_RECORDED_OUTCOME_SCHEMA = {
    **OUTCOME_SCHEMA,
    "delivery_id": "bigint",
    "warnings": "array<string>",
    "recorded_at": "timestamp",
}
MANIFEST_SCHEMA = {
    **_RECORDED_OUTCOME_SCHEMA,
    "attempt": "int",
    "output_location": "string",
    **SUMMARIES_SCHEMA,
}
DELIVERY_LOG_SCHEMA = {
    **_RECORDED_OUTCOME_SCHEMA,
    "arrived_at": "timestamp",
    "total_gross": "decimal(38,10)",
    "attempts": "int",
}
