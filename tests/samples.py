"""Builders for small input tables. All names, orders and amounts are synthetic test data."""

from __future__ import annotations

import csv
import io
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spotledger.schemas import EXPORT_COLUMNS, SHEET_LAYOUT, TABLES
from spotledger.sinks.workbook_template import build_plain_workbook

BASE_TIME = datetime(2025, 3, 7, 12, tzinfo=UTC)
LABELS = [column.label.replace("#", "Number") for column in SHEET_LAYOUT]

_DEFAULT_RULES = {
    "title": {
        "Cant News": "C",
        "Mand Drama": "M",
        "Millionaire": "M",
        "Korean Drama": "K",
        "TV Patrol": "T",
    }
    | {
        "TV PATROL": "Kh",
        "Été (AM)": "V",
        "Hmong TV": "Hm",
        "Sunrise": "Zz",
        "SUNRISE": "Kh",
    },
    "keyword": {
        "Punjabi": "P",
        "Bengali": "SA",
        "Chinese": "M",
        "Mandarin": "M",
        "Cantonese": "C",
    },
    "word": {
        "viet": "V",
        "chinese": "M",
        "mandarin": "M",
        "cantonese": "C",
        "korean": "K",
        "punjabi": "SA",
    }
    | {"south asian": "SA", "filipino": "T", "k+pop": "K"},
    "retired": {"ROS": "J"},
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def hours_after_base(hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


def option_lists(**lists: list[str]) -> list[dict]:
    languages = ["C", "E", "Hm", "J", "K", "L", "M", "C", "P", "SA", "T", "V"]
    lists = {
        "language": languages,
        "sales_person": ["House", "Rep A"],
        "output_column": LABELS,
    } | lists
    return [
        {"list_name": name, "list_pos": position, "list_value": value}
        for name, values in lists.items()
        for position, value in enumerate(values, 1)
    ]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    types = {
        c: _ARROW_TYPES.get(t) or pa.decimal128(*map(int, re.findall(r"\d+", t)))
        for c, t in TABLES[name].items()
    }
    return pa.Table.from_pylist(rows, pa.schema(types))


def write_tables(folder: Path, **rows: list[dict]) -> Path:
    """Write each input table as a Parquet directory. Omitted rule tables get default rows; other omitted tables are empty."""
    rules = [
        (kind, text, lang)
        for kind, texts in _DEFAULT_RULES.items()
        for text, lang in texts.items()
    ]
    defaults = {
        "language_rules": [
            dict(rule_id=i, kind=k, rule_text=t, lang=lang)
            for i, (k, t, lang) in enumerate(rules)
        ],
        "market_map": [
            {"market_name": name, "market_code": code}
            for name, code in {
                "NEW YORK": "NYC",
                "New York": "NY",
                "SAN FRANCISCO": "SFO",
                "HOUSTON": "HOU",
            }.items()
        ],
        "option_lists": option_lists(),
    }
    for name in TABLES:
        append_rows(folder, name, (defaults | rows).get(name, []))
    return folder


def append_rows(folder: Path, name: str, rows: list[dict]) -> Path:
    """Append rows to a table as a new Parquet part file and return its path."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(to_arrow_table(name, rows), part_file)
    return part_file


def make_spot(source_file: str = "a.csv", row_no: int = 1, **changes) -> dict:
    return {
        "source_file": source_file,
        "row_no": row_no,
        "landed_at": BASE_TIME,
        "id_contrattirighe": "1,001.00",
        "textbox14": str(row_no),
        "duration3": "30",
        "importo2": "29.41",
        "nome2": "NEW YORK",
        "dateschedule": "3/31/2025",
        "timerange2": "06:00-09:00",
        "airtimep": "Morning",
        "bookingcode2": "A30",
        "rowdescription": "Cant News 7p",
    } | changes


def entry(source_file: str = "a.csv", entry_id: int = 1, **changes) -> dict:
    return {
        "entry_id": entry_id,
        "source_file": source_file,
        "entered_at": BASE_TIME,
        "sales_person": "Rep A",
        "billing_type": "Broadcast",
        "revenue_type": "Internal Ad Sales",
        "agency_flag": "Agency",
        "agency_fee": Decimal("0.15"),
        "affidavit": "Y",
        "estimate": "007",
        "contract": "C1",
    } | changes


def make_export_text(
    spots: list[dict],
    columns=EXPORT_COLUMNS,
    agency="Acme Media",
    client="Lakeside Inn",
    line_end="\n",
) -> str:
    buffer = io.StringIO()
    header = [agency, "ORD 77", "3/1/2025", "Spring Est 77", "1 Main St, Ste 2", client]
    details = ([row.get(name.lower()) for name in columns] for row in spots)
    csv.writer(buffer, lineterminator=line_end).writerows(
        [list("ABCDEF"), header, [], columns, *details]
    )
    return buffer.getvalue()


def make_delivery(
    delivery_id: int, source_file: str, file_text: str, hour: float = 0
) -> dict:
    return {
        "delivery_id": delivery_id,
        "source_file": source_file,
        "arrived_at": hours_after_base(hour),
        "file_text": file_text,
    }


def template(formulas: dict[int, str]) -> list[dict]:
    return [
        {
            "template_file": "house.xlsx",
            "content": build_plain_workbook(len(LABELS), formulas),
        }
    ]


def sheet_row(sheet_file: str = "processed_a.xlsx", row_no: int = 1, **changes) -> dict:
    air_date = changes.get("air_date", date(2025, 3, 7))
    return {
        "sheet_file": sheet_file,
        "row_no": row_no,
        "bill_code": "Acme Media:Lakeside Inn",
        "air_date": air_date,
        "end_date": air_date,
        "bill_month": air_date,
        "time_in": 0.25,
        "time_out": 0.375,
        "spot_length": 30 / 86400,
        "lang": "C",
        "spot_no": row_no,
        "line": 1001,
        "spot_type": "COM",
        "gross_rate": "100",
        "broker_fees": "15",
        "priority": 4,
        "sales_person": "Rep A",
        "billing_type": "Calendar",
        "agency_flag": "Agency",
        "market": "NYC",
    } | changes
