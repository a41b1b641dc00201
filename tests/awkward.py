"""Small, seeded test tables in which nearly every value is an edge case and half the rows are skewed to one order.

All of the data is synthetic, including the malformed files and garbled text.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from spotledger.schemas import EXPORT_COLUMNS
from tests.samples import (
    make_delivery,
    entry,
    make_export_text,
    hours_after_base,
    sheet_row,
    make_spot,
    template,
)

SKEWED_FILE = "hot 50%25+été.csv"
ORDER_FILES = [f"order {number}.csv" for number in range(12)] + [
    "no suffix",
    "old/nested.csv",
]

DESCRIPTIONS = [
    None,
    "",
    " ",
    "ROS",
    "ros",
    "Cant News 7p",
    "CANT NEWS",
    "Mandarin/Cantonese",
    "viet_30",
]
DESCRIPTIONS += [
    "Soviet viet",
    "TV Patrol Korean",
    "ÉTÉ (am)\nlate",
    "Punjabi Hour",
    "south\xa0asian",
    "100% k+pop",
]
DESCRIPTIONS += [
    "kkpop",
    "Sunrise",
    'say "Chinese", twice',
    "éviet",
    "x" * 300 + " Filipino",
    "Harbor Cooking Show",
]
DESCRIPTIONS += ["Bengali music"]
PATTERNS = [
    None,
    " ",
    "s",
    "NEWS",
    " cant ",
    "été (",
    "%",
    "_",
    ".",
    "x" * 40 + " f",
    "cooking show",
    "ros",
]
RAW_VALUES = {
    "id_contrattirighe": [
        "1,001.00",
        "1001",
        "7",
        "7",
        " 8",
        "x",
        "2.7",
        "-3",
        "1e3",
        ".5",
        "100000000000000",
        None,
    ],
    "textbox14": ["1", "2", "", "#3", "٣", None],
    "duration3": [
        "30",
        "29.97",
        "22.5",
        "37.5",
        "14.9",
        "-5.5",
        ":30",
        "1.2e2",
        "3600",
        "30d",
        "NaN",
        None,
    ],
    "importo2": [
        "29.41",
        "$29.410",
        "29.41",
        "0",
        "$1,250.00",
        "-$5.005",
        "1 200",
        "(5.00)",
        "5.",
        "1e-3",
        None,
    ]
    + ["0.00000000005", "Textbox29", "textbox"],
    "nome2": [
        "NEW YORK",
        "NEW YORK",
        "NYC",
        " new york\xa0",
        "HOUSTON",
        "Dallas",
        "",
        None,
    ],
    "dateschedule": [
        "3/30/2025",
        "03/31/2025",
        "12/30/24",
        "2024-02-29",
        "2/29/2025",
        "1/5/2025",
        "2025-3-7",
        "TBD",
    ]
    + ["Unplaced", "UNPLACED", "Unplaced ", None],
    "timerange2": [
        "06:00-09:00",
        "6:5-23:59:59",
        "7:00 PM\xa0- 12:00  am",
        "23:00-24:00",
        "7:30PM",
        "1:00-2:00-3:00",
    ]
    + ["-6:00", "0:30 AM-13:00 PM", None],
    "airtimep": ["Morning", "morning", "Prime, Late", "N/A", None],
    "bookingcode2": ["A30", "B15", "Ä", "", None],
    "rowdescription": DESCRIPTIONS,
}
VALID_TERMS = {
    "sales_person": ["House", "Rep A"],
    "billing_type": ["Calendar", "Broadcast"],
    "agency_flag": ["Agency", "Agency", "Agency", "Non-Agency", "Trade"],
    "agency_fee": [Decimal("0.15"), Decimal("0.15"), Decimal("0.072501"), Decimal(0)],
    "affidavit": ["Y", "Y", "N"],
    "estimate": [None, " 007\xa0", ""],
    "contract": ["C1", " C1 ", "C2"],
}
INVALID_TERMS = [
    {"sales_person": "house"},
    {"billing_type": None},
    {"agency_fee": None},
    {"agency_fee": Decimal(1)},
]
INVALID_TERMS += [
    {"contract": "\t"},
    {"contract": None},
    {"revenue_type": "?", "agency_flag": None, "affidavit": "y"},
]
NAMES = [
    None,
    "",
    " \xa0",
    "Lakeside Inn",
    "LAKESIDE INN.",
    "Lakesde Inn",
    "Lakesde In",
    "Lakésde In",
    "Lakeside Inns",
]
NAMES += [
    "Lakeside Inns 2",
    "Real Estate",
    'A, B & "C"',
    "Short A",
    "Short B",
    "***",
    "---",
]
CELL_VALUES = {
    "bill_code": [f"Agency:Client {number}" for number in range(14)]
    + ["Hot:Client"] * 8
    + ["", None],
    "time_in": [0.25, 0.25, 0.99, 0.0, 1.25, -0.1, float("nan"), None],
    "time_out": [0.375, 0.25, 0.02, 1.0, 1e4, float("inf"), None],
    "spot_length": [30 / 86400] * 8 + [0.5 / 86400, -1.5 / 86400, None],
    "lang": ["C", "C", "C", "M", "c", None],
    "gross_rate": ["100"] * 8
    + [
        "$1,250.00\xa0",
        "1 200",
        "29.41176470588",
        "19.99",
        "500",
        "-5",
        "-",
        "#REF!",
        None,
    ],
    "broker_fees": ["15", "0", "N/A", "(5.00)", "1e2", "", None],
    "sales_person": ["House", "Rep A", None],
    "billing_type": ["Calendar", "Broadcast", None],
    "agency_flag": ["Agency", "Trade", None],
    "priority": [4, 4, 4, 1, None],
    "market": ["NYC"] * 5 + ["nyc", "", None],
}


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate shuffled rows for each input table that grows over time, keyed by table name."""
    rng = random.Random(seed)

    def sample_fields(choices_by_field: dict) -> dict:
        return {name: rng.choice(choices) for name, choices in choices_by_field.items()}

    def sample_order_file() -> str:
        return SKEWED_FILE if rng.random() < 0.5 else rng.choice(ORDER_FILES)

    def sample_timestamp():
        return hours_after_base(
            rng.choice([0, 0, 0.5, 1.5, 2.500001, 3, 11.9, 12, 48, 48.000001, 200])
        )

    def sample_terms() -> dict:
        return sample_fields(VALID_TERMS) | (
            rng.choice(INVALID_TERMS) if rng.random() < 0.2 else {}
        )

    raw_spots = [
        make_spot(
            sample_order_file(),
            row_no,
            landed_at=sample_timestamp(),
            **sample_fields(RAW_VALUES),
        )
        for row_no in rng.sample(range(-40, 900), 600)
    ]
    raw_spots += [
        make_spot("only blanks.csv", 2**62, **dict.fromkeys(RAW_VALUES)),
        make_spot("no terms.csv"),
        make_spot(SKEWED_FILE, 2**62),
    ]
    batch_ids = [None, *range(7)]
    entries = [
        entry(
            sample_order_file(),
            i,
            entered_at=sample_timestamp(),
            batch_id=rng.choice(batch_ids),
            **sample_terms(),
        )
        for i in range(70)
    ]
    entries += [
        entry(SKEWED_FILE, 70, entered_at=hours_after_base(300)),
        entry("never came.csv", 71),
    ]
    modes = ["preset", "shared", "mixed", "own", None, "Preset", "shared"]
    overrides = [
        {
            "source_file": sample_order_file(),
            "seq": seq,
            "kind": kind,
            "match_text": rng.choice(match_texts),
            "lang": rng.choice(lang_codes),
        }
        for lang_codes in [["hm", " V ", "k", "C", "E", "zz", None]]
        for seq in range(60)
        for kind, match_texts in [
            rng.choice(
                [("exact", DESCRIPTIONS), ("pattern", PATTERNS), ("other", ["ROS"])]
            )
        ]
    ]
    rates = [
        {
            "source_file": name,
            "rounded_gross": Decimal(gross),
            "net_rate": net and Decimal(net),
        }
        for name in [SKEWED_FILE, *ORDER_FILES]
        for gross, net in [
            ("29.41", "25"),
            ("29.41", "25"),
            ("29.41", None),
            ("5", "0"),
            ("0", "1"),
            ("0", "2"),
        ]
    ]
    tables = {
        "raw_spots": raw_spots,
        "order_terms": entries,
        "batch_settings": [
            entry(
                batch_id=batch_id,
                started_at=hours_after_base(0),
                batch_mode=mode,
                **sample_terms(),
            )
            for batch_id, mode in zip([0, 1, 2, 3, 4, 5, 9], modes)
        ],
        "order_headers": [
            {
                "source_file": name,
                **sample_fields(
                    dict.fromkeys(("textbox180", "textbox171", "textbox172"), NAMES)
                ),
            }
            for name in [
                SKEWED_FILE,
                *ORDER_FILES[1:],
                *(f"other {number}.csv" for number in range(60)),
            ]
        ],
        "net_rates": [
            *rates,
            {
                "source_file": ORDER_FILES[3],
                "rounded_gross": Decimal("29.41"),
                "net_rate": Decimal(24),
            },
        ],
        "language_overrides": overrides + overrides[:5],
        "language_labels": [
            {
                "label_id": i,
                "description": text,
                "lang": lang,
                "reviewed_at": hours_after_base(rng.randrange(4000)),
            }
            for i, text in enumerate(DESCRIPTIONS * 6)
            for lang in [
                (
                    "T"
                    if text == "Harbor Cooking Show"
                    else rng.choice(["C", "E", "V", "Xx", None])
                )
            ]
        ],
        "export_files": [
            make_delivery(
                i,
                rng.choice([sample_order_file(), sample_order_file(), "UPPER.CSV"]),
                _generate_export_text(rng, sample_fields),
                rng.choice([0, 0, 1, 30]),
            )
            for i in rng.sample(range(100), 60)
        ],
        "sheet_rows": _generate_sheet_rows(rng, sample_fields),
        "workbook_templates": template(
            {
                3: 'TEXT(B2,"dddd")',
                10: 'IF(G2*86400>120.5,"LONG","SPOT")',
                17: "P2",
                19: "P2*0.2",
                21: "R2-T2",
            }
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_export_text(rng: random.Random, sample_fields) -> str:
    columns = rng.sample([*EXPORT_COLUMNS, "totale", "extra"], 12) + rng.choice(
        [[], ["nome2"], ["importo2"]]
    )
    spots = [
        sample_fields(RAW_VALUES) if rng.random() < 0.7 else make_spot()
        for _ in range(rng.choice([0, 1, 4, 7, 15]))
    ]
    names = [rng.choice(NAMES) for _ in range(2)]
    text = make_export_text(
        spots,
        columns[rng.choice([0, 0, 0, 1]) :],
        *names,
        line_end=rng.choice(["\n", "\r\n"]),
    )
    suffixes = ["\n\nTotal,3", ",,,\n", '""\n', " \n", "1," * 30]
    variants = [
        text,
        "\ufeff" + text,
        text.rstrip(),
        *(text + suffix for suffix in suffixes),
    ]
    return rng.choice([*variants, "", "A,B\nonly,two"])


def _generate_sheet_rows(rng: random.Random, sample_fields) -> list[dict]:
    file_names = ["processed_hot.xlsx"] * 10 + [
        f"processed_order {number}.xlsx" for number in range(8, 20)
    ]
    file_names += ["macro.xlsm", "combined_output.xlsx", "upper.XLSX"]
    rows = []
    for row_no in range(500):
        file_name = rng.choice(file_names)
        air_date = date(2023, 1, 1) + timedelta(
            rng.choice([7, 8, 30]) * rng.randrange(32)
        )
        link_key_choices = {
            "contract": [f"C{file_names.index(file_name) // 2}", "DEFAULT", "", None]
        }
        link_key_choices["media"] = [
            (
                f"M{(file_names.index(file_name) + 1) // 2}"
                if file_names.index(file_name) != 20
                else "C0"
            ),
            "",
            None,
        ]
        null_overrides = rng.choice(
            [
                {},
                {},
                {},
                {},
                {"end_date": None},
                {"air_date": None},
                {"spot_no": None},
                {"line": None},
            ]
        )
        rows.append(
            sheet_row(
                file_name,
                row_no,
                air_date=air_date,
                **sample_fields(CELL_VALUES | link_key_choices),
            )
            | null_overrides
        )
    for copy_index, sample_fraction in enumerate([1, 1, 1, 0.95, 0.85, 0.75]):
        original_rows = (
            row for row in rows[:500] if row["sheet_file"] == "processed_order 9.xlsx"
        )
        rows += [
            row | {"sheet_file": f"copy {copy_index}.xlsx"}
            for row in original_rows
            if rng.random() < sample_fraction
        ]
    return [*rows, {"sheet_file": "blank.xlsx", "row_no": 1}]
