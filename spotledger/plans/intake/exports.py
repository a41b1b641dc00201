"""Export discovery and parsing. With ``exports_dir``, these plans read a drop folder instead of ``export_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.errors import NoExportsError
from spotledger.functions.numbers import (
    money_sum,
    coalesce_zero,
    multiply_rate_by_count,
)
from spotledger.operators import cleaning, exports
from spotledger.operators.frames import (
    extend,
    lookup,
    filter_without_pushdown,
    top_n_per_group,
    total,
)
from spotledger.operators.language import first_keyword_language
from spotledger.operators.sequences import split_large_groups, with_previous_value
from spotledger.plans import views
from spotledger.schemas import RAW_COLUMNS
from spotledger.sources.tables import Source, Tables, open_tables
from spotledger.workspace import stage

# Added to the field count of an export's first line to get the description's 1-based position.
DESCRIPTION_OFFSET = 4


def discover_exports(
    spark: SparkSession, source: Source, *, exports_dir: str | None = None
) -> DataFrame:
    """List the latest delivery of each pending export. Raises ``NoExportsError`` if there are none."""
    tables = open_tables(spark, source, exports_dir)
    deliveries = exports.filter_export_deliveries(tables.deliveries)
    if deliveries.isEmpty():
        raise NoExportsError(
            f"No .csv export was found in {exports_dir or tables.folder}."
        )
    latest_expr = "max(struct(arrived_at, delivery_id, size AS size_bytes))"
    return total(
        deliveries, ["source_file"], latest=latest_expr, deliveries="count(*)"
    ).select(
        "source_file",
        "latest.delivery_id",
        "latest.arrived_at",
        "latest.size_bytes",
        "deliveries",
    )


def read_order_headers(
    spark: SparkSession, source: Source, *, exports_dir: str | None = None
) -> DataFrame:
    """Read the agency and the client from the header of every export."""
    return _get_latest_layouts(open_tables(spark, source, exports_dir)).select(
        "source_file", "agency", "client"
    )


def read_spot_lines(
    spark: SparkSession, source: Source, *, exports_dir: str | None = None
) -> DataFrame:
    """Parse the detail records of every export into one raw table, resolving columns by name.

    Files that can't be read completely are excluded.
    """
    tables = open_tables(spark, source, exports_dir)
    records = _exclude_failed_files(
        tables, exports.parse_raw_records(*views.parsed_exports(tables))
    )
    return records.filter("row_no > 0").select("source_file", "row_no", *RAW_COLUMNS)


def validate_layouts(
    spark: SparkSession, source: Source, *, exports_dir: str | None = None
) -> DataFrame:
    """Validate each export's columns against the expected layout to detect schema drift in the traffic system."""
    return _get_latest_layouts(open_tables(spark, source, exports_dir)).selectExpr(
        "source_file",
        "missing_columns = '' AS layout_ok",
        "column_count",
        "missing_columns",
        "missing_optional",
        "dropped_columns",
        "unknown_columns",
    )


def list_export_languages(
    spark: SparkSession, source: Source, *, exports_dir: str | None = None
) -> DataFrame:
    """Extract each record's description by position and tag it with the language of its first keyword.

    This is a quick preview that requires no rules, terms or valid column names.
    """
    tables = open_tables(spark, source, exports_dir)
    records = _exclude_failed_files(
        tables, exports.explode_records(*views.parsed_exports(tables))
    )
    description_expr = (
        f"try_element_at(fields, header_width + {DESCRIPTION_OFFSET}) AS description"
    )
    descriptions = filter_without_pushdown(
        records.filter("row_no > 0").selectExpr(
            "source_file", "row_no", description_expr
        ),
        "description IS NOT NULL",
    )
    return extend(descriptions, lang=first_keyword_language("description"))


def export_revision_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Diff each re-export against its previous delivery, reporting changes in spot counts and gross revenue.

    Spots are matched on line, date, market, length and rate, regardless of row order. Duplicates match one to one.
    """
    tables = open_tables(spark, source)
    deliveries = exports.filter_export_deliveries(tables["export_files"])
    revisions = _find_revisions(deliveries)

    # A delivery is the new side of its own revision and the old side of the next one, and is parsed once for both.
    sides_expr = "stack(2, delivery_id, true, previous_id, false) AS (id, new)"
    sides = revisions.selectExpr("delivery_id AS revision", sides_expr)
    sides = total(
        sides, ["id AS delivery_id"], sides="collect_list(struct(revision, new))"
    )
    records = exports.parse_raw_records(
        exports.parse_export_headers(deliveries.join(sides, "delivery_id"))
    ).filter("row_no > 0")
    records = filter_without_pushdown(records, cleaning.IS_SPOT).selectExpr(
        "*", "inline(sides)"
    )
    spots = cleaning.with_market(
        cleaning.with_typed_values(records), tables.rules.market_map
    )

    match_keys = [
        "revision",
        "line",
        "air_date",
        "market",
        "length_s",
        f"{cleaning.EXPORTED_RATE} AS exported_rate",
    ]
    changes = total(
        total(spots, match_keys, now="count_if(new)", earlier="count_if(NOT new)"),
        ["revision AS delivery_id"],
        unchanged="sum(least(now, earlier))",
        added="sum(greatest(now - earlier, 0))",
        removed="sum(greatest(earlier - now, 0))",
        gross_change=money_sum(
            multiply_rate_by_count("exported_rate", "now - earlier")
        ),
    )
    diffs = revisions.join(changes, "delivery_id", "left")
    return extend(diffs, **{name: coalesce_zero(name) for name in changes.columns[1:]})


def _exclude_failed_files(tables: Tables, records: DataFrame) -> DataFrame:
    """Drop all records from files with a read error in any split.

    The records are staged first, since rereading the files could hit errors that the check didn't see.
    """
    if not (tables.drop_folder and tables.drop_folder.has_split_files):
        return records
    records = stage(records, "export-records")
    failed = records.filter("read_error IS NOT NULL").select("delivery_id").distinct()
    return (
        records
        if failed.isEmpty()
        else lookup(
            records, stage(failed, "failed-files"), ["delivery_id"], "left_anti"
        )
    )


def _find_revisions(deliveries: DataFrame) -> DataFrame:
    """Return all but the first delivery of each source file, with ``previous_id`` and ``same_text``."""
    history = deliveries.selectExpr(
        "source_file", *exports.ARRIVAL_ORDER, "sha2(file_text, 256) AS digest"
    )
    history = split_large_groups(history, ["source_file"], exports.ARRIVAL_ORDER)
    history = with_previous_value(
        history,
        ["source_file"],
        exports.ARRIVAL_ORDER,
        "struct(delivery_id, digest)",
        "previous",
    )
    return history.filter("previous IS NOT NULL").selectExpr(
        "delivery_id",
        "source_file",
        "previous.delivery_id AS previous_id",
        "digest = previous.digest AS same_text",
    )


def _get_latest_layouts(tables: Tables) -> DataFrame:
    """Return the layout of each export's latest delivery.

    For a drop folder, only the start of each file is read. For a table, all headers are parsed before deduplicating
    to avoid shuffling the file text.
    """
    files = exports.filter_export_deliveries(tables.exports)
    if tables.drop_folder:
        return exports.check_layouts(
            exports.parse_export_headers(tables.drop_folder.heads(files))
        )
    return top_n_per_group(
        exports.check_layouts(exports.parse_export_headers(files)),
        ["source_file"],
        exports.NEWEST_FIRST,
    )
