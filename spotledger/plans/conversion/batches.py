"""Steps shared by all conversions: validate a batch of orders, then write the valid ones and record every outcome."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from spotledger.functions.file_names import sheet_name
from spotledger.functions.numbers import money_sum
from spotledger.functions.text import literal
from spotledger.operators import cleaning, exports, pages
from spotledger.operators.frames import (
    extend,
    lookup,
    salted_lookup,
    top_n_per_group,
    total,
)
from spotledger.operators.outcomes import audit_rows, judge
from spotledger.operators.pricing import aggregate_and_price_spots
from spotledger.operators.retries import find_due_retries, filter_retryable_deliveries
from spotledger.operators.run_sheet import SheetOptions
from spotledger.operators.summaries import (
    count_by_media_and_program,
    summarize_orders,
    aggregate_spot_counts,
)
from spotledger.operators.terms import with_agency_and_client
from spotledger.plans import views
from spotledger.schemas import RAW_COLUMNS
from spotledger.sinks.output import Output
from spotledger.sources.tables import Tables
from spotledger.streaming.incremental import MAX_LIVE_VERSIONS
from spotledger.workspace import run_concurrently, materialize, scratch, stage, staged

_FILE_METADATA_COLUMNS = [
    "source_file",
    *exports.ARRIVAL_ORDER,
    "agency",
    "client",
    "column_count",
    "missing_columns",
]


@dataclass
class Batch:
    """Raw ``rows`` and a ``judge`` callback that validates their source files."""

    rows: DataFrame
    judge: Callable[[], DataFrame]

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per file with its validation result, agency, client and terms, computed on first access."""
        return stage(self.judge(), "outcomes")


def validate_exports(tables: Tables, expected: DataFrame | None = None) -> DataFrame:
    """Validate each pending export's content and return its outcome. Missing ``expected`` files count as failures."""
    return _validate_records(tables, _parse_exports(tables), expected)


@contextmanager
def export_batch(
    tables: Tables,
    files: DataFrame,
    expected: DataFrame | None = None,
    unwanted: DataFrame | None = None,
) -> Iterator[Batch]:
    """Yield the parsed rows and validation outcomes for ``files``. The rows stay staged until the context exits.

    Deliveries in ``unwanted`` are excluded. It defaults to those superseded by a later delivery.
    """
    with staged(
        _parse_exports(tables, files, unwanted), "export-records", holds_spots=True
    ) as records:
        yield Batch(
            records.filter("row_no > 0"),
            lambda: _validate_records(tables, records, expected),
        )


def build_landed_batch(tables: Tables, rows: DataFrame) -> Batch:
    """Build a batch from landed rows. They are already parsed, so there is no file layout to validate."""
    files = with_agency_and_client(
        audit_rows(rows, ["source_file"]), tables["order_headers"]
    )
    files = extend(
        files,
        delivery_id="bigint(NULL)",
        column_count=str(len(RAW_COLUMNS)),
        missing_columns="''",
    )
    return Batch(rows, lambda: judge(files, views.validated_terms(tables)))


def write_sheets(
    tables: Tables, batch: Batch, output: Output, options: SheetOptions
) -> DataFrame:
    """Upsert the batch's run sheets, replacing each order's previous sheet. Expects one file per order."""
    rows = batch.rows.select("source_file", "row_no", *RAW_COLUMNS)
    return output.sheets.upsert(
        views.build_run_sheet(
            tables, rows, lambda: batch.outcomes.filter("success"), options
        )
    )


def record_outcomes(
    batch: Batch,
    sheets: DataFrame,
    output: Output,
    attempt: int = 1,
    receipts: DataFrame | None = None,
) -> DataFrame:
    """Upsert and return one manifest record per file, with its outcome and sheet summary.

    Each record points to the order's output file if ``receipts`` is given, and to the run sheet table otherwise.
    """
    outcomes = extend(
        batch.outcomes,
        location=literal(output.sheets.path),
        output_name=sheet_name("source_file"),
    )
    if receipts is not None:
        files = receipts.selectExpr(
            "source_file", "location", "location AS output_name"
        )
        outcomes = batch.outcomes.join(files, "source_file", "left")
    spot_counts = materialize(aggregate_spot_counts(sheets))
    summaries, _ = run_concurrently(
        output.spark,
        lambda: extend(
            summarize_orders(
                spot_counts, outcomes.filter("success"), output.spot_counts.path
            ),
            success="true",
        ),
        lambda: output.spot_counts.upsert(count_by_media_and_program(spot_counts)),
    )
    records = extend(
        lookup(outcomes, summaries, ["source_file", "success"]),
        attempt=f"{attempt:d}",
        recorded_at="current_timestamp()",
        output_location="IF(success, location, NULL)",
    )
    return output.manifest.upsert(records)


def apply_deliveries(
    tables: Tables,
    deliveries: DataFrame,
    output: Output,
    options: SheetOptions,
    deferred_ids: DataFrame | None = None,
) -> None:
    """Apply deliveries to the run sheets and log each one once. Deliveries may arrive out of order.

    An order's sheet comes from its latest successful delivery. The log is written last, so after a crash the same
    deliveries are safely reapplied. Deliveries in ``deferred_ids`` are left for a later call.
    """
    processed_ids = (
        output.delivery_log.read()
        .select("delivery_id")
        .join(deliveries, "delivery_id", "left_semi")
    )
    _process_deliveries(
        tables,
        deliveries,
        processed_ids if deferred_ids is None else processed_ids.union(deferred_ids),
        output,
        options,
    )


def retry_deliveries(
    tables: Tables, output: Output, options: SheetOptions, pause_minutes: int = 0
) -> None:
    """Retry deliveries whose transient failure may have cleared, overwriting their previous outcome.

    Outcomes are logged per batch, so a crash loses only the current batch, which remains due for retry. A file
    missing from the drop folder keeps its outcome until it reappears.
    """
    if not output.delivery_log.live_versions():
        return
    retry_candidates = find_due_retries(
        output.delivery_log.read(), views.valid_orders(tables), pause_minutes
    )
    with staged(
        retry_candidates.join(tables.exports, "delivery_id", "left_semi"), "retries"
    ) as due_retries:
        num_batches = -(-due_retries.count() // tables.limits.retries_per_batch)
        for retry_batch in (
            due_retries.filter(f"pmod(xxhash64(delivery_id), {num_batches}) = {bucket}")
            for bucket in range(num_batches)
        ):
            if retry_batch.isEmpty():
                continue
            with scratch():
                _process_deliveries(
                    tables,
                    tables.exports.join(retry_batch, "delivery_id", "left_semi"),
                    due_retries.limit(0),
                    output,
                    options,
                )
            for table in (output.sheets, output.delivery_log):
                table.limit_versions(MAX_LIVE_VERSIONS)


def get_latest_successful_deliveries(outcomes: DataFrame) -> DataFrame:
    """Return the ``delivery_id`` of each order's latest successful delivery."""
    return exports.get_first_delivery_per_file(
        outcomes.filter("success"), exports.NEWEST_FIRST
    )


def _process_deliveries(
    tables: Tables,
    deliveries: DataFrame,
    unwanted: DataFrame,
    output: Output,
    options: SheetOptions,
) -> None:
    delivery_log = output.delivery_log.read()
    with export_batch(tables, deliveries, unwanted=unwanted) as batch:
        successful = batch.outcomes.filter("success")
        combined_outcomes = successful.unionByName(
            delivery_log, allowMissingColumns=True
        )
        with staged(
            successful.join(
                get_latest_successful_deliveries(combined_outcomes),
                "delivery_id",
                "left_semi",
            ),
            "newest-deliveries",
        ) as latest:
            if not latest.isEmpty():
                salt_expr = f"shiftright(row_no, {pages.PAGE_BITS})"
                latest_flags = latest.selectExpr("delivery_id", "true AS won")
                rows = salted_lookup(
                    batch.rows, latest_flags, ["delivery_id"], salt_expr
                ).filter("won")
                write_sheets(tables, Batch(rows, lambda: latest), output, options)

        orders = successful.select("source_file", "is_preset", "agency_fee").distinct()
        priced = aggregate_and_price_spots(
            cleaning.filter_spots(batch.rows),
            orders,
            views.net_prices(tables),
            ["delivery_id"],
        )
        entries = batch.outcomes.join(
            total(priced, ["delivery_id"], gross=money_sum("gross")),
            "delivery_id",
            "left",
        )
        entries = extend(
            entries.join(
                filter_retryable_deliveries(delivery_log).select(
                    "delivery_id", "attempts"
                ),
                "delivery_id",
                "left",
            ),
            attempts="coalesce(attempts, 0) + 1",
            total_gross="IF(success, gross, 0)",
            recorded_at="current_timestamp()",
        )
        output.delivery_log.upsert(entries)


def _parse_exports(
    tables: Tables, files: DataFrame | None = None, unwanted: DataFrame | None = None
) -> DataFrame:
    parsed_exports, unwanted = views.parsed_exports(tables, files, unwanted)
    records = exports.parse_raw_records(exports.check_layouts(parsed_exports), unwanted)
    return records.select(*_file_metadata_columns(tables), "row_no", *RAW_COLUMNS)


def _validate_records(
    tables: Tables, records: DataFrame, expected: DataFrame | None
) -> DataFrame:
    files = audit_rows(records, _file_metadata_columns(tables), is_record="row_no > 0")
    if tables.drop_folder:
        # A read error in any section fails the whole file.
        files = top_n_per_group(files, ["delivery_id"], ["read_error NULLS LAST"]).drop(
            "place"
        )
    if expected is not None:
        files = files.join(expected, "source_file", "full")
    return judge(files, views.validated_terms(tables))


def _file_metadata_columns(tables: Tables) -> list[str]:
    return (
        [*_FILE_METADATA_COLUMNS, "read_error"]
        if tables.drop_folder
        else _FILE_METADATA_COLUMNS
    )
