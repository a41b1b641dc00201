"""Multi-run conversions: resuming after an interruption and reprocessing after corrections."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.numbers import money_sum, coalesce_zero
from spotledger.operators import pages
from spotledger.operators.frames import extend, total
from spotledger.operators.run_sheet import DEFAULT_OPTIONS, SheetOptions
from spotledger.plans import views
from spotledger.plans.billing.prices import gross_up_worklist
from spotledger.plans.conversion import batches
from spotledger.plans.conversion.landed import store_landed_sheets
from spotledger.plans.language.tagging import description_review
from spotledger.sinks.output import OutDir, Output
from spotledger.sources.tables import Source, open_tables
from spotledger.workspace import stage

_ORDER_HASH = "xxhash64(source_file)"


def convert_in_waves(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    waves: int = 8,
    stop_after: int | None = None,
    options: SheetOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Convert the landed orders missing from the manifest in batches (waves), committing after each one.

    A wave's sheets are written before the manifest is updated, so a crash loses at most one wave, whose sheets the
    next attempt overwrites. ``stop_after`` limits the number of waves in this attempt. Returns the current manifest,
    with each order's totals computed from its stored sheet.
    """
    tables = open_tables(spark, source)
    output = Output(spark, out_dir)
    tables.rules.require_complete()
    raw_spots = tables["raw_spots"]
    processed = output.manifest.read().select("source_file", "attempt")
    pending = (
        raw_spots.select("source_file")
        .distinct()
        .join(processed, "source_file", "left_anti")
    )
    attempt = (
        total(processed, [], attempt="coalesce(max(attempt), 0) + 1").first().attempt
    )
    for wave_filter in _build_wave_filters(pending, waves)[:stop_after]:
        batch = batches.build_landed_batch(tables, raw_spots.filter(wave_filter))
        batch = batches.Batch(
            batch.rows,
            partial(batch.judge().join, processed, "source_file", "left_anti"),
        )
        batches.record_outcomes(
            batch, batches.write_sheets(tables, batch, output, options), output, attempt
        )

    sheet_totals = total(
        output.sheets.read(),
        ["source_file"],
        spots="count(*)",
        total_gross=money_sum("gross_rate"),
    )
    manifest = output.manifest.read().join(sheet_totals, "source_file", "left")
    total_exprs = (
        f"{coalesce_zero(f'IF(success, {name}, NULL)')} AS {name}"
        for name in ("spots", "total_gross")
    )
    return manifest.selectExpr("source_file", "error_code", *total_exprs, "attempt")


def resume_batch(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    options: SheetOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Resume the interrupted conversion in ``out_dir``, skipping orders already in the manifest.

    If there is no manifest yet, runs two attempts, stopping the first halfway. Returns the final manifest.
    """
    tables = open_tables(spark, source)
    output = Output(spark, out_dir)
    if not output.manifest.live_versions():
        convert_in_waves(
            spark, tables, output.folder, waves=2, stop_after=1, options=options
        )
    return convert_in_waves(spark, tables, output.folder, waves=1, options=options)


def review_and_rerun(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    options: SheetOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Convert without corrections, publish the review tables, then reprocess the orders that have corrections.

    Returns the spots whose language or rate changed. An order that becomes invalid after corrections keeps its
    original sheet.
    """
    tables = open_tables(spark, source)
    output = Output(spark, out_dir)
    overrides = tables["language_overrides"]
    net_rates = tables["net_rates"]
    uncorrected = tables.replacing(
        language_overrides=overrides.limit(0), net_rates=net_rates.limit(0)
    )
    original_sheets = store_landed_sheets(uncorrected, output, options)
    output.publish("review_descriptions", description_review(spark, uncorrected))
    output.publish("review_rates", gross_up_worklist(spark, uncorrected))

    corrected_files = (
        overrides.select("source_file")
        .union(net_rates.select("source_file"))
        .distinct()
    )
    stage_orders = partial(
        stage,
        views.landed_orders(tables).join(corrected_files, "source_file"),
        "orders",
    )
    corrected_sheets = output.sheets.upsert(
        views.build_run_sheet(tables, tables["raw_spots"], stage_orders, options)
    )
    return find_changed_spots(original_sheets, corrected_sheets)


def find_changed_spots(old_sheet: DataFrame, new_sheet: DataFrame) -> DataFrame:
    """Return the spots present in both run sheets whose language or rate differs, with before and after values.

    Both sheets are repartitioned by page, since adjacent spots compress far better in the shuffle than rows
    scattered by a join.
    """
    spot_keys = ["source_file", "row_no"]
    aliases = {"lang": "lang", "gross_rate": "gross", "broker_fees": "fees"}
    runs = {"before": old_sheet, "after": new_sheet}
    before, after = (
        df.selectExpr(*spot_keys, f"struct({', '.join(aliases)}) AS {run}")
        for run, df in runs.items()
    )
    unioned = before.unionByName(after, allowMissingColumns=True)
    num_tasks = pages.estimate_task_count(old_sheet.sparkSession, unioned.count())
    unioned = pages.spread(
        pages.with_page(unioned.dropna(subset=spot_keys)).repartition(*pages.PAGE_KEYS),
        num_tasks,
    )
    paired = extend(
        unioned,
        before="collect_list(before) OVER (PARTITION BY source_file, page, row_no)",
    )
    paired = extend(paired.filter("after IS NOT NULL"), before="explode(before)")
    changed = paired.filter(
        "before.lang != after.lang OR before.gross_rate != after.gross_rate"
    )
    diff_exprs = (
        f"{run}.{column} AS {alias}_{run}"
        for column, alias in aliases.items()
        for run in runs
    )
    return changed.selectExpr(*spot_keys, *diff_exprs)


def _build_wave_filters(orders: DataFrame, waves: int) -> list[str]:
    """Build SQL predicates that split ``orders`` into equal-width hash ranges. The first and last are never empty."""
    min_hash, max_hash = total(
        orders, [], least=f"min({_ORDER_HASH})", greatest=f"max({_ORDER_HASH})"
    ).first()
    if min_hash is None:
        return []
    boundaries = sorted(
        {
            min_hash + (max_hash + 1 - min_hash) * wave // waves
            for wave in range(waves + 1)
        }
    )
    return [
        f"{_ORDER_HASH} BETWEEN {start} AND {end - 1}"
        for start, end in pairwise(boundaries)
    ]
