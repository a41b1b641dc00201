"""Spot rate prediction from historical run sheets.

Prices are multiplicative, so the log rate is an intercept plus an effect for each feature: length, market, start hour,
language and advertiser. The effects are estimated by backfitting, one feature at a time on the residuals of the others.
Feature cardinality is unbounded, so the effects are stored in a table and applied with joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.text import literal
from spotledger.operators import pages
from spotledger.operators.frames import extend, lookup, salted_lookup, total
from spotledger.plans import views
from spotledger.sinks.output import OutDir, Output
from spotledger.sources.tables import Source, open_tables
from spotledger.workspace import stage

# Each feature's SQL expression and prior. The prior is a pseudo-count of spots that shrinks the effect towards zero.
FEATURES = {
    "base": ("''", 0),
    "length": ("length_s", 0.1),
    "market": ("market", 0.1),
    "hour": ("in_s div 3600", 0.1),
    "lang": ("lang", 0.1),
    "advertiser": ("bill_code", 5),
}
BACKFIT_ITERATIONS = 2


def predict_spot_rates(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    predict_from: str = "2025-01-01",
) -> DataFrame:
    """Train on paid spots aired before ``predict_from``, and predict rates for all later spots, including bonus spots.

    Writes the model to ``rate_model``, one row per feature and value. The median relative errors of the model and of a
    training-median baseline are written to ``rate_report``. Without training data, every prediction is 1.
    """
    output = Output(spark, out_dir)
    feature_exprs = {name: f"string({expr})" for name, (expr, _) in FEATURES.items()}
    rows = extend(views.ledger_rows(open_tables(spark, source)), **feature_exprs)
    rows = extend(rows, paid_rate="IF(gross_rate > 0, double(gross_rate), NULL)")
    cutoff = f"date({literal(predict_from)})"
    train = rows.filter(f"air_date < {cutoff}")
    test = rows.filter(f"air_date >= {cutoff}")

    # Exact decimal sums make the model independent of summation order across tasks.
    cells = total(
        train,
        list(FEATURES),
        spots="count(paid_rate)",
        rest="sum(CAST(ln(paid_rate) AS decimal(12,9)))",
    )
    scored = _predict(
        test, output.publish("rate_model", _train(cells.filter("spots > 0")))
    )
    scored = output.publish(
        "predicted_rates",
        scored.select("sheet_file", "row_no", "gross_rate", "predicted_rate"),
    )

    median = (
        total(train, [], median="coalesce(percentile_approx(paid_rate, 0.5), 1D)")
        .first()
        .median
    )
    error_expr = "percentile_approx(abs({} - gross_rate) / gross_rate, 0.5)".format
    metrics = {
        "model_error": error_expr("predicted_rate"),
        "training_median_error": error_expr(f"{median}D"),
    }
    output.publish(
        "rate_report",
        total(scored.filter("gross_rate > 0"), [], paid_spots="count(*)", **metrics),
        "json",
    )
    return scored


def _train(cells: DataFrame) -> DataFrame:
    """Fit an ``effect`` per feature (``trait``) and ``value``. ``rest`` holds each cell's sum of log-rate residuals."""
    updates = []
    for _ in range(BACKFIT_ITERATIONS):
        cells = stage(cells, "rate-cells")
        for name, (_, prior) in FEATURES.items():
            smoothed_mean = (
                f"CAST(double(sum(rest)) / (sum(spots) + {prior}D) AS decimal(12,9))"
            )
            update = stage(
                total(
                    cells.filter(f"{name} IS NOT NULL"), [name], effect=smoothed_mean
                ),
                "rate-effects",
            )
            updates.append(
                update.selectExpr(f"'{name}' AS trait", f"{name} AS value", "effect")
            )
            residual = "CAST(rest - coalesce(effect, 0) * spots AS decimal(24,9))"
            cells = extend(lookup(cells, update, [name]), rest=residual).drop("effect")
    return total(
        reduce(DataFrame.union, updates),
        ["trait", "value"],
        effect="double(sum(effect))",
    )


def _predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_rate``, scoring each distinct feature combination once. Null or unseen values have no effect."""
    scores = extend(rows.select(*FEATURES).distinct(), log_rate="0D")
    for name in FEATURES:
        effects = model.filter(f"trait = '{name}'").selectExpr(
            f"value AS {name}", "effect"
        )
        scores = extend(
            lookup(scores, effects, [name]), log_rate="log_rate + coalesce(effect, 0)"
        ).drop("effect")
    salt = f"xxhash64(sheet_file, shiftright(row_no, {pages.PAGE_BITS}))"
    return extend(
        salted_lookup(rows, scores, list(FEATURES), salt),
        predicted_rate="exp(log_rate)",
    )
