"""A rate card that models each rate as the product of advertiser, market and length factors.

The factors are chosen so that fitted revenue equals actual revenue for every advertiser, market and length. This is
the maximum-likelihood fit of a Poisson model with the number of spots as exposure.

Each pass of iterative proportional fitting allocates advertiser revenue by the market and length factors, then rescales
those factors towards their marginal totals. That alone converges slowly, so each step is extrapolated from previous
steps (Anderson acceleration). The factors and their history stay in a table, and only a small Gram matrix is collected
to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from spotledger.errors import ConvergenceError
from spotledger.operators.frames import extend, lookup, total
from spotledger.plans import views
from spotledger.sources.tables import Source, open_tables
from spotledger.workspace import stage

FACTORS = ["bill_code", "market", "length_s"]
# The fit has converged when the relative error of every fitted total is below this threshold.
TOLERANCE = 1e-10
ACCELERATION_HISTORY_SIZE = 24
# Maximum absolute change to a log factor in one step.
MAX_STEP = 5


def fit_rate_card(
    spark: SparkSession, source: Source, *, max_passes: int = 1000
) -> DataFrame:
    """Return the fitted rate and the observed mean rate for each combination of advertiser, market and length.

    Raises ``ConvergenceError`` if the fit doesn't converge within ``max_passes`` passes. It typically takes about 20.
    """
    rows = views.paid_ledger_rows(
        open_tables(spark, source), "bill_code", "market"
    ).filter("length_s > 0")
    cells = total(rows, FACTORS, spots="count(*)", gross="double(sum(gross_rate))")
    cells = stage(
        extend(
            cells,
            first="concat('market ', market)",
            second="concat('length ', length_s)",
        ),
        "rate-cells",
    )
    levels = total(
        _explode_levels(cells),
        ["level"],
        actual="sum(gross)",
        log_factor="0D",
        step="0D",
        gap="double(NULL)",
    )
    levels = stage(
        extend(levels, moves="array_repeat(0D, 0)", changes="array_repeat(0D, 0)"),
        "rate-factors",
    )

    best_likelihood = -np.inf
    for _ in range(max_passes):
        fitted = _allocate_revenue(cells, levels)
        candidate = stage(_apply_step(levels, fitted), "rate-factors")
        max_residual, likelihood, gram = _compute_convergence_stats(candidate)
        if max_residual < TOLERANCE:
            return fitted.selectExpr(
                *FACTORS,
                "spots",
                "gross / spots AS mean_rate",
                "fitted / spots AS fitted_rate",
            )
        if likelihood >= best_likelihood - 1e-13:
            best_likelihood = likelihood
            levels = extend(candidate, step=_extrapolated_step(gram))
        else:
            # Half an unaccelerated step is guaranteed to improve the fit, so backtrack towards it.
            levels = extend(levels, step="(step + gap / 2) / 2")
    raise ConvergenceError(
        f"The rate card's totals aren't met after {max_passes} passes."
    )


def _explode_levels(cells: DataFrame) -> DataFrame:
    return extend(cells, level="explode(array(first, second))")


def _allocate_revenue(cells: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``fitted``: the advertiser revenue allocated to each cell after applying ``step`` to the log factors."""
    for col in ("first", "second"):
        cells = lookup(
            cells,
            levels.selectExpr(f"level AS {col}", f"log_factor + step AS log_{col}"),
            [col],
        )
    cells = extend(cells, weight="spots * exp(log_first + log_second)")
    scales = total(cells, ["bill_code"], scale="sum(gross) / sum(weight)")
    return extend(lookup(cells, scales, ["bill_code"]), fitted="weight * scale")


def _apply_step(levels: DataFrame, fitted: DataFrame) -> DataFrame:
    """Apply each level's step, recompute its log residual (``gap``) and update its acceleration history."""
    sums = total(
        _explode_levels(fitted),
        ["level"],
        fitted="sum(fitted)",
        likelihood="sum(gross * ln(fitted / gross))",
    )
    residual_delta = "ln(actual / fitted) - gap"
    push_history = f"slice(array_compact(array_prepend({{}}, {{}})), 1, {ACCELERATION_HISTORY_SIZE})".format
    return levels.join(
        sums.toDF("level", "fitted", "new_likelihood"), "level"
    ).selectExpr(
        "level",
        "actual",
        "new_likelihood AS likelihood",
        "log_factor + step AS log_factor",
        f"{push_history('moves', f'step + {residual_delta}')} AS moves",
        f"{push_history('changes', residual_delta)} AS changes",
        "ln(actual / fitted) AS gap",
    )


def _compute_convergence_stats(levels: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the maximum absolute residual, the log-likelihood per dollar and the Gram matrix.

    The matrix holds the revenue-weighted inner products of the residual deltas and the current residual.
    """
    products = "flatten(transform(terms, a -> transform(terms, b -> a * b * actual)))"
    rows = extend(levels, terms="array_append(changes, gap)").selectExpr(
        "*", f"posexplode({products})"
    )
    sums = total(
        rows,
        ["pos"],
        product="sum(col)",
        worst="max(abs(gap))",
        likelihood="sum(likelihood) / sum(actual)",
    )
    if not (sums := sorted(sums.collect())):
        return 0.0, 0.0, np.zeros((1, 1))
    return (
        sums[0].worst,
        sums[0].likelihood,
        np.reshape([row.product for row in sums], (round(len(sums) ** 0.5), -1)),
    )


def _extrapolated_step(gram: np.ndarray) -> str:
    """Build the SQL expression for the Anderson step: the residual minus a linear combination of earlier updates.

    The coefficients are the least-squares fit of the current residual on the earlier residual deltas.
    """
    norms = np.sqrt(gram.diagonal()[:-1]).clip(1e-150)
    coeffs = (
        np.linalg.lstsq(
            gram[:-1, :-1] / np.outer(norms, norms), gram[-1, :-1] / norms, 1e-12
        )[0]
        / norms
    )
    corrections = f"zip_with(moves, from_json('{coeffs.tolist()}', 'array<double>'), (move, share) -> move * share)"
    return f"greatest(least(aggregate({corrections}, gap, (rest, part) -> rest - part), {MAX_STEP}), -{MAX_STEP})"
