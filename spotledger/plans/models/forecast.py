"""Revenue forecasts based on trend and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.dates import month_index
from spotledger.operators.frames import extend, total
from spotledger.plans import views
from spotledger.sources.tables import Source, open_tables

# Separating trend from seasonality requires two observations of every calendar month.
MIN_HISTORY_MONTHS = 24


def forecast_market_revenue(
    spark: SparkSession, source: Source, *, months_ahead: int = 6
) -> DataFrame:
    """Forecast revenue per market and language using a linear trend plus an intercept for each calendar month.

    All series cover the same period, so their least-squares fits are weighted sums of revenue with identical weights.
    A single aggregation fits them all, and months without rows implicitly count as zero.
    """
    rows = views.ledger_rows(open_tables(spark, source), "air_date", "market", "lang")
    month = month_index("air_date")
    start, num_months = total(
        rows, [], first=f"min({month})", history=f"max({month}) - min({month}) + 1"
    ).first()
    if start is None or num_months < MIN_HISTORY_MONTHS:
        rows, start, num_months = rows.limit(0), 0, MIN_HISTORY_MONTHS

    # Months are indexed t = 0, 1, ... Season t % 12 has `num_years` observations, with mean index `mean_t`.
    num_years = f"(({num_months} - t % 12 + 11) div 12)"
    mean_t = f"(t % 12 + 6 * ({num_years} - 1))"
    sum_of_squares = sum(
        12 * n * (n * n - 1)
        for n in ((num_months - season + 11) // 12 for season in range(12))
    )

    monthly = total(
        rows,
        ["market", "lang", f"{month} - {start} AS t"],
        gross="double(sum(gross_rate))",
    )
    fits = total(
        monthly,
        ["market", "lang"],
        slope=f"sum(gross * (t - {mean_t})) / {sum_of_squares}",
        season_totals=f"array({', '.join(f'sum(IF(t % 12 = {season}, gross, 0))' for season in range(12))})",
    )
    horizon = extend(
        fits, t=f"explode(sequence({num_months}, {num_months + months_ahead - 1:d}))"
    )
    return extend(
        horizon, value=f"season_totals[t % 12] / {num_years} + slope * (t - {mean_t})"
    ).selectExpr(
        "market",
        "lang",
        f"make_date(int(({start} + t) div 12), ({start} + t) % 12 + 1, 1) AS forecast_month",
        "IF(value < 0.01, 0D, value) AS forecast",
        f"{num_months} AS history_months",
    )
