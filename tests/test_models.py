"""Tests that validate the fitted models against reference computations and held-out data."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from spotledger.errors import ConvergenceError
from spotledger.operators.frames import extend
from spotledger.plans.ledger.sales import approx_active_advertisers
from spotledger.plans.models import rate_card
from spotledger.plans.models.forecast import forecast_market_revenue
from spotledger.plans.models.language_tagger import learn_language_tagger
from spotledger.plans.models.segments import advertiser_segments
from spotledger.plans.models.spot_rates import predict_spot_rates
from spotledger.sinks.output import Output
from spotledger.sources.tables import Tables
from tests.awkward import generate_edge_case_rows
from tests.comparing import sorted_rows, run_sql_file
from tests.samples import hours_after_base, sheet_row, make_spot, write_tables


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "ordinary":
        return data_dir / "sf0.01"
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


def load_ledger(folder):
    return run_sql_file(folder, "ledger_rows").to_pandas().astype({"gross_rate": float})


def test_rate_card_is_multiplicative_and_matches_marginal_totals(spark, folder):
    rate_card_df = rate_card.fit_rate_card(spark, folder).toPandas()
    paid_df = (
        load_ledger(folder)
        .query("gross_rate > 0 and length_s > 0")
        .dropna(subset=rate_card.FACTORS)
    )
    for factor in rate_card.FACTORS:
        observed_totals = paid_df.groupby(factor).gross_rate.sum()
        for rate in (rate_card_df.fitted_rate, rate_card_df.mean_rate):
            np.testing.assert_allclose(
                (rate_card_df.spots * rate).groupby(rate_card_df[factor]).sum(),
                observed_totals,
                rtol=1e-9,
            )
    design_matrix = pd.get_dummies(
        rate_card_df[rate_card.FACTORS].astype(str)
    ).to_numpy(float)
    log_rates = np.log(rate_card_df.fitted_rate)
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_rates)[0],
        log_rates,
        atol=1e-9,
    )


def test_rate_card_with_many_markets_matches_totals_or_raises_convergence_error(
    spark, tmp_path
):
    rng = random.Random(1)
    sales = [
        (
            f"A{rng.randrange(60)}",
            f"M{i % 600}",
            rng.randrange(1, 21),
            rng.randrange(1, 500),
        )
        for i in range(3000)
    ]
    rows = [
        sheet_row(
            row_no=i,
            bill_code=code,
            market=market,
            spot_length=seconds / 86400,
            gross_rate=str(rate),
        )
        for i, (code, market, seconds, rate) in enumerate(sales)
    ]
    tables = write_tables(tmp_path, sheet_rows=rows)
    rate_card_df = rate_card.fit_rate_card(spark, tables).toPandas()
    paid_df = pd.DataFrame(sales, columns=[*rate_card.FACTORS, "rate"])
    for factor in rate_card.FACTORS:
        fitted_totals = (
            (rate_card_df.spots * rate_card_df.fitted_rate)
            .groupby(rate_card_df[factor])
            .sum()
        )
        np.testing.assert_allclose(
            fitted_totals, paid_df.groupby(factor).rate.sum(), rtol=1e-9
        )
    with pytest.raises(ConvergenceError):
        rate_card.fit_rate_card(spark, tables, max_passes=2)


def test_forecasts_match_least_squares_fit(spark, folder):
    ledger_df = load_ledger(folder).dropna(subset=["air_date", "market", "lang"])
    ledger_df["month"] = [day.year * 12 + day.month - 1 for day in ledger_df.air_date]
    months = np.arange(ledger_df.month.min(), ledger_df.month.max() + 7)
    design_matrix = np.column_stack([months - months[0], np.eye(12)[months % 12]])
    expected = {}
    for series_key, series_df in ledger_df.groupby(["market", "lang"]):
        history = (
            series_df.groupby("month")
            .gross_rate.sum()
            .reindex(months[:-6], fill_value=0)
        )
        for month, value in zip(
            months[-6:],
            design_matrix[-6:] @ np.linalg.lstsq(design_matrix[:-6], history)[0],
        ):
            expected[
                *series_key, date(month // 12, month % 12 + 1, 1), len(history)
            ] = (value if value >= 0.01 else 0)
    actual = {
        (*row[:3], row.history_months): row.forecast
        for row in forecast_market_revenue(spark, folder).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_forecast_requires_two_years_of_history(spark, tmp_path):
    rows = [
        sheet_row(row_no=1, air_date=date(2023, 1, 1)),
        sheet_row(row_no=2, air_date=date(2024, 11, 30)),
    ]
    assert forecast_market_revenue(
        spark, write_tables(tmp_path, sheet_rows=rows)
    ).isEmpty()


def test_segments_are_compact_converged_and_deterministic(spark, folder):
    tables = Tables(spark, folder)
    result_df = advertiser_segments(spark, tables)
    assignments_df = result_df.toPandas().set_index("bill_code").sort_index()
    ledger_df = load_ledger(folder)
    profiles_df = pd.crosstab(
        ledger_df.bill_code, ledger_df.lang, normalize="index"
    ).sort_index()
    centroids_df = profiles_df.groupby(assignments_df.segment).mean()
    distances = np.linalg.norm(
        profiles_df.to_numpy()[:, None] - centroids_df.to_numpy(), axis=2
    )

    assert list(centroids_df.index) == list(range(8))
    np.testing.assert_allclose(
        assignments_df.distance,
        distances[np.arange(len(assignments_df)), assignments_df.segment],
        atol=1e-9,
    )
    assert (assignments_df.distance <= distances.min(axis=1) + 1e-9).all()
    assert (assignments_df.distance**2).sum() < 0.5 * (
        (profiles_df - profiles_df.mean()) ** 2
    ).to_numpy().sum()
    repartitioned_tables = tables.replacing(
        sheet_rows=tables["sheet_rows"].repartition(5)
    )
    assert sorted_rows(advertiser_segments(spark, repartitioned_tables)) == sorted_rows(
        result_df
    )


def test_segments_account_for_rare_languages(spark, tmp_path):
    purchases = [(code, f"common {lang}") for code in range(24) for lang in range(256)]
    purchases += [
        (code, f"rare {code % 8}") for code in range(24) for _ in range(100 + code)
    ]
    rows = [
        sheet_row(row_no=i, bill_code=f"{code:02d}", lang=lang)
        for i, (code, lang) in enumerate(purchases)
    ]
    segments = [
        row[2]
        for row in sorted_rows(
            advertiser_segments(spark, write_tables(tmp_path, sheet_rows=rows))
        )
    ]
    assert sorted(segments[:8]) == list(range(8)) and segments == segments[:8] * 3


def test_assigns_one_segment_per_profile_when_few_are_distinct(spark, tmp_path):
    purchases = [
        ("a", "C"),
        ("a", "M"),
        ("b", "C"),
        ("b", "M"),
        ("b", "C"),
        ("b", "M"),
        ("c", "C"),
        ("d", "V"),
    ]
    rows = [
        sheet_row(row_no=i, bill_code=code, lang=lang)
        for i, (code, lang) in enumerate(purchases)
    ]
    a, b, c, d = sorted_rows(
        advertiser_segments(spark, write_tables(tmp_path, sheet_rows=rows))
    )
    assert a[2:] == b[2:] and sorted(row[2:] for row in (a, c, d)) == [
        (0, 0.0),
        (1, 0.0),
        (2, 0.0),
    ]


def test_active_advertiser_estimates_are_close_to_exact_counts(spark, folder):
    exact = {
        tuple(row.values())[:3]: row
        for row in run_sql_file(folder, "exact_active_advertisers").to_pylist()
    }
    estimated = {
        row[:3]: row for row in approx_active_advertisers(spark, folder).collect()
    }
    for column in ("advertisers", "media_codes"):
        expected = pytest.approx(
            {key: row[column] for key, row in exact.items()}, rel=0.03
        )
        assert {key: row[column] for key, row in estimated.items()} == expected


def test_learned_tagger_outperforms_rules_without_label_leakage(
    spark, data_dir, tmp_path
):
    tables = Tables(spark, data_dir / "sf0.01")
    predictions = sorted_rows(learn_language_tagger(spark, tables, tmp_path))
    predicted_langs = {text: lang for text, lang, _ in predictions}
    is_test = "reviewed_at >= timestamp'2025-07-01 00:00:00Z'"
    held_out = sorted_rows(
        tables["language_labels"].dropna().where(is_test), "description", "lang"
    )
    accuracy = np.mean([predicted_langs[text] == lang for text, lang in held_out])
    report = Output(spark, tmp_path).read("tagger_report").first()
    assert report["accuracy"] == pytest.approx(accuracy) and accuracy > max(
        0.8, report["rule_accuracy"]
    )
    assert all(0 < confidence < 1 for *_, confidence in predictions)
    assert len(
        {(text.lower(), *prediction) for text, *prediction in predictions}
    ) == len({text.lower() for text in predicted_langs})

    relabelled_df = extend(
        tables["language_labels"], lang=f"IF({is_test}, 'Xx', lang)"
    ).repartition(3)
    assert (
        sorted_rows(
            learn_language_tagger(
                spark, tables.replacing(language_labels=relabelled_df)
            )
        )
        == predictions
    )


def test_tagger_learns_from_two_character_words(spark, tmp_path):
    lang_by_word = {"粵語": "C", "國語": "M", "뉴스": "K", "日本": "J"}
    labels = [
        {
            "label_id": i,
            "description": f"M-F {word} {i}",
            "lang": lang,
            "reviewed_at": hours_after_base(0 if i < 600 else 5000),
        }
        for i, (word, lang) in enumerate(list(lang_by_word.items()) * 200)
    ]
    learn_language_tagger(
        spark, write_tables(tmp_path, language_labels=labels), tmp_path / "out"
    )
    assert sorted_rows(
        Output(spark, tmp_path / "out").read("tagger_report"), "test_rows", "accuracy"
    ) == [(200, 1.0)]


def test_predicts_per_market_rates_for_thousands_of_markets(spark, tmp_path):
    rows = [
        sheet_row(
            row_no=i,
            air_date=date(2023 + i // 4000, 1, 1),
            market=f"M{i % 4000}",
            gross_rate=str(5 + i % 4000),
        )
        for i in range(12_000)
    ]
    predict_spot_rates(spark, write_tables(tmp_path, sheet_rows=rows), tmp_path / "out")
    assert (
        Output(spark, tmp_path / "out").read("rate_report").first().model_error < 0.01
    )


def test_predicted_rates_outperform_median_baseline_without_target_leakage(
    spark, data_dir, tmp_path
):
    tables = Tables(spark, data_dir / "sf0.01")
    result_df = predict_spot_rates(spark, tables, tmp_path)
    paid_df = result_df.where("gross_rate > 0").toPandas().astype({"gross_rate": float})
    ledger_df = (
        load_ledger(data_dir / "sf0.01")
        .dropna(subset="air_date")
        .query("gross_rate > 0")
    )
    training_median = ledger_df[
        ledger_df.air_date < date(2025, 1, 1)
    ].gross_rate.median()
    model_error, baseline_error = (
        (prediction / paid_df.gross_rate - 1).abs().median()
        for prediction in (paid_df.predicted_rate, training_median)
    )
    report = Output(spark, tmp_path).read("rate_report").first()
    assert model_error < 0.5 * baseline_error
    assert (report["model_error"], report["training_median_error"]) == pytest.approx(
        (model_error, baseline_error), rel=0.02
    )

    masked_df = extend(
        tables["sheet_rows"], gross_rate="IF(year(air_date) >= 2025, '1', gross_rate)"
    ).repartition(3)
    columns = ("sheet_file", "row_no", "predicted_rate")
    masked_result_df = predict_spot_rates(spark, tables.replacing(sheet_rows=masked_df))
    assert sorted_rows(masked_result_df, *columns) == sorted_rows(result_df, *columns)


def test_predicts_rate_for_spot_with_missing_features(spark, tmp_path):
    rows = [
        sheet_row(air_date=date(2024, 1, 1)),
        {"sheet_file": "b.xlsx", "row_no": 1, "air_date": date(2025, 1, 1)},
    ]
    [(rate,)] = sorted_rows(
        predict_spot_rates(spark, write_tables(tmp_path, sheet_rows=rows)),
        "predicted_rate",
    )
    assert rate == pytest.approx(100, rel=1e-5)


def test_models_handle_empty_training_data(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        raw_spots=[make_spot()],
        sheet_rows=[sheet_row(gross_rate="0", lang=None)],
    )
    assert sorted_rows(learn_language_tagger(spark, tables)) == [
        ("Cant News 7p", "E", 0.0)
    ]
    assert sorted_rows(predict_spot_rates(spark, tables), "predicted_rate") == [(1.0,)]
    for job in (rate_card.fit_rate_card, advertiser_segments, forecast_market_revenue):
        assert sorted_rows(job(spark, tables)) == []
