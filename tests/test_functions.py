"""Tests for date arithmetic, classification, formatting, measures and tail probabilities."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from coverlake.functions import classify, dates, display, measures, tails
from coverlake.functions.dates import Period
from tests import brute_force
from tests.support import assert_same_rows, evaluate, create_df

day = date.fromisoformat
JUNE_30 = day("2025-06-30")


@pytest.mark.parametrize(
    ("period", "start", "end"),
    [
        (Period.trailing_months(JUNE_30, 12), "2024-07-01", "2025-06-30"),
        (Period.trailing_months(JUNE_30, 6), "2025-01-01", "2025-06-30"),
        (Period.trailing_months(day("2025-03-30"), 1), "2025-02-28", "2025-03-30"),
        (Period.trailing_months(day("2024-02-29"), 12), "2023-03-01", "2024-02-29"),
        (Period.trailing_days(JUNE_30, 30), "2025-06-01", "2025-06-30"),
        (Period.coming_days(JUNE_30, 30), "2025-07-01", "2025-07-30"),
        (Period.accounting_months(day("2025-02-10"), 3), "2024-12-01", "2025-02-28"),
        (
            Period.trailing_months(JUNE_30, 12).months_before(12),
            "2023-07-01",
            "2024-06-30",
        ),
    ],
)
def test_periods(period, start, end):
    assert period == Period(day(start), day(end))


def test_month_index_round_trips(spark):
    dates_df = create_df(
        spark, [(day("2024-12-31"),), (day("0987-01-15"),), (None,)], "day date"
    )
    months_df = dates_df.select(
        dates.date_key("day"), dates.month_index("day").alias("month")
    )
    actual = months_df.select(
        "*", *(f("month") for f in (dates.month_key, dates.month_label))
    )
    assert_same_rows(
        actual.withColumn("month", dates.month_start("month")),
        [
            (20241231, day("2024-12-01"), 20241201, "2024-12"),
            (9870115, day("0987-01-01"), 9870101, "0987-01"),
            (None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("elapsed", "as_of", "expected"),
    [
        (
            dates.whole_months,
            JUNE_30,
            {"2025-05-31": 1, "2025-06-01": 0, "2025-07-15": -1},
        ),
        (dates.whole_months, day("2025-06-15"), {"2025-05-15": 1, "2025-05-16": 0}),
        (
            dates.whole_years,
            JUNE_30,
            {"2007-06-30": 18, "2007-07-01": 17, "2025-07-01": -1},
        ),
    ],
)
def test_elapsed_months_and_years_round_down(spark, elapsed, as_of, expected):
    expected = {day(iso_date): count for iso_date, count in expected.items()}
    assert evaluate(spark, elapsed("value", as_of), expected, "date") == expected


def test_age_bands_include_upper_bound(spark):
    expected = {-1: "0-18", 18: "0-18", 19: "19-23", 58: "54-58", 59: "59+", None: None}
    assert evaluate(spark, classify.age_band("value"), expected, "int") == expected


def test_event_classes_are_never_null(spark):
    expected = [
        ("PRONTO-SOCORRO", "NUTRICAO", "URGENCIA", True),
        ("PRONTO-SOCORRO", "ONCOLOGIA", "URGENCIA", False),
        ("PRONTO-SOCORRO", None, "URGENCIA", False),
        ("EXAME DE IMAGEM", "PEDIATRIA", "DIAGNOSTICO", False),
        ("CIRURGIA", None, "HOSPITALAR", False),
        (None, "PEDIATRIA", "ELETIVO", False),
    ]
    claims_df = create_df(
        spark, [row[:2] for row in expected], "tipo_evento string, especialidade string"
    )
    actual = claims_df.select(
        "*", classify.event_group(), classify.is_avoidable_visit()
    )
    assert_same_rows(actual, expected)


def test_risk_bands_use_exact_ratio(spark):
    cases = [
        ("69.99", "100", "acceptable"),
        ("0.07", "0.10", "alert"),
        ("6999999999999999999.99", "10000000000000000000", "acceptable"),
        ("100", "100", "critical"),
        ("-80", "-100", "alert"),
        ("80", "-100", "acceptable"),
        ("5", "0", None),
    ]
    expected = [
        (Decimal(cost), Decimal(premium), band) for cost, premium, band in cases
    ]
    totals_df = create_df(
        spark,
        [row[:2] for row in expected],
        "cost decimal(28,2), premium decimal(28,2)",
    )
    assert_same_rows(
        totals_df.select("*", classify.risk_band("cost", "premium")), expected
    )


def test_money_ratio_is_identical_for_equivalent_fractions(spark):
    rows = [(Decimal(cents) / 100, Decimal(3 * cents) / 100) for cents in range(1, 500)]
    fractions_df = create_df(spark, rows, "part decimal(28,2), whole decimal(28,2)")
    assert (
        fractions_df.select(measures.money_ratio("part", "whole")).distinct().count()
        == 1
    )


def test_sums_and_correlations_handle_edge_cases(spark):
    rows = [(2**63 - 1, 0.1, 1), (5, 0.1, 2), (1, 0.7, None)]
    actual = create_df(spark, rows, "n long, x double, y int").agg(
        measures.try_sum_integers("n"),
        measures.money_sum("y", F.lit(False)),
        measures.pearson("x", "y"),
        measures.pearson("n", "y"),
    )
    assert_same_rows(actual, [(None, 0, None, -1.0)])


@pytest.mark.parametrize(
    ("render", "kind", "expected"),
    [
        (
            display.display_name,
            "string",
            {
                "INTERNACAO": "Internação",
                "PRONTO-SOCORRO": "Pronto-socorro",
                "EXAME  DE\tIMAGEM\n": "Exame de Imagem",
                "DA ÑU X": "da Ñu x",
                "DO": "do",
                "": "",
            },
        ),
        (
            display.display_amount,
            "decimal(18,2)",
            {
                Decimal("1234.5"): "1.234,50",
                Decimal(0): "0,00",
                Decimal("-0.05"): "-0,05",
            },
        ),
        (display.display_day, "date", {day("2024-03-05"): "05/03"}),
        (
            display.company_code,
            "string",
            {"A EMPRESA\tK_7  LTDA ME": "K_7", "EMPRESA Ñ LTDA": None, "GRUPO X": None},
        ),
    ],
)
def test_display_formatting(spark, render, kind, expected):
    expected = {**expected, None: None}
    assert evaluate(spark, render("value"), expected, kind) == expected


def p_values(spark, p_value_fn, cases):
    return (
        create_df(spark, cases, "x double, dof long")
        .select("*", p_value_fn("x", "dof"))
        .collect()
    )


def test_chi_square_tail(spark):
    cases = product([0.001, 1, 5.4, 30, 390, 1200], [1, 2, 3, 10, 27, 400])
    for statistic, dof, actual in p_values(spark, tails.chi_square_p_value, cases):
        assert math.isclose(
            actual, brute_force.chi_square_tail(statistic, dof), rel_tol=1e-10
        )


def test_correlation_tail(spark):
    cases = product([0, 0.001, -0.038, 0.3, 0.7], [1, 2, 3, 30, 1422])
    for correlation, dof, actual in p_values(spark, tails.correlation_p_value, cases):
        assert math.isclose(
            actual, brute_force.correlation_tail(correlation, dof), rel_tol=1e-9
        )


def test_correlation_tail_converges_to_normal_for_large_samples(spark):
    cases = [(z / math.sqrt(10**11), 10**11) for z in (0.5, 1.7, 1.8, 6)]
    for correlation, dof, actual in p_values(spark, tails.correlation_p_value, cases):
        assert math.isclose(
            actual, math.erfc(correlation * math.sqrt(dof / 2)), rel_tol=1e-4
        )


def test_p_values_propagate_nulls_and_flush_tiny_values_to_zero(spark):
    actual = evaluate(
        spark, tails.chi_square_p_value("value", F.lit(2)), [2, 1400, None], "double"
    )
    assert actual == {2: pytest.approx(math.exp(-1)), 1400: 0.0, None: None}


def test_title_case_matches_python_str_title(spark):
    names = ["ZULE DE NOR-BRA", "D'ÁVILA  3X\tÑU", "JOSÉE", ""]
    expected = {None: None, **{name: name.title() for name in names}}
    assert evaluate(spark, display.title_case("value"), expected) == expected


def test_display_reais_rounds_half_to_even_and_preserves_sign(spark):
    cases = {
        "1234.50": "R$ 1.234",
        "1235.50": "R$ 1.236",
        "-0.40": "R$ -0",
        "0": "R$ 0",
    }
    expected = {None: None, **{Decimal(amount): text for amount, text in cases.items()}}
    assert (
        evaluate(spark, display.display_reais("value"), expected, "decimal(18,2)")
        == expected
    )
