"""Test the cleaning rules. All malformed values are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlake import reports
from coverlake.functions import cleaning
from coverlake.plans.entities import INSURERS
from tests.odd_portfolio import generate_edge_case_rows
from tests.support import assert_same_rows, evaluate, create_df

MARCH_5 = date(2024, 3, 5)

EXAMPLES = {
    cleaning.clean_id: {
        "1442": 1442,
        " ID-007 ": 7,
        "-5": 5,
        "12.0": 120,
        "1 2": 12,
        "1e3": 13,
        "0" * 30 + "9": 9,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(["9223372036854775808", "abc", "", "١٢"]),
    },
    cleaning.clean_count: {
        " 8 ": 8,
        "\t+3\n": 3,
        "-1": -1,
        **dict.fromkeys(["12 vidas", "12.0", "1e2", "", "9" * 20]),
    },
    cleaning.clean_date: {
        **dict.fromkeys(["2024-03-05", "05-03-2024", "05/03/2024"], MARCH_5),
        "29/02/2024": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            ["5/3/2024", "29/02/2023", "2024-13-01", "05-03/2024", "2024/03/05"]
        ),
        **dict.fromkeys(
            [" 2024-03-05", "2024-03-05\n", "2024-03-05 10:00:00", "2024-03-5T"]
        ),
        **dict.fromkeys(["2024", "0000-01-01", "", "today"]),
    },
    cleaning.clean_money: {
        **dict.fromkeys(
            ["R$ 1.234,56", "1234.56", " R$  1234,56 "], Decimal("1234.56")
        ),
        **dict.fromkeys(["R$ 1.234", "1,234.56"], Decimal("1.23")),
        **dict.fromkeys(["-10,00", "R$ -10", "-R$ 10,00", "-1e1"], Decimal("-10.00")),
        "0,005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        **dict.fromkeys(["1e-30", "1e-2000000000"], Decimal("0.00")),
        **dict.fromkeys(
            ["1.234.567", "1,2,3", "", "R$ -", "NaN", "Infinity", "1e2000000000"]
        ),
        **dict.fromkeys(["9999999999999999.995", "9" * 19, "9" * 60, "1E+2147483647"]),
    },
    cleaning.clean_label: {
        " São Paulo ": "SAO PAULO",
        "a  b": "A  B",
        "ñ": "Ñ",
        "straße": "STRASSE",
        "Exame\t": "EXAME\t",
        "Exame ": "EXAME ",
        "saúde": "SAÚDE",
        " ": "",
    },
    cleaning.clean_code: {" em revisão ": "EM REVISÃO", "": ""},
    cleaning.clean_sex: {" feminino": "F", "Masculino": "M", "m": "M", "x": "X"},
    cleaning.clean_state: {
        "Pará": "PA",
        "paraná": "PR",
        "Mato Grosso do Sul ": "MS",
        "sp": "SP",
        "S. Paulo": "S. PAULO",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", EXAMPLES)
def test_rule_returns_expected_values(spark, rule, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = {**EXAMPLES[rule], None: None}
    assert evaluate(session, rule("value"), expected) == expected


def plain_id(text):
    digits = re.sub("[^0-9]", "", text)
    return int(digits) if digits and int(digits) < 2**63 else None


def plain_date(text):
    for date_format in ("%Y-%m-%d", "%d-%m-%Y", "%d/%m/%Y"):
        pattern = re.sub("%[md]", "[0-9]{2}", date_format.replace("%Y", "[0-9]{4}"))
        if re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def plain_money(text):
    number = re.sub(r"R\$\s*", "", text).strip()
    if "," in number:
        number = number.replace(".", "").replace(",", ".").strip()
    if (
        not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e\d)?", number)
        or abs(Decimal(number)) > 10**17
    ):
        return None
    amount = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**16 else None


def text_from_fragments(*fragments, most):
    return st.lists(st.sampled_from(fragments), max_size=most).map("".join)


DATE_PART = st.sampled_from(
    ["00", "02", "12", "13", "29", "31", "2", " 2", "2 ", "2024", "1900"]
)
DATE_SEPARATOR = st.sampled_from("--//.")


@pytest.mark.parametrize(
    ("rule", "plain", "texts"),
    [
        (
            cleaning.clean_id,
            plain_id,
            text_from_fragments(*"019 .-+eL\t", "92233720368", most=8),
        ),
        (
            cleaning.clean_money,
            plain_money,
            text_from_fragments(*"0159.,- ", "R$", "99999999", most=7),
        ),
        (
            cleaning.clean_date,
            plain_date,
            st.tuples(
                DATE_PART, DATE_SEPARATOR, DATE_PART, DATE_SEPARATOR, DATE_PART
            ).map("".join),
        ),
    ],
    ids=["id", "money", "date"],
)
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_optimized_rule_matches_reference_implementation(
    spark, rule, plain, texts, data
):
    values = data.draw(st.lists(texts, min_size=150, max_size=150))
    assert evaluate(spark, rule("value"), values) == {
        text: plain(text) for text in values
    }


def test_silver_drops_only_exact_duplicates_and_preserves_extra_columns(spark):
    raw_df = create_df(
        spark,
        [("1", "Sol", "a"), ("1", "Sol", "a"), ("01", "sol", "a"), ("1", "Sol", " b")],
        "operadora_id string, operadora_nome string, `extra.note` string",
    )
    assert_same_rows(
        INSURERS.silver(raw_df), [(1, "SOL", "a"), (1, "SOL", "a"), (1, "SOL", " b")]
    )


def test_unreadable_values_lists_values_rejected_by_reference_rules(spark, odd_folder):
    reference_rules = {
        cleaning.clean_id: plain_id,
        cleaning.clean_date: plain_date,
        cleaning.clean_money: plain_money,
        cleaning.clean_count: re.compile(r"\s*[+-]?\d{1,18}\s*").fullmatch,
    }
    rejected_counts = Counter(
        (entity.raw_table, column, value)
        for entity, rows in generate_edge_case_rows(seed=1).items()
        for row in rows
        for (column, rule), value in zip(entity.rules.items(), row)
        if value is not None and reference_rules.get(rule, str)(value) is None
    )
    actual = reports.unreadable_values(spark, odd_folder)
    assert_same_rows(actual, [(*key, count) for key, count in rejected_counts.items()])
