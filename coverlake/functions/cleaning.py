"""Rules that turn a raw text column into a typed one.

Each rule takes a column name and returns a native expression. A value that cannot be read becomes
null, whatever the session's ANSI setting.

These expressions run on every cell of every extract, so each one handles the common spelling first
and keeps regular expressions and failing casts, which cost far more, for the rest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.functions.quoting import quoted, sql_string_literal

# The accented letters of Portuguese, and the plain letter that each one folds to.
ACCENTED_LETTERS = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
PLAIN_LETTERS = "AAAAAEEEEIIIIOOOOOUUUUC"

# Sex as it is spelt out in the member registry, and its one-letter code.
SEX_CODES = {"FEMININO": "F", "MASCULINO": "M"}

# Brazil's 26 states and the federal district, with their official two-letter codes.
STATE_CODES = {
    "ACRE": "AC",
    "ALAGOAS": "AL",
    "AMAPA": "AP",
    "AMAZONAS": "AM",
    "BAHIA": "BA",
    "CEARA": "CE",
    "DISTRITO FEDERAL": "DF",
    "ESPIRITO SANTO": "ES",
    "GOIAS": "GO",
    "MARANHAO": "MA",
    "MATO GROSSO": "MT",
    "MATO GROSSO DO SUL": "MS",
    "MINAS GERAIS": "MG",
    "PARA": "PA",
    "PARAIBA": "PB",
    "PARANA": "PR",
    "PERNAMBUCO": "PE",
    "PIAUI": "PI",
    "RIO DE JANEIRO": "RJ",
    "RIO GRANDE DO NORTE": "RN",
    "RIO GRANDE DO SUL": "RS",
    "RONDONIA": "RO",
    "RORAIMA": "RR",
    "SANTA CATARINA": "SC",
    "SAO PAULO": "SP",
    "SERGIPE": "SE",
    "TOCANTINS": "TO",
}


def clean_id(column: str) -> Column:
    """The digits of a value as a 64-bit integer: ``EMP-007`` is 7 and ``1.442`` is 1442."""
    text = quoted(column)
    looks_plain = f"{text} >= '0' AND {text} < ':' AND NOT contains({text}, '.')"
    return F.expr(f"""coalesce(
            CASE WHEN {looks_plain} THEN try_cast({text} AS BIGINT) END,
            try_cast(regexp_replace({text}, '[^0-9]', '') AS BIGINT))""")


def clean_count(column: str) -> Column:
    """A signed whole number with nothing but white space around it."""
    return F.expr(f"try_cast({quoted(column)} AS BIGINT)")


def clean_date(column: str) -> Column:
    """A real day written exactly as ``yyyy-MM-dd``, ``dd-MM-yyyy`` or ``dd/MM/yyyy``."""
    text = quoted(column)
    return F.expr(rf"""try_cast(CASE
            WHEN {text} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z' THEN {text}
            WHEN {text} RLIKE r'^\d\d([-/])\d\d\1(?!0000)\d{{4}}\z'
            THEN concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))
        END AS DATE)""")


def clean_money(column: str) -> Column:
    """An amount in reais, to the cent.

    A comma marks Brazilian notation, where dots group thousands: ``R$ 1.234,56`` is 1234.56.
    Without a comma the dot is the decimal point, so ``R$ 1.234`` is 1.23.
    """
    text = quoted(column)
    bare = rf"if(contains({text}, 'R$'), regexp_replace({text}, r'R\$\s*', ''), {text})"
    number = f"if(contains({text}, ','), replace(replace({bare}, '.', ''), ',', '.'), {bare})"
    # Even try_cast fails on an exponent in the millions; 9999 gives the same zero or overflow.
    tamed = rf"regexp_replace({number}, r'(?<=[eE][+-]?)0*[1-9]\d{{4,}}', '9999')"
    has_exponent = f"contains({text}, 'e') OR contains({text}, 'E')"
    return F.expr(f"try_cast(if({has_exponent}, {tamed}, {number}) AS DECIMAL(18, 2))")


def clean_code(column: str) -> Column:
    """A code without surrounding spaces, in upper case; accents stay."""
    return F.expr(_normalize_code_sql(column))


def clean_label(column: str) -> Column:
    """A label without Portuguese accents or surrounding spaces, in upper case."""
    return F.expr(_normalize_label_sql(column))


def clean_sex(column: str) -> Column:
    """``F`` or ``M`` where sex is spelt out; any other code passes through."""
    return F.expr(_recode_sql(_normalize_code_sql(column), SEX_CODES))


def clean_state(column: str) -> Column:
    """The two-letter code where a state is spelt out; any other label passes through."""
    return F.expr(_recode_sql(_normalize_label_sql(column), STATE_CODES))


def _normalize_code_sql(column: str) -> str:
    return f"upper(trim({quoted(column)}))"


def _normalize_label_sql(column: str) -> str:
    text = quoted(column)
    accented = ACCENTED_LETTERS + ACCENTED_LETTERS.lower()
    plain = PLAIN_LETTERS + PLAIN_LETTERS.lower()
    is_ascii = f"length({text}) = octet_length({text})"
    return f"upper(trim(if({is_ascii}, {text}, translate({text}, '{accented}', '{plain}'))))"


def _recode_sql(value: str, codes: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{sql_string_literal(name)}, {sql_string_literal(code)}"
        for name, code in codes.items()
    )
    return f"coalesce(try_element_at(map({pairs}), {value}), {value})"
