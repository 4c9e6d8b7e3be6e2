"""Brazilian Portuguese (pt-BR) display formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Overrides for cleaned labels whose display names cannot be derived by capitalization alone.
DISPLAY_NAMES = {
    "INTERNACAO": "Internação",
    "EXAME DE IMAGEM": "Exame de imagem",
    "CLINICA GERAL": "Clínica geral",
}

# Portuguese prepositions that stay lowercase inside a name.
PREPOSITIONS = ("de", "da", "do")

# Matches a registered company name and captures the company's short code.
COMPANY_NAME_PATTERN = r"EMPRESA\s+(\w+)\s+LTDA"

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def display_name(label: str) -> Column:
    """Format a cleaned label for display: ``SALA DE CIRURGIA`` becomes ``Sala de Cirurgia``."""
    overrides = F.create_map(
        *(F.lit(text) for pair in DISPLAY_NAMES.items() for text in pair)
    )
    words = F.regexp_extract_all(F.lower(label), F.lit(r"\S+"), 0)
    # Fast path: most labels are a single word and need no splitting.
    return F.coalesce(
        F.try_element_at(overrides, F.col(label)),
        F.when(~F.col(label).rlike(r"\s"), _capitalize_word(F.lower(label))),
        F.array_join(F.transform(words, _capitalize_word), " "),
    )


def display_amount(amount: Column | str, decimals: int = 2) -> Column:
    """Format a number with Brazilian separators, such as ``1.234,50``."""
    return F.translate(F.format_number(amount, decimals), ",.", ".,")


def display_reais(amount: str) -> Column:
    """Format an amount in whole reais using half-even rounding.

    Negative amounts keep their sign even when they round to zero.
    """
    sign = F.when(F.col(amount) < 0, "-").otherwise("")
    return F.concat(
        F.lit("R$ "), sign, display_amount(F.bround(F.abs(amount)), decimals=0)
    )


def title_case(name: str) -> Column:
    """Lowercase each letter that follows a cased letter, as in ``D'Ávila De Sá-Lima``."""

    def lowercase_after_first(token: Column) -> Column:
        rest = F.substr(token, F.lit(2))
        return F.concat(F.substring(token, 1, 1), F.lower(rest))

    tokens = F.regexp_extract_all(name, F.lit(rf"[{_CASED}]+|[^{_CASED}]+"), 0)
    return F.array_join(F.transform(tokens, lowercase_after_first), "")


def display_day(day: str) -> Column:
    """Format a date as ``dd/MM``."""
    day_of_month = F.dayofmonth(day).cast("string")
    month = F.month(day).cast("string")
    return F.concat(F.lpad(day_of_month, 2, "0"), F.lit("/"), F.lpad(month, 2, "0"))


def company_code(name: str) -> Column:
    """Extract the short code from a registered company name; null if the name does not match."""
    return F.nullif(F.regexp_extract(name, COMPANY_NAME_PATTERN, 1), F.lit(""))


def _capitalize_word(word: Column) -> Column:
    initial = F.substring(word, 1, 1)
    rest = F.substr(word, F.lit(2))
    return F.when(word.isin(*PREPOSITIONS), word).otherwise(
        F.concat(F.upper(initial), rest)
    )
