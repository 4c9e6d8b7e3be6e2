"""Quoting and escaping for SQL identifiers and string literals."""


def quoted(name: str) -> str:
    """Quote a SQL identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
