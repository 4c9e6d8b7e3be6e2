"""Data profiling and data quality metrics for arbitrary tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.measures import (
    MONEY_TOTAL,
    count_sum,
    money_sum,
    alias_columns,
    percent,
)
from coverlake.functions.quoting import quoted, sql_string_literal
from coverlake.operators.summaries import union_by_name


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return each text column's position and its row, non-empty, distinct and character counts."""
    cells_df = df.select(
        F.posexplode(F.array(*map(quoted, df.columns))).alias("index", "value")
    )
    value_counts_df = cells_df.groupBy("index", "value").count()
    # Placeholder rows with a null count keep the columns of an empty table in the result.
    placeholders_df = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id) AS index"
    )
    is_non_empty = F.col("value") != ""
    measures = {
        "row_count": count_sum("count"),
        "filled_count": count_sum("count", is_non_empty),
        "distinct_count": F.count_if(is_non_empty),
        "total_chars": count_sum(F.length("value") * F.col("count")),
    }
    index = F.col("index")
    return (
        union_by_name(value_counts_df, placeholders_df)
        .groupBy("index")
        .agg(*alias_columns(**measures))
        .select(
            *alias_columns(
                column_name=F.lit(df.columns)[index], column_position=index + 1
            ),
            *measures,
        )
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Count each text column's numeric values and infer the narrowest type that fits the column."""

    def build_counts_sql(column: str) -> str:
        value = f"trim({quoted(column)})"
        is_number = rf"{value} RLIKE r'^[+-]?\d+(\.\d+)?\z'"
        fits_bigint = (
            f"NOT contains({value}, '.') AND try_cast({value} AS BIGINT) IS NOT NULL"
        )
        return f"""named_struct(
            'column_name', {sql_string_literal(column)},
            'filled_count', count_if({value} != ''),
            'integer_count', count_if({is_number} AND {fits_bigint}),
            'number_count', count_if({is_number}))"""

    inferred_type = F.expr("""CASE WHEN filled_count = 0 THEN 'string'
                WHEN integer_count = filled_count THEN 'bigint'
                WHEN number_count = filled_count THEN 'double'
                ELSE 'string' END""")
    return (
        df.selectExpr(
            f"array({', '.join(map(build_counts_sql, df.columns))}) AS columns"
        )
        .select(F.inline("columns"))
        .withColumn("inferred_type", inferred_type)
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each text column to the type inferred by :func:`infer_column_types`."""
    types = dict(
        infer_column_types(df).select("column_name", "inferred_type").collect()
    )
    return df.select(
        *(F.col(quoted(name)).try_cast(types[name]).alias(name) for name in types)
    )


def find_unparseable_values(
    raw_df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Return each non-null ``raw_value`` that parses to null, with its ``occurrences``."""
    unparseable_values = (
        F.when(parser(column).isNull(), F.col(quoted(column))).alias(column)
        for column, parser in parsers.items()
    )
    return (
        raw_df.select(*unparseable_values)
        .unpivot([], None, "column_name", "raw_value")
        .dropna()
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("occurrences"))
    )


def count_duplicates_by_type(
    raw_df: DataFrame, clean_fn: Callable[[DataFrame], DataFrame], id_col: str
) -> DataFrame:
    """Return one row counting exact duplicates, duplicates after cleaning, and conflicting ids.

    ``clean_fn`` must preserve the raw column names and pass through any additional columns.
    """
    has_id = F.isnotnull(id_col)
    columns = [quoted(column) for column in raw_df.columns]
    return (
        clean_fn(raw_df.groupBy(*columns).agg(F.count("*").alias("_raw")))
        .groupBy(*columns)
        .agg(*alias_columns(_raw=F.sum("_raw"), _spellings=F.count("*")))
        .groupBy(id_col)
        .agg(
            *alias_columns(
                raw=F.sum("_raw"), spellings=F.sum("_spellings"), versions=F.count("*")
            )
        )
        .agg(
            *alias_columns(
                raw_rows=count_sum("raw"),
                exact_repeats=count_sum(F.expr("raw - spellings")),
                spelling_repeats=count_sum(F.expr("spellings - versions")),
                rows_without_id=count_sum("spellings", ~has_id),
                distinct_ids=F.count(id_col),
                conflicting_ids=F.count_if(has_id & (F.col("versions") > 1)),
            )
        )
    )


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str, amount_col: str | None = None
) -> DataFrame:
    """Return one row counting child rows whose ``key`` is null or missing from ``parent_df``."""
    is_orphan = F.isnotnull(key) & F.isnull("is_parent")
    child_measures_df = child_df.select(
        key, *alias_columns(rows=F.lit(1), amount=amount_col or F.lit(0))
    )
    return (
        union_by_name(
            child_measures_df, parent_df.select(key, F.lit(True).alias("is_parent"))
        )
        .groupBy(key)
        .agg(
            *alias_columns(
                rows=F.sum("rows"), amount=F.sum("amount"), is_parent=F.max("is_parent")
            )
        )
        .agg(
            *alias_columns(
                child_rows=count_sum("rows"),
                null_key_rows=count_sum("rows", F.isnull(key)),
                orphan_rows=count_sum("rows", is_orphan),
                orphan_keys=F.count_if(is_orphan),
                orphan_amount=(
                    money_sum("amount", is_orphan)
                    if amount_col
                    else F.lit(None).cast(MONEY_TOTAL)
                ),
            )
        )
    )


def measure_missingness(df: DataFrame, entity_col: str) -> DataFrame:
    """For each column, count the null rows and the entities with any or all values null.

    If a column is either always or never null within each entity, the likely cause is missing
    registry data rather than data entry errors.
    """
    null_count_cols = {
        column: f"_nulls_{index}" for index, column in enumerate(df.columns)
    }
    entity_counts_df = df.groupBy(entity_col).agg(
        F.count("*").alias("_rows"),
        *(
            F.expr(f"count(*) - count({quoted(column)}) AS {alias}")
            for column, alias in null_count_cols.items()
        ),
    )
    column_stats_sql = ", ".join(
        f"""named_struct(
            'column_name', {sql_string_literal(column)},
            'null_rows', coalesce(sum({alias}), 0),
            'entities_affected', count_if({alias} > 0),
            'entities_all_null', count_if({alias} = _rows))"""
        for column, alias in null_count_cols.items()
    )
    return (
        entity_counts_df.selectExpr(
            f"array({column_stats_sql}) AS columns", "sum(_rows) AS all_rows"
        )
        .select(F.inline("columns"), "all_rows")
        .select(
            "column_name",
            "null_rows",
            percent("null_rows", "all_rows").alias("pct_rows"),
            "entities_affected",
            "entities_all_null",
            F.expr("entities_affected = entities_all_null AS all_or_nothing"),
        )
    )


def check_dependency(df: DataFrame, determinant: str, dependent: str) -> DataFrame:
    """Return one row reporting whether ``determinant`` functionally determines ``dependent``."""
    return (
        df.filter(F.isnotnull(determinant) & F.isnotnull(dependent))
        .select(determinant, dependent)
        .distinct()
        .groupBy(determinant)
        .agg(F.count("*").alias("_dependents"))
        .selectExpr(
            "count(*) AS determinant_values",
            "count_if(_dependents > 1) AS violating_values",
            "count_if(_dependents > 1) = 0 AS holds",
        )
    )
