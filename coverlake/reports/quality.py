"""Data quality audits: types, duplicates, orphans, missing values and functional dependencies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.classify import EMERGENCY_VISIT
from coverlake.operators.profiling import (
    check_dependency,
    count_orphans,
    count_duplicates_by_type,
    find_unparseable_values,
    infer_column_types,
    measure_missingness,
)
from coverlake.operators.summaries import with_label_columns, union_by_name
from coverlake.plans.entities import (
    BROKERS,
    CLAIMS,
    COMPANIES,
    CONTRACTS,
    ENTITIES,
    INSURERS,
    MEMBERS,
    PLANS,
    Entity,
)
from coverlake.plans.gold import NaturalKeyGoldModel
from coverlake.plans.portfolio import (
    Source,
    open_extracts,
    open_portfolio,
    with_event_classes,
)
from coverlake.plans.usage import with_member_attributes
from coverlake.session import run_concurrently
from coverlake.sources.storage import materialize

# Every foreign key, as (child entity, parent entity, the child's amount column if any).
FOREIGN_KEY_RELATIONSHIPS = (
    (CLAIMS, MEMBERS, "valor_sinistro"),
    (MEMBERS, CONTRACTS, None),
    (MEMBERS, COMPANIES, None),
    (CONTRACTS, COMPANIES, "valor_mensal"),
    (CONTRACTS, PLANS, "valor_mensal"),
    (CONTRACTS, BROKERS, "valor_mensal"),
    (PLANS, INSURERS, None),
)


def bronze_schema_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each raw column's type and report how many of its values parse as numbers.

    Scans every row, because a single malformed value is enough to break a typed read.
    """
    return _audit_extracts(
        spark, source, lambda entity, raw_df: infer_column_types(raw_df)
    )


def duplicate_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per extract, the exact duplicates that cleaning drops and the duplicates left over."""
    return _audit_extracts(
        spark,
        source,
        lambda entity, raw_df: count_duplicates_by_type(
            raw_df, entity.clean, entity.id_column
        ),
    )


def unreadable_values(spark: SparkSession, source: Source) -> DataFrame:
    """List every raw value that cleaning converts to null, with its raw row count.

    Intended as feedback for the upstream producer of the extracts.
    """
    return _audit_extracts(
        spark,
        source,
        lambda entity, raw_df: find_unparseable_values(raw_df, entity.rules),
    )


def orphan_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows with a null or unmatched foreign key for each silver table relationship."""
    portfolio = open_portfolio(spark, source)
    return union_by_name(
        *(
            with_label_columns(
                count_orphans(
                    portfolio.silver(child),
                    portfolio.scan(parent),
                    parent.id_column,
                    amount_column,
                ),
                child_table=child.silver_table,
                key_column=parent.id_column,
            )
            for child, parent, amount_column in FOREIGN_KEY_RELATIONSHIPS
        )
    )


def missingness_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in each column of the wide claims table, by claim and by member.

    Missingness that is ``all_or_nothing`` per member is systematic and biases any breakdown by
    that column.
    """
    claims = NaturalKeyGoldModel(open_portfolio(spark, source)).claims_wide()
    null_stats = measure_missingness(
        claims.filter("sk_beneficiario IS NOT NULL"), "sk_beneficiario"
    )
    return null_stats.withColumnsRenamed(
        {
            "entities_affected": "members_affected",
            "entities_all_null": "members_all_null",
        }
    )


def dependency_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check for functional dependencies between columns in the claims data.

    Shows that an emergency visit's specialty determines the avoidable flag, and checks whether
    each contract maps to one company and each company name to one size. Duplicates cannot affect
    the result, so only distinct event kinds and claimants are checked.
    """
    portfolio = open_portfolio(spark, source)
    event_kinds = with_event_classes(portfolio.event_kinds())
    claimants = portfolio.scan(CLAIMS).select("beneficiario_id").distinct()
    members = with_member_attributes(portfolio, claimants, "contrato_id", "empresa_id")
    employers = materialize(
        portfolio.link(members, MEMBERS, portfolio.companies, "empresa_id", "inner")
        .selectExpr("contrato_id", "empresa_id AS sk_empresa", "empresa_nome", "porte")
        .distinct()
    )
    emergency_visits = event_kinds.filter(F.col("tipo_evento") == EMERGENCY_VISIT)
    checks = (
        ("er", emergency_visits, "especialidade", "flag_ps_evitavel"),
        ("all", event_kinds, "especialidade", "flag_ps_evitavel"),
        ("all", employers, "contrato_id", "sk_empresa"),
        ("all", employers, "empresa_nome", "porte"),
    )
    return union_by_name(
        *(
            with_label_columns(
                check_dependency(df, lhs, rhs),
                scope=scope,
                determinant=lhs,
                dependent=rhs,
            )
            for scope, df, lhs, rhs in checks
        )
    )


def _audit_extracts(
    spark: SparkSession,
    source: Source,
    audit_fn: Callable[[Entity, DataFrame], DataFrame],
) -> DataFrame:
    extracts = open_extracts(spark, source)

    def audit_entity(entity: Entity) -> DataFrame:
        return with_label_columns(
            audit_fn(entity, extracts.raw(entity)), table_name=entity.raw_table
        )

    return union_by_name(*run_concurrently(spark, audit_entity, ENTITIES))
