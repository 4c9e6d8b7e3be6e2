"""The stored gold tables as a source for reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from coverlake.functions.dates import Period, date_from_key
from coverlake.operators.joins import HotKeyDetector, lookup_join
from coverlake.plans.entities import (
    BROKERS,
    COMPANIES,
    CONTRACTS,
    STANDARD_CONVENTIONS,
    Conventions,
    Entity,
)
from coverlake.plans.portfolio import DEFAULT_AS_OF, DEFAULT_CALENDAR, Portfolio

_DIMENSIONS = {COMPANIES: "dim_empresa", BROKERS: "dim_corretor"}
_CONTRACT_DATE_COLUMNS = ("data_venda", "vigencia_inicio", "vigencia_fim")


class GoldPortfolio(Portfolio):
    """A portfolio backed only by the nine gold tables, keyed by name.

    Gold claims are already joined and aggregated by contract month, so the reports in
    :mod:`coverlake.jobs.reporting` are much cheaper to run than on silver. Gold does not retain
    orphaned foreign keys or the contract ids of members without claims. Reports that need those
    raise ``TypeError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        as_of: date = DEFAULT_AS_OF,
        calendar: Period = DEFAULT_CALENDAR,
        conventions: Conventions = STANDARD_CONVENTIONS,
    ) -> None:
        super().__init__(spark, as_of, calendar, conventions)
        self.tables = tables
        self._fact_probes = {
            name: HotKeyDetector(table) for name, table in tables.items()
        }

    def silver(self, entity: Entity) -> DataFrame:
        raise TypeError(
            f"This needs {entity.silver_table}, for which gold cannot stand in."
        )

    def scan(self, entity: Entity) -> DataFrame:
        if entity == CONTRACTS:
            return self._sold_contracts
        return (
            self.tables[_DIMENSIONS[entity]]
            if entity in _DIMENSIONS
            else self.silver(entity)
        )

    def registry(self, entity: Entity, *columns: str) -> DataFrame:
        key, *non_key_columns = entity.columns
        return self.scan(entity).select(key, *(columns or non_key_columns))

    def link(
        self,
        df: DataFrame,
        grain: Entity,
        lookup_df: DataFrame,
        join_key: str,
        how: str = "left",
    ) -> DataFrame:
        # Resolving natural keys in gold requires joins, so hot-key detection is no cheaper on a scan.
        return lookup_join(df, lookup_df, join_key, how)

    @property
    def plans(self) -> DataFrame:
        return self.tables["dim_plano"].drop("sk_plano")

    @property
    def care(self) -> DataFrame:
        claims = self.with_dimension(self.tables["fct_utilizacao"], "dim_evento_saude")
        return claims.withColumn("data_evento", date_from_key("sk_data_evento"))

    def with_dimension(
        self, df: DataFrame, dimension: str, fact: str = "fct_utilizacao"
    ) -> DataFrame:
        """Join a dimension on its surrogate key to rows from ``fact``, splitting hot keys."""
        dim_df = self.tables[dimension]
        return lookup_join(df, dim_df, dim_df.columns[0], probe=self._fact_probes[fact])

    @cached_property
    def _sold_contracts(self) -> DataFrame:
        contracts = self.tables["fct_contratos"]
        for dimension in ("dim_empresa", "dim_plano", "dim_corretor"):
            contracts = self.with_dimension(contracts, dimension, "fct_contratos")
        date_columns = {
            name: date_from_key(f"sk_{name}") for name in _CONTRACT_DATE_COLUMNS
        }
        return contracts.withColumns(date_columns)
