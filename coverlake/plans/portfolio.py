"""Access to the seven cleaned entities of a portfolio as of a reference date."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.classify import (
    age_band,
    event_group,
    has_copay,
    is_avoidable_visit,
)
from coverlake.functions.dates import Period, whole_months, whole_years
from coverlake.operators.dedup import first_per_key
from coverlake.operators.joins import HotKeyDetector, lookup_join
from coverlake.plans.entities import (
    BROKERS,
    CLAIMS,
    COMPANIES,
    CONTRACTS,
    INSURERS,
    MEMBERS,
    PLANS,
    STANDARD_CONVENTIONS,
    Conventions,
    Entity,
)
from coverlake.sources.csv_files import build_string_schema
from coverlake.sources.storage import ScopedFrameCache, join_path, materialize

DEFAULT_AS_OF = date(2025, 6, 30)
DEFAULT_CALENDAR = Period(date(2021, 1, 1), date(2027, 12, 31))

EVENT_LABELS = ("tipo_evento", "especialidade")


class Portfolio(ABC):
    """Base data source for all reports. Tables are computed lazily.

    ``claims`` holds every silver claim. The registries (``members``, ``contracts``, ``companies``,
    ``brokers``, ``plans``) hold exactly one row per id, so joins to them never fan out.
    They are joined on natural keys, avoiding the sorts needed to generate gold surrogate keys.

    Attributes:
        as_of: reference date for ages, tenures and trailing periods. The system clock is not used.
        calendar: date range of the date dimension.
        steps: cache of intermediate DataFrames shared by reports on this portfolio.
    """

    def __init__(
        self,
        spark: SparkSession,
        as_of: date,
        calendar: Period,
        conventions: Conventions,
    ) -> None:
        self.spark = spark
        self.as_of = as_of
        self.calendar = calendar
        self.conventions = conventions
        self.steps = ScopedFrameCache()
        self._probes: dict[Entity, HotKeyDetector] = {}

    @abstractmethod
    def silver(self, entity: Entity) -> DataFrame:
        """Return an entity's cleaned rows with exact duplicates removed."""

    @abstractmethod
    def scan(self, entity: Entity) -> DataFrame:
        """Return an entity's cleaned rows without a shuffle. Duplicates may remain."""

    def reusable(self, claims: DataFrame) -> DataFrame:
        """Return a selection of ``claims`` in a form that is cheap to read repeatedly."""
        return claims

    def event_kinds(self) -> DataFrame:
        """Return the distinct (event type, specialty) pairs in the claims."""
        return self.scan(CLAIMS).select(*EVENT_LABELS).distinct()

    @property
    def claims(self) -> DataFrame:
        """Silver claims with their event group and avoidable-visit flag."""
        silver = self.silver(CLAIMS)
        return self.steps.get(
            "claims", lambda: with_event_classes(silver.select(*CLAIMS.columns))
        )

    @property
    def care(self) -> DataFrame:
        """Claims for reports that do not need member ids."""
        return self.claims

    @cached_property
    def members(self) -> DataFrame:
        """Members with their age, age band and active flag."""
        return self.with_member_status(self.registry(MEMBERS))

    @cached_property
    def contracts(self) -> DataFrame:
        """Contracts of every status."""
        return self.registry(CONTRACTS)

    @cached_property
    def companies(self) -> DataFrame:
        """Client companies, with or without contracts."""
        return self.registry(COMPANIES)

    @cached_property
    def brokers(self) -> DataFrame:
        """Brokers with their tenure in months."""
        tenure = whole_months("data_admissao", self.as_of)
        return self.registry(BROKERS).withColumn("meses_de_casa", tenure)

    @cached_property
    def plans(self) -> DataFrame:
        """Plans with their copay flag and their insurer's name."""
        plans = self.registry(PLANS).withColumn(
            "flag_coparticipacao", has_copay("coparticipacao")
        )
        return self.link(plans, PLANS, self.registry(INSURERS), "operadora_id")

    def registry(self, entity: Entity, *columns: str) -> DataFrame:
        """Deduplicate an entity by id and select the given columns (all by default).

        The source does not indicate which record is latest, so the first in sort order is kept.
        Columns after the last requested one are pruned: they could only break ties between rows
        that produce the same output.
        """
        key, *sort_columns = entity.columns
        columns = columns or sort_columns
        sort_columns = sort_columns[: max(map(sort_columns.index, columns)) + 1]
        return first_per_key(self.scan(entity), key, sort_columns).select(key, *columns)

    def with_member_status(self, members: DataFrame) -> DataFrame:
        """Set each member's age, age band and active flag for the ``as_of`` date."""
        is_active = F.coalesce(F.col("data_cancelamento") > self.as_of, F.lit(True))
        members_with_age = members.withColumn(
            "idade", whole_years("data_nascimento", self.as_of)
        )
        band = age_band("idade", self.conventions.unknown_age_band)
        return members_with_age.withColumns(
            {"faixa_etaria": band, "flag_ativo": is_active}
        )

    def contract_plans(self, plans: DataFrame) -> DataFrame:
        """Return each ``contrato_id`` joined to its plan's columns."""
        return self.link(
            self.registry(CONTRACTS, "plano_id"), CONTRACTS, plans, "plano_id"
        )

    def ids(self, entity: Entity) -> DataFrame:
        """Return an entity's distinct ids; cheaper than its registry for existence checks."""
        return self.scan(entity).select(entity.id_column).dropna().distinct()

    def link(
        self,
        df: DataFrame,
        grain: Entity,
        lookup_df: DataFrame,
        join_key: str,
        how: str = "left",
    ) -> DataFrame:
        """Join ``lookup_df`` to a DataFrame at the given entity's grain, splitting hot keys."""
        detector = self._probes.setdefault(grain, HotKeyDetector(self.scan(grain)))
        return lookup_join(df, lookup_df, join_key, how, probe=detector)

    def trailing_months(self, months: int) -> Period:
        """Return the period of ``months`` months ending on ``as_of``."""
        return Period.trailing_months(self.as_of, months)

    def accounting_months(self, months: int) -> Period:
        """Return the period of ``months`` full calendar months ending with the ``as_of`` month."""
        return Period.accounting_months(self.as_of, months)


class RawPortfolio(Portfolio):
    """A portfolio that cleans raw extracts on read.

    Args:
        extracts: a directory with one ``raw_<entity>.parquet`` per entity, or string-typed
            DataFrames keyed by ``raw_<entity>`` name, such as the tables of a bronze layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        extracts: str | PathLike | Mapping[str, DataFrame],
        as_of: date = DEFAULT_AS_OF,
        calendar: Period = DEFAULT_CALENDAR,
        conventions: Conventions = STANDARD_CONVENTIONS,
    ) -> None:
        super().__init__(spark, as_of, calendar, conventions)
        self._extracts = extracts
        self._scans: dict[Entity, DataFrame] = {}

    def raw(self, entity: Entity, extra_columns: bool = True) -> DataFrame:
        """Read an entity's raw extract. Excluding extra columns skips schema inference."""
        if isinstance(self._extracts, Mapping):
            extract = self._extracts[entity.raw_table]
            return extract if extra_columns else extract.select(*entity.columns)
        reader = self.spark.read
        if not extra_columns:
            reader = reader.schema(build_string_schema(entity.columns))
        return reader.parquet(get_parquet_extract_path(self._extracts, entity))

    def silver(self, entity: Entity) -> DataFrame:
        return self.steps.get(
            entity.silver_table,
            lambda: entity.silver(self.raw(entity), self.conventions),
        )

    def scan(self, entity: Entity) -> DataFrame:
        if entity not in self._scans:
            raw = self.raw(entity, extra_columns=False)
            self._scans[entity] = entity.clean(raw, self.conventions)
        return self._scans[entity]

    def reusable(self, claims: DataFrame) -> DataFrame:
        return materialize(claims)

    def event_kinds(self) -> DataFrame:
        # Deduplicate first so cleaning runs once per raw label pair instead of once per claim.
        raw_labels = (
            self.raw(CLAIMS, extra_columns=False).select(*EVENT_LABELS).distinct()
        )
        label_entity = Entity(
            CLAIMS.name, {label: CLAIMS.rules[label] for label in EVENT_LABELS}
        )
        return label_entity.clean(raw_labels, self.conventions).distinct()


class StoredPortfolio(Portfolio):
    """A portfolio backed by stored silver tables, keyed by ``silver_<entity>`` name."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        as_of: date = DEFAULT_AS_OF,
        calendar: Period = DEFAULT_CALENDAR,
        conventions: Conventions = STANDARD_CONVENTIONS,
    ) -> None:
        super().__init__(spark, as_of, calendar, conventions)
        self._tables = tables

    def silver(self, entity: Entity) -> DataFrame:
        return self._tables[entity.silver_table]

    def scan(self, entity: Entity) -> DataFrame:
        return self.silver(entity)


# Report input: a directory of Parquet extracts or a preconfigured portfolio.
Source = str | PathLike | Portfolio


def open_portfolio(spark: SparkSession, source: Source) -> Portfolio:
    """Resolve ``source`` to a portfolio."""
    return source if isinstance(source, Portfolio) else RawPortfolio(spark, source)


def open_extracts(spark: SparkSession, source: Source) -> RawPortfolio:
    """Like :func:`open_portfolio`, but raise ``TypeError`` unless backed by raw extracts."""
    portfolio = open_portfolio(spark, source)
    if not isinstance(portfolio, RawPortfolio):
        raise TypeError("This needs the raw extracts, not stored tables.")
    return portfolio


def get_parquet_extract_path(extracts_dir: str | PathLike, entity: Entity) -> str:
    """Return the path of an entity's Parquet extract under ``extracts_dir``."""
    return join_path(extracts_dir, f"{entity.raw_table}.parquet")


def with_event_classes(claims: DataFrame) -> DataFrame:
    """Add ``grupo_evento`` and ``flag_ps_evitavel``, derived from event type and specialty."""
    return claims.withColumns(
        {"grupo_evento": event_group(), "flag_ps_evitavel": is_avoidable_visit()}
    )
