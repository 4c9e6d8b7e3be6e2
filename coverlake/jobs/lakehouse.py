"""Refresh pipeline from CSV extracts through the bronze, silver and gold layers.

Every run is an idempotent full refresh: the same input produces the same tables, regardless of
any complete or partial output from earlier runs. To recover from a failure, rerun the job.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.dates import Period, date_from_key
from coverlake.functions.measures import (
    MONEY_TOTAL,
    count_sum,
    money_sum,
    alias_columns,
)
from coverlake.functions.quoting import quoted
from coverlake.jobs.quarantine import (
    ValidatedLines,
    audit_line_counts,
    validate_csv_lines,
)
from coverlake.jobs.results import store_result
from coverlake.operators.dedup import count_duplicates
from coverlake.operators.joins import fits_broadcast
from coverlake.operators.profiling import profile_text_columns, with_inferred_types
from coverlake.operators.summaries import (
    with_label_columns,
    create_literal_df,
    union_by_name,
)
from coverlake.plans.entities import (
    CLAIMS,
    ENTITIES,
    STANDARD_CONVENTIONS,
    Conventions,
    Entity,
)
from coverlake.plans.gold import GOLD_TABLES, GoldModel
from coverlake.plans.portfolio import (
    DEFAULT_AS_OF,
    DEFAULT_CALENDAR,
    StoredPortfolio,
    get_parquet_extract_path,
)
from coverlake.plans.stored_gold import GoldPortfolio
from coverlake.session import run_concurrently
from coverlake.sources.csv_files import infer_extract_layout, validate_balanced_quotes
from coverlake.sources.layer import FILE_GROUP, Layer, new_version
from coverlake.sources.sizing import bulk_settings
from coverlake.sources.storage import join_path, allocate_scratch_path, scratch_scope

logger = logging.getLogger(__name__)

BRONZE_TABLES = tuple(entity.raw_table for entity in ENTITIES)
SILVER_TABLES = tuple(entity.silver_table for entity in ENTITIES)

# Control total column used to reconcile each fact table with its source.
CONTROL_AMOUNTS = {
    "fct_contratos": "valor_mensal",
    "fct_utilizacao": "valor_sinistro",
    "fct_mensal_contrato": "premio_competencia",
}

QUARANTINE_TABLE = "quarantine"

_PARTITION_DATE_RANGE = Period(date(2000, 1, 1), date(2099, 12, 31))


class StageError(RuntimeError):
    """Raised when a refresh stage fails. Downstream stages are not started."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"The {stage} stage failed; later stages were not started.")
        self.stage = stage


class Lakehouse:
    """Bronze, silver and gold layers, stored under ``root`` and registered in the given namespaces.

    Each stage reads the previous stage's tables by name and returns its own audit metrics.
    The namespaces default to ``bronze``, ``silver`` and ``gold``. If ``root`` is omitted, data is
    written to scratch space and the default namespaces get a unique suffix to avoid collisions.
    Silver and gold use versioned Parquet unless a catalog-supported ``table_format`` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        bronze: str | None = None,
        silver: str | None = None,
        gold: str | None = None,
        table_format: str | None = None,
        conventions: Conventions = STANDARD_CONVENTIONS,
    ) -> None:
        suffix = "" if root else f"_{uuid.uuid4().hex[:12]}"
        self.spark = spark
        self.conventions = conventions
        self.root = root or allocate_scratch_path(spark, "lakehouse")

        def create_layer(
            name: str, namespace: str | None, layer_format: str | None
        ) -> Layer:
            return Layer(
                spark,
                namespace or name + suffix,
                join_path(self.root, name),
                layer_format,
            )

        self.bronze = create_layer("bronze", bronze, None)
        self.silver = create_layer("silver", silver, table_format)
        self.gold = create_layer("gold", gold, table_format)

    def refresh(
        self,
        input_root: str,
        as_of: date = DEFAULT_AS_OF,
        calendar: Period = DEFAULT_CALENDAR,
        *,
        single_line: bool = False,
    ) -> DataFrame:
        """Run all three stages on the CSV folders in ``input_root``, and return :meth:`listing`.

        Args:
            single_line: whether the source guarantees one record per line. If so, the extracts
                are loaded with :meth:`ingest_lines` instead of :meth:`ingest_csv`.

        Raises:
            StageError: for the first stage that fails. Downstream layers are left unchanged.
        """
        ingest = self.ingest_lines if single_line else self.ingest_csv
        ingest(input_root)
        input_counts = dict(
            self.refresh_silver().select("table_name", "rows_in").collect()
        )
        self.refresh_gold(as_of, calendar)
        return self.listing(
            {entity.raw_table: input_counts[entity.silver_table] for entity in ENTITIES}
        )

    def rebuild(
        self, as_of: date = DEFAULT_AS_OF, calendar: Period = DEFAULT_CALENDAR
    ) -> DataFrame:
        """Rebuild silver from bronze, then gold if silver succeeds. Return the gold audit."""
        self.refresh_silver()
        return self.refresh_gold(as_of, calendar)

    def ingest_csv(self, input_root: str) -> None:
        """Register each ``<input_root>/<entity>`` folder as an external bronze table of strings.

        Values may contain line breaks, so each file is read by a single task. A malformed record
        fails either this stage or the first stage that reads it.
        """

        def register_table(entity: Entity) -> None:
            folder = join_path(input_root, entity.name)
            schema, options = infer_extract_layout(self.spark, folder, entity.columns)
            validate_balanced_quotes(self.spark, folder)
            self.bronze.register_external(
                entity.raw_table, folder, "csv", schema, **options
            )

        with _stage("bronze"):
            run_concurrently(self.spark, register_table, ENTITIES)

    def ingest_lines(self, input_root: str) -> DataFrame:
        """Ingest CSV folders with one record per line, quarantining malformed lines.

        Files of any size can be split across tasks. Well-formed records are written uncleaned to
        the bronze tables, and malformed lines to the bronze ``quarantine`` table.

        Returns:
            The :func:`~coverlake.jobs.quarantine.audit_line_counts` result for the written data.
        """
        version = new_version()

        def write_table(name: str, df: DataFrame) -> DataFrame:
            return store_result(df, join_path(self.bronze.location, name, version))

        def register_table(name: str) -> None:
            location = join_path(self.bronze.location, name, version)
            self.bronze.register_external(name, location, "parquet")

        def ingest_entity(entity: Entity) -> ValidatedLines:
            lines = validate_csv_lines(
                self.spark, join_path(input_root, entity.name), entity.columns
            )
            return lines._replace(
                accepted=write_table(entity.raw_table, lines.accepted)
            )

        with _stage("bronze"):
            extracts = dict(
                zip(
                    BRONZE_TABLES, run_concurrently(self.spark, ingest_entity, ENTITIES)
                )
            )
            malformed_df = union_by_name(
                *(
                    with_label_columns(e.broken, table_name=name)
                    for name, e in extracts.items()
                )
            )
            audit_df = audit_line_counts(
                extracts, write_table(QUARANTINE_TABLE, malformed_df)
            )
            run_concurrently(
                self.spark, register_table, [*BRONZE_TABLES, QUARANTINE_TABLE]
            )
        return audit_df

    def ingest_parquet(self, folder: str) -> None:
        """Register the ``raw_<entity>.parquet`` extracts as external bronze tables."""

        def register_table(entity: Entity) -> None:
            location = get_parquet_extract_path(folder, entity)
            self.bronze.register_external(entity.raw_table, location, "parquet")

        with _stage("bronze"):
            run_concurrently(self.spark, register_table, ENTITIES)

    def refresh_silver(self) -> DataFrame:
        """Replace the seven silver tables.

        Returns:
            Per-table metrics observed during the write: input and output row counts, null values,
            and ``unreadable_values`` (nulls whose raw value was not null).
        """
        observations = {entity.silver_table: Observation() for entity in ENTITIES}

        def build_silver_table(entity: Entity) -> DataFrame:
            raw = extracts[entity.raw_table]
            observation = observations[entity.silver_table]
            return _build_observed_silver(
                entity, raw, self.conventions, observation, self.silver
            )

        with _stage("silver"), scratch_scope():
            extracts = self.bronze.tables(BRONZE_TABLES)
            with bulk_settings(*extracts.values()):
                tables = run_concurrently(self.spark, build_silver_table, ENTITIES)
                self.silver.replace(dict(zip(SILVER_TABLES, tables)))
        return self._audit(
            observations,
            "rows_in bigint, rows_out bigint, null_values bigint, unreadable_values bigint",
        )

    def refresh_gold(
        self, as_of: date = DEFAULT_AS_OF, calendar: Period = DEFAULT_CALENDAR
    ) -> DataFrame:
        """Replace the six dimension tables and three fact tables.

        Returns:
            Per-table metrics observed during the write: row count, ``unresolved_rows`` (rows with
            a null surrogate key) and, for fact tables, ``total_amount``.
        """
        observations = {name: Observation() for name in GOLD_TABLES}

        def write_with_metrics(name: str, df: DataFrame) -> DataFrame:
            return write(
                name, _observe_gold_metrics(name, df, observations[name], self.gold)
            )

        with _stage("gold"), scratch_scope(), self.gold.replacement() as write:
            portfolio = self.portfolio(as_of, calendar)
            with bulk_settings(*map(portfolio.scan, ENTITIES)):
                GoldModel(portfolio).tables(write_with_metrics)
        return self._audit(
            observations,
            f"row_count bigint, unresolved_rows bigint, total_amount {MONEY_TOTAL}",
        )

    def attach(self) -> Lakehouse:
        """Register the silver and gold tables that an earlier session wrote under ``root``."""
        self.silver.attach(SILVER_TABLES)
        self.gold.attach(GOLD_TABLES)
        return self

    def portfolio(
        self, as_of: date = DEFAULT_AS_OF, calendar: Period = DEFAULT_CALENDAR
    ) -> StoredPortfolio:
        """Return a portfolio backed by the stored silver tables, so reports can skip cleaning."""
        tables = self.silver.tables(SILVER_TABLES)
        return StoredPortfolio(self.spark, tables, as_of, calendar, self.conventions)

    def gold_portfolio(
        self, as_of: date = DEFAULT_AS_OF, calendar: Period = DEFAULT_CALENDAR
    ) -> GoldPortfolio:
        """Return a portfolio backed by the latest gold tables, for the reports they support."""
        tables = self.gold.tables(GOLD_TABLES)
        return GoldPortfolio(self.spark, tables, as_of, calendar, self.conventions)

    def typed_bronze(self, name: str) -> DataFrame:
        """Return a bronze table for exploration, casting columns whose values are all numeric."""
        return with_inferred_types(self.bronze.table(name))

    def bronze_profile(self) -> DataFrame:
        """Count the rows, populated values, distinct values and characters of each bronze column.

        The source system can compute the same metrics to verify that no data was lost in transit.
        """
        tables = self.bronze.tables(BRONZE_TABLES)
        return union_by_name(
            *(
                with_label_columns(profile_text_columns(df), table_name=name)
                for name, df in tables.items()
            )
        )

    def listing(self, known_row_counts: Mapping[str, int] | None = None) -> DataFrame:
        """List every catalog table in the three layers with its row and column counts.

        Args:
            known_row_counts: row counts of tables that were just fully scanned, to avoid a rescan.
        """
        count_literals = {
            name: f"{count}L" for name, count in (known_row_counts or {}).items()
        }
        layers = {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}
        empty_df = self.spark.sql(
            "SELECT '' layer, '' table_name, 0L row_count, 0 column_count WHERE false"
        )
        single_row_df = self.spark.range(0, 1, 1, 1)
        count_dfs = (
            with_label_columns(
                (single_row_df if name in count_literals else df).selectExpr(
                    f"{count_literals.get(name, 'count(*)')} AS row_count",
                    f"{len(df.columns)} AS column_count",
                ),
                layer=layer_name,
                table_name=name,
            )
            for layer_name, layer in layers.items()
            for name, df in layer.tables().items()
        )
        return union_by_name(empty_df, *count_dfs)

    def _audit(self, observations: dict[str, Observation], columns: str) -> DataFrame:
        for name, observation in observations.items():
            logger.info("Wrote %s: %s", name, observation.get)
        rows = [
            (name, *observation.get.values())
            for name, observation in observations.items()
        ]
        return create_literal_df(self.spark, rows, f"table_name string, {columns}")


def silver_refresh(
    spark: SparkSession, extracts: str, root: str | None = None
) -> DataFrame:
    """Build the silver tables from a folder of Parquet extracts, and return the silver audit.

    If ``root`` is omitted, the tables are written to scratch space.
    """
    lakehouse = Lakehouse(spark, root)
    lakehouse.ingest_parquet(extracts)
    return lakehouse.refresh_silver()


def gold_refresh(
    spark: SparkSession,
    extracts: str,
    root: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    **layout: str,
) -> DataFrame:
    """Build silver and then gold from a folder of Parquet extracts, and return the gold audit.

    If ``root`` is omitted, the tables are written to scratch space. ``layout`` accepts the
    namespace and table format arguments of :class:`Lakehouse`.
    """
    lakehouse = Lakehouse(spark, root, **layout)
    lakehouse.ingest_parquet(extracts)
    return lakehouse.rebuild(as_of)


@contextmanager
def _stage(name: str) -> Iterator[None]:
    logger.info("Starting the %s stage", name)
    try:
        yield
    except Exception as error:
        logger.error("The %s stage failed: %s", name, str(error).partition("\n")[0])
        raise StageError(name) from error


def _partition_by_quarter(claims: DataFrame, day: Column, layer: Layer) -> DataFrame:
    """Arrange claims into sorted, single-quarter files to enable file skipping in reports.

    Each task writes its existing partition. Claims are shuffled by quarter only if they are small
    enough to broadcast or a table format manages the file layout. Out-of-range dates go to the
    nearest quarter in ``_PARTITION_DATE_RANGE``, so mistyped years do not create extra small files.
    """
    clamped_date = F.least(
        F.greatest(day, F.lit(_PARTITION_DATE_RANGE.start)),
        F.lit(_PARTITION_DATE_RANGE.end),
    )
    with_quarter_df = claims.withColumn(
        FILE_GROUP, F.year(clamped_date) * 10 + F.quarter(clamped_date)
    )
    if layer.table_format or fits_broadcast(claims):
        with_quarter_df = with_quarter_df.hint("rebalance", FILE_GROUP)
    return with_quarter_df.sortWithinPartitions(FILE_GROUP, day)


def _build_observed_silver(
    entity: Entity,
    raw: DataFrame,
    conventions: Conventions,
    observation: Observation,
    layer: Layer,
) -> DataFrame:
    """Deduplicate and clean an extract for silver, observing audit metrics in the same pass."""
    columns = [quoted(column) for column in raw.columns]
    null_count = F.expr(" + ".join(f"int({column} IS NULL)" for column in columns))
    deduplicated_df = count_duplicates(raw, "_copies", entity.columns).withColumn(
        "_raw_nulls", null_count
    )
    extra_columns = [
        quoted(column) for column in raw.columns if column not in entity.columns
    ]
    cleaned_df = entity.clean(deduplicated_df, conventions)
    if conventions.merge_cleaned_copies:
        agg_exprs = alias_columns(
            _copies=F.sum("_copies"), _raw_nulls=F.min("_raw_nulls")
        )
        cleaned_df = cleaned_df.groupBy(*columns).agg(*agg_exprs)
    if entity == CLAIMS:
        cleaned_df = _partition_by_quarter(cleaned_df, F.col("data_evento"), layer)
        extra_columns.append(FILE_GROUP)
    return (
        cleaned_df.withColumn("_nulls", null_count)
        .observe(
            observation,
            *alias_columns(
                rows_in=count_sum("_copies"),
                rows_out=F.count("*"),
                null_values=count_sum("_nulls"),
                unreadable_values=count_sum(F.expr("_nulls - _raw_nulls")),
            ),
        )
        .select(*entity.columns, *extra_columns)
    )


def _observe_gold_metrics(
    name: str, df: DataFrame, observation: Observation, layer: Layer
) -> DataFrame:
    surrogate_keys = [column for column in df.columns if column.startswith("sk_")]
    amount_column = CONTROL_AMOUNTS.get(name)
    if "sk_data_evento" in surrogate_keys:
        df = _partition_by_quarter(df, date_from_key("sk_data_evento"), layer)
    return df.observe(
        observation,
        *alias_columns(
            row_count=F.count("*"),
            unresolved_rows=F.count_if(
                F.expr(" OR ".join(f"{key} IS NULL" for key in surrogate_keys))
            ),
            total_amount=(
                money_sum(amount_column)
                if amount_column
                else F.lit(None).cast(MONEY_TOTAL)
            ),
        ),
    )
