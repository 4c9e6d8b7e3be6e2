"""A lakehouse layer: a catalog namespace whose tables are updated by full refresh."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverlake.functions.quoting import quoted, sql_string_literal
from coverlake.session import run_concurrently
from coverlake.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    list_committed_folders,
    join_path,
    qualify_path,
)

# Optional partition column that splits rows across output files. Hidden from readers.
FILE_GROUP = "file_group"

# Writes a table under the given name and returns a DataFrame that reads it back.
TableWriter = Callable[[str, DataFrame], DataFrame]

# Prefix of the namespace properties that point to each table's current version folder.
_VERSION_KEY_PREFIX = "coverlake.version."


@dataclass(frozen=True)
class Layer:
    """The tables in ``namespace``, stored under ``location``.

    Plain Parquet cannot be overwritten atomically, so every refresh writes each table to a new
    folder, ``<location>/<table>/<version>``, and then repoints the table's catalog view to it.
    Readers see either the old or the new table in full, and the schema can change between
    refreshes. Older versions are retained for in-flight queries.

    Views are updated one at a time, but surrogate keys are not consistent across refreshes. A
    single final update to the namespace properties therefore pins the version of every table, and
    :meth:`tables` reads the pinned versions.

    Attributes:
        namespace: a database name, optionally prefixed with ``<catalog>.``.
        table_format: a transactional format supported by the namespace's catalog, such as
            ``iceberg``. If set, tables are replaced through that catalog instead, one at a time.
    """

    spark: SparkSession
    namespace: str
    location: str
    table_format: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.tables([name])[name]

    def table_names(self) -> list[str]:
        """Return the sorted names of this layer's tables in the catalog."""
        if not self.spark.catalog.databaseExists(self._catalog_name()):
            return []
        catalog_rows = self.spark.sql(
            f"SHOW TABLES IN {self._catalog_name()}"
        ).collect()
        return sorted(row.tableName for row in catalog_rows if not row.isTemporary)

    def tables(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read a consistent snapshot of the named tables, or of all tables by default."""
        names = self.table_names() if names is None else list(names)
        pinned_paths = self._pinned()

        def read_table(name: str) -> DataFrame:
            if name not in pinned_paths:
                return self.spark.table(self._catalog_name(name))
            return self.spark.read.parquet(unquote(pinned_paths[name])).drop(FILE_GROUP)

        return dict(zip(names, run_concurrently(self.spark, read_table, names)))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently in a single :meth:`replacement`."""
        with self.replacement() as write:
            run_concurrently(self.spark, lambda name: write(name, tables[name]), tables)

    @contextmanager
    def replacement(self) -> Iterator[TableWriter]:
        """Yield a writer that atomically replaces each table written in the ``with`` block.

        A table may depend on one written earlier in the block. With plain Parquet, no changes are
        visible to readers unless the whole block succeeds.
        """
        version, columns_by_table = new_version(), {}

        def replace_in_catalog(name: str, df: DataFrame) -> DataFrame:
            writer = df.drop(FILE_GROUP).writeTo(self._catalog_name(name))
            writer = writer.using(self.table_format).tableProperty(
                "location", self._folder(name)
            )
            writer.createOrReplace()
            return self.spark.table(self._catalog_name(name))

        def write_version(name: str, df: DataFrame) -> DataFrame:
            folder = self._folder(name, version)
            visible_df = df.drop(FILE_GROUP)
            partition_columns = [FILE_GROUP] if FILE_GROUP in df.columns else None
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                folder, partitionBy=partition_columns
            )
            columns_by_table[name] = visible_df.columns
            stored_df = (
                self.spark.read.schema(visible_df.schema)
                .parquet(folder)
                .drop(FILE_GROUP)
            )
            if partition_columns and not stored_df.inputFiles():
                # An empty partitioned write creates no data files. Add one for schema inference.
                stored_df.write.mode("append").parquet(folder)
            return stored_df

        if self.table_format:
            self._create_namespace()
            yield replace_in_catalog
        else:
            yield write_version
            self._publish(columns_by_table, version)

    def attach(self, names: Iterable[str]) -> bool:
        """Register the latest Parquet version committed for all the named tables, if any.

        Intended for sessions without a persistent catalog.
        """
        if self.table_format:
            return False
        names = list(names)
        versions = set.intersection(
            *(
                set(list_committed_folders(self.spark, self._folder(name)))
                for name in names
            )
        )

        def read_columns(name: str) -> list[str]:
            stored_df = self.spark.read.parquet(self._folder(name, max(versions)))
            return stored_df.drop(FILE_GROUP).columns

        if versions:
            self._publish(
                dict(zip(names, run_concurrently(self.spark, read_columns, names))),
                max(versions),
            )
        return bool(versions)

    def register_external(
        self,
        name: str,
        location: str,
        file_format: str,
        schema: StructType | None = None,
        **options: str,
    ) -> None:
        """Register existing files as an external table without moving or modifying them."""
        self._create_namespace()
        catalog = self.spark.catalog
        table_name = self._catalog_name(name)
        if catalog.tableExists(table_name):
            if catalog.getTable(table_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table_name} is not an external table; dropping it could lose data."
                )
            self.spark.sql(f"DROP TABLE {table_name}")
        catalog.createTable(
            table_name,
            qualify_path(self.spark, location),
            file_format,
            schema,
            **options,
        )

    def _publish(self, columns_by_table: Mapping[str, list[str]], version: str) -> None:
        self._create_namespace()
        run_concurrently(
            self.spark,
            lambda name: self._switch(name, columns_by_table[name], version),
            columns_by_table,
        )
        properties = {
            _VERSION_KEY_PREFIX + name: quote(self._folder(name, version))
            for name in columns_by_table
        }
        properties_sql = ", ".join(
            f"{sql_string_literal(key)} = {sql_string_literal(folder)}"
            for key, folder in properties.items()
        )
        self.spark.sql(
            f"ALTER NAMESPACE {self._catalog_name()} SET PROPERTIES ({properties_sql})"
        )

    def _switch(self, name: str, columns: list[str], version: str) -> None:
        view = self._catalog_name(name)
        folder = quoted(self._folder(name, version))
        select_list = ", ".join(map(quoted, columns))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} FROM parquet.{folder}"
        )

    def _pinned(self) -> dict[str, str]:
        if self.table_format or not self.spark.catalog.databaseExists(
            self._catalog_name()
        ):
            return {}
        metadata_rows = self.spark.sql(
            f"DESCRIBE NAMESPACE EXTENDED {self._catalog_name()}"
        ).collect()
        properties = dict(metadata_rows).get("Properties") or ""
        return dict(
            re.findall(
                rf"\({re.escape(_VERSION_KEY_PREFIX)}([^,]+),([^)]+)\)", properties
            )
        )

    def _create_namespace(self) -> None:
        location = sql_string_literal(self._folder())
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._catalog_name()} LOCATION {location}"
        )

    def _catalog_name(self, *name_parts: str) -> str:
        return ".".join(map(quoted, [*self.namespace.split("."), *name_parts]))

    def _folder(self, *segments: str) -> str:
        return qualify_path(self.spark, join_path(self.location, *segments))


def new_version() -> str:
    """Generate a unique version folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
