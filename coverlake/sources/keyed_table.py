"""A Parquet table that supports streaming upserts and deletes by key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverlake.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    list_committed_folders,
    join_path,
)

_CHANGES, _SNAPSHOT = "changes", "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that exposes the latest version of each row, identified by ``keys``.

    A batch writes only its changed rows and becomes visible when that write commits. Replaying a
    batch after a crash is idempotent because it writes the same row versions again. A full
    snapshot is written every ``snapshot_every`` batches, and readers start from the latest one.

    Attributes:
        columns: the schema as a DDL string (``name type, ...``).
    """

    spark: SparkSession
    location: str
    columns: str
    keys: tuple[str, ...]
    snapshot_every: int = 20

    def merge(
        self, updates_df: DataFrame, batch_id: int, remove_when: Column | None = None
    ) -> None:
        """Upsert ``updates_df`` (one row per key), deleting rows that match ``remove_when``."""
        is_removed = (
            F.lit(False) if remove_when is None else remove_when.eqNullSafe(True)
        )
        versions_df = updates_df.withColumns(
            {"_batch": F.lit(batch_id), "_removed": is_removed}
        )
        self._append(versions_df, batch_id, _CHANGES)
        if (batch_id + 1) % self.snapshot_every == 0:
            self._append(self._live_versions(), batch_id, _SNAPSHOT)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._live_versions().drop("_batch", "_removed")

    def changes(self, batch_id: int) -> DataFrame:
        """Return the keys upserted or deleted by the given batch."""
        return self._read([_folder_name(batch_id, _CHANGES)]).select(*self.keys)

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        folders = list_committed_folders(self.spark, self.location)
        return int(folders[-1].partition("-")[0]) + 1 if folders else 0

    def _live_versions(self) -> DataFrame:
        folders = list_committed_folders(self.spark, self.location)
        last_snapshot = max(
            (name for name in folders if name.endswith(_SNAPSHOT)), default=""
        )
        versions_df = self._read([name for name in folders if name >= last_snapshot])
        return (
            versions_df.groupBy(*self.keys)
            .agg(
                F.max_by(
                    F.struct(*versions_df.drop(*self.keys).columns), "_batch"
                ).alias("latest")
            )
            .select(*self.keys, "latest.*")
            .filter("NOT _removed")
            .select(*versions_df.columns)
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self._schema())
        paths = [join_path(self.location, name) for name in folders]
        return self.spark.read.schema(self._schema()).parquet(*paths)

    def _append(self, versions_df: DataFrame, batch_id: int, kind: str) -> None:
        folder = join_path(self.location, _folder_name(batch_id, kind))
        versions_df.to(self._schema()).write.options(**SUCCESS_MARKER_OPTIONS).mode(
            "append"
        ).parquet(folder)

    def _schema(self) -> StructType:
        return StructType.fromDDL(f"{self.columns}, _batch bigint, _removed boolean")


def _folder_name(batch_id: int, kind: str) -> str:
    return f"{batch_id:012d}-{kind}"
