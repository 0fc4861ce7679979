"""A merge-on-read Parquet table that supports keyed upserts from micro-batches.

Each batch writes only its own rows, to a directory named after its batch ID, and readers take the
latest row per key. Write cost is proportional to batch size, but every read scans the table, even
for a few keys. A replayed batch overwrites its own directory. Changes are periodically compacted
into a new snapshot. Directories older than the second-newest snapshot are never read again and can
be expired.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnscope.runtime import create_local_df
from earnscope.workspace import SUCCESS_MARKER_OPTIONS, join_path, list_committed_dirs

SNAPSHOT, CHANGES = "snapshot", "changes"
_BATCH_COLUMN = "_batch"


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key, ranking nulls lowest.

    Spark keeps only the top row per key before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(*key_columns).orderBy(
        *map(F.desc_nulls_last, version_columns)
    )
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


@dataclass(frozen=True)
class KeyedTable:
    """An upsert table that resolves each key by highest ``version``, then by latest batch."""

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    version: Sequence[str] = ()
    batches_per_snapshot: int = 50

    def start_from(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, unless a snapshot already exists."""
        if not self._written(SNAPSHOT):
            self._write(df, SNAPSHOT, 0, batch_id=-1)

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert rows, which must have unique keys, and return them read back from storage."""
        self._write(df, CHANGES, batch_id, batch_id)
        if (
            batch_id + 1 - max(self._written(SNAPSHOT), default=0)
            >= self.batches_per_snapshot
        ):
            self._write(
                self.read(before=batch_id + 1), SNAPSHOT, batch_id + 1, batch_id
            )
        return self._scan(CHANGES, [batch_id]).drop(_BATCH_COLUMN)

    def read(
        self, before: float = float("inf"), keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest rows, optionally only from batches below ``before`` or for ``keys``."""
        key_columns = list(self.key)
        order_columns = [*self.version, _BATCH_COLUMN]
        snapshot_ids = [
            dir_id for dir_id in self._written(SNAPSHOT) if dir_id <= before
        ][-1:]
        min_batch_id = max(snapshot_ids, default=0)
        batch_ids = [
            dir_id
            for dir_id in self._written(CHANGES)
            if min_batch_id <= dir_id < before
        ]
        snapshot_df = self._scan(SNAPSHOT, snapshot_ids)
        changes_df = self._scan(CHANGES, batch_ids)
        if keys is not None:
            matched_df = snapshot_df.union(changes_df).join(
                keys, key_columns, "left_semi"
            )
            return (
                latest_per_key(matched_df, key_columns, order_columns)
                .select(snapshot_df.columns)
                .drop(_BATCH_COLUMN)
            )
        # Only changed keys are shuffled; the rest of the snapshot passes through.
        changed_df = changes_df.unionByName(
            snapshot_df.join(changes_df, key_columns, "left_semi")
        )
        unchanged_df = snapshot_df.join(changes_df, key_columns, "left_anti")
        return (
            latest_per_key(changed_df, key_columns, order_columns)
            .unionByName(unchanged_df)
            .drop(_BATCH_COLUMN)
        )

    def _path(self, kind: str, dir_id: int) -> str:
        return join_path(self.folder, kind, f"{dir_id:010d}")

    def _written(self, kind: str) -> list[int]:
        return [
            int(name)
            for name in list_committed_dirs(self.spark, join_path(self.folder, kind))
        ]

    def _write(self, df: DataFrame, kind: str, dir_id: int, batch_id: int) -> None:
        tagged_df = df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        tagged_df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._path(kind, dir_id)
        )

    def _scan(self, kind: str, dir_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, {_BATCH_COLUMN} bigint"
        if not dir_ids:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(self._path(kind, dir_id) for dir_id in dir_ids)
        )
