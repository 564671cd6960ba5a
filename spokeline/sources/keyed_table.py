"""A merge-on-read table with one row per key, upserted by a streaming job in micro-batches.

Parquet files are immutable, so each batch writes its changed rows to a new delta directory, and
readers select the latest row per key. Periodically a batch compacts the table into a full
snapshot, which supersedes all earlier directories.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from spokeline.operators.lookup import join_lookup
from spokeline.operators.ranking import latest_per_key
from spokeline.sources.catalog import create_schema_for_table, identifier, quoted
from spokeline.sources.folders import Folder, StagedFolder

COMPACT_AFTER_BATCHES = 64

_BATCH_ID_COLUMN = "_batch_id"
_DELTA_KIND = "changes"
_SNAPSHOT_KIND = "full"


class KeyedTable:
    """A keyed table stored at ``path`` and optionally registered in the catalog as ``view``.

    Batch IDs must increase. Writes are idempotent: replaying a committed batch changes nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        view: str | None = None,
        fold_after: int = COMPACT_AFTER_BATCHES,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._stored_schema = StructType.fromDDL(
            f"{columns}, {_BATCH_ID_COLUMN} BIGINT"
        )
        self._keys = list(keys)
        self._view = view
        self._fold_after = fold_after
        self._own_folders: dict[str, StagedFolder] = {}
        if view:
            create_schema_for_table(spark, view)
            self._point_view()

    def upsert(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one row per key and return the batch's committed rows."""
        batch_df = self._stamped(changes, batch_id)
        prior_folders = self._live_folders(before=batch_id)
        if len(prior_folders) < self._fold_after:
            return self._commit(batch_df, batch_id, _DELTA_KIND)
        snapshot_df = latest_per_key(
            batch_df.unionByName(self._scan(prior_folders)),
            self._keys,
            [_BATCH_ID_COLUMN],
        )
        return self._commit(snapshot_df, batch_id, _SNAPSHOT_KIND)

    def replace(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the table with ``df`` and return the committed rows."""
        return self._commit(self._stamped(df, batch_id), batch_id, _SNAPSHOT_KIND)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table or its state ``before`` a batch, optionally filtered to ``keys``.

        A job that reads its own table should pass its batch ID, so that a retried batch sees the
        same state as the first attempt.
        """
        folders = self._live_folders(before)
        df = self._scan(folders)
        if folders and keys is not None:
            df = join_lookup(df, keys, self._keys, "left_semi")
        if len(folders) > 1:
            df = latest_per_key(df, self._keys, [_BATCH_ID_COLUMN])
        return df.drop(_BATCH_ID_COLUMN)

    def last_batch_id(self) -> int | None:
        """Return the latest committed batch ID, or None if nothing has been committed."""
        return max(map(_parse_batch_id, self._folder.names()), default=None)

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn(_BATCH_ID_COLUMN, lit(batch_id)).to(self._stored_schema)

    def _commit(self, df: DataFrame, batch_id: int, kind: str) -> DataFrame:
        folders_by_batch = {
            _parse_batch_id(name): name for name in self._folder.names()
        }
        name = folders_by_batch.get(batch_id, f"{batch_id:012d}-{kind}")
        # Evaluate replayed batches too: Spark commits streaming state only when rows are consumed.
        staged = StagedFolder(self._folder.child("_staging"))
        df.write.mode("append").parquet(staged.path)
        if staged.move_to(self._folder.child(name)):
            self._own_folders[name] = staged
        else:
            staged.discard()
        if self._view:
            self._point_view()
        if kind == _SNAPSHOT_KIND:
            self._discard_own_folders(
                needed=self._live_folders(before=batch_id) + [name]
            )
        return (
            self._scan([name])
            .filter(col(_BATCH_ID_COLUMN) == batch_id)
            .drop(_BATCH_ID_COLUMN)
        )

    def _discard_own_folders(self, needed: list[str]) -> None:
        """Delete this run's directories, except those ``needed`` by retries or recent readers."""
        for name in self._own_folders.keys() - needed:
            self._own_folders.pop(name).discard()

    def _live_folders(self, before: int | None = None) -> list[str]:
        """Return the directory names of the latest snapshot and subsequent deltas."""
        folders: list[str] = []
        for name in self._folder.names():
            if before is None or _parse_batch_id(name) < before:
                folders = [name] if name.endswith(_SNAPSHOT_KIND) else [*folders, name]
        return folders

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.sql(self._no_rows_sql())
        paths = [f"{self._folder.path}/{name}" for name in folders]
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _no_rows_sql(self) -> str:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
            for field in self._stored_schema
        )
        return f"SELECT {null_columns} WHERE false"

    def _point_view(self) -> None:
        columns = ", ".join(map(identifier, self._stored_schema.names[:-1]))
        keys = ", ".join(map(identifier, self._keys))
        folders = self._live_folders()
        glob = f"{self._folder.path}/{{{','.join(folders)}}}"
        source = f"parquet.{quoted(glob)}" if folders else f"({self._no_rows_sql()})"
        # Use ALTER because CREATE OR REPLACE briefly drops the view.
        command = "ALTER" if self._spark.catalog.tableExists(self._view) else "CREATE"
        self._spark.sql(f"""
            {command} VIEW {identifier(self._view)} AS
            SELECT {columns}
            FROM (
                SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {_BATCH_ID_COLUMN} DESC) AS _age
                FROM {source}
            )
            WHERE _age = 1
            """)


def _parse_batch_id(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
