"""A merge-on-read catalog table in which each write incrementally commits a numbered version.

Each write adds a layer, stored as a new immutable directory. The table is exposed as a view that
merges the layers and records their history in its SQL text. A single ``ALTER VIEW`` therefore
commits a write, and a job that fails before then leaves the table unchanged. When the layers grow
too numerous or too large, a write compacts them into a full snapshot.

Layers are stored under the location of a backing table, ``<name>__store``, so dropping it purges
them all. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.types import StructType

from spokeline.operators.lookup import join_lookup
from spokeline.operators.ranking import latest_per_key
from spokeline.sources import catalog
from spokeline.sources.catalog import identifier, quoted
from spokeline.sources.folders import Folder, StagedFolder

FOLD_AFTER_LAYERS = 16

_FULL, _APPEND, _MERGE = "full", "append", "merge"
_DELETED_COLUMN = "_deleted"
_HISTORY_PATTERN = re.compile(r"/\* history (.*?) \*/")

# Layer directories written by this run. Only these may be deleted.
_own_folders: dict[str, StagedFolder] = {}


@dataclass(frozen=True)
class _Layer:
    """Metadata for one layer. If ``folder`` is None, its rows are in the backing table itself."""

    version_no: int
    kind: str
    folder: str | None
    n_rows: int


@dataclass(frozen=True)
class _History:
    key: str
    hidden_columns: str
    layers: tuple[_Layer, ...] = ()
    oldest: int = 1
    newest: int = 0

    def layers_of(self, version_no: int) -> list[_Layer]:
        """Return the latest full snapshot and subsequent layers as of ``version_no``."""
        live_layers: list[_Layer] = []
        for layer in self.layers:
            if layer.version_no <= version_no:
                live_layers = [layer] if layer.kind == _FULL else [*live_layers, layer]
        return live_layers


class VersionedTable:
    """A handle to a versioned table, readable from SQL but writable only through this class."""

    def __init__(self, spark: SparkSession, name: str):
        self.name = name
        self._spark = spark
        self._store = f"{name}__store"

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        name: str,
        columns: str,
        key: str,
        hidden_columns: str = "",
        provider: str = catalog.DEFAULT_PROVIDER,
    ) -> VersionedTable:
        """Open or create the table. An existing plain table of that name becomes version 1.

        ``key`` is the merge key. ``hidden_columns`` are stored for ordering changes but excluded
        from the view.
        """
        table = cls(spark, name)
        history = _History(
            key, ", ".join(filter(None, [hidden_columns, f"{_DELETED_COLUMN} BOOLEAN"]))
        )
        if not spark.catalog.tableExists(name):
            catalog.require_columnar_format(name, provider)
            # The backing table already exists if a job was killed while migrating a plain table.
            has_rows = spark.catalog.tableExists(table._store)
            catalog.create_table(
                spark, table._store, columns, exist_ok=True, provider=provider
            )
            table._start(history, has_rows and not spark.table(table._store).isEmpty())
        elif not table.exists():
            catalog.require_columnar_format(name, catalog.get_provider(spark, name))
            with catalog.set_aside(spark, name, table._store):
                table._start(history, has_rows=True)
        return table

    def exists(self) -> bool:
        """Return whether the table exists and is versioned."""
        return self._spark.catalog.tableExists(self.name) and bool(
            self._recorded_history()
        )

    def versions(self) -> range:
        """Return the range of readable version numbers."""
        history = self._history()
        return range(history.oldest, history.newest + 1)

    def read(self, version_no: int) -> DataFrame:
        """Read the table as of the given version."""
        history = self._history()
        if not history.oldest <= version_no <= history.newest:
            available_range = f"{history.oldest} to {history.newest}"
            raise ValueError(
                f"{self.name} has versions {available_range}, not {version_no}"
            )
        return self._spark.sql(self._visible_sql(replace(history, newest=version_no)))

    def stored_rows(self) -> DataFrame:
        """Return the current rows, including hidden columns and tombstones for deleted keys."""
        return self._spark.sql(self._stored_sql(self._history()))

    def append(self, df: DataFrame) -> int:
        """Append rows as a new version and return its number."""
        return self._commit(self._history(), df, _APPEND)

    def merge(
        self,
        changes: DataFrame,
        order: Sequence[str],
        delete_condition: Column | None = None,
    ) -> int:
        """Apply each key's latest change, replacing or deleting all rows with that key.

        A change is ignored unless it is later in ``order`` than its key's stored rows, so
        duplicate and out-of-order changes are safe. Returns the new version number.
        """
        history = self._history()
        key, sort_key = history.key, struct(*order)
        flagged_df = changes.withColumn(
            _DELETED_COLUMN,
            lit(False) if delete_condition is None else delete_condition,
        )
        latest_df = latest_per_key(
            flagged_df.filter(col(key).isNotNull()), [key], order
        )
        existing_df = self._spark.sql(self._stored_sql(history)).filter(
            col(order[0]).isNotNull()
        )
        existing_keys = existing_df.select(
            col(key).alias("_key"), sort_key.alias("_place")
        )
        is_stale = (col(key) == col("_key")) & (sort_key <= col("_place"))
        return self._commit(
            history, latest_df.join(existing_keys, is_stale, "left_anti"), _MERGE
        )

    def changes(self, old_version: int, new_version: int) -> DataFrame:
        """Return the row-level diff between two versions.

        Each row has a ``change_type`` and the number of ``copies`` added or removed.
        """
        history = self._history()
        old_df = self.read(old_version)
        new_df = self.read(new_version)
        key, count_delta = history.key, col("_gain")
        signed_df = old_df.withColumn("_gain", lit(-1)).union(
            new_df.withColumn("_gain", lit(1))
        )
        changed_layers = set(history.layers_of(old_version)) ^ set(
            history.layers_of(new_version)
        )
        if changed_layers and all(layer.kind == _MERGE for layer in changed_layers):
            changed_keys = self._spark.sql(
                self._layers_sql(changed_layers, quoted(key))
            ).select(key)
            signed_df = join_lookup(
                signed_df, changed_keys.distinct(), [key], "left_semi"
            )

        net_counts = signed_df.groupBy(*old_df.columns).agg(
            F.sum(count_delta).alias("_gain"),
            F.min(count_delta).alias("_low"),
            F.max(count_delta).alias("_high"),
        )
        key_presence = net_counts.groupBy(key).agg(
            (F.min("_low") < F.max("_high")).alias("_lasts")
        )
        update_type = when(count_delta > 0, "update_after").otherwise("update_before")
        change_type = (
            when(col("_lasts"), update_type)
            .when(count_delta > 0, "insert")
            .otherwise("delete")
        )
        return (
            net_counts.filter(count_delta != 0)
            .join(key_presence, key, "left")
            .select(
                *old_df.columns,
                change_type.alias("change_type"),
                F.abs(count_delta).alias("copies"),
            )
        )

    def expire(self, retain_last: int) -> list[str]:
        """Expire all but the latest ``retain_last`` versions.

        Unreferenced layers written by this run are deleted. Those from earlier runs are never
        deleted; their directories or glob patterns are returned for their owner to clean up.
        """
        if retain_last < 1:
            raise ValueError("at least one version must be kept")
        history = self._history()
        oldest = max(history.oldest, history.newest - retain_last + 1)
        newer_layers = [layer for layer in history.layers if layer.version_no > oldest]
        retained_layers = (*history.layers_of(oldest), *newer_layers)
        self._point_view(
            "ALTER", replace(history, layers=retained_layers, oldest=oldest)
        )
        orphaned_paths = []
        for layer in set(history.layers) - set(retained_layers):
            if layer.folder in _own_folders:
                _own_folders.pop(layer.folder).discard()
            else:
                orphaned_paths.append(
                    self._store_folder().child(layer.folder or "part-*").path
                )
        return sorted(orphaned_paths)

    def drop(self) -> None:
        """Drop the table from the catalog and purge all its versions."""
        self._spark.sql(f"DROP VIEW {identifier(self.name)}")
        catalog.purge_table(self._spark, self._store)

    def _start(self, history: _History, has_rows: bool) -> None:
        if has_rows:
            base_layer = _Layer(1, _FULL, None, self._spark.table(self._store).count())
            history = replace(history, layers=(base_layer,), newest=1)
        self._point_view("CREATE", history)

    def _commit(self, history: _History, df: DataFrame, kind: str) -> int:
        prior_layers, history = history.layers, replace(
            history, newest=history.newest + 1
        )
        layer = self._write_layer(history, df, kind if prior_layers else _FULL)
        history = replace(
            history, layers=(*prior_layers, layer) if layer.n_rows else prior_layers
        )
        row_counts = [
            live_layer.n_rows for live_layer in history.layers_of(history.newest)
        ]
        if len(row_counts) > FOLD_AFTER_LAYERS or sum(row_counts[1:]) > sum(
            row_counts[:1]
        ):
            compacted_layer = self._write_layer(
                history, self._spark.sql(self._stored_sql(history)), _FULL
            )
            history = replace(history, layers=(*prior_layers, compacted_layer))
        self._point_view("ALTER", history)
        if layer not in history.layers:
            _own_folders.pop(layer.folder).discard()
        return history.newest

    def _write_layer(self, history: _History, df: DataFrame, kind: str) -> _Layer:
        # The leading underscore hides the directory from scans of the backing table.
        folder = StagedFolder(self._store_folder().child("_layers"), kind)
        observation = Observation()
        relative_path = "/".join(folder.path.split("/")[-2:])
        _own_folders[relative_path] = folder
        hidden_schema = StructType.fromDDL(history.hidden_columns)
        fields = [*self._spark.table(self._store).schema, *hidden_schema]
        observed_df = df.to(StructType(fields)).observe(
            observation, count("*").alias("n_rows")
        )
        observed_df.write.save(
            folder.path, catalog.get_provider(self._spark, self._store), "append"
        )
        return _Layer(history.newest, kind, relative_path, observation.get["n_rows"])

    def _point_view(self, command: str, history: _History) -> None:
        history_comment = f"/* history {json.dumps(asdict(history))} */"
        query = f"SELECT {history_comment} * FROM ({self._visible_sql(history)})"
        self._spark.sql(f"{command} VIEW {identifier(self.name)} AS {query}")

    def _visible_sql(self, history: _History) -> str:
        subquery = self._stored_sql(history)
        return f"SELECT {self._column_list()} FROM ({subquery}) WHERE {_DELETED_COLUMN} IS NOT TRUE"

    def _stored_sql(self, history: _History) -> str:
        """Build SQL for the latest version's rows, excluding those superseded by a later merge."""
        layers = history.layers_of(history.newest)
        key = quoted(history.key)
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in StructType.fromDDL(history.hidden_columns)
        )
        uses_store = any(layer.folder is None for layer in layers)
        subquery = f"SELECT *, {null_columns}, 1 AS _layer FROM {identifier(self._store)} WHERE {uses_store}"
        if folder_layers := [layer for layer in layers if layer.folder]:
            subquery += f" UNION ALL {self._layers_sql(folder_layers, '*')}"
        query = f"SELECT * EXCEPT (_layer) FROM ({subquery}) AS stored"
        if merge_layers := [layer for layer in layers if layer.kind == _MERGE]:
            query += (
                f" LEFT ANTI JOIN ({self._layers_sql(merge_layers, key)}) AS later"
                f" ON stored.{key} = later.{key} AND stored._layer < later._layer"
            )
        return query

    def _layers_sql(self, layers: Iterable[_Layer], columns: str) -> str:
        details = catalog.describe(self._spark, self._store)
        return " UNION ALL ".join(
            f"SELECT {columns}, {layer.version_no} AS _layer "
            f"FROM {details['Provider']}.{quoted(details['Location'] + '/' + layer.folder)}"
            for layer in layers
        )

    def _column_list(self) -> str:
        return ", ".join(map(quoted, self._spark.table(self._store).columns))

    def _store_folder(self) -> Folder:
        return Folder(
            self._spark, catalog.describe(self._spark, self._store)["Location"]
        )

    def _recorded_history(self) -> re.Match | None:
        return _HISTORY_PATTERN.search(
            catalog.describe(self._spark, self.name).get("View Text", "")
        )

    def _history(self) -> _History:
        if not (match := self._recorded_history()):
            raise ValueError(f"{self.name} is a plain table, which has no versions")
        fields = json.loads(match[1])
        return _History(
            **{**fields, "layers": tuple(_Layer(**layer) for layer in fields["layers"])}
        )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a plain or versioned table from the catalog and purge its data."""
    table = VersionedTable(spark, name)
    if table.exists():
        table.drop()
    else:
        catalog.purge_table(spark, name)
