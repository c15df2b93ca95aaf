"""Versioned storage for tables, models and reports.

Every write goes to a new version directory, ``<root>/<name>/<version>-<mode>``, and is committed only
once its completion marker exists. As a result, a failed job leaves the previous snapshot readable, a job
can read the table it replaces, and nothing is overwritten. Each name supports one writer at a time.
A run deletes the table versions it wrote once they have been superseded for ``KEPT_STATES`` writes;
versions from earlier runs are left to the owner's retention policy.
"""

import copy
import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalmill.operators.execution import union_all
from signalmill.session import create_temp_dir
from signalmill.sources.csv import write_csv
from signalmill.sources.location import Location
from signalmill.sources.tables import write_table

# An upsert writes only its changed rows. Above this many active versions, a table's newest ones are merged.
MAX_PENDING_UPSERTS = 8

# A DataFrame read from a table stays valid for this many subsequent writes to that table.
KEPT_STATES = 8

_CLEARED = "_cleared"
_COMPLETION_MARKER = "_COMPLETE"
_LAYOUT_FILE = "_layout.json"
_DOCUMENT_FILE = "report.json"


class Store:
    """Named Parquet tables, models and reports under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._own_folders: dict[str, list[Location]] = defaultdict(list)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store that is deleted when the application exits."""
        return cls(spark, create_temp_dir(spark).path)

    def in_session(self, spark: SparkSession) -> "Store":
        """Return a copy of this store bound to another session in the same run, such as a micro-batch session."""
        store_copy = copy.copy(self)
        store_copy.spark, store_copy.root = spark, Location(spark, self.root.path)
        return store_copy

    def has(self, name: str) -> bool:
        return bool(self._complete_writes(name))

    def names(self, group: str) -> list[str]:
        """Return the sorted names of the entries stored directly under ``group``."""
        return sorted(
            {
                path.split("/")[0]
                for path in (self.root / group).glob(f"*/*/{_COMPLETION_MARKER}")
            }
        )

    def folders(self, name: str) -> list[Location]:
        """Return the current snapshot's version directories, oldest first, excluding superseded versions."""
        commits = self._complete_writes(name)
        if not commits:
            raise FileNotFoundError(
                f"'{name}' is not in the store at {self.root.path}; run its job first."
            )
        active_commits = []
        for commit in commits:
            while active_commits and _parse_version(
                active_commits[-1]
            ) >= _get_first_superseded_version(commit):
                active_commits.pop()
            active_commits.append(commit)
        return [self.root / name / commit for commit in active_commits]

    def latest(self, name: str) -> Location:
        return self.folders(name)[-1]

    @contextmanager
    def publish(self, name: str, mode: str = "replace") -> Iterator[Location]:
        """Yield a new version directory and commit it if the block exits without an error."""
        versions = [
            _parse_version(folder_name)
            for folder_name in (self.root / name).glob("[0-9]*-*")
        ]
        folder = self.root / name / f"{max(versions, default=0) + 1:08d}-{mode}"
        yield folder
        (folder / _COMPLETION_MARKER).write_text("")

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later writes do not change the DataFrame."""
        folders = self.folders(name)
        layout = self._layout(folders[-1])
        reader = self.spark.read.schema(StructType.fromJson(layout["schema"]))
        if not layout.get("key") or len(folders) == 1:
            return reader.parquet(*(folder.path for folder in folders))
        changes = self._newest_changes(folders[1:], layout)
        unchanged = reader.parquet(folders[0].path).join(
            changes, layout["key"], "left_anti"
        )
        return changes.filter(F.isnull(_CLEARED)).drop(_CLEARED).unionByName(unchanged)

    def not_stored(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table, using a null-safe anti join."""
        if not self.has(name):
            return df
        existing_keys = self.read(name).select(
            *(F.col(column).alias(f"_stored_{column}") for column in key)
        )
        join_condition = [
            F.col(column).eqNullSafe(F.col(f"_stored_{column}")) for column in key
        ]
        return df.join(existing_keys, join_condition, "left_anti")

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows atomically and return them as stored."""
        return self._write(name, df, "append")

    def append_new(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append only the rows whose key is not yet stored, making the call idempotent."""
        return self.append(name, self.not_stored(name, df, key))

    def append_batch(self, name: str, df: DataFrame, batch: int) -> None:
        """Append a micro-batch unless it replays the last committed one, for example after a restart."""
        if self.has(name) and self._layout(self.latest(name)).get("batch") == batch:
            # A stateful stream commits its state only if the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            self._write(name, df, "append", batch=batch)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents and return the rows as stored."""
        return self._write(name, df, "replace")

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        cleared: DataFrame | None = None,
    ) -> None:
        """Replace all stored rows for each key in ``df`` and delete those for ``cleared``. Keys must be non-null.

        Compaction is size-tiered: versions are merged only with others of similar size. Each row is therefore
        rewritten only a few times, and a large table only once its changes reach half its size.
        """
        if cleared is not None and self.has(name):
            tombstones = cleared.select(*key, F.lit(True).alias(_CLEARED))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._write(name, df, "upsert", key=list(key))
        remaining = self.folders(name)
        if len(remaining) <= MAX_PENDING_UPSERTS:
            return
        to_merge = [remaining.pop()]
        while remaining and (
            len(to_merge) < 2
            or remaining[-1].size() <= 2 * sum(folder.size() for folder in to_merge)
        ):
            to_merge.insert(0, remaining.pop())
        if remaining:
            changes = self._newest_changes(to_merge, self._layout(to_merge[-1]))
            self._write(
                name,
                changes,
                f"merge-{_get_first_superseded_version(to_merge[0].name)}",
                key=list(key),
            )
        else:
            self.compact(name)

    def compact(self, name: str) -> None:
        """Rewrite a table as a single version that supersedes all earlier ones."""
        layout = self._layout(self.latest(name))
        self._write(
            name,
            self.read(name),
            "replace",
            key=layout.get("key"),
            batch=layout.get("batch"),
        )

    def export(self, name: str, df: DataFrame, file_format: str = "csv") -> Location:
        """Export rows for external tools as 'csv', 'json' (JSON Lines) or 'text'."""
        with self.publish(name) as folder:
            if file_format == "csv":
                write_csv(df, folder.path)
            else:
                df.write.format(file_format).save(folder.path)
        return folder

    def save_json(self, name: str, document: dict[str, Any]) -> None:
        with self.publish(name) as folder:
            (folder / _DOCUMENT_FILE).write_text(
                json.dumps(document, indent=2, default=str)
            )

    def load_json(self, name: str) -> dict[str, Any]:
        return json.loads((self.latest(name) / _DOCUMENT_FILE).read_text())

    def _complete_writes(self, name: str) -> list[str]:
        return [
            path.split("/")[0]
            for path in (self.root / name).glob(f"*/{_COMPLETION_MARKER}")
        ]

    @staticmethod
    def _layout(folder: Location) -> dict[str, Any]:
        return json.loads((folder / _LAYOUT_FILE).read_text())

    def _newest_changes(
        self, folders: Sequence[Location], layout: dict[str, Any]
    ) -> DataFrame:
        """Return each key's rows from the latest upsert in ``folders`` that contains it, including tombstones."""
        reader = self.spark.read.schema(
            StructType.fromJson(layout["schema"]).add(_CLEARED, "boolean")
        )
        changes = union_all(
            reader.parquet(folder.path).withColumn("_write", F.lit(folder.name))
            for folder in folders
        )
        recency_rank = F.rank().over(
            Window.partitionBy(*layout["key"]).orderBy(F.desc("_write"))
        )
        return (
            changes.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_write", "_age")
        )

    def _check_fit(self, name: str, schema: StructType, key: list[str] | None) -> None:
        layout = self._layout(self.latest(name))
        stored_schema = StructType.fromJson(layout["schema"]).simpleString()
        if schema.simpleString() != stored_schema:
            raise ValueError(
                f"'{name}' has the columns {stored_schema}, not {schema.simpleString()}"
            )
        if layout.get("key") not in (None, key):
            raise ValueError(
                f"'{name}' takes only upserts on {', '.join(layout['key'])}"
            )

    def _write(self, name: str, df: DataFrame, mode: str, **layout: Any) -> DataFrame:
        schema = df.drop(_CLEARED).schema
        if mode != "replace" and self.has(name):
            self._check_fit(name, schema, layout.get("key"))
        with self.publish(name, mode) as folder:
            written = write_table(df, folder.path)
            (folder / _LAYOUT_FILE).write_text(
                json.dumps({"schema": schema.jsonValue(), **layout})
            )
        self._expire(self._own_folders[name], folder)
        return written

    @staticmethod
    def _expire(owned_folders: list[Location], new_folder: Location) -> None:
        """Track a new version in ``owned_folders`` and delete superseded versions past the retention window."""
        owned_folders.append(new_folder)
        if len(owned_folders) > KEPT_STATES:
            *older_folders, cutoff_folder = owned_folders[:-KEPT_STATES]
            for folder in older_folders:
                if _parse_version(folder.name) >= _get_first_superseded_version(
                    cutoff_folder.name
                ):
                    folder.remove()
                    owned_folders.remove(folder)


def _parse_version(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])


def _get_first_superseded_version(folder_name: str) -> int:
    """Return the version number from which this write supersedes all earlier writes."""
    version, mode, *merge_start = folder_name.split("-")
    return 0 if mode == "replace" else int(merge_start[0] if merge_start else version)
