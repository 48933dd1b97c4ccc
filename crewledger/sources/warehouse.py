"""Bronze, silver and gold Parquet tables with atomic writes.

Parquet has no MERGE, and a folder cannot be overwritten while it is being read. Each write therefore goes to a new
folder under ``<root>/<layer>/<table>`` and becomes visible only once a numbered commit marker references it. An
interrupted job or a failed data test leaves the table unchanged, and a read is always a plain scan. Tables updated
by key are partitioned into hash buckets, so a small batch reads and rewrites only the affected buckets. Nothing is
ever deleted. Each table supports a single writer at a time.

All table writes go through ``Warehouse``; replace that class to adopt a table format that supports MERGE.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewledger.operators.joins import anti_join, semi_join
from crewledger.operators.rows import stack
from crewledger.operators.skew import (
    HotKeys,
    min_hot_rows,
    rows_per_task,
    shuffle_partitions,
)
from crewledger.sources.scratch import checkpointed, new_scratch_path

LAYERS = ("bronze", "silver", "gold")

# Bucket count used when a table is created, replaced or compacted. Defaults to one per core.
BUCKETS_SETTING = "spark.crewledger.buckets"

# Much of the gold layer consists of hexadecimal keys, which Snappy cannot compress.
_COMPRESSION = "zstd"

# A task that aggregates and writes buffers each row three times: partial aggregation, final aggregation and sort.
_HELD_PER_ROW = 3

# Pre-commit validation hook. Receives the rows being written and raises to abort the write.
Audit = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. ``key`` lists the columns that ``append_new`` and ``upsert`` match rows on.

    A ``bucketed`` table is partitioned by a hash of its first key column.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    partitioned_by: tuple[str, ...] = ()
    bucketed: bool = False

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


class _CommitMarker(NamedTuple):
    """Metadata for a commit. ``folders`` hold a full snapshot or, if ``adds`` is set, only the appended rows."""

    schema: dict
    buckets: int
    folders: Sequence[str] = ()
    adds: bool = False
    last_label: str = ""
    labelled_folders: Sequence[str] = ()
    views: Sequence[str] = ()


def with_write_timestamp(df: DataFrame, column: str = "_loaded_at") -> DataFrame:
    """Add a column containing the write timestamp."""
    return df.withColumn(column, F.current_timestamp())


class Warehouse:
    """Manages the tables under a root folder on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._markers: dict[str, _CommitMarker] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def create_layers(self) -> None:
        """Create the bronze, silver and gold layers if they do not exist."""
        for layer in LAYERS:
            self._files.mkdirs(self._path(self.folder(layer)))

    def folder(self, *parts: str) -> str:
        """Return a warehouse path for non-table data such as stream checkpoints, exports and models."""
        return "/".join([self.root, *parts])

    def has_files(self, *parts: str) -> bool:
        """Return whether a warehouse folder is non-empty."""
        return bool(self._names(self.folder(*parts, "*")))

    def exists(self, table: Table) -> bool:
        """Return whether the table has at least one commit."""
        return self._has_marker(table, 1)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(table, self._live_folders(table))

    def rows_of(
        self, table: Table, keys_df: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Return stored rows matching ``keys_df``, using a null-safe join on ``on`` (default: the first key column)."""
        stored_df = self._scan(table, self._folders_of(table, keys_df))
        return semi_join(stored_df, keys_df, on or table.key[:1], match_nulls=True)

    def not_stored(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table."""
        if not self.exists(table):
            return df
        return anti_join(
            df,
            self._scan(table, self._folders_of(table, df)),
            table.key,
            match_nulls=True,
        )

    def per_key(
        self,
        table: Table,
        df: DataFrame,
        hot_keys: HotKeys,
        func: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``func`` with one bucket per task. It must process each value of the first key column independently.

        The result can be written as ``colocated``, avoiding a second shuffle. ``hot_keys`` holds the skew statistics
        for that column; hot keys are processed separately so that they are aggregated before the shuffle.
        """
        key = table.key[0]
        num_buckets = (
            self._latest(table) if self.exists(table) else self._first_marker(df)
        ).buckets
        # Keep task memory within that of a regular shuffle. Each task writes a file, so small inputs use few tasks.
        base_tasks = min(
            shuffle_partitions(self.spark), hot_keys.size / min_hot_rows(self.spark)
        )
        num_tasks = max(
            1,
            _HELD_PER_ROW * max(base_tasks, hot_keys.size / rows_per_task(self.spark)),
        )
        # Repartitioning and bucketing use the same hash, so a multiple of the bucket count never mixes buckets.
        regular_df = func(
            df.filter(~hot_keys.is_hot).repartition(
                math.ceil(num_tasks / num_buckets) * num_buckets, key
            )
        )
        return (
            stack([regular_df, func(df.filter(hot_keys.is_hot)).hint("rebalance", key)])
            if hot_keys.pieces
            else regular_df
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        audit: Audit | None = None,
        colocated: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored."""
        marker = self._first_marker(df)
        if self.exists(table):
            marker = self._latest(table)._replace(
                schema=marker.schema, buckets=marker.buckets, adds=False
            )
        folders = self._write(table, df, marker.buckets, colocated)
        stored_df = self._scan(table, folders, df.schema)
        if audit:
            audit(stored_df)
        self._commit(table, marker._replace(folders=folders))
        return stored_df

    def append(
        self, table: Table, df: DataFrame, once: str = "", colocated: bool = False
    ) -> DataFrame:
        """Append the rows unless ``once`` matches the most recent idempotency key. Return them as stored."""
        marker = (
            self._latest(table)._replace(adds=True)
            if self.exists(table)
            else self._first_marker(df)
        )
        if once and once == marker.last_label:
            return self._scan(table, marker.labelled_folders)
        folders = self._write(table, df, marker.buckets, colocated)
        if once:
            marker = marker._replace(last_label=once, labelled_folders=folders)
        if folders or not marker.adds:
            self._commit(table, marker._replace(folders=folders))
        return self._scan(table, folders)

    def append_new(self, table: Table, df: DataFrame) -> DataFrame:
        """Append the rows whose key is not yet in the table and return them as stored."""
        return self.append(table, self.not_stored(table, df))

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        replacing: DataFrame | None = None,
        audit: Audit | None = None,
        colocated: bool = False,
    ) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys. Keys found only in ``replacing`` are deleted."""
        if not self.exists(table):
            self.replace(table, df, audit, colocated)
            return
        df = checkpointed(df)
        if audit:
            audit(df)
        keys_df = stack(
            source.select(*table.key)
            for source in (df, replacing)
            if source is not None
        )
        marker = self._latest(table)
        affected_folders = self._folders_of(table, keys_df)
        unchanged_df = anti_join(
            self._scan(table, affected_folders), keys_df, table.key, match_nulls=True
        )
        folders = {
            *self._live_folders(table),
            *self._write(table, stack([unchanged_df, df]), marker.buckets),
        }
        self._commit(
            table,
            marker._replace(folders=sorted(folders - {*affected_folders}), adds=False),
        )

    def publish(self, table: Table, view: str) -> None:
        """Register the table as a catalog view. The view stores no data and is refreshed on every later write."""
        self._define_view(table, view)
        if view not in (marker := self._latest(table)).views:
            self._commit(
                table,
                marker._replace(folders=(), adds=True, views=[*marker.views, view]),
            )

    def compact(self, table: Table) -> None:
        """Rewrite the table to compact the small files left by multiple writes."""
        if len(self._live_writes(table)) > 1:
            self.replace(table, self.read(table))

    def superseded_folders(self, table: Table) -> list[str]:
        """List superseded and uncommitted write folders, which a retention job can delete while no job is writing."""
        unreferenced = set(
            self._names(self._below(table, "_write=*"))
        ) - self._live_writes(table)
        return [self._below(table, name) for name in sorted(unreferenced)]

    def _write(
        self, table: Table, df: DataFrame, num_buckets: int, colocated: bool = False
    ) -> list[str]:
        """Write ``df`` to a new folder. Return that folder or, for a bucketed table, its bucket subfolders."""
        name = f"_write=w{uuid.uuid4().hex[:16]}"
        folder = self._below(table, name)
        if not table.bucketed:
            df.write.parquet(
                folder, partitionBy=list(table.partitioned_by), compression=_COMPRESSION
            )
            return [name]
        bucketed_df = df.withColumn("_bucket", _bucket(table, num_buckets))
        if not colocated:
            bucketed_df = bucketed_df.hint("rebalance", "_bucket")
        bucketed_df.write.parquet(
            folder,
            partitionBy=["_bucket", *table.partitioned_by],
            compression=_COMPRESSION,
        )
        return [
            f"{name}/{bucket}"
            for bucket in self._names(self._below(table, name, "_bucket=*"))
        ]

    def _commit(self, table: Table, marker: _CommitMarker) -> None:
        temp_path = self._path(
            self._below(table, "_markers", f"draft-{uuid.uuid4().hex}")
        )
        with closing(self._files.create(temp_path)) as file:
            file.write(json.dumps(marker._asdict()).encode())
        path = self._marker_path(table, self._count_markers(table) + 1)
        if not self._files.rename(temp_path, self._path(path)):
            raise OSError(f"Could not finish the write to {table}.")
        self._markers[path] = marker
        for view in filter(self.spark.catalog.tableExists, marker.views):
            self._define_view(table, view)

    def _scan(
        self, table: Table, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            schema or StructType.fromJson(self._latest(table).schema)
        )
        df = reader.option("basePath", self._below(table)).parquet(
            *(self._below(table, name) for name in folders)
        )
        return df.drop("_write", "_bucket")

    def _define_view(self, table: Table, view: str) -> None:
        columns = self._scan(table, []).dtypes
        if folders := self._live_folders(table):
            table_uri = (
                self._files.makeQualified(self._path(self._below(table)))
                .toString()
                .replace("`", "``")
            )
            select_body = f"{', '.join(name for name, _ in columns)} FROM parquet.`{table_uri}/{{{','.join(folders)}}}`"
        else:
            select_body = f"{', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in columns)} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {select_body}")

    def _folders_of(self, table: Table, keys_df: DataFrame) -> list[str]:
        """Return the live folders, pruned to the buckets that can contain the given keys."""
        folders = self._live_folders(table)
        if not (table.bucketed and folders):
            return folders
        bucket_ids = set(
            keys_df.agg(
                F.collect_set(_bucket(table, self._latest(table).buckets))
            ).first()[0]
        )
        return [
            folder for folder in folders if int(folder.rpartition("=")[2]) in bucket_ids
        ]

    def _live_folders(self, table: Table) -> list[str]:
        folders = []
        for version in range(self._count_markers(table), 0, -1):
            folders += (marker := self._marker(table, version)).folders
            if not marker.adds:
                break
        return folders

    def _live_writes(self, table: Table) -> set[str]:
        return {folder.partition("/")[0] for folder in self._live_folders(table)}

    def _first_marker(self, df: DataFrame) -> _CommitMarker:
        num_buckets = (
            self.spark.conf.get(BUCKETS_SETTING, None)
            or self.spark.sparkContext.defaultParallelism
        )
        return _CommitMarker(df.schema.jsonValue(), int(num_buckets))

    def _latest(self, table: Table) -> _CommitMarker:
        if not self.exists(table):
            raise LookupError(f"Table {table} has not been built.")
        return self._marker(table, self._count_markers(table))

    def _count_markers(self, table: Table) -> int:
        """Count markers by binary search to avoid listing them. Relies on versions being consecutive from 1."""
        upper = 1
        while self._has_marker(table, upper):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda version: not self._has_marker(table, version),
        )

    def _has_marker(self, table: Table, version: int) -> bool:
        return (
            path := self._marker_path(table, version)
        ) in self._markers or self._files.exists(self._path(path))

    def _marker(self, table: Table, version: int) -> _CommitMarker:
        if (path := self._marker_path(table, version)) not in self._markers:
            with closing(self._files.open(self._path(path))) as file:
                self._markers[path] = _CommitMarker(**json.loads(file.readAllBytes()))
        return self._markers[path]

    def _marker_path(self, table: Table, version: int) -> str:
        return self._below(table, "_markers", f"{version:010d}.json")

    def _below(self, table: Table, *parts: str) -> str:
        return self.folder(table.layer, table.name, *parts)

    def _names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]


def _bucket(table: Table, num_buckets: int) -> Column:
    return F.pmod(F.hash(F.col(table.key[0]).cast("string")), num_buckets)
