"""Read and write a table's Parquet files according to its table definition."""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    from_json,
    lit,
    raise_error,
)

from tallyhouse import filesystem
from tallyhouse.operators.frames import create_empty_df
from tallyhouse.operators.key_filter import KeyFilter
from tallyhouse.warehouse import bucketed
from tallyhouse.warehouse.layouts import (
    BUCKET,
    FIRST_GENERATION,
    GENERATION,
    HIDDEN_PARTITION_COLUMN,
    REVISION,
    TableDefinition,
    format_partition_name,
)

# Each base bucket is read by a single task, so the bucket count scales with the table size.
_BUCKET_BYTES = 256 << 20
# Broadcast threshold for tombstones, in bytes on disk. Above it, the table needs compaction.
MAX_TOMBSTONE_BYTES = 8 << 20
# Spark includes the write job's UUID in every data file name.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


class WriteResult(NamedTuple):
    """The row count and affected partitions of a write."""

    rows: int
    partitions: Sequence[str] = ()


class TableFiles:
    """File-level access to one table under the warehouse root."""

    def __init__(self, spark: SparkSession, root: str, definition: TableDefinition):
        self.spark = spark
        self.root = root
        self.definition = definition
        self.location = f"{root}/{definition.folder}"
        self._base = f"{root}/{definition.base_folder}"

    @property
    def tombstones(self) -> TableFiles:
        """The tombstone files that mark a group's superseded revisions."""
        return TableFiles(self.spark, self.root, self.definition.tombstones)

    def has_few_tombstones(self) -> bool:
        """Return whether the tombstones are small enough to broadcast."""
        return (
            filesystem.size(self.spark, self.tombstones.location) <= MAX_TOMBSTONE_BYTES
        )

    def partitions(self) -> list[str]:
        """List the stored partitions in ascending order."""
        return self.definition.partitions_in(
            filesystem.list_names(self.spark, self.location)
        )

    def writes_in(self, partition: str) -> int:
        """Count the distinct write jobs with files in a partition of a versioned table."""
        file_names = filesystem.list_names(self.spark, self._path_of(partition))
        data_files = (name for name in file_names if not name.startswith(("_", ".")))
        return len(
            {(_WRITE_ID_PATTERN.findall(name) or [name])[0] for name in data_files}
        )

    def sizes(self) -> tuple[int, int]:
        """Return the sizes in bytes of the base and of the delta appended since."""
        paths = self._base, *map(self._path_of, self.partitions())
        base_size, *delta_sizes = (filesystem.size(self.spark, path) for path in paths)
        return base_size, sum(delta_sizes)

    def buckets_needed(self) -> int:
        """Return the bucket count needed to compact all current rows into a new base."""
        return max(
            self.definition.base_buckets, math.ceil(sum(self.sizes()) / _BUCKET_BYTES)
        )

    def read(
        self, partitions: Iterable[str] | None = None, keys: KeyFilter | None = None
    ) -> DataFrame:
        """Return the current rows, including any hidden columns of the table layout."""
        definition = self.definition
        df = self.appended(partitions, keys)
        if definition.group_key and self.tombstones.partitions():
            key = col(definition.group_key)
            tombstones = (
                self.tombstones.read().select(key, "spared").toDF("_key", "_spared")
            )
            tombstones = (
                broadcast(tombstones) if self.has_few_tombstones() else tombstones
            )
            is_superseded = (key == col("_key")) & (col(REVISION) != col("_spared"))
            return df.join(tombstones, is_superseded, "left_anti")
        if not (definition.base_buckets and filesystem.exists(self.spark, self._base)):
            return df
        base_df = bucketed.read_base(self.spark, self._absolute_base(), definition)
        base_df = keys.apply(base_df) if keys else base_df
        if not self.partitions():
            return base_df
        return bucketed.merge_base_and_delta(
            base_df, df.to(definition.schema), definition
        )

    def appended(
        self, partitions: Iterable[str] | None = None, keys: KeyFilter | None = None
    ) -> DataFrame:
        """Return the latest version of each appended row, ignoring the base and tombstones.

        Keys are unique within a write, so only partitions with multiple writes are deduplicated.
        """
        versioning = self.definition.versioning
        column = self.definition.partition_column
        if not versioning:
            return self._scan(partitions, keys)
        selected = self.partitions() if partitions is None else list(partitions)
        # List the scan's files before counting writes, so the count covers every scanned write.
        df = self._scan(selected, keys)
        if not (multi_write := [name for name in selected if self.writes_in(name) > 1]):
            return df
        # Add the partition column to the window keys so filters on it are pushed down to the scan.
        versioning = versioning._replace(
            keys=list(dict.fromkeys([*versioning.keys, column]))
        )
        if multi_write == selected:
            return versioning.current(df)
        needs_dedup = format_partition_name(col(column)).isin(multi_write)
        return df.filter(~needs_dedup).union(versioning.current(df.filter(needs_dedup)))

    def key_filter(self, keys: DataFrame) -> KeyFilter:
        """Build a single-column filter, casting keys to its type since hashes depend on type."""
        (column,) = keys.columns
        return KeyFilter(
            keys.select(keys[column].cast(self.definition.schema[column].dataType))
        )

    def standing(self, group_keys: DataFrame) -> DataFrame:
        """Return a tombstone retaining the current revision of each given group that exists."""
        tombstone_def = self.definition.tombstones
        group_filter = self.key_filter(group_keys)
        defaults = self.appended(keys=group_filter).select(
            group_filter.column, REVISION, lit(0)
        )
        tombstones = self.tombstones.read(keys=group_filter).to(tombstone_def.schema)
        return tombstone_def.versioning.current(tombstones.union(defaults))

    def write(
        self, rows: DataFrame, mode: str, version_id: str | None = None
    ) -> WriteResult:
        """Write rows in the given `mode`: append, overwrite (affected partitions only) or base.

        `version_id` identifies the new generation or revision that the rows belong to.
        """
        definition = self.definition
        observation = Observation()
        if mode == "base":
            return WriteResult(
                bucketed.write_base(rows, self._absolute_base(), definition)
            )
        rows = self._with_hidden_columns(rows.to(definition.schema), version_id)
        # Collect metrics in the write stage so they stay exact if upstream stages are recomputed.
        written_partitions = collect_set(definition.partition()).alias("partitions")
        rows = rows.observe(observation, count("*").alias("rows"), written_partitions)
        if definition.sort_by:
            rows = rows.sortWithinPartitions(
                *definition.folder_columns, *definition.sort_by
            )
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        # Use a separate staging directory per write to avoid committing a killed job's files.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        )
        if bucket_spec := definition.key_buckets:
            writer = writer.option(
                f"parquet.bloom.filter.enabled#{bucket_spec.key}", True
            )
            writer = writer.option("parquet.bloom.filter.adaptive.enabled", True)
        writer.parquet(self.location, mode=mode, partitionBy=definition.folder_columns)
        return WriteResult(
            observation.get["rows"], sorted(observation.get["partitions"])
        )

    def _with_hidden_columns(
        self, rows: DataFrame, version_id: str | None
    ) -> DataFrame:
        definition, hidden = self.definition, {}
        if definition.partition_column == HIDDEN_PARTITION_COLUMN:
            hidden[HIDDEN_PARTITION_COLUMN] = definition.partition()
        if definition.key_buckets:
            hidden[BUCKET] = definition.key_buckets.bucket()
        if definition.generations is not None:
            lookup = from_json(
                lit(json.dumps(definition.generations)), "map<string, string>"
            )
            current_generation = coalesce(
                lookup[definition.partition()], lit(FIRST_GENERATION)
            )
            hidden[GENERATION] = lit(version_id) if version_id else current_generation
        if definition.group_key:
            hidden[REVISION] = lit(version_id or FIRST_GENERATION)
        if definition.base_buckets:
            (key,) = definition.versioning.keys
            hidden[key] = coalesce(
                key, raise_error(f"A bucketed table needs every {key}.")
            )
        return rows.withColumns(hidden)

    def _scan(
        self, partitions: Iterable[str] | None, keys: KeyFilter | None
    ) -> DataFrame:
        paths = (
            [self.location]
            if partitions is None
            else list(map(self._path_of, partitions))
        )
        bucket_spec = self.definition.key_buckets
        if keys and bucket_spec and keys.column == bucket_spec.key:
            bucket_glob = f"{BUCKET}={{{','.join(keys.buckets(bucket_spec.bucket()))}}}"
            paths = [
                f"{path}/{'*/' if partitions is None else ''}{bucket_glob}"
                for path in paths
            ]
        paths = [path for path in paths if filesystem.glob_exists(self.spark, path)]
        schema = self.definition.stored_schema
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        df = reader.parquet(*paths).to(schema)
        return keys.apply(df) if keys else df

    def _path_of(self, partition: str) -> str:
        return f"{self.location}/{self.definition.folder_of(partition)}"

    def _absolute_base(self) -> str:
        """Qualify the base path, as the catalog resolves relative paths under its own directory."""
        return filesystem.qualified_path(self.spark, self._base)
