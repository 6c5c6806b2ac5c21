"""A warehouse of named Parquet tables under one root folder.

Every table is partitioned by one column or SQL expression, which is saved with its schema when the
table is created. Spark stages each write and makes it visible only when the job commits, so a
failed job leaves the table unchanged. Each table supports only one writer at a time.

A rebuilt table or partition switches to a new folder once that folder is fully written. The owner
is responsible for deleting the old one.
"""

from __future__ import annotations

import copy
import logging
import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tallyhouse import filesystem, scratch
from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.session import configure_session
from tallyhouse.warehouse import layouts
from tallyhouse.warehouse.layouts import (
    HIDDEN_PARTITION_COLUMN,
    UNPARTITIONED,
    TableDefinition,
    Versioning,
)
from tallyhouse.warehouse.table_files import TableFiles, WriteResult

log = logging.getLogger(__name__)

_MIN_SLOTS = 512
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)
# Temp views are session-scoped, so two warehouses must not register the same name concurrently.
_TEMP_VIEW_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the warehouse."""


class Warehouse:
    """Manages the tables under one root folder.

    `buckets` is the bucket count for new hash-partitioned or bucketed tables. It defaults to the
    session's parallelism. The count is fixed at table creation, except for a bucketed base, where
    it grows with the data.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self._unpublished: dict[str, TableDefinition | None] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint folder, for this run only."""
        return cls(spark, scratch.create_scratch_folder(spark, "warehouse"))

    def by_hash(self, column: str) -> str:
        """Return a hash partitioning expression that uses this warehouse's bucket count."""
        return layouts.by_hash(column, self._buckets)

    def names(self) -> list[str]:
        """List the table names."""
        files = filesystem.list_names(self.spark, f"{self.root}/_tables")
        return [name.removesuffix(".json") for name in files if name.endswith(".json")]

    def exists(self, name: str) -> bool:
        """Return whether a table exists."""
        return self._find(name) is not None

    def files(self, name: str) -> TableFiles:
        """Return the `TableFiles` for a table's current definition."""
        return TableFiles(self.spark, self.root, self._definition(name))

    def location(self, name: str) -> str:
        """Return the path that a table's rows are appended to."""
        return self.files(name).location

    def unused_folders(self, name: str) -> list[str]:
        """List a table's obsolete folders that the owner has not yet deleted."""
        folders = filesystem.read_text(self.spark, self._unused_path(name)).splitlines()
        paths = [f"{self.root}/{folder}" for folder in folders]
        return [path for path in paths if filesystem.exists(self.spark, path)]

    def partitioning(self, name: str) -> str:
        """Return a table's partitioning expression."""
        return self._definition(name).partition_by

    def partitions(self, name: str) -> list[str]:
        """List a table's stored partitions in ascending order."""
        return self.files(name).partitions()

    def partition_of(self, name: str) -> Column:
        """Return an expression for each row's partition name in the given table."""
        return self._definition(name).partition()

    def partitions_for(self, name: str, df: DataFrame) -> list[str]:
        """List the distinct table partitions that the rows of `df` map to."""
        return [
            row[0] for row in df.select(self.partition_of(name)).distinct().collect()
        ]

    def regroup(self, name: str, df: DataFrame) -> DataFrame:
        """Rebalance `df` by table partition, splitting large partitions across several tasks.

        Each task then writes files of about `spark.sql.adaptive.advisoryPartitionSizeInBytes`.
        """
        return self._regrouped(self._definition(name), df)

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table's current rows. If `partitions` is given, only those are listed and read.

        If the table is partitioned directly by a column, filtering on it also prunes partitions.
        """
        files = self.files(name)
        return files.read(partitions).to(files.definition.schema)

    def lookup(
        self, name: str, keys_df: DataFrame, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the current rows that match `keys_df`, a DataFrame with only the key column.

        Partitions and buckets that cannot contain the keys are pruned, and other rows are filtered
        out before any shuffle. For a versioned table, the column must be one of its keys.
        """
        files = self.files(name)
        definition = files.definition
        key_filter = files.key_filter(keys_df)
        if (
            definition.versioning
            and key_filter.column not in definition.versioning.keys
        ):
            raise ValueError(
                f"{key_filter.column} is no key of {name}; old versions would show."
            )
        if partitions is None and definition.is_hashed_by(key_filter.column):
            partitions = key_filter.buckets(definition.partition())
        return files.read(partitions, key_filter).to(definition.schema)

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: str = UNPARTITIONED,
        sort_by: Iterable[str] = (),
        versioning: Versioning | None = None,
        *,
        bucketed: bool = False,
        lookup_key: str | None = None,
        group_key: str | None = None,
    ) -> None:
        """Create an empty table if it does not exist.

        Files are sorted by the `sort_by` columns, so that lookups on them skip most of each file.
        The following options are mutually exclusive:

        - `versioning` enables upserts. An unpartitioned table with a single non-null key can also
          be `bucketed`: stored as a base that is read without a shuffle, plus a small delta.
        - `lookup_key` splits each partition into buckets, so that `lookup` can prune most of them.
        - `group_key` lets `replace_groups` replace groups of rows without modifying existing files.
        """
        if sum(map(bool, (versioning, lookup_key, group_key))) > 1:
            raise ValueError(
                "Versions, a lookup key and a group key exclude one another."
            )
        has_single_key = versioning and len([*versioning.keys, *versioning.member]) == 1
        if bucketed and not (has_single_key and partition_by == UNPARTITIONED):
            raise ValueError(
                "Only a table with one key and no partitions can be bucketed."
            )
        if not self.exists(name):
            definition = TableDefinition(
                name,
                schema.toNullable(),
                partition_by,
                list(sort_by),
                versioning,
                generations={} if versioning else None,
                base_buckets=self._buckets if bucketed else None,
                key_buckets=(
                    layouts.KeyBuckets(lookup_key, self._buckets)
                    if lookup_key
                    else None
                ),
                group_key=group_key,
            )
            self._define(name, self._in_new_folder(name, definition))

    @contextmanager
    def rebuilding(self, names: Iterable[str]) -> Iterator[Warehouse]:
        """Yield a staging view of the warehouse in which the named tables do not exist yet.

        The staged tables replace the current ones, in the given order, only if the block succeeds.
        """
        staging = copy.copy(self)
        staging._unpublished = dict.fromkeys(names)
        yield staging if staging._unpublished else self
        for name, definition in staging._unpublished.items():
            if definition:
                self._define(name, definition)

    def append(self, name: str, df: DataFrame, regroup: bool = True) -> int:
        """Append `df` to a table, matching columns by name, and return the number of rows written.

        For a versioned table this is an upsert that modifies no existing files. If `df` contains
        several versions of a key, only the latest is written.

        Disable `regroup` for input that is already clustered by partition, to skip the shuffle
        that otherwise prevents small files.
        """
        return self.append_to_partitions(name, df, regroup).rows

    def append_to_partitions(
        self, name: str, df: DataFrame, regroup: bool = True
    ) -> WriteResult:
        """Append `df` and return the row count along with the partitions written."""
        definition = self._definition(name)
        df = definition.versioning.current(df) if definition.versioning else df
        return self._write(
            name, definition, self._regrouped(definition, df) if regroup else df
        )

    def replace_partitions(self, name: str, df: DataFrame) -> int:
        """Overwrite only the partitions or buckets present in `df`, and return the row count.

        For a versioned table, `df` must contain current rows and the switch is atomic. For other
        tables, a failure mid-commit can lose a partition, so a rerun must be able to recompute it.
        """
        definition = self._definition(name)
        df = self._regrouped(definition, df)
        if definition.generations is None:
            return self._write(name, definition, df, "overwrite").rows
        result = self._write(name, definition, df, "append", generation := _new_token())
        generations = definition.generations | dict.fromkeys(
            result.partitions, generation
        )
        self._define(name, replace(definition, generations=generations))
        return result.rows

    def replace_groups(self, name: str, keys_df: DataFrame, df: DataFrame) -> int:
        """Replace all rows for the group keys in `keys_df` with `df`, and return its row count.

        `df` is evaluated once and appended as is, so pass it through `regroup` first. Its rows form
        a new revision, and a small tombstone table hides all other revisions from readers. Readers
        see an existing group's old rows until all its new rows are written, and never a mix.

        The table is rewritten only if it has no revisions yet, or its tombstones have grown large.
        """
        (key,), files, revision = keys_df.columns, self.files(name), _new_token()
        definition = files.definition
        if definition.group_key != key:
            self._move(name, replace(definition, group_key=key), self.read(name))
            return self.replace_groups(name, keys_df, df)
        if not files.partitions():
            return self._write(name, definition, df, "append", revision).rows
        tombstones = definition.tombstones
        with scratch.materialized(
            files.standing(keys_df), "tombstones"
        ) as existing_groups:
            if existing_groups.isEmpty():
                return self._write(name, definition, df, "append", revision).rows
            # Pin the current revisions so that the new one stays hidden until it is fully written.
            self._write(
                name, tombstones, existing_groups.withColumn("step", col("step") + 1)
            )
            result = self._write(name, definition, df, "append", revision)
            tombstone_updates = {"spared": lit(revision), "step": col("step") + 2}
            self._write(
                name, tombstones, existing_groups.withColumns(tombstone_updates)
            )
        if not files.has_few_tombstones():
            self.rewrite(name, self.read(name))
        return result.rows

    def rewrite(self, name: str, df: DataFrame) -> int:
        """Write the current rows in `df` to a new folder with the same layout and switch to it."""
        return self._move(name, self._definition(name), df)

    def replace(
        self,
        name: str,
        df: DataFrame,
        keep_if_empty: bool = False,
        partition_by: str = UNPARTITIONED,
    ) -> int:
        """Overwrite a table with `df` and return the row count.

        The old data is kept until the write completes, so `df` may be derived from the table.
        With `keep_if_empty`, an empty `df` leaves the table unchanged.
        """
        current = self._find(name)
        new = self._in_new_folder(
            name, TableDefinition(name, df.schema.toNullable(), partition_by)
        )
        target = current if current == new and partition_by == UNPARTITIONED else new
        row_count = self._write(
            name, target, self._regrouped(target, df), "overwrite"
        ).rows
        use_new_definition = (
            target is new if row_count else not (current and keep_if_empty)
        )
        if use_new_definition:
            self._define(name, new)
        return row_count

    def sql(self, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Run Spark SQL over the tables, binding `:name` parameters from `args`.

        A table partitioned by hour, day or month exposes its partition as an extra column, such as
        `observed_at_day`. Filtering on that column prunes partitions, and an equality filter on a
        lookup key prunes buckets.
        """
        query_tokens = set(re.findall(r"\w+", query.lower()))
        with _TEMP_VIEW_LOCK, ExitStack() as stack:
            for name in self.names():
                if name.lower() in query_tokens:
                    self._view(name).createOrReplaceTempView(name)
                    stack.callback(self.spark.catalog.dropTempView, name)
            return self.spark.sql(query, args=dict(args or {}))

    def describe(self, *names: str) -> DataFrame:
        """List the columns and types exposed to SQL for the named tables (default: all tables)."""
        definitions = {name: self._definition(name) for name in names or self.names()}
        columns = [
            (name, position, column.name, column.dataType.simpleString())
            for name, table in definitions.items()
            for position, column in enumerate(
                filter(None, [*table.schema, table.period]), start=1
            )
        ]
        return create_literal_df(
            self.spark,
            columns,
            "table_name string, position int, column_name string, type string",
        )

    def sizes(self) -> DataFrame:
        """Return the row and column counts of every table.

        The tables are counted in concurrent jobs, because a single combined plan would be
        re-optimized after each of its many stages.
        """

        def get_table_size(name: str) -> tuple[str, int, int]:
            df = self.read(name)
            return name, df.count(), len(df.columns)

        sizes = list(
            run_concurrently(self.spark, self.names(), get_table_size).values()
        )
        return create_literal_df(
            self.spark, sizes, "table_name string, row_count bigint, column_count int"
        )

    def _view(self, name: str) -> DataFrame:
        files = self.files(name)
        df, table = files.read(), files.definition
        if table.key_buckets:
            # Always true, but given a filter on one key, Spark constant-folds it to prune buckets.
            df = df.filter(
                col(layouts.BUCKET) == table.key_buckets.bucket().cast("string")
            )
        if table.period is None:
            return df.to(table.schema)
        view_df = df.withColumnRenamed(HIDDEN_PARTITION_COLUMN, table.period.name)
        return view_df.to(StructType([*table.schema, table.period]))

    def _regrouped(self, definition: TableDefinition, df: DataFrame) -> DataFrame:
        shuffle_key = definition.partition()
        if definition.key_buckets:
            shuffle_key = struct(shuffle_key, definition.key_buckets.bucket())
        elif definition.partition_by == UNPARTITIONED:
            return df
        keyed_df = df.withColumn(HIDDEN_PARTITION_COLUMN, shuffle_key)
        # Extra shuffle partitions reduce hash collisions, and empty ones do not launch tasks.
        num_partitions = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), _MIN_SLOTS
        )
        return keyed_df.hint("rebalance", num_partitions, HIDDEN_PARTITION_COLUMN).drop(
            HIDDEN_PARTITION_COLUMN
        )

    def _move(self, name: str, definition: TableDefinition, df: DataFrame) -> int:
        target = self._in_new_folder(name, definition)
        target = replace(target, generations={} if target.versioning else None)
        if target.base_buckets:
            target = replace(target, base_buckets=self.files(name).buckets_needed())
            result = self._write(name, target, df, "base")
        else:
            result = self._write(name, target, self._regrouped(target, df))
        self._define(name, target)
        return result.rows

    def _write(
        self,
        name: str,
        definition: TableDefinition,
        df: DataFrame,
        mode: str = "append",
        token: str | None = None,
    ) -> WriteResult:
        result = TableFiles(self.spark, self.root, definition).write(df, mode, token)
        log.info("Table %s took %d rows in %s", name, result.rows, definition.folder)
        return result

    def _in_new_folder(self, name: str, definition: TableDefinition) -> TableDefinition:
        """Return a copy of the definition that points to a new, unused folder."""
        if conflicts := layouts.RESERVED_COLUMNS & set(
            map(str.lower, definition.schema.names)
        ):
            raise ValueError(
                f"The column name {min(conflicts)} is reserved for the table's layout."
            )
        paths = self._definition_path(name), f"{self.root}/{name}"
        name_in_use = any(filesystem.exists(self.spark, path) for path in paths)
        return replace(
            definition, folder=f"{name}-{_new_token()}" if name_in_use else name
        )

    def _unused_path(self, name: str) -> str:
        return f"{self._definition_path(name).removesuffix('.json')}.unused"

    def _definition_path(self, name: str) -> str:
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A table name is a letter followed by letters, digits or _: {name!r}"
            )
        return f"{self.root}/_tables/{name}.json"

    def _find(self, name: str) -> TableDefinition | None:
        if name in self._unpublished:
            return self._unpublished[name]
        text = filesystem.read_text(self.spark, self._definition_path(name))
        return TableDefinition.from_json(text) if text else None

    def _definition(self, name: str) -> TableDefinition:
        definition = self._find(name)
        if definition is None:
            raise MissingTableError(f"No table {name!r} in {self.root}.")
        return definition

    def _define(self, name: str, definition: TableDefinition) -> None:
        previous = self._find(name)
        if name in self._unpublished:
            self._unpublished[name] = definition
        else:
            filesystem.write_text(
                self.spark, self._definition_path(name), definition.to_json()
            )
        if previous and (obsolete := previous.folders_given_up(definition)):
            log.info(
                "Table %s moves; its old files stay in %s/%s",
                name,
                self.root,
                obsolete[0],
            )
            recorded = filesystem.read_text(
                self.spark, self._unused_path(name)
            ).splitlines()
            filesystem.write_text(
                self.spark, self._unused_path(name), "\n".join(recorded + obsolete)
            )


def _new_token() -> str:
    return uuid.uuid4().hex[:12]
