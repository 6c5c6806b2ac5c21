"""Table layouts: partitioning, bucketing and row versioning."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lit, rank
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallyhouse.operators.ranking import first_per_group

UNPARTITIONED = "'all'"
# Partition column name used when a table is not partitioned directly by one of its own columns.
HIDDEN_PARTITION_COLUMN = "table_part"
# Additional metadata columns that some layouts store alongside the data columns.
BUCKET = "table_bucket"
GENERATION = "table_generation"
REVISION = "table_revision"
RESERVED_COLUMNS = {HIDDEN_PARTITION_COLUMN, BUCKET, GENERATION, REVISION}
FIRST_GENERATION = "first"

# Spark's placeholder for null in partition paths, and the characters it escapes in those paths.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def by_hour(column: str) -> str:
    """Partition a table by the UTC hour of a timestamp."""
    return f"date_format({column}, 'yyyy-MM-dd-HH')"


def by_day(column: str) -> str:
    """Partition a table by the UTC day of a date or timestamp."""
    return f"to_date({column})"


def by_month(column: str) -> str:
    """Partition a table by the UTC month of a date or timestamp."""
    return f"trunc({column}, 'month')"


def by_hash(column: str, num_buckets: int) -> str:
    """Partition a table by the hash of a key."""
    return f"pmod(xxhash64({column}), {num_buckets})"


def format_partition_name(value: Column) -> Column:
    """Format a partition value as a string, using Spark's placeholder for null."""
    return coalesce(value.cast("string"), lit(NULL_PARTITION))


_PERIODS = {
    "hour": (by_hour, StringType()),
    "day": (by_day, DateType()),
    "month": (by_month, DateType()),
}


class KeyBuckets(NamedTuple):
    """Bucketing spec that splits each partition into subfolders by the hash of a key.

    Row groups whose keys are not fully dictionary-encoded have a Bloom filter on the key.
    """

    key: str
    buckets: int

    def bucket(self) -> Column:
        """Return an expression for each row's bucket ID."""
        return expr(by_hash(self.key, self.buckets))


class Versioning(NamedTuple):
    """Merge-on-read spec: store every appended version and read only the latest for each key.

    A version is one row, or several rows distinguished by the `member` columns. Writing a version
    is idempotent, so rows that match on all these columns must be identical. All versions of a key
    must be in the same partition.
    """

    keys: Sequence[str]
    version: Sequence[str]
    member: Sequence[str] = ()

    def current(self, df: DataFrame) -> DataFrame:
        """Deduplicate to each key's latest version, dropping most older ones before the shuffle."""
        newest_first = [desc(name) for name in self.version]
        if self.member:
            version_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(*newest_first)
            )
            df = (
                df.withColumn("_age", version_rank)
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return first_per_group(df, [*self.keys, *self.member], newest_first)


@dataclass(frozen=True)
class TableDefinition:
    """Persisted table metadata. See `Warehouse.create` for the available layouts.

    `generations` maps each compacted partition to its current subfolder. It is None for tables
    that store files directly in their partition folders.
    """

    folder: str = field(compare=False)
    schema: StructType
    partition_by: str = UNPARTITIONED
    sort_by: list[str] = field(default_factory=list)
    versioning: Versioning | None = None
    generations: dict[str, str] | None = None
    base_buckets: int | None = None
    key_buckets: KeyBuckets | None = None
    group_key: str | None = None

    @property
    def partition_column(self) -> str:
        """The column name used in partition paths."""
        return (
            self.partition_by
            if self.partition_by in self.schema.names
            else HIDDEN_PARTITION_COLUMN
        )

    @property
    def folder_columns(self) -> list[str]:
        """The physical partition columns, one per folder level."""
        levels = {GENERATION: self.generations, BUCKET: self.key_buckets}
        return [
            self.partition_column,
            *(name for name in levels if levels[name] is not None),
        ]

    @property
    def period(self) -> StructField | None:
        """The hour, day or month partition field exposed to SQL, such as `observed_at_day`."""
        for column in self.schema.names:
            for period, (transform, data_type) in _PERIODS.items():
                name = f"{column}_{period}"
                if (
                    transform(column) == self.partition_by
                    and name not in self.schema.names
                ):
                    return StructField(name, data_type)
        return None

    @property
    def stored_schema(self) -> StructType:
        """The physical schema: data columns followed by hidden columns."""
        hidden = [name for name in self.folder_columns if name in RESERVED_COLUMNS]
        types = dict.fromkeys(
            [*hidden, REVISION] if self.group_key else hidden, StringType()
        )
        if self.period:
            types[HIDDEN_PARTITION_COLUMN] = self.period.dataType
        return StructType(
            [*self.schema, *(StructField(*column) for column in types.items())]
        )

    @property
    def base_folder(self) -> str:
        """The folder containing a bucketed table's base files."""
        return f"{self.folder}.base"

    @property
    def tombstones(self) -> TableDefinition:
        """The definition of the tombstone table.

        A group's latest tombstone hides all its revisions except those listed in `spared`.
        """
        key_field = self.schema[self.group_key]
        schema = StructType([key_field]).add("spared", "string").add("step", "long")
        versioning = Versioning([self.group_key], ["step"])
        return TableDefinition(
            f"{self.folder}.tombstones", schema, versioning=versioning
        )

    def is_hashed_by(self, column: str) -> bool:
        """Return whether the table is partitioned with `by_hash` on the given column."""
        return (
            self.partition_by.rpartition(",")[0]
            == by_hash(column, 1).rpartition(",")[0]
        )

    def folders_given_up(self, new_definition: TableDefinition) -> list[str]:
        """List the folders that become obsolete when the table switches to `new_definition`."""
        if new_definition.folder != self.folder:
            tombstone_folders = [self.tombstones.folder] if self.group_key else []
            return [self.folder, self.base_folder, *tombstone_folders]
        before = self.generations or {}
        after = new_definition.generations or {}
        changed = [
            partition
            for partition in after
            if after[partition] != before.get(partition)
        ]
        return [f"{self.folder}/{self.folder_of(partition)}" for partition in changed]

    def partition(self) -> Column:
        """Return an expression for each row's partition name."""
        return format_partition_name(expr(self.partition_by))

    def folder_of(self, partition: str) -> str:
        """Return the relative path of the folder containing a partition's current files."""
        escaped = _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", partition)
        folder = f"{self.partition_column}={escaped}"
        if self.generations is None:
            return folder
        return (
            f"{folder}/{GENERATION}={self.generations.get(partition, FIRST_GENERATION)}"
        )

    def partitions_in(self, folders: Sequence[str]) -> list[str]:
        """Parse partition names from a table's folder listing."""
        prefix = f"{self.partition_column}="
        return [
            unquote(name.removeprefix(prefix))
            for name in folders
            if name.startswith(prefix)
        ]

    def to_json(self) -> str:
        """Serialize the definition to JSON."""
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        """Deserialize a definition from JSON."""
        data = json.loads(text)
        if "versioning" not in data:
            # Legacy tables are not deduplicated on read, so every appended version would appear.
            raise ValueError(
                f"Table {data['folder']} predates version 0.2; sync to a new folder."
            )
        for name, spec_class in {
            "versioning": Versioning,
            "key_buckets": KeyBuckets,
        }.items():
            if data.get(name):
                data[name] = spec_class(*data[name])
        return cls(**{**data, "schema": StructType.fromJson(data["schema"])})
