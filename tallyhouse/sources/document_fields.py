"""Profile and export collections whose schema is not known in advance."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    from_json,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.json_text import parse_as, type_name
from tallyhouse.operators.frames import (
    with_column_evaluated_once,
    create_literal_df,
    union_all,
)
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.scratch import create_temp_folder
from tallyhouse.sources import files

ID_FIELD = "_id"
FORMATS = ("csv", "json")


def profile_fields(documents: DataFrame) -> DataFrame:
    """Count documents per collection, top-level field and JSON type."""
    fields = _with_entries(documents, "variant").select("collection", inline("entries"))
    counts = fields.groupBy(
        "collection",
        col("key").alias("field"),
        type_name(col("value")).alias("json_type"),
    ).agg(count("*").alias("documents"))
    collection_sizes = documents.groupBy("collection").agg(
        count("*").alias("collection_documents")
    )
    return join_null_safe(counts, collection_sizes, ["collection"])


def export_collections(
    documents: DataFrame,
    root: str,
    limit: int | None = None,
    collections: Sequence[str] = (),
    formats: Sequence[str] = FORMATS,
) -> dict[str, list[str]]:
    """Export the given collections (default: all) to `<root>/csv` and `<root>/json`.

    All values are written as strings. If `limit` is set, at most that many documents are exported
    per collection, lowest IDs first. Returns each collection's field names in column order: the ID
    first, then the remaining fields sorted by name.
    """
    if unknown_formats := set(formats) - set(FORMATS):
        raise ValueError(
            f"Documents are exported as {' or '.join(FORMATS)}, not {min(unknown_formats)}."
        )
    if collections:
        documents = documents.filter(col("collection").isin(*collections))
    if limit is not None:
        documents = top_n_per_group(documents, ["collection"], ["doc_id"], limit)
    spark = documents.sparkSession
    record = map_from_entries("entries").alias("record")
    parsed = _with_entries(documents, "string").select("collection", record)
    parsed = parsed.withColumn("part", xxhash64("collection"))
    with create_temp_folder(spark, "export") as folder:
        parsed.write.partitionBy("part").parquet(f"{folder}/records")
        records = spark.read.schema(parsed.schema).parquet(f"{folder}/records")

        def write_collection(collection: str) -> list[str]:
            partition_df = records.filter(col("part") == xxhash64(lit(collection)))
            collection_df = partition_df.filter(col("collection") == collection)
            fields = _collect_field_names(collection_df)
            if "csv" in formats:
                values_df = collection_df.select(
                    _extract_field_values(col("record"), fields)
                )
                files.write_csv_arrays(
                    values_df, fields, export_path(root, "csv", collection)
                )
            if "json" in formats:
                collection_df.select(to_json("record")).write.text(
                    export_path(root, "json", collection)
                )
            return fields

        name_rows = records.select("collection").distinct().collect()
        return run_concurrently(
            spark, sorted(row.collection for row in name_rows), write_collection
        )


def audit_export(
    spark: SparkSession, root: str, fields_by_collection: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read an export back and count records and non-empty values per format, collection and field."""
    empty_df = create_literal_df(
        spark, [], "format string, collection string, values array<string>"
    )
    exported_dfs = [
        _read_values(spark, root, file_format, collection, fields)
        for file_format in FORMATS
        for collection, fields in fields_by_collection.items()
    ]
    counts = (
        union_all([empty_df, *exported_dfs])
        .select("format", "collection", posexplode("values").alias("index", "value"))
        .groupBy("format", "collection", (col("index") + 1).alias("position"))
        .agg(count("*").alias("records"), count_if(col("value") != "").alias("filled"))
    )
    field_positions = [
        (collection, position, name)
        for collection, fields in fields_by_collection.items()
        for position, name in enumerate(fields, start=1)
    ]
    field_lookup = create_literal_df(
        spark, field_positions, "collection string, position int, field string"
    )
    return counts.join(field_lookup, ["collection", "position"]).select(
        "format", "collection", "field", "position", "records", "filled"
    )


def export_path(root: str, file_format: str, collection: str) -> str:
    """Return a collection's export path. Names come from data, so unsafe characters are escaped."""
    safe_name = "".join(
        c if c.isascii() and c.isalnum() else f"-{ord(c):x}-" for c in collection
    )
    return f"{root}/{file_format}/{safe_name or '-'}"


def _with_entries(documents: DataFrame, value_type: str) -> DataFrame:
    """Add an `entries` array with a key/value struct for each top-level field, ID first."""
    id_entry = struct(
        lit(ID_FIELD).alias("key"), col("doc_id").cast(value_type).alias("value")
    )
    doc_entries = map_entries(parse_as(col("doc"), f"map<string, {value_type}>"))
    other_entries = coalesce(
        F.filter(doc_entries, lambda entry: entry["key"] != ID_FIELD), array()
    )
    return with_column_evaluated_once(
        documents, "entries", concat(array(id_entry), other_entries)
    )


def _collect_field_names(records: DataFrame) -> list[str]:
    """Collect a collection's distinct field names, sorted with the ID first."""
    keys = records.select(explode(map_keys("record"))).distinct().collect()
    return sorted((row[0] for row in keys), key=lambda name: (name != ID_FIELD, name))


def _extract_field_values(record: Column, fields: Sequence[str]) -> Column:
    """Return a record's values as an array in `fields` order, using a hash lookup on its keys."""
    names = from_json(lit(json.dumps(fields)), "array<string>")
    return map_values(
        map_zip_with(map_from_arrays(names, names), record, lambda k, n, v: v)
    )


def _read_values(
    spark: SparkSession,
    root: str,
    file_format: str,
    collection: str,
    fields: Sequence[str],
) -> DataFrame:
    """Read an export by position, since field names are case-sensitive but column names are not."""
    path = export_path(root, file_format, collection)
    if file_format == "json":
        record = from_json("value", "map<string, string>")
        values_df = spark.read.text(path).select(_extract_field_values(record, fields))
    else:
        values_df = files.read_csv_arrays(spark, path, len(fields))
    labels = {"format": lit(file_format), "collection": lit(collection)}
    return values_df.toDF("values").withColumns(labels)
