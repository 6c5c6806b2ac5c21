"""Flatten fetched fulfilment tasks, with their comments and attachments, into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, concat_ws, lit, posexplode

from tallyhouse.functions.casts import epoch_millis
from tallyhouse.operators.versions import get_current_versions
from tallyhouse.sources.task_titles import with_order_fields

# The key, fetch order and version columns used to resolve each task's current version.
VERSIONING = {"key": "task_id", "order": "fetch_id", "version": "date_updated"}


def with_version_columns(fetches: DataFrame) -> DataFrame:
    """Rename `id` to `task_id` and parse `date_updated`, as required by `VERSIONING`."""
    version = epoch_millis(col("date_updated"))
    return fetches.withColumnRenamed("id", "task_id").withColumn(
        "date_updated", version
    )


def flat_tasks(fetches: DataFrame) -> DataFrame:
    """Flatten each versioned fetch into one row, with the order details parsed from its title."""
    flattened_df = fetches.select(
        "task_id",
        "name",
        col("status.status").alias("status"),
        col("status.type").alias("status_type"),
        epoch_millis(col("date_created")).alias("date_created"),
        "date_updated",
        epoch_millis(col("date_done")).alias("date_done"),
        *_person_columns(col("creator"), "creator"),
        concat_ws(", ", "assignees.username").alias("assignee_names"),
        concat_ws(", ", "assignees.email").alias("assignee_emails"),
        col("text_content").alias("description"),
        "url",
        coalesce(array_size("attachments"), lit(0)).alias("attachment_count"),
        col("fetched_at").alias("synced_at"),
        "fetch_id",
    )
    return with_order_fields(flattened_df)


def current_tasks(fetches: DataFrame) -> DataFrame:
    """Return the current version of each task from its raw fetches."""
    return flat_tasks(get_current_versions(with_version_columns(fetches), **VERSIONING))


def current_statuses(fetches: DataFrame) -> DataFrame:
    """Return only the current status of each task, without parsing titles."""
    return get_current_versions(with_version_columns(fetches), **VERSIONING).select(
        "task_id", "status.status"
    )


def comments(fetches: DataFrame) -> DataFrame:
    """Return one row per comment in each versioned fetch."""
    author_columns = _person_columns(col("child.user"), "user")
    return _explode_children(
        fetches, "comments", "comment_id", [col("child.comment_text"), *author_columns]
    )


def attachments(fetches: DataFrame) -> DataFrame:
    """Return one row per attachment in each versioned fetch."""
    columns = [col(f"child.{name}") for name in ("title", "extension", "mimetype")]
    columns += [col("child.size").alias("size_bytes"), col("child.url")]
    return _explode_children(fetches, "attachments", "attachment_id", columns)


def _person_columns(person: Column, prefix: str) -> list[Column]:
    return [
        person["id"].alias(f"{prefix}_id"),
        person["username"].alias(f"{prefix}_name"),
        person["email"].alias(f"{prefix}_email"),
    ]


def _explode_children(
    fetches: DataFrame, array_column: str, id_column: str, columns: list[Column]
) -> DataFrame:
    return (
        fetches.select("*", posexplode(array_column).alias("list_position", "child"))
        .filter(col("child.id").isNotNull())
        .select(
            col("child.id").alias(id_column),
            "task_id",
            epoch_millis(col("child.date")).alias("posted_at"),
            *columns,
            col("fetched_at").alias("synced_at"),
            "fetch_id",
            "list_position",
        )
    )
