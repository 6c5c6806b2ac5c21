"""Upsert fetched fulfilment tasks that are new or have a newer version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.frames import global_window
from tallyhouse.operators.versions import NEW, UNCHANGED, UPDATED, with_upsert_outcome
from tallyhouse.scratch import materialized
from tallyhouse.sources import tasks
from tallyhouse.sync.backlog import beyond_last_run
from tallyhouse.warehouse.compaction import upsert
from tallyhouse.warehouse.layouts import Versioning
from tallyhouse.warehouse.store import Warehouse

TASKS = "order_tasks"
COMMENTS = "task_comments"
ATTACHMENTS = "task_attachments"

_CHILD_VERSION_COLUMNS = ["fetch_id", "list_position"]
# For each table, the transform that builds its rows and the versioning that selects current ones.
_TABLES = {
    TASKS: (tasks.flat_tasks, Versioning(["task_id"], ["fetch_id"])),
    COMMENTS: (tasks.comments, Versioning(["comment_id"], _CHILD_VERSION_COLUMNS)),
    ATTACHMENTS: (
        tasks.attachments,
        Versioning(["attachment_id"], _CHILD_VERSION_COLUMNS),
    ),
}
_OUTCOMES = (NEW, UPDATED, UNCHANGED)


def sync_tasks(
    warehouse: Warehouse,
    fetches: DataFrame,
    full: bool = False,
    with_children: bool = True,
) -> dict[str, int]:
    """Merge one run's fetches and return the new, updated and unchanged counts.

    Fetches processed by the previous run are skipped and counted as unchanged, and stored tasks are
    looked up only for the remaining fetches. Only new or updated fetches are read in full and
    written, along with their comments and attachments. Nothing is deleted unless `full` rebuilds
    the tables.
    """
    child_tables = [COMMENTS, ATTACHMENTS] if with_children else []
    with (
        beyond_last_run(warehouse, TASKS, fetches, "fetch_id", start_over=full) as (
            pending_df,
            skipped_count,
        ),
        warehouse.rebuilding([*child_tables, TASKS] if full else []) as target,
    ):
        counts = _merge(target, tasks.with_version_columns(pending_df), child_tables)
    return counts | {UNCHANGED: counts[UNCHANGED] + skipped_count}


def compute_run_counts(fetches: DataFrame) -> DataFrame:
    """Compute the outcome counts for each sync run from the full fetch history."""
    return (
        with_upsert_outcome(tasks.with_version_columns(fetches), **tasks.VERSIONING)
        .join(fetches.select("fetch_id", "fetched_at"), "fetch_id")
        .groupBy("fetched_at")
        .agg(count("*").alias("fetched"), *_outcome_counts("_tasks"))
        .withColumn(
            "stored_tasks",
            F.sum("new_tasks").over(global_window().orderBy("fetched_at")),
        )
    )


def _merge(
    warehouse: Warehouse, fetches: DataFrame, child_tables: list[str]
) -> dict[str, int]:
    for table in (TASKS, *child_tables):
        if not warehouse.exists(table):
            build_rows, versioning = _TABLES[table]
            warehouse.create(
                table, build_rows(fetches).schema, versioning=versioning, bucketed=True
            )

    is_accepted = col("outcome") != UNCHANGED
    observation = Observation()
    min_accepted_id = F.min(when(is_accepted, col("fetch_id"))).alias("first")
    existing_df = warehouse.lookup(TASKS, fetches.select("task_id"))
    outcomes_df = with_upsert_outcome(fetches, **tasks.VERSIONING, stored=existing_df)
    changes_df = outcomes_df.observe(
        observation, min_accepted_id, *_outcome_counts()
    ).filter(is_accepted)
    with materialized(changes_df.select("fetch_id"), "tasks") as accepted_ids_df:
        recent_df = fetches.filter(col("fetch_id") >= observation.get["first"])
        accepted_df = recent_df.join(accepted_ids_df, "fetch_id", "left_semi")

        def upsert_table(table: str) -> int:
            return upsert(warehouse, table, _TABLES[table][0](accepted_df))

        if observation.get["first"] is not None:
            # Write the task table last, because it determines which fetches a later run accepts.
            run_concurrently(warehouse.spark, child_tables, upsert_table)
            upsert_table(TASKS)
    return {name: observation.get[name] for name in _OUTCOMES}


def _outcome_counts(suffix: str = "") -> list[Column]:
    return [count_if(col("outcome") == name).alias(name + suffix) for name in _OUTCOMES]
