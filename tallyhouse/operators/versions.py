"""Resolve upserts of versioned records without replaying their fetches sequentially.

A fetch overwrites the stored record unless both have a version and the stored one is at least as
new. A fetch with a null version is therefore always applied, and resets the stored version. As a
result, the stored version at any point is the maximum version since the last reset.
Fetches are ordered by a unique integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    greatest,
    shiftright,
    struct,
    when,
)

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ranking import first_per_group

BLOCK_BITS = 20
NEW = "new"
UPDATED = "updated"
UNCHANGED = "unchanged"


def get_current_versions(
    fetches: DataFrame, key: str, order: str, version: str
) -> DataFrame:
    """Return the current row for each key after all fetches are applied."""
    unversioned = fetches.filter(col(version).isNull())
    last_resets = unversioned.groupBy(key).agg(F.max(order).alias("_reset"))
    since_reset = join_null_safe(fetches, last_resets, [key], "left").filter(
        col("_reset").isNull() | (col(order) >= col("_reset"))
    )
    return first_per_group(
        since_reset.drop("_reset"), [key], [desc_nulls_last(version), order]
    )


def with_upsert_outcome(
    fetches: DataFrame,
    key: str,
    order: str,
    version: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add each fetch's upsert `outcome`: `new` for a key's first, then `updated` or `unchanged`.

    `stored` holds the existing row for each key. Fetches up to and including that row were already
    applied and are marked `unchanged`.

    Only key, order and version are kept. The high bits of `order` split each key's history into
    blocks of at most 2**20 rows, which are resolved independently and linked by one row per block.
    """
    fetches = fetches.select(key, order, version)
    if stored is None:
        stored = fetches.limit(0)
    stored_versions = stored.select(key, struct(order, version).alias("_held"))
    fetches = join_null_safe(fetches, stored_versions, [key], "left")
    is_pending = col("_held").isNull() | (col(order) > col("_held")[order])
    row_states = _with_previous_state(
        fetches.withColumn("_block", shiftright(order, BLOCK_BITS)),
        Window.partitionBy(key, "_block").orderBy(order),
        resets=(is_pending & col(version).isNull()).cast("int"),
        version=when(is_pending, col(version)),
    )
    block_states = _with_previous_state(
        row_states.groupBy(key, "_block").agg(F.max("_state").alias("_end")),
        Window.partitionBy(key).orderBy("_block"),
        resets=col("_end.resets"),
        version=col("_end.version"),
    ).select(key, "_block", col("_before").alias("_carried"))

    previous_state = col("_before")
    carried_state = col("_carried")
    initial_state = col("_held")
    current_version = _carry_version_forward(
        _carry_version_forward(initial_state[version], carried_state), previous_state
    )
    outcome = (
        when(
            previous_state.isNull() & carried_state.isNull() & initial_state.isNull(),
            NEW,
        )
        .when(~is_pending | (current_version >= col(version)), UNCHANGED)
        .otherwise(UPDATED)
    )
    return row_states.join(block_states, [key, "_block"]).select(
        key, order, version, outcome.alias("outcome")
    )


def _carry_version_forward(version: Column, state: Column) -> Column:
    """Return the stored version after applying the fetches summarized by `state` to `version`."""
    latest_version = state["version"]
    return when(state["resets"] > 0, latest_version).otherwise(
        greatest(version, latest_version)
    )


def _with_previous_state(
    df: DataFrame, window: WindowSpec, resets: Column, version: Column
) -> DataFrame:
    """Add `_before`, the maximum (cumulative resets, version) over all preceding rows."""
    state = struct(F.sum(resets).over(window).alias("resets"), version.alias("version"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_state", state).withColumn(
        "_before", F.max("_state").over(preceding_window)
    )
