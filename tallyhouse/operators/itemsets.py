"""Level-wise frequent itemset mining, extending itemsets by one item per iteration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.scratch import materialize, materialize_and_count


def find_frequent_itemsets(
    baskets: DataFrame, keys: Sequence[str], is_frequent: Column
) -> DataFrame:
    """Return one row per basket and sorted `itemset` in it that is frequent within its group.

    Each basket holds an array of distinct `items`; identical baskets should be pre-aggregated into
    one weighted row. `is_frequent` aggregates over the baskets containing an itemset and must be
    anti-monotone: if it is false for an itemset, it is false for every superset. Only frequent
    itemsets are extended, which avoids enumerating all subsets of a large basket.
    """
    group_cols = [*keys, "itemset"]
    remaining_items = col("_rest")
    frontier = baskets.withColumn("_rest", sort_array("items"))
    frontier = frontier.withColumn("itemset", F.slice(remaining_items, 1, 0))
    extension_exprs = {
        "itemset": array_append("itemset", col("item")),
        "_rest": F.slice(remaining_items, col("place") + 2, size(remaining_items)),
    }
    levels = []
    while True:
        candidates = frontier.select(
            "*", posexplode(remaining_items).alias("place", "item")
        )
        candidates = candidates.withColumns(extension_exprs).drop("place", "item")
        frequent = (
            candidates.groupBy(group_cols)
            .agg(is_frequent.alias("_passes"))
            .filter("_passes")
        )
        frontier, count = materialize_and_count(
            join_null_safe(candidates, frequent, group_cols, "semi"), "sets"
        )
        levels.append(frontier.drop("_rest"))
        if not count:
            return union_all(levels)


def count_itemset_owners(
    itemsets: DataFrame, basket_owners: DataFrame, keys: Sequence[str], owner_col: str
) -> DataFrame:
    """Count the exact number of distinct `owners` of the baskets containing each `itemset`.

    `basket_owners` maps baskets to owners. Owners are assigned integer IDs and aggregated into
    bitmaps per basket, which avoids a row per owner and itemset. Itemsets with no owner are omitted.
    """
    distinct_owners = basket_owners.select(owner_col).dropna().distinct()
    id_expr = monotonically_increasing_id() + 1
    owner_ids = materialize(distinct_owners.withColumn("_number", id_expr), "owners")
    basket_cols = [*keys, "items"]
    bitmap_bucket = bitmap_bucket_number("_number").alias("_page")
    bitmap_agg = bitmap_construct_agg(bitmap_bit_position("_number")).alias("_bits")
    bitmaps = (
        basket_owners.join(owner_ids, owner_col)
        .groupBy(*basket_cols, bitmap_bucket)
        .agg(bitmap_agg)
    )
    return (
        join_null_safe(itemsets, bitmaps, basket_cols)
        .groupBy(*keys, "itemset", "_page")
        .agg(bitmap_count(bitmap_or_agg("_bits")).alias("owners"))
        .groupBy(*keys, "itemset")
        .agg(F.sum("owners").alias("owners"))
    )
