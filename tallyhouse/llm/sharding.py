"""Shard rows by jump consistent hashing (Lamping and Veach, 2014), using only column expressions.

Each key seeds a PRNG that yields the increasing shard counts at which the key would be reassigned.
No hash ring is stored, and adding a shard moves a proportional share of keys to it and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.frames import unused_column_name
from tallyhouse.scratch import materialize

# Multiplier of the algorithm's 64-bit linear congruential generator (LCG).
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = (1 << 32) - 1
# A key jumps ln(num_shards) times on average; the probability of exceeding this is below 1e-50.
_MAX_JUMPS = 128
# Approximate number of buckets in which rows are numbered independently; at least one per shard.
NUM_BUCKETS = 8192
MAX_SHARDS = 1 << 20
# A bucket's capacity is this fraction of the total row count plus this many extra rows.
_LANE_SHARE, _LANE_SLACK = 1 / 512, 1024


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to `num_shards` - 1."""

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        jump_factor = lit(float(1 << 31)) / (shiftright(high, 1) + 1)
        next_state = _jump_state(
            high, low, state["next"], floor((state["next"] + 1) * jump_factor)
        )
        return when(state["next"] < num_shards, next_state).otherwise(state)

    zero = lit(0).cast("long")
    initial_state = _jump_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_BITS_MASK), zero, zero
    )
    steps = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    return aggregate(
        steps, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def shard_for_key(key_col: str, num_shards: int) -> Column:
    """Return the shard for a key column of any type. Null is hashed like any other key."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}.")
    return jump_hash(xxhash64(key_col), num_shards)


def assign_shards(
    docs: DataFrame, num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Add `shard`, which depends only on the key, and `slot`, a gapless 0-based index within it.

    Rows with equal keys, including null, share a shard and get distinct slots. Each shard is
    numbered in buckets hashed on the key and `doc_id`, and buckets skewed by a duplicate id are
    salted, so no hot key is sorted in a single task. Slots depend on input order only in salted
    buckets. Only bucket sizes are broadcast: `NUM_BUCKETS` or `num_shards` rows, plus at most 512
    for the splits.

    Text is ignored unless it is the key. Existing `shard` and `slot` columns are overwritten, other
    columns pass through, and empty input produces empty output.
    """
    shard = shard_for_key(key_col, num_shards)
    row_hash = xxhash64(key_col, "doc_id")
    bucket = struct(
        shard.alias("shard"),
        pmod(row_hash, lit(max(1, NUM_BUCKETS // num_shards))).alias("n"),
    )
    bucket_col = unused_column_name(docs)
    bucketed_df, bucket_sizes = _split_skewed_buckets(
        docs.withColumn(bucket_col, bucket), bucket_col
    )
    offset_col = unused_column_name(bucketed_df)

    shard = col(bucket_col)["shard"]
    running_total = F.sum("count").over(Window.partitionBy(shard).orderBy(bucket_col))
    bucket_offsets = bucket_sizes.select(
        bucket_col, (running_total - col("count")).alias(offset_col)
    )
    row_number = F.row_number().over(Window.partitionBy(bucket_col).orderBy(row_hash))
    return (
        bucketed_df.join(broadcast(bucket_offsets), bucket_col)
        .withColumns({"shard": shard, "slot": col(offset_col) + row_number - 1})
        .drop(bucket_col, offset_col)
    )


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, key_col: str = "doc_id"
) -> None:
    """Write Parquet partitioned by shard. Spark splits a large shard across several files."""
    sharded_df = docs.withColumn("shard", shard_for_key(key_col, num_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _split_skewed_buckets(
    df: DataFrame, bucket_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split oversized buckets by salting. Return all rows and the `count` of each bucket.

    Identical rows differ only by position, which makes the salt non-deterministic, so the salted
    rows (and only those) are materialized before they are counted.
    """
    bucket_sizes = materialize(df.groupBy(bucket_col).count(), "lanes")
    total_rows, max_size = bucket_sizes.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    capacity = total_rows * _LANE_SHARE + _LANE_SLACK
    if max_size <= capacity:
        return df, bucket_sizes
    skewed_buckets = bucket_sizes.filter(col("count") > capacity)
    split_counts = skewed_buckets.select(
        bucket_col,
        ceil(col("count") / capacity).alias(splits_col := unused_column_name(df)),
    )
    joined_df = df.join(broadcast(split_counts), bucket_col, "left")

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return input_df.withColumn(
            bucket_col, col(bucket_col).withField("part", salt.cast("long"))
        ).drop(splits_col)

    random_salt = pmod(xxhash64(monotonically_increasing_id()), col(splits_col))
    salted_df = materialize(
        with_salt(joined_df.filter(col(splits_col).isNotNull()), random_salt), "dealt"
    )
    unsplit_df = with_salt(joined_df.filter(col(splits_col).isNull()), lit(0))
    unsplit_sizes = with_salt(bucket_sizes.filter(col("count") <= capacity), lit(0))
    return unsplit_df.union(salted_df), unsplit_sizes.union(
        salted_df.groupBy(bucket_col).count()
    )


def _jump_state(high: Column, low: Column, shard: Column, next_shard: Column) -> Column:
    return struct(
        high.alias("high"),
        low.alias("low"),
        shard.alias("shard"),
        next_shard.alias("next"),
    )


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG modulo 2^64 in 32-bit halves, since SQL arithmetic must not overflow.

    The low half of the multiplier is treated as signed, which keeps every product below 2^63.
    """
    multiplier_high = (_LCG_MULTIPLIER + (1 << 31)) >> 32
    multiplier_low = _LCG_MULTIPLIER - (multiplier_high << 32)
    low_sum = low * multiplier_low + 1
    high_sum = (
        shiftright(low_sum, 32)
        + (high * multiplier_low).bitwiseAND(_LOW_32_BITS_MASK)
        + low * multiplier_high
    )
    return high_sum.bitwiseAND(_LOW_32_BITS_MASK), low_sum.bitwiseAND(_LOW_32_BITS_MASK)
