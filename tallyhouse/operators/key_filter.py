"""Filter a large table by the keys of a small one before any shuffle."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    lit,
    shiftright,
    xxhash64,
)

MAX_IN_LIST_KEYS = 256
# IDs and other short keys take at most about 100 MB at this count.
MAX_BROADCAST_KEYS = 2_000_000
# Bloom filter size in 64-bit words. The false positive rate is about 1 in 70 at ten million keys.
_BLOOM_WORDS = 1 << 21


class KeyFilter:
    """Filter a column by the non-null values of a single-column DataFrame with that column name.

    The keys are counted on first use to choose a strategy; all strategies return the same rows.
    Small key sets become a pushed-down IN predicate, which can use Spark bucket pruning and Parquet
    statistics and Bloom filters. Medium sets use a broadcast semi join. Large sets prefilter rows
    with a fixed-size broadcast Bloom filter before the join. The key range is always pushed down
    to the scan.
    """

    def __init__(
        self,
        keys: DataFrame,
        max_listed: int = MAX_IN_LIST_KEYS,
        max_broadcast: int = MAX_BROADCAST_KEYS,
    ):
        (self.column,) = keys.columns
        self._keys = keys.dropna()
        self._max_listed = max_listed
        self._max_broadcast = max_broadcast

    def apply(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key. The key column must have the same type as the keys."""
        return self._filter(rows).to(rows.schema)

    def buckets(self, bucket: Column) -> list[str]:
        """Return the distinct buckets containing the keys. The number of buckets must be bounded."""
        return self._keys.agg(collect_set(bucket.cast("string"))).first()[0]

    @cached_property
    def _filter(self) -> Callable[[DataFrame], DataFrame]:
        keys = self._keys
        key_name = self.column
        key_col = col(self.column)
        num_keys, *bounds = keys.agg(
            count(key_col), F.min(key_col), F.max(key_col)
        ).first()
        if num_keys <= self._max_listed:
            in_list = key_col.isin(sorted({row[0] for row in keys.collect()}))
            return lambda rows: rows.filter(in_list)
        in_range = key_col.between(*bounds)
        if num_keys <= self._max_broadcast:
            return lambda rows: rows.filter(in_range).join(
                broadcast(keys), key_name, "semi"
            )
        return lambda rows: split_by_bloom_filter(rows.filter(in_range), keys)[0].join(
            keys.distinct(), key_name, "semi"
        )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches without shuffling them.

    `keys` must have a single column, present in `rows` with the same type. Uses a blocked Bloom
    filter in which each key sets three bits of one word. The filter size is bounded, so exceeding
    its capacity only adds false positives to the first DataFrame.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = key_hash.bitwiseAND(_BLOOM_WORDS - 1)
    mask = lit(0)
    for shift in (32, 40, 48):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_contain, "semi"), rows.join(
        bloom_filter, might_contain, "anti"
    )
