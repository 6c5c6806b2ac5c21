"""Tests for sharding with jump consistent hashing, implemented as column expressions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyhouse.llm import queries, sharding
from tests.llm import corpus
from tests.support import executed_plan, make_df, rows


def jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_slots_are_contiguous(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 40, 1_000_000])
def test_jump_hash_matches_64_bit_reference(spark, draw, shards):
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(draw.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    input_df = make_df(spark, "key long", zip(keys))
    actual = rows(
        input_df.withColumn("shard", sharding.jump_hash(input_df.key, shards))
    )
    assert actual == [(key, jump_hash(key, shards)) for key in sorted(keys)]


def test_adding_a_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    before, after = (sharding.shard_for_key("id", shards) for shards in (9, 10))
    moves = rows(spark.range(50_000).groupBy(before, after).count())
    assert all(new in (old, 9) for old, new, _ in moves)
    for shard in range(10):
        assert sum(n for _, new, n in moves if new == shard) == pytest.approx(
            5_000, rel=0.05
        )


@pytest.mark.parametrize("key", ["doc_id", "text"])
def test_null_hot_and_duplicate_keys_get_consistent_shards_and_unique_slots(spark, key):
    docs = (
        [(None, None)] * 3
        + [(1, "twin")] * 3
        + [(n, "hot" * (n % 3)) for n in range(200)]
    )
    input_df = corpus.with_clashing_columns(
        corpus.make_documents_df(spark, [*docs, (200, "long " * 300_000)])
    )

    sharded = sharding.assign_shards(
        input_df.withColumn("shard", lit("old")), 4, key
    ).toArrow()

    assert len(sharded) == 207
    assert len(set(corpus.to_sorted_tuples(sharded, key, "shard"))) == len(
        set(corpus.to_sorted_tuples(sharded, key))
    )
    assert_slots_are_contiguous(corpus.to_sorted_tuples(sharded, "shard", "slot"))
    corpus.assert_columns_pass_through(sharded)


@pytest.mark.parametrize("hot_id, shards", [(None, 40), (7, 10_000)])
def test_slot_assignment_for_hot_key_is_spread_across_tasks(
    spark, settings, hot_id, shards
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    doc_id = when(col("id") % 2 == 0, col("id")).otherwise(hot_id)
    input_df = spark.range(80_000).select(
        doc_id.alias("doc_id"), lit("mine").alias("count")
    )

    sharded_df = sharding.assign_shards(input_df, shards)

    assert sharded_df.columns == ["doc_id", "count", "shard", "slot"]
    actual = sharded_df.withColumn("task", spark_partition_id()).toArrow().to_pydict()
    assert_slots_are_contiguous(list(zip(actual["shard"], actual["slot"])))
    assert len(set(zip(actual["doc_id"], actual["shard"]))) == 40_001
    assert actual["count"] == ["mine"] * 80_000
    assert max(Counter(actual["task"]).values()) < 20_000
    materialized_df = spark.read.parquet(
        *(file for file in sharded_df.inputFiles() if "dealt" in file)
    )
    assert 40_000 <= materialized_df.count() < 40_100


def test_output_is_partitioned_by_shard(spark, tmp_path):
    input_df = corpus.make_documents_df(spark, enumerate("abcdefghijklmnop"))
    sharding.write_shards(input_df, output_dir := str(tmp_path / "shards"), 3)
    expected_df = sharding.assign_shards(input_df, 3).drop("slot")
    assert rows(spark.read.parquet(output_dir)) == rows(expected_df)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert rows(sharding.assign_shards(corpus.make_documents_df(spark, []), 3)) == []
    with pytest.raises(ValueError):
        sharding.assign_shards(corpus.make_documents_df(spark, []), 0)


def test_job_assigns_shards_without_python_udfs(spark, sample):
    result_df = queries.shard_assignments(spark, sample)
    expected_sizes = [
        (doc_id, len(text.encode()) + 16)
        for doc_id, text in corpus.read_sample_documents(sample)
    ]
    assert rows(result_df, "doc_id", "size") == expected_sizes
    assert all(
        new_shard in (shard, 40)
        for shard, new_shard in rows(result_df, "shard", "grown_shard")
    )
    assert_slots_are_contiguous(rows(result_df, "shard", "slot"))
    assert not corpus.runs_python(result_df)


def test_job_computes_text_checksums_after_shuffle(spark, sample):
    plan = executed_plan(queries.shard_assignments(spark, sample))
    post_shuffle_plan, pre_shuffle_plan = plan.split("Exchange hashpartitioning", 1)
    assert "crc32(" in post_shuffle_plan and "crc32(" not in pre_shuffle_plan
