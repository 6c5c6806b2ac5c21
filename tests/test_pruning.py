"""Tests for partition and bucket pruning in lookups, SQL queries and incremental loads."""

from __future__ import annotations

import re
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, lit, md5, sha2, timestamp_add, to_date

from tallyhouse.plans.orders import history_lookup
from tallyhouse.sources import ux
from tallyhouse.sources.landing import Landing
from tallyhouse.sync.history import HISTORY, backfill_by_day
from tallyhouse.sync.logs import sync_log
from tallyhouse.sync.ux import copy_ux_tables, sync_ux
from tallyhouse.warehouse.layouts import Versioning, by_month
from tallyhouse.warehouse.store import Warehouse
from tests.support import (
    column,
    data_files,
    executed_plan,
    make_df,
    rows,
    sample_dir,
    corrupt_files,
    utc,
)

START = utc("2025-01-01")


def make_hourly_df(spark, hours, rows_per_hour=1):
    """Build hourly rows with `timestamp` and `date` columns, spread across eight partitions."""
    timestamp = timestamp_add("hour", (col("id") % hours).cast("int"), lit(START))
    ids_df = spark.range(hours * rows_per_hour, numPartitions=8)
    return ids_df.withColumns({"timestamp": timestamp, "date": to_date(timestamp)})


@pytest.fixture(scope="module")
def history(spark):
    observations_df = make_hourly_df(spark, 24 * 10, 50).select(
        md5((col("id") % 11_003).cast("string")).alias("domain"),
        col("timestamp").alias("observed_at"),
    )
    warehouse = Warehouse(spark, Warehouse.temporary(spark).root, buckets=4)
    backfill_by_day(warehouse, observations_df)
    return warehouse


class TestHistory:
    def test_lookup_reads_single_bucket(self, spark, history):
        history_df = history.read(HISTORY)
        domain = history_df.first().domain

        result_df = history_lookup(spark, history.root, domain)

        assert len(history_df.inputFiles()) == 40 and len(result_df.inputFiles()) == 10
        assert len({Path(file).parent.name for file in result_df.inputFiles()}) == 1
        assert rows(result_df) == rows(history_df.filter(col("domain") == domain))

    def test_sql_domain_filter_reads_single_bucket(self, history):
        domain = history.read(HISTORY).first().domain
        result_df = history.sql(
            "SELECT * FROM domain_history WHERE domain = :name", {"name": domain}
        )
        assert re.search(
            r"PartitionFilters: \[[^]]*table_bucket#\d+ = \d\)",
            executed_plan(result_df),
        )
        assert set(column(result_df, "domain")) == {domain}

    def test_lookup_accepts_any_number_of_keys(self, spark, history):
        domains = sorted(set(column(history.read(HISTORY), "domain")))
        for lookup_keys in ([], [None, "unknown"], domains[:3], domains[:600]):
            keys_df = make_df(spark, "domain string", zip(lookup_keys))
            expected_df = history.read(HISTORY, ["2025-01-02"]).filter(
                col("domain").isin(lookup_keys)
            )
            assert rows(history.lookup(HISTORY, keys_df, ["2025-01-02"])) == rows(
                expected_df
            )

    def test_every_file_has_small_bloom_filter_on_domain(self, history):
        files = list(map(str, data_files(history.root)))
        statement = "FROM parquet_metadata(?) SELECT bloom_filter_length WHERE path_in_schema = ?"
        lengths = [
            length
            for (length,) in duckdb.execute(statement, [files, "domain"]).fetchall()
        ]
        assert len(lengths) == 40 and all(0 < length < 100_000 for length in lengths)

    def test_sql_date_filter_prunes_daily_partitions(self, history):
        statement = (
            "SELECT count(*) FROM domain_history WHERE observed_at_day >= :first"
        )
        week_count_df = history.sql(statement, {"first": date(2025, 1, 4)})
        assert re.search(
            r"PartitionFilters: \[[^]]*>= 2025-01-04", executed_plan(week_count_df)
        )
        assert rows(week_count_df) == [(7 * 24 * 50,)]
        assert rows(history.describe(HISTORY))[-1] == (
            HISTORY,
            3,
            "observed_at_day",
            "date",
        )


def test_sql_prunes_monthly_partitions(spark, warehouse):
    landing = Landing(spark, sample_dir("sf0.001"))
    replica = Warehouse.temporary(spark)
    sync_log(warehouse, "not_found_domains", landing.read("not_found_domains"))
    sync_ux(warehouse, landing.read("report_payloads"), [ux.SNAPSHOTS])
    copy_ux_tables(warehouse, replica)
    days_df = make_hourly_df(spark, 24 * 170).select("date", "id")
    warehouse.create(
        "days", days_df.schema, by_month("date"), (), Versioning(["date"], ["id"])
    )
    for _ in range(2):
        warehouse.append("days", days_df)

    for store, table, time_column in [
        (warehouse, "not_found_domains", "created_at"),
        (warehouse, ux.SNAPSHOTS, "snapshot_time"),
        (replica, ux.SNAPSHOTS, "snapshot_time"),
        (warehouse, "days", "date"),
    ]:
        pruned_df, expected_df = (
            store.sql(
                f"SELECT * FROM {table} WHERE {filter_column} >= DATE '2025-05-01'"
            )
            for filter_column in (f"{time_column}_month", time_column)
        )
        assert re.search(
            r"PartitionFilters: \[[^]]*>= 2025-05-01", executed_plan(pruned_df)
        )
        assert rows(pruned_df) == rows(expected_df)


class TestLogAppends:
    NAME = "modal_opens"

    def test_sync_reads_only_partitions_in_lookback_window(self, spark, warehouse):
        log_df = make_hourly_df(spark, 24 * 12)
        sync_log(warehouse, self.NAME, log_df.filter("id NOT IN (10, 150)"))
        corrupt_files(
            file
            for file in data_files(warehouse.root)
            if file.parent.name < "date=2025-01-05"
        )
        assert sync_log(warehouse, self.NAME, log_df, lookback=timedelta(days=7)) == 1

    def test_multi_partition_input_writes_one_file_per_day(self, spark, warehouse):
        sync_log(warehouse, self.NAME, make_hourly_df(spark, 24 * 5, rows_per_hour=16))
        assert len(data_files(warehouse.root)) == 5

    def test_large_partition_is_split_to_target_file_size(
        self, spark, warehouse, settings
    ):
        settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"})
        day_df = make_hourly_df(spark, 24, 2_500).withColumn(
            "text", sha2(col("id").cast("string"), 256)
        )
        sync_log(warehouse, self.NAME, day_df)
        sizes = [file.stat().st_size for file in data_files(warehouse.root)]
        assert len(sizes) > 2 and all(2**18 < size < 2**21 for size in sizes)
