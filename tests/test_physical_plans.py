"""Physical plan tests for predicate pushdown, column pruning, join strategies and skew."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, md5, when

from tallyhouse.operators.joins import join_null_safe, left_join_skewed
from tallyhouse.operators.neighbours import nearest_exact
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.plans import discover_plans, business, orders, projects, usage, web
from tallyhouse.reports.traffic import build_traffic_report
from tests.support import executed_plan, sample_dir

REPORT_MODULES = {
    module.__name__ for module in (usage, business, projects, orders, web)
}
REPORTS = [
    name for name, plan in discover_plans().items() if plan.__module__ in REPORT_MODULES
]


@pytest.fixture
def plan_of(spark, settings):
    """Return a function that builds a query's physical plan with auto-broadcast disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def get_physical_plan(name: str) -> str:
        result_df = discover_plans()[name](spark, sample_dir("sf0.001"))
        return result_df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert ("BroadcastExchange" in plan) == (name == "detail_view_leaders")


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("plan_segments", "GreaterThanOrEqual(date,2025-03-18)"),
        ("daily_cap_hits", "EqualTo(subscription_type,free)"),
        ("filter_adoption_scores", "StringStartsWith(url,/api/domains/list?)"),
        ("history_lookup", "EqualTo(domain,frontpage.example)"),
        ("recurring_revenue", "EqualTo(collection,subscriptions)"),
        ("traffic_daily_report", "GreaterThanOrEqual(event_date,20250517)"),
        ("search_performance_report", "LessThanOrEqual(data_date,2025-06-15)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("plan_segments", "email subscription_type date"),
        ("views_versus_actions", "email subscription_type url date"),
        ("feature_adoption", "email subscription_type url date"),
        ("plan_gap", "email subscription_type url request_body date"),
        ("search_volume_histograms", "email subscription_type url request_body date"),
        ("filter_usage_by_segment", "email subscription_type url query_params date"),
        ("approx_rolling_active_users", "email date"),
    ],
)
def test_activity_log_is_scanned_once_with_column_pruning(plan_of, name, columns):
    (read_schema,) = re.findall(
        r"activity_logs.*ReadSchema: struct<(.*)>", plan_of(name)
    )
    assert re.findall(r"(\w+):", read_schema) == columns.split()


@pytest.mark.parametrize(
    ("name", "scans"), [("search_performance_report", 1), ("traffic_breakdowns", 2)]
)
def test_combined_reports_share_scans_and_apply_partial_group_limit(
    plan_of, name, scans
):
    """The traffic report needs a second, column-pruned scan to compute sessions."""
    plan = plan_of(name)
    assert plan.count("FileScan") == scans and re.search(
        "WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize("name", ["monthly_churn", "filter_usage_by_segment"])
def test_json_is_parsed_once_per_row(plan_of, name):
    assert plan_of(name).count("from_json") == 1


def test_full_history_is_shuffled_only_once(spark):
    plan = executed_plan(orders.history_changes(spark, sample_dir("sf0.001")))
    assert plan.count("FileScan") == 1 and plan.count("- Exchange") == 2


def test_fulfilment_funnel_skips_title_parsing(plan_of):
    assert "regexp_extract" not in plan_of("fulfilment_funnel")


def test_buyer_order_lookup_joins_only_materialized_matches(plan_of):
    assert not re.search(
        "app_documents|task_payloads|regexp", plan_of("buyer_order_lookup")
    )


def test_neighbour_search_excludes_text_column_from_cogroup(spark):
    vectors_df = spark.range(4).select(
        "id", array("id").cast("array<float>").alias("vector")
    )
    items_df = vectors_df.toDF("item", "vector").withColumn(
        "text", md5(col("item").cast("string"))
    )
    plan = executed_plan(
        nearest_exact(vectors_df, items_df, "id", ["item"], 1, query_block=2)
    )
    assert "text" not in re.search("FlatMapCoGroupsInArrow.*", plan)[0]


class TestHotKey:
    @pytest.fixture
    def lopsided(self, spark, settings):
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "64",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            }
        )
        row_id = col("id")
        key = when(row_id % 3 == 0, -1).when(row_id > 1, row_id)
        return spark.range(60_000, numPartitions=8).select(
            key.alias("key"), F.hash("id").alias("x")
        )

    def test_join_to_own_aggregate_uses_skew_join(self, lopsided):
        joined_df = join_null_safe(
            lopsided, lopsided.groupBy("key").count(), ["key"], "left"
        )
        assert "skew=true" in executed_plan(joined_df)

    def test_left_join_with_skewed_right_side_uses_skew_join(self, spark, lopsided):
        keys_df = spark.range(-1, 60_000).toDF("key")
        assert "skew=true" in executed_plan(left_join_skewed(keys_df, lopsided, "key"))

    def test_traffic_report_uses_skew_join_for_crawler_session(self, lopsided):
        events_df = lopsided.select(
            col("key").cast("string").alias("user_pseudo_id"),
            col("key").alias("session_id"),
            md5(col("x").cast("string")).alias("page_path"),
            col("x").cast("bigint").alias("event_timestamp"),
            lit("20250101").alias("event_date"),
            lit("page_view").alias("event_name"),
        )
        report_df = build_traffic_report(
            events_df, ["page_path"], ["bounce_rate"], limit=1
        )
        assert "skew=true" in executed_plan(report_df)

    def test_first_per_group_applies_partial_limit_before_shuffle(self, lopsided):
        plan = executed_plan(first_per_group(lopsided, ["key"], ["x"]))
        assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
