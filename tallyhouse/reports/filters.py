"""Catalogue filter usage, for deciding which filters to show on the page.

Filters are read from a request's JSON parameters, never from its URL. Each request is parsed once
and exploded to one row per filter used, so a single distinct count covers all filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    length,
    lit,
    map_from_entries,
    size,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.json_text import object_fields
from tallyhouse.functions.numbers import scaled_ratio, assign_tier, total
from tallyhouse.functions.rules import Like, any_of, labels_where, lookup
from tallyhouse.operators.frames import (
    with_column_evaluated_once,
    create_literal_df,
    global_window,
)
from tallyhouse.operators.itemsets import count_itemset_owners, find_frequent_itemsets
from tallyhouse.operators.range_counts import count_points_in_boxes
from tallyhouse.reports import product
from tallyhouse.reports.activity import plan, count_requests_and_users, filter_by_url
from tallyhouse.scratch import materialize

ALL_LABEL = "all"
FILTERED_LIST_URLS = Like("/api/domains/list?%")
# Parameter strings of this length or shorter contain no filter.
TRIVIAL_PARAMS_LENGTH = 10
# The page sends these keys as empty strings when nothing is selected.
KEYS_COUNTED_WHEN_EMPTY = ("categories",)

# Filters set by a single parameter key.
SINGLE_FILTERS = (
    "categories",
    "languages",
    "databases",
    "linkFollow",
    "keyword",
    "sponsored",
    "niches",
    "resources",
    "favorites",
    "tags",
    "notes",
    "blacklist",
    "verified",
    "countryTrafficPresent",
)
# Range filters, set by a `min` and a `max` key.
MAIN_RANGE_FILTERS = (
    "Dr",
    "As",
    "Price",
    "TotalOrganicTraffic",
    "MonthlyOrganicTraffic",
    "OrganicTraffic",
    "TotalTraffic",
)
EXTRA_RANGE_FILTERS = ("RefDomains", "AllChannelsTrafficTopCountry")

# Maps every filter on the page to its parameter keys.
FILTER_GROUPS = {
    **{name: (name,) for name in SINGLE_FILTERS},
    **{
        name: (f"min{name}", f"max{name}")
        for name in MAIN_RANGE_FILTERS + EXTRA_RANGE_FILTERS
    },
    "createdAt": ("createdAtFrom", "createdAtTo"),
}
# Parameter keys that are scored individually.
FILTER_KEYS = (
    "type",
    *SINGLE_FILTERS,
    *(key for name in MAIN_RANGE_FILTERS for key in FILTER_GROUPS[name]),
    "minRefDomains",
    "createdAtFrom",
)

# Maps each filterable catalogue metric to the keys of its lower and upper bounds.
METRIC_BOUNDS = {
    "price": FILTER_GROUPS["Price"],
    "dr": FILTER_GROUPS["Dr"],
    "authority": FILTER_GROUPS["As"],
    "organic_traffic": FILTER_GROUPS["TotalOrganicTraffic"],
    "ref_domains": FILTER_GROUPS["RefDomains"],
}
_BOUND_REGEX = r"\A[0-9]{1,15}\z"

# Score weights for user share and request share, in tenths, and the minimum score for each tier.
USER_WEIGHT, REQUEST_WEIGHT = 6, 4
TIER_THRESHOLDS = {"MUST HAVE": 20, "KEEP": 10, "SECONDARY": 3, "HIDE": 1}
LOWEST_TIER = "REMOVE"


def compute_usage_by_segment(
    logs: DataFrame, groups: Mapping[str, Sequence[str]] = FILTER_GROUPS
) -> DataFrame:
    """Compare each filter's usage by free and paid users. A null plan counts as paid."""
    is_free = col("subscription_type").eqNullSafe(product.FREE)
    per_user = (
        _explode_filters(filter_by_url(logs, FILTERED_LIST_URLS), groups)
        .groupBy("filter", "email")
        .agg(count_if(is_free).alias("free"), count_if(~is_free).alias("paid"))
    )
    aggs, output_columns = [], []
    for segment in ("free", "paid"):
        requests_col = f"{segment}_requests"
        users_col = f"{segment}_users"
        is_segment_user = col("email").isNotNull() & (col(segment) > 0)
        aggs += [
            total(segment).alias(requests_col),
            count_if(is_segment_user).alias(users_col),
        ]
        user_pct = scaled_ratio(col(users_col), _all_requests_total(users_col), 100)
        output_columns += [
            requests_col,
            users_col,
            user_pct.cast("int").alias(f"{segment}_pct"),
        ]
    return (
        _fill_unused_filters(per_user.groupBy("filter").agg(*aggs), groups)
        .select(col("filter").alias("filter_name"), *output_columns)
        .withColumn("gap", col("paid_pct") - col("free_pct"))
        .withColumn("total_users", col("free_users") + col("paid_users"))
    )


def compute_adoption_scores(
    logs: DataFrame, keys: Sequence[str] = FILTER_KEYS
) -> DataFrame:
    """Score each filter key by a weighted average of its user share and request share."""
    usage = _explode_filters(
        filter_by_url(logs, FILTERED_LIST_URLS), {key: (key,) for key in keys}
    )
    request_permille, user_permille = (
        coalesce(
            scaled_ratio(col(count_col), _all_requests_total(count_col), 1000), lit(0)
        )
        for count_col in ("requests", "users")
    )
    return (
        _fill_unused_filters(count_requests_and_users(usage, "filter"), keys)
        .withColumns(
            {
                "request_pct": request_permille / 10,
                "user_pct": user_permille / 10,
                "score": (
                    user_permille * USER_WEIGHT + request_permille * REQUEST_WEIGHT
                )
                / 100,
            }
        )
        .withColumn("tier", assign_tier(col("score"), TIER_THRESHOLDS, LOWEST_TIER))
        .filter(col("filter") != ALL_LABEL)
        .withColumnRenamed("filter", "filter_key")
    )


def compute_usage_by_plan(
    logs: DataFrame, keys: Sequence[str] = FILTER_KEYS
) -> DataFrame:
    """Count the requests that use each filter key, per plan and across all plans."""
    usage = _explode_filters(
        filter_by_url(logs, product.CATALOGUE_LIST), {key: (key,) for key in keys}
    )
    # Distinct users are only needed per plan, so null out the email on the per-filter rows.
    usage = usage.withColumn("email", when(col("filter") == ALL_LABEL, col("email")))
    per_plan = (
        count_requests_and_users(usage, plan(), "filter")
        .groupBy("plan")
        .agg(
            map_from_entries(collect_list(struct("filter", "requests"))).alias(
                "by_key"
            ),
            F.max("requests").alias("plan_requests"),
            F.max("users").alias("plan_users"),
        )
    )
    request_count = coalesce(col("by_key")[col("filter_key")], lit(0))
    return per_plan.withColumn("filter_key", explode(lit(list(keys)))).select(
        "plan",
        "filter_key",
        request_count.alias("requests"),
        F.sum(request_count)
        .over(Window.partitionBy("filter_key"))
        .alias("all_plan_requests"),
        "plan_requests",
        "plan_users",
    )


def find_frequent_combinations(
    logs: DataFrame,
    groups: Mapping[str, Sequence[str]] = FILTER_GROUPS,
    min_pct: float = 1,
) -> DataFrame:
    """Find filter combinations used in at least `min_pct` percent of free or of paid requests.

    `lift` is a combination's support divided by its expected support under independence.
    """
    is_free = col("subscription_type").eqNullSafe(product.FREE)
    segment = col("segment")
    request_count = col("requests")
    user_baskets = (
        _with_filters(filter_by_url(logs, FILTERED_LIST_URLS), groups)
        .groupBy(
            when(is_free, "free").otherwise("paid").alias("segment"), "email", "filters"
        )
        .count()
    )
    user_baskets = materialize(
        user_baskets.withColumn("items", array_remove("filters", ALL_LABEL)), "filters"
    )
    # Only one count per segment and known filter is collected to the driver.
    exploded = user_baskets.select(segment, explode("filters").alias("filter"), "count")
    filter_counts = dict(
        exploded.groupBy(concat_ws(" ", segment, "filter")).sum("count").collect()
    )

    def get_filter_count(name: Column) -> Column:
        return lookup(concat_ws(" ", segment, name), filter_counts).cast("bigint")

    segment_total = get_filter_count(lit(ALL_LABEL))
    itemset_keys = ["segment", "itemset"]
    baskets = user_baskets.groupBy(segment, "items").agg(F.sum("count").alias("count"))
    subsets = find_frequent_itemsets(
        baskets, ["segment"], F.sum("count") * 100 >= segment_total * min_pct
    )
    subsets = subsets.filter(size("itemset") > 1)
    itemsets = subsets.groupBy(itemset_keys).agg(F.sum("count").alias("requests"))
    itemsets = itemsets.join(
        count_itemset_owners(subsets, user_baskets, ["segment"], "email"),
        itemset_keys,
        "left",
    )
    support = request_count / segment_total
    lift = aggregate(
        "itemset",
        support,
        lambda acc, name: acc * segment_total / get_filter_count(name),
    )
    return itemsets.select(
        segment,
        array_join("itemset", "+").alias("filters"),
        size("itemset").alias("filter_count"),
        request_count,
        zeroifnull("owners").alias("users"),
        support.alias("share"),
        lift.alias("lift"),
    )


def count_range_filter_results(
    logs: DataFrame,
    catalogue: DataFrame,
    bounds: Mapping[str, tuple[str, str]] = METRIC_BOUNDS,
) -> DataFrame:
    """Count requests, users and matching domains for each range filter `setting`.

    `catalogue` has one row per domain. Bounds are inclusive, and ignored unless they are all digits.
    """
    keys = sorted(key for pair in bounds.values() for key in pair)
    raw_bounds = {key: col("params")[key] for key in keys}
    parsed_bounds = {
        key: when(raw.rlike(_BOUND_REGEX), raw.cast("bigint"))
        for key, raw in raw_bounds.items()
    }
    setting = concat_ws("&", *(concat(lit(f"{key}="), key) for key in keys))
    requests = _with_params(filter_by_url(logs, FILTERED_LIST_URLS), keys).withColumns(
        parsed_bounds
    )
    settings = count_requests_and_users(requests, *keys).withColumn("setting", setting)

    settings = materialize(settings.filter(col("setting") != ""), "settings")
    domain_counts = count_points_in_boxes(
        settings, "setting", materialize(catalogue, "catalogue"), bounds
    )
    return settings.join(domain_counts, "setting").select(
        "setting", "requests", "users", col("count").alias("domains")
    )


def _with_params(requests: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keep requests that may contain a filter, and extract `keys` into `params` as strings."""
    candidates = requests.filter(length("query_params") > TRIVIAL_PARAMS_LENGTH)
    return with_column_evaluated_once(
        candidates, "params", object_fields(col("query_params"), keys)
    )


def _explode_filters(
    requests: DataFrame, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode each request into one row per `filter` used, plus one for `ALL_LABEL`."""
    return _with_filters(requests, groups).withColumn(
        "filter", explode_outer("filters")
    )


def _with_filters(
    requests: DataFrame, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a `filters` array containing `ALL_LABEL` and the filters that the request uses."""

    def is_set(key: str) -> Column:
        value = col("params")[key]
        return value != "" if key in KEYS_COUNTED_WHEN_EMPTY else value.isNotNull()

    keys = dict.fromkeys(key for group in groups.values() for key in group)
    parsed = _with_params(requests, keys)
    conditions = {name: any_of(map(is_set, group)) for name, group in groups.items()}
    return parsed.withColumn(
        "filters", labels_where({ALL_LABEL: lit(True), **conditions})
    )


def _fill_unused_filters(counts: DataFrame, names: Iterable[str]) -> DataFrame:
    all_filters = create_literal_df(
        counts.sparkSession, zip([ALL_LABEL, *names]), "filter string"
    )
    return all_filters.join(counts, "filter", "left").fillna(0)


def _all_requests_total(count_col: str) -> Column:
    return F.max(when(col("filter") == ALL_LABEL, col(count_col))).over(global_window())
