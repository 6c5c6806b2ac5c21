"""Approximate nearest neighbour search that adapts to meet a target recall.

The number of hash tables needed depends on the data: few for clustered vectors, many for
near-random ones. Exact neighbours are computed in one scan for a bounded sample of vectors
(*probes*), and tables are then added in rounds until recall on the probes reaches the target.

Each table shuffles all vectors. When small buckets would require too many tables, the bucket size
is increased instead, up to what fits in a task, to keep shuffle volume proportional to the data.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    stddev,
    xxhash64,
)

from tallyhouse.operators.neighbours import (
    BUCKET_SIZE,
    SCORE_SCALE,
    rank_top_neighbours,
    compute_hash_bits,
    find_approximate_neighbours,
    nearest_exact,
    filter_valid_vectors,
)
from tallyhouse.operators.ranking import top, top_n_per_group
from tallyhouse.scratch import materialize, materialized, succession

NUM_PROBES = 512
MAX_TABLES = 1_024
# Min and max tables per round. Each table shuffles the vectors once, so the max bounds disk usage.
_LEAST_ROUND, _GREATEST_ROUND = 8, 32
# Limit on total vector components when growing a bucket, e.g. 16,384 vectors of dimension 64.
_MAX_BUCKET_COMPONENTS = 1 << 20
# Probe recall must exceed the target by this many standard errors to allow for sampling error.
_STANDARD_ERROR_MARGIN = 3


@dataclass(frozen=True)
class NeighbourSearchResult:
    """Neighbour lists, the recall measured on the probes, and the number of hash tables used."""

    lists: DataFrame
    recall: float
    tables: int


def find_neighbours_at_recall(
    vectors: DataFrame,
    dimension: int,
    limit: int,
    recall: float = 0.9,
    num_probes: int = NUM_PROBES,
    bucket_size: int = BUCKET_SIZE,
    max_tables: int = MAX_TABLES,
) -> NeighbourSearchResult:
    """Run `find_approximate_neighbours` with enough hash tables to reach the target `recall`.

    A neighbour tied with the last exact neighbour counts as a hit. Recall is 1 if no vector can
    have a neighbour. If the target is not met within `max_tables`, the neighbours found so far are
    returned with a warning.
    """
    if not 0 <= recall < 1:
        raise ValueError(
            f"Recall must be from 0 to under 1, not {recall}; see nearest_exact."
        )
    valid_vectors = filter_valid_vectors(vectors, dimension)
    num_vectors = valid_vectors.count()
    with (
        materialized(
            _compute_score_thresholds(valid_vectors, limit, num_probes), "probes"
        ) as thresholds,
        succession("neighbours") as checkpoint,
    ):
        # `effective_tables` is the equivalent number of tables so far at the current bucket size.
        neighbours, num_tables, effective_tables, round_tables = (
            None,
            0,
            0.0,
            _LEAST_ROUND,
        )
        while True:
            round_tables = min(round_tables, max_tables - num_tables)
            candidates = find_approximate_neighbours(
                valid_vectors,
                dimension,
                limit,
                bucket_size,
                seed=num_tables,
                tables=round_tables,
            )
            neighbours = checkpoint(
                candidates
                if neighbours is None
                else rank_top_neighbours(neighbours.union(candidates), limit)
            )
            num_tables, effective_tables = (
                num_tables + round_tables,
                effective_tables + round_tables,
            )
            measured_recall, std_error = _measure_recall(neighbours, thresholds)
            recall_lower_bound = max(
                0.0, measured_recall - _STANDARD_ERROR_MARGIN * std_error
            )
            if recall_lower_bound >= recall or num_tables >= max_tables:
                break
            while (
                (
                    round_tables := _estimate_additional_tables(
                        effective_tables, recall_lower_bound, recall
                    )
                )
                > _GREATEST_ROUND
                and 2 * bucket_size * dimension <= _MAX_BUCKET_COMPONENTS
                and (num_bits := compute_hash_bits(num_vectors, bucket_size)) > 1
            ):
                effective_tables *= _estimate_bit_collision_probability(
                    effective_tables, recall_lower_bound, num_bits
                )
                bucket_size *= 2
            round_tables = min(max(round_tables, _LEAST_ROUND), _GREATEST_ROUND)
        if recall_lower_bound < recall:
            warnings.warn(
                f"{num_tables} tables assure a recall of only {recall_lower_bound:.3f}.",
                stacklevel=2,
            )
        return NeighbourSearchResult(
            materialize(neighbours, "neighbours"), measured_recall, num_tables
        )


def _compute_score_thresholds(
    vectors: DataFrame, limit: int, num_probes: int
) -> DataFrame:
    """Return each probe's `id`, exact neighbour count (`exact`) and lowest exact score (`bar`)."""
    probes = top(vectors, [xxhash64(lit("probe"), "id"), col("id")], num_probes)
    exact_neighbours = nearest_exact(
        probes.toDF("probe", "vector"), vectors, "probe", ["id"], limit + 1
    )
    non_self_matches = exact_neighbours.filter(col("probe") != col("id"))
    return (
        top_n_per_group(non_self_matches, ["probe"], [desc("score")], limit)
        .groupBy(col("probe").alias("id"))
        .agg(count("*").alias("exact"), F.min("score").alias("bar"))
    )


def _measure_recall(
    neighbours: DataFrame, thresholds: DataFrame
) -> tuple[float, float]:
    """Return the probes' mean recall and its standard error."""
    is_hit = col("score") >= col("bar") - 1 / SCORE_SCALE
    hit_counts = (
        neighbours.join(thresholds, "id")
        .groupBy("id", "exact")
        .agg(count_if(is_hit).alias("hits"))
    )
    probe_recall = col("hits") / col("exact")
    mean, std_error = hit_counts.agg(
        avg(probe_recall), stddev(probe_recall) / sqrt(count("*"))
    ).first()
    return 1.0 if mean is None else mean, std_error or 0.0


def _estimate_additional_tables(
    num_tables: float, current_recall: float, target_recall: float
) -> int:
    """Estimate how many more hash tables are needed to reach the target recall.

    The miss rate decays almost geometrically with the table count; a 20% margin covers hard pairs.
    """
    required_tables = (
        1.2
        * num_tables
        * math.log1p(-target_recall)
        / math.log1p(-max(current_recall, 0.01))
    )
    return math.ceil(required_tables - num_tables)


def _estimate_bit_collision_probability(
    num_tables: float, current_recall: float, num_bits: int
) -> float:
    """Estimate the probability that a vector and an exact neighbour agree on a single hash bit."""
    per_table_recall = 1 - (1 - max(current_recall, 0.01)) ** (1 / num_tables)
    return per_table_recall ** (1 / num_bits)
