"""Tests for connected components against a set-union reference, across edge block sizes."""

from __future__ import annotations

import random
from collections import defaultdict
from unittest import mock

import pytest

from tallyhouse.operators import components
from tallyhouse.operators.components import connected_components
from tests.support import make_df, rows


def brute_force(edges):
    groups = {}
    for a, b in edges:
        if a != b:
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, groups.values()))


def group_by_label(labels_df):
    members = defaultdict(set)
    label_rows = rows(labels_df)
    for node, component in label_rows:
        members[component].add(node)
    assert len(label_rows) == sum(map(len, members.values()))
    assert all(component in nodes for component, nodes in members.items())
    return set(map(frozenset, members.values()))


@pytest.fixture
def passes(monkeypatch):
    merge_spy = mock.Mock(wraps=components._merge_into_neighbours)
    monkeypatch.setattr(components, "_merge_into_neighbours", merge_spy)
    return merge_spy


@pytest.mark.parametrize(("block_edges", "most_passes"), [(1, 7), (64, 5), (10_000, 1)])
def test_components_do_not_depend_on_block_size(
    spark, settings, passes, block_edges, most_passes
):
    """Single-edge blocks allow no contraction, simulating a huge graph spread over many tasks."""
    settings(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(min(block_edges, 16))}
    )
    rng = random.Random(block_edges)
    chain = rng.sample(range(-200, 0), 200)
    edges = [*zip(chain, chain[1:]), *((1_000, leaf) for leaf in range(1_000, 1_150))]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] * 2

    labels_df = connected_components(
        make_df(spark, "a long, b long", edges), block_edges
    )

    assert group_by_label(labels_df) == brute_force(edges)
    assert passes.call_count <= most_passes


@pytest.mark.parametrize("edges", [[], [("loop", "loop")]])
def test_empty_or_self_loop_only_graph_has_no_components(spark, edges):
    labels_df = connected_components(make_df(spark, "left string, right string", edges))
    assert labels_df.dtypes == [("node", "string"), ("component", "string")]
    assert rows(labels_df) == []
