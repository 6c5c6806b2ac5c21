"""Tests for SimHash components and pivot tables against brute-force pairwise comparison."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.llm import pivot_tables, queries
from tallyhouse.llm.frames import work_tables
from tallyhouse.llm.simhash import drop_simhash_duplicates, find_simhash_components
from tallyhouse.operators.frames import union_all
from tests.llm import corpus
from tests.support import make_df, sort_rows, rows


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    votes = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in votes), 2
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force(docs):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    values = {value for _, value in fingerprints}
    components = find_components(values, find_pairs_within_radius(values, 2))
    min_doc_ids = {}
    for doc_id, value in sort_rows(fingerprints):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, value, min_doc_ids[components[value]])
        for doc_id, value in fingerprints
    ]


def make_hash_cluster(draw, size, num_flippable_bits, max_flips):
    centre = draw.getrandbits(64)
    flippable_bits = draw.sample(range(64), num_flippable_bits)
    flips = (
        draw.sample(flippable_bits, draw.randint(0, max_flips)) for _ in range(size)
    )
    return {to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in flips}


@pytest.mark.parametrize(
    ("radius", "cell_size"), [(0, 2048), (2, 2048), (2, 8), (5, 64)]
)
def test_partitioning_and_tiling_preserve_connected_components(
    spark, draw, settings, radius, cell_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    values = make_hash_cluster(draw, 500, 24, 7).union(
        *(make_hash_cluster(draw, 4, 64, 3) for _ in range(150))
    )
    with work_tables(spark) as store:
        input_df = make_df(spark, "fingerprint long", zip(values))
        edges = rows(
            pivot_tables.find_hamming_edges(input_df, radius, store, cell_size)
        )
    assert find_components(values, edges) == find_components(
        values, find_pairs_within_radius(values, radius)
    )


def test_tile_size_is_bounded_when_probes_cannot_split_fingerprints(spark):
    # Each bit pair has exactly one bit set.
    swap_masks = [
        sum(0b11 << 2 * pair for pair in range(7) if n >> pair & 1) for n in range(128)
    ]
    input_df = make_df(
        spark, "fingerprint long", [(0x5555555555555555 ^ mask,) for mask in swap_masks]
    )
    with work_tables(spark) as store:
        assignments_df = union_all(
            pivot_tables._partition_into_cells(input_df, 1, 8, store)
        )
        assert (
            assignments_df.groupBy("cell").count().agg(F.max("count")).first()[0] <= 32
        )


def test_pivot_table_prunes_distant_pairs(draw):
    values = [draw.getrandbits(64) for _ in range(1_000)]
    values = np.array(
        sorted([*values, values[0] ^ 0b1001], key=int.bit_count), np.uint64
    )
    distances = pivot_tables.compute_pivot_distances(values)
    cell_ids = np.zeros(len(values))
    candidates = pivot_tables.iter_candidate_pairs(cell_ids, distances, radius=2)
    assert [values[a] ^ values[b] for batch in candidates for a, b in zip(*batch)] == [
        0b1001
    ]


@pytest.fixture
def docs(draw):
    words = corpus.random_text(draw, 600).split()
    revisions = []
    for _ in range(60):
        words[draw.randrange(600)] = "edited"
        revisions.append(" ".join(words))
    edge_cases = [
        *corpus.EDGE_CASE_TEXTS,
        "one",
        "ONE\ttwo",
        "one two",
        "a b c d",
        "É",
        "é",
        "a b c " * 200_000,
    ]
    base_docs = list(enumerate(revisions + edge_cases))
    return [
        *base_docs,
        base_docs[3],
        (None, revisions[0]),
        (None, "only null ids"),
        (5, "an id twice"),
    ]


def test_edge_case_components_match_brute_force(spark, docs):
    input_df = corpus.with_clashing_columns(corpus.make_documents_df(spark, docs))
    expected = sort_rows(
        (doc_id, to_signed_int64(value), min_doc_id)
        for doc_id, value, min_doc_id in brute_force(docs)
    )

    assert (
        rows(find_simhash_components(input_df.withColumn("fingerprint", lit("mine"))))
        == expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_dedup_keeps_one_row_per_component(spark, draw):
    text = corpus.random_text(draw, 50)
    docs = [
        (None, text),
        (4, text),
        (4, text),
        (7, text.upper()),
        (8, None),
        (9, ""),
        (None, "x"),
    ]
    deduped = drop_simhash_duplicates(
        corpus.with_clashing_columns(corpus.make_documents_df(spark, docs))
    )
    deduped = deduped.toArrow()
    assert corpus.to_sorted_tuples(deduped, "doc_id", "text") == [
        (4, text),
        (8, None),
        (None, "x"),
    ]
    corpus.assert_columns_pass_through(deduped)


def test_empty_input_returns_no_rows(spark):
    assert rows(find_simhash_components(corpus.make_documents_df(spark, []))) == []


def test_job_matches_brute_force(spark, sample):
    expected = brute_force(corpus.read_sample_documents(sample))
    assert rows(queries.simhash_components(spark, sample)) == [
        (doc_id, f"{value:016x}", min_doc_id) for doc_id, value, min_doc_id in expected
    ]
