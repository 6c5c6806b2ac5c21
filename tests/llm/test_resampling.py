"""Tests for importance resampling against a pure-Python reference implementation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.resampling import Resampling, rank_by_importance, resample
from tests.llm import corpus
from tests.support import make_df, sort_rows, rows


def brute_force(docs, target_texts, settings):
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_ngrams(text):
        words = tokenize(text)
        return [
            zlib.crc32(" ".join(words[start : start + length]).encode())
            % settings.buckets
            for length in range(1, settings.longest_run + 1)
            for start in range(len(words) - length + 1)
        ]

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + settings.buckets
    target_total = target_counts.total() + settings.buckets
    ratios = {
        key: (target_counts[key] + 1)
        * source_total
        / ((source_counts[key] + 1) * target_total)
        for key in source_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    results = []
    for doc_id, text in docs:
        features = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        hash_key = f"{settings.seed}:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform)))
        results.append([doc_id, len(features), weight, weight + gumbel_noise, None])
    eligible = [
        row
        for row, doc in zip(results, docs)
        if len(tokenize(doc[1])) >= settings.min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(
        eligible[: len(eligible) * settings.percent // 100], start=1
    ):
        row[4] = rank
    return sort_rows(map(tuple, results))


def texts(spark, values):
    return make_df(spark, "text string", zip(values))


@pytest.mark.parametrize(
    "settings",
    [Resampling(), Resampling(100, min_words=0, longest_run=3, buckets=97, seed=1)],
)
def test_edge_case_weights_and_ranks_match_brute_force(spark, draw, settings):
    docs = [
        (n, corpus.random_text(draw, draw.randint(15, 60)).title())
        for n in range(-20, 100)
    ]
    docs += [(200 + n, text) for n, text in enumerate(corpus.EDGE_CASE_TEXTS)]
    docs += [docs[0], docs[0], (None, docs[1][1]), (300, "a_b@C[d`e{f/0:9 " * 100_000)]
    target_texts = [
        None,
        "",
        *(text for _, text in docs[5:15]),
        *corpus.EDGE_CASE_TEXTS,
    ]
    input_df = corpus.with_clashing_columns(
        corpus.make_documents_df(spark, docs)
    ).withColumn("rank", lit(1))

    ranked_df = rank_by_importance(input_df, texts(spark, target_texts), settings)

    assert rows(ranked_df) == brute_force(docs, target_texts, settings)


def test_score_ties_are_broken_by_smallest_doc_id(spark):
    docs = [(n, "same") for n in range(2_000)]
    settings = Resampling(percent=50, min_words=1)
    ranked = rows(
        rank_by_importance(
            corpus.make_documents_df(spark, docs[::-1]), texts(spark, []), settings
        )
    )
    assert len({score for *_, score, rank in ranked if rank}) < 1_000
    assert ranked == brute_force(docs, [], settings)


def test_resample_favours_target_distribution_and_preserves_columns(spark, draw):
    topics = [corpus.random_text(draw, 30).split() for _ in range(4)]
    docs = [(n, " ".join(draw.choices(topics[n % 4], k=40))) for n in range(200)]
    target_df = texts(spark, [" ".join(topics[0] * 2_000)])
    input_df = corpus.with_clashing_columns(corpus.make_documents_df(spark, docs * 2))

    resampled = resample(input_df.withColumn("rank", lit("mine")), target_df).toArrow()

    assert sorted(resampled["rank"].to_pylist()) == list(range(1, 41))
    assert set(corpus.to_sorted_tuples(resampled, "doc_id", "text")) < set(docs[::4])
    corpus.assert_columns_pass_through(resampled)


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            rank_by_importance(
                corpus.make_documents_df(spark, []), texts(spark, ["some"])
            )
        )
        == []
    )


def test_job_matches_brute_force(spark, sample):
    target_texts = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    result_df = queries.importance_sample(spark, sample)
    expected_columns = "doc_id n_features weight score rank".split()
    assert result_df.dtypes == [(name, "bigint") for name in expected_columns]
    assert rows(result_df) == brute_force(
        corpus.read_sample_documents(sample), target_texts, Resampling()
    )
