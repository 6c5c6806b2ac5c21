"""Compare sketches, clustering and approximate searches with brute-force results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import meetings, usage, web
from tallyhouse.reports.journeys import SIGNUP_PAGE
from tests.support import rows, run_sql, sample_dir


def check_rolling_users(spark, folder):
    logs = pq.read_table(
        f"{folder}/activity_logs.parquet", columns=["date", "email"]
    ).to_pylist()
    users_by_day = defaultdict(set)
    for request in logs:
        users_by_day[request["date"].toordinal()].add(request["email"])
    days = range(min(users_by_day), max(users_by_day) + 1) if users_by_day else []

    estimates = rows(usage.approx_rolling_active_users(spark, folder))

    assert [(d.toordinal(), w) for d, w, _ in estimates] == [
        (d, w) for d in days for w in (7, 30, 90)
    ]
    for day, window, estimate in estimates:
        users = set().union(
            *(users_by_day[day.toordinal() - lag] for lag in range(window))
        ) - {None}
        assert abs(estimate - len(users)) <= 0.05 * len(users)


def test_rolling_active_users_are_within_five_percent(spark, on_every_input):
    on_every_input(partial(check_rolling_users, spark))


def check_percentiles(spark, folder):
    exact = run_sql(
        folder,
        """SELECT array_to_string([if(part SIMILAR TO '[0-9a-f]{24}', ':id', part)
                                   FOR part IN string_split(split_part(url, '?', 1), '/')], '/'),
                  list(response_time_ms ORDER BY response_time_ms)
           FROM activity_logs WHERE url IS NOT NULL AND response_time_ms IS NOT NULL GROUP BY 1""",
    )
    latencies = dict(zip(*exact.to_pydict().values()))

    estimates = rows(usage.approx_response_percentiles(spark, folder))

    assert {row[0]: row[1] for row in estimates} == {
        name: len(ms) for name, ms in latencies.items()
    }
    for endpoint, count, *percentiles in estimates:
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                latencies[endpoint][min_rank - 1]
                <= estimate
                <= latencies[endpoint][max_rank - 1]
            )


def test_response_percentile_rank_error_is_within_half_a_percent(spark, on_every_input):
    on_every_input(partial(check_percentiles, spark))


def check_neighbours(spark, folder):
    unit_vectors = {
        row["vec_id"]: vector / np.linalg.norm(vector)
        for row in pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
        if len(vector := np.array(row["embedding"] or [], float)) == 64
        and np.isfinite(vector).all()
        and vector.any()
    }
    actual = rows(meetings.approx_vector_neighbours(spark, folder))

    assert [row[:2] for row in actual] == [
        (key, rank) for key in sorted(unit_vectors) for rank in range(1, 6)
    ]
    assert actual == sorted(set(actual), key=lambda row: (row[0], -row[3], row[2]))
    for key, _, neighbour, score in actual:
        assert key != neighbour and score == pytest.approx(
            unit_vectors[key] @ unit_vectors[neighbour], abs=1e-8
        )
    if unit_vectors:
        matrix = np.array([unit_vectors[key] for key in sorted(unit_vectors)])
        exact_scores = np.sort(matrix @ matrix.T - 3 * np.eye(len(unit_vectors)))[
            :, -5:
        ]
        scores = np.reshape([row[3] for row in actual], (-1, 5))
        assert scores.mean() >= 0.85 * exact_scores.mean()
        assert np.mean(scores >= exact_scores[:, :1] - 1e-8) >= 0.9


def test_approximate_neighbours_meet_similarity_and_recall_thresholds(
    spark, on_every_input
):
    on_every_input(partial(check_neighbours, spark))


def test_approximate_neighbours_stay_accurate_when_vectors_are_hashed(spark):
    check_neighbours(spark, sample_dir("sf0.1"))


def check_topics(spark, folder):
    transcripts = run_sql(
        folder,
        r"""SELECT recording_id, flatten([regexp_extract_all(lower(turn.text), '\pL+')
                                          FOR turn IN arg_max(transcript, fetch_id)])
            FROM meetings WHERE len(transcript) > 0 GROUP BY 1""",
    )
    word_counts = {
        key: Counter(words)
        for key, words in zip(*transcripts.to_pydict().values())
        if words
    }
    actual = rows(meetings.meeting_topic_clusters(spark, folder))

    assert [row[:2] for row in actual] == [
        (key, word_counts[key].total()) for key in sorted(word_counts)
    ]
    topic_by_word_counts = {}
    for key, _, topic, terms in actual:
        members = [row for row in actual if row[2] == topic]
        assert topic in range(8) and 1 <= len(set(terms)) == len(terms) <= 5
        assert terms == members[0][3]
        assert all(
            any(term in word_counts[row[0]] for row in members) for term in terms
        )
        assert (
            topic_by_word_counts.setdefault(frozenset(word_counts[key].items()), topic)
            == topic
        )
    if len(actual) >= 40:
        vocabulary = sorted(set().union(*word_counts.values()))
        vectors = np.array(
            [[word_counts[row[0]][word] for word in vocabulary] for row in actual],
            float,
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        topics = np.array([row[2] for row in actual])
        within_cluster_sse = sum(
            vectors[topics == t].var(axis=0).sum() * (topics == t).sum()
            for t in set(topics)
        )
        assert within_cluster_sse <= 0.7 * vectors.var(axis=0).sum() * len(actual)


def test_topic_clusters_are_cohesive_and_well_formed(spark, on_every_input):
    on_every_input(partial(check_topics, spark))


def test_topic_clusters_are_cohesive_on_large_sample(spark):
    check_topics(spark, sample_dir("sf0.1"))


def check_signup_probabilities(spark, folder):
    sessions = run_sql(
        folder,
        """SELECT list(page_path ORDER BY event_timestamp, page_path) AS pages
           FROM (SELECT DISTINCT user_pseudo_id, session_id, event_timestamp, page_path
                 FROM web_events WHERE event_name = 'page_view')
           WHERE COLUMNS(*) IS NOT NULL GROUP BY user_pseudo_id, session_id""",
    )["pages"].to_pylist()
    paths = [p[: p.index(SIGNUP_PAGE) + 1] if SIGNUP_PAGE in p else p for p in sessions]
    views = Counter(page for path in paths for page in path)
    pages = sorted(views)
    coefficients = np.eye(len(pages))
    for (source, target), count in Counter(
        edge for path in paths for edge in zip(path, path[1:])
    ).items():
        coefficients[pages.index(source), pages.index(target)] -= count / views[source]
    expected = np.linalg.solve(
        coefficients, [float(page == SIGNUP_PAGE) for page in pages]
    )

    actual = rows(web.page_signup_probability(spark, folder))

    assert [row[:2] for row in actual] == sorted(views.items())
    assert [row[2] for row in actual] == pytest.approx(list(expected), abs=1e-10)


def test_signup_probabilities_match_exact_markov_chain_solution(spark, on_every_input):
    on_every_input(partial(check_signup_probabilities, spark))
