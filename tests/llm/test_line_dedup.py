"""Tests for winnowing-based line deduplication against a brute-force reference."""

from __future__ import annotations

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tests.llm import corpus
from tests.support import rows


def brute_force(docs, min_run):
    seen = set()
    for doc_id, text in docs:
        lines, removed = text.split("\n"), set()
        non_blank = [n for n, line in enumerate(lines) if line.strip()]
        single_line_runs = [
            (n,) for n in non_blank if min_run > 1 and len(lines[n].strip()) >= 12
        ]
        for run in [
            *zip(*(non_blank[shift:] for shift in range(min_run))),
            *single_line_runs,
        ]:
            content = tuple(lines[n].strip() for n in run)
            if content in seen:
                removed.update(range(run[0], run[-1] + 1))
            seen.add(content)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_line_dedup_matches_brute_force(spark, draw, min_run):
    lines = ["a", "b", " b\r", "c", "d", "", "\t", "eleven long ", "twelve chars"]
    docs = [
        (n, "\n".join(draw.choices(lines, k=draw.randint(0, 25)))) for n in range(60)
    ]
    docs.append((60, "\n".join(str(n % 15_000) for n in range(20_000))))

    cleaned_df = remove_repeated_lines(
        corpus.make_documents_df(spark, docs[::-1]), min_run
    )

    assert rows(cleaned_df, "doc_id", "text", "n_removed_lines") == list(
        brute_force(docs, min_run)
    )


def test_handles_null_empty_and_duplicate_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, "a\nb\nc"),
        *[(3, "a\nb\nc\nx\ny\nz")] * 2,
        (3, "other"),
    ]
    input_df = corpus.with_clashing_columns(corpus.make_documents_df(spark, docs))

    cleaned = remove_repeated_lines(input_df).toArrow()

    assert corpus.to_sorted_tuples(
        cleaned, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "other", 1, 0),
        *[(3, "x\ny\nz", 6, 3)] * 2,
        (None, "a\nb\nc", 3, 0),
    ]
    corpus.assert_columns_pass_through(cleaned)


def test_job_removes_one_and_two_line_duplicates_unless_trivial(spark, tmp_path):
    a, b, c, z = (f"All rights reserved, {name}" for name in "abcz")
    code = "if a {\n}\nif b {\n}"
    dialogue = "Tea?\nYes.\nMilk?\nYes."
    texts = [
        f"{a}\n{b}\n{c}",
        a,
        f"x\n{b}\n{c}\ny",
        f"{z}\n\n{z}\nw",
        code,
        dialogue,
        f"{dialogue}\nok",
    ]
    corpus.make_documents_df(spark, enumerate(texts, 1)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    cleaned_df = queries.repeated_lines(spark, str(tmp_path))

    assert rows(cleaned_df, "doc_id", "text", "n_removed_lines") == [
        (1, texts[0], 0),
        (2, "", 1),
        (3, "x\ny", 2),
        (4, f"{z}\n\nw", 1),
        (5, code, 0),
        (6, dialogue, 0),
        (7, "ok", 4),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_lines(corpus.make_documents_df(spark, []))) == []


def test_job_matches_reference_sql(spark, sample):
    result_df = queries.repeated_lines(spark, sample)
    corpus.assert_matches_sql(result_df, sample, queries.REPEATED_LINES_SQL)
