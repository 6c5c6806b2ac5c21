"""End-to-end tests for the five pipeline stages, using a synthetic corpus that exercises each."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallyhouse.scratch import materialize
from tests.llm import corpus
from tests.support import column, make_df, rows


@pytest.fixture
def folder(spark, draw, tmp_path):
    def make_lines(num_lines, num_words=30):
        return "\n".join(
            f"{corpus.random_text(draw, num_words).capitalize()}."
            for _ in range(num_lines)
        )

    texts = {doc_id: make_lines(4) for doc_id in range(30)}
    benchmark_text = make_lines(1)
    # These texts are deliberately corrupted for the test.
    low_quality = {
        doc_id: make_lines(4).upper().replace(" ", "!! ") for doc_id in range(30, 50)
    }
    cases = {
        50: None,
        51: "",
        52: texts[0],
        53: f"{texts[1]}\n{make_lines(2)}",
        54: texts[2].replace("\n", " ", 2),
        55: f"{make_lines(2)} {benchmark_text}",
        56: make_lines(2_000),
        57: texts[4].replace("\n", " "),
    }
    docs = [
        *texts.items(),
        *low_quality.items(),
        *cases.items(),
        (3, texts[3]),
        (None, make_lines(4)),
    ]
    docs_df = corpus.make_documents_df(spark, docs).withColumns(
        {"n_chars": length("text"), "score": lit("mine"), "contaminated": lit(True)}
    )
    labels = [(doc_id, int(doc_id in texts)) for doc_id in range(50)]
    tables = {
        "documents": corpus.with_clashing_columns(docs_df),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(spark, "item_id long, text string", [(0, benchmark_text)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, folder), name)
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            column(
                docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id")),
                "doc_id",
            )
        )
        docs_df = filtered_df

    assert dropped_ids == [list(range(30, 52)), [52], [3, 57], [55]]
    corpus.assert_columns_pass_through(docs_df.toArrow())
    texts = dict(rows(docs_df, "doc_id", "text"))
    assert texts[53].count("\n") == 1
    assert texts[54] == " ".join(texts[2].split("\n")[:3])
    assert rows(docs_df, "doc_id", "n_chars", "score", "contaminated") == [
        (doc_id, len(text), "mine", True) for doc_id, text in texts.items()
    ]
    assert rows(pack(spark, docs_df, folder).groupBy("doc_id").sum("length")) == [
        (doc_id, len(ids) + 1)
        for doc_id, ids in zip(texts, corpus.reference_token_ids(texts.values()))
    ]


def test_dedup_lines_removes_single_lines_and_drops_copies_with_trivial_remainder(
    spark,
):
    texts = [
        f"{prefix}}}\nSubscribe today" for prefix in ("", "A line of its own\n", "")
    ]
    docs_df = corpus.make_documents_df(
        spark, enumerate([*texts, "Subscribe today", "}"])
    )
    assert rows(corpus_pipeline.dedup_lines(spark, docs_df, "")) == [
        (0, texts[0]),
        (1, "A line of its own\n}"),
        (4, "}"),
    ]


def test_each_stage_handles_null_and_empty_texts(spark, folder):
    docs_df = corpus.make_documents_df(spark, [(1, None), (2, "")])
    ids_by_stage = [
        column(stage(spark, docs_df, folder), "doc_id")
        for _, stage in corpus_pipeline.STAGES
    ]
    assert ids_by_stage == [[], [1, 2], [1], [1, 2], [1, 2]]


def test_empty_input_returns_no_rows(spark, folder):
    corpus.make_documents_df(spark, []).write.parquet(
        f"{folder}/documents.parquet", mode="overwrite"
    )
    assert rows(corpus_pipeline.run(spark, folder)) == []
