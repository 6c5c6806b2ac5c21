"""End-to-end tests for the corpus CLI commands. All texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm import cli
from tallyhouse.llm.records import read_records
from tests.llm import corpus
from tests.support import column, make_df, rows


@pytest.fixture
def stored(tmp_path):
    def write_parquet(df, name="input"):
        df.write.parquet(path := str(tmp_path / name))
        return path

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, source, *options):
        assert (
            cli.main([command, source, output := str(tmp_path / command), *options])
            == 0
        )
        return output

    return run_command


def test_cleaning_commands_can_be_chained(spark, draw, stored, run):
    original, item, passage = (
        corpus.random_text(draw, n_words) for n_words in (200, 20, 6)
    )
    texts = [
        original,
        f"{original} more",
        item,
        f"a {passage}\nfooter",
        f"b {passage} c\nfooter",
    ]
    benchmark = stored(
        make_df(spark, "item_id long, text string", [(1, item)]), "benchmark"
    )

    output_dir = run(
        "dedup-documents", stored(corpus.make_documents_df(spark, enumerate(texts)))
    )
    output_dir = run("decontaminate", output_dir, "--benchmark", benchmark)
    output_dir = run("dedup-lines", output_dir, "--min-run", "1")
    output_dir = run("dedup-passages", output_dir, "--window", "6")

    assert rows(spark.read.parquet(output_dir), "doc_id", "text") == [
        (0, original),
        (3, "a footer"),
        (4, "b c"),
    ]


def test_token_commands_match_reference_tokenizer(spark, stored, run, tokenizer_path):
    source = stored(corpus.make_documents_df(spark, [(1, "Hi all")]))
    (ids,) = corpus.reference_token_ids(["Hi all"])
    tokenizer = f"--tokenizer={tokenizer_path}"
    eos = "--end-id=1"

    counts = spark.read.parquet(run("count-tokens", source, tokenizer))
    packed = spark.read.parquet(
        run("pack", source, tokenizer, eos, "--pad-id=0", "--capacity=5")
    )
    records = read_records(spark, run("write-records", source, tokenizer, eos))

    assert rows(counts) == [(1, 2)]
    assert list(np.frombuffer(packed.first().token_ids, "<u4")) == [*ids, 1, 0, 0]
    assert list(np.frombuffer(records.first().token_ids, "<u4")) == [*ids, 1]


def test_filters_by_quality_and_shards_output(spark, sample, run):
    path = run(
        "filter-quality",
        f"{sample}/documents.parquet",
        f"--labels={sample}/labels.parquet",
    )
    sharded = spark.read.parquet(run("shard", path, "--shards=3"))
    assert 0 < sharded.count() < len(corpus.read_sample_documents(sample))
    assert min(column(sharded, "score")) >= 0.7
    assert set(column(sharded, "shard")) == {0, 1, 2}


def test_search_accepts_separate_query_table(spark, stored, run):
    schema = "vec_id long, embedding array<float>"
    source = stored(make_df(spark, schema, [(1, [1.0, 0.0]), (2, [0.0, 1.0])]))
    queries_dir = stored(make_df(spark, schema, [(9, [0.5, 1.0])]), "queries")
    output_dir = run(
        "search", source, f"--queries={queries_dir}", "--scale=2", "--hits=1"
    )
    assert rows(spark.read.parquet(output_dir)) == [(9, 1, 2, 4)]


def test_resamples_after_fingerprint_deduplication(spark, draw, stored, run):
    in_domain = corpus.random_text(draw, 30)
    other = corpus.random_text(draw, 30)
    source = stored(
        corpus.make_documents_df(
            spark, enumerate([other, in_domain, in_domain.upper()])
        )
    )
    target = stored(
        make_df(spark, "text string", [(f"{in_domain} " * 10_000,)]), "target"
    )
    path = run(
        "resample",
        run("dedup-fingerprints", source),
        f"--target={target}",
        "--percent=50",
    )
    assert rows(spark.read.parquet(path), "doc_id", "text", "rank") == [
        (1, in_domain, 1)
    ]


def test_whitens_embeddings(spark, stored, run):
    source = stored(
        make_df(
            spark, "vec_id long, embedding array<float>", [(1, [0, 1]), (2, [0, 5])]
        )
    )
    assert column(spark.read.parquet(run("whiten", source)), "whitened") == [[-1], [1]]
