"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.tokens import resolve_tokenizer_path
from tests.support import make_df, sort_rows, rows

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = """
    _work0 _WORK1 text_key digest node label bucket count row first hash words lines spans start
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "It's 12,5 °C — we'll see!",
    "no break spaces\u0085and\x1cseparators\x00",
    "é ́ ΣΊΣΥΦΟΣ İstanbul 日本語 😀",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random text that is unlikely to contain repeated word n-grams."""
    return " ".join(
        "".join(rng.choices("aeiostnrl", k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, docs: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs."""
    return make_df(spark, "doc_id long, text string", docs)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, plus one with a dot in its name."""
    return docs.withColumns(
        {name: lit(name) for name in [*INTERNAL_COLUMN_NAMES, "a.b"]}
    )


def assert_columns_pass_through(result: pa.Table) -> None:
    """Assert that the columns added by `with_clashing_columns` are unchanged."""
    for name in [*INTERNAL_COLUMN_NAMES, "a.b"]:
        assert set(result[name].to_pylist()) == {name}


def to_sorted_tuples(result: pa.Table, *columns: str) -> list[tuple]:
    """Return the selected columns of an Arrow table as sorted tuples."""
    return sort_rows(zip(*(result[name].to_pylist() for name in columns)))


def read_sample_documents(data_dir: str) -> list[tuple[int, str | None]]:
    """Read sorted (doc_id, text) pairs from a sample dataset."""
    return to_sorted_tuples(
        pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )


def reference_token_ids(
    texts: Iterable[str | None], name: str = queries.TOKENIZER
) -> list[list[int]]:
    """Compute the expected token IDs directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `result` matches a DuckDB query over the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(query)
        assert result.columns == expected.columns
        assert rows(result) == sort_rows(expected.fetchall())


def runs_python(result: DataFrame) -> bool:
    """Return whether the DataFrame's query plan contains a Python execution node."""
    return bool(
        re.search("Python|InArrow|InPandas", result._jdf.queryExecution().toString())
    )
