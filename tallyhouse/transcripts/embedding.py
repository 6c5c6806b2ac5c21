"""Embedders that convert a text column into a column of float vectors."""

import hashlib
import pkgutil
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyhouse.functions.slices import row_slices
from tallyhouse.functions.text import empty_to_null, null_to_empty, words

VECTOR_SIZE = 1536
DEFAULT_EMBEDDER = f"hashing-{VECTOR_SIZE}"

EmbeddingModel = Callable[[list[str]], Sequence[Sequence[float]]]


@dataclass(frozen=True)
class Embedder:
    """A named column function that embeds text.

    The index stores the name so that it can reject vectors from a different embedder. `is_sparse`
    marks vectors as mostly zero and non-negative, which enables the inverted index.
    """

    name: str
    embed: Callable[[Column], Column]
    is_sparse: bool = False


def resolve_embedder(name: str) -> Embedder:
    """Resolve `hashing-<size>` or a `package.module:function` model loader to an embedder."""
    if hashing_match := re.fullmatch(r"hashing-(\d+)", name):
        return hashing_embedder(int(hashing_match[1]))
    return model_embedder(name, pkgutil.resolve_name(name))


def hashing_embedder(size: int = VECTOR_SIZE) -> Embedder:
    """Create a term-frequency embedder using MD5 feature hashing (Weinberger et al., ICML 2009).

    It needs no model or network access, but matching is lexical rather than semantic. A text with
    no words produces the zero vector, which searches ignore.
    """

    def hash_tokens(token_lists: pa.Array) -> pa.Array:
        encoded = pc.list_flatten(token_lists).dictionary_encode()
        digests = (
            hashlib.md5(word.encode()).hexdigest()
            for word in encoded.dictionary.to_pylist()
        )
        components = np.array(
            [int(digest[:8], 16) % size for digest in digests], np.int64
        )
        counts = np.zeros((len(token_lists), size), np.float32)
        row_indices = pc.list_parent_indices(token_lists).to_numpy()
        np.add.at(counts, (row_indices, components[encoded.indices.to_numpy()]), 1)
        return pa.FixedSizeListArray.from_arrays(counts.ravel(), size).cast(
            pa.list_(pa.float32())
        )

    @arrow_udf("array<float>")
    def hash_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in row_slices(
                batch.value_lengths().fill_null(0).to_numpy() + size
            ):
                yield hash_tokens(batch[row_slice])

    def embed(text: Column) -> Column:
        return hash_tokens_udf(words(null_to_empty(text)))

    return Embedder(f"hashing-{size}", embed, is_sparse=True)


def model_embedder(name: str, load_model: Callable[[], EmbeddingModel]) -> Embedder:
    """Wrap a model that embeds a list of texts. It is loaded once per task, on the executor.

    Null and empty texts are not passed to the model and produce a null vector.
    """

    @arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            texts = batch.drop_null().to_pylist()
            vectors = iter(np.asarray(model(texts) if texts else [], np.float32))
            aligned = [
                next(vectors) if is_valid else None
                for is_valid in batch.is_valid().to_pylist()
            ]
            yield pa.array(aligned, pa.list_(pa.float32()))

    return Embedder(name, lambda text: embed(empty_to_null(text)))
