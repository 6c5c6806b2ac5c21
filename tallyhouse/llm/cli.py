"""The command line of the corpus operators: each command reads Parquet and writes a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.impact_search import build_index, quantize_embeddings, search
from tallyhouse.llm.line_dedup import MIN_LONE_CHARS, MIN_RUN, remove_repeated_lines
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tallyhouse.llm.queries import CONTEXT_LENGTH, MIN_QUALITY
from tallyhouse.llm.records import write_records
from tallyhouse.llm.resampling import Resampling, resample
from tallyhouse.llm.sharding import write_shards
from tallyhouse.llm.simhash import SimHash, drop_simhash_duplicates
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.tokens import count_tokens
from tallyhouse.llm.whitening import fit_whitening, whiten
from tallyhouse.session import build_session

_OPTIONS = {
    "--tokenizer": dict(
        required=True, help="a tokenizers .json or a sentencepiece .model file"
    ),
    "--labels": dict(required=True, help="Parquet with doc_id and quality, 0 or 1"),
    "--benchmark": dict(required=True, help="Parquet with item_id and text"),
    "--queries": dict(required=True, help="Parquet with vec_id and embedding"),
    "--end-id": dict(
        type=int, required=True, help="the token that ends every document"
    ),
    "--pad-id": dict(
        type=int, required=True, help="the token that fills up a sequence"
    ),
    "--shards": dict(type=int, required=True, help="how many shards to write"),
    "--capacity": dict(type=int, default=CONTEXT_LENGTH, help="tokens per sequence"),
    "--min-score": dict(
        type=float, default=MIN_QUALITY, help="the lowest score that is kept"
    ),
    "--min-run": dict(
        type=int, default=MIN_RUN, help="the fewest lines that make a repeat"
    ),
    "--min-lone-chars": dict(
        type=int, default=MIN_LONE_CHARS, help="the same for a single line"
    ),
    "--window": dict(type=int, default=35, help="the fewest words that make a repeat"),
    "--scale": dict(
        type=int, default=1024, help="the factor before components are rounded down"
    ),
    "--hits": dict(type=int, default=10, help="results per query"),
    "--target": dict(required=True, help="Parquet with the text to resemble"),
    "--percent": dict(type=int, default=Resampling.percent, help="the share to draw"),
    "--longest-run": dict(type=int, default=1, help="the most words in one feature"),
    "--seed": dict(
        type=int, default=Resampling.seed, help="another seed gives another draw"
    ),
    "--radius": dict(
        type=int, default=SimHash.radius, help="the most bits that may differ"
    ),
    "--components": dict(type=int, default=8, help="the dimensions to keep"),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Those that do not write their own files give a table to be stored."""
    call = _build_parser().parse_args(arguments)
    result = call.command(build_session().read.parquet(call.input), call)
    if result is not None:
        result.write.parquet(call.output)
    return 0


def _filter_quality(docs: DataFrame, call: argparse.Namespace) -> DataFrame:
    """Learn from labels what good text looks like, and keep the documents that score well."""
    model = fit_quality_model(docs, docs.sparkSession.read.parquet(call.labels))
    return score_quality(docs, model).filter(col("score") >= call.min_score)


def _dedup_lines(docs: DataFrame, call: argparse.Namespace) -> DataFrame:
    """Delete the runs of lines that have occurred before."""
    return remove_repeated_lines(docs, call.min_run, call.min_lone_chars)


def _dedup_passages(docs: DataFrame, call: argparse.Namespace) -> DataFrame:
    """Delete every passage that occurs more than once."""
    return remove_repeated_passages(docs, call.window)


def _dedup_documents(docs: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def _dedup_fingerprints(docs: DataFrame, call: argparse.Namespace) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints nearly agree."""
    return drop_simhash_duplicates(docs, SimHash(call.radius))


def _resample(docs: DataFrame, call: argparse.Namespace) -> DataFrame:
    """Draw the documents that look most like a target."""
    settings = Resampling(call.percent, longest_run=call.longest_run, seed=call.seed)
    return resample(docs, docs.sparkSession.read.parquet(call.target), settings)


def _decontaminate(docs: DataFrame, call: argparse.Namespace) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    flagged = flag_contaminated(docs, docs.sparkSession.read.parquet(call.benchmark))
    return flagged.filter(~col("contaminated")).to(docs.schema)


def _count_tokens(docs: DataFrame, call: argparse.Namespace) -> DataFrame:
    """Count the tokens of every document."""
    return count_tokens(docs, call.tokenizer).select("doc_id", "n_tokens")


def _pack(docs: DataFrame, call: argparse.Namespace) -> DataFrame:
    """Pack the documents into padded training sequences."""
    pieces = pack_documents(docs, call.tokenizer, call.end_id, call.capacity)
    return assemble_sequences(pieces, call.pad_id, call.capacity)


def _write_records(docs: DataFrame, call: argparse.Namespace) -> None:
    """Write the token ids as binary records with an offset index."""
    write_records(docs, call.output, call.tokenizer, call.end_id)


def _shard(docs: DataFrame, call: argparse.Namespace) -> None:
    """Write a folder per shard."""
    write_shards(docs, call.output, call.shards)


def _search(embeddings: DataFrame, call: argparse.Namespace) -> DataFrame:
    """Find for each query the embeddings with the highest inner product."""
    queries = quantize_embeddings(
        embeddings.sparkSession.read.parquet(call.queries), call.scale
    )
    return search(
        build_index(quantize_embeddings(embeddings, call.scale)), queries, call.hits
    )


def _whiten(embeddings: DataFrame, call: argparse.Namespace) -> DataFrame:
    """Add to each embedding its whitened leading components."""
    return whiten(embeddings, fit_whitening(embeddings, call.components))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m tallyhouse.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, options: str = "") -> None:
        name = run.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.add_argument("input", help="the Parquet table to read")
        own.add_argument("output", help="the folder to create")
        for option in options.split():
            own.add_argument(option, **_OPTIONS[option])
        own.set_defaults(command=run)

    command(_filter_quality, "--labels --min-score")
    command(_dedup_lines, "--min-run --min-lone-chars")
    command(_dedup_passages, "--window")
    command(_dedup_documents)
    command(_dedup_fingerprints, "--radius")
    command(_resample, "--target --percent --longest-run --seed")
    command(_decontaminate, "--benchmark")
    command(_count_tokens, "--tokenizer")
    command(_pack, "--tokenizer --end-id --pad-id --capacity")
    command(_write_records, "--tokenizer --end-id")
    command(_shard, "--shards")
    command(_search, "--queries --scale --hits")
    command(_whiten, "--components")
    return parser
