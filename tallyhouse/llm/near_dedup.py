"""Group near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Two texts are linked if their BagMinHash signatures share a band and their exact similarity reaches
the threshold. Classes are the connected components of all such links, but pairs are never listed:

1. Equal texts become one node.
2. The members of a band's bucket are verified against its most central one. That joins a group of
   copies of any size at a cost in proportion to it.
3. Where a bucket still spans several classes, members that share too little with any other class
   are ruled out by counting. The rest are compared exactly, in tiles of bounded size.

Most texts are near no other. A Bloom filter keeps them out of every shuffle that carries text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    first,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.bag_minhash import bag_units, band_keys
from tallyhouse.llm.batches import group_sums, sizes_to_offsets, make_text_udf
from tallyhouse.llm.frames import (
    Materializer,
    unused_column_name,
    with_struct_fields,
    work_tables,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.key_filter import split_by_bloom_filter
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.scratch import materialize

# A side of a tile holds about so many texts or so many shingles, whichever comes first.
_TILE_TEXTS = 256
_TILE_SHINGLES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """What counts as near. The default bands miss 1 in 20,000 pairs at 0.8, and fewer above."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5

    def is_reached(self, overlap, total_weight):
        """Tell, for columns or arrays, whether two bags of this total weight overlap enough."""
        return overlap / (total_weight - overlap) >= self.threshold


def classify_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, the smallest `doc_id` of the row's class, and `class_size`, its rows.

    Words are split at ASCII white space and compared in lower case. A text with fewer words than a
    shingle matches only the same words, so all texts without words, null included, form one class.
    Repeated rows count each. A class whose ids are all null has a null `class_id`. Texts of any
    length are read whole, other columns pass through unless a result replaces them, and no rows
    give no rows.
    """
    keyed = docs.withColumn(digest := unused_column_name(docs), _digest())
    found = col(name := unused_column_name(keyed))
    classes = _cluster_texts(docs, similarity).select(struct("*").alias(name))
    joined = keyed.join(classes, col(digest) == found["digest"])
    results = found.dropFields("digest", "text_key", "is_first")
    return with_struct_fields(joined, results).drop(digest, name)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row of every class: one with its smallest `doc_id`, null ids coming last.

    Classes are those of `classify_near_duplicates`. The row keeps all its columns and gains none.
    """
    classes = _cluster_texts(docs, similarity)
    contested, alone = _split_by_candidate_texts(
        docs, classes.filter(col("class_size") > 1)
    )
    others = classes.filter(~col("is_first")).hint("merge")
    firsts = _deduplicate_texts(contested).join(others, "digest", "left_anti")
    return alone.select("row.*").union(firsts.select("row.*"))


def _digest(text: str = "text") -> Column:
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def _text_key() -> Column:
    """Equal digests have equal keys. A key is far cheaper, but too short to tell texts apart."""
    return xxhash64(coalesce("text", lit("")))


def _split_by_candidate_texts(
    docs: DataFrame, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Part documents, each packed as `row`, into those that may be among the texts and the rest."""
    rows = docs.select(_text_key().alias("text_key"), struct("*").alias("row"))
    return split_by_bloom_filter(rows, texts.select("text_key"))


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    keyed = rows.select(_digest("row.text").alias("digest"), "row")
    return first_per_group(keyed, ["digest"], [asc_nulls_last("row.doc_id")])


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Give each distinct text's `digest` and `text_key`, its class, and whether it `is_first`."""
    docs = docs.select("doc_id", "text")
    with work_tables(docs.sparkSession) as store:
        texts = store(_compute_minhash_signatures(docs, similarity), "signatures")
        members = store(_find_colliding_buckets(texts), "buckets")
        candidates = texts.join(members.select("node").distinct(), "node")
        bags = store(_build_candidate_bags(docs, candidates, similarity), "bags")

        pivoted = store(_with_pivots(members), "pivots")
        pairs = pivoted.filter(col("node") != col("pivot"))
        near_pivot = _verify_pairs(
            pairs.select("node", "pivot").distinct(), bags, similarity
        )
        labels = connected_components(near_pivot)

        others = _with_component_labels(pairs.select("bucket", "node"), labels)
        undecided = store(_filter_multi_cluster_buckets(others), "undecided")
        hopeful = store(
            _prune_candidates(undecided, bags, similarity, store), "hopeful"
        )
        merges = connected_components(_find_edges_by_tile(hopeful, bags, similarity))

        classed = _with_component_labels(texts.drop("bands"), labels).drop("node")
        classed = store(
            _with_component_labels(classed.withColumnRenamed("label", "node"), merges),
            "classed",
        )
        return materialize(_summarize_clusters(classed), "classes")


def _compute_minhash_signatures(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sign before the shuffle, which then carries no text. Node numbers hold once stored."""
    keys = partial(
        band_keys,
        shingle_words=similarity.shingle_words,
        bands=similarity.bands,
        band_size=similarity.band_size,
    )
    bands = make_text_udf(keys, "array<long>")("text")
    return (
        docs.withColumns({"digest": _digest(), "text_key": _text_key(), "bands": bands})
        .groupBy("digest", "text_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            first("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_colliding_buckets(texts: DataFrame) -> DataFrame:
    members = texts.select("node", explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").count().filter(col("count") > 1)
    return join_null_safe(members, sizes.hint("shuffle_hash"), ["bucket"])


def _build_candidate_bags(
    docs: DataFrame, wanted: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    units = make_text_udf(
        partial(bag_units, shingle_words=similarity.shingle_words), "array<long>"
    )
    likely, _ = _split_by_candidate_texts(docs, wanted)
    return (
        _deduplicate_texts(likely)
        .join(wanted.select("digest", "node").hint("merge"), "digest")
        .select("node", units("row.text").alias("units"))
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """A text is central if its buckets are large, as an original's are among its edited copies."""
    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    pivots = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(struct("centrality", "node"))["node"].alias("pivot"))
    )
    return join_null_safe(members.drop("count"), pivots, ["bucket"])


def _verify_pairs(
    pairs: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    overlap = size(array_intersect("units", "pivot_units"))
    return (
        pairs.join(bags, "node")
        .join(bags.toDF("pivot", "pivot_units"), "pivot")
        .filter(similarity.is_reached(overlap, size("units") + size("pivot_units")))
        .select("node", "pivot")
    )


def _with_component_labels(frame: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `label` of each `node`: its component, or itself where it has no link."""
    joined = frame.join(components, "node", "left")
    return joined.withColumn("label", coalesce("component", "node")).drop("component")


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    mixed = members.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("is_mixed")
    )
    return join_null_safe(members, mixed.filter("is_mixed"), ["bucket"], "left_semi")


def _prune_candidates(
    members: DataFrame,
    bags: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Keep the members that have enough shingles in common with other classes to join one.

    Texts that merely quote the same passage end here, however many of them fill a bucket.
    """
    nodes = members.select("node", "label").distinct().join(bags, "node")
    units = nodes.select(
        "node", "label", size("units").alias("weight"), explode("units").alias("unit")
    )
    spread = units.groupBy("unit").agg(
        (F.min("label") != F.max("label")).alias("is_shared")
    )
    nodes = (
        join_null_safe(units, spread.filter("is_shared"), ["unit"], "left_semi")
        .groupBy("node", "weight")
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") / col("weight") >= similarity.threshold)
    )
    members = members.join(store(nodes, "sharing"), "node")
    lightest = members.groupBy("bucket").agg(F.min("weight").alias("lightest"))
    least_total = col("weight") + greatest("lightest", "shared")
    return (
        join_null_safe(members, lightest, ["bucket"])
        .filter(similarity.is_reached(col("shared"), least_total))
        .select("bucket", "node", "label", "weight")
    )


def _find_edges_by_tile(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare all members of a bucket, in columns, with those outside its main class, in rows."""
    load = greatest(lit(1 / _TILE_TEXTS), col("weight") / _TILE_SHINGLES)
    layout = (
        members.groupBy("bucket", "label")
        .agg(F.sum(load.cast("decimal(20,10)")).alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "label"))["label"].alias("main"),
            ceil(F.sum("load") - F.max("load")).cast("long").alias("rows"),
            ceil(F.sum("load")).cast("long").alias("columns"),
        )
        .filter(col("rows") > 0)
    )
    draw = xxhash64("node")

    def seats(
        count: str, tile: Callable[[Column], list[Column]], is_row: bool
    ) -> Column:
        return transform(
            sequence(lit(0), col(count) - 1),
            lambda n: struct(array(tile(n)).alias("tile"), lit(is_row).alias("is_row")),
        )

    in_column = seats("rows", lambda row: [row, pmod(draw, col("columns"))], False)
    in_row = seats("columns", lambda column: [pmod(draw, col("rows")), column], True)
    is_outsider = col("label") != col("main")
    all_seats = when(is_outsider, concat(in_column, in_row)).otherwise(in_column)
    return (
        join_null_safe(members, layout, ["bucket"])
        .join(bags, "node")
        .select("bucket", "label", "units", inline(all_seats))
        .groupBy("bucket", "tile")
        .applyInArrow(lambda tile: _find_tile_edges(tile, similarity), "a long, b long")
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Emit a link only where it joins two classes that this tile has not joined yet."""
    tile = tile.sort_by("is_row")
    bags = tile["units"].combine_chunks()
    labels = tile["label"].to_numpy().copy()
    weights = bags.value_lengths().to_numpy()
    offsets = sizes_to_offsets(weights)
    count = np.count_nonzero(~tile["is_row"].to_numpy())
    distinct, units = np.unique(bags.flatten().to_numpy(), return_inverse=True)
    links = []
    for row in range(count, len(bags)):
        is_held = np.zeros(len(distinct), bool)
        is_held[units[offsets[row] : offsets[row + 1]]] = True
        overlap = group_sums(is_held[units[: offsets[count]]], offsets[: count + 1])
        is_near = similarity.is_reached(overlap, weights[:count] + weights[row])
        joined = np.setdiff1d(labels[:count][is_near], labels[row])
        links += [(labels[row], other) for other in joined]
        labels[np.isin(labels, joined)] = labels[row]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _summarize_clusters(texts: DataFrame) -> DataFrame:
    rank = struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "digest")
    classes = texts.groupBy("label").agg(
        F.min(rank).alias("first"), F.sum("copies").alias("class_size")
    )
    return join_null_safe(texts, classes, ["label"]).select(
        "digest",
        "text_key",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("digest") == col("first.digest")).alias("is_first"),
    )
