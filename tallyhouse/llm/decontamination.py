"""Detect benchmark items in documents, including copies with different numbers, names or units.

Both sides are normalized to templates and joined on window hashes. Windows that place an item at
the same document offset form an alignment, which is valid only if its slots are bound consistently:
each name or unit in the item has the same replacement throughout, and distinct names stay
distinct. Numbers may change freely. All matching uses native column expressions.

Verification never runs per item. Items with the same shape share their windows. A *profile* is the
set of benchmark windows in a document, and an *excerpt* is the part of a shape that a profile
covers. Shapes with the same excerpt for a profile share one verification result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    forall,
    inline,
    least,
    lit,
    lower,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.benchmark_index import build_template_windows, build_item_templates
from tallyhouse.llm.frames import (
    KEY,
    join_results,
    select_keyed_texts,
    window_starts,
    work_tables,
)
from tallyhouse.llm.templates import (
    TITLED,
    TYPED,
    VERBATIM,
    explode_tokenizations,
    window_hash,
    with_template,
)
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.scratch import materialize, materialize_and_count

WINDOW, MIN_WORDS = 8, 13
# Minimum number of literal (non-placeholder) words in a match, unless the template has fewer.
_MIN_LITERAL_WORDS = 6
# Broadcast threshold for benchmark window hashes, at 8 bytes each.
MAX_BROADCAST_WINDOWS = 8_000_000
# Broadcast threshold for flagged documents, at about 100 bytes each.
MAX_BROADCAST_FLAGS = 500_000

_TEMPLATE_COLUMNS = ["shape", "item_words", "item_literals"]
_GROUP_KEYS = ["profile", "excerpt"]
_THRESHOLD_COLUMNS = ["min_matched", "min_literals"]


class _Matches(NamedTuple):
    """Verified excerpts per document, the shapes of each excerpt, and the items of each shape."""

    verified: DataFrame
    members: DataFrame
    items: DataFrame


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_words: int = MIN_WORDS,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return one row for each document and `benchmark` item (`item_id`, `text`) that it contains.

    A document contains an item if consistent matches of `window` words cover `min_words` of
    both, or all of a shorter item. Punctuation and layout are ignored. Lowercase, uppercase and
    Title Case copies also match, using the names from any item of the same shape. The output has
    the document key, `item_id`, `item_words`, `matched_words` and `changed_slots`.

    When several items share a template or passage, a document is paired with all of them, so the
    output can be large. `flag_contaminated` counts these pairs without materializing them.

    An item with almost no literal words, such as a list of numbers or "Who painted Guernica?",
    only matches verbatim. If it could occur in ordinary prose by chance (fewer than three words
    or fewer than two content words), it must match the entire text.

    Items that are null or have no words never match. Items are deduplicated by text, keeping the
    smallest id. The corpus is scanned once, and is shuffled only if the benchmark has more than
    `max_broadcast_windows` windows.
    """
    matches = _match_excerpts(docs, benchmark, window, min_words, max_broadcast_windows)
    pairs = join_null_safe(matches.verified, matches.members, _GROUP_KEYS).join(
        matches.items, "shape"
    )
    return pairs.select(
        *KEY, "item_id", "item_words", "matched_words", _count_changed_slots()
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_broadcast_flags: int = MAX_BROADCAST_FLAGS,
    **match_options,
) -> DataFrame:
    """Add `contaminated`, `n_items`, and the longest match's `item_id` and word and slot counts.

    Ties prefer a complete verbatim match, then the smallest `item_id`. Clean rows, including all
    null and empty texts, get a null `item_id` and zero counts. Each row is evaluated on its own
    full text, regardless of its id. Other columns pass through unless a result column replaces
    them. Empty input gives empty output, and an empty benchmark leaves every row clean. The rows
    are shuffled only if more than `max_broadcast_flags` documents are flagged.
    """
    with work_tables(docs.sparkSession):
        leaks = _summarize_leaks(_match_excerpts(docs, benchmark, **match_options))
        summaries, n_flagged = materialize_and_count(leaks, "leaks")

    def build_result_struct(summary: Column) -> Column:
        return struct(
            summary.isNotNull().alias("contaminated"),
            zeroifnull(summary["n_items"]).alias("n_items"),
            summary["longest"]["item_id"].alias("item_id"),
            zeroifnull(summary["longest"]["matched_words"]).alias("matched_words"),
            zeroifnull(summary["longest"]["changed_slots"]).alias("changed_slots"),
        )

    return join_results(
        docs, summaries, build_result_struct, are_few=n_flagged <= max_broadcast_flags
    )


def _match_excerpts(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_words: int = MIN_WORDS,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> _Matches:
    items = materialize(build_item_templates(benchmark, window), "items")
    windows = materialize(build_template_windows(items, window), "benchmark")
    hits = materialize(
        _find_window_hits(
            select_keyed_texts(docs), windows, window, max_broadcast_windows
        ),
        "hits",
    )
    profiles = hits.groupBy(KEY).agg(sort_array(collect_set("hash")).alias("hashes"))
    profiles = materialize(
        profiles.withColumn("profile", xxhash64("hashes")), "profiles"
    )
    members = materialize(_build_excerpts(profiles, windows, min_words), "excerpts")
    excerpts = members.select(*_GROUP_KEYS, *_THRESHOLD_COLUMNS, "windows").distinct()
    candidates = join_null_safe(profiles.drop("hashes"), excerpts, ["profile"])
    candidates = candidates.select(
        *KEY, *_GROUP_KEYS, *_THRESHOLD_COLUMNS, inline("windows")
    )
    return _Matches(
        materialize(
            _verify_matches(join_null_safe(candidates, hits, [*KEY, "hash"])), "matches"
        ),
        members.select(*_GROUP_KEYS, "shape", "item_words", "shift"),
        items.select("shape", "item_id", "own_words"),
    )


def _find_window_hits(
    texts: DataFrame, windows: DataFrame, window: int, max_broadcast: int
) -> DataFrame:
    """Find benchmark windows in the texts, returning each hit's `words` and token `bounds`."""
    aggregates = count("*"), collect_set("size"), bool_or("is_verbatim")
    n_windows, sizes, has_verbatim = windows.agg(*aggregates).first()
    sizes = sorted(sizes or [window])
    tokenizations = [TYPED, TITLED, VERBATIM] if has_verbatim else [TYPED, TITLED]
    tokenized = explode_tokenizations(with_template(texts), tokenizations)

    start = col("start")
    size = col("size")
    heads = col("heads")
    with_sizes = tokenized.withColumn(
        "size", explode(lit(sizes)) if sizes[1:] else lit(sizes[0])
    )
    with_starts = with_sizes.withColumn(
        "start", explode(window_starts(heads, size + 1))
    )
    lookup_hash = substring_hash = window_hash(start, size, window)
    if has_verbatim:
        both_hashes = array(
            substring_hash, window_hash(start, size, window, is_whole_text=True)
        )
        lookup_hash = explode(
            when(F.size(heads) == size + 1, both_hashes).otherwise(
                array(substring_hash)
            )
        )
    doc_windows = with_starts.withColumn("hash", lookup_hash).select(
        *KEY,
        "reading",
        start,
        "hash",
        F.slice(heads, start + 1, size + 1).alias("bounds"),
        F.slice(
            "all_words", heads[start] + 1, heads[start + size] - heads[start]
        ).alias("words"),
    )
    join_strategy = "broadcast" if n_windows <= max_broadcast else "shuffle_hash"
    return doc_windows.join(
        windows.select("hash").distinct().hint(join_strategy), "hash"
    )


def _build_excerpts(
    profiles: DataFrame, windows: DataFrame, min_words: int
) -> DataFrame:
    """Collect the `windows` shared by each profile and shape, if they cover enough words to match.

    Word positions are relative to the excerpt's first word, which is word `shift` of the shape.
    """
    hashes = profiles.select("profile", explode("hashes").alias("hash")).distinct()
    anchors = join_null_safe(hashes, windows.filter("is_anchor"), ["hash"])
    # Lists of numbers are common on both sides, so only join them for shapes with an anchor hit.
    anchored = anchors.select("profile", "shape").distinct()
    extensions = join_null_safe(anchored, windows.filter(~col("is_anchor")), ["shape"])
    shared_windows = anchors.unionByName(
        extensions.join(hashes, ["profile", "hash"], "left_semi")
    )

    first_word = col("first_word")
    window = struct("item_start", first_word, "hash", "is_anchor", "marks")

    def rebase_offsets(entry: Column) -> Column:
        rebased = entry.withField(
            "item_start", entry["item_start"] - col("windows")[0]["item_start"]
        )
        return rebased.withField("first_word", entry["first_word"] - col("shift"))

    return (
        shared_windows.withColumn(
            "positions", sequence(first_word, first_word + F.size("marks") - 1)
        )
        .groupBy("profile", *_TEMPLATE_COLUMNS)
        .agg(
            sort_array(collect_list(window)).alias("windows"),
            F.min(first_word).alias("shift"),
            F.size(_collect_union("positions")).alias("covered"),
        )
        .withColumn("min_matched", least("item_words", lit(min_words)))
        .withColumn("min_literals", least("item_literals", lit(_MIN_LITERAL_WORDS)))
        .filter(col("covered") >= col("min_matched"))
        .withColumn("windows", transform("windows", rebase_offsets))
        .withColumn(
            "excerpt", xxhash64(*_THRESHOLD_COLUMNS, col("windows").cast("string"))
        )
        .select(
            *_GROUP_KEYS, *_THRESHOLD_COLUMNS, "windows", "shape", "item_words", "shift"
        )
    )


def _verify_matches(pairs: DataFrame) -> DataFrame:
    """Align the windows shared by a document and an excerpt, and apply the match thresholds.

    `found` holds the document's word at each matched position, and `digests` a hash per alignment.
    """
    bounds, token = col("bounds"), col("token")
    token_words = F.slice(
        "words", bounds[token] - bounds[0] + 1, bounds[token + 1] - bounds[token]
    )
    token_words = split(lower(array_join(token_words, " ")), " ")
    position = (col("first_word") + col("offset")).alias("position")
    slot = (col("first_word") + col("slot")).alias("slot")
    word = try_element_at(token_words, col("pick")).alias("word")
    binding = struct(slot, "is_name", token_words.alias("run"))
    alignments = (
        pairs.select("*", inline("marks"))
        .groupBy(
            *KEY,
            *_GROUP_KEYS,
            *_THRESHOLD_COLUMNS,
            "reading",
            col("start") - col("item_start"),
        )
        .agg(
            bool_or("is_anchor").alias("is_anchored"),
            collect_set(struct(position, word)).alias("found"),
            collect_set(bounds[token]).alias("quoted"),
            collect_set(when(F.abs("pick") > 1, position)).alias("folded"),
            collect_set(when(col("is_literal"), position)).alias("literals"),
            collect_set(when(slot.isNotNull(), binding)).alias("bindings"),
        )
        .filter(col("is_anchored") & _is_consistent(col("bindings")))
    )
    # Any name in the document counts as matching every word of a multi-word name in the item.
    n_quoted = F.size(_collect_union("quoted")) + F.size(_collect_union("folded"))
    return (
        alignments.groupBy(*KEY, *_GROUP_KEYS, *_THRESHOLD_COLUMNS)
        .agg(
            _collect_union("found").alias("found"),
            collect_set(xxhash64(sort_array("found")["word"])).alias("digests"),
            n_quoted.alias("quoted"),
            F.size(_collect_union("literals")).alias("literals"),
        )
        .withColumn("matched_words", F.size(array_distinct("found.position")))
        .filter(least("matched_words", "quoted") >= col("min_matched"))
        .filter(col("literals") >= col("min_literals"))
        .select(*KEY, *_GROUP_KEYS, "matched_words", "found", "digests")
    )


def _is_consistent(bindings: Column) -> Column:
    """Check slot bindings for conflicts. Names in one slot need a common word ("Li Wei", "Li")."""

    def are_compatible(left: Column, right: Column) -> Column:
        no_name_collision = ~(
            left["is_name"] & right["is_name"] & (left["run"] == right["run"])
        )
        values_overlap = arrays_overlap(left["run"], right["run"])
        return when(left["slot"] == right["slot"], values_overlap).otherwise(
            no_name_collision
        )

    return forall(
        bindings,
        lambda left: forall(bindings, lambda right: are_compatible(left, right)),
    )


def _summarize_leaks(matches: _Matches) -> DataFrame:
    """Sum each document's item count from per-group totals and select its `longest` match."""
    item = struct("item_id", "own_words")
    shapes = matches.items.groupBy("shape").agg(
        count("*").alias("n"), F.min(item).alias("item")
    )
    groups = (
        join_null_safe(matches.members, shapes, ["shape"])
        .groupBy(_GROUP_KEYS)
        .agg(
            F.sum("n").alias("n_items"), F.min(struct("item.*", "shift")).alias("first")
        )
    )
    template_matches = join_null_safe(
        matches.verified, groups.select("*", "first.*"), _GROUP_KEYS
    ).select(
        *KEY,
        "matched_words",
        "item_id",
        "n_items",
        _count_changed_slots(),
        lit(1).alias("preference"),
    )

    digest_keys = xxhash64("own_words").alias("digest"), F.size("own_words").alias(
        "matched_words"
    )
    item_digests = matches.items.groupBy(*digest_keys).agg(
        F.min("item_id").alias("item_id")
    )
    doc_digests = matches.verified.select(
        *KEY, "matched_words", explode("digests").alias("digest")
    )
    exact_matches = join_null_safe(
        doc_digests, item_digests, ["digest", "matched_words"]
    ).select(*KEY, "matched_words", "item_id", lit(0), lit(0), lit(0))

    match_columns = "item_id", "matched_words", "changed_slots"
    longest = F.min(struct(-col("matched_words"), "preference", *match_columns)).alias(
        "longest"
    )
    return (
        template_matches.union(exact_matches)
        .groupBy(KEY)
        .agg(F.sum("n_items").alias("n_items"), longest)
    )


def _count_changed_slots() -> Column:
    def is_unchanged(match: Column) -> Column:
        return match["word"] == col("own_words")[col("shift") + match["position"]]

    return (col("matched_words") - F.size(F.filter("found", is_unchanged))).alias(
        "changed_slots"
    )


def _collect_union(array_column: str) -> Column:
    return array_distinct(flatten(collect_set(sort_array(array_column))))
