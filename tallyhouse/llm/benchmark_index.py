"""Index a benchmark by sliding windows over its item templates.

Items share a *shape* if they differ only in their values and repeat names and units at the same
positions. Windows are keyed by shape, so each template is indexed once however many items use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    explode,
    flatten,
    least,
    lit,
    lower,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.bindings import bind
from tallyhouse.llm.frames import window_starts
from tallyhouse.llm.templates import (
    CASELESS,
    NAME,
    SENTENCE_STARTERS,
    TYPED,
    UNIT,
    VERBATIM,
    explode_tokenizations,
    is_placeholder,
    window_hash,
    with_template,
)
from tallyhouse.operators.frames import with_column_evaluated_once

# A window that is almost all placeholders matches any list of numbers or names. With fewer literal
# words than this it is not an *anchor*: it can only extend a match started by another window.
_MIN_ANCHOR_LITERALS = 2
# Minimum token and literal counts for an item shorter than a window to be treated as a template.
_MIN_SHORT_TOKENS, _MIN_SHORT_LITERALS = 5, 3
# Minimum word and content (non-function) word counts for an item to be distinctive.
_MIN_DISTINCTIVE_WORDS, _MIN_CONTENT_WORDS = 3, 2


def build_item_templates(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the smallest `item_id`, `shape` and `own_words` of each distinct text that has words.

    `slots` maps each name and unit to the position of its first occurrence, and `runs` maps each
    word to the start position and width of its token.
    """
    texts = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    typed = explode_tokenizations(
        with_template(texts).filter(F.size("template") > 0), [TYPED]
    )
    typed = with_column_evaluated_once(
        typed, "own_words", transform("all_words", lambda word: lower(word))
    )
    heads = col("heads")
    template = col("template")

    def repeat_token_span(token: Column) -> Column:
        width = heads[token + 1] - heads[token]
        return array_repeat(
            struct(heads[token].alias("head"), width.alias("width")), width
        )

    def hash_slot_value(span: Column) -> Column:
        value_hash = xxhash64(F.slice("own_words", span["head"] + 1, span["width"]))
        return when(template[span["head"]].isin(NAME, UNIT), value_hash)

    typed = with_column_evaluated_once(
        typed, "runs", flatten(transform(window_starts(heads, 2), repeat_token_span))
    )
    slots = bind(
        transform("runs", hash_slot_value),
        lambda values: transform(values, lambda value: array_position(values, value)),
    )
    n_literals = _count_literals(template)
    n_tokens = F.size(heads) - 1
    is_template = when(n_tokens < window, _is_short_template(n_tokens, n_literals))
    is_template = is_template.otherwise(n_literals >= _MIN_ANCHOR_LITERALS)
    slot_pattern = transform("slots", lambda slot: zeroifnull(slot))
    shape = xxhash64(template, slot_pattern, when(~is_template, col("own_words")))
    item_columns = ["item_id", "all_words", "template", "own_words", "runs", "slots"]
    return typed.withColumn("slots", slots).select(
        *item_columns, shape.alias("shape"), n_literals.alias("item_literals")
    )


def build_template_windows(items: DataFrame, window: int) -> DataFrame:
    """Return the distinct windows of each shape, in every tokenization that a copy can match.

    Each window has a `hash`, a `size` and `item_start` in tokens, a `first_word`, and `marks`.
    """
    start = col("item_start")
    size = col("size")
    tokenization = col("reading")
    tokenized = explode_tokenizations(items, [TYPED, CASELESS, VERBATIM])
    tokenized = tokenized.withColumn("size", least(F.size("heads") - 1, lit(window)))
    windows = tokenized.withColumn(
        "item_start", explode(window_starts(col("heads"), size + 1))
    )

    first = col("heads")[start]
    end = col("heads")[start + size]
    n_literals = _count_literals(F.slice("tokens", first + 1, end - first))
    typed = F.slice("template", first + 1, end - first)
    is_weak = (
        _count_literals(typed) + F.size(F.filter(typed, lambda t: t == NAME))
        < _MIN_ANCHOR_LITERALS
    )
    is_short = size < window
    is_verbatim = tokenization == VERBATIM
    substring_hash, whole_text_hash = (
        window_hash(start, size, window, is_whole) for is_whole in (False, True)
    )
    lookup_hash = (
        when(
            is_verbatim & is_short,
            when(_is_distinctive(), substring_hash).otherwise(whole_text_hash),
        )
        .when(is_verbatim, when(is_weak, substring_hash))
        .when(~is_short | _is_short_template(size, n_literals), substring_hash)
    )
    return (
        windows.select(
            "shape",
            F.size("template").alias("item_words"),
            "item_literals",
            lookup_hash.alias("hash"),
            size,
            start,
            first.alias("first_word"),
            is_verbatim.alias("is_verbatim"),
            (n_literals >= least(size, lit(_MIN_ANCHOR_LITERALS))).alias("is_anchor"),
            transform(
                sequence(first, end - 1), lambda i: _word_locator(i, first)
            ).alias("marks"),
        )
        .dropna(subset="hash")
        .distinct()
    )


def _word_locator(word_index: Column, first_word: Column) -> Column:
    """Build a struct that locates one of the item's words in a matching window.

    `token` is the token index in the window and `pick` the word's position in that token. For an
    item's first token it counts from the end, as a preceding capitalised word would merge into it.
    """
    span = col("runs")[word_index]
    is_typed = col("reading") == TYPED
    head = when(is_typed, span["head"]).otherwise(word_index)
    width = span["width"]
    heads = F.slice("heads", col("item_start") + 1, col("size"))
    position_in_token = when(is_typed & (head == 0), word_index - width).otherwise(
        word_index - head + 1
    )
    return struct(
        (word_index - first_word).alias("offset"),
        (array_position(heads, head) - 1).cast("int").alias("token"),
        position_in_token.alias("pick"),
        when(is_typed | (width == 1), col("slots")[word_index] - first_word).alias(
            "slot"
        ),
        (col("template")[word_index] == NAME).alias("is_name"),
        (~is_placeholder(col("tokens")[word_index])).alias("is_literal"),
    )


def _count_literals(tokens: Column) -> Column:
    return F.size(F.filter(tokens, lambda token: ~is_placeholder(token)))


def _is_short_template(n_tokens: Column, n_literals: Column) -> Column:
    return (n_tokens >= _MIN_SHORT_TOKENS) & n_literals.between(
        _MIN_SHORT_LITERALS, n_tokens - 1
    )


def _is_distinctive() -> Column:
    content_words = F.filter("own_words", lambda word: ~word.isin(SENTENCE_STARTERS))
    return (F.size("own_words") >= _MIN_DISTINCTIVE_WORDS) & (
        F.size(content_words) >= _MIN_CONTENT_WORDS
    )
