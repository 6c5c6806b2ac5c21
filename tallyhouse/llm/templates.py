"""Normalize a text to a template: its words, with placeholders for numbers, units and names.

Capitalisation indicates a name only in ordinary prose, so each text has several tokenizations:

- `TYPED` is the template, with consecutive names such as "Mary Jane" merged into one token.
- `CASELESS` treats names as ordinary words.
- `TITLED` does the same, but only in Title Case passages, and matches nothing elsewhere.
- `VERBATIM` uses no placeholders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.operators.frames import with_column_evaluated_once

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"
TYPED, CASELESS, TITLED, VERBATIM = range(4)

# A run of letters, a number with its separators, or a percent, degree or currency sign.
_WORD_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,6}|[%°\p{Sc}]"
_CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time and currency, plus a few others.
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros
    % percent ° degree degrees mph watt watts volt volts
""".split()

# English words that are capitalised because they start a sentence, not because they are names.
SENTENCE_STARTERS = """
    a an the this that these those each every all some there it he she they we you his her their
    what which who whose when where why how if then so and but or after before at by for from in of
    on to with is are was were do does did can will find give calculate compute solve suppose let
""".split()

# In Title Case, words up to this length and the prepositions below may stay lowercase.
_MINOR_WORD_LETTERS = 4
_LONG_PREPOSITIONS = """
    about above across after against along among around before behind below between during through
    toward towards under until within without
""".split()


def extract_words(text: Column) -> Column:
    """Split a text into words, ignoring punctuation and whitespace."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def to_template(words: Column) -> Column:
    """Replace numbers, units and names with placeholders, and lowercase all other words."""

    def normalize_word(word: Column, lowered: Column) -> Column:
        is_name = (
            (word != lowered)
            & ~lowered.isin(SENTENCE_STARTERS)
            & word.rlike(_CAPITALISED_PATTERN)
        )
        return (
            when(((word < ":") & (word >= "0")) | lowered.isin(NUMBER_WORDS), NUMBER)
            .when(lowered.isin(UNIT_WORDS), UNIT)
            .when(is_name, NAME)
            .otherwise(lowered)
        )

    return zip_with(words, transform(words, lambda word: lower(word)), normalize_word)


def is_placeholder(token: Column) -> Column:
    """Return whether a template token is a placeholder rather than a literal word."""
    return token.isin(NUMBER, UNIT, NAME)


def with_template(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with `all_words` and their `template`."""
    words_df = texts.withColumn("all_words", extract_words(col("text"))).drop("text")
    return with_column_evaluated_once(
        words_df, "template", to_template(col("all_words"))
    )


def explode_tokenizations(
    templates: DataFrame, tokenizations: Sequence[int]
) -> DataFrame:
    """Emit one row per tokenization (`reading`), with one entry in `tokens` per word.

    `heads` holds the word index at which each token starts, followed by the word count.
    """
    words = col("all_words")
    template = col("template")

    def to_caseless_token(word: Column, token: Column) -> Column:
        return when(token == NAME, lower(word)).otherwise(token)

    def to_titled_token(word: Column, token: Column) -> Column:
        is_long_lowercase = (token == word) & (length(word) > _MINOR_WORD_LETTERS)
        masked = when(is_long_lowercase & ~word.isin(_LONG_PREPOSITIONS), "")
        return masked.otherwise(to_caseless_token(word, token))

    def is_name(index: Column) -> Column:
        return get(template, index).eqNullSafe(NAME)

    word_indices = sequence(lit(0), F.size(words))
    columns_by_tokenization = {
        TYPED: (
            template,
            F.filter(word_indices, lambda i: ~(is_name(i) & is_name(i - 1))),
        ),
        CASELESS: (zip_with(words, template, to_caseless_token), word_indices),
        TITLED: (zip_with(words, template, to_titled_token), word_indices),
        VERBATIM: (transform(words, lambda word: lower(word)), word_indices),
    }
    selected = [
        struct(
            lit(tokenization).alias("reading"),
            tokens.alias("tokens"),
            token_starts.alias("heads"),
        )
        for tokenization, (tokens, token_starts) in columns_by_tokenization.items()
        if tokenization in tokenizations
    ]
    return templates.select("*", inline(array(*selected)))


def window_hash(
    start: Column, size: Column, max_size: int, is_whole_text: bool = False
) -> Column:
    """Hash a window of `size` tokens. `VERBATIM` windows never match other tokenizations."""
    tokens = col("tokens")
    token_starts = col("heads")
    window_tokens = (
        when(size > i, tokens[token_starts[start + i]]) for i in range(max_size)
    )
    return xxhash64(col("reading") == VERBATIM, lit(is_whole_text), *window_tokens)
