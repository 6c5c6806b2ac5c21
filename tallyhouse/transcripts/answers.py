"""Build contexts and generate answers from the chunks retrieved for each question."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    flatten,
    format_string,
    length,
    lit,
    log1p,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from tallyhouse.functions.rules import first_match, lookup
from tallyhouse.functions.text import words
from tallyhouse.operators.ranking import collect_in_rank_order, top_n_per_group
from tallyhouse.transcripts.stop_words import extract_content_words

EXCERPT_SEPARATOR = "\n\n---\n\n"

# Language detection patterns in priority order; the default is English. Letters unique to the
# Ukrainian or Russian alphabet are checked first, then common words unique to either language.
LANGUAGE_PATTERNS = (
    ("uk", "[ґєії]"),
    ("ru", "[ёъыэ]"),
    (
        "ru",
        r"\b(и|или|с|что|кто|как|какая|какой|где|когда|почему|сколько|будет|нужно)\b",
    ),
    (
        "uk",
        r"\b(й|з|та|але|або|чи|що|щодо|це|цей|хто|як|яка|яке|який|де|коли|чому|ми|ви|вони)\b",
    ),
    ("uk", r"\b(буде|було|був|була|були|треба|ще|вже|також)\b"),
    ("ru", r"\p{IsCyrillic}"),
)
# Question words that refer to the conversation itself rather than to its subject.
QUESTION_STOP_WORDS = """
    say says said tell told mention mentioned discuss discussed talk talked
    сказал сказала сказали говорили обсуждали сказав обговорювали
""".split()
# Matches the timestamp and speaker prefix of a turn line.
_TURN_PREFIX_PATTERN = r"^\[[^\]]*\] (.*?): "

ANSWER_PREFIXES = {
    "en": "From the transcripts:",
    "ru": "Из расшифровок:",
    "uk": "Зі стенограм:",
}
NO_ANSWER_MESSAGES = {
    "en": "The transcripts don't answer this question.",
    "ru": "В расшифровках нет ответа на этот вопрос.",
    "uk": "У стенограмах немає відповіді на це запитання.",
}


def build_contexts(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Concatenate each question's hits in rank order, each prefixed with its meeting and date."""
    excerpt = format_string("[%s - %s]\n%s", "meeting", "date", "text")
    contexts = hits.groupBy("question_id").agg(
        count("*").cast("int").alias("hits"),
        array_join(collect_in_rank_order(excerpt), EXCERPT_SEPARATOR).alias("context"),
    )
    question_texts = questions.select("question_id", "question")
    return question_texts.join(contexts, "question_id", "left").fillna(0, "hits")


def generate_answers(
    questions: DataFrame, hits: DataFrame, model: Callable[[Column, Column], Column]
) -> DataFrame:
    """Generate each `answer` with `model`, a column function of (question, context)."""
    contexts = build_contexts(questions, hits)
    question = col("question")
    context = col("context")
    answered = contexts.filter(context.isNotNull()).withColumn(
        "answer", model(question, context)
    )
    fallback = lookup(_detect_language(question), NO_ANSWER_MESSAGES)
    return answered.unionByName(
        contexts.filter(context.isNull()).withColumn("answer", fallback)
    )


def generate_extractive_answers(
    questions: DataFrame, hits: DataFrame, max_quotes: int = 3
) -> DataFrame:
    """Answer without a model by quoting the retrieved turns that best cover the question's terms.

    Only spoken text is matched, and rare terms are weighted higher than common ones. Each quote
    cites its meeting and date, and the answer prefix is in the question's language. A turn must
    match at least two query terms, or one with more than half of the total weight. If no turn
    qualifies, the answer is a fallback message.
    """
    question_texts = questions.select("question_id", "question")
    turns = _with_coverage(question_texts, hits.withColumnRenamed("rank", "hit"))
    turns = turns.filter((col("shared") > 1) | (col("coverage") > 0.5))
    sort_order = [desc("coverage"), length("quote"), "hit", "line"]
    citation = format_string("%s (%s, %s)", "quote", "meeting", "date")
    citations = (
        top_n_per_group(turns, ["question_id"], sort_order, max_quotes)
        .groupBy("question_id")
        .agg(
            collect_in_rank_order(citation).alias("quotes"),
            collect_in_rank_order("recording_id").alias("sources"),
        )
    )
    language = col("language")
    is_answered = col("quotes").isNotNull()
    answer = when(
        is_answered, concat_ws("\n", lookup(language, ANSWER_PREFIXES), "quotes")
    )
    return (
        question_texts.withColumn("language", _detect_language(col("question")))
        .join(citations, "question_id", "left")
        .select(
            *question_texts.columns,
            language,
            is_answered.alias("answered"),
            answer.otherwise(lookup(language, NO_ANSWER_MESSAGES)).alias("answer"),
            coalesce("sources", array()).alias("recording_ids"),
        )
    )


def _with_coverage(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute each turn's matched query term count (`shared`) and weighted fraction (`coverage`).

    Terms are weighted by inverse document frequency over the turns retrieved for the question.
    The speaker names of those turns are excluded from the query terms.
    """
    question_window = Window.partitionBy("question_id")
    word = col("word")
    speaker = regexp_extract("quote", _TURN_PREFIX_PATTERN, 1)
    speaker_names = flatten(collect_set(words(speaker)).over(question_window))
    query_terms = array_except(
        extract_content_words(col("question")), lit(QUESTION_STOP_WORDS)
    )
    is_match = array_contains("spoken", word)
    term_window = Window.partitionBy("question_id", "word")
    idf = log1p(
        count("*").over(term_window) / (1 + count_if(is_match).over(term_window))
    )
    coverage = F.sum(when(is_match, col("weight"))) / F.sum("weight")
    return (
        hits.join(questions.withColumn("wanted", query_terms), "question_id")
        .select("*", posexplode(split("text", "\n")).alias("line", "quote"))
        .withColumn("spoken", words(regexp_replace("quote", _TURN_PREFIX_PATTERN, "")))
        .withColumn("wanted", array_except("wanted", speaker_names))
        .withColumn("word", explode("wanted"))
        .withColumn("weight", idf)
        .groupBy(
            "question_id", "hit", "line", "quote", "meeting", "date", "recording_id"
        )
        .agg(count_if(is_match).alias("shared"), F.round(coverage, 9).alias("coverage"))
    )


def _detect_language(question: Column) -> Column:
    cases = (
        (question.rlike(f"(?iuU){pattern}"), language)
        for language, pattern in LANGUAGE_PATTERNS
    )
    return first_match(cases, "en")
