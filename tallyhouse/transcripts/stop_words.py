"""Stop word lists and filters for meeting transcripts."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct

from tallyhouse.functions.text import words

LANGUAGES = ("english", "russian")

# Spoken interjections and hedges, which stop word lists for written text omit.
FILLER_WORDS = "yes yeah okay ok um uh hmm maybe really".split()
# The most common Ukrainian function words; Spark has no built-in list for Ukrainian.
UKRAINIAN_STOP_WORDS = """
    і й та але або що це цей ця ці як який яка яке які так ні ми ви він вона вони у з із до для про
    щодо чи хто де коли чому скільки є буде було був була були ще вже також
""".split()


def is_content_word(word: Column) -> Column:
    """Return true if a lower-case word is neither a stop word nor a filler word."""
    default_stop_words = [
        word
        for language in LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    return ~word.isin(*default_stop_words, *FILLER_WORDS, *UKRAINIAN_STOP_WORDS)


def extract_content_words(text: Column) -> Column:
    """Return the distinct words of a text, excluding stop words and filler words."""
    return F.filter(array_distinct(words(text)), is_content_word)
