"""Cluster meetings into topics using k-means on their term frequencies."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    lit,
)

from tallyhouse.functions.text import words
from tallyhouse.operators.frames import with_column_evaluated_once
from tallyhouse.operators.ranking import collect_in_rank_order, top_n_per_group
from tallyhouse.scratch import materialize_and_count
from tallyhouse.transcripts.meetings import latest_transcripts
from tallyhouse.transcripts.stop_words import is_content_word

# Words are hashed into this many features, so model size is independent of vocabulary size.
NUM_FEATURES = 4096


def cluster_topics(
    listings: DataFrame, num_topics: int = 8, num_terms: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each non-empty recording a `topic` and that topic's most distinctive `top_terms`."""
    tokens = words(concat_ws(" ", "transcript.text"))
    meetings = with_column_evaluated_once(latest_transcripts(listings), "words", tokens)
    meetings = meetings.filter(array_size("words") > 0).select("recording_id", "words")
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_FEATURES
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    meetings = normalizer.transform(hashing_tf.transform(meetings)).drop("counts")
    meetings, meeting_count = materialize_and_count(meetings, "meeting-words")

    if meeting_count:
        # Only the row solver handles having fewer distinct meetings than topics.
        model = KMeans(
            k=num_topics, seed=seed, solver="row", predictionCol="topic"
        ).fit(meetings)
        meetings = model.transform(meetings)
    else:
        meetings = meetings.withColumn("topic", lit(0))
    # There is one row of terms per topic, so broadcasting them is safe.
    return meetings.join(
        broadcast(_extract_top_terms(meetings, num_terms)), "topic"
    ).select(
        "recording_id",
        array_size("words").cast("bigint").alias("word_count"),
        "topic",
        "top_terms",
    )


def _extract_top_terms(meetings: DataFrame, limit: int) -> DataFrame:
    """Return each topic's top terms, favoring words that are frequent in and specific to it."""
    count = col("count")
    topic_share = count / F.sum(count).over(Window.partitionBy("word"))
    term_weights = (
        meetings.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
        .withColumn("weight", count * topic_share)
    )
    order_by = [is_content_word(col("word")).desc(), desc("weight"), "word"]
    return (
        top_n_per_group(term_weights, ["topic"], order_by, limit)
        .groupBy("topic")
        .agg(collect_in_rank_order("word").alias("top_terms"))
    )
