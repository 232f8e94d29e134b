"""Word counts over document texts: tokens are maximal runs of ASCII letters and digits, lower-cased."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.relational import frequent_keys, word_count as count_words
from tidemark.session import configure, fresh_dir, read_table
from tidemark.sinks.topics import read_topic_files, write_topic


def load_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "documents").select("text")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all document texts."""
    return count_words(load_documents(spark, base_dir), "text")


_TOKENS_SQL = """
WITH t AS (SELECT lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS word FROM documents)
"""
WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS count FROM t GROUP BY word"


def frequent_words(spark: SparkSession, base_dir: str, min_count: int = 2) -> DataFrame:
    """Words occurring at least ``min_count`` times, most frequent first."""
    return frequent_keys(word_count(spark, base_dir), "word", "count", min_count)


FREQUENT_WORDS_SQL = _TOKENS_SQL + "SELECT word, count(*) AS count FROM t GROUP BY word HAVING count(*) >= 2 ORDER BY count DESC, word"


def word_count_messages(counts: DataFrame) -> DataFrame:
    """'word,count' messages keyed by the word."""
    return counts.select(F.col("word").alias("key"), F.concat_ws(",", "word", F.col("count").cast("string")).alias("value"))


def word_count_topic_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish word counts as 'word,count' messages keyed by word and return the messages written."""
    path = fresh_dir(spark, "topics")
    write_topic(word_count_messages(word_count(spark, base_dir)), "word-counts", path=path)
    return read_topic_files(spark, path, "word-counts")


WORD_COUNT_TOPIC_RELAY_SQL = _TOKENS_SQL + "SELECT word AS key, word || ',' || count(*) AS value FROM t GROUP BY word"
