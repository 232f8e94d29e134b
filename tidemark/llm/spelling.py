"""Groups of spelling variants by asymmetric q-chunks.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. The shorter word is cut into two disjoint chunks. One edit leaves one of them
whole, and the longer word then holds it as a gram, moved by one place at most. So
chunks are joined with the positional grams within reach of them, and the pairs that
meet are verified.

Tables of words grow with the corpus, and their compressed files look small enough to
be sent to every task by way of the driver. All joins of words are therefore merged.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import keep
from tidemark.session import read_table

RUN = r"[a-zÀ-ÿ]+"


def lower(text: str) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text", every: int = 97, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of at least ``shortest`` letters and ``least`` occurrences.

    One word in ``every`` loses a letter first: those whose checksum with the row's
    key is divisible by it. This gives a corpus known misspellings.
    """
    found = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"),
                        F.explode(F.regexp_extract_all(lower(text), F.lit(RUN), F.lit(0))).alias("run"))
    mark = F.crc32(F.concat("key", F.lit(":"), "run").cast("binary"))
    size = F.length("run")
    at = (F.col("mark") % size).cast("int")
    cut = F.concat(F.col("run").substr(F.lit(1), at), F.col("run").substr(at + 2, size))
    words = found.withColumn("mark", mark).select(F.when(F.col("mark") % every == 0, cut).otherwise(F.col("run")).alias("word"))
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def near_pairs(words: DataFrame) -> DataFrame:
    """Every two distinct words (``a``, ``b``) that are one edit apart, once. ``words`` holds distinct words of two letters or more."""
    size = F.length("word")

    def piece(own: Column, start: Column, length: Column) -> Column:
        return own.substr(start + 1, length)

    # The shorter word, of s letters, gives the chunks [0, s // 2) and [s // 2, s).
    half = F.floor(size / 2).cast("int")
    chunks = words.select(F.col("word").alias("a"), size.alias("size"), F.explode(F.array(
        F.struct(F.lit(0).alias("at"), piece(F.col("word"), F.lit(0), half).alias("chunk")),
        F.struct(half.alias("at"), piece(F.col("word"), half, size - half).alias("chunk")))).alias("part")).select("a", "size", "part.*")

    # The other word has s or s + 1 letters. Each gram of a chunk's length that lies where the chunk does, or one
    # place later, can meet it. Others cannot, so they are not made.
    def grams(shorter: Column) -> Column:
        middle = F.floor(shorter / 2).cast("int")
        spots = [(F.lit(0), F.lit(0), middle), (F.lit(0), F.lit(1), middle), (middle, F.lit(0), shorter - middle), (middle, F.lit(1), shorter - middle)]
        return F.array(*(F.struct(shorter.alias("size"), at.alias("at"), piece(F.col("word"), at + shift, length).alias("chunk"))
                         for at, shift, length in spots))

    other = words.select(F.col("word").alias("b"), F.explode(F.array_distinct(F.concat(grams(size), grams(size - 1)))).alias("gram")).select("b", "gram.*")
    once = (F.length("b") > F.col("size")) | (F.col("a") < F.col("b"))
    return (chunks.join(other.hint("merge"), ["size", "at", "chunk"]).where(once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "b").distinct())


def follow(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form``) with the last word of each chain of forms as ``root``.

    Every pass doubles the distance that a word looks ahead.
    """
    roots = keep(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        nearer = keep(roots.join(ahead.hint("merge"), "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "roots")
        if nearer.where("moved").isEmpty():
            return forms.join(nearer.drop("moved").hint("merge"), "word")
        roots = nearer.drop("moved")


def group_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """The usual form of each word of ``words`` (``word``, distinct and of two letters or more, and ``n``, its occurrences).

    Returns ``word``, ``form`` (the most frequent near word, of equal ones the first
    by code point, if it occurs at least ``times`` as often as the word; else null),
    ``root`` (the last word along the forms), ``n``, ``n_near`` (number of near
    words) and ``form_n``. An empty table gives an empty result.
    """
    words = keep(words.select("word", "n"), "words")
    pairs = keep(near_pairs(words.select("word")), "near")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (both.join(words.withColumnsRenamed({"word": "b", "n": "near"}).hint("merge"), "b").groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near")).alias("less"), "b")).alias("top")))
    usual = -F.col("top.less") >= times * F.col("n")
    forms = words.join(best.hint("merge"), "word", "left").select("word", F.when(usual, F.col("top.b")).alias("form"), "n",
                                                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("top.less")).alias("form_n"))
    return follow(keep(forms, "forms")).select("word", "form", "root", "n", "n_near", "form_n")


def document_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of all documents with their usual forms."""
    return group_variants(count_words(read_table(spark, base_dir, "documents")))
