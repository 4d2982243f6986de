"""Readers and writers for word lists in commonly published text formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, split, substring_index

from starsift.filesystem import join_path
from starsift.functions.text import trim_white_space
from starsift.operators.wordlists import WordLists, clean_words, lowercase_words
from starsift.sources.text_files import read_lines, read_small_file, write_small_file


def read_wordlist(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``word`` per line, trimming whitespace and dropping blanks and duplicates."""
    return clean_words(read_lines(spark, path), "line").distinct()


def write_wordlist(words: DataFrame, path: str) -> None:
    """Write one ``word`` per line in sorted order."""
    write_small_file(words.select(col("word").alias("line")), path)


def read_noun_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's first field as ``lemma``, skipping indented lines (e.g. licence headers)."""
    entries = read_lines(spark, path).where(~col("line").startswith(" "))
    return (
        clean_words(entries, substring_index("line", " ", 1)).toDF("lemma").distinct()
    )


def read_noun_exceptions(spark: SparkSession, path: str) -> DataFrame:
    """Parse lines such as ``leaves leaf leave`` into ``(form, lemmas)``."""
    fields = split("word", " +")
    return clean_words(read_lines(spark, path), "line").select(
        fields[0].alias("form"), F.slice(fields, 2, size(fields)).alias("lemmas")
    )


def _read_pairs(spark: SparkSession, path: str) -> DataFrame:
    fields = split("word", "\t")
    return clean_words(read_small_file(spark, path), "line", "line_no").select(
        "line_no",
        fields[0].alias("word"),
        trim_white_space(get(fields, 1)).alias("value"),
    )


def read_valences(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV of words and valences as ``(entry_no, word, valence)``, ignoring extra fields."""
    return _read_pairs(spark, path).select(
        col("line_no").alias("entry_no"),
        "word",
        col("value").cast("double").alias("valence"),
    )


def read_modifiers(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV of ``(word, kind)``, where kind is ``booster``, ``dampener`` or ``negation``."""
    return _read_pairs(spark, path).select("word", col("value").alias("kind"))


def read_word_lists(spark: SparkSession, folder: str) -> WordLists:
    """Read all six word list files from ``folder``."""
    return WordLists(
        stopwords=read_wordlist(spark, join_path(folder, "stopwords.txt")),
        nouns=read_noun_index(spark, join_path(folder, "nouns.txt")),
        noun_exceptions=read_noun_exceptions(
            spark, join_path(folder, "noun_exceptions.txt")
        ),
        profanity=lowercase_words(
            read_wordlist(spark, join_path(folder, "profanity.txt"))
        ),
        valences=read_valences(spark, join_path(folder, "valences.tsv")),
        modifiers=read_modifiers(spark, join_path(folder, "modifiers.tsv")),
    )
