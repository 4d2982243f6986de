"""Word lists used for moderation, and helpers to normalize them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, lower, split

from starsift.functions.text import trim_white_space


@dataclass(frozen=True)
class WordLists:
    """Moderation word lists as DataFrames. Each is read only by the steps that need it."""

    stopwords: DataFrame
    """Stopwords, matched exactly: ``(word)``."""
    nouns: DataFrame
    """Known nouns: ``(lemma)``."""
    noun_exceptions: DataFrame
    """Irregular noun forms: ``(form, lemmas)``."""
    profanity: DataFrame
    """Lowercase profane words and phrases: ``(word)``."""
    valences: DataFrame
    """Sentiment lexicon: ``(entry_no, word, valence)``."""
    modifiers: DataFrame
    """Sentiment modifiers: ``(word, kind)``."""


def clean_words(lines: DataFrame, line: Column | str, *columns: str) -> DataFrame:
    """Return trimmed, non-blank lines as ``word``, along with ``columns``."""
    return lines.select(*columns, trim_white_space(line).alias("word")).where(
        col("word") != ""
    )


def lowercase_words(words: DataFrame) -> DataFrame:
    """Convert the ``word`` column to lowercase."""
    return words.withColumn("word", lower("word"))


def version_words(versions: DataFrame) -> DataFrame:
    """Return ``(version_id, word)`` for the non-blank lines of each uploaded ``file_text``."""
    lines = versions.select(
        "version_id", explode(split("file_text", "\n")).alias("line")
    )
    return clean_words(lines, "line", "version_id")


def get_latest_stopwords(defaults: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest uploaded stopword list, or ``defaults`` if none has been uploaded."""
    latest = versions.orderBy(desc("uploaded_at"), desc("version_id")).limit(1)
    return defaults if versions.isEmpty() else version_words(latest).select("word")
