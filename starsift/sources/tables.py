"""A folder of Parquet tables, each named ``<table>.parquet``, read with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsift.filesystem import join_path
from starsift.operators.layout import spread
from starsift.operators.wordlists import WordLists, clean_words, lowercase_words

SCHEMAS = {
    "reviews": (
        "review_no bigint, reviewer_id string, asin string, reviewer_name string,"
        " helpful array<bigint>, review_text string, overall double, summary string,"
        " unix_review_time bigint, review_time string, category string"
    ),
    "review_lines": "line_id bigint, file_name string, raw_line string",
    "review_uploads": "upload_id bigint, object_key string, uploaded_at timestamp, body string",
    "lookup_requests": "request_id bigint, store_name string, lookup_key string",
    "documents": "doc_id bigint, text string, lang string",
    "stopword_lines": "entry string",
    "stopword_versions": "version_id bigint, uploaded_at timestamp, file_text string",
    "noun_index": "lemma string",
    "noun_exceptions": "form string, lemmas array<string>",
    "sentiment_lexicon": "entry_no bigint, word string, valence double",
    "sentiment_modifiers": "word string, kind string",
    "profanity_words": "entry string",
}


@dataclass(frozen=True)
class Tables:
    """Reader for the ``SCHEMAS`` tables stored under ``folder``."""

    spark: SparkSession
    folder: str

    def scan(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            join_path(self.folder, f"{name}.parquet")
        )

    def texts(self, name: str) -> DataFrame:
        """Read a table for text processing, repartitioning it across all cores if it is small."""
        return spread(self.scan(name))

    def stopwords(self) -> DataFrame:
        """Read and clean the installed stopwords."""
        return clean_words(self.scan("stopword_lines"), "entry")

    def word_lists(self) -> WordLists:
        """Read all word lists, cleaning the stopword and profanity entries."""
        return WordLists(
            stopwords=self.stopwords(),
            nouns=self.scan("noun_index"),
            noun_exceptions=self.scan("noun_exceptions"),
            profanity=lowercase_words(
                clean_words(self.scan("profanity_words"), "entry")
            ),
            valences=self.scan("sentiment_lexicon"),
            modifiers=self.scan("sentiment_modifiers"),
        )
