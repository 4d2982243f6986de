"""Moderation with a stopword list that can be updated while the service runs.

Stopword lists and uploads are written by different jobs, which synchronize at a barrier. A service
commits its upload watermark and then checks for pending lists; a publisher writes a pending marker
and then reads the watermark. Whichever runs second sees the other's write: either the batch waits
until the list is committed, or the list takes effect only after all uploads in that batch.
"""

from __future__ import annotations

import time
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from starsift.filesystem import exists, join_path, make_empty_file
from starsift.operators.as_of import with_version_as_of
from starsift.operators.moderation import TOKEN_COLUMNS, Moderator, tokenize_reviews
from starsift.operators.tokens import TokenRewriter
from starsift.operators.wordlists import WordLists, version_words
from starsift.sources.change_log import ChangeLog
from starsift.sources.journal import Batch
from starsift.sources.tables import SCHEMAS
from starsift.workspace import materialize

# Upload timestamps further in the future than this are invalid and do not delay later lists.
MAX_CLOCK_SKEW_SECONDS = 300
WAIT_TIMEOUT_SECONDS = 600

_POLL_SECONDS = 0.2


def _latest_upload_time(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("uploaded_at").alias("uploaded_at"))


class StopwordVersions:
    """A folder of versioned stopword lists, for one publisher at a time and multiple services."""

    def __init__(
        self, spark: SparkSession, folder: str, patience: int = WAIT_TIMEOUT_SECONDS
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._patience = patience
        self._lists = ChangeLog(
            spark, join_path(folder, "lists"), SCHEMAS["stopword_versions"]
        )
        self._settled = ChangeLog(
            spark,
            join_path(folder, "settled"),
            "uploaded_at timestamp",
            _latest_upload_time,
        )

    def read(self) -> DataFrame:
        """Return the committed lists as ``(version_id, uploaded_at, file_text)``."""
        return self._lists.read()

    def publish(self, versions: DataFrame) -> None:
        """Atomically publish lists, each effective from its ``uploaded_at``.

        A null timestamp means as soon as possible, and a null ``version_id`` is derived from the
        timestamp. Timestamps at or before the upload watermark are rejected.
        """
        versions = materialize(versions, "stopword-versions")
        batch = self._lists.next_batch()
        accepted = versions.limit(0)
        make_empty_file(self._spark, self._announcement(batch))
        try:
            accepted = self._dated(versions)
        finally:
            self._lists.append(accepted, batch)

    def settle(self, uploads: DataFrame, batch: Batch) -> None:
        """Advance the watermark and wait for pending lists, so the batch's lists cannot change."""
        is_within_skew = (
            unix_seconds("uploaded_at") <= time.time() + MAX_CLOCK_SKEW_SECONDS
        )
        self._settled.append(_latest_upload_time(uploads.where(is_within_skew)), batch)
        deadline = time.monotonic() + self._patience
        while exists(self._spark, self._announcement(self._lists.next_batch())):
            if time.monotonic() > deadline:
                raise TimeoutError(
                    f"a list announced in {self._folder} never came; publish again"
                )
            time.sleep(_POLL_SECONDS)

    def _announcement(self, batch: Batch) -> str:
        return join_path(self._folder, "announced", str(batch.number))

    def _dated(self, versions: DataFrame) -> DataFrame:
        micros = unix_micros("uploaded_at")
        watermark = lit(self._settled.read().select(micros).first()[0]).cast("bigint")
        if late := versions.where(micros <= watermark).select("version_id").first():
            raise ValueError(
                f"list {late.version_id} is dated before uploads that are processed"
            )
        earliest = greatest(lit(time.time_ns() // 1_000), watermark + 1)
        timestamped = versions.withColumn(
            "uploaded_at", timestamp_micros(coalesce(micros, earliest))
        )
        return timestamped.withColumn("version_id", coalesce("version_id", micros))


def _prefix_with_version(word: Column) -> Column:
    """Prefix a word with its row's ``version_id`` so that all lists can share one lexicon."""
    return concat(coalesce(col("version_id").cast("string"), lit("")), lit(" "), word)


class RefreshingModerator(Moderator):
    """Moderates each upload with the stopword list in effect at its upload time.

    ``versions`` is reloaded for every batch. Before its first entry, ``lists.stopwords`` applies.
    Call ``versions.settle`` on each batch before preprocessing it.
    """

    def __init__(self, lists: WordLists, versions: StopwordVersions) -> None:
        super().__init__(lists)
        self._versions = versions

    @cached_property
    def _lemmatizer(self) -> TokenRewriter:
        return TokenRewriter(lemmas=self._lemmas)

    def preprocess(self, reviews: DataFrame) -> DataFrame:
        """Add the ``TOKEN_COLUMNS`` and the ``version_id`` of the stopword list applied."""
        published = self._versions.read()
        versioned = with_version_as_of(reviews, published, key="upload_id")
        used_versions = published.join(
            versioned.select("version_id").distinct(), "version_id", "left_semi"
        )
        words = version_words(used_versions).unionByName(
            self._lists.stopwords, allowMissingColumns=True
        )
        stopword_remover = TokenRewriter(
            stopwords=words.select(_prefix_with_version(col("word")).alias("word"))
        )
        filtered = stopword_remover.apply(
            tokenize_reviews(versioned), *TOKEN_COLUMNS, key=_prefix_with_version
        )
        return self._lemmatizer.apply(filtered, *TOKEN_COLUMNS)

    def flag_profanity(self, reviews: DataFrame) -> DataFrame:
        """Add profanity flags to raw uploads, using the list in effect at each upload time."""
        return self.flag_processed(self.preprocess(reviews)).drop(*TOKEN_COLUMNS)
