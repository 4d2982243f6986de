"""Incremental term counts over the latest version of every uploaded review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lit, struct

from starsift.filesystem import join_path
from starsift.operators.strikes import UPLOAD_ORDER
from starsift.operators.term_counts import (
    TermCounts,
    as_documents,
    aggregate_term_counts,
)
from starsift.operators.tokens import TokenRewriter
from starsift.operators.uploads import good_uploads, latest_versions
from starsift.sources.change_log import term_count_table
from starsift.sources.inbox import Inbox
from starsift.sources.journal import Batch
from starsift.sources.result_stores import review_table
from starsift.streaming.service import Service
from starsift.workspace import materialize


def newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new or updated ``incoming`` reviews, with any ``existing`` version as ``replaced``."""
    version = struct(*UPLOAD_ORDER)
    replaced = struct(version.alias("version"), "category", "tokens").alias("replaced")
    joined = incoming.join(existing.select("review_id", replaced), "review_id", "left")
    return joined.where(col("replaced").isNull() | (version > col("replaced.version")))


def to_document_deltas(updates: DataFrame) -> DataFrame:
    """Convert :func:`newer_versions` to deltas: ``sign`` is 1 if added and -1 if replaced."""
    replaced = updates.where(col("replaced").isNotNull()).select("replaced.*")
    added, retracted = (
        documents.select("category", "tokens", lit(sign).alias("sign"))
        for documents, sign in ((updates, 1), (replaced, -1))
    )
    return added.unionByName(retracted)


class LiveTermCounts:
    """Persisted term counts for the latest version of each review.

    A newer version of a review retracts the older one's terms and category and adds its own. Stale
    versions, redeliveries and invalid uploads are ignored. The counted versions are stored in a
    bucketed table, from which each batch fetches only its own review IDs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        columns = "category string, tokens array<string>"
        self._counted = review_table(spark, join_path(folder, "versions"), columns)
        self.tally = term_count_table(spark, join_path(folder, "tally"))

    def counts(self) -> TermCounts:
        """Return the counts as of the last completed batch."""
        return TermCounts.from_tally(materialize(self.tally.read(), "tally"))

    def service(
        self, inbox: Inbox, stopwords: DataFrame, progress_folder: str
    ) -> Service:
        """Build a service that updates the counts with each batch of uploads."""
        stopword_remover = TokenRewriter(stopwords=stopwords)

        def update_counts(uploads: DataFrame, batch: Batch) -> None:
            documents = as_documents(good_uploads(uploads, "category", "review_text"))
            distinct = documents.withColumn("tokens", array_distinct("tokens"))
            versions = stopword_remover.apply(distinct, "tokens").select(
                self._counted.columns
            )
            incoming = materialize(latest_versions(versions), "versions")
            # Exclude this batch's own writes so that a retry does not treat them as counted.
            existing = self._counted.fetch(incoming.select("review_id"), without=batch)
            updates = materialize(newer_versions(incoming, existing), "newer-versions")
            self.tally.write(
                aggregate_term_counts(to_document_deltas(updates), weight="sign"), batch
            )
            self._counted.write(updates, batch)

        return Service(inbox, update_counts, progress_folder)
