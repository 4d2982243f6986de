"""Incremental stores that merge new data without reprocessing historical data.

Each store writes two logs under the same batch number: the aggregates, and a ledger of the inputs
merged into them. The ledger is written last and acts as the commit marker, so an interrupted batch
is invisible to readers and replaying a batch is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starsift.filesystem import join_path
from starsift.operators.joins import join_lookup
from starsift.operators.moderation import Moderator
from starsift.operators.parsing import good_reviews
from starsift.operators.strikes import (
    BANNED,
    review_strikes,
    build_reviewer_table,
    reviewer_status_expr,
)
from starsift.operators.term_counts import (
    TermCounts,
    as_documents,
    aggregate_term_counts,
)
from starsift.operators.uploads import MODERATED_FIELDS, good_uploads
from starsift.operators.wordlists import WordLists
from starsift.sources.change_log import Batch, ChangeLog, upsert_table, term_count_table
from starsift.workspace import materialize


class TermCountStore:
    """Corpus term counts, updated incrementally with whole dump files."""

    def __init__(self, spark: SparkSession, folder: str, stopwords: DataFrame) -> None:
        self._stopwords = stopwords
        self._tally = term_count_table(spark, join_path(folder, "tally"))
        self._ledger = ChangeLog(
            spark, join_path(folder, "merged_files"), "file_name string"
        )

    def start_with(self, reviews: DataFrame) -> None:
        """Initialize the store with the existing corpus's counts. No-op if already initialized."""
        batch = self._ledger.next_batch()
        if batch.number == 0:
            self._add(reviews, self.merged_files(), batch)

    def merge(self, lines: DataFrame) -> None:
        """Merge the reviews in ``lines``, skipping any ``file_name`` that is already merged."""
        input_files = lines.select("file_name").distinct()
        new_files = materialize(
            input_files.join(self.merged_files(), "file_name", "left_anti"), "files"
        )
        if not new_files.isEmpty():
            new_lines = join_lookup(
                lines, new_files, ["file_name"], ["line_id"], "left_semi"
            )
            reviews = good_reviews(new_lines, "category", "review_text")
            self._add(reviews, new_files, self._ledger.next_batch())

    def merged_files(self) -> DataFrame:
        """Return the ``file_name`` of every merged file."""
        return self._ledger.read()

    def counts(self) -> TermCounts:
        """Return the term counts across all committed batches."""
        committed_counts = self._tally.read(without=self._ledger.next_batch())
        return TermCounts.from_tally(materialize(committed_counts, "tally"))

    def _add(self, reviews: DataFrame, files: DataFrame, batch: Batch) -> None:
        self._tally.write(
            aggregate_term_counts(as_documents(reviews), self._stopwords), batch
        )
        self._ledger.write(files, batch)


class ReviewerStore:
    """Reviewer table built from a historical corpus and updated with strikes from new uploads."""

    def __init__(self, spark: SparkSession, folder: str, lists: WordLists) -> None:
        self._moderator = Moderator(lists)
        self._reviewers = upsert_table(
            spark,
            join_path(folder, "reviewers"),
            "reviewer_id string, earlier_count bigint, unpolite_count bigint, status string",
            keys=["reviewer_id"],
            version=["unpolite_count"],
        )
        self._ledger = ChangeLog(
            spark,
            join_path(folder, "merged_strikes"),
            "reviewer_id string, review_id string",
        )

    def start_with(self, reviews: DataFrame) -> None:
        """Initialize the reviewer table from the corpus. No-op if already initialized."""
        batch = self._ledger.next_batch()
        if batch.number == 0:
            reviewers = build_reviewer_table(
                review_strikes(self._moderator.flag_profanity(reviews))
            )
            baseline = reviewers.withColumn("earlier_count", col("unpolite_count"))
            self._reviewers.write(baseline, batch)
            self._ledger.write(self._ledger.read(), batch)

    def merge(self, uploads: DataFrame) -> None:
        """Count the new strikes in ``uploads`` and upsert the affected reviewers."""
        batch = self._ledger.next_batch()
        flagged = self._moderator.flag_profanity(
            good_uploads(uploads, *MODERATED_FIELDS)
        )
        join_keys = ["reviewer_id", "review_id"]
        strikes = review_strikes(flagged).select(*join_keys).distinct()
        new_strikes = materialize(
            strikes.join(self._ledger.read(), join_keys, "left_anti"), "strikes"
        )

        total = col("unpolite_count") + col("added")
        updated = (
            new_strikes.groupBy("reviewer_id")
            .agg(count("*").alias("added"))
            .join(self._reviewers.read(without=batch), "reviewer_id", "left")
            .fillna(0, ["earlier_count", "unpolite_count"])
            .withColumns(
                {"unpolite_count": total, "status": reviewer_status_expr(total)}
            )
        )
        self._reviewers.write(updated, batch)
        self._ledger.write(new_strikes, batch)

    def reviewers(self) -> DataFrame:
        """Return all reviewers, with ``is_newly_banned`` flagging bans since the initial load."""
        was_banned = reviewer_status_expr(col("earlier_count")) == BANNED
        table = self._reviewers.read(without=self._ledger.next_batch())
        return table.withColumn(
            "is_newly_banned", (col("status") == BANNED) & ~was_banned
        )
