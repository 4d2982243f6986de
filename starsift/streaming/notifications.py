"""An inbox that receives object keys as notifications and fetches the objects from a store.

Producers append the keys to a journal after writing the objects. The service consumes the journal
by offset, so an idle poll costs one check per producer, and a batch reads only the notified objects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from starsift.functions.json_objects import is_object
from starsift.sources.change_log import ChangeLog
from starsift.sources.journal import BULK_WRITER, Batch, Journal
from starsift.sources.review_stores import ReviewStore
from starsift.sources.tables import SCHEMAS
from starsift.workspace import materialize

# A key is about 1% of the size of its review.
MAX_BATCH_KEY_BYTES = 2 * 2**30


def notification_feed(spark: SparkSession, folder: str) -> Journal:
    """Return the journal that records each ``object_key`` at least once per write."""
    return Journal(spark, folder, "object_key string")


def notify(keys: DataFrame, feed_folder: str, producer: str = BULK_WRITER) -> None:
    """Notify a feed's consumers that the objects with these keys have been written.

    Concurrent producers must use distinct names.
    """
    feed = notification_feed(keys.sparkSession, feed_folder)
    feed.append(keys.toDF("object_key"), feed.next_batch(producer))


@dataclass(frozen=True)
class NotifiedInbox:
    """Resolves each batch of notifications to the currently stored objects.

    Fetched objects are persisted in ``journal_folder`` so that a retried batch sees the same
    bodies. ``receipts`` records whether the last object fetched for each key was a review.
    """

    feed: Journal
    store: ReviewStore
    journal_folder: str
    receipts: ChangeLog
    max_batch_bytes: int = MAX_BATCH_KEY_BYTES

    def stream(self) -> DataFrame:
        """Return the notification stream."""
        return self.feed.stream(self.max_batch_bytes)

    def fetch(self, notifications: DataFrame, batch: Batch) -> DataFrame:
        """Fetch one upload per distinct key. Missing objects have a null upload ID and body."""
        journal = Journal(
            self.feed.spark, self.journal_folder, SCHEMAS["review_uploads"]
        )
        keys = materialize(notifications.select("object_key").distinct(), "keys")
        # Add missing keys with a union, since an outer join would shuffle the bodies.
        fetched = materialize(self.store.fetch(keys), "objects")
        missing_keys = keys.join(
            fetched.select("object_key"), "object_key", "left_anti"
        )
        journal.append(
            fetched.unionByName(missing_keys, allowMissingColumns=True), batch
        )

        uploads = journal.read_batch(batch)
        receipts = uploads.where(col("object_key").isNotNull()).select(
            "object_key", "upload_id", current_timestamp(), is_object("body")
        )
        self.receipts.write(receipts.toDF(*self.receipts.columns), batch)
        return uploads
