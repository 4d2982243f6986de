"""The moderation service.

::

    inbox --+--> preprocessing --> profanity check --> strikes ==> reviewer table
            +--> sentiment
            +--> rejects

The first query is stateless and processes each batch of uploads. The second consumes the strike
journal by offset and counts strikes per reviewer in Spark's state store, so a batch never lists
or reads earlier batches.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from starsift.operators.moderation import Moderator
from starsift.operators.strikes import build_reviewer_table
from starsift.operators.uploads import PROFANITY, STAGES, parse_uploads, upload_rejects
from starsift.operators.wordlists import WordLists
from starsift.sources.inbox import Inbox
from starsift.sources.journal import Batch
from starsift.sources.result_stores import ResultStores
from starsift.streaming.service import Service, Step
from starsift.streaming.stages import BatchModerator
from starsift.streaming.stopword_refresh import RefreshingModerator, StopwordVersions


def track_reviewer_status(strikes: DataFrame) -> DataFrame:
    """Track each reviewer's strike count and status from a stream of ``(reviewer_id, review_id)``.

    There is no watermark, because strikes never expire and count no matter how late they arrive.
    """
    return build_reviewer_table(strikes.dropDuplicates(["reviewer_id", "review_id"]))


def moderation_service(
    inbox: Inbox,
    lists: WordLists,
    stores: ResultStores,
    checkpoint_folder: str,
    stages: Collection[str] = STAGES,
    stopword_versions: StopwordVersions | None = None,
) -> Service:
    """Build the service that runs the given moderation ``stages`` and updates ``stores``.

    Existing results in the stores are preserved, and existing strikes still count.
    Each list in ``stopword_versions`` applies to uploads made after it was published.
    """
    if stopword_versions is None:
        moderator = Moderator(lists)
    else:
        moderator = RefreshingModerator(lists, stopword_versions)
    run_stages = BatchModerator(moderator, stores, stages)

    def moderate_batch(uploads: DataFrame, batch: Batch) -> None:
        if stopword_versions is not None:
            stopword_versions.settle(uploads, batch)
        run_stages(uploads, batch)

    def stream_status() -> DataFrame:
        return track_reviewer_status(stores.strikes.stream())

    steps = (
        [Step("reviewers", stream_status, stores.reviewers.write)]
        if PROFANITY in stages
        else []
    )
    return Service(inbox, moderate_batch, checkpoint_folder, *steps)


def validation_service(
    inbox: Inbox, stores: ResultStores, checkpoint_folder: str
) -> Service:
    """Build a service that writes only the rejects table, so it needs no word lists."""

    def record_rejects(uploads: DataFrame, batch: Batch) -> None:
        rejects = upload_rejects(parse_uploads(uploads, "reviewer_id"))
        stores.rejects.write(rejects.distinct(), batch)

    return Service(inbox, record_rejects, checkpoint_folder)
