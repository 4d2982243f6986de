"""Track the upload that triggered each reviewer's ban, handling late and out-of-order data."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starsift.filesystem import join_path
from starsift.operators.moderation import Moderator
from starsift.operators.ranking import top_k_per_group
from starsift.operators.strikes import MAX_STRIKES, strikes_until_ban, upload_strikes
from starsift.operators.uploads import MODERATED_FIELDS, good_uploads
from starsift.operators.wordlists import WordLists
from starsift.sources.change_log import ChangeLog
from starsift.sources.inbox import Inbox
from starsift.sources.journal import Batch, Journal
from starsift.streaming.service import Service, Step

# Timestamps are epoch microseconds here to avoid time zone conversion in Python.
_STRIKE_SCHEMA = (
    "reviewer_id string, struck_at bigint, upload_id bigint, review_id string"
)
_STATE_SCHEMA = (
    "struck_at array<bigint>, upload_id array<bigint>, review_id array<string>"
)


def ban_table(spark: SparkSession, output_folder: str) -> ChangeLog:
    """Return the table of earliest bans per ``reviewer_id``. Updates only move a ban earlier."""

    def get_earliest_bans(changes: DataFrame) -> DataFrame:
        order_by = ["banned_at", "upload_id"]
        return top_k_per_group(changes, ["reviewer_id"], order_by, 1, "place").drop(
            "place"
        )

    schema = (
        "reviewer_id string, upload_id bigint, review_id string, banned_at timestamp"
    )
    return ChangeLog(spark, join_path(output_folder, "bans"), schema, get_earliest_bans)


def track_bans(strikes: DataFrame, max_strikes: int = MAX_STRIKES) -> DataFrame:
    """Emit the strike that triggers a reviewer's ban when it is first found or changes.

    The state holds each reviewer's earliest strikes, up to the one that triggers the ban. A later
    strike matters only if an earlier upload of its review arrives, which has its own timestamp.
    """

    def update_ban_state(
        key: tuple[str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        fields = ["struck_at", "upload_id", "review_id"]
        previous = list(zip(*state.get)) if state.exists else []
        new = [
            row
            for pdf in pdf_iter
            for row in zip(*(pdf[name].tolist() for name in fields))
        ]
        earliest_by_review = {}
        for strike in sorted(previous + new):
            earliest_by_review.setdefault(strike[-1], strike)
        updated = list(earliest_by_review.values())[: max_strikes + 1]
        state.update(tuple(list(column) for column in zip(*updated)))
        if updated[max_strikes:] != previous[max_strikes:]:
            yield pd.DataFrame(
                [key + updated[max_strikes]], columns=["reviewer_id", *fields]
            )

    bans = strikes.groupBy("reviewer_id").applyInPandasWithState(
        update_ban_state,
        _STRIKE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return bans.withColumn("banned_at", timestamp_micros("struck_at")).drop("struck_at")


def ban_event_service(
    spark: SparkSession,
    inbox: Inbox,
    lists: WordLists,
    output_folder: str,
    checkpoint_folder: str,
) -> Service:
    """Build the service that maintains the :func:`ban_table` under ``output_folder``."""
    moderator = Moderator(lists)
    journal = Journal(
        spark, join_path(output_folder, "earliest_strikes"), _STRIKE_SCHEMA
    )

    def emit_strikes(uploads: DataFrame, batch: Batch) -> None:
        flagged = moderator.flag_profanity(good_uploads(uploads, *MODERATED_FIELDS))
        # Cap the rows per reviewer that each batch sends to the stateful step.
        earliest = strikes_until_ban(upload_strikes(flagged))
        struck_at = unix_micros("uploaded_at").alias("struck_at")
        journal.append(
            earliest.select("reviewer_id", struck_at, "upload_id", "review_id"), batch
        )

    table = ban_table(spark, output_folder)
    ban_step = Step("bans", lambda: track_bans(journal.stream()), table.write)
    return Service(inbox, emit_strikes, checkpoint_folder, ban_step)
