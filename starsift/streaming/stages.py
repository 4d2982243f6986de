"""Moderate a batch of uploads and store the results. Shared by streaming and batch jobs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from starsift.concurrency import run_concurrently
from starsift.operators.moderation import Moderator
from starsift.operators.strikes import review_strikes
from starsift.operators.uploads import (
    MODERATED_FIELDS,
    PREPROCESSING,
    PROFANITY,
    SENTIMENT,
    STAGES,
    parse_uploads,
    upload_rejects,
)
from starsift.sources.journal import Batch
from starsift.sources.result_stores import ResultStores
from starsift.workspace import materialize


def nest_processed(preprocessed: DataFrame) -> DataFrame:
    """Add the columns required by the processed store's schema to preprocessed uploads."""
    if "version_id" not in preprocessed.columns:
        preprocessed = preprocessed.withColumn("version_id", lit(None).cast("bigint"))
    tokens = struct("summary_tokens", col("text_tokens").alias("reviewText_tokens"))
    return preprocessed.withColumns(
        {"original_review": col("body"), "processed": tokens}
    )


def unnest_processed(df: DataFrame) -> DataFrame:
    """Flatten the ``processed`` struct into ``summary_tokens`` and ``text_tokens`` columns."""
    tokens = col("processed")
    return df.withColumns(
        {
            "summary_tokens": tokens["summary_tokens"],
            "text_tokens": tokens["reviewText_tokens"],
        }
    )


@dataclass(frozen=True)
class BatchModerator:
    """Runs ``stages`` on a batch of uploads and records the rejected ones.

    Sentiment scoring uses the raw text. The profanity check uses the preprocessed text, which is
    computed but not stored if preprocessing is disabled. A rejected upload never fails its batch.
    """

    moderator: Moderator
    stores: ResultStores
    stages: Collection[str] = STAGES

    def __post_init__(self) -> None:
        if not self.stages or not set(self.stages) <= set(STAGES):
            raise ValueError(f"stages must be some of {STAGES}, not {self.stages}")

    def __call__(self, uploads: DataFrame, batch: Batch | None = None) -> None:
        parsed = parse_uploads(uploads, *MODERATED_FIELDS)
        if PREPROCESSING not in self.stages:
            parsed = parsed.withColumn("body", when(col("body").isNotNull(), ""))
        reviews = parsed.persist().where("is_good")
        branches = [partial(self._record_rejects, parsed, batch)]
        if SENTIMENT in self.stages:
            branches.append(partial(self._score, reviews, batch))
        if PREPROCESSING in self.stages:
            branches.append(partial(self._preprocess, reviews, batch))
        elif PROFANITY in self.stages:
            branches.append(partial(self._flag, reviews, batch))
        try:
            run_concurrently(uploads.sparkSession, branches)
        finally:
            parsed.unpersist()

    def _record_rejects(self, parsed: DataFrame, batch: Batch | None) -> None:
        active_stages = (
            {*self.stages, PREPROCESSING} if PROFANITY in self.stages else self.stages
        )
        self.stores.rejects.write(
            upload_rejects(parsed, active_stages).distinct(), batch
        )

    def _score(self, reviews: DataFrame, batch: Batch | None) -> None:
        self.stores.sentiment.write(self.moderator.score_sentiment(reviews), batch)

    def _flag(self, reviews: DataFrame, batch: Batch | None) -> None:
        flagged = self.moderator.flag_profanity(reviews).select(
            self.stores.flags.columns
        )
        self._record_flags(materialize(flagged, "flagged"), batch)

    def _preprocess(self, reviews: DataFrame, batch: Batch | None) -> None:
        store = self.stores.processed
        processed = self.moderator.preprocess(reviews)
        if PROFANITY not in self.stages:
            store.write(nest_processed(processed), batch)
            return
        # Any version can incur a strike, even though the tables keep only the latest per key.
        flagged = nest_processed(self.moderator.flag_processed(processed))
        versions = materialize(
            flagged.select(*store.columns, "is_profane"), "processed"
        )
        writes = [
            partial(write, versions, batch)
            for write in (store.write, self._record_flags)
        ]
        run_concurrently(reviews.sparkSession, writes)

    def _record_flags(self, flagged: DataFrame, batch: Batch | None) -> None:
        # Write strikes first so that a review with complete results is never missing its strike.
        strikes = review_strikes(flagged).select(self.stores.strikes.columns)
        self.stores.strikes.append(strikes.distinct(), batch)
        self.stores.flags.write(flagged, batch)
