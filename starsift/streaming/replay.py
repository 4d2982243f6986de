"""Replay recorded uploads through a service to rebuild or test its results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.operators.layout import spread
from starsift.sources.inbox import Feed
from starsift.streaming.service import Service

NUM_REPLAY_BATCHES = 3


def split_into_replay_batches(
    uploads: DataFrame, waves: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a Parquet scan into ``waves`` consecutive batches by each row's index in its file."""
    row_index = col("_metadata.row_index")
    max_file_rows = (uploads.agg(F.max(row_index)).first()[0] or 0) + 1
    bounds = [max_file_rows * batch_no // waves for batch_no in range(waves + 1)]
    return [
        spread(
            uploads.where((row_index >= start) & (row_index < stop)).select(
                *uploads.columns
            )
        )
        for start, stop in zip(bounds, bounds[1:])
    ]


def replay(waves: Iterable[DataFrame], inbox: Feed, service: Service) -> None:
    """Append each batch to the inbox and process it, restarting the service between batches."""
    for uploads in waves:
        inbox.append(uploads)
        service.catch_up()
