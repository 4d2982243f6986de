"""Run a chain of streaming queries, either continuously or until the backlog is processed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.filesystem import join_path
from starsift.sources.inbox import FetchingInbox, Inbox, PolledInbox
from starsift.sources.journal import Batch, Journal
from starsift.workspace import scratch_scope

BatchHandler = Callable[[DataFrame, Batch], object]

# Spark stores this ID in the checkpoint: it survives restarts, and a new checkpoint gets a new ID.
_QUERY_ID = "sql.streaming.queryId"
_SHORT_INTERVAL = "100 milliseconds"


@dataclass(frozen=True)
class Step:
    """One streaming query. ``handle`` receives each batch's new or changed rows and its ID.

    After a failure Spark retries the batch with the same rows and ID, so ``handle`` must be
    idempotent.
    """

    name: str
    open_stream: Callable[[], DataFrame]
    handle: BatchHandler

    @cached_property
    def rows(self) -> DataFrame:
        """The stream, opened lazily on first start while upstream steps are already running."""
        return self.open_stream()

    def run_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Process one micro-batch and clean up its intermediate tables."""
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)
        if query_id is None:
            raise RuntimeError(
                "a service needs PySpark's pinned threads; unset PYSPARK_PIN_THREAD"
            )
        with scratch_scope(batch_df.sparkSession):
            self.handle(batch_df, Batch(f"stream-{query_id}", batch_no))


def _wait_until_idle(query: StreamingQuery) -> None:
    # Wait twice: the first call can return on a source poll that began before the last arrival.
    query.processAllAvailable()
    query.processAllAvailable()


class Service:
    """A step that passes ``inbox`` uploads to ``handler``, plus the ``downstream_steps`` it feeds.

    Checkpoints are stored in ``checkpoint_folder``. Using a new folder reprocesses the inbox.
    """

    def __init__(
        self,
        inbox: Inbox,
        handler: BatchHandler,
        checkpoint_folder: str,
        *downstream_steps: Step,
    ) -> None:
        def fetch_and_handle(notifications: DataFrame, batch: Batch) -> None:
            handler(inbox.fetch(notifications, batch), batch)

        needs_fetch = isinstance(inbox, FetchingInbox)
        ingest_step = Step(
            "uploads", inbox.stream, fetch_and_handle if needs_fetch else handler
        )
        self._follows_journal = needs_fetch or isinstance(inbox, Journal)
        self._steps = [ingest_step, *downstream_steps]
        self._polled = inbox if isinstance(inbox, PolledInbox) else None
        self._progress_folder = checkpoint_folder

    def start(self, interval: str = "10 seconds") -> list[StreamingQuery]:
        """Start all steps in the background, plus a query that polls the inbox if needed."""
        steps = list(self._steps)
        if self._polled:
            rate_source = steps[0].rows.sparkSession.readStream.format("rate")
            steps.append(
                Step("polling", rate_source.load, lambda _df, _batch: self._poll())
            )
        with ExitStack() as stack:
            queries = [
                self._start(step, stack, processingTime=interval) for step in steps
            ]
            stack.pop_all()
        return queries

    @contextmanager
    def running(self) -> Iterator[Callable[[], None]]:
        """Run the steps within a context, yielding a function that blocks until they are idle."""
        queries = self.start(_SHORT_INTERVAL)

        def wait_until_idle() -> None:
            self._poll()
            for query in queries[: len(self._steps)]:
                _wait_until_idle(query)

        try:
            yield wait_until_idle
        finally:
            for query in queries:
                query.stop()

    def catch_up(self) -> None:
        """Process all available data and stop. The next run resumes from the checkpoint.

        A file inbox is read as of the start of the run; a journal is read until it is drained.
        """
        self._poll()
        interval_trigger = {"processingTime": _SHORT_INTERVAL}
        ingest_trigger = (
            interval_trigger if self._follows_journal else {"availableNow": True}
        )
        with ExitStack() as stack:
            ingest_query = self._start(self._steps[0], stack, **ingest_trigger)
            downstream = [
                self._start(step, stack, **interval_trigger) for step in self._steps[1:]
            ]
            if self._follows_journal:
                _wait_until_idle(ingest_query)
            else:
                ingest_query.awaitTermination()
            for query in downstream:
                _wait_until_idle(query)

    def _poll(self) -> None:
        if self._polled:
            self._polled.poll()

    def _start(
        self, step: Step, stack: ExitStack, **trigger: str | bool
    ) -> StreamingQuery:
        query = (
            step.rows.writeStream.outputMode("update")
            .option("checkpointLocation", join_path(self._progress_folder, step.name))
            .foreachBatch(step.run_batch)
            .trigger(**trigger)
            .start()
        )
        stack.callback(query.stop)
        return query
