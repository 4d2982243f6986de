"""Stage tables unchanged as input for jobs and services that read files and inboxes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from starsift.filesystem import join_path
from starsift.sources.dumps import write_dump
from starsift.sources.inbox import Feed, record_inbox
from starsift.sources.tables import Tables
from starsift.sources.wordlist_files import write_wordlist
from starsift.streaming.replay import split_into_replay_batches, replay
from starsift.streaming.service import Service
from starsift.workspace import scratch_folder


class JobRun:
    """A scratch folder for one run of a job on the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.tables = Tables(spark, data_dir)
        self._folder = scratch_folder(spark, "run")

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the run's scratch folder."""
        return join_path(self._folder, name)

    @cached_property
    def dump_path(self) -> str:
        """Write ``review_lines`` as dump files and return the folder path."""
        write_dump(self.tables.texts("review_lines"), self.path("dump"))
        return self.path("dump")

    @cached_property
    def stopword_path(self) -> str:
        """Write ``stopword_lines`` to a text file and return its path."""
        write_wordlist(
            self.tables.scan("stopword_lines").toDF("word"), self.path("stopwords.txt")
        )
        return self.path("stopwords.txt")

    @cached_property
    def inbox(self) -> Feed:
        """Return the run's inbox, which is initially empty."""
        return record_inbox(self.tables.spark, self.path("inbox"))

    def replay_uploads(self, service: Service) -> None:
        """Replay all of ``review_uploads`` through the inbox and the ``service`` that reads it."""
        replay(
            split_into_replay_batches(self.tables.scan("review_uploads")),
            self.inbox,
            service,
        )
