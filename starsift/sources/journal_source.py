"""A streaming data source that reads the numbered batches of a journal.

Spark's file source lists the whole folder on every trigger and tracks every file. This source's
offset is one batch number per writer, so a trigger only checks for each writer's next batch.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.filesystem import SUCCESS_MARKER, join_path, resolve_folder_uri

CHANGES = "changes"
MAX_BATCHES_PER_TRIGGER = 1_000

# Batch numbers are encoded as nested folders, so finding the latest needs only small listings.
_DIGIT_GROUPS = (slice(0, 4), slice(4, 6), slice(6, 8), slice(8, 9))
_DIGITS = 9
_TASK_BYTES = 32 * 2**20
_FILE_COST_BYTES = 2**18
_ROWS_AT_ONCE = 2_048

Offsets = dict[str, int]


def batch_name(writer: str, number: int, kind: str = CHANGES) -> str:
    """Return the path of a writer's batch relative to the journal root."""
    digits = f"{number:0{_DIGITS}d}"
    return join_path(writer, *(digits[group] for group in _DIGIT_GROUPS), kind)


def is_writer(name: str) -> bool:
    """Return whether a journal subfolder belongs to a writer."""
    return name[:1].isalnum()


def iter_batch_numbers_desc(
    list_subfolders: Callable[[str], Sequence[str]], folder: str, digits: str = ""
) -> Iterator[int]:
    """Yield the numbers of all batches started in a writer's ``folder``, in descending order."""
    if len(digits) == _DIGITS:
        yield int(digits)
        return
    for name in sorted(list_subfolders(folder), reverse=True):
        yield from iter_batch_numbers_desc(
            list_subfolders, join_path(folder, name), digits + name
        )


class JournalReader(DataSourceStreamReader):
    """Reads committed batches in order, roughly ``max_bytes`` per trigger."""

    def __init__(
        self, file_system: fs.FileSystem, prefix: str, schema: pa.Schema, max_bytes: int
    ) -> None:
        self._file_system = file_system
        self._prefix = prefix
        self._schema, self._max_bytes = schema, max_bytes
        self._position: Offsets = {}
        self._checked: set[str] = set()

    def initialOffset(self) -> Offsets:
        """Return an empty offset, meaning that no batches have been consumed."""
        return {}

    def latestOffset(self) -> Offsets:
        """Advance the offset over new batches, visiting writers round-robin to avoid starvation."""
        queue = deque(filter(is_writer, self._subfolders("")))
        n_batches = 0
        n_bytes = 0
        while (
            queue and n_batches < MAX_BATCHES_PER_TRIGGER and n_bytes < self._max_bytes
        ):
            writer = queue.popleft()
            number = self._position.get(writer, 0)
            if self._is_finished(writer, number):
                self._position[writer], n_batches = number + 1, n_batches + 1
                n_bytes += sum(file.size for file in self._files(writer, number))
                queue.append(writer)
            elif writer not in self._checked:
                self._refuse_gap(writer, number)
                self._checked.add(writer)
        return dict(sorted(self._position.items()))

    def partitions(
        self, start: Mapping[str, int], end: Mapping[str, int]
    ) -> list[InputPartition]:
        """Distribute the files between two offsets across input partitions.

        After a restart, Spark first replans its last micro-batch, which restores the position.
        """
        for writer, number in end.items():
            self._position[writer] = max(number, self._position.get(writer, 0))
        files = [
            file
            for writer, stop in end.items()
            for number in range(start.get(writer, 0), stop)
            for file in self._files(writer, number)
        ]
        cost_bytes = sum(file.size + _FILE_COST_BYTES for file in files)
        n_tasks = min(len(files), math.ceil(cost_bytes / _TASK_BYTES))
        paths = [
            file.path for file in sorted(files, key=lambda file: (file.size, file.path))
        ]
        return [InputPartition(paths[task::n_tasks]) for task in range(n_tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield Arrow record batches from the files of one input partition."""
        for path in partition.value:
            with self._file_system.open_input_file(path) as handle:
                file = pq.ParquetFile(handle, coerce_int96_timestamp_unit="us")
                for record_batch in file.iter_batches(
                    _ROWS_AT_ONCE, columns=self._schema.names
                ):
                    yield record_batch.cast(self._schema)

    def _entries(self, name: str) -> list[fs.FileInfo]:
        return self._file_system.get_file_info(fs.FileSelector(self._prefix + name))

    def _subfolders(self, name: str) -> list[str]:
        return sorted(
            entry.base_name for entry in self._entries(name) if not entry.is_file
        )

    def _files(self, writer: str, number: int) -> list[fs.FileInfo]:
        entries = self._entries(batch_name(writer, number))
        return [entry for entry in entries if entry.extension == "parquet"]

    def _is_finished(self, writer: str, number: int) -> bool:
        marker = join_path(batch_name(writer, number), SUCCESS_MARKER)
        return self._file_system.get_file_info(self._prefix + marker).is_file

    def _refuse_gap(self, writer: str, number: int) -> None:
        latest_number = next(iter_batch_numbers_desc(self._subfolders, writer), number)
        if latest_number > number and not self._is_finished(writer, number):
            raise FileNotFoundError(
                f"{self._prefix}{writer} has lost its unread batch {number}"
            )


class JournalSource(DataSource):
    """The Spark data source for a journal, configured by the ``uri`` and ``max_bytes`` options."""

    def streamReader(self, schema: StructType) -> JournalReader:
        """Return a reader positioned at the start of the journal."""
        location = resolve_folder_uri(self.options["uri"])
        return JournalReader(
            *location, to_arrow_schema(schema), int(self.options["max_bytes"])
        )
