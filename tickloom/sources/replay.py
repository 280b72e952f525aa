"""Batched replay of captured messages, to process a backlog in its original arrival order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from tickloom.sources import parquet
from tickloom.sources.files import HadoopDirectory
from tickloom.sources.topics import FolderTopic

# A batch may be written by only a few tasks. Small row groups still let many tasks parse it in parallel.
_ROW_GROUP_BYTES = 4 * 2**20


class MessageReplayer:
    """Publishes messages, unchanged, to the file-based ``topic`` in ascending order of ``batch_number``.

    The messages are partitioned into batches in a single pass, however many there are. An interrupted replay
    resumes where it left off.
    """

    def __init__(self, messages: DataFrame, batch_number: Column, path: str):
        self._numbered = messages.withColumn("delivery", batch_number.cast("long"))
        self._folder = HadoopDirectory(messages.sparkSession, path)
        self._folder.make("delivered")
        self.topic = FolderTopic(self._folder.uri("delivered"))

    def feed(self, process_available: Callable[[], None]) -> None:
        """Publish the pending batches, calling the consumer's ``process_available`` after each, and at least once."""
        resumed = self._folder.exists("pending")
        if not resumed:
            temp_dir = self._folder.new_name("sorting")
            parquet.write(
                self._numbered,
                self._folder.uri(temp_dir),
                ["delivery"],
                _ROW_GROUP_BYTES,
            )
            self._folder.rename(temp_dir, "pending")
        pending_batches = sorted(
            int(name.partition("=")[2])
            for name in self._folder.names("pending/delivery=*")
        )
        if resumed or not pending_batches:
            process_available()
        for batch_number in pending_batches:
            self._folder.rename(
                f"pending/delivery={batch_number}", f"delivered/{batch_number}"
            )
            process_available()
