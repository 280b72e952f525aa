"""Append-only Parquet archives, written by Spark's streaming file sink with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.operators.quotes import failed_responses
from tickloom.operators.ticks import clean_records, raw_records, reject_records
from tickloom.sources import parquet
from tickloom.sources.files import HadoopDirectory


@dataclass(frozen=True)
class Archive:
    """A directory that stores a stream transformed by ``records``, with its checkpoint in a sibling directory."""

    path: str
    schema: StructType
    records: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()

    @classmethod
    def raw(cls, path: str) -> "Archive":
        """Return an archive of all payloads as text, valid or not."""
        return cls(path, schemas.RAW_ARCHIVE, raw_records)

    @classmethod
    def clean(cls, path: str) -> "Archive":
        """Return an archive of all valid ticks, including late ones, partitioned by UTC date."""
        return cls(path, schemas.CLEAN_ARCHIVE, clean_records, ("event_date",))

    @classmethod
    def rejects(cls, path: str) -> "Archive":
        """Return an archive of invalid payloads, each with its reject reason."""
        return cls(path, schemas.REJECT_ARCHIVE, reject_records)

    @classmethod
    def failed_quotes(cls, path: str) -> "Archive":
        """Return an archive of responses that contain no valid quote, each with its reject reason."""
        return cls(path, schemas.FAILED_QUOTES, failed_responses)

    @property
    def checkpoint(self) -> str:
        return f"{self.path.rstrip('/')}_checkpoint"

    def exists(self, spark: SparkSession) -> bool:
        return HadoopDirectory(spark, self.path).exists()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the committed rows. Orphan files from failed batches aren't in the sink's log and are ignored."""
        return parquet.read(spark, self.schema, self.path)
