"""Definitions and readers for the six input tables of the built-in jobs."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.functions.times import in_range, date_overlaps_range
from tickloom.schemas import TableSpec
from tickloom.sources import parquet
from tickloom.sources.files import HadoopDirectory
from tickloom.sources.tables import ParquetTable, Table

# Either a directory in which each table is a Parquet file or directory named <name>.parquet, or a mapping from
# table name to a path or a serving table. The mapping lets jobs read the output of the ingest job.
Inputs = str | Mapping[str, str | Table]


class UnsuitableInput(ValueError):
    """A required input table is missing, or was provided in a form that the job doesn't support."""


@dataclass(frozen=True)
class Dataset:
    """An input table. Its schema is declared and never inferred, and any extra columns are ignored."""

    name: str
    spec: TableSpec

    def locate(self, inputs: Inputs) -> str | Table:
        if not isinstance(inputs, Mapping):
            return f"{str(inputs).rstrip('/')}/{self.name}.parquet"
        if self.name not in inputs:
            raise UnsuitableInput(
                f"the job reads {self.name}, but the inputs are {sorted(inputs)}"
            )
        return inputs[self.name]

    def read(
        self,
        spark: SparkSession,
        inputs: Inputs,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read the dataset, optionally filtered to ``[start, end)``. Partitions outside the range are pruned."""
        source = self._opened(spark, inputs)
        df = (
            self._read_files(spark, source, start, end)
            if isinstance(source, str)
            else source.read(start, end)
        )
        return df.select(self.spec.schema.names)

    def path(self, spark: SparkSession, inputs: Inputs) -> str:
        """Return the path of the dataset's append-only files, for use as a streaming source."""
        source = self._opened(spark, inputs)
        if not isinstance(source, str):
            raise UnsuitableInput(
                f"the job follows {self.name} as a stream, which a serving table can't provide"
            )
        return source

    def stream(self, spark: SparkSession, inputs: Inputs) -> DataFrame:
        return parquet.stream(spark, self.spec.schema, self.path(spark, inputs))

    def stream_with_repeats(self, spark: SparkSession, inputs: Inputs) -> DataFrame:
        """Like `stream`, but also accept an append-only serving table, whose rows are re-emitted after compaction."""
        self.check_only_grows(spark, inputs)
        source = self._opened(spark, inputs)
        if isinstance(source, ParquetTable):
            return parquet.stream(spark, self.spec.schema, source.path)
        return self.stream(spark, inputs)

    def check_only_grows(self, spark: SparkSession, inputs: Inputs) -> None:
        """Reject a serving table that isn't append-only, because a file stream can't detect updates or deletes."""
        source = self._opened(spark, inputs)
        if isinstance(source, ParquetTable) and not source.only_grows():
            raise UnsuitableInput(
                f"the job follows {self.name} as a stream, but rows of that table get replaced"
            )

    def _opened(self, spark: SparkSession, inputs: Inputs) -> str | Table:
        """Resolve the input to a serving table or a plain Parquet path.

        A serving table's directory also contains superseded files, so it must never be read as plain Parquet.
        """
        source = self.locate(inputs)
        if (
            isinstance(source, str)
            and (table := ParquetTable(spark, source, self.spec)).exists()
        ):
            return table
        return source

    def _read_files(
        self,
        spark: SparkSession,
        path: str,
        start: datetime | None,
        end: datetime | None,
    ) -> DataFrame:
        partition_column = self.spec.period_column
        if (start or end) and HadoopDirectory(spark, path).last_name(
            f"{partition_column}=*"
        ):
            df = parquet.read(spark, self.spec.schema, path).filter(
                date_overlaps_range(partition_column, start, end)
            )
        else:
            df = parquet.read_recursive(spark, self.spec.schema, path)
        return df.filter(in_range(self.spec.time_column, start, end))


TICK_MESSAGES = Dataset("tick_messages", TableSpec(schemas.MESSAGES))
QUOTE_RESPONSES = Dataset("quote_responses", TableSpec(schemas.QUOTE_RESPONSES))
RAW_PAYLOADS = Dataset("raw_payloads", TableSpec(schemas.PAYLOADS))
STORED_TICKS = Dataset("stored_ticks", schemas.TICK_TABLE)
CANDLE_LOG = Dataset("candle_log", schemas.CANDLE_HISTORY)
PRODUCER_SETTINGS = Dataset("producer_settings", TableSpec(schemas.PRODUCER_SETTINGS))

DATASETS = {
    dataset.name: dataset
    for dataset in (
        TICK_MESSAGES,
        QUOTE_RESPONSES,
        RAW_PAYLOADS,
        STORED_TICKS,
        CANDLE_LOG,
        PRODUCER_SETTINGS,
    )
}


def register_views(spark: SparkSession, inputs: Inputs) -> None:
    """Register each available input table as a temporary view of the same name, for use in ``spark.sql``."""
    for name, dataset in DATASETS.items():
        exists = (
            name in inputs
            if isinstance(inputs, Mapping)
            else HadoopDirectory(spark, dataset.locate(inputs)).exists()
        )
        if exists:
            dataset.read(spark, inputs).createOrReplaceTempView(name)
