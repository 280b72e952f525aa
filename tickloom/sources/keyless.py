"""Externally created tick tables with four columns and no primary key, in a database or a Parquet directory.

The rows don't show whether a micro-batch has been committed, so each write also records the batch outside the
table. No column or key is added to the table itself, so existing readers are unaffected.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.schemas import (
    MESSAGE_POSITION,
    TICKS,
    WrongColumns,
    validate_columns,
    enforce_schema,
    concat_schemas,
    reporting_nulls,
)
from tickloom.sources import parquet
from tickloom.sources.commits import Batch
from tickloom.sources.database import Database, beside, listed
from tickloom.sources.files import HadoopDirectory
from tickloom.sources.tables import AppendOnlyTable


def open_keyless_table(
    spark: SparkSession, location: str, database: Database | None = None
) -> AppendOnlyTable:
    """Open the tick table at ``location``: a table name if ``database`` is given, otherwise a directory path."""
    return (
        KeylessDatabaseTable(spark, database, location)
        if database
        else KeylessFileTable(spark, location)
    )


class KeylessDatabaseTable:
    """A database table that inserts each batch and records its number in ``tickloom_batches`` in one transaction."""

    def __init__(self, spark: SparkSession, database: Database, name: str):
        database.check_reach(spark)
        self.spark = spark
        self.database = database
        self.name = name
        self._ledger = beside(name, "tickloom_batches")

    def create(self) -> None:
        """Validate the table, which must already exist, and create the batch tracking table if needed."""
        if not self.database.has_table(self.spark, self.name):
            raise WrongColumns(f"there is no table {self.name}")
        validate_columns(self.name, self._scan().schema, TICKS)
        if not self.database.has_table(self.spark, self._ledger):
            columns = '"stream" CHAR(64) NOT NULL, "batch" BIGINT NOT NULL, PRIMARY KEY ("stream", "batch")'
            self.database.execute(
                self.spark, f"CREATE TABLE {self._ledger} ({columns})"
            )

    def read(self) -> DataFrame:
        """Read all rows in parallel, with one time range per JDBC connection."""
        time_column = self._stored_names()[0]
        bounds_query = f'SELECT MIN("{time_column}") AS "oldest", MAX("{time_column}") AS "newest" FROM {self.name}'
        min_time, max_time = self.database.scan(self.spark, query=bounds_query).first()
        partition_options = dict(
            partitionColumn=time_column,
            lowerBound=min_time or 0,
            upperBound=max_time or 0,
        )
        return self._scan(
            numPartitions=self.database.connections, **partition_options
        ).select(TICKS.names)

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch of ticks idempotently.

        The topic partition and offset distinguish ticks repeated in the source from duplicates caused by task retries.
        """
        stream_id = sha256(f"{self.name} {batch.query_id}".encode()).hexdigest()
        commits_df = self.database.scan(self.spark, dbtable=self._ledger).filter(
            F.col("stream") == stream_id
        )
        if not commits_df.filter(F.col("batch") >= batch.number).isEmpty():
            return
        staging_schema = concat_schemas(MESSAGE_POSITION, TICKS)
        with self.database.staged(
            df, staging_schema, MESSAGE_POSITION.names, self.name
        ) as staging_table:
            self.database.execute(
                self.spark,
                f"INSERT INTO {self._ledger} VALUES ('{stream_id}', {batch.number})",
                f"""DELETE FROM {self._ledger} WHERE "stream" = '{stream_id}' AND "batch" < {batch.number}""",
                f"""INSERT INTO {self.name} ({listed(self._stored_names())}) SELECT {listed(TICKS.names)}
                    FROM (SELECT DISTINCT {listed(staging_schema.names)} FROM {staging_table}) AS arrived""",
            )

    def _scan(self, **options) -> DataFrame:
        return self.database.scan(self.spark, dbtable=self.name, **options)

    def _stored_names(self) -> list[str]:
        """Return the tick column names with the casing used by the database."""
        columns_by_lowercase = {name.lower(): name for name in self._scan().columns}
        return [columns_by_lowercase[name] for name in TICKS.names]


class KeylessFileTable:
    """A Parquet table that stages each batch in a hidden, numbered directory, then moves its files into the table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = HadoopDirectory(spark, path)

    def create(self) -> None:
        """Validate the table, which must already contain a Parquet file, and create the staging directory."""
        if not self._folder.last_name("*.parquet"):
            raise WrongColumns(f"there are no Parquet files directly in {self.path}")
        validate_columns(
            self.path,
            self.spark.read.parquet(self.path, mergeSchema=True).schema,
            TICKS,
        )
        self._folder.make("_batches")

    def read(self) -> DataFrame:
        return parquet.read(self.spark, TICKS, self.path)

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch idempotently. If its directory exists, skip the write and move only the remaining files."""
        batch_dir = f"_batches/{batch.query_id}-{batch.number}"
        if not self._folder.exists(batch_dir):
            temp_dir = self._folder.new_name("_batches/draft")
            with reporting_nulls():
                parquet.write(enforce_schema(df, TICKS), self._folder.uri(temp_dir))
            self._folder.rename(temp_dir, batch_dir)
        for name in self._folder.names(f"{batch_dir}/part-*"):
            self._folder.rename(f"{batch_dir}/{name}", name)
