"""Builders for small test inputs. All symbols, prices and payloads are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.datasets import DATASETS

BASE_TIME = datetime(2024, 2, 29)
NAN = float("nan")
INF = float("inf")


def timestamp_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the UTC timestamp at the given offset from `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def epoch_ms(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_payload(symbol: str, price: float, event_time: datetime) -> str:
    """Serialize a tick in the producer format. JSON has no NaN or infinity, so those are encoded as strings."""
    json_price = price if -INF < price < INF else json.dumps(price)
    return json.dumps(
        {"symbol": symbol, "price": json_price, "eventTime": epoch_ms(event_time)},
        separators=(",", ":"),
    )


def make_message(
    offset: int,
    value: str | bytes | None,
    arrival_time: datetime = BASE_TIME,
    partition: int = 0,
    key: bytes | None = None,
) -> tuple:
    return (
        offset,
        partition,
        "ticks",
        key,
        value.encode() if isinstance(value, str) else value,
        arrival_time,
        1,
    )


def make_tick_message(
    offset: int, symbol: str, price: float, event_time: datetime, partition: int = 0
) -> tuple:
    """Build a tick message whose broker timestamp equals its event time."""
    return make_message(
        offset,
        make_payload(symbol, price, event_time),
        event_time,
        partition,
        symbol.encode(),
    )


def make_response(
    response_id: int,
    body: str | None,
    status: int | None = 200,
    received: datetime = BASE_TIME,
) -> tuple:
    return response_id, "client", "A", status, body, received


def make_quote_body(symbol: str, price: str) -> str:
    return json.dumps({"symbol": symbol, "price": price}, separators=(",", ":"))


def make_tick(symbol: str, price: float, event_time: datetime) -> tuple:
    return epoch_ms(event_time), event_time, symbol, float(price)


def make_candle(symbol: str, start: datetime, *prices: float, count: int = 1) -> tuple:
    """Build a one-minute candle from open, high, low and close prices, or from a single price used for all four."""
    return (
        start,
        start + timedelta(minutes=1),
        symbol,
        *map(float, prices * (4 // len(prices))),
        count,
    )


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_input_files(input_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append a Parquet file to each named table under ``input_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        final_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Write to a hidden file and rename it: running streams ignore hidden files, so they never read a partial one.
        temp_path = table_dir / f".{final_path.name}"
        pq.write_table(make_arrow_table(DATASETS[name].spec.schema, rows), temp_path)
        temp_path.rename(final_path)
    return str(input_dir)


def delete_latest_commits(root_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in root_dir.rglob("commits"):
        latest_batch_id = max(
            (entry.name for entry in commits_dir.iterdir() if entry.name.isdigit()),
            key=int,
        )
        (commits_dir / latest_batch_id).unlink()
        (commits_dir / f".{latest_batch_id}.crc").unlink(missing_ok=True)
