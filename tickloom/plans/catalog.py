"""Registry of built-in jobs by name. Every public function defined in the listed modules is registered as a job."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import (
    candle_tables,
    feed_health,
    ingestion,
    learning,
    live,
    market,
    producer,
    reports,
    tick_tables,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        ingestion,
        producer,
        tick_tables,
        candle_tables,
        reports,
        feed_health,
        live,
        market,
        learning,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
