"""Helpers for measuring peak Python memory usage in the current process or in Spark tasks."""

import tracemalloc
from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

from pyspark.sql.classic.dataframe import DataFrame

MB = 1 << 20


def measure_peak_memory(compute: Callable[[], object]) -> int:
    """Run ``compute`` and return its peak memory usage in bytes."""
    tracemalloc.start()
    try:
        compute()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_task_peak_memory(
    compute: Callable[[], object], output_dir: Path
) -> tuple[object, int]:
    """Return the result of ``compute`` and the highest peak memory usage, in bytes, of its ``mapInPandas`` tasks."""
    original_map_in_pandas = DataFrame.mapInPandas

    def traced_map_in_pandas(df: DataFrame, function: Callable, schema) -> DataFrame:
        def run_with_tracing(batches):
            tracemalloc.start()
            try:
                yield from function(batches)
                (output_dir / f"{uuid4().hex}.peak").write_text(
                    str(tracemalloc.get_traced_memory()[1])
                )
            finally:
                tracemalloc.stop()

        return original_map_in_pandas(df, run_with_tracing, schema)

    with patch.object(DataFrame, "mapInPandas", traced_map_in_pandas):
        result = compute()
    return result, max(int(file.read_text()) for file in output_dir.glob("*.peak"))
