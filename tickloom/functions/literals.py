"""Literals too large to build element by element. They are serialized as JSON and parsed once, at planning time."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_array_literal(numbers: Iterable[int]) -> Column:
    return F.from_json(F.lit(json.dumps(list(numbers))), "array<bigint>")


def number_map(numbers: Mapping[int, int]) -> Column:
    return F.map_from_arrays(
        long_array_literal(numbers.keys()), long_array_literal(numbers.values())
    )


def matrix_literal(rows: list[list[float]]) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), "array<array<double>>")
