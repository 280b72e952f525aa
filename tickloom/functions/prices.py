"""Price validation predicates.

Spark orders NaN above infinity, so comparisons against finite bounds exclude both. Unlike ``isnan``, these
comparisons can be pushed down to the scan, and unlike infinite bounds, finite ones work in every database.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DOUBLE = sys.float_info.max


def is_finite(price: str) -> Column:
    return F.col(price).between(-_MAX_DOUBLE, _MAX_DOUBLE)


def is_usable(price: str) -> Column:
    """Return whether a price is finite and positive, as required for ratios and logarithms."""
    return (F.col(price) > 0.0) & (F.col(price) <= _MAX_DOUBLE)


def exceeds_tolerance(ratio: Column, tolerance: float) -> Column:
    """Return whether a price ratio deviates from 1 by more than the tolerance, in either direction."""
    return (ratio > 1 + tolerance) | (ratio < 1 - tolerance)
