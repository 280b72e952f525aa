"""Spark session setup and temporary session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default, INT96, has no min/max statistics, which prevents data skipping on timestamp filters.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def build_session(
    app_name: str = "tickloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the UTC time zone and the Spark UI disabled. Any other classic session also works."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **TIMESTAMP_PUSHDOWN_CONF,
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    overridden = {
        key: value for key, value in previous.items() if value != settings[key]
    }
    try:
        for key in overridden:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in overridden.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
