"""Profile the fields and types of JSON payloads to detect schema drift from producers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import text
from tickloom.functions.times import utc_date
from tickloom.operators.ticks import COMPACT_TICK_PATTERN
from tickloom.sources.workspace import materialize

_TICK_FIELD_TYPES = {"symbol": "string", "price": "number", "eventTime": "number"}

# Spark's parser returns every value as a string, so quoted and unquoted numbers look the same. Prefixing every
# JSON string with a marker before parsing lets the type of a value be inferred from its first character.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Return the count and share of JSON objects containing each top-level field and type, per broker date.

    ``first_seen_at`` is the earliest occurrence of that field and type across all dates. Messages are pre-aggregated
    by their full field list, and those in the producers' compact format skip JSON parsing.
    """
    payload = F.col("payload")
    is_compact = F.col("is_compact")
    decoded = messages.select(
        "broker_time",
        text.with_pushdown_barrier(payload=text.decode_utf8(F.col("msg_value"))),
    )
    classified = decoded.select(
        "*", text.with_pushdown_barrier(is_compact=payload.rlike(COMPACT_TICK_PATTERN))
    )
    marked_payload = F.when(
        ~is_compact,
        F.regexp_replace(payload, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'),
    )
    json_objects = classified.filter(is_compact | text.is_json_object(payload)).select(
        "broker_time",
        is_compact,
        text.with_pushdown_barrier(
            values=F.from_json(marked_payload, "map<string, string>")
        ),
    )
    tick_fields = F.array(
        [
            _field_struct(F.lit(name), F.lit(json_type))
            for name, json_type in _TICK_FIELD_TYPES.items()
        ]
    )
    fields = (
        F.when(is_compact, tick_fields)
        .otherwise(_extract_field_types(F.col("values")))
        .alias("members")
    )
    by_schema = json_objects.groupBy(
        utc_date("broker_time").alias("broker_date"), fields
    )
    schema_counts = materialize(
        by_schema.agg(
            F.count("*").alias("messages"), F.min("broker_time").alias("first_at")
        )
    )

    daily_totals = schema_counts.groupBy("broker_date").agg(
        F.sum("messages").alias("objects")
    )
    by_field = schema_counts.select("*", F.inline("members")).groupBy(
        "broker_date", "member_name", "json_type"
    )
    field_counts = by_field.agg(
        F.sum("messages").alias("message_count"), F.min("first_at").alias("first_at")
    )
    return field_counts.join(daily_totals, "broker_date").select(
        "broker_date",
        "member_name",
        "json_type",
        "message_count",
        (F.col("message_count") / F.col("objects")).alias("message_share"),
        F.min("first_at")
        .over(Window.partitionBy("member_name", "json_type"))
        .alias("first_seen_at"),
    )


def _field_struct(name: Column, json_type: Column) -> Column:
    return F.struct(name.alias("member_name"), json_type.alias("json_type"))


def _extract_field_types(values: Column) -> Column:
    """Return each field's name and type from an object parsed with string markers. Duplicate keys use the first value."""

    def describe_field(name: Column) -> Column:
        json_type = F.when(values[name].isNull(), "null")
        for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
            json_type = json_type.when(values[name].startswith(first_char), type_name)
        return _field_struct(
            F.substr(name, F.lit(len(_STRING_MARKER) + 1)),
            json_type.otherwise("number"),
        )

    return F.transform(F.array_distinct(F.map_keys(values)), describe_field)
