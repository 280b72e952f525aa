"""Parsing helpers for untrusted text. Malformed input returns null or false, regardless of ANSI mode."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\.)*+"'

# A JSON string that needs no unescaping. Java regexes match enumerated characters several times faster than ranges.
PLAIN_JSON_STRING = f'"[-./_{string.ascii_letters}{string.digits}]*"'
JSON_NUMBER = r"-?(?!0\d)\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON value.

    Spark's parser ignores trailing content and accepts single quotes and unescaped control characters.
    Parsing the text as an array element detects trailing content; checking for quotes outside valid strings
    detects the other two cases.
    """

    def array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    # Input that closes the wrapping array early yields the same length for any suffix.
    is_single_value = array_length(",0]").eqNullSafe(2) & (
        ~text.contains("]") | array_length("]").eqNullSafe(1)
    )
    return is_single_value & ~F.regexp_replace(text, _JSON_STRING, "").rlike("['\"]")


def is_json_object(text: Column) -> Column:
    return is_json(text) & text.rlike(r"\A\s*\{")


def get_string_field(document: Column, name: str) -> Column:
    """Return a top-level field of a parsed JSON variant, or null if the field is not a string."""
    field = F.try_variant_get(document, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def get_split_part(text: Column, separator: str, index: int) -> Column:
    """Return the part of a delimited string at a 1-based index. Negative indices count from the end."""
    return F.substring_index(
        F.substring_index(text, separator, index), separator, -1 if index > 0 else 1
    )


def to_double(text: Column) -> Column:
    """Parse a number, NaN or infinity as a double, allowing surrounding whitespace.

    This is stricter than a plain cast, which also accepts forms such as ``1d``. Quoted infinities are accepted
    because Spark's JSON parser returns them for numbers that overflow a double.
    """
    numeric = F.when(text.rlike(rf"\A\s*(?:{_DECIMAL}|NaN|[+-]?Infinity)\s*\z"), text)
    return numeric.when(
        text.isin('"Infinity"', '"-Infinity"'), get_split_part(text, '"', 2)
    ).try_cast("double")


def to_long(text: Column, document: Column) -> Column:
    """Parse a value from a JSON document as a long, allowing surrounding whitespace and truncating any fraction.

    Scientific notation returns null, with one exception: Spark's JSON parser renders fractions below 0.001 that way,
    so those truncate to 0 unless they appear as a quoted string in the document.
    """
    truncated = F.when(
        text.rlike(r"\A\s*[+-]?\d++(?:\.\d*+)?\s*\z"),
        get_split_part(text, ".", 1).try_cast("long"),
    )
    is_tiny = text.rlike(r"\A-?\d\.\d+E-[1-9]\d*\z") & ~document.contains(
        F.concat(F.lit('"'), text, F.lit('"'))
    )
    return truncated.when(text.rlike(r"\A\s*[+-]?\.\d++\s*\z") | is_tiny, 0)


def to_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse an exact decimal, rounding half away from zero. Return null on whitespace or overflow.

    The magnitude is checked as a double first, because rescaling ``1E-999999999`` would stall a task.
    """
    magnitude = F.abs(text.try_cast("double"))
    value = F.when(
        magnitude < 10.0 ** -(decimal_type.scale + 1), F.lit(0).cast(decimal_type)
    ).when(
        magnitude <= 10.0 ** (decimal_type.precision - decimal_type.scale),
        text.try_cast(decimal_type),
    )
    return F.when(text.rlike(rf"\A{_DECIMAL}\z"), value)


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters don't recompute them.

    Catalyst inlines a column's expression into every filter it pushes below the projection, which repeats
    expensive parsing. A generator blocks this predicate pushdown.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )
