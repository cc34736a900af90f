"""Expressions for JSON strings with an unknown schema. Malformed input never raises an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    concat_ws,
    from_json,
    lit,
    map_entries,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    when,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def is_single_json_object(json_col: Column) -> Column:
    """Check that the string is exactly one JSON object with no trailing content.

    Spark's parsers stop after the first value, so the input is wrapped in an array with its length
    appended as a sentinel. The sentinel is parsed only if the whole input is consumed.
    """
    length = F.length(json_col).cast("string")
    wrapped = concat(lit("["), json_col, lit(","), length, lit("]"))
    trailing_items = F.slice(
        from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS), 2, 2
    )
    return json_col.rlike(r"^\s*\{") & trailing_items.eqNullSafe(array(length))


def merge_json_objects(*json_cols: Column) -> Column:
    """Concatenate the members of JSON objects in order, so later duplicate keys take precedence.

    Values are preserved verbatim. Any input that is not an object is treated as an empty object.
    """

    def extract_members(json_col: Column) -> Column:
        members = regexp_extract(json_col, r"(?s)\{\s*(.*)\}", 1)
        return when(is_single_json_object(json_col), nullif(members, lit("")))

    return concat(lit("{"), concat_ws(", ", *map(extract_members, json_cols)), lit("}"))


def extract_scalar_fields(json_col: Column) -> Column:
    """Extract an object's string, integer and boolean fields as ``key``/``value`` string pairs.

    Duplicate keys use the last value. Parsing loses the distinction between strings and other JSON
    types, so strings are first prefixed with ``#``, which no other JSON value can start with.
    """
    prefixed = when(
        is_single_json_object(json_col),
        regexp_replace(json_col, JSON_STRING_PATTERN, '"#$1"'),
    )
    entries = map_entries(
        from_json(prefixed, "map<string, string>", STRICT_JSON_OPTIONS)
    )

    def merge_entry(acc: Column, entry: Column) -> Column:
        key = substr(entry.key, lit(2))
        value = entry.value
        scalar = when(value.startswith("#"), substr(value, lit(2)))
        scalar = scalar.when(value.rlike(r"^(-?\d+|true|false)\z"), value)
        other_fields = F.filter(acc, lambda x: x.key != key)
        field = struct(key.alias("key"), scalar.alias("value"))
        return when(scalar.isNull(), other_fields).otherwise(
            array_append(other_fields, field)
        )

    empty_array = array().cast("array<struct<key: string, value: string>>")
    return aggregate(entries, empty_array, merge_entry)
