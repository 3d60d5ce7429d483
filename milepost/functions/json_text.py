"""Strict parsing of top-level JSON fields when the schema is not known in advance."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomised so that it does not collide with a field name in the input.
_SENTINEL = f"seal{uuid.uuid4().hex[:12]}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Each match starts where the previous one ended and skips whole strings, so numbers inside strings never match.
_UP_TO_NUMBER_VALUE = rf'\G((?:[^":]++|{_STRING}|:(?!\s*+-?\d))*+:\s*+)({_NUMBER})'


def parse_json_object(text: Column, value_type: str = "string") -> Column:
    """Parse the top-level fields into a map; null unless ``text`` is exactly one complete JSON object.

    Set ``value_type`` to ``"variant"`` to preserve the values' JSON types.
    """
    return _parse_if_single_value(text, text, value_type)


def parse_json_object_verbatim(text: Column) -> Column:
    """Like ``parse_json_object``, but preserve number formatting, such as ``41.850000`` and ``1e2``.

    Numbers are quoted before parsing, so they also appear quoted inside nested objects.
    """
    return _parse_if_single_value(
        text, F.regexp_replace(text, _UP_TO_NUMBER_VALUE, '$1"$2"'), "string"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    base_type = F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))
    return (
        F.when(value.isNull() | F.is_variant_null(value), "null")
        .when(base_type.isin("string", "boolean", "object", "array"), base_type)
        .otherwise("number")
    )


def _parse_if_single_value(text: Column, payload: Column, value_type: str) -> Column:
    """Parse the fields of ``payload`` if ``text`` is a single JSON value with no trailing content.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content, parse the array
    ``[text, {sentinel: payload}]``: the sentinel object is the second element only if ``text`` is a single value.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_SENTINEL}":'), payload, F.lit("}]")
    )
    return F.get(
        F.from_json(
            wrapped,
            f"array<struct<{_SENTINEL}: map<string,{value_type}>>>",
            _STRICT_JSON_OPTIONS,
        ),
        1,
    )[_SENTINEL]
