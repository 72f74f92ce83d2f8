"""Spark SQL expressions that extract typed fields from JSON payloads.

A field is *valid* if the entire payload is one JSON object that contains it at the top level in one of these forms:

* integer: a number (truncated toward zero) or a quoted integer, within the range of the type;
* double: a finite decimal number, quoted or not;
* text: a JSON string.

Nearly all payloads are *compact*: exactly the expected fields in order, with no whitespace or escapes. These take a
fast path of one regex match plus substring extraction, at under half the cost of parsing. The rest use the JSON parser.
"""

from pyspark.sql.types import StructField, StructType

from brewflow.functions.numbers import is_decimal, parse_double
from brewflow.schemas import DOUBLE, INT, LONG, TEXT

# Match JSON values that need no unescaping and cannot overflow their type.
_COMPACT_VALUE_PATTERNS = {
    TEXT: r'"[^"\\\x00-\x1f]*+"',
    INT: r"-?(?:0|[1-9][0-9]{0,8}+)",
    LONG: r"-?(?:0|[1-9][0-9]{0,17}+)",
    DOUBLE: r"-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,20}+)?+",
}


def is_compact(payload: str, schema: StructType) -> str:
    fields_pattern = ",".join(
        f'"{field.name}":{_COMPACT_VALUE_PATTERNS[field.dataType]}' for field in schema
    )
    return rf"{payload} RLIKE r'\A\{{{fields_pattern}\}}\z'"


def extract_compact_field(payload: str, schema: StructType, name: str) -> str:
    """Extract a field by substring from a payload that satisfies :func:`is_compact`."""
    data_type = schema[name].dataType
    if data_type == TEXT:
        prefix, suffix = f'"{name}":"', '"'
    else:
        prefix = f'"{name}":'
        suffix = "}" if name == schema.names[-1] else ","
    text = f"substring_index(substring_index({payload}, '{prefix}', -1), '{suffix}', 1)"
    return f"try_cast({text} AS {data_type.simpleString()})"


def parse_document(payload: str) -> str:
    """Parse a payload for :func:`extract_valid_object`.

    The parser stops after the first JSON value and would ignore trailing content, so the payload is parsed as the
    first element of an array that ends in a sentinel. The sentinel is the payload's own hash, which it cannot contain.
    """
    wrapped_payload = f"'[' || {payload} || ',\"' || md5({payload}) || '\"]'"
    return rf"CASE WHEN {payload} RLIKE r'\A\s*+\{{' THEN try_parse_json({wrapped_payload}) END"


def extract_valid_object(document: str, payload: str) -> str:
    """Return the payload as a variant if it is exactly one well-formed JSON object, otherwise null."""
    sentinel_matches = f"try_variant_get({document}, '$[1]', 'string') = md5({payload})"
    return f"CASE WHEN {sentinel_matches} THEN try_variant_get({document}, '$[0]') END"


def extract_object_field(json_object: str, field: StructField) -> str:
    """Extract a field from a parsed object. Return null if it is missing or invalid."""

    def extract_as(type_name: str) -> str:
        return f"try_variant_get({json_object}, '$.{field.name}', '{type_name}')"

    text = extract_as("string")
    if field.dataType == TEXT:
        return f"CASE WHEN schema_of_variant({extract_as('variant')}) = 'STRING' THEN {text} END"
    if field.dataType == DOUBLE:
        return parse_double(text)
    # Only the cast to bigint truncates exactly; the cast to int goes through a double.
    return f"CASE WHEN {is_decimal(text)} THEN try_cast({extract_as('bigint')} AS {field.dataType.simpleString()}) END"
