"""Serialize topic record payloads as compact JSON, with only the escapes that JSON requires."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewflow.functions.numbers import finite_or_null
from brewflow.schemas import DOUBLE

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def encode(schema: StructType) -> Column:
    """Serialize the columns named in the schema as a JSON object. Non-finite numbers are written as null."""
    exprs = [
        (
            f"{finite_or_null(field.name)} AS {field.name}"
            if field.dataType == DOUBLE
            else field.name
        )
        for field in schema
    ]
    return F.to_json(F.expr(f"struct({', '.join(exprs)})"), _JSON_OPTIONS)


def build_json_object(**fields: Column | str | int) -> Column:
    """Build a JSON object, leaving number formatting to the caller.

    Columns are inserted verbatim and must contain JSON text or an integer. Python values are encoded as literals.
    """
    fragments = []
    for name, value in fields.items():
        text = (
            value.cast("string")
            if isinstance(value, Column)
            else F.lit(json.dumps(value, ensure_ascii=False))
        )
        fragments += [F.lit(("," if fragments else "{") + f'"{name}":'), text]
    return F.concat(*fragments, F.lit("}"))


def round_to_hundredths(number: Column) -> Column:
    """Round half up to two decimal places in binary floating point, so 41 / 40 gives 1.02, not 1.03."""
    return F.floor(number * 100.0 + 0.5) / 100.0


def format_plain_decimal(number: Column) -> Column:
    """Format with one or two decimal places (``450.0``, ``199.5``, ``212.25``), never in scientific notation."""
    return F.regexp_replace(number.cast("decimal(22, 2)").cast("string"), r"0\z", "")
