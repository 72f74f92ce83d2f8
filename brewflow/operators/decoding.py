"""Parse the JSON in ``msg_value`` into typed columns. All functions support batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewflow.functions import json_fields
from brewflow.functions.drinks import milk_type
from brewflow.operators.columns import with_row_assertion, with_columns_evaluated_once
from brewflow.schemas import DRINK, NUTRITION, RECORD

OK = "ok"
ANALYSED_FIELDS = ("milk", "calories")


def read_fields(
    records: DataFrame,
    schema: StructType,
    field_names: Sequence[str] | None = None,
    payload: str = "msg_value",
) -> DataFrame:
    """Add the given schema fields (all by default) and ``is_object``. Fields that cannot be parsed are null."""
    parsed = (
        records.selectExpr(
            "*", f"{json_fields.is_compact(payload, schema)} AS _compact"
        )
        .selectExpr(
            "*",
            f"if(_compact, NULL, {json_fields.parse_document(payload)}) AS _document",
        )
        .selectExpr(
            "*", f"{json_fields.extract_valid_object('_document', payload)} AS _object"
        )
    )

    def build_field_expr(name: str) -> str:
        compact_expr = json_fields.extract_compact_field(payload, schema, name)
        return f"if(_compact, {compact_expr}, {json_fields.extract_object_field('_object', schema[name])})"

    fields = {
        name: build_field_expr(name)
        for name in (schema.names if field_names is None else field_names)
    }
    fields["is_object"] = "_compact IS TRUE OR _object IS NOT NULL"
    return with_columns_evaluated_once(parsed, fields).drop(
        "_compact", "_document", "_object"
    )


def decode_drinks(
    records: DataFrame,
    required: Sequence[str] = ANALYSED_FIELDS,
    also: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Add drink fields and a ``status``: ``not_object``, ``bad_{field}`` for a required field, or ``ok``.

    In strict mode, an invalid record fails the query with an error that includes its ``seq``.
    """
    field_names = [name for name in DRINK.names if name in required or name in also]
    status = F.when(~F.col("is_object"), "not_object")
    for name in required:
        status = status.when(F.col(name).isNull(), f"bad_{name}")
    decoded = (
        read_fields(records, DRINK, field_names)
        .withColumn("status", status.otherwise(OK))
        .drop("is_object")
    )
    if not strict:
        return decoded
    message = F.format_string("Unreadable drink record at seq %d: %s", "seq", "status")
    return with_row_assertion(
        decoded, F.col("status") != OK, message, [*field_names, "status"]
    )


def decode_valid_drinks(
    records: DataFrame, also: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return the records with valid ``milk`` and ``calories``, adding those columns and ``milk_type``."""
    decoded = decode_drinks(records, also=also, strict=strict)
    return (
        decoded.filter(F.col("status") == OK)
        .drop("status")
        .withColumn("milk_type", milk_type(F.col("milk")))
    )


def decode_product_calories(records: DataFrame) -> DataFrame:
    """Decode the drink records that have a non-null key and valid ``calories``."""
    keyed = records.filter(F.col("msg_key").isNotNull())
    return (
        decode_drinks(keyed, required=["calories"])
        .filter(F.col("status") == OK)
        .drop("status")
    )


def get_rejected_drinks(decoded: DataFrame) -> DataFrame:
    """Return the raw records that :func:`decode_drinks` could not parse, with their status as ``reason``."""
    return decoded.filter(F.col("status") != OK).select(
        *RECORD.names, F.col("status").alias("reason")
    )


def decode_valid_nutrition(records: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Decode nutrition records, silently dropping those without valid ``calories``."""
    field_names = [
        name for name in NUTRITION.names if name == "calories" or name in also
    ]
    return (
        read_fields(records, NUTRITION, field_names)
        .filter(F.col("calories").isNotNull())
        .drop("is_object")
    )
