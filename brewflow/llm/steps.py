"""The two kinds of step that the operators are made of: Python over each row, and a table written along the way."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brewflow.session import session_settings
from brewflow.storage import materialize

# An Arrow batch becomes Python objects in slices of about this size.
_SLICE_BYTES = 2**20

# Nothing needs the shuffle files behind a written table again. Small Arrow batches spare memory outside the JVM's heap.
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def to_utf8_bytes(column: str = "text") -> Column:
    """A text's bytes. Python splits bytes at ASCII white space and lower-cases only A-Z, as the operators want."""
    return F.col(column).cast("string").cast("binary")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id``, as a long, and ``text``, as UTF-8 bytes."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes().alias("text")
    )


def with_udf_columns(
    rows: DataFrame, function: Callable, inputs: Sequence[Column | str], schema: str
) -> DataFrame:
    """Call a function once per row, on Arrow batches, and add the fields of ``schema``, which it returns as a tuple."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def over_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            step = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), step):
                results = map(
                    function,
                    *[
                        column.to_pylist()
                        for column in batch.slice(start, step).flatten()
                    ]
                )
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*results), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    over_batches.__name__ = getattr(function, "func", function).__name__
    result = F.arrow_udf(over_batches, result_type)(F.struct(*inputs))
    # Behind a generator, the call is not copied into later filters on its fields.
    return rows.drop(*result_type.names).select("*", F.inline(F.array(result)))


def stored(rows: DataFrame) -> DataFrame:
    """Write rows under ``spark.checkpoint.dir`` and read them back, which cuts their lineage."""
    with session_settings(rows.sparkSession, _CHECKPOINT_CONF):
        return materialize(rows)


def lot(*identity: Column | str) -> Column:
    """A number from 0 to 1 for drawing samples: evenly spread, and the same for a row in every run."""
    return F.pmod(F.xxhash64(*identity), F.lit(2**52)) / 2**52
