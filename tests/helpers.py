"""Test helpers for building input data and comparing results."""

import json
import math
import random
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brewflow.schemas import PRODUCT, RECORD

START = datetime(2024, 1, 1, tzinfo=UTC)
START_MS = 1_704_067_200_000
CSV_HEADER = ",".join(PRODUCT.names)


def at(ms: int) -> datetime:
    """Return the timestamp ``ms`` milliseconds after ``START``."""
    return START + timedelta(milliseconds=ms)


def to_compact_json(**fields) -> str:
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def drink(
    seq: int, ms: int, milk: int = 1, calories: int = 100, name: str | None = "Latte"
) -> tuple:
    """Build a valid record for the drink topic."""
    payload = to_compact_json(
        product_name=name,
        size="tall",
        milk=milk,
        whip=0,
        serv_size_m_l=350,
        calories=calories,
    )
    return seq, name, payload, at(ms)


def make_nutrition_record(
    seq: int, ms: int, calories: int, name: str | None = "Latte"
) -> tuple:
    """Build a record for the nutrition topic, with only the fields that the join reads."""
    return seq, name, to_compact_json(product_name=name, calories=calories), at(ms)


def generate_out_of_order_drinks(seed: int, count: int) -> list[tuple]:
    """Generate bursts of drink records, with many late events and a few early ones.

    Event times are multiples of 500 ms, so they often hit window boundaries and exact gap durations.
    """
    rng = random.Random(seed)
    clock_ms = 0
    records = []
    for seq in range(count):
        clock_ms += rng.choice(
            [0, 0, 500, 500, 500, 1_000, 1_000, 2_500, 5_000]
        ) + 40_000 * (rng.random() < 0.02)
        skew_ms = rng.choices(
            [0, -500 * rng.randrange(40), -500 * rng.randrange(200), 7_000],
            [60, 30, 8, 2],
        )[0]
        records.append(
            drink(
                seq * 3,
                clock_ms + skew_ms,
                rng.choice([0, 5, 1, 2]),
                rng.randrange(-5, 400),
            )
        )
    return records


def parse_drink_records(drinks: Iterable[tuple]) -> list[tuple]:
    """Parse valid drink records into ``(seq, epoch milliseconds, milk type, calories)`` tuples."""
    parsed = []
    for seq, _, payload, event_time in drinks:
        fields = json.loads(payload)
        milk_type = {0: "no_milk", 5: "coconut_milk"}.get(fields["milk"], "other_milk")
        parsed.append(
            (
                seq,
                START_MS + (event_time - START) // timedelta(milliseconds=1),
                milk_type,
                fields["calories"],
            )
        )
    return parsed


def make_csv_line(**overrides) -> str:
    """Build a product CSV line from valid defaults, writing any overrides verbatim."""
    fields = (
        dict.fromkeys(PRODUCT.names, 1)
        | {"product_name": "Latte", "size": "tall"}
        | overrides
    )
    return ",".join(map(str, fields.values()))


def write_csv(path: Path, *lines: str) -> str:
    path.write_text(
        "".join(f"{line}\n" for line in (CSV_HEADER, *lines)), encoding="utf-8"
    )
    return str(path)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs.

    They are unset on exit, so use this only for configs that the test session leaves at their defaults.
    """
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def uncommit_last_batch(checkpoint: str) -> None:
    """Delete each query's latest commit log entry to simulate a crash between writing and committing a batch."""
    commit_dirs = [
        commit_dir
        for commit_dir in Path(checkpoint).rglob("commits")
        if (commit_dir / "0").exists()
    ]
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType = RECORD
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding doubles to 12 significant digits and treating NaNs as equal."""

    def normalize(value):
        if not isinstance(value, float):
            return value
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")

    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(tuple(map(normalize, row)) for row in rows)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()
