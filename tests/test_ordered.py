"""Tests that running aggregates and other ordered operations are independent of range partition boundaries."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from brewflow.operators.ordered import (
    Ordering,
    split_in_half,
    running_max,
    running_sum,
    split_into_ranges,
    with_sequential_ids,
)
from brewflow.schemas import LONG, struct_of
from tests.helpers import assert_rows_equal, make_df

ROW_SCHEMA = struct_of(seq=LONG, group=LONG, value=LONG)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows sorted by unevenly spaced ``seq`` values, some too large to distinguish as doubles."""
    rng = random.Random(2)
    seqs = {*rng.sample(range(-500, 500), 150), *range(2**62, 2**62 + 50), 2**63 - 1}
    return [
        (seq, rng.choice([0, 0, 1, 2]), rng.randrange(-50, 50)) for seq in sorted(seqs)
    ]


@pytest.fixture
def shuffled(spark, rows):
    return make_df(spark, random.Random(3).sample(rows, len(rows)), ROW_SCHEMA)


@pytest.mark.parametrize("ranges", [2, 7, 500, None])
def test_running_aggregates_over_all_rows(rows, shuffled, ranges):
    sum_agg = running_sum(F.col("value"))
    max_agg = running_max(F.col("value"))
    ordering = (
        Ordering.of(shuffled, "seq", ranges) if ranges else Ordering.in_steps("seq", 64)
    )
    result = ordering.scan(
        shuffled, total=sum_agg, peak=max_agg, earlier=max_agg.before_own_row()
    )
    seqs, _, values = zip(*rows)
    expected_max = list(accumulate(values, max))
    assert_rows_equal(
        result.drop("group", "value"),
        zip(seqs, accumulate(values), expected_max, [None, *expected_max]),
    )


@pytest.mark.parametrize("ranges", [3, 500])
def test_lag_and_lead_within_groups(rows, shuffled, ranges):
    ordering = Ordering.of(shuffled, "seq", ranges)
    result = ordering.with_next(
        ordering.with_previous(shuffled, "before", ["value"], ["group"]),
        "after",
        ["value"],
        ["group"],
    )
    expected = []
    for group in range(3):
        seqs, _, values = zip(*[row for row in rows if row[1] == group])
        expected += zip(seqs, [None, *values], [*values[1:], None])
    assert_rows_equal(
        result.select("seq", "before.value", F.col("after.value").alias("next")),
        expected,
    )


def test_sequential_ids_have_no_gaps(rows, shuffled):
    assert_rows_equal(
        with_sequential_ids(shuffled, "seq"),
        [(row_id, *row[1:]) for row_id, row in enumerate(rows, start=1)],
    )


def test_ranges_are_contiguous_and_cover_all_rows(rows, shuffled):
    assert [
        tuple(row)
        for range_df in split_into_ranges(shuffled, "seq", 6)
        for row in sorted(range_df.collect())
    ] == rows


@pytest.mark.parametrize("count", [0, 1, 2, 201])
def test_split_in_half_puts_extra_row_in_second_half(spark, rows, count):
    first, second = split_in_half(make_df(spark, rows[:count], ROW_SCHEMA), "seq")
    assert_rows_equal(first, rows[: count // 2])
    assert_rows_equal(second, rows[count // 2 : count])
