"""Running aggregates over a total order, computed as a parallel prefix scan.

``Window.orderBy`` alone sorts everything in one task, and ``partitionBy(key)`` does the same to a hot key. This module
partitions the rows into ranges of bounded size. Each range is scanned independently and then combined with a *carry*:
the aggregate of all preceding ranges, computed by a scan over one summary row per range.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from brewflow.functions.times import bucket_number
from brewflow.session import get_shuffle_partitions

# Use several ranges per shuffle partition to reduce skew from hash partitioning collisions.
RANGES_PER_PARTITION = 4
MAX_RANGES = 50_000

# Number of positions sampled per range when choosing range boundaries.
SAMPLES_PER_RANGE = 32

# Sentinel position that sorts first, for rows that seed a scan with previous state.
MIN_POSITION = -(2**63)

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class Running:
    """A running aggregate: ``aggregate`` reduces many values and ``combine`` merges two, either of which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = True

    def before_own_row(self) -> "Running":
        """Return a copy of this aggregate that excludes the current row."""
        return replace(self, includes_own_row=False)


def running_sum(value: Column) -> Running:
    """Return a cumulative sum that includes the current row; nulls count as 0."""
    return Running(
        value, F.sum, lambda carry, local: F.zeroifnull(carry) + F.zeroifnull(local)
    )


def running_count() -> Running:
    """Return a running count that numbers rows consecutively from 1."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> Running:
    return Running(value, F.max, F.greatest)


def running_min(value: Column) -> Running:
    return Running(value, F.min, F.least)


@dataclass(frozen=True)
class Ordering:
    """A sort order on a unique integer column, partitioned into ranges.

    A row's range depends only on its position, so ranges are deterministic across task retries. They affect only load
    balancing, never the result. If positions are not unique, ``ties`` lists the tie-breaker columns.
    """

    column: str
    add_range: Callable[[DataFrame], DataFrame]
    has_few_ranges: bool
    descending: bool = False
    ties: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        column: str,
        num_ranges: int | None = None,
        count: int | None = None,
        ties: Sequence[str] = (),
    ) -> "Ordering":
        """Create an ordering with at most ``MAX_RANGES`` similarly sized ranges. Positions may have arbitrary gaps."""
        num_ranges = num_ranges or RANGES_PER_PARTITION * get_shuffle_partitions(
            df.sparkSession
        )
        splits = sorted(
            {
                -math.inf,
                *map(
                    float,
                    compute_range_boundaries(df, column, num_ranges, count, ties)
                    or [0],
                ),
                math.inf,
            }
        )
        bucketizer = Bucketizer(splits=splits, inputCol=column, outputCol=_RANGE_COLUMN)

        def add_range(input_df: DataFrame) -> DataFrame:
            return bucketizer.transform(input_df).withColumn(
                _RANGE_COLUMN, F.col(_RANGE_COLUMN).cast("int")
            )

        return cls(column, add_range, has_few_ranges=True, ties=ties)

    @classmethod
    def in_steps(cls, column: str, width: int) -> "Ordering":
        """Create an ordering with fixed-width ranges for positions with known spacing, without reading the data."""
        return cls(
            column,
            lambda df: df.withColumn(
                _RANGE_COLUMN, bucket_number(F.col(column), width)
            ),
            False,
        )

    def reversed(self) -> "Ordering":
        return replace(self, descending=not self.descending)

    def ranged(self, df: DataFrame) -> DataFrame:
        """Add the range ID column if it is missing. A scan outputs this column only if its input already has it."""
        return df if _RANGE_COLUMN in df.columns else self.add_range(df)

    def within_range(self, by: Sequence[str] = ()) -> WindowSpec:
        """Return an ordered window partitioned by ``by`` and range ID. After a scan, it needs no additional shuffle."""
        return Window.partitionBy(*by, _RANGE_COLUMN).orderBy(
            *map(self._directed, (self.column, *self.ties))
        )

    def scan(
        self,
        df: DataFrame,
        by: Sequence[str] = (),
        few_groups: bool = False,
        **aggregates: Running,
    ) -> DataFrame:
        """Add running aggregates, either globally or grouped by the non-null columns ``by``.

        There is one carry per group and range. Carries are broadcast only if both counts are bounded; set
        ``few_groups`` if ``by`` has low, fixed cardinality. ``df`` is read twice.
        """
        bucketed = self.ranged(df)
        summaries = bucketed.groupBy(*by, _RANGE_COLUMN).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        preceding_window = (
            Window.partitionBy(*by)
            .orderBy(self._directed(_RANGE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carries = summaries.select(
            *by,
            _RANGE_COLUMN,
            *[
                agg.aggregate(F.col(name))
                .over(preceding_window)
                .alias(f"_carry_{name}")
                for name, agg in aggregates.items()
            ],
        )
        if self.has_few_ranges and (few_groups or not by):
            carries = F.broadcast(carries)

        range_window = self.within_range(by)
        result_columns = []
        for name, agg in aggregates.items():
            running_window = range_window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.includes_own_row else -1
            )
            result_columns.append(
                agg.combine(
                    F.col(f"_carry_{name}"),
                    agg.aggregate(agg.value).over(running_window),
                ).alias(name)
            )
        passthrough_columns = [name for name in df.columns if name not in aggregates]
        return bucketed.join(carries, [*by, _RANGE_COLUMN], "left").select(
            *passthrough_columns, *result_columns
        )

    def with_previous(
        self, df: DataFrame, name: str, columns: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Add a struct with the position and the given columns of the previous row; null for the first."""
        running_agg = running_min if self.descending else running_max
        return self.scan(
            df,
            by,
            **{name: running_agg(F.struct(self.column, *columns)).before_own_row()},
        )

    def with_next(
        self, df: DataFrame, name: str, columns: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Add a struct with the position and the given columns of the next row; null for the last."""
        return self.reversed().with_previous(df, name, columns, by)

    def _directed(self, column: str) -> Column:
        return F.desc(column) if self.descending else F.asc(column)


def with_sequential_ids(
    df: DataFrame, order_by: str, order: Ordering | None = None
) -> DataFrame:
    """Replace a unique column with ``id``, numbered consecutively from 1 in that column's order."""
    numbered = (order or Ordering.of(df, order_by)).scan(df, _serial=running_count())
    return numbered.select(
        F.col("_serial").alias("id"), *[name for name in df.columns if name != order_by]
    )


def split_into_ranges(df: DataFrame, order_by: str, count: int) -> list[DataFrame]:
    """Split the rows into approximately ``count`` consecutive ranges of similar size."""
    return split_at_boundaries(
        df, order_by, compute_range_boundaries(df, order_by, count) if count > 1 else []
    )


def split_in_half(df: DataFrame, order_by: str) -> list[DataFrame]:
    """Split the rows exactly in half by a unique column. If the count is odd, the second half gets the extra row."""
    order = Ordering.of(df, order_by)
    bucketed = order.ranged(df.select(order_by))
    range_sizes = sorted(bucketed.groupBy(_RANGE_COLUMN).count().collect())
    median_offset = sum(size for _, size in range_sizes) // 2
    for range_id, size in range_sizes:
        if median_offset < size:
            # Sort only the range that contains the median row.
            ranked = bucketed.filter(F.col(_RANGE_COLUMN) == range_id).withColumn(
                "place", F.rank().over(order.within_range())
            )
            return split_at_boundaries(
                df,
                order_by,
                [ranked.filter(F.col("place") == median_offset + 1).first()[order_by]],
            )
        median_offset -= size
    return [df, df]


def compute_range_boundaries(
    df: DataFrame,
    column: str,
    num_ranges: int,
    count: int | None = None,
    ties: Sequence[str] = (),
) -> list[int]:
    """Return boundaries that split the rows into similarly sized ranges. ``count`` is the row count, if known.

    Boundaries come from a hash-based sample of positions. The target sample size is independent of the input's size
    and partitioning, and no task has to merge partial results.
    """
    num_ranges = min(num_ranges, MAX_RANGES)
    sample_modulus = max(
        (df.count() if count is None else count) // (num_ranges * SAMPLES_PER_RANGE), 1
    )
    sample = df.filter(F.xxhash64(column, *ties) % sample_modulus == 0).select(column)
    positions = sorted(position for (position,) in sample.collect())
    return sorted(
        {
            positions[len(positions) * index // num_ranges]
            for index in range(1, num_ranges)
            if positions
        }
    )


def split_at_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split the rows into consecutive ranges, using filters that support predicate pushdown."""
    below_boundaries = [
        F.lit(False),
        *[F.col(column) < boundary for boundary in boundaries],
        F.lit(True),
    ]
    return [
        df.filter(~below_lower & below_upper)
        for below_lower, below_upper in pairwise(below_boundaries)
    ]
