"""Mix sources to target weights using balanced sampling.

A source's sampling rate (target / size) is the expected number of copies of each of its documents. The integer part is
always taken, and the fractional part is sampled with the cube method. The flight phase runs in parallel on blocks of a
source. The few documents per block whose inclusion probability is still fractional are merged into fewer blocks for
another flight phase, until a single block remains for the landing phase.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewflow.llm import cube
from brewflow.llm.steps import stored
from brewflow.operators.columns import union_by_name
from brewflow.operators.lookups import LookupTable

# Maps a source name column to a weight column. Evaluated on a DataFrame with one row per source.
Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    def get_weight(source: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def get_weight(source: Column) -> Column:
        index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit(list(map(float, cycle)))[index % len(cycle)]

    return get_weight


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


def sample_mixture(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    block_documents: int = 2_000,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and ``copies`` per row.

    A budget of ``volume`` times the total size is allocated to the sources by weight. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed to the other sources by weight. Within a
    source, the total size and number of copies match their expected values, up to rounding of at most
    ``cube.LANDING_SIZE`` documents. Sampling is deterministic given the rows, ``seed`` and ``block_documents``,
    regardless of row order or partitioning.

    A null source is treated as a separate source, and a null size as 0. A source with zero size or no positive weight
    gets no copies. Documents are never split, regardless of length. Rows with a duplicate or null id are sampled
    individually like any other row. Other columns are ignored, and empty input gives empty output.
    """
    fan_in = block_documents // cube.LANDING_SIZE
    if fan_in < 2:
        raise ValueError(f"block_documents must be at least {2 * cube.LANDING_SIZE}")
    doc_sizes = stored(
        docs.select(
            "doc_id",
            F.col("source").cast("string"),
            F.zeroifnull(size).cast("long").alias("size"),
        )
    )
    n_blocks = F.ceil(F.count("*") / block_documents).alias("blocks")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), n_blocks
    )
    targets = stored(_with_targets(sources, weights, volume, max_copies))
    max_blocks = targets.agg(F.max("blocks")).first()[0] or 1

    # Wrap the join key in an array to make the join null-safe.
    join_key = F.array("source")
    target_lookup = LookupTable(
        targets.withColumn("key", join_key).drop("source"), ["key"]
    )
    joined = target_lookup.join(doc_sizes.withColumn("key", join_key)).drop("key")
    rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(max_copies)
    )
    row_hash = F.xxhash64("doc_id", "source", "size", F.lit(seed))
    pending = joined.withColumns(
        {"certain": F.floor(rate), "chance": rate - F.floor(rate), "lot": row_hash}
    )

    resolved = []
    for level in count():
        sampled = _run_flight_phase_by_block(pending, level)
        if max_blocks <= fan_in**level:
            break
        sampled = stored(sampled)
        is_fractional = F.expr("chance > 0 AND chance < 1")
        resolved.append(sampled.filter(~is_fractional))
        pending = sampled.filter(is_fractional).withColumn(
            "blocks", F.ceil(F.col("blocks") / fan_in)
        )
    copies = (F.col("certain") + F.col("chance").cast("long")).alias("copies")
    return union_by_name([*resolved, sampled]).select(
        "doc_id", "source", "size", "source_size", "target", copies
    )


def _with_targets(
    sources: DataFrame, weights: Weights, volume: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by weighted water-filling, using window functions over one row per source.

    As the level (allocation per unit of weight) rises, sources reach their caps in order of cap / weight. Assuming any
    prefix of that order is capped gives a lower bound on the level of the rest, and the maximum is the true level.
    """
    weight = F.col("weight")
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_copies).otherwise(0)
    weighted = sources.withColumn(
        "weight", F.greatest(weights(F.col("source")), F.lit(0.0))
    )
    asc_window = Window.orderBy(F.try_divide(cap, weight), "source")
    global_window = Window.partitionBy()
    capped_size = F.zeroifnull(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = Window.orderBy(F.try_divide(cap, weight).desc(), F.desc("source"))
    uncapped_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_budget = (
        F.sum("source_size").over(global_window) * float(volume) - capped_size
    )
    levels = weighted.withColumn(
        "level", F.try_divide(remaining_budget, uncapped_weight)
    )
    target = F.least(
        cap.cast("double"), weight * F.zeroifnull(F.max("level").over(global_window))
    )
    return levels.select(*sources.columns, target.alias("target"))


def _run_flight_phase_by_block(df: DataFrame, level: int) -> DataFrame:
    def sample_block(block: pa.Table) -> pa.Table:
        # Process similarly sized documents together, largest first, so that small ones are left for the landing phase.
        sort_keys = [
            ("size", "descending"),
            ("lot", "ascending"),
            ("chance", "ascending"),
        ]
        block = block.drop_columns("block").sort_by(sort_keys)
        sizes = block["size"].to_numpy()
        rng = np.random.default_rng([level, block["lot"][0].as_py() % 2**64])
        probabilities = cube.run_flight_phase(block["chance"].to_numpy(), sizes, rng)
        if block["blocks"][0].as_py() == 1:
            probabilities = cube.run_landing_phase(probabilities, sizes, rng)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probabilities)
        )

    schema = df.schema.toNullable()
    return (
        df.withColumn("block", F.pmod("lot", "blocks"))
        .groupBy("source", "block")
        .applyInArrow(sample_block, schema)
    )
