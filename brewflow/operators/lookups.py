"""Skew-resistant joins to a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.session import get_shuffle_partitions, is_skew_join_enabled
from brewflow.storage import SharedPath, materialize, create_scratch_folder

# Maximum table size for a broadcast join, measured as Parquet.
BROADCAST_BYTES = 10 * 2**20

# Maximum table size per partition for a shuffle hash join, measured as Parquet. A hash table cannot spill.
HASHED_BYTES = 4 * 2**20


class LookupTable:
    """A table with unique ``join_keys``, materialized once so that its actual size is known."""

    def __init__(self, table: DataFrame, join_keys: Sequence[str]):
        folder = create_scratch_folder(table.sparkSession, "lookup")
        self.table = materialize(table, folder)
        self._keys = list(join_keys)
        self._size = SharedPath(table.sparkSession, folder).size()
        self.is_small = self._size <= BROADCAST_BYTES

    def join(
        self, df: DataFrame, how: str = "left", is_last_step: bool = False
    ) -> DataFrame:
        """Join a batch DataFrame to the lookup table, which is broadcast if it is small.

        Otherwise the input rows are salted with their partition ID, and each lookup row is replicated only for the
        salts that occur with its key. No salted key then has more rows than an input partition.

        Set ``is_last_step`` if the result is not grouped or joined again. Adaptive query execution can then split
        skewed partitions, so the input is shuffled once without being salted, materialized or sorted. Each task holds
        only its partition of the table. Salting is still used if skew join optimization is disabled or there are too
        few shuffle partitions for the table's size.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self._keys, how)
        if is_last_step and self._needs_no_salt(df.sparkSession):
            return df.join(self.table.hint("shuffle_hash"), self._keys, how)
        salted_keys = [*self._keys, "_salt"]
        salted = materialize(df.withColumn("_salt", F.spark_partition_id()))
        replicated_lookup = (
            salted.select(*salted_keys).distinct().join(self.table, self._keys)
        )
        return salted.join(replicated_lookup, salted_keys, how).drop("_salt")

    def _needs_no_salt(self, spark: SparkSession) -> bool:
        return is_skew_join_enabled(
            spark
        ) and self._size <= HASHED_BYTES * get_shuffle_partitions(spark)
