"""A copy-on-write Parquet table that applies upserts and deletes by rewriting only the affected partitions."""

from collections.abc import Callable, Container, Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewflow.functions.times import epoch_day
from brewflow.session import get_shuffle_partitions
from brewflow.storage import (
    Commit,
    CommitFolder,
    SharedPath,
    load_or_init_settings,
    create_empty_df,
)

# Day partition value for rows with a null timestamp.
UNDATED_PARTITION = -1

MAX_KEY_BUCKETS = 256

# A (day, bucket) pair.
PartitionKey = tuple[int, int]


def key_bucket(spark: SparkSession, path: str, key: str) -> Column:
    """Return a hash bucket expression. The session that first opens the table at ``path`` fixes the bucket count."""
    initial_settings = {
        "buckets": min(max(get_shuffle_partitions(spark) // 4, 2), MAX_KEY_BUCKETS)
    }
    return F.pmod(
        F.xxhash64(key),
        F.lit(
            load_or_init_settings(
                spark, f"{path}/_layout.json", lambda: initial_settings
            )["buckets"]
        ),
    )


class DayPartitionedTable:
    """A table partitioned by the UTC day of ``time_ms`` and by ``bucket``, both expressions over its columns.

    Each write atomically commits new versions of the affected partitions, and reads use the latest version of each.
    Updates to windows, sessions and runs affect few partitions, so their cost does not grow with the table's history.
    Superseded versions are retained until the next write so that in-progress reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_ms: Column,
        bucket: Column | None = None,
    ):
        self._spark = spark
        self._folder = CommitFolder(spark, path)
        self._schema = schema
        self._part = [
            F.coalesce(epoch_day(time_ms), F.lit(UNDATED_PARTITION)).alias("day"),
            (F.lit(0) if bucket is None else bucket).alias("bucket"),
        ]

    def read(self, days: Container[int] | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the given days."""
        return self._read(
            {
                partition: commit
                for partition, commit in self._current().items()
                if days is None or partition[0] in days
            }
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current contents of the partitions that the rows of ``df`` map to."""
        latest_commits = self._current()
        target_partitions = self.parts_of(df) if latest_commits else ()
        return self._read(
            {
                partition: commit
                for partition, commit in latest_commits.items()
                if partition in target_partitions
            }
        )

    def parts_of(self, df: DataFrame) -> set[PartitionKey]:
        return set(map(tuple, df.select(*self._part).distinct().collect()))

    def has_applied(self, label: str | None) -> bool:
        return self._folder.find(label) is not None

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        is_delete: Column | None = None,
        label: str | None = None,
    ) -> None:
        """Apply one change per key: delete the row where ``is_delete`` is true, otherwise upsert it.

        A key must always map to the same partition. ``changes`` is read several times, so cache or materialize it.
        """
        upserts = (changes if is_delete is None else changes.filter(~is_delete)).select(
            *self._schema.names
        )
        if partitions := self.parts_of(changes):
            self.rewrite(
                partitions,
                lambda df: df.join(changes, list(keys), "left_anti").unionByName(
                    upserts
                ),
                label,
            )

    def rewrite(
        self,
        partitions: Container[PartitionKey],
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Overwrite partitions by applying ``transform`` to their rows, unless ``label`` is already committed.

        The transformed rows must belong to the given partitions.
        """
        if self.has_applied(label):
            return
        previous_commits = self._current()
        affected_partitions = {
            partition: commit
            for partition, commit in previous_commits.items()
            if partition in partitions
        }
        updated_df = transform(self._read(affected_partitions)).select(
            *self._schema.names, *self._part
        )
        with self._folder.draft() as staging_path:
            updated_df.hint("rebalance", "day", "bucket").write.partitionBy(
                "day", "bucket"
            ).parquet(staging_path)
            for day, bucket in affected_partitions:
                # A partition with no remaining rows needs an empty folder to supersede its previous version.
                SharedPath(
                    self._spark, f"{staging_path}/day={day}/bucket={bucket}"
                ).make_folder()
            new_commit = self._folder.commit(staging_path, label)
        self._folder.prune(keep={new_commit, *previous_commits.values()})

    def _current(self) -> dict[PartitionKey, Commit]:
        """Map each partition to the commit that holds its latest version."""
        commits = {
            PurePosixPath(commit.path).name: commit for commit in self._folder.commits()
        }
        partition_versions = []
        for partition_path in SharedPath(
            self._spark, f"{self._folder.path}/commit=*/day=*/bucket=*"
        ).matches():
            *_, commit_name, day, bucket = partition_path.split("/")
            if commit_name in commits:
                partition_versions.append(
                    (
                        (
                            int(day.removeprefix("day=")),
                            int(bucket.removeprefix("bucket=")),
                        ),
                        commits[commit_name],
                    )
                )
        return dict(sorted(partition_versions))

    def _read(self, partition_commits: dict[PartitionKey, Commit]) -> DataFrame:
        if not partition_commits:
            return create_empty_df(self._spark, self._schema)
        paths = [
            f"{commit.path}/day={day}/bucket={bucket}"
            for (day, bucket), commit in partition_commits.items()
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)
