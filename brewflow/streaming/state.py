"""Job state persisted between micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from brewflow.storage import CommitFolder, SharedPath


class MicroBatchState:
    """Stores one state snapshot per micro-batch, each computed from the previous batch's snapshot.

    Spark's keyed state sends all records for a key to a single task. State that depends on the order of all records,
    or of a very long sequence of them, is instead computed with regular parallel queries and persisted here.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = CommitFolder(spark, path)

    def latest(self, before: str | None = None) -> DataFrame | None:
        """Return the latest state, if any. Pass a batch label as ``before`` to get its starting state, even on retry."""
        prior_commits = [
            commit for commit in self._folder.commits() if commit.label != before
        ]
        return (
            self._spark.read.parquet(prior_commits[-1].path) if prior_commits else None
        )

    def save(self, label: str, state: DataFrame) -> DataFrame:
        """Save the state after the labelled batch and read it back. A retried batch keeps the state it first committed."""
        commit = self._folder.write(state, label)
        self._folder.prune(keep=self._folder.commits()[-2:])
        return self._spark.read.schema(state.schema).parquet(commit.path)


class ProgressMarker:
    """Persists a job's progress as a small JSON object."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = CommitFolder(spark, path)

    def read(self) -> dict:
        """Return the last saved progress, or an empty dict if there is none."""
        commits = self._folder.commits()
        return SharedPath(self._spark, commits[-1].path).read_json() if commits else {}

    def save(self, progress: dict) -> None:
        with self._folder.draft() as staging_path:
            SharedPath(self._spark, staging_path).write_new_json(progress)
            self._folder.prune(keep=[self._folder.commit(staging_path)])
