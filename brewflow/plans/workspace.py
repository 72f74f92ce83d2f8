"""Scratch storage for a single plan run."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewflow.operators.changelogs import get_active_records
from brewflow.operators.columns import union_by_name
from brewflow.operators.decoding import read_fields
from brewflow.schemas import RECORD
from brewflow.sources.topics import NO_EXTRA_FIELDS, FolderTopics
from brewflow.storage import CommitFolder, SharedPath, create_scratch_folder
from brewflow.streaming.job import StreamingJob


class Workspace:
    """A scratch folder with paths for topics, a checkpoint, an output table, rejected rows and incremental input."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = root or create_scratch_folder(spark, "plan")
        self._spark = spark
        self._inbox = f"{root}/inbox"
        self.topics = FolderTopics(spark, f"{root}/topics")
        self.checkpoint = f"{root}/checkpoint"
        self.output = f"{root}/output"
        self.rejects = f"{root}/rejects"

    def read_output(self) -> DataFrame:
        return CommitFolder(self._spark, self.output).read()

    def standing(self, *topics: str) -> DataFrame:
        """Return the current record for each key in the given topics."""
        return get_active_records(self.topics.read(*topics).drop("seq", "ts"))

    def standing_fields(
        self, topic: str, schema: StructType, *fields: str
    ) -> DataFrame:
        """Parse the given fields from the current JSON value of each key in a topic."""
        return read_fields(self.standing(topic), schema, fields).select(*fields)

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the inbox. Must not be called while a job is reading it."""
        df.write.mode("append").parquet(self._inbox)

    def inbox(self, schema: StructType = RECORD) -> DataFrame:
        """Read the inbox as a streaming DataFrame."""
        SharedPath(self._spark, self._inbox).make_folder()
        return self._spark.readStream.schema(schema).parquet(self._inbox)

    def replay(
        self,
        batches: Iterable[DataFrame],
        job_factory: Callable[[DataFrame], StreamingJob],
        *topics: str,
        extra: StructType = NO_EXTRA_FIELDS,
    ) -> DataFrame:
        """Append the batches to the inbox one at a time, starting and stopping the job for each.

        Returns the records in the given topics with ``run_no``, the number of the run that published them.
        """
        run_outputs = []
        for run_no, batch_df in enumerate(batches, start=1):
            first_offset = self.topics.next_offset()
            self.deliver(batch_df)
            job_factory(self.inbox()).catch_up()
            published_df = self.topics.read(*topics, extra=extra).filter(
                F.col("msg_offset") >= first_offset
            )
            run_outputs.append(published_df.withColumn("run_no", F.lit(run_no)))
        return union_by_name(run_outputs)
