"""Scratch folders and atomic writes on the cluster's shared file system.

This module never overwrites a file and only deletes folders created by the current process.
"""

import json
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from py4j.java_gateway import JavaClass
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from brewflow.session import is_local

# Scratch folders created so far in the innermost ``scratch_scope``.
_scoped_folders: ContextVar[list["SharedPath"] | None] = ContextVar(
    "scoped_folders", default=None
)


class SharedPath:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._class("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def is_on_local_disk(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern, fetching all matches from the JVM in a single call."""
        statuses = self._fs.globStatus(self._path)
        if statuses is None:
            return []
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            self._class("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\n")
            .splitlines()
        )

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"Cannot create {self._path}")

    def rename(self, target: str) -> None:
        if not self._fs.rename(
            self._path, self._class("org.apache.hadoop.fs.Path")(target)
        ):
            raise OSError(f"Cannot rename {self._path} to {target}")

    def read_json(self) -> dict:
        stream = self._fs.open(self._path)
        try:
            return json.loads(
                self._class("org.apache.hadoop.io.IOUtils").readFullyToByteArray(stream)
            )
        finally:
            stream.close()

    def write_new_json(self, content: dict) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()

    def _class(self, name: str) -> JavaClass:
        return getattr(self._jvm, name)

    def _remove(self) -> None:
        self._fs.delete(self._path, True)

    def _remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="brewflow-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the shared root, deleted when its scope exits or, if unscoped, when the application ends."""
    path = f"{get_shared_root(spark)}/brewflow-{purpose}-{uuid.uuid4().hex}"
    folder = SharedPath(spark, path)
    folder.make_folder()
    if (scope_folders := _scoped_folders.get()) is None:
        folder._remove_at_exit()
    else:
        scope_folders.append(folder)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block so they do not accumulate in a streaming job."""
    scope_folders: list[SharedPath] = []
    token = _scoped_folders.set(scope_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            folder._remove()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to an empty folder (a scratch folder by default) and read it back.

    Unlike a cache, the result survives executor loss and does not need to be unpersisted.
    """
    path = folder or create_scratch_folder(rows.sparkSession, "rows")
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with(
    rows: DataFrame, folder: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate ``metrics`` observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_columns), folder)
    return materialized_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).select().to(schema).limit(0)


def load_or_init_settings(
    spark: SparkSession, path: str, default_factory: Callable[[], dict]
) -> dict:
    """Load settings from a JSON file, first creating it from ``default_factory`` if it does not exist."""
    file = SharedPath(spark, path)
    if not file.exists():
        temp_file = SharedPath(spark, f"{path}.{uuid.uuid4().hex}")
        temp_file.write_new_json(default_factory())
        temp_file.rename(path)
    return file.read_json()


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write in a :class:`CommitFolder`."""

    number: int
    label: str
    path: str


class CommitFolder:
    """A folder of numbered subfolders, each committed atomically.

    Spark writes to a hidden staging folder, which is renamed on commit. Each label is committed at most once, so
    retries after a failure are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own: set[Commit] = set()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        names = [
            path.rpartition("/commit=")[2]
            for path in SharedPath(self.spark, f"{self.path}/commit=*").matches()
        ]
        return sorted(self._commit_named(name) for name in names)

    def find(self, label: str | None) -> Commit | None:
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def next_number(self) -> int:
        return max((commit.number for commit in self.commits()), default=-1) + 1

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a new hidden staging path. Uncommitted data is deleted on exit."""
        path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            SharedPath(self.spark, path)._remove()

    def commit(
        self, staging_path: str, label: str | None = None, number: int | None = None
    ) -> Commit:
        """Commit the staged data unless ``label`` is already committed. Return the new or existing commit."""
        label = label or uuid.uuid4().hex
        commits = self.commits()
        if existing_commit := next(
            (commit for commit in commits if commit.label == label), None
        ):
            return existing_commit
        if number is None:
            number = commits[-1].number + 1 if commits else 0
        commit = self._commit_named(f"{number:010d}-{label}")
        SharedPath(self.spark, staging_path).rename(commit.path)
        self._own.add(commit)
        return commit

    def write(self, rows: DataFrame, label: str | None = None) -> Commit:
        """Write a DataFrame as Parquet and commit it."""
        with self.draft() as staging_path:
            rows.write.parquet(staging_path)
            return self.commit(staging_path, label)

    def read(self) -> DataFrame:
        """Read the rows from all commits."""
        return self.spark.read.parquet(self.path).drop("commit")

    def prune(self, keep: Collection[Commit]) -> None:
        """Delete the commits created by this instance, except those in ``keep``."""
        for commit in self._own.difference(keep):
            SharedPath(self.spark, commit.path)._remove()
            self._own.remove(commit)

    def _commit_named(self, name: str) -> Commit:
        number, label = name.split("-", 1)
        return Commit(int(number), label, f"{self.path}/commit={name}")
