"""Hadoop file system helpers and scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for use outside Hadoop."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        # Join the names in the JVM: one Py4J call per name takes seconds for thousands of entries.
        statuses = self._files.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._files.exists(self._path.suffix(f"/{name}"))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this folder."""
        if not self._files.rename(
            self._path.suffix(f"/{name}"), self._path.suffix(f"/{new_name}")
        ):
            raise OSError(f"{name} in {self._path.toString()} cannot be renamed")

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a handle to a uniquely named subfolder without creating it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        return ManagedFolder(self._files, self._path.suffix(f"/{name}"))


class ManagedFolder:
    """A uniquely named folder owned by this run. The library never deletes any other folder."""

    def __init__(self, files, path) -> None:
        self._files, self._path = files, path
        self.name: str = path.getName()
        self.path: str = path.toString()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def publish_as(self, name: str) -> ManagedFolder:
        """Commit the folder by renaming it to ``name``, which must not already exist."""
        target = self._path.getParent().suffix(f"/{name}")
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise FileExistsError(f"{target.toString()} exists already")
        return ManagedFolder(self._files, target)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def _create_managed_scratch(spark: SparkSession, prefix: str) -> ManagedFolder:
    folder = HadoopPath(spark, get_checkpoint_folder(spark)).new_folder(prefix)
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    return _create_managed_scratch(spark, prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    Use this for a result that several downstream steps read. It is computed once, survives
    executor loss, and has size statistics, so Spark broadcasts it only if it is small.
    """
    return IterationStore().stage(df)


class IterationStore:
    """Scratch storage for iterative algorithms that retains only the latest iteration's result."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but delete the previous result, which must not be read again."""
        spark = df.sparkSession
        previous_folder = self._folder
        self._folder = _create_managed_scratch(spark, "staged")
        path = f"{self._folder.path}/rows"
        df.write.parquet(path)
        if previous_folder:
            previous_folder.remove()
        return spark.read.schema(df.schema).parquet(path)
