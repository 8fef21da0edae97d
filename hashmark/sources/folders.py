"""Folder utilities for any Spark-supported file system, and shared scratch space for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder accessed through the same Hadoop FileSystem that Spark uses for its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(path)
        self._files = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._files.makeQualified(location)
        self.path: str = self._location.toString()
        self._temporary = False

    def create(self, temporary: bool = False) -> None:
        """Create the folder. A temporary folder must not already exist and is deleted when the application exits."""
        if temporary and self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        if temporary:
            self._files.deleteOnExit(self._location)
            self._temporary = True

    def release(self) -> None:
        """Delete a temporary folder early. Only the instance that created it can do so."""
        if not self._temporary:
            raise PermissionError(f"{self.path} was not created as a temporary folder.")
        self._files.delete(self._location, True)

    def is_vacant(self) -> bool:
        """Return True if the path doesn't exist or is an empty folder."""
        return not (
            self._files.exists(self._location)
            and self._files.listStatusIterator(self._location).hasNext()
        )

    def contains(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._location, name))

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._hadoop_path(self._location, name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under the folder that match `pattern`, or an empty list if the folder is missing."""
        matches = self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in matches or [])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hashmark-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subfolder of the shared folder and return its path. It is deleted when the application exits."""
    return create_temporary_folder(spark, label).path


def create_temporary_folder(spark: SparkSession, label: str) -> Folder:
    """Create a scratch folder that the caller can delete early with `release`."""
    folder = Folder(
        spark, f"{get_shared_folder(spark)}/hashmark-{label}-{uuid.uuid4().hex}"
    )
    folder.create(temporary=True)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed once and survives executor loss."""
    return write_and_reread(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


def write_and_reread(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context, preserving its partitioning. Lost blocks are reloaded from a checkpoint."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    cached_df = rows.checkpoint().cache()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
