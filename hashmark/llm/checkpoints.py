"""Checkpoint intermediate results to shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from hashmark.sources.folders import (
    Folder,
    materialize,
    create_temporary_folder,
    write_and_reread,
)

# Maximum row count for broadcasting a lookup table, such as one with a row per language.
MAX_LOOKUP_ROWS = 10_000

# Clean up shuffle files after each write and keep Arrow text batches small. Neither setting affects results.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

# Either `written` or a bound `Interim.written`.
CheckpointWriter = Callable[[DataFrame, str], DataFrame]


def written(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint `rows` and return a DataFrame that reads from the checkpoint."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, label)


def lookup(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if it has at most `MAX_LOOKUP_ROWS` rows."""
    checkpoint_df = written(rows, label)
    return (
        broadcast(checkpoint_df)
        if checkpoint_df.count() <= MAX_LOOKUP_ROWS
        else checkpoint_df
    )


class Interim:
    """Context manager for temporary checkpoints, which are deleted on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, Folder] = {}

    def __enter__(self) -> "Interim":
        return self

    def __exit__(self, *_) -> None:
        for checkpoint_df in list(self._folders):
            self.release(checkpoint_df)

    def written(self, rows: DataFrame, label: str) -> DataFrame:
        folder = create_temporary_folder(rows.sparkSession, label)
        with freeing_shuffles(rows.sparkSession):
            checkpoint_df = write_and_reread(
                rows, f"{folder.path}/rows", compression="zstd"
            )
        self._folders[checkpoint_df] = folder
        return checkpoint_df

    def release(self, copy: DataFrame) -> None:
        """Delete one of this context's checkpoints immediately."""
        self._folders.pop(copy).release()


@contextmanager
def freeing_shuffles(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Apply `WRITE_CONF` and any `overrides` within the block, restoring the previous values on exit."""
    conf = {**WRITE_CONF, **(overrides or {})}
    previous_conf = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)
