from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from hashmark.llm.checkpoints import WRITE_CONF


@pytest.fixture
def shuffled_bytes(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the total size in bytes of the shuffle files created by each Parquet write."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    original_parquet = DataFrameWriter.parquet
    sizes = []

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def write_and_measure(writer: DataFrameWriter, *args, **kwargs) -> None:
        existing_files = list_shuffle_files()
        original_parquet(writer, *args, **kwargs)
        sizes.append(0)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                sizes[-1] += file.stat().st_size

    monkeypatch.setitem(
        WRITE_CONF, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false"
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    return sizes
