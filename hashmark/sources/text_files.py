"""Separate header lines from data lines in text files that Spark splits across tasks.

The text source provides no line numbers, and two scans of the same files may be split differently as executors
are added or removed. Each function therefore relies only on the row order within its own scan.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    split,
    url_decode,
)

from hashmark.session import register_module_by_value
from hashmark.sources.folders import Folder

register_module_by_value(__name__)


def with_file_ids(source_df: DataFrame) -> DataFrame:
    """Project a batch or streaming text source to (file_id, line, in_first_block)."""
    return source_df.selectExpr(
        "_metadata.file_path AS file_id",
        "value AS line",
        "_metadata.file_block_start = 0 AS in_first_block",
    )


def select_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return (file_id, line) for the first line of each file."""
    indexed_df = lines_df.filter("in_first_block").withColumn(
        "position", monotonically_increasing_id()
    )
    return indexed_df.groupBy("file_id").agg(min_by("line", "position").alias("line"))


def select_data_lines(lines_df: DataFrame) -> DataFrame:
    """Return (file_id, line) for all lines except each file's header."""
    return lines_df.mapInArrow(_skip_header_lines, "file_id string, line string")


def relative_file_path(spark: SparkSession, base_path: str) -> Column:
    """Decode the `file_id` URL into a path relative to `base_path`."""
    path = url_decode(replace("file_id", lit("+"), lit("%2B")))
    base_depth = len(re.split("/+", Folder(spark, base_path).path.rstrip("/")))
    return split(path, "/+", base_depth + 1)[base_depth]


def _skip_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_file_id = ""
    for batch in batches:
        first_block_file_ids = pc.if_else(batch["in_first_block"], batch["file_id"], "")
        previous_file_ids = pa.concat_arrays(
            [
                pa.array([last_file_id], first_block_file_ids.type),
                first_block_file_ids[:-1],
            ]
        )
        is_header = pc.and_(
            batch["in_first_block"],
            pc.not_equal(first_block_file_ids, previous_file_ids),
        )
        last_file_id = first_block_file_ids[-1].as_py()
        yield batch.select(["file_id", "line"]).filter(pc.invert(is_header))
