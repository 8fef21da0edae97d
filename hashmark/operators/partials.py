"""Aggregation of a DataFrame into one fixed-shape NumPy array, as needed by each pass of an iterative fit."""

import json
import math
from collections.abc import Callable, Iterator
from typing import Any, Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hashmark.session import register_module_by_value

register_module_by_value(__name__)

# Partial results from up to this many tasks are collected directly, which saves one stage per pass.
MAX_DIRECT_COLLECT_TASKS = 8
# Approximate number of partial arrays that each task merges during tree aggregation on the executors.
ARRAYS_PER_TASK = 16

_REDUCERS = {"sum": (np.add, 0.0), "max": (np.maximum, -np.inf)}


def reduce_to_array(
    df: DataFrame,
    shape: tuple[int, ...],
    update: Callable[[np.ndarray, list[np.ndarray]], None],
    combine: Literal["sum", "max"] = "sum",
) -> np.ndarray:
    """Build one partial array per partition by calling `update` with each batch's columns, then merge the arrays.

    Tasks emit only the entries they changed. With many tasks, the entries are first merged in a shuffle, so the data
    collected to the driver is bounded by `shape` regardless of the input size.
    """
    ufunc, identity = _REDUCERS[combine]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial = np.full(shape, identity)
        for batch in batches:
            update(partial, [column.to_numpy() for column in batch.columns])
        changed_indices = np.flatnonzero(partial != identity)
        yield pa.record_batch(
            [changed_indices, partial.ravel()[changed_indices]], ["slot", "value"]
        )

    partials_df = df.mapInArrow(aggregate_partition, "slot bigint, value double")
    if df.rdd.getNumPartitions() > MAX_DIRECT_COLLECT_TASKS:
        partials_df = partials_df.groupBy("slot").agg({"value": combine})
    indices, values = (column.to_numpy() for column in partials_df.toArrow().columns)
    result = np.full(shape, identity)
    ufunc.at(result.ravel(), indices, values)
    return result


def sum_and_finalize(
    df: DataFrame,
    shape: tuple[int, ...],
    update: Callable[[np.ndarray, list[np.ndarray]], None],
    finalize: Callable[[np.ndarray], Any],
) -> Any:
    """Sum partial arrays like `reduce_to_array`, but collect only `finalize(total)`, serialized as JSON.

    Use this when the array is much larger than the final result. The arrays are summed on the executors by tree
    aggregation, merging a few per task at each stage until one remains.
    """

    def aggregate_rows(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in batches:
            update(sums, [column.to_numpy() for column in batch.columns])
        return sums

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in batches:
            for nonzero_mask, values in zip(*batch.columns):
                indices = np.flatnonzero(
                    np.unpackbits(np.frombuffer(nonzero_mask.as_buffer(), np.uint8))
                )
                sums.ravel()[indices] += np.frombuffer(values.as_buffer())
        return sums

    def serialize_partial(sums: np.ndarray) -> pa.RecordBatch:
        nonzero_mask = sums != 0
        return pa.record_batch(
            [[np.packbits(nonzero_mask).tobytes()], [sums[nonzero_mask].tobytes()]],
            ["filled", "sums"],
        )

    def finalize_and_serialize(sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([[json.dumps(finalize(sums))]], ["conclusion"])

    def map_partitions(
        input_df: DataFrame, aggregate: Callable, serialize: Callable, schema: str
    ) -> DataFrame:
        return input_df.mapInArrow(
            lambda batches: iter([serialize(aggregate(batches))]), schema
        )

    num_partitions, aggregate = df.rdd.getNumPartitions(), aggregate_rows
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / ARRAYS_PER_TASK)
        df, aggregate = (
            map_partitions(
                df, aggregate, serialize_partial, "filled binary, sums binary"
            ).repartition(num_partitions),
            merge_partials,
        )
    ((result_json,),) = map_partitions(
        df, aggregate, finalize_and_serialize, "conclusion string"
    ).collect()
    return json.loads(result_json)
