"""Helpers for running kernels in Spark tasks."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelmark.llm.kernels.arrays import SLICE_BYTES, slice_by_bytes


def map_slices(
    texts: Column, kernel: Callable, returns: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``kernel`` to Arrow slices of about ``max_bytes``. It must return one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def run_kernel(batch: pa.Array) -> pa.Array:
        chunks = [
            pa.array(kernel(batch[span]), arrow_type)
            for span in slice_by_bytes(batch, max_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(run_kernel, returns)(texts)


def map_values(texts: Column, func: Callable, returns: str) -> Column:
    """Apply ``func`` to each string or binary value, transferring the data in Arrow batches."""
    return map_slices(texts, lambda batch: [*map(func, batch.to_pylist())], returns)


def map_batches(df: DataFrame, kernel: Callable, returns: str) -> DataFrame:
    """Run a memory-intensive kernel with ``mapInArrow``, then free memory so idle workers hold less."""

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_kernel, returns)


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that unpickles to its value. Plain pickle would need this library on the executors."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
