"""Shared Spark helpers for memory management, checkpointing, skewed joins and array aggregation."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import wraps
from typing import ParamSpec, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from hazeline.llm.arrays import to_lists
from hazeline.workspace import new_scratch_path, temporary_path

SLICE_VALUES = 4096

CheckpointFn = Callable[[DataFrame, str], DataFrame]
P = ParamSpec("P")
T = TypeVar("T")


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releasing_memory(function: Callable[P, T]) -> Callable[P, T]:
    """Decorate a function to release unused memory on return, so the driver does not retain its peak allocation."""

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        result = function(*args, **kwargs)
        _release_memory()
        return result

    return wrapper


def with_memory_release(
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Wrap a `mapInArrow` function to release unused memory when it finishes.

    Python workers are reused, and each would otherwise retain its peak allocation.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map_fn(batches)
        _release_memory()

    return wrapper


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint `rows` to shared storage, so that executor loss does not trigger recomputation."""
    return _checkpoint_to_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def scratch_tables() -> Iterator[CheckpointFn]:
    """Yield a checkpoint function like `store` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def checkpoint(rows: DataFrame, purpose: str) -> DataFrame:
            return _checkpoint_to_parquet(
                rows, stack.enter_context(temporary_path(rows.sparkSession, purpose))
            )

        yield checkpoint


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join arbitrarily skewed `rows` with a large lookup table that has unique join keys.

    Rows are salted with a hash of the column `by`, and each lookup row is replicated once per salt observed for its
    key. This spreads hot keys across tasks without needlessly replicating rare keys.
    """
    salted = rows.withColumn(
        "salt", pmod(xxhash64(by), lit(get_shuffle_partitions(rows)))
    )
    salted_lookup = salted.select(*on, "salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "salt"], how).drop("salt")


def sum_partition_arrays(
    rows: DataFrame, summarise: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> DataFrame:
    """Apply `summarise` to each partition and sum the arrays element-wise, without collecting the result.

    Each output row holds a `slice` index and its `total`, an array of `SLICE_VALUES` sums. All-zero slices may be
    omitted.
    """

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = summarise(batches).astype(np.float64, copy=False).ravel()
        slices = np.pad(values, (0, -len(values) % SLICE_VALUES)).reshape(
            -1, SLICE_VALUES
        )
        nonzero_idx = np.flatnonzero(slices.any(axis=1))
        lists = to_lists(
            slices[nonzero_idx].ravel(), np.arange(len(nonzero_idx) + 1) * SLICE_VALUES
        )
        yield pa.record_batch({"slice": nonzero_idx, "part": lists})

    partial_sums = rows.mapInArrow(
        with_memory_release(emit_slices), "slice bigint, part array<double>"
    )
    elementwise_sum = vector_to_array(Summarizer.sum(array_to_vector(col("part"))))
    return partial_sums.groupBy("slice").agg(elementwise_sum.alias("total"))


@releasing_memory
def sum_over_partitions(
    rows: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: Sequence[int],
) -> np.ndarray:
    """Apply `summarise` to each partition and return the element-wise sum of the fixed-shape arrays.

    The arrays are shuffled in slices, so the driver collects only the final sum, regardless of the partition count.
    """
    size = int(np.prod(shape))
    total = np.zeros((-(-size // SLICE_VALUES), SLICE_VALUES))
    for batch in sum_partition_arrays(rows, summarise).toArrow().to_batches():
        total[batch["slice"].to_numpy()] = (
            batch["total"].flatten().to_numpy().reshape(-1, SLICE_VALUES)
        )
    return total.ravel()[:size].reshape(shape)
