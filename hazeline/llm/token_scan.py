"""Per-document token counts for flat, unindexed token files.

Each file contains only fixed-width ids, with a separator id after each document. Files are split into blocks that
are scanned for separators independently. A block determines the length of every document that ends in it except the
first, which may start in an earlier block. A prefix scan over one summary row per block supplies that start offset
and the number of preceding documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    expr,
    input_file_name,
    lit,
    posexplode,
    raise_error,
    sequence,
    size,
    when,
)

from hazeline.llm.arrays import to_lists
from hazeline.llm.raw_files import open_file
from hazeline.llm.stages import get_shuffle_partitions, store

_SEPARATOR_SCHEMA = "path string, first bigint, length bigint, separators array<bigint>"


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` and `length` in bytes of the files in a folder or matching a glob pattern."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(input_file_name().alias("path"), "length")
    )


def _find_separators(
    batches: Iterator[pa.RecordBatch], separator: int, id_type: np.dtype, block_ids: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, block in enumerate(batch.to_pylist()):
            count = min(block_ids, block["length"] - block["first"])
            with open_file(block["path"]) as file:
                data = file.read_at(
                    count * id_type.itemsize, block["first"] * id_type.itemsize
                )
            offsets = block["first"] + np.flatnonzero(
                np.frombuffer(data, id_type, count) == separator
            )
            yield batch.slice(row_idx, 1).append_column(
                "separators", to_lists(offsets, np.array([0, len(offsets)]))
            )


def scan_documents(
    files: DataFrame, separator: int, id_type: str = "<u2", block_ids: int = 1 << 20
) -> DataFrame:
    """Return one row per document in `files` (`path`, `length`): path, ordinal, start, n_tokens and terminated.

    `ordinal` and `start` are the document's index and token offset within its file. `n_tokens` excludes the
    separator, so consecutive separators produce a document with 0 tokens. Ids after a file's last separator form a
    document with `terminated` set to false. Empty files yield no documents, the file list is deduplicated, and rows
    with nulls are dropped. A file whose length is not a multiple of the id width raises an error.
    """
    dtype, length = np.dtype(id_type), col("length")
    size_error = raise_error(
        concat("path", lit(f" is not a sequence of {dtype.itemsize}-byte ids"))
    )
    num_ids = when(
        length % dtype.itemsize == 0, expr(f"length div {dtype.itemsize}")
    ).otherwise(size_error)
    valid_files = (
        files.select("path", "length")
        .dropna()
        .filter(length > 0)
        .distinct()
        .withColumn("length", num_ids)
    )
    start = explode(sequence(lit(0).cast("long"), length - 1, lit(block_ids))).alias(
        "first"
    )
    blocks = valid_files.select("path", start, "length").repartition(
        get_shuffle_partitions(files), "path", "first"
    )
    scan_blocks = partial(
        _find_separators, separator=separator, id_type=dtype, block_ids=block_ids
    )
    scanned = store(blocks.mapInArrow(scan_blocks, _SEPARATOR_SCHEMA), "separators")

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stats = scanned.select(
        "path",
        "first",
        size("separators").alias("n"),
        array_max("separators").alias("last"),
    )
    prefix_stats = stats.select(
        "path",
        "first",
        coalesce(F.sum("n").over(preceding_window), lit(0)).alias("documents_before"),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias(
            "separator_before"
        ),
    )
    is_last_block = col("first") + block_ids >= length
    ends = when(is_last_block, array_append("separators", length)).otherwise(
        col("separators")
    )
    bounds = arrays_zip(
        ends.alias("end"),
        array_prepend("separators", col("separator_before")).alias("before"),
    )
    doc_spans = scanned.join(prefix_stats, ["path", "first"]).select(
        "*", posexplode(bounds).alias("number", "bounds")
    )
    return doc_spans.selectExpr(
        "path",
        "documents_before + number AS ordinal",
        "bounds.before + 1 AS start",
        "bounds.end - bounds.before - 1 AS n_tokens",
        "bounds.end < length AS terminated",
    ).filter("terminated OR n_tokens > 0")


def count_tokens(documents: DataFrame) -> DataFrame:
    """Aggregate `scan_documents` output by file into document count, total tokens and maximum document length."""
    return documents.groupBy("path").agg(
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
