"""Helpers for reading the documents table, building row keys and applying keep/drop decisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from hazeline.llm.stages import store
from hazeline.operators.joins import fits_broadcast
from hazeline.sources.tables import table_path

ROW_KEY = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the byte limit for Arrow batches sent to Python, unless the session already sets one.

    Long texts fill the default 64 MiB batch, and each task holds several off-heap copies of it.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `extra_cols` and the sanitised text, and limit the Arrow batch size for a downstream Python UDF."""
    limit_arrow_batches(docs.sparkSession)
    return docs.select(*extra_cols, sanitise_text())


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id` modulo `num_folds` equals `fold`. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def row_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids, and sorts by id with nulls last."""
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(
        is_null_id, doc_id(), xxhash64(col("text").cast("string")).alias("text_hash")
    ).alias("row_key")


def join_on_row_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialised table on `row_key`, broadcasting it if it fits to avoid shuffling text."""
    right = broadcast(lookup) if fits_broadcast(lookup) else lookup
    return docs.join(right, row_key() == lookup["row_key"], how)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the documents rejected by `decisions` (`row_key`, `kept`), and deduplicate kept ones on id and text."""
    key_stats = decisions.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("times")
    )
    affected_keys = store(
        key_stats.filter("NOT kept OR times > 1"), "surplus-documents"
    )
    unaffected_docs = join_on_row_key(
        docs, affected_keys.select("row_key"), "left_anti"
    )
    duplicate_keys = affected_keys.filter("kept").select("row_key")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        join_on_row_key(docs, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
