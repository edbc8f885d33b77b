"""Exact deduplication by a tree merge of sorted digest runs, using only native Spark expressions.

Each input partition pre-aggregates its documents into sorted runs of (digest, witness, keeper, size) entries, one run
per digest range. In round r, partitions whose ids differ only in digit r (in base `fan_in`) exchange their runs, and
runs for the same range are merged, leaving one entry per text with its smallest id. Before the shuffle, each run is
split into `fan_in` subranges, each with its own merge-tree root. Run length therefore stays stable across rounds, and
the last round has the same parallelism as the first.

Text is never shuffled, and a merge sees at most `fan_in` entries per text regardless of its duplicate count.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from hazeline.llm.corpus import filter_kept_documents, read_corpus_table, row_key
from hazeline.llm.stages import salted_join, store

# Matches any run of ASCII whitespace except a single space, where the replacement would be a no-op.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
PREFIX_BITS = 60


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each document's row key, partition id, normalised-text SHA-256 and a second hash to detect collisions."""
    text = regexp_replace(
        coalesce(col("text").cast("string"), lit("")), IRREGULAR_WHITESPACE_PATTERN, " "
    )
    return docs.select(row_key(), text.alias("text")).select(
        "row_key",
        spark_partition_id().alias("holder"),
        unhex(sha2("text", 256)).alias("digest"),
        xxhash64(octet_length("text"), "text").alias("witness"),
    )


def _build_initial_runs(fingerprints: DataFrame, bits: int) -> DataFrame:
    entries = fingerprints.groupBy("holder", "digest", "witness").agg(
        F.min("row_key").alias("keeper"), count("*").alias("size")
    )
    prefix = conv(substring(F.hex("digest"), 1, PREFIX_BITS // 4), 16, 10).cast("long")
    entry = struct(prefix.alias("prefix"), "digest", "witness", "keeper", "size")
    digest_range = shiftright(prefix, PREFIX_BITS - bits).alias("digest_range")
    return entries.groupBy("holder", digest_range).agg(
        sort_array(collect_list(entry)).alias("run")
    )


def _merge_round(runs: DataFrame, fan_in: int, bits: int) -> DataFrame:
    """Split the runs by the leading `bits` digest bits, and merge each range across `fan_in` adjacent partitions."""
    run = col("run")
    starts = col("starts")
    digest_range = col("digest_range")

    def is_group_start(index: Column) -> Column:
        entry = run[index]
        previous = get(run, index - 1)
        return (
            (index == 0)
            | (entry.digest != previous.digest)
            | (entry.witness != previous.witness)
        )

    def merge_group(start: Column, index: Column) -> Column:
        duplicates = F.slice(
            run, start + 1, coalesce(get(starts, index + 1), F.size(run)) - start
        )
        size = aggregate(
            duplicates, lit(0).cast("long"), lambda total, entry: total + entry["size"]
        )
        return run[start].withField("size", size)

    subrange = explode(
        sequence(digest_range * fan_in, digest_range * fan_in + fan_in - 1)
    )
    subrun = F.filter(
        run, lambda entry: shiftright(entry.prefix, PREFIX_BITS - bits) == digest_range
    )
    split = runs.select(
        expr(f"holder div {fan_in}").alias("holder"),
        subrange.alias("digest_range"),
        "run",
    )
    merged = split.groupBy("holder", "digest_range").agg(
        sort_array(flatten(collect_list(subrun))).alias("run")
    )
    with_starts = merged.filter("size(run) > 0").withColumn(
        "starts", F.filter(sequence(lit(0), F.size(run) - 1), is_group_start)
    )
    return with_starts.select(
        "holder", "digest_range", transform(starts, merge_group).alias("run")
    )


def merge_runs(
    fingerprints: DataFrame, fan_in: int = 16, run_length: int = 1024
) -> DataFrame:
    """Return one row per distinct text in `fingerprints`: digest, witness, keeper (the minimum row key) and size.

    Entries merge only if both the digest and the second hash (witness) match, so a digest collision cannot drop a row.
    `fan_in` must be a power of two; with 2 the rounds form binomial trees. Runs hold up to about `run_length` entries.
    """
    if fan_in < 2 or fan_in & (fan_in - 1):
        raise ValueError("fan_in must be a power of two, and at least 2")
    max_partition_id, max_rows = (
        fingerprints.groupBy("holder")
        .count()
        .agg(F.max("holder"), F.max("count"))
        .first()
    )
    num_partitions = (max_partition_id or 0) + 1
    bits = ((max_rows or 0) // run_length).bit_length()
    runs = _build_initial_runs(fingerprints, bits)
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / fan_in)
        bits = bits + fan_in.bit_length() - 1
        runs = _merge_round(runs, fan_in, bits)
    return runs.select(inline("run")).drop("prefix")


def _mark_duplicates(docs: DataFrame, fan_in: int) -> DataFrame:
    fingerprints = store(compute_fingerprints(docs), "text-digests")
    groups = merge_runs(fingerprints, fan_in).filter("size > 1")
    canonical_key = coalesce("keeper", "row_key")
    return salted_join(
        fingerprints.drop("holder"),
        groups,
        ["digest", "witness"],
        by="row_key",
        how="left",
    ).select(
        "row_key",
        "row_key.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (canonical_key == col("row_key")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def find_exact_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Flag exact duplicates, returning doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty. Each
    group keeps its smallest id, with null ids sorting last. Rows with the same id and text all count towards
    `group_size` and get the same `kept` value.
    """
    return _mark_duplicates(docs, fan_in).drop("row_key")


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `find_exact_duplicates` group, preserving all columns."""
    return filter_kept_documents(
        docs, _mark_duplicates(docs, fan_in).filter("group_size > 1")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW equal AS (PARTITION BY text)
"""
