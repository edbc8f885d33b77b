"""Lookup joins that use a broadcast or salted join depending on the measured size of the lookup table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from hazeline.workspace import checkpoint

BROADCAST_SETTING = "spark.hazeline.broadcastBytes"
BROADCAST_BYTES = 64 << 20

# Skew detection hashes join keys into this many buckets and checks the largest ones for hot keys.
KEY_BUCKETS = 2**16
MAX_HOT_BUCKETS = 256
# A stream's keys cannot be counted in advance, so every key gets this many salts.
STREAM_SALTS = 32


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on `keys` between two aliased DataFrames."""
    return expr(
        " AND ".join(f"{left_alias}.{key} <=> {right_alias}.{key}" for key in keys)
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the estimated size of `lookup` is within `spark.hazeline.broadcastBytes`. Runs a Spark job."""
    size_exprs = [str(8 * (len(lookup.columns) + 1))]
    for column, dtype in lookup.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({column}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(string({column})), 0)")
    size_bytes = lookup.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()[0][0]
    return size_bytes <= int(
        lookup.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )


def _salts_per_key(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return the number of salts each key needs so that no task gets more than an even share of `df`."""
    if df.isStreaming:
        return lit(STREAM_SALTS)
    bucket = pmod(xxhash64(*join_keys), lit(KEY_BUCKETS))
    bucket_counts = checkpoint(df.groupBy(bucket).count())
    total_rows = bucket_counts.agg(F.sum("count")).first()[0]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(lit(False), 1)
    for bucket_id, row_count in bucket_counts.orderBy(desc("count")).take(
        MAX_HOT_BUCKETS
    ):
        if row_count * num_partitions > total_rows:
            num_salts = num_salts.when(
                bucket == bucket_id,
                math.ceil(2 * row_count * num_partitions / total_rows),
            )
    return num_salts.otherwise(1)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
    key_source_df: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a batch or streaming DataFrame with a lookup table, handling skewed join keys.

    A small lookup is broadcast; pass `small` to reuse an earlier `fits_broadcast` result. Otherwise the join is
    salted: keys are counted in `df`, or in `key_source_df` if given as a cheaper proxy, and the lookup rows for
    hot keys are replicated once per salt. The salt is derived from the partition ID, which also distributes
    duplicate rows and, unlike a random salt, is stable across task retries.
    """
    if fits_broadcast(lookup) if small is None else small:
        return df.join(broadcast(lookup), list(join_keys), how)
    if df.select(*join_keys).dtypes != lookup.select(*join_keys).dtypes:
        raise TypeError(
            f"The keys {list(join_keys)} must have the same types on both sides"
        )
    num_salts = _salts_per_key(
        df if key_source_df is None else key_source_df, join_keys
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    return salted.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def join_country(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Rename `country` to `code` and add `country_name`, returning one row per exact match in the lookup."""
    country_names = country_codes.selectExpr("code", "country AS country_name")
    return join_lookup(df.withColumnRenamed("country", "code"), country_names, ["code"])


def replace_country_codes(totals: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Replace the code in `country` with the country name, returning one row per exact match in the lookup.

    Intended for data already aggregated by country, which has no skew, so Spark can choose the join strategy.
    """
    return (
        totals.withColumnRenamed("country", "code")
        .join(country_codes.select("code", "country"), "code")
        .drop("code")
    )
