"""Maintenance of the observations table: deduplication, compaction and export by country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, input_file_name

from hazeline import sql_fragments as sql
from hazeline.functions.clock import timestamp_to_utc_date
from hazeline.operators.joins import join_country, join_lookup
from hazeline.sources.appended import FolderTable
from hazeline.sources.folders import Folder
from hazeline.sources.replaced import OverwriteTable
from hazeline.sources.tables import read_analysis_observations, read_table
from hazeline.workspace import checkpoint, new_scratch_path

TARGET_FILE_BYTES = 256 << 20
# Approximate size of one observation in a compressed Parquet file.
ESTIMATED_ROW_BYTES = 50


def write_deduplicated(observations: DataFrame, target_path: str) -> DataFrame:
    """Deduplicate rows ignoring `ts`, write them to the new directory `target_path` and read them back.

    Each output row has the earliest `ts` and the number of occurrences in `copies`. Deduplication is idempotent.
    """
    dedup_cols = observations.drop("ts", "copies").columns
    copy_count = F.sum("copies") if "copies" in observations.columns else count("*")
    aggregated = observations.groupBy(*dedup_cols).agg(
        F.min("ts").alias("ts"), copy_count.alias("copies")
    )
    deduplicated = aggregated.select("ts", *dedup_cols, "copies")
    deduplicated.write.parquet(target_path)
    return observations.sparkSession.read.schema(deduplicated.schema).parquet(
        target_path
    )


def _stage_compacted(
    observations: DataFrame, table: OverwriteTable, file_bytes: int, row_bytes: int
) -> str:
    """Stage compacted files, one task each so large days are written in parallel. Raise on a row count mismatch."""
    with_day = observations.withColumn("day", timestamp_to_utc_date())
    day_stats = checkpoint(
        with_day.groupBy("day")
        .agg(
            count("*").alias("_rows"),
            expr(f"ceil(count(*) * {row_bytes} / {file_bytes}) AS _files"),
        )
        .withColumn("_last_file", F.sum("_files").over(Window.orderBy("day")))
    )
    expected_rows, num_files = day_stats.selectExpr(
        "coalesce(sum(_rows), 0)", "coalesce(sum(_files), 1)"
    ).first()
    file_no = expr(
        "int(_last_file - pmod(xxhash64(ts, lat, lon, spark_partition_id()), _files))"
    )
    repartitioned = (
        join_lookup(with_day, day_stats, ["day"])
        .select(*with_day.columns, file_no.alias("_file"))
        .repartitionById(num_files, "_file")
        .drop("_file")
        .sortWithinPartitions("day", "ts")
    )
    staged = table.stage(repartitioned)
    if (written_rows := table.count_staged(staged)) != expected_rows:
        raise RuntimeError(
            f"Compaction wrote {written_rows} of {expected_rows} rows; the table is unchanged"
        )
    return staged


def compact(
    observations: DataFrame,
    target_path: str,
    file_bytes: int = TARGET_FILE_BYTES,
    row_bytes: int = ESTIMATED_ROW_BYTES,
) -> OverwriteTable:
    """Compact observations into UTC day partitions, using as few time-sorted files of `file_bytes` as possible.

    The result is committed to `target_path` only if its row count matches the input.
    """
    table = OverwriteTable(observations.sparkSession, target_path, partition_by="day")
    table.take_over(_stage_compacted(observations, table, file_bytes, row_bytes))
    return table


def compact_in_place(
    table: FolderTable,
    file_bytes: int = TARGET_FILE_BYTES,
    row_bytes: int = ESTIMATED_ROW_BYTES,
) -> list[str]:
    """Compact the small files of an ingested table and return the day partitions that were rewritten.

    Run this while the stream is stopped. A concurrent append to those partitions makes it fail without committing.
    """
    folder = Folder(table.spark, table.path)
    daily_table = OverwriteTable(
        table.spark, table.path, "day", f"{table.schema}, day date"
    )
    usage = {day: folder.usage(day) for day in daily_table.parts()}
    days_to_compact = [
        day
        for day, (num_files, total_bytes) in usage.items()
        if num_files > 1 and total_bytes < num_files * file_bytes / 4
    ]
    if days_to_compact:
        staged = _stage_compacted(
            daily_table.read_partitions(set(days_to_compact)),
            daily_table,
            file_bytes,
            row_bytes,
        )
        if any(folder.usage(day) != usage[day] for day in days_to_compact):
            raise RuntimeError(
                f"{table.path} was appended to while it was compacted, and is unchanged"
            )
        daily_table.take_over(staged, keep_others=True)
        table.refresh()
    return days_to_compact


def describe_day_partitions(table: OverwriteTable) -> DataFrame:
    """Return summary statistics and the file count for each day partition of a compacted table."""
    per_file = table.read().groupBy("day", "country", input_file_name().alias("file"))
    file_stats = per_file.agg(
        count("*").alias("row_count"),
        F.sum("pm10").alias("pm10_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return file_stats.groupBy("day").agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("country").alias("countries"),
        F.sum("pm10_sum").alias("pm10_sum"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        count_distinct("file").alias("file_count"),
    )


def export_by_country(
    df: DataFrame, country_codes: DataFrame, target_path: str
) -> DataFrame:
    """Overwrite and return the export of rows matching `country_codes`, with country names, partitioned by code."""
    # Partition paths cannot distinguish an empty code from null, so the data files store the code too.
    enriched = join_country(df, country_codes).withColumn("country_code", col("code"))
    table = OverwriteTable(df.sparkSession, target_path, partition_by="country_code")
    table.replace(enriched)
    return table.read().select("code", "country_name", *df.drop("country").columns)


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations with duplicate deliveries removed."""
    return write_deduplicated(
        read_table(spark, data_dir, "observations"),
        new_scratch_path(spark, "deduplicated"),
    )


def export_country_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the PM10 and NO2 readings used for analysis, partitioned by country."""
    columns = (
        "country",
        "ts",
        "location_name",
        "lat",
        "lon",
        "pollution_dt",
        "pm10",
        "no2",
    )
    observations = read_analysis_observations(spark, data_dir).select(*columns)
    return export_by_country(
        observations,
        read_table(spark, data_dir, "country_codes"),
        new_scratch_path(spark, "export"),
    )


DEDUPE_OBSERVATIONS_SQL = "SELECT min(ts) AS ts, * EXCLUDE (ts), count(*) AS copies FROM observations GROUP BY ALL"

EXPORT_COUNTRY_FOLDERS_SQL = f"""
SELECT code, c.country AS country_name, ts, location_name, lat, lon, pollution_dt, pm10, no2
FROM {sql.ANALYSIS_OBSERVATIONS} o JOIN country_codes c ON c.code = o.country
"""
