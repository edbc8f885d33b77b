"""Serving-layer reports, updated incrementally from the stream instead of being recomputed in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from hazeline import sql_fragments as sql
from hazeline.functions.means import merge_mean_states, rounded_mean, tally
from hazeline.functions.statistics import clamp_coefficient
from hazeline.operators.grid import map_cell, map_tile
from hazeline.operators.joins import null_safe_join_condition
from hazeline.operators.selection import exclude_countries
from hazeline.plans.reports import CORRELATED_PAIRS, PAIR_LABELS, rank_country_tallies
from hazeline.session import build_stream_session
from hazeline.sources.replaced import OverwriteTable
from hazeline.sources.report_stores import FolderStore, ReportStore
from hazeline.sources.tables import read_table
from hazeline.sources.topics import Topic, open_retained_topic
from hazeline.streaming.running import (
    CATCH_UP_TRIGGER,
    DEFAULT_TRIGGER,
    parse_analysed_stream,
    start_aggregate_sink,
    await_all_queries,
)
from hazeline.workspace import new_scratch_path

_CELL_KEYS = ["lat_cell", "lon_cell", "tile"]


def start_country_ranking(
    topic: Topic,
    country_codes: DataFrame,
    store: ReportStore,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Overwrite the `countries` report after each micro-batch. The state is one aggregate per country code."""

    def publish(batch_df: DataFrame) -> None:
        store.replace({"countries": rank_country_tallies(batch_df, country_codes)})

    mean_states = (
        parse_analysed_stream(topic, "pm10")
        .groupBy("country")
        .agg(tally("pm10").alias("pm10"))
    )
    return start_aggregate_sink(mean_states, "complete", publish, checkpoint, trigger)


def start_correlations(
    topic: Topic, store: ReportStore, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Overwrite the `live_correlations` report after each micro-batch. The state is one row of statistical moments."""
    columns = sorted({name for pair in CORRELATED_PAIRS for name in pair})
    ratio_exprs = (
        f"struct('{x}' AS x, '{y}' AS y, try_divide({x}_with_{y}, {x} * {y}) AS ratio)"
        for x, y in CORRELATED_PAIRS
    )
    unpivot_expr = f"inline(array({', '.join(ratio_exprs)}))"

    def publish(batch_df: DataFrame) -> None:
        pairs = batch_df.selectExpr("reading_count", unpivot_expr).withColumn(
            "pearson", clamp_coefficient("ratio")
        )
        store.replace(
            {
                "live_correlations": pairs.selectExpr(
                    *PAIR_LABELS, "reading_count", "pearson"
                )
            }
        )

    moments = (
        parse_analysed_stream(topic, *columns)
        .fillna(0)
        .selectExpr(
            "count(*) AS reading_count",
            *(
                f"IF(min({name}) < max({name}), stddev_pop({name}), NULL) AS {name}"
                for name in columns
            ),
            *(f"covar_pop({x}, {y}) AS {x}_with_{y}" for x, y in CORRELATED_PAIRS),
        )
    )
    return start_aggregate_sink(moments, "complete", publish, checkpoint, trigger)


class LiveGrid:
    """The heat-map table, bootstrapped from historical data and updated per cell from a stream.

    Each cell stores its historical totals alongside its published metrics. An update recomputes the metrics from
    the historical totals plus the stream's running totals rather than incrementing them, so it is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = OverwriteTable(spark, path, partition_by="tile")

    def start_from(self, observations: DataFrame) -> None:
        """Bootstrap the table from historical observations if it does not exist yet."""
        if not self.table.exists():
            self.table.replace(
                _compute_grid_metrics(
                    _aggregate_cell_totals(
                        exclude_countries(observations), is_history=True
                    )
                )
            )

    def start_updates(
        self, topic: Topic, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Upsert the cells changed by each micro-batch."""
        if not self.table.exists():
            raise FileNotFoundError(
                "The grid has no starting table; call start_from first"
            )
        totals = _aggregate_cell_totals(
            parse_analysed_stream(topic, "lat", "lon", "pm10"), is_history=False
        )
        return start_aggregate_sink(
            totals,
            "update",
            lambda batch_df: self.table.merge(batch_df, _update_cells),
            checkpoint,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the row count and mean PM10 for each cell."""
        return self.table.read().select("lat_cell", "lon_cell", "row_count", "avg_pm10")


def _aggregate_cell_totals(df: DataFrame, is_history: bool) -> DataFrame:
    totals = df.groupBy(*map_cell()).agg(
        count("*").alias("n"), tally("pm10").alias("pm10")
    )
    return totals.withColumns({"tile": map_tile(), "is_history": lit(is_history)})


def _compute_grid_metrics(totals: DataFrame) -> DataFrame:
    merged = (
        totals.withColumn("old_pm10", expr("IF(is_history, pm10, NULL)"))
        .groupBy(*_CELL_KEYS)
        .agg(
            F.sum("n").alias("row_count"),
            merge_mean_states("pm10").alias("avg_pm10"),
            expr("sum(IF(is_history, n, 0)) AS history_rows"),
            merge_mean_states("old_pm10").alias("history_pm10"),
        )
    )
    return merged.withColumn("avg_pm10", rounded_mean("avg_pm10"))


def _update_cells(stored: DataFrame, streamed: DataFrame) -> DataFrame:
    stored = stored.alias("stored")
    join_condition = null_safe_join_condition("stored", "streamed", _CELL_KEYS)
    history = stored.join(
        streamed.alias("streamed"), join_condition, "semi"
    ).selectExpr(
        *_CELL_KEYS, "history_rows AS n", "history_pm10 AS pm10", "true AS is_history"
    )
    unchanged = stored.join(streamed.alias("streamed"), join_condition, "anti")
    return unchanged.unionByName(_compute_grid_metrics(history.unionByName(streamed)))


def stream_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the retained topic and return the live country ranking."""
    output_dir = new_scratch_path(spark, "live-ranking")
    store = FolderStore(spark, f"{output_dir}/reports")
    country_codes = read_table(spark, data_dir, "country_codes")
    topic = open_retained_topic(build_stream_session(spark), data_dir)
    await_all_queries(
        start_country_ranking(
            topic, country_codes, store, f"{output_dir}/checkpoint", CATCH_UP_TRIGGER
        )
    )
    return store.read("countries")


def stream_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the retained topic and return the live weather correlations."""
    output_dir = new_scratch_path(spark, "live-correlations")
    store = FolderStore(spark, f"{output_dir}/reports")
    topic = open_retained_topic(build_stream_session(spark), data_dir)
    await_all_queries(
        start_correlations(topic, store, f"{output_dir}/checkpoint", CATCH_UP_TRIGGER)
    )
    return store.read("live_correlations")


def stream_grid_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat map built from historical observations and updated from the retained topic."""
    output_dir = new_scratch_path(spark, "live-grid")
    grid = LiveGrid(spark, f"{output_dir}/grid")
    grid.start_from(read_table(spark, data_dir, "observations"))
    topic = open_retained_topic(build_stream_session(spark), data_dir)
    await_all_queries(
        grid.start_updates(topic, f"{output_dir}/checkpoint", CATCH_UP_TRIGGER)
    )
    return grid.read()


STREAM_TOP_COUNTRIES_SQL = f"""
SELECT c.country, {sql.mean_to_tenth("r.pm10")} AS pm10
FROM {sql.ANALYSIS_READINGS} r JOIN country_codes c ON c.code = r.country
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 10
"""

STREAM_CORRELATIONS_SQL = f"""
SELECT weather_factor, pollution_factor, count(*) AS reading_count,
    {sql.correlation("coalesce(x, 0)", "coalesce(y, 0)")} AS pearson
FROM {sql.correlation_pairs(sql.ANALYSIS_READINGS)} GROUP BY ALL
"""

STREAM_GRID_UPSERT_SQL = f"""
SELECT {sql.round_to_tenth("lat")} AS lat_cell, {sql.round_to_tenth("lon")} AS lon_cell, count(*) AS row_count,
    {sql.mean_to_tenth("pm10")} AS avg_pm10
FROM (SELECT lat, lon, pm10 FROM {sql.ANALYSIS_OBSERVATIONS} UNION ALL SELECT lat, lon, pm10 FROM {sql.ANALYSIS_READINGS})
GROUP BY 1, 2
"""
