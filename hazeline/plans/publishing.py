"""Report job: compute the four reports from one snapshot of the observations and replace the published tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.selection import exclude_countries
from hazeline.plans import reports
from hazeline.sources.appended import AppendTable
from hazeline.sources.report_stores import FolderStore, ReportStore
from hazeline.sources.tables import read_table
from hazeline.sources.topics import Topic
from hazeline.streaming.ingest import start_ingest
from hazeline.streaming.running import CATCH_UP_TRIGGER, await_all_queries
from hazeline.workspace import new_scratch_path

# The schema of the combined listing, and the listing columns that each report's columns map to by position.
_LISTING_COLUMN_TYPES = {
    "label": "string",
    "pollutant": "string",
    "lat_cell": "double",
    "lon_cell": "double",
    "value": "double",
}
_LISTING_COLUMNS_BY_REPORT = {
    "countries": ("label", "value"),
    "correlations": ("label", "pollutant", "value"),
    "capitals": ("label", "value"),
    "grid": ("lat_cell", "lon_cell", "value"),
}


def publish_reports(
    observations: DataFrame,
    country_codes: DataFrame,
    capitals: DataFrame,
    store: ReportStore,
) -> None:
    """Replace the tables `countries`, `correlations`, `capitals` and `grid`.

    A Parquet-backed DataFrame resolves its file list at creation, so the reports are consistent with each
    other even while a stream appends. For other table formats, pass a DataFrame pinned to one version.
    """
    filtered_df = exclude_countries(observations)
    store.replace(
        {
            "countries": reports.get_top_countries(filtered_df, country_codes),
            "correlations": reports.compute_correlations(filtered_df).drop(
                "pair_count"
            ),
            "capitals": reports.get_top_capitals(filtered_df, capitals),
            "grid": reports.compute_grid_means(filtered_df),
        }
    )


def list_reports(store: ReportStore) -> DataFrame:
    """Union the four published reports into one listing; columns that a report does not use are null."""

    def read_with_listing_schema(report: str) -> DataFrame:
        report_columns = _LISTING_COLUMNS_BY_REPORT[report]
        cast_exprs = (
            f"CAST({name if name in report_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in _LISTING_COLUMN_TYPES.items()
        )
        return (
            store.read(report)
            .toDF(*report_columns)
            .selectExpr(f"'{report}' AS report", *cast_exprs)
        )

    return reduce(
        DataFrame.union, map(read_with_listing_schema, _LISTING_COLUMNS_BY_REPORT)
    )


def ingest_and_publish(
    topic: Topic,
    table: AppendTable,
    checkpoint_dir: str,
    country_codes: DataFrame,
    capitals: DataFrame,
    store: ReportStore,
) -> None:
    """Run the full pipeline: ingest the topic's backlog, wait for completion, then publish the reports."""
    await_all_queries(start_ingest(topic, table, checkpoint_dir, CATCH_UP_TRIGGER))
    publish_reports(table.read(), country_codes, capitals, store)


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports, overwrite them with a refresh, and return the resulting listing."""
    store = FolderStore(spark, new_scratch_path(spark, "reports"))
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("observations", "country_codes", "capitals")
    ]
    publish_reports(*inputs, store)
    publish_reports(*inputs, store)
    return list_reports(store)


REFRESH_REPORTS_SQL = f"""
SELECT 'countries' AS report, country AS label, NULL::VARCHAR AS pollutant,
    NULL::DOUBLE AS lat_cell, NULL::DOUBLE AS lon_cell, pm10 AS value
FROM ({reports.TOP_COUNTRIES_PM10_SQL})
UNION ALL SELECT 'capitals', capital, NULL, NULL, NULL, no2 FROM ({reports.TOP_CAPITALS_NO2_SQL})
UNION ALL SELECT 'grid', NULL, NULL, lat_cell, lon_cell, avg_pm10 FROM ({reports.POLLUTION_GRID_SQL})
UNION ALL SELECT 'correlations', weather_factor, pollution_factor, NULL, NULL, pearson
FROM ({reports.WEATHER_CORRELATIONS_SQL})
"""
