"""Convert published reports into datasets that a charting library can plot directly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, row_number, when

from hazeline.operators.ranking import ordinal_index, worst_first
from hazeline.plans import reports
from hazeline.sources.report_stores import FolderStore, ReportStore
from hazeline.workspace import new_scratch_path

BUBBLE_SCALE = 1000


def build_bubble_chart(store: ReportStore) -> DataFrame:
    """Return the published correlations with axis positions `x` and `y` and a `size` proportional to strength."""
    correlations = store.read("correlations")
    indexed = ordinal_index(
        ordinal_index(correlations, "weather_factor", "x"), "pollution_factor", "y"
    )
    return indexed.select(
        *correlations.columns, "x", "y", (F.abs("pearson") * BUBBLE_SCALE).alias("size")
    )


def build_labelled_bars(
    ranking: DataFrame, name_col: str, measure: str, decimals: int
) -> DataFrame:
    """Convert a top-k ranking into bars with a 0-based `position` and the formatted value as `label`."""
    return ranking.select(
        (row_number().over(Window.orderBy(*worst_first(measure, name_col))) - 1).alias(
            "position"
        ),
        col(name_col).alias("name"),
        col(measure).alias("value"),
        when(col(measure).isNotNull(), format_string(f"%.{decimals}f", measure)).alias(
            "label"
        ),
    )


def build_bar_charts(store: ReportStore) -> DataFrame:
    """Build bar chart data for the published country and capital rankings."""

    def build_bars(
        report: str, name_col: str, measure: str, decimals: int
    ) -> DataFrame:
        return build_labelled_bars(
            store.read(report), name_col, measure, decimals
        ).select(lit(report).alias("report"), "*")

    return build_bars("countries", "country", "pm10", 1).union(
        build_bars("capitals", "capital", "no2", 2)
    )


def correlation_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the correlation report and return its bubble chart data."""
    store = FolderStore(spark, new_scratch_path(spark, "reports"))
    store.replace({"correlations": reports.weather_correlations(spark, data_dir)})
    return build_bubble_chart(store)


def ranking_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the country and capital rankings and return their bar chart data."""
    store = FolderStore(spark, new_scratch_path(spark, "reports"))
    store.replace(
        {
            "countries": reports.top_countries_pm10(spark, data_dir),
            "capitals": reports.top_capitals_no2(spark, data_dir),
        }
    )
    return build_bar_charts(store)


CORRELATION_BUBBLES_SQL = f"""
SELECT *, (dense_rank() OVER (ORDER BY weather_factor) - 1)::INT AS x,
    (dense_rank() OVER (ORDER BY pollution_factor) - 1)::INT AS y, abs(pearson) * 1000 AS size
FROM ({reports.WEATHER_CORRELATIONS_SQL})
"""

RANKING_BAR_LABELS_SQL = f"""
SELECT report,
    (row_number() OVER (PARTITION BY report ORDER BY value DESC NULLS LAST, name NULLS LAST) - 1)::INT AS position,
    name, value, if(report = 'countries', printf('%.1f', value), printf('%.2f', value)) AS label
FROM (SELECT 'countries' AS report, country AS name, pm10 AS value FROM ({reports.TOP_COUNTRIES_PM10_SQL})
      UNION ALL SELECT 'capitals', capital, no2 FROM ({reports.TOP_CAPITALS_NO2_SQL}))
"""
