"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from hazeline.catalogue import get_builtin_queries
from hazeline.operators.joins import BROADCAST_SETTING
from hazeline.operators.sequences import forward_fill_missing
from hazeline.plans.correlations import compute_spearman_correlations
from hazeline.sources.tables import read_analysis_observations
from hazeline.sources.topics import open_retained_topic
from tests.comparing import get_executed_plan

QUERIES = get_builtin_queries()


@pytest.fixture
def plan_of(spark, configure, data_root):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    return lambda name: get_executed_plan(
        QUERIES[name].run(spark, str(data_root / "sf0.001"))
    )


def test_country_ranking_prunes_columns_and_avoids_global_sort(plan_of):
    plan = plan_of("top_countries_pm10")
    assert "ReadSchema: struct<country:string,pm10:double>" in plan
    assert "Not(In(country, [DZ,IQ,TN]))" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "weather_correlations",
        "pollutant_rankings",
        "reading_delays",
        "pollution_rollup",
    ],
)
def test_observations_are_scanned_once(plan_of, name):
    assert plan_of(name).count("observations.parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "top_capitals_no2",
        "town_no2_means",
        "interpolate_towns",
        "nearest_capital_gradient",
        "grid_hotspots",
    ],
)
def test_spatial_queries_avoid_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search("NestedLoop|Cartesian|Python", plan_of(name))


def test_messages_are_parsed_once_with_pruned_schema(plan_of):
    plan = plan_of("aqi_distribution")
    (parse_node,) = [line for line in plan.splitlines() if "from_json" in line]
    assert "aqi" in parse_node and "humidity" not in parse_node


def test_map_sample_applies_partial_group_limit_before_shuffle(plan_of):
    limit_to_scan = re.search(
        "WindowGroupLimit[^\n]*Partial.*?FileScan",
        plan_of("balanced_map_sample"),
        re.DOTALL,
    )
    assert limit_to_scan and "Exchange" not in limit_to_scan[0]


def test_spearman_shuffle_count_is_independent_of_column_count(
    spark, configure, data_root
):
    configure({BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    df = read_analysis_observations(spark, str(data_root / "sf0.001"))
    single_pair_plan, all_pairs_plan = (
        get_executed_plan(compute_spearman_correlations(df, *columns))
        for columns in ((["humidity"], ["pm10"]), ())
    )
    assert single_pair_plan.count("Exchange") == all_pairs_plan.count("Exchange")


def test_topic_read_avoids_shuffle_at_small_and_large_scale(spark, data_root):
    for scale in ("sf0.001", "sf0.1"):
        assert "Exchange" not in get_executed_plan(
            open_retained_topic(spark, str(data_root / scale))
            .read()
            .select("offset_no")
        )


def test_as_of_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id", "1 AS k", "IF(id % 10 = 0, id, 0) AS t", "IF(id % 20 = 0, 5, NULL) AS v"
    )
    assert "skew=true" in get_executed_plan(
        forward_fill_missing(df, ["k"], "t", "v", 100)
    )
