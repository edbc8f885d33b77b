"""Tests for batch job guarantees beyond row contents: ordering, idempotency and on-disk layout."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest

from hazeline.plans import loads, maintenance, maps, quality, regions, reports
from hazeline.plans.charts import build_labelled_bars
from hazeline.sources.appended import read_observations
from hazeline.sources.replaced import OverwriteTable
from hazeline.sources.topics import FolderTopic
from tests.builders import T0, at, envelope, create_df, messages, observations
from tests.comparing import assert_same_rows, collect_rows

DAY = 86400


def test_top_countries_breaks_ties_by_name_with_nulls_last(spark):
    means = {"a": 5.04, "b": 5.0, "c": 5.0, "d": 5.0, "e": None, "f": 5.05}
    names = {"a": "Éire", "b": "Zed", "c": None, "d": "Abc", "e": "Aaa", "f": "Top"}
    df = observations(
        spark, [{"country": code, "pm10": mean} for code, mean in means.items()]
    )
    ranking_df = reports.get_top_countries(
        df, create_df(spark, "country_codes", names.items())
    )
    assert collect_rows(ranking_df) == [
        ("Top", 5.1),
        ("Abc", 5.0),
        ("Zed", 5.0),
        ("Éire", 5.0),
        (None, 5.0),
        ("Aaa", None),
    ]


def test_grid_means_are_sorted_with_nulls_first(spark):
    points = [(52.25, -0.04), (-0.25, 3.0), (None, 1.0), (52.3, None)]
    grid_df = reports.compute_grid_means(
        observations(spark, [{"lat": lat, "lon": lon} for lat, lon in points])
    )
    assert (
        repr(collect_rows(grid_df.drop("avg_pm10")))
        == "[(None, 1.0), (-0.3, 3.0), (52.3, None), (52.3, 0.0)]"
    )


@pytest.mark.parametrize(
    ("nulls", "count", "expected"), [("zero", 4, -0.2), ("pairwise", 3, 1.0)]
)
def test_missing_values_in_correlations(spark, nulls, count, expected):
    df = create_df(
        spark, "humidity int, no1 double", [(1, 2), (2, 4), (3, 6), (None, 8)]
    )
    correlations_df = reports.compute_correlations(df, [("humidity", "no1")], nulls)
    assert_same_rows(correlations_df, [("humidity", "NO", count, expected)])


@pytest.mark.parametrize("by", [[], ["country"]])
@pytest.mark.parametrize("place", [0, 200])
def test_pairwise_correlation_ignores_outlier_in_incomplete_pair(spark, by, place):
    temperature, noise = np.random.default_rng(0).normal([[280], [0]], 5, (2, 200))
    pm10 = temperature - 250 + noise
    rows = [{"temperature": x, "pm10": y} for x, y in zip(temperature, pm10)]
    rows.insert(place, {"pm10": 1e9})
    correlations_df = reports.compute_correlations(
        observations(spark, rows), [("temperature", "pm10")], "pairwise", by
    )
    assert correlations_df.first().pearson == pytest.approx(
        np.corrcoef(temperature, pm10)[0, 1], abs=1e-12
    )


@pytest.mark.parametrize("count", [0, 1, 30])
def test_undefined_correlations_are_null(spark, count):
    df = observations(spark, [{"temperature": 280.1, "pm10": n} for n in range(count)])
    assert [row.pearson for row in reports.compute_correlations(df).collect()] == [
        None
    ] * 37


def test_bar_labels(spark):
    ranking_df = create_df(
        spark, "capital string, no2 double", [("b", 1234.5), ("z", None), ("a", 1234.5)]
    )
    expected = [
        (0, "a", 1234.5, "1234.50"),
        (1, "b", 1234.5, "1234.50"),
        (2, "z", None, None),
    ]
    assert_same_rows(build_labelled_bars(ranking_df, "capital", "no2", 2), expected)


@pytest.mark.parametrize(
    "cells",
    [[(50.0, 0.1)] * 3 + [(60.0, 0.1)], [(50.0, 1.0), (50.1, 2.0)], [(50.0, 1.0)]],
    ids=["flat", "near", "one"],
)
def test_undefined_hotspot_scores_are_null(spark, cells):
    scores_df = maps.compute_hotspot_scores(
        observations(spark, [{"lat": lat, "pm10": pm10} for lat, pm10 in cells])
    )
    assert {row.z_score for row in scores_df.collect()} == {None}


def test_out_of_range_coordinates_form_isolated_cells(spark):
    points = [(52.2, 21.0), (52.3, 21.0), (1e300, 21.0), (-1e18, 1e15)]
    df = observations(
        spark, [{"lat": lat, "lon": lon, "pm10": 60.0} for lat, lon in points]
    )
    assert sorted(
        row.neighbours for row in maps.compute_hotspot_scores(df).collect()
    ) == [1, 1, 2, 2]
    assert sorted(row.region_cells for row in regions.find_regions(df).collect()) == [
        1,
        1,
        2,
        2,
    ]


def test_each_row_is_either_clean_or_quarantined(spark, tmp_path):
    rows = [
        {"pm10": 1.0},
        {"pm10": 1.0},
        {"pm10": 2.0, "nh3": -9999.0, "lat": None, "lon": 99.0},
    ]
    quality.validate(observations(spark, rows), str(tmp_path / "out"))
    clean_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / "out" / f"status={status}"))
        for status in ("clean", "quarantine")
    )
    assert_same_rows(clean_df.drop("broken_rules"), observations(spark, rows[:2]))
    assert collect_rows(quarantined_df.select("pm10", "broken_rules")) == [
        (2.0, ["incomplete", "outside_box", "negative"])
    ]


def test_deduplication_is_idempotent(spark, tmp_path):
    df = observations(
        spark, [{"ts": at(9)}, {"ts": at(3)}, {"ts": at(3)}, {"country": "pl"}]
    )
    deduplicated_df = maintenance.write_deduplicated(df, str(tmp_path / "once"))
    assert_same_rows(
        deduplicated_df.select("ts", "country", "copies"),
        [(at(3), "PL", 3), (at(0), "pl", 1)],
    )
    assert_same_rows(
        maintenance.write_deduplicated(deduplicated_df, str(tmp_path / "twice")),
        deduplicated_df,
    )


def test_compaction_preserves_rows_and_splits_large_partition_by_file_size(
    spark, tmp_path
):
    large_partition_rows = [
        {"ts": at(n), "pm10": 1.0, "country": "AB"[n % 2]} for n in range(2000)
    ]
    df = observations(
        spark, large_partition_rows + [{"ts": at(DAY), "country": None}] * 2
    ).repartition(20)
    large_file_table, small_file_table = (
        maintenance.compact(df, str(tmp_path / str(size)), file_bytes=size, row_bytes=1)
        for size in (10**6, 20)
    )
    assert_same_rows(read_observations(spark, str(tmp_path / "20")), df)
    assert_same_rows(
        maintenance.describe_day_partitions(large_file_table),
        [
            (date(2024, 2, 5), 2000, 2, 2000.0, at(0), at(1999), 1),
            (date(2024, 2, 6), 2, 0, None, at(DAY), at(DAY), 1),
        ],
    )
    assert 90 <= len(small_file_table.read().inputFiles()) <= 110


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    maintenance.compact(observations(spark, [{}]), str(tmp_path))
    original_stage = OverwriteTable.stage
    monkeypatch.setattr(
        OverwriteTable, "stage", lambda self, df: original_stage(self, df.limit(2))
    )
    with pytest.raises(RuntimeError, match="2 of 3 rows"):
        maintenance.compact(observations(spark, [{}] * 3), str(tmp_path))
    assert read_observations(spark, str(tmp_path)).count() == 1


def test_export_overwrites_previous_output(spark, tmp_path):
    codes_df = create_df(spark, "country_codes", [("PL", "Polia"), ("DE", "Twinland")])
    for country in ("PL", "DE"):
        exported_df = maintenance.export_by_country(
            observations(spark, [{"country": country}]), codes_df, str(tmp_path)
        )
    assert collect_rows(exported_df.select("code", "country_name")) == [
        ("DE", "Twinland")
    ]
    assert collect_rows(spark.read.parquet(str(tmp_path)).select("code")) == [("DE",)]
    assert [Path(file).parent.name for file in exported_df.inputFiles()] == [
        "country_code=DE"
    ]


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    target_path = str(tmp_path / "daily")
    messages_df = messages(
        spark,
        [
            {"msg_value": envelope(), "msg_ts": at(s)}
            for s in (DAY - 0.001, DAY, 2 * DAY)
        ],
    )
    topic.publish(messages_df)
    loads.backfill(topic, target_path)
    topic.publish(messages_df)
    reloaded_df = loads.backfill(
        topic, target_path, date(2024, 2, 6), date(2024, 2, 6)
    ).read()
    expected = [(date(2024, 2, 5), 1), (date(2024, 2, 6), 2), (date(2024, 2, 7), 1)]
    for df in (reloaded_df, spark.read.parquet(target_path)):
        assert_same_rows(df.groupBy("day").count(), expected)


def test_upsert_updates_only_from_strictly_newer_versions(spark, tmp_path):
    def create_versions_df(*rows):
        return observations(
            spark,
            [
                {"pollution_dt": T0 + n, "ts": at(ts_offset), "pm10": pm10}
                for n, ts_offset, pm10 in rows
            ],
        )

    table = loads.CurrentReadings(spark, str(tmp_path))
    table.start_from(
        create_versions_df((1, 5, 1.0), (1, 5, None), (2, 5, 1.0), (3, 5, 1.0))
    )
    updates_df = create_versions_df(
        (1, 5, 9.0), (2, 6, None), (3, 4, 9.0), (DAY, 0, 9.0)
    )
    table.merge(updates_df)
    files = sorted(table.read().inputFiles())
    table.merge(updates_df)

    assert sorted(table.read().inputFiles()) == files
    expected = [
        (T0 + 1, 1.0, "kept"),
        (T0 + 2, None, "updated"),
        (T0 + 3, 1.0, "kept"),
        (T0 + DAY, 9.0, "inserted"),
    ]
    assert_same_rows(table.read().select("pollution_dt", "pm10", "action"), expected)


def test_incremental_load_is_idempotent_across_restarts(spark, tmp_path):
    batches = [("a", 10.0), ("b", 10.1), ("a", 99.0), ("c", None)]
    added = [
        loads.CountryTotals(spark, str(tmp_path)).add(
            load_id, observations(spark, [{"pm10": pm10}])
        )
        for load_id, pm10 in batches
    ]
    assert added == [True, True, False, True]
    assert collect_rows(loads.CountryTotals(spark, str(tmp_path)).means()) == [
        ("PL", 3, 2, 10.1)
    ]
