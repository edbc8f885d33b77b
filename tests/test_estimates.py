"""Tests for sketches, samples and models, validated against exact results or holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, length, lit

from hazeline.models import (
    apportionment,
    bootstrap,
    classifier,
    forecast,
    kriging,
    principal_components,
    regimes,
    regression,
)
from hazeline.plans import summaries
from hazeline.schemas import POLLUTANTS, WEATHER_FACTORS
from hazeline.sources.tables import read_analysis_observations
from tests.builders import T0, at, create_df, observations
from tests.comparing import assert_same_rows, collect_rows


def to_pandas(rows) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return read_analysis_observations(spark, data_dir)


@pytest.fixture(scope="module")
def table(rows):
    return to_pandas(rows)


def fit_ols(data: pd.DataFrame, features: list[str]) -> np.ndarray:
    feature_means = data[features].mean()
    slopes = np.linalg.lstsq(
        data[features] - feature_means, data.pm10 - data.pm10.mean()
    )[0]
    return np.array([data.pm10.mean() - feature_means @ slopes, *slopes])


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir, table):
    values = (
        table.melt("country", list(POLLUTANTS))
        .dropna()
        .groupby(["country", "variable"])
        .value
    )
    estimates = summaries.approx_pollutant_percentiles(spark, data_dir).collect()
    assert len(estimates) == values.ngroups
    for row in estimates:
        sorted_values = np.sort(values.get_group((row.country, row.pollutant)))
        assert row.value_count == len(sorted_values)
        for name, quantile in summaries.PERCENTILES.items():
            ranks = np.flatnonzero(sorted_values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_values)).min()
                <= 0.002 * len(sorted_values) + 1
            )


def test_approx_site_counts_are_close_to_exact_counts(spark, data_dir, table):
    geolocated = table.dropna(subset=["lat", "lon"])
    geolocated = geolocated.assign(
        week=(geolocated.ts - pd.to_timedelta(geolocated.ts.dt.weekday, "D")).dt.date
    )
    estimates = summaries.approx_site_coverage(spark, data_dir).collect()
    assert len(estimates) == geolocated.groupby(["country", "week"]).ngroups
    for row in estimates:
        to_date = geolocated[
            (geolocated.country == row.country) & (geolocated.week <= row.week_start)
        ]
        week = to_date[to_date.week == row.week_start]
        assert row.row_count == len(week)
        for estimate, subset in ((row.week_sites, week), (row.sites_to_date, to_date)):
            assert estimate == pytest.approx(
                len(subset.drop_duplicates(["lat", "lon"])), rel=0.03, abs=1
            )


def test_site_sketches_stay_small_and_accumulate_across_loads(spark, tmp_path):
    for week in (0, 1):
        sites = spark.range(week * 50_000, week * 50_000 + 100_000).selectExpr(
            "'PL' AS country",
            "id / 1e4 AS lat",
            "1D AS lon",
            f"timestamp_seconds({T0 + week * 604800}) AS ts",
        )
        sketches = summaries.store_site_sketches(sites.union(sites), str(tmp_path))
    assert sketches.agg(F.max(length("sites"))).first()[0] < 17_000
    totals = sorted(
        row.sites_to_date
        for row in summaries.estimate_site_coverage(sketches).collect()
    )
    assert totals == pytest.approx([100_000, 150_000], rel=0.03)


def test_site_estimates_ignore_row_order_and_duplicates(spark, tmp_path):
    sites = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "string(floor(log2(id + 1))) AS country",
        "id / 1e4 AS lat",
        "1D AS lon",
        f"timestamp_seconds({T0}) AS ts",
    )
    variants = [
        sites,
        sites.sortWithinPartitions(desc("lat")),
        sites.union(sites).repartition(7),
    ]
    baseline, *others = (
        summaries.estimate_site_coverage(
            summaries.store_site_sketches(df, str(tmp_path / str(index)))
        )
        for index, df in enumerate(variants)
    )
    for other in others:
        assert_same_rows(other.drop("row_count"), baseline.drop("row_count"))


def test_weighted_map_sample_represents_population(spark, data_dir, table):
    sample = to_pandas(summaries.balanced_map_sample(spark, data_dir))
    population = table.dropna(subset=["pm10", "lat", "lon"])
    cell_sizes = population.groupby(
        [np.floor(population.lat), np.floor(population.lon)]
    ).size()
    cells = sample.groupby(["lat_deg", "lon_deg"])
    assert cells.size().tolist() == cell_sizes.clip(upper=10).tolist()
    assert cells.weight.sum().tolist() == pytest.approx(cell_sizes.tolist())
    exceedance_rate = np.average(sample.pm10 > 50, weights=sample.weight)
    assert exceedance_rate == pytest.approx((population.pm10 > 50).mean(), abs=0.02)


def test_stratified_sample_is_proportional_per_cell_with_equal_inclusion_probability(
    spark,
):
    df = spark.range(40 * 900).selectExpr(
        "id div 1200 AS lat", "id div 40 % 30 AS lon", "id % 40 AS v"
    )
    sample = to_pandas(summaries.draw_stratified_sample(df, marked=col("v") < 9))
    cells = sample.assign(marked=sample.v < 9).groupby(["lat_deg", "lon_deg"])
    assert set(cells.marked.sum()) == {2, 3}
    assert all(
        sorted(draw_numbers) == list(range(1, 11)) for _, draw_numbers in cells.draw_no
    )
    assert (sample.v < 9).mean() == pytest.approx(9 / 40, abs=0.005)
    assert (sample.v.value_counts() / 900).tolist() == pytest.approx(
        [0.25] * 40, abs=0.06
    )


def test_weather_regression(spark, data_dir, table):
    complete = table.dropna(subset=["pm10", *WEATHER_FACTORS])
    coefficients = fit_ols(complete, list(WEATHER_FACTORS))
    r_squared = (
        np.corrcoef(complete[list(WEATHER_FACTORS)] @ coefficients[1:], complete.pm10)[
            0, 1
        ]
        ** 2
    )
    expected = [
        (*term, len(complete), r_squared)
        for term in zip(["intercept", *WEATHER_FACTORS], coefficients)
    ]
    assert_same_rows(regression.pm10_weather_regression(spark, data_dir), expected)


def test_country_trends(spark, data_dir, table):
    features = ["time", *regression.TREND_CONTROLS]
    complete = table.assign(time=table.pollution_dt / 86400).dropna(
        subset=["pm10", *features]
    )
    expected = [
        (country, len(group), fit_ols(group, ["time"])[1], fit_ols(group, features)[1])
        for country, group in complete.groupby("country")
        if len(group) >= 30
    ]
    assert_same_rows(regression.weather_adjusted_trends(spark, data_dir), expected)


def test_principal_components(spark, data_dir, table):
    values = table[list(POLLUTANTS)]
    valid = values[(values >= 0).all(axis=1)]
    _, singular, components = np.linalg.svd(
        (valid - valid.mean()) / valid.std(), full_matrices=False
    )
    expected = [
        (
            rank,
            name,
            loading * np.sign(max(vector, key=abs)),
            singular[rank - 1] ** 2 / (singular**2).sum(),
        )
        for rank, vector in enumerate(components[:3], start=1)
        for name, loading in zip(POLLUTANTS, vector)
    ]
    assert_same_rows(
        principal_components.pollutant_components(spark, data_dir), expected
    )


def test_pca_is_empty_when_a_pollutant_is_constant(rows):
    assert principal_components.principal_components(
        rows.withColumn("so2", lit(0.1))
    ).isEmpty()


def test_regime_clusters_are_compact_and_converged(spark, data_dir, rows):
    complete = rows.dropna(subset=["lat", "lon", *regimes.PROFILE_POLLUTANTS])
    cells = complete.groupBy(
        F.round("lat", 1).alias("lat_cell"), F.round("lon", 1).alias("lon_cell")
    )
    assignments = to_pandas(regimes.pollution_regimes(spark, data_dir)).merge(
        to_pandas(cells.avg(*regimes.PROFILE_POLLUTANTS)), "outer"
    )
    assert (
        assignments.notna().all(axis=None)
        and assignments.row_count.sum() == complete.count()
    )

    means = assignments.filter(like="avg")
    profiles = (means - means.mean()) / means.std()
    centroids = profiles.groupby(assignments.regime).mean()
    distances = np.square(profiles.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    assert centroids.index.tolist() == list(range(6))
    assert (distances.argmin(axis=1) == assignments.regime).mean() >= 0.97
    assert (
        distances[assignments.index, assignments.regime].sum()
        <= 0.5 * np.square(profiles.to_numpy()).sum()
    )


def test_classifier_meets_holdout_auc_without_pollutant_features(rows, table, tmp_path):
    model_path = str(tmp_path / "model")
    scored = to_pandas(classifier.score_holdout(rows, model_path))
    assert (
        len(scored) == (table.pollution_dt >= classifier.HOLDOUT_FROM.timestamp()).sum()
    )
    assert scored.probability.between(0, 1).all()
    positives, negatives = (
        scored.probability[scored.above.isin([label])].to_numpy()
        for label in (True, False)
    )
    assert (positives[:, None] > negatives).mean() > 0.75

    features_df = rows.drop(*POLLUTANTS)
    expected, actual = (
        classifier.score_exceedance(df, model_path).select("probability")
        for df in (rows, features_df)
    )
    assert_same_rows(actual, expected)


def test_forecast_beats_naive_baseline_without_lookahead_bias(rows):
    result = forecast.backtest(rows)
    days = to_pandas(result)
    mae, naive_mae = (
        (days[name] - days.actual_pm10).abs().mean()
        for name in ("forecast_pm10", "previous_pm10")
    )
    assert (
        len(days) > 300
        and days.day.min() == forecast.HOLDOUT_FROM
        and (days.forecast_pm10 >= 0).all()
    )
    assert mae < 0.9 * naive_mae

    cutoff_date = date(2024, 3, 10)
    cutoff_epoch = (cutoff_date - date(1970, 1, 1)).days * 86400
    altered = forecast.backtest(
        rows.withColumn(
            "pm10", expr(f"IF(pollution_dt >= {cutoff_epoch}, pm10 * 9, pm10)")
        )
    )
    assert_same_rows(
        *(
            df.where(col("day") <= cutoff_date).drop("actual_pm10")
            for df in (altered, result)
        )
    )


def test_forecast_beats_naive_baseline_on_sparse_data(spark, data_root):
    days = to_pandas(forecast.next_day_forecast(spark, str(data_root / "sf0.001")))
    assert (days.forecast_pm10 - days.actual_pm10).abs().mean() < (
        days.previous_pm10 - days.actual_pm10
    ).abs().mean()


@pytest.mark.parametrize("days_of_history", [0, 2])
def test_forecast_beats_naive_baseline_on_short_history(rows, days_of_history):
    first_day = (forecast.HOLDOUT_FROM - date(1970, 1, 1)).days - days_of_history
    days = to_pandas(
        forecast.backtest(rows.where(col("pollution_dt") >= first_day * 86400))
    )
    mae, naive_mae = (
        (days[name] - days.actual_pm10).abs().mean()
        for name in ("forecast_pm10", "previous_pm10")
    )
    assert len(days) > 300 and mae < naive_mae


def test_cold_start_forecast_shrinks_previous_day_towards_mean(spark):
    days = observations(
        spark,
        [
            {"pollution_dt": T0 + 86400 * n, "pm10": v}
            for n, v in enumerate([-1.0, 15.0, 6.0])
        ],
    )
    assert_same_rows(
        forecast.backtest(days, date(2024, 1, 1)).select("forecast_pm10"),
        [(0.0,), (16 ** (7 / 12) - 1,)],
    )


def test_bootstrap_intervals_and_probabilities_match_full_enumeration(spark):
    readings = {
        "A": [[10, 20], [30], [50]],
        "B": [[40], [], [22, 24, 26]],
        "C": [[], [35], []],
    }
    rows = [
        {"country": code, "ts": at(86400 * day), "pm10": value}
        for code, days in readings.items()
        for day, values in enumerate(days)
        for value in values
    ]
    code_by_name = {"A": "A", "A's twin": "A", None: "B", "C": "C"}
    resamples = [
        {
            name: sum((readings[code][day] for day in days), [])
            for name, code in code_by_name.items()
        }
        for days in np.ndindex(3, 3, 3)
    ]
    resample_means = [
        {name: np.mean(values) for name, values in resample.items() if values}
        for resample in resamples
    ]

    codes = create_df(
        spark, "country_codes", [(code, name) for name, code in code_by_name.items()]
    )
    result = bootstrap.ranking_intervals(
        observations(spark, rows), codes, k=1
    ).collect()
    assert {row.country for row in result} == set(code_by_name)
    for row in result:
        country_means = [
            means[row.country] for means in resample_means if row.country in means
        ]
        values = sum(readings[code_by_name[row.country]], [])
        assert (row.row_count, row.pm10) == (
            len(values),
            pytest.approx(np.mean(values)),
        )
        assert (row.pm10_low, row.pm10_high) == pytest.approx(
            (min(country_means), max(country_means))
        )
        is_highest = [
            means.get(row.country) == max(means.values()) for means in resample_means
        ]
        assert row.chance == pytest.approx(np.mean(is_highest), abs=0.03)


def test_kriged_surface_is_complete_and_smooth_across_tiles(rows):
    surface = to_pandas(
        kriging.krige(rows.where(col("pollution_dt").between(T0, T0 + 4 * 86400 - 1)))
    )
    assert surface.notna().all(axis=None) and len(surface) == 4 * 62 * 94
    log_pm10 = np.log1p(
        surface.sort_values(["day", "lat", "lon"]).pm10.to_numpy()
    ).reshape(4, 62, 94)
    lon_diffs = np.abs(np.diff(log_pm10)).mean(axis=(0, 1))
    diffs_by_tile_offset = [
        lon_diffs[offset :: kriging.TILE_STEP].mean()
        for offset in range(kriging.TILE_STEP)
    ]
    assert max(diffs_by_tile_offset) < 1.3 * min(diffs_by_tile_offset)


def test_kriging_intervals_fall_back_to_sample_variance_on_sparse_data(spark):
    log_pm10_by_lat = {40.0: 2.0, 60.0: 4.0}
    readings = [
        {"lat": lat, "lon": 0.0, "pm10": np.expm1(log_pm10)}
        for lat, log_pm10 in log_pm10_by_lat.items()
    ]
    distant_cell = (
        kriging.krige(observations(spark, readings))
        .where("lat = 50.25 AND lon = 40.25")
        .first()
    )
    margin = kriging.Z_95 * np.sqrt(2 * (1 + 1 / 2))
    assert np.log1p([distant_cell.pm10, distant_cell.pm10_high]) == pytest.approx(
        [3, 3 + margin], rel=0.05
    )
    single_site = kriging.krige(observations(spark, [{"pm10": 7.0}])).selectExpr(
        "round(pm10, 9)", "pm10_low", "pm10_high"
    )
    assert collect_rows(single_site.distinct()) == [(7.0, None, None)]


def test_extreme_outlier_forms_its_own_cluster(spark):
    baseline = dict.fromkeys(regimes.PROFILE_POLLUTANTS, 1.0)
    cells = [
        baseline | {"lat": 40.0 + n, "pm10": pm10}
        for n, pm10 in enumerate([1.0, 2.0, 3.0, 1e300])
    ]
    assignments = regimes.cluster_cells(observations(spark, cells), regimes=2)
    assert sorted(
        count for _, count in assignments.groupBy("regime").count().collect()
    ) == [1, 3]


def test_covariance_fit_recovers_known_parameters(spark):
    bins = [(km, 0.1 + 0.4 * (1 - np.exp(-km / 300)), 100) for km in range(25, 900, 25)]
    model = kriging.fit_covariance(
        create_df(spark, "km double, gamma double, pairs bigint", bins)
    )
    assert (model.nugget, model.sill, model.range_km) == pytest.approx(
        (0.1, 0.4, 300), rel=0.08
    )


def test_kriging_predicts_held_out_sites(rows):
    two_weeks_df = rows.where(col("pollution_dt").between(T0, T0 + 14 * 86400)).where(
        "pm10 >= 0"
    )
    is_held_out = expr("pmod(hash(lat, lon), 5) = 0")
    train_df = two_weeks_df.where(~is_held_out)
    surface = kriging.krige(train_df).withColumns(
        {"y": expr("floor(lat * 2)"), "x": expr("floor(lon * 2)")}
    )
    day_means = (
        kriging.daily_cells(train_df, 0.5)
        .groupBy("day")
        .agg(avg("level").alias("day_mean"))
    )
    holdout_df = kriging.daily_cells(two_weeks_df.where(is_held_out), 0.5).drop(
        "lat", "lon"
    )
    scored = to_pandas(
        holdout_df.join(surface, ["day", "y", "x"]).join(day_means, "day")
    )

    assert len(scored) > 0.9 * holdout_df.count()
    mae = (np.log1p(scored.pm10) - scored.level).abs().mean()
    assert mae < 0.75 * (scored.day_mean - scored.level).abs().mean()
    assert (
        0.88
        < np.expm1(scored.level).between(scored.pm10_low, scored.pm10_high).mean()
        < 0.995
    )


def test_apportionment_recovers_synthetic_sources(spark):
    # Synthetic readings mix only traffic and heating emissions, in different proportions per country.
    traffic = np.array([50, 8, 10, 0, 0, 1, 2, 0])
    heating = np.array([80, 0, 1, 0, 3, 9, 10, 0])
    strengths = np.random.default_rng(0).uniform(-0.5, 1, (400, 2)).clip(0) * np.repeat(
        [[3, 1], [1, 3]], 200, axis=0
    )
    readings = [
        {
            "country": "AB"[n // 200],
            "pollution_dt": T0 + 86400 * n,
            **dict(zip(POLLUTANTS, mix @ [traffic, heating])),
        }
        for n, mix in enumerate(strengths)
    ]
    flat_profile = dict.fromkeys(POLLUTANTS, 0.01)
    tracers = {
        "traffic": flat_profile | {"no1": 1},
        "heating": flat_profile | {"pm2_5": 1},
    }
    result = apportionment.apportion(observations(spark, readings), tracers)
    actual = dict(
        collect_rows(
            result.where("source = 'traffic' AND pollutant = 'pm10'").select(
                "country", "contribution"
            )
        )
    )
    expected = {"A": 2 * strengths[:200, 0].mean(), "B": 2 * strengths[200:, 0].mean()}
    assert actual == pytest.approx(expected, rel=0.1)


def perturb_initial_profiles(seed: int) -> dict:
    rng = np.random.default_rng(seed)
    tracers = apportionment.TRACERS.items()
    return {
        source: {name: weight * rng.uniform(0.3, 3) for name, weight in profile.items()}
        for source, profile in tracers
    }


@pytest.mark.parametrize(
    "guess",
    [apportionment.TRACERS, perturb_initial_profiles(1)],
    ids=["shipped", "other"],
)
def test_apportionment_recovers_all_seven_sources_from_different_initial_profiles(
    spark, guess
):
    profiles = np.array(
        [
            [profile.get(name, 0) for name in POLLUTANTS]
            for profile in perturb_initial_profiles(0).values()
        ]
    )
    strengths = np.random.default_rng(0).exponential(1, (20_000, len(profiles)))
    readings = pd.DataFrame(strengths @ profiles, columns=POLLUTANTS).assign(
        country="A", lat=1.0, lon=1.0
    )
    result = apportionment.apportion(
        spark.createDataFrame(readings.assign(pollution_dt=readings.index * 86400)),
        guess,
    )
    contributions = strengths.mean(axis=0) * profiles[:, POLLUTANTS.index("pm10")]
    actual = dict(
        collect_rows(result.where("pollutant = 'pm10'").select("source", "share"))
    )
    assert actual == pytest.approx(
        dict(zip(guess, contributions / contributions.sum())), abs=0.02
    )


def test_apportionment_is_insensitive_to_initial_profiles(rows):
    first, second = (
        to_pandas(
            apportionment.apportion(rows, guess)
            .where("country = 'XA'")
            .orderBy("source", "pollutant")
        ).share
        for guess in (apportionment.TRACERS, perturb_initial_profiles(2))
    )
    assert first.tolist() == pytest.approx(second.tolist(), abs=0.005)


def test_learn_profiles_warns_on_non_convergence(rows):
    samples = rows.where(" AND ".join(f"{name} > 0" for name in POLLUTANTS)).withColumn(
        "n", lit(1)
    )
    with pytest.warns(RuntimeWarning, match="alternating_pass did not converge"):
        apportionment.learn_profiles(
            samples, np.ones((1, len(POLLUTANTS))), tolerance=0, max_passes=1
        )


def test_source_contributions_sum_to_measured_means(spark, data_dir, table):
    result = to_pandas(apportionment.source_apportionment(spark, data_dir))
    valid = table[(table[list(POLLUTANTS)] >= 0).all(axis=1)].groupby("country")
    measured = valid[list(POLLUTANTS)].mean()[valid.size() >= 100].stack()
    explained = result.groupby(["country", "pollutant"]).contribution.sum()[
        measured.index
    ]
    assert (
        result.contribution >= 0
    ).all() and result.country.nunique() == valid.ngroups
    emitted = result[result.contribution > 0]
    assert all(
        name in apportionment.TRACERS[source]
        for source, name in zip(emitted.source, emitted.pollutant)
    )
    assert explained.tolist() == pytest.approx(measured.tolist(), rel=0.15)
