"""Pollution source apportionment using non-negative matrix factorisation (NMF).

Each reading is modelled as a linear mixture of a few sources with fixed pollutant profiles. Averaging preserves this
structure, so the model is fitted to daily means per country and one-degree cell, weighted by row count.
Each alternating least squares pass solves for the source strengths of all samples in parallel, then aggregates two
small matrices that are used to update the profiles.

With nearly as many sources as pollutants, the factorisation is not unique. The profiles are therefore initialised
from the pollutant covariance matrix so that the sources are as uncorrelated as possible.
"""

import warnings
from collections.abc import Callable, Iterator, Mapping
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, try_divide

from hazeline.functions.clock import epoch_to_utc_date
from hazeline.operators.grid import degree_cell
from hazeline.schemas import POLLUTANTS
from hazeline.operators.moments import compute_co_moments
from hazeline.sources.tables import read_analysis_observations
from hazeline.workspace import checkpoint

# Pollutants each source can emit, with rough initial weights. Fitting updates the weights but keeps unlisted pollutants
# at zero, so the source labels stay meaningful. Dust accounts for the residual PM10 not explained by other sources.
TRACERS = {
    "traffic": {"no1": 1.0, "no2": 0.5, "co": 0.1, "pm2_5": 0.05, "pm10": 0.05},
    "aged_exhaust": {"no2": 1.0, "co": 0.3},
    "heating": {"pm2_5": 1.0, "pm10": 0.6, "co": 0.4, "so2": 0.2},
    "industry": {"so2": 1.0, "no2": 0.1, "pm2_5": 0.05, "pm10": 0.05},
    "dust": {"pm10": 1.0},
    "farming": {"nh3": 1.0, "pm2_5": 0.05, "pm10": 0.05},
    "background": {"o3": 1.0, "co": 0.6},
}


def _iterate_until_converged(
    step: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    tolerance: float,
    max_iter: int,
) -> np.ndarray:
    """Apply `step` until no entry changes by more than `tolerance`, or warn and stop after `max_iter` iterations."""
    current = initial
    for _ in range(max_iter):
        previous, current = current, step(current)
        if not np.abs(current - previous).max(initial=0) > tolerance:
            return current
    warnings.warn(
        f"{step.__name__} did not converge in {max_iter} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return current


def solve_nnls(
    gram: np.ndarray, rhs: np.ndarray, allowed: np.ndarray | None = None
) -> np.ndarray:
    """Solve a non-negative least squares problem for each column b of `rhs`.

    Minimises x'Gx / 2 - b'x, where G is `gram`, subject to x >= 0 and x = 0 wherever `allowed` is false.
    """
    upper_bounds = (
        np.full(len(gram), np.inf) if allowed is None else np.where(allowed, np.inf, 0)
    )
    scale = np.maximum(np.abs(rhs).max(axis=0) / max(gram.max(), 1e-300), 1e-300)
    scaled_rhs = rhs / scale

    def coordinate_descent(solution: np.ndarray) -> np.ndarray:
        solution = solution.copy()
        for k in np.flatnonzero(gram.diagonal() > 0):
            solution[k] = np.clip(
                solution[k] + (scaled_rhs[k] - gram[k] @ solution) / gram[k, k],
                0,
                upper_bounds[k],
            )
        return solution

    return scale * _iterate_until_converged(
        coordinate_descent,
        np.maximum(np.linalg.pinv(gram) @ scaled_rhs, 0),
        1e-7,
        100_000,
    )


def fit_uncorrelated_profiles(
    covariances: np.ndarray, initial_guess: np.ndarray
) -> np.ndarray:
    """Fit profiles of uncorrelated sources to approximate `covariances`, preserving the zeros in `initial_guess`."""
    stddevs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    correlations = np.maximum(
        covariances / np.outer(stddevs, stddevs), np.eye(len(stddevs))
    )

    def symmetric_factorisation(loadings: np.ndarray) -> np.ndarray:
        return (
            loadings
            * (
                1
                + loadings
                @ correlations
                / np.maximum(loadings @ loadings.T @ loadings, 1e-300)
            )
            / 2
        )

    return stddevs * _iterate_until_converged(
        symmetric_factorisation, initial_guess, 1e-8, 1_000_000
    )


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a record batch to a matrix of shape (pollutants, samples)."""
    return np.array([batch[name].to_numpy() for name in POLLUTANTS])


def _sum_weighted_products(
    samples_df: DataFrame, profiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the source strengths' weighted Gram matrix and cross-products with the samples in one pass."""

    def sum_partition_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(profiles), len(profiles) + len(POLLUTANTS)))
        for batch in batches:
            values = _batch_to_matrix(batch)
            strengths = solve_nnls(profiles @ profiles.T, profiles @ values)
            total += (strengths * batch["n"].to_numpy()) @ np.vstack(
                [strengths, values]
            ).T
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    sums = (
        samples_df.mapInArrow(sum_partition_products, "entry bigint, value double")
        .groupBy("entry")
        .sum("value")
        .collect()
    )
    total = np.array([value for _, value in sorted(sums)]).reshape(len(profiles), -1)
    return total[:, : len(profiles)], total[:, len(profiles) :]


def learn_profiles(
    samples_df: DataFrame,
    initial_guess: np.ndarray,
    tolerance: float = 0.01,
    max_passes: int = 200,
) -> np.ndarray:
    """Fit L2-normalised profiles of shape (sources, pollutants) by alternating least squares.

    Stops when no entry changes by more than `tolerance`, or after `max_passes` passes.
    """
    moments_df = compute_co_moments(
        samples_df, list(product(POLLUTANTS, repeat=2)), nulls="listwise"
    )
    covariances = [
        value
        for _, value in sorted(moments_df.selectExpr("pair_no", "sxy / n").collect())
    ]
    initial_profiles = fit_uncorrelated_profiles(
        np.reshape(covariances, (len(POLLUTANTS), -1)), initial_guess
    )

    def alternating_pass(profiles: np.ndarray) -> np.ndarray:
        updated = solve_nnls(
            *_sum_weighted_products(samples_df, profiles), allowed=initial_guess > 0
        )
        norms = np.linalg.norm(updated, axis=1, keepdims=True)
        return np.divide(updated, norms, out=profiles.copy(), where=norms > 1e-9)

    return _iterate_until_converged(
        alternating_pass,
        initial_profiles / np.linalg.norm(initial_profiles, axis=1, keepdims=True),
        tolerance,
        max_passes,
    )


def apportion(
    df: DataFrame, tracers: Mapping[str, Mapping[str, float]] = TRACERS
) -> DataFrame:
    """Return each source's mean `contribution` (µg/m³) and `share` of the modelled total, per country and pollutant.

    Rows with a null or negative pollutant value are excluded.
    """
    samples_df = checkpoint(
        df.filter(" AND ".join(f"{name} >= 0" for name in POLLUTANTS))
        .groupBy("country", *degree_cell(), epoch_to_utc_date().alias("day"))
        .agg(count("*").alias("n"), *(avg(name).alias(name) for name in POLLUTANTS))
    )
    # Scale each pollutant by its mean so that trace gases get the same weight as carbon monoxide.
    means = samples_df.selectExpr(
        *(f"sum({name} * n) / sum(n)" for name in POLLUTANTS)
    ).first()
    scales = [mean or 1.0 for mean in means]
    scaled_df = samples_df.withColumns(
        {name: col(name) / scale for name, scale in zip(POLLUTANTS, scales)}
    )
    scaled_df = scaled_df.select("country", "n", *POLLUTANTS)
    profiles = np.array(
        [
            [emissions.get(name, 0.0) for name in POLLUTANTS]
            for emissions in tracers.values()
        ]
    )
    if means[0] is not None:
        profiles = learn_profiles(scaled_df, profiles)

    def solve_source_strengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strengths = solve_nnls(
                profiles @ profiles.T, profiles @ _batch_to_matrix(batch)
            )
            yield pa.record_batch(
                {
                    "country": batch["country"],
                    "n": batch["n"],
                    **dict(zip(tracers, strengths)),
                }
            )

    country_strengths_df = (
        scaled_df.mapInArrow(
            solve_source_strengths,
            "country string, n bigint, "
            + ", ".join(f"{source} double" for source in tracers),
        )
        .groupBy("country")
        .agg(*(expr(f"sum({source} * n) / sum(n) AS {source}") for source in tracers))
    )
    contribution_structs = ", ".join(
        f"struct('{source}' AS source, '{name}' AS pollutant, {source} * double('{amount}') AS contribution)"
        for source, amounts in zip(tracers, profiles * scales)
        for name, amount in zip(POLLUTANTS, amounts)
    )
    total_contribution = F.sum("contribution").over(
        Window.partitionBy("country", "pollutant")
    )
    contributions_df = country_strengths_df.selectExpr(
        "country", f"inline(array({contribution_structs}))"
    )
    return contributions_df.withColumn(
        "share", try_divide("contribution", total_contribution)
    )


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each country's pollution to traffic, aged exhaust, heating, industry, dust, farming and background."""
    return apportion(read_analysis_observations(spark, data_dir))
