"""Principal component analysis (PCA) of pollutant concentrations."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.moments import compute_co_moments
from hazeline.schemas import POLLUTANTS
from hazeline.sources.tables import read_analysis_observations

_LOADINGS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "pollutant": pa.string(),
        "loading": pa.float64(),
        "variance_share": pa.float64(),
    }
)


def principal_components(
    df: DataFrame, pollutants: Sequence[str] = POLLUTANTS, num_components: int = 3
) -> DataFrame:
    """Return the loadings of the top `num_components` principal components of the pollutant correlation matrix.

    Rows with a null or negative value are excluded. Spark computes the correlation matrix in one pass, and only that
    small matrix is decomposed on the driver. Each component is signed so that its largest-magnitude loading is
    positive. The result is empty if any correlation is undefined.
    """
    valid_df = df.filter(" AND ".join(f"{name} >= 0" for name in pollutants))
    moments_df = compute_co_moments(
        valid_df, list(product(pollutants, repeat=2)), nulls="listwise"
    )
    corr_rows = sorted(moments_df.select("pair_no", "pearson").collect())
    corr_matrix = np.array([row.pearson for row in corr_rows], dtype=float).reshape(
        len(pollutants), -1
    )
    loadings = []
    if np.isfinite(corr_matrix).all():
        eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix)
        for component in range(1, num_components + 1):
            vector = eigenvectors[:, -component]
            variance_share = eigenvalues[-component] / len(pollutants)
            signed_vector = vector * np.sign(vector[np.abs(vector).argmax()])
            loadings += [
                dict(zip(_LOADINGS_SCHEMA.names, (component, *entry, variance_share)))
                for entry in zip(pollutants, signed_vector)
            ]
    return df.sparkSession.createDataFrame(
        pa.Table.from_pylist(loadings, _LOADINGS_SCHEMA)
    )


def pollutant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three principal components of the eight pollutants."""
    return principal_components(read_analysis_observations(spark, data_dir))
