"""Sampling lattice for sweeps. It starts at the south-west corner and excludes the north and east edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazeline.functions.geo import EUROPE, Box


def lattice_sizes(sweeps: DataFrame, bbox: Box = EUROPE) -> DataFrame:
    """Add the lattice dimensions `n_lat` and `n_lon` to each sweep; both are 0 if `step` is not positive."""
    spans = {"n_lat": bbox.north - bbox.south, "n_lon": bbox.east - bbox.west}
    return sweeps.withColumns(
        {
            name: expr(f"IF(step > 0, ceil({span}D / step), 0)")
            for name, span in spans.items()
        }
    )


def lattice_points(sweeps: DataFrame, bbox: Box = EUROPE) -> DataFrame:
    """Generate `sweep_id, point_no, lat, lon` for every point of every sweep, numbered in latitude-major order.

    Latitude rows are repartitioned before being exploded into points, so even a single high-resolution
    sweep is generated in parallel.
    """
    lat_rows = (
        lattice_sizes(sweeps, bbox)
        .filter("n_lat > 0")
        .selectExpr(
            "sweep_id", "step", "n_lon", "explode(sequence(0, n_lat - 1)) AS line"
        )
        .repartition(
            sweeps.sparkSession.sparkContext.defaultParallelism, "sweep_id", "line"
        )
    )
    return lat_rows.selectExpr(
        "*", "explode(sequence(0, n_lon - 1)) AS place"
    ).selectExpr(
        "sweep_id",
        "line * n_lon + place AS point_no",
        f"{bbox.south}D + line * step AS lat",
        f"{bbox.west}D + place * step AS lon",
    )
