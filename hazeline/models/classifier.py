"""PM10 exceedance classifier. It uses no pollutant features, so it can score points whose pollution call failed."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazeline.functions.clock import DAY, SECONDS_PER_HOUR
from hazeline.operators.selection import filter_not_null
from hazeline.schemas import PM10_LIMIT
from hazeline.sources.tables import read_analysis_observations
from hazeline.workspace import checkpoint, new_scratch_path

HOLDOUT_FROM = datetime(2024, 3, 4, tzinfo=UTC)

# (centre, scale) used to standardise each weather feature. Nulls are imputed with the centre.
WEATHER_SCALING = {
    "temperature": (280, 8),
    "pressure": (1013, 10),
    "humidity": (75, 15),
    "visibility": (10000, 3000),
    "wind_speed": (4, 3),
    "cloudiness": (50, 35),
}

_FEATURE_EXPRS = {
    **{
        f"{name}_score": f"least(5, greatest(-5, coalesce((double({name}) - {centre}) / {scale}, 0)))"
        for name, (centre, scale) in WEATHER_SCALING.items()
    },
    "in_country": "country",
    "in_area": "concat(floor(lat / 4), ' ', floor(lon / 4))",
    "in_cell": "concat(floor(lat), ' ', floor(lon))",
    "at_local_hour": f"string(pmod(try_add(pollution_dt, timezone), {DAY}) div {SECONDS_PER_HOUR})",
}


def _add_feature_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items())
    )


def _hash_features(df: DataFrame) -> DataFrame:
    """Add the `features` vector. Feature hashing needs no vocabulary, so it handles locations unseen in training."""
    return FeatureHasher(
        inputCols=list(_FEATURE_EXPRS), outputCol="features", numFeatures=2**13
    ).transform(df)


def train_exceedance_model(
    df: DataFrame, model_path: str, threshold: float = PM10_LIMIT
) -> None:
    """Fit a logistic regression on weather, location and local hour, and save it to the new directory `model_path`.

    Duplicate examples are collapsed and weighted by log2(1 + count) so that they cannot dominate the fit.
    """
    counts_df = (
        _add_feature_columns(filter_not_null(df, "pm10"))
        .groupBy(*_FEATURE_EXPRS, F.expr(f"double(pm10 > {threshold}) AS label"))
        .count()
    )
    train_df = checkpoint(
        _hash_features(counts_df).selectExpr(
            "features", "label", "log2(1 + count) AS weight"
        )
    )
    # With standardisation disabled, regularisation shrinks sparsely sampled cells towards their area and country.
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, standardization=False, maxIter=20, tol=1e-3
    )
    regression.fit(train_df).save(model_path)


def score_exceedance(df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's predicted `probability` that PM10 exceeds the limit. Any input column may be null."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        _hash_features(_add_feature_columns(df))
    )
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def score_holdout(
    df: DataFrame, model_path: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Train on readings before `holdout_from` and score the holdout set, with the true label in `above`.

    If the training set is empty, every probability defaults to 0.5.
    """
    is_holdout = col("pollution_dt") >= int(holdout_from.timestamp())
    train_df = filter_not_null(df.filter(~is_holdout), "pm10")
    holdout_df = df.filter(is_holdout).withColumn("above", col("pm10") > PM10_LIMIT)
    if train_df.isEmpty():
        scored_df = holdout_df.withColumn("probability", lit(0.5))
    else:
        train_exceedance_model(train_df, model_path)
        scored_df = score_exceedance(holdout_df, model_path)
    return scored_df.select(
        "ts", "country", "lat", "lon", "pollution_dt", "above", "probability"
    )


def exceedance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the PM10 exceedance probability of each holdout reading, using a model trained on earlier readings."""
    return score_holdout(
        read_analysis_observations(spark, data_dir),
        new_scratch_path(spark, "exceedance-model"),
    )
