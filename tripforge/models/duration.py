"""Predict trip duration from features available at pickup time.

Traffic and location have a multiplicative effect on duration, so the model is linear in log
duration. The normal equation solver needs only one pass over the trips.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.functions.geo import great_circle_miles
from tripforge.models.inputs import clip, log_miles, traffic_period
from tripforge.plans.silver import MAX_PLAUSIBLE_MINUTES, duration_minutes
from tripforge.schema import DROPOFF_COORD_COLUMNS, PICKUP_COORD_COLUMNS, ROUTE_COLUMNS

_NUMERIC_FEATURES = ("log_miles", "log_miles_squared", "log_detour")
_CATEGORICAL_FEATURES = ("traffic_period", *ROUTE_COLUMNS)
# Feature hashing needs no zone vocabulary and handles null, unseen and free-text zones.
_NUM_HASHED_FEATURES = 512
# Duration of a synthetic trip added to every training set so that training works without history.
_PRIOR_MINUTES = 15.0


def train_duration_model(trips: DataFrame, path: str) -> None:
    """Train on ``trips`` with plausible durations and save the model to a new ``path``."""
    train_df = trips.withColumn("label", F.log(duration_minutes()))
    prior = trips.sparkSession.sql(f"SELECT ln({_PRIOR_MINUTES}) AS label")
    train_df = _with_model_features(
        train_df.unionByName(prior, allowMissingColumns=True)
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=[*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES],
        categoricalCols=list(_CATEGORICAL_FEATURES),
        outputCol="features",
    )
    regression = LinearRegression(solver="normal", regParam=0.002)
    Pipeline(stages=[hasher, regression]).fit(train_df).save(path)


def predict_minutes(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_minutes`` using the model saved at ``path``. Dropoff time is not used."""
    minutes = clip(F.exp("prediction"), 1.0, float(MAX_PLAUSIBLE_MINUTES))
    scored_df = PipelineModel.load(path).transform(_with_model_features(trips))
    return scored_df.select(*trips.columns, minutes.alias("predicted_minutes"))


def _with_model_features(trips: DataFrame) -> DataFrame:
    # A distance far above the great-circle distance is more likely a meter fault than a long drive.
    detour_ratio = F.try_divide(
        "trip_distance", great_circle_miles(PICKUP_COORD_COLUMNS, DROPOFF_COORD_COLUMNS)
    )
    return trips.withColumns(
        {
            "log_miles": log_miles(),
            "log_miles_squared": log_miles() ** 2,
            "log_detour": F.log(clip(detour_ratio, 2.0, 20.0)),
            "traffic_period": traffic_period(),
        }
    )
