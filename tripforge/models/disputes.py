"""Predict payment dispute risk so that high-risk fares can be reviewed first.

Riders tend to dispute high fares, especially those above the expected fare. A linear regression
first estimates the expected fare from trip distance, duration and vendor. A logistic regression
then estimates dispute risk from the fare and the overcharge. Payment type and tip are excluded from
the features to avoid target leakage, as they are only known after a dispute.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.models.inputs import clip, log_miles
from tripforge.plans.silver import duration_minutes
from tripforge.sources.workspace import scratch_tables

_FARE_FEATURES = (
    "log_miles",
    "log_minutes",
    "log_miles_squared",
    "log_minutes_squared",
    "vendor_id",
)

# Piecewise-linear bands of log(fare / expected fare), each with its own coefficient.
_OVERCHARGE_BANDS = {"slight": (0.15, 0.4), "clear": (0.4, 0.65), "gross": (0.65, 0.9)}

# Bin fares and overcharges in 1% steps, giving at most about 42,000 combinations.
_RISK_FEATURES_SQL = "SELECT *, rint(100 * log_fare) AS fare_level, {} FROM __THIS__".format(
    ", ".join(
        f"rint(100 * least(greatest(log_fare - usual_log_fare, {low}), {high})) AS {name}"
        for name, (low, high) in _OVERCHARGE_BANDS.items()
    )
)


def is_disputed() -> Column:
    """Return whether the payment type is ``dispute`` (case-insensitive), or null if it is null."""
    return F.upper("payment_type") == "DISPUTE"


def train_dispute_model(trips: DataFrame, path: str) -> None:
    """Train on ``trips`` with non-null payment types and save the model to a new ``path``.

    The trips are scanned a fixed number of times. The iterative logistic regression runs on
    weighted bins, whose count is bounded by the fare range rather than the number of trips.
    """
    # Add one synthetic row per class so that training works before any dispute is recorded.
    prior = trips.sparkSession.sql("SELECT explode(array(0D, 1D)) AS label")
    train_df = trips.withColumn("label", is_disputed().cast("double"))
    train_df = _with_model_features(
        train_df.unionByName(prior, allowMissingColumns=True)
    )

    hasher = FeatureHasher(
        numFeatures=128, inputCols=list(_FARE_FEATURES), outputCol="fare_inputs"
    )
    fare_model = LinearRegression(
        featuresCol="fare_inputs",
        labelCol="log_fare",
        predictionCol="usual_log_fare",
        solver="normal",
        regParam=0.001,
    ).fit(hasher.transform(train_df))
    discretizer = SQLTransformer(statement=_RISK_FEATURES_SQL)
    features_df = PipelineModel([hasher, fare_model, discretizer]).transform(train_df)

    feature_cols = ["fare_level", *_OVERCHARGE_BANDS]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    with scratch_tables(trips.sparkSession, "dispute-bins") as scratch:
        bins = scratch.store(features_df.groupBy("label", *feature_cols).count())
        regression = LogisticRegression(weightCol="count", regParam=0.0001, tol=0.0001)
        risk_model = regression.fit(assembler.transform(bins))
    PipelineModel([hasher, fare_model, discretizer, assembler, risk_model]).save(path)


def score_dispute_risk(trips: DataFrame, path: str) -> DataFrame:
    """Add the dispute probability as ``risk``, using the model saved at ``path``."""
    scored_df = PipelineModel.load(path).transform(_with_model_features(trips))
    return scored_df.select(
        *trips.columns, vector_to_array("probability")[1].alias("risk")
    )


def _with_model_features(trips: DataFrame) -> DataFrame:
    log_minutes = F.log(clip(duration_minutes(), 1.0, 120.0))
    return trips.withColumns(
        {
            "log_fare": F.log(clip(F.col("fare_amount"), 2.0, 500.0)),
            "log_miles": log_miles(),
            "log_minutes": log_minutes,
            "log_miles_squared": log_miles() ** 2,
            "log_minutes_squared": log_minutes**2,
        }
    )
