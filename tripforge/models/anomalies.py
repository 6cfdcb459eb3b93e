"""Score trip anomalies against peer groups to find data issues that no rule covers yet.

Each trip feature is compared with the median and spread of its peer group. Quartiles are used
because they are robust to outliers, and the feature with the largest deviation explains the score.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.geo import great_circle_miles, has_valid_coordinates
from tripforge.models.inputs import clip, log_miles, traffic_period
from tripforge.plans.silver import duration_minutes, fare_per_mile
from tripforge.schema import BATCH_COL, DROPOFF_COORD_COLUMNS, PICKUP_COORD_COLUMNS

# The interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349
# Resolution and range of the histograms used to estimate quartiles. Values beyond +/- _MAX_UNITS
# are clipped into the edge bins.
_BINS_PER_UNIT = 10
_MAX_UNITS = 100_000


@dataclass(frozen=True)
class _AnomalyFeature:
    """A feature whose ``value`` is compared across trips with the same ``peers`` grouping keys.

    ``unit`` is the minimum spread assumed for a peer group. It prevents small deviations from
    scoring high when nearly all peers have the same value.
    """

    name: str
    value: Column
    peers: tuple[Column | str, ...]
    unit: float


def _build_anomaly_features() -> list[_AnomalyFeature]:
    def clipped_log(ratio: Column) -> Column:
        return F.when(ratio.isNotNull(), F.log(clip(ratio, 0.01, 1e6)))

    miles = F.col("trip_distance")
    distance_bucket = F.floor(2 * log_miles())
    pace = F.try_divide(duration_minutes(), miles)
    # Smooth by a quarter mile so that very short trips do not get an extreme detour ratio.
    detour_ratio = (miles + 0.25) / (
        great_circle_miles(PICKUP_COORD_COLUMNS, DROPOFF_COORD_COLUMNS) + 0.25
    )
    tip_ratio = F.try_divide("tip_amount", F.col("fare_amount") + 1)
    features = [
        _AnomalyFeature(
            "fare", clipped_log(fare_per_mile()), ("vendor_id", distance_bucket), 0.1
        ),
        _AnomalyFeature(
            "duration", clipped_log(pace), (traffic_period(), distance_bucket), 0.1
        ),
        _AnomalyFeature("distance", clipped_log(detour_ratio), (distance_bucket,), 0.1),
        _AnomalyFeature("tip", tip_ratio, (F.upper("payment_type"),), 0.05),
        _AnomalyFeature(
            "surcharges", F.expr("extra + mta_tax + tolls_amount"), ("vendor_id",), 2.0
        ),
    ]
    for zone, coord_cols in (
        ("pickup_zone", PICKUP_COORD_COLUMNS),
        ("dropoff_zone", DROPOFF_COORD_COLUMNS),
    ):
        is_valid = has_valid_coordinates(coord_cols)
        features += [
            _AnomalyFeature(name, F.when(is_valid, F.col(name)), (zone,), 0.002)
            for name in coord_cols
        ]
    return features


def extract_anomaly_features(trips: DataFrame) -> DataFrame:
    """Return each trip's features, scaled by ``unit``, and ``<feature>_peers`` group hashes."""
    columns = {}
    for feature in _build_anomaly_features():
        columns[feature.name] = feature.value / feature.unit
        columns[f"{feature.name}_peers"] = F.xxhash64(
            F.lit(feature.name), *feature.peers
        )
    return trips.withColumns(columns).select("trip_id", BATCH_COL, *columns)


def fit_peer_baselines(trip_features: DataFrame, min_peers: int = 20) -> DataFrame:
    """Compute the scaled ``centre`` and ``spread`` per feature (``aspect``) and ``peers`` group.

    Rows with null ``peers`` are global baselines, the fallback for groups below ``min_peers``.
    """
    names = [feature.name for feature in _build_anomaly_features()]
    stack_args = ", ".join(
        f"{index}, {name}_peers, {name}" for index, name in enumerate(names)
    )
    histograms = (
        trip_features.selectExpr(
            f"stack({len(names)}, {stack_args}) AS (number, peers, value)"
        )
        .filter("abs(value) < double('inf')")
        .withColumn("value", clip(F.col("value"), -_MAX_UNITS, _MAX_UNITS))
        .groupBy(
            "number", "peers", F.expr(f"int(rint(value * {_BINS_PER_UNIT})) AS bin")
        )
        .count()
        .withColumn("aspect", F.get(F.lit(names), "number"))
        .groupingSets(
            [["aspect", "peers", "bin"], ["aspect", "bin"]], "aspect", "peers", "bin"
        )
        .agg(F.sum("count").alias("in_bin"))
    )

    peer_window = Window.partitionBy("aspect", "peers")
    q1, median, q3 = (
        F.expr(
            f"min(IF(up_to_bin >= {quantile} * trips, bin, NULL)) / {_BINS_PER_UNIT}"
        )
        for quantile in (0.25, 0.5, 0.75)
    )
    spread = F.greatest((q3 - q1) / _STANDARD_NORMAL_IQR, F.lit(1.0))
    return (
        histograms.withColumn("trips", F.sum("in_bin").over(peer_window))
        .withColumn("up_to_bin", F.sum("in_bin").over(peer_window.orderBy("bin")))
        .filter(f"trips >= {min_peers} OR peers IS NULL")
        .groupBy("aspect", "peers")
        .agg(median.alias("centre"), spread.alias("spread"))
    )


def score_trips(
    trip_features: DataFrame, baselines: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Score each trip's features against the stored peer ``baselines``.

    ``<feature>_deviation`` is the signed robust z-score relative to the peer median, or null if
    the feature is missing. ``anomaly_score`` is the largest absolute deviation, ``main_reason``
    names the corresponding feature, and ``is_anomaly`` flags scores above ``threshold``.
    """
    names = [feature.name for feature in _build_anomaly_features()]
    global_stats = {
        row.aspect: row for row in baselines.filter("peers IS NULL").collect()
    }
    # Every feature joins the same table on the same key, so it is broadcast or shuffled at most once.
    peer_stats = baselines.select("peers", "centre", "spread")
    scored = trip_features
    for name in names:
        centre, spread = (
            F.coalesce(
                stat, F.lit(global_stats[name][stat] if name in global_stats else None)
            )
            for stat in ("centre", "spread")
        )
        scored = (
            scored.withColumnRenamed(f"{name}_peers", "peers")
            .join(peer_stats, "peers", "left")
            .withColumn(f"{name}_deviation", (F.col(name) - centre) / spread)
            .drop(name, *peer_stats.columns)
        )
    abs_deviations = (
        f"struct(abs({name}_deviation) AS size, '{name}' AS aspect)" for name in names
    )
    return scored.withColumn(
        "worst", F.expr(f"greatest({', '.join(abs_deviations)})")
    ).selectExpr(
        "trip_id",
        BATCH_COL,
        "zeroifnull(worst.size) AS anomaly_score",
        f"zeroifnull(worst.size) > {threshold} AS is_anomaly",
        "IF(worst.size IS NULL, NULL, worst.aspect) AS main_reason",
        *(f"{name}_deviation" for name in names),
    )
