"""Estimate each vendor's tariff from its trips for fare audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.plans.silver import duration_minutes, has_plausible_duration

# Relative tolerance below which a variance is treated as floating-point noise.
_EPSILON = 1e-12


def fit_tariffs(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Fit fare = base_fare + per_mile * miles + per_minute * minutes per vendor by least squares.

    A single aggregation computes all vendors' means and covariances, and the two normal equations
    are solved with column expressions. The fit is null if miles and minutes are collinear or
    either is constant.
    """
    miles = F.col("trip_distance")
    minutes = duration_minutes()
    fare = F.col("fare_amount")
    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    cov_fare_miles = F.covar_pop(fare, miles)
    cov_fare_minutes = F.covar_pop(fare, minutes)

    determinant = var_miles * var_minutes - cov_miles_minutes**2
    has_unique_solution = (
        (var_miles > _EPSILON * F.avg(miles) ** 2)
        & (var_minutes > _EPSILON * F.avg(minutes) ** 2)
        & (determinant > _EPSILON * var_miles * var_minutes)
    )
    divisor = F.when(has_unique_solution, determinant)
    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes
    ) / divisor
    base_fare = F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)
    var_residual = (
        F.var_pop(fare) - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    return (
        trips.filter(F.isnotnull("vendor_id") & has_plausible_duration())
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("trip_count"),
            base_fare.alias("base_fare"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            F.sqrt(F.abs(var_residual)).alias("rmse"),
        )
        .filter(F.col("trip_count") >= min_trips)
    )
