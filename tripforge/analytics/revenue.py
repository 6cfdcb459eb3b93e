"""Revenue by week, vendor, day and payment type."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.amounts import Total
from tripforge.plans.silver import route_date

# Columns that sum to the total amount charged to a rider.
CHARGE_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")
PAYMENT_TYPES = ("card", "cash", "no_charge", "dispute")


def build_revenue_cube(trips: DataFrame) -> DataFrame:
    """Aggregate revenue by week, vendor and payment type, with all subtotals and the grand total.

    ``rolled_up`` is the grouping ID (week = 4, vendor = 2, payment type = 1), which distinguishes
    subtotal nulls from data nulls. Trips are pre-aggregated to limit the cube's 8x row expansion.
    """
    dimensions = {
        "week_start": F.date_sub(route_date(), F.weekday(route_date())),
        "vendor_id": F.col("vendor_id"),
        "payment_type": F.upper("payment_type"),
    }
    pre_aggregated = trips.groupBy(
        *(column.alias(name) for name, column in dimensions.items())
    ).agg(
        F.count("*").alias("trips"),
        *(Total.of(name).or_zero().alias(name) for name in CHARGE_COLUMNS),
    )
    totals = {name: Total.stored(name).summed() for name in CHARGE_COLUMNS}
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("trips").alias("trip_count"),
        totals["fare_amount"].money().alias("total_fare"),
        totals["tip_amount"].money().alias("total_tip"),
        reduce(Total.__add__, totals.values()).money().alias("total_charged"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def compute_vendor_trend(trips: DataFrame) -> DataFrame:
    """Compute daily fares per vendor with seven-day and running totals, growth and market share."""
    grouped = trips.groupBy("vendor_id", route_date().alias("route_date"))
    daily_fares = grouped.agg(Total.of("fare_amount").alias("fare"))

    vendor_window = Window.partitionBy("vendor_id").orderBy(F.unix_date("route_date"))
    fare = Total.stored("fare")
    daily_total = fare.money()
    week_ago_total = fare.summed(vendor_window.rangeBetween(-7, -7)).money()
    market_total = fare.summed(Window.partitionBy("route_date")).money()
    return daily_fares.select(
        "vendor_id",
        "route_date",
        daily_total.alias("total_fare"),
        fare.summed(vendor_window.rangeBetween(-6, 0)).money().alias("fare_7d"),
        fare.summed(vendor_window).money().alias("running_fare"),
        F.try_divide(daily_total, week_ago_total).alias("week_ratio"),
        F.try_divide(daily_total, market_total).alias("day_share"),
    )


def compute_payment_mix(trips: DataFrame) -> DataFrame:
    """Pivot trip counts by payment type and compute the card tip rate for each pickup zone."""
    payment_type = F.upper("payment_type")
    has_card_tip = (payment_type == "CARD") & F.isnotnull("tip_amount")
    is_known_type = payment_type.isin(
        [name.upper() for name in PAYMENT_TYPES]
    ).eqNullSafe(True)
    tip_rate = F.try_divide(Total.of("tip").as_double(), Total.of("fare").as_double())
    return (
        trips.withColumn("tip", F.when(has_card_tip, F.col("tip_amount")))
        .withColumn("fare", F.when(has_card_tip, F.col("fare_amount")))
        .groupBy("pickup_zone")
        .agg(
            *(
                F.count_if(payment_type == name.upper()).alias(f"{name}_trips")
                for name in PAYMENT_TYPES
            ),
            F.count_if(~is_known_type).alias("other_trips"),
            tip_rate.alias("card_tip_rate"),
        )
    )
