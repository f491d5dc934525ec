"""The five published KPI tables.

Every measure is a built-in aggregate, so Spark runs a partial aggregation
before the shuffle: a hot location or customer is combined map-side and
never gathers its raw rows in one task. Money and hours are summed exactly
as decimals and rounded half-up after aggregation.

Each table is a report over totals. Totals of parts of the rentals add up to
those of all (``merged_totals``), so a table can be kept current from totals
that were stored earlier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.functions.measures import exact_sum, half_up_mean, round2
from rentflow.operators.joins import with_pickup_location, with_user, with_vehicle


LOCATION_KEYS = ("location_id", "location_name", "city", "state")
VEHICLE_KEYS = ("vehicle_type", "brand")
DAILY_KEYS = ("rental_date",)
USER_KEYS = ("user_id", "first_name", "last_name", "email")
# Columns of rentals by which they join the tables that hold these keys.
LOCATION_JOIN = ("pickup_location",)
VEHICLE_JOIN = ("vehicle_id",)
USER_JOIN = ("user_id",)


def totals(rentals: DataFrame, keys: tuple[str, ...], *more: Column) -> DataFrame:
    """Rentals, exact amount and hours, largest and smallest amount for each key; unused ones cost nothing."""
    return rentals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum("total_amount").alias("amount"),
        F.max("total_amount").alias("most"),
        F.min("total_amount").alias("least"),
        exact_sum("rental_duration_hours").alias("hours"),
        *more,
    )


def merged_totals(parts: DataFrame, keys: tuple[str, ...], *more: Column) -> DataFrame:
    """Totals of all rentals from ``totals`` of parts of them; a part without an exact sum leaves none."""
    def added(c: str) -> Column:
        return F.when(F.count(c) == F.count(F.lit(1)), F.try_sum(c)).alias(c)

    return parts.groupBy(*keys).agg(F.sum("n").alias("n"), added("amount"), F.max("most").alias("most"),
                                    F.min("least").alias("least"), added("hours"), *more)


def joined_totals(parts: DataFrame, join: Callable[[DataFrame, DataFrame], DataFrame], dimension: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Totals by columns of a table that rentals join, from ``totals`` by the key that the join compares.

    Each of these rows meets the table's rows that its rentals would meet, so few rows join instead of every rental.
    """
    return merged_totals(join(parts, dimension), keys)


def with_unique_vehicles(found: DataFrame, rentals: DataFrame) -> DataFrame:
    """Totals by LOCATION_KEYS with the distinct vehicles of all rentals picked up there.

    They are counted apart, because Spark would else carry every other total along for each vehicle of a location.
    """
    vehicles = rentals.groupBy(F.col("pickup_location").alias("location_id")).agg(F.count_distinct("vehicle_id").alias("unique_vehicles"))
    return found.join(vehicles, "location_id")


def location_report(found: DataFrame) -> DataFrame:
    """The location table from totals by LOCATION_KEYS that also count ``unique_vehicles``."""
    return found.select(
        *LOCATION_KEYS,
        round2("amount").alias("total_revenue"),
        F.col("n").alias("total_transactions"),
        half_up_mean("amount", "n").alias("average_transaction"),
        F.round("most", 2).alias("max_transaction"),
        F.round("least", 2).alias("min_transaction"),
        "unique_vehicles",
    )


def vehicle_report(found: DataFrame) -> DataFrame:
    """The vehicle table from totals by VEHICLE_KEYS."""
    return found.select(
        *VEHICLE_KEYS,
        round2("amount").alias("total_revenue"),
        F.col("n").alias("total_rentals"),
        half_up_mean("hours", "n").alias("avg_rental_duration"),
    )


def daily_report(found: DataFrame) -> DataFrame:
    """The daily table from totals by DAILY_KEYS."""
    return found.select(
        *DAILY_KEYS, F.col("n").alias("total_transactions"),
        round2("amount").alias("total_revenue"),
        half_up_mean("amount", "n").alias("average_transaction"),
        F.round("most", 2).alias("max_transaction"),
        F.round("least", 2).alias("min_transaction"),
    )


def user_report(found: DataFrame) -> DataFrame:
    """The user table from totals by USER_KEYS."""
    return found.select(
        *USER_KEYS, F.col("n").alias("total_transactions"),
        round2("amount").alias("total_spending"),
        F.round("most", 2).alias("max_spending"),
        F.round("least", 2).alias("min_spending"),
        round2("hours").alias("total_rental_hours"),
    )


def location_metrics(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue, counts, amount statistics and distinct vehicles per pickup location."""
    found = joined_totals(totals(rentals, LOCATION_JOIN), with_pickup_location, locations, LOCATION_KEYS)
    return location_report(with_unique_vehicles(found, rentals))


def vehicle_metrics(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Revenue, rental count and mean rounded rental hours per vehicle type and brand."""
    return vehicle_report(joined_totals(totals(rentals, VEHICLE_JOIN), with_vehicle, vehicles, VEHICLE_KEYS))


def daily_metrics(rentals: DataFrame) -> DataFrame:
    """Transaction count, revenue and amount statistics per rental start date."""
    return daily_report(totals(rentals, DAILY_KEYS))


def overall_metrics(rentals: DataFrame, most: str = "total_amount", least: str = "total_amount") -> DataFrame:
    """One row: largest and smallest amount over all clean rentals, tagged 'overall'.

    Instead of rentals, the rows may be groups of them whose largest and smallest amounts are in ``most`` and ``least``.
    """
    return overall_report(rentals.agg(F.max(most).alias("most"), F.min(least).alias("least")))


def overall_report(found: DataFrame) -> DataFrame:
    """The overall table from one row with the largest and smallest amount."""
    return found.select(F.round("most", 2).alias("overall_max_transaction"), F.round("least", 2).alias("overall_min_transaction"),
                        F.lit("overall").alias("metric_type"))


def user_metrics(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Transactions, spending and rounded rental hours per (user_id, names, email)."""
    return user_report(joined_totals(totals(rentals, USER_JOIN), with_user, users, USER_KEYS))
