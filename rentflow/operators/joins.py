"""Fact-to-dimension joins of clean rentals.

All joins are single-key inner equi-joins on exact text, without hints: Spark
broadcasts a dimension whose measured size is small, and adaptive execution
splits a hot key's partition (skew join) otherwise, so a customer holding a
large share of rentals never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pickup_location(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Clean rentals with the id, name, city and state of their clean pickup location."""
    dim = locations.select("location_id", "location_name", "city", "state")
    return rentals.join(dim, F.col("pickup_location") == F.col("location_id"))


def with_vehicle(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Clean rentals with the type and brand of their clean vehicle."""
    dim = vehicles.select(F.col("vehicle_id").alias("_vid"), "vehicle_type", "brand")
    joined = rentals.join(dim, F.col("vehicle_id") == F.col("_vid"))
    return joined.drop("_vid")


def with_user(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Clean rentals with the first name, last name and email of their clean user."""
    dim = users.select(F.col("user_id").alias("_uid"), "first_name", "last_name", "email")
    joined = rentals.join(dim, F.col("user_id") == F.col("_uid"))
    return joined.drop("_uid")
