"""Cleaning of the four raw feeds.

Each feed has one classifier that parses the raw text and names the first
rule a row breaks. The clean table keeps rows that break none and the
quarantine keeps the others, so raw rows always equal clean plus rejected
rows. Required columns are checked on the raw value, before any parsing or
trimming: a blank email is not null and survives as ''.

All work is row-local (filters and projections), so cleaning never shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.contracts import FEEDS, LOCATIONS, RENTALS, USERS, VEHICLES
from rentflow.functions.measures import duration_hours, duration_seconds
from rentflow.functions.parsing import (
    parse_amount,
    parse_date,
    parse_flag,
    parse_number,
    parse_timestamp,
    trim_spaces,
)

REASON = "reason"


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """CASE over (failed, reason) pairs in order; null when every rule passes."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


# --- rentals -----------------------------------------------------------------

def classify_rentals(raw: DataFrame) -> DataFrame:
    """Raw rentals plus parsed ``_amount``, ``_start``, ``_end`` and ``reason``.

    Reasons, first failing rule wins: missing_field, bad_amount,
    negative_amount, bad_time, not_after_start.
    """
    values = F.struct(
        parse_amount("total_amount").alias("_amount"),
        parse_timestamp("rental_start_time", RENTALS.timestamps["rental_start_time"]).alias("_start"),
        parse_timestamp("rental_end_time", RENTALS.timestamps["rental_end_time"]).alias("_end"),
    )
    # Plain columns would be parsed again in every rule that names them; a generated row is parsed once.
    parsed = raw.select("*", F.inline(F.array(values)))
    reason = _first_failure([
        (_any_null(RENTALS.required), "missing_field"),
        (F.col("_amount").isNull(), "bad_amount"),
        (F.col("_amount") < 0, "negative_amount"),
        (F.col("_start").isNull() | F.col("_end").isNull(), "bad_time"),
        (~(F.col("_start") < F.col("_end")), "not_after_start"),
    ])
    return parsed.withColumn(REASON, reason)


def clean_rentals(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid rentals with amount as double, both times parsed, and three derived columns.

    Added: rental_duration_seconds (end - start), rental_duration_hours
    (seconds / 3600, half-up to 2 places) and rental_date (date of the start).
    Repeated rows and rental ids all stay. ``keep`` names extra input columns to carry along.
    """
    c = classify_rentals(raw).where(F.col(REASON).isNull())
    seconds = duration_seconds("_start", "_end")
    return c.select(
        "rental_id", "user_id", "vehicle_id",
        F.col("_start").alias("rental_start_time"),
        F.col("_end").alias("rental_end_time"),
        "pickup_location", "dropoff_location",
        F.col("_amount").alias("total_amount"),
        seconds.alias("rental_duration_seconds"),
        duration_hours(seconds).alias("rental_duration_hours"),
        F.to_date("_start").alias("rental_date"),
        *keep,
    )


def rental_rejects(raw: DataFrame) -> DataFrame:
    """Every raw rental that cleaning drops, raw columns unchanged, with its reason."""
    return rejects(raw, RENTALS.name)


# --- users -------------------------------------------------------------------

def classify_users(raw: DataFrame) -> DataFrame:
    return raw.withColumn(REASON, _first_failure([(_any_null(USERS.required), "missing_field")]))


def clean_users(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Users with required fields present, ISO dates parsed, text trimmed, names lower-cased."""
    c = classify_users(raw).where(F.col(REASON).isNull())
    return c.select(
        "user_id",
        F.lower(trim_spaces("first_name")).alias("first_name"),
        F.lower(trim_spaces("last_name")).alias("last_name"),
        trim_spaces("email").alias("email"),
        trim_spaces("phone_number").alias("phone_number"),
        trim_spaces("driver_license_number").alias("driver_license_number"),
        parse_date("driver_license_expiry", USERS.dates["driver_license_expiry"]).alias("driver_license_expiry"),
        parse_date("creation_date", USERS.dates["creation_date"]).alias("creation_date"),
        "is_active",
        *keep,
    )


# --- vehicles ----------------------------------------------------------------

def classify_vehicles(raw: DataFrame) -> DataFrame:
    parsed = raw.withColumn("_active", parse_flag("active"))
    return parsed.withColumn(REASON, _first_failure([
        (_any_null(VEHICLES.required), "missing_field"),
        (F.col("_active").isNull(), "bad_flag"),
    ]))


def clean_vehicles(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Vehicles with required fields present and active 0/1; dates parsed, text trimmed.

    An unparseable date becomes null and the row stays; inactive vehicles stay.
    """
    c = classify_vehicles(raw).where(F.col(REASON).isNull())
    trimmed = set(VEHICLES.trimmed)
    cols = []
    for name in VEHICLES.columns:
        if name == "active":
            cols.append(F.col("_active").alias("active"))
        elif name in VEHICLES.dates:
            cols.append(parse_date(name, VEHICLES.dates[name]).alias(name))
        elif name in VEHICLES.timestamps:
            cols.append(parse_timestamp(name, VEHICLES.timestamps[name]).alias(name))
        elif name in trimmed:
            cols.append(trim_spaces(name).alias(name))
        else:
            cols.append(F.col(name))
    return c.select(*cols, *keep)


# --- locations ---------------------------------------------------------------

def classify_locations(raw: DataFrame) -> DataFrame:
    parsed = raw.withColumns({
        "_lat": parse_number("latitude"),
        "_lon": parse_number("longitude"),
    })
    in_range = F.col("_lat").between(-90.0, 90.0) & F.col("_lon").between(-180.0, 180.0)
    return parsed.withColumn(REASON, _first_failure([
        (_any_null(LOCATIONS.required), "missing_field"),
        (~F.coalesce(in_range, F.lit(False)), "bad_coordinates"),
        (F.length(trim_spaces("zip_code")) != 5, "bad_zip"),
    ]))


def clean_locations(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete locations with coordinates in range and a 5-character ZIP; state upper-cased."""
    c = classify_locations(raw).where(F.col(REASON).isNull())
    return c.select(
        "location_id",
        trim_spaces("location_name").alias("location_name"),
        trim_spaces("address").alias("address"),
        trim_spaces("city").alias("city"),
        F.upper(trim_spaces("state")).alias("state"),
        trim_spaces("zip_code").alias("zip_code"),
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        *keep,
    )


CLASSIFIERS = {
    USERS.name: classify_users,
    VEHICLES.name: classify_vehicles,
    LOCATIONS.name: classify_locations,
    RENTALS.name: classify_rentals,
}

CLEANERS = {
    USERS.name: clean_users,
    VEHICLES.name: clean_vehicles,
    LOCATIONS.name: clean_locations,
    RENTALS.name: clean_rentals,
}


def rejects(raw: DataFrame, feed: str) -> DataFrame:
    """Every raw row of a feed that cleaning drops, raw columns unchanged, with its reason."""
    return CLASSIFIERS[feed](raw).where(F.col(REASON).isNotNull()).select(*FEEDS[feed].columns, REASON)


def rejected_records(rejected: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows of several feeds as (table_name, record_id, reason)."""
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(feed).alias("table_name"), F.col(FEEDS[feed].key).alias("record_id"), REASON)
        for feed, rows in rejected.items()
    ])
