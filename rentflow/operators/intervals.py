"""Interval analytics over rental periods [start, end).

Per-vehicle, per-customer and per-location sweeps run on ``keyed_scan``,
which keeps a hot key balanced across tasks. Pairs of overlapping rentals
are found by an equi-join on (vehicle, day bucket) instead of a join of all
of a vehicle's rentals with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentflow.functions.measures import LARGEST, duration_seconds, exact_sum, round2
from rentflow.operators.scans import keyed_scan
from rentflow.sources.sinks import stored

DAY = 86400


def _epoch(c: str):
    return F.unix_timestamp(F.col(c))


def vehicle_idle_gaps(rentals: DataFrame) -> DataFrame:
    """Idle seconds between consecutive distinct rentals of each vehicle."""
    tuples = rentals.select("rental_id", "vehicle_id", "rental_start_time", "rental_end_time").distinct()
    scanned = keyed_scan(
        tuples, ["vehicle_id"], ["rental_start_time", "rental_end_time", "rental_id"],
        prevs={"previous_rental_id": "rental_id", "previous_end_time": "rental_end_time"},
    )
    return scanned.where(~F.col("_first")).select(
        "vehicle_id", "rental_id", "rental_start_time", "rental_end_time",
        "previous_rental_id", "previous_end_time",
        (_epoch("rental_start_time") - _epoch("previous_end_time")).alias("idle_seconds"),
    )


def vehicle_utilization(rentals: DataFrame) -> DataFrame:
    """Share of the observed period each vehicle is on rent (overlaps counted once)."""
    spans = rentals.select("vehicle_id", "rental_start_time", "rental_end_time").distinct()
    scanned = keyed_scan(spans, ["vehicle_id"], ["rental_start_time", "rental_end_time"],
                         prev_maxes={"_reach": "rental_end_time"})
    new_from = F.greatest(F.col("rental_start_time"), F.coalesce(F.col("_reach"), F.col("rental_start_time")))
    added = F.greatest(duration_seconds(new_from, "rental_end_time"), F.lit(0))
    rented = scanned.groupBy("vehicle_id").agg(F.sum(added).cast("bigint").alias("rented_seconds"))
    counts = rentals.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("rentals"))
    period = rentals.agg(duration_seconds(F.min("rental_start_time"), F.max("rental_end_time"))).first()[0] or 0
    utilization = F.col("rented_seconds") / F.lit(period) if period else F.lit(None).cast("double")
    return counts.join(rented, "vehicle_id").select(
        "vehicle_id", "rentals", "rented_seconds",
        F.lit(period).cast("bigint").alias("period_seconds"),
        utilization.alias("utilization"),
    )


def double_booked_vehicles(rentals: DataFrame) -> DataFrame:
    """Pairs of different rental ids holding one vehicle at overlapping times.

    Each distinct tuple is copied to the day buckets its interval touches and
    tuples meet only within a (vehicle, day) bucket; a pair is kept in the one
    bucket where its overlap begins, so it appears exactly once.
    """
    tuples = rentals.select("rental_id", "vehicle_id", "rental_start_time", "rental_end_time").distinct()
    first_day = F.floor(_epoch("rental_start_time") / DAY)
    last_day = F.floor((_epoch("rental_end_time") - 1) / DAY)
    bucketed = tuples.withColumn("_day", F.explode(F.sequence(first_day, last_day)))
    a = bucketed.select(*[F.col(c).alias(f"{c}_a") for c in ("rental_id", "rental_start_time", "rental_end_time")],
                        "vehicle_id", "_day")
    b = bucketed.select(*[F.col(c).alias(f"{c}_b") for c in ("rental_id", "rental_start_time", "rental_end_time")],
                        F.col("vehicle_id").alias("_vid_b"), F.col("_day").alias("_day_b"))
    overlap_start = F.greatest("rental_start_time_a", "rental_start_time_b")
    pairs = a.join(
        b,
        (F.col("vehicle_id") == F.col("_vid_b")) & (F.col("_day") == F.col("_day_b"))
        & (F.col("rental_id_a") < F.col("rental_id_b"))
        & (F.col("rental_start_time_a") < F.col("rental_end_time_b"))
        & (F.col("rental_start_time_b") < F.col("rental_end_time_a")),
        "inner",
    ).where(F.floor(F.unix_timestamp(overlap_start) / DAY) == F.col("_day"))
    overlap_end = F.least("rental_end_time_a", "rental_end_time_b")
    return pairs.select(
        "vehicle_id",
        F.col("rental_id_a"), F.col("rental_start_time_a").alias("start_a"), F.col("rental_end_time_a").alias("end_a"),
        F.col("rental_id_b"), F.col("rental_start_time_b").alias("start_b"), F.col("rental_end_time_b").alias("end_b"),
        (F.unix_timestamp(overlap_end) - F.unix_timestamp(overlap_start)).alias("overlap_seconds"),
    )


# Event kinds in sweep order at one instant: with ends first, an end has seen
# the starts before it, and a start the ends at or before it.
_END, _START = 0, 1


def _overlap_counts(tuples: DataFrame, keys: list[str], tid: list[str]) -> DataFrame:
    """For each tuple, how many tuples of its key overlap it (itself included)."""
    def events(time_col: str, kind: int) -> DataFrame:
        return tuples.select(*tid, F.col(time_col).alias("_t"), F.lit(kind).alias("_k"))

    stream = events("rental_start_time", _START).unionByName(events("rental_end_time", _END))
    scanned = keyed_scan(
        stream, keys, ["_t", "_k", *[c for c in tid if c not in keys]],
        sums={
            "_starts": F.when(F.col("_k") == _START, 1).otherwise(0),
            "_ends": F.when(F.col("_k") == _END, 1).otherwise(0),
        },
    )
    return scanned.groupBy(*tid).agg(
        (F.max(F.when(F.col("_k") == _END, F.col("_starts")))
         - F.max(F.when(F.col("_k") == _START, F.col("_ends")))).alias("_overlaps"))


def overlapping_user_rentals(rentals: DataFrame) -> DataFrame:
    """Per distinct customer rental, how many of the customer's other rental ids overlap it.

    Counted, not paired: overlaps = (tuples starting before my end) - (tuples
    ending at or before my start), by sweeps over each customer and over each
    (customer, rental id) to drop versions of the same id. Few ids have
    several versions, and only those are swept again.
    """
    tid = ["user_id", "rental_id", "rental_start_time", "rental_end_time"]
    tuples = stored(rentals.select(*tid).distinct(), "customer-rentals")
    per_user = _overlap_counts(tuples, ["user_id"], tid)
    versions = tuples.groupBy("user_id", "rental_id").count().where("count > 1")
    several = stored(tuples.join(versions, ["user_id", "rental_id"], "left_semi"), "rental-versions")
    same_id = _overlap_counts(several, ["user_id", "rental_id"], tid).withColumnRenamed("_overlaps", "_same")
    joined = per_user.join(same_id, tid, "left")
    return joined.select(*tid, (F.col("_overlaps") - F.coalesce("_same", F.lit(1))).cast("bigint").alias("overlapping")) \
        .where(F.col("overlapping") >= 1)


def peak_concurrent_rentals(rentals: DataFrame) -> DataFrame:
    """Most rentals open at once per pickup location, and the first instant it happens."""
    tuples = rentals.where(F.col("pickup_location").isNotNull()).select(
        "pickup_location", "rental_id", "rental_start_time", "rental_end_time").distinct()
    events = tuples.select("pickup_location", "rental_id", "rental_end_time",
                           F.col("rental_start_time").alias("_t"), F.lit(1).alias("_d")).unionByName(
        tuples.select("pickup_location", "rental_id", "rental_end_time",
                      F.col("rental_end_time").alias("_t"), F.lit(-1).alias("_d"))).withColumnRenamed(
        "rental_end_time", "_tie")
    scanned = keyed_scan(events, ["pickup_location"], ["_t", "_d", "rental_id", "_tie"],
                         sums={"_open": F.col("_d")})
    return scanned.where(F.col("_d") == 1).groupBy("pickup_location").agg(
        F.max("_open").cast("bigint").alias("peak_rentals"),
        F.min_by("_t", F.struct((-F.col("_open")).alias("o"), F.col("_t").alias("t"))).alias("peak_at"),
    )


def user_rental_sessions(rentals: DataFrame, gap_seconds: int = DAY) -> DataFrame:
    """Trips per customer: rentals starting within ``gap_seconds`` of the session's latest end."""
    cols = ["user_id", "rental_id", "rental_start_time", "rental_end_time", "total_amount"]
    rows = rentals.select(*cols).distinct()
    order = ["rental_start_time", "rental_end_time", "rental_id", "total_amount"]
    reach = keyed_scan(rows, ["user_id"], order, prev_maxes={"_reach": "rental_end_time"})
    starts = reach.withColumn("_new", (F.col("_reach").isNull()
                                       | (_epoch("rental_start_time") - _epoch("_reach") > gap_seconds)).cast("int"))
    numbered = keyed_scan(starts.drop("_first", "_reach"), ["user_id"], order, sums={"_session": F.col("_new")})
    return numbered.groupBy("user_id", "_session").agg(
        F.min("rental_start_time").alias("session_start"),
        F.max("rental_end_time").alias("session_end"),
        F.count(F.lit(1)).alias("rentals"),
        round2(exact_sum("total_amount")).alias("revenue"),
    ).drop("_session")


# Parts of an amount keep nine decimals; two sums of this type add up without losing any.
SHARE = "decimal(37,9)"


def accrued_daily_revenue(rentals: DataFrame) -> DataFrame:
    """Revenue earned per calendar day, each amount spread evenly over the seconds of its rental.

    A rental gives at most three rows, however long it lasts: its first day, its
    last day, and the day from which whole days count. Whole days
    are running sums over the days, of which there is one row each, so only
    that small table is scanned in order. Shares add up as decimals; a day on
    which an amount of ``LARGEST`` or more is earned has no revenue (null).
    """
    lasts, amount = F.col("rental_duration_seconds"), F.col("total_amount")
    day = F.to_date("rental_start_time")
    into = F.hour("rental_start_time") * 3600 + F.minute("rental_start_time") * 60 + F.second("rental_start_time")
    nights = F.floor((into + lasts - 1) / DAY).cast("int")
    on_first = F.least(lasts, F.lit(DAY) - into).cast("bigint")
    on_last = lasts - on_first - (nights - 1) * DAY
    absurd = (F.abs(amount) >= LARGEST).cast("bigint")

    def share(seconds: Column) -> Column:
        return F.coalesce((amount * (seconds / lasts)).try_cast(SHARE), F.lit(0).cast(SHARE))

    def part(on: Column, seconds: Column, whole_days: Column) -> Column:
        """What a rental adds to one day, and to the rentals that take up every whole day from it on."""
        here = (seconds > 0).cast("bigint")
        return F.struct(on.alias("day"), here.alias("n"), seconds.cast("bigint").alias("seconds"), share(seconds).alias("earned"), (here * absurd).alias("absurd"),
                        whole_days.cast("bigint").alias("whole_n"), share(whole_days * DAY).alias("whole_earned"), (whole_days * absurd).alias("whole_absurd"))

    none = F.lit(0)
    parts = F.filter(F.array(
        part(day, on_first, none),
        F.when(nights > 0, part(F.date_add(day, nights), on_last, F.when(nights > 1, F.lit(-1)).otherwise(none))),
        F.when(nights > 1, part(F.date_add(day, 1), none, F.lit(1)))), lambda p: p.isNotNull())
    names = ("n", "seconds", "earned", "absurd", "whole_n", "whole_earned", "whole_absurd")
    changes = rentals.where(lasts > 0).select(F.explode(parts).alias("p")).groupBy("p.day").agg(*[F.try_sum(f"p.{c}").cast(SHARE if "earned" in c else "bigint").alias(c) for c in names])

    in_order = Window.orderBy("day")
    running = changes.select("day", F.lead("day").over(in_order).alias("next"), *names[:4], *[F.sum(c).over(in_order).cast(SHARE if "earned" in c else "bigint").alias(c) for c in names[4:]])
    # Days on which no rental begins or ends are only covered by whole days.
    until = F.when(F.col("whole_n") > 0, F.date_sub("next", 1)).otherwise(F.col("day"))
    days = running.withColumn("on", F.explode(F.sequence("day", until)))

    def total(name: str) -> Column:
        return F.when(F.col("on") == F.col("day"), F.col(name)).otherwise(F.lit(0)) + F.col(f"whole_{name}")

    return days.withColumn("whole_seconds", F.col("whole_n") * DAY).select(
        F.col("on").alias("day"), total("n").alias("open_rentals"), total("seconds").alias("rented_seconds"),
        F.when(total("absurd") == 0, total("earned")).cast("double").alias("accrued_revenue"),
    ).where("open_rentals > 0")
