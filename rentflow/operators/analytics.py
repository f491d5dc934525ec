"""Business analytics over clean rentals and their dimensions.

Every query aggregates before it joins or ranks, so the rows that meet in a
shuffle are already combined per key: a corporate customer or airport branch
holding a large share of rentals contributes one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentflow.functions.measures import exact_sum, half_up_mean, month_start, round2
from rentflow.operators.joins import with_pickup_location, with_vehicle
from rentflow.operators.ranking import top_k, top_k_per_group
from rentflow.operators.scans import global_row_number


def monthly_revenue(rentals: DataFrame) -> DataFrame:
    """Rentals, revenue, mean amount and distinct customers per calendar month."""
    agg = rentals.groupBy(month_start("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"),
        exact_sum("total_amount").alias("_sum"),
        F.count_distinct("user_id").alias("distinct_users"),
    )
    return agg.select(
        "month", "rentals", round2("_sum").alias("revenue"),
        half_up_mean("_sum", "rentals").alias("average_transaction"), "distinct_users",
    )


def monthly_active_users(rentals: DataFrame) -> DataFrame:
    """Distinct renting customers, rentals and revenue per calendar month."""
    agg = rentals.groupBy(month_start("rental_date").alias("month")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("rentals"),
        exact_sum("total_amount").alias("_sum"),
    )
    return agg.select("month", "active_users", "rentals", round2("_sum").alias("revenue"))


def revenue_rollup_state_city(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Rentals, revenue and locations by (state, city), per state, and in total."""
    joined = with_pickup_location(rentals.select("pickup_location", "total_amount"), locations)
    agg = joined.rollup("state", "city").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("rentals"),
        exact_sum("total_amount").alias("_sum"),
        F.count_distinct("location_id").alias("locations"),
    )
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "state").otherwise("all")
    return agg.select(
        level.alias("level"), "state", "city", "rentals",
        round2("_sum").alias("revenue"), "locations",
    )


def rolling_7day_revenue(rentals: DataFrame) -> DataFrame:
    """Revenue and rentals of the seven calendar days ending on each rental date.

    Each day's totals are copied to the seven dates whose window holds it and
    summed there, so no global window or single task is needed.
    """
    daily = rentals.groupBy("rental_date").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum("total_amount").alias("_sum"))
    spread = daily.select(
        F.explode(F.sequence(F.col("rental_date"), F.date_add("rental_date", 6))).alias("day"), "_n", "_sum")
    windows = spread.groupBy("day").agg(F.sum("_n").alias("rentals_7d"), F.sum("_sum").alias("_sum7"))
    present = daily.select(F.col("rental_date").alias("day"))
    return windows.join(present, "day", "inner").select(
        F.col("day").alias("rental_date"), round2("_sum7").alias("revenue_7d"), "rentals_7d")


def user_spending(rentals: DataFrame) -> DataFrame:
    """Exact total spending (``_sum``) and rentals per user_id, no join."""
    return rentals.groupBy("user_id").agg(
        exact_sum("total_amount").alias("_sum"), F.count(F.lit(1)).alias("rentals"))


def top_users_by_spending(rentals: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest exact spending, ties by user id."""
    ranked = top_k(user_spending(rentals), [F.col("_sum").desc(), F.col("user_id").asc()], k)
    return ranked.select("rank", "user_id", round2("_sum").alias("total_spending"), "rentals")


def top_locations_per_state(rentals: DataFrame, locations: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue pickup locations of each state."""
    keys = ["location_id", "location_name", "city", "state"]
    joined = with_pickup_location(rentals.select("pickup_location", "total_amount"), locations)
    per_location = joined.groupBy(*keys).agg(
        exact_sum("total_amount").alias("_sum"), F.count(F.lit(1)).alias("total_transactions"))
    ranked = top_k_per_group(
        per_location, ["state"],
        [F.col("_sum").desc(), F.col("location_id").asc(), F.col("location_name").asc()], k)
    return ranked.select("state", "rank", "location_id", "location_name",
                         round2("_sum").alias("total_revenue"), "total_transactions")


def daily_top_locations(rentals: DataFrame, locations: DataFrame, k: int = 5) -> DataFrame:
    """The k pickup locations with the most revenue on each rental date."""
    joined = with_pickup_location(rentals.select("rental_date", "pickup_location", "total_amount"), locations)
    per_day = joined.groupBy("rental_date", "location_id").agg(
        exact_sum("total_amount").alias("_sum"), F.count(F.lit(1)).alias("rentals"))
    ranked = top_k_per_group(per_day, ["rental_date"], [F.col("_sum").desc(), F.col("location_id").asc()], k)
    return ranked.select("rental_date", "rank", "location_id", round2("_sum").alias("revenue"), "rentals")


def vehicle_revenue_rank_in_type(rentals: DataFrame, vehicles: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-earning vehicles of each vehicle type."""
    joined = with_vehicle(rentals.select("vehicle_id", "total_amount"), vehicles)
    per_vehicle = joined.groupBy("vehicle_type", "vehicle_id").agg(
        exact_sum("total_amount").alias("_sum"), F.count(F.lit(1)).alias("rentals"))
    ranked = top_k_per_group(per_vehicle, ["vehicle_type"], [F.col("_sum").desc(), F.col("vehicle_id").asc()], k)
    return ranked.select("vehicle_type", "rank", "vehicle_id", round2("_sum").alias("revenue"), "rentals")


def hourly_demand_profile(rentals: DataFrame) -> DataFrame:
    """Rentals, revenue and mean hours per (weekday 1=Monday..7, start hour)."""
    agg = rentals.groupBy(
        (F.weekday("rental_start_time") + 1).alias("weekday"),
        F.hour("rental_start_time").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("rentals"),
        exact_sum("total_amount").alias("_sum"),
        exact_sum("rental_duration_hours").alias("_hours"),
    )
    return agg.select("weekday", "hour", "rentals", round2("_sum").alias("revenue"),
                      half_up_mean("_hours", "rentals").alias("avg_hours"))


def one_way_flows(rentals: DataFrame) -> DataFrame:
    """Trips, revenue and mean hours per (pickup, dropoff) pair that differ as text."""
    one_way = rentals.where(
        F.col("pickup_location").isNotNull() & F.col("dropoff_location").isNotNull()
        & (F.col("pickup_location") != F.col("dropoff_location")))
    agg = one_way.groupBy("pickup_location", "dropoff_location").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("_sum"),
        exact_sum("rental_duration_hours").alias("_hours"),
    )
    return agg.select("pickup_location", "dropoff_location", "trips", round2("_sum").alias("revenue"),
                      half_up_mean("_hours", "trips").alias("avg_hours"))


# Duration buckets: (label, lower bound in seconds), each up to the next lower bound.
DURATION_BUCKETS = [
    ("under_1h", 0),
    ("1h_to_4h", 3600),
    ("4h_to_1d", 14400),
    ("1d_to_3d", 86400),
    ("3d_to_7d", 259200),
    ("7d_plus", 604800),
]


def duration_histogram(rentals: DataFrame) -> DataFrame:
    """Rentals and revenue per fixed duration bucket."""
    secs = F.col("rental_duration_seconds")
    label = lower = None
    for name, bound in reversed(DURATION_BUCKETS):
        cond = secs >= bound
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        lower = F.when(cond, F.lit(bound)) if lower is None else lower.when(cond, F.lit(bound))
    agg = rentals.groupBy(label.alias("bucket"), lower.cast("bigint").alias("lower_seconds")).agg(
        F.count(F.lit(1)).alias("rentals"), exact_sum("total_amount").alias("_sum"))
    return agg.select("bucket", "lower_seconds", "rentals", round2("_sum").alias("revenue"))


def expired_license_rentals(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Rentals that start after the renting customer's license expiry date."""
    dim = users.where(F.col("driver_license_expiry").isNotNull()).select(
        F.col("user_id").alias("_uid"), "driver_license_expiry")
    joined = rentals.select("rental_id", "user_id", "rental_start_time", "total_amount", "rental_date") \
        .join(dim, F.col("user_id") == F.col("_uid"))
    kept = joined.where(F.col("driver_license_expiry") < F.col("rental_date"))
    return kept.select("rental_id", "user_id", "rental_start_time", "total_amount", "driver_license_expiry",
                       F.datediff("rental_date", "driver_license_expiry").alias("days_expired"))


def vehicle_type_mix_by_state(rentals: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Rentals, revenue and share of the state's rentals per (pickup state, vehicle type)."""
    slim = rentals.select("pickup_location", "vehicle_id", "total_amount")
    joined = with_vehicle(with_pickup_location(slim, locations), vehicles)
    agg = joined.groupBy("state", "vehicle_type").agg(
        F.count(F.lit(1)).alias("rentals"), exact_sum("total_amount").alias("_sum"))
    state_total = F.sum("rentals").over(Window.partitionBy("state"))
    return agg.select("state", "vehicle_type", "rentals", round2("_sum").alias("revenue"),
                      (F.col("rentals") / state_total).alias("share"))


def monthly_brand_revenue_share(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rentals, unrounded revenue and share of the month's revenue per (month, brand)."""
    joined = with_vehicle(rentals.select("rental_date", "vehicle_id", "total_amount"), vehicles)
    agg = joined.groupBy(month_start("rental_date").alias("month"), "brand").agg(
        F.count(F.lit(1)).alias("rentals"), exact_sum("total_amount").alias("_sum"))
    month_total = F.sum("_sum").over(Window.partitionBy("month"))
    return agg.select(
        "month", "brand", "rentals", F.col("_sum").cast("double").alias("revenue"),
        F.when(month_total != 0, F.col("_sum").cast("double") / month_total.cast("double")).alias("revenue_share"),
    )


def repeat_customers_by_location(rentals: DataFrame) -> DataFrame:
    """Customers per pickup location and how many rented there with two or more rental ids."""
    picked = rentals.where(F.col("pickup_location").isNotNull())
    per_user = picked.groupBy("pickup_location", "user_id").agg(F.count_distinct("rental_id").alias("_ids"))
    agg = per_user.groupBy("pickup_location").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_ids") >= 2).alias("repeat_customers"),
    )
    return agg.withColumn("repeat_share", F.col("repeat_customers") / F.col("customers"))


def customer_retention_cohorts(rentals: DataFrame) -> DataFrame:
    """Customers of each first-rental month active in each later month."""
    active = rentals.select("user_id", month_start("rental_date").alias("month")).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(first, "user_id")
    since = F.months_between("month", "cohort_month").cast("int")
    counts = joined.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_users")


def new_vs_returning_daily(rentals: DataFrame) -> DataFrame:
    """Distinct customers per rental date who rent for the first time or returned."""
    days = rentals.select("user_id", "rental_date").distinct()
    first = days.groupBy("user_id").agg(F.min("rental_date").alias("_first"))
    joined = days.join(first, "user_id")
    return joined.groupBy("rental_date").agg(
        F.count_if(F.col("rental_date") == F.col("_first")).alias("new_users"),
        F.count_if(F.col("rental_date") > F.col("_first")).alias("returning_users"),
    )


def location_daily_net_flow(rentals: DataFrame) -> DataFrame:
    """Departures, arrivals and net change per (location text, day)."""
    departures = rentals.where(F.col("pickup_location").isNotNull()).select(
        F.col("pickup_location").alias("location"), F.col("rental_date").alias("day"),
        F.lit(1).alias("_dep"), F.lit(0).alias("_arr"))
    arrivals = rentals.where(F.col("dropoff_location").isNotNull()).select(
        F.col("dropoff_location").alias("location"), F.to_date("rental_end_time").alias("day"),
        F.lit(0).alias("_dep"), F.lit(1).alias("_arr"))
    agg = departures.unionByName(arrivals).groupBy("location", "day").agg(
        F.sum("_dep").cast("bigint").alias("departures"), F.sum("_arr").cast("bigint").alias("arrivals"))
    return agg.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def duration_price_model(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Least-squares line of amount on rental hours per vehicle type.

    Built from the moments n, sum x, sum y, sum xx, sum yy, sum xy kept as
    exact decimals, so the fit does not depend on row order. A type with an
    amount of 1e12 or more has no fit, as its squares would not stay exact.
    """
    joined = with_vehicle(rentals.select("vehicle_id", "total_amount", "rental_duration_hours"), vehicles)
    x = F.col("rental_duration_hours").cast("decimal(24,6)")
    y = F.when(F.col("total_amount") < 1e12, F.col("total_amount")).cast("decimal(24,6)")
    agg = joined.groupBy("vehicle_type").agg(
        F.max("total_amount").alias("_most"),
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("_sx"), F.sum(y).alias("_sy"),
        F.sum(x * x).alias("_sxx"), F.sum(y * y).alias("_syy"), F.sum(x * y).alias("_sxy"),
    )
    n = F.col("n").cast("decimal(20,0)")
    sxx = (n * F.col("_sxx") - F.col("_sx") * F.col("_sx")).cast("double")
    syy = (n * F.col("_syy") - F.col("_sy") * F.col("_sy")).cast("double")
    sxy = (n * F.col("_sxy") - F.col("_sx") * F.col("_sy")).cast("double")
    fits = (sxx > 0) & (F.col("_most") < 1e12)
    slope = F.when(fits, sxy / sxx)
    intercept = F.when(fits, (F.col("_sy").cast("double") - slope * F.col("_sx").cast("double")) / F.col("n"))
    # Squared correlation; a constant amount over varying hours fits exactly (1.0).
    r2 = F.when(fits & (syy > 0), (sxy * sxy) / (sxx * syy)).when(fits, F.lit(1.0))
    return agg.select("vehicle_type", "n", intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"))


def user_spending_deciles(rentals: DataFrame, groups: int = 10) -> DataFrame:
    """Spending decile of every renting customer, 1 lowest to ``groups`` highest.

    Users are numbered in (exact spending, user id) order by a range-partitioned
    scan; the first N mod g groups take one extra user, as ntile does.
    """
    per_user = user_spending(rentals)
    n = per_user.count()
    numbered = global_row_number(per_user, ["_sum", "user_id"], out="_r")
    size, extra = divmod(n, groups)
    big = extra * (size + 1)
    r = F.col("_r")
    if size == 0:
        decile = r
    else:
        decile = F.when(r <= big, F.ceil(r / (size + 1))).otherwise(extra + F.ceil((r - big) / size))
    return numbered.select("user_id", round2("_sum").alias("total_spending"), decile.cast("int").alias("decile"))
