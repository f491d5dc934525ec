"""KPI tables against values worked out by hand."""

import datetime

from rentflow.operators import cleaning, metrics
from rentflow.operators.analytics import duration_price_model

RENTALS = "rental_id string, user_id string, vehicle_id string, rental_start_time string, rental_end_time string, " \
          "pickup_location string, dropoff_location string, total_amount string"


def clean(spark, amounts, user="U1"):
    """Made-up rentals of one hour each, on one day."""
    rows = [(f"R{i}", user, "V1", "2025-03-09 10:00:00", "2025-03-09 11:00:00", "1", "1", a) for i, a in enumerate(amounts)]
    return cleaning.clean_rentals(spark.createDataFrame(rows, RENTALS))


def kpis(spark, rentals):
    places = spark.createDataFrame([("1", "Airport", "Reno", "NV")], "location_id string, location_name string, city string, state string")
    cars = spark.createDataFrame([("V1", "Basic", "Kia")], "vehicle_id string, vehicle_type string, brand string")
    users = spark.createDataFrame([("U1", "Ann", "Lee", "a@b")], "user_id string, first_name string, last_name string, email string")
    tables = [metrics.location_metrics(rentals, places), metrics.vehicle_metrics(rentals, cars), metrics.daily_metrics(rentals), metrics.user_metrics(rentals, users)]
    return [t.first().asDict() for t in tables]


def test_small_and_huge_amounts_add_up_exactly(spark):
    place, car, day, user = kpis(spark, clean(spark, ["1e20", "0.01", "163840", "-5", "NaN"]))
    total = float("100000000000000163840.01")
    assert place["total_revenue"] == car["total_revenue"] == day["total_revenue"] == user["total_spending"] == total
    assert total != 1e20 and day["average_transaction"] == float("33333333333333387946.67")
    assert day["total_transactions"] == 3 and day["rental_date"] == datetime.date(2025, 3, 9)
    assert (user["max_spending"], user["min_spending"], user["total_rental_hours"]) == (1e20, 0.01, 3.0)


def test_half_cents_round_up_after_adding(spark):
    place, car, day, user = kpis(spark, clean(spark, ["0.005", "0.01", "1.005", " 2 "]))
    assert place["total_revenue"] == 3.02 and place["average_transaction"] == 0.76 and place["unique_vehicles"] == 1
    assert car["avg_rental_duration"] == 1.0


def test_an_absurd_amount_stops_no_table(spark):
    rentals = clean(spark, ["1e300", "1e300", "2"])
    _, _, day, user = kpis(spark, rentals)
    assert day["total_revenue"] is None and day["average_transaction"] is None and day["max_transaction"] == 1e300 and user["total_transactions"] == 3
    cars = spark.createDataFrame([("V1", "Basic", "Kia")], "vehicle_id string, vehicle_type string, brand string")
    assert duration_price_model(rentals, cars).first()["slope"] is None
