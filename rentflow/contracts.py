"""Column contracts of the four raw feeds.

One declarative description per feed drives both the header audit and the
cleaning rules, so the two can never disagree about a feed's columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeedContract:
    """Columns and cleaning rules of one raw feed.

    columns: every contract column, in contract order.
    required: columns whose raw value may not be null.
    trimmed: text columns stripped of leading and trailing U+0020.
    dates / timestamps: column -> Spark datetime pattern.
    """

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    key: str
    trimmed: tuple[str, ...] = ()
    dates: dict[str, str] = field(default_factory=dict)
    timestamps: dict[str, str] = field(default_factory=dict)


# Column lists of the four feeds, in the order the upstream exports use.
USERS = FeedContract(
    name="users",
    columns=(
        "user_id", "first_name", "last_name", "email", "phone_number",
        "driver_license_number", "driver_license_expiry", "creation_date", "is_active",
    ),
    required=("user_id", "email", "phone_number", "creation_date", "is_active"),
    key="user_id",
    trimmed=("first_name", "last_name", "email", "phone_number", "driver_license_number"),
    dates={"driver_license_expiry": "yyyy-MM-dd", "creation_date": "yyyy-MM-dd"},
)

VEHICLES = FeedContract(
    name="vehicles",
    columns=(
        "active", "vehicle_license_number", "registration_name", "license_type",
        "expiration_date", "permit_license_number", "certification_date", "vehicle_year",
        "base_telephone_number", "base_address", "vehicle_id", "last_update_timestamp",
        "brand", "vehicle_type",
    ),
    required=("vehicle_license_number", "expiration_date", "vehicle_id", "brand", "vehicle_type"),
    key="vehicle_id",
    trimmed=(
        "registration_name", "license_type", "permit_license_number", "base_address",
        "brand", "vehicle_type",
    ),
    dates={"expiration_date": "dd-MM-yyyy", "certification_date": "yyyy-MM-dd"},
    timestamps={"last_update_timestamp": "dd-MM-yyyy HH:mm:ss"},
)

LOCATIONS = FeedContract(
    name="locations",
    columns=(
        "location_id", "location_name", "address", "city", "state", "zip_code",
        "latitude", "longitude",
    ),
    required=(
        "location_id", "location_name", "address", "city", "state", "zip_code",
        "latitude", "longitude",
    ),
    key="location_id",
    trimmed=("location_name", "address", "city", "state", "zip_code"),
)

RENTALS = FeedContract(
    name="rental_transactions",
    columns=(
        "rental_id", "user_id", "vehicle_id", "rental_start_time", "rental_end_time",
        "pickup_location", "dropoff_location", "total_amount",
    ),
    required=(
        "rental_id", "user_id", "vehicle_id", "rental_start_time", "rental_end_time",
        "total_amount",
    ),
    key="rental_id",
    timestamps={"rental_start_time": "yyyy-MM-dd HH:mm:ss", "rental_end_time": "yyyy-MM-dd HH:mm:ss"},
)

FEEDS: dict[str, FeedContract] = {c.name: c for c in (USERS, VEHICLES, LOCATIONS, RENTALS)}
