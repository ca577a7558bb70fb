"""Silver layer: cleaned entity tables (latest row per id) and typed trips.

Each entity feed is a change log: several rows per id, one per version, with
repeats, re-sent rows, stale rows and corrections. Silver keeps the latest row
per id (change time, then file, then the other feed columns, NULL lowest) and
applies the entity's cleaning rules to it. Rows without an id are set aside.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.columns import (
    email_domain,
    full_name,
    money,
    payment_channel,
    phone_digits,
    strip_phone_extension,
)
from farelane.operators.latest import latest_per_key, latest_row_order
from farelane.operators.upsert import cdc_upsert
from farelane.sources import feeds as fd
from farelane.sources.feeds import CHANGE_TIME, Feed

PROCESSED = "processed_timestamp"


def clean_customers(df: DataFrame) -> DataFrame:
    """Email domain, phone without extension and as digits, full name; name parts dropped."""
    return (df.withColumn("domain", email_domain("email"))
            .withColumn("no_extension", strip_phone_extension("phone_number"))
            .withColumn("phone_number", phone_digits("no_extension"))
            .withColumn("fullname", full_name("first_name", "last_name"))
            .drop("first_name", "last_name"))


def clean_drivers(df: DataFrame) -> DataFrame:
    """Phone without extension and as digits, full name; name parts dropped."""
    return (df.withColumn("no_extension", strip_phone_extension("phone_number"))
            .withColumn("phone_number", phone_digits("no_extension"))
            .withColumn("fullname", full_name("first_name", "last_name"))
            .drop("first_name", "last_name"))


def clean_locations(df: DataFrame) -> DataFrame:
    """Locations are kept exactly as fed."""
    return df


def clean_payments(df: DataFrame) -> DataFrame:
    """Label the payment channel from method and status."""
    return df.withColumn("online_payment_status", payment_channel("payment_method", "payment_status"))


def clean_vehicles(df: DataFrame) -> DataFrame:
    """Upper-case the make (Unicode upper case, padding kept)."""
    return df.withColumn("make", F.upper("make"))


@dataclass(frozen=True)
class Entity:
    """A silver entity: its feed and cleaning rule."""

    feed: Feed
    clean: Callable[[DataFrame], DataFrame]

    @property
    def name(self) -> str:
        return self.feed.entity

    @property
    def key(self) -> str:
        return self.feed.key

    @property
    def order(self) -> list[str]:
        """The latest-row ordering over raw feed columns."""
        return latest_row_order(self.feed.columns, self.key, CHANGE_TIME)


CUSTOMERS = Entity(fd.CUSTOMERS, clean_customers)
DRIVERS = Entity(fd.DRIVERS, clean_drivers)
VEHICLES = Entity(fd.VEHICLES, clean_vehicles)
LOCATIONS = Entity(fd.LOCATIONS, clean_locations)
PAYMENTS = Entity(fd.PAYMENTS, clean_payments)
ENTITIES = (CUSTOMERS, DRIVERS, VEHICLES, LOCATIONS, PAYMENTS)
ENTITIES_BY_NAME = {e.name: e for e in ENTITIES}


def stamp(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Add the processing time: the query's start time unless one is supplied."""
    return df.withColumn(PROCESSED, processed_at if processed_at is not None else F.current_timestamp())


def null_key_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Feed rows without an id; they are set aside, never upserted."""
    return raw.where(F.col(entity.key).isNull())


def silver_entity(raw: DataFrame, entity: Entity, processed_at: Column | None = None) -> DataFrame:
    """One cleaned row per id: the feed's latest row per id (NULL ids set aside)."""
    latest = latest_per_key(raw.where(F.col(entity.key).isNotNull()), [entity.key], entity.order)
    return stamp(entity.clean(latest), processed_at)


def create_or_upsert(batch: DataFrame, existing: DataFrame | None, entity: Entity) -> DataFrame:
    """First load takes the batch; later loads upsert it with the change-time guard.

    Both ``batch`` and ``existing`` are silver rows with the processing time.
    Rerunning the same batch changes nothing but the processing time of rows
    it replaces with identical values, which are kept as stored.
    """
    if existing is None:
        return batch
    data = [c for c in existing.columns if c != PROCESSED]
    same = F.lit(True)
    for c in data:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
    merged = cdc_upsert(existing, batch, [entity.key], CHANGE_TIME)
    # Keep the stored processing time where the upsert rewrote an identical row.
    stored = existing.select(F.struct(*existing.columns).alias("t"))
    m = merged.select(F.struct(*merged.columns).alias("s"))
    back = m.join(stored, F.col(f"s.{entity.key}") == F.col(f"t.{entity.key}"), "left")
    keep = F.coalesce(same, F.lit(False))
    return back.select(F.when(keep, F.col("t")).otherwise(F.col("s")).alias("r")).select("r.*")


def cdc_upsert_rows(existing: DataFrame, batch: DataFrame, entity: Entity) -> DataFrame:
    """Upsert one batch of silver rows (one per id) into stored rows, without processing times."""
    return cdc_upsert(existing, batch.select(*existing.columns), [entity.key], CHANGE_TIME)


# ---------------------------------------------------------------- trips

SILVER_TRIP_COLUMNS = [
    "trip_id", "customer_id", "pickup_location_id", "driver_id", "vehicle_id", "payment_id",
    "payment_ref", "trip_start_time", "trip_end_time", "distance_km", "fare_amount", "source_file",
]


def type_trips(raw: DataFrame) -> DataFrame:
    """Type raw trip rows as silver: int ids, two-place decimals, renamed location and payment text.

    ``payment_id`` carries the payment *method* text and ``pickup_location_id``
    the raw location text, as the warehouse's trip model has always named them;
    the real payment id stays available as ``payment_ref``.
    """
    return raw.select(
        F.col("trip_id").cast("int").alias("trip_id"),
        F.col("customer_id").cast("int").alias("customer_id"),
        F.col("start_location").cast("string").alias("pickup_location_id"),
        F.col("driver_id").cast("int").alias("driver_id"),
        F.col("vehicle_id").cast("int").alias("vehicle_id"),
        F.col("payment_method").cast("string").alias("payment_id"),
        F.col("payment_ref"),
        F.col("trip_start_time").cast("timestamp").alias("trip_start_time"),
        F.col("trip_end_time").cast("timestamp").alias("trip_end_time"),
        money("distance_km").alias("distance_km"),
        money("fare_amount").alias("fare_amount"),
        F.col("source_file"),
    )


def silver_trips(raw: DataFrame) -> DataFrame:
    """Typed trips without a NULL trip id; repeats are kept (grain is enforced in gold)."""
    return type_trips(raw.where(F.col("trip_id").isNotNull()))


# Trip grain ordering: latest start, then file, then the other columns; NULL lowest.
TRIP_GRAIN_ORDER = [
    "trip_start_time", "source_file", "fare_amount", "distance_km", "trip_end_time",
    "pickup_location_id", "payment_id", "customer_id", "driver_id", "vehicle_id", "payment_ref",
]


def trip_grain(silver: DataFrame) -> DataFrame:
    """One row per trip id: its latest-starting row (NULL start last), ties broken deterministically."""
    return latest_per_key(silver, ["trip_id"], TRIP_GRAIN_ORDER)


# Quarantine reasons, checked in this order; the first that applies is recorded.
CALENDAR_START, CALENDAR_END = "2010-01-01", "2030-12-31"


def quarantine_reason(calendar_start: str = CALENDAR_START, calendar_end: str = CALENDAR_END) -> Column:
    start_day = F.to_date("trip_start_time")
    return (F.when(F.col("trip_id").isNull(), "null_trip_id")
            .when(F.col("fare_amount").isNull(), "null_fare")
            .when(F.col("fare_amount") < 0, "negative_fare")
            .when(F.col("trip_start_time").isNull(), "null_start_time")
            .when((start_day < F.lit(calendar_start).cast("date"))
                  | (start_day > F.lit(calendar_end).cast("date")), "date_outside_calendar"))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``) of the raw trip feed."""
    tagged = raw.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def customer_contact_clean(raw: DataFrame) -> DataFrame:
    """The rider cleaning rules applied to every raw row, before any deduplication."""
    c = clean_customers(raw)
    return c.select("customer_id", "email", "domain", "no_extension", "phone_number", "fullname", "source_file")
