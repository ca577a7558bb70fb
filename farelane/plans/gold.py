"""Gold layer: dimensions, the calendar and the trip fact.

Current-state dimensions hold each id's latest history version, keyed by the
SHA-256 of the id text and backdated to 1900-01-01 so that trips older than the
id's first feed row still find it; one Unknown member takes every miss. The
point-in-time variant keeps every version, keyed by id and version start, so a
trip is reported with the attributes that were valid when it started.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.columns import (
    UNKNOWN,
    unknown_sk,
    beginning_of_time,
    date_key,
    id_text,
    surrogate_key,
)
from farelane.operators.latest import latest_per_key
from farelane.operators.lookup import Lookup, star_lookup
from farelane.operators.scd2 import VALID_FROM, VALID_TO, VERSION_ID
from farelane.plans import silver as sv


@dataclass(frozen=True)
class Dimension:
    """A current-state dimension built from an entity's history."""

    name: str
    entity: sv.Entity
    sk: str
    # (column, type, value on the Unknown row); strings default to 'Unknown'
    attributes: Sequence[tuple[str, str, object]]

    @property
    def id(self) -> str:
        return self.entity.key


DIM_CUSTOMERS = Dimension("dim_customers", sv.CUSTOMERS, "customer_sk",
                          [("fullname", "string", UNKNOWN), ("email", "string", UNKNOWN)])
DIM_DRIVER = Dimension("dim_driver", sv.DRIVERS, "driver_sk",
                       [("fullname", "string", UNKNOWN), ("phone_number", "string", UNKNOWN),
                        ("driver_rating", "float", 0.0), ("city", "string", UNKNOWN)])
DIM_LOCATIONS = Dimension("dim_locations", sv.LOCATIONS, "location_sk",
                          [("city", "string", UNKNOWN), ("state", "string", UNKNOWN),
                           ("country", "string", UNKNOWN)])
DIM_PAYMENTS = Dimension("dim_payments", sv.PAYMENTS, "payment_sk",
                         [("payment_method", "string", UNKNOWN), ("payment_status", "string", UNKNOWN)])
DIM_VEHICLES = Dimension("dim_vehicles", sv.VEHICLES, "vehicle_sk",
                         [("make", "string", UNKNOWN), ("model", "string", UNKNOWN), ("year", "int", 0)])
DIMENSIONS = (DIM_CUSTOMERS, DIM_DRIVER, DIM_LOCATIONS, DIM_PAYMENTS, DIM_VEHICLES)
DIMENSIONS_BY_ENTITY = {d.entity.name: d for d in DIMENSIONS}


def current_dimension(history: DataFrame, dim: Dimension) -> DataFrame:
    """One row per id (its latest version) plus the Unknown member."""
    latest = latest_per_key(history, [dim.id], [VALID_FROM, VALID_TO, VERSION_ID])
    rows = latest.select(
        surrogate_key(dim.id).alias(dim.sk),
        id_text(dim.id).alias(dim.id),
        *[F.col(c).cast(t).alias(c) for c, t, _ in dim.attributes],
        beginning_of_time().alias(VALID_FROM),
        F.col(VALID_TO),
    )
    return rows.unionByName(unknown_member(history.sparkSession, dim))


def unknown_member(spark: SparkSession, dim: Dimension) -> DataFrame:
    """The single Unknown row of a dimension, typed like the dimension's columns."""
    return spark.range(1).select(
        unknown_sk().alias(dim.sk),
        F.lit(UNKNOWN).alias(dim.id),
        *[F.lit(v).cast(t).alias(c) for c, t, v in dim.attributes],
        beginning_of_time().alias(VALID_FROM),
        F.lit(None).cast("timestamp").alias(VALID_TO),
    )


def versioned_dimension(history: DataFrame, dim: Dimension, backdate_first: bool = True) -> DataFrame:
    """Every version of every id, keyed by SHA-256 of '<id>|<original valid_from>'.

    With ``backdate_first`` each id's earliest version is valid from
    1900-01-01, so trips before the id's first feed row match it. Extra columns:
    ``original_from``, ``is_first`` and ``is_current`` (the open version).
    """
    first = F.row_number().over(Window.partitionBy(dim.id).orderBy(F.col(VALID_FROM).asc_nulls_first())) == 1
    v = history.select(
        F.sha2(F.col(VERSION_ID), 256).alias(dim.sk),
        id_text(dim.id).alias(dim.id),
        *[F.col(c).cast(t).alias(c) for c, t, _ in dim.attributes],
        F.col(VALID_FROM).alias("original_from"),
        F.col(VALID_TO),
        first.alias("is_first"),
        F.col(VALID_TO).isNull().alias("is_current"),
    )
    start = F.when(F.col("is_first"), beginning_of_time()).otherwise(F.col("original_from")) \
        if backdate_first else F.col("original_from")
    return v.withColumn(VALID_FROM, start)


# ---------------------------------------------------------------- calendar

def dim_date(spark: SparkSession, start: str = sv.CALENDAR_START, end: str = sv.CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive, plus the -1 Unknown day."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                             F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    known = days.select(
        date_key("calendar_date", missing=None).alias("date_sk"),
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.month("calendar_date").alias("month"),
        F.dayofmonth("calendar_date").alias("day"),
        F.date_format("calendar_date", "EEEE").alias("day_name"),
    )
    unknown = spark.range(1).select(
        F.lit(-1).alias("date_sk"), F.lit("1900-01-01").cast("date").alias("calendar_date"),
        F.lit(1900).alias("year"), F.lit(1).alias("month"), F.lit(1).alias("day"),
        F.lit(UNKNOWN).alias("day_name"))
    return known.unionByName(unknown)


# ---------------------------------------------------------------- fact

FACT_COLUMNS = ["trip_id", "vehicle_id", "customer_sk", "driver_sk", "location_sk", "payment_sk",
                "vehicle_sk", "trip_date_sk", "trip_start_time", "fare_amount", "distance_km"]
LOOKUP_COLUMNS = ["trip_id", "customer_id", "driver_id", "vehicle_id", "pickup_location_id",
                  "payment_id", "payment_ref", "trip_start_time", "fare_amount", "distance_km"]


def trip_lookups(dims: dict[str, DataFrame], payment_id: Column | None = None,
                 carry: Sequence[str] = ()) -> list[Lookup]:
    """The five lookups of a trip. ``payment_id`` is the trip's payment id text
    (default: the silver ``payment_id`` column, which carries the method text)."""
    pay = payment_id if payment_id is not None else F.col("payment_id")
    return [
        Lookup("customer_sk", id_text("customer_id"), dims["customers"], "customer_id", "customer_sk", carry=carry),
        Lookup("driver_sk", id_text("driver_id"), dims["drivers"], "driver_id", "driver_sk", carry=carry),
        Lookup("location_sk", F.col("pickup_location_id"), dims["locations"], "location_id", "location_sk",
               carry=carry),
        Lookup("payment_sk", pay, dims["payments"], "payment_id", "payment_sk", carry=carry),
        Lookup("vehicle_sk", id_text("vehicle_id"), dims["vehicles"], "vehicle_id", "vehicle_sk", carry=carry),
    ]


def fact_select(looked_up: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return looked_up.select(
        "trip_id",
        id_text("vehicle_id").alias("vehicle_id"),
        "customer_sk", "driver_sk", "location_sk", "payment_sk", "vehicle_sk",
        date_key("trip_start_time").alias("trip_date_sk"),
        "trip_start_time", "fare_amount", "distance_km", *extra,
    )


def fact_trips(grain: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per trip with five current-state keys (misses: Unknown) and the date key.

    Trips name few different payments here (the method's text), so the payment
    dimension is first reduced to those and becomes small enough to broadcast.
    """
    named = grain.select("payment_id").distinct()
    dims = {**dims, "payments": dims["payments"].join(named, "payment_id")}
    return fact_select(star_lookup(grain.select(*LOOKUP_COLUMNS), trip_lookups(dims), "trip_start_time"))


def fact_trips_point_in_time(grain: DataFrame, versioned: dict[str, DataFrame],
                             carry: Sequence[str] = ()) -> DataFrame:
    """As ``fact_trips`` over versioned dimensions; payments are looked up by ``payment_ref``.

    ``carry`` brings named version columns along (as ``<key>__<column>``) for
    attribution reports; the plain fact takes none.
    """
    looked = star_lookup(grain.select(*LOOKUP_COLUMNS),
                         trip_lookups(versioned, id_text("payment_ref"), carry), "trip_start_time")
    return fact_select(looked, [c for c in looked.columns if "__" in c])
