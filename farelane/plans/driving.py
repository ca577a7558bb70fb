"""Reports on how trips lie in time and what they should cost: double bookings, shifts, retention, fare estimates.

All take the trip grain. Trips of one driver are looked at per calendar day
first, so a driver with a large share of all trips is spread over many tasks;
what is left to do per driver has a few rows a day.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.plans.silver import CALENDAR_END, CALENDAR_START

LONGEST_TRIP = "24 hours"
SHIFT_BREAK_HOURS = 8
FARE_FEATURES = ("distance", "minutes")


def plausible_times(trips: DataFrame) -> DataFrame:
    """Trips that end after they start, by at most ``LONGEST_TRIP``."""
    return trips.where(f"trip_end_time > trip_start_time and trip_end_time <= trip_start_time + interval {LONGEST_TRIP}")


# ---------------------------------------------------------------- double bookings

def _conflicts(trips: DataFrame, key: str, count_as: str) -> DataFrame:
    """Trips that overlap with others of the same ``key``, and how many those are.

    A trip meets as many others as start before its end, less those that end by
    its start. Trips are cut at midnight and counted per key and day. Two that
    both run over midnight have met the day before and count there.
    """
    own = ["trip_id", "driver_id", "vehicle_id", "fare_amount"]
    days = F.explode(F.sequence(F.to_date("trip_start_time"), F.to_date(F.expr("trip_end_time - interval 1 microsecond"))))
    pieces = trips.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), *own, "trip_start_time", "trip_end_time", days.alias("day"))
    midnight = F.col("day").cast("timestamp")
    over = F.col("trip_start_time") < midnight
    begin = F.struct(F.greatest("trip_start_time", midnight).alias("at"), F.lit(1).alias("starts"))
    end = F.struct(F.least("trip_end_time", F.date_add("day", 1).cast("timestamp")).alias("at"), F.lit(0).alias("starts"))
    events = pieces.select("key", "day", *own, over.cast("int").alias("over"), F.inline(F.array(begin, end)))
    whole = Window.partitionBy("key", "day")
    before = whole.orderBy("at", "starts").rowsBetween(Window.unboundedPreceding, -1)  # ends first at equal times
    counted = events.select("*", F.sum("starts").over(before).alias("begun"), F.sum(1 - F.col("starts")).over(before).alias("ended"),
                            F.sum(F.col("starts") * F.col("over")).over(whole).alias("all_over"))
    met_before = F.when(F.col("over") == 1, F.col("all_over")).otherwise(1)  # itself included
    share = F.when(F.col("starts") == 0, F.col("begun")).otherwise(-F.coalesce("ended", F.lit(0)) - met_before)
    return (counted.groupBy("key", "day", *own).agg(F.sum(share).alias(count_as)).where(F.col(count_as) > 0)
            .select(*own, count_as))


def double_booked_trips(grain: DataFrame) -> DataFrame:
    """Trips that share an instant with another trip of the same driver or vehicle, with the number of such trips."""
    trips, none = plausible_times(grain), F.lit(0).cast("bigint")
    drivers = _conflicts(trips, "driver_id", "driver_conflicts").withColumn("vehicle_conflicts", none)
    vehicles = _conflicts(trips, "vehicle_id", "vehicle_conflicts").withColumn("driver_conflicts", none)
    return (drivers.unionByName(vehicles).groupBy("trip_id", "driver_id", "vehicle_id", "fare_amount")
            .agg(F.sum("driver_conflicts").alias("driver_conflicts"), F.sum("vehicle_conflicts").alias("vehicle_conflicts"))
            .select("trip_id", "driver_id", "vehicle_id", "driver_conflicts", "vehicle_conflicts", "fare_amount"))


# ---------------------------------------------------------------- shifts

def driver_shifts(grain: DataFrame, break_hours: int = SHIFT_BREAK_HOURS) -> DataFrame:
    """Each driver's trips in shifts: a new one begins after more than ``break_hours`` without a trip.

    ``busy_seconds`` are those with at least one trip, ``idle_seconds`` the rest of the shift.
    """
    trips = plausible_times(grain).where("driver_id is not null").select(
        "driver_id", "trip_id", F.to_date("trip_start_time").alias("day"), F.unix_micros("trip_start_time").alias("start"),
        F.unix_micros("trip_end_time").alias("end"), "fare_amount")
    by_day = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = (trips.groupBy("driver_id", "day").agg(F.max("end").alias("last_end"))
                    .select("driver_id", "day", F.max("last_end").over(by_day).alias("end_before_day")))
    in_day = Window.partitionBy("driver_id", "day").orderBy("start", "end", "trip_id")
    latest = F.greatest(F.max("end").over(in_day.rowsBetween(Window.unboundedPreceding, -1)), "end_before_day")
    placed = trips.join(earlier_days, ["driver_id", "day"]).withColumn("latest", latest)
    opens = F.col("latest").isNull() | (F.col("start") - F.col("latest") > break_hours * 3_600_000_000)
    placed = placed.withColumn("opens", opens.cast("int")).withColumn("nth", F.sum("opens").over(in_day))
    busy = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "latest"))
    # At most a few rows per driver and day: a break is hours long.
    parts = placed.groupBy("driver_id", "day", "nth").agg(
        F.max("opens").alias("opens"), F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("trips"),
        F.sum(busy).alias("busy"), F.sum("fare_amount").alias("revenue"))
    shift = F.sum("opens").over(Window.partitionBy("driver_id").orderBy("day", "nth"))
    shifts = parts.withColumn("shift", shift).groupBy("driver_id", "shift").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("trips").alias("trips"), F.sum("busy").alias("busy"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    return shifts.select(
        "driver_id", F.timestamp_micros("start").alias("shift_start"), F.timestamp_micros("end").alias("shift_end"), "trips",
        F.expr("busy div 1000000").alias("busy_seconds"), F.expr("(end - start - busy) div 1000000").alias("idle_seconds"), "revenue")


# ---------------------------------------------------------------- retention

def rider_retention(grain: DataFrame) -> DataFrame:
    """Per month in which riders first rode and months since then: how many of them rode.

    A rider is reduced to the set of months with a trip, which the calendar bounds, before any row is shuffled.
    """
    day = F.to_date("trip_start_time")
    rides = grain.where(F.col("customer_id").isNotNull() & day.between(F.lit(CALENDAR_START).cast("date"), F.lit(CALENDAR_END).cast("date")))
    months = rides.groupBy("customer_id").agg(F.collect_set(12 * F.year("trip_start_time") + F.month("trip_start_time") - 1).alias("months"))
    first = F.array_min("months")
    active = (months.select(first.alias("first"), F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("active_riders")))
    riders = F.max(F.when(F.col("months_since") == 0, F.col("active_riders"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_riders", riders).select(
        F.make_date(F.expr("first div 12").cast("int"), F.expr("first % 12 + 1"), F.lit(1)).alias("cohort_month"), "months_since",
        "cohort_riders", "active_riders", (F.col("active_riders") / F.col("cohort_riders")).alias("retention"))


# ---------------------------------------------------------------- fares

def _fare_features(limits: dict[str, float]) -> dict[str, Column]:
    """Distance and minutes of a trip; NULL where missing, not above zero or above ``limits``."""
    minutes = (F.unix_micros("trip_end_time") - F.unix_micros("trip_start_time")) / 60e6
    raw = {"distance": F.col("distance_km").cast("double"), "minutes": F.when(minutes <= 24 * 60, minutes)}
    return {name: F.when((x > 0) & (x <= limits.get(name, float("inf"))), x) for name, x in raw.items()}


def _line(sums: dict[str, float], used: tuple[str, ...]) -> np.ndarray:
    """Least squares from sums of products: the constant, then a factor for each feature."""
    names = ("one", *used)
    products = np.array([[sums[f"{a}_{b}"] for b in names] for a in names], float)
    return np.linalg.lstsq(products, np.array([sums[f"{a}_fare"] for a in names], float), rcond=None)[0]


def fare_estimates(grain: DataFrame, learn_year: int = 2023, estimate_year: int = 2024) -> DataFrame:
    """Every trip of one year with the fare that the year before would have charged for it.

    Fares follow distance and duration; Spark adds up the products of both, and a line is fitted to the sums. Where
    a trip lacks one of them, or has an impossible value, a line without it is used, and the median fare where both
    are missing. Fares outside the middle 99% are not learnt from, nor can an estimate lie there.
    """
    year = F.year("trip_start_time")
    learnt = grain.where((year == learn_year) & F.col("fare_amount").isNotNull()).withColumn("fare", F.col("fare_amount").cast("double"))
    values = {"fare": F.when(F.col("fare") > 0, F.col("fare")), **_fare_features({})}
    quartiles = learnt.agg(F.percentile_approx("fare", 0.5).alias("any"),
                           *[F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(name) for name, x in values.items()]).first()
    most = {name: q[2] + 10 * (q[2] - q[0]) for name in values if (q := quartiles[name])}
    low, middle, high = (0.0, quartiles["fare"][1], most["fare"]) if "fare" in most else [quartiles["any"]] * 3
    features = _fare_features(most)
    terms = {"one": F.lit(1.0), **{name: F.col(name) for name in FARE_FEATURES}}
    known = learnt.where((F.col("fare") > 0) & (F.col("fare") <= high)).select("fare", *[c.alias(name) for name, c in features.items()]).dropna()
    sums = known.agg(*[F.sum(a * b).alias(f"{x}_{y}") for x, a in terms.items() for y, b in {**terms, "fare": F.col("fare")}.items()]).first()
    expected = F.lit(middle).cast("double")
    if sums["one_one"]:
        for used in (("minutes",), ("distance",), FARE_FEATURES):  # the last that applies to a trip counts
            constant, *factors = _line(sums.asDict(), used)
            line = sum((F.lit(float(f)) * features[name] for f, name in zip(factors, used, strict=True)), F.lit(float(constant)))
            expected = F.coalesce(line, expected)
        expected = F.greatest(F.lit(low), F.least(F.lit(high), expected))
    return grain.where(year == estimate_year).select("trip_id", "fare_amount", expected.alias("expected_fare"))
