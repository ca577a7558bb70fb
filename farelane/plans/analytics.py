"""Business questions over the star schema and the trip grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.columns import mean2, round2, unknown_sk, zero_money
from farelane.plans.silver import CALENDAR_END, CALENDAR_START
from farelane.sources.feeds import arrival_day


def totals_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Trips and fares per key, so that a join to a dimension moves one row per key instead of one per trip."""
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_trips"), F.sum("fare_amount").alias("_fares"))


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and total distance, each rounded to two places."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_trips"),
        round2(F.sum("fare_amount")).alias("total_revenue"),
        mean2("fare_amount").alias("avg_fare_per_trip"),
        round2(F.sum("distance_km")).alias("total_distance_covered"),
    )


def top_customers(fact: DataFrame, dim_customers: DataFrame, k: int = 5, by: str = "fullname") -> DataFrame:
    """The ``k`` rider names with the highest spend; namesakes merge, Unknown is a name."""
    joined = totals_by(fact, "customer_sk").join(dim_customers.select("customer_sk", by), "customer_sk", "inner")
    grouped = joined.groupBy(by).agg(
        F.sum("_trips").alias("trip_count"),
        round2(F.sum("_fares")).alias("total_spent"),
    )
    return grouped.orderBy(F.desc_nulls_last("total_spent"), F.desc("trip_count"),
                           F.asc_nulls_last(by)).limit(k)


def peak_hour(fact: DataFrame) -> DataFrame:
    """The UTC hour with the most trips; NULL starts form their own group; earlier hour wins ties."""
    by_hour = fact.groupBy(F.hour("trip_start_time").alias("trip_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"))
    return by_hour.orderBy(F.desc("trip_count"), F.asc_nulls_last("trip_hour")).limit(1)


def revenue_by_make(fact: DataFrame, dim_vehicles: DataFrame) -> DataFrame:
    """Revenue per vehicle make as stored in the dimension, Unknown included, descending."""
    joined = totals_by(fact, "vehicle_sk").join(dim_vehicles.select("vehicle_sk", "make"), "vehicle_sk", "inner")
    return (joined.groupBy("make").agg(round2(F.sum("_fares")).alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("make")))


def integrity_summary(fact: DataFrame) -> DataFrame:
    """Trips whose driver and payment were found, and the driver match rate in percent."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("driver_sk") != unknown_sk()).alias("matched_drivers"),
        F.count_if(F.col("payment_sk") != unknown_sk()).alias("matched_payments"),
    )
    rate = F.try_divide(F.col("matched_drivers") * 100, F.col("total_trips")).cast("double")
    return agg.withColumn("driver_match_rate", rate)


def daily_revenue_by_location(fact: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Trips and revenue per (date key, pickup location id)."""
    joined = totals_by(fact, "trip_date_sk", "location_sk").join(
        dim_locations.select("location_sk", "location_id"), "location_sk", "inner")
    return joined.groupBy("trip_date_sk", "location_id").agg(
        F.sum("_trips").alias("trips"), round2(F.sum("_fares")).alias("revenue"))


def monthly_revenue_trend(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly trips, revenue, mean fare and distinct riders through the calendar.

    The calendar has one row per day between fixed bounds, so its size is
    known and it is broadcast.
    """
    cal = F.broadcast(dim_date.select(F.col("date_sk").alias("trip_date_sk"), "year", "month"))
    joined = fact.join(cal, "trip_date_sk", "inner")
    return joined.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        round2(F.sum("fare_amount")).alias("revenue"),
        mean2("fare_amount").alias("avg_fare"),
        F.count_distinct("customer_sk").alias("distinct_riders"),
    )


def driver_summary(fact: DataFrame, dim_driver: DataFrame) -> DataFrame:
    """Per driver key: trips, revenue, distance and revenue per kilometre."""
    per_key = fact.groupBy("driver_sk").agg(
        F.count(F.lit(1)).alias("_trips"), F.sum("fare_amount").alias("_fares"), F.sum("distance_km").alias("_km"))
    joined = per_key.join(dim_driver.select("driver_sk", "driver_id", "fullname"), "driver_sk", "inner")
    agg = joined.groupBy("driver_sk", "driver_id", "fullname").agg(
        F.sum("_trips").alias("trips"),
        F.sum("_fares").cast("decimal(20,2)").alias("revenue"),
        F.sum("_km").cast("decimal(20,2)").alias("distance"),
    )
    per_km = F.when(F.col("distance") != 0, F.col("revenue").cast("double") / F.col("distance").cast("double"))
    return agg.withColumn("revenue_per_km", per_km)


def revenue_by_payment_channel(grain: DataFrame, silver_payments: DataFrame) -> DataFrame:
    """Trips and revenue by the current channel of each trip's payment ('no_payment' if none).

    Trips without a payment reference (most cash trips) cannot match; they skip
    the join instead of piling onto the one shuffle partition of the NULL key.
    """
    trips = grain.select("payment_ref", "fare_amount")
    pay = silver_payments.select(F.col("payment_id").alias("payment_ref"), "online_payment_status")
    matched = (trips.where(F.col("payment_ref").isNotNull()).join(pay, "payment_ref", "left")
               .select(F.coalesce("online_payment_status", F.lit("no_payment")).alias("channel"), "fare_amount"))
    unreferenced = trips.where(F.col("payment_ref").isNull()).select(
        F.lit("no_payment").alias("channel"), "fare_amount")
    return matched.unionByName(unreferenced).groupBy("channel").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(round2(F.sum("fare_amount")), zero_money()).alias("revenue"))


# Sketch size for distinct riders: 2^14 buckets, about 0.8% standard error;
# small days stay in the sketch's exact list mode.
RIDER_SKETCH_LG_K = 14


def approx_distinct_riders_daily(grain: DataFrame, lg_k: int = RIDER_SKETCH_LG_K) -> DataFrame:
    """Exact trips and a mergeable HyperLogLog estimate of distinct riders per UTC day."""
    return (grain.where(F.col("trip_start_time").isNotNull())
            .groupBy(F.to_date("trip_start_time").alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("riders_estimate")))


# Quantile sketch accuracy: rank error at most 1/1000 of a group, so groups of
# up to 100 fares are exact and larger ones stay well within 1%.
FARE_QUANTILE_ACCURACY = 1000


def approx_fare_quantiles(grain: DataFrame, accuracy: int = FARE_QUANTILE_ACCURACY) -> DataFrame:
    """Median and 95th-percentile fare per pickup location from a mergeable quantile sketch."""
    q = F.percentile_approx(F.col("fare_amount").cast("double"), [0.5, 0.95], accuracy)
    return (grain.where(F.col("fare_amount").isNotNull())
            .groupBy("pickup_location_id")
            .agg(F.count(F.lit(1)).alias("fares"), q.alias("_q"))
            .select("pickup_location_id", "fares",
                    F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p95")))


ANOMALIES = ("end_before_start", "long_duration", "non_positive_distance", "zero_fare", "huge_fare",
             "start_outside_span")
HUGE_FARE = 10000


def anomaly_conditions(span_start: str = CALENDAR_START, span_end: str = CALENDAR_END) -> dict:
    start, end = F.col("trip_start_time"), F.col("trip_end_time")
    fare, dist = F.col("fare_amount"), F.col("distance_km")
    return {
        "end_before_start": end < start,
        "long_duration": end > start + F.expr("INTERVAL 24 HOURS"),
        "non_positive_distance": dist <= 0,
        "zero_fare": fare == 0,
        "huge_fare": fare >= HUGE_FARE,
        "start_outside_span": (start < F.lit(f"{span_start} 00:00:00").cast("timestamp"))
        | (start > F.lit(f"{span_end} 23:59:59").cast("timestamp")),
    }


def trip_anomalies(grain: DataFrame) -> DataFrame:
    """Trips and revenue per implausibility; a trip may count under several; all six always."""
    conds = anomaly_conditions()
    aggs = []
    for i, name in enumerate(ANOMALIES):
        hit = F.coalesce(conds[name], F.lit(False))
        aggs += [F.count_if(hit).alias(f"n{i}"),
                 F.coalesce(F.sum(F.when(hit, F.col("fare_amount"))), zero_money()).cast("decimal(20,2)").alias(f"r{i}")]
    stacked = ", ".join(f"'{name}', n{i}, r{i}" for i, name in enumerate(ANOMALIES))
    return grain.agg(*aggs).select(F.expr(f"stack({len(ANOMALIES)}, {stacked}) AS (anomaly, trips, revenue)"))


LATE_AFTER_DAYS = 2


def late_trip_arrivals(raw_trips: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per arrival day: rows received, rows for trips that started more than two days earlier, max lag."""
    lag = F.datediff(F.col("arrival_date"), F.to_date("trip_start_time"))
    return (raw_trips.withColumn("arrival_date", arrival_day("source_file"))
            .groupBy("arrival_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lag > late_after_days).alias("late_rows"),
                 F.max(lag).alias("max_lag_days")))


# Monthly activity segments: (label, fewest trips, most trips or None for no bound).
ACTIVITY_SEGMENTS = (("1", 1, 1), ("2-5", 2, 5), ("6-20", 6, 20), ("over 20", 21, None))


def rider_activity_segments(fact: DataFrame) -> DataFrame:
    """Riders per month by how many trips they took that month; the Unknown rider counts as one.

    Trips are counted per (rider key, month) first, with a partial aggregate
    before the shuffle, so a rider with a large share of all trips is one row
    per map task; riders are then counted per month and segment. Trips with a
    NULL start have no month and are left out.
    """
    dated = fact.where(F.col("trip_start_time").isNotNull()).select(
        "customer_sk", F.year("trip_start_time").alias("year"), F.month("trip_start_time").alias("month"))
    per_rider = dated.groupBy("customer_sk", "year", "month").agg(F.count(F.lit(1)).alias("trips"))
    segment = None
    for label, low, high in ACTIVITY_SEGMENTS:
        cond = F.col("trips") >= low if high is None else F.col("trips").between(low, high)
        segment = F.when(cond, label) if segment is None else segment.when(cond, label)
    return (per_rider.groupBy("year", "month", segment.alias("segment"))
            .agg(F.count(F.lit(1)).alias("riders"), F.sum("trips").alias("trips")))


# Band of usual fare per kilometre at a pickup location: its 1st to 99th percentile.
FARE_PER_KM_BAND = (0.01, 0.99)


def fare_per_km_outliers(grain: DataFrame, band: tuple[float, float] = FARE_PER_KM_BAND,
                         accuracy: int = FARE_QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup location: trips whose fare per kilometre lies outside the location's usual band.

    Only trips with a fare and a positive distance have a fare per kilometre.
    The band's bounds come from a mergeable quantile sketch per location
    (exact for locations with up to 100 such trips); the bounds table has one
    row per location and is joined back to the trips by location.
    """
    priced = (grain.where(F.col("fare_amount").isNotNull() & (F.col("distance_km") > 0))
              .select("pickup_location_id", "fare_amount",
                      (F.col("fare_amount").cast("double") / F.col("distance_km").cast("double")).alias("_per_km")))
    bounds = (priced.groupBy("pickup_location_id")
              .agg(F.percentile_approx("_per_km", list(band), accuracy).alias("_b"))
              .select("pickup_location_id", F.col("_b")[0].alias("low_per_km"), F.col("_b")[1].alias("high_per_km")))
    joined = priced.join(bounds, priced["pickup_location_id"].eqNullSafe(bounds["pickup_location_id"]), "inner") \
        .drop(bounds["pickup_location_id"])
    outside = (F.col("_per_km") < F.col("low_per_km")) | (F.col("_per_km") > F.col("high_per_km"))
    return joined.groupBy("pickup_location_id", "low_per_km", "high_per_km").agg(
        F.count(F.lit(1)).alias("priced_trips"),
        F.count_if(outside).alias("outlier_trips"),
        F.coalesce(F.sum(F.when(outside, F.col("fare_amount"))), zero_money()).cast("decimal(20,2)")
        .alias("outlier_revenue"))
