"""Approximate reports against brute force: exact on small groups, within the stated error on large ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from farelane.plans import analytics as an
from farelane.plans.warehouse import Warehouse


def test_distinct_riders_small_days_exact_large_days_close(spark, data_dir):
    grain = Warehouse.from_dir(spark, f"{data_dir}/sf0.01").trip_grain
    est = {r.trip_date: r.riders_estimate for r in an.approx_distinct_riders_daily(grain).collect()}
    exact = {r[0]: r[1] for r in grain.where(F.col("trip_start_time").isNotNull())
             .groupBy(F.to_date("trip_start_time")).agg(F.count_distinct("customer_id")).collect()}
    assert est.keys() == exact.keys()
    errors = []
    for day, n in exact.items():
        if n <= 100:
            assert est[day] == n, day
        else:
            errors.append(abs(est[day] - n) / n)
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_riders_large_group(spark):
    # Made-up riders: one day with 200,000 distinct ids, far beyond the sketch's exact mode.
    rows = spark.range(200000).select(F.col("id").alias("customer_id"),
                                      F.lit("2024-01-01 10:00:00").cast("timestamp").alias("trip_start_time"))
    est = an.approx_distinct_riders_daily(rows).first().riders_estimate
    assert abs(est - 200000) / 200000 <= 0.05


def _rank_ok(values, got, q, tolerance):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tolerance * n for r in ranks)


def test_fare_quantiles_rank_error(spark, data_dir):
    grain = Warehouse.from_dir(spark, f"{data_dir}/sf0.01").trip_grain
    out = {r.pickup_location_id: r for r in an.approx_fare_quantiles(grain).collect()}
    fares = {}
    for r in grain.where(F.col("fare_amount").isNotNull()).select("pickup_location_id", "fare_amount").collect():
        fares.setdefault(r[0], []).append(float(r[1]))
    assert out.keys() == fares.keys()
    for loc, values in fares.items():
        tol = 0 if len(values) <= 100 else 0.01
        assert out[loc].fares == len(values)
        assert _rank_ok(values, out[loc].fare_p50, 0.5, tol), loc
        assert _rank_ok(values, out[loc].fare_p95, 0.95, tol), loc


def test_fare_per_km_outliers_against_brute_force(spark, data_dir):
    grain = Warehouse.from_dir(spark, f"{data_dir}/sf0.01").trip_grain
    out = {r.pickup_location_id: r for r in an.fare_per_km_outliers(grain).collect()}
    priced = {}
    for r in (grain.where(F.col("fare_amount").isNotNull() & (F.col("distance_km") > 0))
              .select("pickup_location_id", "fare_amount", "distance_km").collect()):
        priced.setdefault(r[0], []).append((float(r[1]) / float(r[2]), r[1]))
    assert out.keys() == priced.keys()
    for loc, trips in priced.items():
        values = [v for v, _ in trips]
        row = out[loc]
        assert row.priced_trips == len(trips)
        tol = 0 if len(values) <= 100 else 0.01
        assert _rank_ok(values, row.low_per_km, 0.01, tol) and _rank_ok(values, row.high_per_km, 0.99, tol)
        outside = [(v, fare) for v, fare in trips if v < row.low_per_km or v > row.high_per_km]
        assert row.outlier_trips == len(outside)
        assert float(row.outlier_revenue) == round(sum(float(f) for _, f in outside), 2)
