"""Double bookings, shifts, retention and fare estimates on small hand-made trips."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from farelane.plans import driving as dr
from farelane.session import use_utc

SCHEMA = ("trip_id int, driver_id int, vehicle_id int, customer_id int, trip_start_time timestamp, trip_end_time timestamp, "
          "distance_km decimal(10,2), fare_amount decimal(10,2)")


def at(text: str | None):
    """A UTC time of January 2023 (or of the given month) from 'dd hh:mm' or 'mm-dd hh:mm'."""
    if text is None:
        return None
    return dt.datetime.fromisoformat(f"2023-{text if '-' in text else '01-' + text}:00+00:00")


def trips(spark, rows):
    use_utc(spark)
    return spark.createDataFrame([(i, d, v, 1, at(a), at(b), None, Decimal(10)) for i, d, v, a, b in rows], SCHEMA)


def test_double_bookings(spark):
    rows = [(1, 1, 1, "02 10:00", "02 11:00"), (2, 1, 2, "02 11:00", "02 12:00"),  # one starts as the other ends
            (3, 1, 2, "02 11:30", "02 13:00"),                                       # same driver and vehicle as 2
            (4, 5, None, "02 23:00", "03 01:00"), (5, 5, None, "02 23:30", "03 02:00"), (6, 5, None, "03 00:30", "03 00:40"),
            (7, 5, None, "01 23:30", "02 23:30"), (8, 5, None, "01 00:00", "02 00:01"),  # 8 lasts too long
            (9, None, None, "02 10:00", "02 11:00"), (10, None, None, "02 10:00", "02 11:00"), (11, 1, 1, "02 12:00", None)]
    got = {r.trip_id: (r.driver_conflicts, r.vehicle_conflicts) for r in dr.double_booked_trips(trips(spark, rows)).collect()}
    assert got == {2: (1, 1), 3: (1, 1), 4: (3, 0), 5: (2, 0), 6: (2, 0), 7: (1, 0)}


def test_shifts(spark):
    rows = [(1, 1, 1, "02 08:00", "02 09:00"), (2, 1, 1, "02 08:30", "02 08:40"), (3, 1, 1, "02 17:00", "02 18:00"),  # 8 hours: same shift
            (4, 1, 1, "03 02:01", "03 03:00"),                                          # a minute more: a new one
            (5, 2, 1, "02 23:00", "03 05:00"), (6, 2, 1, "03 04:00", "03 06:00"), (7, 2, 1, "03 04:00", "03 04:30"), (8, None, 1, "02 08:00", "02 09:00")]
    got = {(r.driver_id, r.trips): (r.busy_seconds, r.idle_seconds, r.revenue) for r in dr.driver_shifts(trips(spark, rows)).collect()}
    assert got == {(1, 3): (7200, 8 * 3600, 30), (1, 1): (3540, 0, 10), (2, 3): (7 * 3600, 0, 30)}


def test_retention(spark):
    rides = [(1, "01-05 10:00"), (1, "01-06 10:00"), (1, "03-01 00:00"), (2, "01-31 23:59"), (3, "03-09 10:00"), (None, "02-01 10:00"), (4, None)]
    use_utc(spark)
    df = spark.createDataFrame([(i, 1, 1, c, at(t), None, None, None) for i, (c, t) in enumerate(rides)], SCHEMA)
    got = {(str(r.cohort_month), r.months_since): (r.cohort_riders, r.active_riders, r.retention) for r in dr.rider_retention(df).collect()}
    assert got == {("2023-01-01", 0): (2, 2, 1.0), ("2023-01-01", 2): (2, 1, 0.5), ("2023-03-01", 0): (1, 1, 1.0)}


@pytest.fixture()
def fares(spark):
    # Made-up fares of 5 plus 2 a kilometre, some of them wrong.
    use_utc(spark)
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        km, start = float(rng.uniform(1, 20)), dt.datetime(2023 + i % 2, 6, 1, 12, tzinfo=dt.timezone.utc)
        fare = 99999.99 if i % 90 == 0 else -4.0 if i % 70 == 0 else 5 + 2 * km
        rows.append((i, 1, 1, 1, start, start + dt.timedelta(minutes=3 * km), Decimal(round(km, 2)).quantize(Decimal("0.01")), Decimal(fare).quantize(Decimal("0.01"))))
    start = dt.datetime(2024, 6, 1, 12, tzinfo=dt.timezone.utc)
    rows += [(1000, 1, 1, 1, start, None, Decimal(10), None), (1001, 1, 1, 1, start, start + dt.timedelta(minutes=30), None, None),
             (1002, 1, 1, 1, start, start - dt.timedelta(days=900), Decimal(-1), None), (1003, 1, 1, 1, start, None, Decimal(99999), None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_fare_estimates(spark, fares):
    rows = {r.trip_id: r for r in dr.fare_estimates(fares).collect()}
    assert len(rows) == 304
    right = [abs(r.expected_fare - float(r.fare_amount)) for r in rows.values() if r.fare_amount and 0 < r.fare_amount < 100]
    assert np.median(right) < 0.1
    assert rows[1000].expected_fare == pytest.approx(25, abs=0.5) and rows[1001].expected_fare == pytest.approx(25, abs=0.5)
    assert all(5 < rows[i].expected_fare < 50 for i in (1002, 1003))
    changed = fares.selectExpr("* except (fare_amount)", "if(year(trip_start_time) = 2024, 1, fare_amount) as fare_amount")
    assert {r.trip_id: r.expected_fare for r in dr.fare_estimates(changed).collect()} == {i: r.expected_fare for i, r in rows.items()}


def test_fare_estimates_without_anything_to_learn_from(spark, fares):
    none = fares.selectExpr("* except (fare_amount)", "cast(null as decimal(10,2)) as fare_amount")
    assert {r.expected_fare for r in dr.fare_estimates(none).collect()} == {None}
    bare = fares.selectExpr("* except (distance_km, trip_end_time)", "cast(null as decimal(10,2)) as distance_km", "cast(null as timestamp) as trip_end_time")
    assert len({r.expected_fare for r in dr.fare_estimates(bare).collect()}) == 1
