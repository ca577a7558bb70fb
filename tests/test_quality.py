"""Checks and audits must be able to fail: each is run on rows with a planted defect."""

from __future__ import annotations

import datetime as dt

from farelane.functions.columns import unknown_sk
from farelane.plans import analytics as an, quality as qa

T = [dt.datetime(2024, 1, d) for d in range(1, 8)]
FACT = ("trip_id int, vehicle_id string, customer_sk string, driver_sk string, location_sk string, "
        "payment_sk string, vehicle_sk string, trip_date_sk int, trip_start_time timestamp, "
        "fare_amount decimal(10,2), distance_km decimal(10,2)")


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def _unknown(spark):
    return spark.range(1).select(unknown_sk()).first()[0]


def test_required_and_non_negative(spark):
    from decimal import Decimal

    fact = _fact(spark, [(1, "1", "c", "d", "l", "p", "v", 20240101, T[0], Decimal("-0.01"), None),
                         (2, "1", "c", "d", "l", "p", "v", 20240101, T[0], Decimal("0"), None),
                         (3, "1", "c", "d", "l", "p", "v", 20240101, T[0], None, None)])
    assert qa.check_required(fact).first()[0] == 1
    assert qa.check_non_negative(fact).first()[0] == 1


def test_orphans_count_null_keys_relationships_do_not(spark):
    fact = _fact(spark, [(1, "1", None, "d", "l", "p", None, 20240101, T[0], None, None),
                         (2, "1", "c", "d", "l", "p", "v", 20310101, T[0], None, None)])
    dim_v = spark.createDataFrame([("v",)], "vehicle_sk string")
    parent = spark.createDataFrame([("c",)], "customer_sk string")
    cal = spark.createDataFrame([(20240101,)], "date_sk int")
    assert qa.check_orphans(fact, dim_v).first()[0] == 1
    rel = {r.column_name: r.failures for r in
           qa.expect_relationship(fact, [("customer_sk", parent, "customer_sk"),
                                         ("trip_date_sk", cal, "date_sk")]).collect()}
    assert rel == {"customer_sk": 0, "trip_date_sk": 1}
    nn = {r.column_name: r.failures for r in qa.expect_not_null(fact).collect()}
    assert nn["customer_sk"] == 1 and nn["driver_sk"] == 0


def test_match_rates_count_real_misses(spark):
    u = _unknown(spark)
    rows = [(i, "1", "c", u if i == 0 else "d", "l", "p", "v", 1, T[0], None, None) for i in range(4)]
    fact = _fact(spark, rows)
    assert qa.audit_match_rate(fact).first().driver_match_pct == 75
    assert an.integrity_summary(fact).first().driver_match_rate == 75.0
    empty = _fact(spark, [])
    assert qa.audit_match_rate(empty).first().driver_match_pct is None
    assert an.integrity_summary(empty).first().driver_match_rate is None


def test_unique_and_key_counts(spark):
    fact = _fact(spark, [(1, "1", "c", "d", "l", "p", "v", 1, T[0], None, None)] * 2
                 + [(None, "1", "c", "d", "l", "p", "v", 1, T[0], None, None)] * 2)
    assert [tuple(r) for r in qa.expect_unique(fact).collect()] == [(1, 2)]
    assert tuple(qa.check_key_counts(fact).first()) == (4, 1)


HIST = "k int, valid_from timestamp, valid_to timestamp"


def test_history_integrity_catches_defects(spark):
    bad = spark.createDataFrame([
        (1, T[0], T[3]), (1, T[2], T[5]), (1, T[4], None),   # two overlapping pairs
        (2, T[0], None), (2, T[1], None),                    # two open versions, one overlapping pair
        (3, T[2], T[2]), (3, T[3], T[1]),                    # empty versions
        (4, None, None),                                     # ignored for overlaps
        (5, T[0], T[1]), (5, T[1], None),                    # touching, not overlapping
    ], HIST)
    r = qa.history_integrity(bad, "k", "x").first()
    assert (r.versions, r.ids, r.multi_open_ids, r.overlapping_pairs, r.empty_versions) == (10, 5, 1, 3, 2)


def test_history_integrity_clean(spark):
    good = spark.createDataFrame([(1, T[0], T[1]), (1, T[1], None), (2, None, None)], HIST)
    r = qa.history_integrity(good, "k", "x").first()
    assert (r.multi_open_ids, r.overlapping_pairs, r.empty_versions) == (0, 0, 0)


def test_dim_key_collisions(spark):
    d = spark.createDataFrame([("a",), ("a",), ("b",)], "sk string")
    assert [tuple(r) for r in qa.dim_key_collisions([("x", d, "sk")]).collect()] == [("x", "a", 2)]


def test_top_customers_merges_namesakes(spark):
    from decimal import Decimal

    fact = _fact(spark, [(1, "1", "c1", "d", "l", "p", "v", 1, T[0], Decimal("5"), None),
                         (2, "1", "c2", "d", "l", "p", "v", 1, T[0], Decimal("7"), None)])
    dim = spark.createDataFrame([("c1", "Ana"), ("c2", "Ana")], "customer_sk string, fullname string")
    assert [tuple(r) for r in an.top_customers(fact, dim).collect()] == [("Ana", 2, Decimal("12.00"))]
