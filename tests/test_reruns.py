"""Reruns and replays leave stored tables unchanged."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelane import jobs
from farelane.plans import silver as sv
from farelane.plans.analytics import kpi_summary
from farelane.plans.warehouse import apply_days
from farelane.session import new_run_dir
from farelane.sources.feeds import ALL_FEEDS, CUSTOMER_FEED_SCHEMA, TRIPS, read_feed
from farelane.sources.store import TableStore

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
# Rider rows made up for the test.
ROWS = [
    (1, "Ana", "Li", "ana@x.org", "555x1", T1, "customers/2024-01-01/p0.csv"),
    (1, "Ana", "Lo", "ana@x.org", "555", T2, "customers/2024-01-02/p0.csv"),
    (2, "Bo", "Ek", None, None, None, "customers/2024-01-01/p0.csv"),
    (None, "No", "Id", None, None, T1, "customers/2024-01-01/p0.csv"),
]


def test_silver_rerun_changes_nothing(spark, store):
    raw = spark.createDataFrame(ROWS, CUSTOMER_FEED_SCHEMA)
    first = store.overwrite(sv.create_or_upsert(sv.silver_entity(raw, sv.CUSTOMERS), None, sv.CUSTOMERS),
                            "silver", "customers")
    before = sorted(first.collect())
    later = F.lit("2030-01-01 00:00:00").cast("timestamp")
    again = sv.create_or_upsert(sv.silver_entity(raw, sv.CUSTOMERS, later), store.read("silver", "customers"),
                                sv.CUSTOMERS)
    after = sorted(store.overwrite(again, "silver", "customers").collect())
    assert after == before
    assert {r.customer_id for r in after} == {1, 2}


def _tables(store):
    return [sorted((tuple(r) for r in store.read(layer, "customers").drop("processed_timestamp").collect()), key=repr)
            for layer in ("silver", "history", "quarantine")]


def test_late_file_of_an_applied_day_is_kept_and_reruns_change_nothing(spark, store):
    raw = spark.createDataFrame(ROWS + [(3, "Late", "One", None, None, T1, "customers/2024-01-01/p1.csv")], CUSTOMER_FEED_SCHEMA)
    apply_days(store, sv.CUSTOMERS, raw.where("source_file not like '%p1.csv'"))
    apply_days(store, sv.CUSTOMERS, raw)
    once = _tables(store)
    apply_days(store, sv.CUSTOMERS, raw)
    assert _tables(store) == once
    assert {r.customer_id for r in store.read("silver", "customers").collect()} == {1, 2, 3}
    assert store.read("quarantine", "customers").count() == 1


def test_stop_before_silver_is_stored_loses_and_repeats_nothing(spark, store, monkeypatch):
    raw = spark.createDataFrame(ROWS, CUSTOMER_FEED_SCHEMA)
    first, rest = raw.where("source_file like '%01-01%'"), raw.where("source_file like '%01-02%'")
    clean = TableStore(spark, new_run_dir(spark, "clean"))
    for files in (first, rest):
        apply_days(clean, sv.CUSTOMERS, files)
    apply_days(store, sv.CUSTOMERS, first)
    write = store.overwrite

    def stopped(df, layer, name, **more):
        if layer == "silver":
            raise InterruptedError
        return write(df, layer, name, **more)

    monkeypatch.setattr(store, "overwrite", stopped)
    with pytest.raises(InterruptedError):
        apply_days(store, sv.CUSTOMERS, rest)
    monkeypatch.undo()
    apply_days(TableStore(spark, store.root), sv.CUSTOMERS, rest)
    assert _tables(TableStore(spark, store.root)) == _tables(clean)


def test_mean_fare_is_rounded_once(spark):
    fares = spark.range(10001).selectExpr("cast(if(id < 5000, 0.01, 0) as decimal(10,2)) as fare_amount", "1.0 as distance_km")
    assert str(kpi_summary(fares).first().avg_fare_per_trip) == "0.00"


def test_reports_follow_a_changed_feed(spark, data_dir, tmp_path):
    for feed in ALL_FEEDS:
        read_feed(spark, f"{data_dir}/sf0.001", feed).write.parquet(f"{tmp_path}/{feed.table}.parquet")
    before = jobs.kpi_summary(spark, str(tmp_path)).first().total_trips
    read_feed(spark, f"{data_dir}/sf0.001", TRIPS).limit(100).write.mode("overwrite").parquet(f"{tmp_path}/trip_feed.parquet")
    assert jobs.kpi_summary(spark, str(tmp_path)).first().total_trips <= 100 < before
