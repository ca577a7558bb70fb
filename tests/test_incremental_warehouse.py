"""A warehouse refreshed run by run of arrival days agrees with the one-pass figures and the full build."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelane.plans import gold
from farelane.plans.warehouse import Warehouse, load_feeds, reconcile_by_arrival_day, refresh_arrived
from farelane.sources.feeds import arrival_day


def test_runs_of_days_reproduce_daily_reconciliation_and_fact(spark, data_dir, store):
    feeds = load_feeds(spark, f"{data_dir}/sf0.001")
    cuts = [None, "2023-06-30", "2023-12-31", "2024-06-30", None]
    daily = {r.arrival_date: r for r in reconcile_by_arrival_day(feeds["trips"]).collect()}
    for lo, hi in zip(cuts, cuts[1:]):
        arrived = {}
        for name, df in feeds.items():
            day = arrival_day("source_file")
            if lo:
                df = df.where(day > F.lit(lo).cast("date"))
            if hi:
                df = df.where(day <= F.lit(hi).cast("date"))
            arrived[name] = df
        rec = {r.layer: r for r in refresh_arrived(store, arrived).collect()}
        last = max(d for d in daily if hi is None or str(d) <= hi)
        assert rec["SILVER_LAYER"].total_records == daily[last].silver_rows
        assert rec["GOLD_LAYER"].total_records == daily[last].gold_rows
        assert (rec["GOLD_LAYER"].total_revenue or 0) == daily[last].gold_revenue
    full = Warehouse(feeds)
    stepped = store.read("gold", "fact_trips")
    one_pass = gold.fact_trips(full.trip_grain, full.dims).select(*stepped.columns)
    assert stepped.count() == one_pass.count() and stepped.exceptAll(one_pass).count() == 0
    dims = store.read("gold", "dim_customers")
    assert dims.exceptAll(full.dims["customers"].select(*dims.columns)).count() == 0
    assert store.read("silver", "customers").count() == full.incremental_silver("customers").count()
