"""Every job whose result SQL states matches that SQL, row for row, on real and odd feeds."""

from __future__ import annotations

import pytest

from farelane import jobs
from farelane.plans.warehouse_sql import SQL_BY_JOB
from tests import frames

CORE = ["trip_grain", "silver_customers", "silver_payments", "silver_customers_incremental", "customer_history",
        "payment_history", "vehicle_history", "dim_driver", "fact_trips", "fact_trips_point_in_time",
        "revenue_by_make", "rejected_stale_updates", "trip_quarantine", "warehouse_incremental_reconciliation",
        "dedup_composite_key", "expect_relationship", "feed_profile", "entity_feed_audit", "late_dimension_rows",
        "unknown_revenue_backdating", "history_vs_current_attribution", "history_integrity", "dim_key_collisions",
        "payment_status_transitions", "driver_rating_drift", "rider_activity_segments",
        "cdc_upsert_customers", "scd2_snapshot_customers", "double_booked_trips", "driver_shifts", "rider_retention"]


def _check(spark, folder, name):
    con = frames.duckdb_over(folder)
    df = getattr(jobs, name)(spark, folder)
    cols = [c for c in df.columns if c != "processed_timestamp"]
    got = frames.spark_rows(df, cols)
    want = frames.duck_rows(con, SQL_BY_JOB[name], cols)
    assert got == want, frames.diff(got, want)


@pytest.mark.parametrize("name", sorted(SQL_BY_JOB))
def test_matches_sql_smallest_scale(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", CORE)
def test_matches_sql_on_odd_feeds(spark, data_dir, name):
    _check(spark, f"{data_dir}/odd", name)
