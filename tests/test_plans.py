"""Physical plans: built-in expressions only, equi-joins for lookups, pruned and pushed-down scans."""

from __future__ import annotations

from farelane.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_or_nested_loops(spark, data_dir):
    w = Warehouse.from_dir(spark, f"{data_dir}/sf0.001")
    plan = _plan(w.fact)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_point_in_time_plan_joins_on_ids(spark, data_dir):
    w = Warehouse.from_dir(spark, f"{data_dir}/sf0.001")
    from farelane.plans import gold

    plan = _plan(gold.fact_trips_point_in_time(w.trip_grain, w.versioned()))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    w = Warehouse.from_dir(spark, f"{data_dir}/sf0.001")
    plan = w.silver_trips.select("trip_id", "fare_amount")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trip_id)]" in plan
    assert "ReadSchema: struct<trip_id:bigint,fare_amount:double>" in plan


def test_latest_row_limits_before_the_shuffle(spark, data_dir):
    w = Warehouse.from_dir(spark, f"{data_dir}/sf0.001")
    plan = _plan(w.trip_grain)
    exchange = plan.index("Exchange hashpartitioning(trip_id")
    assert "WindowGroupLimit" in plan[exchange:], "no map-side limit below the shuffle"


def test_reports_and_checks_aggregate_before_they_join(spark, data_dir):
    from farelane.plans import analytics, quality

    w = Warehouse.from_dir(spark, f"{data_dir}/sf0.001")
    fact = w.fact.limit(1000)  # its own plan ends at the limit
    reports = {
        "top_customers": analytics.top_customers(fact, w.dims["customers"]),
        "revenue_by_make": analytics.revenue_by_make(fact, w.dims["vehicles"]),
        "driver_summary": analytics.driver_summary(fact, w.dims["drivers"]),
        "daily_revenue_by_location": analytics.daily_revenue_by_location(fact, w.dims["locations"]),
        "check_orphans": quality.check_orphans(fact, w.dims["vehicles"]),
    }
    for name, df in reports.items():
        above = df._jdf.queryExecution().optimizedPlan().toString().split("GlobalLimit 1000")[0]
        assert "Aggregate" in above[above.rindex("Join"):], name
