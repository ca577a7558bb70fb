"""Warehouse tables are read by schema and table name, and the names follow each run."""

from __future__ import annotations

from farelane import jobs
from farelane.sources.feeds import arrival_day


def test_every_table_is_listed(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    rows = {(r.schema_name, r.table_name): r.row_count for r in jobs.warehouse_catalog(spark, sf).collect()}
    assert len(rows) == 24 and rows["gold", "dim_date"] == 7671
    assert rows["silver", "trips"] == jobs.silver_trips(spark, sf).count() and rows["gold", "DimVehicles"] == jobs.vehicle_history(spark, sf).count()
