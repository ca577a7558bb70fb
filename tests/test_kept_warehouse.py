"""A warehouse kept from run to run: nothing is lost or repeated, whichever way new files are taken in."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelane import jobs
from farelane.plans import warehouse as wh
from farelane.session import new_run_dir
from farelane.sources.feeds import arrival_day
from farelane.sources.store import TableStore

LAYERS = [("silver", "customers"), ("silver", "payments"), ("silver", "trips"), ("history", "customers"), ("history", "drivers"),
          ("gold", "dim_customers"), ("gold", "dim_vehicles"), ("gold", "fact_trips")]


def rows_of(store, layer, name):
    return sorted((tuple(r) for r in store.read(layer, name).drop("processed_timestamp").collect()), key=repr)


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    return wh.load_feeds(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def early(feeds):
    return {name: rows.where(arrival_day("source_file") <= F.lit("2023-12-31").cast("date")) for name, rows in feeds.items()}


@pytest.fixture(scope="module")
def rebuilt(spark, feeds):
    store = TableStore(spark, new_run_dir(spark, "rebuilt"))
    wh.refresh(store, feeds)
    return store


@pytest.mark.parametrize("full_first", [True, False])
def test_full_and_daily_refreshes_mix(spark, feeds, early, rebuilt, store, full_first):
    if full_first:
        wh.refresh(store, early)
        wh.refresh_arrived(store, feeds)
    else:
        wh.refresh_arrived(store, early)
        wh.refresh(store, feeds)
    for layer, name in LAYERS:
        got, want = rows_of(store, layer, name), rows_of(rebuilt, layer, name)
        if layer == "silver" and name != "trips":
            # A stored row without a change time stays, where one full load keeps a later row.
            at = rebuilt.read(layer, name).columns.index("last_updated_timestamp")
            undated = {r[0] for r in got if r[at] is None}
            got, want = [r for r in got if r[0] not in undated], [r for r in want if r[0] not in undated]
        assert got == want, (layer, name)


def test_runs_take_every_file_in_once(spark, feeds, early, store):
    late = F.col("source_file").endswith("_1.csv")
    assert wh.run_once(store, {name: rows.where(~late) for name, rows in early.items()})
    before = {key: store.folders(*key) for key in store.names()}
    assert not wh.run_once(store, {name: rows.where(~late) for name, rows in early.items()})
    assert {key: store.folders(*key) for key in store.names()} == before
    wh.run_once(store, early)
    wh.run_once(store, feeds)
    for name, rows in feeds.items():
        bronze = store.read("bronze", name)
        assert bronze.count() == rows.count() and bronze.exceptAll(rows).count() == 0
    direct = wh.Warehouse(feeds)
    for got, want in ((store.read("silver", "trips"), direct.silver_trips), (store.read("gold", "trip_grain"), direct.trip_grain)):
        assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
    # Silver equals one load of all files, but for ids whose first stored row has no change time.
    undated = store.read("silver", "customers").where("last_updated_timestamp is null").select("customer_id")
    differing = store.read("silver", "customers").drop("processed_timestamp").exceptAll(direct.silver("customers").drop("processed_timestamp"))
    assert differing.join(undated, "customer_id", "left_anti").count() == 0
    assert store.read("gold", "fact_trips").count() == direct.trip_grain.count()


def test_stopped_run_changes_nothing_and_is_made_up_for(spark, feeds, early, store, monkeypatch):
    wh.run_once(store, early)
    before = {key: store.folders(*key) for key in store.names()}
    monkeypatch.setattr(wh, "_rebuild_gold", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        wh.run_once(store, feeds)
    monkeypatch.undo()
    again = TableStore(spark, store.root)
    assert {key: again.folders(*key) for key in again.names()} == before == {key: store.folders(*key) for key in store.names()}
    wh.run_once(again, feeds)
    clean = TableStore(spark, new_run_dir(spark, "clean"))
    for files in (early, feeds):
        wh.run_once(clean, files)
    assert all(rows_of(again, *key) == rows_of(clean, *key) for key in LAYERS)


def test_a_second_writer_is_refused(spark, store):
    other = TableStore(spark, store.root)
    store.overwrite(spark.range(1), "gold", "a")
    with pytest.raises(RuntimeError, match="another writer"):
        other.overwrite(spark.range(2), "gold", "a")
    assert TableStore(spark, store.root).read("gold", "a").count() == 1


def test_silver_and_history_jobs_upsert_into_a_kept_store(spark, data_dir, feeds, early, store, tmp_path):
    for name, rows in early.items():
        rows.write.parquet(f"{tmp_path}/{name[:-1]}_feed.parquet")
    for job in (jobs.silver_customers, jobs.silver_vehicles, jobs.payment_history):
        job(spark, str(tmp_path), store)
    first = rows_of(store, "silver", "customers")
    for _ in range(2):
        jobs.silver_customers(spark, f"{data_dir}/sf0.001", store)
        jobs.payment_history(spark, f"{data_dir}/sf0.001", store)
        second = rows_of(store, "silver", "customers"), rows_of(store, "history", "payments")
    jobs.silver_customers(spark, f"{data_dir}/sf0.001", store)
    assert rows_of(store, "silver", "customers") == second[0] != first and len(second[0]) >= len(first)
    assert second[1] == sorted((tuple(r) for r in jobs.payment_history(spark, f"{data_dir}/sf0.001").collect()), key=repr)


def test_figures_of_four_runs(spark, data_dir, feeds):
    rows = {(r.run_no, r.layer, r.table_name): (r.row_count, r.revenue) for r in jobs.warehouse_repeated_runs(spark, f"{data_dir}/sf0.001").collect()}
    assert len(rows) == 4 * 23 and all(rows[1, *key] == rows[2, *key] for _, *key in rows)
    for name, df in feeds.items():
        assert rows[4, "bronze", name][0] == df.count() > rows[3, "bronze", name][0] > rows[1, "bronze", name][0]
    grain = wh.Warehouse(feeds).trip_grain.agg(F.count("*"), F.sum("fare_amount")).first()
    assert rows[4, "gold", "fact_trips"] == tuple(grain)
