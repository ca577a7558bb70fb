"""One function per warehouse job, each taking ``(spark, feeds_dir)``.

``feeds_dir`` holds the six raw feeds as Parquet (``trip_feed.parquet``,
``customer_feed.parquet`` ...). Jobs that keep tables write them under a fresh
folder below the cluster's shared folder (``spark.checkpoint.dir``) and return
what they stored. The silver and history jobs also take a ``store`` that is
kept from run to run, and then upsert what is new into its tables. Report jobs
return a DataFrame without writing. Nothing is
collected: the caller decides when to run the returned plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.latest import latest_per_key
from farelane.operators.scd2 import snapshot
from farelane.plans import analytics as an
from farelane.plans import attribution as at
from farelane.plans import driving as dr
from farelane.plans import gold, history as hs, quality as qa, silver as sv
from farelane.plans.warehouse import (
    StoredWarehouse,
    Warehouse,
    apply_days,
    build_gold,
    load_feeds,
    refresh,
    reconcile_by_arrival_day,
    run_once,
    table_figures,
)
from farelane.session import new_run_dir, use_utc
from farelane.sources import catalog
from farelane.sources import feeds as fd
from farelane.sources.store import TableStore


# Warehouses built in this process, by (application, feeds folder), with the feed files they were built from.
_BUILT: dict[tuple[str, str], tuple[tuple, StoredWarehouse]] = {}


def _wh(spark: SparkSession, feeds_dir: str) -> StoredWarehouse:
    """The stored warehouse of a feeds folder, built on first use and again whenever a feed file has changed.

    Reports then read stored gold tables instead of re-planning every layer.
    """
    key, files = (spark.sparkContext.applicationId, feeds_dir.rstrip("/")), fd.feed_files(spark, feeds_dir)
    if key not in _BUILT or _BUILT[key][0] != files:
        feeds = load_feeds(spark, feeds_dir)
        _BUILT[key] = files, build_gold(TableStore(spark, new_run_dir(spark, "warehouse")), feeds)
    return _BUILT[key][1]


def _lazy(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """Every table as a plan over the feeds, for jobs that read only the first layers."""
    return Warehouse.from_dir(spark, feeds_dir)


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, name))


# ---------------------------------------------------------------- business questions

def kpi_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Headline figures over the trip fact: trips, revenue, mean fare, distance."""
    return an.kpi_summary(_wh(spark, feeds_dir).fact)


def top_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five rider names with the highest total spend."""
    w = _wh(spark, feeds_dir)
    return an.top_customers(w.fact, w.dims["customers"])


def peak_hour(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The hour of day with the most trips."""
    return an.peak_hour(_wh(spark, feeds_dir).fact)


def revenue_by_make(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue per vehicle make, Unknown vehicles included."""
    w = _wh(spark, feeds_dir)
    return an.revenue_by_make(w.fact, w.dims["vehicles"])


def integrity_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trips that found their driver and payment, and the driver match rate."""
    return an.integrity_summary(_wh(spark, feeds_dir).fact)


def daily_revenue_by_location(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trips and revenue per day and pickup location."""
    w = _wh(spark, feeds_dir)
    return an.daily_revenue_by_location(w.fact, w.dims["locations"])


def monthly_revenue_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly trips, revenue, mean fare and distinct riders through the calendar."""
    w = _wh(spark, feeds_dir)
    return an.monthly_revenue_trend(w.fact, w.dim_date)


def driver_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per driver: trips, revenue, distance and revenue per kilometre."""
    w = _wh(spark, feeds_dir)
    return an.driver_summary(w.fact, w.dims["drivers"])


def revenue_by_payment_channel(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trips and revenue by the current channel of each trip's payment."""
    w = _lazy(spark, feeds_dir)
    return an.revenue_by_payment_channel(w.trip_grain, w.silver("payments"))


def rider_activity_segments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Riders per month by trips taken that month (1, 2-5, 6-20, over 20)."""
    return an.rider_activity_segments(_wh(spark, feeds_dir).fact)


def approx_distinct_riders_daily(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct riders per day from a HyperLogLog sketch, exact trip counts."""
    return an.approx_distinct_riders_daily(_lazy(spark, feeds_dir).trip_grain)


def approx_fare_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Median and 95th-percentile fare per pickup location from a quantile sketch."""
    return an.approx_fare_quantiles(_lazy(spark, feeds_dir).trip_grain)


def fare_per_km_outliers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per pickup location, trips whose fare per kilometre is outside the location's 1st-99th percentile band."""
    return an.fare_per_km_outliers(_lazy(spark, feeds_dir).trip_grain)


def double_booked_trips(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trips that overlap in time with another trip of the same driver or vehicle."""
    return dr.double_booked_trips(_lazy(spark, feeds_dir).trip_grain)


def driver_shifts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each driver's work shifts: trips, busy and idle time, and revenue."""
    return dr.driver_shifts(_lazy(spark, feeds_dir).trip_grain)


def rider_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """For the riders who first rode in each month, how many rode again in each later month."""
    return dr.rider_retention(_lazy(spark, feeds_dir).trip_grain)


def fare_estimates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 2024 trips with the fares that those of 2023 let expect."""
    return dr.fare_estimates(_lazy(spark, feeds_dir).trip_grain)


def trip_anomalies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trips with implausible times, distances or fares, and their revenue."""
    return an.trip_anomalies(_lazy(spark, feeds_dir).trip_grain)


def late_trip_arrivals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per arrival day: rows received, late rows and the largest lag in days."""
    return an.late_trip_arrivals(load_feeds(spark, feeds_dir)["trips"])


# ---------------------------------------------------------------- gold tables

def fact_trips(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The trip fact, rebuilt in full with its inputs if a feed has changed."""
    return _wh(spark, feeds_dir).fact


def fact_trips_point_in_time(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write versioned dimensions, then the fact linked to the versions valid at each trip's start."""
    w = _wh(spark, feeds_dir)
    store = _store(spark, "fact_trips_point_in_time")
    written = store.overwrite_all([(gold.versioned_dimension(w.histories[name], gold.DIMENSIONS_BY_ENTITY[name]),
                                    "gold", f"{gold.DIMENSIONS_BY_ENTITY[name].name}_versions")
                                   for name in at.DIMENSION_ORDER])
    fact = gold.fact_trips_point_in_time(w.trip_grain, dict(zip(at.DIMENSION_ORDER, written)))
    return store.overwrite(fact, "gold", "fact_trips_point_in_time")


def _dimension(spark: SparkSession, feeds_dir: str, entity: str) -> DataFrame:
    """A dimension from its own feed alone; no trip is read."""
    dim = gold.DIMENSIONS_BY_ENTITY[entity]
    history = _lazy(spark, feeds_dir).history(entity)
    return _store(spark, dim.name).overwrite(gold.current_dimension(history, dim), "gold", dim.name)


def _histories(spark: SparkSession, feeds_dir: str) -> dict[str, DataFrame]:
    """The five histories, stored; no trip is read."""
    built = _lazy(spark, feeds_dir).histories
    written = _store(spark, "histories").overwrite_all([(df, "history", name) for name, df in built.items()])
    return dict(zip(built, written, strict=True))


def dim_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current-state rider dimension with hashed keys and an Unknown member."""
    return _dimension(spark, feeds_dir, "customers")


def dim_driver(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current-state driver dimension with hashed keys and an Unknown member."""
    return _dimension(spark, feeds_dir, "drivers")


def dim_locations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current-state pickup location dimension with hashed keys and an Unknown member."""
    return _dimension(spark, feeds_dir, "locations")


def dim_payments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current-state payment dimension with hashed keys and an Unknown member."""
    return _dimension(spark, feeds_dir, "payments")


def dim_vehicles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current-state vehicle dimension with hashed keys and an Unknown member."""
    return _dimension(spark, feeds_dir, "vehicles")


def dim_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The calendar dimension, 2010 to 2030 plus the Unknown day."""
    use_utc(spark)
    return gold.dim_date(spark)


def dim_key_collisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Surrogate keys that occur on more than one row of a current dimension."""
    histories = _histories(spark, feeds_dir)
    return qa.dim_key_collisions([(name, gold.current_dimension(histories[name], gold.DIMENSIONS_BY_ENTITY[name]), at.KEY_OF[name])
                                  for name in at.DIMENSION_ORDER])


# ---------------------------------------------------------------- history

def _days_applied(spark: SparkSession, feeds_dir: str, entity: str, store: TableStore | None) -> tuple[DataFrame, DataFrame]:
    """Stored (silver, history) after the feed's new files have been applied day by day."""
    return apply_days(store or _store(spark, f"{entity}_by_day"), sv.ENTITIES_BY_NAME[entity], load_feeds(spark, feeds_dir)[entity])


def customer_history(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Type 2 history of riders, snapshotted after each arrival day."""
    return _days_applied(spark, feeds_dir, "customers", store)[1]


def driver_history(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Type 2 history of drivers, snapshotted after each arrival day."""
    return _days_applied(spark, feeds_dir, "drivers", store)[1]


def location_history(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Type 2 history of pickup locations, snapshotted after each arrival day."""
    return _days_applied(spark, feeds_dir, "locations", store)[1]


def payment_history(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Type 2 history of payments, snapshotted after each arrival day."""
    return _days_applied(spark, feeds_dir, "payments", store)[1]


def vehicle_history(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Type 2 history of vehicles, snapshotted after each arrival day."""
    return _days_applied(spark, feeds_dir, "vehicles", store)[1]


def driver_rating_drift(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per driver: versions, first and latest rating, and how often the rating changed in history."""
    return hs.attribute_drift(_lazy(spark, feeds_dir).history("drivers"), "driver_id", "driver_rating")


def history_integrity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Checks of the five histories: open versions, overlaps and empty intervals."""
    histories = _histories(spark, feeds_dir)
    out = None
    for name in at.DIMENSION_ORDER:
        one = qa.history_integrity(histories[name], sv.ENTITIES_BY_NAME[name].key, name)
        out = one if out is None else out.unionByName(one)
    return out


def unknown_revenue_backdating(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue left to Unknown members with and without backdating first versions."""
    w = _wh(spark, feeds_dir)
    return at.unknown_revenue_backdating(w.trip_grain, w.versioned())


def history_vs_current_attribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trips and revenue that point-in-time attribution gives to past versions."""
    w = _wh(spark, feeds_dir)
    return at.history_vs_current_attribution(w.trip_grain, w.versioned())


def late_dimension_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trips whose rider, driver, vehicle, location or payment is missing or first seen later."""
    w = _lazy(spark, feeds_dir)
    keys = {name: sv.ENTITIES_BY_NAME[name].key for name in at.DIMENSION_ORDER}
    return at.late_dimension_rows(w.trip_grain, w.feeds, keys)


# ---------------------------------------------------------------- silver

def _silver(spark: SparkSession, feeds_dir: str, entity: str, store: TableStore | None) -> DataFrame:
    """The feed's latest row per id, upserted into the stored silver table or making a new one."""
    raw, e, store = load_feeds(spark, feeds_dir)[entity], sv.ENTITIES_BY_NAME[entity], store or _store(spark, f"silver_{entity}")
    existing = store.read("silver", entity) if store.exists("silver", entity) else None
    store.overwrite_all([(sv.null_key_rows(raw, e), "quarantine", entity),
                         (sv.create_or_upsert(sv.silver_entity(raw, e), existing, e), "silver", entity)])
    return store.read("silver", entity)


def silver_customers(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Cleaned riders, latest row per id, created or upserted in the silver table."""
    return _silver(spark, feeds_dir, "customers", store)


def silver_drivers(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Cleaned drivers, latest row per id, created or upserted in the silver table."""
    return _silver(spark, feeds_dir, "drivers", store)


def silver_locations(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Pickup locations as fed, latest row per id."""
    return _silver(spark, feeds_dir, "locations", store)


def silver_payments(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Payments with their channel label, latest status per id."""
    return _silver(spark, feeds_dir, "payments", store)


def silver_vehicles(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Vehicles with upper-cased makes, latest row per id."""
    return _silver(spark, feeds_dir, "vehicles", store)


def silver_trips(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed trips without NULL trip ids, the silver trips table rewritten in full."""
    w = _lazy(spark, feeds_dir)
    return _store(spark, "silver_trips").overwrite(w.silver_trips, "silver", "trips")


def trip_grain(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One row per trip id: its latest-starting silver row."""
    return _lazy(spark, feeds_dir).trip_grain


def trip_quarantine(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trip rows failing the warehouse's checks, with the first failed reason.

    Valid rows are written on to silver; quarantined rows to their own table.
    """
    raw = load_feeds(spark, feeds_dir)["trips"]
    valid, held = sv.split_quarantine(raw)
    store = _store(spark, "trip_quarantine")
    store.overwrite(sv.silver_trips(valid), "silver", "trips_checked")
    return store.overwrite(held, "quarantine", "trips")


def customer_contact_clean(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The rider cleaning rules applied to every raw rider row."""
    return sv.customer_contact_clean(load_feeds(spark, feeds_dir)["customers"])


def dedup_composite_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Newest line item per (order, line number), the latest-row rule on a two-column key."""
    use_utc(spark)
    items = spark.read.parquet(f"{feeds_dir.rstrip('/')}/lineitem.parquet")
    order = ["l_shipdate", "l_partkey", "l_suppkey"] + [
        c for c in items.columns if c not in ("l_orderkey", "l_linenumber", "l_shipdate", "l_partkey", "l_suppkey")]
    return latest_per_key(items, ["l_orderkey", "l_linenumber"], order)


# ---------------------------------------------------------------- day-by-day upserts

def silver_customers_incremental(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Riders upserted into silver one arrival day at a time, with the change-time guard."""
    return _days_applied(spark, feeds_dir, "customers", store)[0]


def payment_incremental_upsert(spark: SparkSession, feeds_dir: str, store: TableStore | None = None) -> DataFrame:
    """Payment statuses upserted one arrival day at a time; a stale status never wins."""
    return _days_applied(spark, feeds_dir, "payments", store)[0]


def payment_status_transitions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per arrival day, payments whose stored status moved from one value to another in silver."""
    w = _lazy(spark, feeds_dir)
    return hs.status_transitions(w.feeds["payments"], sv.PAYMENTS, "payment_status")


def rejected_stale_updates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per entity feed: rows set aside, superseded within a day, rejected as stale, and applied."""
    w = _lazy(spark, feeds_dir)
    out = None
    for e in (sv.CUSTOMERS, sv.DRIVERS, sv.VEHICLES, sv.LOCATIONS, sv.PAYMENTS):
        one = hs.upsert_outcomes(w.feeds[e.name], e)
        out = one if out is None else out.unionByName(one)
    return out


def entity_feed_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per entity feed: rows set aside and signs of dirty change data.

    Rows without an id are written to a quarantine table per feed.
    """
    w = _lazy(spark, feeds_dir)
    store = _store(spark, "entity_feed_audit")
    entities = (sv.CUSTOMERS, sv.DRIVERS, sv.VEHICLES, sv.LOCATIONS, sv.PAYMENTS)
    store.overwrite_all([(sv.null_key_rows(w.feeds[e.name], e), "quarantine", e.name) for e in entities])
    out = None
    for e in entities:
        one = qa.entity_feed_audit(w.feeds[e.name], e)
        out = one if out is None else out.unionByName(one)
    return out


def feed_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every raw feed column."""
    feeds = load_feeds(spark, feeds_dir)
    out = None
    for f in fd.ALL_FEEDS:
        one = qa.feed_profile(feeds[f.entity], f.table)
        out = one if out is None else out.unionByName(one)
    return out


def warehouse_incremental_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver and gold rows and revenue after each arrival day of the trip feed."""
    return reconcile_by_arrival_day(load_feeds(spark, feeds_dir)["trips"])


def warehouse_repeated_runs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows and revenue of every table after each of four runs of one kept warehouse.

    The first run takes the files up to ``SECOND_LOAD_AFTER`` but for those that
    come late, the second finds nothing new, the third the late ones, and the
    fourth all others.
    """
    feeds, store = load_feeds(spark, feeds_dir), _store(spark, "repeated_runs")
    first = fd.arrival_day("source_file") <= F.lit(SECOND_LOAD_AFTER).cast("date")
    late = F.col("source_file").endswith("_1.csv")
    figures = []
    for run_no, landed in enumerate((first & ~late, first & ~late, first, F.lit(True)), 1):
        run_once(store, {name: rows.where(landed) for name, rows in feeds.items()})
        figures += [(run_no, *row) for row in table_figures(store).collect()]
    return spark.createDataFrame(figures, "run_no int, layer string, table_name string, row_count bigint, revenue decimal(20,2)")


def warehouse_catalog(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Refresh a warehouse whose tables have names in SQL, and count the rows behind each name."""
    store, feeds = TableStore(spark, new_run_dir(spark, "catalog"), catalog.publish), load_feeds(spark, feeds_dir)
    with store.run():
        bronze = store.overwrite_all([(rows, "bronze", name) for name, rows in feeds.items()])
        refresh(store, dict(zip(feeds, bronze, strict=True)))
    return catalog.published_tables(spark)


# ---------------------------------------------------------------- table operators over two loads

SECOND_LOAD_AFTER = "2023-12-31"


def _two_loads(spark: SparkSession, feeds_dir: str, entity: str) -> tuple[DataFrame, DataFrame]:
    """An entity feed split by arrival day into a first and a second load (every row in one of them)."""
    raw = load_feeds(spark, feeds_dir)[entity]
    day = fd.arrival_day("source_file")
    cut = F.lit(SECOND_LOAD_AFTER).cast("date")
    return raw.where(day <= cut), raw.where(day > cut)


def cdc_upsert_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver riders from a first load, then the second load upserted with the change-time guard.

    Each load is reduced to its latest row per id; the stored table is
    replaced only after the merged snapshot is written.
    """
    first, second = _two_loads(spark, feeds_dir, "customers")
    store = _store(spark, "cdc_upsert_customers")
    e = sv.CUSTOMERS
    store.overwrite(sv.create_or_upsert(sv.silver_entity(first, e), None, e), "silver", e.name)
    merged = sv.create_or_upsert(sv.silver_entity(second, e), store.read("silver", e.name), e)
    return store.overwrite(merged, "silver", e.name)


def scd2_snapshot_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rider history from two snapshot runs: silver after the first load, then after the second."""
    first, second = _two_loads(spark, feeds_dir, "customers")
    store = _store(spark, "scd2_snapshot_customers")
    e = sv.CUSTOMERS
    silver_1 = store.overwrite(sv.silver_entity(first, e).drop(sv.PROCESSED), "silver", e.name)
    history_1 = store.overwrite(snapshot(None, silver_1, e.key, fd.CHANGE_TIME), "history", e.name)
    silver_2 = store.overwrite(sv.cdc_upsert_rows(silver_1, sv.silver_entity(second, e).drop(sv.PROCESSED), e),
                               "silver", e.name)
    return store.overwrite(snapshot(history_1, silver_2, e.key, fd.CHANGE_TIME), "history", e.name)


# ---------------------------------------------------------------- checks and audits

def check_key_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact rows against distinct trip ids."""
    return qa.check_key_counts(_wh(spark, feeds_dir).fact)


def check_required(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact rows missing a trip id or a fare."""
    return qa.check_required(_wh(spark, feeds_dir).fact)


def check_orphans(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact rows whose vehicle key has no dimension row."""
    w = _wh(spark, feeds_dir)
    return qa.check_orphans(w.fact, w.dims["vehicles"])


def check_non_negative(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact rows with a negative fare."""
    return qa.check_non_negative(_wh(spark, feeds_dir).fact)


def audit_duplicates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trip ids repeated in silver trips."""
    return qa.audit_duplicates(_lazy(spark, feeds_dir).silver_trips)


def audit_unknown_members(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trips given the Unknown rider, driver or location."""
    return qa.audit_unknown_members(_wh(spark, feeds_dir).fact)


def audit_null_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact rows with a NULL rider, driver or vehicle key."""
    return qa.audit_null_keys(_wh(spark, feeds_dir).fact)


def audit_match_rate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Share of trips whose driver was found."""
    return qa.audit_match_rate(_wh(spark, feeds_dir).fact)


def reconcile_layers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Row counts and revenue of silver trips against the fact."""
    w = _wh(spark, feeds_dir)
    return qa.reconcile_layers(w.silver_trips, w.fact)


def expect_unique(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Declared test: trip ids of the fact are unique."""
    return qa.expect_unique(_wh(spark, feeds_dir).fact)


def expect_not_null(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Declared tests: trip id and five fact keys are never NULL."""
    return qa.expect_not_null(_wh(spark, feeds_dir).fact)


def expect_relationship(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Declared tests: every non-NULL fact key has a parent row."""
    w = _wh(spark, feeds_dir)
    return qa.expect_relationship(w.fact, w.relationship_parents())


# Every job of this module, each a function of (spark, feeds_dir).
JOBS = (
    "double_booked_trips",
    "driver_shifts",
    "rider_retention",
    "fare_estimates",
    "fare_per_km_outliers",
    "rider_activity_segments",
    "driver_rating_drift",
    "kpi_summary",
    "top_customers",
    "peak_hour",
    "revenue_by_make",
    "integrity_summary",
    "daily_revenue_by_location",
    "monthly_revenue_trend",
    "driver_summary",
    "revenue_by_payment_channel",
    "approx_distinct_riders_daily",
    "approx_fare_quantiles",
    "trip_anomalies",
    "late_trip_arrivals",
    "fact_trips",
    "fact_trips_point_in_time",
    "dim_customers",
    "dim_driver",
    "dim_locations",
    "dim_payments",
    "dim_vehicles",
    "dim_date",
    "dim_key_collisions",
    "customer_history",
    "driver_history",
    "location_history",
    "payment_history",
    "vehicle_history",
    "history_integrity",
    "unknown_revenue_backdating",
    "history_vs_current_attribution",
    "late_dimension_rows",
    "silver_customers",
    "silver_drivers",
    "silver_locations",
    "silver_payments",
    "silver_vehicles",
    "silver_trips",
    "trip_grain",
    "trip_quarantine",
    "customer_contact_clean",
    "dedup_composite_key",
    "silver_customers_incremental",
    "payment_incremental_upsert",
    "payment_status_transitions",
    "rejected_stale_updates",
    "entity_feed_audit",
    "feed_profile",
    "warehouse_incremental_reconciliation",
    "warehouse_repeated_runs",
    "warehouse_catalog",
    "cdc_upsert_customers",
    "scd2_snapshot_customers",
    "check_key_counts",
    "check_required",
    "check_orphans",
    "check_non_negative",
    "audit_duplicates",
    "audit_unknown_members",
    "audit_null_keys",
    "audit_match_rate",
    "reconcile_layers",
    "expect_unique",
    "expect_not_null",
    "expect_relationship",
)
