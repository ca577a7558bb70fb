"""The warehouse end to end: feeds to silver, history, dimensions, fact and audits.

``Warehouse`` declares every table as a lazy DataFrame over the raw feeds, so
one job plans only what it reads. ``refresh`` writes every layer to a
``TableStore`` in order, each layer read back from storage before the next
starts, which also cuts the plan lineage between layers. ``run_once`` and
``refresh_arrived`` keep such a warehouse up to date as files arrive, each file
once; the first takes a run's files together, the second day by day.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.operators import replay as rp
from farelane.operators.scd2 import HISTORY_COLUMNS, VALID_TO, snapshot, with_version_id
from farelane.operators.upsert import cdc_upsert
from farelane.plans import analytics as an
from farelane.plans import gold, history as hs, quality as qa, silver as sv
from farelane.session import use_utc
from farelane.sources import feeds as fd
from farelane.sources.store import TableStore


def load_feeds(spark: SparkSession, feeds_dir: str) -> dict[str, DataFrame]:
    """The six raw feeds stored as Parquet under ``feeds_dir``, by entity name."""
    use_utc(spark)
    return {f.entity: fd.read_feed(spark, feeds_dir, f) for f in fd.ALL_FEEDS}


class Warehouse:
    """Every warehouse table as a lazy plan over the raw feeds."""

    def __init__(self, feeds: dict[str, DataFrame], processed_at: Column | None = None):
        self.feeds = feeds
        self.processed_at = processed_at
        self.spark = feeds["trips"].sparkSession

    @classmethod
    def from_dir(cls, spark: SparkSession, feeds_dir: str) -> Warehouse:
        return cls(load_feeds(spark, feeds_dir))

    # silver
    def silver(self, entity: str) -> DataFrame:
        """Batch silver: the latest row per id over the whole feed."""
        e = sv.ENTITIES_BY_NAME[entity]
        return sv.silver_entity(self.feeds[entity], e, self.processed_at)

    def incremental_silver(self, entity: str) -> DataFrame:
        """Silver after applying every arrival day in order to an empty table."""
        return hs.incremental_silver(self.feeds[entity], sv.ENTITIES_BY_NAME[entity], None, self.processed_at)

    @cached_property
    def silver_trips(self) -> DataFrame:
        return sv.silver_trips(self.feeds["trips"])

    @cached_property
    def trip_grain(self) -> DataFrame:
        return sv.trip_grain(self.silver_trips)

    # history and dimensions
    def history(self, entity: str) -> DataFrame:
        return hs.history(self.feeds[entity], sv.ENTITIES_BY_NAME[entity])

    @cached_property
    def histories(self) -> dict[str, DataFrame]:
        return {e.name: self.history(e.name) for e in sv.ENTITIES}

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        return {name: gold.current_dimension(h, gold.DIMENSIONS_BY_ENTITY[name]) for name, h in self.histories.items()}

    def versioned(self, backdate_first: bool = True) -> dict[str, DataFrame]:
        return {name: gold.versioned_dimension(h, gold.DIMENSIONS_BY_ENTITY[name], backdate_first)
                for name, h in self.histories.items()}

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_trips(self.trip_grain, self.dims)

    @cached_property
    def fact_point_in_time(self) -> DataFrame:
        return gold.fact_trips_point_in_time(self.trip_grain, self.versioned())

    def relationship_parents(self) -> list[tuple[str, DataFrame, str]]:
        d = self.dims
        return [("customer_sk", d["customers"], "customer_sk"), ("driver_sk", d["drivers"], "driver_sk"),
                ("location_sk", d["locations"], "location_sk"), ("payment_sk", d["payments"], "payment_sk"),
                ("trip_date_sk", self.dim_date, "date_sk")]


class StoredWarehouse(Warehouse):
    """A warehouse whose modelled tables are read from a ``TableStore``.

    Reports over stored tables plan in milliseconds and read only the columns
    they use; the layers below them are not recomputed per report.
    """

    def __init__(self, store: TableStore, feeds: dict[str, DataFrame]):
        super().__init__(feeds)
        self.store = store

    @cached_property
    def silver_trips(self) -> DataFrame:
        return self.store.read("silver", "trips")

    @cached_property
    def trip_grain(self) -> DataFrame:
        if self.store.exists("gold", "trip_grain"):
            return self.store.read("gold", "trip_grain")
        return sv.trip_grain(self.silver_trips)

    @cached_property
    def histories(self) -> dict[str, DataFrame]:
        return {e.name: self.store.read("history", e.name) for e in sv.ENTITIES}

    def history(self, entity: str) -> DataFrame:
        return self.histories[entity]

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        return {e.name: self.store.read("gold", gold.DIMENSIONS_BY_ENTITY[e.name].name) for e in sv.ENTITIES}

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.store.read("gold", "dim_date")

    @cached_property
    def fact(self) -> DataFrame:
        return self.store.read("gold", "fact_trips")

    def versioned(self, backdate_first: bool = True) -> dict[str, DataFrame]:
        """Versioned dimensions, written on first use and read back afterwards."""
        suffix = "versions" if backdate_first else "versions_unbackdated"
        names = {e.name: f"{gold.DIMENSIONS_BY_ENTITY[e.name].name}_{suffix}" for e in sv.ENTITIES}
        missing = [(gold.versioned_dimension(self.histories[e], gold.DIMENSIONS_BY_ENTITY[e], backdate_first),
                    "gold", n) for e, n in names.items() if not self.store.exists("gold", n)]
        self.store.overwrite_all(missing)
        return {e: self.store.read("gold", n) for e, n in names.items()}


def build_gold(store: TableStore, feeds: dict[str, DataFrame]) -> StoredWarehouse:
    """Write silver trips, the trip grain, histories, dimensions, calendar and fact, layer by layer.

    Tables of one layer do not depend on each other and are written as
    concurrent jobs; each layer is stored before the next one is planned. The
    trip grain and calendar need no history, so they go with the first layer.
    """
    lazy = Warehouse(feeds)
    store.overwrite_all([(lazy.silver_trips, "silver", "trips"), (lazy.trip_grain, "gold", "trip_grain"),
                         (gold.dim_date(store.spark), "gold", "dim_date")]
                        + [(lazy.history(e.name), "history", e.name) for e in sv.ENTITIES])
    stored = StoredWarehouse(store, feeds)
    layer = []
    for e in sv.ENTITIES:
        dim = gold.DIMENSIONS_BY_ENTITY[e.name]
        layer.append((gold.current_dimension(stored.histories[e.name], dim), "gold", dim.name))
    store.overwrite_all(layer)
    stored = StoredWarehouse(store, feeds)
    store.overwrite(gold.fact_trips(stored.trip_grain, stored.dims), "gold", "fact_trips")
    return StoredWarehouse(store, feeds)


def refresh(store: TableStore, bronze: dict[str, DataFrame]) -> StoredWarehouse:
    """Build every layer from bronze tables and run the checks; returns the stored warehouse.

    Layers are written in order (silver, history, dimensions and calendar,
    fact, checks); later layers read the stored tables, and the tables within a
    layer are written as concurrent jobs. All tables change together at the
    end. They note the files they hold, so that daily runs can go on from here.
    """
    spark = store.spark
    use_utc(spark)
    lazy = Warehouse(bronze)
    silver_layer = [(lazy.silver_trips, "silver", "trips")]
    silver_layer += [(_file_names(bronze[f.entity]), FILES, f.entity) for f in fd.ALL_FEEDS]
    for e in sv.ENTITIES:
        existing = store.read("silver", e.name) if store.exists("silver", e.name) else None
        silver_layer.append((sv.create_or_upsert(lazy.silver(e.name), existing, e), "silver", e.name))
        silver_layer.append((sv.null_key_rows(bronze[e.name], e), "quarantine", e.name))
    with store.run():
        store.overwrite_all(silver_layer)
        store.overwrite_all([(lazy.history(e.name), "history", e.name) for e in sv.ENTITIES]
                            + [(sv.trip_grain(store.read("silver", "trips")), "gold", "trip_grain")])
        _rebuild_gold(store, list(sv.ENTITIES))
        stored = StoredWarehouse(store, bronze)
        run_checks(store, stored)
    return stored


def run_checks(store: TableStore, w: Warehouse) -> None:
    """Write the constraint checks, declared tests, audits and layer reconciliation of the gold tables."""
    fact = w.fact
    checks = {
        "check_key_counts": qa.check_key_counts(fact),
        "check_required": qa.check_required(fact),
        "check_orphans": qa.check_orphans(fact, w.dims["vehicles"]),
        "check_non_negative": qa.check_non_negative(fact),
        "audit_duplicates": qa.audit_duplicates(w.silver_trips),
        "audit_unknown_members": qa.audit_unknown_members(fact),
        "audit_null_keys": qa.audit_null_keys(fact),
        "audit_match_rate": qa.audit_match_rate(fact),
        "expect_unique": qa.expect_unique(fact),
        "expect_not_null": qa.expect_not_null(fact),
        "expect_relationship": qa.expect_relationship(fact, w.relationship_parents()),
        "kpi_summary": an.kpi_summary(fact),
        "reconcile_layers": qa.reconcile_layers(w.silver_trips, fact),
    }
    store.overwrite_all([(df, "quality", name) for name, df in checks.items()])


# ---------------------------------------------------------------- kept warehouse

FILES = "files"  # layer with the files that each entity's tables have taken in


def new_rows(store: TableStore, entity: str, rows: DataFrame) -> DataFrame:
    """The rows of files that the stored tables have not taken in; every row names its file."""
    if not store.exists(FILES, entity):
        return rows
    return rows.join(store.read(FILES, entity), "source_file", "left_anti").select(*rows.columns)


def _file_names(rows: DataFrame) -> DataFrame:
    return rows.select("source_file").distinct()


def apply_days(store: TableStore, entity: sv.Entity, raw: DataFrame,
               processed_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply newly landed files of one entity feed to stored silver and history, in order of their days.

    A file that was applied before is skipped, so a rerun changes nothing; a
    late file for a day already applied counts as it arrives. Silver, history,
    the rows set aside and the applied files change together. Returns the
    stored (silver, history).
    """
    name = entity.name
    prior = store.exists("silver", name)
    if prior and not store.exists(FILES, name):
        raise LookupError(f"silver {name} does not say which files it holds: rebuild it with refresh")
    raw = new_rows(store, name, raw)
    if prior and raw.isEmpty():
        return store.read("silver", name), store.read("history", name)
    stored = store.read("silver", name) if prior else None
    r = hs.replayed(raw, entity, stored).persist()
    silver_rows = hs.current_rows(r, entity, stored, processed_at)
    versions = rp.version_rows(r, entity.key, fd.CHANGE_TIME, hs.DAY)
    data_cols = [c for c in r.columns if c not in (hs.DAY, *rp.bookkeeping())]
    opened = with_version_id(versions.where(~F.col(rp.STORED)), entity.key).select(*data_cols, *HISTORY_COLUMNS)
    if not prior:
        new_history = opened
    else:
        closes = versions.where(F.col(rp.STORED)).select(
            F.col(entity.key).alias("_ckey"), F.col(VALID_TO).alias("_close"))
        is_open = F.col(VALID_TO).isNull()
        closed = store.read("history", name).join(closes, is_open & (F.col(entity.key) == F.col("_ckey")), "left")
        closed = closed.withColumn(VALID_TO, F.coalesce(F.col(VALID_TO), F.col("_close"))).drop("_ckey", "_close")
        new_history = closed.select(*data_cols, *HISTORY_COLUMNS).unionByName(opened)
    with store.run():
        store.append(_file_names(raw), FILES, name)
        store.append(sv.null_key_rows(raw, entity), "quarantine", name)
        store.overwrite_all([(new_history, "history", name), (silver_rows, "silver", name)])
    r.unpersist()
    return store.read("silver", name), store.read("history", name)


def merge_files(store: TableStore, entity: sv.Entity, raw: DataFrame) -> None:
    """Merge newly landed files of one entity feed into stored silver at once, then compare history with silver.

    Silver ends as if the latest row per id over all files so far had been
    upserted: at equal change times the later file wins, in whatever order
    files arrive. Only the new rows are read for it.
    """
    name = entity.name
    existing = store.read("silver", name) if store.exists("silver", name) else None
    batch = sv.silver_entity(raw, entity)
    merged = batch if existing is None else cdc_upsert(existing, batch, [entity.key], fd.CHANGE_TIME, tie="source_file")
    silver = store.overwrite(merged, "silver", name)
    store.append(sv.null_key_rows(raw, entity), "quarantine", name)
    history = store.read("history", name) if store.exists("history", name) else None
    store.overwrite(snapshot(history, silver.drop(sv.PROCESSED), entity.key, fd.CHANGE_TIME), "history", name)


def _add_trips(store: TableStore, raw: DataFrame) -> None:
    """Add the trips of new files to silver, and to the trip grain where they are the latest of their id."""
    trips = sv.silver_trips(raw)
    grain = trips if not store.exists("gold", "trip_grain") else store.read("gold", "trip_grain").unionByName(trips)
    store.append(trips, "silver", "trips")
    store.overwrite(sv.trip_grain(grain), "gold", "trip_grain")


def _rebuild_gold(store: TableStore, entities: list[sv.Entity]) -> None:
    """Rebuild the dimensions of ``entities`` from stored history, then the fact."""
    layer = [] if store.exists("gold", "dim_date") else [(gold.dim_date(store.spark), "gold", "dim_date")]
    for e in entities:
        dim = gold.DIMENSIONS_BY_ENTITY[e.name]
        layer.append((gold.current_dimension(store.read("history", e.name), dim), "gold", dim.name))
    store.overwrite_all(layer)
    dims = {e.name: store.read("gold", gold.DIMENSIONS_BY_ENTITY[e.name].name) for e in sv.ENTITIES}
    store.overwrite(gold.fact_trips(store.read("gold", "trip_grain"), dims), "gold", "fact_trips")


def run_once(store: TableStore, arrived: dict[str, DataFrame]) -> bool:
    """One run of a kept warehouse over the feeds as they stand; returns whether any file was new.

    ``arrived`` may hold files of earlier runs: each file is taken in once, late
    ones included. New rows are appended to bronze and merged into silver and
    history (``merge_files``), then gold follows. All tables change together at
    the end, so a run that was stopped is simply started again.
    """
    use_utc(store.spark)
    with store.run(), ThreadPoolExecutor(max_workers=len(fd.ALL_FEEDS)) as pool:
        taken = list(pool.map(lambda feed: _take_in(store, feed.entity, arrived[feed.entity]), fd.ALL_FEEDS))
        changed = [feed.entity for feed, new in zip(fd.ALL_FEEDS, taken, strict=True) if new]
        if changed:
            _rebuild_gold(store, [e for e in sv.ENTITIES if e.name in changed])
    return bool(changed)


def _take_in(store: TableStore, name: str, rows: DataFrame) -> bool:
    """Take the feed's new files into bronze, silver and what follows from silver; returns whether there were any."""
    rows = new_rows(store, name, rows)
    if store.exists("bronze", name) and rows.isEmpty():
        return False
    store.append(rows, "bronze", name)
    rows = store.spark.read.parquet(store.folders("bronze", name)[-1])  # what this run has added
    store.append(_file_names(rows), FILES, name)
    if name in sv.ENTITIES_BY_NAME:
        merge_files(store, sv.ENTITIES_BY_NAME[name], rows)
    else:
        _add_trips(store, rows)
    return True


def table_figures(store: TableStore) -> DataFrame:
    """Rows of every warehouse table and the revenue of those that hold fares, one row per layer and table."""
    names = [(layer, f.entity) for layer in ("bronze", "silver") for f in fd.ALL_FEEDS]
    names += [("history", e.name) for e in sv.ENTITIES]
    names += [("gold", d.name) for d in gold.DIMENSIONS] + [("gold", "fact_trips")]
    out = None
    for layer, name in names:
        fares = F.sum("fare_amount") if (layer, name) in (("silver", "trips"), ("gold", "fact_trips")) else F.lit(None)
        one = store.read(layer, name).agg(F.count(F.lit(1)).alias("row_count"), fares.cast("decimal(20,2)").alias("revenue"))
        one = one.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", "revenue")
        out = one if out is None else out.unionByName(one)
    return out


def refresh_arrived(store: TableStore, arrived: dict[str, DataFrame]) -> DataFrame:
    """Apply newly arrived rows of every feed to a stored warehouse, day by day, and rebuild gold.

    Entity feeds go through ``apply_days`` (silver and history, each file
    once); trip rows of files not yet loaded are added to silver trips and the
    trip grain; dimensions and fact are then rebuilt from the stored tables and
    the checks rerun. All tables change together. Returns the layer
    reconciliation after this refresh. Call it once per arrival day (or per run
    of days) in day order.
    """
    use_utc(store.spark)
    with store.run():
        for e in sv.ENTITIES:
            apply_days(store, e, arrived[e.name])
        trips = new_rows(store, "trips", arrived["trips"])
        _add_trips(store, trips)
        store.append(_file_names(trips), FILES, "trips")
        _rebuild_gold(store, list(sv.ENTITIES))
        run_checks(store, StoredWarehouse(store, arrived))
    return store.read("quality", "reconcile_layers")


def reconcile_by_arrival_day(raw_trips: DataFrame) -> DataFrame:
    """Silver and gold row counts and revenue after each arrival day, as a day-by-day refresh reports them.

    Silver after day D holds every trip row arrived by D; gold holds one row
    per trip id, the trip grain over those rows. Per trip id and arrival day
    the best row so far is a running maximum over at most one row per day; a
    day's change to gold revenue is the change in that trip's chosen fare, and
    a running sum over days turns changes into totals.
    """
    silver = sv.silver_trips(raw_trips).withColumn(hs.DAY, fd.arrival_day("source_file"))
    zero = F.lit(0).cast("decimal(20,2)")
    per_day_silver = silver.groupBy(hs.DAY).agg(
        F.count(F.lit(1)).alias("_rows"), F.coalesce(F.sum("fare_amount"), zero).alias("_rev"))
    best_of_day = silver.groupBy("trip_id", hs.DAY).agg(
        F.max(F.struct(*sv.TRIP_GRAIN_ORDER)).alias("_best"))
    by_trip = Window.partitionBy("trip_id").orderBy(hs.DAY)
    best_so_far = F.max("_best").over(by_trip.rowsBetween(Window.unboundedPreceding, 0))
    fare_now = F.coalesce(F.col("_best_so_far.fare_amount"), zero)
    changes = (best_of_day.withColumn("_best_so_far", best_so_far)
               .withColumn("_fare", fare_now)
               .withColumn("_delta", F.col("_fare") - F.coalesce(F.lag("_fare").over(by_trip), zero))
               .withColumn("_new", F.row_number().over(by_trip) == 1))
    per_day_gold = changes.groupBy(hs.DAY).agg(
        F.count_if(F.col("_new")).alias("_grows"), F.sum("_delta").alias("_grev"))
    all_days = (raw_trips.select(fd.arrival_day("source_file").alias(hs.DAY)).distinct())
    per_day = (all_days.join(per_day_silver, hs.DAY, "left").join(per_day_gold, hs.DAY, "left"))
    # One row per arrival day: a running total over the days is a single small window.
    upto = Window.orderBy(hs.DAY).rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        F.col(hs.DAY).alias("arrival_date"),
        F.coalesce(F.sum("_rows").over(upto), F.lit(0)).cast("bigint").alias("silver_rows"),
        F.round(F.coalesce(F.sum("_rev").over(upto), zero), 2).cast("decimal(20,2)").alias("silver_revenue"),
        F.coalesce(F.sum("_grows").over(upto), F.lit(0)).cast("bigint").alias("gold_rows"),
        F.round(F.coalesce(F.sum("_grev").over(upto), zero), 2).cast("decimal(20,2)").alias("gold_revenue"),
    )


def refresh_from_landing(spark: SparkSession, landing_root: str, store: TableStore) -> DataFrame:
    """The whole warehouse from landed CSV files: bronze ingest (all six feeds
    awaited), then ``refresh``; returns the stored layer reconciliation."""
    from farelane.streaming.ingest import bronze_table, ingest_feeds

    ingest_feeds(spark, landing_root, store)
    bronze = {f.entity: bronze_table(store, f.entity) for f in fd.ALL_FEEDS}
    with store.run():
        for f in fd.ALL_FEEDS:
            store.adopt(store.data_folder("bronze", f.entity), "bronze", f.entity)
        refresh(store, bronze)
    return store.read("quality", "reconcile_layers")
