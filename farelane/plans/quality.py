"""Constraint checks, declared tests, audits and feed profiles.

Row-level checks over one table are folded into a single aggregate so the
table is scanned once; multi-row results are unpivoted with ``stack``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.columns import unknown_sk
from farelane.operators.scd2 import VALID_FROM, VALID_TO
from farelane.plans.silver import Entity
from farelane.sources.feeds import CHANGE_TIME, arrival_day


def _stack(df: DataFrame, names: Sequence[str], value_cols: Sequence[str], label: str, value_names: Sequence[str]) -> DataFrame:
    """Unpivot one aggregated row into one row per name."""
    parts = []
    for name, cols in zip(names, value_cols):
        cols = [cols] if isinstance(cols, str) else list(cols)
        parts.append(", ".join([f"'{name}'", *cols]))
    alias = ", ".join([label, *value_names])
    return df.select(F.expr(f"stack({len(names)}, {', '.join(parts)}) AS ({alias})"))


# ---------------------------------------------------------------- fact checks

def check_key_counts(fact: DataFrame) -> DataFrame:
    """Total rows against distinct trip ids; equal when the grain holds."""
    return fact.agg(F.count(F.lit(1)).alias("total_records"),
                    F.count_distinct("trip_id").alias("unique_records"))


def check_required(fact: DataFrame) -> DataFrame:
    """Rows missing a trip id or a fare."""
    return fact.agg(F.count_if(F.col("trip_id").isNull() | F.col("fare_amount").isNull()).alias("missing_required"))


def _total(column: str):
    """The sum of a column of counts, 0 without rows."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def rows_without_parent(fact: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """(_key, _rows): keys of ``fact`` that ``parent`` lacks, NULL among them, each with its number of rows.

    Rows are counted per key first, so the join moves one row per key. The
    join is a left one, as the optimizer would move an anti join below the count.
    """
    keys = fact.groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(field).alias("_key"), F.lit(True).alias("_found"))
    return keys.join(parents, "_key", "left").where(F.col("_found").isNull()).select("_key", "_rows")


def check_orphans(fact: DataFrame, dim_vehicles: DataFrame) -> DataFrame:
    """Rows whose vehicle key has no dimension row; a NULL key is an orphan too."""
    return rows_without_parent(fact, "vehicle_sk", dim_vehicles, "vehicle_sk").agg(_total("_rows").alias("orphan_vehicles"))


def check_non_negative(fact: DataFrame) -> DataFrame:
    """Rows with a fare below zero."""
    return fact.agg(F.count_if(F.col("fare_amount") < 0).alias("negative_fares"))


def audit_duplicates(silver_trips: DataFrame) -> DataFrame:
    """Trip ids on two or more silver rows; their extra rows are the silver-to-gold gap."""
    return (silver_trips.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1))


def audit_unknown_members(fact: DataFrame) -> DataFrame:
    """Rows given the Unknown member for customers, drivers and locations."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("customer_sk") == unknown_sk()).alias("unknown_customers"),
        F.count_if(F.col("driver_sk") == unknown_sk()).alias("unknown_drivers"),
        F.count_if(F.col("location_sk") == unknown_sk()).alias("unknown_locations"),
    )


def audit_null_keys(fact: DataFrame) -> DataFrame:
    """Rows with a NULL customer, driver or vehicle key."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("customer_sk").isNull()).alias("null_customers"),
        F.count_if(F.col("driver_sk").isNull()).alias("null_drivers"),
        F.count_if(F.col("vehicle_sk").isNull()).alias("null_vehicles"),
    )


def audit_match_rate(fact: DataFrame) -> DataFrame:
    """Share of trips whose driver was found, in percent to six places."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("driver_sk").isNotNull() & (F.col("driver_sk") != unknown_sk())).alias("matched_drivers"),
    )
    pct = F.try_divide((F.col("matched_drivers") * 100).cast("decimal(20,0)"),
                       F.col("total_trips").cast("decimal(20,0)"))
    return agg.withColumn("driver_match_pct", F.round(pct, 6).cast("decimal(20,6)"))


def reconcile_layers(silver_trips: DataFrame, fact: DataFrame) -> DataFrame:
    """Row count and unrounded revenue of silver trips and of the fact, one row per layer."""
    def totals(df: DataFrame, layer: str) -> DataFrame:
        return df.agg(F.lit(layer).alias("layer"), F.count(F.lit(1)).alias("total_records"),
                      F.sum("fare_amount").cast("decimal(20,2)").alias("total_revenue"))
    return totals(silver_trips, "SILVER_LAYER").unionByName(totals(fact, "GOLD_LAYER"))


def expect_unique(fact: DataFrame, column: str = "trip_id") -> DataFrame:
    """Non-NULL values occurring on two or more rows, with their row counts."""
    return (fact.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("failures")).where(F.col("failures") > 1))


NOT_NULL_COLUMNS = ("trip_id", "customer_sk", "driver_sk", "location_sk", "payment_sk", "trip_date_sk")


def expect_not_null(fact: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """Failures (NULL rows) per tested column; one row per column always."""
    agg = fact.agg(*[F.count_if(F.col(c).isNull()).alias(f"f{i}") for i, c in enumerate(columns)])
    return _stack(agg, columns, [f"f{i}" for i in range(len(columns))], "column_name", ["failures"])


def expect_relationship(fact: DataFrame, parents: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per (fact column, parent table, parent column): non-NULL keys with no parent row."""
    out = None
    for column, parent, field in parents:
        missing = rows_without_parent(fact.where(F.col(column).isNotNull()), column, parent, field)
        one = missing.agg(F.lit(column).alias("column_name"), _total("_rows").alias("failures"))
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- feeds

def feed_profile(feed: DataFrame, name: str) -> DataFrame:
    """Per column of a raw feed: rows, NULLs and exact distinct non-NULL values.

    Each column is counted by itself, by value: its scan reads that column alone, and a value's rows are
    added up before the shuffle.
    """
    out = None
    for c in feed.columns:
        values = feed.groupBy(F.col(c).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
        one = values.agg(
            F.lit(name).alias("feed"), F.lit(c).alias("column_name"), _total("_rows").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_count"),
            F.count("_value").alias("distinct_count"))
        out = one if out is None else out.unionByName(one)
    return out


def entity_feed_audit(raw: DataFrame, entity: Entity) -> DataFrame:
    """Rows an upsert sets aside or that signal dirty change data, for one entity feed.

    Stale rows are found per id by one window over its change times, in order of
    arrival: each is compared with the newest of all earlier days. Equal times of
    a day are one row there, however often they were sent.
    """
    key, ts = F.col(entity.key), F.col(CHANGE_TIME)
    data_cols = [c for c in raw.columns if c != "source_file"]
    basic = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(key.isNull()).alias("null_key_rows"),
        F.count_if(ts.isNull()).alias("null_time_rows"),
    )
    distinct = raw.select(*data_cols).distinct()
    repeats = distinct.agg(F.count(F.lit(1)).alias("distinct_rows"))
    tied = (distinct.where(key.isNotNull() & ts.isNotNull()).groupBy(entity.key, CHANGE_TIME)
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.count_distinct(entity.key).alias("tied_keys")))
    dated = raw.where(key.isNotNull() & ts.isNotNull()).withColumn("_day", arrival_day("source_file"))
    per_time = dated.groupBy(entity.key, "_day", CHANGE_TIME).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(entity.key).orderBy(F.unix_date("_day"))
               .rangeBetween(Window.unboundedPreceding, -1))
    stale = (per_time.withColumn("_newest_before", F.max(CHANGE_TIME).over(earlier))
             .agg(F.coalesce(F.sum(F.when(F.col(CHANGE_TIME) < F.col("_newest_before"), F.col("_n"))),
                             F.lit(0)).cast("bigint").alias("stale_rows")))
    # Each part is one row; gather them by a constant group instead of a cross join.
    parts = [basic, repeats, tied, stale]
    names = ["rows", "null_key_rows", "null_time_rows", "distinct_rows", "tied_keys", "stale_rows"]
    tall = None
    for p in parts:
        row = p.select(*[F.col(n).cast("bigint").alias(n) if n in p.columns
                         else F.lit(None).cast("bigint").alias(n) for n in names])
        tall = row if tall is None else tall.unionByName(row)
    one = tall.agg(*[F.max(n).alias(n) for n in names])
    return one.select(
        F.lit(entity.name).alias("entity"), "rows", "null_key_rows", "null_time_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeat_rows"), "tied_keys", "stale_rows")


# ---------------------------------------------------------------- histories

def history_integrity(history: DataFrame, key: str, name: str) -> DataFrame:
    """Versions, ids, ids with several open versions, overlapping version pairs, empty versions.

    Overlaps are counted with a sweep per id rather than by pairing versions:
    starts add one to a running count of open intervals and ends remove one
    (ends first at equal times, as intervals are half-open); each start meets
    as many overlaps as intervals are open just before it.
    """
    vf, vt = F.col(VALID_FROM), F.col(VALID_TO)
    basic = history.agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(key).alias("ids"),
        F.count_if(vf.isNotNull() & vt.isNotNull() & (vt <= vf)).alias("empty_versions"),
    )
    multi_open = (history.where(vt.isNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).agg(F.count(F.lit(1)).alias("multi_open_ids")))
    live = history.where(vf.isNotNull() & (vt.isNull() | (vt > vf))).select(key, VALID_FROM, VALID_TO)
    starts = live.select(key, vf.alias("_t"), F.lit(1).alias("_kind"), F.lit(1).alias("_delta"))
    ends = live.where(vt.isNotNull()).select(key, vt.alias("_t"), F.lit(0).alias("_kind"), F.lit(-1).alias("_delta"))
    events = starts.unionByName(ends)
    w = Window.partitionBy(key).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum("_delta").over(w), F.lit(0))
    overlaps = (events.withColumn("_open", open_before).where(F.col("_kind") == 1)
                .agg(F.coalesce(F.sum("_open"), F.lit(0)).cast("bigint").alias("overlapping_pairs")))
    names = ["versions", "ids", "multi_open_ids", "overlapping_pairs", "empty_versions"]
    tall = None
    for p in (basic, multi_open, overlaps):
        row = p.select(*[F.col(n).cast("bigint").alias(n) if n in p.columns
                         else F.lit(None).cast("bigint").alias(n) for n in names])
        tall = row if tall is None else tall.unionByName(row)
    return tall.agg(*[F.max(n).alias(n) for n in names]).select(F.lit(name).alias("history"), *names)


def dim_key_collisions(dims: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Surrogate keys on two or more rows of a dimension, per dimension."""
    out = None
    for name, dim, sk in dims:
        one = (dim.groupBy(F.col(sk).alias("sk")).agg(F.count(F.lit(1)).alias("id_count"))
               .where(F.col("id_count") > 1).select(F.lit(name).alias("dimension"), "sk", "id_count"))
        out = one if out is None else out.unionByName(one)
    return out
