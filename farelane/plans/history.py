"""Day-by-day silver upserts and Type 2 histories of the entity feeds.

Files of one arrival day land together and days land in date order. The
warehouse applies each day to silver (latest row per id for the day, then the
change-time guarded upsert) and snapshots silver into history after each day.
``farelane.operators.replay`` computes the outcome of any run of days in one
pass, so a backfill of many days and a daily run share one code path: a daily
run is a replay whose stored table is the previous silver table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators import replay as rp
from farelane.operators.scd2 import HISTORY_COLUMNS, with_version_id
from farelane.plans.silver import PROCESSED, Entity
from farelane.sources.feeds import CHANGE_TIME, arrival_day

DAY = rp.DAY


def with_arrival_day(raw: DataFrame) -> DataFrame:
    return raw.withColumn(DAY, arrival_day("source_file"))


DAY_ROW_COUNT = "_day_rows"


def day_rows(raw: DataFrame, entity: Entity, with_count: bool = False) -> DataFrame:
    """Cleaned rows, one per (id, arrival day) by the latest-row rule; NULL ids dropped."""
    reduced = rp.reduce_days(with_arrival_day(raw), entity.key, entity.order, DAY,
                             DAY_ROW_COUNT if with_count else None)
    return entity.clean(reduced)


def replayed(raw: DataFrame, entity: Entity, stored: DataFrame | None = None,
             with_count: bool = False) -> DataFrame:
    """The replay of the feed's days over ``stored`` (silver rows, processing time dropped)."""
    rows = day_rows(raw, entity, with_count)
    if stored is not None:
        stored = stored.drop(PROCESSED)
    return rp.replay(rows, entity.key, CHANGE_TIME, DAY, stored)


def incremental_silver(raw: DataFrame, entity: Entity, stored: DataFrame | None = None,
                       processed_at: Column | None = None) -> DataFrame:
    """Silver after applying every arrival day of ``raw`` in order to ``stored``.

    Rows already stored keep their processing time; rows written by these days
    get ``processed_at`` (default: the run's start time).
    """
    return current_rows(replayed(raw, entity, stored), entity, stored, processed_at)


def current_rows(replay: DataFrame, entity: Entity, stored: DataFrame | None = None,
                 processed_at: Column | None = None) -> DataFrame:
    """The silver rows that a replay over ``stored`` ends with, each with its processing time."""
    final = replay.where(F.col(rp.CURRENT))
    new_stamp = processed_at if processed_at is not None else F.current_timestamp()
    if stored is not None and PROCESSED in stored.columns:
        prior = stored.select(F.col(entity.key).alias("_pkey"), F.col(PROCESSED).alias("_pstamp"))
        final = final.join(prior, F.col(entity.key) == F.col("_pkey"), "left")
        final = final.withColumn(PROCESSED, F.when(F.col(rp.STORED), F.col("_pstamp")).otherwise(new_stamp))
        final = final.drop("_pkey", "_pstamp")
    else:
        final = final.withColumn(PROCESSED, new_stamp)
    return final.drop(DAY, *rp.bookkeeping())


def history(raw: DataFrame, entity: Entity) -> DataFrame:
    """Type 2 history of silver, snapshotted after each arrival day, from an empty start."""
    r = replayed(raw, entity)
    versions = rp.version_rows(r, entity.key, CHANGE_TIME, DAY)
    data_cols = [c for c in r.columns if c not in (DAY, *rp.bookkeeping())]
    return with_version_id(versions, entity.key).select(*data_cols, *HISTORY_COLUMNS)


def upsert_outcomes(raw: DataFrame, entity: Entity) -> DataFrame:
    """Per entity: rows set aside (NULL id), superseded within a day, rejected and applied.

    The four counts add up to the feed's rows. One aggregate over the set-aside
    rows and the replayed day rows, which carry how many feed rows each stands for.
    """
    r = replayed(raw, entity, with_count=True)
    aside = raw.where(F.col(entity.key).isNull()).select(
        F.lit(1).cast("bigint").alias(DAY_ROW_COUNT), F.lit(None).cast("boolean").alias(rp.APPLIED),
        F.lit(True).alias("_aside"))
    days = r.select(DAY_ROW_COUNT, rp.APPLIED, F.lit(False).alias("_aside"))
    both = aside.unionByName(days)
    kept = ~F.col("_aside")
    return both.agg(
        F.count_if(F.col("_aside")).alias("null_key_rows"),
        F.coalesce(F.sum(F.when(kept, F.col(DAY_ROW_COUNT) - 1)), F.lit(0)).cast("bigint").alias("superseded_rows"),
        F.count_if(kept & ~F.col(rp.APPLIED)).alias("rejected_rows"),
        F.count_if(kept & F.col(rp.APPLIED)).alias("applied_rows"),
    ).select(F.lit(entity.name).alias("entity"), "*")


def status_transitions(raw: DataFrame, entity: Entity, column: str) -> DataFrame:
    """Per arrival day, ids whose stored ``column`` changed from one value to another.

    The rows the day-by-day upsert applied, in day order per id, give the
    stored value before and after each day; a day that rewrites the same value
    is not a transition, and a first insert has no value before. The window
    holds at most one row per id and arrival day.
    """
    by_day = Window.partitionBy(entity.key).orderBy(DAY)
    applied = (replayed(raw, entity).where(F.col(rp.APPLIED)).select(entity.key, DAY, column)
               .withColumn("_nth", F.row_number().over(by_day))
               .withColumn("_before", F.lag(column).over(by_day)))
    moved = applied.where((F.col("_nth") > 1) & ~F.col("_before").eqNullSafe(F.col(column)))
    return (moved.groupBy(F.col(DAY).alias("arrival_date"), F.col("_before").alias(f"from_{column}"),
                          F.col(column).alias(f"to_{column}"))
            .agg(F.count(F.lit(1)).alias("ids")))


def attribute_drift(versions: DataFrame, key: str, column: str) -> DataFrame:
    """Per id: versions, the attribute's first and latest value, and how often it changed between versions.

    Versions are ordered by start (a NULL start only occurs on an id's sole
    version); the window holds one id's versions, at most one per arrival day.
    """
    ordered = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    v = versions.select(
        key, column,
        F.first(column).over(whole).alias("_first"),
        F.last(column).over(whole).alias("_last"),
        F.row_number().over(ordered).alias("_nth"),
        F.lag(column).over(ordered).alias("_before"),
    )
    changed = (F.col("_nth") > 1) & ~F.col("_before").eqNullSafe(F.col(column))
    return v.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("_first").alias(f"first_{column}"),
        F.max("_last").alias(f"latest_{column}"),
        F.count_if(changed).alias(f"{column}_changes"),
    )
