"""Type 2 history keyed by change time.

A snapshot compares the current table with each key's open version: a key
with no version opens one; a strictly later change time closes the open
version at that time and opens a new one; an equal, earlier or NULL change
time changes nothing, even if attributes differ. Versions are never deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_FROM, VALID_TO, VERSION_ID = "valid_from", "valid_to", "version_id"
HISTORY_COLUMNS = (VALID_FROM, VALID_TO, VERSION_ID)


def version_id(key: str, valid_from: str = VALID_FROM) -> Column:
    """Text id of a version: '<id>|<valid_from as yyyy-MM-dd HH:mm:ss UTC, empty if NULL>'."""
    when = F.coalesce(F.date_format(F.col(valid_from), "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    return F.concat_ws("|", F.col(key).cast("string"), when)


def with_version_id(versions: DataFrame, key: str) -> DataFrame:
    return versions.withColumn(VERSION_ID, version_id(key))


def open_versions(current: DataFrame, change_time: str) -> DataFrame:
    """First versions of the rows of ``current``: valid from their change time, open-ended."""
    return (current.withColumn(VALID_FROM, F.col(change_time))
            .withColumn(VALID_TO, F.lit(None).cast("timestamp")))


def snapshot(history: DataFrame | None, current: DataFrame, key: str, change_time: str) -> DataFrame:
    """Apply one snapshot of ``current`` (one row per key) to ``history``.

    ``history`` has the columns of ``current`` plus valid_from, valid_to and
    version_id; ``None`` means no history yet.
    """
    data_cols = current.columns
    if history is None:
        return with_version_id(open_versions(current, change_time), key).select(*data_cols, *HISTORY_COLUMNS)
    closed = history.where(F.col(VALID_TO).isNotNull())
    opened = history.where(F.col(VALID_TO).isNull())
    o = opened.select(F.struct(*opened.columns).alias("o"), F.col(key).alias("_okey"))
    c = current.select(F.struct(*data_cols).alias("c"), F.col(key).alias("_ckey"))
    j = o.join(c, F.col("_okey") == F.col("_ckey"), "full_outer")
    later = F.coalesce(F.col(f"c.{change_time}") > F.col(f"o.{VALID_FROM}"), F.lit(False))
    has_open = F.col("_okey").isNotNull()
    has_current = F.col("_ckey").isNotNull()
    # The open version, closed when the current row is strictly later.
    kept = (j.where(has_open)
            .select(F.col("o.*"), F.when(has_current & later, F.col(f"c.{change_time}")).alias("_close"))
            .withColumn(VALID_TO, F.coalesce(F.col("_close"), F.col(VALID_TO)))
            .drop("_close"))
    # A new version for keys without one, or whose current row is strictly later.
    fresh = (j.where(has_current & (~has_open | later)).select("c.*"))
    fresh = with_version_id(open_versions(fresh, change_time), key)
    cols = [*data_cols, *HISTORY_COLUMNS]
    return closed.select(*cols).unionByName(kept.select(*cols)).unionByName(fresh.select(*cols))
