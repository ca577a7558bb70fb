"""Replay of a change feed, one arrival day at a time, computed in one pass.

Applying days in order to a keyed table, with the rule "insert a new key;
replace a stored row when the day's row changed at or after it; keep it when
either change time is NULL", has a closed form per key. Let r1, r2, ... be the
key's day rows (one per arrival day, in day order):

* if r1's change time is NULL it is inserted and never replaced;
* otherwise rj (j > 1) is applied exactly when its change time is non-NULL and
  at or after the maximum change time of r1..r(j-1).

A Type 2 history kept after every day opens a version at r1 and at every rj
whose change time is strictly after all earlier ones; each version is closed by
the next one's change time. The stored row after the last day is the last
applied row.

So the whole replay is a window per key ordered by day. After the per-day
reduction a key has at most one row per arrival day, which bounds every window
partition by the number of days, however many rows a hot key has in the feed.
An already stored table joins the replay as each key's first row, which makes
resuming after any day exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.latest import latest_per_key

DAY = "arrival_day"
# Replay bookkeeping columns added by ``replay``.
ORDER, SEQ, APPLIED, OPENS, CURRENT, STORED = "_order", "_seq", "_applied", "_opens", "_current", "_stored"


def reduce_days(rows: DataFrame, key: str, order: Sequence[str], day: str = DAY,
                count_as: str | None = None) -> DataFrame:
    """One row per (key, day): the day's latest row; rows with a NULL key are dropped."""
    return latest_per_key(rows.where(F.col(key).isNotNull()), [key, day], order, count_as)


def replay(day_rows: DataFrame, key: str, change_time: str, day: str = DAY,
           stored: DataFrame | None = None) -> DataFrame:
    """Flag each day row as applied, opening a version, and current.

    ``day_rows`` has one row per (key, day). ``stored`` (optional) is the table
    before these days, one row per key, with the same columns except ``day``;
    its rows come first and are marked ``_stored``.
    """
    rows = day_rows.withColumn(ORDER, F.lit(1)).withColumn(STORED, F.lit(False))
    if stored is not None:
        prior = (stored.select(*[c for c in day_rows.columns if c != day])
                 .withColumn(day, F.lit(None).cast("date"))
                 .withColumn(ORDER, F.lit(0)).withColumn(STORED, F.lit(True)))
        rows = prior.select(*rows.columns).unionByName(rows)
    ordered = Window.partitionBy(key).orderBy(ORDER, day)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    ts = F.col(change_time)
    first_ts = F.first(ts).over(whole)
    prev_max = F.max(ts).over(before)
    seq = F.row_number().over(ordered)
    flagged = rows.select(
        "*", seq.alias(SEQ), first_ts.alias("_first_ts"), prev_max.alias("_prev_max")
    )
    live = F.col("_first_ts").isNotNull() & ts.isNotNull()
    flagged = flagged.withColumns({
        APPLIED: (F.col(SEQ) == 1) | (live & (ts >= F.col("_prev_max"))),
        OPENS: (F.col(SEQ) == 1) | (live & (ts > F.col("_prev_max"))),
    })
    last_applied = F.max(F.when(F.col(APPLIED), F.col(SEQ))).over(Window.partitionBy(key))
    return flagged.withColumn(CURRENT, F.col(SEQ) == last_applied).drop("_first_ts", "_prev_max")


def bookkeeping() -> list[str]:
    return [ORDER, SEQ, APPLIED, OPENS, CURRENT, STORED]


def final_rows(replayed: DataFrame, day: str = DAY) -> DataFrame:
    """The stored table after the last day: one row per key, bookkeeping removed."""
    return replayed.where(F.col(CURRENT)).drop(day, *bookkeeping())


def version_rows(replayed: DataFrame, key: str, change_time: str, day: str = DAY) -> DataFrame:
    """The Type 2 versions opened by the replay, with ``valid_from``/``valid_to``."""
    opened = replayed.where(F.col(OPENS))
    nxt = F.lead(change_time).over(Window.partitionBy(key).orderBy(ORDER, day))
    return (opened.withColumn("valid_from", F.col(change_time))
            .withColumn("valid_to", nxt))
