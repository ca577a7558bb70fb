"""Latest row per key.

The newest row per key is the first by the ordering columns, descending with
NULL lowest, then by the rest of the row, so remaining ties are broken by the
row's own values and the result is deterministic.

Written as ``row_number() ... = 1``, which Spark plans as a window-group limit
on both sides of the shuffle: each map task keeps only its top row per key
before rows are exchanged, so a key holding a large share of the rows reaches
its reducer as one row per map task. When the number of rows per key is wanted
too, a grouped ``max`` of a struct (ordering fields first) does the same work
with a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PACKED = "_latest"
RANK = "_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   count_as: str | None = None) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order`` (descending, NULL lowest).

    Keys are compared as a tuple of columns (never concatenated), and a NULL
    key part is a value of its own. Columns keep their names, types and order;
    ``count_as`` adds the number of rows each kept row stands for.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    if not count_as:
        ranking = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in (*order, *rest)])
        return df.withColumn(RANK, F.row_number().over(ranking)).where(F.col(RANK) == 1).drop(RANK)
    packed = F.max(F.struct(*order, *rest)).alias(PACKED)
    counted = df.groupBy(*keys).agg(packed, F.count(F.lit(1)).alias(count_as))
    return counted.select(*keys, f"{PACKED}.*", count_as).select(*df.columns, count_as)


def latest_row_order(columns: Sequence[str], key: str, change_time: str, source: str = "source_file") -> list[str]:
    """The change-feed ordering: change time, then file, then the other columns in feed order."""
    return [change_time, source] + [c for c in columns if c not in (key, change_time, source)]
