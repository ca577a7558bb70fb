"""Point-in-time lookup of a dimension key for each fact row.

A fact row matches the dimension row whose id equals the fact's id (as text)
and whose validity interval [valid_from, valid_to) holds the event time; a NULL
valid_to is open-ended. Misses and NULL event times take the Unknown key.

The id equality stays in the join condition so Spark plans a hash or
sort-merge join on the id with the interval as a residual filter, never a
nested loop. The dimension side is left to the planner: adaptive execution
broadcasts it when its measured size is under the broadcast threshold and
otherwise shuffles both sides. Ids that many facts share (one rider, or one way
to pay, may take a large share of trips) are dealt out in slices, each with its
own copy of the id's dimension rows, so that no task gets all facts of such an id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.columns import unknown_sk


@dataclass(frozen=True)
class Lookup:
    """One dimension lookup: fact id expression, dimension table and its columns."""

    out: str                       # output key column on the fact
    fact_id: Column                # the fact's id, as text
    dim: DataFrame
    dim_id: str                    # dimension id column (text)
    dim_key: str                   # dimension surrogate key column
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    carry: Sequence[str] = field(default_factory=tuple)  # extra dimension columns to bring along


#: An id's facts are cut into slices of this many rows, or of one in MOST_COMMON of all facts if that is more.
SLICE_ROWS = 100_000
MOST_COMMON = 500


def common_ids(facts: DataFrame, ids: Sequence[Column], slice_rows: int = SLICE_ROWS) -> list[dict[str, int]]:
    """For each of ``ids`` (text), the ids with more facts than a slice holds, and their number of slices.

    One pass over the facts with a sketch per id, read at once. Its counts are estimates; they only
    decide how facts are dealt out, not what they match.
    """
    top = [F.expr(f"approx_top_k(_id{i}, {MOST_COMMON}, {20 * MOST_COMMON})").alias(f"_top{i}") for i in range(len(ids))]
    found = facts.select(*[c.alias(f"_id{i}") for i, c in enumerate(ids)]).agg(F.count(F.lit(1)).alias("_rows"), *top).first()
    size = max(slice_rows, found["_rows"] // MOST_COMMON)
    return [{t["item"]: -(-t["count"] // size) for t in found[f"_top{i}"] or () if t["item"] is not None and t["count"] > size}
            for i in range(len(ids))]


def join_by_id(facts: DataFrame, fact_id: Column, other: DataFrame, other_id: str, common: Mapping[str, int],
               also: Column | None = None) -> DataFrame:
    """``facts`` left-joined with ``other`` by id (text) and the condition ``also``; ``other_id`` is dropped.

    The facts of ``common`` ids are dealt out in as many slices as it says.
    """
    # Facts without an id match nothing; a key of their own for each keeps them from meeting in one partition.
    own = F.xxhash64(*facts.columns)
    cond = F.coalesce(fact_id, F.concat(F.lit("\0no id "), own.cast("string"))) == F.col(other_id)
    piece = f"{other_id}_slice"
    if common:
        numbers = F.create_map(*[F.lit(x) for pair in common.items() for x in pair])
        last = F.when(F.col(other_id).isin(*common), numbers[F.col(other_id)] - 1).otherwise(0)
        other = other.withColumn(piece, F.explode(F.sequence(F.lit(0), last)))
        cond = cond & (F.when(fact_id.isin(*common), F.pmod(own, numbers[fact_id]).cast("int")).otherwise(0) == F.col(piece))
    return facts.join(other, cond if also is None else cond & also, "left").drop(other_id, piece)


def point_in_time_lookup(facts: DataFrame, lookup: Lookup, event_time: str,
                         unknown: Column | None | str = "unknown", common: Mapping[str, int] | None = None) -> DataFrame:
    """Left-join one dimension by id and validity; ``unknown`` fills misses (default: the
    Unknown member's key; None keeps NULL). ``common`` has the slices of ids that many facts share."""
    p = f"_{lookup.out}"
    d = lookup.dim.select(
        F.col(lookup.dim_id).alias(f"{p}_id"),
        F.col(lookup.dim_key).alias(lookup.out),
        F.col(lookup.valid_from).alias(f"{p}_from"),
        F.col(lookup.valid_to).alias(f"{p}_to"),
        *[F.col(c).alias(f"{lookup.out}__{c}") for c in lookup.carry],
    )
    ts = F.col(event_time)
    valid = (ts >= F.col(f"{p}_from")) & (F.col(f"{p}_to").isNull() | (ts < F.col(f"{p}_to")))
    joined = join_by_id(facts, lookup.fact_id, d, f"{p}_id", common or {}, valid).drop(f"{p}_from", f"{p}_to")
    if isinstance(unknown, str):
        unknown = unknown_sk()
    if unknown is not None:
        joined = joined.withColumn(lookup.out, F.coalesce(F.col(lookup.out), unknown))
    return joined


def star_lookup(facts: DataFrame, lookups: Sequence[Lookup], event_time: str,
                unknown: Column | None | str = "unknown") -> DataFrame:
    """Chain several point-in-time lookups; each preserves the fact's rows. The facts' common ids are read first."""
    out = facts
    for lk, common in zip(lookups, common_ids(facts, [lk.fact_id for lk in lookups]), strict=True):
        out = point_in_time_lookup(out, lk, event_time, unknown, common)
    return out
