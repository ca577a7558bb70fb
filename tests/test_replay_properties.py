"""Property test: the one-pass replay equals applying arrival days one at a time.

Random small change feeds (made up for the test) are replayed by a plain
Python loop that applies each day exactly as the upsert rule says; Spark's
closed form must give the same silver rows, the same history versions and the
same outcome counts.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farelane.plans import history as hs, silver as sv
from farelane.sources.feeds import LOCATION_FEED_SCHEMA

BASE = dt.datetime(2024, 1, 1)

row = st.tuples(
    st.one_of(st.none(), st.integers(1, 3)),                     # location id, sometimes NULL
    st.sampled_from(["A", "B", "C"]),                            # city
    st.one_of(st.none(), st.integers(0, 5)),                     # change time (hours), sometimes NULL
    st.integers(1, 4),                                           # arrival day
    st.integers(0, 1),                                           # file of the day
)


def _feed(rows):
    return [(k, city, "S", "N", None if h is None else BASE + dt.timedelta(hours=h),
             f"locations/2024-02-{d:02d}/p{f}.csv") for k, city, h, d, f in rows]


def _simulate(feed):
    """Apply each arrival day in order: reduce to the latest row per id, then the guarded upsert."""
    def order(r):  # change time NULL lowest, then file, then the other columns
        return (r[4] is not None, r[4] or BASE, r[5], r[1], r[2], r[3])

    days = sorted({r[5].split("/")[1] for r in feed})
    silver, versions, applied, rejected = {}, {}, 0, 0
    for day in days:
        todays = {}
        for r in feed:
            if r[0] is not None and r[5].split("/")[1] == day:
                if r[0] not in todays or order(r) > order(todays[r[0]]):
                    todays[r[0]] = r
        for k, r in todays.items():
            if k not in silver:
                silver[k] = r
                applied += 1
            elif silver[k][4] is not None and r[4] is not None and r[4] >= silver[k][4]:
                silver[k] = r
                applied += 1
            else:
                rejected += 1
        for k, r in silver.items():  # snapshot after the day
            open_v = versions.get(k, [])
            if not open_v:
                versions[k] = [[r, r[4], None]]
            elif r[4] is not None and open_v[-1][1] is not None and r[4] > open_v[-1][1]:
                open_v[-1][2] = r[4]
                open_v.append([r, r[4], None])
    return silver, versions, applied, rejected


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=14))
def test_replay_matches_day_by_day(spark, rows):
    feed = _feed(rows)
    raw = spark.createDataFrame(feed, LOCATION_FEED_SCHEMA)
    silver, versions, applied, rejected = _simulate(feed)

    got = {r.location_id: tuple(r)[:6] for r in hs.incremental_silver(raw, sv.LOCATIONS).collect()}
    assert got == {k: tuple(v) for k, v in silver.items()}

    got_h = sorted((r.location_id, r.city, r.valid_from or BASE, r.valid_to or BASE, r.source_file)
                   for r in hs.history(raw, sv.LOCATIONS).collect())
    want_h = sorted((k, v[0][1], v[1] or BASE, v[2] or BASE, v[0][5]) for k, vs in versions.items() for v in vs)
    assert got_h == want_h

    out = hs.upsert_outcomes(raw, sv.LOCATIONS).first()
    nulls = sum(1 for r in feed if r[0] is None)
    assert (out.null_key_rows, out.applied_rows, out.rejected_rows) == (nulls, applied, rejected)
    assert out.null_key_rows + out.superseded_rows + out.rejected_rows + out.applied_rows == len(feed)
