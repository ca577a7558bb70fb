"""Edge cases of the column rules, latest-row, upsert, Type 2 snapshot, replay and lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelane.functions import columns as fc
from farelane.operators.latest import latest_per_key
from farelane.operators.lookup import Lookup, common_ids, point_in_time_lookup, star_lookup
from farelane.operators.scd2 import snapshot
from farelane.plans import gold, history as hs, silver as sv

T1, T2, T3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))


def test_email_domain(spark):
    df = spark.createDataFrame([("a@B.org",), ("a@b@c",), ("nobody",), (None,), ("x@",)], "e string")
    assert [r[0] for r in df.select(fc.email_domain("e")).collect()] == ["B.org", "b", None, None, ""]


def test_phone_cleaning(spark):
    df = spark.createDataFrame([("(555) 010-2000x12",), ("+1.555.0100X7",), ("555-0100 ext. 9",), ("",), (None,)],
                               "p string")
    out = df.select(fc.phone_digits(fc.strip_phone_extension("p"))).collect()
    assert [r[0] for r in out] == ["5550102000", "15550100", "55501009", "", None]


def test_full_name_and_channel(spark):
    df = spark.createDataFrame([("Ana", "Li", "Card", "Failed"), ("Ana", None, "Card", "Refunded"),
                                (None, "Li", "card", "Success"), (None, None, None, None)],
                               "f string, l string, m string, s string")
    out = df.select(fc.full_name("f", "l"), fc.payment_channel("m", "s")).collect()
    assert [tuple(r) for r in out] == [("Ana Li", "online_failed"), (None, "offline"), (None, "offline"),
                                       (None, "offline")]


def test_surrogate_key_and_date_key(spark):
    df = spark.createDataFrame([("7", dt.datetime(2024, 2, 29, 23, 0)), (" 7 ", None),
                                (None, dt.datetime(2031, 1, 1))], "i string, t timestamp")
    out = df.select(fc.surrogate_key("i"), fc.date_key("t")).collect()
    assert out[0][0] == out[1][0] and out[2][0] is None
    assert [r[1] for r in out] == [20240229, -1, 20310101]


def test_latest_per_key_compares_key_parts_not_text(spark):
    df = spark.createDataFrame([(1, 23, T1, "a"), (12, 3, T1, "b"), (None, 3, T1, "c"), (None, 3, T2, "d")],
                               "a int, b int, t timestamp, v string")
    out = {(r.a, r.b): r.v for r in latest_per_key(df, ["a", "b"], ["t"]).collect()}
    assert out == {(1, 23): "a", (12, 3): "b", (None, 3): "d"}


def test_latest_per_key_null_time_sorts_last(spark):
    df = spark.createDataFrame([(1, T1, "t1"), (1, T2, "t2"), (1, None, "null")], "k int, t timestamp, v string")
    assert latest_per_key(df, ["k"], ["t"]).collect()[0].v == "t2"


def test_snapshot_keeps_first_attributes_on_equal_time(spark):
    schema = "k int, last_updated_timestamp timestamp, v string"
    runs = [[(1, T1, "a")], [(1, T1, "b")], [(1, T3, "c")], [(1, T2, "d")], []]
    h = None
    for rows in runs:
        cur = spark.createDataFrame(rows, schema)
        if not rows:
            continue
        h = snapshot(h, cur, "k", "last_updated_timestamp")
    got = sorted((r.valid_from, r.valid_to, r.v) for r in h.collect())
    assert got == [(T1, T3, "a"), (T3, None, "c")]


# Rider rows made up for the test: ids, names and files are invented.
RIDER_ROWS = [
    (1, "Ana", "Li", "ana@x.org", "555-0101x1", T1, "customers/2024-01-01/p0.csv"),
    (1, "Ana", "Lee", "ana@x.org", "555-0101", T1, "customers/2024-01-02/p0.csv"),
    (1, "Ana", "Lo", "ana@x.org", "555-0101", T3, "customers/2024-01-03/p0.csv"),
    (1, "Ana", "Stale", "ana@x.org", "555-0101", T2, "customers/2024-01-04/p0.csv"),
    (2, "Bo", None, None, None, None, "customers/2024-01-01/p0.csv"),
    (2, "Bo", "Newer", None, None, T3, "customers/2024-01-02/p0.csv"),
    (3, "Cy", "A", "c@y", "1", T2, "customers/2024-01-02/p0.csv"),
    (3, "Cy", "B", "c@y", "1", T2, "customers/2024-01-02/p1.csv"),
    (3, "Cy", "B", "c@y", "1", T2, "customers/2024-01-02/p1.csv"),
    (None, "No", "Id", None, None, T1, "customers/2024-01-01/p0.csv"),
]


def _riders(spark):
    from farelane.sources.feeds import CUSTOMER_FEED_SCHEMA

    return spark.createDataFrame(RIDER_ROWS, CUSTOMER_FEED_SCHEMA)


def test_incremental_silver_rules(spark):
    out = {r.customer_id: r for r in hs.incremental_silver(_riders(spark), sv.CUSTOMERS).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].fullname == "Ana Lo"  # stale row of day 4 rejected
    assert out[2].last_updated_timestamp is None  # NULL change time stored first is never replaced
    assert out[3].fullname == "Cy B"  # same-day tie goes to the greater file


def test_history_versions(spark):
    h = {(r.customer_id, r.valid_from): r for r in hs.history(_riders(spark), sv.CUSTOMERS).collect()}
    assert sorted((k, vf, h[(k, vf)].valid_to) for k, vf in h if k == 1) == [(1, T1, T3), (1, T3, None)]
    assert h[(1, T1)].fullname == "Ana Li"  # a correction with the same change time opens no version
    assert [(k, vf) for k, vf in h if k == 2] == [(2, None)]


def test_day_by_day_equals_one_pass(spark, store):
    from farelane.plans.warehouse import apply_days

    raw = _riders(spark)
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
    dated = hs.with_arrival_day(raw)
    for d in days:
        apply_days(store, sv.CUSTOMERS, dated.where(F.col(hs.DAY) == d).drop(hs.DAY))
    apply_days(store, sv.CUSTOMERS, raw)  # replaying every day again changes nothing
    silver, history = store.read("silver", "customers"), store.read("history", "customers")
    cols = [c for c in silver.columns if c != "processed_timestamp"]
    one_silver = hs.incremental_silver(raw, sv.CUSTOMERS).select(*cols)
    assert sorted(silver.select(*cols).collect()) == sorted(one_silver.collect())
    assert sorted(history.collect()) == sorted(hs.history(raw, sv.CUSTOMERS).select(*history.columns).collect())


def test_upsert_outcomes_add_up(spark):
    out = hs.upsert_outcomes(_riders(spark), sv.CUSTOMERS).collect()[0]
    assert (out.null_key_rows, out.superseded_rows, out.rejected_rows, out.applied_rows) == (1, 2, 2, 5)


def test_point_in_time_boundaries(spark):
    dim = spark.createDataFrame([("1", "v1", T1, T2), ("1", "v2", T2, None)],
                                "id string, sk string, valid_from timestamp, valid_to timestamp")
    facts = spark.createDataFrame([(1, T2), (2, T1 - dt.timedelta(days=1)), (3, None)], "k int, ts timestamp")
    facts = facts.withColumn("idt", F.lit("1"))
    out = point_in_time_lookup(facts, Lookup("sk_out", F.col("idt"), dim, "id", "sk"), "ts").collect()
    got = {r.k: r.sk_out for r in out}
    unknown = spark.range(1).select(fc.unknown_sk()).first()[0]
    assert got == {1: "v2", 2: unknown, 3: unknown}


def test_empty_history_gives_only_unknown(spark):
    empty = hs.history(_riders(spark).limit(0), sv.CUSTOMERS)
    rows = gold.current_dimension(empty, gold.DIM_CUSTOMERS).collect()
    assert len(rows) == 1 and rows[0].customer_id == "Unknown" and rows[0].fullname == "Unknown"


def test_calendar_has_every_day_and_unknown(spark):
    cal = gold.dim_date(spark)
    assert cal.count() == 7671
    assert cal.where("date_sk = -1").first().calendar_date == dt.date(1900, 1, 1)


def test_two_load_upsert_and_snapshot_laws(spark, data_dir):
    from farelane import jobs
    from farelane.plans import quality as qa

    sf = f"{data_dir}/odd"
    upserted = jobs.cdc_upsert_customers(spark, sf)
    assert upserted.groupBy("customer_id").count().where("count > 1").count() == 0
    assert upserted.where("customer_id IS NULL").count() == 0
    history = jobs.scd2_snapshot_customers(spark, sf)
    r = qa.history_integrity(history, "customer_id", "customers").first()
    assert (r.multi_open_ids, r.overlapping_pairs, r.empty_versions) == (0, 0, 0)
    assert r.ids == upserted.count()


def test_store_append_adds_rows(spark, store):
    df = spark.range(3)
    store.append(df, "bronze", "t")
    assert store.append(df, "bronze", "t").count() == 6


def test_real_feed_in_chunks_equals_one_pass(spark, data_dir, store):
    """The payment feed applied in four runs of arrival days gives the one-pass silver and history."""
    from farelane.plans.warehouse import apply_days, load_feeds

    raw = load_feeds(spark, f"{data_dir}/sf0.001")["payments"]
    dated = hs.with_arrival_day(raw)
    cuts = ["2023-06-30", "2023-12-31", "2024-06-30"]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        chunk = dated
        if lo:
            chunk = chunk.where(F.col(hs.DAY) > F.lit(lo).cast("date"))
        if hi:
            chunk = chunk.where(F.col(hs.DAY) <= F.lit(hi).cast("date"))
        apply_days(store, sv.PAYMENTS, chunk.drop(hs.DAY))
    silver, history = store.read("silver", "payments"), store.read("history", "payments")
    cols = [c for c in silver.columns if c != "processed_timestamp"]
    one_silver = hs.incremental_silver(raw, sv.PAYMENTS).select(*cols)
    one_history = hs.history(raw, sv.PAYMENTS).select(*history.columns)
    assert silver.count() == one_silver.count() and silver.select(*cols).exceptAll(one_silver).count() == 0
    assert history.count() == one_history.count() and history.exceptAll(one_history).count() == 0


def test_facts_of_a_common_id_are_dealt_out(spark):
    facts = spark.range(1_000_000).selectExpr("id as n", "if(id % 10 = 0, cast(id as string), 'common') as idt", "timestamp'2024-01-02' as ts")
    dim = spark.sql("select * from values ('common', 'old', timestamp'1900-01-01', timestamp'2024-01-01'), "
                    "('common', 'new', timestamp'2024-01-01', null), ('10', 'ten', timestamp'1900-01-01', null) as t(id, sk, valid_from, valid_to)")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = star_lookup(facts, [Lookup("sk_out", F.col("idt"), dim, "id", "sk")], "ts", unknown=None)
        parts = out.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"), F.count_distinct("n").alias("ids"),
                                                                      F.count_if(F.col("sk_out") == "new").alias("new")).collect()
        assert out.where("sk_out = 'ten'").count() == 1 and out.where("sk_out = 'old'").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(p.n for p in parts) == sum(p.ids for p in parts) == 1_000_000 and sum(p.new for p in parts) == 900_000
    assert max(p.n for p in parts) < 500_000
    assert common_ids(facts, [F.col("idt"), F.lit(None).cast("string")]) == [{"common": 9}, {}]
