"""Trips matched with the payment changes that settle them, while both feeds stream in.

A payment can be settled long after its trip, or arrive before it. So each feed
is streamed into a table of its own, which keeps what has arrived for good: the
trips with a payment, and the changes that settle one. The report matches the
two tables by the earliest settlement of every payment, which makes repeated
rows and the order of arrival irrelevant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.session import use_utc
from farelane.sources.store import TableStore
from farelane.streaming.ingest import append_stream, await_all, bronze_stream

PAIRS, SETTLED = "trip_payments", "payment_settlements"
SETTLING = ("success", "failed")


def trip_payments(trips: DataFrame) -> DataFrame:
    """(trip_id, payment_id) of the trips that name a payment."""
    return trips.where("trip_id is not null and payment_ref is not null").select("trip_id", F.col("payment_ref").alias("payment_id"))


def settlements(payments: DataFrame) -> DataFrame:
    """(settled_payment, settled_at, outcome) of the changes that settle a payment."""
    outcome = F.lower(F.trim("payment_status"))
    return payments.where(F.col("last_updated_timestamp").isNotNull() & outcome.isin(*SETTLING)).select(
        F.col("payment_id").alias("settled_payment"), F.col("last_updated_timestamp").alias("settled_at"), outcome.alias("outcome"))


def payment_outcomes(pairs: DataFrame, settled: DataFrame) -> DataFrame:
    """Each trip and payment with its earliest settlement; 'open' without one, 'failed' if both outcomes share that time."""
    first = settled.groupBy("settled_payment").agg(F.min(F.struct("settled_at", "outcome")).alias("first"))
    return pairs.distinct().join(first, F.col("payment_id") == F.col("settled_payment"), "left").select(
        "trip_id", "payment_id", F.coalesce("first.outcome", F.lit("open")).alias("outcome"), F.col("first.settled_at").alias("settled_at"))


def run_settlement_stream(spark: SparkSession, store: TableStore) -> DataFrame:
    """Take in what is new in bronze trips and payments, and return the outcome of every trip's payment so far."""
    use_utc(spark)
    pairs = trip_payments(bronze_stream(spark, store, "trips"))
    settled = settlements(bronze_stream(spark, store, "payments"))
    await_all([append_stream(pairs, store, "silver", PAIRS), append_stream(settled, store, "silver", SETTLED)])
    found = [spark.read.schema(df.schema).parquet(store.data_folder("silver", name)) for df, name in ((pairs, PAIRS), (settled, SETTLED))]
    return payment_outcomes(*found)
