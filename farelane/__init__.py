"""farelane: a taxi-trip warehouse built on stock Apache Spark.

Raw, changing CSV feeds (trips, payments, riders, drivers, vehicles, pickup
locations) are landed in append-only bronze tables, refined into silver tables
with change-aware upserts, kept as Type 2 history, and modelled into a star
schema (five dimensions, a calendar and a trip fact) that business queries,
constraint checks and reconciliation audits read.

Every step is a DataFrame transformation or a Structured Streaming query, so
Catalyst plans it and the cluster runs it; nothing is collected to the driver.

Layout:

* ``farelane.sources``    feed schemas, CSV readers, the table store
* ``farelane.functions``  column expressions (cleaning, keys, dates, money)
* ``farelane.operators``  latest-row, upsert, day replay, Type 2, lookups
* ``farelane.plans``      silver, history, gold, analytics, quality, refresh
* ``farelane.streaming``  bronze ingest, trip streams, streaming upsert
* ``farelane.jobs``       one function per named job, taking (spark, feeds_dir)
"""

__version__ = "0.1.0"
