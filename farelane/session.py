"""Session helpers: the warehouse works in UTC and stores under a shared folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Date keys, calendar days and arrival days are all defined in UTC; the
    session zone decides how Spark renders timestamps as dates, so every job
    calls this first.
    """
    spark.conf.set("spark.sql.session.timeZone", WAREHOUSE_TIME_ZONE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Tables and stream checkpoints written by the jobs live below it. The
    setting comes from the cluster; the library never picks a machine-local
    folder of its own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/farelane/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
