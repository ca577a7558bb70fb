"""Written CSV reads back exactly: padding, '' against NULL, quotes, separators, line breaks."""

from __future__ import annotations

import datetime as dt
import tempfile

from farelane.sources import feeds as fd

# Rider rows made up for the test, with awkward text on purpose.
ROWS = [
    (1, "  Ana ", "", 'say "hi", ok', "555,0101", dt.datetime(2024, 1, 1, 0, 0, 1), "customers/2024-01-01/p0.csv"),
    (2, None, "Ö'Brien", None, "", None, "customers/2024-01-02/p0.csv"),
    (None, "line\nbreak", "tab\there", "\\N-looking", " ", dt.datetime(2024, 2, 29, 23, 59, 59),
     "customers/2024-01-02/p1.csv"),
]


def _roundtrip(spark, rows, multi_line):
    src = spark.createDataFrame(rows, fd.CUSTOMER_FEED_SCHEMA)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fd.write_csv(src, f"{folder}/customers", mode="overwrite")
    back = fd.read_csv_feed(spark, f"{folder}/customers", fd.CUSTOMER_FEED_SCHEMA, multi_line=multi_line)
    return src, back


def test_exact_roundtrip_with_line_breaks(spark):
    src, back = _roundtrip(spark, ROWS, multi_line=True)
    assert back.count() == src.count()
    assert src.exceptAll(back).count() == 0 and back.exceptAll(src).count() == 0


def test_exact_roundtrip_line_by_line(spark):
    rows = [r for r in ROWS if not any(isinstance(v, str) and "\n" in v for v in r)]
    src, back = _roundtrip(spark, rows, multi_line=False)
    assert src.exceptAll(back).count() == 0 and back.exceptAll(src).count() == 0


def test_inferred_read_keeps_text_columns(spark):
    src = spark.createDataFrame(ROWS[:2], fd.CUSTOMER_FEED_SCHEMA)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fd.write_csv(src, f"{folder}/customers", mode="overwrite")
    inferred = fd.read_csv_feed(spark, f"{folder}/customers")
    assert inferred.columns == fd.CUSTOMERS.columns
    assert dict(inferred.dtypes)["first_name"] == "string"
