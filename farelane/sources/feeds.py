"""The six raw feeds: declared schemas, readers and the arrival day.

Each feed arrives as headered CSV files under ``ENTITY/YYYY-MM-DD/NAME.csv``;
the loader records that path in ``source_file``. The schemas below are fixed
so that a changed header or a type drift is an error, not a silent re-typing
(inferring a schema drops leading zeros and re-reads every file on each run).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

_TYPES: dict[str, DataType] = {"bigint": LongType(), "string": StringType(), "timestamp": TimestampType(),
                               "double": DoubleType()}


def _schema(spec: str) -> StructType:
    """A nullable schema from 'name type, name type, ...' over the four feed types."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# Declared schemas of the raw feeds, in file column order.
TRIP_FEED_SCHEMA = _schema(
    "trip_id bigint, customer_id bigint, driver_id bigint, vehicle_id bigint, "
    "start_location string, payment_method string, payment_ref bigint, "
    "trip_start_time timestamp, trip_end_time timestamp, distance_km double, "
    "fare_amount double, source_file string"
)
PAYMENT_FEED_SCHEMA = _schema(
    "payment_id bigint, payment_method string, payment_status string, "
    "last_updated_timestamp timestamp, source_file string"
)
CUSTOMER_FEED_SCHEMA = _schema(
    "customer_id bigint, first_name string, last_name string, email string, "
    "phone_number string, last_updated_timestamp timestamp, source_file string"
)
DRIVER_FEED_SCHEMA = _schema(
    "driver_id bigint, first_name string, last_name string, phone_number string, "
    "driver_rating double, city string, last_updated_timestamp timestamp, source_file string"
)
VEHICLE_FEED_SCHEMA = _schema(
    "vehicle_id bigint, make string, model string, year bigint, "
    "last_updated_timestamp timestamp, source_file string"
)
LOCATION_FEED_SCHEMA = _schema(
    "location_id bigint, city string, state string, country string, "
    "last_updated_timestamp timestamp, source_file string"
)


@dataclass(frozen=True)
class Feed:
    """One raw feed: its table name, entity name, key and schema."""

    table: str
    entity: str
    key: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TRIPS = Feed("trip_feed", "trips", "trip_id", TRIP_FEED_SCHEMA)
PAYMENTS = Feed("payment_feed", "payments", "payment_id", PAYMENT_FEED_SCHEMA)
CUSTOMERS = Feed("customer_feed", "customers", "customer_id", CUSTOMER_FEED_SCHEMA)
DRIVERS = Feed("driver_feed", "drivers", "driver_id", DRIVER_FEED_SCHEMA)
VEHICLES = Feed("vehicle_feed", "vehicles", "vehicle_id", VEHICLE_FEED_SCHEMA)
LOCATIONS = Feed("location_feed", "locations", "location_id", LOCATION_FEED_SCHEMA)

ENTITY_FEEDS = (CUSTOMERS, DRIVERS, VEHICLES, LOCATIONS, PAYMENTS)
ALL_FEEDS = (CUSTOMERS, DRIVERS, VEHICLES, LOCATIONS, PAYMENTS, TRIPS)
FEEDS_BY_ENTITY = {f.entity: f for f in ALL_FEEDS}

CHANGE_TIME = "last_updated_timestamp"

# CSV options that read back exactly what was written: NULL and '' stay
# distinct, padding is kept, timestamps keep microseconds and their offset.
# Files are read line by line, so they split and small files pack into few
# tasks; readers take ``multi_line=True`` for feeds whose fields hold line breaks.
# A field whose whole text is the NULL marker \N reads back as NULL.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "quoteAll": "true",
    "encoding": "UTF-8",
}


def read_feed(spark: SparkSession, feeds_dir: str, feed: Feed) -> DataFrame:
    """Read a feed table stored as Parquet ``<feeds_dir>/<table>.parquet``.

    Columns are selected in declared order, so a reordered file still reads
    the same way.
    """
    return spark.read.parquet(f"{feeds_dir.rstrip('/')}/{feed.table}.parquet").select(
        *feed.columns
    )


def feed_files(spark: SparkSession, feeds_dir: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and change time of every feed file: equal as long as the feeds have not changed."""
    found = []
    for feed in ALL_FEEDS:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{feeds_dir.rstrip('/')}/{feed.table}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def read_csv_feed(spark: SparkSession, folder: str, schema: StructType | None = None,
                  multi_line: bool = False) -> DataFrame:
    """Read a folder of headered CSV files.

    With a schema the files are bound to it and a header that does not match
    raises (``enforceSchema`` off). Without one the types are inferred, which
    scans every file once; prefer the declared schemas above.
    """
    reader = (spark.read.options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
              .option("multiLine", str(multi_line).lower()))
    if schema is None:
        return reader.option("inferSchema", "true").csv(folder)
    return reader.schema(schema).option("enforceSchema", "false").csv(folder)


# Holds the text of a record with a value that its column's type can't take; NULL for all other records.
LINE = "_line"


def csv_stream(spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None,
               named_folders: bool = False) -> DataFrame:
    """Stream the CSV files that appear under ``folder`` (any depth) under ``schema``, with ``LINE``.

    Fields may hold line breaks, so a file is read by one task; deliver very
    large ones in several files. With ``named_folders`` the files have no
    source_file field: each lies in a folder ``source_file=<its name>``.
    """
    reader = (
        spark.readStream.options(**CSV_OPTIONS)
        .option("recursiveFileLookup", str(not named_folders).lower())
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("columnNameOfCorruptRecord", LINE)
        .schema(StructType([*schema.fields, StructField(LINE, StringType())]))
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.csv(folder)


def rejected_lines(rows: DataFrame, feed: Feed, named_folders: bool = False) -> DataFrame:
    """The records of ``rows``, read with ``LINE``, that hold an unreadable value, one row each.

    ``column_name`` is the first column that couldn't be read, ``raw_value``
    its text and ``line`` the whole record. A record with missing or surplus
    fields only has the latter. Other columns: the feed's key and source_file.
    """
    columns = [c for c in feed.columns if not (named_folders and c == "source_file")]
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    bad = rows.where(F.col(LINE).isNotNull()).withColumn("text", F.from_csv(LINE, F.lit(", ".join(f"{c} string" for c in columns)), options))
    unread = F.coalesce(*[F.when(F.col(f"text.{c}").isNotNull() & F.col(c).isNull(), F.struct(F.lit(c).alias("name"), F.col(f"text.{c}").alias("value")))
                          for c in columns])
    return bad.select(feed.key, "source_file", unread["name"].alias("column_name"), unread["value"].alias("raw_value"), F.col(LINE).alias("line"))


def write_csv(df: DataFrame, folder: str, partition_by: str | None = None, mode: str = "append") -> None:
    """Write rows as headered CSV with the exact round-trip options."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(folder)


def arrival_day(source_file: Column | str = "source_file") -> Column:
    """The arrival day of a row: the date between the first and second '/' of its file path."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.to_date(F.substring_index(F.substring_index(c, "/", 2), "/", -1), "yyyy-MM-dd")
