"""The warehouse's results stated as DuckDB SQL over the raw feed tables.

These statements are an independent statement of what each job returns, used
to test the Spark plans: every feed is a view under its table name
(``trip_feed``, ``customer_feed`` ...). Where the Spark jobs use closed forms
(the day replay, the sweep for overlaps), the SQL states the rule directly: the
day-by-day upsert is a recursive walk over each id's arrival days. The SQL is
meant for small inputs; it is a test, not a way to run the warehouse.
"""

from __future__ import annotations

UTC_DATE = "CAST(timezone('UTC', {c}) AS DATE)"


def _utc_date(col: str) -> str:
    return UTC_DATE.format(c=col)


ARRIVAL_DAY = "CAST(split_part(source_file, '/', 2) AS DATE)"

# ---------------------------------------------------------------- trips

SILVER_TRIPS_SQL = """
SELECT CAST(trip_id AS INTEGER) AS trip_id, CAST(customer_id AS INTEGER) AS customer_id,
       start_location AS pickup_location_id, CAST(driver_id AS INTEGER) AS driver_id,
       CAST(vehicle_id AS INTEGER) AS vehicle_id, payment_method AS payment_id, payment_ref,
       trip_start_time, trip_end_time,
       CAST(distance_km AS DECIMAL(10,2)) AS distance_km, CAST(fare_amount AS DECIMAL(10,2)) AS fare_amount,
       source_file
FROM trip_feed WHERE trip_id IS NOT NULL
"""

TRIP_GRAIN_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY trip_id ORDER BY
    trip_start_time DESC NULLS LAST, source_file DESC NULLS LAST, fare_amount DESC NULLS LAST,
    distance_km DESC NULLS LAST, trip_end_time DESC NULLS LAST, pickup_location_id DESC NULLS LAST,
    payment_id DESC NULLS LAST, customer_id DESC NULLS LAST, driver_id DESC NULLS LAST,
    vehicle_id DESC NULLS LAST, payment_ref DESC NULLS LAST) AS rn
  FROM ({SILVER_TRIPS_SQL}) s) WHERE rn = 1
"""

# ---------------------------------------------------------------- entities

# (feed table, key, raw columns in feed order, cleaned select list, dimension attributes)
ENTITY_SQL = {
    "customers": ("customer_feed", "customer_id",
                  ["customer_id", "first_name", "last_name", "email", "phone_number",
                   "last_updated_timestamp", "source_file"],
                  """customer_id, email,
                     regexp_replace(regexp_replace(phone_number, '[xX][0-9]+$', ''), '[^0-9]', '', 'g') AS phone_number,
                     last_updated_timestamp, source_file,
                     CASE WHEN strpos(email, '@') > 0 THEN string_split(email, '@')[2] END AS domain,
                     regexp_replace(phone_number, '[xX][0-9]+$', '') AS no_extension,
                     first_name || ' ' || last_name AS fullname"""),
    "drivers": ("driver_feed", "driver_id",
                ["driver_id", "first_name", "last_name", "phone_number", "driver_rating", "city",
                 "last_updated_timestamp", "source_file"],
                """driver_id,
                   regexp_replace(regexp_replace(phone_number, '[xX][0-9]+$', ''), '[^0-9]', '', 'g') AS phone_number,
                   driver_rating, city, last_updated_timestamp, source_file,
                   regexp_replace(phone_number, '[xX][0-9]+$', '') AS no_extension,
                   first_name || ' ' || last_name AS fullname"""),
    "locations": ("location_feed", "location_id",
                  ["location_id", "city", "state", "country", "last_updated_timestamp", "source_file"],
                  "location_id, city, state, country, last_updated_timestamp, source_file"),
    "payments": ("payment_feed", "payment_id",
                 ["payment_id", "payment_method", "payment_status", "last_updated_timestamp", "source_file"],
                 """payment_id, payment_method, payment_status, last_updated_timestamp, source_file,
                    CASE WHEN payment_method = 'Card' AND payment_status = 'Success' THEN 'online_success'
                         WHEN payment_method = 'Card' AND payment_status = 'Failed' THEN 'online_failed'
                         WHEN payment_method = 'Card' AND payment_status = 'Pending' THEN 'online_pending'
                         ELSE 'offline' END AS online_payment_status"""),
    "vehicles": ("vehicle_feed", "vehicle_id",
                 ["vehicle_id", "make", "model", "year", "last_updated_timestamp", "source_file"],
                 "vehicle_id, upper(make) AS make, model, year, last_updated_timestamp, source_file"),
}

DIM_SQL = {
    "customers": ("dim_customers", "customer_sk", "fullname, email",
                  "'Unknown', 'Unknown'"),
    "drivers": ("dim_driver", "driver_sk", "fullname, phone_number, CAST(driver_rating AS FLOAT) AS driver_rating, city",
                "'Unknown', 'Unknown', CAST(0.0 AS FLOAT), 'Unknown'"),
    "locations": ("dim_locations", "location_sk", "city, state, country", "'Unknown', 'Unknown', 'Unknown'"),
    "payments": ("dim_payments", "payment_sk", "payment_method, payment_status", "'Unknown', 'Unknown'"),
    "vehicles": ("dim_vehicles", "vehicle_sk", "make, model, CAST(year AS INTEGER) AS year", "'Unknown', 'Unknown', 0"),
}

UNKNOWN_SK_SQL = "sha256('Unknown')"


def _latest_order(cols: list[str], key: str) -> str:
    rest = [c for c in cols if c not in (key, "last_updated_timestamp", "source_file")]
    return ", ".join(f"{c} DESC NULLS LAST" for c in ["last_updated_timestamp", "source_file", *rest])


def silver_entity_sql(entity: str, where: str = "TRUE") -> str:
    """Batch silver: latest feed row per id (of the rows meeting ``where``), cleaned; processing time left out."""
    table, key, cols, clean, *_ = ENTITY_SQL[entity]
    return f"""
SELECT {clean} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY {_latest_order(cols, key)}) AS rn
  FROM {table} WHERE {key} IS NOT NULL AND ({where})) WHERE rn = 1
"""


def _walk_sql(entity: str) -> str:
    """CTEs ``dayrows`` (one cleaned row per id and day, numbered j) and ``walk``
    (the day-by-day upsert and snapshot, simulated one day at a time)."""
    table, key, cols, clean, *_ = ENTITY_SQL[entity]
    return f"""
WITH RECURSIVE reduced AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {ARRIVAL_DAY} AS arrival_day,
           ROW_NUMBER() OVER (PARTITION BY {key}, {ARRIVAL_DAY} ORDER BY {_latest_order(cols, key)}) AS rn
    FROM {table} WHERE {key} IS NOT NULL) WHERE rn = 1),
dayrows AS (
  SELECT {clean}, arrival_day, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY arrival_day) AS j FROM reduced),
walk AS (
  SELECT {key} AS k, j, j AS cur_j, last_updated_timestamp AS cur_ts,
         last_updated_timestamp AS open_from, TRUE AS applied, TRUE AS opened
  FROM dayrows WHERE j = 1
  UNION ALL
  SELECT w.k, d.j,
         CASE WHEN ok THEN d.j ELSE w.cur_j END,
         CASE WHEN ok THEN d.last_updated_timestamp ELSE w.cur_ts END,
         CASE WHEN ok AND d.last_updated_timestamp > w.open_from THEN d.last_updated_timestamp ELSE w.open_from END,
         ok,
         COALESCE(ok AND d.last_updated_timestamp > w.open_from, FALSE)
  FROM walk w JOIN dayrows d ON d.{key} = w.k AND d.j = w.j + 1,
       LATERAL (SELECT COALESCE(w.cur_ts IS NOT NULL AND d.last_updated_timestamp IS NOT NULL
                                AND d.last_updated_timestamp >= w.cur_ts, FALSE) AS ok) o
)"""


def incremental_silver_sql(entity: str) -> str:
    """Silver after applying every arrival day in order; processing time left out."""
    _, key, *_ = ENTITY_SQL[entity]
    return _walk_sql(entity) + f"""
SELECT d.* EXCLUDE (arrival_day, j) FROM dayrows d JOIN (
  SELECT k, arg_max(cur_j, j) AS cur_j FROM walk GROUP BY k) f ON d.{key} = f.k AND d.j = f.cur_j
"""


def history_sql(entity: str) -> str:
    """Type 2 versions opened by the day-by-day snapshots."""
    _, key, *_ = ENTITY_SQL[entity]
    return _walk_sql(entity) + f"""
SELECT d.* EXCLUDE (arrival_day, j),
       d.last_updated_timestamp AS valid_from,
       LEAD(d.last_updated_timestamp) OVER (PARTITION BY d.{key} ORDER BY d.j) AS valid_to,
       CAST(d.{key} AS VARCHAR) || '|' || COALESCE(strftime(timezone('UTC', d.last_updated_timestamp),
            '%Y-%m-%d %H:%M:%S'), '') AS version_id
FROM dayrows d JOIN walk w ON d.{key} = w.k AND d.j = w.j WHERE w.opened
"""


def upsert_outcomes_sql(entity: str) -> str:
    table, key, *_ = ENTITY_SQL[entity]
    return _walk_sql(entity) + f"""
SELECT '{entity}' AS entity,
  (SELECT COUNT(*) FROM {table} WHERE {key} IS NULL) AS null_key_rows,
  (SELECT COUNT(*) FROM {table} WHERE {key} IS NOT NULL) - (SELECT COUNT(*) FROM walk) AS superseded_rows,
  (SELECT COUNT(*) FROM walk WHERE NOT applied) AS rejected_rows,
  (SELECT COUNT(*) FROM walk WHERE applied) AS applied_rows
"""


def dimension_sql(entity: str) -> str:
    """Current-state dimension from the history: latest version per id plus Unknown."""
    _, key, *_ = ENTITY_SQL[entity]
    _, sk, attrs, unknown_attrs = DIM_SQL[entity]
    return f"""
WITH h AS ({history_sql(entity)})
SELECT sha256(trim(CAST({key} AS VARCHAR))) AS {sk}, CAST({key} AS VARCHAR) AS {key}, {attrs},
       TIMESTAMPTZ '1900-01-01 00:00:00+00' AS valid_from, valid_to
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY valid_from DESC NULLS LAST) AS rn FROM h) WHERE rn = 1
UNION ALL
SELECT {UNKNOWN_SK_SQL}, 'Unknown', {unknown_attrs}, TIMESTAMPTZ '1900-01-01 00:00:00+00', CAST(NULL AS TIMESTAMPTZ)
"""


def versioned_dimension_sql(entity: str, backdate: bool = True) -> str:
    """Every version, keyed by '<id>|<valid_from>', first version backdated when asked."""
    _, key, *_ = ENTITY_SQL[entity]
    _, sk, *_ = DIM_SQL[entity]
    start = ("CASE WHEN ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY valid_from ASC NULLS FIRST) = 1 "
             "THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' ELSE valid_from END").format(key=key) if backdate \
        else "valid_from"
    return f"""
WITH h AS ({history_sql(entity)})
SELECT sha256(version_id) AS {sk}, CAST({key} AS VARCHAR) AS {key}, {start} AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM h
"""


DIMENSION_ENTITIES = ("customers", "drivers", "locations", "payments", "vehicles")
TRIP_KEY_TEXT = {
    "customers": "CAST(t.customer_id AS VARCHAR)",
    "drivers": "CAST(t.driver_id AS VARCHAR)",
    "locations": "t.pickup_location_id",
    "payments": "t.payment_id",
    "vehicles": "CAST(t.vehicle_id AS VARCHAR)",
}


def _fact_sql(dim_sql, payment_key: str) -> str:
    keys = dict(TRIP_KEY_TEXT, payments=payment_key)
    ctes = ",\n".join(f"d_{e} AS ({dim_sql(e)})" for e in DIMENSION_ENTITIES)
    joins = []
    for e in DIMENSION_ENTITIES:
        _, key, *_ = ENTITY_SQL[e]
        joins.append(f"""LEFT JOIN d_{e} ON {keys[e]} = d_{e}.{key}
  AND t.trip_start_time >= d_{e}.valid_from
  AND (t.trip_start_time < d_{e}.valid_to OR d_{e}.valid_to IS NULL)""")
    sks = ", ".join(f"COALESCE(d_{e}.{DIM_SQL[e][1]}, {UNKNOWN_SK_SQL}) AS {DIM_SQL[e][1]}"
                    for e in ("customers", "drivers", "locations", "payments", "vehicles"))
    return f"""
WITH t AS ({TRIP_GRAIN_SQL}),
{ctes}
SELECT t.trip_id, CAST(t.vehicle_id AS VARCHAR) AS vehicle_id, {sks},
       COALESCE(CAST(strftime(timezone('UTC', t.trip_start_time), '%Y%m%d') AS INTEGER), -1) AS trip_date_sk,
       t.trip_start_time, t.fare_amount, t.distance_km
FROM t
{chr(10).join(joins)}
"""


FACT_TRIPS_SQL = _fact_sql(dimension_sql, TRIP_KEY_TEXT["payments"])
FACT_TRIPS_POINT_IN_TIME_SQL = _fact_sql(versioned_dimension_sql, "CAST(t.payment_ref AS VARCHAR)")

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS calendar_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS day_name
FROM range(DATE '2010-01-01', DATE '2031-01-01', INTERVAL 1 DAY) r(d)
UNION ALL SELECT -1, DATE '1900-01-01', 1900, 1, 1, 'Unknown'
"""

# ---------------------------------------------------------------- reports over the fact

KPI_SUMMARY_SQL = f"""
SELECT COUNT(*) AS total_trips, ROUND(SUM(fare_amount), 2) AS total_revenue,
       ROUND(CAST(AVG(fare_amount) AS DECIMAL(38,15)), 2) AS avg_fare_per_trip,
       ROUND(SUM(distance_km), 2) AS total_distance_covered
FROM ({FACT_TRIPS_SQL}) f
"""

TOP_CUSTOMERS_SQL = f"""
SELECT c.fullname, COUNT(*) AS trip_count, ROUND(SUM(f.fare_amount), 2) AS total_spent
FROM ({FACT_TRIPS_SQL}) f JOIN ({dimension_sql('customers')}) c ON f.customer_sk = c.customer_sk
GROUP BY c.fullname ORDER BY total_spent DESC NULLS LAST, trip_count DESC, c.fullname ASC NULLS LAST LIMIT 5
"""

PEAK_HOUR_SQL = f"""
SELECT CAST(hour(timezone('UTC', trip_start_time)) AS INTEGER) AS trip_hour, COUNT(*) AS trip_count
FROM ({FACT_TRIPS_SQL}) f GROUP BY 1 ORDER BY trip_count DESC, trip_hour ASC NULLS LAST LIMIT 1
"""

REVENUE_BY_MAKE_SQL = f"""
SELECT v.make, ROUND(SUM(f.fare_amount), 2) AS total_revenue
FROM ({FACT_TRIPS_SQL}) f JOIN ({dimension_sql('vehicles')}) v ON f.vehicle_sk = v.vehicle_sk
GROUP BY v.make ORDER BY total_revenue DESC NULLS LAST, v.make
"""

INTEGRITY_SUMMARY_SQL = f"""
SELECT COUNT(*) AS total_trips,
       COUNT(*) FILTER (WHERE driver_sk <> {UNKNOWN_SK_SQL}) AS matched_drivers,
       COUNT(*) FILTER (WHERE payment_sk <> {UNKNOWN_SK_SQL}) AS matched_payments,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE driver_sk <> {UNKNOWN_SK_SQL}) * 100.0 / COUNT(*) END
         AS driver_match_rate
FROM ({FACT_TRIPS_SQL}) f
"""

DAILY_REVENUE_BY_LOCATION_SQL = f"""
SELECT f.trip_date_sk, l.location_id, COUNT(*) AS trips, ROUND(SUM(f.fare_amount), 2) AS revenue
FROM ({FACT_TRIPS_SQL}) f JOIN ({dimension_sql('locations')}) l ON f.location_sk = l.location_sk
GROUP BY 1, 2
"""

MONTHLY_REVENUE_TREND_SQL = f"""
SELECT d.year, d.month, COUNT(*) AS trips, ROUND(SUM(f.fare_amount), 2) AS revenue,
       ROUND(CAST(AVG(f.fare_amount) AS DECIMAL(38,15)), 2) AS avg_fare, COUNT(DISTINCT f.customer_sk) AS distinct_riders
FROM ({FACT_TRIPS_SQL}) f JOIN ({DIM_DATE_SQL}) d ON f.trip_date_sk = d.date_sk
GROUP BY 1, 2
"""

DRIVER_SUMMARY_SQL = f"""
SELECT f.driver_sk, d.driver_id, d.fullname, COUNT(*) AS trips, SUM(f.fare_amount) AS revenue,
       SUM(f.distance_km) AS distance,
       CASE WHEN SUM(f.distance_km) <> 0 THEN CAST(SUM(f.fare_amount) AS DOUBLE) / CAST(SUM(f.distance_km) AS DOUBLE) END
         AS revenue_per_km
FROM ({FACT_TRIPS_SQL}) f JOIN ({dimension_sql('drivers')}) d ON f.driver_sk = d.driver_sk
GROUP BY 1, 2, 3
"""

REVENUE_BY_PAYMENT_CHANNEL_SQL = f"""
SELECT COALESCE(p.online_payment_status, 'no_payment') AS channel, COUNT(*) AS trips,
       COALESCE(ROUND(SUM(t.fare_amount), 2), 0) AS revenue
FROM ({TRIP_GRAIN_SQL}) t LEFT JOIN ({silver_entity_sql('payments')}) p ON t.payment_ref = p.payment_id
GROUP BY 1
"""

TRIP_ANOMALIES_SQL = f"""
WITH t AS ({TRIP_GRAIN_SQL}), c AS (
  SELECT fare_amount,
    COALESCE(trip_end_time < trip_start_time, FALSE) AS end_before_start,
    COALESCE(trip_end_time > trip_start_time + INTERVAL 24 HOUR, FALSE) AS long_duration,
    COALESCE(distance_km <= 0, FALSE) AS non_positive_distance,
    COALESCE(fare_amount = 0, FALSE) AS zero_fare,
    COALESCE(fare_amount >= 10000, FALSE) AS huge_fare,
    COALESCE(trip_start_time < TIMESTAMPTZ '2010-01-01 00:00:00+00'
             OR trip_start_time > TIMESTAMPTZ '2030-12-31 23:59:59+00', FALSE) AS start_outside_span
  FROM t)
SELECT a.anomaly, COUNT(c.fare_amount IS NULL OR TRUE) FILTER (WHERE flag) AS trips,
       COALESCE(SUM(c.fare_amount) FILTER (WHERE flag), 0) AS revenue
FROM c, LATERAL (VALUES ('end_before_start', end_before_start), ('long_duration', long_duration),
  ('non_positive_distance', non_positive_distance), ('zero_fare', zero_fare), ('huge_fare', huge_fare),
  ('start_outside_span', start_outside_span)) a(anomaly, flag)
GROUP BY a.anomaly
"""

LATE_TRIP_ARRIVALS_SQL = f"""
SELECT {ARRIVAL_DAY} AS arrival_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {ARRIVAL_DAY} - {_utc_date('trip_start_time')} > 2) AS late_rows,
       CAST(MAX({ARRIVAL_DAY} - {_utc_date('trip_start_time')}) AS INTEGER) AS max_lag_days
FROM trip_feed GROUP BY 1
"""

CHECK_KEY_COUNTS_SQL = f"SELECT COUNT(*) AS total_records, COUNT(DISTINCT trip_id) AS unique_records FROM ({FACT_TRIPS_SQL}) f"
CHECK_REQUIRED_SQL = (f"SELECT COUNT(*) FILTER (WHERE trip_id IS NULL OR fare_amount IS NULL) AS missing_required "
                      f"FROM ({FACT_TRIPS_SQL}) f")
CHECK_ORPHANS_SQL = f"""
SELECT COUNT(*) AS orphan_vehicles FROM ({FACT_TRIPS_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM ({dimension_sql('vehicles')}) v WHERE v.vehicle_sk = f.vehicle_sk)
"""
CHECK_NON_NEGATIVE_SQL = f"SELECT COUNT(*) FILTER (WHERE fare_amount < 0) AS negative_fares FROM ({FACT_TRIPS_SQL}) f"
AUDIT_DUPLICATES_SQL = f"SELECT trip_id, COUNT(*) AS cnt FROM ({SILVER_TRIPS_SQL}) s GROUP BY trip_id HAVING COUNT(*) > 1"
AUDIT_UNKNOWN_MEMBERS_SQL = f"""
SELECT COUNT(*) AS total_trips,
  COUNT(*) FILTER (WHERE customer_sk = {UNKNOWN_SK_SQL}) AS unknown_customers,
  COUNT(*) FILTER (WHERE driver_sk = {UNKNOWN_SK_SQL}) AS unknown_drivers,
  COUNT(*) FILTER (WHERE location_sk = {UNKNOWN_SK_SQL}) AS unknown_locations
FROM ({FACT_TRIPS_SQL}) f
"""
AUDIT_NULL_KEYS_SQL = f"""
SELECT COUNT(*) AS total_trips, COUNT(*) FILTER (WHERE customer_sk IS NULL) AS null_customers,
  COUNT(*) FILTER (WHERE driver_sk IS NULL) AS null_drivers, COUNT(*) FILTER (WHERE vehicle_sk IS NULL) AS null_vehicles
FROM ({FACT_TRIPS_SQL}) f
"""
AUDIT_MATCH_RATE_SQL = f"""
SELECT COUNT(*) AS total_trips, COUNT(*) FILTER (WHERE driver_sk <> {UNKNOWN_SK_SQL}) AS matched_drivers,
  CASE WHEN COUNT(*) > 0 THEN ROUND(CAST(COUNT(*) FILTER (WHERE driver_sk <> {UNKNOWN_SK_SQL}) AS DECIMAL(38,18)) * 100
       / COUNT(*), 6) END AS driver_match_pct
FROM ({FACT_TRIPS_SQL}) f
"""
RECONCILE_LAYERS_SQL = f"""
SELECT 'SILVER_LAYER' AS layer, COUNT(*) AS total_records, SUM(fare_amount) AS total_revenue FROM ({SILVER_TRIPS_SQL}) s
UNION ALL
SELECT 'GOLD_LAYER', COUNT(*), SUM(fare_amount) FROM ({FACT_TRIPS_SQL}) f
"""
EXPECT_UNIQUE_SQL = (f"SELECT trip_id, COUNT(*) AS failures FROM ({FACT_TRIPS_SQL}) f WHERE trip_id IS NOT NULL "
                     f"GROUP BY trip_id HAVING COUNT(*) > 1")
EXPECT_NOT_NULL_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
SELECT 'trip_id' AS column_name, COUNT(*) FILTER (WHERE trip_id IS NULL) AS failures FROM f
UNION ALL SELECT 'customer_sk', COUNT(*) FILTER (WHERE customer_sk IS NULL) FROM f
UNION ALL SELECT 'driver_sk', COUNT(*) FILTER (WHERE driver_sk IS NULL) FROM f
UNION ALL SELECT 'location_sk', COUNT(*) FILTER (WHERE location_sk IS NULL) FROM f
UNION ALL SELECT 'payment_sk', COUNT(*) FILTER (WHERE payment_sk IS NULL) FROM f
UNION ALL SELECT 'trip_date_sk', COUNT(*) FILTER (WHERE trip_date_sk IS NULL) FROM f
"""


def _relationship(column: str, parent_sql: str, field: str) -> str:
    return (f"SELECT '{column}' AS column_name, COUNT(*) AS failures FROM f WHERE {column} IS NOT NULL "
            f"AND {column} NOT IN (SELECT {field} FROM ({parent_sql}) p WHERE {field} IS NOT NULL)")


EXPECT_RELATIONSHIP_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
{_relationship('customer_sk', dimension_sql('customers'), 'customer_sk')}
UNION ALL {_relationship('driver_sk', dimension_sql('drivers'), 'driver_sk')}
UNION ALL {_relationship('location_sk', dimension_sql('locations'), 'location_sk')}
UNION ALL {_relationship('payment_sk', dimension_sql('payments'), 'payment_sk')}
UNION ALL {_relationship('trip_date_sk', DIM_DATE_SQL, 'date_sk')}
"""

CUSTOMER_CONTACT_CLEAN_SQL = """
SELECT customer_id, email, CASE WHEN strpos(email, '@') > 0 THEN string_split(email, '@')[2] END AS domain,
       regexp_replace(phone_number, '[xX][0-9]+$', '') AS no_extension,
       regexp_replace(regexp_replace(phone_number, '[xX][0-9]+$', ''), '[^0-9]', '', 'g') AS phone_number,
       first_name || ' ' || last_name AS fullname, source_file
FROM customer_feed
"""

DEDUP_COMPOSITE_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_shipdate DESC NULLS LAST,
    l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST,
    l_discount DESC NULLS LAST, l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST) AS rn
  FROM lineitem) WHERE rn = 1
"""

TRIP_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN trip_id IS NULL THEN 'null_trip_id' WHEN fare_amount IS NULL THEN 'null_fare'
    WHEN fare_amount < 0 THEN 'negative_fare' WHEN trip_start_time IS NULL THEN 'null_start_time'
    WHEN CAST(timezone('UTC', trip_start_time) AS DATE) < DATE '2010-01-01'
      OR CAST(timezone('UTC', trip_start_time) AS DATE) > DATE '2030-12-31' THEN 'date_outside_calendar' END AS reason
  FROM trip_feed) WHERE reason IS NOT NULL
"""

REJECTED_STALE_UPDATES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({upsert_outcomes_sql(e)})" for e in ("customers", "drivers", "vehicles", "locations", "payments"))

WAREHOUSE_INCREMENTAL_RECONCILIATION_SQL = f"""
WITH s AS (SELECT *, {ARRIVAL_DAY} AS arrival_date FROM ({SILVER_TRIPS_SQL}) x),
days AS (SELECT DISTINCT {ARRIVAL_DAY} AS arrival_date FROM trip_feed),
upto AS (SELECT d.arrival_date AS as_of, s.* FROM days d JOIN s ON s.arrival_date <= d.arrival_date),
best AS (SELECT as_of, trip_id, fare_amount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY as_of, trip_id ORDER BY
    trip_start_time DESC NULLS LAST, source_file DESC NULLS LAST, fare_amount DESC NULLS LAST,
    distance_km DESC NULLS LAST, trip_end_time DESC NULLS LAST, pickup_location_id DESC NULLS LAST,
    payment_id DESC NULLS LAST, customer_id DESC NULLS LAST, driver_id DESC NULLS LAST,
    vehicle_id DESC NULLS LAST, payment_ref DESC NULLS LAST) AS rn FROM upto) WHERE rn = 1)
SELECT d.arrival_date,
  (SELECT COUNT(*) FROM upto u WHERE u.as_of = d.arrival_date) AS silver_rows,
  COALESCE((SELECT ROUND(SUM(fare_amount), 2) FROM upto u WHERE u.as_of = d.arrival_date), 0) AS silver_revenue,
  (SELECT COUNT(*) FROM best b WHERE b.as_of = d.arrival_date) AS gold_rows,
  COALESCE((SELECT ROUND(SUM(fare_amount), 2) FROM best b WHERE b.as_of = d.arrival_date), 0) AS gold_revenue
FROM days d
"""

# Query name -> SQL, for every job whose result the SQL above states.
SQL_BY_JOB = {
    "silver_trips": SILVER_TRIPS_SQL,
    "trip_grain": TRIP_GRAIN_SQL,
    "silver_customers": silver_entity_sql("customers"),
    "silver_drivers": silver_entity_sql("drivers"),
    "silver_locations": silver_entity_sql("locations"),
    "silver_payments": silver_entity_sql("payments"),
    "silver_vehicles": silver_entity_sql("vehicles"),
    "silver_customers_incremental": incremental_silver_sql("customers"),
    "payment_incremental_upsert": incremental_silver_sql("payments"),
    "customer_history": history_sql("customers"),
    "driver_history": history_sql("drivers"),
    "location_history": history_sql("locations"),
    "payment_history": history_sql("payments"),
    "vehicle_history": history_sql("vehicles"),
    "dim_customers": dimension_sql("customers"),
    "dim_driver": dimension_sql("drivers"),
    "dim_locations": dimension_sql("locations"),
    "dim_payments": dimension_sql("payments"),
    "dim_vehicles": dimension_sql("vehicles"),
    "dim_date": DIM_DATE_SQL,
    "fact_trips": FACT_TRIPS_SQL,
    "fact_trips_point_in_time": FACT_TRIPS_POINT_IN_TIME_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "peak_hour": PEAK_HOUR_SQL,
    "revenue_by_make": REVENUE_BY_MAKE_SQL,
    "integrity_summary": INTEGRITY_SUMMARY_SQL,
    "daily_revenue_by_location": DAILY_REVENUE_BY_LOCATION_SQL,
    "monthly_revenue_trend": MONTHLY_REVENUE_TREND_SQL,
    "driver_summary": DRIVER_SUMMARY_SQL,
    "revenue_by_payment_channel": REVENUE_BY_PAYMENT_CHANNEL_SQL,
    "trip_anomalies": TRIP_ANOMALIES_SQL,
    "late_trip_arrivals": LATE_TRIP_ARRIVALS_SQL,
    "check_key_counts": CHECK_KEY_COUNTS_SQL,
    "check_required": CHECK_REQUIRED_SQL,
    "check_orphans": CHECK_ORPHANS_SQL,
    "check_non_negative": CHECK_NON_NEGATIVE_SQL,
    "audit_duplicates": AUDIT_DUPLICATES_SQL,
    "audit_unknown_members": AUDIT_UNKNOWN_MEMBERS_SQL,
    "audit_null_keys": AUDIT_NULL_KEYS_SQL,
    "audit_match_rate": AUDIT_MATCH_RATE_SQL,
    "reconcile_layers": RECONCILE_LAYERS_SQL,
    "expect_unique": EXPECT_UNIQUE_SQL,
    "expect_not_null": EXPECT_NOT_NULL_SQL,
    "expect_relationship": EXPECT_RELATIONSHIP_SQL,
    "customer_contact_clean": CUSTOMER_CONTACT_CLEAN_SQL,
    "dedup_composite_key": DEDUP_COMPOSITE_KEY_SQL,
    "trip_quarantine": TRIP_QUARANTINE_SQL,
    "rejected_stale_updates": REJECTED_STALE_UPDATES_SQL,
    "warehouse_incremental_reconciliation": WAREHOUSE_INCREMENTAL_RECONCILIATION_SQL,
}


# ---------------------------------------------------------------- feed audits, attribution, integrity

FEED_ORDER = (("trip_feed", ["trip_id", "customer_id", "driver_id", "vehicle_id", "start_location", "payment_method",
                             "payment_ref", "trip_start_time", "trip_end_time", "distance_km", "fare_amount",
                             "source_file"]),
              ("payment_feed", ENTITY_SQL["payments"][2]), ("customer_feed", ENTITY_SQL["customers"][2]),
              ("driver_feed", ENTITY_SQL["drivers"][2]), ("vehicle_feed", ENTITY_SQL["vehicles"][2]),
              ("location_feed", ENTITY_SQL["locations"][2]))

FEED_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, '{c}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS null_count, "
    f"COUNT(DISTINCT {c}) AS distinct_count FROM {t}"
    for t, cols in FEED_ORDER for c in cols)


def entity_feed_audit_sql(entity: str) -> str:
    """Stale rows by brute force: a newer change time of the same id arrived on an earlier day."""
    table, key, cols, *_ = ENTITY_SQL[entity]
    data = ", ".join(c for c in cols if c != "source_file")
    day_r = ARRIVAL_DAY.replace("source_file", "r.source_file")
    day_s = ARRIVAL_DAY.replace("source_file", "s.source_file")
    return f"""
SELECT '{entity}' AS entity, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE {key} IS NULL) AS null_key_rows,
  COUNT(*) FILTER (WHERE last_updated_timestamp IS NULL) AS null_time_rows,
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {data} FROM {table})) AS repeat_rows,
  (SELECT COUNT(DISTINCT {key}) FROM (
     SELECT {key}, last_updated_timestamp FROM (SELECT DISTINCT {data} FROM {table})
     WHERE {key} IS NOT NULL AND last_updated_timestamp IS NOT NULL
     GROUP BY 1, 2 HAVING COUNT(*) > 1)) AS tied_keys,
  (SELECT COUNT(*) FROM {table} r WHERE r.{key} IS NOT NULL AND r.last_updated_timestamp IS NOT NULL
     AND EXISTS (SELECT 1 FROM {table} s WHERE s.{key} = r.{key}
                 AND s.last_updated_timestamp > r.last_updated_timestamp AND {day_s} < {day_r})) AS stale_rows
FROM {table}
"""


ENTITY_FEED_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({entity_feed_audit_sql(e)})" for e in ("customers", "drivers", "vehicles", "locations", "payments"))

TRIP_ENTITY_ID = {
    "customers": "CAST(t.customer_id AS VARCHAR)",
    "drivers": "CAST(t.driver_id AS VARCHAR)",
    "locations": "t.pickup_location_id",
    "payments": "CAST(t.payment_ref AS VARCHAR)",
    "vehicles": "CAST(t.vehicle_id AS VARCHAR)",
}


def _late_rows_sql(entity: str) -> str:
    table, key, *_ = ENTITY_SQL[entity]
    tid = TRIP_ENTITY_ID[entity]
    return f"""
SELECT '{entity}' AS dimension,
  COUNT(*) FILTER (WHERE {tid} IS NULL) AS null_id_trips,
  COUNT(*) FILTER (WHERE {tid} IS NOT NULL AND f.id IS NULL) AS missing_trips,
  COUNT(*) FILTER (WHERE f.id IS NOT NULL AND t.trip_start_time < f.first_seen) AS late_trips,
  COUNT(*) FILTER (WHERE {tid} IS NOT NULL AND f.id IS NOT NULL
                   AND NOT COALESCE(t.trip_start_time < f.first_seen, FALSE)) AS on_time_trips
FROM ({TRIP_GRAIN_SQL}) t
LEFT JOIN (SELECT CAST({key} AS VARCHAR) AS id, MIN(last_updated_timestamp) AS first_seen FROM {table}
           WHERE {key} IS NOT NULL GROUP BY 1) f ON {tid} = f.id
"""


LATE_DIMENSION_ROWS_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({_late_rows_sql(e)})" for e in DIMENSION_ENTITIES)

FACT_TRIPS_POINT_IN_TIME_UNBACKDATED_SQL = _fact_sql(lambda e: versioned_dimension_sql(e, False),
                                                     "CAST(t.payment_ref AS VARCHAR)")


def _unknown_sql(entity: str) -> str:
    sk = DIM_SQL[entity][1]
    miss = f"{sk} = {UNKNOWN_SK_SQL}"
    return f"""
SELECT '{entity}' AS dimension,
  (SELECT COUNT(*) FROM fw WHERE {miss}) AS unknown_trips_without,
  (SELECT COALESCE(SUM(fare_amount), 0) FROM fw WHERE {miss}) AS unknown_revenue_without,
  (SELECT COUNT(*) FROM fb WHERE {miss}) AS unknown_trips_with,
  (SELECT COALESCE(SUM(fare_amount), 0) FROM fb WHERE {miss}) AS unknown_revenue_with
"""


UNKNOWN_REVENUE_BACKDATING_SQL = (
    f"WITH fw AS ({FACT_TRIPS_POINT_IN_TIME_UNBACKDATED_SQL}), fb AS ({FACT_TRIPS_POINT_IN_TIME_SQL})\n"
    + "\nUNION ALL\n".join(_unknown_sql(e) for e in DIMENSION_ENTITIES))


def _attribution_sql(entity: str) -> str:
    sk = DIM_SQL[entity][1]
    return f"""
SELECT '{entity}' AS dimension,
  COUNT(*) FILTER (WHERE v.is_current = FALSE) AS past_version_trips,
  COALESCE(SUM(f.fare_amount) FILTER (WHERE v.is_current = FALSE), 0) AS past_version_revenue,
  COUNT(*) FILTER (WHERE v.is_current) AS current_version_trips,
  COUNT(*) FILTER (WHERE v.{sk} IS NULL) AS unknown_trips
FROM fb f LEFT JOIN ({versioned_dimension_sql(entity)}) v ON f.{sk} = v.{sk}
"""


HISTORY_VS_CURRENT_ATTRIBUTION_SQL = (
    f"WITH fb AS ({FACT_TRIPS_POINT_IN_TIME_SQL})\n"
    + "\nUNION ALL\n".join(_attribution_sql(e) for e in DIMENSION_ENTITIES))


def _integrity_sql(entity: str) -> str:
    _, key, *_ = ENTITY_SQL[entity]
    return f"""
WITH h AS (SELECT *, ROW_NUMBER() OVER () AS vid FROM ({history_sql(entity)}))
SELECT '{entity}' AS history, (SELECT COUNT(*) FROM h) AS versions, (SELECT COUNT(DISTINCT {key}) FROM h) AS ids,
  (SELECT COUNT(*) FROM (SELECT {key} FROM h WHERE valid_to IS NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS multi_open_ids,
  (SELECT COUNT(*) FROM h a JOIN h b ON a.{key} = b.{key} AND a.vid < b.vid
     WHERE a.valid_from IS NOT NULL AND b.valid_from IS NOT NULL
       AND a.valid_from < COALESCE(b.valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
       AND b.valid_from < COALESCE(a.valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
       AND COALESCE(a.valid_to > a.valid_from, TRUE) AND COALESCE(b.valid_to > b.valid_from, TRUE)) AS overlapping_pairs,
  (SELECT COUNT(*) FROM h WHERE valid_to <= valid_from) AS empty_versions
"""


HISTORY_INTEGRITY_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({_integrity_sql(e)})" for e in DIMENSION_ENTITIES)

DIM_KEY_COLLISIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS dimension, {DIM_SQL[e][1]} AS sk, COUNT(*) AS id_count FROM ({dimension_sql(e)}) "
    f"GROUP BY 2 HAVING COUNT(*) > 1" for e in DIMENSION_ENTITIES)

SQL_BY_JOB.update({
    "feed_profile": FEED_PROFILE_SQL,
    "entity_feed_audit": ENTITY_FEED_AUDIT_SQL,
    "late_dimension_rows": LATE_DIMENSION_ROWS_SQL,
    "unknown_revenue_backdating": UNKNOWN_REVENUE_BACKDATING_SQL,
    "history_vs_current_attribution": HISTORY_VS_CURRENT_ATTRIBUTION_SQL,
    "history_integrity": HISTORY_INTEGRITY_SQL,
    "dim_key_collisions": DIM_KEY_COLLISIONS_SQL,
})


PAYMENT_STATUS_TRANSITIONS_SQL = _walk_sql("payments") + """
, applied AS (
  SELECT d.payment_id, d.arrival_day, d.payment_status,
         ROW_NUMBER() OVER (PARTITION BY d.payment_id ORDER BY d.j) AS nth,
         LAG(d.payment_status) OVER (PARTITION BY d.payment_id ORDER BY d.j) AS before
  FROM dayrows d JOIN walk w ON d.payment_id = w.k AND d.j = w.j WHERE w.applied)
SELECT arrival_day AS arrival_date, before AS from_payment_status, payment_status AS to_payment_status,
       COUNT(*) AS ids
FROM applied WHERE nth > 1 AND before IS DISTINCT FROM payment_status GROUP BY 1, 2, 3
"""

SQL_BY_JOB["payment_status_transitions"] = PAYMENT_STATUS_TRANSITIONS_SQL


DRIVER_RATING_DRIFT_SQL = f"""
WITH v AS (
  SELECT driver_id, driver_rating,
         FIRST_VALUE(driver_rating) OVER w AS first_r, LAST_VALUE(driver_rating) OVER w AS last_r,
         ROW_NUMBER() OVER (PARTITION BY driver_id ORDER BY valid_from ASC NULLS FIRST) AS nth,
         LAG(driver_rating) OVER (PARTITION BY driver_id ORDER BY valid_from ASC NULLS FIRST) AS before
  FROM ({history_sql('drivers')}) h
  WINDOW w AS (PARTITION BY driver_id ORDER BY valid_from ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT driver_id, COUNT(*) AS versions, MAX(first_r) AS first_driver_rating, MAX(last_r) AS latest_driver_rating,
       COUNT(*) FILTER (WHERE nth > 1 AND before IS DISTINCT FROM driver_rating) AS driver_rating_changes
FROM v GROUP BY driver_id
"""

SQL_BY_JOB["driver_rating_drift"] = DRIVER_RATING_DRIFT_SQL


RIDER_ACTIVITY_SEGMENTS_SQL = f"""
WITH r AS (
  SELECT customer_sk, CAST(year(timezone('UTC', trip_start_time)) AS INTEGER) AS year,
         CAST(month(timezone('UTC', trip_start_time)) AS INTEGER) AS month, COUNT(*) AS trips
  FROM ({FACT_TRIPS_SQL}) f WHERE trip_start_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month,
       CASE WHEN trips = 1 THEN '1' WHEN trips <= 5 THEN '2-5' WHEN trips <= 20 THEN '6-20' ELSE 'over 20' END
         AS segment,
       COUNT(*) AS riders, SUM(trips) AS trips
FROM r GROUP BY 1, 2, 3
"""

SQL_BY_JOB["rider_activity_segments"] = RIDER_ACTIVITY_SEGMENTS_SQL


# Two loads of the rider feed: arrival days up to the cut, then the rest.
SECOND_LOAD_AFTER = "2023-12-31"
_FIRST_LOAD = f"{ARRIVAL_DAY} <= DATE '{SECOND_LOAD_AFTER}'"
_SECOND_LOAD = f"{ARRIVAL_DAY} > DATE '{SECOND_LOAD_AFTER}'"
_TWO_LOADS = f"""
WITH t AS ({silver_entity_sql('customers', _FIRST_LOAD)}),
s AS ({silver_entity_sql('customers', _SECOND_LOAD)}),
pick AS (
  SELECT COALESCE(t.customer_id, s.customer_id) AS id,
         t.customer_id IS NULL OR (s.customer_id IS NOT NULL
           AND COALESCE(s.last_updated_timestamp >= t.last_updated_timestamp, FALSE)) AS take_s
  FROM t FULL OUTER JOIN s ON t.customer_id = s.customer_id),
u AS (
  SELECT s.* FROM s JOIN pick ON s.customer_id = pick.id WHERE take_s
  UNION ALL
  SELECT t.* FROM t JOIN pick ON t.customer_id = pick.id WHERE NOT take_s)"""

CDC_UPSERT_CUSTOMERS_SQL = _TWO_LOADS + "\nSELECT * FROM u\n"

_VERSION_TEXT = ("CAST(customer_id AS VARCHAR) || '|' || COALESCE(strftime(timezone('UTC', valid_from), "
                 "'%Y-%m-%d %H:%M:%S'), '')")
SCD2_SNAPSHOT_CUSTOMERS_SQL = _TWO_LOADS + f""",
h1 AS (SELECT t.*, last_updated_timestamp AS valid_from FROM t),
v AS (
  SELECT h1.*, CASE WHEN u.last_updated_timestamp > h1.valid_from THEN u.last_updated_timestamp END AS valid_to
  FROM h1 LEFT JOIN u ON h1.customer_id = u.customer_id
  UNION ALL
  SELECT u.*, u.last_updated_timestamp AS valid_from, CAST(NULL AS TIMESTAMPTZ) AS valid_to
  FROM u LEFT JOIN h1 ON u.customer_id = h1.customer_id
  WHERE h1.customer_id IS NULL OR COALESCE(u.last_updated_timestamp > h1.valid_from, FALSE))
SELECT *, {_VERSION_TEXT} AS version_id FROM v
"""

SQL_BY_JOB["cdc_upsert_customers"] = CDC_UPSERT_CUSTOMERS_SQL
SQL_BY_JOB["scd2_snapshot_customers"] = SCD2_SNAPSHOT_CUSTOMERS_SQL


# ---------------------------------------------------------------- trips in time

_TIMED_TRIPS = f"""
SELECT * FROM ({TRIP_GRAIN_SQL}) g
WHERE trip_end_time > trip_start_time AND trip_end_time <= trip_start_time + INTERVAL 24 HOURS
"""

DOUBLE_BOOKED_TRIPS_SQL = f"""
WITH t AS ({_TIMED_TRIPS}),
met AS (
  SELECT a.trip_id, a.driver_id, a.vehicle_id, a.fare_amount,
         COALESCE(a.driver_id = b.driver_id, FALSE) AS same_driver, COALESCE(a.vehicle_id = b.vehicle_id, FALSE) AS same_vehicle
  FROM t a JOIN t b ON a.trip_start_time < b.trip_end_time AND b.trip_start_time < a.trip_end_time AND a.trip_id <> b.trip_id)
SELECT trip_id, driver_id, vehicle_id, COUNT(*) FILTER (same_driver) AS driver_conflicts,
       COUNT(*) FILTER (same_vehicle) AS vehicle_conflicts, fare_amount
FROM met WHERE same_driver OR same_vehicle GROUP BY trip_id, driver_id, vehicle_id, fare_amount
"""

DRIVER_SHIFTS_SQL = f"""
WITH t AS (
  SELECT *, MAX(trip_end_time) OVER (PARTITION BY driver_id ORDER BY trip_start_time, trip_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM ({_TIMED_TRIPS}) x WHERE driver_id IS NOT NULL),
s AS (
  SELECT *, SUM(CASE WHEN latest IS NULL OR trip_start_time > latest + INTERVAL 8 HOURS THEN 1 ELSE 0 END)
              OVER (PARTITION BY driver_id ORDER BY trip_start_time, trip_id) AS shift,
         GREATEST(0, epoch_us(trip_end_time) - epoch_us(GREATEST(trip_start_time, COALESCE(latest, trip_start_time)))) AS busy
  FROM t)
SELECT driver_id, MIN(trip_start_time) AS shift_start, MAX(trip_end_time) AS shift_end, COUNT(*) AS trips,
       CAST(SUM(busy) // 1000000 AS BIGINT) AS busy_seconds,
       CAST((epoch_us(MAX(trip_end_time)) - epoch_us(MIN(trip_start_time)) - SUM(busy)) // 1000000 AS BIGINT) AS idle_seconds,
       CAST(COALESCE(SUM(fare_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM s GROUP BY driver_id, shift
"""

RIDER_RETENTION_SQL = f"""
WITH r AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', {_utc_date('trip_start_time')}) AS DATE) AS month
  FROM ({TRIP_GRAIN_SQL}) g
  WHERE customer_id IS NOT NULL AND {_utc_date('trip_start_time')} BETWEEN DATE '2010-01-01' AND DATE '2030-12-31'),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM r GROUP BY 1),
n AS (SELECT cohort_month, COUNT(*) AS cohort_riders FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_riders,
       COUNT(*) AS active_riders, COUNT(*) / cohort_riders AS retention
FROM r JOIN c USING (customer_id) JOIN n USING (cohort_month) GROUP BY cohort_month, months_since, cohort_riders
"""

SQL_BY_JOB["double_booked_trips"] = DOUBLE_BOOKED_TRIPS_SQL
SQL_BY_JOB["driver_shifts"] = DRIVER_SHIFTS_SQL
SQL_BY_JOB["rider_retention"] = RIDER_RETENTION_SQL
