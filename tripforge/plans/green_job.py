"""The green trips job: raw month -> clean, binned, geocoded, encoded trips
plus the lookup table that records every imputation and code, loaded into
the warehouse.

The steps run in a fixed order because each statistic is fitted on the rows
that survive the steps before it.  Every fitted step is one global aggregate
whose few scalars return as literals; the trips themselves only pass through
narrow projections and filters, one whole-row shuffle (deduplication), and
broadcast joins to dimensions bounded by the zone count.  The table is cut
from its lineage after deduplication and at each stage boundary by writing
it to shared storage, so a lost executor recomputes at most one stage.

The job is also runnable in stages that resume from stored outputs:
clean (pre-encoding table) -> geocode (location dimension) -> integrate and
load (encoded table, lookup, warehouse) -> dashboard tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions.columns import col, nan_to_null
from tripforge.functions.dates import parse_timestamp_text
from tripforge.operators import binning, clean, dedup, encode, enrich, features, impute, outliers
from tripforge.operators.joins import is_small
from tripforge.plans import dashboard
from tripforge.plans.green_profile import AMOUNT_PARTS
from tripforge.plans.green_repairs import (PAYMENT_CATEGORIES, impute_unknown_payments, known_payment_mode,
                                           mark_unknown_payments)
from tripforge.session import cut_lineage, job_dir
from tripforge.sources.files import VersionedTable, is_complete, materialize, parquet_sink, write_once
from tripforge.sources.tables import (GREEN_RAW, gazetteer, green_lookup, green_trips, green_warehouse, table_path,
                                     zone_coordinates)
from tripforge.sources.warehouse import load_tables

# Raw green names and the names the clean table uses.
RENAMES = {
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "store_and_fwd_flag": "store_and_fwd",
    "pu_location": "pickup_location",
    "do_location": "dropoff_location",
}

# Allowed values of the charge columns during the first and second repair.
EXTRA_FIRST_PASS = [0.5, 0.0, -0.5, 1.0, -1.0, 83.0]
EXTRA_SECOND_PASS = [0.5, 0.0, 1.0, -0.5, -1.0]
MTA_ALLOWED = [0.5, 0.0, -0.5]
SURCHARGE_ALLOWED = [0.3, 0.0, -0.3]

# Bin labels of the discretised amounts.
FIVE_LABELS = ["low", "medium-low", "medium", "medium-high", "high"]
THREE_LABELS = ["low", "medium", "high"]

# Categories of the one-hot columns, in sorted order; the first is dropped.  They are
# fixed, so that every month's table has the same columns.
ONE_HOT_CATEGORIES = {
    "vendor": ["Creative Mobile Technologies, LLC", "VeriFone Inc."],
    "store_and_fwd": ["N", "Y"],
    "payment_type": PAYMENT_CATEGORIES,
    "rate_type": ["Group ride", "Harbor airport", "Inland airport", "Negotiated fare", "Out of county", "Standard rate", "Unknown"],
    "trip_type": ["Dispatch", "Street-hail"],
}
LABEL_COLUMNS = ["pickup_location", "dropoff_location"]

# Warehouse table names of the loaded month.
TRIPS_TABLE = "green_taxi_01_2016"
LOOKUP_TABLE = "lookup_green_taxi_01_2016"


@dataclass
class GreenJobConfig:
    """Parameters of one monthly run."""
    month_start: str = "2016-01-01"
    month_end: str = "2016-01-31"
    weeks: int = 5
    toll_threshold: float = 10.0
    trips_table: str = TRIPS_TABLE
    lookup_table: str = LOOKUP_TABLE
    database: str | None = None


@dataclass
class Lookup:
    """Lookup rows collected along the job, in the order they were logged."""
    rows: list = field(default_factory=list)

    def add(self, rows):
        self.rows.extend(rows)


# ---------------------------------------------------------------- ingest

def valid_times(pickup: Column, dropoff: Column) -> Column:
    """Whether a raw trip's pickup is a valid time, and its dropoff one or null."""
    return parse_timestamp_text(pickup).isNotNull() & (dropoff.isNull() | parse_timestamp_text(dropoff).isNotNull())


def split_valid_times(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rename and type the raw trips; rows whose pickup is missing or malformed,
    or whose dropoff is present but malformed, go to quarantine with their raw
    text.  NaN becomes NULL."""
    named = clean.normalize_names(raw, RENAMES)
    times = ["pickup_datetime", "dropoff_datetime"]
    ok = valid_times(*map(col, times))
    typed = nan_to_null(clean.parse_timestamps(named.filter(ok), times))
    quarantine = named.filter(~ok)
    return typed, quarantine


def ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed trips and the quarantined rows under ``out_dir``."""
    typed, quarantine = split_valid_times(raw)
    parquet_sink(typed, f"{out_dir}/trips")
    parquet_sink(quarantine, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/trips"), spark.read.parquet(f"{out_dir}/quarantine")


def green_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw green trips, quarantining rows whose times fail to parse."""
    raw = spark.read.schema(GREEN_RAW).parquet(table_path(data_dir, "green_trips"))
    return ingest(spark, raw, job_dir(spark, "green_raw_ingest"))[0]


# ---------------------------------------------------------------- cleaning (pre-encoding)

def clean_trips(typed: DataFrame, config: GreenJobConfig, lookup: Lookup, scratch: str | None = None) -> DataFrame:
    """Steps from deduplication to the seven-day bins, on typed trips.

    The deduplicated trips - the one whole-row shuffle - are written once
    (to ``scratch`` as Parquet, else as a checkpoint); every later fit reads
    only the columns it needs from that copy."""
    df = dedup.dedup_rows(typed).drop("ehail_fee", "congestion_surcharge")
    df = materialize(df, scratch) if scratch else cut_lineage(df)

    # Both modes in one pass: the payment steps before the imputation do not
    # touch passenger_count, and the passenger mode ignores the payment.
    df, payment_rows = mark_unknown_payments(df)
    modes = df.agg(F.mode(col("passenger_count"), True).alias("p"), known_payment_mode().alias("m")).first()
    if modes["p"] is not None:
        df = df.withColumn("passenger_count", F.coalesce(col("passenger_count"), F.lit(modes["p"]).cast("double")))
        lookup.add([("passenger_count", impute.NULL_TEXT, impute.lookup_text(modes["p"]))])
    df, rows = impute.fill_zero(df, "extra")
    lookup.add(rows)
    lookup.add(payment_rows)
    df, rows = impute_unknown_payments(df, modes["m"])
    lookup.add(rows)
    df = df.withColumn("passenger_count", col("passenger_count").cast("int"))

    df = clean.enforce_domain(df, "extra", "total_amount", EXTRA_FIRST_PASS)
    df = clean.enforce_domain(df, "mta_tax", "total_amount", MTA_ALLOWED)
    df = clean.enforce_domain(df, "improvement_surcharge", "total_amount", SURCHARGE_ALLOWED)
    df = clean.drop_value(df, "trip_type", "Unknown")
    df = clean.set_where_equal(df, "improvement_surcharge", 0.3, "trip_type", "Street-hail")
    df = clean.set_where_equal(df, "improvement_surcharge", -0.3, "trip_type", "Street-hail")
    df = clean.update_where(df, (col("tip_amount") > 0) & ~col("payment_type").eqNullSafe(F.lit("Credit card")),
                            {"payment_type": "Credit card"})
    df = clean.drop_total_mismatch(df, AMOUNT_PARTS, "total_amount")
    df = clean.drop_where_all(df, [("total_amount", 0), ("trip_distance", 0)])
    df = clean.update_where(
        df, (col("vendor") == F.lit("Creative Mobile Technologies, LLC")) & (col("total_amount") == 0),
        {"rate_type": "Negotiated fare", "payment_type": "No charge", "trip_type": "Dispatch"})
    df = clean.drop_where_all(df, [("total_amount", 0), ("vendor", "VeriFone Inc.")])
    df = clean.update_where(df, (col("rate_type") == F.lit("Group ride")) & (col("passenger_count") == 1),
                            {"passenger_count": F.lit(2)})
    df, rows = clean.replace_value(df, "trip_distance", 0.0, -1.0)
    lookup.add(rows)
    df = clean.filter_date_range(df, "pickup_datetime", config.month_start, config.month_end)
    df = clean.fix_value(df, "passenger_count", 666, 6)
    df = clean.enforce_domain(df, "extra", "total_amount", EXTRA_SECOND_PASS)

    # Each repair rewrites only its own column and the total, which no other
    # repair's statistics read: quartiles in one pass, then all means in one.
    iqr_columns = [("trip_distance", None), ("fare_amount", "total_amount"), ("tip_amount", "total_amount")]
    fences = outliers.fit_fences(df, [c for c, _ in iqr_columns])
    means = outliers.fit_inlier_means(df, fences, {"tolls_amount": config.toll_threshold})
    for c, total in iqr_columns:
        df = outliers.apply_outlier_mean(df, c, fences[c], means[c], total)
    df = outliers.apply_threshold_mean(df, "tolls_amount", means["tolls_amount"], config.toll_threshold, "total_amount")

    ranges = binning.fit_ranges(df, ["trip_distance", "fare_amount", "tip_amount", "total_amount", "pickup_datetime"])
    for c, labels in [("trip_distance", FIVE_LABELS), ("fare_amount", FIVE_LABELS), ("tip_amount", THREE_LABELS),
                      ("total_amount", FIVE_LABELS)]:
        df = binning.bin_equal_width(df, c, len(labels), f"{c}_discretized", labels, ranges[c])
    return binning.bin_seven_day(df, "pickup_datetime", config.weeks, "week_number", "date_range",
                                 ranges["pickup_datetime"][0])


# ---------------------------------------------------------------- geocode, encode, features

def coordinate_dimension(pre: DataFrame, places: DataFrame, stored: DataFrame | None) -> DataFrame:
    return enrich.location_dimension(pre, LABEL_COLUMNS, places, stored)


def encode_trips(spark: SparkSession, pre: DataFrame, coords: DataFrame, lookup: Lookup) -> tuple[DataFrame, DataFrame]:
    """Coordinates, one-hot flags, per-role label codes and derived features;
    returns the encoded trips and the full lookup table."""
    small = is_small(coords)
    df = enrich.attach_coordinates(pre, "pickup_location", "pickup", coords, small=small)
    df = enrich.attach_coordinates(df, "dropoff_location", "dropoff", coords, small=small)
    for c, categories in ONE_HOT_CATEGORIES.items():
        df = encode.encode_one_hot(df, c, categories)
    vocab = cut_lineage(encode.label_vocabulary(pre, LABEL_COLUMNS))
    df = encode.encode_with_vocabulary(df, vocab, LABEL_COLUMNS)
    df = features.trip_duration_hours(df, "pickup_datetime", "dropoff_datetime")
    df = features.weekend_flag(df, "pickup_datetime")
    df = features.average_speed(df)
    return df, encode.lookup_frame(spark, lookup.rows, vocab)


# ---------------------------------------------------------------- staged run

@dataclass
class StagePaths:
    root: str
    trips_table: str = TRIPS_TABLE
    lookup_table: str = LOOKUP_TABLE

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def deduplicated(self) -> str:
        return f"{self.root}/deduplicated"

    @property
    def pre_encoding(self) -> str:
        return f"{self.root}/pre_encoding"

    @property
    def pre_lookup(self) -> str:
        return f"{self.root}/pre_encoding_lookup"

    @property
    def coordinates(self) -> str:
        return f"{self.root}/coordinates"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"

    @property
    def clean(self) -> str:
        """The clean trips, written straight into their warehouse table."""
        return f"{self.warehouse}/{self.trips_table}"

    @property
    def lookup(self) -> str:
        return f"{self.warehouse}/{self.lookup_table}"

    @property
    def dashboard(self) -> str:
        return f"{self.root}/dashboard"


def clean_stage(spark: SparkSession, raw: DataFrame, paths: StagePaths, config: GreenJobConfig) -> DataFrame:
    """Stage 1: typed trips -> pre-encoding table and the lookup rows so far,
    reused when already stored."""
    if is_complete(spark, paths.pre_encoding) and is_complete(spark, paths.pre_lookup):
        return spark.read.parquet(paths.pre_encoding)
    typed, quarantine = split_valid_times(raw)
    lookup = Lookup()
    pre = clean_trips(typed, config, lookup, paths.deduplicated)
    parquet_sink(quarantine, paths.quarantine)
    parquet_sink(encode.lookup_frame(spark, lookup.rows), paths.pre_lookup)
    parquet_sink(pre, paths.pre_encoding)
    return spark.read.parquet(paths.pre_encoding)


def geocode_stage(spark: SparkSession, pre: DataFrame, places: DataFrame, paths: StagePaths,
                  stored: DataFrame | None = None) -> DataFrame:
    """Stage 2: the coordinate dimension of every trip location."""
    return write_once(spark, paths.coordinates, lambda: coordinate_dimension(pre, places, stored))[0]


def integrate_stage(spark: SparkSession, pre: DataFrame, coords: DataFrame, paths: StagePaths,
                    config: GreenJobConfig) -> DataFrame:
    """Stage 3: encode the trips and load them and the lookup into the
    warehouse.  The encoded trips are written once, directly as the warehouse
    table; a table already committed by an earlier run is left untouched."""
    if is_complete(spark, paths.clean) and is_complete(spark, paths.lookup):
        tables = {config.trips_table: spark.read.parquet(paths.clean),
                  config.lookup_table: spark.read.parquet(paths.lookup)}
    else:
        lookup = Lookup(rows=[tuple(r) for r in spark.read.parquet(paths.pre_lookup).collect()])
        trips, table = encode_trips(spark, pre, coords, lookup)
        tables = {config.lookup_table: table, config.trips_table: trips}
    return load_tables(spark, tables, paths.warehouse, config.database)


DASHBOARD_TABLES = {
    "distance_histogram": dashboard.distance_histogram,
    "passenger_counts": lambda t, r: dashboard.passenger_counts(t),
    "payment_counts": lambda t, r: t.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trip_count")),
    "tip_vs_total": dashboard.tip_vs_total,
    "distance_vs_fare": dashboard.distance_vs_fare,
    "distance_by_passengers": lambda t, r: dashboard.distance_by_passengers(t),
}


def dashboard_stage(spark: SparkSession, pre: DataFrame, paths: StagePaths) -> dict[str, DataFrame]:
    """Stage 4: the dashboard tables from the pre-encoding trips; the chart
    ranges are fitted once, and only when some table still has to be built."""
    ranges: dict = {}

    def build(make):
        if not ranges:
            ranges.update(dashboard.fit_chart_ranges(pre))
        return make(pre, ranges)

    return {name: write_once(spark, f"{paths.dashboard}/{name}", lambda m=make: build(m))[0]
            for name, make in DASHBOARD_TABLES.items()}


def run_staged(spark: SparkSession, raw: DataFrame, places: DataFrame, root: str,
               stored_coordinates: DataFrame | None = None, config: GreenJobConfig | None = None) -> DataFrame:
    """All four stages in order, each resuming from its stored output.  Returns
    one row per stored table: stage, table, row count."""
    config = config or GreenJobConfig()
    paths = StagePaths(root, config.trips_table, config.lookup_table)
    pre = clean_stage(spark, raw, paths, config)
    coords = geocode_stage(spark, pre, places, paths, stored_coordinates)
    loaded = integrate_stage(spark, pre, coords, paths, config)
    boards = dashboard_stage(spark, pre, paths)
    parts = [
        spark.read.parquet(paths.pre_encoding).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("clean").alias("stage"), F.lit("pre_encoding").alias("table_name"), "row_count"),
        coords.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("geocode").alias("stage"), F.lit("coordinates").alias("table_name"), "row_count"),
        loaded.select(F.lit("integrate_load").alias("stage"), "table_name", "row_count"),
    ]
    parts += [t.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit("dashboard").alias("stage"), F.lit(name).alias("table_name"), "row_count")
              for name, t in boards.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(GREEN_RAW).parquet(table_path(data_dir, "green_trips"))


def green_pre_encoding_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pre-encoding table: cleaned, repaired, filtered, outlier-free,
    binned trips."""
    paths = StagePaths(job_dir(spark, "green_pre_encoding"))
    return clean_stage(spark, _raw(spark, data_dir), paths, GreenJobConfig())


def clean_month(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Clean, geocode, encode and load the month under ``root``; returns the loaded
    trips and their lookup table."""
    paths, config = StagePaths(root), GreenJobConfig()
    pre = clean_stage(spark, _raw(spark, data_dir), paths, config)
    coords = geocode_stage(spark, pre, gazetteer(spark, data_dir), paths, zone_coordinates(spark, data_dir))
    integrate_stage(spark, pre, coords, paths, config).collect()
    return spark.read.parquet(paths.clean), spark.read.parquet(paths.lookup)


def green_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean, encoded month as loaded into the warehouse."""
    return clean_month(spark, data_dir, job_dir(spark, "green_clean_job"))[0]


def green_clean_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup table of the cleaning job: one row per imputation, replacement
    and location code.  Neither needs the coordinates of the places."""
    paths = StagePaths(job_dir(spark, "green_clean_lookup"))
    pre = clean_stage(spark, _raw(spark, data_dir), paths, GreenJobConfig())
    logged = [tuple(r) for r in spark.read.parquet(paths.pre_lookup).collect()]
    return encode.lookup_frame(spark, logged, encode.label_vocabulary(pre, LABEL_COLUMNS))


def staged_green_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four stages with resumable outputs; one row per stored table."""
    return run_staged(spark, _raw(spark, data_dir), gazetteer(spark, data_dir),
                      job_dir(spark, "staged_green_run"), zone_coordinates(spark, data_dir))


def update_coordinates(spark: SparkSession, trips: DataFrame, places: DataFrame, store_root: str,
                       seed: DataFrame | None = None) -> DataFrame:
    """Extend the stored coordinate table with the trips' new locations and
    store the result as its new version.  The current version (or ``seed``
    when nothing is stored yet) is kept unchanged."""
    store = VersionedTable(spark, store_root)
    current = store.read()
    stored = current if current is not None else seed
    dim = enrich.location_dimension(trips, ["pu_location", "do_location"], places, stored)
    return store.replace(dim)


def green_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate table of every green location, reusing stored coordinates."""
    return update_coordinates(spark, green_trips(spark, data_dir), gazetteer(spark, data_dir),
                              job_dir(spark, "green_location_dimension"), zone_coordinates(spark, data_dir))


def green_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean trips and lookup into two warehouse tables, once."""
    root = job_dir(spark, "green_warehouse_load")
    return load_tables(spark, {TRIPS_TABLE: green_warehouse(spark, data_dir),
                               LOOKUP_TABLE: green_lookup(spark, data_dir)}, root)


VALID_TIMES_CONDITION = r"""
      regexp_full_match(lpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND (lpep_dropoff_datetime IS NULL OR (regexp_full_match(lpep_dropoff_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       AND try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
"""

GREEN_RAW_INGEST_SQL = r"""
SELECT vendor,
       try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       store_and_fwd_flag AS store_and_fwd, rate_type, pu_location AS pickup_location, do_location AS dropoff_location,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge
FROM green_trips
WHERE """ + VALID_TIMES_CONDITION + "\n"

GREEN_LOCATION_DIMENSION_SQL = """
WITH l AS (
  SELECT pu_location AS location FROM green_trips WHERE pu_location IS NOT NULL
  UNION SELECT do_location FROM green_trips WHERE do_location IS NOT NULL
), fresh AS (SELECT location FROM l WHERE location NOT IN (SELECT location FROM zone_coordinates))
SELECT location, latitude, longitude FROM zone_coordinates
UNION ALL
SELECT f.location,
       CASE WHEN p.place IS NOT NULL THEN p.latitude ELSE b.latitude END,
       CASE WHEN p.place IS NOT NULL THEN p.longitude ELSE b.longitude END
FROM fresh f LEFT JOIN gazetteer p ON p.place = f.location
             LEFT JOIN gazetteer b ON b.place = split_part(f.location, ',', 1)
"""

GREEN_WAREHOUSE_LOAD_SQL = """
SELECT 'green_taxi_01_2016' AS table_name, count(*) AS row_count FROM green_warehouse
UNION ALL
SELECT 'lookup_green_taxi_01_2016', count(*) FROM green_lookup
"""
