"""Schemas of the raw tables and of the models built from them."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRIPS_RAW = _s(
    ("timestamp", StringType()), ("route", IntegerType()), ("link", IntegerType()),
    ("direction", IntegerType()), ("stt", DoubleType()), ("acc_stt", DoubleType()),
    ("tcs1", IntegerType()), ("tcs2", IntegerType()),
)

TRIP_ARRIVALS = StructType([StructField("batch_id", LongType(), True), *TRIPS_RAW.fields])

ROUTES = _s(
    ("route", IntegerType()), ("link", IntegerType()), ("direction", IntegerType()),
    ("tcs1", IntegerType()), ("tcs2", IntegerType()), ("wkt", StringType()),
)

JUNCTIONS = _s(("SiteID", IntegerType()), ("X", DoubleType()), ("Y", DoubleType()), ("Location", StringType()))

LANDING_LINES = _s(("file_path", StringType()), ("line_no", LongType()), ("line", StringType()))

FILTER_SETS = _s(
    ("set_id", LongType()), ("start_date", StringType()), ("end_date", StringType()),
    ("hour_lo", IntegerType()), ("hour_hi", IntegerType()), ("trip_type", StringType()),
    ("route", IntegerType()),
)

STG_TRIPS = _s(
    ("trip_timestamp", StringType()), ("route", IntegerType()), ("link", IntegerType()),
    ("direction", IntegerType()), ("stt", DoubleType()), ("acc_stt", DoubleType()),
    ("tcs1", IntegerType()), ("tcs2", IntegerType()),
)

FACT_TRIPS = _s(
    ("date", StringType()), ("time", StringType()), ("route", IntegerType()), ("trip_count", LongType()),
    ("avg_travel_time", DoubleType()), ("max_travel_time", DoubleType()), ("min_travel_time", DoubleType()),
    ("total_accumulated_stt", DoubleType()), ("trip_type", StringType()), ("junction_start", StringType()),
    ("junction_end", StringType()),
)

ANALYSIS_FRAME = _s(
    ("route", IntegerType()), ("date", DateType()), ("time", StringType()), ("avg_travel_time", DoubleType()),
    ("trip_count", LongType()), ("trip_type", StringType()), ("junction_start", StringType()),
    ("junction_end", StringType()), ("hour", IntegerType()), ("day_of_week", StringType()),
    ("link", IntegerType()), ("direction_name", StringType()),
)

# Raw tables by name, as loaded from landed files.
RAW_TABLES = {"trips_raw": TRIPS_RAW, "routes": ROUTES, "junctions": JUNCTIONS}

# Outputs of the landed-line cleaner.
LANDING_HEADERS = StructType([
    StructField("file_path", StringType(), True),
    StructField("header_fields", ArrayType(StringType(), True), True),
    StructField("header", StringType(), True),
    StructField("field_count", IntegerType(), True),
])
KEPT_LINES = _s(("file_path", StringType()), ("line_no", LongType()), ("clean_line", StringType()))
REJECTED_LINES = _s(
    ("file_path", StringType()), ("line_no", LongType()), ("line", StringType()),
    ("field_count", IntegerType()), ("expected_count", IntegerType()),
)
