"""Typed access to the parquet tables of a data folder.

Each reader is lazy: Catalyst prunes the columns a job does not use and pushes its filters
into the parquet scan, so returning whole tables costs nothing until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 24 columns of a search-log row, in export order, with their types.
SEARCH_LOG_SCHEMA = T.StructType([
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("site_name", T.IntegerType()),
    T.StructField("posa_continent", T.IntegerType()),
    T.StructField("user_location_country", T.IntegerType()),
    T.StructField("user_location_region", T.IntegerType()),
    T.StructField("user_location_city", T.IntegerType()),
    T.StructField("orig_destination_distance", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("is_mobile", T.IntegerType()),
    T.StructField("is_package", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("srch_ci", T.StringType()),
    T.StructField("srch_co", T.StringType()),
    T.StructField("srch_adults_cnt", T.IntegerType()),
    T.StructField("srch_children_cnt", T.IntegerType()),
    T.StructField("srch_rm_cnt", T.IntegerType()),
    T.StructField("srch_destination_id", T.IntegerType()),
    T.StructField("srch_destination_type_id", T.IntegerType()),
    T.StructField("is_booking", T.IntegerType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("hotel_continent", T.IntegerType()),
    T.StructField("hotel_country", T.IntegerType()),
    T.StructField("hotel_market", T.IntegerType()),
    T.StructField("hotel_cluster", T.IntegerType()),
])
SEARCH_LOG_COLUMNS = [f.name for f in SEARCH_LOG_SCHEMA.fields]

# Columns a request shares with the history (the history minus is_booking, cnt, hotel_cluster).
REQUEST_COLUMNS = ["id"] + SEARCH_LOG_COLUMNS[:18] + ["hotel_continent", "hotel_country", "hotel_market"]

# Numeric columns of the search log (all but the time and the two stay-date texts).
NUMERIC_COLUMNS = [c for c in SEARCH_LOG_COLUMNS if c not in ("date_time", "srch_ci", "srch_co")]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def request_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_truth")


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_lines")
