"""Builders for small hand-made search-log and request tables."""

from __future__ import annotations

import datetime as dt

from tiercast.sources.tables import SEARCH_LOG_SCHEMA

REQUEST_SCHEMA_FIELDS = ["id"] + [f.name for f in SEARCH_LOG_SCHEMA.fields][:18] + [
    "hotel_continent", "hotel_country", "hotel_market"]

DEFAULTS = dict(
    date_time=dt.datetime(2014, 1, 1, 12, 0, 0), site_name=2, posa_continent=3, user_location_country=66,
    user_location_region=100, user_location_city=1, orig_destination_distance=None, user_id=1, is_mobile=0,
    is_package=0, channel=1, srch_ci="2014-02-01", srch_co="2014-02-03", srch_adults_cnt=2,
    srch_children_cnt=0, srch_rm_cnt=1, srch_destination_id=10, srch_destination_type_id=1, is_booking=0,
    cnt=1, hotel_continent=2, hotel_country=50, hotel_market=500, hotel_cluster=0)


def history(spark, rows: list[dict]):
    data = [tuple({**DEFAULTS, **r}[f.name] for f in SEARCH_LOG_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, SEARCH_LOG_SCHEMA)


def requests(spark, rows: list[dict]):
    from pyspark.sql import types as T

    fields = [T.StructField("id", T.LongType())] + [
        f for f in SEARCH_LOG_SCHEMA.fields if f.name in REQUEST_SCHEMA_FIELDS]
    schema = T.StructType(fields)
    base = {**DEFAULTS, "date_time": dt.datetime(2015, 1, 1, 12, 0, 0)}
    data = [tuple({**base, **r}[f.name] for f in fields) for r in rows]
    return spark.createDataFrame(data, schema)
