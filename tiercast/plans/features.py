"""Date and stay features of requests and the nine-number vector the per-key models use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions import dates as D
from tiercast.sources.tables import search_requests

FEATURES = ["f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8", "f9"]


def stay_features(df: DataFrame) -> DataFrame:
    """Adds yy, month0, yfrac, unit, nights, lead, wfrac, kid to rows with a date_time and
    stay-date texts. Values needing a missing date are null; wfrac is null for nights <= 0."""
    ci = D.parse_stay_date("srch_ci")
    co = D.parse_stay_date("srch_co")
    with_dates = df.withColumn("_ci", ci).withColumn("_co", co)
    n = D.nights(F.col("_ci"), F.col("_co"))
    return (with_dates
            .withColumn("yy", D.two_digit_year())
            .withColumn("month0", D.month0())
            .withColumn("yfrac", D.year_fraction())
            .withColumn("unit", D.date_unit())
            .withColumn("nights", n.cast("int"))
            .withColumn("lead", D.lead_days("date_time", F.col("_ci")).cast("int"))
            .withColumn("wfrac", D.weekday_share(F.col("_ci"), F.col("nights")))
            .withColumn("kid", D.kid_fraction())
            .drop("_ci", "_co"))


def feature_columns(df: DataFrame) -> DataFrame:
    """f1..f9 = wfrac, unit, yfrac, lead/500, nights/10, adults, children, distance,
    min(channel, 9), all doubles; nulls stay null."""
    f = stay_features(df)
    return f.select("*",
                    F.col("wfrac").alias("f1"), F.col("unit").alias("f2"), F.col("yfrac").alias("f3"),
                    (F.col("lead") / F.lit(500.0)).alias("f4"), (F.col("nights") / F.lit(10.0)).alias("f5"),
                    F.col("srch_adults_cnt").cast("double").alias("f6"),
                    F.col("srch_children_cnt").cast("double").alias("f7"),
                    F.col("orig_destination_distance").cast("double").alias("f8"),
                    F.least(F.col("channel"), F.lit(9)).cast("double").alias("f9"))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: two-digit year, month, year fraction, date unit, nights, lead days,
    Sunday-to-Wednesday share of the stay and children share of the party."""
    return stay_features(search_requests(spark, data_dir)).select(
        "id", "yy", "month0", "yfrac", "unit", "nights", "lead", "wfrac", "kid")


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine model features of every request."""
    return feature_columns(search_requests(spark, data_dir)).select("id", *FEATURES)


def categorical_features(features: DataFrame, max_values: int = 4) -> DataFrame:
    """(feature, value, idx) for features with at most `max_values` distinct non-null
    values; idx ranks the values ascending from 0 (the indexing a vector indexer applies).
    Distinct (feature, value) pairs are counted per feature before any window, so windows
    only see the few values of categorical features."""
    long = features.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                                              for f in FEATURES]))).where(F.col("value").isNotNull())
    pairs = long.distinct()
    small = (pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("k"))
             .where(F.col("k") <= max_values).select("feature"))
    kept = pairs.join(F.broadcast(small), "feature")   # at most nine feature names
    w = Window.partitionBy("feature").orderBy("value")
    return kept.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the request vector with at most four distinct values, and their index."""
    return categorical_features(feature_columns(search_requests(spark, data_dir)))


# Reference SQL (DuckDB).
_DATE = ("CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
         "THEN try_strptime(trim({c}), '%Y-%m-%d')::DATE END")
_BASE = f"""
WITH d AS (
  SELECT *, {_DATE.format(c='srch_ci')} AS ci, {_DATE.format(c='srch_co')} AS co FROM search_requests),
n AS (SELECT *, CAST(datediff('day', ci, co) AS INTEGER) AS nights FROM d),
f AS (
  SELECT *, CAST(year(date_time) % 100 AS INTEGER) AS yy, CAST(month(date_time) - 1 AS INTEGER) AS month0,
         dayofyear(date_time) / 365.0 AS yfrac,
         (dayofyear(date_time) / 365.0 + year(date_time) - 2013) / 3.0 AS unit,
         CAST(datediff('day', CAST(date_time AS DATE), ci) AS INTEGER) AS lead,
         CASE WHEN nights > 0 THEN
           (SELECT count(*) FROM range(0, nights + 1) r(i) WHERE (dayofweek(ci) + i) % 7 < 4) / nights END AS wfrac,
         CASE WHEN srch_children_cnt + srch_adults_cnt <> 0
              THEN srch_children_cnt / (srch_children_cnt + srch_adults_cnt) END AS kid
  FROM n)
"""

REQUEST_FEATURES_SQL = _BASE + "SELECT id, yy, month0, yfrac, unit, nights, lead, wfrac, kid FROM f"

FEATURE_VECTOR_SQL = _BASE + """
SELECT id, wfrac AS f1, unit AS f2, yfrac AS f3, lead / 500.0 AS f4, nights / 10.0 AS f5,
       CAST(srch_adults_cnt AS DOUBLE) AS f6, CAST(srch_children_cnt AS DOUBLE) AS f7,
       orig_destination_distance AS f8, CAST(least(channel, 9) AS DOUBLE) AS f9
FROM f
"""
