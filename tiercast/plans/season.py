"""Clusters that people choose at a destination around the same time of year.

A history row counts for a request by how near its day of the year is, whatever the year. Days form a
circle, so late December is near early January. The history is first summed by day and cluster; range
windows over the days then give the weighted sums at the days that requests ask for. A key thus never
holds more rows than there are days and clusters, however busy it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions.weights import w2
from tiercast.sources.tables import search_log, search_requests

KEY = ["srch_destination_id", "hotel_country", "hotel_market"]
YEAR = 365


def season_day(time: str = "date_time") -> Column:
    """The day of the year, 1 to 365; the last day of a leap year counts as 365 too."""
    return F.least(F.dayofyear(time), F.lit(YEAR))


def season_lists(history: DataFrame, requests: DataFrame, reach: int = 45, k: int = 10) -> DataFrame:
    """(id, pos, cluster, score): per request, the clusters of its destination and market with the
    largest summed weight. A row `gap` days away weighs (reach + 1 - gap) times 2, or 10 for a booking,
    up to `reach` days; equal sums go by cluster. Rows with a null in the key match nothing."""
    daily = (history.where(F.col("hotel_cluster").isNotNull())
             .groupBy(*KEY, F.col("hotel_cluster").alias("cluster"), season_day().alias("day")).agg(F.sum(w2()).alias("w")))
    # days near the turn of the year are also laid out beyond its other end
    around = F.filter(F.array(F.col("day"), F.col("day") - YEAR, F.col("day") + YEAR),
                      lambda d: (d > -reach) & (d <= YEAR + reach))
    laid_out = daily.select(*KEY, "cluster", F.explode(around).alias("day"), "w", F.lit(False).alias("asked"))
    days = requests.select(*KEY, season_day().alias("day")).distinct()
    asked = days.join(daily.select(*KEY, "cluster").distinct(), KEY).select(
        *KEY, "cluster", "day", F.lit(0).cast("bigint").alias("w"), F.lit(True).alias("asked"))
    by_day = Window.partitionBy(*KEY, "cluster").orderBy("day")
    before, after = by_day.rangeBetween(-reach, 0), by_day.rangeBetween(1, reach)

    def total(column: Column, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    w, day = F.col("w"), F.col("day")
    score = ((reach + 1 - day) * total(w, before) + total(w * day, before)
             + (reach + 1 + day) * total(w, after) - total(w * day, after))
    best = Window.partitionBy(*KEY, "day").orderBy(F.desc("score"), "cluster")
    lists = (laid_out.unionByName(asked).withColumn("score", score).where(F.col("asked") & (F.col("score") > 0))
             .withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k))
    return (requests.select("id", *KEY, season_day().alias("day")).join(lists, [*KEY, "day"])
            .select("id", "pos", "cluster", "score"))


def recommend_in_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten clusters per request, by what people chose there within 45 days of its season."""
    return season_lists(search_log(spark, data_dir), search_requests(spark, data_dir))


# Reference SQL (DuckDB): every request next to every row of its key.
RECOMMEND_IN_SEASON_SQL = """
WITH h AS (SELECT *, least(dayofyear(date_time), 365) AS day FROM search_log),
r AS (SELECT *, least(dayofyear(date_time), 365) AS day FROM search_requests),
p AS (
  SELECT r.id, h.hotel_cluster, least(abs(h.day - r.day), 365 - abs(h.day - r.day)) AS gap, h.is_booking
  FROM r JOIN h USING (srch_destination_id, hotel_country, hotel_market)),
s AS (
  SELECT id, hotel_cluster, sum((46 - gap) * (2 + 8 * is_booking)) AS score
  FROM p WHERE gap <= 45 GROUP BY id, hotel_cluster),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, hotel_cluster) AS pos FROM s)
SELECT id, CAST(pos AS INTEGER) AS pos, hotel_cluster AS cluster, CAST(score AS BIGINT) AS score FROM k WHERE pos <= 10
"""
