"""Proximity lookups: nearest mean booking distance, geographic back-off and the history
rows nearest in time to a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions.weights import exact_sum_parts, exact_sum_total, w1_scaled
from tiercast.operators.evaluate import first_distinct
from tiercast.operators.ranking import Lookup, LookupPlan, attach, build_lookups, group_lists, merge_first
from tiercast.session import materialize
from tiercast.sources.tables import SEARCH_LOG_COLUMNS, search_log, search_requests

PLACE = ["user_location_country", "user_location_region", "user_location_city"]
DEST_KEY = ["srch_destination_id", "hotel_country", "hotel_market"]
BOOKED = "is_booking = 1"

GEO_LEVELS = ["city", "region", "country"]
GEO_LOOKUPS = [Lookup("city", tuple(PLACE), "rows", k=5, history_where=BOOKED, order="plain"),
               Lookup("region", tuple(PLACE[:2]), "rows", k=5, history_where=BOOKED, order="plain"),
               Lookup("country", tuple(PLACE[:1]), "rows", k=5, history_where=BOOKED, order="plain")]


def nearest_distance_lists(history: DataFrame, requests: DataFrame, band: float = 0.5) -> DataFrame:
    """(id, pos, cluster, gap): first the place's cluster whose mean booking distance is
    nearest to the request's (only if closer than `band`), then the place's clusters by
    bookings, five in all.

    The band join is an equi-join on the place with the distance test as a residual
    predicate, so each request meets only its own place's clusters (at most 100 rows).
    """
    bookings = history.where(F.col("is_booking") == 1)
    for c in PLACE:
        bookings = bookings.where(F.col(c).isNotNull())
    stats = bookings.groupBy(*PLACE, F.col("hotel_cluster").alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("orig_destination_distance").alias("mean"))
    req = requests.select("id", *PLACE, F.col("orig_destination_distance").alias("d"))
    for c in PLACE:
        req = req.where(F.col(c).isNotNull())
    gaps = (req.where(F.col("d").isNotNull()).join(stats, PLACE)
            .select("id", "cluster", F.abs(F.col("mean") - F.col("d")).alias("gap"))
            .where(F.col("gap") < band))
    nearest = (gaps.withColumn("_r", F.row_number().over(Window.partitionBy("id").orderBy("gap", "cluster")))
               .where(F.col("_r") == 1).select("id", F.lit(0).alias("ord"), "cluster", "gap"))
    w = Window.partitionBy(*PLACE).orderBy(F.col("n").desc(), F.col("cluster").asc())
    top = stats.withColumn("ord", F.row_number().over(w)).where(F.col("ord") <= 6)
    counts = req.join(top, PLACE).select("id", "ord", "cluster", F.lit(None).cast("double").alias("gap"))
    merged = first_distinct(nearest.unionByName(counts).repartition("id"), ["id"], ["ord"])
    return merged.select("id", F.col("pos").cast("int"), "cluster", "gap")


def nearest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest mean booking distance at the user's place, then the place's most booked."""
    return nearest_distance_lists(search_log(spark, data_dir), search_requests(spark, data_dir))


def _geo_lists(history: DataFrame, requests: DataFrame) -> DataFrame:
    plan = LookupPlan(GEO_LOOKUPS)
    stats, ranked = build_lookups(history, plan, "geo", requests)
    return group_lists(attach(requests, stats, ranked, plan), plan)


def geo_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most booked clusters at the user's city, then region, then country; five distinct."""
    merged = merge_first(_geo_lists(search_log(spark, data_dir), search_requests(spark, data_dir)))
    level = F.element_at(F.array(*[F.lit(x) for x in GEO_LEVELS]), F.col("group_no") + 1)
    return merged.select("id", F.col("pos").cast("int"), "cluster", level.alias("level"))


def recommend_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-distance pick and place counts, then the back-off lists; five distinct."""
    history, requests = search_log(spark, data_dir), search_requests(spark, data_dir)
    near = nearest_distance_lists(history, requests).select("id", F.lit(0).alias("group_no"),
                                                           F.col("pos").alias("gpos"), "cluster",
                                                           F.lit(0).alias("lookup_no"))
    geo = _geo_lists(history, requests).select("id", (F.col("group_no") + 1).alias("group_no"), "gpos",
                                               "cluster", (F.col("lookup_no") + 1).alias("lookup_no"))
    return merge_first(near.unionByName(geo)).select("id", F.col("pos").cast("int"), "cluster")


def days_in_reach(daily: DataFrame, asked: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """(keys, d, day, n): for each asked day `d` of a key, the days of `daily` (keys, day, n rows) that
    hold some of the `rows` rows up to `d` or of the `rows` rows after it."""
    both = daily.select(*keys, "day", "n", F.lit(False).alias("asks")).unionByName(
        asked.select(*keys, F.col("d").alias("day"), F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("asks")))
    # an asked day comes after the history of the same day
    by_day = Window.partitionBy(*keys).orderBy("day", "asks")
    ends = both.withColumn("end", F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    ends = ends.withColumn("start", F.col("end") - F.col("n"))
    day = F.when(~F.col("asks"), F.struct("day", "n"))
    earlier = Window.partitionBy(*keys).orderBy("end").rangeBetween(1 - rows, 0)
    later = Window.partitionBy(*keys).orderBy("start").rangeBetween(0, rows - 1)
    near = (ends.withColumn("earlier", F.collect_list(day).over(earlier))
            .withColumn("later", F.collect_list(day).over(later)).where("asks"))
    return near.select(*keys, F.col("day").alias("d"), F.explode(F.array_union("earlier", "later")).alias("at")) \
        .select(*keys, "d", "at.*")


def nearest_in_time(history: DataFrame, requests: DataFrame, keys: list[str] = DEST_KEY, rows: int = 50,
                    k: int = 10, min_rows: int = 10) -> DataFrame:
    """(id, pos, cluster, score): per request, the clusters of the `rows` history rows of its
    key nearest in days (ties: earlier time, then all columns), ranked by summed w1.

    Only keys with more than `min_rows` rows and more than one cluster take part. Work is
    per (key, request day), not per request. Running counts over a key's days tell which days
    hold the `rows` rows before and after a request day, and only those meet it: one or two for
    a busy key. They are ranked by distance (ties: the earlier day) and accumulated until
    `rows` rows are reached; full days contribute their pre-aggregated cluster sums, and of the
    one day cut in the middle the first rows are used, which are found once for all requests.
    """
    hist = history
    for c in keys:
        hist = hist.where(F.col(c).isNotNull())
    eligible = (hist.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("hotel_cluster").alias("c"))
                .where((F.col("n") > min_rows) & (F.col("c") > 1)).select(*keys))
    hist = hist.join(eligible, keys, "left_semi").withColumn("day", F.to_date("date_time"))
    req = requests
    for c in keys:
        req = req.where(F.col(c).isNotNull())
    req = req.select("id", *keys, F.to_date("date_time").alias("d"))
    req_days = req.select(*keys, "d").distinct()

    daily = hist.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*keys, "d").orderBy(F.abs(F.datediff("day", "d")), "day")
    before = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = materialize(days_in_reach(daily, req_days, keys, rows).withColumn("before", before)
                        .where(F.col("before") < rows)
                        .withColumn("take", F.least(F.col("n"), F.lit(rows) - F.col("before"))), "days_taken")

    per_day = hist.groupBy(*keys, "day", "hotel_cluster").agg(*exact_sum_parts(w1_scaled(), "w1"))
    full = (taken.where(F.col("take") == F.col("n")).select(*keys, "d", "day")
            .join(per_day, keys + ["day"])
            .select(*keys, "d", "hotel_cluster", exact_sum_total("w1").alias("exact")))
    cut = taken.where(F.col("take") < F.col("n")).select(*keys, "d", "day", "take")
    row_order = Window.partitionBy(*keys, "day").orderBy(
        "date_time", *[F.col(c).asc_nulls_first() for c in SEARCH_LOG_COLUMNS if c != "date_time"])
    cut_days = hist.join(cut.select(*keys, "day").distinct(), [*keys, "day"], "left_semi")
    first_rows = (cut_days.withColumn("_r", F.row_number().over(row_order)).where(F.col("_r") <= rows)
                  .select(*keys, "day", "_r", "hotel_cluster", w1_scaled().cast("decimal(38,0)").alias("exact")))
    partial = (cut.join(first_rows, keys + ["day"]).where(F.col("_r") <= F.col("take"))
               .select(*keys, "d", "hotel_cluster", "exact"))
    sums = full.unionByName(partial).groupBy(*keys, "d", "hotel_cluster").agg(F.sum("exact").alias("exact"))
    rank = Window.partitionBy(*keys, "d").orderBy(F.col("exact").desc(), F.col("hotel_cluster").asc())
    ranked = (sums.withColumn("pos", F.row_number().over(rank)).where(F.col("pos") <= k)
              .select(*keys, "d", "pos", F.col("hotel_cluster").alias("cluster"),
                      (F.col("exact").cast("double") / F.lit(365.0 ** 3)).alias("score")))
    return req.join(ranked, keys + ["d"]).select("id", F.col("pos").cast("int"), "cluster", "score")


def recommend_nearest_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the fifty history rows of the request's destination key nearest in date."""
    return nearest_in_time(search_log(spark, data_dir), search_requests(spark, data_dir))


# Reference SQL (DuckDB).
NEAREST_DISTANCE_SQL = """
WITH s AS (
  SELECT user_location_country, user_location_region, user_location_city, hotel_cluster AS cluster,
         count(*) AS n, avg(orig_destination_distance) AS mean
  FROM search_log WHERE is_booking = 1 AND user_location_country IS NOT NULL
    AND user_location_region IS NOT NULL AND user_location_city IS NOT NULL
  GROUP BY ALL),
r AS (SELECT * FROM search_requests WHERE user_location_country IS NOT NULL
      AND user_location_region IS NOT NULL AND user_location_city IS NOT NULL),
near AS (
  SELECT id, cluster, gap FROM (
    SELECT r.id, s.cluster, abs(s.mean - r.orig_destination_distance) AS gap,
           row_number() OVER (PARTITION BY r.id ORDER BY abs(s.mean - r.orig_destination_distance), s.cluster) AS k
    FROM r JOIN s USING (user_location_country, user_location_region, user_location_city)
    WHERE abs(s.mean - r.orig_destination_distance) < 0.5) WHERE k = 1),
cnt AS (
  SELECT r.id, s.cluster, row_number() OVER (PARTITION BY r.id ORDER BY s.n DESC, s.cluster) AS o
  FROM r JOIN s USING (user_location_country, user_location_region, user_location_city)),
lists AS (
  SELECT id, 0 AS o, cluster, gap FROM near
  UNION ALL
  SELECT c.id, c.o, c.cluster, NULL FROM cnt c
  WHERE NOT EXISTS (SELECT 1 FROM near WHERE near.id = c.id AND near.cluster = c.cluster))
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY o) AS INTEGER) AS pos, cluster, gap
FROM lists QUALIFY pos <= 5
"""

_GEO_LISTS_SQL = """
WITH b AS (SELECT * FROM search_log WHERE is_booking = 1),
l AS (
  SELECT r.id, 1 AS lvl, x.cluster, row_number() OVER (PARTITION BY r.id ORDER BY x.n DESC, x.cluster) AS p
  FROM search_requests r JOIN (
    SELECT user_location_country, user_location_region, user_location_city, hotel_cluster AS cluster,
           count(*) AS n FROM b
    WHERE user_location_country IS NOT NULL AND user_location_region IS NOT NULL
      AND user_location_city IS NOT NULL GROUP BY ALL) x
  USING (user_location_country, user_location_region, user_location_city)
  UNION ALL
  SELECT r.id, 2, x.cluster, row_number() OVER (PARTITION BY r.id ORDER BY x.n DESC, x.cluster)
  FROM search_requests r JOIN (
    SELECT user_location_country, user_location_region, hotel_cluster AS cluster, count(*) AS n FROM b
    WHERE user_location_country IS NOT NULL AND user_location_region IS NOT NULL GROUP BY ALL) x
  USING (user_location_country, user_location_region)
  UNION ALL
  SELECT r.id, 3, x.cluster, row_number() OVER (PARTITION BY r.id ORDER BY x.n DESC, x.cluster)
  FROM search_requests r JOIN (
    SELECT user_location_country, hotel_cluster AS cluster, count(*) AS n FROM b
    WHERE user_location_country IS NOT NULL GROUP BY ALL) x
  USING (user_location_country))
SELECT * FROM l WHERE p <= 5
"""

GEO_BACKOFF_SQL = f"""
WITH lists AS ({_GEO_LISTS_SQL}),
firsts AS (SELECT id, cluster, min(lvl * 100 + p) AS o, arg_min(lvl, lvl * 100 + p) AS lvl
           FROM lists GROUP BY id, cluster)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY o) AS INTEGER) AS pos, cluster,
       CASE lvl WHEN 1 THEN 'city' WHEN 2 THEN 'region' ELSE 'country' END AS level
FROM firsts QUALIFY pos <= 5
"""

RECOMMEND_GEO_SQL = f"""
WITH lists AS (
  SELECT id, pos AS o, cluster FROM ({NEAREST_DISTANCE_SQL})
  UNION ALL
  SELECT id, lvl * 100 + p, cluster FROM ({_GEO_LISTS_SQL})),
firsts AS (SELECT id, cluster, min(o) AS o FROM lists GROUP BY id, cluster)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY o) AS INTEGER) AS pos, cluster
FROM firsts QUALIFY pos <= 5
"""

_W0 = "CAST((year(h.date_time) - 2012) * 365 + dayofyear(h.date_time) AS BIGINT)"
RECOMMEND_NEAREST_IN_TIME_SQL = f"""
WITH h AS (
  SELECT * FROM search_log
  WHERE srch_destination_id IS NOT NULL AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL),
elig AS (
  SELECT srch_destination_id, hotel_country, hotel_market FROM h GROUP BY ALL
  HAVING count(*) > 10 AND count(DISTINCT hotel_cluster) > 1),
j AS (
  SELECT r.id, h.hotel_cluster, CAST({_W0} AS HUGEINT) * {_W0} * {_W0} * (6 + 19 * h.is_booking) AS w1,
         row_number() OVER (PARTITION BY r.id ORDER BY
           abs(datediff('day', CAST(h.date_time AS DATE), CAST(r.date_time AS DATE))), h.date_time,
           {", ".join(f"h.{c} NULLS FIRST" for c in SEARCH_LOG_COLUMNS if c != "date_time")}) AS rn
  FROM search_requests r
  JOIN h ON h.srch_destination_id = r.srch_destination_id AND h.hotel_country = r.hotel_country
   AND h.hotel_market = r.hotel_market
  JOIN elig e ON e.srch_destination_id = r.srch_destination_id AND e.hotel_country = r.hotel_country
   AND e.hotel_market = r.hotel_market),
s AS (
  SELECT id, hotel_cluster AS cluster, sum(w1) AS s,
         row_number() OVER (PARTITION BY id ORDER BY sum(w1) DESC, hotel_cluster) AS pos
  FROM j WHERE rn <= 50 GROUP BY id, hotel_cluster)
SELECT id, CAST(pos AS INTEGER) AS pos, cluster, CAST(s AS DOUBLE) / 48627125.0 AS score FROM s WHERE pos <= 10
"""
