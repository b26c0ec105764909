"""The cascade's tiers as lookups, and one job per tier.

Every tier ranks clusters by an exact summed weight, then by global popularity (sum of w0
over the history), then by cluster id, and hands each matching request its first ten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators.ranking import Lookup, tier_lists
from tiercast.sources.tables import search_log, search_requests

CITY = "user_location_city"
DIST = "orig_destination_distance"
USER = "user_id"
DEST = "srch_destination_id"
COUNTRY = "hotel_country"
MARKET = "hotel_market"
USER_DEST = (USER, DEST, COUNTRY, MARKET)

KNOWN = f"{DIST} IS NOT NULL"
UNKNOWN = f"{DIST} IS NULL"

# A: same user city and same known distance (nearly names the hotel), recency-booking weight.
TIER_A = Lookup("A", (CITY, DIST), "w1")
# B: the same user at the same destination and market. List 1 for requests without distance:
# rows from the request's city that also lack a distance. List 2: all the key's rows with a
# known distance, only when none of them comes from the request's city (the user moved).
TIER_B1 = Lookup("B1", USER_DEST + (CITY,), "w0", history_where=UNKNOWN, request_where=UNKNOWN, group="B")
TIER_B2 = Lookup("B2", USER_DEST, "w0", history_where=KNOWN,
                 absent_keys=USER_DEST + (CITY,), absent_where=KNOWN, group="B")
TIER_C0 = Lookup("C0", (DEST, COUNTRY, MARKET, "is_package"), "w1")
TIER_C = Lookup("C", (DEST, COUNTRY, MARKET), "w1")
TIER_D = Lookup("D", (DEST,), "w1")
TIER_E0 = Lookup("E0", (COUNTRY, "srch_destination_type_id"), "w2")
TIER_E = Lookup("E", (MARKET,), "w2")
TIER_F = Lookup("F", (), "w0", order="plain")
TIER_COUNTRY = Lookup("country", (COUNTRY,), "w2")
TIER_USER_LEAK = Lookup("user_leak", (USER, CITY, DIST), "w0")
BOOKED_KNOWN = f"is_booking = 1 AND {KNOWN}"
TIER_B_BOOKED = Lookup("B_booked", USER_DEST, "w0", history_where=BOOKED_KNOWN,
                       absent_keys=USER_DEST + (CITY,), absent_where=BOOKED_KNOWN)

# The final cascade, most specific first; B contributes two lookups to one tier.
CASCADE = [TIER_A, TIER_B1, TIER_B2, TIER_C0, TIER_C, TIER_D, TIER_E0, TIER_E, TIER_F]
CASCADE_TIERS = ["A", "B", "C0", "C", "D", "E0", "E", "F"]


def tier_output(history: DataFrame, requests: DataFrame, lookups: list[Lookup]) -> DataFrame:
    """(id, pos, cluster, score) of one tier."""
    return tier_lists(history, requests, lookups).select("id", F.col("pos").cast("int"), "cluster", "score")


def _job(lookups: list[Lookup]):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return tier_output(search_log(spark, data_dir), search_requests(spark, data_dir), lookups)
    return run


tier_a = _job([TIER_A])
tier_a.__doc__ = "Clusters of history rows with the request's user city and known distance, by w1."
tier_b = _job([TIER_B1, TIER_B2])
tier_b.__doc__ = "The same user's destination-market history: same-city unknown-distance rows, then known-distance rows when the user searches from another city."
tier_b_booked = _job([TIER_B_BOOKED])
tier_b_booked.__doc__ = "The same user's known-distance bookings at the destination-market key, when none came from the request's city."
tier_c0 = _job([TIER_C0])
tier_c0.__doc__ = "Clusters of the destination, hotel country, market and package flag, by w1."
tier_c = _job([TIER_C])
tier_c.__doc__ = "Clusters of the destination, hotel country and market, by w1."
tier_d = _job([TIER_D])
tier_d.__doc__ = "Clusters of the searched destination, by w1."
tier_e0 = _job([TIER_E0])
tier_e0.__doc__ = "Clusters of the hotel country and destination type, by w2."
tier_e = _job([TIER_E])
tier_e.__doc__ = "Clusters of the hotel market, by w2."
tier_country = _job([TIER_COUNTRY])
tier_country.__doc__ = "Clusters of the hotel country, by w2."
tier_user_leak = _job([TIER_USER_LEAK])
tier_user_leak.__doc__ = "The same user's rows from the same city at the same known distance, by w0."
tier_f = _job([TIER_F])
tier_f.__doc__ = "The ten globally most popular clusters for every request."


# Reference SQL (DuckDB dialect) stating what each tier returns, for tests.
_W0 = "CAST((year(date_time) - 2012) * 365 + dayofyear(date_time) AS BIGINT)"
_WEIGHT_SQL = {
    "w0": (f"{_W0}", "365.0"),
    "w1": (f"CAST({_W0} AS HUGEINT) * {_W0} * {_W0} * (6 + 19 * is_booking)", "48627125.0"),
    "w2": ("(2 + 8 * is_booking)", "1.0"),
}
_TIER_SQL = """
WITH pop AS (
  SELECT hotel_cluster, sum({w0}) AS pop FROM search_log GROUP BY hotel_cluster),
agg AS (
  SELECT {keys}, hotel_cluster, sum({weight}) AS s
  FROM search_log WHERE {not_null} {where}
  GROUP BY {keys}, hotel_cluster),
ranked AS (
  SELECT agg.*, row_number() OVER (
    PARTITION BY {keys} ORDER BY s DESC, pop.pop DESC, agg.hotel_cluster) AS pos
  FROM agg JOIN pop USING (hotel_cluster))
SELECT r.id, CAST(k.pos AS INTEGER) AS pos, k.hotel_cluster AS cluster,
       CAST(k.s AS DOUBLE) / {scale} AS score
FROM search_requests r JOIN ranked k ON {join}
WHERE k.pos <= 10
"""


def _tier_sql(keys: tuple[str, ...], weight: str, where: str = "") -> str:
    w, scale = _WEIGHT_SQL[weight]
    return _TIER_SQL.format(
        w0=_W0, keys=", ".join(keys), weight=w, scale=scale, where=where,
        not_null=" AND ".join(f"{k} IS NOT NULL" for k in keys),
        join=" AND ".join(f"r.{k} = k.{k}" for k in keys))


TIER_A_SQL = _tier_sql((CITY, DIST), "w1")
TIER_C0_SQL = _tier_sql((DEST, COUNTRY, MARKET, "is_package"), "w1")
TIER_C_SQL = _tier_sql((DEST, COUNTRY, MARKET), "w1")
TIER_D_SQL = _tier_sql((DEST,), "w1")
TIER_E0_SQL = _tier_sql((COUNTRY, "srch_destination_type_id"), "w2")
TIER_E_SQL = _tier_sql((MARKET,), "w2")
TIER_COUNTRY_SQL = _tier_sql((COUNTRY,), "w2")
TIER_USER_LEAK_SQL = _tier_sql((USER, CITY, DIST), "w0")

TIER_F_SQL = f"""
WITH pop AS (
  SELECT hotel_cluster, sum({_W0}) AS pop FROM search_log
  WHERE hotel_cluster IS NOT NULL GROUP BY hotel_cluster),
top AS (
  SELECT hotel_cluster, pop, row_number() OVER (ORDER BY pop DESC, hotel_cluster) AS pos FROM pop)
SELECT r.id, CAST(t.pos AS INTEGER) AS pos, t.hotel_cluster AS cluster, pop / 365.0 AS score
FROM search_requests r CROSS JOIN top t WHERE t.pos <= 10
"""

TIER_B_SQL = f"""
WITH pop AS (
  SELECT hotel_cluster, sum({_W0}) AS pop FROM search_log GROUP BY hotel_cluster),
l1 AS (
  SELECT user_id, srch_destination_id, hotel_country, hotel_market, user_location_city,
         hotel_cluster, sum({_W0}) AS s
  FROM search_log
  WHERE orig_destination_distance IS NULL AND user_id IS NOT NULL AND srch_destination_id IS NOT NULL
    AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL AND user_location_city IS NOT NULL
  GROUP BY ALL),
l2 AS (
  SELECT user_id, srch_destination_id, hotel_country, hotel_market, hotel_cluster, sum({_W0}) AS s
  FROM search_log
  WHERE orig_destination_distance IS NOT NULL AND user_id IS NOT NULL AND srch_destination_id IS NOT NULL
    AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL
  GROUP BY ALL),
known_city AS (
  SELECT DISTINCT user_id, srch_destination_id, hotel_country, hotel_market, user_location_city
  FROM search_log WHERE orig_destination_distance IS NOT NULL),
e1 AS (
  SELECT r.id, 1 AS list, l1.hotel_cluster, l1.s, row_number() OVER (
    PARTITION BY r.id ORDER BY l1.s DESC, pop.pop DESC, l1.hotel_cluster) AS p
  FROM search_requests r
  JOIN l1 ON r.user_id = l1.user_id AND r.srch_destination_id = l1.srch_destination_id
   AND r.hotel_country = l1.hotel_country AND r.hotel_market = l1.hotel_market
   AND r.user_location_city = l1.user_location_city
  JOIN pop ON pop.hotel_cluster = l1.hotel_cluster
  WHERE r.orig_destination_distance IS NULL),
e2 AS (
  SELECT r.id, 2 AS list, l2.hotel_cluster, l2.s, row_number() OVER (
    PARTITION BY r.id ORDER BY l2.s DESC, pop.pop DESC, l2.hotel_cluster) AS p
  FROM search_requests r
  JOIN l2 ON r.user_id = l2.user_id AND r.srch_destination_id = l2.srch_destination_id
   AND r.hotel_country = l2.hotel_country AND r.hotel_market = l2.hotel_market
  JOIN pop ON pop.hotel_cluster = l2.hotel_cluster
  WHERE NOT EXISTS (
    SELECT 1 FROM known_city c
    WHERE c.user_id = r.user_id AND c.srch_destination_id = r.srch_destination_id
      AND c.hotel_country = r.hotel_country AND c.hotel_market = r.hotel_market
      AND c.user_location_city = r.user_location_city)),
both_lists AS (
  SELECT id, hotel_cluster, s, row_number() OVER (PARTITION BY id ORDER BY list, p) AS pos
  FROM (SELECT * FROM e1 WHERE p <= 10 UNION ALL SELECT * FROM e2 WHERE p <= 10))
SELECT id, CAST(pos AS INTEGER) AS pos, hotel_cluster AS cluster, s / 365.0 AS score
FROM both_lists WHERE pos <= 10
"""

TIER_B_BOOKED_SQL = f"""
WITH pop AS (
  SELECT hotel_cluster, sum({_W0}) AS pop FROM search_log GROUP BY hotel_cluster),
b AS (
  SELECT * FROM search_log WHERE is_booking = 1 AND orig_destination_distance IS NOT NULL),
agg AS (
  SELECT user_id, srch_destination_id, hotel_country, hotel_market, hotel_cluster, sum({_W0}) AS s
  FROM b WHERE user_id IS NOT NULL AND srch_destination_id IS NOT NULL
    AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL
  GROUP BY ALL),
ranked AS (
  SELECT agg.*, row_number() OVER (
    PARTITION BY user_id, srch_destination_id, hotel_country, hotel_market
    ORDER BY s DESC, pop.pop DESC, agg.hotel_cluster) AS pos
  FROM agg JOIN pop USING (hotel_cluster))
SELECT r.id, CAST(k.pos AS INTEGER) AS pos, k.hotel_cluster AS cluster, k.s / 365.0 AS score
FROM search_requests r
JOIN ranked k ON r.user_id = k.user_id AND r.srch_destination_id = k.srch_destination_id
 AND r.hotel_country = k.hotel_country AND r.hotel_market = k.hotel_market
WHERE k.pos <= 10 AND NOT EXISTS (
  SELECT 1 FROM b WHERE b.user_id = r.user_id AND b.srch_destination_id = r.srch_destination_id
   AND b.hotel_country = r.hotel_country AND b.hotel_market = r.hotel_market
   AND b.user_location_city = r.user_location_city)
"""
