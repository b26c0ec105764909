"""Other recommenders built from the same ranked lookups: plain row counts, booking-only
counts, click-discounted counts, two-grain destination lookups, and ways to combine or
compare lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.operators.ranking import Lookup, LookupPlan, attach, build_lookups, group_lists, merge_first
from tiercast.plans import sinks
from tiercast.plans.tiers import TIER_A, TIER_A_SQL, TIER_B1, TIER_B2, TIER_B_SQL, TIER_USER_LEAK, TIER_USER_LEAK_SQL
from tiercast.session import materialize, sized_shuffles
from tiercast.sources.tables import search_log, search_requests

CITY = "user_location_city"
DIST = "orig_destination_distance"
DEST = "srch_destination_id"
COUNTRY = "hotel_country"
MARKET = "hotel_market"
DEST_KEY = (DEST, COUNTRY, MARKET)
PLACE = ("user_location_country", "user_location_region", CITY)


def _lists(history: DataFrame, requests: DataFrame, lookups: list[Lookup], offset: int, name: str) -> DataFrame:
    """Grouped lists of `lookups` with group and lookup numbers shifted by `offset`, so lists
    built from different history tables can be merged in one order."""
    plan = LookupPlan(lookups)
    stats, ranked = build_lookups(history, plan, name, requests)
    grouped = group_lists(attach(requests, stats, ranked, plan), plan)
    return grouped.select("id", (F.col("group_no") + offset).alias("group_no"),
                          (F.col("lookup_no") + offset).alias("lookup_no"), "gpos", "cluster", "score")


def _merged(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return merge_first(out).select("id", F.col("pos").cast("int"), "cluster")


def distance_key(col: str = DIST) -> F.Column:
    """The distance scaled by 1e5 and truncated to an integer, as an equi-join key."""
    return (F.col(col) * F.lit(100000.0)).cast("bigint")


def recommend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-count lookups: city and distance key, destination-market, then destination and
    country ranked by how many distinct finer keys hold the cluster."""
    log = search_log(spark, data_dir).withColumn("dkey", distance_key())
    requests = search_requests(spark, data_dir).withColumn("dkey", distance_key())
    with sized_shuffles(log, requests):
        return materialize(counted_recommendations(log, requests), "recommend_counts")


def counted_recommendations(log: DataFrame, requests: DataFrame) -> DataFrame:
    """`recommend_counts` for any log and requests that have the distance key `dkey`."""
    first = _lists(log, requests, [Lookup("city_dkey", (CITY, "dkey"), "rows", k=5, order="plain"),
                                   Lookup("dest_market", DEST_KEY, "rows", k=10, order="plain")], 0, "counts")
    # one row per distinct finer key: counting rows then counts the distinct keys
    by_dest = log.select(DEST, "hotel_cluster", COUNTRY, MARKET).distinct()
    dest = _lists(by_dest, requests, [Lookup("dest", (DEST,), "rows", k=10, order="plain")], 2, "counts_dest")
    by_country = log.select(COUNTRY, "hotel_cluster", DEST, MARKET).distinct()
    country = _lists(by_country, requests, [Lookup("country", (COUNTRY,), "rows", k=10, order="plain")], 3,
                     "counts_country")
    return _merged([first, dest, country])


def recommend_counts_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings at the same user place and distance, then the destination's most booked."""
    booked = "is_booking = 1"
    lookups = [Lookup("place_distance", PLACE + (DIST,), "rows", k=5, history_where=booked, order="plain"),
               Lookup("dest", (DEST,), "rows", k=5, history_where=booked, order="plain")]
    return _merged([_lists(search_log(spark, data_dir), search_requests(spark, data_dir), lookups, 0,
                           "counts_simple")])


def recommend_discounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts with clicks discounted (0.15 at destination keys, 0.167 at the country key);
    the city-distance key counts only the last history year (2014). Five entries per list
    are enough: lists hold distinct clusters, so five of one list already fill the answer,
    which also makes 'consult the destination only while short of five' automatic."""
    lookups = [Lookup("city_distance", (CITY, DIST), "disc150", k=5, history_where="year(date_time) = 2014",
                      order="plain"),
               Lookup("dest_market", DEST_KEY, "disc150", k=5, order="plain"),
               Lookup("dest", (DEST,), "disc150", k=5, order="plain"),
               Lookup("country", (COUNTRY,), "disc167", k=5, order="plain")]
    return _merged([_lists(search_log(spark, data_dir), search_requests(spark, data_dir), lookups, 0,
                           "discounted")])


GRAIN_LOOKUPS = [Lookup("fine", DEST_KEY, "w1", k=5, order="plain"),
                 Lookup("coarse", (DEST,), "w1", k=5, order="plain")]


def multi_gran_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination lookup at two grains from one history pass, attached to requests."""
    lists = _lists(search_log(spark, data_dir), search_requests(spark, data_dir), GRAIN_LOOKUPS, 0, "grains")
    grain = F.element_at(F.array(F.lit("fine"), F.lit("coarse")), F.col("group_no") + 1)
    return lists.select("id", grain.alias("grain"), F.col("gpos").cast("int").alias("pos"), "cluster", "score")


def destination_lookup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination and marker ('country/market', or '*' for all its rows): the first
    five clusters by summed w1, joined by spaces."""
    plan = LookupPlan(GRAIN_LOOKUPS)
    _, ranked = build_lookups(search_log(spark, data_dir), plan, "destination_map")
    marker = F.when(F.col("lookup_no") == 0, F.concat_ws("/", F.col(COUNTRY).cast("string"),
                                                         F.col(MARKET).cast("string"))).otherwise(F.lit("*"))
    rows = ranked.select(DEST, marker.alias("marker"), "pos", "cluster")
    lists = sinks.joined_clusters(rows.withColumn("id", F.struct(DEST, "marker"))).select(
        F.col("id")[DEST].alias(DEST), F.col("id")["marker"].alias("marker"), "clusters")
    return lists


def prefer_first_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: tier A's list where it has one, otherwise the user-leak list."""
    lists = _lists(search_log(spark, data_dir), search_requests(spark, data_dir), [TIER_A, TIER_USER_LEAK], 0,
                   "prefer")
    has_first = F.max(F.when(F.col("group_no") == 0, 1).otherwise(0)).over(Window.partitionBy("id"))
    return (lists.withColumn("_f", has_first)
            .where((F.col("group_no") == 0) | (F.col("_f") == 0))
            .select("id", F.col("gpos").cast("int").alias("pos"), "cluster", "score",
                    F.when(F.col("group_no") == 0, "first").otherwise("second").alias("source")))


def three_way_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: tier A, user-leak and tier B lists side by side as text."""
    log, requests = search_log(spark, data_dir), search_requests(spark, data_dir)
    with sized_shuffles(log, requests):
        return materialize(lists_side_by_side(log, requests), "three_way_compare")


def lists_side_by_side(log: DataFrame, requests: DataFrame) -> DataFrame:
    """(id, a, u, b): the lists of tier A, the user leak and tier B as text, for every request."""
    lists = _lists(log, requests, [TIER_A, TIER_USER_LEAK, TIER_B1, TIER_B2], 0, "compare")

    def joined(g: int) -> F.Column:
        entries = F.array_sort(F.collect_list(F.when(F.col("group_no") == g, F.struct("gpos", "cluster"))))
        return F.array_join(F.transform(entries, lambda x: x["cluster"].cast("string")), " ")

    per_id = lists.groupBy("id").agg(joined(0).alias("a"), joined(1).alias("u"), joined(2).alias("b"))
    return (requests.select("id").join(per_id, "id", "left")
            .select("id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("a", "u", "b")]))


def choice_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tier-A lists with exactly one vs several clusters, and (city, distance) keys
    of the history holding one vs several distinct clusters."""
    log = search_log(spark, data_dir)
    lists = _lists(log, search_requests(spark, data_dir), [TIER_A], 0, "choices")
    sizes = lists.groupBy("id").agg(F.count(F.lit(1)).alias("k"))
    shares = sizes.agg(F.try_divide(F.count(F.when(F.col("k") == 1, 1)).cast("double"),
                                    F.count(F.lit(1)).cast("double")).alias("share_one"),
                       F.try_divide(F.count(F.when(F.col("k") > 1, 1)).cast("double"),
                                    F.count(F.lit(1)).cast("double")).alias("share_many"))
    keys = (log.where(F.col(DIST).isNotNull()).groupBy(CITY, DIST)
            .agg(F.count_distinct("hotel_cluster").alias("k"))
            .agg(F.count(F.when(F.col("k") == 1, 1)).alias("keys_one"),
                 F.count(F.when(F.col("k") > 1, 1)).alias("keys_many")))
    return shares.crossJoin(keys)


# Reference SQL (DuckDB).
_W0 = "CAST((year(date_time) - 2012) * 365 + dayofyear(date_time) AS BIGINT)"
_W1 = f"CAST({_W0} AS HUGEINT) * {_W0} * {_W0} * (6 + 19 * is_booking)"


def _list_sql(n: int, keys: tuple[str, ...], measure: str, source: str, k: int, rwhere: str = "") -> str:
    return f"""
SELECT * FROM (
  SELECT r.id, {n} AS list, a.hotel_cluster AS cluster, a.s,
         row_number() OVER (PARTITION BY r.id ORDER BY a.s DESC, a.hotel_cluster) AS p
  FROM (SELECT *, CAST(trunc(orig_destination_distance * 100000) AS BIGINT) AS dkey FROM search_requests) r
  JOIN (SELECT {", ".join(keys)}, hotel_cluster, {measure} AS s FROM {source}
        WHERE {" AND ".join(f"{c} IS NOT NULL" for c in keys)} GROUP BY ALL) a
  ON {" AND ".join(f"r.{c} = a.{c}" for c in keys)} {rwhere}) WHERE p <= {k}"""


def _merge_sql(lists: list[str]) -> str:
    return f"""
WITH lists AS ({" UNION ALL ".join(lists)}),
firsts AS (SELECT id, cluster, min(list * 100 + p) AS o FROM lists GROUP BY id, cluster)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY o) AS INTEGER) AS pos, cluster
FROM firsts QUALIFY pos <= 5
"""


_LOG_DKEY = "(SELECT *, CAST(trunc(orig_destination_distance * 100000) AS BIGINT) AS dkey FROM search_log)"
RECOMMEND_COUNTS_SQL = _merge_sql([
    _list_sql(1, (CITY, "dkey"), "count(*)", _LOG_DKEY, 5),
    _list_sql(2, DEST_KEY, "count(*)", "search_log", 10),
    _list_sql(3, (DEST,), "count(*)", "(SELECT DISTINCT srch_destination_id, hotel_cluster, hotel_country, "
                                      "hotel_market FROM search_log)", 10),
    _list_sql(4, (COUNTRY,), "count(*)", "(SELECT DISTINCT hotel_country, hotel_cluster, srch_destination_id, "
                                         "hotel_market FROM search_log)", 10),
])

RECOMMEND_COUNTS_SIMPLE_SQL = _merge_sql([
    _list_sql(1, PLACE + (DIST,), "count(*)", "(SELECT * FROM search_log WHERE is_booking = 1)", 5),
    _list_sql(2, (DEST,), "count(*)", "(SELECT * FROM search_log WHERE is_booking = 1)", 5),
])

_DISC = "sum(CASE WHEN is_booking = 1 THEN 1000 ELSE {c} END)"
RECOMMEND_DISCOUNTED_SQL = _merge_sql([
    _list_sql(1, (CITY, DIST), _DISC.format(c=150), "(SELECT * FROM search_log WHERE year(date_time) = 2014)", 5),
    _list_sql(2, DEST_KEY, _DISC.format(c=150), "search_log", 5),
    _list_sql(3, (DEST,), _DISC.format(c=150), "search_log", 5),
    _list_sql(4, (COUNTRY,), _DISC.format(c=167), "search_log", 5),
])

MULTI_GRAN_LOOKUP_SQL = f"""
SELECT id, CASE list WHEN 1 THEN 'fine' ELSE 'coarse' END AS grain, CAST(p AS INTEGER) AS pos, cluster,
       CAST(s AS DOUBLE) / 48627125.0 AS score
FROM ({_list_sql(1, DEST_KEY, f"sum({_W1})", "search_log", 5)}
      UNION ALL {_list_sql(2, (DEST,), f"sum({_W1})", "search_log", 5)})
"""

DESTINATION_LOOKUP_MAP_SQL = f"""
WITH a AS (
  SELECT srch_destination_id, concat_ws('/', hotel_country, hotel_market) AS marker, hotel_cluster,
         sum({_W1}) AS s
  FROM search_log WHERE srch_destination_id IS NOT NULL AND hotel_country IS NOT NULL
    AND hotel_market IS NOT NULL GROUP BY srch_destination_id, hotel_country, hotel_market, hotel_cluster
  UNION ALL
  SELECT srch_destination_id, '*', hotel_cluster, sum({_W1}) FROM search_log
  WHERE srch_destination_id IS NOT NULL GROUP BY srch_destination_id, hotel_cluster),
r AS (SELECT *, row_number() OVER (PARTITION BY srch_destination_id, marker ORDER BY s DESC, hotel_cluster) AS p
      FROM a)
SELECT srch_destination_id, marker, string_agg(CAST(hotel_cluster AS VARCHAR), ' ' ORDER BY p) AS clusters
FROM r WHERE p <= 5 GROUP BY srch_destination_id, marker
"""

PREFER_FIRST_SOURCE_SQL = f"""
WITH a AS ({TIER_A_SQL}), u AS ({TIER_USER_LEAK_SQL})
SELECT id, pos, cluster, score, 'first' AS source FROM a
UNION ALL
SELECT id, pos, cluster, score, 'second' FROM u WHERE id NOT IN (SELECT id FROM a)
"""

THREE_WAY_COMPARE_SQL = f"""
WITH a AS ({TIER_A_SQL}), u AS ({TIER_USER_LEAK_SQL}), b AS ({TIER_B_SQL})
SELECT r.id,
  coalesce((SELECT string_agg(CAST(cluster AS VARCHAR), ' ' ORDER BY pos) FROM a WHERE a.id = r.id), '') AS a,
  coalesce((SELECT string_agg(CAST(cluster AS VARCHAR), ' ' ORDER BY pos) FROM u WHERE u.id = r.id), '') AS u,
  coalesce((SELECT string_agg(CAST(cluster AS VARCHAR), ' ' ORDER BY pos) FROM b WHERE b.id = r.id), '') AS b
FROM search_requests r
"""

CHOICE_FRACTIONS_SQL = f"""
WITH a AS ({TIER_A_SQL}),
s AS (SELECT id, count(*) AS k FROM a GROUP BY id),
keys AS (SELECT count(DISTINCT hotel_cluster) AS k FROM search_log WHERE orig_destination_distance IS NOT NULL
         GROUP BY user_location_city, orig_destination_distance)
SELECT (SELECT count(*) FILTER (WHERE k = 1) / count(*) FROM s) AS share_one,
       (SELECT count(*) FILTER (WHERE k > 1) / count(*) FROM s) AS share_many,
       (SELECT count(*) FILTER (WHERE k = 1) FROM keys) AS keys_one,
       (SELECT count(*) FILTER (WHERE k > 1) FROM keys) AS keys_many
"""
