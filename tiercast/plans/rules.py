"""The rule recommender: seven ordered lookups with month-recency weights.

Lists, in order, with their weight and length (ties: cluster compared as text ascending):

1. same user city and known distance, m, 5
2. requests without distance: the user's bookings from the same city at the same
   destination and market that also lacked a distance, m, 4
3. the user's known-distance bookings at the destination and market, only when none came
   from the request's city (the user moved), m, 4
4. same destination, hotel country and market, m^3 * (6 + 19b), 5
5. same destination, same weight, 5
6. same hotel country, 2 + 8b, 5
7. everything, m, 5
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators.evaluate import first_distinct
from tiercast.operators.ranking import Lookup, LookupPlan, attach, build_lookups, group_lists, merge_first, tier_lists
from tiercast.plans import sinks
from tiercast.plans.tiers import CITY, COUNTRY, DEST, DIST, MARKET, USER, USER_DEST
from tiercast.session import run_dir
from tiercast.sources.tables import search_log, search_requests

BOOKED_UNKNOWN = f"is_booking = 1 AND {DIST} IS NULL"
BOOKED_KNOWN_CITY = f"is_booking = 1 AND {DIST} IS NOT NULL AND {CITY} IS NOT NULL"

RULE_CITY_DISTANCE = Lookup("r1", (CITY, DIST), "m", k=5, order="text")
RULE_USER_CITY_MISSING = Lookup("r2", (USER, CITY, DEST, COUNTRY, MARKET), "m", k=4, order="text",
                                history_where=BOOKED_UNKNOWN, request_where=f"{DIST} IS NULL")
RULE_USER_MOVED = Lookup("r3", USER_DEST, "m", k=4, order="text", history_where=BOOKED_KNOWN_CITY,
                         absent_keys=USER_DEST + (CITY,), absent_where=BOOKED_KNOWN_CITY)
RULE_DEST_MARKET = Lookup("r4", (DEST, COUNTRY, MARKET), "m3", k=5, order="text")
RULE_DEST = Lookup("r5", (DEST,), "m3", k=5, order="text")
RULE_COUNTRY = Lookup("r6", (COUNTRY,), "w2", k=5, order="text")
RULE_WORLD = Lookup("r7", (), "m", k=5, order="text")
RULES = [RULE_CITY_DISTANCE, RULE_USER_CITY_MISSING, RULE_USER_MOVED, RULE_DEST_MARKET, RULE_DEST,
         RULE_COUNTRY, RULE_WORLD]

PREFIX_VARIANTS = {"r1": 1, "r3": 3, "r4": 4, "r5": 5}


def rule_lists(history: DataFrame, requests: DataFrame) -> DataFrame:
    """(id, group_no, lookup_no, gpos, cluster, score, ...): every rule's list per request."""
    plan = LookupPlan(RULES)
    stats, ranked = build_lookups(history, plan, "rules", requests)
    return group_lists(attach(requests, stats, ranked, plan), plan)


def rule_recommendations(history: DataFrame, requests: DataFrame) -> DataFrame:
    merged = merge_first(rule_lists(history, requests), n=5)
    return merged.select("id", F.col("pos").cast("int"), "cluster", (F.col("group_no") + 1).cast("int").alias("rule"))


def recommend_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clusters per request by the seven rules; writes the CSV submission with header."""
    recs = rule_recommendations(search_log(spark, data_dir), search_requests(spark, data_dir))
    out = run_dir(spark, "recommend_rules")
    table = sinks.write_parquet(recs, f"{out}/recommendations")
    csv = sinks.joined_clusters(table).select("id", F.col("clusters").alias("hotel_cluster"))
    sinks.write_csv(csv, f"{out}/submission_csv")
    return table


def write_submission_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule recommendations as 'id,hotel_cluster' CSV with a header line. Each part
    file carries the header, so the folder reads back as one table."""
    recs = rule_recommendations(search_log(spark, data_dir), search_requests(spark, data_dir))
    joined = sinks.joined_clusters(recs)
    path = f"{run_dir(spark, 'write_submission_csv')}/submission"
    sinks.write_csv(joined.select("id", F.col("clusters").alias("hotel_cluster")), path)
    return (spark.read.csv(path, header=True, schema="id BIGINT, hotel_cluster STRING")
            .select("id", F.col("hotel_cluster").alias("clusters")))


def recommend_rules_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule recommender with only its first 1, 3, 4 or 5 rules, all variants in one plan."""
    lists = rule_lists(search_log(spark, data_dir), search_requests(spark, data_dir))
    variants = F.array(*[F.struct(F.lit(v).alias("variant"), F.lit(n).alias("upto"))
                         for v, n in PREFIX_VARIANTS.items()])
    per_variant = (lists.select("*", F.inline(variants))
                   .where(F.col("group_no") < F.col("upto")))
    merged = first_distinct(per_variant.repartition("id"), ["variant", "id"], ["group_no", "gpos"])
    return merged.select("variant", "id", F.col("pos").cast("int"), "cluster")


def tier_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output slots filled by each rule (0 for rules that filled none)."""
    recs = rule_recommendations(search_log(spark, data_dir), search_requests(spark, data_dir))
    counts = recs.groupBy("rule").agg(F.count(F.lit(1)).alias("slots"))
    rules = spark.range(1, len(RULES) + 1).select(F.col("id").cast("int").alias("rule"))
    return (rules.join(counts, "rule", "left")
            .select("rule", F.coalesce(F.col("slots"), F.lit(0)).cast("bigint").alias("slots")))


def _tier_job(lookup: Lookup):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        lists = tier_lists(search_log(spark, data_dir), search_requests(spark, data_dir), [lookup])
        return lists.select("id", F.col("pos").cast("int"), "cluster", "score")
    return run


tier_user_city_missing = _tier_job(RULE_USER_CITY_MISSING)
tier_user_city_missing.__doc__ = ("For requests without distance: clusters the same user booked from the same "
                                  "city and destination-market key when the distance was also missing.")
tier_user_moved = _tier_job(RULE_USER_MOVED)
tier_user_moved.__doc__ = ("Clusters a user booked at the destination-market key with known distance, when "
                           "none of those bookings came from the request's city.")


# Reference SQL (DuckDB).
_M = "CAST((year(date_time) - 2012) * 12 + month(date_time) AS BIGINT)"
_RULE_LIST_SQL = """
SELECT r.id, {n} AS list, a.hotel_cluster AS cluster, a.s,
       row_number() OVER (PARTITION BY r.id ORDER BY a.s DESC, CAST(a.hotel_cluster AS VARCHAR)) AS p
FROM search_requests r
JOIN (SELECT {keys}, hotel_cluster, sum({w}) AS s FROM search_log
      WHERE {not_null} {where} GROUP BY ALL) a ON {join}
WHERE TRUE {rwhere}
"""


def _rule_sql(n: int, keys: tuple[str, ...], w: str, where: str = "", rwhere: str = "") -> str:
    if not keys:
        return f"""
SELECT r.id, {n} AS list, a.hotel_cluster AS cluster, a.s, a.p
FROM search_requests r CROSS JOIN (
  SELECT hotel_cluster, sum({w}) AS s,
         row_number() OVER (ORDER BY sum({w}) DESC, CAST(hotel_cluster AS VARCHAR)) AS p
  FROM search_log WHERE hotel_cluster IS NOT NULL GROUP BY hotel_cluster) a
"""
    return _RULE_LIST_SQL.format(n=n, keys=", ".join(keys), w=w, where=where, rwhere=rwhere,
                                 not_null=" AND ".join(f"{k} IS NOT NULL" for k in keys),
                                 join=" AND ".join(f"r.{k} = a.{k}" for k in keys))


_MOVED_ABSENT = f"""AND NOT EXISTS (
  SELECT 1 FROM search_log b WHERE b.is_booking = 1 AND b.orig_destination_distance IS NOT NULL
   AND b.user_location_city IS NOT NULL AND b.user_id = r.user_id
   AND b.srch_destination_id = r.srch_destination_id AND b.hotel_country = r.hotel_country
   AND b.hotel_market = r.hotel_market AND b.user_location_city = r.user_location_city)"""

TIER_USER_CITY_MISSING_LIST_SQL = _rule_sql(
    2, (USER, CITY, DEST, COUNTRY, MARKET), _M, "AND is_booking = 1 AND orig_destination_distance IS NULL",
    "AND r.orig_destination_distance IS NULL")
TIER_USER_MOVED_LIST_SQL = _rule_sql(
    3, USER_DEST, _M, "AND is_booking = 1 AND orig_destination_distance IS NOT NULL AND user_location_city IS NOT NULL",
    _MOVED_ABSENT)

_RULE_LISTS_SQL = "\nUNION ALL\n".join([
    f"SELECT * FROM ({_rule_sql(1, (CITY, DIST), _M)}) WHERE p <= 5",
    f"SELECT * FROM ({TIER_USER_CITY_MISSING_LIST_SQL}) WHERE p <= 4",
    f"SELECT * FROM ({TIER_USER_MOVED_LIST_SQL}) WHERE p <= 4",
    f"SELECT * FROM ({_rule_sql(4, (DEST, COUNTRY, MARKET), f'{_M} * {_M} * {_M} * (6 + 19 * is_booking)')}) WHERE p <= 5",
    f"SELECT * FROM ({_rule_sql(5, (DEST,), f'{_M} * {_M} * {_M} * (6 + 19 * is_booking)')}) WHERE p <= 5",
    f"SELECT * FROM ({_rule_sql(6, (COUNTRY,), '(2 + 8 * is_booking)')}) WHERE p <= 5",
    f"SELECT * FROM ({_rule_sql(7, (), _M)}) WHERE p <= 5",
])

RECOMMEND_RULES_SQL = f"""
WITH lists AS ({_RULE_LISTS_SQL}),
firsts AS (SELECT id, cluster, arg_min(list, list * 100 + p) AS rule, min(list * 100 + p) AS o
           FROM lists GROUP BY id, cluster),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY o) AS pos FROM firsts)
SELECT id, CAST(pos AS INTEGER) AS pos, cluster, CAST(rule AS INTEGER) AS rule FROM ranked WHERE pos <= 5
"""

TIER_USER_CITY_MISSING_SQL = f"""
SELECT id, CAST(p AS INTEGER) AS pos, cluster, CAST(s AS DOUBLE) AS score
FROM ({TIER_USER_CITY_MISSING_LIST_SQL}) WHERE p <= 4
"""

TIER_USER_MOVED_SQL = f"""
SELECT id, CAST(p AS INTEGER) AS pos, cluster, CAST(s AS DOUBLE) AS score
FROM ({TIER_USER_MOVED_LIST_SQL}) WHERE p <= 4
"""

TIER_FILL_COUNTS_SQL = f"""
WITH recs AS ({RECOMMEND_RULES_SQL})
SELECT CAST(r.rule AS INTEGER) AS rule, count(recs.id) AS slots
FROM range(1, 8) r(rule) LEFT JOIN recs ON recs.rule = r.rule GROUP BY r.rule
"""

RECOMMEND_RULES_PREFIX_SQL = f"""
WITH lists AS ({_RULE_LISTS_SQL}),
variants AS (SELECT * FROM (VALUES ('r1', 1), ('r3', 3), ('r4', 4), ('r5', 5)) v(variant, upto)),
firsts AS (SELECT v.variant, l.id, l.cluster, min(l.list * 100 + l.p) AS o
           FROM variants v JOIN lists l ON l.list <= v.upto GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY variant, id ORDER BY o) AS pos FROM firsts)
SELECT variant, id, CAST(pos AS INTEGER) AS pos, cluster FROM ranked WHERE pos <= 5
"""

WRITE_SUBMISSION_CSV_SQL = f"""
WITH recs AS ({RECOMMEND_RULES_SQL})
SELECT id, string_agg(CAST(cluster AS VARCHAR), ' ' ORDER BY pos) AS clusters FROM recs GROUP BY id
"""
