"""A stored map of ranked cluster lists per destination, and answers read from it alone.

The table has one row per destination. Its map leads from a marker to a list: `country/market` for the
hotels of one market, `*` for all of them. A service that holds the table needs no history.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators.ranking import LookupPlan, build_lookups
from tiercast.plans import sinks
from tiercast.plans.variants import COUNTRY, DEST, GRAIN_LOOKUPS, MARKET
from tiercast.session import run_dir
from tiercast.sources.tables import search_log, search_requests

EVERYWHERE = "*"


def marker() -> Column:
    """`country/market` of a row, null if either is missing."""
    return F.concat(F.col(COUNTRY).cast("string"), F.lit("/"), F.col(MARKET).cast("string"))


def destination_map(history: DataFrame) -> DataFrame:
    """(srch_destination_id, lists): per destination a map from marker to all its clusters, by
    summed recency-booking weight, then by cluster. Rows without a destination are left out."""
    # a list can't be longer than the number of clusters
    plan = LookupPlan([replace(lookup, k=(1 << 31) - 1) for lookup in GRAIN_LOOKUPS])
    _, ranked = build_lookups(history, plan, "destination_map")
    lists = (ranked.withColumn("marker", F.when(F.col("lookup_no") == 0, marker()).otherwise(F.lit(EVERYWHERE)))
             .groupBy(DEST, "marker").agg(F.array_sort(F.collect_list(F.struct("pos", "cluster")))["cluster"].alias("list")))
    return lists.groupBy(DEST).agg(F.map_from_entries(F.collect_list(F.struct("marker", "list"))).alias("lists"))


def answer_requests(requests: DataFrame, stored: DataFrame, n: int = 5) -> DataFrame:
    """(id, pos, cluster, marker): the list of the request's own market, then the destination's list;
    later repeats of a cluster go, the first `n` stay. A missing marker is an empty list; a request
    whose destination isn't stored gets no rows."""

    # lists hold no cluster twice, so the first n of each are enough; no request carries a whole map along
    lists = stored.select(DEST, F.explode("lists").alias("marker", "list")).withColumn("list", F.slice("list", 1, n))
    everywhere = lists.where(F.col("marker") == EVERYWHERE).select(DEST, F.col("list").alias("everywhere"))
    own = lists.where(F.col("marker") != EVERYWHERE).withColumnRenamed("list", "own")

    def entries(found: str, name: Column) -> Column:
        return F.transform(F.coalesce(found, F.array().cast("array<int>")), lambda c: F.struct(c.alias("cluster"), name.alias("marker")))

    found = (requests.select("id", DEST, marker().alias("marker")).join(own, [DEST, "marker"], "left")
             .join(everywhere, DEST, "left")
             .select("id", F.concat(entries("own", F.col("marker")), entries("everywhere", F.lit(EVERYWHERE))).alias("all")))
    first = F.filter("all", lambda e, i: F.array_position(F.col("all.cluster"), e["cluster"]) == i + 1)
    return (found.select("id", F.posexplode(F.slice(first, 1, n)).alias("at", "e"))
            .select("id", (F.col("at") + 1).alias("pos"), "e.cluster", "e.marker"))


def answer_from_destination_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map table, then answer all requests from the written table."""
    stored = sinks.write_parquet(destination_map(search_log(spark, data_dir)),
                                 f"{run_dir(spark, 'destination_map')}/lists")
    return answer_requests(search_requests(spark, data_dir), stored)


# Reference SQL (DuckDB): both lists of a request ranked from the history.
_W0 = "CAST((year(date_time) - 2012) * 365 + dayofyear(date_time) AS HUGEINT)"
ANSWER_FROM_DESTINATION_MAP_SQL = f"""
WITH w AS (SELECT *, {_W0} * {_W0} * {_W0} * (6 + 19 * is_booking) AS w FROM search_log),
s AS (
  SELECT srch_destination_id, hotel_country || '/' || hotel_market AS marker, hotel_cluster, sum(w) AS w
  FROM w WHERE hotel_country IS NOT NULL AND hotel_market IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT srch_destination_id, '*', hotel_cluster, sum(w) FROM w GROUP BY ALL),
c AS (
  SELECT r.id, s.hotel_cluster AS cluster, s.marker, s.w, s.marker = '*' AS late
  FROM search_requests r JOIN s ON s.srch_destination_id = r.srch_destination_id
   AND s.marker IN ('*', r.hotel_country || '/' || r.hotel_market)),
f AS (SELECT *, row_number() OVER (PARTITION BY id, cluster ORDER BY late) AS copy FROM c),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY late, w DESC, cluster) AS pos FROM f WHERE copy = 1)
SELECT id, CAST(pos AS INTEGER) AS pos, cluster, marker FROM k WHERE pos <= 5
"""
