"""Two ways to extend the cascade: a tier of clusters that a factor model expects at the
destination, and new exports added to the history with only the changed lists published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions.weights import exact_sum_parts, exact_sum_total, w1_scaled
from tiercast.operators.ranking import merge_first
from tiercast.plans import sinks
from tiercast.plans.cascade import SCALE_W1, cascade_lists, cascade_recommendations
from tiercast.plans.explore import DEST_KEY
from tiercast.plans.ingest import BatchTable, ingest_history_lines
from tiercast.plans.tiers import CASCADE_TIERS
from tiercast.session import materialize, sized_shuffles, stable_dir
from tiercast.sources.tables import SEARCH_LOG_COLUMNS, search_log, search_requests


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """`rows`, written once, with `no`: consecutive numbers from 0. Only the row counts of the
    written parts are ranked, never the rows."""
    written = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), name)
    written = written.withColumn("_part", F.shiftright("_row", 33))
    before = F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (written.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
              .select("_part", F.coalesce(before, F.lit(0)).alias("_start")))
    place = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return written.join(starts, "_part").withColumn("no", F.col("_start") + place).drop("_row", "_part", "_start")


def factor_lists(history: DataFrame, k: int = 7, rank: int = 75) -> DataFrame:
    """(destination key, pos, cluster): the k clusters a factor model of the summed
    recency-booking weights rates highest for every destination key with history."""
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*DEST_KEY, "hotel_cluster"]])
    sums = materialize(history.where(known).groupBy(*DEST_KEY, "hotel_cluster").agg(*exact_sum_parts(w1_scaled(), "w1")),
                       "factor_sums")
    keys = numbered(sums.select(*DEST_KEY).distinct(), "factor_keys")
    ratings = sums.join(keys, DEST_KEY).select(
        F.col("no").cast("int").alias("key_no"), "hotel_cluster",
        (exact_sum_total("w1").cast("double") / F.lit(float(SCALE_W1))).alias("rating"))
    model = ALS(rank=rank, maxIter=10, regParam=0.01, userCol="key_no", itemCol="hotel_cluster", ratingCol="rating",
                seed=1234).fit(ratings)
    best = model.recommendForAllUsers(k).select("key_no", F.posexplode("recommendations").alias("p", "r"))
    return materialize(best.join(keys, F.col("key_no") == F.col("no"))
                       .select(*DEST_KEY, (F.col("p") + 1).alias("pos"), F.col("r.hotel_cluster").alias("cluster")),
                       "factor_lists")


def recommend_als_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clusters per request by the cascade with the factor model's lists as one more tier,
    between the destination and the coarser tiers. `tier` is the first tier that lists a cluster."""
    history, requests = search_log(spark, data_dir), search_requests(spark, data_dir)
    after = CASCADE_TIERS.index("D") + 1
    tiers = CASCADE_TIERS[:after] + ["ALS"] + CASCADE_TIERS[after:]
    group = F.when(F.col("group_no") >= after, F.col("group_no") + 1).otherwise(F.col("group_no"))
    lists = cascade_lists(history, requests).select("id", group.alias("group_no"), "lookup_no", "gpos", "cluster")
    factor = requests.select("id", *DEST_KEY).join(factor_lists(history), DEST_KEY).select(
        "id", F.lit(after).alias("group_no"), F.lit(-1).alias("lookup_no"), F.col("pos").alias("gpos"), "cluster")
    return merge_first(lists.unionByName(factor)).select(
        "id", F.col("pos").cast("int"), "cluster",
        F.element_at(F.array(*[F.lit(t) for t in tiers]), F.col("group_no") + 1).alias("tier"))


def changed_lists(requests: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """(id, old_clusters, new_clusters) of the requests whose lists differ in content or order."""
    def texts(recs: DataFrame, name: str) -> DataFrame:
        return sinks.joined_clusters(recs).withColumnRenamed("clusters", name)

    both = (requests.select("id").join(texts(old, "old_clusters"), "id", "left")
            .join(texts(new, "new_clusters"), "id", "left").fillna("", ["old_clusters", "new_clusters"]))
    return both.where(F.col("old_clusters") != F.col("new_clusters"))


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend with the delivered exports added to the history and publish the lists that
    changed. A list already published is not published again; all changed lists are returned."""
    history, requests = search_log(spark, data_dir), search_requests(spark, data_dir)
    exports = ingest_history_lines(spark, data_dir).select(*SEARCH_LOG_COLUMNS)
    with sized_shuffles(history, exports, requests):
        changed = materialize(changed_lists(requests, cascade_recommendations(history, requests),
                                            cascade_recommendations(history.unionByName(exports), requests)),
                              "refresh_recommendations")
    published = BatchTable(spark, stable_dir(spark, "published_lists", data_dir))
    earlier = published.read("lists")
    fresh = changed if earlier is None else changed.join(earlier, changed.columns, "left_anti")
    if fresh.limit(1).count() > 0:
        published.append({"lists": fresh}, spark.createDataFrame([("exports",)], "source string"))
    return changed
