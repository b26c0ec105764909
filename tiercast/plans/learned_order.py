"""Recommend in an order learned from past bookings instead of the fixed order of the tiers.

Every cluster in any of a request's tier lists is a candidate. What the tiers say about it, its place and its
share of the weight in each list, are the features of a logistic regression that learns which candidate
was booked. It learns on the chronological holdout of the history, whose candidates come from the
earlier rows only, so it sees lists as good as those it will have to order.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.plans.cascade import cascade_lists
from tiercast.plans.holdout import split
from tiercast.plans.tiers import CASCADE_TIERS
from tiercast.session import materialize, sized_shuffles
from tiercast.sources.tables import search_log, search_requests

FEATURES = ["nearness"] + [f"{kind}_{tier}" for tier in CASCADE_TIERS for kind in ("place", "share")]


def candidates(history: DataFrame, requests: DataFrame) -> DataFrame:
    """(id, cluster, features): every distinct cluster in a request's tier lists. `nearness` is one over its
    place in the cascade's own order; each tier adds one over its place and its share of the list's weight,
    or zeros. All steps run on one partitioning by id."""
    lists = cascade_lists(history, requests).repartition("id")
    total = F.sum("score").over(Window.partitionBy("id", "group_no"))
    lists = lists.withColumn("share", F.coalesce(F.try_divide(F.col("score"), total), F.lit(0.0)))
    said = []
    for no, tier in enumerate(CASCADE_TIERS):
        here = F.col("group_no") == no
        said += [F.coalesce(F.max(F.when(here, 1.0 / F.col("gpos"))), F.lit(0.0)).alias(f"place_{tier}"),
                 F.coalesce(F.max(F.when(here, F.col("share"))), F.lit(0.0)).alias(f"share_{tier}")]
    found = lists.groupBy("id", "cluster").agg(F.min(F.struct("group_no", "gpos")).alias("first"), *said)
    place = F.row_number().over(Window.partitionBy("id").orderBy("first"))
    return found.withColumn("nearness", 1.0 / place).select("id", "cluster", *FEATURES)


def learn_order(history: DataFrame):
    """A model that scores candidates, learned from the bookings of the holdout whose cluster is among their
    candidates; None if there are no two kinds of candidates to tell apart."""
    train, holdout = split(history)
    bookings = materialize(holdout.withColumn("id", F.monotonically_increasing_id()), "order_bookings")
    found = candidates(train, bookings).join(bookings.select("id", "hotel_cluster"), "id")
    booked = F.col("cluster") == F.col("hotel_cluster")
    rows = (found.withColumn("label", booked.cast("double"))
            .withColumn("listed", F.max("label").over(Window.partitionBy("id"))).where("listed = 1"))
    rows = materialize(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
                       .select("label", "features"), "order_examples")
    if rows.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(maxIter=50, regParam=1e-4).fit(rows)


def recommend_by_model(history: DataFrame, requests: DataFrame, n: int = 5) -> DataFrame:
    """(id, pos, cluster, score): each request's n candidates with the highest scores, ties by cluster. A
    history too short to learn from leaves the candidates in the cascade's order."""
    model = learn_order(history)
    found = candidates(history, requests)
    if model is None:
        scored = found.withColumn("score", F.col("nearness"))
    else:
        scored = (model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
                  .withColumn("score", vector_to_array("probability")[1]))
    best = Window.partitionBy("id").orderBy(F.desc("score"), "cluster")
    return (scored.select("id", "cluster", "score").withColumn("pos", F.row_number().over(best))
            .where(F.col("pos") <= n).select("id", "pos", "cluster", "score"))


def recommend_learned_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clusters per request in the order learned from the log's own later bookings."""
    history, requests = search_log(spark, data_dir), search_requests(spark, data_dir)
    with sized_shuffles(history, requests):
        return materialize(recommend_by_model(history, requests), "recommend_learned_order")
