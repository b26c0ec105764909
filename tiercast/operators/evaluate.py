"""Scoring recommendation lists against booked clusters.

Lists arrive in long form (id, pos, cluster) with at most five rows per id; truth is
(id, hotel_cluster). Every metric is a join plus a global aggregate: no list leaves the
executors and nothing is collected but the final one-row answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def truth_of_requests(truth: DataFrame, requests: DataFrame) -> DataFrame:
    """Truth rows whose id is a request (truth ids without a request are ignored)."""
    return (truth.select("id", F.col("hotel_cluster").alias("truth"))
            .join(requests.select("id"), "id", "left_semi"))


def reciprocal_ranks(recs: DataFrame, truth: DataFrame, n: int = 5) -> DataFrame:
    """(id, truth, rr, listed): rr = 1/pos of the truth within the first n, else 0;
    listed = whether the id has any recommendation."""
    top = recs.where(F.col("pos") <= n)
    hit = top.select("id", F.col("cluster").alias("truth"), F.col("pos").alias("hit_pos"))
    listed = top.select("id").distinct().withColumn("listed", F.lit(True))
    return (truth.join(hit, ["id", "truth"], "left").join(listed, "id", "left")
            .select("id", "truth",
                    F.coalesce(F.lit(1.0) / F.col("hit_pos"), F.lit(0.0)).alias("rr"),
                    F.coalesce(F.col("listed"), F.lit(False)).alias("listed")))


def map_at_5(rr: DataFrame) -> DataFrame:
    return rr.agg(F.count(F.lit(1)).alias("requests"),
                  F.count(F.when(F.col("rr") > 0, 1)).alias("hits"),
                  F.coalesce(F.avg("rr"), F.lit(0.0)).alias("map5"))


def map_coverage(rr: DataFrame) -> DataFrame:
    agg = rr.agg(F.coalesce(F.sum("rr"), F.lit(0.0)).alias("total"),
                 F.count(F.lit(1)).alias("all_requests"),
                 F.count(F.when(F.col("listed"), 1)).alias("filled"))
    return agg.select("total", "all_requests", "filled",
                      F.try_divide(F.col("total"), F.col("all_requests").cast("double")).alias("map_all"),
                      F.try_divide(F.col("total"), F.col("filled").cast("double")).alias("map_filled"))


def first_choice(recs: DataFrame, truth: DataFrame) -> DataFrame:
    """(id, label, prediction) for requests with truth and a first recommendation."""
    return (truth.join(recs.where(F.col("pos") == 1).select("id", F.col("cluster").alias("prediction")), "id")
            .select("id", F.col("truth").alias("label"), "prediction"))


def confusion(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def binary_rates(conf: DataFrame, k: int = 0) -> DataFrame:
    label_pos = F.col("label") == k
    pred_pos = F.col("prediction") == k
    agg = conf.agg(
        F.sum("n").alias("total"),
        F.sum(F.when(label_pos != pred_pos, F.col("n")).otherwise(0)).alias("wrong"),
        F.sum(F.when(label_pos & pred_pos, F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(label_pos, F.col("n")).otherwise(0)).alias("positives"))
    error = F.try_divide(F.col("wrong").cast("double"), F.col("total").cast("double"))
    return agg.select(F.lit(k).alias("k"), error.alias("error"), (F.lit(1.0) - error).alias("purity"),
                      F.col("tp").cast("bigint").alias("tp"), F.col("positives").cast("bigint").alias("positives"),
                      F.try_divide(F.col("tp").cast("double"), F.col("positives").cast("double")).alias("recall"))


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def multiclass_metrics(conf: DataFrame) -> DataFrame:
    """Per-class precision, recall, false-positive rate and F1 from a confusion table, plus
    a row cluster = -1: accuracy in precision/recall/f1, label-weighted figures in the rest.
    The confusion table has at most 100 x 100 rows."""
    actual = conf.groupBy(F.col("label").alias("cluster")).agg(F.sum("n").alias("actual"))
    predicted = conf.groupBy(F.col("prediction").alias("cluster")).agg(F.sum("n").alias("predicted"))
    tp = conf.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("cluster"),
                                                                 F.col("n").alias("tp"))
    total = conf.agg(F.sum("n").alias("N"))
    per = (actual.join(predicted, "cluster", "full").join(tp, "cluster", "left").crossJoin(total)
           .fillna(0, ["actual", "predicted", "tp"]))
    precision = _ratio(F.col("tp"), F.col("predicted"))
    recall = _ratio(F.col("tp"), F.col("actual"))
    fpr = _ratio(F.col("predicted") - F.col("tp"), F.col("N") - F.col("actual"))
    per = per.select("cluster", "actual", "tp", "N", precision.alias("precision"), recall.alias("recall"),
                     fpr.alias("fpr"))
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), F.lit(0.0)))
    rows = per.select(F.col("cluster").cast("int"), "precision", "recall", "fpr", "f1",
                      F.lit(None).cast("double").alias("weighted_precision"),
                      F.lit(None).cast("double").alias("weighted_recall"))
    weight = _ratio(F.col("actual"), F.col("N"))
    overall = per.agg(
        _ratio(F.sum("tp"), F.first("N")).alias("acc"),
        F.sum(weight * F.col("precision")).alias("wp"),
        F.sum(weight * F.col("recall")).alias("wr"),
        F.sum(weight * F.col("fpr")).alias("wfpr"))
    summary = overall.select(F.lit(-1).alias("cluster"), F.col("acc").alias("precision"),
                             F.col("acc").alias("recall"), F.col("wfpr").alias("fpr"), F.col("acc").alias("f1"),
                             F.col("wp").alias("weighted_precision"), F.col("wr").alias("weighted_recall"))
    return rows.unionByName(summary)


def first_distinct(lists: DataFrame, partition: list[str], order: list[str], n: int = 5) -> DataFrame:
    """Per partition: the first n distinct clusters in `order`, with pos from 1."""
    first = Window.partitionBy(*partition, "cluster").orderBy(*order)
    w = Window.partitionBy(*partition).orderBy(*order)
    return (lists.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1)
            .withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n).drop("_r"))
