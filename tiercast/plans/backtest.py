"""How the cascade would have done in every quarter of the log, freshly built and left alone for a quarter.

The quarters are gone through in order. Each adds its own rows to the running lookup sums, so every
history row is aggregated once, however many quarters follow. The sums up to a quarter's start answer that
quarter's bookings and, as the older recommender, those of the quarter after it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators.evaluate import reciprocal_ranks
from tiercast.operators.ranking import (CLUSTER, LookupPlan, aggregate_sets, attach, group_lists, merge_first,
                                        rank_lookups)
from tiercast.plans.tiers import CASCADE
from tiercast.session import materialize, sized_shuffles
from tiercast.sources.tables import search_log


def quarter_requests(log: DataFrame) -> DataFrame:
    """First-event bookings of users seen before the booking's quarter, with that `quarter` and an `id`.
    Repeated rows are requests of their own."""
    first = log.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("quarter").alias("_first"))
    return (log.where((F.col("is_booking") == 1) & (F.col("cnt") == 1)).join(first, "user_id")
            .where(F.col("_first") < F.col("quarter")).drop("_first")
            .withColumn("id", F.monotonically_increasing_id()))


def add_sums(total: DataFrame | None, new: DataFrame, plan: LookupPlan) -> DataFrame:
    """Lookup sums of two parts of the history taken together; the sums are exact, so their order is free."""
    if total is None:
        return new
    sums = [c for w in plan.weights for c in plan.sum_columns(w)] + ["n_rows"]
    return (total.unionByName(new).groupBy("set_no", *plan.key_columns, CLUSTER)
            .agg(*[F.sum(c).alias(c) for c in sums]))


def backtest(log: DataFrame) -> DataFrame:
    """(quarter, requests, map5, stale_map5): per calendar quarter with a request, mean average precision at
    five of the cascade built from all rows before the quarter, and from those before the preceding one."""
    log = log.withColumn("quarter", F.trunc("date_time", "quarter"))
    requests = materialize(quarter_requests(log), "backtest_requests")
    plan, total, start, scores = LookupPlan(CASCADE), None, None, []
    # one row for each quarter of the calendar that has requests, and for the quarter before it
    starts = requests.select(F.explode(F.array("quarter", F.add_months("quarter", -3))).alias("q")).distinct()
    for (cutoff,) in starts.orderBy("q").collect():
        new = log.where(F.col("quarter") < F.lit(cutoff))
        if start is not None:
            new = new.where(F.col("quarter") >= F.lit(start))
        total = materialize(add_sums(total, aggregate_sets(new, plan, requests), plan), "backtest_sums", ["set_no"])
        ranked = materialize(rank_lookups(total, plan), "backtest_ranked", ["lookup_no"])
        start = cutoff
        asked = requests.where(F.col("quarter").isin(cutoff, _next_quarter(cutoff)))
        # a lookup lists a cluster once, so five entries of each are enough for the first five of all
        top = merge_first(group_lists(attach(asked, total, ranked.where(F.col("pos") <= 5), plan), plan))
        ranks = reciprocal_ranks(top, asked.select("id", F.col(CLUSTER).alias("truth")))
        scores.append(materialize(ranks.join(asked.select("id", "quarter"), "id").groupBy("quarter").agg(
            F.count(F.lit(1)).alias("requests"), F.avg("rr").alias("score"))
            .withColumn("fresh", F.col("quarter") == F.lit(cutoff)), "backtest_scores"))
    if not scores:
        return log.sparkSession.createDataFrame([], "quarter DATE, requests BIGINT, map5 DOUBLE, stale_map5 DOUBLE")
    return (reduce(DataFrame.unionByName, scores).groupBy("quarter")
            .agg(F.max("requests").alias("requests"), F.max(F.when(F.col("fresh"), F.col("score"))).alias("map5"),
                 F.max(F.when(~F.col("fresh"), F.col("score"))).alias("stale_map5")))


def _next_quarter(day):
    """The first day of the quarter after the one that starts on `day`."""
    return day.replace(year=day.year + 1, month=1) if day.month == 10 else day.replace(month=day.month + 3)


def quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to rebuild the recommender: its score in every quarter, fresh and a quarter old."""
    log = search_log(spark, data_dir)
    with sized_shuffles(log):
        return materialize(backtest(log), "quarterly_backtest")
