"""What people book after looking at other clusters in the same search session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.session import materialize, sized_shuffles
from tiercast.sources.tables import search_log

SEARCH = ["user_id", "srch_destination_id"]


def sessions(log: DataFrame, minutes: int = 30) -> DataFrame:
    """`log` with `session`, a number within each user and destination: a new one begins when a row
    comes more than `minutes` after the one before it."""
    in_order = Window.partitionBy(*SEARCH).orderBy("date_time")
    pause = F.col("date_time") > F.lag("date_time").over(in_order) + F.expr(f"INTERVAL {minutes} MINUTES")
    begins = log.withColumn("begins", F.coalesce(pause, F.lit(False)).cast("int"))
    return begins.withColumn("session", F.sum("begins").over(in_order)).drop("begins")


def booked_after_clicks(log: DataFrame) -> DataFrame:
    """(clicked, booked, sessions, share): in how many sessions a click on one cluster came before a
    booking of the other, and their share of the sessions in which any booking followed such a click.
    Rows without a user or destination belong to no session. Per session only the first click
    and the last booking of a cluster count, so repeated rows and long sessions add nothing."""
    known = log.where(F.col("user_id").isNotNull() & F.col("srch_destination_id").isNotNull()
                      & F.col("hotel_cluster").isNotNull())
    session = [*SEARCH, "session"]
    ends = sessions(known.select(*SEARCH, "date_time", "is_booking", "hotel_cluster")).groupBy(*session, "hotel_cluster").agg(
        F.min(F.when(F.col("is_booking") == 0, F.col("date_time"))).alias("first_click"),
        F.max(F.when(F.col("is_booking") == 1, F.col("date_time"))).alias("last_booking"))

    def entries(time: str) -> Column:
        return F.collect_list(F.when(F.col(time).isNotNull(), F.struct("hotel_cluster", F.col(time).alias("time")))).alias(time)

    # both lists have at most as many entries as there are clusters
    clicks = ends.groupBy(*session).agg(entries("first_click"), entries("last_booking")).select(
        F.explode("first_click").alias("click"), "last_booking")
    later = F.filter("last_booking", lambda b: b["time"] > F.col("click.time"))
    supported = clicks.select(F.col("click.hotel_cluster").alias("clicked"), later.alias("later")).where(F.size("later") > 0)
    # the null stands for a booking of any cluster
    booked = F.explode(F.concat(F.col("later.hotel_cluster"), F.array(F.lit(None).cast("int"))))
    counts = supported.select("clicked", booked.alias("booked")).groupBy("clicked", "booked").agg(
        F.count(F.lit(1)).alias("sessions"))
    any_booked = F.max(F.when(F.col("booked").isNull(), F.col("sessions"))).over(Window.partitionBy("clicked"))
    return counts.withColumn("share", F.col("sessions") / any_booked).where(F.col("booked").isNotNull())


def clicked_then_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters booked after others were looked at, over the whole log."""
    log = search_log(spark, data_dir)
    with sized_shuffles(log):
        return materialize(booked_after_clicks(log), "clicked_then_booked")


# Reference SQL (DuckDB).
CLICKED_THEN_BOOKED_SQL = """
WITH l AS (
  SELECT *, coalesce(date_time > lag(date_time) OVER w + INTERVAL 30 MINUTE, false) AS begins FROM search_log
  WINDOW w AS (PARTITION BY user_id, srch_destination_id ORDER BY date_time)),
s AS (
  SELECT *, sum(begins::INTEGER) OVER (PARTITION BY user_id, srch_destination_id ORDER BY date_time) AS session FROM l),
p AS (
  SELECT DISTINCT c.user_id, c.srch_destination_id, c.session, c.hotel_cluster AS clicked, b.hotel_cluster AS booked
  FROM s c JOIN s b USING (user_id, srch_destination_id, session)
  WHERE c.is_booking = 0 AND b.is_booking = 1 AND c.date_time < b.date_time),
n AS (SELECT clicked, count(DISTINCT (user_id, srch_destination_id, session)) AS n FROM p GROUP BY clicked)
SELECT clicked, booked, count(*) AS sessions, count(*) / any_value(n) AS share
FROM p JOIN n USING (clicked) GROUP BY clicked, booked
"""
