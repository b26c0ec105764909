"""Steps that must stay small however large the tables grow, on made-up rows."""

import pytest
from pyspark.sql import functions as F

from tiercast import session
from tiercast.operators.ranking import LookupPlan, group_lists
from tiercast.plans import cascade, destination_map, sessions
from tiercast.plans.tiers import CASCADE


def test_lists_of_one_lookup_stay_where_they_are(spark):
    long = spark.range(60, numPartitions=3).selectExpr(
        "id", "0 AS lookup_no", "0 AS group_no", "1 AS pos", "5 AS cluster", "spark_partition_id() AS part")
    got = group_lists(long, LookupPlan(CASCADE)).select("part", F.spark_partition_id().alias("now"), "gpos").collect()
    assert len(got) == 60 and all(r["part"] == r["now"] and r["gpos"] == 1 for r in got)


def _lists(spark):
    """One request: tier 0 lists clusters 1 and 2, tier 2 lists 3 and 2, where 3 weighs most."""
    return spark.createDataFrame([(7, 0, 1, 1, 5), (7, 0, 2, 2, 3), (7, 2, 1, 3, 9), (7, 2, 2, 2, 3)],
                                 "id long, group_no int, gpos int, cluster int, weight long").select(
        "*", F.col("weight").cast("decimal(38,0)").alias("rank_value"), F.lit(float(cascade.SCALE_W1)).alias("scale"))


def test_places_in_every_prefix_come_from_one_list_per_request(spark):
    def places(booked):
        truth = spark.createDataFrame([(7, booked)], "id long, truth int")
        return [tuple(r)[1:] for r in cascade.booked_places(_lists(spark), truth).collect()]

    assert places(2) == [([None, 2, 2] + [2] * 6, [None] + [2] * 8)]
    assert places(3) == [([None] * 3 + [1] * 6, [None] * 3 + [3] * 6)]
    assert places(1) == [([None, 1, 1] + [3] * 6, [None] + [1] * 8)]
    assert places(9) == []


def test_ordered_place_holds_from_the_first_tier_on(spark):
    place = cascade.ordered_place(F.lit(4), F.lit(6))
    assert spark.range(1).select(place).head()[0] == [None] * 7 + [4, 4]


def test_requests_meet_short_lists_instead_of_whole_maps(spark):
    stored = spark.sql("SELECT 10 AS srch_destination_id, map('50/500', array(4, 2), '*', array(2, 9, 4, 1, 7, 6, 8)) AS lists")
    asked = spark.createDataFrame([(1, 10, 50, 500), (2, 10, 50, 501), (3, 11, 50, 500)],
                                  "id long, srch_destination_id int, hotel_country int, hotel_market int")
    got = destination_map.answer_requests(asked, stored)
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 4, "50/500"), (1, 2, 2, "50/500"), (1, 3, 9, "*"), (1, 4, 1, "*"), (1, 5, 7, "*"),
        (2, 1, 2, "*"), (2, 2, 9, "*"), (2, 3, 4, "*"), (2, 4, 1, "*"), (2, 5, 7, "*")]
    joined = got._jdf.queryExecution().analyzed().toString()
    assert joined.index("Join") < joined.index("explode(lists")


def test_shuffle_partitions_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
    key = "spark.sql.shuffle.partitions"
    before = int(spark.conf.get(key))
    with session.sized_shuffles(spark.range(95), spark.range(10)):
        assert int(spark.conf.get(key)) == 11
    with session.sized_shuffles(spark.range(1)):
        assert int(spark.conf.get(key)) == before
    assert int(spark.conf.get(key)) == before


def test_entries_are_shuffled_before_the_sums_of_all_prefixes(spark):
    truth = spark.createDataFrame([(7, 2)], "id long, truth int")
    plan = cascade.booked_places(_lists(spark), F.broadcast(truth))._jdf.queryExecution().executedPlan().toString()
    # the plan is written from its last step down: below the lowest sum lie all shuffles
    assert plan.rindex("sum(") < plan.index("Exchange")


def test_clicks_and_bookings_of_a_session_meet_without_a_join(spark):
    log = spark.sql("""SELECT 1L AS user_id, 10 AS srch_destination_id, is_booking, hotel_cluster,
        timestamp_ntz'2014-01-01 10:00:00' + make_dt_interval(0, 0, minute) AS date_time
        FROM VALUES (0, 5, 0), (0, 5, 0), (0, 6, 20), (1, 5, 10), (1, 7, 30), (1, 8, 90) AS t(is_booking, hotel_cluster, minute)""")
    got = sessions.booked_after_clicks(log)
    assert sorted(map(tuple, got.collect())) == [(5, 5, 1, 1.0), (5, 7, 1, 1.0), (6, 7, 1, 1.0)]
    assert "Join" not in got._jdf.queryExecution().analyzed().toString()
