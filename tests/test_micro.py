"""Hand-made tables for the ranking and merging rules, each checked against values worked
out by hand."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from micro import history, requests
from tiercast.functions import dates as D
from tiercast.operators import evaluate as ev
from tiercast.operators.ranking import (Lookup, LookupPlan, aggregate_sets, attach, group_lists, rank_lookups,
                                        recommend, tier_lists)
from tiercast.plans import proximity
from tiercast.plans.rules import RULES
from tiercast.plans.tiers import CASCADE, TIER_A, TIER_B1, TIER_B2, TIER_D, TIER_F

DAY = dt.datetime(2014, 1, 1, 12, 0, 0)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ties_fall_back_to_popularity_then_cluster(spark):
    # clusters 5, 3, 7, 4 each have one click in the key on the same day (equal weight);
    # cluster 5 has a second row elsewhere (more popular), 3 / 4 / 7 tie on popularity too
    h = history(spark, [
        dict(user_location_city=1, orig_destination_distance=1.5, hotel_cluster=c) for c in (5, 3, 7, 4)
    ] + [dict(user_location_city=2, orig_destination_distance=9.0, hotel_cluster=5)])
    r = requests(spark, [dict(id=1, user_location_city=1, orig_destination_distance=1.5)])
    out = tier_lists(h, r, [TIER_A])
    assert [x["cluster"] for x in out.orderBy("pos").collect()] == [5, 3, 4, 7]


def test_booking_outweighs_recent_click_by_w1(spark):
    # w1 = w0^3 (6 + 19 b): a 2013 booking (w0 = 1 + 1/365) scores 25 * w0^3 = 25.2,
    # a late-2014 click (w0 ~ 3) scores 6 * 27 = 162: the recent click wins
    h = history(spark, [
        dict(user_location_city=1, orig_destination_distance=2.0, hotel_cluster=1, is_booking=1,
             date_time=dt.datetime(2013, 1, 1)),
        dict(user_location_city=1, orig_destination_distance=2.0, hotel_cluster=2,
             date_time=dt.datetime(2014, 12, 31))])
    r = requests(spark, [dict(id=7, user_location_city=1, orig_destination_distance=2.0)])
    out = tier_lists(h, r, [TIER_A]).orderBy("pos").collect()
    assert [x["cluster"] for x in out] == [2, 1]
    assert abs(out[1]["score"] - 25 * (1 + 1 / 365) ** 3) < 1e-9


def test_null_key_part_matches_nothing(spark):
    h = history(spark, [dict(user_location_city=None, orig_destination_distance=3.0, hotel_cluster=1),
                        dict(user_location_city=1, orig_destination_distance=None, hotel_cluster=2)])
    r = requests(spark, [dict(id=1, user_location_city=None, orig_destination_distance=3.0),
                         dict(id=2, user_location_city=1, orig_destination_distance=None)])
    assert tier_lists(h, r, [TIER_A]).count() == 0


def test_tier_b_lists_follow_city_and_distance(spark):
    key = dict(user_id=9, srch_destination_id=10, hotel_country=50, hotel_market=500)
    h = history(spark, [
        dict(key, user_location_city=1, orig_destination_distance=None, hotel_cluster=11),
        dict(key, user_location_city=2, orig_destination_distance=4.0, hotel_cluster=22),
        dict(key, user_location_city=2, orig_destination_distance=4.0, hotel_cluster=22),
        dict(key, user_location_city=3, orig_destination_distance=5.0, hotel_cluster=33)])
    r = requests(spark, [
        dict(key, id=1, user_location_city=1, orig_destination_distance=None),   # list 1 and list 2
        dict(key, id=2, user_location_city=2, orig_destination_distance=None),   # known rows from its city: no list 2
        dict(key, id=3, user_location_city=4, orig_destination_distance=7.0)])   # distance known: list 2 only
    out = rows_of(tier_lists(h, r, [TIER_B1, TIER_B2]), "id", "pos", "cluster")
    assert out == [(1, 1, 11), (1, 2, 22), (1, 3, 33), (3, 1, 22), (3, 2, 33)]


def test_merge_keeps_first_position_and_five(spark):
    # the destination tier repeats tier A's cluster; global favourites fill the rest
    h = history(spark, [dict(user_location_city=1, orig_destination_distance=1.0, hotel_cluster=8)]
                + [dict(srch_destination_id=10, hotel_cluster=c) for c in (8, 1)]
                + [dict(srch_destination_id=99, hotel_cluster=c) for c in range(20, 26)])
    r = requests(spark, [dict(id=1, user_location_city=1, orig_destination_distance=1.0, srch_destination_id=10)])
    _, merged = recommend(h, r, [TIER_A, TIER_D, TIER_F])
    got = [x["cluster"] for x in merged.orderBy("pos").collect()]
    assert got[:2] == [8, 1] and len(got) == 5 and len(set(got)) == 5


def test_request_without_keyed_match_gets_world_list(spark):
    h = history(spark, [dict(hotel_cluster=c) for c in range(12)])
    r = requests(spark, [dict(id=5, srch_destination_id=777, hotel_country=1, hotel_market=2, user_id=3,
                              user_location_city=4, orig_destination_distance=8.0)])
    _, merged = recommend(h, r, CASCADE)
    assert [x["cluster"] for x in merged.orderBy("pos").collect()] == [0, 1, 2, 3, 4]


def test_text_order_puts_10_before_9(spark):
    h = history(spark, [dict(hotel_cluster=9), dict(hotel_cluster=10)])
    r = requests(spark, [dict(id=1)])
    out = tier_lists(h, r, [Lookup("world", (), "m", k=5, order="text")]).orderBy("pos").collect()
    assert [x["cluster"] for x in out] == [10, 9]


def test_stay_dates_and_weekday_share(spark):
    cases = ["2015-06-11", " 2015-06-11", "2015-02-30", "20150611", "2015/06/11", None, "2161-10-00"]
    df = spark.createDataFrame([(c,) for c in cases], "s STRING").select(D.parse_stay_date("s").alias("d"))
    assert [r["d"] for r in df.collect()] == [dt.date(2015, 6, 11), dt.date(2015, 6, 11), None, None, None,
                                              None, None]
    start = dt.date(2015, 3, 1)
    pairs = [(start + dt.timedelta(days=i), n) for i in range(7) for n in range(-1, 16)]
    frame = spark.createDataFrame(pairs, "ci DATE, n INT").select(
        "ci", "n", D.weekday_share(F.col("ci"), F.col("n")).alias("w"))
    for r in frame.collect():
        if r["n"] <= 0:
            assert r["w"] is None
            continue
        sunday0 = (r["ci"].isoweekday() % 7)
        expected = sum(1 for i in range(r["n"] + 1) if (sunday0 + i) % 7 < 4) / r["n"]
        assert abs(r["w"] - expected) < 1e-12


def test_nearest_distance_band(spark):
    # one place; cluster means 10.0 (1 row), 20.0 (2 rows), 30.0 (3 rows)
    h = history(spark, [dict(is_booking=1, orig_destination_distance=10.0, hotel_cluster=1)]
                + [dict(is_booking=1, orig_destination_distance=20.0, hotel_cluster=2)] * 2
                + [dict(is_booking=1, orig_destination_distance=30.0, hotel_cluster=3)] * 3)
    r = requests(spark, [dict(id=1, orig_destination_distance=10.49), dict(id=2, orig_destination_distance=19.51),
                         dict(id=3, orig_destination_distance=20.5), dict(id=4, orig_destination_distance=None)])
    out = proximity.nearest_distance_lists(h, r)
    firsts = {x["id"]: (x["cluster"], x["gap"]) for x in out.where("pos = 1").collect()}
    assert firsts[1][0] == 1 and abs(firsts[1][1] - 0.49) < 1e-9
    assert firsts[2][0] == 2 and abs(firsts[2][1] - 0.49) < 1e-9
    assert firsts[3] == (3, None) and firsts[4] == (3, None)      # 0.5 is not inside the band
    assert [x["cluster"] for x in out.where("id = 1").orderBy("pos").collect()] == [1, 3, 2]


def test_reciprocal_rank_and_map(spark):
    recs = spark.createDataFrame([(1, 1, 7), (1, 2, 8), (2, 1, 3), (2, 5, 9), (3, 1, 4)],
                                 "id BIGINT, pos INT, cluster INT")
    truth = spark.createDataFrame([(1, 7), (2, 9), (3, 5), (4, 1)], "id BIGINT, truth INT")
    rr = {r["id"]: r["rr"] for r in ev.reciprocal_ranks(recs, truth).collect()}
    assert rr == {1: 1.0, 2: 0.2, 3: 0.0, 4: 0.0}
    m = ev.map_at_5(ev.reciprocal_ranks(recs, truth)).head()
    assert m["requests"] == 4 and m["hits"] == 2 and abs(m["map5"] - 1.2 / 4) < 1e-12
    cov = ev.map_coverage(ev.reciprocal_ranks(recs, truth)).head()
    assert cov["filled"] == 3 and abs(cov["map_filled"] - 0.4) < 1e-12


def test_confusion_metrics(spark):
    pairs = spark.createDataFrame([(1, 0, 0), (2, 0, 1), (3, 1, 1), (4, 1, 1), (5, 2, 0)],
                                  "id BIGINT, label INT, prediction INT")
    conf = ev.confusion(pairs)
    b = ev.binary_rates(conf, 0).head()
    assert b["tp"] == 1 and b["positives"] == 2 and abs(b["error"] - 0.4) < 1e-12 and b["recall"] == 0.5
    m = {r["cluster"]: r for r in ev.multiclass_metrics(conf).collect()}
    assert abs(m[1]["precision"] - 2 / 3) < 1e-12 and m[1]["recall"] == 1.0
    assert m[2]["precision"] == 0.0 and m[2]["f1"] == 0.0
    assert abs(m[0]["fpr"] - 1 / 3) < 1e-12
    assert abs(m[-1]["precision"] - 0.6) < 1e-12


def test_an_empty_history_gives_no_lists(spark):
    nothing, r = history(spark, []), requests(spark, [{"id": 1}])
    for lookups in (CASCADE, RULES):
        _, merged = recommend(nothing, r, lookups)
        assert merged.count() == 0


def test_rolled_up_sums_equal_one_aggregation_per_key_set(spark):
    """Sets of one group share an aggregation; each must still hold exactly its own sums."""
    rows = [{"user_id": i % 5, "srch_destination_id": i % 3, "hotel_market": i % 4, "is_package": i % 2,
             "is_booking": i % 2, "user_location_city": i % 3 or None, "hotel_cluster": i % 7,
             "orig_destination_distance": float(i % 6) or None} for i in range(200)]
    h = history(spark, rows)
    r = requests(spark, [{"id": i, "user_id": i, "srch_destination_id": i % 3, "hotel_market": i,
                          "user_location_city": 1, "orig_destination_distance": float(i)} for i in range(3)])
    plan = LookupPlan(CASCADE + RULES)
    got = aggregate_sets(h, plan).persist()
    for no, ks in enumerate(plan.sets):
        known = " AND ".join([f"{k} IS NOT NULL" for k in ks.keys] + [f"({ks.where or 'true'})"])
        want = h.where(known).groupBy(*ks.keys, "hotel_cluster").agg(F.count("*").alias("n_rows")).collect()
        mine = got.where(F.col("set_no") == no).select(*ks.keys, "hotel_cluster", "n_rows").collect()
        assert Counter(map(tuple, mine)) == Counter(map(tuple, want))
    # leaving out keys that no request has shrinks the sums and changes no list
    assert aggregate_sets(h, plan, r).count() < got.count()
    lists = [group_lists(attach(r, s, rank_lookups(s, plan), plan), plan)
             for s in (got, aggregate_sets(h, plan, r))]
    assert Counter(map(tuple, lists[0].collect())) == Counter(map(tuple, lists[1].collect()))
