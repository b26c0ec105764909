"""Models and the cascade's extensions: hand-made rows, and properties that hold on any log."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tiercast.operators import evaluate as ev
from tiercast.plans import booking_models, cascade, holdout, refresh, tiers
from tiercast.plans.explore import DEST_KEY
from tiercast.sources.tables import request_truth, search_log, search_requests


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def map5(spark, folder, recs):
    truth = ev.truth_of_requests(request_truth(spark, folder), search_requests(spark, folder))
    return ev.map_at_5(ev.reciprocal_ranks(recs, truth)).head()["map5"]


def test_nights_in_sql(spark):
    spark.sql(booking_models.NIGHTS_FUNCTION)
    rows = spark.createDataFrame(
        [(" 2014-02-27", "2014-03-01"), ("2015-02-30", "2015-03-01"), ("20150611", "2015-06-12"), (None, "2015-06-12"),
         ("2014-03-02", "2014-03-01")], "a string, b string")
    assert [r[0] for r in rows.selectExpr("stay_nights(a, b)").collect()] == [2, -99, -99, -99, -1]


def test_places_are_numbered_by_bookings_then_value(spark):
    rows = spark.createDataFrame([(7,), (5,), (5,), (3,), (None,)], "place int")
    got = booking_models.place_index(rows, "place", "no", 1).collect()
    assert {r["place"]: r["no"] for r in got} == {5: 0, 3: 1, 7: 1}


def test_booking_table_keeps_every_booking(spark, small):
    rows = booking_models.booking_model_table(spark, small).collect()
    assert len(rows) == search_log(spark, small).where("is_booking = 1").count()
    for r in rows:
        vector = dict(zip(r["slots"], r["vals"]))
        assert r["slots"] == sorted(vector) and all(vector.values())
        assert vector.get(0, 0) == r["nights"] and vector[r["country_idx"] + 2] == 1


def test_saved_classifier_beats_the_favourites(spark, data_root):
    folder = f"{data_root}/sf0.01"
    recs = booking_models.score_saved_model(spark, folder).persist()
    per_id = recs.groupBy("id").agg(F.count_distinct("cluster").alias("n"), F.sum("probability").alias("p"))
    assert per_id.where("n = 5 and p <= 1.000001").count() == search_requests(spark, folder).count()
    assert map5(spark, folder, recs) > map5(spark, folder, tiers.tier_f(spark, folder).where("pos <= 5"))


def test_factor_lists_hold_the_heaviest_cluster(spark, small):
    lists = refresh.factor_lists(search_log(spark, small))
    heaviest = F.row_number().over(Window.partitionBy(*DEST_KEY).orderBy(F.desc("w1sum")))
    best = (summed_weights(spark, small).withColumn("r", heaviest).where("r = 1")
            .select(*DEST_KEY, F.col("hotel_cluster").alias("cluster")))
    assert best.join(lists, [*DEST_KEY, "cluster"]).count() >= 0.9 * best.count()


def summed_weights(spark, folder):
    return search_log(spark, folder).groupBy(*DEST_KEY, "hotel_cluster").agg(F.expr(
        "sum(power(year(date_time) - 2012 + dayofyear(date_time) / 365, 3) * (6 + 19 * is_booking))").alias("w1sum"))


def test_factor_tier_leaves_the_finer_tiers_alone(spark, small):
    finer = "tier in ('A', 'B', 'C0', 'C', 'D')"
    got = refresh.recommend_als_tier(spark, small).where(finer).select("id", "pos", "cluster")
    plain = cascade.cascade_recommendations(search_log(spark, small), search_requests(spark, small))
    plain = plain.where(F.col("group_no") <= 4).select("id", "pos", "cluster")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_only_changed_lists_are_reported(spark):
    requests = spark.range(4)
    old = spark.createDataFrame([(0, 1, 5), (0, 2, 6), (1, 1, 5), (2, 1, 5)], "id long, pos int, cluster int")
    new = spark.createDataFrame([(0, 1, 6), (0, 2, 5), (1, 1, 5)], "id long, pos int, cluster int")
    assert sorted(map(tuple, refresh.changed_lists(requests, old, new).collect())) == [(0, "5 6", "6 5"), (2, "5", "")]


def test_reordered_ablation_agrees_with_both_merges(spark, small):
    rows = {r["prefix"]: r for r in cascade.tier_ablation_reordered(spark, small).collect()}
    assert rows["none"]["map5"] == rows["none"]["ordered_map5"] == 0
    assert rows["all"]["map5"] == pytest.approx(map5(spark, small, cascade.recommend_reordered(spark, small)))
    assert rows["all"]["ordered_map5"] == pytest.approx(cascade.map_at_5(spark, small).head()["map5"])


def test_day_weights_are_the_usual_ones(spark, small):
    rows = {r["formula"]: r["map5"] for r in holdout.weight_formula_map(spark, small).collect()}
    assert set(rows) == {"day", "month", "month_square"}
    assert rows["day"] == pytest.approx(holdout.evaluate_holdout(spark, small).head()["map5"])
