"""The learned order keeps to the tiers' clusters, scores close to the cascade and works on a short log."""

import os

from micro import history, requests
from tiercast.operators.evaluate import map_at_5, reciprocal_ranks, truth_of_requests
from tiercast.plans.cascade import cascade_lists, cascade_recommendations
from tiercast.plans.learned_order import recommend_by_model
from tiercast.session import materialize
from tiercast.sources.tables import request_truth, search_log, search_requests


def test_order_keeps_candidates_and_scores_like_the_cascade(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    log, asked = search_log(spark, d), search_requests(spark, d)
    got = materialize(recommend_by_model(log, asked), "learned")
    listed = materialize(cascade_lists(log, asked).select("id", "cluster").distinct(), "listed")
    assert got.select("id", "cluster").exceptAll(listed).count() == 0
    assert got.select("id").distinct().count() == listed.select("id").distinct().count()
    assert got.alias("a").join(got.alias("b"), "id").where("a.pos < b.pos and a.score < b.score").count() == 0
    truth = truth_of_requests(request_truth(spark, d), asked)
    learned, fixed = (map_at_5(reciprocal_ranks(r, truth)).head()["map5"] for r in (got, cascade_recommendations(log, asked)))
    assert learned >= 0.9 * fixed


def test_short_log_leaves_the_cascade_order(spark):
    log = history(spark, [{"hotel_cluster": 7, "is_booking": 1}, {"hotel_cluster": 3}])
    got = recommend_by_model(log, requests(spark, [{"id": 1, "user_id": 2}])).orderBy("pos").collect()
    assert [r["cluster"] for r in got] == [7, 3]
    assert recommend_by_model(history(spark, []), requests(spark, [{"id": 1}])).count() == 0
