"""Per-key models inside the cascade: they may only reorder, and they help where a feature tells clusters apart."""

import datetime as dt
import threading

from micro import history
from tiercast.operators.ranking import LookupPlan
from tiercast.plans import reranked_cascade


def test_models_reorder_lists_and_gain_where_a_feature_decides(spark, monkeypatch):
    plain, calls = reranked_cascade.put_in_order, []

    def checked(lists, moved):
        """Reordered lists hold the same clusters at the same set of places."""
        out = plain(lists, moved)
        for columns in (["id", "lookup_no", "cluster"], ["id", "lookup_no", "pos"]):
            a, b = lists.select(columns), out.select(columns)
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        calls.append(moved.count())
        return out

    monkeypatch.setattr(reranked_cascade, "put_in_order", checked)
    # invented log: at each place two clusters weigh the same, and the number of adults tells which one fits
    rows = []
    for place in range(4):
        stay = {"srch_destination_id": place, "hotel_market": place, "hotel_country": place}
        for i in range(60):
            rows.append({**stay, "user_id": i, "srch_adults_cnt": 1 + 3 * (i % 2), "hotel_cluster": 10 * place + i % 2})
        for i in range(10):
            # known users, but not from here and with another package flag
            rows.append({**stay, "user_id": 100 + i, "is_package": 1, "is_booking": 1, "srch_adults_cnt": 1 + 3 * (i % 2),
                         "hotel_cluster": 10 * place + i % 2, "date_time": dt.datetime(2014, 9, 1)})
    rows += [{"user_id": 100 + i, "srch_destination_id": 99, "hotel_market": 99, "hotel_country": 99} for i in range(10)]
    got = {r["ranker"]: r for r in reranked_cascade.compare_rerankers(history(spark, rows)).collect()}
    assert set(got) == {"naive_bayes", "forest", "boosted"} and len(calls) == 3
    for r in got.values():
        assert (r["requests"], r["eligible"], r["plain_map5"]) == (40, 40, 0.75)
    assert got["forest"]["map5"] == got["boosted"]["map5"] == 1.0
    assert got["naive_bayes"]["map5"] > 0.75


def test_kinds_of_models_train_at_the_same_time(spark, monkeypatch):
    order = spark.createDataFrame([("D", 1, 2, 5)], "tier string, id long, pos int, cluster int")
    fronts = spark.createDataFrame([(7, [5], [1.0])], "place int, clusters array<int>, shares array<double>")
    all_three = threading.Barrier(3, timeout=30)

    def trained(*_, **__):
        all_three.wait()
        return order

    for name in ("nb_rerank", "forest_rerank", "boosted_rerank"):
        monkeypatch.setattr(reranked_cascade, name, trained)
    monkeypatch.setattr(reranked_cascade, "list_fronts", lambda *_: fronts)
    monkeypatch.setattr(reranked_cascade, "fit_bins", lambda *_: None)
    got = reranked_cascade.rerankers(order, order, order, order, LookupPlan(reranked_cascade.CASCADE))
    no = reranked_cascade.TIER_NO
    assert {kind: tuple(places.head()) for kind, places in got.items()} == {
        "naive_bayes": (1, no["C"], 5, 2), "forest": (1, no["C"], 5, 2), "boosted": (1, no["D"], 5, 2)}
