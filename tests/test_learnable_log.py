"""Models and exports on a made-up log in which the party decides the cluster: models must learn it."""

import datetime as dt

import pytest

from micro import history, requests
from tiercast.plans import cascade, explore, features


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Bookings whose cluster follows from the adults, clicks that always have children, and requests alike."""
    path = tmp_path_factory.mktemp("learnable")
    log = [{"srch_adults_cnt": 1 + i % 3, "hotel_cluster": 1 + i % 3, "srch_destination_id": 1 + i % 3, "is_booking": 1,
            "user_id": i, "date_time": dt.datetime(2014, 1, 1 + i % 28)} for i in range(420)]
    log += [{**r, "is_booking": 0, "srch_children_cnt": 3} for r in log[:300]]
    asked = [{"id": i, "srch_adults_cnt": 1 + i % 3, "srch_destination_id": 1 + i % 3, "user_id": i} for i in range(60)]
    history(spark, log).write.parquet(f"{path}/search_log.parquet")
    requests(spark, asked).write.parquet(f"{path}/search_requests.parquet")
    spark.createDataFrame([(i, 1 + i % 3) for i in range(60)], "id long, hotel_cluster int").write.parquet(
        f"{path}/request_truth.parquet")
    return str(path)


def test_features_with_few_values_are_indexed(spark, folder):
    found = {(r["feature"], r["value"]): r["idx"] for r in features.vector_index(spark, folder).collect()}
    assert [found["f6", v] for v in (1.0, 2.0, 3.0)] == [0, 1, 2] and found["f7", 0.0] == 0


def test_nested_view_answers_sql(spark, folder):
    explore.nested_schema_view(spark, folder, "nested_test")
    got = spark.sql("SELECT hotel.market, user.city, datediff(stay.co, stay.ci) AS n, count(*) AS rows FROM nested_test GROUP BY ALL")
    assert [tuple(r) for r in got.collect()] == [(500, 1, 2, 720)]


def test_exports_hold_the_recommendations(spark, folder):
    lists = {}
    for r in cascade.recommend_cascade(spark, folder).orderBy("id", "pos").collect():
        lists.setdefault(r["id"], []).append(str(r["cluster"]))
    want = sorted(f"{i},{' '.join(c)}" for i, c in lists.items())
    assert len(want) == 60 and sorted(r["line"] for r in cascade.write_submission(spark, folder).collect()) == want
    assert sorted(f"{r['id']},{r['clusters']}" for r in cascade.sample_export(spark, folder).collect()) == want
