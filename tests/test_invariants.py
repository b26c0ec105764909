"""Laws that hold on the real tables, round trips, and brute-force checks of the queries
that have no reference SQL."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from micro import history, requests
from tiercast.plans import cascade, explore, proximity, rules


def _dir(root, sf="sf0.001"):
    return os.path.join(root, sf)


def test_cascade_laws(spark, data_root):
    d = _dir(data_root)
    recs = cascade.recommend_cascade(spark, d)
    per_id = recs.groupBy("id").agg(F.count("*").alias("n"), F.count_distinct("cluster").alias("k"),
                                    F.max("pos").alias("m"))
    assert per_id.where("n > 5 OR k <> n OR m <> n").count() == 0
    requests_n = spark.read.parquet(f"{d}/search_requests.parquet").count()
    # every request gets five clusters when five exist in the history
    assert per_id.where("n = 5").count() == requests_n


def test_ablation_never_falls(spark, data_root):
    rows = {r["prefix"]: r["map5"] for r in cascade.tier_ablation(spark, _dir(data_root)).collect()}
    values = [rows[p] for p in cascade.ABLATION_PREFIXES]
    assert values[0] == 0.0
    assert all(b >= a - 1e-12 for a, b in zip(values, values[1:]))


def test_fill_counts_sum_to_rows(spark, data_root):
    d = _dir(data_root)
    slots = rules.tier_fill_counts(spark, d).agg(F.sum("slots")).head()[0]
    assert slots == rules.recommend_rules(spark, d).count()


def test_row_ids_unique_and_stable(spark, data_root):
    d = _dir(data_root, "odd")
    a = explore.row_ids(spark, d)
    assert a.select("id").distinct().count() == a.count() == spark.read.parquet(f"{d}/search_log.parquet").count()
    b = explore.row_ids(spark, d)
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())


def test_random_split_and_sample(spark, data_root):
    d = _dir(data_root, "sf0.01")
    total = spark.read.parquet(f"{d}/search_log.parquet").count()
    parts = {r["part"]: r["rows"] for r in explore.random_split(spark, d).collect()}
    assert parts["train"] + parts["test"] == total
    sd = math.sqrt(total * 0.1 * 0.9)
    assert abs(parts["test"] - 0.1 * total) < 4 * sd
    s = explore.sample_rows(spark, d).head()
    assert abs(s["rows"] - 0.01 * total) < 4 * math.sqrt(total * 0.01 * 0.99)


def test_nearest_in_time_equals_brute_force(spark):
    import datetime as dt

    # one key with 80 rows over 40 days and a busy last day; requests on several days
    rows = [dict(date_time=dt.datetime(2014, 1, 1) + dt.timedelta(days=i // 2, hours=i % 2),
                 hotel_cluster=(i * 7) % 3, is_booking=i % 5 == 0) for i in range(80)]
    rows += [dict(date_time=dt.datetime(2014, 2, 20) + dt.timedelta(minutes=i), hotel_cluster=i % 4,
                  is_booking=i % 3 == 0) for i in range(70)]
    for r in rows:
        r["is_booking"] = int(r["is_booking"])
    h = history(spark, rows)
    reqs = [dict(id=j, date_time=dt.datetime(2014, 1, 1) + dt.timedelta(days=d)) for j, d in enumerate([0, 10, 25, 42, 48, 50, 90])]
    got = proximity.nearest_in_time(h, requests(spark, reqs))
    got = {(r["id"], r["pos"]): (r["cluster"], r["score"]) for r in got.collect()}
    for j, req in enumerate(reqs):
        d0 = req["date_time"].date()
        ordered = sorted(rows, key=lambda r: (abs((r["date_time"].date() - d0).days), r["date_time"]))[:50]
        sums = {}
        for r in ordered:
            t = r["date_time"]
            w0 = (t.year - 2012) + t.timetuple().tm_yday / 365
            sums[r["hotel_cluster"]] = sums.get(r["hotel_cluster"], 0) + w0 ** 3 * (6 + 19 * r["is_booking"])
        expect = sorted(sums.items(), key=lambda kv: (-kv[1], kv[0]))
        for pos, (c, s) in enumerate(expect, start=1):
            assert got[(j, pos)][0] == c and abs(got[(j, pos)][1] - s) < 1e-6 * s


def test_tier_map_matches_brute_force(spark, data_root):
    d = _dir(data_root)
    lists = cascade.cascade_lists(spark.read.parquet(f"{d}/search_log.parquet"),
                                  spark.read.parquet(f"{d}/search_requests.parquet")).collect()
    req_ids = {r["id"] for r in spark.read.parquet(f"{d}/search_requests.parquet").select("id").collect()}
    truth = {r["id"]: r["hotel_cluster"] for r in spark.read.parquet(f"{d}/request_truth.parquet").collect()
             if r["id"] in req_ids}
    by_list = {}
    for r in sorted(lists, key=lambda r: (r["group_no"], r["id"], r["gpos"])):
        by_list.setdefault((r["group_no"], r["id"]), []).append(r["cluster"])
    expected = {}
    for (g, i), clusters in by_list.items():
        if i not in truth:
            continue
        top = list(dict.fromkeys(clusters))[:5]
        rr = 1.0 / (top.index(truth[i]) + 1) if truth[i] in top else 0.0
        expected.setdefault(cascade.CASCADE_TIERS[g], []).append(rr)
    got = {r["tier"]: (r["requests"], r["map5"]) for r in cascade.tier_map(spark, d).collect()}
    assert set(got) == set(expected)
    for tier, rrs in expected.items():
        assert got[tier][0] == len(rrs)
        assert math.isclose(got[tier][1], sum(rrs) / len(rrs), abs_tol=1e-12)


def test_season_wraps_at_new_year(spark):
    import datetime as dt

    from tiercast.plans import season

    # the last days of December are near early January, in whatever year; day 366 counts as 365
    rows = [dict(date_time=dt.datetime(2013, 12, 31), hotel_cluster=1), dict(date_time=dt.datetime(2012, 12, 31), hotel_cluster=2),
            dict(date_time=dt.datetime(2014, 2, 15), hotel_cluster=3), dict(date_time=dt.datetime(2014, 2, 16), hotel_cluster=4),
            dict(date_time=dt.datetime(2014, 1, 3), hotel_cluster=5, is_booking=1)]
    got = season.season_lists(history(spark, rows), requests(spark, [dict(id=1, date_time=dt.datetime(2015, 1, 1))]))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 5, 440), (1, 2, 1, 90), (1, 3, 2, 90), (1, 4, 3, 2)]
