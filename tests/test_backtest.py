"""Quarterly scores equal a cascade built anew for every quarter, and later rows never change them."""

import os

import pytest
from pyspark.sql import functions as F

from micro import history
from tiercast.operators.evaluate import map_at_5, reciprocal_ranks
from tiercast.plans.backtest import backtest
from tiercast.plans.cascade import cascade_recommendations
from tiercast.session import materialize
from tiercast.sources.tables import search_log


def test_running_sums_equal_cascades_built_anew(spark, data_root):
    log = search_log(spark, os.path.join(data_root, "sf0.001"))
    got = {str(r["quarter"]): r for r in backtest(log).collect()}
    assert len(got) == 7
    for quarter, before in (("2013-04-01", "2013-01-01"), ("2014-10-01", "2014-07-01")):
        past = log.where(F.col("date_time") < quarter)
        asked = log.where((F.trunc("date_time", "quarter") == quarter) & (F.col("is_booking") == 1) & (F.col("cnt") == 1))
        asked = materialize(asked.join(past.select("user_id").distinct(), "user_id", "left_semi")
                            .withColumn("id", F.monotonically_increasing_id()), "asked")
        truth = asked.select("id", F.col("hotel_cluster").alias("truth"))
        fresh, stale = (map_at_5(reciprocal_ranks(cascade_recommendations(rows, asked), truth)).head()
                        for rows in (past, log.where(F.col("date_time") < before)))
        assert got[quarter]["requests"] == fresh["requests"]
        assert got[quarter]["map5"] == pytest.approx(fresh["map5"])
        assert got[quarter]["stale_map5"] == pytest.approx(stale["map5"])
    early = {str(r["quarter"]): r for r in backtest(log.where("date_time < '2013-10-01'")).collect()}
    assert set(early) == {"2013-04-01", "2013-07-01"}
    for quarter, r in early.items():
        assert tuple(r)[1:] == pytest.approx(tuple(got[quarter])[1:])


def test_log_without_known_users_has_no_quarters(spark):
    assert backtest(history(spark, [{"is_booking": 1}])).count() == 0
    assert backtest(history(spark, [])).count() == 0
