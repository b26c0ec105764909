"""Small hand-made cases for rules that are easy to get slightly wrong."""

import math

from tiercast.plans import cascade, explore


def test_every_list_size_has_a_row(spark, data_root):
    rows = {r["bucket"]: r["requests"] for r in cascade.list_size_hist(spark, f"{data_root}/sf0.001").collect()}
    assert set(rows) == {"0", "1", "2", "3", "4", "5", ">5", "under5"}
    requests = spark.read.parquet(f"{data_root}/sf0.001/search_requests.parquet").count()
    assert sum(n for b, n in rows.items() if b != "under5") == requests


def test_random_split_is_whole_and_repeats(spark, data_root):
    rows = [sorted(map(tuple, explore.random_split(spark, f"{data_root}/sf0.001").collect())) for _ in range(2)]
    assert rows[0] == rows[1]
    assert sum(n for _, n in rows[0]) == spark.read.parquet(f"{data_root}/sf0.001/search_log.parquet").count()
