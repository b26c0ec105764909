"""Offline evaluation: chronological split, known-user holdout, truth and request loading.

Training is every row before 2014 or in the first half of any year (dayofyear/365 < 0.5);
the holdout is 2014's second half, first-event bookings (is_booking = 1, cnt = 1) of users
already present in training. The cascade is then trained on the first part and scored on
the second by MAP@5.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.dates import parse_stay_date
from tiercast.functions.weights import FORMULAS, Weight
from tiercast.operators.evaluate import map_at_5 as map5_of
from tiercast.operators.evaluate import reciprocal_ranks
from tiercast.plans import sinks
from tiercast.session import materialize, run_dir
from tiercast.sources.tables import REQUEST_COLUMNS, request_truth, search_log, search_requests



def is_training():
    """Before 2014, or in the first half of its year."""
    return (F.year("date_time") < 2014) | (F.dayofyear("date_time") / F.lit(365.0) < 0.5)


def is_holdout_candidate():
    """A first-event booking in the second half of 2014."""
    return ((F.year("date_time") == 2014) & (F.dayofyear("date_time") / F.lit(365.0) > 0.5)
            & (F.col("is_booking") == 1) & (F.col("cnt") == 1))


def split(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows, holdout rows). The known-user test is a left semi join on user_id:
    each side is shuffled once by user, never collected."""
    train = log.where(is_training())
    users = train.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    holdout = log.where(is_holdout_candidate()).join(users, "user_id", "left_semi")
    return train, holdout.select(*log.columns)


def _summary(df: DataFrame, part: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"),
                  F.coalesce(F.sum("is_booking"), F.lit(0)).cast("bigint").alias("bookings")) \
        .select(F.lit(part).alias("part"), "rows", "users", "bookings")


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the training and holdout tables; one summary row per part."""
    train, holdout = split(search_log(spark, data_dir))
    out = run_dir(spark, "split_holdout")
    train_t = sinks.write_parquet(train, f"{out}/train")
    holdout_t = sinks.write_parquet(holdout, f"{out}/holdout")
    return _summary(train_t, "train").unionByName(_summary(holdout_t, "holdout"))


def known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout candidate rows whose user occurs in training (repeats kept)."""
    _, holdout = split(search_log(spark, data_dir))
    return holdout.select("date_time", "user_id", "user_location_city", "orig_destination_distance",
                          "srch_destination_id", "hotel_market", "hotel_cluster")


def score_formulas(log: DataFrame, formulas: dict[str, dict[str, Weight]], name: str) -> DataFrame:
    """(formula, requests, map5): the cascade trained on the early part of the log under each
    weight formula and scored on the holdout rows. The holdout is written with its ids first,
    so the ids stay fixed however often a plan reads it."""
    from tiercast.plans.cascade import cascade_recommendations

    train, holdout = split(log)
    requests = materialize(holdout.withColumn("id", F.monotonically_increasing_id()), name)
    truth = requests.select("id", F.col("hotel_cluster").alias("truth"))
    scores = [map5_of(reciprocal_ranks(cascade_recommendations(train, requests, weights), truth))
              .select(F.lit(formula).alias("formula"), "requests", "map5") for formula, weights in formulas.items()]
    return reduce(DataFrame.unionByName, scores)


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@5 of the cascade on the chronological holdout."""
    return score_formulas(search_log(spark, data_dir), {"day": FORMULAS["day"]}, "evaluate_holdout").drop("formula")


def weight_formula_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@5 on the chronological holdout under each way to weigh the history, to choose one."""
    return score_formulas(search_log(spark, data_dir), FORMULAS, "weight_formula_map")


def attach_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with their booked cluster; requests without truth are left out."""
    truth = request_truth(spark, data_dir).select("id", "hotel_cluster")
    return (search_requests(spark, data_dir).select("id", "user_id", "srch_destination_id")
            .join(truth, "id", "inner"))


def validate_ids(requests: DataFrame) -> None:
    """Fail unless every request id is present and unique (one aggregate row reaches the
    driver)."""
    row = requests.agg(F.count(F.lit(1)).alias("rows"), F.count("id").alias("ids"),
                       F.count_distinct("id").alias("distinct")).head()
    if row["ids"] != row["rows"]:
        raise ValueError(f"{row['rows'] - row['ids']} request(s) without an id")
    if row["distinct"] != row["ids"]:
        raise ValueError(f"{row['ids'] - row['distinct']} repeated request id(s)")


def typed_requests(requests: DataFrame) -> DataFrame:
    """Requests in the history's schema: stay dates typed, constants for the history-only
    columns (is_booking = 1, cnt = 1, hotel_cluster = -1)."""
    cols = [parse_stay_date(c).alias(c) if c in ("srch_ci", "srch_co") else F.col(c) for c in REQUEST_COLUMNS]
    return requests.select(*cols, F.lit(1).alias("is_booking"), F.lit(1).cast("bigint").alias("cnt"),
                           F.lit(-1).alias("hotel_cluster"))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, typed requests sharing the history's schema."""
    requests = search_requests(spark, data_dir)
    validate_ids(requests)
    return typed_requests(requests)


# Reference SQL (DuckDB).
_TRAIN_SQL = "(year(date_time) < 2014 OR dayofyear(date_time) / 365.0 < 0.5)"
_HOLDOUT_SQL = f"""
SELECT * FROM search_log h
WHERE year(date_time) = 2014 AND dayofyear(date_time) / 365.0 > 0.5 AND is_booking = 1 AND cnt = 1
  AND user_id IN (SELECT user_id FROM search_log WHERE {_TRAIN_SQL} AND user_id IS NOT NULL)
"""

SPLIT_HOLDOUT_SQL = f"""
SELECT 'train' AS part, count(*) AS rows, count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(is_booking), 0) AS BIGINT) AS bookings
FROM search_log WHERE {_TRAIN_SQL}
UNION ALL
SELECT 'holdout', count(*), count(DISTINCT user_id), CAST(coalesce(sum(is_booking), 0) AS BIGINT)
FROM ({_HOLDOUT_SQL})
"""

KNOWN_USERS_SQL = f"""
SELECT date_time, user_id, user_location_city, orig_destination_distance, srch_destination_id,
       hotel_market, hotel_cluster
FROM ({_HOLDOUT_SQL})
"""

ATTACH_TRUTH_SQL = """
SELECT r.id, r.user_id, r.srch_destination_id, t.hotel_cluster
FROM search_requests r JOIN request_truth t ON t.id = r.id
"""

_DATE = ("CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
         "THEN try_strptime(trim({c}), '%Y-%m-%d')::DATE END")
LOAD_REQUESTS_SQL = f"""
SELECT id, date_time, site_name, posa_continent, user_location_country, user_location_region,
       user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel,
       {_DATE.format(c='srch_ci')} AS srch_ci, {_DATE.format(c='srch_co')} AS srch_co,
       srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id,
       hotel_continent, hotel_country, hotel_market, 1 AS is_booking, CAST(1 AS BIGINT) AS cnt,
       -1 AS hotel_cluster
FROM search_requests
"""
