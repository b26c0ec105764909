"""The table that cluster classifiers train on, and a classifier that is saved with its
category indexes and loaded again to score new requests.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.plans.explore import DEST_KEY, user_rank_capped
from tiercast.session import materialize, run_dir
from tiercast.sources.tables import search_log, search_requests

# Index column: the place it numbers and the largest index (rarer places share it).
PLACES = {
    "country_idx": ("user_location_country", None),
    "continent_idx": ("hotel_continent", None),
    "market_idx": ("hotel_market", 255),
}
RANK_CAP = 10

NIGHTS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION stay_nights(check_in STRING, check_out STRING) RETURNS INT
COMMENT 'Days between two yyyy-MM-dd texts; -99 if either is no real date'
RETURN coalesce(datediff(
    CASE WHEN trim(check_out) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_to_date(trim(check_out), 'yyyy-MM-dd') END,
    CASE WHEN trim(check_in) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_to_date(trim(check_in), 'yyyy-MM-dd') END),
  -99)
"""


def place_index(bookings: DataFrame, column: str, name: str, cap: int | None) -> DataFrame:
    """(column, name): places numbered from 0 by bookings, then by value. Only the distinct
    places are ranked."""
    counted = bookings.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(column))) - 1
    return counted.select(column, (F.least(rank, F.lit(cap)) if cap else rank).alias(name))


def with_model_inputs(rows: DataFrame, indexes: dict[str, DataFrame], ranks: DataFrame) -> DataFrame:
    """`rows` with nights, place indexes and the user's capped rank; unknown ones are null."""
    rows.sparkSession.sql(NIGHTS_FUNCTION)
    out = rows.withColumn("nights", F.expr("stay_nights(srch_ci, srch_co)"))
    for name, (column, _) in PLACES.items():
        out = out.join(indexes[name], column, "left")
    ranks = ranks.select(*DEST_KEY, "user_id", F.col("rank0").alias("user_rank"))
    return out.join(ranks, [*DEST_KEY, "user_id"], "left")


def booking_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """(bookings with their model inputs, place indexes, user ranks)."""
    bookings = search_log(spark, data_dir).where(F.col("is_booking") == 1)
    indexes = {name: materialize(place_index(bookings, column, name, cap), name)
               for name, (column, cap) in PLACES.items()}
    ranks = user_rank_capped(spark, data_dir, RANK_CAP)
    return with_model_inputs(bookings, indexes, ranks), indexes, ranks


def booking_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking with its model inputs and its sparse feature vector (`slots`, `vals`):
    nights, rooms, one slot per user country and per hotel continent, market index, user rank."""
    rows, indexes, _ = booking_inputs(spark, data_dir)
    sizes = (indexes["country_idx"].agg(F.count(F.lit(1)).cast("int").alias("_countries"))
             .crossJoin(indexes["continent_idx"].agg(F.count(F.lit(1)).cast("int").alias("_continents"))))

    def entry(slot: Column, value: Column) -> Column:
        return F.struct(slot.cast("int").alias("slot"), value.cast("double").alias("val"))

    last = F.col("_countries") + F.col("_continents") + 2
    entries = F.array(
        entry(F.lit(0), F.col("nights")), entry(F.lit(1), F.col("srch_rm_cnt")),
        entry(F.col("country_idx") + 2, F.col("country_idx") * 0 + 1),
        entry(F.col("continent_idx") + 2 + F.col("_countries"), F.col("continent_idx") * 0 + 1),
        entry(last, F.col("market_idx")), entry(last + 1, F.col("user_rank")))
    table = rows.crossJoin(F.broadcast(sizes)).withColumn("_e", F.filter(entries, lambda e: e["val"] != 0))   # one row
    return materialize(table.select("date_time", "user_id", "hotel_cluster", "nights", *PLACES, "user_rank",
                                    F.col("_e.slot").alias("slots"), F.col("_e.val").alias("vals")),
                       "booking_model_table")


def encoder_inputs(rows: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Every input as a small category number. A place unknown to the bookings gets a number
    past the last one, which the encoder turns into no evidence; a user new to a destination
    ranks last."""
    places = [F.coalesce(name, F.lit(size)).cast("double").alias(f"_{name}") for name, size in sizes.items()]
    return rows.select("*", *places,
                       F.coalesce("user_rank", F.lit(RANK_CAP)).cast("double").alias("_rank"),
                       (F.greatest(F.least("nights", F.lit(30)), F.lit(-1)) + 1).cast("double").alias("_nights"),
                       F.greatest(F.least(F.coalesce("srch_rm_cnt", F.lit(0)), F.lit(9)), F.lit(0)).cast("double")
                       .alias("_rooms"))


def index_sizes(indexes: dict[str, DataFrame]) -> dict[str, int]:
    return {name: (index.agg(F.max(name)).head()[0] or 0) + 1 for name, index in indexes.items()}


def save_classifier(spark: SparkSession, data_dir: str, path: str) -> None:
    """Train a naive Bayes classifier of hotel clusters on all bookings, and save it under
    `path` with its place indexes, user ranks and cluster numbers."""
    rows, indexes, ranks = booking_inputs(spark, data_dir)
    for name, index in indexes.items():
        index.write.parquet(f"{path}/{name}")
    ranks.write.parquet(f"{path}/user_ranks")
    rows = rows.where(F.col("hotel_cluster").isNotNull())
    label = (F.row_number().over(Window.orderBy("hotel_cluster")) - 1).cast("double")
    rows.select("hotel_cluster").distinct().withColumn("label", label).write.parquet(f"{path}/clusters")
    inputs = [*[f"_{name}" for name in PLACES], "_rank", "_nights", "_rooms"]
    codes = [f"{c}_code" for c in inputs]
    stages = [OneHotEncoder(inputCols=inputs, outputCols=codes, handleInvalid="keep"),
              VectorAssembler(inputCols=codes, outputCol="features"), NaiveBayes()]
    train = encoder_inputs(rows, index_sizes(indexes)).join(spark.read.parquet(f"{path}/clusters"), "hotel_cluster")
    Pipeline(stages=stages).fit(train).write().save(f"{path}/classifier")


def score_requests(spark: SparkSession, requests: DataFrame, path: str, k: int = 5) -> DataFrame:
    """(id, pos, cluster, probability): each request's k most probable clusters by the
    classifier saved under `path`; equal probabilities go to the smaller cluster first."""
    indexes = {name: spark.read.parquet(f"{path}/{name}") for name in PLACES}
    rows = with_model_inputs(requests, indexes, spark.read.parquet(f"{path}/user_ranks"))
    scored = PipelineModel.load(f"{path}/classifier").transform(encoder_inputs(rows, index_sizes(indexes)))
    # one row with as many entries as there are hotel clusters
    clusters = spark.read.parquet(f"{path}/clusters").agg(F.sort_array(F.collect_list("hotel_cluster")).alias("clusters"))
    pairs = F.zip_with("clusters", vector_to_array("probability"),
                       lambda c, p: F.struct((-p).alias("rank"), c.alias("cluster"), p.alias("probability")))
    best = F.slice(F.array_sort(pairs), 1, k)
    return (scored.crossJoin(F.broadcast(clusters)).select("id", F.posexplode(best).alias("p", "e"))
            .select("id", (F.col("p") + 1).alias("pos"), "e.cluster", "e.probability"))


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then load it and score every request."""
    path = run_dir(spark, "cluster_classifier")
    save_classifier(spark, data_dir, path)
    return score_requests(spark, search_requests(spark, data_dir), path)
