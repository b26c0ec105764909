"""The final tier cascade and everything scored on it.

`cascade_lists` builds the eight tiers' lists per request in one plan (one history scan,
one aggregation, one ranking window, one join per tier). The recommendation, the score
merge, the ablation over tier prefixes, per-tier scores and list-size histograms are all
views of that long-form table, so each is a single Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions.weights import WEIGHTS, Weight
from tiercast.operators import evaluate as ev
from tiercast.operators.ranking import LookupPlan, attach, build_lookups, group_lists, merge_first
from tiercast.plans import sinks
from tiercast.plans.tiers import (CASCADE, CASCADE_TIERS, TIER_A_SQL, TIER_B_SQL, TIER_C0_SQL, TIER_C_SQL,
                                  TIER_D_SQL, TIER_E0_SQL, TIER_E_SQL, TIER_F_SQL)
from tiercast.session import materialize, run_dir, sized_shuffles
from tiercast.sources.tables import request_truth, search_log, search_requests

SCALE_W1 = 365 ** 3


def cascade_lists(history: DataFrame, requests: DataFrame, formulas: dict[str, Weight] = WEIGHTS,
                  first: int = 10) -> DataFrame:
    """Each tier's list per request (at most 10 entries, pos order):
    (id, group_no, lookup_no, gpos, cluster, score, rank_value, scale); group_no indexes
    CASCADE_TIERS. Only the `first` entries of each lookup are used. To find the first n clusters of all
    tiers, n are enough: a lookup lists a cluster once, so its first n entries already fill the answer."""
    plan = LookupPlan(CASCADE, formulas)
    stats, ranked = build_lookups(history, plan, "cascade", requests)
    return group_lists(attach(requests, stats, ranked.where(F.col("pos") <= first), plan), plan, cap=10)


def cascade_recommendations(history: DataFrame, requests: DataFrame,
                            formulas: dict[str, Weight] = WEIGHTS) -> DataFrame:
    """(id, pos, cluster, group_no): the tiers' lists concatenated in order, later repeats
    dropped, first five kept."""
    return merge_first(cascade_lists(history, requests, formulas, first=5), n=5).select(
        "id", F.col("pos").cast("int"), "cluster", "group_no")


def recommend_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clusters per request by the final cascade A, B, C0, C, D, E0, E, F.

    Writes the recommendations table and the submission text files into a fresh folder of
    the shared directory, and returns the written table.
    """
    recs = cascade_recommendations(search_log(spark, data_dir), search_requests(spark, data_dir))
    out = run_dir(spark, "recommend_cascade")
    table = sinks.write_parquet(recs.select("id", "pos", "cluster"), f"{out}/recommendations")
    sinks.write_text(sinks.submission_lines(table), f"{out}/submission", files=10)
    return table


def top_by_total(lists: DataFrame, by: list[str]) -> DataFrame:
    """(by, cluster, exact, pos): per group the five clusters with the largest total score over
    the first five entries of every tier. Totals are summed exactly in units of 1/365^3."""
    exact = (F.col("rank_value") * (F.lit(float(SCALE_W1)) / F.col("scale")).cast("decimal(38,0)"))
    totals = (lists.where(F.col("gpos") <= 5)
              .groupBy(*by, "cluster").agg(F.sum(exact.cast("decimal(38,0)")).alias("exact")))
    w = Window.partitionBy(*by).orderBy(F.col("exact").desc(), F.col("cluster").asc())
    return totals.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= 5)


def recommend_reordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clusters per request by the total score each cluster earns over all tiers."""
    lists = cascade_lists(search_log(spark, data_dir), search_requests(spark, data_dir))
    return top_by_total(lists, ["id"]).select(
        "id", F.col("pos").cast("int"), "cluster", (F.col("exact").cast("double") / F.lit(float(SCALE_W1))).alias("total"))


def _truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.truth_of_requests(request_truth(spark, data_dir), search_requests(spark, data_dir))


def _cascade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cascade_recommendations(search_log(spark, data_dir), search_requests(spark, data_dir))


def map_at_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision at five of the cascade over requests with truth."""
    return ev.map_at_5(ev.reciprocal_ranks(_cascade_table(spark, data_dir), _truth(spark, data_dir)))


def map_at_5_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-precision sum over all requests with truth and over those with any list."""
    return ev.map_coverage(ev.reciprocal_ranks(_cascade_table(spark, data_dir), _truth(spark, data_dir)))


def reciprocal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request with truth, 1/pos of the booked cluster in its list, 0 if absent."""
    return ev.reciprocal_ranks(_cascade_table(spark, data_dir), _truth(spark, data_dir)).select("id", "truth", "rr")


def confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by (true cluster, first recommended cluster)."""
    return ev.confusion(ev.first_choice(_cascade_table(spark, data_dir), _truth(spark, data_dir)))


def binary_rates(spark: SparkSession, data_dir: str, k: int = 0) -> DataFrame:
    """Error, purity, true positives, positives and recall of 'first choice is cluster k'."""
    return ev.binary_rates(confusion(spark, data_dir), k)


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cluster precision, recall, false-positive rate and F1 of the first choice."""
    return ev.multiclass_metrics(confusion(spark, data_dir))


ABLATION_PREFIXES = ["none", "A", "AB", "ABC0", "ABC0C", "ABC0CD", "ABC0CDE0", "ABC0CDE0E", "all"]


def score_prefixes(spark: SparkSession, truth: DataFrame, places: DataFrame, names: list[str]) -> DataFrame:
    """(prefix, requests, names) over all requests with truth. `places` has the array columns `names`:
    a request's booked cluster's place in the list of each prefix, null if it isn't among the first
    five. A request without a place scores 0."""
    n = len(ABLATION_PREFIXES)
    sums = [F.sum(F.coalesce(F.lit(1.0) / F.col(c)[p], F.lit(0.0))).alias(f"{c}_{p}") for c in names for p in range(n)]
    # one row
    total = truth.agg(F.count(F.lit(1)).alias("requests")).crossJoin(places.agg(*sums))
    rows = F.array(*[F.struct(F.lit(prefix).alias("prefix"), "requests", *[
        F.coalesce(F.try_divide(F.col(f"{c}_{p}"), F.col("requests")), F.lit(0.0)).alias(c) for c in names])
        for p, prefix in enumerate(ABLATION_PREFIXES)])
    return total.where("requests > 0").select(F.inline(rows))


def ordered_place(pos: Column, group_no: Column) -> Column:
    """A cluster's place in the ordered merge of each tier prefix. Later tiers only add to the end of
    the list, so it is the place in the whole merge for every prefix with the cluster's first tier."""
    return F.array(*[F.when(group_no < p, pos) for p in range(len(ABLATION_PREFIXES))])


def tier_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@5 of the cascade cut after each tier, all prefixes from one merge."""
    truth = _truth(spark, data_dir)
    booked = _cascade_table(spark, data_dir).join(truth.withColumnRenamed("truth", "cluster"), ["id", "cluster"])
    places = booked.select(ordered_place(F.col("pos"), F.col("group_no")).alias("map5"))
    return score_prefixes(spark, truth, places, ["map5"])


def booked_places(lists: DataFrame, truth: DataFrame) -> DataFrame:
    """(id, map5, ordered_map5): the booked cluster's place among the first five of every tier prefix, by
    the score that clusters sum up over the prefix's tiers and by the order of the tiers."""
    prefixes = range(len(ABLATION_PREFIXES))
    exact = (F.col("rank_value") * (F.lit(float(SCALE_W1)) / F.col("scale")).cast("decimal(38,0)")).cast("decimal(38,0)")
    first = F.col("group_no") * 100 + F.col("gpos")
    # the entries are shuffled once, before the sums of all prefixes make them wide
    entries = lists.select("id", "group_no", "gpos", "cluster", exact.alias("exact")).repartition("id")
    clusters = (entries.join(truth, "id").groupBy("id", "truth", "cluster")
                .agg(F.min(first).alias("first"), *[
                    F.sum(F.when((F.col("group_no") < p) & (F.col("gpos") <= 5), F.col("exact"))).alias(f"s{p}")
                    for p in prefixes]))
    # at most ten clusters a tier
    entry = F.struct("cluster", "first", *[f"s{p}" for p in prefixes])
    per_id = clusters.groupBy("id").agg(
        F.collect_list(entry).alias("all"), F.max(F.when(F.col("cluster") == F.col("truth"), entry)).alias("own")
    ).where(F.col("own").isNotNull())

    def place(better) -> Column:
        n = F.size(F.filter("all", better)) + 1
        return F.when(n <= 5, n)

    def by_sum(p: int) -> Column:
        own = F.col("own")
        return F.when(own[f"s{p}"].isNotNull(), place(lambda e: (e[f"s{p}"] > own[f"s{p}"]) | (
            (e[f"s{p}"] == own[f"s{p}"]) & (e["cluster"] < own["cluster"]))))

    in_order = place(lambda e: e["first"] < F.col("own.first"))
    return (per_id.withColumn("in_order", in_order)
            .select("id", F.array(*[by_sum(p) for p in prefixes]).alias("map5"),
                    ordered_place(F.col("in_order"), F.floor(F.col("own.first") / 100)).alias("ordered_map5")))


def tier_ablation_reordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@5 of each tier prefix when clusters are ordered by the score they sum up over the
    prefix's tiers, next to the ordered merge of the same tiers."""
    history, requests, truth = search_log(spark, data_dir), search_requests(spark, data_dir), _truth(spark, data_dir)
    with sized_shuffles(history, requests):
        places = booked_places(cascade_lists(history, requests, first=5), truth)
        return materialize(score_prefixes(spark, truth, places, ["map5", "ordered_map5"]), "tier_ablation_reordered")


def tier_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tier's own list scored by MAP@5 over the requests with truth it covers."""
    lists = cascade_lists(search_log(spark, data_dir), search_requests(spark, data_dir))
    truth = _truth(spark, data_dir)
    # a single lookup lists each cluster once; only tiers of several lookups can repeat one
    several = F.col("group_no").isin([g for g, tier in enumerate(CASCADE_TIERS)
                                      if sum(lk.group_name == tier for lk in CASCADE) > 1])
    columns = ["id", "group_no", "cluster"]
    top = lists.where(~several & (F.col("gpos") <= 5)).select(*columns, F.col("gpos").alias("pos")).unionByName(
        ev.first_distinct(lists.where(several).select(*columns, "gpos"), ["group_no", "id"], ["gpos"])
        .select(*columns, "pos"))
    # every covered (tier, request) keeps its first entry, so one pass over the first five
    # distinct clusters both counts the covered requests and finds the booked cluster's rank
    hit = F.when(F.col("cluster") == F.col("truth"), F.lit(1.0) / F.col("pos")).otherwise(F.lit(0.0))
    per_request = top.join(truth.hint("shuffle_hash"), "id").groupBy("group_no", "id").agg(F.max(hit).alias("rr"))
    names = F.element_at(F.array(*[F.lit(t) for t in CASCADE_TIERS]), F.col("group_no") + 1)
    return per_request.groupBy(names.alias("tier")).agg(F.count(F.lit(1)).alias("requests"),
                                                        F.avg("rr").alias("map5"))


def list_size_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by candidate count before de-duplication (0..5, '>5'), plus 'under5': requests
    with fewer than five distinct clusters after merging."""
    requests = search_requests(spark, data_dir)
    lists = cascade_lists(search_log(spark, data_dir), requests)
    per_id = lists.groupBy("id").agg(F.count(F.lit(1)).alias("size"),
                                     F.count_distinct("cluster").alias("distinct"))
    sized = requests.select("id").join(per_id, "id", "left").fillna(0, ["size", "distinct"])
    bucket = F.when(F.col("size") > 5, F.lit(">5")).otherwise(F.col("size").cast("string"))
    counts = sized.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("requests"))
    buckets = spark.createDataFrame([(b,) for b in ("0", "1", "2", "3", "4", "5", ">5")], "bucket string")
    hist = buckets.join(counts, "bucket", "left").fillna(0, ["requests"])
    under5 = sized.agg(F.count(F.when(F.least(F.col("distinct"), F.lit(5)) < 5, 1)).alias("requests")) \
        .select(F.lit("under5").alias("bucket"), "requests")
    return hist.unionByName(under5)


def write_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cascade's lists as 'id,c1 c2 c3 c4 c5' text lines in about ten files."""
    lines = sinks.submission_lines(_cascade_table(spark, data_dir))
    path = f"{run_dir(spark, 'write_submission')}/submission"
    sinks.write_text(lines, path, files=10)
    return spark.read.text(path).select(F.col("value").alias("line"))


def sorted_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cascade's lists as submission lines in id order across files, read back with their line
    numbers, so that two submissions can be compared line by line."""
    joined = sinks.joined_clusters(_cascade_table(spark, data_dir))
    path = f"{run_dir(spark, 'sorted_submission')}/submission"
    lines = materialize(joined.select("id", F.concat_ws(",", F.col("id").cast("string"), "clusters").alias("line")),
                        "submission_lines")
    sinks.write_sorted_text(lines, "id", path, files=10)
    comma = F.instr("line", ",")
    return sinks.read_in_order(spark, path).select(
        "line_no", F.col("line").substr(F.lit(1), comma - 1).cast("bigint").alias("id"),
        F.col("line").substr(comma + 1, F.length("line")).alias("clusters"))


def sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 requests with the smallest ids and their clusters, as a small CSV file."""
    first = search_requests(spark, data_dir).orderBy("id").limit(1000)
    sample = sinks.joined_clusters(cascade_recommendations(search_log(spark, data_dir), first)).orderBy("id")
    path = f"{run_dir(spark, 'sample_export')}/sample"
    sinks.write_csv(sample, path, files=1)
    return spark.read.csv(path, header=True, schema="id BIGINT, clusters STRING")


# Reference SQL (DuckDB) for the cascade and its scores.
_CASCADE_LISTS_SQL = " UNION ALL ".join(
    f"SELECT {g} AS g, id, pos, cluster FROM ({sql})"
    for g, sql in enumerate([TIER_A_SQL, TIER_B_SQL, TIER_C0_SQL, TIER_C_SQL, TIER_D_SQL, TIER_E0_SQL,
                             TIER_E_SQL, TIER_F_SQL]))

RECOMMEND_CASCADE_SQL = f"""
WITH lists AS ({_CASCADE_LISTS_SQL}),
firsts AS (SELECT id, cluster, min(g * 100 + pos) AS o FROM lists GROUP BY id, cluster),
ranked AS (SELECT id, cluster, row_number() OVER (PARTITION BY id ORDER BY o) AS pos FROM firsts)
SELECT id, CAST(pos AS INTEGER) AS pos, cluster FROM ranked WHERE pos <= 5
"""

SORTED_SUBMISSION_SQL = f"""
WITH recs AS ({RECOMMEND_CASCADE_SQL})
SELECT row_number() OVER (ORDER BY id) AS line_no, id, string_agg(cluster, ' ' ORDER BY pos) AS clusters
FROM recs GROUP BY id
"""

_SCORED_SQL = f"""
WITH recs AS ({RECOMMEND_CASCADE_SQL}),
truth AS (SELECT t.id, t.hotel_cluster AS truth FROM request_truth t
          WHERE t.id IN (SELECT id FROM search_requests)),
scored AS (
  SELECT truth.id, truth.truth,
         coalesce(max(CASE WHEN recs.cluster = truth.truth THEN 1.0 / recs.pos END), 0.0) AS rr,
         count(recs.id) > 0 AS listed
  FROM truth LEFT JOIN recs ON recs.id = truth.id
  GROUP BY truth.id, truth.truth)
"""

MAP_AT_5_SQL = _SCORED_SQL + """
SELECT count(*) AS requests, count(*) FILTER (WHERE rr > 0) AS hits, coalesce(avg(rr), 0.0) AS map5
FROM scored
"""

MAP_AT_5_COVERAGE_SQL = _SCORED_SQL + """
SELECT coalesce(sum(rr), 0.0) AS total, count(*) AS all_requests,
       count(*) FILTER (WHERE listed) AS filled,
       sum(rr) / count(*) AS map_all,
       sum(rr) / nullif(count(*) FILTER (WHERE listed), 0) AS map_filled
FROM scored
"""

RECIPROCAL_RANK_SQL = _SCORED_SQL + "SELECT id, truth, rr FROM scored"

CONFUSION_SQL = f"""
WITH recs AS ({RECOMMEND_CASCADE_SQL})
SELECT t.hotel_cluster AS label, r.cluster AS prediction, count(*) AS n
FROM request_truth t JOIN recs r ON r.id = t.id AND r.pos = 1
GROUP BY ALL
"""

BINARY_RATES_SQL = f"""
WITH c AS ({CONFUSION_SQL})
SELECT 0 AS k,
       sum(CASE WHEN (label = 0) <> (prediction = 0) THEN n ELSE 0 END) / sum(n) AS error,
       1 - sum(CASE WHEN (label = 0) <> (prediction = 0) THEN n ELSE 0 END) / sum(n) AS purity,
       CAST(sum(CASE WHEN label = 0 AND prediction = 0 THEN n ELSE 0 END) AS BIGINT) AS tp,
       CAST(sum(CASE WHEN label = 0 THEN n ELSE 0 END) AS BIGINT) AS positives,
       sum(CASE WHEN label = 0 AND prediction = 0 THEN n ELSE 0 END)
         / nullif(sum(CASE WHEN label = 0 THEN n ELSE 0 END), 0) AS recall
FROM c
"""

TIER_ABLATION_SQL = f"""
WITH lists AS ({_CASCADE_LISTS_SQL}),
prefixes AS (SELECT * FROM (VALUES (0, 'none'), (1, 'A'), (2, 'AB'), (3, 'ABC0'), (4, 'ABC0C'),
             (5, 'ABC0CD'), (6, 'ABC0CDE0'), (7, 'ABC0CDE0E'), (8, 'all')) v(n, prefix)),
firsts AS (
  SELECT p.n, l.id, l.cluster, min(l.g * 100 + l.pos) AS o
  FROM prefixes p JOIN lists l ON l.g < p.n GROUP BY p.n, l.id, l.cluster),
ranked AS (SELECT n, id, cluster, row_number() OVER (PARTITION BY n, id ORDER BY o) AS pos FROM firsts),
truth AS (SELECT id, hotel_cluster AS truth FROM request_truth WHERE id IN (SELECT id FROM search_requests))
SELECT p.prefix, count(*) AS requests, coalesce(avg(coalesce(1.0 / r.pos, 0.0)), 0.0) AS map5
FROM prefixes p CROSS JOIN truth t
LEFT JOIN ranked r ON r.n = p.n AND r.id = t.id AND r.cluster = t.truth AND r.pos <= 5
GROUP BY p.prefix
"""
