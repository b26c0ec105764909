"""The cascade with per-key models that reorder the front of a tier's list, and what they gain.

A model belongs to a key of a tier (for example one destination and market). It learns from the key's
rows which of the first clusters of the key's own list fits a stay, and gives each request of the key
those clusters in another order. Lists never gain or lose a cluster, so a comparison of scores shows
what the order alone is worth.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators.evaluate import map_at_5, reciprocal_ranks
from tiercast.operators.ranking import LookupPlan, attach, build_lookups, group_lists, merge_first
from tiercast.plans.group_models import nb_rerank
from tiercast.plans.holdout import split
from tiercast.plans.key_forests import boosted_rerank, fit_bins, forest_rerank
from tiercast.plans.tiers import CASCADE
from tiercast.session import materialize
from tiercast.sources.tables import search_log


class Reach(NamedTuple):
    """A model acts on keys with more than `min_rows` rows and reorders the first `k` clusters."""

    min_rows: int
    k: int


# The tiers whose lists each kind of model reorders.
NAIVE_BAYES = {"C": Reach(50, 2)}
FOREST = {"C": Reach(50, 5)}
BOOSTED = {"A": Reach(25, 5), "C0": Reach(10, 7), "C": Reach(10, 7), "D": Reach(10, 5)}

TIER_NO = {lookup.name: no for no, lookup in enumerate(CASCADE)}


def list_fronts(stats: DataFrame, ranked: DataFrame, plan: LookupPlan, tier: str, reach: Reach) -> DataFrame:
    """(keys, clusters, shares): the first clusters of every busy key of a tier that has more than
    one, in list order, and each one's share of their summed weight."""
    lookup = plan.lookups[TIER_NO[tier]]
    keys = list(lookup.keys)
    busy = (stats.where(F.col("set_no") == plan.set_no(lookup.keys, lookup.history_where)).groupBy(*keys)
            .agg(F.sum("n_rows").alias("n"), F.count(F.lit(1)).alias("kinds"))
            .where((F.col("n") > reach.min_rows) & (F.col("kinds") > 1)).select(*keys))
    # at most k entries a key
    fronts = (ranked.where((F.col("lookup_no") == TIER_NO[tier]) & (F.col("pos") <= reach.k)).join(busy, keys, "left_semi")
              .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "cluster", "score"))).alias("c")))
    total = F.aggregate("c", F.lit(0.0), lambda acc, e: acc + e["score"])
    return fronts.select(*keys, F.col("c.cluster").alias("clusters"),
                         F.transform("c", lambda e: e["score"] / total).alias("shares"))


def put_in_order(lists: DataFrame, moved: DataFrame) -> DataFrame:
    """Lists with the entries named in `moved` (id, lookup_no, cluster, place) at their new places."""
    return (lists.join(moved, ["id", "lookup_no", "cluster"], "left")
            .withColumn("pos", F.coalesce("place", "pos")).drop("place").select(*lists.columns))


def rerankers(history: DataFrame, requests: DataFrame, stats: DataFrame, ranked: DataFrame,
              plan: LookupPlan) -> dict[str, DataFrame]:
    """For each kind of model, the new places of the list entries it reorders, as a written table:
    (id, lookup_no, cluster, place). The kinds don't depend on each other and train at the same time, as
    many of their steps are too short to fill a cluster."""

    def fronts(tier: str, reach: Reach) -> DataFrame:
        return list_fronts(stats, ranked, plan, tier, reach)

    def places(order: DataFrame, tier_no: F.Column) -> DataFrame:
        return order.select("id", tier_no.alias("lookup_no"), "cluster", F.col("pos").alias("place"))

    destination = F.lit(TIER_NO["C"])

    def bayes() -> DataFrame:
        pairs = fronts("C", NAIVE_BAYES["C"]).select("*", F.posexplode("clusters").alias("rank", "hotel_cluster"))
        return places(nb_rerank(history, requests, cands=pairs.drop("clusters", "shares")), destination)

    def forest() -> DataFrame:
        return places(forest_rerank(history, requests, k=FOREST["C"].k, cands=fronts("C", FOREST["C"])), destination)

    def boosted() -> DataFrame:
        order = boosted_rerank(history, requests, {t: list(plan.lookups[TIER_NO[t]].keys) for t in BOOSTED},
                               fit_bins(history, 16), k=max(r.k for r in BOOSTED.values()),
                               lists={t: fronts(t, reach) for t, reach in BOOSTED.items()})
        return places(order, reduce(lambda c, t: c.when(F.col("tier") == t, TIER_NO[t]), BOOSTED, F))

    kinds = {"naive_bayes": bayes, "forest": forest, "boosted": boosted}
    with ThreadPool(len(kinds)) as pool:
        return dict(zip(kinds, pool.map(lambda train: materialize(train(), "rerank_places"), kinds.values(), chunksize=1)))


def compare_rerankers(log: DataFrame) -> DataFrame:
    """(ranker, requests, eligible, map5, plain_map5) on the chronological holdout of `log`: all holdout
    rows, those whose key has a model, and mean average precision at five with and without it."""
    history, holdout = split(log)
    requests = materialize(holdout.withColumn("id", F.monotonically_increasing_id()), "rerank_requests")
    truth = requests.select("id", F.col("hotel_cluster").alias("truth"))
    plan = LookupPlan(CASCADE)
    stats, ranked = build_lookups(history, plan, "rerank", requests)
    lists = materialize(attach(requests, stats, ranked, plan), "rerank_lists")

    def score(entries: DataFrame) -> DataFrame:
        return map_at_5(reciprocal_ranks(merge_first(group_lists(entries, plan)), truth))

    plain = score(lists).select(F.col("map5").alias("plain_map5"))
    rows = []
    for name, moved in rerankers(history, requests, stats, ranked, plan).items():
        eligible = moved.agg(F.count_distinct("id").alias("eligible"))
        # one row each
        rows.append(score(put_in_order(lists, moved)).crossJoin(eligible).select(
            F.lit(name).alias("ranker"), "requests", "eligible", "map5"))
    return reduce(DataFrame.unionByName, rows).crossJoin(plain)


def group_rerank_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether per-key models help: the cascade's score with each kind of model swapped in."""
    return compare_rerankers(search_log(spark, data_dir))
