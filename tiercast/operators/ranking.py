"""Ranked cluster lookups over history, attached to requests, merged into short lists.

A *lookup* ranks the hotel clusters seen in history under a key (for example the user's
city and distance, or the searched destination) by a summed row weight and gives each
matching request the first k of them. Every recommender here is an ordered list of lookups
whose lists are concatenated per request, later repeats dropped and the first five kept.

Plan shape, whatever the number of lookups:

1. One aggregation of the history for each group of related keys: places, users, and cities with
   distances. The coarser keys of a group are rolled up from its finest one, so history rows are
   never multiplied. Partial aggregation runs before the shuffle, so a hot destination sends at most
   one row per cluster per map task. Fine keys that no request has are dropped by a semi-join.
2. One window ranks clusters inside each (lookup, key), limited to the largest k with a
   literal so Spark applies its group limit before the sort.
3. One equi-join per lookup with the requests that qualify. Lookups are small next to the
   requests, so adaptive execution broadcasts those whose measured size is below its
   threshold and splits skewed request partitions in the others. Keyless lookups (global
   favourites) are at most k rows and are broadcast outright.
4. The merge repartitions the long-form lists by request id once; the per-group cap, the
   first-position de-duplication and the top-five cut all run on that partitioning.

Weights are exact integers (see `tiercast.functions.weights`), so ranks never depend on the
order in which partial sums meet.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.weights import WEIGHTS, Weight, exact_sum_parts, exact_sum_total
from tiercast.session import materialize

CLUSTER = "hotel_cluster"
POPULARITY_SET = 0
# Columns with so many values that a key which has one of them holds few history rows.
FINE_COLUMNS = ("user_id", "orig_destination_distance", "dkey")


@dataclass(frozen=True)
class Lookup:
    """One ranked list source.

    keys            columns equal on history and request (a null part matches nothing)
    weight          name in `tiercast.functions.weights.WEIGHTS`
    k               entries kept per key
    history_where   SQL predicate selecting the history rows that count
    request_where   SQL predicate selecting the requests that get this list
    absent_keys     the request gets the list only if no history row (under absent_where)
                    shares these key values with it
    order           ties after the weight: 'popularity' (global popularity desc, cluster asc),
                    'text' (cluster compared as text asc) or 'plain' (cluster asc)
    group           lookups of one group are concatenated (no de-duplication) and capped
                    together; a group is what a tier reports as one list
    """

    name: str
    keys: tuple[str, ...]
    weight: str
    k: int = 10
    history_where: str | None = None
    request_where: str | None = None
    absent_keys: tuple[str, ...] | None = None
    absent_where: str | None = None
    order: str = "popularity"
    group: str | None = None

    @property
    def group_name(self) -> str:
        return self.group or self.name


@dataclass(frozen=True)
class KeySet:
    keys: tuple[str, ...]
    where: str | None = None


@dataclass
class LookupPlan:
    """Key sets and weight columns needed by a list of lookups. `formulas` says how each
    weight name is computed, so the same lookups can be ranked by other weights."""

    lookups: list[Lookup]
    formulas: dict[str, Weight] = field(default_factory=lambda: WEIGHTS)
    sets: list[KeySet] = field(default_factory=list)
    key_columns: list[str] = field(default_factory=list)
    weights: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.sets = [KeySet((), None)]
        for lk in self.lookups:
            for ks in [KeySet(lk.keys, lk.history_where)] + (
                    [KeySet(lk.absent_keys, lk.absent_where)] if lk.absent_keys else []):
                if ks not in self.sets:
                    self.sets.append(ks)
                for k in ks.keys:
                    if k not in self.key_columns:
                        self.key_columns.append(k)
        used = {lk.weight for lk in self.lookups}
        if self.needs_popularity:
            used.add("w0")
        self.weights = sorted(used)

    @property
    def needs_popularity(self) -> bool:
        return any(lk.order == "popularity" for lk in self.lookups)

    def weights_of(self, set_no: int) -> set[str]:
        """The weights that lookups rank a set's clusters by."""
        found = {lk.weight for lk in self.lookups if self.set_no(lk.keys, lk.history_where) == set_no}
        return found | {"w0"} if set_no == POPULARITY_SET and self.needs_popularity else found

    def sum_columns(self, weight: str) -> list[str]:
        """The columns that hold a weight's exact sum."""
        return [f"{weight}__hi", f"{weight}__lo"] if self.formulas[weight].big else [weight]

    def set_no(self, keys: tuple[str, ...], where: str | None) -> int:
        return self.sets.index(KeySet(keys, where))


def aggregate_sets(history: DataFrame, plan: LookupPlan, requests: DataFrame | None = None) -> DataFrame:
    """Exact weight sums by (set_no, key columns, cluster); a weight that no lookup ranks a set by
    is null. Set 0 has no key: its rows are the global per-cluster totals (popularity).

    Sets are grouped by the fine columns in their keys. Each group is aggregated once, by all its
    keys, and its sets are rolled up from the result. With `requests`, keys that no request has are
    dropped from the groups whose sets have keys in common, as nothing would ever look them up.
    """
    groups: dict[tuple[str, ...], list[int]] = {}
    for no, ks in enumerate(plan.sets):
        groups.setdefault(tuple(c for c in FINE_COLUMNS if c in ks.keys), []).append(no)
    parts = [_roll_up(history, plan, numbers, requests) for numbers in groups.values()]
    return reduce(DataFrame.unionByName, parts)


def _roll_up(history: DataFrame, plan: LookupPlan, numbers: list[int], requests: DataFrame | None) -> DataFrame:
    """`aggregate_sets` for one group of sets."""
    sets = {no: plan.sets[no] for no in numbers}
    keys = [k for k in plan.key_columns if any(k in ks.keys for ks in sets.values())]
    used = [w for w in plan.weights if any(w in plan.weights_of(no) for no in sets)]
    flags = {where: f"f_{i}" for i, where in enumerate(dict.fromkeys(ks.where for ks in sets.values() if ks.where))}
    rows = history.where(F.col(CLUSTER).isNotNull())
    if all(ks.where for ks in sets.values()):
        rows = rows.where(" OR ".join(f"({where})" for where in flags))
    rows = rows.select(*keys, CLUSTER, *[plan.formulas[w].expr().alias(f"v_{w}") for w in used],
                       *[F.coalesce(F.expr(where), F.lit(False)).alias(name) for where, name in flags.items()])
    sums: list[Column] = []
    for w in used:
        sums += exact_sum_parts(F.col(f"v_{w}"), w) if plan.formulas[w].big else [F.sum(f"v_{w}").alias(w)]
    base = rows.groupBy(*keys, CLUSTER, *flags.values()).agg(F.count(F.lit(1)).alias("n_rows"), *sums)
    common = [k for k in keys if all(k in ks.keys for ks in sets.values())]
    if requests is not None and common:
        base = base.join(requests.select(*common).distinct(), common, "left_semi")

    types, members = dict(history.dtypes), []
    for no, ks in sets.items():
        counts = F.col(flags[ks.where]) if ks.where else F.lit(True)
        for k in ks.keys:
            counts = counts & F.col(k).isNotNull()
        fields = [F.lit(no).alias("set_no")] + [
            (F.col(k) if k in ks.keys else F.lit(None).cast(types[k])).alias(k) for k in plan.key_columns]
        members.append(F.when(counts, F.struct(*fields)))
    names = [c for w in used for c in plan.sum_columns(w)] + ["n_rows"]
    expanded = base.select(F.inline(F.filter(F.array(*members), lambda m: m.isNotNull())), CLUSTER, *names)
    if len(sets) > 1:
        expanded = expanded.groupBy("set_no", *plan.key_columns, CLUSTER).agg(*[F.sum(c).alias(c) for c in names])
    absent = [c for w in plan.weights if w not in used for c in plan.sum_columns(w)]
    return expanded.select("*", *[F.lit(None).cast("bigint").alias(c) for c in absent])


def weight_total(w: str, formulas: dict[str, Weight]) -> Column:
    """The exact summed weight of an aggregated row, as DECIMAL(38,0)."""
    if formulas[w].big:
        return exact_sum_total(w)
    return F.col(w).cast("decimal(38,0)")


def popularity(stats: DataFrame) -> DataFrame:
    """Per cluster: pop = exact sum of W0 (365 * w0) over all history rows."""
    return (stats.where(F.col("set_no") == POPULARITY_SET)
            .select(F.col(CLUSTER).alias("pop_cluster"), F.col("w0").alias("pop")))


def _case(col: str, mapping: dict[int, Column], default: Column | None = None) -> Column:
    expr = None
    for key, value in mapping.items():
        expr = F.when(F.col(col) == key, value) if expr is None else expr.when(F.col(col) == key, value)
    return expr.otherwise(default) if default is not None else expr


def rank_lookups(stats: DataFrame, plan: LookupPlan) -> DataFrame:
    """Ranked lists of every lookup: (lookup_no, key columns, pos, cluster, score).

    Popularity has one row per cluster (hotel_cluster is a label in 0..99), so its
    broadcast is bounded by the label domain, not by the data.
    """
    by_set: dict[int, list[int]] = {}
    for no, lk in enumerate(plan.lookups):
        by_set.setdefault(plan.set_no(lk.keys, lk.history_where), []).append(no)
    per_lookup = stats.where(F.col("set_no").isin(list(by_set))).withColumn(
        "lookup_no", F.explode(_case("set_no", {s: F.array(*[F.lit(n) for n in ns]) for s, ns in by_set.items()})))
    rank_value = _case("lookup_no", {n: weight_total(lk.weight, plan.formulas) for n, lk in enumerate(plan.lookups)})
    scale = _case("lookup_no", {n: F.lit(float(plan.formulas[lk.weight].scale)) for n, lk in enumerate(plan.lookups)})
    order_code = _case("lookup_no", {n: F.lit(lk.order) for n, lk in enumerate(plan.lookups)})
    k_of = _case("lookup_no", {n: F.lit(lk.k) for n, lk in enumerate(plan.lookups)})
    if plan.needs_popularity:
        pop = popularity(stats)
        per_lookup = per_lookup.join(F.broadcast(pop), F.col(CLUSTER) == F.col("pop_cluster"), "left")
    else:
        per_lookup = per_lookup.withColumn("pop", F.lit(0).cast("bigint"))
    ranked_input = (per_lookup
                    .select("lookup_no", *plan.key_columns, F.col(CLUSTER).alias("cluster"),
                            rank_value.alias("rank_value"), scale.alias("scale"),
                            order_code.alias("order_code"), F.col("pop")))
    tie_pop = F.when(F.col("order_code") == "popularity", F.col("pop")).otherwise(F.lit(0))
    tie_text = F.when(F.col("order_code") == "text", F.col("cluster").cast("string")).otherwise(F.lit(""))
    w = Window.partitionBy("lookup_no", *plan.key_columns).orderBy(
        F.col("rank_value").desc(), tie_pop.desc(), tie_text.asc(), F.col("cluster").asc())
    max_k = max(lk.k for lk in plan.lookups)
    return (ranked_input.withColumn("pos", F.row_number().over(w))
            .where(F.col("pos") <= max_k)
            .where(F.col("pos") <= k_of)
            .select("lookup_no", *plan.key_columns, "pos", "cluster",
                    (F.col("rank_value").cast("double") / F.col("scale")).alias("score"),
                    "rank_value", "scale"))


def attach(requests: DataFrame, stats: DataFrame, ranked: DataFrame, plan: LookupPlan) -> DataFrame:
    """Long-form lists per request: (id, lookup_no, group_no, pos, cluster, score, rank_value,
    scale); rank_value is the exact summed weight, score = rank_value / scale."""
    groups: list[str] = []
    for lk in plan.lookups:
        if lk.group_name not in groups:
            groups.append(lk.group_name)
    parts = []
    for no, lk in enumerate(plan.lookups):
        req = requests
        if lk.request_where:
            req = req.where(F.expr(lk.request_where))
        for k in lk.keys:
            req = req.where(F.col(k).isNotNull())
        if lk.absent_keys:
            absent_set = plan.set_no(lk.absent_keys, lk.absent_where)
            present = stats.where(F.col("set_no") == absent_set).select(*lk.absent_keys)
            req = req.join(present, list(lk.absent_keys), "left_anti")
        look = ranked.where(F.col("lookup_no") == no).select(*lk.keys, "pos", "cluster", "score",
                                                              "rank_value", "scale")
        req = req.select("id", *lk.keys)
        joined = (req.crossJoin(F.broadcast(look)) if not lk.keys
                  else req.join(look, list(lk.keys), "inner"))
        parts.append(joined.select("id", F.lit(no).alias("lookup_no"),
                                   F.lit(groups.index(lk.group_name)).alias("group_no"),
                                   "pos", "cluster", "score", "rank_value", "scale"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_lists(long: DataFrame, plan: LookupPlan, cap: int = 10, by_id: bool = True) -> DataFrame:
    """Concatenate the lookups of each group in order and cap the group at `cap` entries:
    (id, group_no, lookup_no, gpos, cluster, score). Groups of one lookup keep their pos."""
    multi = {}
    for lk in plan.lookups:
        multi[lk.group_name] = multi.get(lk.group_name, 0) + 1
    if max(multi.values()) == 1:
        return long.withColumnRenamed("pos", "gpos")
    # only the groups of several lookups need to be put together
    several = F.col("lookup_no").isin([no for no, lk in enumerate(plan.lookups) if multi[lk.group_name] > 1])
    src = long.where(several)
    src = src.repartition("id") if by_id else src
    w = Window.partitionBy("id", "group_no").orderBy("lookup_no", "pos")
    joined = src.withColumn("gpos", F.row_number().over(w)).drop("pos")
    alone = long.where(~several).withColumnRenamed("pos", "gpos")
    return alone.unionByName(joined).where(F.col("gpos") <= cap)


def merge_first(grouped: DataFrame, n: int = 5, order: tuple[str, ...] = ("group_no", "gpos")) -> DataFrame:
    """Concatenate lists in `order`, drop later repeats of a cluster, keep the first n.

    Returns (id, pos, cluster, group_no, lookup_no). One shuffle by id; the three steps
    below all run on that partitioning.
    """
    src = grouped.repartition("id")
    first = Window.partitionBy("id", "cluster").orderBy(*order)
    kept = src.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1)
    w = Window.partitionBy("id").orderBy(*order)
    return (kept.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
            .select("id", "pos", "cluster", "group_no", "lookup_no"))


def build_lookups(history: DataFrame, plan: LookupPlan, name: str = "lookups",
                  requests: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Aggregate and rank once, writing both tables to the shared folder. Given the requests, only
    what they can look up is kept of the fine keys.

    Returns (stats, ranked). With several lookups each request-side branch reads its own
    partition of the written ranked table; without the write, every branch would rescan and
    re-aggregate the history because its filter is pushed below the aggregation.
    """
    stats = aggregate_sets(history, plan, requests)
    if len(plan.lookups) == 1 and not plan.lookups[0].absent_keys:
        return stats, rank_lookups(stats, plan)
    stats = materialize(stats, f"{name}_stats", ["set_no"])
    ranked = materialize(rank_lookups(stats, plan), f"{name}_ranked", ["lookup_no"])
    return stats, ranked


def recommend(history: DataFrame, requests: DataFrame, lookups: list[Lookup],
              group_cap: int = 10, n: int = 5, name: str = "lookups") -> tuple[DataFrame, DataFrame]:
    """Run a list of lookups end to end. Returns (grouped long lists, merged top n)."""
    plan = LookupPlan(lookups)
    stats, ranked = build_lookups(history, plan, name, requests)
    grouped = group_lists(attach(requests, stats, ranked, plan), plan, cap=group_cap)
    return grouped, merge_first(grouped, n=n)


def tier_lists(history: DataFrame, requests: DataFrame, lookups: list[Lookup], cap: int = 10,
               name: str = "lookups") -> DataFrame:
    """The grouped lists of the lookups, one row per (id, group, entry):
    (id, group_no, pos, cluster, score)."""
    plan = LookupPlan(lookups)
    stats, ranked = build_lookups(history, plan, name, requests)
    grouped = group_lists(attach(requests, stats, ranked, plan), plan, cap=cap)
    return grouped.select("id", "group_no", F.col("gpos").alias("pos"), "cluster", "score")
