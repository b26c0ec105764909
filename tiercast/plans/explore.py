"""Exploratory aggregates over the search log: counts, distributions, key ambiguity,
descriptive statistics, categorical indexes and row identity.

Each job is one or two aggregations with partial (map-side) combining; windows only run
over aggregated tables whose size is bounded by a key's domain or by a small top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions.dates import parse_stay_date
from tiercast.functions.weights import exact_sum_parts, exact_sum_total, w0_scaled, w1_scaled
from tiercast.plans import sinks
from tiercast.session import run_dir, sized_shuffles
from tiercast.sources.tables import NUMERIC_COLUMNS, SEARCH_LOG_COLUMNS, search_log

DEST_KEY = ["srch_destination_id", "hotel_country", "hotel_market"]


def global_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters by recency-weighted popularity (sum of w0, exact), with rows and rank."""
    agg = (search_log(spark, data_dir).where(F.col("hotel_cluster").isNotNull())
           .groupBy(F.col("hotel_cluster").alias("cluster"))
           .agg(F.sum(w0_scaled()).alias("pop"), F.count(F.lit(1)).alias("rows")))
    # one row per cluster label (0..99): a global window over it is bounded by the domain
    w = Window.orderBy(F.col("pop").desc(), F.col("cluster").asc())
    return agg.select("cluster", (F.col("pop") / F.lit(365.0)).alias("popularity"), "rows",
                      F.row_number().over(w).cast("int").alias("rank"))


def _top_counts(df: DataFrame, cols: list[str], n: int = 25) -> DataFrame:
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return counted.orderBy(F.col("n").desc(), *[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def count_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most common (adults, children, rooms) combinations."""
    return _top_counts(search_log(spark, data_dir), ["srch_adults_cnt", "srch_children_cnt", "srch_rm_cnt"])


def count_by_user_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 25 user places ('country/region/city') and top 25 users by rows."""
    log = search_log(spark, data_dir)
    place = F.concat_ws("/", *[F.col(c).cast("string") for c in
                               ["user_location_country", "user_location_region", "user_location_city"]])
    parts = []
    for kind, value in [("place", place), ("user", F.col("user_id").cast("string"))]:
        top = _top_counts(log.select(value.alias("value")), ["value"])
        parts.append(top.select(F.lit(kind).alias("kind"), "value", "n"))
    return parts[0].unionByName(parts[1])


def count_by_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by stay length in nights (null when a stay date is not a real date)."""
    nights = F.datediff(parse_stay_date("srch_co"), parse_stay_date("srch_ci"))
    return search_log(spark, data_dir).groupBy(nights.alias("nights")).agg(F.count(F.lit(1)).alias("n"))


def avg_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean adults, children and rooms per cluster, with rows."""
    return (search_log(spark, data_dir).groupBy(F.col("hotel_cluster").alias("cluster"))
            .agg(F.avg("srch_adults_cnt").alias("adults"), F.avg("srch_children_cnt").alias("children"),
                 F.avg("srch_rm_cnt").alias("rooms"), F.count(F.lit(1)).alias("n")))


def place_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user place and booked cluster: bookings, mean and sample deviation of distance."""
    keys = ["user_location_country", "user_location_region", "user_location_city", "hotel_cluster"]
    return (search_log(spark, data_dir).where(F.col("is_booking") == 1).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.avg("orig_destination_distance").alias("mean"),
                 F.stddev_samp("orig_destination_distance").alias("sd")))


def _bucket(n) -> F.Column:
    return F.when(n > 5, F.lit(">5")).otherwise(n.cast("string"))


def distinct_clusters_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys by their number of distinct clusters ('1'..'5', '>5') for three key kinds."""
    log = search_log(spark, data_dir)
    kinds = {"city_distance": ["user_location_city", "orig_destination_distance"],
             "destination": ["srch_destination_id"],
             "dest_market": DEST_KEY}
    parts = []
    for kind, keys in kinds.items():
        rows = log.where(F.col("orig_destination_distance").isNotNull()) if kind == "city_distance" else log
        per_key = rows.groupBy(*keys).agg(F.count_distinct("hotel_cluster").alias("k"))
        parts.append(per_key.where(F.col("k") > 0).groupBy(_bucket(F.col("k")).alias("bucket"))
                     .agg(F.count(F.lit(1)).alias("keys")).select(F.lit(kind).alias("kind"), "bucket", "keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def leak_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, distance, year) keys by distinct clusters, with the rows those keys hold."""
    log = search_log(spark, data_dir).where(F.col("orig_destination_distance").isNotNull())
    per_key = (log.groupBy("user_location_city", "orig_destination_distance", F.year("date_time").alias("year"))
               .agg(F.count_distinct("hotel_cluster").alias("k"), F.count(F.lit(1)).alias("rows")))
    return (per_key.where(F.col("k") > 0).groupBy("year", _bucket(F.col("k")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("keys"), F.sum("rows").alias("rows")))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min and max of every numeric column in one pass,
    plus the same for known distances (they are the non-null ones)."""
    log = search_log(spark, data_dir)
    aggs = []
    for c in NUMERIC_COLUMNS:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = log.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"),
                              F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("sd"),
                              F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
                     for c in NUMERIC_COLUMNS])
    return wide.select(F.inline(rows))


def _pearson(df: DataFrame, cols: list[str]):
    """Pearson matrix of `cols` over the rows where all of them are non-null, computed by
    MLlib as one distributed aggregation of the Gram matrix (only the k x k matrix reaches
    the driver)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    vec = VectorAssembler(inputCols=cols, outputCol="v").transform(rows).select("v")
    result = Correlation.corr(vec, "v", "pearson").head()
    return None if result is None else result[0].toArray()


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns over the rows where both are
    non-null; null where either is constant there.

    Distance is the one numeric column that may be missing, so two passes cover every
    pair exactly: the other columns over all rows, and distance against each of them over
    the rows where distance is known. Constant columns give NaN there, reported as null.
    """
    import math

    log = search_log(spark, data_dir)
    nullable = "orig_destination_distance"
    others = [c for c in NUMERIC_COLUMNS if c != nullable]
    full = _pearson(log, others)
    known = _pearson(log.where(F.col(nullable).isNotNull()), NUMERIC_COLUMNS)
    rows = []
    for i, a in enumerate(NUMERIC_COLUMNS):
        for b in NUMERIC_COLUMNS[i + 1:]:
            if nullable in (a, b):
                m, x, y = known, NUMERIC_COLUMNS.index(a), NUMERIC_COLUMNS.index(b)
            else:
                m, x, y = full, others.index(a), others.index(b)
            r = None if m is None else float(m[x][y])
            rows.append((a, b, None if r is None or math.isnan(r) else r))
    return spark.createDataFrame(rows, "a STRING, b STRING, r DOUBLE")


def user_count_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: rows, distinct users and the busiest user's rows (two-level count,
    so the hot destination is pre-aggregated per user before its single group)."""
    per_user = search_log(spark, data_dir).groupBy("srch_destination_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("srch_destination_id").agg(
        F.sum("n").alias("rows"), F.count("user_id").alias("users"), F.max("n").alias("top_rows"))


def ambiguous_keys(spark: SparkSession, data_dir: str, t: int = 25) -> DataFrame:
    """Destination-market keys with more than t rows and more than one cluster."""
    return (search_log(spark, data_dir).groupBy(*DEST_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("hotel_cluster").alias("clusters"))
            .where((F.col("rows") > t) & (F.col("clusters") > 1)))


def category_index(spark: SparkSession, data_dir: str, column: str = "hotel_market", cap: int = 32) -> DataFrame:
    """Values of a categorical column ranked by rows (then value, null first); the index is
    capped at cap - 1 so rare values share one bucket. The ranking window runs over the
    distinct values only (a categorical domain)."""
    counted = search_log(spark, data_dir).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("value").asc_nulls_first())
    return counted.select("value", "n", F.least(F.row_number().over(w) - 1, F.lit(cap - 1)).cast("int").alias("idx"))


CATEGORICAL = ["site_name", "posa_continent", "user_location_country", "user_location_region",
               "user_location_city", "channel", "srch_destination_id", "srch_destination_type_id",
               "hotel_continent", "hotel_country", "hotel_market", "hotel_cluster"]


def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of each categorical column."""
    wide = search_log(spark, data_dir).agg(*[F.count_distinct(c).alias(c) for c in CATEGORICAL])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("values"))
                                          for c in CATEGORICAL])))


def user_rank_capped(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """Per destination-market key and user: s = exact sum of w1 and rank0 = number of the
    key's users with a larger s, capped at `cap`.

    Only the key's `cap` largest sums matter: if fewer than `cap` of them exceed a user's s,
    no other user does either. So each key keeps its top `cap` sums (a window with a literal
    limit, partially applied before the shuffle) and every user counts the larger ones in
    that short array; no key's users ever meet in one window.
    """
    log = search_log(spark, data_dir).where(F.col("user_id").isNotNull())
    for k in DEST_KEY:
        log = log.where(F.col(k).isNotNull())
    per_user = (log.groupBy(*DEST_KEY, "user_id").agg(*exact_sum_parts(w1_scaled(), "w1"))
                .select(*DEST_KEY, "user_id", exact_sum_total("w1").alias("exact")))
    w = Window.partitionBy(*DEST_KEY).orderBy(F.col("exact").desc())
    top = (per_user.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= cap)
           .groupBy(*DEST_KEY).agg(F.collect_list("exact").alias("top")))
    ranked = per_user.join(top, DEST_KEY)
    larger = F.size(F.filter(F.col("top"), lambda x: x > F.col("exact")))
    return ranked.select(*DEST_KEY, "user_id", (F.col("exact").cast("double") / F.lit(365.0 ** 3)).alias("s"),
                         F.least(larger, F.lit(cap)).cast("int").alias("rank0"))


def channel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels within each destination-market key by exact summed w1 (at most 11 per key)."""
    log = search_log(spark, data_dir)
    per = (log.groupBy(*DEST_KEY, "channel").agg(*exact_sum_parts(w1_scaled(), "w1"))
           .select(*DEST_KEY, "channel", exact_sum_total("w1").alias("exact")))
    w = Window.partitionBy(*DEST_KEY).orderBy(F.col("exact").desc(), F.col("channel").asc_nulls_first())
    return per.select(*DEST_KEY, "channel", (F.col("exact").cast("double") / F.lit(365.0 ** 3)).alias("s"),
                      F.row_number().over(w).cast("int").alias("rank"))


def count_of_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination (and per hotel country) and cluster, the distinct finer keys holding
    the cluster: (country, market) pairs, resp. (destination, market) pairs."""
    log = search_log(spark, data_dir)
    dest = (log.select("srch_destination_id", "hotel_cluster", "hotel_country", "hotel_market").distinct()
            .groupBy(F.col("srch_destination_id").alias("key_value"), F.col("hotel_cluster").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("groups")).select(F.lit("destination").alias("level"), "*"))
    country = (log.select("hotel_country", "hotel_cluster", "srch_destination_id", "hotel_market").distinct()
               .groupBy(F.col("hotel_country").alias("key_value"), F.col("hotel_cluster").alias("cluster"))
               .agg(F.count(F.lit(1)).alias("groups")).select(F.lit("country").alias("level"), "*"))
    return dest.unionByName(country)


def one_hot_columns(df: DataFrame, label: str = "hotel_cluster", classes: int = 100) -> list[F.Column]:
    """c0..c{classes-1}: 1.0 for the row's label, else 0.0 (generated CASE expressions)."""
    return [F.when(F.col(label) == k, F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"c{k}") for k in range(classes)]


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bookings (user, time, cluster) with one 0/1 column per cluster; the shown
    columns are the key, c0 and c99."""
    bookings = (search_log(spark, data_dir).where(F.col("is_booking") == 1)
                .select("user_id", "date_time", "hotel_cluster").distinct())
    wide = bookings.select("user_id", "date_time", "hotel_cluster", *one_hot_columns(bookings))
    return wide.select("user_id", "date_time", "hotel_cluster", "c0", "c99")


def booking_discount_sum(spark: SparkSession, data_dir: str, click_share: float = 0.15) -> DataFrame:
    """Per destination and cluster: bookings + click_share * clicks, bookings and clicks."""
    agg = (search_log(spark, data_dir).groupBy("srch_destination_id", "hotel_cluster")
           .agg(F.count(F.when(F.col("is_booking") == 1, 1)).alias("bookings"),
                F.count(F.when(F.col("is_booking") != 1, 1)).alias("clicks")))
    return agg.select("srch_destination_id", "hotel_cluster",
                      (F.col("bookings") + F.lit(click_share) * F.col("clicks")).alias("score"), "bookings", "clicks")


def dedup_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows (all 24 columns, nulls equal) with their number of copies; writes the
    de-duplicated history table."""
    log = search_log(spark, data_dir)
    distinct = log.groupBy(*SEARCH_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    with sized_shuffles(log):
        return sinks.write_parquet(distinct, f"{run_dir(spark, 'dedup_search_log')}/history")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique BIGINT id that is the same on every rerun over the same files: the
    file's rank among the input files (by path) in the high bits, the row's position in its
    parquet file in the low 40 bits. Only the file list (one row per file) is ranked."""
    base = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = df.select(F.col("_metadata.file_path").alias("_file")).distinct()
    ranked = files.select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).alias("_file_no"))
    return (base.join(F.broadcast(ranked), "_file")
            .withColumn("id", F.shiftleft(F.col("_file_no").cast("bigint"), 40) + F.col("_row"))
            .drop("_file", "_row", "_file_no"))


def row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search-log row with a stable unique 64-bit id."""
    return with_row_ids(search_log(spark, data_dir)).select("id", "user_id", "date_time", "hotel_cluster")


def random_split(spark: SparkSession, data_dir: str, weights: tuple[float, float] = (0.9, 0.1),
                 seed: int = 1234) -> DataFrame:
    """Seeded random 0.9 / 0.1 split of all rows; writes both parts and counts them.

    A row's part follows from its stable id and the seed, so it is the same on any cluster."""
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    rows = with_row_ids(search_log(spark, data_dir)).withColumn("_draw", draw)
    first = F.col("_draw") < weights[0] / sum(weights)
    train, test = (rows.where(c).drop("id", "_draw") for c in (first, ~first))
    out = run_dir(spark, "random_split")
    parts = []
    for name, part in [("train", train), ("test", test)]:
        written = sinks.write_parquet(part, f"{out}/{name}")
        parts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("part"), "rows"))
    return parts[0].unionByName(parts[1])


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.01, with_replacement: bool = False,
                seed: int = 42) -> DataFrame:
    """Seeded Bernoulli (or Poisson, with replacement) sample: its size and bookings."""
    sample = search_log(spark, data_dir).sample(withReplacement=with_replacement, fraction=fraction, seed=seed)
    return sample.agg(F.count(F.lit(1)).alias("rows"),
                      F.coalesce(F.sum("is_booking"), F.lit(0)).cast("bigint").alias("bookings"))


def nested_view(df: DataFrame) -> DataFrame:
    """The search log with user place, hotel place and stay dates as nested records."""
    return df.select(
        "user_id",
        F.struct(F.col("user_location_country").alias("country"), F.col("user_location_region").alias("region"),
                 F.col("user_location_city").alias("city")).alias("user"),
        F.struct(F.col("hotel_continent").alias("continent"), F.col("hotel_country").alias("country"),
                 F.col("hotel_market").alias("market")).alias("hotel"),
        F.struct(parse_stay_date("srch_ci").alias("ci"), parse_stay_date("srch_co").alias("co")).alias("stay"),
        "hotel_cluster")


def nested_schema_view(spark: SparkSession, data_dir: str, view: str = "search_nested") -> DataFrame:
    """Registers the nested view as a temporary SQL view and queries it through SQL."""
    nested_view(search_log(spark, data_dir)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT user_id, user, hotel, stay, hotel_cluster FROM {view}")


# Reference SQL (DuckDB).
_W0 = "CAST((year(date_time) - 2012) * 365 + dayofyear(date_time) AS BIGINT)"
_W1 = f"CAST({_W0} AS HUGEINT) * {_W0} * {_W0} * (6 + 19 * is_booking)"
_DATE = ("CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
         "THEN try_strptime(trim({c}), '%Y-%m-%d')::DATE END")

GLOBAL_POPULARITY_SQL = f"""
SELECT hotel_cluster AS cluster, sum({_W0}) / 365.0 AS popularity, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY sum({_W0}) DESC, hotel_cluster) AS INTEGER) AS rank
FROM search_log WHERE hotel_cluster IS NOT NULL GROUP BY hotel_cluster
"""

COUNT_BY_PARTY_SQL = """
SELECT srch_adults_cnt, srch_children_cnt, srch_rm_cnt, count(*) AS n FROM search_log GROUP BY ALL
ORDER BY n DESC, srch_adults_cnt NULLS FIRST, srch_children_cnt NULLS FIRST, srch_rm_cnt NULLS FIRST LIMIT 25
"""

COUNT_BY_USER_PLACE_SQL = """
(SELECT 'place' AS kind, concat_ws('/', user_location_country, user_location_region, user_location_city) AS value,
        count(*) AS n FROM search_log GROUP BY value ORDER BY n DESC, value NULLS FIRST LIMIT 25)
UNION ALL
(SELECT 'user' AS kind, CAST(user_id AS VARCHAR) AS value, count(*) AS n FROM search_log
 GROUP BY value ORDER BY n DESC, value NULLS FIRST LIMIT 25)
"""

COUNT_BY_NIGHTS_SQL = f"""
SELECT CAST(datediff('day', {_DATE.format(c='srch_ci')}, {_DATE.format(c='srch_co')}) AS INTEGER) AS nights,
       count(*) AS n
FROM search_log GROUP BY nights
"""

AVG_BY_CLUSTER_SQL = """
SELECT hotel_cluster AS cluster, avg(srch_adults_cnt) AS adults, avg(srch_children_cnt) AS children,
       avg(srch_rm_cnt) AS rooms, count(*) AS n
FROM search_log GROUP BY hotel_cluster
"""

PLACE_CLUSTER_STATS_SQL = """
SELECT user_location_country, user_location_region, user_location_city, hotel_cluster, count(*) AS n,
       avg(orig_destination_distance) AS mean, stddev_samp(orig_destination_distance) AS sd
FROM search_log WHERE is_booking = 1 GROUP BY ALL
"""

DISTINCT_CLUSTERS_HIST_SQL = """
WITH k AS (
  SELECT 'city_distance' AS kind, count(DISTINCT hotel_cluster) AS c FROM search_log
  WHERE orig_destination_distance IS NOT NULL GROUP BY user_location_city, orig_destination_distance
  UNION ALL
  SELECT 'destination', count(DISTINCT hotel_cluster) FROM search_log GROUP BY srch_destination_id
  UNION ALL
  SELECT 'dest_market', count(DISTINCT hotel_cluster) FROM search_log
  GROUP BY srch_destination_id, hotel_country, hotel_market)
SELECT kind, CASE WHEN c > 5 THEN '>5' ELSE CAST(c AS VARCHAR) END AS bucket, count(*) AS keys
FROM k WHERE c > 0 GROUP BY ALL
"""

LEAK_HIST_SQL = """
WITH k AS (
  SELECT year(date_time) AS year, count(DISTINCT hotel_cluster) AS c, count(*) AS rows FROM search_log
  WHERE orig_destination_distance IS NOT NULL
  GROUP BY user_location_city, orig_destination_distance, year(date_time))
SELECT CAST(year AS INTEGER) AS year, CASE WHEN c > 5 THEN '>5' ELSE CAST(c AS VARCHAR) END AS bucket,
       count(*) AS keys, sum(rows) AS rows
FROM k WHERE c > 0 GROUP BY ALL
"""

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS sd, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM search_log" for c in NUMERIC_COLUMNS)

CORR_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 "
    f"THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS r FROM search_log WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for i, a in enumerate(NUMERIC_COLUMNS) for b in NUMERIC_COLUMNS[i + 1:])

USER_COUNT_PER_KEY_SQL = """
SELECT srch_destination_id, sum(n) AS rows, count(user_id) AS users, max(n) AS top_rows
FROM (SELECT srch_destination_id, user_id, count(*) AS n FROM search_log GROUP BY ALL)
GROUP BY srch_destination_id
"""

AMBIGUOUS_KEYS_SQL = """
SELECT srch_destination_id, hotel_country, hotel_market, count(*) AS rows,
       count(DISTINCT hotel_cluster) AS clusters
FROM search_log GROUP BY ALL HAVING count(*) > 25 AND count(DISTINCT hotel_cluster) > 1
"""

CATEGORY_INDEX_SQL = """
SELECT hotel_market AS value, count(*) AS n,
       CAST(least(row_number() OVER (ORDER BY count(*) DESC, hotel_market NULLS FIRST) - 1, 31) AS INTEGER) AS idx
FROM search_log GROUP BY hotel_market
"""

CATEGORY_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(DISTINCT {c}) AS values FROM search_log" for c in CATEGORICAL)

USER_RANK_CAPPED_SQL = f"""
WITH s AS (
  SELECT srch_destination_id, hotel_country, hotel_market, user_id, sum({_W1}) AS s FROM search_log
  WHERE srch_destination_id IS NOT NULL AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL
    AND user_id IS NOT NULL
  GROUP BY ALL)
SELECT srch_destination_id, hotel_country, hotel_market, user_id, CAST(s AS DOUBLE) / 48627125.0 AS s,
       CAST(least(rank() OVER (PARTITION BY srch_destination_id, hotel_country, hotel_market
                               ORDER BY s DESC) - 1, 10) AS INTEGER) AS rank0
FROM s
"""

CHANNEL_RANK_SQL = f"""
SELECT srch_destination_id, hotel_country, hotel_market, channel, CAST(sum({_W1}) AS DOUBLE) / 48627125.0 AS s,
       CAST(row_number() OVER (PARTITION BY srch_destination_id, hotel_country, hotel_market
                               ORDER BY sum({_W1}) DESC, channel NULLS FIRST) AS INTEGER) AS rank
FROM search_log GROUP BY srch_destination_id, hotel_country, hotel_market, channel
"""

COUNT_OF_GROUPS_SQL = """
SELECT 'destination' AS level, srch_destination_id AS key_value, hotel_cluster AS cluster, count(*) AS groups
FROM (SELECT DISTINCT srch_destination_id, hotel_cluster, hotel_country, hotel_market FROM search_log)
GROUP BY ALL
UNION ALL
SELECT 'country', hotel_country, hotel_cluster, count(*)
FROM (SELECT DISTINCT hotel_country, hotel_cluster, srch_destination_id, hotel_market FROM search_log)
GROUP BY ALL
"""

ONE_HOT_LABELS_SQL = """
SELECT DISTINCT user_id, date_time, hotel_cluster,
       CASE WHEN hotel_cluster = 0 THEN 1.0 ELSE 0.0 END AS c0,
       CASE WHEN hotel_cluster = 99 THEN 1.0 ELSE 0.0 END AS c99
FROM search_log WHERE is_booking = 1
"""

BOOKING_DISCOUNT_SUM_SQL = """
SELECT srch_destination_id, hotel_cluster,
       count(*) FILTER (WHERE is_booking = 1) + 0.15 * count(*) FILTER (WHERE is_booking <> 1) AS score,
       count(*) FILTER (WHERE is_booking = 1) AS bookings, count(*) FILTER (WHERE is_booking <> 1) AS clicks
FROM search_log GROUP BY ALL
"""

DEDUP_SEARCH_LOG_SQL = f"SELECT {', '.join(SEARCH_LOG_COLUMNS)}, count(*) AS copies FROM search_log GROUP BY ALL"
