"""Allow or block URLs: host rules first, a classifier of character n-grams for the rest.

Rules are ordered, so the most specific one decides. URLs without a rule are judged by logistic
regression on hashed character n-grams of their host and path, trained from a small table of
labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm import linear, text_blocks
from tiercast.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
# Rule (host, slash, start of the path) and verdict.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
# URLs labelled by hand: advertising, gambling, pill shops, adult and spam sites against ordinary ones.
LABELLED_URLS = {
    BLOCK: ("ads.example.com/banner", "ads-server.example.net/en/1", "www.ad-track.example.com/pixel",
            "track.example.org/click", "ads-track.example.info/de/7", "adserver-tracking.example.com/en/22",
            "casino.example.com/win", "www.casino-online.example.net/en/5", "best-casino-win.example.org/slots",
            "bets.example.com/free", "free-bets-now.example.info/en/31", "sport-bets.example.net/odds",
            "pills.example.com/buy", "cheap-meds-pills.example.info/en/9", "buy-cheap-pills.example.org/shop",
            "adult.example.com/video", "adult-cams.example.net/en/14", "x-adult-x.example.info/gallery",
            "spam.example.com/links", "link-farm.example.net/en/3", "spam-farm-links.example.info/list",
            "poker-win.example.com/bonus", "free-casino-bets.example.org/en/8", "xxx-adult.example.org/es/2"),
    ALLOW: ("www.example.com/en/1", "news.example.com/en/2041", "blog.example.net/fr/77", "m.example.org/de/310",
            "wiki.example.org/history", "docs.example.net/guide/start", "www.library.example.org/books/12",
            "weather.example.com/today", "university.example.net/courses", "museum.example.org/en/15",
            "recipes.example.com/soup.html", "www.garden.example.net/en/881", "blog.thomas.example.com/en/6042",
            "m.nation.example.net/fr/190", "theatre.example.org/es/55.html", "www.other.example.com/de/4711",
            "travel.example.com/es/5", "science.example.org/en/39", "forum.example.net/thread/8",
            "thing.example.net/en/12", "www.station.example.com/en/7", "health.example.org/advice",
            "music.example.com/fr/202", "town-hall.example.net/de/18"),
}
N_FEATURES = 1 << 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or one without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, parts, n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path starts the URL's.

    Of two fitting rules of one length, the one with the longer host wins; null if none fits.
    """
    ordered = sorted(set(rules), key=lambda r: (-len(r), -r.index("/"), r))
    fits = []
    for rule in ordered:
        name, start = rule[:rule.index("/")], rule[rule.index("/"):]
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def grams(texts: pa.Array, part: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of three to five bytes: the text each is from and its feature."""
    data, offsets = text_blocks.raw_bytes(texts)
    docs, features = [], []
    for n in (3, 4, 5):
        starts = np.arange(max(len(data) - n + 1, 0))
        doc = np.searchsorted(offsets, starts, side="right") - 1
        whole = starts + n <= offsets[doc + 1]
        starts, doc = starts[whole], doc[whole]
        docs.append(doc)
        features.append((text_blocks.span_hashes(data, starts, starts + n) % np.uint64(N_FEATURES // 2)).astype(int))
    return np.concatenate(docs), np.concatenate(features) * 2 + part


def features_of(hosts: pa.Array, paths: pa.Array) -> np.ndarray:
    """Distinct (row, feature) pairs of hosts and paths, as row * N_FEATURES + feature, in order."""
    parts = [grams(hosts, 0), grams(paths, 1)]
    return np.unique(np.concatenate([doc * N_FEATURES + feature for doc, feature in parts]))


def train(labelled: dict[str, tuple[str, ...]]) -> tuple[np.ndarray, float]:
    urls = [(u, verdict == BLOCK) for verdict, known in labelled.items() for u in known]
    keys = features_of(pa.array([u[:u.index("/")] for u, _ in urls], pa.string()),
                       pa.array([u[u.index("/"):] for u, _ in urls], pa.string()))
    return linear.fit(keys % N_FEATURES, np.bincount(keys // N_FEATURES, minlength=len(urls)),
                      np.array([float(b) for _, b in urls]), N_FEATURES, l2=1e-3, telling=0)


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None,
               labelled: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Judge every row's URL: page_id, host, path, the rule that fits, verdict and block score.

    `rules` maps `host/path start` to a verdict, `labelled` the verdicts to example URLs without
    their scheme (defaults: RULES, LABELLED_URLS). Where no rule fits, the URL is blocked if the
    classifier's score is 0.5 or more. Every row comes back, with null and repeated ids; a null
    URL has an empty host and path and no rule. Other columns are ignored.
    """
    rules = RULES if rules is None else rules
    weights, bias = train(LABELLED_URLS if labelled is None else labelled)
    weights = weights.astype(np.float32)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.blocks(batches, "path"):
            keys = features_of(block.column("host"), block.column("path"))
            sums = np.bincount(keys // N_FEATURES, weights[keys % N_FEATURES], block.num_rows) + bias
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(linear.probability(sums))],
                                             [*block.schema.names, "score"])

    host, path = host_and_path(pages["url"].cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    kind = parts.schema["page_id"].dataType.simpleString()
    scored = parts.mapInArrow(score, f"page_id {kind}, host string, path string, score double")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    return (scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("verdict", F.coalesce(by_rule, F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)))
            .select("page_id", "host", "path", "rule", "verdict", "score"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the URLs of all crawled pages."""
    return judge_urls(read_table(spark, data_dir, "pages"))
