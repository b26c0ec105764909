"""Toxicity scores by weak supervision.

Many weak voters look at each text: word stems of a lexicon (given ones, and ones that the
labelled rows show to be likelier in toxic texts), patterns of shape, and whoever labelled the row,
who may err too. A generative label model starts from the lexicon alone and estimates how often each
voter fires on toxic and on clean texts, and how much voters repeat each other; its posterior then
labels the training texts, and overrules most wrong labels. A linear classifier on hashed word stems
learns from those posteriors and scores every text. It sees only the text.

Stems, label model and classifier are fitted on at most `max_labelled` labelled rows; the
scores cover all documents in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm import linear, text_blocks
from tiercast.session import materialize
from tiercast.sources.tables import read_table

# Insults that need no labels to be known.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown")
# Shapes of text that go along with abuse now and then; the label model finds out how much.
PATTERNS = (r"!{2,}", r"\b[A-Z]{4,}\b(?:\W+[A-Z]{4,}\b){2}", r"\b[a-z]+[*@$#]+[a-z]+\b", r"\b(?:you|your) (?:are|re)\b")
WORD = re.compile(r"[^\W\d_]+")
STEM_LETTERS = (4, 5, 6, 7)
STEM_BYTES = (4, 5, 6)
N_FEATURES = 1 << 18


def stems(text: str) -> set[str]:
    """All word beginnings of four to seven letters in a lower-cased text."""
    return {w[:n] for w in set(WORD.findall(text.lower())) for n in STEM_LETTERS if len(w) >= n}


def telling_stems(labelled: DataFrame, max_stems: int = 300, least: int = 4, ratio: float = 3.0,
                  deviations: float = 6.0, alone: int = 8) -> list[str]:
    """Stems in at least `least` toxic texts and `ratio` times likelier there than in clean ones,
    without those that begin with another one. Rare words must not get in by chance: a stem's texts are
    toxic more often than all texts by `deviations` standard deviations, or it stands in `alone` toxic
    texts and in no clean one. The `max_stems` that deviate most are looked at."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for block in text_blocks.blocks(batches):
            for text, toxic in zip(text_blocks.texts_of(block).to_pylist(), block.column("toxic").to_pylist()):
                seen[toxic].update(stems(text))
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_pydict({"stem": pa.array(names, pa.string()),
                                          "toxic": pa.array([seen[1][s] for s in names], pa.int64()),
                                          "clean": pa.array([seen[0][s] for s in names], pa.int64())})

    sums = (labelled.mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    totals = labelled.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    toxic, rows = totals["t"] or 0, totals["n"]
    score = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (rows - toxic + 1))
    share, seen = toxic / max(rows, 1), F.col("toxic") + F.col("clean")
    off = F.try_divide(F.col("toxic") - seen * share, F.sqrt(seen * share * (1 - share)))
    sure = (off >= deviations) | ((F.col("toxic") >= alone) & (F.col("clean") == 0))
    best = (sums.where((F.col("toxic") >= least) & (score >= ratio) & sure)
            .orderBy(off.desc(), "stem").limit(max_stems))
    found: list[str] = []
    for stem in sorted((r["stem"] for r in best.collect()), key=lambda s: (len(s), s)):
        if not any(stem.startswith(shorter) for shorter in found):
            found.append(stem)
    return found


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of toxicity of each row from its 0/1 votes.

    Expectation maximisation over the voters' rates of firing on toxic and on clean rows,
    from the first guess `start`. A silent voter abstains: it says nothing. A voter that fires along with others of the same class more
    than chance would have it counts for less: its evidence is divided by one plus the sum of
    those correlations.
    """
    posterior = start.astype(float)
    for _ in range(rounds):
        toxic = np.clip(posterior.sum(), 1, len(posterior) - 1)
        on_toxic = (posterior @ votes + 0.1) / (toxic + 1)
        on_clean = ((1 - posterior) @ votes + 0.1) / (len(votes) - toxic + 1)
        # what votes share beyond the class: their covariance within the classes
        cover = np.zeros((votes.shape[1], votes.shape[1]))
        for weight, rate in ((posterior, on_toxic), (1 - posterior, on_clean)):
            centred = (votes - rate) * np.sqrt(weight)[:, None]
            cover += centred.T @ centred
        scale = np.sqrt(np.maximum(np.diag(cover), 1e-9))
        linked = np.clip(cover / np.outer(scale, scale), 0, 1)
        np.fill_diagonal(linked, 0)
        share = np.where(linked >= 0.2, linked, 0).sum(axis=0)
        evidence = votes @ (np.log(on_toxic / on_clean) / (1 + share))
        posterior = linear.probability(evidence + np.log(toxic / (len(votes) - toxic)))
    return posterior


def stem_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed beginnings of every word: the text each is from and its feature, with repeats."""
    data, offsets = text_blocks.raw_bytes(pc.utf8_lower(texts))
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[inner], last[inner - 1] = letter[inner], letter[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    cut_starts, cut_ends = [], []
    for n in STEM_BYTES:
        long = ends - starts >= n
        cut_starts.append(starts[long])
        cut_ends.append(starts[long] + n)
    starts, ends = np.concatenate(cut_starts), np.concatenate(cut_ends)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    return doc, (text_blocks.span_hashes(data, starts, ends) % np.uint64(N_FEATURES)).astype(np.int64)


def vote(labelled: DataFrame, lexicon: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Votes on a bounded sample of rows (text, toxic 0/1), and the texts' features: a 0/1 matrix with a
    column for each stem of the lexicon, one for texts without any, one for each pattern, and two for rows
    labelled toxic and clean; then all rows' features one after another and their number per row."""
    places = {stem: i for i, stem in enumerate(lexicon)}
    patterns = [re.compile(p) for p in PATTERNS]
    marked = len(places) + len(patterns) + 2

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.blocks(batches):
            texts = text_blocks.texts_of(block)
            doc, feature = stem_features(texts)
            keys = np.unique(doc * N_FEATURES + feature)
            ends = np.searchsorted(keys, np.arange(len(texts) + 1) * N_FEATURES).astype(np.int32)
            votes = [([places[s] for s in stems(t) & places.keys()] or [len(places)])
                     + [i for i, p in enumerate(patterns, len(places) + 1) if p.search(t)] + [marked - y]
                     for t, y in zip(texts.to_pylist(), block.column("toxic").to_pylist())]
            features = pa.ListArray.from_arrays(pa.array(ends), pa.array((keys % N_FEATURES).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.list_(pa.int32())), features], ["votes", "features"])

    rows = labelled.select("text", "toxic").mapInArrow(look, "votes array<int>, features array<int>").toArrow()
    rows, votes = rows.combine_chunks(), np.zeros((rows.num_rows, marked + 1))
    if not rows.num_rows:
        return votes, np.zeros(0, np.int64), np.zeros(0, np.int64)
    fired, features = rows["votes"].combine_chunks(), rows["features"].combine_chunks()
    votes[np.repeat(np.arange(len(fired)), pc.list_value_length(fired).to_numpy()), fired.flatten().to_numpy()] = 1
    return votes, features.flatten().to_numpy(), pc.list_value_length(features).to_numpy()


def train(labelled: DataFrame, max_stems: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of the classifier from rows (text, toxic 0/1), a bounded sample."""
    lexicon = list(dict.fromkeys([s[:7] for s in INSULTS] + telling_stems(labelled, max_stems)))
    votes, features, sizes = vote(labelled, lexicon)
    if not len(votes):
        return np.zeros(N_FEATURES), -5.0
    posterior = label_model(votes, votes[:, :len(lexicon)].any(axis=1))
    return linear.fit(features, sizes, posterior, N_FEATURES)


def held_out(doc_id):
    """Whether a row is kept from all learning: CRC-32 of its id as text is divisible by five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000,
                   max_stems: int = 300) -> DataFrame:
    """Score every text of `docs` (doc_id, text) for toxicity.

    `labels` (doc_id, toxic 0/1) teaches the classifier; of its rows that are not held out, the
    `max_labelled` first in hash order are used. At most `max_stems` stems are learned for the lexicon. Rows without an id or label teach nothing, and
    of repeated labels for an id the highest counts. Returns for each row of `docs` doc_id,
    held_out, score (0 to 1; the same for all null or empty texts) and predicted (1 from 0.5).
    """
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # at most max_labelled ids and labels, so the broadcast stays small at any size of the corpus
    labelled = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"),
                           "toxicity_sample")
    weights, bias = train(labelled, max_stems)
    weights = weights.astype(np.float32)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.blocks(batches):
            doc, feature = stem_features(text_blocks.texts_of(block))
            telling = np.abs(weights[feature]) > 1e-3
            keys = np.unique(doc[telling] * N_FEATURES + feature[telling])
            sums = np.bincount(keys // N_FEATURES, weights[keys % N_FEATURES], block.num_rows) + bias
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("held_out"),
                                              pa.array(linear.probability(sums))], ["doc_id", "held_out", "score"])

    rows = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the table of labels."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
