"""Text operators against plain single-machine versions, on small rows that include odd ones."""

import hashlib
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from tiercast.llm import (archive_fixity, benchmark_leaks, byte_pairs, chat_format, line_dedup, near_copies,
                          piece_counts, quality_rules, toxicity, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DIGITS = str.maketrans("0123456789", "abcdefghij")
SOME = " ".join(f"word{i} of the" for i in range(60))
# Invented texts: runs of spaces, special tokens, repeats, near copies, empty and null ones.
TEXTS = [SOME, SOME, SOME.replace("word9 ", "other "), SOME + "\n" + SOME, None, "", " ", "a", "two words", "a  b\n\n c ",
         "x <|endoftext|> y", "aaaa aaaaaaa", "é ü 漢字 😀 ½", "▁a ▁▁b", "a\x00b\x85 c", "\n\n  x \n", "A b C d", "a B c D"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 1) for i, t in enumerate(TEXTS)] + [(None, SOME, None, 2), (0, SOME, "en", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_piece_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    want = Counter((r["doc_id"], len((r["text"] or "").encode()), len(model.encode(r["text"] or "")))
                   for r in docs.collect())
    assert Counter(tuple(r)[:3] for r in piece_counts.count_pieces(docs, path).collect()) == want


def test_byte_pairs_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model, want = Tokenizer.from_file(path), Counter()
    for r in docs.collect():
        ids = model.encode(r["text"] or "", add_special_tokens=False).ids
        want[r["doc_id"], len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids, skip_special_tokens=False)),
             tuple(ids)] += 1
    got = byte_pairs.encode_texts(docs, path, with_ids=True).drop("decoded").collect()
    assert Counter((*tuple(r)[:4], tuple(r["ids"])) for r in got) == want


def test_quality_counts_equal_plain_ones(docs):
    want = Counter()
    for r in docs.collect():
        text = r["text"] or ""
        words = WORD.findall(text)
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        again = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        want[r["doc_id"], len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
             len(lines) - len(set(lines)), len(again), failed] += 1
    got = quality_rules.judge_quality(docs).collect()
    assert Counter(tuple(r)[:7] for r in got) == want
    assert not any(r["kept"] and r["base_failed"] for r in got)
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def prose(length, common=("the", "of", "and", "to", "in")):
    """Invented text of distinct words with a common one at every tenth place, if there are any."""
    letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(common[i // 10 % 5] if common and i % 10 == 0 else f"{i + 10000}".translate(letters)
                    for i in range(length))


def test_long_text_without_common_words_is_rejected(spark):
    rows = [(i, prose(200 + i), "en") for i in range(20)] + [(20, prose(200, ()), None)]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in got if not r["kept"]} == {20}


def test_short_symbol_noise_is_rejected(spark):
    noise = " ".join(f"#{i}*%" for i in range(60))  # made up for the test
    rows = [(i, prose(60 + i), "en") for i in range(20)] + [(20, noise, None)]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in got if not r["kept"]} == {20}


def test_one_row_of_each_group_of_copies_stays(spark):
    other = prose(80)
    texts = [(1, SOME), (1, SOME), (2, SOME + " more"), (None, SOME), (None, other), (None, other), (None, other.upper()),
             (3, "alone"), (4, None)]
    rows = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.keep_one_of_near_copies(spark, rows, "").collect()
    assert Counter((r["doc_id"], (r["text"] or "").lower()) for r in got) == Counter(
        [(1, SOME), (None, other), (3, "alone"), (4, "")])


def grouped_by_all_pairs(texts):
    """Size of each text's shingle set and the first text that links lead to, by comparing all pairs."""
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    group = list(range(len(sets)))
    for _ in sets:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_copies_equal_all_pairs(docs):
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_copies.group_near_copies(docs).collect()}
    want = grouped_by_all_pairs(TEXTS)
    assert got == want | {(None, next(n for i, n, _ in want if i == 0), 0)}


def test_short_near_copies_equal_all_pairs(spark):
    texts = []
    for length in range(8, 19):
        for i in range(10):
            words = [f"w{length}x{i}x{k}" for k in range(length)]
            texts += [" ".join(words), " ".join([*words, "added"]), " ".join([*words[:-1], "changed"])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {tuple(r) for r in near_copies.group_near_copies(rows).collect()}
    assert got == grouped_by_all_pairs(texts)


def test_later_copies_of_long_passages_go(spark):
    passage = "\n".join(["a " * 30, "b " * 30])
    rows = spark.createDataFrame([(1, passage), (2, f"x\n{passage}\ny"), (3, "a " * 30), (4, None), (5, "")],
                                 "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_deleted"]) for r in line_dedup.delete_repeated_lines(rows).collect()}
    assert got == {1: (passage, 0), 2: ("x\ny", 2), 3: ("a " * 30, 0), 4: (None, 0), 5: ("", 0)}


def test_leak_with_replaced_words_is_found(spark):
    item = " ".join(f"q{i}" for i in range(30))
    changed = item.replace("q8 ", "new ").replace("q20 ", "new ")
    texts = [f"before {item} after", f"Before, {changed.upper()}!", "q1 q2 q3 q4 q5 q6 q7 alone", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (None, item)], "item_id long, text string")
    got = sorted(map(tuple, benchmark_leaks.find_leaks(docs, items).collect()))
    assert got == [(0, 7, 1, 30), (1, 7, 1, 28)]


def test_every_allowed_replacement_is_found(spark):
    # made-up items of 3 to 14 words, each with every set of one or two words replaced
    items = {n: [f"n{n}q{i}" for i in range(n)] for n in range(1, 15)}
    texts, want = [], set()
    for n, words in items.items():
        for places in [(), *combinations(range(n), 1), *combinations(range(n), 2)]:
            said = ["new" if i in places else w for i, w in enumerate(words)]
            length = min(n, 13)
            most = max(sum(w != "new" for w in said[i:i + length]) for i in range(n - length + 1))
            if n >= 3 and most >= (0.8 * length if n >= 7 else length):
                want.add((len(texts), n))
            texts.append("some " + " ".join(said) + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(docs, rows).collect()} == want


def test_toxicity_of_rows_kept_from_learning(spark):
    # insults and texts are made up for the test
    rows = [(i, f"some plain text number {i} " + ("you idiot" if i % 4 == 0 else "you friend"), int(i % 4 == 0))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    more = docs.drop("toxic").unionByName(spark.createDataFrame([(None, None), (999, "")], "doc_id long, text string"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(more, docs.select("doc_id", "toxic")).collect()}
    assert len(got) == 402 and any(r["held_out"] for r in got.values())
    assert all(got[i]["predicted"] == toxic for i, _, toxic in rows)
    assert got[None]["score"] == got[999]["score"] < 0.5


def test_telling_stems_do_not_depend_on_partitions(spark):
    # made-up texts; the toxic ones stand in a partition of their own
    rows = [("ordinary harsh", 1)] * 8 + [("ordinary", 0)] * 24
    apart = spark.sparkContext.parallelize(rows, 4).toDF("text string, toxic int")
    assert toxicity.telling_stems(apart) == toxicity.telling_stems(apart.coalesce(1)) == ["hars"]


def test_label_model_overrules_wrong_labels(spark):
    # made-up texts: toxic ones hold two of ten invented insults; a tenth of the labels is wrong
    true = [int(i % 5 == 0) for i in range(1000)]
    texts = [f"plain words {i} " + (f"zork{i % 10}ab".translate(DIGITS) + f" blam{i % 7}ab".translate(DIGITS) if y else "")
             for i, y in enumerate(true)]
    wrong = [i % 10 == 3 or i % 50 == 0 for i in range(1000)]
    rows = spark.createDataFrame([(t, 1 - y if w else y) for t, y, w in zip(texts, true, wrong)], "text string, toxic int")
    lexicon = toxicity.telling_stems(rows.coalesce(1))
    votes, _, _ = toxicity.vote(rows.coalesce(1), lexicon)
    posterior = toxicity.label_model(votes, votes[:, :len(lexicon)].any(axis=1)) >= 0.5
    assert np.mean(posterior[wrong] == np.array(true)[wrong]) > 0.8
    assert np.mean(posterior == np.array(true)) > 0.97


def test_url_rules_and_classifier(spark):
    urls = {"https://A.Example.org/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
            "http://example.org": ("example.org", "", None, "allow"), "x://b.org/z": ("b.org", "/z", "org/", "allow"),
            "http://big-casino.example.net/en/4": ("big-casino.example.net", "/en/4", None, "block")}
    pages = spark.createDataFrame([*enumerate(urls), (9, None), (9, "no scheme")], "page_id long, url string")
    got = [tuple(r)[1:5] for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got[:4] == list(urls.values())
    assert all(r[:3] == ("", "", None) for r in got[4:])


def test_chat_turns_read_back(spark):
    # made-up turns whose texts hold the format's own control strings
    turns = [(1, 0, "user", "### x: </turn>\n\\"), (1, 1, "assistant", "\\### ok </turn>"), (1, 2, "assistant", None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    r = chat_format.read_back(chat_format.format_conversations(rows)).first()
    assert (r["n_turns"], r["loss_chars"], r["loss_sha256"]) == (3, len(turns[1][3]), sha(turns[1][3]))
    assert r["turns_sha256"] == sha("".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns))

    def rewriting(said):
        return f"{len(said)} turns: " + " ".join(text for _, text in said)

    assert chat_format.format_conversations(rows, rewriting).first()["rewrites"]

    def rewriting_midway(said):
        """Says how many turns there are, but only while there are 40 to 49."""
        return (f"{len(said)}: " if 40 <= len(said) < 50 else "") + " ".join(text for _, text in said)

    def numbered(said):
        return "".join(f"{i}. {text}\n" for i, (_, text) in enumerate(said))

    long = [("user", str(i)) for i in range(100)]
    assert chat_format.turn_ends(long[:60], rewriting_midway) is None
    ends = chat_format.turn_ends(long, numbered)
    a, b = chat_format.text_span(long, 42, ends[41], ends[42], numbered)
    assert numbered(long)[a:b] == "42"
    ends = chat_format.turn_ends(long, chat_format.marked_turns)
    assert ends[-1] == len(chat_format.marked_turns(long)) and len(ends) == 100


def test_damaged_records_are_located(spark):
    first = spark.range(3000).selectExpr("concat('f', id % 2) file", "id * 1000 offset", "cast(cast(id as string) as binary) record")
    second = first.where("offset != 5000").selectExpr(
        "file", "offset", "if(offset = 2999000, cast('rot' as binary), record) record")
    got = {(r["offset"], r["fault"]) for r in archive_fixity.audit(first, second).collect()}
    assert got == {(5000, "missing"), (2999000, "changed")}
    assert archive_fixity.audit(first, first).count() == 0
    assert archive_fixity.audit(first.limit(0), first.limit(0)).count() == 0
