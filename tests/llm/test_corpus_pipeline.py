"""The pipeline's decisions take effect on documents with missing and shared ids, and all stages run in a row."""

import os

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"


def test_benchmark_text_goes_also_without_an_id(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    item = next(r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if len(r["text"].split()) > 20)
    # invented surroundings of a benchmark item
    leak = f"some words before it {item} and some words after it"
    rows = [(None, leak), (None, "nothing here"), (7, leak), (7, "same id, other text"), (8, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", 1, 1) for i, t in rows], SCHEMA)
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert left.columns == corpus_pipeline.COLUMNS
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(i, t) for i, t in rows if t != leak}


def test_all_stages_run_over_odd_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    encoded = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert 0 < len(encoded) < len(ids) and {r["doc_id"] for r in encoded} <= ids
    assert all(len(r["ids"]) == r["n_tokens"] > 0 for r in encoded)
