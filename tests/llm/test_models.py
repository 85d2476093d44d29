"""Fitted corpus models: accuracy on held-out rows, and recall of the neighbour search."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riverwatch.llm.language import fit_languages, identify_language
from riverwatch.llm.neighbours import nearest_neighbours
from riverwatch.llm.quality import fit_quality, score_quality
from riverwatch.llm.toxicity import fit_toxicity, score_toxicity
from tests.conftest import data_dir

HELD_OUT = "pmod(xxhash64(doc_id), 4) = 0"
LEARNED = "pmod(xxhash64(doc_id), 4) != 0"


def tables(spark):
    return (spark.read.parquet(data_dir("sf0.1") + f"/{name}.parquet") for name in ("documents", "labels"))


def test_quality_and_toxicity_of_held_out_documents(spark):
    docs, labels = tables(spark)
    for fit, score, label, least in ((fit_quality, score_quality, "quality", 0.97), (fit_toxicity, score_toxicity, "toxic", 0.95)):
        scored = score(docs.where(HELD_OUT), fit(docs.where(LEARNED), labels)).select("row.doc_id", "score")
        right = ((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int")
        assert scored.join(labels, "doc_id").agg(F.avg(right)).first()[0] > least


def test_repeats_of_a_toxic_phrase_weigh_no_more_than_one(spark):
    """Made-up texts: two words follow a thousand others each, one of them in twenty copies of every toxic text."""
    texts = [(f"w{k} vile", 1) for k in range(1000)] + [(f"w{k} foul", 1) for k in range(1000)] * 20
    texts += [(f"w{k} {word}", 0) for k in range(500) for word in ("vile", "foul")]
    rows = spark.createDataFrame([(k, *r) for k, r in enumerate(texts)], "doc_id long, text string, toxic int")
    model = fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    once, often = model.raw(pa.array(["vile", "foul"]))
    assert abs(once - often) < 0.5


def test_language_of_held_out_documents(spark):
    docs, _ = tables(spark)
    model = fit_languages(docs.where(LEARNED))
    out = identify_language(docs.where(HELD_OUT), model).select("row.lang", "lang_pred", "score")
    assert out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = identify_language(spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string"), model)
    assert {(r["lang_pred"], r["score"]) for r in odd.collect()} == {("und", 0.0)}


def test_rare_characters_tell_the_language(spark):
    """Made-up languages that differ only in two characters each, among more than a million others."""
    rows = [("ab" * 1_000_000, "x"), ("ab" * 1_000_000, "y"), ("龍鳳", "x"), ("河江", "y")]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    out = identify_language(spark.createDataFrame([("龍鳳",), ("河江",)], "text string"), model)
    assert {r["text"]: r["lang_pred"] for r in out.select("row.text", "lang_pred").collect()} == {"龍鳳": "x", "河江": "y"}


def test_models_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([(9, None, None)], "doc_id long, quality int, toxic int")
    assert [r["score"] for r in score_quality(docs, fit_quality(docs, labels)).collect()] == [0.5] * 3
    assert [r["score"] for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()] == [0.5] * 3
    assert fit_languages(docs.withColumn("lang", F.lit(None).cast("string"))) is None


def test_neighbours_found(spark):
    """Made-up vectors: clusters, many equal vectors, and rows that take no part."""
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    x[:900] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0]), (None, x[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, leaf_rows=200).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 20)) and {len(v) for v in found.values()} == {20}
    x, hits = x.astype(float), 0
    for q, got in found.items():
        score = x @ x[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -score.round(9)))[:20]
        hits += len(set(best.tolist()) & {v for v, _ in got})
        assert all(abs(s - score[v]) < 1e-9 for v, s in got)
    assert hits / 20 / len(found) > 0.95
    assert nearest_neighbours(table.where("false"), F.lit(True)).count() == 0
