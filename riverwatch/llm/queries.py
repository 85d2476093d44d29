"""Corpus jobs over the tables `documents`, `embeddings`, `pages`, `benchmark` and `labels` of one folder.

Every job takes (spark, folder) and applies one operator to its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverwatch.llm.decontamination import benchmark_hits
from riverwatch.llm.language import fit_languages, identify_language
from riverwatch.llm.lexical_search import build_index, search
from riverwatch.llm.manifest import build_manifest, prove, row_digest
from riverwatch.llm.mixing import mix_sources
from riverwatch.llm.near_duplicates import near_duplicates
from riverwatch.llm.neighbours import nearest_neighbours
from riverwatch.llm.page_text import main_text
from riverwatch.llm.quality import fit_quality, score_quality
from riverwatch.llm.quality_rules import apply_rules
from riverwatch.llm.repeated_passages import remove_repeated
from riverwatch.llm.token_counts import counter_from_file, token_counts
from riverwatch.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """Number of the fold that a document is in, for holding some out."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of `embeddings`, by inner product, of every twentieth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(_table(spark, folder, "pages")).select(
        "row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Tokens of every document under the vocabulary of a SentencePiece model file.

    `model` defaults to piece_bpe_32k.model in the folder that the environment variable TOKENIZER_DIR names.
    """
    counter = counter_from_file(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(_table(spark, folder, "documents"), counter).select("row.doc_id", "n_tokens")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labels; the others are held out."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs.where(_fold("doc_id", 3) != 1), _table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "row.doc_id", (_fold("row.doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, learned from four fifths of the labels; the others are held out."""
    docs = _table(spark, folder, "documents")
    fitted = fit_quality(docs.where(_fold("doc_id", 5) != 0), _table(spark, folder, "labels"))
    return score_quality(docs, fitted).select(
        "row.doc_id", (_fold("row.doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known language."""
    docs = _table(spark, folder, "documents")
    model = fit_languages(docs.where(_fold("doc_id", 4) != 2))
    return identify_language(docs, model).select(
        "row.doc_id", (_fold("row.doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 over the sources takes from every document, in the order of the mix."""
    mix = mix_sources(_table(spark, folder, "documents"), carried=["doc_id"]).drop("row")
    return mix.orderBy(F.col("finish").asc_nulls_last(), "doc_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark texts, and which ones."""
    found = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once in the corpus."""
    return remove_repeated(_table(spark, folder, "documents")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles, and which document stands for each."""
    return near_duplicates(_table(spark, folder, "documents"), size=2).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    short_or_repetitive = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
    ruled = apply_rules(_table(spark, folder, "documents"), unless=short_or_repetitive)
    return ruled.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        F.expr(short_or_repetitive).alias("base_failed"), "kept")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark text."""
    return search(build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A proof that each document belongs to the dataset, checked against a copy in which some lengths were changed.

    The copy adds 1 to n_chars of the documents whose id has a checksum divisible by 7, so just these must fail.
    """
    docs = _table(spark, folder, "documents")
    digest = lambda n_chars: row_digest(*map(F.col, ("doc_id", "source", "lang")), n_chars, F.col("text"))
    changed = (_fold("doc_id", 7) == 0) & F.col("n_chars").isNotNull()
    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"),
                       F.when(changed, digest(F.col("n_chars") + 1)).alias("changed"))
    manifest = build_manifest(rows, "leaf", "lang", ["doc_id"])
    claims = manifest.leaves.withColumn("claimed", F.coalesce("row.changed", "digest"))
    return prove(manifest, claims, "claimed").select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root", "verified")
