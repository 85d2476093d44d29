"""From raw documents to a training mix: good, distinct, free of benchmark texts, and weighted by source.

`run(spark, folder)` applies STAGES in turn to the table `documents`. Each stage gets what the one before it kept, read
from Parquet, and all but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverwatch.llm.decontamination import benchmark_hits
from riverwatch.llm.frames import keep
from riverwatch.llm.mixing import mix_sources
from riverwatch.llm.near_duplicates import near_duplicates
from riverwatch.llm.quality import fit_quality, score_quality
from riverwatch.llm.repeated_passages import remove_repeated

GOOD = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the table `labels`."""
    fitted = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, fitted).where(F.col("score") >= GOOD).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents without an id belong to no group. Of rows that repeat both id and text, one stays.
    """
    groups = near_duplicates(docs).select(F.col("doc_id").alias("id"), "component_id").where("id is not null").distinct()
    own = groups["id"].isNull() | (groups["id"] == groups["component_id"])
    return (docs.join(groups, docs["doc_id"] == groups["id"], "left").where(own)
            .select(*(docs[c] for c in docs.columns)).dropDuplicates(["doc_id", "text"]))


def unrepeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; documents of which nothing is left go."""
    rest = remove_repeated(docs, as_text=True).where("n_removed = 0 or trim(kept) != ''")
    changed = F.col("n_removed") > 0
    return rest.select(*(
        F.when(changed, F.col("kept")).otherwise(F.col("row.text")).alias(c) if c == "text"
        else F.when(changed, F.char_length("kept")).otherwise(F.col("row.n_chars")).cast(docs.schema[c].dataType).alias(c)
        if c == "n_chars" else F.col(f"row.`{c}`") for c in docs.columns))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the table `benchmark`."""
    found = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where("n_hit = 0").select("row.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix takes, with `mix_words`, the words to take from each (more than its size: repeat it), and
    `mix_order`, its place in the mix. Columns of an earlier mix are replaced."""
    return mix_sources(docs).where("taken > 0").select(
        *(F.col(f"row.`{c}`") for c in docs.columns if c not in ("mix_words", "mix_order")), F.col("taken").alias("mix_words"), F.col("finish").alias("mix_order"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", unrepeated_text),
    ("benchmark decontamination", uncontaminated_documents),
    ("source mix", mixed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents in `folder`."""
    folder = folder.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, folder))
    return docs
