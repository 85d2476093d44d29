"""Mixing sources to target sizes by weighted fair queueing.

Every source is a queue of its documents in a fixed random order, served in proportion to the source's target. A
document's virtual finish time is the number of words its source has sent when the document ends, divided by the
target. As the targets add up to the budget, the budget is used up exactly at virtual time 1, when every queue has sent
its target; a source whose target exceeds its size goes on with its first documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverwatch.llm.frames import keep


WEIGHTS = (5, 2, 1)
# Documents of one source that a task puts in order at a time.
SLICE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of words parted by white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words that each source may send, from one row (source, source_size) per source.

    Sources in code point order, null last, take the weights in turn and divide `share` of all words by weight. None
    gets more than `most` times its size; what it can't take goes to the others by weight. So every source gets
    either its limit or its weight times one common level. With the sources sorted by limit per weight, some number of
    the first ones get their limit and the rest share what is left; the level is highest for the right number.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    before = (Window.orderBy("full", F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    return (sources
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("full", F.col("limit") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share))
                        - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("shared", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
            .withColumn("level", F.max(F.col("left") / F.col("shared")).over(everything))
            .withColumn("target", F.when(F.col("limit") == 0, 0.0)
                        .otherwise(F.least("limit", F.col("level") * F.col("weight"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS,
                seed: int = 0, carried: list[str] | None = None) -> DataFrame:
    """Words that a mix of all sources takes from each document: (`doc_id`, size, source_size, target, taken, finish, row).

    `row` holds the columns `carried` of the document, all by default. Targets are those of `source_targets`. `finish`
    is the virtual time at which the document has first been sent, so it tells the order of the mix. The document in which a source reaches its target is taken
    up to that word, so every source sends its target to the word; documents behind it have `taken` 0. Documents
    without words, or with a null text, have size and `taken` 0. The order within a source depends only on the ids and
    `seed`, so reruns agree; rows that repeat an id are queued one after the other, in an order that their texts decide.

    A source is ordered in slices of a hash range, so one that holds most documents is spread over many tasks.
    """
    sizes = keep(docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size"),
                              F.xxhash64(F.lit(seed), F.col(doc_id)).alias("turn"), F.xxhash64(text).alias("mark"),
                              F.struct(*(F.col(f"`{c}`") for c in carried or docs.columns)).alias("row")))
    slices = max(1, sizes.count() // SLICE_ROWS)
    # The slice grows with the hash, so the order of documents doesn't depend on the number of slices.
    sizes = sizes.withColumn("slice", F.floor((F.col("turn") / F.lit(2.0**64) + 0.5) * slices))
    parts = sizes.groupBy("source", "slice").agg(F.sum("size").alias("part"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part").alias("source_size")), share, most, weights)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.withColumn("offset", F.coalesce(F.sum("part").over(earlier), F.lit(0)))
               .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
               .select(F.col("source").alias("of"), F.col("slice").alias("nr"), "offset", "source_size", "target"))
    queue = Window.partitionBy("source", "slice").orderBy("turn", "id", "size", "mark").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = F.round("target").cast("long")

    def sent(start: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("size"), whole - start))

    passes = [F.col("end") - F.col("size") + F.col("source_size") * k for k in range(int(-(-most // 1)))]
    return (sizes.withColumn("inside", F.sum("size").over(queue))
            .join(F.broadcast(offsets), F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("nr")))
            .withColumn("end", F.col("offset") + F.col("inside"))
            .withColumn("taken", sum((sent(start) for start in passes[1:]), sent(passes[0])).cast("long"))
            .withColumn("finish", F.when(F.col("target") > 0, F.col("end") / F.col("target")))
            .select(F.col("id").alias(doc_id), "size", "source_size", "target", "taken", "finish", "row"))
