"""Ranked search for documents by the terms they share with given texts.

Long documents repeat terms, so a term counts less the longer its document is; the normaliser m tells how long. The index
keeps documents of equal m together as a stratum. Its postings are sorted by term and term frequency (tf), so what a
frequency is worth is computed once for all documents that have it, and the highest frequency of each term gives a bound
on the scores in the stratum. A search visits the strata with the highest bounds first and skips those that can't change
the best results any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riverwatch.llm.frames import keep
from riverwatch.llm.text_arrays import ALPHANUMERIC, LOWER, SubstringHash, owners, text_blocks, word_bounds

# Documents in one row of the index; a stratum with more has several rows.
STRATUM_ROWS = 1024
# Texts searched for at once, and bytes of them.
PASS_ITEMS, PASS_BYTES = 256, 256 << 10

# Stands for a missing document id.
_NO_ID = np.iinfo(np.int64).min
_TERMS = "id long, n long, terms array<long>, tfs array<int>"
_STRATA = "m long, ids array<long>, terms array<long>, ends array<int>, tfs array<int>, docs array<int>"


class LexicalIndex(NamedTuple):
    strata: DataFrame
    documents: int


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch have how many terms."""
    for batch in batches:
        counts = [np.diff(word_bounds(data, offsets, ALPHANUMERIC)[2])
                  for _, _, data, offsets in text_blocks(batch.column("text"))]
        n, docs = np.unique(np.concatenate([np.empty(0, np.int64), *counts]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(n.astype(np.int64)), pa.array(docs.astype(np.int64))], names=["n", "docs"])


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, repeats counted, and the different ones: number of terms, ends, hashes, frequencies."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, ALPHANUMERIC)
    hashes, owner = SubstringHash(data).of(starts, ends).view(np.int64), owners(first)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(len(hashes), 1), bool),
                                         (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]))
    return np.diff(first), np.searchsorted(new, first), hashes[new], np.diff(np.append(new, len(hashes)))


def _lists(ends: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An array of lists from all values and the n + 1 places that part them."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_blocks(batch.column("text")):
            n, parts, hashes, tfs = _terms(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(start, end - start), pa.array(n), _lists(parts, hashes, pa.int64()),
                 _lists(parts, tfs, pa.int32())], names=["id", "n", "terms", "tfs"])


def _strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of documents with the same m and piece; rows come sorted by both and by id."""
    for batch in batches:
        m, piece = batch.column("m").to_numpy(), batch.column("piece").to_numpy()
        turns = np.flatnonzero(np.concatenate([[True], (m[1:] != m[:-1]) | (piece[1:] != piece[:-1])])) if len(m) else m
        for a, b in zip(turns.tolist(), [*turns[1:].tolist(), len(m)], strict=False):
            part = batch.slice(a, b - a)
            terms, tfs = (part.column(c).flatten().to_numpy() for c in ("terms", "tfs"))
            docs = np.repeat(np.arange(b - a), part.column("terms").value_lengths().to_numpy())
            order = np.lexsort((tfs, terms))
            terms, tfs, docs = terms[order], tfs[order], docs[order]
            last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True))
            whole = lambda values, kind: _lists(np.array([0, len(values)]), values, kind)
            ids = part.column("id").fill_null(_NO_ID).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(m[a:a + 1]), whole(ids, pa.int64()), whole(terms[last], pa.int64()), whole(last + 1, pa.int32()),
                 whole(tfs, pa.int32()), whole(docs, pa.int32())], names=["m", "ids", "terms", "ends", "tfs", "docs"])


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum_rows: int = STRATUM_ROWS) -> LexicalIndex:
    """The index of all documents with a term.

    Terms are the longest runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case, in the whole
    text. Documents without an id count in all statistics but are never found. Terms are told apart by 64-bit hashes.
    A length that many documents share is dealt over many tasks.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    lengths = keep(rows.select("text").mapInArrow(_lengths, "n long, docs long").where("n > 0").groupBy("n").agg(
        F.sum("docs").alias("docs")))
    total = lengths.agg(F.sum("docs"), F.sum(F.col("n") * F.col("docs"))).first()
    count, words = total[0] or 0, total[1] or 1
    m = F.expr(f"10 + (90 * n * {count}L) div {words}L")
    pieces = keep(lengths.groupBy(m.alias("m")).agg(F.ceil(F.sum("docs") / stratum_rows).alias("pieces")))
    placed = rows.mapInArrow(_postings, _TERMS).where("n > 0").withColumn("m", m).join(pieces, "m").withColumn(
        "piece", F.pmod(F.xxhash64("id", "terms"), F.col("pieces")))
    placed = placed.repartition("m", "piece").sortWithinPartitions("m", "piece", "id").select("m", "piece", "id", "terms", "tfs")
    return LexicalIndex(keep(placed.mapInArrow(_strata, _STRATA)), count)


def _shared(known: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the terms that both sorted arrays have, in each."""
    slot = np.searchsorted(known, terms)
    there = np.flatnonzero(known[np.minimum(slot, len(known) - 1)] == terms) if len(known) else np.empty(0, np.int64)
    return slot[there], there


def _frequencies(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents of each stratum that hold the known terms."""
    for batch in batches:
        total = np.zeros(len(known), np.int64)
        for terms, ends in zip(batch.column("terms"), batch.column("ends"), strict=True):
            mine, there = _shared(known, terms.values.to_numpy())
            total[mine] += np.diff(ends.values.to_numpy(), prepend=0)[there]
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(total)], names=["term", "df"])


def _worth(tf: np.ndarray, m: int) -> np.ndarray:
    """What a term frequency adds to the score of a document with normaliser m, for a term of weight 1."""
    tf = tf.astype(np.int64)
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class _Search:
    """The best documents for a block of texts, from the strata that one task reads."""

    def __init__(self, known: np.ndarray, weights: np.ndarray, k: int):
        self.known, self.k = known, k
        # Sums below 2^53 are exact in doubles, whose matrix product is faster. No frequency is worth more than 10^6.
        self.kind = np.float64 if weights.sum(axis=1).max(initial=0) < 2**53 // 10**6 else np.int64
        self.weights = weights.astype(self.kind)
        self.scores = np.zeros((len(weights), k), np.int64)
        self.ids = np.full((len(weights), k), np.iinfo(np.int64).max)

    def visit(self, batch: pa.RecordBatch) -> None:
        strata, bounds = [], []
        for k in range(len(batch)):
            ids, terms, ends, tfs, docs = (batch.column(c)[k].values.to_numpy() for c in ("ids", "terms", "ends", "tfs", "docs"))
            m = batch.column("m")[k].as_py()
            mine, there = _shared(self.known, terms)
            strata.append((m, ids, mine, there, ends, tfs, docs))
            bounds.append(self.weights[:, mine] @ _worth(tfs[ends[there] - 1], m).astype(self.kind))
        for k in np.argsort([-bound.max(initial=0) for bound in bounds], kind="stable"):
            live = np.flatnonzero((bounds[k] > 0) & (bounds[k] >= self.scores[:, -1]))
            if len(live):
                self._score(live, *strata[k])

    def _score(self, live: np.ndarray, m: int, ids: np.ndarray, mine: np.ndarray, there: np.ndarray, ends: np.ndarray,
               tfs: np.ndarray, docs: np.ndarray) -> None:
        starts = np.concatenate([[0], ends[:-1]])[there]
        sizes = ends[there] - starts
        row = np.repeat(np.arange(len(there)), sizes)
        at = np.arange(len(row)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        values, which = np.unique(tfs[at], return_inverse=True)
        worth = np.zeros((len(there), len(ids)), self.kind)
        worth[row, docs[at]] = _worth(values, m)[which]
        worth[:, ids == _NO_ID] = 0
        found = (self.weights[np.ix_(live, mine)] @ worth).astype(np.int64)
        # Documents ascend by id, and the sort keeps the order of equal scores.
        best = np.argsort(-found, axis=1, kind="stable")[:, :self.k]
        scores = np.concatenate([self.scores[live], np.take_along_axis(found, best, axis=1)], axis=1)
        names = np.concatenate([self.ids[live], ids[best]], axis=1)
        order = np.lexsort((names, -scores), axis=1)[:, :self.k]
        self.scores[live] = np.take_along_axis(scores, order, axis=1)
        self.ids[live] = np.take_along_axis(names, order, axis=1)


def _ranked(batches: Iterator[pa.RecordBatch], block, k: int) -> Iterator[pa.RecordBatch]:
    items, known, weights = block.value
    search = _Search(known, weights, k)
    for batch in batches:
        search.visit(batch)
    item, place = np.nonzero(search.scores > 0)
    yield pa.RecordBatch.from_arrays([items.take(pa.array(item)), pa.array(search.ids[item, place]),
                                      pa.array(search.scores[item, place])], names=["item_id", "doc_id", "score"])


def search(index: LexicalIndex, items: DataFrame, k: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The `k` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    A document scores the sum, over the item's different terms, of the term's weight (the rarer the term, the higher) times
    what its frequency is worth in a document of that length. Equal scores ascend by doc_id. Texts that share an item_id,
    null included, are one item. Items without a term, or without one that a document has, have no rows.

    Items are searched for in blocks of bounded size; each block reads the index once, and every task returns its best `k`.
    """
    spark = items.sparkSession
    named = items.select(F.col(item_id).alias("item_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = named.schema["item_id"].dataType
    schema = StructType([StructField("item_id", kind), StructField("doc_id", LongType()), StructField("score", LongType())])
    size = named.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes, found = max(1, -(-size[0] // PASS_ITEMS), -(-size[1] // PASS_BYTES)), spark.createDataFrame([], schema)
    for number in range(passes):
        part = named.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow().combine_chunks()
        names = part["item_id"].combine_chunks().dictionary_encode("encode")
        owner, terms = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start, end, data, offsets in text_blocks(part["text"].combine_chunks()):
            _, parts, hashes, _ = _terms(data, offsets)
            owner.append(names.indices.to_numpy()[start:end].repeat(np.diff(parts)))
            terms.append(hashes)
        known, slot = np.unique(np.concatenate(terms), return_inverse=True)
        counted = index.strata.select("terms", "ends").mapInArrow(
            lambda batches, known=known: _frequencies(batches, known), "term long, df long").groupBy("term").agg(F.sum("df"))
        df = dict(map(tuple, counted.collect()))
        rare = np.array([df.get(term, 0) for term in known.tolist()], np.float64)
        weights = np.zeros((len(names.dictionary), len(known)), np.int64)
        weights[np.concatenate(owner), slot] = np.floor(
            1000 * np.log((2 * index.documents + 2) / (2 * rare + 1))).astype(np.int64)[slot]
        block = spark.sparkContext.broadcast((names.dictionary, known, weights))
        found = found.union(index.strata.mapInArrow(lambda batches, block=block: _ranked(batches, block, k), schema))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
