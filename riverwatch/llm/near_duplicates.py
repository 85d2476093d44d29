"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

One hash function orders all shingles, and a document's sketch is the lowest part of its set in that order. Unrelated
documents often share one shingle, but hardly two that follow each other in both sketches. So documents meet through
inverted lists of neighbouring sketch values, and pairs whose set sizes allow the similarity are compared in full.

Of a large group of near copies, some have changed so much that they are similar to no other, yet share lists with all.
Such pairs are told by parities: of every set, 1024 bits say whether an odd number of its shingles hash to each place.
Two sets differ in at least as many shingles as in bits, so no similar pair is lost.

Frequent shingles, counted over all documents, come last in the order, so inverted lists stay short. A sketch is so long that
two similar documents miss each other with a probability below 1e-12 (see `_sketch_lengths`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverwatch.llm.components import components
from riverwatch.llm.frames import compute, keep, pack, values
from riverwatch.llm.text_arrays import (LOWER, NOT_SPACE, SubstringHash, mix, owners, sequence_hash, text_blocks,
                                        word_bounds)

# A frequent shingle is found in this many documents at least, and in one of so many.
FREQUENT_ROWS = 10
FREQUENT_SHARE = 2000
# Rounds in which documents are compared with one central document each, before all pairs left are.
ROUNDS = 1
# Documents of one inverted list that a task compares with each other at a time.
CELL_ROWS = 1000
# 64-bit words that hold the parities of a set.
PARITY_WORDS = 16
_GRADE_BITS = np.uint64(61)
# Natural logarithm of the accepted probability that two similar documents share no neighbouring sketch values.
_MISS = np.log(1e-12)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int,
                 frequent: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text in sketch order, and per text the first one's index.

    A shingle is a run of `size` lower-cased words parted by white space; a text with fewer words has all of them as
    its only shingle. Values hold how frequent the shingle is in the top three bits, and its hash.
    """
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
    words, counts = SubstringHash(data).of(starts, ends), np.diff(first)
    owner = owners(first)
    at = np.arange(len(words))
    whole = at + size <= first[owner + 1]
    hashes = np.zeros(len(words), np.uint64)
    hashes[:max(0, len(words) - size + 1)] = sequence_hash(words, size)
    valid = whole.copy()
    for length in range(1, size):
        short = first[:-1][counts == length]
        hashes[short] = sequence_hash(words, length, short) ^ np.uint64(length)
        valid[short] = True
    owner, found = owner[valid], hashes[valid] >> np.uint64(3)
    if frequent is not None and len(frequent[0]):
        slot = np.minimum(np.searchsorted(frequent[0], found), len(frequent[0]) - 1)
        found |= np.where(frequent[0][slot] == found, frequent[1][slot], np.uint64(0)) << _GRADE_BITS
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def _found(batch: pa.RecordBatch, text: str, size: int) -> list[pa.Array]:
    sets = [np.split(*_cut(shingle_sets(data, offsets, size)))
            for _, _, data, offsets in text_blocks(values(batch, text))]
    return [pa.array([x.view(np.int64) for part in sets for x in part], pa.list_(pa.int64()))]


def _cut(sets: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return sets[0], sets[1][1:-1]


def _frequent(docs: DataFrame, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles found in many documents, sorted, with a class from 1 to 7 that grows with their number.

    At most FREQUENT_SHARE times a document's shingles can be among them.
    """
    least = max(FREQUENT_ROWS, docs.count() / FREQUENT_SHARE)
    counts = (compute(pack(docs.select(text)), lambda batch: _found(batch, text, size), "found array<long>")
              .select(F.explode("found").alias("found")).groupBy("found").count().where(F.col("count") >= least).toArrow())
    found = counts["found"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    grade = np.clip(np.log2(counts["count"].to_numpy() / least) + 1, 1, 7).astype(np.uint64)
    return found[order], grade[order]


def _sketch_lengths(n: np.ndarray, rare: np.ndarray, percent: int) -> np.ndarray:
    """Sketch length for sets of `n` shingles, `rare` of which are not frequent.

    The union with a partner at similarity t has at most (1 - t) / t * n shingles that the two don't share. In hash
    order, two shared ones must follow each other within twice as many places and two more. Mostly they do much sooner:
    were all foreign shingles rare, each place would hold one with a probability of q = (1 - t) / t * n / rare at most,
    and the probability that no two shared ones follow each other in k places falls with the k-th power of the root of
    x * x = q * x + q * (1 - q).
    """
    certain = np.minimum(n, np.ceil(2 * (100 - percent) / percent * n).astype(np.int64) + 2)
    q = np.clip((100 - percent) / percent * n / np.maximum(rare, 1), 1e-9, 1 - 1e-6)
    root = (q + np.sqrt(q * q + 4 * q * (1 - q))) / 2
    enough = np.ceil(np.minimum(_MISS / np.log(root), n)).astype(np.int64) + 1
    return np.where(enough < rare, np.minimum(certain, enough), certain)


def _parities(found: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """PARITY_WORDS words for each of `sets` sets, one after the other."""
    place = mix(found + np.uint64(3)) % np.uint64(64 * PARITY_WORDS)
    words = np.zeros(sets * PARITY_WORDS, np.uint64)
    np.bitwise_xor.at(words, owner * PARITY_WORDS + (place >> np.uint64(6)).astype(np.int64),
                      np.uint64(1) << (place & np.uint64(63)))
    return words


def _can_be_similar(percent: int) -> Column:
    """Whether the sets of sides a and b differ in few enough bits to reach the similarity; true without parities."""
    bits = sum((F.bit_count(F.col(f"parity_a{k}").bitwiseXOR(F.col(f"parity_b{k}"))) for k in range(PARITY_WORDS)), F.lit(0))
    return F.coalesce(bits * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent), F.lit(True))


def _sketches(batch: pa.RecordBatch, text: str, size: int, percent: int, frequent) -> list[pa.Array]:
    """Number of shingles, two hashes that tell the set, its parities, and the neighbouring values of the sketch."""
    sizes, left, right, parities, sketches, offsets = [], [], [], [], [], [np.zeros(1, np.int64)]
    for _, _, data, bounds in text_blocks(values(batch, text)):
        found, first = shingle_sets(data, bounds, size, frequent.value)
        n, owner = np.diff(first), owners(first)
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found + np.uint64(salt)))]) for salt in (1, 2)]
        sizes.append(n)
        left.append(sums[0][first[1:]] - sums[0][first[:-1]])
        right.append(sums[1][first[1:]] - sums[1][first[:-1]])
        parities.append(_parities(found, owner, len(n)))
        rare = np.bincount(owner[found >> _GRADE_BITS == 0], minlength=len(n))
        length = _sketch_lengths(n, rare, percent)
        length = np.maximum(length - 1, 0)
        sketches.append(sequence_hash(found, 2, np.flatnonzero(np.arange(len(found)) - first[owner] < length[owner])))
        offsets.append(offsets[-1][-1] + np.cumsum(length))
    if not sizes:
        return [pa.array([], t) for t in (*[pa.int64()] * 3, *[pa.list_(pa.int64())] * 2)]
    return [pa.array(np.concatenate(sizes).astype(np.int64)), pa.array(np.concatenate(left).view(np.int64)),
            pa.array(np.concatenate(right).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * PARITY_WORDS),
                                     pa.array(np.concatenate(parities).view(np.int64))),
            pa.ListArray.from_arrays(pa.array(np.concatenate(offsets).astype(np.int32)),
                                     pa.array(np.concatenate(sketches).view(np.int64)))]


def _similar(texts: pa.Table, pairs: pa.Table, size: int, percent: int) -> pa.Table:
    """Pairs of a cell that reach the similarity, from the full sets of its texts; any text of an id may reach it."""
    found, n = [], []
    for _, _, data, offsets in text_blocks(texts["text"]):
        values_, first = shingle_sets(data, offsets, size)
        found.append(values_)
        n.append(np.diff(first))
    n = np.concatenate(n)
    starts = np.cumsum(n) - n
    distinct, found = np.unique(np.concatenate(found), return_inverse=True)
    # Every text of one id with every text of the other.
    ids = texts["id"].combine_chunks().dictionary_encode()
    owner, rows = ids.indices.to_numpy(), np.flatnonzero(n)
    rows = rows[np.argsort(owner[rows], kind="stable")]
    own_texts = np.bincount(owner[rows], minlength=len(ids.dictionary))
    begins = np.cumsum(own_texts) - own_texts
    a, b = (pc.index_in(pairs[side], ids.dictionary).to_numpy() for side in "ab")
    combined = own_texts[a] * own_texts[b]
    pair = np.repeat(np.arange(len(a)), combined)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(combined) - combined, combined)
    a, b = rows[begins[a[pair]] + turn // own_texts[b[pair]]], rows[begins[b[pair]] + turn % own_texts[b[pair]]]
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    similar, own = np.zeros(len(a), bool), np.zeros(len(distinct), bool)
    turns = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
    for begin, end in zip(turns.tolist(), [*turns[1:].tolist(), len(a)], strict=True):
        one, others = a[begin], b[begin:end]
        own[found[starts[one]:starts[one] + n[one]]] = True
        lengths = n[others]
        at = np.arange(lengths.sum()) + np.repeat(starts[others] - np.cumsum(lengths) + lengths, lengths)
        shared = np.add.reduceat(own[found[at]], np.cumsum(lengths) - lengths, dtype=np.int64)
        similar[begin:end] = 100 * shared >= percent * (n[one] + lengths - shared)
        own[found[starts[one]:starts[one] + n[one]]] = False
    return pairs.select(["a", "b"]).take(pa.array(np.unique(pair[order[similar]])))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets: (`doc_id`, n_shingles, component_id).

    Two documents are linked if the Jaccard similarity of their sets of `size`-word shingles is at least `percent` %;
    `component_id` is the smallest id that a document reaches through links. A document without words, or with a null
    text, has no shingles and no links. Rows without an id are left out of all groups; their component is null. Rows
    that repeat an id are one document with several texts.

    Documents with equal sets are linked first, and only one of each such class goes on. In each inverted list, the
    document that shares lists with most others stands in the centre, and every document is compared with the centre it
    shares most lists with. What the lists hold beyond that are pairs of documents from different components, so a
    large group of near copies is never expanded into all its pairs, and no link between components is lost. Of these
    pairs, only those whose parities allow the similarity are compared in full.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    frequent = spark.sparkContext.broadcast(_frequent(docs, "text", size))
    sketches = keep(compute(pack(docs), lambda batch: _sketches(batch, "text", size, percent, frequent),
                            "n long, set_a long, set_b long, parity array<long>, sketch array<long>")
                    .select("row.id", "n", "set_a", "set_b", "parity", "sketch"))
    full = sketches.where("n > 0 and id is not null")
    classes = full.groupBy("set_a", "set_b").agg(F.min("id").alias("head"))
    chosen = full.join(classes, ["set_a", "set_b"]).where("id = head")
    lists = chosen.select("id", "n", F.explode("sketch").alias("value"))
    sizes = lists.groupBy("value").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
    lists = keep(lists.join(sizes, "value"))
    central = lists.groupBy("id").agg(F.sum("others").alias("degree"))
    lists = lists.join(central, "id").select("value", "id", "n", "degree", F.col("id").alias("group"))
    alike = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")

    def linked(pairs: DataFrame) -> DataFrame:
        """Similar pairs (a, b); pairs of one `cell` are compared together, so its texts are sent once."""
        pairs = keep(pairs.select("cell", "a", "b"))
        members = pairs.select(F.col("cell").alias("place"), F.explode(F.array("a", "b")).alias("id")).distinct()
        texts = (docs.join(members, "id").withColumn("mark", F.xxhash64("text")).dropDuplicates(["place", "id", "mark"])
                 .drop("mark"))
        return keep(texts.groupBy("place").cogroup(pairs.groupBy("cell")).applyInArrow(
            lambda left, right: _similar(left, right, size, percent), pairs.select("a", "b").schema))

    def block(side: str, members: Column) -> Column:
        return F.pmod(F.xxhash64(side), F.ceil(members / CELL_ROWS))

    links = None
    for _ in range(ROUNDS):
        lists, head = keep(lists), Window.partitionBy("value").orderBy(F.desc("degree"), "id")
        shared = (lists.withColumn("first", F.first(F.struct("id", "n", "group")).over(head))
                  .where(F.col("group") != F.col("first.group"))
                  .select(F.col("first.id").alias("a"), F.col("first.n").alias("n_a"), F.col("id").alias("b"),
                          F.col("n").alias("n_b")).where(alike).groupBy("b", "a").count())
        nearest = shared.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a"))
        around = F.count(F.lit(1)).over(Window.partitionBy("a"))
        found = linked(nearest.withColumn("cell", F.xxhash64("a", block("b", around))))
        links = found if links is None else links.union(found)
        lists = lists.join(components(links).withColumnRenamed("vertex", "id"), "id", "left").withColumn(
            "group", F.coalesce("component", "id")).drop("component")
        mixed = lists.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        lists = lists.join(mixed.select("value"), "value")
    # An id with several texts has no parities of its own.
    parities = chosen.groupBy("id").agg(F.when(F.count(F.lit(1)) == 1, F.first("parity")).alias("parity"))
    known = keep(lists.join(parities, "id"))
    a, b = (known.select("value", *(F.col(x).alias(f"{y}{side}") for x, y in (("id", ""), ("n", "n_"), ("group", "group_"))),
                         *(F.col("parity")[k].alias(f"parity_{side}{k}") for k in range(PARITY_WORDS))) for side in "ab")
    members = known.groupBy("value").agg(F.count(F.lit(1)).alias("members"))
    rest = (a.join(b, "value").where("a < b and group_a != group_b").where(alike).where(_can_be_similar(percent))
            .groupBy("a", "b").agg(F.min("value").alias("value")).join(members, "value"))
    more = linked(rest.withColumn("cell", F.xxhash64("value", block("a", F.col("members")), block("b", F.col("members")))))
    # An id with several texts links the classes that they are in.
    heads = (full.join(classes, ["set_a", "set_b"]).groupBy("id").agg(F.collect_set("head").alias("heads"))
             .where("size(heads) > 1").select(F.array_min("heads").alias("a"), F.explode("heads").alias("b")).where("a < b"))
    groups = components(links.union(more).union(heads)).withColumnRenamed("vertex", "head")
    return (sketches.join(classes, ["set_a", "set_b"], "left").join(groups, "head", "left")
            .select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNull() | (F.col("n") == 0), F.col("id"))
                    .otherwise(F.coalesce("component", "head")).alias("component_id")))
