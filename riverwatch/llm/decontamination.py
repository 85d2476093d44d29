"""Finding benchmark passages in documents by a multi-pattern search over words.

The search follows Wu and Manber. Every run of ten benchmark words is a pattern. A document is probed only at every
ninth word: a pattern that occurs anywhere must cover one probed pair of neighbouring words, so a probe whose pair is
in no pattern rules out all positions around it. Where a pair is known, the hash of the whole run selects the patterns
to test, and comparing the words themselves confirms the occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverwatch.llm.frames import compute, keep, pack, values
from riverwatch.llm.text_arrays import (ALPHANUMERIC, LOWER, SubstringHash, owners, sequence_hash, text_blocks, utf8,
                                        word_bounds)

WINDOW = 10
# Benchmark text held in memory at once; a larger benchmark is searched in several passes.
PASS_BYTES = 32 << 20


def _words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


class _Patterns:
    """All patterns with the same number of words."""

    def __init__(self, length: int, hashes: np.ndarray, at: np.ndarray, items: np.ndarray, pairs: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.length = length
        self.hashes, self.first = np.unique(hashes[order], return_index=True)
        self.first = np.append(self.first, len(order))
        self.at, self.items = at[order], items[order]
        self.bits = max(16, int(len(pairs) * 16).bit_length())
        self.known = np.zeros(1 << self.bits, bool)
        self.known[pairs >> np.uint64(64 - self.bits)] = True


class BenchmarkIndex:
    """Patterns of a bounded set of benchmark texts."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int = WINDOW):
        data, offsets = utf8(texts)
        self.ids, self.data = ids, LOWER[data]
        self.starts, self.ends, first = word_bounds(self.data, offsets, ALPHANUMERIC)
        hashes = SubstringHash(self.data).of(self.starts, self.ends)
        counts = np.diff(first)
        owner = owners(first)
        self.groups = []
        for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
            at = np.arange(max(0, len(hashes) - length + 1))
            whole = counts[owner[at]] >= window if length == window else counts[owner[at]] == length
            at = at[whole & (at + length <= first[owner[at] + 1])]
            width = min(2, length)
            inner = (at[:, None] + np.arange(length - width + 1)).ravel()
            self.groups.append(_Patterns(length, sequence_hash(hashes, length)[at], at, owner[at],
                                         sequence_hash(hashes, width)[np.unique(inner)]))

    def search(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray):
        """Which words lie in an occurrence, and the (text, item) pairs that occur, for lower-cased texts."""
        hashes, owner = SubstringHash(data).of(starts, ends), owners(first)
        depth, found = np.zeros(len(hashes) + 1, np.int64), set()
        for group in self.groups:
            length, width = group.length, min(2, group.length)
            stride = length - width + 1
            blocks = sequence_hash(hashes, width)[::stride]
            probed = np.flatnonzero(group.known[blocks >> np.uint64(64 - group.bits)]) * stride
            at = np.unique((probed[:, None] - np.arange(stride)).ravel())
            at = at[(at >= 0) & (at + length <= len(hashes))]
            at = at[at + length <= first[owner[at] + 1]]
            if not len(at):
                continue
            total = sequence_hash(hashes, length, at)
            slot = np.minimum(np.searchsorted(group.hashes, total), len(group.hashes) - 1)
            same = group.hashes[slot] == total
            for i, s in zip(at[same].tolist(), slot[same].tolist(), strict=True):
                p = group.at[group.first[s]]
                if _words(data, starts[i:i + length], ends[i:i + length]) == _words(
                        self.data, self.starts[p:p + length], self.ends[p:p + length]):
                    depth[i] += 1
                    depth[i + length] -= 1
                    found.add((int(owner[i]), group, s))
        pairs = {(doc, self.ids[item]) for doc, group, s in found
                 for item in group.items[group.first[s]:group.first[s + 1]]}
        return np.cumsum(depth[:-1]) > 0, pairs


def _scan(index, batch: pa.RecordBatch, text: str) -> list[pa.Array]:
    """Findings of one index, joined with those that the rows already carry from earlier ones."""
    patterns = index.value
    before, known = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
    n_words, n_hit, hits, items = [], [], [], []
    for start, _, data, offsets in text_blocks(values(batch, text)):
        data = LOWER[data]
        starts, ends, first = word_bounds(data, offsets, ALPHANUMERIC)
        hit, pairs = patterns.search(data, starts, ends, first)
        found: dict[int, set[str]] = {}
        for doc, item in pairs:
            found.setdefault(doc, set()).add(item)
        n_words.extend(np.diff(first).tolist())
        for k in range(len(offsets) - 1):
            own = hit[first[k]:first[k + 1]] if k in found else None
            if before[start + k] is not None:
                earlier = np.unpackbits(np.frombuffer(before[start + k], np.uint8), count=n_words[start + k]) > 0
                own = earlier if own is None else own | earlier
            n_hit.append(0 if own is None else int(own.sum()))
            hits.append(None if own is None else np.packbits(own).tobytes())
            items.append(sorted(found.get(k, set()).union(known[start + k] or [])))
    return [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(hits, pa.binary()),
            pa.array(items, pa.list_(pa.string()))]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """How many words of every document lie in an occurrence of a run of `window` benchmark words.

    Words are the lower-cased runs of ASCII letters, digits and non-ASCII characters. A benchmark text with fewer
    words is searched as a whole; one without words, or without an id, is never found. A null or empty document has
    no words. Returns the whole documents in column `row`, with n_words, n_hit and `items`, the sorted ids (as text)
    of the benchmark texts found.

    The benchmark is searched in passes over `pass_bytes` of its text, so no task ever holds more of it than that
    (or its longest text); documents are neither shuffled nor compared with each other.
    """
    spark = docs.sparkSession
    texts = benchmark.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // pass_bytes))
    state = pack(docs).withColumns({"hits": F.lit(None).cast("binary"), "items": F.lit(None).cast("array<string>")})
    for k in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toArrow()
        index = spark.sparkContext.broadcast(BenchmarkIndex(part["item"].to_pylist(), part["text"], window))
        state = compute(keep(state) if k else state, lambda batch, index=index: _scan(index, batch, text),
                        "n_words long, n_hit long, hits binary, items array<string>")
    return state.drop("hits")
