"""Removing long passages that occur more than once anywhere in a corpus, byte by byte.

A passage counts as repeated if its `length` bytes also start at another place. To find all such places without
sorting every position of the corpus, each window of `length` bytes is filed under its smallest 32-byte substring in
hash order. Equal windows have the same smallest substring at the same place, so they are filed together, and
neighbouring windows mostly share it: together they form a run, which is handled as one row.

A run whose whole text occurs twice is repeated as a whole. Only runs that share their smallest substring with a
different run are looked at window by window; these are the ends of repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverwatch.llm.frames import compute, keep, pack, values
from riverwatch.llm.text_arrays import SubstringHash, mix, owners, text_blocks

LENGTH = 200
ANCHOR = 32
_PLACE_BITS = np.uint64(24)
_PIECE_BYTES = 1 << 20
# Runs filed under one substring whose windows a task compares at a time; more are shared out by window hash.
GROUP_RUNS = 10_000
_TEXT = ["mark_a", "mark_b"]


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours, from minima of doubling widths."""
    have = 1
    while 2 * have <= width:
        x, have = np.minimum(x[:-have], x[have:]), 2 * have
    return np.minimum(x[:len(x) - (width - have)], x[width - have:])


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows filed under the same substring: (text, start, number of windows, substring hash, text hash)."""
    anchor = min(ANCHOR, length)
    if len(data) < length:
        return [np.empty(0, np.int64)] * 3 + [np.empty(0, np.uint64)] * 2
    hashes = SubstringHash(data)
    short = hashes.windows(anchor)
    places = np.arange(len(short), dtype=np.uint64)
    at = _sliding_minimum((short >> _PLACE_BITS << _PLACE_BITS) | places, length - anchor + 1)
    at = (at & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    owner = owners(offsets)[:len(at)]
    starts = np.flatnonzero(np.arange(len(at)) + length <= offsets[owner + 1])
    if not len(starts):
        return [np.empty(0, np.int64)] * 3 + [np.empty(0, np.uint64)] * 2
    at, owner = at[starts], owner[starts]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])]))
    n = np.diff(np.append(new, len(starts)))
    first = starts[new]
    return owner[new], first - offsets[owner[new]], n, short[at[new]], hashes.of(first, first + n - 1 + length)


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = [batch.column(name).to_numpy() for name in _TEXT]
        for start, _, data, offsets in text_blocks(batch.column("text"), _PIECE_BYTES):
            # A text longer than a block is cut; windows across the cut belong to the piece where they start.
            for piece in range(0, max(1, len(data)), _PIECE_BYTES):
                part = data[piece:piece + _PIECE_BYTES + length - 1] if len(offsets) == 2 else data
                bounds = np.array([0, len(part)]) if len(offsets) == 2 else offsets
                owner, first, n, key, body = window_runs(part, bounds, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mark[start + owner]) for mark in marks]
                    + [pa.array(first + piece), pa.array(n), pa.array(key.view(np.int64)), pa.array(body.view(np.int64))],
                    names=[*_TEXT, "start", "n", "key", "body"])
                if len(offsets) != 2:
                    break


def _spread(lists: pa.Array, first: int, last: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Entries of a column of lists of structs for some rows: the row that each belongs to, and its fields."""
    part = lists.slice(first, last - first)
    counts = np.nan_to_num(part.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = part.flatten()
    return np.repeat(np.arange(last - first), counts), {
        field.name: flat.field(k).to_numpy(zero_copy_only=False) for k, field in enumerate(flat.type)}


def _steps(bounds: pa.Array, starts: np.ndarray, new: np.ndarray) -> pa.Array:
    """Places of each row's windows behind its first one; none where they follow each other without a gap."""
    n = np.diff(bounds.to_numpy())
    steps = starts - np.repeat(starts[new], n)
    gaps = steps[bounds.to_numpy()[1:] - 1] != n - 1
    ends = np.concatenate([[0], np.cumsum(np.where(gaps, n, 0))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(steps[np.repeat(gaps, n)].astype(np.int32)))


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows of the listed runs, a row for each run and share of its hashes."""
    for batch in batches:
        marks = [batch.column(name).to_numpy() for name in _TEXT]
        for first, last, data, offsets in text_blocks(batch.column("text"), _PIECE_BYTES):
            row, runs = _spread(batch.column("runs"), first, last)
            n = runs["n"].astype(np.int64)
            run = np.repeat(np.arange(len(n)), n)
            starts = runs["start"][run] + np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
            at = offsets[row][run] + starts
            hashes = SubstringHash(data).of(at, at + length)
            share = (hashes % runs["shares"][run].astype(np.uint64)).astype(np.int64)
            order = np.lexsort((share, run))
            run, share = run[order], share[order]
            new = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (share[1:] != share[:-1])])) if len(run) else run
            bounds = pa.array(np.append(new, len(run)).astype(np.int32))
            own = run[new]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(mark[first + row[own]]) for mark in marks), pa.array(runs["key"][own]), pa.array(share[new]),
                 pa.array(runs["once"][own]), pa.array(starts[order][new]), _steps(bounds, starts[order], new),
                 pa.ListArray.from_arrays(bounds, pa.array(hashes[order].view(np.int64)))],
                names=[*_TEXT, "key", "share", "once", "start", "steps", "windows"])


def _twice(rows: pa.Table) -> pa.RecordBatch:
    """Places of windows that occur twice among whole groups of equal (key, share), neighbours joined."""
    rows = rows.combine_chunks()
    windows, steps = (rows[name].combine_chunks() for name in ("windows", "steps"))
    n = windows.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(rows)), n)
    starts = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    starts[(steps.value_lengths().to_numpy() > 0)[row]] = steps.flatten().to_numpy()
    starts += rows["start"].to_numpy()[row]
    hashes = windows.flatten().to_numpy().view(np.uint64)
    hashes = mix(hashes ^ mix(rows["key"].to_numpy().view(np.uint64)[row]))
    _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    found = np.flatnonzero((count[place] > 1) & rows["once"].to_numpy()[row])
    row, starts = row[found], starts[found]
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (starts[1:] != starts[:-1] + 1)]) if len(row) else np.empty(0, bool)
    new = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(rows[name].to_numpy()[row[new]]) for name in _TEXT), pa.array(starts[new]),
         pa.array(np.diff(np.append(new, len(row))))], names=[*_TEXT, "start", "n"])


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of rows sorted by (key, share); a group cut by a batch waits for its rest."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        key, share = (batch.column(name).to_numpy() for name in ("key", "share"))
        turns = np.flatnonzero((key[1:] != key[:-1]) | (share[1:] != share[:-1])) + 1
        if waiting:
            last = waiting[-1].slice(waiting[-1].num_rows - 1)
            if (last.column("key")[0].as_py(), last.column("share")[0].as_py()) != (key[0], share[0]):
                yield _twice(pa.Table.from_batches(waiting))
                waiting = []
        if len(turns):
            yield _twice(pa.Table.from_batches([*waiting, batch.slice(0, turns[-1])]))
            waiting, batch = [], batch.slice(turns[-1])
        waiting.append(batch)
    if waiting:
        yield _twice(pa.Table.from_batches(waiting))


def _marked(docs: DataFrame, text: str) -> DataFrame:
    """Texts with two hashes that stand for them; rows with equal texts have equal passages removed."""
    return docs.withColumns({"mark_a": F.xxhash64(text), "mark_b": F.hash(text)})


def repeated_places(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Where repeated windows start: (mark_a, mark_b, start, n) for n windows from byte `start` of a text."""
    texts = _marked(docs.where(F.octet_length(text) >= length).select(F.col(text).alias("text")), "text")
    places = "mark_a long, mark_b int, start long"
    runs = texts.select("text", *_TEXT).mapInArrow(
        lambda batches: _runs(batches, length), places + ", n long, key long, body long")
    # Both windows use one shuffle and one sort; their groups spill to disk.
    filed = Window.partitionBy("key").orderBy("body").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    alike = Window.partitionBy("key", "body")
    runs = keep(runs.withColumns({"rows": F.count(F.lit(1)).over(filed),
                                  "mixed": F.min("body").over(filed) < F.max("body").over(filed)})
                .where("rows > 1").withColumn("times", F.count(F.lit(1)).over(alike)))
    whole = runs.where("times > 1").select(*_TEXT, "start", "n")
    mixed = (runs.where("mixed").groupBy("key", "body", "times", "rows").agg(F.min(F.struct(*_TEXT, "start", "n")).alias("at"))
             .select("at.*", "key", (F.col("times") == 1).alias("once"), F.ceil(F.col("rows") / GROUP_RUNS).alias("shares"))
             .groupBy(*_TEXT).agg(F.collect_list(F.struct("start", "n", "key", "once", "shares")).alias("runs")))
    windows = texts.dropDuplicates(_TEXT).join(mixed, _TEXT).select("text", *_TEXT, "runs").mapInArrow(
        lambda batches: _windows(batches, length),
        "mark_a long, mark_b int, key long, share long, once boolean, start long, steps array<int>, windows array<long>")
    return whole.union(windows.repartition("key", "share").sortWithinPartitions("key", "share")
                       .mapInArrow(_matches, places + ", n long"))


def _cut(batch: pa.RecordBatch, text: str, length: int, as_text: bool) -> list[pa.Array]:
    n_bytes, n_removed, n_spans, kept = [], [], [], []
    for first, last, data, offsets in text_blocks(values(batch, text)):
        row, runs = _spread(batch.column("places"), first, last)
        depth = np.zeros(len(data) + 1, np.int64)
        begin = offsets[row] + runs["start"].astype(np.int64)
        np.add.at(depth, begin, 1)
        np.add.at(depth, begin + runs["n"].astype(np.int64) - 1 + length, -1)
        gone = np.cumsum(depth[:-1]) > 0
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            cut = gone[a:b]
            n_bytes.append(b - a)
            n_removed.append(int(cut.sum()))
            n_spans.append(int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum()))
            rest = data[a:b][~cut].tobytes()
            kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
    return [*(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.string() if as_text else pa.binary())]


def remove_repeated(docs: DataFrame, text: str = "text", length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """Documents without the bytes of any `length`-byte string that also starts at another place of the corpus.

    Every occurrence goes, the first included; places in the same document count, matches never cross documents, and
    strings are judged on the input. Returns the whole documents in column `row`, with n_bytes, n_removed, n_spans
    (removed runs) and `kept`, the remaining UTF-8 bytes; with `as_text`, as a string without characters that were cut.
    A null or empty text has no bytes.
    """
    marked = _marked(docs.select(F.struct("*").alias("row")).withColumn("text", F.col(f"row.{text}")), "text").drop("text")
    places = (repeated_places(docs, text, length).groupBy(*_TEXT)
              .agg(F.collect_list(F.struct("start", "n")).alias("places")))
    return compute(marked.join(places, _TEXT, "left"), lambda batch: _cut(batch, text, length, as_text),
                   f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
