"""Document quality from surface statistics, by kernel ridge regression with random Fourier features.

The features approximate a Gaussian kernel over standardised document statistics. Each partition sums its share of the
normal equations, so the fit reads all labelled rows and only the sums reach the driver. Raw predictions are
calibrated to the share of good documents by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverwatch.llm.calibration import Calibration, isotonic
from riverwatch.llm.frames import compute, keep, pack, values
from riverwatch.llm.text_arrays import LOWER, NOT_SPACE, SubstringHash, owners, text_blocks, word_bounds

FEATURES = 128


def _among(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_UPPER, _LETTER = _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _among("abcdefghijklmnopqrstuvwxyz")
_LETTER[0x80:] = True
_DIGIT, _STOP, _COMMA, _LINE = _among("0123456789"), _among(".?"), _among(",;:'\"()-"), _among("\n")
_SYMBOL = ~(_UPPER | _LETTER | _DIGIT | _STOP | _COMMA | _among(" \t\r\n\v\f"))


def _distinct(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct values of each owner."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=n)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text: size, kinds of characters, word lengths and repetition."""
    n, size = len(offsets) - 1, np.diff(offsets)
    starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
    counts, owner = np.diff(first), owners(first)
    per_byte, per_word = np.maximum(size, 1), np.maximum(counts, 1)

    def share(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data])])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / per_byte

    def words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner, flags, minlength=n) / per_word

    hashes = SubstringHash(LOWER[data]).of(starts, ends)
    follows = np.zeros(len(hashes), bool)
    follows[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    lengths = ends - starts
    mean = words(lengths)
    return np.stack([
        np.log1p(size), *(share(t) for t in (_UPPER, _LETTER, _DIGIT, _STOP, _COMMA, _SYMBOL)),
        np.sqrt(share(_SYMBOL)), np.log1p(counts / (share(_LINE) * per_byte + 1)), np.log1p(mean),
        np.sqrt(np.maximum(words(lengths.astype(float) ** 2) - mean**2, 0)) / (mean + 1),
        words(_SYMBOL[data[ends - 1]]), words(_SYMBOL[data[starts]]), words(_UPPER[data[starts]]), words(follows),
        _distinct(owner, hashes, n) / per_word, np.log1p(_distinct(owner, hashes, n)),
    ], axis=1)


def _statistics(batch: pa.RecordBatch, text: str) -> list[pa.Array]:
    parts = [text_statistics(data, offsets) for _, _, data, offsets in text_blocks(values(batch, text))]
    rows = np.concatenate(parts).astype(np.float32) if parts else np.empty((0, 1), np.float32)
    return [pa.array(list(rows), pa.list_(pa.float32()))]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


class KernelRidge:
    """Random Fourier features of standardised statistics, and their weights once fitted."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int = FEATURES, seed: int = 0):
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.maximum(spread, 1e-3)
        # Width of the kernel: the typical distance between two rows of independent standardised statistics.
        self.directions = random.normal(size=(len(mean), features)) / np.sqrt(2 * len(mean)) * 2
        self.phases = random.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)

    def features(self, rows: np.ndarray) -> np.ndarray:
        rows = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.cos(rows @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(rows), 1))], axis=1)

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This partition's normal equations, one row per entry."""
        size = len(self.weights)
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = self.features(_matrix(batch.column("statistics")))
            total += z.T @ np.concatenate([z, batch.column("label").to_numpy()[:, None]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["entry", "value"])

    def fit(self, labelled: DataFrame, penalty: float = 1e-3) -> None:
        entries = labelled.mapInArrow(self.sums, "entry long, value double").groupBy("entry").agg(
            F.sum("value").alias("value")).toArrow()
        size = len(self.weights)
        total = np.zeros(size * (size + 1))
        total[entries["entry"].to_numpy()] = entries["value"].to_numpy()
        total = total.reshape(size, size + 1)
        ridge = np.eye(size) * (penalty * total[-1, size - 1] + 1e-9)
        ridge[-1, -1] = 1e-9
        self.weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])


    def raw(self, batch: pa.RecordBatch) -> pa.Array:
        return pa.array(self.features(_matrix(batch.column("statistics"))) @ self.weights)


def _raw_scores(model: KernelRidge, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([model.raw(batch), batch.column("label")], names=["raw", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality") -> tuple[KernelRidge, Calibration]:
    """Learn from all documents that have a label: 1 for good and 0 for bad; null labels are none.

    `labels` has the columns `doc_id` and `label`. Without any label the model scores every text 0.5.
    """
    rows = pack(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")))
    wanted = labels.where(F.col(label).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
    labelled = keep(compute(rows, lambda batch: _statistics(batch, "text"), "statistics array<float>")
                    .select("row.id", "statistics").join(wanted, "id").select("statistics", "label"))
    width = text_statistics(np.empty(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    moments = labelled.select(*(f(F.col("statistics")[k]) for f in (F.avg, F.stddev_pop) for k in range(width))).first()
    moments = np.array([x or 0.0 for x in moments])
    model = KernelRidge(moments[:width], moments[width:])
    model.fit(labelled)
    scored = labelled.mapInArrow(lambda batches: _raw_scores(model, batches), "raw double, label double")
    return model, isotonic(scored, -0.5, 1.5)


def _scores(batch: pa.RecordBatch, text: str, model: KernelRidge, calibration: Calibration) -> list[pa.Array]:
    raw = [model.features(text_statistics(data, offsets)) @ model.weights
           for _, _, data, offsets in text_blocks(values(batch, text))]
    return [pa.array(calibration.of(np.concatenate(raw or [np.empty(0)])))]


def score_quality(docs: DataFrame, fitted: tuple[KernelRidge, Calibration], text: str = "text") -> DataFrame:
    """Estimated probability that each document is good: the whole documents in column `row`, and `score`.

    The score depends on the text alone; a null text counts as empty.
    """
    return compute(pack(docs), lambda batch: _scores(batch, text, *fitted), "score double")
