"""Toxicity of texts by comparing two Kneser-Ney word models, one of toxic and one of ordinary documents.

As in Kneser-Ney smoothing, a word counts by the number of different words it follows, so a phrase repeated in many
near copies weighs no more than one use. Counts are discounted, and the mass this frees is spread by backoff counts that
both classes share, so a rare word is about as likely in either. A text is as toxic as its most toxic short passage,
measured by the length-normalised difference of log-likelihoods; isotonic calibration turns that into a probability.

All words are counted exactly, however many there are. Words that follow at most DISCOUNT different words in either class
have nothing left after the discount, so they all share one ratio, and only the others are listed in the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverwatch.llm.calibration import Calibration, isotonic
from riverwatch.llm.frames import compute, keep, pack, values
from riverwatch.llm.text_arrays import (
    ALPHANUMERIC,
    LOWER,
    SubstringHash,
    owners,
    sequence_hash,
    text_blocks,
    word_bounds,
)

DISCOUNT = 2.0
PASSAGE = 2
_LOW, _HIGH = -6.0, 10.0


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the hash of the word before it in the same text (0 for none), and each text's first word."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, ALPHANUMERIC)
    hashes = SubstringHash(data).of(starts, ends)
    before = np.zeros(len(hashes), np.uint64)
    before[1:] = hashes[:-1]
    before[first[:-1][np.diff(first) > 0]] = 0
    return hashes.view(np.int64), before.view(np.int64), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word with each word before it and the class (1 ordinary, 2 toxic), once per block of texts.

    Rows come sorted by word, so they compress well.
    """
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for start, _, data, offsets in text_blocks(batch.column("text")):
            word, before, first = _words(data, offsets)
            label = labels[start + owners(first)]
            pair = sequence_hash(np.stack([before, word], 1).ravel().view(np.uint64), 2, 2 * np.arange(len(word)))
            one = np.unique((pair & ~np.uint64(1)) | label.astype(np.uint64), return_index=True)[1]
            one = one[np.argsort(word[one])]
            yield pa.RecordBatch.from_arrays([pa.array(x[one]) for x in (word, before, label + 1)],
                                             names=["word", "before", "classes"])


def _ratios(pairs: DataFrame) -> tuple[pa.Table, float]:
    """Log-likelihood ratio (word, ratio) of every word with a ratio of its own, and the one that all others share."""
    seen = keep(pairs.groupBy("word", "before").agg(F.bit_or("classes").alias("classes"))
                .groupBy("word").agg(F.count_if(F.col("classes") > 1).alias("toxic"),
                                     F.count_if(F.col("classes") != 2).alias("ordinary"), F.count(F.lit(1)).alias("shared")))
    classes = ("toxic", "ordinary")
    sums = seen.agg(F.sum("shared").alias("shared"), *(F.sum(c).alias(c) for c in classes),
                    *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"free_{c}") for c in classes)).first()
    free = {c: (sums[f"free_{c}"] or 0) + 1 for c in classes}
    total = {c: (sums[c] or 0) + 1 for c in classes}
    toxic, ordinary = (
        (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + free[c] * F.col("shared") / F.lit(sums["shared"] or 1)) / total[c]
        for c in classes)
    own = seen.where(F.greatest(*classes) > DISCOUNT).select("word", F.log(toxic / ordinary).cast("float").alias("ratio"))
    return own.toArrow(), float(np.log(free["toxic"] / total["toxic"] / (free["ordinary"] / total["ordinary"])))


class ToxicityModel:
    """Log-likelihood ratio of every word, and the calibration of text scores."""

    def __init__(self, ratios: pa.Table, other: float):
        words = ratios["word"].to_numpy()
        order = np.argsort(words)
        # The last entry is for words that are not listed.
        self.words, self.ratio = words[order], np.append(ratios["ratio"].to_numpy()[order], np.float32(other))
        self.calibration = Calibration(_LOW, _HIGH)

    def ratios(self, words: np.ndarray) -> np.ndarray:
        one, place = np.unique(words, return_inverse=True)
        at = np.searchsorted(self.words, one)
        listed = at < len(self.words)
        listed[listed] = self.words[at[listed]] == one[listed]
        return self.ratio[np.where(listed, at, len(self.words))][place]

    def raw(self, column: pa.Array) -> np.ndarray:
        """Mean ratio of the most toxic passage of each text; the lowest score for texts without words."""
        found = []
        for _, _, data, offsets in text_blocks(column):
            words, _, first = _words(data, offsets)
            sums = np.concatenate([[0.0], np.cumsum(self.ratios(words), dtype=np.float64)])
            owner, n = owners(first), np.diff(first)
            length = np.minimum(PASSAGE, n)[owner]
            end = np.arange(len(words)) + 1
            begin = end - length
            inside = begin >= first[owner]
            score = np.full(len(n), _LOW)
            np.maximum.at(score, owner[inside], ((sums[end] - sums[begin]) / np.maximum(length, 1))[inside])
            found.append(score)
        return np.concatenate(found or [np.empty(0)])


def _raw_scores(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(model.value.raw(batch.column("text"))), batch.column("label")],
                                         names=["raw", "label"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Learn from all documents that have a label: 1 for toxic and 0 for ordinary; null labels are none.

    Three quarters of them, told by their ids, are counted and the others calibrate the scores. Without labels every
    text scores 0.5.
    """
    part = F.pmod(F.xxhash64(F.lit("calibration"), "id"), F.lit(4))
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    labels = labels.where(F.col(label).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(label).cast("long").alias("label"))
    pairs = (docs.where(part > 0).join(labels.where(part > 0).hint("shuffle_hash"), "id").select("text", "label")
             .mapInArrow(_count, "word long, before long, classes long"))
    model = ToxicityModel(*_ratios(pairs))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = (docs.where(part == 0).join(labels.where(part == 0).hint("shuffle_hash"), "id").select("text", "label")
              .mapInArrow(lambda batches: _raw_scores(shared, batches), "raw double, label long"))
    model.calibration = isotonic(scored, _LOW, _HIGH)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Estimated probability that each document is toxic: the whole documents in column `row`, and `score`.

    The score depends on the text alone. A text without words, or null, gets the lowest score of all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(shared.value.calibration.of(shared.value.raw(values(batch, text))))]

    return compute(pack(docs), score, "score double")
