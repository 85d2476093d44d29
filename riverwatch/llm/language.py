"""Language of texts by interpolated Kneser-Ney models of character trigrams, one per language.

Texts are reduced to their letters in lower case, with one blank between words. The language whose model needs the
fewest bits per character is chosen. How far the next best language lies behind tells how sure that is; the score is
the share of right answers that known texts with such a lead had, so unclear texts can be rejected by it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverwatch.llm.calibration import Calibration, isotonic
from riverwatch.llm.frames import compute, pack, values
from riverwatch.llm.text_arrays import owners, text_blocks

UNKNOWN = "und"
DISCOUNT = 0.75
# Known texts that calibrate the scores.
CALIBRATION_ROWS = 20_000
_BITS = np.int64(21)
_PAIR = np.int64((1 << 42) - 1)
_HIGH = 12.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of every code point; 0 for what is no letter."""
    table = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        if unicodedata.category(chr(point))[0] == "L":
            low = chr(point).lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def letter_trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every trigram of letters and single blanks that ends in a letter or closes a word, and the text it is from."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    # Two blanks part the texts, so no trigram spans two of them.
    letters, owner = _letters()[points], owners(begins[offsets])
    first = np.zeros(len(letters), bool)
    first[begins[offsets[:-1]][np.diff(offsets) > 0]] = True
    blank = letters == 0
    kept = ~blank
    kept[1:] |= blank[1:] & ~blank[:-1]
    kept |= first & blank
    letters, owner, first = letters[kept], owner[kept], first[kept]
    before = np.concatenate([[0], letters[:-1]])
    before[first] = 0
    earlier = np.concatenate([[0], before[:-1]])
    earlier[first] = 0
    grams = (earlier << (2 * _BITS)) | (before << _BITS) | letters
    useful = (letters > 0) | (before > 0)
    return grams[useful], owner[useful]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams of each language in this partition."""
    total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for language in pc.unique(batch.column("lang")).to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), language)).column("text")
            for _, _, data, offsets in text_blocks(own):
                grams, n = np.unique(letter_trigrams(data, offsets)[0], return_counts=True)
                if language in total:
                    both = np.concatenate([total[language][0], grams])
                    weights = np.concatenate([total[language][1], n])
                    grams, place = np.unique(both, return_inverse=True)
                    n = np.bincount(place, weights).astype(np.int64)
                total[language] = grams, n
    for language, (grams, n) in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams)), pa.array(grams), pa.array(n)],
                                         names=["lang", "gram", "n"])


def _conditional(counts: np.ndarray, context: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Discounted probability of entries given their context, interpolated with `lower`; and each context's free mass."""
    _, place = np.unique(context, return_inverse=True)
    total = np.maximum(np.bincount(place, counts), 1e-9)
    free = np.bincount(place, np.minimum(counts, DISCOUNT)) / total
    return np.maximum(counts - DISCOUNT, 0) / total[place] + free[place] * lower, free


class LanguageModel:
    """Log-probabilities of trigrams in every language, in sorted arrays."""

    def __init__(self, counts: pa.Table):
        names, grams = np.array(counts["lang"].to_pylist(), object), counts["gram"].to_numpy()
        numbers = counts["n"].to_numpy().astype(float)
        self.languages = sorted(set(names.tolist()))
        self.grams = np.unique(grams)
        self.pairs, pair = np.unique(self.grams & _PAIR, return_inverse=True)
        ends, end = np.unique(self.pairs & ((1 << 21) - 1), return_inverse=True)
        self.gram_costs = np.zeros((len(self.languages), len(self.grams)), np.float32)
        self.pair_costs = np.zeros((len(self.languages), len(self.pairs)), np.float32)
        for k, language in enumerate(self.languages):
            own = names == language
            seen = np.zeros(len(self.grams))
            seen[np.searchsorted(self.grams, grams[own])] = numbers[own]
            # Shorter contexts count in how many longer ones they occur, not how often.
            pair_seen = np.bincount(pair, seen > 0, minlength=len(self.pairs))
            end_seen = np.bincount(end, pair_seen > 0, minlength=len(ends)) + 0.1
            pairs, _ = _conditional(pair_seen, self.pairs >> _BITS, (end_seen / end_seen.sum())[end])
            pairs = np.maximum(pairs, 1e-7)
            whole, _ = _conditional(seen, self.grams >> _BITS, pairs[pair])
            missing = np.bincount(np.unique(self.grams >> _BITS, return_inverse=True)[1], seen)[
                np.unique(self.grams >> _BITS, return_inverse=True)[1]] == 0
            self.gram_costs[k] = -np.log(np.where(missing, DISCOUNT * pairs[pair], np.maximum(whole, 1e-9)))
            self.pair_costs[k] = -np.log(DISCOUNT * pairs)
        self.calibration = Calibration(0.0, _HIGH)

    def costs(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of every text in every language (nats per character), and its number of trigrams."""
        total, n = [], []
        unseen = -np.log(1e-7)
        for _, _, data, offsets in text_blocks(column):
            grams, owner = letter_trigrams(data, offsets)
            size = len(offsets) - 1
            n.append(np.bincount(owner, minlength=size))
            slot = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            known = self.grams[slot] == grams
            rest = grams[~known] & _PAIR
            pair = np.minimum(np.searchsorted(self.pairs, rest), len(self.pairs) - 1)
            paired = self.pairs[pair] == rest
            total.append(np.stack([
                np.bincount(owner[known], whole[slot[known]], minlength=size)
                + np.bincount(owner[~known], np.where(paired, short[pair], unseen), minlength=size)
                for whole, short in zip(self.gram_costs, self.pair_costs, strict=True)], axis=1))
        n = np.concatenate(n or [np.empty(0)])
        total = np.concatenate(total or [np.empty((0, len(self.languages)))])
        return total / np.maximum(n, 1)[:, None], n

    def guess(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language of each text, its lead, and whether the text has letters."""
        costs, n = self.costs(column)
        best = np.argmin(costs, axis=1) if costs.size else np.empty(0, int)
        two = np.partition(costs, 1, axis=1)[:, :2] if costs.shape[1] > 1 else np.stack([costs[:, 0], costs[:, 0] + 1], 1)
        return best, np.log1p((two[:, 1] - two[:, 0]) * n), n > 0


def _checked(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best, lead, lettered = model.value.guess(batch.column("text"))
        right = np.array(model.value.languages, object)[best] == np.array(batch.column("lang").to_pylist(), object)
        yield pa.RecordBatch.from_arrays([pa.array(lead[lettered]), pa.array(right[lettered].astype(np.int64))],
                                         names=["raw", "label"])


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Count the trigrams of all documents whose language is known; None if there are none with letters.

    The model has every trigram, however rare, so short texts of rare characters are told apart too.
    A sample of about CALIBRATION_ROWS of them calibrates the scores.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = (known.mapInArrow(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    if not len(counts):
        return None
    model = LanguageModel(counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    part = max(1, known.count() // CALIBRATION_ROWS)
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(part)) == 0)
    model.calibration = isotonic(sample.mapInArrow(lambda batches: _checked(shared, batches), "raw double, label long"),
                                 0.0, _HIGH)
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """The language of each document: the whole documents in column `row`, with `lang_pred` and `score`.

    A text without letters, or null, is `und` with score 0; so is every text if there is no model.
    """
    if model is None:
        return pack(docs).withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batch: pa.RecordBatch) -> list[pa.Array]:
        best, lead, lettered = shared.value.guess(values(batch, text))
        names = np.where(lettered, np.array(shared.value.languages, object)[best], UNKNOWN)
        return [pa.array(names.tolist(), pa.string()), pa.array(np.where(lettered, shared.value.calibration.of(lead), 0.0))]

    return compute(pack(docs), identify, "lang_pred string, score double")
