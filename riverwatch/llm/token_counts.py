"""Number of tokens of texts under the vocabulary of a subword tokenizer.

Words are independent, as no piece goes on past the start of a blank, so each distinct word of a batch is counted once.
Byte-pair vocabularies rank merges instead of scoring pieces, so their words are merged in the order of the model file.

For unigram vocabularies no tokens are built. An Aho-Corasick automaton over UTF-8 bytes finds all vocabulary pieces that end at a place. Dynamic programming keeps
the best score up to each place and the number of pieces behind it, for all words side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverwatch.llm.frames import compute
from riverwatch.llm.text_arrays import SubstringHash, owners, text_blocks

BLANK = "▁"
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
_WORD_BYTES = 1 << 20


class UnigramCounter:
    """Counts tokens by the best-scoring split into pieces; characters in no piece count one token per byte.

    Of splits with equal scores, the one whose last piece starts first wins, at every place of the text, as in common
    unigram tokenizers.
    """

    by_word = True

    def __init__(self, pieces: list[tuple[str, float]]):
        words = {piece.replace(BLANK, " ").encode(): score for piece, score in pieces if piece}
        inner = [w for w in words if b" " in w.lstrip(b" ")]
        if inner:
            raise ValueError(f"pieces may hold blanks only at their start: {inner[:3]}")
        self.unknown = min(words.values(), default=0.0) - UNKNOWN_PENALTY
        children: list[dict[int, int]] = [{}]
        self.length, self.score = [0], [0.0]
        for word, score in words.items():
            node = 0
            for byte in word:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    self.length.append(0)
                    self.score.append(0.0)
                node = children[node][byte]
            self.length[node], self.score[node] = len(word), score
        self.length, self.score = np.array(self.length, np.int64), np.array(self.score)
        self.step = np.zeros((len(children), 256), np.int32)
        # For each state, the longest piece that ends there, and the next shorter one.
        self.piece, self.shorter = np.zeros(len(children), np.int32), np.zeros(len(children), np.int32)
        fall, queue = np.zeros(len(children), np.int64), [0]
        for node in queue:
            if node:
                self.step[node] = self.step[fall[node]]
            whole = self.length[node] > 0
            self.piece[node] = node if whole else self.piece[fall[node]]
            self.shorter[node] = self.piece[fall[node]] if whole else 0
            for byte, child in children[node].items():
                fall[child] = self.step[fall[node], byte] if node else 0
                self.step[node, byte] = child
                queue.append(child)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each byte range of `data`; ranges must not cut characters."""
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        base = np.cumsum(sizes + 1) - sizes - 1
        best = np.full(int((sizes + 1).sum()), -np.inf)
        tokens = np.zeros(len(best), np.int64)
        best[base] = 0.0
        state = np.zeros(len(sizes), np.int64)
        begin = np.zeros(len(sizes), np.int64)
        active = np.searchsorted(-sizes, -np.arange(1, int(sizes[0]) + 1 if len(sizes) else 1), "right")
        for end, n in enumerate(active.tolist(), 1):
            byte = data[starts[:n] + end - 1]
            first = (byte & 0xC0) != 0x80
            begin[:n][first] = end - 1
            state[:n] = self.step[state[:n], byte]
            place = base[:n] + end
            piece, single = self.piece[state[:n]], np.zeros(n, bool)
            row = np.flatnonzero(piece)
            while len(row):
                found = piece[row]
                length = self.length[found]
                before = place[row] - length
                score = best[before] + self.score[found]
                single[row] |= length == end - begin[row]
                better = score > best[place[row]]
                best[place[row[better]]] = score[better]
                tokens[place[row[better]]] = tokens[before[better]] + 1
                piece[row] = self.shorter[found]
                row = row[piece[row] > 0]
            # A character ends where the next byte, if any, starts another one.
            following = np.minimum(starts[:n] + end, len(data) - 1)
            last = (sizes[:n] == end) | ((data[following] & 0xC0) != 0x80)
            row = np.flatnonzero(last & ~single)
            before = base[row] + begin[row]
            better = best[before] + self.unknown > best[place[row]]
            row, before = row[better], before[better]
            best[place[row]] = best[before] + self.unknown
            tokens[place[row]] = tokens[before] + end - begin[row]
        result = np.zeros(len(sizes), np.int64)
        result[order] = tokens[base + sizes]
        return result


class MergeCounter:
    """Counts tokens as the SentencePiece model `model` (a serialized file) makes them, by its own order of merges.

    `by_word` tells that the model reads every word by itself; otherwise whole texts are counted.
    """

    def __init__(self, model: bytes, by_word: bool):
        import sentencepiece

        self.model, self.by_word = sentencepiece.SentencePieceProcessor(model_proto=model), by_word

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each byte range of `data`, which starts with the blank that the model itself puts before a text."""
        whole = data.tobytes()
        texts = [whole[start + 1:end] for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]
        tokens = np.array([len(ids) for ids in self.model.encode(texts, out_type=int, num_threads=1)], np.int64)
        # The model puts no blank before an empty text, but a blank alone is a token.
        return np.maximum(tokens, 1) if self.by_word else tokens


def counter_from_file(path: str) -> UnigramCounter | MergeCounter:
    """The counter for a SentencePiece model file; in unigram models, control and byte pieces never match text."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    settings = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
    kind, normal = settings.trainer_spec, settings.normalizer_spec
    if kind.model_type == kind.UNIGRAM:
        return UnigramCounter(pieces)
    by_word = (kind.model_type == kind.BPE and normal.add_dummy_prefix and normal.escape_whitespaces
               and not (normal.remove_extra_whitespaces or normal.precompiled_charsmap or kind.treat_whitespace_as_suffix)
               and not any(BLANK in piece.lstrip(BLANK) for piece, _ in pieces))
    return MergeCounter(model.serialized_model_proto(), by_word)


def _count(batch: pa.RecordBatch, counter: UnigramCounter | MergeCounter) -> list[pa.Array]:
    totals = []
    for _, _, data, offsets in text_blocks(batch.column("text"), _WORD_BYTES):
        if not counter.by_word:
            totals.append(counter.count(data, offsets[:-1], offsets[1:]))
            continue
        blank = data == 0x20
        first = blank.copy()
        first[1:] &= ~blank[:-1]
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        owner = owners(np.searchsorted(starts, offsets))
        _, one, place = np.unique(SubstringHash(data).of(starts, ends), return_index=True, return_inverse=True)
        tokens = counter.count(data, starts[one], ends[one])[place]
        totals.append(np.bincount(owner, tokens, minlength=len(offsets) - 1).astype(np.int64))
    return [pa.array(np.concatenate(totals or [np.empty(0, np.int64)]))]


def token_counts(docs: DataFrame, counter: UnigramCounter | MergeCounter, text: str = "text") -> DataFrame:
    """Tokens of each document: the whole documents in column `row`, and `n_tokens`.

    As usual for such vocabularies, a text is read with a blank before it. A null or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)
    plain = F.replace(F.col(text), F.lit(BLANK), F.lit(" "))
    rows = docs.select(F.struct("*").alias("row"), F.when(plain != "", F.concat(F.lit(" "), plain)).alias("text"))
    return compute(rows, lambda batch: _count(batch, shared.value), "n_tokens long")
