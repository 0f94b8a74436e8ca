"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists the vocabulary's pieces that end at each character of a word,
and dynamic programming carries only the best score and its number of pieces. Ties fall as in
the ``tokenizers`` library: a later start must score strictly better. Words repeat, so each
worker keeps the counts it has found.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Callable, Sequence

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from oddsmith.llm.common import text_slices

MARK = "▁"
"""Stands for the white space before a word."""

UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 250_000
"""Words whose counts a worker keeps twice over: those seen last and the ones before."""

PARTS = re.compile(f"{MARK}[^{MARK}]*")
SPACES = re.compile(r"[^\S\x1c-\x1f]+")


def zipf_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece model with log probabilities by Zipf's law over their
    rank, the unknown piece first. Turns a BPE vocabulary into one for unigram counting."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return [(model.id_to_piece(model.unk_id()), 0.0), *((p, -math.log(rank * total)) for rank, p in enumerate(pieces, 1))]


class WordCounts(dict):
    """Remembers ``count`` for words, and forgets those not met for long."""

    def __init__(self, count: Callable[[str], int]):
        self._count = count
        self._older: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        found = self._older.get(word)
        if found is None:
            found = self._count(word)
        if len(word) <= 64:
            if len(self) >= KEPT_WORDS:
                self._older = dict(self)
                self.clear()
            self[word] = found
        return found


class UnigramCounter:
    """Counts tokens as ``tokenizers`` does with a Unigram model over ``vocabulary`` (piece,
    log probability), the unknown piece at index 0, and words split at white space and
    marked with ``MARK``. Neighbouring unknown characters are one token."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        self._pieces = ahocorasick.Automaton()
        for index, (piece, score) in enumerate(vocabulary):
            if piece:
                self._pieces.add_word(piece, (len(piece), score, index == 0))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._unknown_piece = vocabulary[0][0]
        self._letters = frozenset(piece for piece, _ in vocabulary if len(piece) == 1)
        self._words = WordCounts(self._word)

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        return sum(map(self._words.__getitem__, filter(None, SPACES.split(text))))

    def _word(self, word: str) -> int:
        marked = word if word.startswith(MARK) else MARK + word
        plain = self._letters.issuperset(marked) and not (self._unknown_piece and self._unknown_piece in marked)
        return sum(map(self._best_of_known if plain else self._best, PARTS.findall(marked)))

    def _best_of_known(self, word: str) -> int:
        """As ``_best``, for words whose every character is a piece."""
        scores, counts, last, best = [0.0] * (len(word) + 1), [0] * (len(word) + 1), 0, 0.0
        for end, (length, score, _) in self._pieces.iter(word):
            start = end + 1 - length
            total = score + scores[start]
            if end + 1 != last or total > best:
                last = end + 1
                scores[last] = best = total
                counts[last] = counts[start] + 1
        return counts[-1]

    def _best(self, word: str) -> int:
        scores, counts, unknown = [0.0], [0], [False]
        ends: list[list] = [[] for _ in word]
        for end, piece in self._pieces.iter(word):
            ends[end].append(piece)
        for end, pieces in enumerate(ends):
            best, length = None, 0
            # The automaton lists the pieces that end here from the longest to the shortest.
            for length, score, is_unknown in pieces:
                start = end + 1 - length
                total = score + scores[start]
                if best is None or total > best:
                    best, chosen, kind = total, start, is_unknown
            if length != 1:
                total = self._unknown + scores[end]
                if best is None or total > best:
                    best, chosen, kind = total, end, True
            scores.append(best)
            unknown.append(kind)
            counts.append(counts[chosen] + (not (kind and unknown[chosen])))
        return counts[-1]


_counters: dict[bytes, UnigramCounter] = {}


def count_tokens(documents: DataFrame, vocabulary: Sequence[tuple[str, float]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts the tokens of every whole text. Returns the key and ``n_tokens``; null and blank
    texts have 0. Repeated rows stay repeated, and other columns are not read."""
    shipped = documents.sparkSession.sparkContext.broadcast(pickle.dumps(list(vocabulary)))

    def count(batches):
        content = shipped.value
        if content not in _counters:
            _counters.clear()
            _counters[content] = UnigramCounter(pickle.loads(content))
        counter = _counters[content]
        for batch in text_slices(batches):
            counts = [counter.count(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(counts, pa.int64())], ["key", "n_tokens"])

    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_tokens long").withColumnRenamed("key", key)
