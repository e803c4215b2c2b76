"""Count the pieces a unigram tokenizer makes of each text, without making them.

A unigram tokenizer cuts a word into the vocabulary pieces whose scores add up
to the most. An Aho-Corasick automaton lists all pieces that occur in a word,
and one run over their ends carries the best score so far and its number of
pieces. Nothing else is kept, so no pieces are put together.

Ties are settled as unigram tokenizers do: of several best ways to reach a
place, the one whose last piece starts first wins. A character that no piece
covers costs ``UNKNOWN_PENALTY`` below the worst score, and a run of these is
one piece.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.rows import map_rows

#: SentencePiece file whose pieces are used when a caller names none.
DEFAULT_VOCABULARY = "piece_bpe_32k.model"

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0

#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def read_vocabulary(path: str | None = None) -> list[tuple[str, float]]:
    """Pieces with scores from a SentencePiece file.

    A file of merge ranks has no probabilities. Its pieces stand in order of
    frequency, so Zipf's law gives each the log-probability of its place.
    """
    from sentencepiece import SentencePieceProcessor

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in ids]
    if min(scores) <= 1 - len(ids) // 2:  # merge ranks: 0, -1, -2, ...
        total = math.log(sum(1 / place for place in range(1, len(ids) + 1)))
        by_rank = sorted(range(len(ids)), key=lambda i: -scores[i])
        for place, i in enumerate(by_rank, 1):
            scores[i] = -math.log(place) - total
    return [(model.id_to_piece(i), score) for i, score in zip(ids, scores)]


class PieceCounter(dict):
    """Number of pieces by word."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = self.count(WORD_START + word)
        return count

    def count(self, word: str) -> int:
        """Pieces of the best way through ``word``."""
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        has_letter = [False] * size
        for last, (length, score) in self.pieces.iter(word):
            ending[last + 1].append((last + 1 - length, score))
            if length == 1:
                has_letter[last] = True
        best, pieces, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            top = -math.inf
            for start, score in ending[end]:  # longest piece first
                if best[start] + score > top:
                    top, pieces[end] = best[start] + score, pieces[start] + 1
            if not has_letter[end - 1] and best[end - 1] + self.unknown > top:
                top, unknown[end] = best[end - 1] + self.unknown, True
                pieces[end] = pieces[end - 1] + (not unknown[end - 1])
            best[end] = top
        return pieces[size]


@lru_cache(maxsize=2)
def piece_counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    """The counter of a vocabulary, made once per worker."""
    return PieceCounter(list(vocabulary))


def count_pieces(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id``, ``n_words`` (between white space), ``n_pieces`` and
    ``n_chars``; all are 0 for a null or empty text."""
    vocabulary = tuple(vocabulary)

    def rows(doc_ids, texts) -> Iterator[tuple]:
        counts = piece_counter(vocabulary)
        for doc_id, text in zip(doc_ids, texts):
            words = (text or "").split()
            yield doc_id, len(words), sum(map(counts.__getitem__, words)), len(text or "")

    schema = "doc_id long, n_words long, n_pieces long, n_chars long"
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), rows, schema)
