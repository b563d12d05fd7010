"""Counting the tokens of a unigram model without building them.

A unigram tokenizer cuts text into the vocabulary pieces with the highest
total score.  An Aho-Corasick automaton lists all pieces that end at each
character, and the search carries only the best score and its number of
pieces.  Ties go to the longest last piece, and a character that no piece
covers costs ten more than the worst piece and counts once for each of its
bytes, as in the Hugging Face ``Unigram`` model with byte fallback.

No piece reaches over the start of a word (pieces that mark a space do so at
their front), so words are counted one by one, and each distinct word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tickline.llm.tables import batched, documents, id_and_text, original_id, rows

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 300_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model with their scores, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte)
    return [
        (model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not any(f(i) for f in special)
    ]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; null and empty texts have none.

    Spaces are marked, and one is put before the text.
    """
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in vocabulary):
        raise ValueError("a piece reaches over the start of a word")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        known = WordCounts(shared.value)
        for doc_id, text in rows(batches):
            yield doc_id, known.total(text.decode())

    return (
        id_and_text(docs)
        .mapInArrow(lambda batches: batched(counts(batches), schema), "doc_id long, n_tokens long")
        .withColumn("doc_id", original_id())
    )


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document under the pieces of ``piece_bpe_32k.model``."""
    return count_tokens(documents(spark, root), read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


class WordCounts(dict):
    """Number of pieces of each word, found when first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def total(self, text: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        return sum(map(self.__getitem__, _WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else 0

    def __missing__(self, word: str) -> int:
        scores, counts, done = [0.0], [0], 0

        def close(end: int) -> None:
            """Fill in characters that no piece covers."""
            while len(scores) < end:
                scores.append(scores[-1] + self.unknown)
                counts.append(counts[-1] + len(word[len(scores) - 2].encode()))

        best, n, alone = None, 0, False
        for last, (length, score) in self.pieces.iter(word):
            if last + 1 != done:
                self._settle(word, scores, counts, done, best, n, alone)
                close(last + 1)
                best, n, alone, done = None, 0, False, last + 1
            total = scores[done - length] + score
            if best is None or total > best:
                best, n = total, counts[done - length] + 1
            alone = alone or length == 1
        self._settle(word, scores, counts, done, best, n, alone)
        close(len(word) + 1)
        self[word] = counts[-1]
        return counts[-1]

    def _settle(self, word: str, scores: list, counts: list, end: int, best: float | None, n: int, alone: bool) -> None:
        """Append the best way to reach ``end``: the best piece or, where no piece is that character alone, an unknown one."""
        if not end:
            return
        unknown = scores[end - 1] + self.unknown
        if not alone and unknown > best:
            best, n = unknown, counts[end - 1] + len(word[end - 1].encode())
        scores.append(best)
        counts.append(n)
