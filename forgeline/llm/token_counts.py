"""Counting the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character.
Dynamic programming keeps the best score up to there and its number of pieces. Ties go
to the longest last piece, and a character without a piece of its own costs the lowest
score less a penalty and counts as its UTF-8 bytes, both as the ``tokenizers`` library
has it. Text is cut before each space first, so counts of words are reused.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from forgeline.llm.tables import id_and_text, read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 300_000
MODEL_FILE = "piece_bpe_32k.model"


def unigram_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """Pieces and log-probabilities of a SentencePiece file.

    A unigram model's own scores are used. A BPE model only ranks its pieces by how common
    they are, so they get probabilities in proportion to 1 / rank (Zipf's law).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    if any(score < 0 and score != int(score) for _, score in pieces):
        return pieces
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return [(piece, -math.log(i + 1) - total) for i, (piece, _) in enumerate(pieces)]


@dataclass
class TokenCounter:
    """Counts the pieces of texts under a unigram vocabulary."""

    vocabulary: list[tuple[str, float]]
    counts: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in self.vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in self.vocabulary) - UNKNOWN_PENALTY

    def _pieces(self, word: str) -> int:
        scores, counts = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        done = 0

        def finish(upto: int) -> None:
            """Give ends that no single character piece reaches the unknown character."""
            nonlocal done
            while done < upto:
                done += 1
                if done not in single and scores[done - 1] + self.unknown > scores[done]:
                    scores[done] = scores[done - 1] + self.unknown
                    counts[done] = counts[done - 1] + len(word[done - 1].encode("utf-8", "surrogatepass"))

        single: set[int] = set()
        for last, (length, score) in self.automaton.iter(word):
            end = last + 1
            finish(end - 1)
            if length == 1:
                single.add(end)
            start = end - length
            if scores[start] + score > scores[end]:
                scores[end], counts[end] = scores[start] + score, counts[start] + 1
        finish(len(word))
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        total = 0
        for word in text.removeprefix(SPACE).split(SPACE):
            n = self.counts.get(word)
            if n is None:
                n = self._pieces(SPACE + word)
                if len(self.counts) >= CACHED_WORDS:
                    self.counts.clear()
                if len(word) < 100:
                    self.counts[word] = n
            total += n
        return total


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``n_tokens`` of every row; null and empty texts have no tokens."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(vocabulary)
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"].astype("Int64"), "n_tokens": [counter.count(t) for t in frame["text"]]})

    return id_and_text(docs, id_col, text_col).mapInPandas(count, "id long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document costs."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), unigram_vocabulary(path)).withColumnRenamed("id", "doc_id")
