"""Counting tokens under a unigram language model without building the tokens.

A unigram model cuts a word into the pieces with the highest total log-probability. The
best score of a prefix does not depend on what follows, so the distinct words of a batch
are laid out as a trie, the forward scores run down each branch once, and only the count
at a word's last node is kept. Documents stay in their partition.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import MEMO_WORD_CHARS, MEMO_WORDS, in_chunks, read_vocabulary, shared_prefixes, word_splitter
from ledgerlens.llm.tables import broadcast_model, read_table


class UnigramModel:
    """Pieces with their log-probabilities; every single byte must be a piece."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        lengths: dict[bytes, set[int]] = {}  # last three bytes -> lengths of the pieces that end in them
        for piece in scores:
            if len(piece) > 2:
                lengths.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths = {end: (1, 2, *sorted(n)) for end, n in lengths.items()}

    @classmethod
    def from_ranks(cls, pieces: Iterable[bytes]) -> UnigramModel:
        """A model for a vocabulary listed from frequent to rare that has no probabilities of
        its own: by Zipf's law a piece is as likely as its rank is small."""
        pieces = list(pieces)
        total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
        return cls({piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)})

    def count_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
        """The number of pieces in the best cut of each distinct word; of equally good cuts
        the one with fewer pieces counts."""
        scores, lengths = self.scores, self.lengths
        best: list[tuple[float, int]] = [(0.0, 0)]  # score and minus the pieces, by prefix length on the path
        for word, depth in shared_prefixes(words):
            del best[depth + 1 :]
            for end in range(depth + 1, len(word) + 1):
                found = (-math.inf, 0)
                for n in lengths.get(word[end - 3 : end] if end > 2 else b"", (1, 2)):
                    if n <= end and (score := scores.get(word[end - n : end])) is not None:
                        before, pieces = best[end - n]
                        found = max(found, (before + score, pieces - 1))
                best.append(found)
            yield word, -best[-1][1]


class TokenCounter:
    """Counts the tokens of whole texts, remembering a bounded number of words."""

    def __init__(self, model: UnigramModel):
        self.model, self.words = model, word_splitter()
        self.memo: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> list[int]:
        split = [self.words(text) for text in texts]
        new = set().union(*split).difference(self.memo)
        if len(self.memo) + len(new) > MEMO_WORDS:
            new, self.memo = set().union(*split), {}
        self.memo |= {w.decode(): n for w, n in self.model.count_words(w.encode() for w in new)}
        counts = [sum(map(self.memo.__getitem__, words)) for words in split]
        for word in [w for w in new if len(w) > MEMO_WORD_CHARS]:
            del self.memo[word]
        return counts


def count_tokens(docs: DataFrame, model: UnigramModel, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text as ``count_col`` (long).

    A null or empty text has none. A column already called ``count_col`` is replaced.
    """
    shipped = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = TokenCounter(shipped())
        for texts in batches:
            yield pa.array([n for chunk in in_chunks(texts) for n in count(chunk)], pa.int64())

    return docs.withColumn(count_col, counted(F.coalesce(F.col(text_col), F.lit(""))))


def run_token_counts(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Tokens of every document, to plan a training mix by tokens instead of bytes."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = read_vocabulary(path).ids
    model = UnigramModel.from_ranks(sorted(tokens, key=tokens.get))
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    counted = count_tokens(docs, model)
    return counted.select("doc_id", "lang", "source", F.length("text").cast("long").alias("n_chars"), "n_tokens")
