"""Byte-level BPE encoding and decoding with shared work between words.

The encoding of a prefix of a word is fixed by its last token alone: cut that token off
and what is left is again a prefix with its own last token. So the distinct words of a
batch are laid out as a trie and walked depth first, every node gets the last token of
the string it spells, and words that begin alike share those states. A token fits at a
node only if BPE would keep it apart from the last token before it, which is decided by
undoing merges on both sides of the seam.

Documents never leave their partition; a task holds the vocabulary (its size is fixed)
and a bounded memo of words it has encoded.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import broadcast_model, read_table

# The split pattern of byte-level BPE vocabularies.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same split for texts of these characters only, spelt out in ranges: it runs twice as fast.
LATIN_TEXT = r"[\t-\r -~À-ÖØ-öø-ÿ]*"
LATIN_WORDS = (
    r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\sA-Za-zÀ-ÖØ-öø-ÿ0-9]+|\s+(?!\S)|\s+"
)
MEMO_WORDS = 400_000  # words a task remembers before it starts afresh
MEMO_WORD_CHARS = 64  # longer words are encoded each time they are met
MEMO_SEAMS = 1_000_000  # token pairs a task remembers
CHUNK_CHARS = 2_000_000  # texts whose words share one trie


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def shared_prefixes(words: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    """The distinct words as a trie in depth-first order: each word with the number of
    leading bytes it shares with the word before it (the depth of their common node)."""
    before = b""
    for word in sorted(set(words)):
        depth = 0
        for a, b in zip(before, word):
            if a != b:
                break
            depth += 1
        yield word, depth
        before = word


class BpeVocabulary:
    """Tokens and merges of a byte-level BPE vocabulary."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.ids = tokens
        self.special = special
        self.bytes = [b""] * (1 + max([*tokens.values(), *special.values()]))
        for token, i in tokens.items():
            self.bytes[i] = token
        for text, i in special.items():
            self.bytes[i] = text.encode()
        self.merged = {}  # two tokens -> how early they merge
        self.made = {i: -1 for i in tokens.values()}  # token -> how early it is made; -1: a byte
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            a, b, whole = tokens[left], tokens[right], tokens[left + right]
            self.merged[a, b] = rank
            if whole in self.halves:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.made[whole], self.halves[whole] = rank, (a, b)
        lengths: dict[bytes, set[int]] = {}  # last three bytes -> lengths of the tokens that end in them
        for token in tokens:
            if len(token) > 2:
                lengths.setdefault(token[-3:], set()).add(len(token))
        self.lengths = {end: (*sorted(n, reverse=True), 2, 1) for end, n in lengths.items()}
        self.seams: dict[tuple[int, int], bool] = {}
        self.own: dict[int, bool] = {}

    @classmethod
    def from_json(cls, text: str) -> BpeVocabulary:
        """Read the ``tokenizer.json`` format: a BPE model over the byte alphabet."""
        spec = json.loads(text)
        alphabet = byte_alphabet()

        def raw(token: str) -> bytes:
            return bytes(alphabet[c] for c in token)

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        return cls(tokens, [(raw(a), raw(b)) for a, b in merges], special)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves these neighbours as they are when it encodes both together.

        Undo the merges next to the seam, latest first. If the two tokens then facing each
        other merge earlier than what was undone, BPE would have joined them across the seam.
        """
        if len(self.seams) > MEMO_SEAMS:
            self.seams.clear()
        pair = left, right
        self.seams[pair] = self.merged.get(pair) is None and self._never_cross(left, right)
        return self.seams[pair]

    def stands_alone(self, token: int) -> bool:
        """Whether a word that spells this token is encoded as the token itself."""
        if token not in self.own:
            halves = self.halves.get(token)
            self.own[token] = halves is None or (
                all(map(self.stands_alone, halves)) and self._never_cross(*halves)
            )
        return self.own[token]

    def _never_cross(self, left: int, right: int) -> bool:
        """Undo the merges of two tokens next to their seam; false if a merge across it comes first."""
        while self.made[left] >= 0 or self.made[right] >= 0:
            if self.made[left] > self.made[right]:
                before, left = self.made[left], self.halves[left][1]
            else:  # of equal merges the one further left comes first
                before, right = self.made[right] + 1, self.halves[right][0]
            if self.merged.get((left, right), before) < before:
                return False
        return True

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Token ids of each distinct word, each trie node visited once."""
        ids, lengths, seams = self.ids, self.lengths, self.seams
        last: list[int] = [-1]  # last token of the prefix of each length on the path
        for word, depth in shared_prefixes(words):
            del last[depth + 1 :]
            for end in range(depth + 1, len(word) + 1):
                for n in lengths.get(word[end - 3 : end] if end > 2 else b"", (2, 1)):
                    if n > end or (token := ids.get(word[end - n : end])) is None:
                        continue
                    if n == end:
                        fits = self.stands_alone(token)
                    elif (fits := seams.get((last[end - n], token))) is None:
                        fits = self.stay_apart(last[end - n], token)
                    if fits:
                        last.append(token)
                        break
                else:
                    raise ValueError(f"no token of the vocabulary ends {word[:end]!r}")
            found, end = [], len(word)
            while end:
                found.append(last[end])
                end -= len(self.bytes[last[end]])
            yield word, found[::-1]


def in_chunks(texts: pa.Array, chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``chars`` characters (a longer text is a list of its own)."""
    chunk, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if chunk and size + len(text) > chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def word_splitter() -> Callable[[str], list[str]]:
    """The function that cuts a text into the words that BPE never merges across."""
    latin, latin_words = re.compile(LATIN_TEXT).fullmatch, re.compile(LATIN_WORDS).findall
    any_words = regex.compile(WORD_PATTERN).findall
    return lambda text: latin_words(text) if latin(text) else any_words(text)


class TextEncoder:
    """Encodes lists of whole texts, remembering a bounded number of words."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.vocabulary = vocabulary
        self.words = word_splitter()
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.memo: dict[str, bytes] = {}  # word -> its ids as 32-bit integers

    def split(self, text: str) -> list[str]:
        """The words of a text; the string of a special token is a word of its own."""
        if not self.special:
            return self.words(text)
        parts = self.special.split(text)
        words = self.words(parts[0])
        for special, part in zip(parts[1::2], parts[2::2]):
            words += [special, *self.words(part)]
        return words

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.split(text) for text in texts]
        new = set().union(*split).difference(self.memo)
        if len(self.memo) + len(new) > MEMO_WORDS:
            new = set().union(*split)
            self.memo = {}
        self.memo |= {text: array("i", [i]).tobytes() for text, i in self.vocabulary.special.items()}
        plain = (w.encode() for w in new.difference(self.vocabulary.special))
        self.memo |= {w.decode(): array("i", ids).tobytes() for w, ids in self.vocabulary.encode_words(plain)}
        known = self.memo.__getitem__
        encoded = [np.frombuffer(b"".join(map(known, words)), np.int32) for words in split]
        for word in [w for w in new if len(w) > MEMO_WORD_CHARS]:
            del self.memo[word]
        return encoded


def encode(docs: DataFrame, vocabulary: BpeVocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as ``ids_col`` (array<int>).

    A special token's string inside a text becomes that token. A null or empty text gives
    an empty array. A column already called ``ids_col`` is replaced; all others stay.
    """
    shipped = broadcast_model(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(shipped())
        for texts in batches:
            ids, ends = [], [0]
            for chunk in in_chunks(texts):
                for found in encoder(chunk):
                    ids.append(found)
                    ends.append(ends[-1] + len(found))
            yield pa.ListArray.from_arrays(np.array(ends, np.int32), np.concatenate([np.empty(0, np.int32), *ids]))

    return docs.withColumn(ids_col, encoded(F.coalesce(F.col(text_col), F.lit(""))))


def decode(docs: DataFrame, vocabulary: BpeVocabulary, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the token ids spell as ``text_col``; a null array gives null.

    Bytes that are no valid UTF-8 (only possible for ids that no text encodes to) become
    the replacement character.
    """
    shipped = broadcast_model(docs.sparkSession, vocabulary.bytes)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelling = shipped().__getitem__
        for rows in batches:
            yield pa.array(
                (
                    b"".join(map(spelling, row.values.to_numpy().tolist())).decode("utf-8", "replace")
                    if row.is_valid
                    else None
                    for row in rows
                ),
                pa.string(),
            )

    return docs.withColumn(text_col, decoded(F.col(ids_col)))


def read_vocabulary(path: str) -> BpeVocabulary:
    """Load a vocabulary file on the driver; tasks get it by broadcast, not from their disks."""
    with open(path, encoding="utf-8") as file:
        return BpeVocabulary.from_json(file.read())


def run_encode_documents(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded text."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = read_vocabulary(path)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(docs, vocabulary).drop("text"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
