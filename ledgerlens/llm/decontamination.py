"""Finding benchmark items inside training documents.

The benchmark is held as an inverted index with BM25 weights. Every passage of every
document is a query against it. An item's weights are scaled to sum to one, so a score is
the share of the item that the passage holds, and the retrieval threshold means the same
for short and long items. Block-max WAND skips items, and whole blocks of them, whose
highest possible score is too low. What it retrieves is verified by how many words of the
question and of the answer the passage holds in their order, so that items with a few words
changed, added or left out are found as well.

Documents stay in their partition. The benchmark is broadcast in shards of a fixed number
of items, one pass over the documents for each shard.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import ceil, log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerlens.llm.tables import broadcast_model, read_table

BLOCK_ITEMS = 32  # neighbouring items that share one upper bound for each term
SHARD_ITEMS = 20_000
K1, B = 1.2, 0.75

words_of = re.compile(r"\w+").findall


def split_item(text: str) -> tuple[list[str], list[str]]:
    """The words of an item's question and of its answer, which is its last sentence.

    An item of one sentence is all question.
    """
    sentences = [w for w in map(words_of, re.split(r"(?<=[.!?])\s+|\n+", text.lower())) if w]
    return [w for s in sentences[:-1] or sentences for w in s], sentences[-1] if len(sentences) > 1 else []


def overlap(part: list[str], words: list[str]) -> float:
    """The share of a part's words that occur in a passage in the same order; 1 for an empty part.

    This is their longest common subsequence. Each bit of ``missing`` is a word of the part,
    and one addition takes a word of the passage into account for all of them.
    """
    places: dict[str, int] = {}
    for i, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << i
    whole = missing = (1 << len(part)) - 1
    for word in words:
        found = missing & places.get(word, 0)
        missing = (missing + found | missing - found) & whole
    return (len(part) - missing.bit_count()) / len(part) if part else 1.0


class WordStatistics(NamedTuple):
    """What BM25 needs to know of a whole benchmark."""

    items: int
    average_words: float
    found_in: dict[str, int]  # how many items hold each word


class BenchmarkIndex:
    """An inverted index of benchmark items, numbered in the order given.

    ``statistics`` are those of the whole benchmark if ``texts`` is a part of it.
    """

    def __init__(self, texts: list[str], threshold: float, statistics: WordStatistics | None = None):
        self.threshold = threshold
        self.items = [split_item(text) for text in texts]
        terms = [Counter(question + answer) for question, answer in self.items]
        self.longest = max((sum(t.values()) for t in terms), default=0)
        if statistics is None:
            average = sum(sum(t.values()) for t in terms) / max(len(terms), 1)
            statistics = WordStatistics(len(terms), average, Counter(t for item in terms for t in item))
        n_items, average, found_in = statistics
        idf = {t: log(1 + (n_items - n + 0.5) / (n + 0.5)) for t, n in found_in.items()}
        self.postings: dict[str, list[tuple[int, float]]] = {}
        for i, item in enumerate(terms):
            norm = K1 * (1 - B + B * sum(item.values()) / average)
            weights = {t: idf[t] * n * (K1 + 1) / (n + norm) for t, n in item.items()}
            total = sum(weights.values())
            for t, weight in weights.items():
                self.postings.setdefault(t, []).append((i, weight / total))
        self.highest = {t: max(w for _, w in found) for t, found in self.postings.items()}
        self.block_highest: dict[tuple[str, int], float] = {}
        for t, found in self.postings.items():
            for i, w in found:
                key = t, i // BLOCK_ITEMS
                self.block_highest[key] = max(self.block_highest.get(key, 0), w)
        # Terms of few items decide whether an item can be reached at all; common ones are taken as given.
        few = max(1, len(terms) // 50)
        self.telling = {t: found for t, found in self.postings.items() if len(found) <= few}
        self.given = [0.0] * len(terms)
        for t, found in self.postings.items():
            if len(found) > few:
                for i, w in found:
                    self.given[i] += w

    def reachable(self, words: set[str]) -> bool:
        """Whether any item could score high enough if the words held every common term."""
        scores: dict[int, float] = {}
        for t in self.telling.keys() & words:
            for i, w in self.telling[t]:
                scores[i] = scores.get(i, self.given[i]) + w
        return any(score >= self.threshold for score in scores.values()) or max(self.given) >= self.threshold

    def retrieve(self, words: set[str]) -> dict[int, float]:
        """All items that score at least the threshold for a passage, by block-max WAND."""
        cursors = [[self.postings[t][0][0], 0, t] for t in self.postings.keys() & words]  # item, place, term
        found = {}

        def advance(cursor: list, item: int) -> None:
            postings = self.postings[cursor[2]]
            while cursor[1] < len(postings) and postings[cursor[1]][0] < item:
                cursor[1] += 1
            cursor[0] = postings[cursor[1]][0] if cursor[1] < len(postings) else len(self.items)

        while True:
            cursors = sorted(c for c in cursors if c[0] < len(self.items))
            bound, pivot = 0.0, None
            for n, cursor in enumerate(cursors):
                bound += self.highest[cursor[2]]
                if bound >= self.threshold:
                    pivot = cursor[0]
                    break
            if pivot is None:
                return found
            while n + 1 < len(cursors) and cursors[n + 1][0] == pivot:
                n += 1
            block = pivot // BLOCK_ITEMS
            if sum(self.block_highest.get((c[2], block), 0) for c in cursors[: n + 1]) < self.threshold:
                after = cursors[n + 1][0] if n + 1 < len(cursors) else len(self.items)
                for cursor in cursors[: n + 1]:
                    advance(cursor, min((block + 1) * BLOCK_ITEMS, after))
            elif cursors[0][0] == pivot:
                score = sum(self.postings[c[2]][c[1]][1] for c in cursors[: n + 1])
                if score >= self.threshold:
                    found[pivot] = score
                for cursor in cursors[: n + 1]:
                    advance(cursor, pivot + 1)
            else:
                for cursor in cursors[: n + 1]:
                    advance(cursor, pivot)

    def search(self, text: str, min_question: float, min_answer: float) -> dict[int, tuple[float, float, float]]:
        """The items that a document holds: best score, overlap of the question and of the answer.

        Passages are twice as long as the longest item and start at every such length, so
        each item that occurs lies whole in one of them.
        """
        words = words_of(text.lower())
        found: dict[int, tuple[float, float, float]] = {}
        if not self.longest or not self.reachable(set(words)):
            return found
        for start in range(0, max(len(words) - self.longest, 1), self.longest):
            passage = words[start : start + 2 * self.longest]
            terms = set(passage)
            if not self.reachable(terms):
                continue
            for item, score in self.retrieve(terms).items():
                question, answer = (overlap(part, passage) for part in self.items[item])
                if question >= min_question and answer >= min_answer:
                    found[item] = max(found.get(item, (0, 0, 0)), (score, question, answer))
        return found


def find_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.6,
    min_question: float = 0.75,
    min_answer: float = 0.5,
    id_col: str = "doc_id",
    shard_items: int = SHARD_ITEMS,
) -> DataFrame:
    """One row for each document and benchmark item it holds, with the scores of its best passage.

    ``benchmark`` has ``item_id`` and ``text``. Case, punctuation and white space don't
    count. Null or empty texts and items match nothing; repeated rows and items repeat. A
    benchmark of more than ``shard_items`` is searched in parts, with the weights of the whole.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", "text")
    shards = max(1, ceil(items.count() / shard_items))
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    kind = f"array<struct<item_id: {item_type}, score: double, question_overlap: double, answer_overlap: double>>"
    arrow_kind = to_arrow_type(DataType.fromDDL(kind))

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([words_of(text.as_py().lower()) for text in texts], pa.list_(pa.string()))

    held = items.select("item_id", "text", split("text").alias("words")).where(F.size("words") > 0)
    n_items, average = held.agg(F.count("*"), F.avg(F.size("words"))).first()
    held = held.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)))
    terms = held.select("shard", F.explode(F.array_distinct("words")).alias("word"))
    found_in = terms.groupBy("word").agg(F.count("*").alias("n"), F.collect_set("shard").alias("shards"))

    def search_shard(shard: int) -> DataFrame:
        rows = held.where(F.col("shard") == shard).select("item_id", "text").collect()
        ids = [r["item_id"] for r in rows]
        known = {r["word"]: r["n"] for r in found_in.where(F.array_contains("shards", F.lit(shard).cast("long"))).collect()}
        statistics = WordStatistics(n_items, average or 0.0, known)
        shipped = broadcast_model(spark, BenchmarkIndex([r["text"] for r in rows], threshold, statistics))

        @F.arrow_udf(kind)
        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = shipped()
            names = ("item_id", "score", "question_overlap", "answer_overlap")
            for texts in batches:
                found = [index.search(text.as_py(), min_question, min_answer) for text in texts]
                yield pa.array([[dict(zip(names, (ids[i], *x))) for i, x in f.items()] for f in found], arrow_kind)

        return docs.select(id_col, F.explode(search(F.coalesce("text", F.lit("")))).alias("m")).select(id_col, "m.*")

    return reduce(DataFrame.union, map(search_shard, range(shards)))


def run_find_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, to be kept out of training."""
    return find_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
