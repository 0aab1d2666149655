"""Removing long passages that occur more than once in a corpus, to the byte.

A byte goes if it lies in a string of ``match_bytes`` bytes that starts anywhere else too.
Sorting every suffix of a corpus would move many times its size, so only suffixes that can
have a twin are sorted:

1. Every window of ``match_bytes`` bytes is represented by its anchor, the substring with
   the smallest hash in it. Neighbouring windows mostly share one, so a text has an anchor
   every hundred bytes or so, and equal windows have equal anchors at equal places.
2. Anchors are counted over the corpus. One that occurs once has no repeated window. If all
   occurrences have the same surroundings, all their windows are repeated.
3. Where surroundings differ, as at the ends of a copied passage, one example of each is
   fetched, and a suffix sort decides which of its windows are repeated.
4. The edges of a passage that very many documents quote have too many surroundings to be
   sorted in one task. Their windows are counted one by one over all tasks instead.

Counting combines in each task, so copies and passages found in a large share of the
documents do not gather in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.suffixes import HashedText, repeated_suffixes
from ledgerlens.llm.tables import read_table
from ledgerlens.session import ensure_checkpoint_dir

PIECE_BITS = 17  # longer texts are searched in pieces of so many windows, as a power of two
SORT_BYTES = 500_000  # bytes of surroundings that are prepared at a time, if no anchor has more
SORT_WINDOWS = 50_000  # windows sorted at a time, if no place in an anchor's windows has more
SORTED_TOGETHER = 10_000  # occurrences of an anchor up to which its surroundings go to one task
TEXT_KEY = ["_text_hash", "_text_hash_2"]


def _scramble(hashes: np.ndarray) -> np.ndarray:
    """Spread polynomial hashes evenly, so that the smallest one is a fair choice."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def find_anchors(data: np.ndarray, match_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: start, windows, place of the anchor in the run, hash of
    the anchor, hash of all bytes that the run's windows cover."""
    anchor_bytes = match_bytes // 4
    span = match_bytes - anchor_bytes + 1  # places for an anchor in a window
    nothing = np.empty(0, np.int64)
    found = [(nothing, nothing, nothing, nothing.view(np.uint64), nothing.view(np.uint64))]
    for begin in range(0, len(data) - match_bytes + 1, 1 << PIECE_BITS):
        text = HashedText(data[begin : begin + (1 << PIECE_BITS) + match_bytes - 1])
        places = np.arange(len(text.data) - anchor_bytes + 1)
        grams = _scramble(text.hashes(places, anchor_bytes))
        # the smallest hash, and of equal ones the leftmost
        least = (grams >> np.uint64(PIECE_BITS + 1) << np.uint64(PIECE_BITS + 1)) | places.astype(np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if span > width:
            least = np.minimum(least[: width - span], least[span - width :])
        starts = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        windows = np.diff(starts, append=len(least))
        anchors = (least[starts] & np.uint64((2 << PIECE_BITS) - 1)).astype(np.int64)
        around = _scramble(text.hashes(starts, windows + match_bytes - 1) + windows.astype(np.uint64))
        found.append((starts + begin, windows, anchors - starts, grams[anchors], around))
    return tuple(np.concatenate(x) for x in zip(*found))


def _anchor_rows(texts: DataFrame, match_bytes: int) -> DataFrame:
    names = [*TEXT_KEY, "start", "windows", "place", "anchor", "around"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch.slice(i, 500)
                found = [find_anchors(np.frombuffer(t.as_buffer(), np.uint8), match_bytes) for t in some.column(2)]
                sizes = [len(x[0]) for x in found]
                keys = [np.repeat(some.column(c).to_numpy(), sizes) for c in (0, 1)]
                start, windows, place, anchor, around = (np.concatenate(x) for x in zip(*found))
                columns = [*keys, *(x.astype(np.int32) for x in (start, windows, place))]
                columns += [x.view(np.int64) for x in (anchor, around)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    schema = "_text_hash long, _text_hash_2 long, start int, windows int, place int, anchor long, around long"
    return texts.mapInArrow(rows, schema)


def _repeated_windows(examples: DataFrame, match_bytes: int) -> DataFrame:
    """Decide by suffix sort which windows of the example surroundings are repeated.

    Gives ranges of windows, ``first`` to before ``end``, counted from the run's start.
    """

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None and len(batch):
                held.append(batch)
                size += batch.nbytes
            if held and (batch is None or size > SORT_BYTES):
                table = pa.Table.from_batches(held).combine_chunks()
                anchors = table["anchor"].to_numpy()
                cut = len(anchors) if batch is None else int(np.searchsorted(anchors == anchors[-1], True))
                held, size = table.slice(cut).to_batches(), 0
                if cut:
                    yield _sort_examples(table.slice(0, cut), match_bytes)

    return (
        examples.repartition("anchor")
        .sortWithinPartitions("anchor", "around")
        .mapInArrow(sort, "anchor long, around long, first int, end int")
    )


def _counted_windows(examples: DataFrame, match_bytes: int) -> DataFrame:
    """The ranges of `_repeated_windows`, found by counting the digests of all windows.

    The digests are cryptographic and have 128 bits, so equal ones mean equal bytes.
    """
    names = ["window", "anchor", "around", "times", "nth"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                some = batch.slice(i, 1000)
                sizes = some["windows"].to_numpy()
                nth = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
                found = [
                    blake2b(data[j : j + match_bytes], digest_size=16).digest()
                    for data, n in zip(some["bytes"].to_pylist(), sizes)
                    for j in range(n)
                ]
                repeated = [np.repeat(some[c].to_numpy(), sizes) for c in ("anchor", "around", "times")]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *repeated, nth)], names)

    windows = examples.mapInArrow(digests, "window binary, anchor long, around long, times long, nth int")
    # an example can come twice, so rows alone don't count
    twice = (F.min("around") != F.max("around")) | (F.max("times") > 1)
    repeated = windows.groupBy("window").agg(twice.alias("twice")).where("twice").select("window")
    nths = F.col("nths")
    ranges = F.arrays_zip(
        F.filter(nths, lambda n: ~F.array_contains(nths, n - 1)).alias("first"),
        F.transform(F.filter(nths, lambda n: ~F.array_contains(nths, n + 1)), lambda n: n + 1).alias("end"),
    )
    return (
        windows.join(repeated, "window")
        .groupBy("anchor", "around")
        .agg(F.sort_array(F.collect_set("nth")).alias("nths"))
        .select("anchor", "around", F.inline(ranges))
    )


def _sort_examples(table: pa.Table, match_bytes: int) -> pa.RecordBatch:
    anchor, around = table["anchor"].to_numpy(), table["around"].to_numpy()
    new = np.append(True, (np.diff(anchor) != 0) | (np.diff(around) != 0))  # an example can come twice
    table = table.filter(pa.array(new))
    anchor, around = anchor[new], around[new]
    windows, place = table["windows"].to_numpy().astype(np.int64), table["place"].to_numpy()
    text = HashedText(np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8))
    base = np.cumsum(windows + match_bytes - 1) - (windows + match_bytes - 1)
    row = np.repeat(np.arange(len(table), dtype=np.int32), windows)
    nth = np.arange(len(row), dtype=np.int32)
    nth -= np.repeat((np.cumsum(windows) - windows).astype(np.int32), windows)
    # windows can only be equal if the same anchor stands at the same place in them
    group = (np.cumsum(np.append(0, np.diff(anchor) != 0)) * (match_bytes + 1) + place).astype(np.int32)[row]
    group -= nth
    by_group = np.argsort(group, kind="stable").astype(np.int32)
    repeated = np.zeros(len(row), bool)
    ends = np.append(np.flatnonzero(np.diff(group[by_group])) + 1, len(row))
    done = 0
    while done < len(row):  # whole groups at a time, so that memory doesn't grow with their number
        end = int(ends[min(np.searchsorted(ends, done + SORT_WINDOWS), len(ends) - 1)])
        some = by_group[done:end]
        repeated[some] = repeated_suffixes(text, (base[row[some]] + nth[some]), group[some], match_bytes)
        done = end
    repeated |= (table["times"].to_numpy() > 1)[row]
    edge = np.flatnonzero(np.diff(repeated, prepend=False) | (nth == 0))
    length = np.diff(edge, append=len(row))
    edge, length = edge[repeated[edge]], length[repeated[edge]]
    columns = [anchor[row[edge]], around[row[edge]], nth[edge].astype(np.int32), (nth[edge] + length).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "around", "first", "end"])


def _cut_out(text: bytes, spans: list[dict] | None) -> tuple[bytes, list[dict]]:
    """The text without the spans, and the spans merged where they overlap or touch."""
    merged: list[dict] = []
    for span in sorted(spans or [], key=lambda s: s["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(dict(span))
    edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), merged


def remove_repeated_passages(docs: DataFrame, match_bytes: int = 200, text_col: str = "text") -> DataFrame:
    """Add ``kept_bytes`` (binary) and ``removed_spans`` (array of start and end byte) to the documents.

    Texts count as UTF-8 bytes; null counts as empty and loses nothing. Every copy of a
    repeated passage goes, the first one too. Cuts can fall inside a character. Repeated rows
    are copies of each other like any others. Columns of these two names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    columns = [c for c in docs.columns if c not in ("kept_bytes", "removed_spans")]
    docs = docs.select(*columns, F.xxhash64(text).alias(TEXT_KEY[0]), F.xxhash64(F.lit(1), text).alias(TEXT_KEY[1]))

    found = _anchor_rows(docs.select(*TEXT_KEY, text.cast("binary").alias("bytes")), match_bytes)
    counts = found.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high")
    )
    repeated = counts.where("n > 1").select(
        "anchor", (F.col("low") != F.col("high")).alias("differ"), (F.col("n") > SORTED_TOGETHER).alias("many")
    )
    # a text and a start determine the rest; grouping by them alone lets Spark split the join at popular anchors
    runs = (
        found.join(repeated, "anchor")
        .groupBy(*TEXT_KEY, "start")
        .agg(
            F.count("*").alias("copies"),
            *(F.first(c).alias(c) for c in ("windows", "place", "anchor", "around", "differ", "many")),
        )
        .checkpoint()
    )

    differing = runs.where("differ")
    places = (
        differing.groupBy("anchor", "around", "many")
        .agg(F.sum("copies").alias("times"), F.min(F.struct(*TEXT_KEY, "start", "windows", "place")).alias("at"))
        .select("anchor", "around", "many", "times", "at.*")
        .groupBy(*TEXT_KEY)
        .agg(F.collect_list(F.struct("anchor", "around", "many", "times", "start", "windows", "place")).alias("_places"))
    )
    schema = "anchor long, around long, many boolean, times long, windows int, place int, bytes binary"

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        types = [pa.int64()] * 2 + [pa.bool_(), pa.int64()] + [pa.int32()] * 2 + [pa.binary()]
        names = ["anchor", "around", "many", "times", "windows", "place", "bytes"]
        kinds = pa.schema(list(zip(names, types)))
        rows = []
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in TEXT_KEY))
            for key, text, places in zip(keys, batch.column(text_col), batch.column("_places")):
                if key in seen:  # a copy of a text that was read
                    continue
                seen.add(key)
                data = text.as_py().encode()
                for p in places.as_py():
                    start = p.pop("start")
                    rows.append(p | {"bytes": data[start : start + p["windows"] + match_bytes - 1]})
                    if len(rows) == 2_000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, kinds)

    examples = docs.join(places, TEXT_KEY).mapInArrow(fetch, schema)
    ranges = _repeated_windows(examples.where("not many"), match_bytes).union(
        _counted_windows(examples.where("many"), match_bytes)
    )
    whole = runs.where("not differ").select(*TEXT_KEY, "start", (F.col("start") + F.col("windows")).alias("end"))
    partly = differing.join(ranges, ["anchor", "around"]).select(
        *TEXT_KEY, (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("end")).alias("end")
    )
    spans = (
        whole.union(partly)
        .groupBy(*TEXT_KEY)
        .agg(F.collect_list(F.struct("start", (F.col("end") + match_bytes - 1).alias("end"))).alias("_spans"))
    )

    @F.arrow_udf("kept_bytes binary, removed_spans array<struct<start int, end int>>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, found in zip(texts, spans):
            a, b = _cut_out(text.as_py(), found.as_py())
            kept.append(a)
            removed.append(b)
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, span)], ["kept_bytes", "removed_spans"]
        )

    cut_docs = docs.join(spans, TEXT_KEY, "left").withColumn("_cut", cut(text.cast("binary"), "_spans"))
    return cut_docs.select(*columns, "_cut.kept_bytes", "_cut.removed_spans")


def run_remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur twice."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate("removed_spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_passages(docs, match_bytes=200).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.cast("long").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
