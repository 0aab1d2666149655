"""Near-duplicate documents by SimHash, found by hashing balls around fingerprints.

Two fingerprints that differ in few bits meet halfway: if both list every variant within
half the distance, some variant is on both lists. For an odd distance the 64 bits are
parted in three blocks and each block is left out in turn; one of them holds a differing
bit, so the rest differs by an even number at most. With a distance of three that makes
132 variants for each distinct fingerprint instead of the thousands of a full ball.

Copies share a fingerprint and take part once, so a text that fills a third of the
corpus adds one fingerprint. Fingerprints that collide on a variant are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import read_table
from ledgerlens.session import ensure_checkpoint_dir

HASH_SEED = 42
BITS_SET = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a UTF-8 text: each bit as in most of its shingles' hashes.

    A-Z are lower-cased, words are split at ASCII white space, and a text with fewer words
    than a shingle is one shingle. A text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(HASH_SEED)))
    columns = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BITS_SET for i in range(8)])
    return int.from_bytes(np.packbits(2 * counts > len(columns)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle_words: int, text_col: str = "text") -> DataFrame:
    """Add the SimHash of every whole text as the long column ``fingerprint``; null counts as empty."""

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((simhash(text.as_py(), shingle_words) for text in texts), pa.int64())

    return docs.withColumn("fingerprint", fingerprint(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))


def ball_masks(max_bits: int) -> list[tuple[int, int]]:
    """The variants to list for each fingerprint, as (bits to keep, bits to flip)."""
    blocks = [range(0, 21), range(21, 42), range(42, 64)] if max_bits % 2 else [range(0)]
    masks = []
    for left_out in blocks:
        kept = [i for i in range(64) if i not in left_out]
        keep = sum(1 << i for i in kept)
        masks += [
            (keep, sum(1 << i for i in flipped))
            for n in range(max_bits // 2 + 1)
            for flipped in combinations(kept, n)
        ]
    return [tuple(x - (1 << 64) if x >> 63 else x for x in mask) for mask in masks]


def joined_within(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one bucket as all their close pairs would.

    Walks from each fingerprint to those near it and ties all it reaches to the first, so
    a bucket of n gives at most n - 1 links, not one for every pair.
    """
    links, rest = [], np.unique(members)
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            near = np.bitwise_count((rest ^ reached.pop()).view(np.uint64)) <= max_bits
            reached += list(rest[near])
            links += [(first, x) for x in rest[near]]
            rest = rest[~near]
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints whose components are those of all
    pairs that differ in ``max_bits`` bits or fewer."""
    masks = F.array(*(F.struct(F.lit(k).alias("keep"), F.lit(f).alias("flip")) for k, f in ball_masks(max_bits)))
    variants = fingerprints.select("fingerprint", F.explode(masks).alias("m")).select(
        F.col("fingerprint").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("variant"), "fingerprint"
    )

    def collide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = members = np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is None:
                cut = len(keys)
            else:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                members = np.concatenate([members, batch.column(1).to_numpy()])
                cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last bucket may go on
            starts = np.flatnonzero(np.diff(keys[:cut], prepend=keys[:1] - 1))
            ends = np.append(starts[1:], cut)
            shared = ends - starts > 1
            links = [x for s, e in zip(starts[shared], ends[shared]) for x in joined_within(members[s:e], max_bits)]
            keys, members = keys[cut:], members[cut:]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (
        variants.repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(collide, "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, its ``fingerprint`` (long) and its ``component_id``.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or fewer; a
    component is named after the smallest id in it. Repeated rows stay repeated. Rows
    without an id take part; a component of such rows only has no name. All texts without
    words have fingerprint zero and are linked like any others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprint(docs.select(id_col, text_col), shingle_words, text_col).drop(text_col).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    links = fingerprint_links(classes.select("fingerprint"), max_bits).checkpoint()  # read several times below
    components = connected_components(links)
    linked = components.join(classes, F.col("node") == F.col("fingerprint"))
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = components.join(names, "component").select(F.col("node").alias("fingerprint"), "component_id")
    classes = classes.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The documents with one of every near-duplicate component: the one with the smallest id.

    All columns stay. Of repeated rows with that id and text one stays; a component whose
    rows all lack an id keeps one of them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    components = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits).checkpoint())
    # ids can be missing or shared by unrelated texts, so components go by their fingerprints here
    kept = (
        classes.join(components, F.col("fingerprint") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "fingerprint").alias("component"))
        .agg(F.min(F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "fingerprint")).alias("first"))
        .select(F.col("first.first_id").alias("kept_id"), F.col("first.fingerprint").alias("kept_print"))
    )
    marked = with_fingerprint(docs, shingle_words)
    return (
        marked.join(
            kept,
            F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("fingerprint") == F.col("kept_print")),
            "left_semi",
        )
        .dropDuplicates(["doc_id", "fingerprint"])
        .select(*docs.columns)
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents: shingles of three words, three bits apart."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
