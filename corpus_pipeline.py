"""Preparing a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, is written as Parquet and read
again, so a lost executor costs one stage's work at most. All stages but the last give the
columns of the documents table.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, decontamination, language, simhash, substring_dedup
from ledgerlens.llm.tables import read_table
from ledgerlens.session import ensure_checkpoint_dir

LEAST_LANGUAGE_SCORE = 0.05  # a text that shares hardly any n-gram with its closest language has none


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labels know."""
    profiles = language.learn_profiles(docs.where(~language.held_out()))
    found = language.identify_languages(docs, profiles)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group whose SimHashes are three bits apart or less."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere out of the texts.

    The rest of a character that a cut went through is dropped. A document of which nothing
    is left stays, with an empty text.
    """
    cut = substring_dedup.remove_repeated_passages(docs, match_bytes=200)

    @F.arrow_udf("string")
    def whole_characters(texts: pa.Array) -> pa.Array:
        return pa.array((text.as_py().decode("utf-8", "ignore") for text in texts), pa.string())

    changed = F.size("removed_spans") > 0
    cut = cut.withColumn("text", F.when(changed, whole_characters("kept_bytes")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return cut.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items.

    They are found again by their text, as ids can be missing or shared with clean documents.
    """
    marked = docs.withColumn("_digest", F.sha2("text", 256))
    found = decontamination.find_contaminated(marked, read_table(spark, sf_dir, "benchmark"), id_col="_digest")
    return marked.join(found.select("_digest").distinct(), "_digest", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, checked by decoding them again."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("decodes_to_text")
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_near_duplicate),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; results lie in the session's shared folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
