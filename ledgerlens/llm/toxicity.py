"""Toxic text, told from ordinary text by which dictionary compresses it better.

Two zstandard dictionaries are trained, one on what labelled toxic documents say more often
than others and one on ordinary text. Every window of a document, a word long, is compressed
with both. A window that gets shorter with the toxic dictionary speaks for toxicity, also if
it only contains a known stem. How many such windows a document may have before it counts as
toxic is calibrated on labelled documents that neither dictionary has seen.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import broadcast_model, read_table
from ledgerlens.session import ensure_checkpoint_dir

THRESHOLD = 0.7  # the score from which a document counts as toxic
ORDINARY_BYTES, TOXIC_BYTES = 32_768, 1_024  # sizes of the dictionaries
DICTIONARY_WINDOWS = 20_000  # so many different windows, the most frequent ones, train a dictionary at most
LABELLED_ROWS = 50_000  # about so many labelled documents are learnt from, if there are more
CALIBRATION_ROWS = 20_000  # about so many different labelled texts calibrate the score, if there are more
LEAN = 4.0  # standard deviations by which a window is too frequent in toxic documents to be there by chance
WINDOW_BYTES = 40  # longer words are cut up
GAINS = (2, 3, 4)  # bytes saved by the toxic dictionary at which windows are counted
REMEMBERED = 200_000  # windows whose sizes a task keeps
PADDING = b" " * 24  # zstandard looks for no match in the last bytes of its input


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept for testing: a third of all rows, chosen by id alone."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def text_windows(text: str) -> list[bytes]:
    """The lower-case words of a text, long ones in pieces."""
    words = text.lower().encode().split()
    if max(map(len, words), default=0) <= WINDOW_BYTES:
        return words
    return [w[i : i + WINDOW_BYTES] for w in words for i in range(0, len(w), WINDOW_BYTES)]


def train_dictionary(counts: dict[bytes, int], size: int, together: int) -> bytes:
    """The content of a zstandard dictionary for windows that occur so many times.

    ``together`` windows make a sample. The dictionary's entropy tables are left out, since
    they change the size of windows that hold nothing of its content.
    """
    windows = [b" " + w + b" " for w, n in sorted(counts.items()) for _ in range(n)]
    random.Random(1).shuffle(windows)
    samples = [b"".join(windows[i : i + together]) for i in range(0, len(windows), together)]
    samples *= 1 + 1000 // len(samples)  # the training refuses small inputs
    trained = zstandard.train_dictionary(size, samples).as_bytes()
    return trained.split(b"\x01\0\0\0\x04\0\0\0\x08\0\0\0", 1)[-1]  # the offsets that end the tables


class WindowSizes:
    """Compares the compressed sizes of windows under two dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = self._compressor(ordinary), self._compressor(toxic)
        self.frame = len(self.toxic.compress(b" \0" + PADDING)) - 1  # the size of a window but for its bytes
        self.known: dict[bytes, int] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(
            6, dict_size=len(content), source_size=64, min_match=4, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)

    def features(self, text: str) -> list[float]:
        """What the toxic dictionary saves on the windows of a text."""
        windows = text_windows(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        gains = []
        for window in windows:
            gain = self.known.get(window)
            if gain is None:
                padded = b" " + window + PADDING
                size, gain = len(self.toxic.compress(padded)), 0
                if size < self.frame + len(window):  # else the toxic dictionary holds no part of it
                    gain = len(self.ordinary.compress(padded)) - size
                self.known[window] = gain
            gains.append(gain)
        found = np.array(gains)
        most = np.sort(np.maximum(found, 0))[::-1][:3]
        return [*np.pad(most, (0, 3 - len(most))), *(np.log1p((found >= g).sum()) for g in GAINS), np.log1p(len(gains))]


class ToxicityModel:
    """Two dictionaries and a logistic curve over the savings they make."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.dictionaries = ordinary, toxic
        self.weights = self.mean = self.scale = None

    def calibrate(self, features: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
        """Fit the curve so that text that is as likely toxic as not, were both equally common, scores 0.7."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        x = np.c_[np.ones(len(features)), (features - self.mean) / self.scale]
        share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1)) * len(x)
        weights, penalty = np.zeros(x.shape[1]), np.append(1e-6, np.ones(x.shape[1] - 1))
        for _ in range(30):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (share * (p - toxic)) + penalty * weights
            weights = weights - np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights[0] += np.log(THRESHOLD / (1 - THRESHOLD))
        self.weights = weights
        return self

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.c_[np.ones(len(features)), (features - self.mean) / self.scale]
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _count_windows(marked: DataFrame) -> DataFrame:
    """In how many toxic and how many other texts each window occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                found[toxic].update(set(text_windows(text.as_py())))
            windows = list(found[0].keys() | found[1].keys())
            columns = [pa.array(windows, pa.binary()), *(pa.array([c[w] for w in windows], pa.int64()) for c in found)]
            yield pa.RecordBatch.from_arrays(columns, ["window", "ordinary", "toxic"])

    counted = marked.select("text", "toxic").mapInArrow(count, "window binary, ordinary long, toxic long")
    return counted.groupBy("window").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def learn_toxicity(marked: DataFrame) -> ToxicityModel | None:
    """Train on texts marked ``toxic`` (0 or 1); None if either kind is missing.

    A hash of the text decides which half trains the dictionaries and which one calibrates.
    All windows of the first half are counted; ``DICTIONARY_WINDOWS`` of each kind reach the
    driver, and the features of about ``CALIBRATION_ROWS`` different texts.
    """
    marked = marked.where("text is not null and toxic is not null").select(
        "text", F.col("toxic").cast("int").alias("toxic"), F.pmod(F.xxhash64("text"), F.lit(2_000_000)).alias("_draw")
    )
    training, rest = marked.where("_draw % 2 = 0"), marked.where("_draw % 2 = 1")
    totals = training.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not totals[0] or not totals[1]:
        return None
    counts = _count_windows(training).where("ordinary + toxic > 1")
    expected = (F.col("toxic") + F.col("ordinary")) * (totals[0] / (totals[0] + totals[1]))
    leaning = counts.where((F.col("toxic") - expected) / F.sqrt(expected) >= LEAN)

    def most(table: DataFrame, kind: str) -> dict[bytes, int]:
        rows = table.where(F.col(kind) > 0).orderBy(F.desc(kind), "window").limit(DICTIONARY_WINDOWS)
        return {bytes(r["window"]): r[kind] for r in rows.select("window", kind).collect()}

    toxic, ordinary = most(leaning, "toxic"), most(counts, "ordinary")
    if not toxic or not ordinary:
        return None
    model = ToxicityModel(
        train_dictionary({w: min(n, 50) for w, n in ordinary.items()}, ORDINARY_BYTES, 40),
        train_dictionary({w: min(n, 1000) for w, n in toxic.items()}, TOXIC_BYTES, 5),
    )
    share = CALIBRATION_ROWS / max(rest.count(), CALIBRATION_ROWS)
    sample = with_savings(rest.where(F.col("_draw") < share * 2_000_000), model).groupBy("savings", "toxic").count()
    rows = sample.limit(2 * CALIBRATION_ROWS).collect()
    if len({r["toxic"] for r in rows}) < 2:
        return None
    return model.calibrate(np.array([r["savings"] for r in rows]), np.array([r["toxic"] == 1 for r in rows]))


def with_savings(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add what the toxic dictionary saves on each whole ``text`` as ``savings``."""
    shipped = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("array<double>")
    def savings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = WindowSizes(*shipped().dictionaries)
        for texts in batches:
            yield pa.array([sizes.features(text.as_py()) for text in texts], pa.list_(pa.float64()))

    return docs.withColumn("savings", savings("text"))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) for every whole text; a null text counts as empty.

    Without a model all score 0.5. A column of this name is replaced.
    """
    shipped = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shipped()
        sizes = model and WindowSizes(*model.dictionaries)
        for texts in batches:
            if model is None or not len(texts):
                yield pa.array([0.5] * len(texts), pa.float64())
            else:
                yield pa.array(model.score(np.array([sizes.features(text.as_py()) for text in texts])))

    return docs.withColumn("toxicity", score(F.coalesce(F.col(text_col), F.lit(""))))


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled rows that aren't held out.

    Of more than ``LABELLED_ROWS`` labels, about that many are picked by a hash of the id.
    They are few enough to be sent to all tasks, so no text is shuffled to find its label.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out() & F.col("toxic").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = LABELLED_ROWS / max(labels.count(), LABELLED_ROWS)
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * LABELLED_ROWS)
    ensure_checkpoint_dir(spark)
    model = learn_toxicity(docs.join(F.broadcast(picked), "doc_id").checkpoint())
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= THRESHOLD, 1).otherwise(0).alias("predicted"),
    )
