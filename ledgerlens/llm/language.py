"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent runs of one to three letters in order. A
document gets the same kind of list from its own text, and its language is the one whose
profile is least out of place: the sum over the document's n-grams of how far each stands
from its place in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import broadcast_model, read_table

UNDETERMINED = "und"
PIECE_CHARS = 100_000  # n-grams of longer texts are counted piece by piece, cut at blanks


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept for testing: a fifth of all rows, chosen by id alone.

    Rows without an id are held out, so nothing is ever learnt from them.
    """
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of one to three letters in a text, as integers, and their counts.

    Case, digits and punctuation don't count; a word's start and end do, as a blank.
    """
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    end = 0
    while end < len(text):
        start, end = end, text.find(" ", end + PIECE_CHARS)
        end = len(text) if end < 0 else end
        words = regex.findall(r"\p{L}+", text[start:end].lower())
        if not words:
            continue
        one = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.int64)
        two = one[:-1] << 21 | one[1:]
        three = two[:-1] << 21 | one[2:]
        found, n = np.unique(np.concatenate([one[one != ord(" ")], two, three]), return_counts=True)
        if not len(grams):
            grams, counts = found, n
        else:
            grams, place = np.unique(np.concatenate([grams, found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
    return grams, counts


class LanguageProfiles:
    """Ranked n-grams of each language."""

    def __init__(self, ranked: dict[str, list[int]], size: int):
        self.languages, self.size = sorted(ranked), size
        self.grams = np.unique(np.array([g for grams in ranked.values() for g in grams], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(ranked)), size)  # the last row: not in any profile
        for i, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, ranked[language]), i] = np.arange(len(ranked[language]))

    def identify(self, text: str) -> tuple[str, float]:
        """The language of a text and how well it fits, from 0 (shares no n-gram) to 1."""
        grams, counts = count_ngrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        grams = grams[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ranks = self.ranks[np.where(self.grams[at] == grams, at, len(self.grams))]
        own = np.arange(len(grams))[:, None]
        misplaced = np.where(ranks == self.size, self.size, np.abs(ranks - own)).sum(axis=0)
        best = int(misplaced.argmin())
        return self.languages[best], 1 - misplaced[best] / (self.size * len(grams))


def learn_profiles(docs: DataFrame, size: int = 300, lang_col: str = "lang", text_col: str = "text") -> LanguageProfiles:
    """Profiles of all languages in ``lang_col``, from every row where it isn't null.

    Counts are summed in each task before they are shuffled; ``size`` rows for each
    language reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[str, list] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals.setdefault(language, []).append(count_ngrams(text.as_py()))
                if len(totals[language]) > 200:
                    totals[language] = [_add_up(totals[language])]
            for language, found in totals.items():
                grams, counts = _add_up(found)
                names = pa.array([language] * len(grams), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)
    counted = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    ranked: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: r["rank"]):
        ranked.setdefault(row["lang"], []).append(row["gram"])
    return LanguageProfiles(ranked, size)


def _add_up(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) for every whole text.

    A null text or one without letters is ``und`` with score 0, as is everything when there
    are no profiles. Columns of these two names are replaced.
    """
    shipped = broadcast_model(docs.sparkSession, profiles)

    @F.arrow_udf("lang_pred string, lang_score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shipped()
        for texts in batches:
            found = [model.identify(text.as_py()) for text in texts]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "lang_score"])

    columns = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    found = docs.select(*columns, identify(F.coalesce(F.col(text_col), F.lit(""))).alias("_found"))
    return found.select(*columns, "_found.lang_pred", "_found.lang_score")


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled rows that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out()))
    return identify_languages(docs.drop("lang"), profiles).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
