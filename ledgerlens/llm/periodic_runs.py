"""Finding stretches of text that repeat the same few words over and over.

A run is a stretch of words with a smallest period, repeated several times, that no
neighbouring word continues. Runs are read off the suffix array of a text's words:

* Suffixes that start with the same words form the intervals of the LCP array, nested like a
  tree, which is walked from the deepest up. An interval lists where its suffixes start, by
  the word to the left of each.
* Two starts from different branches agree for exactly the interval's depth. If the words to
  their left differ too, they are a maximal pair. With distance p and depth L, the text from
  the first start on has period p for L + p words and no longer: if that is long enough for
  its period it is a run, and every run shows up in this way.
* Starts no further apart than half the depth are evenly spaced, so all of them but perhaps
  the first have the same word to their left. One ordered list therefore does for the lists
  of all left words, and pairs with equal left words are skipped without looking at them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_AT_ONCE = 200_000  # short texts are sorted together, up to about so many words


def repeated_suffixes(words: np.ndarray, ends: np.ndarray, least: int) -> tuple[list[int], list[int]]:
    """Sort the word suffixes that share some first words with another one of their text.

    ``words`` holds the numbered words of several texts in a row and ``ends`` the end of its
    text for each word. Suffixes that share ``least`` words are all among the result, which
    gives the starts in suffix order, texts apart, and the words each shares with the one before.
    """
    rank = np.empty(len(words), np.int64)  # the place of the first suffix that looks the same so far
    order = np.lexsort((words, ends))
    first, second = np.searchsorted(ends, ends), words[order]
    width, wanted = 1, order[:0]
    while len(order):
        place = np.arange(len(order))
        other = np.append(True, first[1:] != first[:-1])
        new = other | np.append(True, second[1:] != second[:-1])
        rank[order] = first + np.maximum.accumulate(new * place) - np.maximum.accumulate(other * place)
        order = order[~(new & np.append(new[1:], True))]
        if width <= least:
            wanted = order
        after = order + width
        second = np.where(after < ends[order], rank[np.minimum(after, len(words) - 1)] + 1, 0)
        by = np.lexsort((second, rank[order]))
        order, second = order[by], second[by]
        first = rank[order]
        width *= 2
    starts = wanted[np.argsort(rank[wanted])]
    return starts.tolist(), _shared_words(words.tolist(), ends, starts, least)


def _shared_words(words: list[int], ends: np.ndarray, starts: np.ndarray, least: int) -> list[int]:
    """How many words each suffix shares with the one before it in the sorted ``starts``.

    In text order, a suffix shares at most one word less than the suffix that starts a word earlier.
    """
    shared = [0] * len(starts)
    before = np.append(-1, starts[:-1])[: len(starts)]
    most = np.where((before >= 0) & (ends[before] == ends[starts]), ends[starts] - np.maximum(starts, before), 0)
    by_text = np.argsort(starts)
    same, last = 0, -2
    for k, i, j, most_here in zip(*(x.tolist() for x in (by_text, starts[by_text], before[by_text], most[by_text]))):
        same = same - 1 if i == last + 1 and same > least else 0
        while same < most_here and words[i + same] == words[j + same]:
            same += 1
        shared[k], last = same, i
    return shared


def find_runs(texts: list[list[bytes]], min_words: int = 6, min_repeats: int = 4) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words: (first word, words, smallest period), in order.

    A run has ``min_words`` words at least and ``min_repeats`` times its period, 3 or more.
    """
    if min_repeats < 3:
        raise ValueError("runs are found from three repeats on")
    sizes = [len(words) for words in texts]
    ends = np.repeat(np.cumsum(sizes, dtype=np.int64), sizes)
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for text in texts for w in text), np.int64, len(ends))
    least = min(max(min_words - p, (min_repeats - 1) * p) for p in range(1, min_words + 1))
    found: dict[tuple[int, int], int] = {}
    starts, shared = repeated_suffixes(words, ends, least)
    left = np.append(-1, words[:-1])
    left[ends - np.repeat(sizes, sizes)] = -1  # nothing stands to the left of a text
    left_words = dict(zip(starts, left[starts].tolist()))

    def join(some: list[int], others: list[int], depth: int) -> list[int]:
        """Note the runs between two branches of an interval and put their starts together."""
        if len(some) < len(others):
            some, others = others, some
        reach = depth // (min_repeats - 1)

        def note(i: int, j: int) -> None:
            if depth + j - i >= min_words:
                run = (i, depth + j - i)
                found[run] = min(found.get(run, j - i), j - i)

        for i in others:
            at = bisect_right(some, i)
            before = bisect_left(some, i - reach, 0, at)
            if before < at and left_words[some[before]] != left_words[i]:
                note(some[before], i)
            if at < len(some) and left_words[some[at]] != left_words[i]:
                while at < len(some) and some[at] - i <= reach:
                    note(i, some[at])
                    at += 1
        if len(others) > 8:
            return sorted(some + others)
        for i in others:
            insort(some, i)
        return some

    branches: list[tuple[int, list[int]]] = [(0, [])]
    for i, depth in zip([*starts, -1], [*shared, 0]):
        while branches[-1][0] > depth:
            _, inner = branches.pop()
            above = branches[-1][0]
            if max(above, depth) < least:
                continue
            if above >= depth:
                branches[-1] = (above, join(branches[-1][1], inner, above))
            else:
                branches.append((depth, inner))
        branches.append((len(words) + 1, [i]))

    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    bounds = np.cumsum(sizes)
    for (start, length), period in sorted(found.items(), key=lambda run: (run[0][0], run[1])):
        text = int(np.searchsorted(bounds, start, "right"))
        runs[text].append((start - int(bounds[text]) + sizes[text], length, period))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, each run cut down to its first period.

    Where runs overlap, a word stays only if it is in the first period of all that hold it.
    """
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words if not runs else [words[i] for i in np.flatnonzero(keep)])


def detect_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4, text_col: str = "text") -> DataFrame:
    """Add ``runs`` (array of start, length and period, in words) and ``collapsed_text``.

    Words are what stands between ASCII white space; a null text has none. A row is handled on
    its own, copies too. Columns of these two names are replaced. Each text is held whole
    by one task, with some 100 bytes for each of its words.
    """

    @F.arrow_udf("runs array<struct<start long, length long, period long>>, collapsed_text string")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            runs, collapsed, held, size = [], [], [], 0
            for i, text in enumerate(batch, 1):
                held.append(text.as_buffer().to_pybytes().split())
                size += len(held[-1])
                if size >= WORDS_AT_ONCE or i == len(batch):
                    found = find_runs(held, min_words, min_repeats)
                    runs += [[dict(zip(("start", "length", "period"), r)) for r in some] for some in found]
                    collapsed += [collapse(words, some) for words, some in zip(held, found)]
                    held, size = [], 0
            texts = pa.array(collapsed, pa.binary()).view(pa.string())  # as they are, valid UTF-8 or not
            columns = [pa.array(runs, run), texts]
            yield pa.StructArray.from_arrays(columns, ["runs", "collapsed_text"])

    columns = [c for c in docs.columns if c not in ("runs", "collapsed_text")]
    found = docs.select(*columns, detect(F.coalesce(F.col(text_col), F.lit(""))).alias("_found"))
    return found.select(*columns, "_found.runs", "_found.collapsed_text")
