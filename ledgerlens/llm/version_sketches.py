"""Document fingerprints that tell how much two versions of a text have in common.

A text is cut into paragraphs and each paragraph's digest is added to three cells of an
invertible Bloom lookup table. Subtracting the tables of two versions cancels all they
share. A cell with a single digest left gives it away; taking it out of its other cells
frees more, until all differing digests are recovered. If that fails the table was too
small for the difference. It still tells about how large the difference is, so a table of
the right size follows, and differences too large for that are counted digest by digest.

Only built-in Spark functions run here, and documents never leave their row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS = 24  # of the fingerprint; a multiple of three
LARGE_CELLS = 96  # of the table for differences that the fingerprint's is too small for
LARGE_HOLDS = 64  # differing digests; tables fuller than two thirds rarely peel
PARAGRAPH_WORDS = 8  # on average
CONTEXT_WORDS = 3  # whose hash decides whether a paragraph ends
LONGEST_WORD = 32  # characters; longer ones are text written without blanks


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for a row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def paragraph_digests(text: Column) -> Column:
    """The digests of a text's distinct paragraphs (array<long>).

    Real line breaks are too few in some texts and too many in others, so a paragraph ends
    after a few words whose hash says so. The rule looks at nothing else, so an edit changes
    only the paragraphs it touches, however long the text is. Where a text has no blanks,
    its characters are the words. An empty text has none.
    """

    def single(words: Column) -> Column:
        characters = F.transform(words, lambda w: F.when(F.length(w) > LONGEST_WORD, F.split(w, "")).otherwise(F.array(w)))
        return F.when(F.exists(words, lambda w: F.length(w) > LONGEST_WORD), F.flatten(characters)).otherwise(words)

    def mark(words: Column) -> Column:
        def end(word: Column, i: Column) -> Column:
            context = F.xxhash64(word, *(F.get(words, i - back) for back in range(1, CONTEXT_WORDS)))
            return F.when(F.pmod(context, F.lit(PARAGRAPH_WORDS)) == 0, F.concat(word, F.lit("\0"))).otherwise(word)

        return F.array_join(F.transform(words, end), " ")

    paragraphs = F.split(_bind(_bind(F.split(text, " "), single), mark), "\0")
    return F.array_distinct(F.transform(F.filter(paragraphs, lambda p: p != ""), lambda p: F.xxhash64(p)))


def _cell_numbers(digest: Column, cells: int) -> list[Column]:
    third = cells // 3
    return [(F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(third)) + i * third).cast("int") for i in range(3)]


def _entry(digest: Column, sign: Column, cells: int) -> Column:
    return F.struct(
        sign.cast("int").alias("n"),
        digest.alias("digest"),
        F.hash(digest).alias("check"),
        *(c.alias(f"c{i}") for i, c in enumerate(_cell_numbers(digest, cells))),
    )


def _add(cell: Column, entry: Column, sign: int = 1) -> Column:
    return F.struct(
        (cell["n"] + sign * entry["n"]).alias("n"),
        cell["digest"].bitwiseXOR(entry["digest"]).alias("digest"),
        cell["check"].bitwiseXOR(entry["check"]).alias("check"),
    )


def _hits(entry: Column, number: Column) -> Column:
    return (entry["c0"] == number) | (entry["c1"] == number) | (entry["c2"] == number)


def sketch(digests: Column, cells: int = CELLS) -> Column:
    """The lookup table of a set of digests: for each cell the number of digests in it, and
    the exclusive-or of them and of their check sums."""
    entries = F.transform(digests, lambda d: _entry(d, F.lit(1), cells))
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("digest"), F.lit(0).alias("check"))
    return _bind(
        entries,
        lambda all_entries: F.transform(
            F.sequence(F.lit(0), F.lit(cells - 1)),
            lambda i: F.aggregate(F.filter(all_entries, lambda e: _hits(e, i)), zero, lambda cell, e: _add(cell, e)),
        ),
    )


def sketch_text(table: Column) -> Column:
    """A lookup table as a string; equal texts have equal ones."""
    return F.array_join(
        F.transform(table, lambda c: F.concat_ws(":", c["n"].cast("string"), F.hex(c["digest"]), F.hex(c["check"]))), " "
    )


def _difference(a: Column, b: Column, cells: int) -> Column:
    """The number of digests in one of two tables only, recovered by peeling; null if it fails."""
    start = F.struct(
        F.zip_with(a, b, lambda x, y: _add(x, y, -1)).alias("table"),
        F.lit(0).alias("found"),
        F.lit(False).alias("done"),
    )

    def peel(state: Column) -> Column:
        pure = F.filter(state["table"], lambda c: (F.abs(c["n"]) == 1) & (F.hash(c["digest"]) == c["check"]))
        entries = F.array_distinct(F.transform(pure, lambda c: _entry(c["digest"], c["n"], cells)))

        def take_out(found: Column) -> Column:
            table = F.transform(
                state["table"],
                lambda c, i: F.aggregate(F.filter(found, lambda e: _hits(e, i)), c, lambda cell, e: _add(cell, e, -1)),
            )
            return F.struct(
                F.when(F.size(found) == 0, state["table"]).otherwise(table).alias("table"),
                (state["found"] + F.size(found)).alias("found"),
                (F.size(found) == 0).alias("done"),
            )

        return _bind(entries, take_out)

    rounds = F.sequence(F.lit(1), F.lit(4 + 2 * cells.bit_length()))
    return F.aggregate(
        rounds,
        start,
        lambda state, _: F.when(state["done"], state).otherwise(peel(state)),
        lambda s: F.when(~F.exists(s["table"], lambda c: (c["n"] != 0) | (c["digest"] != 0)), s["found"]),
    )


def _estimated_difference(a: Column, b: Column, surplus: Column, cells: int) -> Column:
    """About how many digests are in one of two tables only.

    Each adds one to a cell of every third of the table or takes one off, so the squares of
    the cells' differences sum to their number, but for chance and the ``surplus`` of one side.
    """
    third = cells // 3
    squares = F.aggregate(
        F.zip_with(a, b, lambda x, y: x["n"] - y["n"]), F.lit(0).cast("long"), lambda total, n: total + n * n
    )
    return (squares / 3 - surplus * surplus / third) * third / (third - 1)


def likeness(a: Column, b: Column) -> Column:
    """The share of paragraphs that two texts have in common, 0 to 1, from their digests.

    The fingerprint's table is tried first, then a larger one if the difference seems to fit
    in it. Differences that no table gives are counted, so the share is exact for any two
    texts. Two texts without paragraphs are alike.
    """
    total = F.size(a) + F.size(b)
    counted = total - 2 * F.size(F.array_intersect(a, b))

    def compare(tables: Column) -> Column:
        fits = _estimated_difference(tables["a"], tables["b"], F.size(a) - F.size(b), CELLS) <= LARGE_HOLDS
        large = _difference(sketch(a, LARGE_CELLS), sketch(b, LARGE_CELLS), LARGE_CELLS)
        return F.coalesce(_difference(tables["a"], tables["b"], CELLS), F.when(fits, large), counted)

    differing = _bind(F.struct(sketch(a).alias("a"), sketch(b).alias("b")), compare)
    return F.when(total == 0, 1.0).otherwise((total - differing) / total)
