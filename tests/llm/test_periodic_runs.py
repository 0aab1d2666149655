"""Runs of repeated words against a search through all periods."""

import random

import pytest

from ledgerlens.llm import periodic_runs


def runs_by_comparison(words, min_words, min_repeats):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if (length := end - start + period) >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_comparing_all_periods():
    pick = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(pick.randint(1, 6)):
            words = pick.choices([b"a", b"b", b"c", b"d"][: pick.randint(1, 4)], k=pick.randint(0, 60))
            if words and pick.random() < 0.5:
                start = pick.randrange(len(words))
                period = pick.randint(1, (len(words) - start) // 3 + 1)
                words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
            texts.append(words)
        limits = pick.choice([3, 6, 9]), pick.choice([3, 4, 5])
        assert periodic_runs.find_runs(texts, *limits) == [runs_by_comparison(words, *limits) for words in texts]


def test_runs_of_odd_documents(spark):
    rows = [(1, "x " + "a b " * 5 + "a c", 0), (2, None, 0), (None, "", 0), (2, " é " * 6, 0), (3, "go " * 90_000, 0), (3, "one two", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic_runs.detect_runs(docs)
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed_text) for r in found.collect()]
    assert got == [
        (1, [(1, 11, 2)], "x a b c"),
        (2, [], ""),
        (None, [], ""),
        (2, [(0, 6, 1)], " é"),
        (3, [(0, 90_000, 1)], "go"),
        (3, [], "one two"),
    ]
    assert periodic_runs.detect_runs(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        periodic_runs.find_runs([], min_repeats=2)


def test_texts_that_are_not_utf8_keep_their_bytes(spark):
    # Made-up damaged text: FF and a cut-off E2 82 are not valid UTF-8.
    docs = spark.sql("select cast(concat(x'61FF20', cast(repeat('go ', 8) as binary), x'E282') as string) as text")
    found = periodic_runs.detect_runs(docs).selectExpr("runs", "hex(cast(collapsed_text as binary)) as bytes").first()
    assert [tuple(run) for run in found.runs] == [(1, 8, 1)]
    assert bytes.fromhex(found.bytes) == b"a\xff go \xe2\x82"
