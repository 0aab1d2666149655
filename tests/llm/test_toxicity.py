"""Toxicity scores on held-out and on odd texts."""

import random

import numpy as np

from ledgerlens.llm import toxicity


def test_held_out_texts_with_known_stems_are_toxic(spark):
    pick = random.Random(2)

    def word():
        return "".join(pick.choices(["ba", "ko", "ri", "ten", "us", "mo", "lak", "e"], k=pick.randint(2, 4)))

    def text(toxic):  # made-up swear words with changing endings
        words = [word() for _ in range(pick.randint(5, 80))]
        for _ in range(3 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(["grumbl", "zwackel", "FNORPED"]) + word()[:3])
        return " ".join(words)

    marked = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(1600)]
    marked += [(None, 1), ("", 0), ("x" * 9000, 0), ("unmarked", None)]
    model = toxicity.learn_toxicity(spark.createDataFrame(marked, "text string, toxic int"))
    fresh = [(i, text(i % 2), 0.5) for i in range(300)]
    odd = [(None, None, 0.5), (None, "", 0.5), (7, "grumbler " * 50_000, 0.5), (7, "é漢字" * 20_000, 0.5)]
    rows = toxicity.score_toxicity(spark.createDataFrame(fresh + odd, "doc_id long, text string, toxicity double"), model).collect()
    right = [(r.toxicity >= toxicity.THRESHOLD) == bool(r.doc_id % 2) for r in rows[:300]]
    assert np.mean(right) > 0.95
    assert rows[300].toxicity == rows[301].toxicity < toxicity.THRESHOLD
    assert all(0 <= r.toxicity <= 1 for r in rows)


def test_scores_without_anything_to_learn_from(spark):
    marked = spark.createDataFrame([("fine", 0), (None, 1)], "text string, toxic int")
    assert toxicity.learn_toxicity(marked) is None
    assert toxicity.learn_toxicity(marked.limit(0)) is None
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert [r.toxicity for r in toxicity.score_toxicity(docs, None).collect()] == [0.5, 0.5]
    assert toxicity.score_toxicity(docs.limit(0), None).isEmpty()
