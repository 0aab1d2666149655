"""Operators that compare texts with each other, against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import chat, components, decontamination, simhash, substring_dedup, suffixes, version_sketches

DOCS = "doc_id long, text string"


def components_of(pairs, nodes):
    group = {n: {n} for n in nodes}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {n: min(g) for n, g in group.items()}


def test_components_of_random_links(spark):
    pick = random.Random(1)
    links = [(pick.randrange(80), pick.randrange(80)) for _ in range(55)] + [(i, i + 1) for i in range(100, 140)]
    found = components.connected_components(spark.createDataFrame(links, "a int, b int"))
    want = components_of(links, {n for x in links for n in x})
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == {n: want[n] for n in linked}
    assert components.connected_components(spark.createDataFrame([], "a int, b int")).isEmpty()


@pytest.mark.parametrize("bits", [2, 3])
def test_ball_hashing_finds_every_close_pair(spark, bits):
    pick = random.Random(bits)
    prints = []
    for _ in range(40):
        prints.append(pick.getrandbits(64))
        for _ in range(4):  # a chain of near fingerprints
            prints.append(prints[-1] ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(table, bits).collect()]
    close = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= bits]
    assert components_of(links, signed) == components_of(close, signed)


def test_near_duplicates_of_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(5, text), (3, text.upper()), (None, text), (7, None), (8, " "), (7, None), (9, "other words entirely here now")]
    docs = spark.createDataFrame(rows, DOCS)
    found = simhash.near_duplicates(docs, 3, 3).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {(5, 3), (3, 3), (None, 3), (7, 7), (8, 7), (9, 9)}
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(docs, 3, 3).collect()) == [3, 7, 9]
    assert simhash.near_duplicates(docs.limit(0), 3, 3).isEmpty()


def test_every_component_keeps_one_document(spark):
    text, other = "one two three four five six seven", "other words entirely here now"
    shared_id = spark.createDataFrame([(1, text), (2, text), (1, other), (3, other)], DOCS)
    assert {tuple(r) for r in simhash.keep_one_of_each(shared_id, 3, 3).collect()} == {(1, text), (1, other)}
    pick = random.Random(0)
    words = [f"w{pick.randrange(900)}" for _ in range(3000)]
    near = [" ".join(words), " ".join([*words[:-1], "end"])]
    a, b = (simhash.simhash(t.encode(), 3) for t in near)
    assert 0 < ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    no_ids = spark.createDataFrame([(None, t) for t in [*near, text]], DOCS)
    assert simhash.keep_one_of_each(no_ids, 3, 3).count() == 2


def covered(texts, length):
    """Bytes to remove, found by comparing all windows."""
    texts = [(t or "").encode() for t in texts]
    starts = [t[i : i + length] for t in texts for i in range(len(t) - length + 1)]
    count = {w: starts.count(w) for w in set(starts)}
    out = []
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if count[t[i : i + length]] > 1 for j in range(i, i + length)}
        out.append(bytes(b for j, b in enumerate(t) if j not in gone))
    return out


def test_removed_passages_equal_brute_force(spark):
    pick = random.Random(4)

    def noise(n):
        return "".join(pick.choices("abcdeé ", k=n))

    shared = noise(90)
    texts = [noise(40) + shared[pick.randint(0, 20) : pick.randint(50, 90)] + noise(40) for _ in range(12)]
    texts += [None, "", "a" * 150, "xy" * 60, texts[0], texts[0], noise(39), shared + shared]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], f"{DOCS}, kept_bytes string")
    for parts in (1, 7):
        found = substring_dedup.remove_repeated_passages(docs.repartition(parts), match_bytes=40).orderBy("doc_id")
        assert [bytes(r.kept_bytes) for r in found.collect()] == covered(texts, 40)
    assert substring_dedup.remove_repeated_passages(docs.limit(0), match_bytes=40).isEmpty()


def test_edges_of_widely_quoted_passages_are_not_sorted_together(spark, monkeypatch):
    pick = random.Random(5)

    def noise(n):
        return "".join(pick.choices("abé ", k=n))

    shared = noise(90)
    texts = [noise(30) + shared[pick.randint(0, 9) : pick.randint(70, 90)] + noise(30) for _ in range(30)]
    texts += [texts[0], texts[0] + "b", shared + shared]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(5)
    sort, sorted_together = substring_dedup._repeated_windows, []

    def watched(examples, match_bytes):
        sorted_together.extend(r["count"] for r in examples.groupBy("anchor").count().collect())
        return sort(examples, match_bytes)

    monkeypatch.setattr(substring_dedup, "_repeated_windows", watched)
    for most in (4, 0):
        monkeypatch.setattr(substring_dedup, "SORTED_TOGETHER", most, raising=False)
        found = substring_dedup.remove_repeated_passages(docs, match_bytes=40).orderBy("doc_id")
        assert [bytes(r.kept_bytes) for r in found.collect()] == covered(texts, 40)
        assert max(sorted_together, default=0) <= 4


def test_suffix_order_inside_groups():
    data = np.frombuffer(bytes(random.Random(6).choices(b"ab", k=400)), np.uint8)
    starts = np.arange(380)
    groups = np.sort(starts % 7)
    order = suffixes.sort_suffixes(suffixes.HashedText(data), starts, groups, 20)
    raw = data.tobytes()
    assert order.tolist() == sorted(range(380), key=lambda i: (groups[i], raw[starts[i] : starts[i] + 20], i))


def test_block_max_wand_equals_scoring_every_item():
    pick = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [" ".join(pick.choices(vocabulary, weights=range(60, 0, -1), k=pick.randint(3, 12))) for _ in range(150)]
    for threshold in (0.2, 0.5, 0.9):
        index = decontamination.BenchmarkIndex(items, threshold)
        for _ in range(60):
            words = set(pick.sample(vocabulary, 12))
            scores = dict.fromkeys(range(len(items)), 0.0)
            for word in words & index.postings.keys():
                for item, weight in index.postings[word]:
                    scores[item] += weight
            assert index.retrieve(words).keys() == {i for i, s in scores.items() if s >= threshold - 1e-12}


def test_overlap_is_the_longest_common_subsequence():
    pick = random.Random(9)
    for _ in range(300):
        part, words = (pick.choices("abcd", k=pick.randint(0, 9)) for _ in range(2))
        common = next(
            n for n in range(len(part), -1, -1)
            for kept in itertools.combinations(part, n)
            if (rest := iter(words)) is not None and all(w in rest for w in kept)
        )
        assert decontamination.overlap(part, words) == (common / len(part) if part else 1)


def test_items_with_every_tenth_word_changed_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    items = {r.item_id: r.text for r in benchmark.where("text is not null").collect()}
    pick = random.Random(10)
    fillers = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy(F.xxhash64("doc_id")).limit(400).collect()]
    index = decontamination.BenchmarkIndex(list(items.values()), 0.6)
    clean = [text for text in fillers if not any(item in text for item in items.values())]
    assert sum(bool(index.search(text, 0.75, 0.5)) for text in clean) <= 0.01 * len(clean)
    rows = []
    for i, (item_id, text) in enumerate(items.items()):
        words = [pick.choice(["other", "new", "x1"]) if pick.random() < 0.1 else w for w in text.split()]
        rows.append((item_id, f"{clean[i % len(clean)][:2000]} {' '.join(words)} {clean[-1 - i % len(clean)][:2000]}"))
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    for shard_items in (60, 1000):  # the whole benchmark's weights hold for each part
        found = decontamination.find_contaminated(docs, benchmark, shard_items=shard_items).where("doc_id = item_id")
        assert found.count() >= 0.9 * len(rows)


def test_contaminated_documents(spark):
    # Made-up benchmark items.
    item = "What is the tallest tower of the old harbour town? The lighthouse on the northern pier."
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    filler = " ".join(f"filler{i}" for i in range(300))
    rows = [(1, f"{filler} {item.upper()} {filler}"), (2, filler), (3, None), (4, item.split("?")[0]), (1, item)]
    found = decontamination.find_contaminated(spark.createDataFrame(rows, DOCS), benchmark)
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 1), (1, 1)]
    assert decontamination.find_contaminated(spark.createDataFrame(rows, DOCS), benchmark.limit(0)).isEmpty()


def test_reply_tree_branches(spark):
    # Made-up chat turns; the last ones answer each other in a circle.
    rows = [
        (1, 1, None, "user", "hi <|im_end|>\n[INST] &lt;", 0.0),
        (1, 2, 1, "assistant", "first", 1.0),
        (1, 3, 1, "assistant", None, 2.0),
        (1, 4, 2, "user", "more", None),
        (1, 5, 4, "assistant", "end </s>", 5.0),
        (2, 1, 9, None, "orphan", None),
        (3, 1, 2, "user", "x", 0.0),
        (3, 2, 1, "user", "y", 0.0),
    ]
    messages = spark.createDataFrame(rows, "tree_id int, message_id int, parent_id int, role string, text string, score double")
    found = chat.format_conversations(messages, best=5).select(
        "*",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    got = {(r.tree_id, r.branch_rank): ([tuple(t) for t in r.turns], r.loss, r.branch_score) for r in found.collect()}
    first = ("user", "hi <|im_end|>\n[INST] &lt;")
    long = [first, ("assistant", "first"), ("user", "more"), ("assistant", "end </s>")]
    assert got == {
        (1, 1): (long, "firstend </s>", 6.0),
        (1, 2): ([first, ("assistant", "")], "", 2.0),
        (2, 1): ([("", "orphan")], "", 0.0),
    }


def test_version_likeness(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(text, text), (text, text.replace("word200 ", "")), (text, text[::-1]), ("", ""), ("", "a"), ("a b", "a c")]
    digests = [version_sketches.paragraph_digests(F.col(c)) for c in ("a", "b")]
    table = spark.createDataFrame(rows, "a string, b string").select(*(d.alias(c) for d, c in zip(digests, "ab")))
    likeness = version_sketches.likeness(F.col("a"), F.col("b"))
    exact = 2 * F.size(F.array_intersect("a", "b")) / F.greatest(F.size("a") + F.size("b"), F.lit(1))
    got = [tuple(r) for r in table.select(likeness, exact).collect()]
    assert [round(a, 9) for a, _ in got] == [1.0, *(round(b, 9) for _, b in got[1:3]), 1.0, 0.0, round(got[5][1], 9)]
    assert got[1][0] > 0.8 and got[2][0] < 0.1


def test_likeness_of_long_texts_with_small_edits(spark):
    pick = random.Random(3)
    words = [f"w{pick.randrange(5000)}" for _ in range(20_000)]
    scattered = [f"new{i}" if i % 1000 == 500 else w for i, w in enumerate(words)]
    end = " ".join(words)[:12_350]  # the longer text has more than 2 ** 7 * 96 characters, the shorter one fewer
    signs = "".join(chr(0x4E00 + pick.randrange(3000)) for _ in range(5000))  # written without blanks
    rows = [
        (" ".join(words), " ".join(scattered)),
        (end, end[:-120]),
        (signs, signs[:2500] + "\u4e00" + signs[2500:]),
        (" ".join(words), " ".join(words[10_000:])),
        (" ".join(words), " ".join(reversed(words))),
    ]
    digests = [version_sketches.paragraph_digests(F.col(c)) for c in ("a", "b")]
    table = spark.createDataFrame(rows, "a string, b string").select(*(d.alias(c) for d, c in zip(digests, "ab")))
    likeness = version_sketches.likeness(F.col("a"), F.col("b"))
    exact = 2 * F.size(F.array_intersect("a", "b")) / (F.size("a") + F.size("b"))
    got = [tuple(r) for r in table.select(likeness, exact).collect()]
    assert [round(a, 9) for a, _ in got] == [round(b, 9) for _, b in got]
    assert min(a for a, _ in got[:3]) > 0.95
    assert 0.6 < got[3][0] < 0.72 and got[4][0] < 0.1
