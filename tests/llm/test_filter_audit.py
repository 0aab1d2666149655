"""The audit of filter orders against filtering row by row."""

import re
from collections import Counter
from itertools import permutations

from ledgerlens.llm import filter_audit


def failed_filters(text, copied):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": copied,
    }
    return {name for name, failed in fails.items() if failed}


def filtered_in_all_orders(docs):
    """(part, order, step) -> the seven counts; ``docs`` holds part, failed filters, good and toxic."""
    counts = {}
    for part in {d[0] for d in docs}:
        removed_by = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[1]]
                failing = sum(d[0] == part and name in d[1] for d in docs)
                alone = sum(d[0] == part and d[1] == {name} for d in docs)
                left = [d for d in left if name not in d[1]]
                removed_by[name] += len(removed)
                lost = [sum(d[k] for d in removed) for k in (2, 3)]
                counts[part, order, step] = [len(left), len(removed), failing - len(removed), alone, *lost]
        for (p, order, step), row in counts.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return counts


def test_audit_equals_filtering_in_every_order(spark, tmp_path):
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [plain, plain, plain + " #", "SHOUT " * 120, None, "", "a b", "a b", f"{plain} {plain}", plain]
    docs = [(10 - i, t, ["en", None, ""][i % 3]) for i, t in enumerate(texts)]
    docs += [(None, plain, "en"), (None, plain, "en"), (1, plain, "en"), (1, plain, "en")]  # repeated rows, missing ids
    labels = [(10, 1, 0), (9, 1, 1), (8, None, 1), (5, 0, 1), (1, 1, 0), (1, 1, 0), (99, 1, 1), (None, 1, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    marks = {i: (int(q == 1), int(t == 1)) for i, q, t in labels if i is not None}
    rows = []
    for doc_id, text, lang in docs:
        copied = doc_id is not None and any(i is not None and i < doc_id and (t or "") == (text or "") for i, t, _ in docs)
        rows.append((lang or "", failed_filters(text or "", copied), *marks.get(doc_id, (0, 0))))
    found = filter_audit.run_audit_filters(spark, str(tmp_path)).collect()
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {(r.part, r.filter_order, r.step): [r[c] for c in counts] for r in found}
    assert len(found) == 2 * 600
    assert got == filtered_in_all_orders(rows)


def test_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = filter_audit.filter_cells(docs, labels)
    assert filter_audit.count_by_order(cells, "ABCDE", ["good", "toxic"]).isEmpty()
