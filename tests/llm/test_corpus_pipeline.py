"""Stages of the corpus pipeline on small hand-made documents."""

import corpus_pipeline


def test_clean_documents_stay_beside_contaminated_ones(spark, tmp_path):
    # A made-up benchmark item.
    item = "What is the tallest tower of the old harbour town? The lighthouse on the northern pier."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, item), (None, "clean"), (None, None), (1, f"so: {item}"), (1, "clean too"), (2, item), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(None, "clean"), (None, None), (1, "clean too"), (3, "")}


def test_all_stages_on_odd_rows(spark, tmp_path, data_root):
    """Each stage's decision shows in the result; the rows are made up for the test."""
    item = "What is the tallest tower of the old harbour town? The lighthouse on the northern pier."
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    prose = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("lang = 'en'").orderBy("doc_id").head(30)]
    passage = "This notice of forty words appears below every second article of the paper. " * 4
    rows = [(i, text, "en", "web") for i, text in enumerate(prose)]
    rows += [(100, "the old " + passage + prose[3][:300], "en", None), (101, passage + " and a new end " + prose[5][-300:], None, "web")]
    rows += [(102, f"{prose[7][:200]} {item}", "en", "web"), (103, None, "en", "web"), (104, "½ 12", "en", "web"), (None, "", None, None)]
    rows += [(200 + i, "an exact copy of one short text about the sea", "en", "hot") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("fingerprint", docs.source).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert all(r.decodes_to_text for r in found.values())
    assert not found.keys() & {102, 103, 104, None}
    assert len([i for i in found if i >= 200]) == 1
    assert found[100].n_tokens < len(passage) / 4 and found[101].n_tokens < len(passage) / 4
    assert len([i for i in found if i < 100]) > 15
