"""Operators that treat each text by itself, against plain versions and on odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, html_text, language, quality, token_counts

ODD_TEXTS = [None, "", " ", "a", "\x00\n\t", "<|endoftext|> x", "é漢字🙂 ½ ٣", "word " * 30_000, "a" * 50_000, "a", "a"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, very long and repeated texts beside columns named like the results."""
    rows = [(i if i % 3 else None, t, "x", 1.0) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, quality_score double")


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizers_library(spark, odd_docs, vocabulary_file):
    vocabulary = bpe.read_vocabulary(vocabulary_file)
    library = Tokenizer.from_file(vocabulary_file)
    rows = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = row.text or ""
        assert list(row.token_ids) == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text


def test_encoding_of_random_strings(vocabulary_file):
    encoder = bpe.TextEncoder(bpe.read_vocabulary(vocabulary_file))
    library = Tokenizer.from_file(vocabulary_file)
    pick = random.Random(3)
    texts = ["".join(pick.choices("aab  \t\n\r\x1c\x85éß漢🙂'sSt1½.,!", k=pick.randint(0, 25))) for _ in range(5000)]
    for text, ids in zip(texts, encoder(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_counts_equal_plain_dynamic_programming():
    pick = random.Random(5)
    pieces = [bytes([b]) for b in b"abcd"] + [bytes(pick.choices(b"abcd", k=pick.randint(2, 5))) for _ in range(60)]
    model = token_counts.UnigramModel.from_ranks(dict.fromkeys(pieces))
    words = {bytes(pick.choices(b"abcd", k=pick.randint(1, 14))) for _ in range(500)}

    def best(word):
        found = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            cuts = [(found[i], model.scores[word[i:end]]) for i in range(end) if word[i:end] in model.scores]
            found.append(max((score + s, n - 1) for (score, n), s in cuts))
        return -found[-1][1]

    assert dict(model.count_words(words)) == {word: best(word) for word in words}


def test_languages_of_odd_rows_and_without_profiles(spark, odd_docs):
    known = spark.createDataFrame([("en", "the cat and the dog"), ("de", "der Hund und die Katze"), (None, "x")], "lang string, text string")
    found = language.identify_languages(odd_docs, language.learn_profiles(known)).collect()
    assert len(found) == len(ODD_TEXTS)
    for row in found:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.lang_score <= 1
    nothing = language.learn_profiles(known.limit(0))
    assert {r.lang_pred for r in language.identify_languages(odd_docs, nothing).collect()} == {"und"}


def test_numbers_are_no_letters():
    profiles = language.LanguageProfiles({"en": language.count_ngrams("the cat")[0].tolist()}, 50)
    assert {profiles.identify(text)[0] for text in ("½", "②", "٣ 4 Ⅷ", "_")} == {"und"}


def test_long_texts_are_cut_between_words(monkeypatch):
    def counted():  # runs of up to two letters; longer ones may reach into the next word
        found = zip(*(x.tolist() for x in language.count_ngrams("the cat and the dog sat on a mat " * 3)))
        return {gram: n for gram, n in found if gram < 1 << 42}

    whole = counted()
    monkeypatch.setattr(language, "PIECE_CHARS", 5)
    assert counted() == whole


def test_language_and_quality_on_held_out_rows(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.run_identify_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.run_score_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_quality_without_a_model_and_on_odd_rows(spark, odd_docs):
    assert quality.learn_quality(odd_docs.limit(0), odd_docs, 0.5) is None
    model = quality.learn_quality(odd_docs.where("text is not null"), odd_docs, 0.5)
    for m in (None, model):
        assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(odd_docs, m).collect())


def test_main_text_of_pages(spark):
    # A made-up page with the usual furniture, an unclosed tag and a script that holds markup.
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
      <nav><ul><li><a href="/">Home</a></li><li><a href="/x">News</a></li></ul></nav>
      <div class="cookie-notice"><p>We use cookies, as everyone does.</p></div>
      <article><h1>A  title</h1><p>Salt &amp; <b>pepper.<br>More.<p>Second   part.</p></article>
      <section class="comments"><h3>Comments</h3><p>I liked this a lot.</p></section><footer>&copy; 2024</footer>"""
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "<", "old")], "id int, html string, text string")
    found = html_text.extract_text(pages, html_text.BlockField().fit(html_text.labelled_pages()))
    texts = {r.id: r.text for r in found.collect()}
    assert texts[1] == "A title Salt & pepper. More. Second part."
    assert texts[2] == texts[3] == ""


def test_text_after_custom_elements_and_closed_drawings():
    # A made-up page.
    page = """<svg-icon name="a"></svg-icon><p>one</p><svg width="9" title="a > b"/><p>two</p><select-box/><p>three</p>
      <template-card><p>four</p></template-card><svg><path d="M0"/><text>no</text></svg><p>five</p><SVG
      id=x><text>no</text></SVG><svg/><title>no</title><p>six</p><script>"no"</script>"""
    assert [b.text for b in html_text.leaf_blocks(page)] == ["one", "two", "three", "four", "five", "six"]


def test_words_with_break_marks_stay_whole():
    # A made-up page.
    assert html_text.leaf_blocks("<p>Donau<wbr>dampf<WBR/>schiff<br>fahrt</p>")[0].text == "Donaudampfschiff fahrt"


def test_block_labels_on_unseen_pages():
    field = html_text.BlockField().fit(html_text.labelled_pages())
    pairs = [(a, b) for blocks, labels in html_text.labelled_pages(200, seed=99) for a, b in zip(field.label(blocks), labels)]
    assert sum(a == b for a, b in pairs) / len(pairs) > 0.97
