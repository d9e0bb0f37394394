"""Corpus operators on tables without anything to find."""

from __future__ import annotations

import base64
import hashlib
import os
import random

from pyspark.sql import functions as F

from eventloom.llm import decontamination, language, pieces, quality, queries
from eventloom.llm.text_hashing import word_hashes

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def test_documents_without_benchmark_items(spark):
    docs = spark.createDataFrame([(1, "nothing of the kind"), (2, None), (3, "")], DOCS)
    items = spark.createDataFrame([(1, "seven words that occur in no document"), (2, None)], ITEMS)
    assert decontamination.find_items(docs, items).collect() == []


def test_no_benchmark_items_or_no_documents(spark):
    docs, items = [(1, "some words")], [(1, "some words")]
    for a, b in ((docs, []), ([], items), ([], [])):
        assert decontamination.find_items(spark.createDataFrame(a, DOCS), spark.createDataFrame(b, ITEMS)).collect() == []


def test_numerals_are_no_letters(spark):
    known = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 8)]
    model = language.fit_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(1, "½ ²"), (2, "Ⅷ 12_3"), (3, "½ the dog")], DOCS)
    found = texts.select("doc_id", language.predict_language(F.col("text"), model).alias("p")).sort("doc_id").collect()
    assert [r.p.lang_pred for r in found][:2] == ["und", "und"] and found[2].p.lang_pred != "und"


def test_best_segmentations_restore_their_texts(spark):
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " a  b", "é\t\n漢字 x", "word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    assert [r.restored for r in pieces.encode(docs, model, n=2, check=True).sort("doc_id").collect()] == [True] * 5
    assert pieces.encode(docs.limit(0), model, check=True).count() == 0


def test_long_regular_words_have_hashes_of_their_own():
    # Thue-Morse words: sums modulo a power of two can't tell one from its complement.
    for length in (64, 128, 1024, 4096):
        word = "".join("ab"[i.bit_count() % 2] for i in range(length))
        first, second = word_hashes([word, word.translate(str.maketrans("ab", "ba"))])[0]
        assert first != second
        assert word_hashes([word.upper()])[0][0] == first


def test_quality_is_learned_from_whole_texts(spark):
    # Made-up texts that only differ beyond their first 6,000 characters.
    rng = random.Random(4)
    make = lambda kind, n: " ".join(f"{kind}{rng.randrange(400) ** 2}" for _ in range(n))
    start = make("same", 800)
    rows = [(i, f"{start} {make('good' if i % 2 else 'bad', 1500)}", i % 2) for i in range(80)]
    rows += [(900, None, 1), (901, "", 0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs)
    found = docs.where("doc_id < 900").select("quality", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert all((r.score > 0.5) == (r.quality == 1) for r in found)


def test_archived_pages_are_judged_by_what_was_read(spark, tmp_path):
    html = {1: "same", 2: "same", 3: None, 4: "", 5: "é" * 70_000, 6: "same"}
    spark.createDataFrame([(i, "http://a.example/", h) for i, h in html.items()], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 6, 2: 6, 3: 4, 4: None, 5: None, 6: None}
    for i, h in html.items():
        payload = (h or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert found[i].record_type == ("response" if found[i].refers_to is None else "revisit")
