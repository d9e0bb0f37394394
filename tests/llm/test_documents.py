"""Operators on texts against brute-force versions, on small made-up documents."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventloom.llm import decontamination, language, near_duplicates, pieces, pseudonyms, quality, repeated_text

DOCS = "doc_id long, text string, component string, runs int"


def documents(spark, texts):
    """Rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(3)


def words(rng, n, vocabulary=3000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_texts():
    return [None, "", " \n\t", "one", "One", "two words", "é" * 3, "x" * 50_000, "a b c " * 4000]


def with_copies(rng):
    """Odd texts, exact copies, and chains of copies that each differ a little from the last."""
    texts = odd_texts()
    for _ in range(12):
        base = words(rng, rng.choice([5, 40, 300]))
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(base))
            base = [w if rng.random() > 0.01 else "new" + w for w in base]
    return texts


def test_near_duplicates_are_the_components_of_all_similar_pairs(spark):
    texts = with_copies(random.Random(1))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()})
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = near_duplicates.near_duplicates(documents(spark, texts), size=3, percent=85, block=3).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), c, c == i) for i, c in enumerate(component)
    }


def test_no_documents_have_no_duplicates(spark):
    assert near_duplicates.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("length", [64, 101])
def test_repeated_text_goes_byte_by_byte(spark, length):
    rng = random.Random(length)
    texts = with_copies(rng) + ["The " * 90, "x" * 300]
    passage = " ".join(words(rng, 40))
    texts += [" ".join(words(rng, n)) + passage[n:] + " ".join(words(rng, 9)) for n in range(12)]
    raw = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    found = {r.id: r for r in repeated_text.remove_repeated_text(documents(spark, texts), length=length).collect()}
    assert len(found) == len(texts)
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if counts[b[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        spans = len(re.findall(b"\1+", gone.tobytes()))
        assert found[i][1:5] == (len(b), gone.sum(), spans, hashlib.sha256(kept).hexdigest())


def test_benchmark_items_are_found_by_containment(spark):
    rng = random.Random(3)
    items = [" ".join(words(rng, n)) for n in (3, 5, 8, 30, 60, 60)] + [None, "", "?!"]
    part = " ".join(items[4].split()[:51])  # 47 of 56 shingles
    less = " ".join(items[5].split()[:48])  # 44 of 56 shingles
    filler = lambda n: " ".join(words(rng, n))
    texts = odd_texts() + [f"{filler(3000)} {item}! {filler(2000)}".upper() for item in [*items[:4], part, less]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_items(documents(spark, texts), table).collect()
    first = len(odd_texts())
    assert sorted((r.doc - first, r.item) for r in found) == [(i, i) for i in range(5)]


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    card, mail = "4041 8949 7460 8795", "Ann.42@mail8.example.com"
    texts = [f"pay {card}, or {mail}; from 42.144.35.254", f"{card.replace(' ', '')} {mail.lower()}", "call +1 (988) 555-2485 on 28.02.2021",
             "4041894974608796 999.1.1.1 2021-02-30 v4.0. a@b", "password=45bb0d53635bf1b89d", None, "", "x" * 200_000 + "@"]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "key").collect()}
    digits = re.sub(r"\D", "", out[0].split(",")[0])
    places = [int(d) for d in reversed(digits)]
    assert (sum(places[::2]) + sum(sum(divmod(2 * d, 10)) for d in places[1::2])) % 10 == 0
    assert out[1].split()[0] == digits != card.replace(" ", "") and out[1].split()[1] in out[0]
    assert re.fullmatch(r"pay (\d{4} ){3}\d{4}, or \S+@example\.invalid; from (\d{1,3}\.){3}\d{1,3}", out[0])
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} on \d\d\.\d\d\.\d{4}", out[2]) and out[2] != texts[2]
    assert [out[i] for i in (3, 4, 5, 6, 7)] == [texts[3], "password=[removed]", None, "", texts[7]]


def test_secrets_go_whole_in_every_spelling(spark):
    # made-up secrets
    long, short = "k7" * 300, "Tr0ub4dor"
    names = ["token={}", "password={}", 'password="{}"', "password = {}", "password: {}", 'token: "{}"', "{{'secret': '{}'}}", '{{"api_key":"{}", "n": 1}}',
             'key = "{}"', "Passwd={} next", ":password => '{}'", "aws_secret_access_key = {}"]
    texts = [name.format(s) for name in names for s in (long, short, "q" * 1_000_000)] + ['password: "correct horse \\" staple"', f"key={long}", "password: onlyletters"]
    kept = ["The secret: practice daily", "sorted(x, key=lambda y: y)", "Turkey: 85.000.000", "token = tokens[i]", "token=" * 100_000 + '"']
    out = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts + kept), "key").orderBy("doc_id").collect()]
    assert out[: len(texts)] == [name.format("[removed]") for name in names for _ in range(3)] + ['password: "[removed]"', "key=[removed]", "password: [removed]"]
    assert out[len(texts) :] == [*kept[:4], 'token=[removed]"']


def test_dates_of_timestamps_are_replaced(spark):
    texts = ["at 1987-05-04T10:00:00Z", "1987-05-04", "1987-05-04Test", "1987-02-30T10:00:00Z"]
    out = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    assert out[0] == f"at {out[1]}T10:00:00Z" and out[1] != texts[1] and out[2:] == texts[2:]


def test_national_phone_numbers_are_replaced_like_international_ones(spark):
    # made-up phone numbers
    texts = ["+1 (212) 555-0123", "(212) 555-0123", "212-555-0123", "1-212-555-0123", "tel:212.555.0123 212 555 0123."]
    kept = ["(112) 555-0123", "212-155-0123", "979-212-555-0123", "212-555-0123-9", "212-555-01234", "2125550123"]
    out = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts + kept), "key").orderBy("doc_id").collect()]
    a, b, c = re.fullmatch(r"\+1 \((\d{3})\) (\d{3})-(\d{4})", out[0]).groups()
    assert (a, b, c) != ("212", "555", "0123")
    assert out[1:] == [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"1-{a}-{b}-{c}", f"tel:{a}.{b}.{c} {a} {b} {c}.", *kept]


def test_permutation_hits_every_value_once(spark):
    from pyspark.sql import functions as F

    rows = spark.range(7 * 11).select(pseudonyms.permuted(F.floor(F.col("id") / 11), F.col("id") % 11, (F.lit(7), F.lit(11)), "k", "t").alias("p"))
    assert sorted((r.p.a, r.p.b) for r in rows.collect()) == list(itertools.product(range(7), range(11)))


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_best_segmentations_are_those_of_a_full_search(vocabulary):
    def every(word):
        if not word:
            yield 0.0, ()
        for end in range(1, len(word) + 1):
            step = vocabulary.scores.get(word[:end]) or (end == 1 and (vocabulary.unknown, vocabulary.byte_ids[word[0]]))
            if step:
                yield from ((step[0] + score, (step[1], *ids)) for score, ids in every(word[end:]))

    rng = random.Random(5)
    for _ in range(60):
        text = "".join(rng.choice("the aon é") for _ in range(rng.randrange(1, 9)))
        expected = sorted((score for score, _ in every((" " + text).encode())), reverse=True)[:4]
        (found,) = pieces.encode_texts([text], vocabulary, 4)
        assert np.allclose([score for score, _ in found], expected)
        assert len({tuple(ids) for _, ids in found}) == len(found)


def test_every_segmentation_decodes_to_the_text(spark, vocabulary):
    texts = [*odd_texts(), "▁ a  b ", "日本\n語", "\0"]
    for r in pieces.encode(documents(spark, texts), vocabulary, n=3).collect():
        assert r.segmentations and all(pieces.decode_ids(s.ids, vocabulary) == (r.text or "") for s in r.segmentations)


def test_quality_and_language_are_learned(spark):
    # made-up texts: two kinds of quality, three languages
    rng = random.Random(7)
    syllables = {"en": "the ing tion and er", "de": "sch ung ein der ich", "fr": "eau que les ment oi"}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 40)]
    rows = [(i, t if i % 4 else t.upper().replace(" ", "!! "), lang, int(i % 4 > 0)) for i, t, lang in rows]
    docs = spark.createDataFrame([*rows, (998, None, "en", 1), (999, "", None, None)], "doc_id long, text string, lang string, quality int")
    seen, new = docs.where("doc_id < 80 or doc_id > 900"), docs.where("doc_id >= 80")
    good = quality.fit_quality(seen)
    model = language.fit_languages(seen.where("quality = 1"))
    out = new.select("*", quality.quality_score("text", good).alias("score"), language.predict_language("text", model).alias("found")).collect()
    assert all((r.score > 0.5) == r.quality for r in out if r.text)
    assert all(r.found.lang_pred == (r.lang if r.text else "und") for r in out if r.quality != 0)
    assert all(0 <= r.score <= 1 for r in out)
    assert language.fit_languages(docs.limit(0)).families == []
    assert docs.limit(0).select(quality.quality_score("text", quality.fit_quality(docs.limit(0)))).count() == 0
