"""Classifiers on held-out rows of made-up text, and web archives by a round trip."""

import random
import zlib

import numpy as np
import pytest

from daybook.llm import language, quality, toxicity, warc
from daybook.llm.labels import in_fold, labelled_texts

CALM = "the table stands near a window and light falls on old wood".split()
RUDE = ["blorp", "blorpish", "snarkle", "snarkles"]  # made-up insults


def test_folds_follow_the_crc32_of_the_id(spark):
    rows = spark.range(200).withColumnRenamed("id", "doc_id").select("doc_id", in_fold(5, 0).alias("held")).collect()
    assert all(r.held == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


@pytest.fixture(scope="module")
def labelled(spark, documents):
    rng = random.Random(2)
    texts, labels = [], []
    for n in range(600):
        rude, junk = rng.random() < 0.3, rng.random() < 0.3
        words = rng.choices(CALM, k=rng.randint(10, 80)) + (rng.choices(RUDE, k=2) if rude else [])
        rng.shuffle(words)
        texts.append(" ".join(w + "%%#" if junk else w for w in words))
        labels.append((n, int(not junk), int(rude)))
    labels += [(None, 1, 1), (3, None, None)]
    return documents([*texts, None, ""]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("model, label", [(toxicity, "toxic"), (quality, "quality")])
def test_held_out_accuracy(labelled, model, label):
    table, labels = labelled
    held_out = in_fold(5, 0)
    learned = model.train(labelled_texts(table, labels, label, held_out, 400))
    scores = {r.doc_id: r for r in model.score(table, learned).collect()}
    assert len(scores) == 602 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores.values())
    truth = [(r.doc_id, r[label]) for r in labels.where(held_out).collect() if r[label] is not None]
    assert sum(scores[n].predicted == t for n, t in truth) >= 0.95 * len(truth)
    # without any label the score is the same for all, and nothing fails
    none = model.train(labelled_texts(table, labels.limit(0), label, held_out, 400))
    assert len({round(r.score, 6) for r in model.score(table, none).collect()}) == 1


def test_toxicity_learns_pairs_of_words_that_mean_nothing_alone():
    rng = random.Random(7)
    texts, labels = [], []
    for n in range(1200):
        both = [rng.random() < 0.5, rng.random() < 0.5]  # made-up rule: exactly one of two words is toxic
        words = rng.choices(CALM, k=20) + [w for w, there in zip(["zorgon", "quimble"], both) if there]
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(both[0] != both[1])
    terms, labels = list(toxicity.document_terms(texts)), np.array(labels, float)
    model = toxicity.fit(terms[:800], labels[:800])
    place = model.places()
    right = [(model.score(place[t][place[t] >= 0]) >= 0.5) == label for t, label in zip(terms[800:], labels[800:])]
    assert sum(right) >= 0.95 * len(right)


def test_words_end_at_curly_quotes():
    plain, quoted, other = toxicity.document_terms(["you blorp you", "you “BLORP”… you", "you blorpé you"])
    assert plain.tolist() == quoted.tolist() != other.tolist()


def test_suffix_automaton_knows_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2, 1]
    after = language.suffix_automaton(text)
    for size in range(1, 5):
        known = {tuple(text[n : n + size]) for n in range(len(text) - size + 1)}
        for n in range(4**size):
            word, state = [n // 4**k % 4 for k in range(size)], 0
            for symbol in word:
                state = after[state].get(symbol) if state is not None else None
            assert (state is not None) == (tuple(word) in known)


def test_languages(spark):
    parser = language.fit({"en": "the quick fox and the other thing went there " * 3, "de": "der schnelle fuchs und das andere ding ging dorthin " * 3})
    rows = [(0, "the thing"), (1, "das ding und der fuchs"), (2, None), (3, "12 !"), (4, ""), (5, "the other fox " * 5000)]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string"), parser).collect()}
    assert [got[n].lang_pred for n in range(6)] == ["en", "de", "und", "und", "und", "en"]
    nothing = language.identify(spark.createDataFrame(rows, "doc_id long, text string"), language.fit({})).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def cross_parse(text, sample):
    """Phrases of greedy longest matches, by plain substring search."""
    letters = lambda t: "".join(c if c.isalpha() else " " for c in t.lower())
    text, sample, count, start = letters(text), letters(sample), 0, 0
    while start < len(text):
        size = 1
        while start + size < len(text) and text[start : start + size + 1] in sample:
            size += 1
        start, count = start + size, count + 1
    return count


def test_phrases_match_a_substring_search_in_large_alphabets():
    rng = random.Random(6)
    # made-up texts in two scripts of thousands of letters
    scripts = {"aa": range(0x4E00, 0x9000), "bb": range(0xAC00, 0xD700)}
    samples = {lang: "".join(chr(rng.choice(letters)) for _ in range(8000)) for lang, letters in scripts.items()}
    samples["cc"] = " ".join(rng.choices(CALM, k=300))
    parser = language.fit(samples)
    assert parser.states.nbytes + parser.targets.nbytes < 5_000_000
    texts = [samples["aa"][50:200] + "x", samples["bb"][9:30] + samples["bb"][:40], "the old table 12 stood", "1", " ".join(rng.choices(CALM, k=40))]
    # all letters of the texts but "x" are known to some language, and no text is longer than a segment
    assert parser.phrases(texts).tolist() == [[cross_parse(t, samples[lang]) for lang in ("aa", "bb", "cc")] for t in texts]


def test_language_training_takes_whole_texts(spark):
    end = " zum schluss kommen noch woerter"
    rows = [(1, "the old table " * 100 + end, "en"), (1, "a", "en"), (2, "das alte holz " * 5000, "de"), (3, None, "de"), (4, "", "xx"), (5, "le bois", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    parser = language.train(table)
    assert parser.languages == ["de", "en"]  # the only text of a language is taken whatever its length
    assert parser.phrases([end])[0][1] == 1  # the end of a text is learned too
    assert language.train(table.limit(0)).languages == []
    same = language.fit({"b": "one text", "a": "one text"})
    assert [found for found, _ in same.predict(["text", "text"])] == ["a", "a"]


def test_archives_round_trip(spark, scratch):
    page = "<p>" + "é long page " * 20
    rows = [(5, "http://a.example/x", page), (2, "http://b.example/y?q=1", page), (7, None, page), (2, "http://b.example/y?q=1", page),
            (1, "http://a.example/x", None), (3, "http://[bad", "short"), (4, "http://a.example/z", "short"), (None, "http://a.example/n", page + "!"),
            (8, "https://www.a.example:8080/x", "other")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    got = sorted(((r.page_id or 0), r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(spark, scratch).collect())
    size = len(page.encode())
    assert got == [(0, size + 1, "response", None), (1, 0, "response", None), (2, size, "response", None), (2, size, "response", None),
                   (3, 5, "response", None), (4, 5, "response", None), (5, size, "revisit", 2), (7, size, "revisit", 2), (8, 5, "response", None)]
    index = warc.CaptureIndex(spark, scratch)
    assert sorted(r["page_id"] for r in index.captures("http://a.example/x")) == [1, 5]
    assert index.captures("http://b.example/y?q=1")[0]["payload"].decode() == page
    assert index.captures("http://c.example/") == []
    assert [r["page_id"] for r in index.captures("https://www.a.example:8080/x")] == [8]
    empty = f"{scratch}/empty"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archives(spark, empty).count() == 0
