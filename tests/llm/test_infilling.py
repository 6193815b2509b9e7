"""Fill-in-the-middle texts against plain slicing."""

import hashlib

import numpy as np
import regex

from daybook.llm.infilling import MARKERS, SkipList, rearrange, restored, unit_widths


def sliced(doc_id, text, units=list):
    """What ``rearrange`` should return, by slicing the list of units."""
    text = text or ""
    parts = units(text)
    n = len(parts)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(m in text for m in MARKERS) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_ranks_of_a_skip_list_are_exact():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 15, 16, 17, 300, 70_000):
        widths = rng.integers(1, 9, size)
        units = SkipList(widths)
        sums = np.concatenate([[0], np.cumsum(widths)])
        for rank in {0, size, size // 2, max(0, size - 1), *rng.integers(0, size + 1, 50).tolist()}:
            assert units.characters_before(rank) == sums[rank]


def rows_of(frame):
    key = lambda r: tuple((x is not None, x) for x in r)
    return sorted((tuple(r) for r in frame.collect()), key=key)


def check(spark, rows, units=list, **options):
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string")  # form: a column with a clashing name
    found = rearrange(documents, **options)
    key = lambda r: tuple((x is not None, x) for x in r)
    assert rows_of(found) == sorted((sliced(d, t, units) for d, t, _ in rows), key=key)
    again = rows_of(found.select("doc_id", restored("output", "form").alias("text")))
    assert again == sorted(((d, t or "") for d, t, _ in rows), key=key)


def test_odd_texts(spark):
    texts = [None, "", "a", "\n", "ends with <", "<P", "S>", "<P>", "holds <M> inside", "🙂é字" * 50, "x" * 200_000, "same", "same", "$1 \\E\\Q"]
    rows = [(n, t, "") for n, t in enumerate(texts * 8)] + [(None, "no id", ""), (3, "\n", "repeated")]
    check(spark, rows)


def test_every_form_occurs_and_restores(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    check(spark, [(r.doc_id, r.text, "") for r in documents.collect()])
    assert {r.form for r in rearrange(documents).select("form").distinct().collect()} == {"plain", "psm", "spm"}


def test_words_as_units(spark):
    pattern = r"\S+\s*"

    def words(text):
        found = regex.findall(pattern, text)
        return [text[: len(text) - len("".join(found[1:]))], *found[1:]] if text else []

    check(spark, [(n, t, "") for n, t in enumerate(["one two  three\nfour", "  led by spaces", "   ", "é 字 🙂", ""] * 10)], words, unit=pattern)
    assert unit_widths("", regex.compile(pattern)).tolist() == []


def test_empty_table(spark):
    check(spark, [])
