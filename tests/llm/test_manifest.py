"""The distributed tree against one built in a loop."""

import hashlib
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.llm.manifest import Parent, check_documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_row(row):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def tree(hashes):
    """The levels of a tree from its leaves up."""
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][a : a + 16]) for a in range(0, len(levels[-1]), 16)])
    return levels


def climb(levels, at, changed):
    """The siblings of a leaf, and the root if it were ``changed``."""
    siblings = []
    for level in levels[:-1]:
        run, slot = list(level[at - at % 16 : at - at % 16 + 16]), at % 16
        siblings += run[:slot] + run[slot + 1 :]
        run[slot] = changed
        changed, at = digest(*run), at // 16
    return siblings, changed


def expected(rows):
    first = lambda x: (x is not None, x or 0)
    by_source = defaultdict(list)
    for doc_id, source, lang, n_chars, text, now in rows:
        leaf, offered = hash_row((doc_id, source, lang, n_chars, text)), hash_row((doc_id, source, lang, n_chars, now))
        by_source[source].append((first(doc_id), leaf, "" if offered == leaf else offered, doc_id, offered))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([r[1] for r in sorted(by_source[s], key=lambda r: r[:3])]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    out = []
    for n, source in enumerate(names):
        for at, (_, leaf, _, doc_id, offered) in enumerate(sorted(by_source[source], key=lambda r: r[:3])):
            below, subroot = climb(trees[source], at, offered)
            above, root = climb(top, n, subroot)
            out.append((doc_id, leaf, trees[source][-1][0], top[-1][0], digest(*below, *above), root, root == top[-1][0]))
    return out


def check(spark, rows):
    documents = spark.createDataFrame(
        [(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars int, text string, now string, leaf string"
    )  # leaf: a column with a clashing name
    found = check_documents(documents.repartition(5), tempfile.mkdtemp(prefix="daybook-test-"), "now")
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(expected(rows), key=key)


@pytest.mark.parametrize("counts", [[1], [16, 17], [256, 1, 257], [4097, 2, 15, *[1] * 20]])
def test_trees_of_every_height(spark, counts):
    rng = random.Random(len(counts))
    rows = []  # made-up rows, a fifth of them with changed texts
    for source, count in enumerate(counts):
        for n in range(count):
            text = f"Text {rng.random()} é"
            rows.append((source * 10_000 + n, None if source == 1 else f"s{source}", "en", len(text), text, text.lower() if n % 5 == 0 else text))
    check(spark, rows)


def test_nulls_repeated_rows_and_long_texts(spark):
    same = (7, "web", "en", 4, "Same", "Same")
    check(spark, [
        same, same, (7, "web", "en", 4, "Same", "same"), (None, "web", None, None, None, None), (8, None, "de", 1, "A", "a"), (9, "", "de", 0, "", ""),
        (10, "web", "en", None, "A long text. " * 100_000, "A long text. " * 100_000), (11, "ß", "en", 1, None, "now there"),
    ])


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")
    assert check_documents(nothing, tempfile.mkdtemp(prefix="daybook-test-")).collect() == []


def test_a_parent_resumes_its_state_at_any_slot():
    children = [digest(str(n)) for n in range(16)]
    parent = Parent(children)
    for slot in range(16):
        changed = [*children[:slot], digest("new"), *children[slot + 1 :]]
        assert parent.fold(slot, digest("new")) == digest(*changed)
        assert parent.siblings(slot).decode() == "".join(children[:slot] + children[slot + 1 :])


def test_a_changed_table_is_found_out(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("now", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    found = check_documents(documents, tempfile.mkdtemp(prefix="daybook-test-"), "now").join(documents.select("doc_id", "text", "now"), "doc_id")
    assert found.where(~F.col("verified").eqNullSafe(F.col("text").eqNullSafe(F.col("now")))).count() == 0
