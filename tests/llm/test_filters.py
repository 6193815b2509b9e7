"""Deduplication and decontamination against brute force over small made-up texts."""

import itertools
import random

import pytest

from daybook.llm import components, decontaminate, exact_dedup, line_dedup

ODD = [None, "", " ", "a", "A", "a", None, "é́ x", "x " * 40_000, "x " * 40_000, "one\ntwo\nthree"]


def prose(rng, words):
    """Made-up sentences."""
    out = []
    for n in range(words):
        out.append("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) + ("." if n % 7 == 6 else ""))
    return " ".join(out)


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed%d" % rng.randrange(1000)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Texts, exact copies and near copies, some of them around the threshold."""
    rng = random.Random(4)
    bases = [prose(rng, rng.randint(20, 120)) for _ in range(12)]
    texts = ODD + bases + bases[:3] * 4
    for base in bases:
        texts += [edited(rng, base, rng.randint(1, 8)) for _ in range(rng.randint(0, 12))]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("largest", [False, True])
def test_exact_groups(documents, corpus, scratch, largest):
    got = exact_dedup.exact_groups(documents(corpus), scratch, keep_largest=largest).collect()
    assert len(got) == len(corpus)
    for row in got:
        same = [n for n, t in enumerate(corpus) if (t or "") == (corpus[row.doc_id] or "")]
        keep = max(same) if largest else min(same)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same), row.doc_id == keep)


def test_copies_that_span_ranges_form_one_group(spark, documents, scratch):
    table = documents(["same"] * 500 + ["other"] * 3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_dedup.exact_groups(table, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r.keep_id, r.group_size) for r in got} == {(0, 500), (500, 3)}


def shingles(text, width):
    words = [w for w in (text or "").lower().split(" ") if w.strip("\n")]
    words = [w for t in words for w in t.split()]
    if 0 < len(words) < width:
        return {tuple(words)}
    return set(zip(*(words[n:] for n in range(width))))


def test_components_of_a_long_chain(spark, scratch):
    edges = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    labels = {r.node: r.label for r in components.connected_components(edges, scratch).collect()}
    assert labels == {**{n: 0 for n in range(41)}, 100: 90, 90: 90}


def test_repeated_lines_go_from_later_documents(documents, scratch):
    passage = "The first of these lines is long.\nThe second line is long too.\nA third line ends the passage.\n"
    texts = {
        1: "An opening.\n" + passage + "An end.", 2: "Another opening.\n" + passage + "Another end.", 3: passage,
        4: "The second line is long too.\nAlone.", 5: None, 6: "", 7: "a.\nb.\nc.", 8: "a.\nb.\nc.", 9: "No repeats here. None at all. Really none.",
    }
    table = documents(list(texts.items()))
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(table, scratch).collect()}
    assert got[2].text == "Another opening.\nAnother end." and got[2].n_chars == len(got[2].text)
    assert 3 not in got
    assert {n: r.text for n, r in got.items() if n != 2} == {n: t for n, t in texts.items() if n not in (2, 3)}


def test_a_passage_repeated_within_one_document(documents, scratch):
    passage = "Some sentence stands here. Another one follows it. And so does a third. "
    (row,) = line_dedup.remove_repeated_lines(documents([passage + "Between them is this. " + passage]), scratch).collect()
    assert row.text == passage + "Between them is this. "


@pytest.mark.parametrize("joint", [" ", ""])
def test_a_passage_within_long_sentences(documents, scratch, joint):
    """50 made-up words without a stop, between other words of the same sentence; also in a script without spaces."""
    rng = random.Random(5)

    def words(n):
        return [chr(rng.randrange(0x4E00, 0x9000)) if not joint else "".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]

    passages = [words(50) for _ in range(40)]
    texts = [joint.join(words(rng.randint(0, 30)) + p + words(rng.randint(1, 30))) for p in passages * 2]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(texts), scratch, min_chars=1).collect()}
    assert [got[n] for n in range(40)] == texts[:40]
    for n in range(40, 80):
        # what stays are the words outside and at most a part of a line at either end
        assert len(got[n]) < len(texts[n]) and joint.join(passages[n - 40][12:-12]) not in got[n]


def test_a_long_menu_of_short_lines(documents, scratch):
    menu = "".join(f"{a}{b}\n" for a in "abcdef" for b in "uvwxyz")
    got = line_dedup.remove_repeated_lines(documents([f"One page.\n{menu}Its end.", f"Another page.\n{menu}The end."]), scratch)
    assert {r.doc_id: r.text for r in got.collect()} == {0: f"One page.\n{menu}Its end.", 1: "Another page.\nThe end."}


def test_contained_items(spark, documents):
    rng = random.Random(8)
    items = [prose(rng, rng.randint(5, 60)) for _ in range(40)] + ["four words are few", "word", "four words", None, ""]
    texts = [None, "", "short", "Only “four words” are few.", "Here, four words\nare few!", "a word"]
    for item in items[:40]:
        before, after = prose(rng, rng.randint(0, 3000)), prose(rng, 50)
        texts.append(f"{before}\n{edited(rng, item, rng.randint(0, 2)).upper()} {after}")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def words(text):
        found = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return lambda width: set(zip(*(found[n:] for n in range(width)))), len(found)

    want = []
    for i, item in enumerate(items):
        shingled, size = words(item)
        wanted = shingled(min(size, 5)) if size else set()
        for d, text in enumerate(texts):
            found = len(wanted & words(text)[0](min(size, 5))) if size else 0
            if wanted and 100 * found >= 80 * len(wanted):
                want.append((d, i, len(wanted), found))
    want.sort()
    assert [(d, i) for d, i, _, _ in want if i >= 40] == [(3, 40), (3, 42), (4, 40), (4, 42), (5, 41)]
    assert 10 < len(want) < 45
    for size in (decontaminate.PASS_SHINGLES, 300):
        got = decontaminate.contained_items(documents(texts), table, pass_shingles=size).collect()
        assert sorted(map(tuple, got)) == want
    assert decontaminate.contained_items(documents(texts), table.limit(0)).count() == 0
    assert decontaminate.remove_contaminated(documents(texts), table).count() == len(texts) - len({d for d, *_ in want})


def test_line_dedup_keeps_columns_of_any_name(documents, scratch):
    passage = "The first of these lines is long.\nThe second line is long too.\nA third line ends the passage.\n"
    table = documents([passage + "One.", passage + "Two.", passage + "Three."])
    for name in ("covered", "row", "lines", "document", "position", "hash_1"):
        table = table.withColumn(name, table.doc_id)
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(table, scratch).collect()}
    assert got[0].text == passage + "One." and got[1].text == "Two." and got[2].text == "Three." and got[2].covered == got[2].row == 2
