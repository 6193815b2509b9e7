"""Folded merges against the public encoder of the same rank file."""

import hashlib
import os
import random
import struct
import tempfile

import pytest
import regex
import tiktoken

from daybook.llm import folded_bpe
from daybook.llm.bpe import WORD_PATTERN

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")

pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR has no rank file")

TEXTS = [
    None, "", " ", "\n\n  \n", "Hello, world!  It's 12345 o'clock", "naïve café — 你好，世界 🙂🙂", "<|endoftext|> is text",
    "tab\tand no-break　space ", "Ünïcödé" * 12, "x" * 5000, "ab" * 40_000, " ".join(["recurring"] * 3000), "\x00\x01 control", "same", "same",
]


@pytest.fixture(scope="module")
def encoder():
    ranks = folded_bpe.load_ranks(RANKS)
    return tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoded(spark, rows, **options):
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")  # ids: a column with a clashing name
    found = folded_bpe.encode_and_decode(documents.repartition(3), RANKS, tempfile.mkdtemp(prefix="daybook-test-"), **options)
    return sorted((r.doc_id, r.n_tokens, bytes(r.ids), bytes(r.decoded)) for r in found.collect())


def expected(encoder, rows):
    out = []
    for doc_id, text, _ in rows:
        ids = encoder.encode_ordinary(text or "")
        out.append((doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()))
    return sorted(out)


def test_odd_texts_match_the_public_encoder(spark, encoder):
    rows = [(n, text, "x") for n, text in enumerate(TEXTS)] + [(3, TEXTS[3], "again")]
    assert encoded(spark, rows) == expected(encoder, rows)


def test_invented_words_match_in_small_blocks(spark, encoder, sf001):
    rng = random.Random(5)
    letters = "etaoinshrdlu ETAO.,'0123éß字\n"
    rows = [(n, "".join(rng.choices(letters, k=rng.randrange(400))), "") for n in range(300)]  # made-up texts
    rows += [(1000 + r.doc_id, r.text, "") for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert encoded(spark, rows, block_chars=20_000) == expected(encoder, rows)


def test_empty_table(spark):
    assert encoded(spark, []) == []


def test_digests_of_a_table(spark, encoder, sf001):
    found = {r.doc_id: r for r in folded_bpe.document_folded_tokens(spark, sf001).collect()}
    documents = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    assert len(found) == len(documents)
    for row in documents:
        ids = encoder.encode_ordinary(row.text or "")
        assert found[row.doc_id].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert found[row.doc_id].decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_ranks_that_merges_do_not_make_are_refused():
    ranks = {bytes([b]): b for b in range(256)}
    folded_bpe.check_ranks(ranks | {b"ab": 256, b"abc": 257})
    with pytest.raises(ValueError):
        folded_bpe.check_ranks(ranks | {b"abc": 256})


def test_queue_merges_like_the_public_encoder(encoder):
    rng = random.Random(1)
    for _ in range(500):
        word = "".join(rng.choices("ethan", k=rng.randrange(1, 90)))
        if regex.fullmatch(r"\p{L}+", word):
            assert folded_bpe.merge_by_queue(word.encode(), folded_bpe.load_ranks(RANKS)) == encoder.encode_ordinary(word)
