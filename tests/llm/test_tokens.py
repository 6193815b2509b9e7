"""Encoding, decoding and token files, against the tokenizers library and exact round trips."""

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pytest

from daybook.llm import bpe, token_files

# made up for the test: spaces of every kind, marks, digits, added tokens and unusual letters
ODD = ["", " ", "  a", "a  b \n c ", "It's  we'll\r\n\tgo", "<|endoftext|>x <|endoftext|>", "é ́e ÀÉ İ ΑΣ Σ",
       "漢字 🙂🙂‍", "\x00 \x1c\x85\xa0z", "a" * 500, "12345 6½", "thethethe " * 300]


def strings(n, seed=3):
    rng = random.Random(seed)
    letters = list("aAbBéß 漢🙂\n\t 12'stre") + ["<|endoftext|>", "  ", "́"]
    return ODD + ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    from tokenizers import Tokenizer

    return lambda name: Tokenizer.from_file(os.path.join(tokenizer_dir, name))


def test_encoder_matches_the_library(library, tokenizer_dir):
    model = bpe.load_model(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    tokenizer = library("byte_bpe_50k.json")
    texts = strings(3000)
    for text, ids in zip(texts, model.encode(texts)):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text
        assert model.decode(want) == tokenizer.decode(want, skip_special_tokens=False)


def test_queue_and_stepwise_merging_agree(tokenizer_dir):
    model = bpe.load_model(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    words = [w.encode() for t in strings(500) for w in t.split() if w]
    for word in words:
        assert model.merge_short([word])[0] == model.merge_long(word)


def test_cut_ids_decode_to_replacement_characters(library, tokenizer_dir):
    model = bpe.load_model(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    tokenizer = library("byte_bpe_50k.json")
    ids = tokenizer.encode("漢字🙂 é").ids
    for a in range(len(ids)):
        for b in range(a, len(ids) + 1):
            assert model.decode(ids[a:b]) == tokenizer.decode(ids[a:b], skip_special_tokens=False)


def test_digests_of_a_table(documents, library, tokenizer_dir):
    texts = [None, *strings(200)]
    got = bpe.token_digests(documents(texts), os.path.join(tokenizer_dir, "byte_bpe_50k.json")).collect()
    tokenizer = library("byte_bpe_50k.json")
    assert len(got) == len(texts)
    for row in got:
        ids = tokenizer.encode(texts[row.doc_id] or "").ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_tokenize_returns_ids_and_text(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = {r.doc_id: r for r in bpe.tokenize(documents(["a b", None]), path).collect()}
    assert rows[0].decoded == "a b" and rows[0].n_tokens == len(rows[0].ids) == 2
    assert rows[1].ids == [] and rows[1].decoded == ""
    assert bpe.tokenize(documents([]), path).count() == 0


@pytest.mark.parametrize("top", [1, 200, 256, 70_000, 2**32])
def test_packed_ids_allow_random_access(top):
    rng = np.random.default_rng(5)
    for size in (0, 1, 511, 512, 513, 5000):
        ids = rng.integers(0, top, size)
        file = token_files.TokenFile(io.BytesIO(token_files.pack(ids)))
        assert file.slice(0, size).tolist() == ids.tolist()
        for place in rng.integers(0, max(size, 1), 20 if size else 0).tolist():
            assert file[place] == ids[place]
            assert file.slice(place, place + 700).tolist() == ids[place : place + 700].tolist()
        with pytest.raises(IndexError):
            file[size]


def test_token_files_hold_every_document_in_order(documents, library, tokenizer_dir, scratch):
    texts = [None, *strings(300)]
    order = random.Random(1).sample(range(len(texts)), len(texts))
    table = documents([(i, texts[i]) for i in order])
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    manifest = token_files.write_token_files(table, scratch, path, end_id=1, file_tokens=500)
    assert manifest.count() > 3
    got = {r.doc_id: r for r in token_files.read_token_digests(manifest, scratch).collect()}
    tokenizer, start = library("word_bpe_49k.json"), 0
    for n, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[n].start, got[n].n_tokens) == (start, len(ids)), text
        assert got[n].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_an_empty_table(documents, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    manifest = token_files.write_token_files(documents([]), scratch, path, end_id=1)
    assert token_files.read_token_digests(manifest, scratch).count() == 0
