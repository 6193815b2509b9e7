"""Byte-level BPE: encode texts to token ids and decode ids to text.

The vocabulary file is a ``tokenizers`` JSON file of a byte-level BPE model.
A word's symbols form a doubly linked list, and its possible merges are taken
in order of rank.  Long words use a priority queue in which an entry whose
symbols have since been merged away is skipped when it comes up.  Short words
are merged many at a time: each step takes the lowest rank of every word at
once, and entries of symbols merged away are blanked.  Both give the same ids.
Decoding concatenates the vocabulary strings of the ids.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.pieces import PieceMemory, pieces_of, text_blocks

#: How byte-level models cut a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Upper lengths in bytes of the groups of short words that are merged together.
SHORT_WORDS = (6, 9, 13, 20, 40)

#: Rank of a pair that cannot be merged.
NO_MERGE = np.int64(1 << 62)

DIGESTS_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
TOKENS_SCHEMA = "doc_id long, n_tokens long, ids array<int>, decoded string"


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = {b: chr(b) for b in printable}
    for n, b in enumerate(b for b in range(256) if b not in symbols):
        symbols[b] = chr(256 + n)
    return symbols


class PairRanks:
    """Merge ranks by pair of symbols, looked up for whole arrays.

    A hash table holds most pairs and a second one those whose slot was taken.
    """

    BITS = 20

    def __init__(self, left: np.ndarray, right: np.ndarray):
        keys = self._key(left, right)
        ranks = np.arange(len(keys), dtype=np.int64)
        self.tables = []
        while len(keys):
            slots = self._slot(keys, len(self.tables))
            _, first = np.unique(slots, return_index=True)
            table_keys = np.full(1 << self.BITS, np.iinfo(np.uint64).max, np.uint64)
            table_ranks = np.full(1 << self.BITS, NO_MERGE, np.int64)
            table_keys[slots[first]] = keys[first]
            table_ranks[slots[first]] = ranks[first]
            self.tables.append((table_keys, table_ranks))
            keys, ranks = np.delete(keys, first), np.delete(ranks, first)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray, table: int) -> np.ndarray:
        odd = np.uint64((0x9E3779B97F4A7C15 * (2 * table + 1)) % (1 << 64))
        return (keys * odd) >> np.uint64(64 - self.BITS)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        found = np.full(len(keys), NO_MERGE, np.int64)
        for n, (table_keys, table_ranks) in enumerate(self.tables):
            slots = self._slot(keys, n)
            np.copyto(found, table_ranks[slots], where=table_keys[slots] == keys)
        return found


class ByteBpe:
    """Encoder and decoder over one vocabulary file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        symbols = byte_symbols()
        vocab = model["vocab"]
        back = {c: b for b, c in symbols.items()}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.blank = max([*vocab.values(), *self.added.values()]) + 1
        self.byte_ids = np.array([vocab[symbols[b]] for b in range(256)], np.int64)
        self.strings = [b""] * self.blank
        for token, i in vocab.items():
            self.strings[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        for token, i in self.added.items():
            self.strings[i] = token.encode()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.ranks = PairRanks(left, right)
        self.rank_of = {(a, b): r for r, (a, b) in reversed(list(enumerate(zip(left.tolist(), right.tolist()))))}
        self.words = regex.compile(WORD_PATTERN)
        self.specials = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
            if self.added else None
        )
        self.memory = PieceMemory(self._encode_pieces)

    def merge_long(self, word: bytes) -> bytes:
        """Ids of one word, by a priority queue over a doubly linked list."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n, blank, rank_of = len(ids), self.blank, self.rank_of
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(rank_of[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in rank_of]
        heapify(queue)
        while queue:
            rank, i = heappop(queue)
            j = after[i]
            if j >= n or rank_of.get((ids[i], ids[j])) != rank:
                continue  # stale: one of the two symbols has changed
            ids[i], ids[j] = int(self.merged[rank]), blank
            j = after[i] = after[j]
            if j < n:
                before[j] = i
            for a, b in ((before[i], i), (i, j)):
                if a >= 0 and b < n and (r := rank_of.get((ids[a], ids[b]))) is not None:
                    heappush(queue, (r, a))
        return np.array([i for i in ids if i != blank], "<u4").tobytes()

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of many words of similar length, one merge of each word per step."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        starts, n, blank = ends - lengths, int(ends[-1]), self.blank
        # place n lies outside all words: its symbol joins with nothing
        ids = np.append(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], blank)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = before[starts] = n
        place = np.arange(n + 1)

        def entry(at: np.ndarray, ranks: np.ndarray) -> np.ndarray:
            return np.where(ranks < NO_MERGE, ranks << 32 | at, NO_MERGE)

        queue = entry(place, self.ranks(ids, ids[after.clip(0, n)]))
        while True:
            lowest = np.minimum.reduceat(queue[:n], starts)
            lowest = lowest[lowest < NO_MERGE]
            if not len(lowest):
                break
            i = lowest & 0xFFFFFFFF
            j = after[i]
            k = after[j]
            ids[i], ids[j] = self.merged[lowest >> 32], blank
            queue[j] = NO_MERGE
            after[i], before[k] = k, i
            h = before[i]
            queue[i] = entry(i, self.ranks(ids[i], ids[k]))
            queue[h] = entry(h, self.ranks(ids[h], ids[i]))
            queue[n] = NO_MERGE
        left = ids[:n] != blank
        data = ids[:n][left].astype("<u4").tobytes()
        stops = (np.add.reduceat(left, starts, dtype=np.int64).cumsum() * 4).tolist()
        return [data[a:b] for a, b in zip([0, *stops], stops)]

    def merge(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words, as unsigned 32-bit integers."""
        data = list(map(str.encode, words))
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        order = np.argsort(lengths, kind="stable")
        out: dict[str, bytes] = {}
        a = 0
        for b in np.searchsorted(lengths[order], SHORT_WORDS, "right").tolist():
            if a < b:
                group = order[a:b].tolist()
                out.update(zip([words[n] for n in group], self.merge_short([data[n] for n in group])))
            a = b
        out.update((words[n], self.merge_long(data[n])) for n in order[a:].tolist())
        return out

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        find = self.words.findall
        mixed = {p: find(p[1:] if p[0] == " " else " " + p) for p in pieces if not p.isalpha()}
        words = set().union(*mixed.values())
        words.update([" " + p for p in pieces if p not in mixed])
        get = self.merge(list(words)).__getitem__
        return [b"".join(map(get, mixed[p])) if p in mixed else get(" " + p) for p in pieces]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts; strings of added tokens become their own id."""
        special = {n for n, t in enumerate(texts) if any(s in t for s in self.added)}
        plain = self.memory.encode([[] if n in special else pieces_of(t) for n, t in enumerate(texts)])
        for n in special:
            plain[n] = b"".join(
                np.array([self.added[part]], "<u4").tobytes() if part in self.added else self.memory.encode([pieces_of(part)])[0]
                for part in self.specials.split(texts[n]) if part
            )
        return [np.frombuffer(ids, "<u4") for ids in plain]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_model(path: str) -> ByteBpe:
    """The model in the JSON file at a path this process can open."""
    with open(path, encoding="utf-8") as f:
        return ByteBpe(json.load(f))


def share_file(spark: SparkSession, path: str) -> str:
    """Send a small vocabulary file to every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def tokenize(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text and decode it again: doc_id, n_tokens, ids, decoded.

    ``vocabulary`` is the model's JSON file on the submitting machine.  A null
    or empty text has no tokens and decodes to the empty text.  Repeated rows
    give repeated results; other columns of ``documents`` are not read.
    """
    name = share_file(documents.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(SparkFiles.get(name))
        for doc_ids, texts in text_blocks(batches):
            ids = [i.tolist() for i in model.encode(texts)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids": pa.array(ids, pa.list_(pa.int32())),
                "decoded": pa.array(map(model.decode, ids), pa.string()),
            })

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, TOKENS_SCHEMA)


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of every text's ids and of the text decoded from them.

    ``ids_sha256`` is taken over the decimal ids joined by commas and
    ``decoded_sha256`` over the decoded text in UTF-8, both in lower-case hex.
    Digests are taken beside the encoder, so the ids never leave the worker.
    """
    name = share_file(documents.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(SparkFiles.get(name))
        decimal = [str(i) for i in range(model.blank)].__getitem__
        for doc_ids, texts in text_blocks(batches):
            counts, of_ids, of_texts = [], [], []
            for array in model.encode(texts):
                ids = array.tolist()
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(decimal, ids)).encode()).hexdigest())
                of_texts.append(hashlib.sha256(model.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(of_ids, pa.string()),
                "decoded_sha256": pa.array(of_texts, pa.string()),
            })

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, DIGESTS_SCHEMA)


def document_token_digests(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """``token_digests`` of the ``documents`` table under ``source``.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(spark.read.parquet(f"{source}/documents.parquet"), path)
