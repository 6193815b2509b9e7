"""Byte-level BPE over the distinct words of a corpus, merged by Spark's array functions.

1.  Texts are cut into words in blocks.  A block keeps its texts as numbers:
    the id of a word that is a token itself, or else the place of the word
    among the block's other distinct words.
2.  The distinct words of all blocks together are merged once each (once for
    every ``WORD_BLOCKS`` blocks that have the word).  A fold runs over the
    tokens that occur in a word, lowest rank first, and joins the two parts
    that make up the token.  Ranks come from a map that is a literal of the
    query.
3.  Each block gets its words' ids back and puts its texts together.  Decoding
    concatenates the binary pieces of the ids.

A word of more than 62 bytes does not fit the fold's bit mask; it is merged
when it is met, with a priority queue.
"""

from __future__ import annotations

import base64
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.bpe import WORD_PATTERN, share_file
from daybook.llm.components import stored
from daybook.llm.pieces import pieces_of, text_blocks
from daybook.session import run_folder

#: Characters of text in a block.  Only its numbers and distinct words are held in memory.
BLOCK_CHARS = 64_000_000

#: Blocks that share one merge of a word, so that no word's list of blocks grows without end.
WORD_BLOCKS = 1000

#: Longest word that the fold takes, in bytes: one bit for each place between two bytes, and the ends.
FOLD_BYTES = 62

#: Maps that the ranks are spread over, since Spark searches a map from its first entry on.
RANK_MAPS = 1 << 13

#: Pieces between spaces whose words are remembered at a time.
KNOWN_PIECES = 200_000

#: Ids put together at a time.
SLICE_IDS = 500_000

#: A use of a word is one number: its block, then in the lower bits its place among the block's words.
PLACE_BITS = 28

TOKENS_SCHEMA = "doc_id long, n_tokens long, ids binary, decoded binary"


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """The tokens in a rank file (base64 of the token, a space, its rank) with their ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_by_queue(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word of any length, by a priority queue over linked parts."""
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue: list[tuple[int, int, int]] = []

    def add(a: int) -> None:
        if 0 <= a and end[a] < n and (rank := ranks.get(word[a : end[end[a]]])) is not None:
            heappush(queue, (rank, a, end[end[a]]))

    for a in range(n):
        add(a)
    while queue:
        _, a, stop = heappop(queue)
        b = end[a]
        if b is None or b >= n or end[b] != stop:
            continue  # one of the two parts has changed since
        end[a], end[b] = stop, None
        if stop < n:
            before[stop] = a
        add(before[a])
        add(a)
    out, a = [], 0
    while a < n:
        out.append(ranks[word[a : end[a]]])
        a = end[a]
    return out


def check_ranks(ranks: dict[bytes, int]) -> None:
    """Raise unless every byte is a token and every token is made by merges of lower rank.

    Merging in the order of ranks, as the fold does, rests on this.
    """
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("a rank file needs a token for every byte")
    for token, rank in ranks.items():
        if merge_by_queue(token, ranks) != [rank]:
            raise ValueError(f"merges do not make the token {token!r}")


def merged_ids(spark: SparkSession, word: Column, ranks: dict[bytes, int]) -> tuple[Column, Column]:
    """Two steps that merge a word of 2 to ``FOLD_BYTES`` bytes, given with a character for each byte.

    The first is an array of the places where the merged parts start, to be
    named ``starts``; the second takes that column and gives the parts' ids.
    """
    def map_of(part: Column) -> Column:
        return F.hash(part).bitwiseAND(F.lit(RANK_MAPS - 1))

    maps: list[dict[str, int]] = [{} for _ in range(RANK_MAPS)]
    tokens = spark.createDataFrame([(token.decode("latin-1"), rank) for token, rank in ranks.items()], "token string, rank long")
    for token, rank, at in tokens.select("token", "rank", map_of(F.col("token"))).collect():
        maps[at][token] = rank
    literal = F.from_json(F.lit(json.dumps(maps)), "array<map<string,bigint>>")
    longest = max(map(len, ranks))
    n = F.length(word)

    def rank_of(part: Column) -> Column:
        return F.get(literal, map_of(part))[part]

    # Spark's Python functions take only whole numbers as the distance of a shift
    def left(bits: Column, by: Column) -> Column:
        return F.call_function("shiftleft", bits, by)

    def tokens_at(i: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(2), F.least(n - i, F.lit(longest))), lambda size: F.substring(word, i + 1, size))
        return F.transform(parts, lambda part, k: left(rank_of(part), F.lit(16)) + i * 256 + k + 2)

    # every token inside the word as one number: rank, place, length
    found = F.sort_array(F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), n - 2), tokens_at))))
    one = F.lit(1).cast("long")

    # bit i of ``bounds`` says that a part starts at byte i
    def merge(bounds: Column, token: Column) -> Column:
        at, size = F.shiftright(token, 8).bitwiseAND(F.lit(255)).cast("int"), token.bitwiseAND(F.lit(255)).cast("int")
        ends = left(one, size) + 1
        inside = F.call_function("shiftright", bounds, at).bitwiseAND(left(one, size + 1) - 1)
        two_parts = (F.bit_count(inside) == 3) & (inside.bitwiseAND(ends) == ends)
        return F.when(two_parts, bounds.bitwiseAND(F.bitwise_not(left(left(one, size) - 2, at)))).otherwise(bounds)

    every = left(one, n + 1) - 1
    starts = F.aggregate(found, every, merge, lambda bounds: F.filter(
        F.sequence(F.lit(0), n - 1), lambda i: F.call_function("shiftright", bounds, i).bitwiseAND(one) == 1
    ))
    ids = F.transform("starts", lambda i, k: rank_of(F.substring(word, i + 1, F.coalesce(F.get("starts", k + 1), n) - i)).cast("int"))
    return starts, ids


def _cut_into_blocks(documents: DataFrame, name: str, target: str, block_chars: int) -> DataFrame:
    """(block, file, words): the texts as numbers in ``file``, and the distinct words that are no tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load_ranks(SparkFiles.get(name))
        tokens = {t.decode(): r.to_bytes(4, "little") for t, r in ranks.items() if t.decode(errors="ignore").encode() == t}
        find = regex.compile(WORD_PATTERN).findall
        store, root = fs.FileSystem.from_uri(target)

        class Words(dict):
            """The number of each word, in four bytes; a new word gets the next one."""

            def __missing__(self, word: str) -> bytes:
                data = word.encode() if len(word) > FOLD_BYTES // 4 else b""
                if len(data) > FOLD_BYTES:
                    return b"".join(i.to_bytes(4, "little") for i in merge_by_queue(data, ranks))
                self[word] = (len(ranks) + len(self) - len(tokens)).to_bytes(4, "little")
                return self[word]

        class Pieces(dict):
            """The numbers of the words in a piece between two spaces."""

            def __missing__(self, piece: str) -> bytes:
                if len(self) >= KNOWN_PIECES:
                    self.clear()
                found = [" " + piece] if piece.isalpha() else find(piece[1:] if piece[0] == " " else " " + piece)
                self[piece] = b"".join(map(words.__getitem__, found))
                return self[piece]

        words, pieces, doc_ids, texts, held = Words(tokens), Pieces(), [], [], 0
        block = TaskContext.get().partitionId() << 14  # so many blocks hold over a terabyte of text

        def flush() -> pa.RecordBatch:
            nonlocal block, words, pieces, doc_ids, texts, held
            store.create_dir(root, recursive=True)
            file = f"{uuid.uuid4().hex}.arrow"
            # lowest bytes first, then all second bytes, and so on: the upper ones are nearly all alike
            planes = [np.frombuffer(t, np.uint8).reshape(-1, 4).T.tobytes() for t in texts]
            table = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "numbers": pa.array(planes, pa.large_binary())})
            with store.open_output_stream(f"{root}/{file}") as out:
                with pa.ipc.new_file(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_table(table)
            new = [w.encode().decode("latin-1") for w in list(words)[len(tokens):]]
            words, pieces, doc_ids, texts, held = Words(tokens), Pieces(), [], [], 0
            block += 1
            return pa.RecordBatch.from_pydict({"block": [block - 1], "file": [file], "words": pa.array([new], pa.list_(pa.string()))})

        for ids, found in text_blocks(batches):
            for doc_id, text in zip(ids, found):
                doc_ids.append(doc_id)
                texts.append(b"".join(map(pieces.__getitem__, pieces_of(text))) if text else b"")
                held += len(text)
            if held >= block_chars:
                yield flush()
        if doc_ids:
            yield flush()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "block long, file string, words array<string>")


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all items of ranges that begin at ``starts``, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _put_together(rows: DataFrame, name: str, target: str) -> DataFrame:
    """The texts of each block from ``rows`` (use, ids, file), where a block's first row has its file."""

    def texts(file: str, parts: list[pa.ListArray], pieces: tuple) -> Iterator[pa.RecordBatch]:
        data, piece_starts, piece_sizes = pieces
        n = len(piece_sizes)
        found = [p.flatten().to_numpy() for p in parts]
        sizes = np.concatenate([np.ones(n, np.int64), *(p.value_lengths().to_numpy() for p in parts)]).astype(np.int64)
        ids = np.concatenate([np.arange(n, dtype="<u4"), *found]).astype("<u4")
        starts = np.cumsum(sizes) - sizes
        store, root = fs.FileSystem.from_uri(target)
        with store.open_input_file(f"{root}/{file}") as source:
            table = pa.ipc.open_file(source).read_all()
        texts = [np.frombuffer(t.as_buffer(), np.uint8).reshape(4, -1).T for t in table["numbers"]]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        slices = (np.cumsum(lengths) - lengths) // SLICE_IDS
        edges = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(lengths)]
        for a, b in zip(edges, edges[1:]):
            codes = np.ascontiguousarray(np.concatenate(texts[a:b])).view("<i4").reshape(-1)
            each = sizes[codes]
            own = ids[_ragged(starts[codes], each)]
            stops = np.cumsum(np.concatenate([[0], each]))[np.cumsum(np.concatenate([[0], lengths[a:b]]))]
            decoded = data[_ragged(piece_starts[own], piece_sizes[own])].tobytes()
            cuts = np.cumsum(np.concatenate([[0], piece_sizes[own]]))[stops].tolist()
            counts, raw, stops = np.diff(stops), own.tobytes(), (4 * stops).tolist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": table["doc_id"][a:b].combine_chunks(), "n_tokens": counts,
                "ids": pa.array([raw[x:y] for x, y in zip(stops, stops[1:])], pa.binary()),
                "decoded": pa.array([decoded[x:y] for x, y in zip(cuts, cuts[1:])], pa.binary()),
            })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load_ranks(SparkFiles.get(name))
        tokens = sorted(ranks, key=ranks.get)
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        pieces = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes
        file, parts = None, []
        for batch in batches:
            heads = set(np.flatnonzero(batch.column(2).is_valid().to_numpy(False)).tolist())
            edges = sorted({0, *heads, batch.num_rows})
            for a, b in zip(edges, edges[1:]):
                if a in heads:
                    if file:
                        yield from texts(file, parts, pieces)
                    file, parts, a = batch.column(2)[a].as_py(), [], a + 1
                if a < b:
                    parts.append(batch.column(1).slice(a, b - a))
        if file:
            yield from texts(file, parts, pieces)

    return rows.mapInArrow(run, TOKENS_SCHEMA)


def encode_and_decode(documents: DataFrame, rank_file: str, folder: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Token ids of every text, and the bytes decoded from them: doc_id, n_tokens, ids, decoded.

    ``ids`` are little-endian unsigned 32-bit integers.  ``rank_file`` lies on
    the submitting machine; its ranks are the ids and count from 0 without a
    gap.  A null or empty text has no ids; repeated rows give repeated
    results, and other columns are not read.  ``folder`` takes intermediate
    results and must be shared by all executors.
    """
    ranks = load_ranks(rank_file)
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must count from 0 without a gap")
    check_ranks(ranks)
    name = share_file(documents.sparkSession, rank_file)
    blocks = stored(_cut_into_blocks(documents, name, f"{folder}/texts", block_chars), f"{folder}/blocks")
    count = blocks.count()
    uses = blocks.select("block", F.posexplode("words").alias("place", "word")).withColumn("use", F.shiftleft("block", PLACE_BITS) + F.col("place") + 1)
    share = F.pmod(F.hash(F.shiftright("use", PLACE_BITS)), F.lit(-(-count // WORD_BLOCKS) or 1))
    # a block has a word once, so there is nothing to gather before the shuffle
    words = uses.select("word", share.alias("share"), "use").repartition("word", "share").groupBy("word", "share").agg(F.collect_list("use").alias("uses"))
    starts, ids = merged_ids(documents.sparkSession, F.col("word"), ranks)
    merged = words.select("word", "uses", starts.alias("starts")).select("uses", ids.alias("ids"))
    rows = merged.select(F.explode("uses").alias("use"), "ids", F.lit(None).cast("string").alias("file")).unionAll(
        blocks.select(F.shiftleft("block", PLACE_BITS), F.lit(None).cast("array<int>"), "file")
    )
    # a task for each block, however few bytes its words take
    rows = rows.repartition(max(1, count), F.shiftright("use", PLACE_BITS)).sortWithinPartitions("use")
    return _put_together(rows, name, f"{folder}/texts")


def document_folded_tokens(spark: SparkSession, source: str, rank_file: str | None = None) -> DataFrame:
    """Digests of the ids and decoded bytes of every text in the ``documents`` table under ``source``.

    ``rank_file`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encode_and_decode(spark.read.parquet(f"{source}/documents.parquet"), path, run_folder(spark, "folded-bpe"))
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
