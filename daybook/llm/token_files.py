"""Token-id files with random access to any token.

A file stores ids as directly addressable codes.  An id is split into bytes;
the first level holds everyone's lowest byte, the second level the next byte
of those ids that need one, and so on.  Each level has a bitmap that says
which of its bytes continue on the next level, and a rank directory that
counts the set bits before each run of 512.  The place of an id on the next
level is the rank of its bit, so any token or range is read without decoding
what lies before it.

Layout, all little-endian: ``DACIDS01``, the number of levels (u64), then per
level the number of its bytes (u64); after this header each level's bytes,
its bitmap in whole runs of 64 bytes, and its directory (u64 per run).
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.bpe import share_file
from daybook.llm.pieces import PieceMemory, pieces_of, text_blocks
from daybook.session import run_folder

MAGIC = b"DACIDS01"
RUN_BITS = 512

#: Tokens after which a new file is begun; a document is never cut.
FILE_TOKENS = 4_000_000

MANIFEST_SCHEMA = "part int, seq int, file string, tokens long, doc_ids array<long>, counts array<long>"
CHECK_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def pack(ids: np.ndarray) -> bytes:
    """The file contents for unsigned integers ``ids``."""
    rest = ids.astype(np.uint64)
    sizes, parts = [], []
    while True:
        low = rest.astype(np.uint8)
        rest >>= np.uint64(8)
        more = rest > 0
        bits = np.packbits(more, bitorder="little")
        bits = np.append(bits, np.zeros(-len(bits) % (RUN_BITS // 8), np.uint8))
        ones = np.bitwise_count(bits.view(np.uint64)).reshape(-1, RUN_BITS // 64).sum(axis=1, dtype=np.uint64)
        sizes.append(len(low))
        parts += [low.tobytes(), bits.tobytes(), (np.cumsum(ones, dtype=np.uint64) - ones).tobytes()]
        rest = rest[more]
        if not len(rest):
            break
    return b"".join([MAGIC, np.array([len(sizes), *sizes], "<u8").tobytes(), *parts])


class TokenFile:
    """Random access to the ids in an open file; reads only the bytes it needs."""

    def __init__(self, source):
        self.source = source
        if self._read(0, 8) != MAGIC:
            raise ValueError("not a token-id file")
        levels = int(np.frombuffer(self._read(8, 8), "<u8")[0])
        sizes = np.frombuffer(self._read(16, 8 * levels), "<u8").tolist()
        self.levels = []
        at = 16 + 8 * levels
        for size in sizes:
            runs = -(-size // RUN_BITS)
            self.levels.append((at, at + size, at + size + runs * RUN_BITS // 8))
            at += size + runs * (RUN_BITS // 8 + 8)
        self.size = sizes[0]

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The ids at places ``start`` to ``stop`` (exclusive)."""
        start, stop = max(0, start), min(stop, self.size)
        out = np.zeros(max(0, stop - start), np.uint64)
        at = np.arange(len(out))
        for level, (values, bitmap, directory) in enumerate(self.levels):
            if not len(at):
                break
            out[at] |= np.frombuffer(self._read(values + start, stop - start), np.uint8).astype(np.uint64) << np.uint64(8 * level)
            first = start // RUN_BITS
            bits = np.unpackbits(
                np.frombuffer(self._read(bitmap + first * RUN_BITS // 8, (stop + 7) // 8 - first * RUN_BITS // 8), np.uint8),
                bitorder="little",
            )
            inside = start - first * RUN_BITS
            more = bits[inside : inside + stop - start].astype(bool)
            start = int(np.frombuffer(self._read(directory + 8 * first, 8), "<u8")[0]) + int(bits[:inside].sum())
            stop = start + int(more.sum())
            at = at[more]
        return out.astype("<u4")

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.size:
            raise IndexError(place)
        return int(self.slice(place, place + 1)[0])


def _word_pattern(settings: dict) -> str | None:
    """The pattern whose matches in lower-cased ASCII text are the words of a vocabulary with these settings, if it has one."""
    steps = settings["pre_tokenizer"] or {}
    first, *rest = steps.get("pretokenizers", [steps])
    by_pattern = first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"] and "Regex" in first["pattern"]
    # bytes stand for themselves if they are visible ASCII
    by_bytes = all(s["type"] == "ByteLevel" and not s["add_prefix_space"] and not s["use_regex"] for s in rest)
    normal = settings["normalizer"] or {}
    kinds = {s["pattern"].get("Regex") if s["type"] == "Replace" else s["type"] for s in normal.get("normalizers", [normal]) if s}
    return first["pattern"]["Regex"] if by_pattern and by_bytes and "Lowercase" in kinds <= {"NFC", "Lowercase", r"\s+"} else None


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceMemory:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core a task; Spark runs the tasks side by side
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    settings = json.loads(tokenizer.to_str())
    pattern = _word_pattern(settings)
    words_of = regex.compile(pattern or "").findall
    added = re.compile("|".join(re.escape(t["content"]) for t in settings["added_tokens"]) or "(?!)").search
    model = tokenizer.model

    @lru_cache(maxsize=500_000)
    def encode_word(word: str) -> bytes:
        return array("I", [token.id for token in model.tokenize(word)]).tobytes()

    def encode_new(pieces: list[str]) -> list[bytes]:
        pieces = [p[1:] if p[0] == " " else p for p in pieces]
        # "word", "word," and "(Word)" are pieces of their own, but hold few new words
        by_word = [bool(pattern) and p.isascii() and p.isprintable() and not added(p) for p in pieces]
        whole = iter(tokenizer.encode_batch_fast([p for p, cut in zip(pieces, by_word) if not cut], add_special_tokens=False))
        return [
            b"".join(map(encode_word, words_of(p.lower()))) if cut else array("I", next(whole).ids).tobytes()
            for p, cut in zip(pieces, by_word)
        ]

    return PieceMemory(encode_new)


def write_token_files(
    documents: DataFrame, folder: str, vocabulary: str, end_id: int, file_tokens: int = FILE_TOKENS
) -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write the ids in ascending doc_id order.

    ``vocabulary`` is a ``tokenizers`` JSON file whose words are cut at white
    space.  Files go to ``folder``/ids under names of their own for each task
    attempt; the returned manifest, stored in ``folder``/manifest, lists those
    that count: one row per file with its documents and their numbers of
    tokens.  A null or empty text has the end id alone.  Rows with one doc_id
    are kept side by side.  An empty table gives an empty manifest.
    """
    spark = documents.sparkSession
    name = share_file(spark, vocabulary)
    target = f"{folder}/ids"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        end = np.array([end_id], "<u4").tobytes()
        store, root = fs.FileSystem.from_uri(target)
        part = TaskContext.get().partitionId()
        seq, held, doc_ids, counts = 0, [], [], []

        def flush() -> pa.RecordBatch:
            nonlocal seq, held, doc_ids, counts
            store.create_dir(root, recursive=True)
            file = f"{part:06d}-{seq:06d}-{uuid.uuid4().hex}.ids"
            with store.open_output_stream(f"{root}/{file}") as out:
                out.write(pack(np.frombuffer(b"".join(held), "<u4")))
            row = pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "seq": pa.array([seq], pa.int32()), "file": [file],
                "tokens": pa.array([sum(counts)], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "counts": pa.array([counts], pa.list_(pa.int64())),
            })
            seq, held, doc_ids, counts = seq + 1, [], [], []
            return row

        size = 0
        for ids, texts in text_blocks(batches):
            for doc_id, data in zip(ids, encoder.encode([pieces_of(t) for t in texts])):
                held += [data, end]
                doc_ids.append(doc_id)
                counts.append(len(data) // 4 + 1)
                size += counts[-1]
                if size >= file_tokens:
                    yield flush()
                    size = 0
        if doc_ids:
            yield flush()

    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/manifest")
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_digests(manifest: DataFrame, folder: str) -> DataFrame:
    """Read every file back: per document its start among all ids, its length and the crc32 of its ids.

    ``start`` counts the ids of all documents before it; the crc32 is taken
    over the ids as little-endian unsigned 32-bit integers.
    """
    target = f"{folder}/ids"
    # one small row per file, so this running total needs no partition
    order = Window.orderBy("part", "seq")
    starts = manifest.select("file", (F.sum("tokens").over(order) - F.col("tokens")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(target)
        for batch in batches:
            for n in range(batch.num_rows):
                row = {k: v[0] for k, v in batch.slice(n, 1).to_pydict().items()}
                with store.open_input_file(f"{root}/{row['file']}") as source:
                    ids = TokenFile(pa.BufferReader(source.read()))
                    ends = np.cumsum(row["counts"]).tolist()
                    begins = [0, *ends[:-1]]
                    sums = [zlib.crc32(ids.slice(a, b).tobytes()) for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array([row["start"] + a for a in begins], pa.int64()),
                    "n_tokens": pa.array(row["counts"], pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                })

    # the manifest is small, but each of its rows stands for a file to read
    total = manifest.agg(F.sum("tokens")).first()[0] or 0
    return (
        manifest.select("file", "doc_ids", "counts")
        .join(starts, "file")
        .repartition(1 + total // FILE_TOKENS, "file")
        .mapInArrow(run, CHECK_SCHEMA)
    )


def document_token_files(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """Write the ``documents`` table under ``source`` as token-id files and read them back.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.  Each document ends with id 1.
    Files stay in a folder of this run under ``spark.checkpoint.dir``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_folder(spark, "token-files")
    manifest = write_token_files(spark.read.parquet(f"{source}/documents.parquet"), folder, path, end_id=1)
    return read_token_digests(manifest, folder)
