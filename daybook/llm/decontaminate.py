"""Benchmark decontamination: find short test items inside long documents.

An item counts as contained when at least 80% of its five-word shingles occur
in one document.  The items are divided by size.  Each size has its own
MinHash sketch, the item's smallest shingle hashes, just long enough that a
document holding the required share of the shingles holds one of the sketch.
Documents are searched for sketch values only, whatever their own length, and
each candidate is then verified on all shingles of the item.  An item of
fewer than five words is searched for as one sequence of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.hashing import HASH_CHARS, LETTERS, letter_bytes, shingle_hashes, word_hashes
from daybook.llm.pieces import text_blocks

WIDTH = 5
CONTAINED = 80  # per cent

#: Item shingles searched for in one pass over the documents, 8 bytes each.
PASS_SHINGLES = 4_000_000

MATCHES_SCHEMA = "doc_id long, item_id long, n_shingles long, n_found long"


class ItemIndex:
    """Shingle sets of a block of items and their sketches by size."""

    def __init__(self, item_ids: list[int], sets: list[np.ndarray], percent: int):
        self.item_ids, self.sets = item_ids, sets
        self.needed = [-(-len(s) * percent // 100) for s in sets]
        # partitions by size, doubling; all items of one have sketches of one length
        tops = [1 << (len(s) - 1).bit_length() for s in sets]
        # a document may lack len - needed shingles, so one more than that must hit
        sketches = [s[: top - top * percent // 100 + 1] for s, top in zip(sets, tops)]
        values = np.concatenate([np.zeros(0, np.uint64), *sketches])
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], owners[order]
        # most words of a document are turned down by 22 bits of their hash
        self.seen = np.zeros(1 << 22, bool)
        self.seen[values >> np.uint64(42)] = True

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, shingles found) of the items contained in texts given by all their shingles."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        first = np.searchsorted(self.values, hashes[at])
        count = np.searchsorted(self.values, hashes[at], "right") - first
        hit = count > 0
        at, first, count = at[hit], first[hit], count[hit]
        texts = np.repeat(np.searchsorted(bounds, at, "right") - 1, count)
        steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        pairs = np.unique(texts * len(self.sets) + self.owners[np.repeat(first, count) + steps])
        own, text_of_own = None, -1
        for text, item in zip((pairs // len(self.sets)).tolist(), (pairs % len(self.sets)).tolist()):
            if text != text_of_own:
                own, text_of_own = np.unique(hashes[bounds[text] : bounds[text + 1]]), text
            wanted = self.sets[item]
            found = int((own[np.searchsorted(own, wanted).clip(0, len(own) - 1)] == wanted).sum())
            if found >= self.needed[item]:
                yield text, item, found


def _blocks(items: DataFrame, size: int) -> Iterator[dict[int, tuple[list[int], list[np.ndarray]]]]:
    """Items of about ``size`` shingles at a time, by the words in a shingle, fetched partition by partition."""
    block, held = {}, 0
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        words, bounds = word_hashes([letter_bytes(row[1] or "")], LETTERS)
        if not len(words):
            continue
        width = min(len(words), WIDTH)
        ids, sets = block.setdefault(width, ([], []))
        ids.append(row[0])
        sets.append(np.unique(shingle_hashes(words, bounds, width, short=False)[0]))
        held += len(sets[-1])
        if held >= size:
            yield block
            block, held = {}, 0
    yield block


def contained_items(
    documents: DataFrame, items: DataFrame, percent: int = CONTAINED, pass_shingles: int = PASS_SHINGLES
) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_found) for each item contained in a document.

    Words are runs of letters and digits in lower case, so punctuation and
    line breaks do not matter.  An item of fewer than five words counts as one
    shingle and must occur as a whole, so a one-word item is found wherever
    its word stands.  Items and documents without words are never reported.
    The items are the stated query set: every document is searched once per
    ``pass_shingles`` of them.  Repeated rows on either side give repeated
    results.
    """
    context = documents.sparkSession.sparkContext
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    found = None
    for items_by_width in _blocks(items, pass_shingles):
        block = context.broadcast(items_by_width)

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            indexes = {width: ItemIndex(*own, percent) for width, own in block.value.items()}
            for doc_ids, texts in text_blocks(batches, HASH_CHARS):
                words = word_hashes(list(map(letter_bytes, texts)), LETTERS)
                for width, index in indexes.items():
                    hits = list(index.search(*shingle_hashes(*words, width, short=False)))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([doc_ids[t] for t, _, _ in hits], pa.int64()),
                        "item_id": pa.array([index.item_ids[i] for _, i, _ in hits], pa.int64()),
                        "n_shingles": pa.array([len(index.sets[i]) for _, i, _ in hits], pa.int64()),
                        "n_found": pa.array([n for _, _, n in hits], pa.int64()),
                    })

        part = documents.mapInArrow(run, MATCHES_SCHEMA)
        found = part if found is None else found.unionAll(part)
    return found


def remove_contaminated(documents: DataFrame, items: DataFrame, percent: int = CONTAINED) -> DataFrame:
    """``documents`` without those that contain an item; a null ``doc_id`` is never removed."""
    leaked = contained_items(documents, items, percent).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Items of the ``benchmark`` table under ``source`` that its ``documents`` contain."""
    return contained_items(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
