"""Fill-in-the-middle training texts, cut with an indexable skip list.

A text is a list of units, single characters unless a pattern says otherwise.
The bottom lane of the skip list has every unit; each lane above has about
one node in 16 of the lane below.  A node carries how many units and how many
characters lie between it and the next node of its lane.  A walk that goes
along a lane while the sum of units stays within the wanted rank, and then
down, ends exactly at the cut, with its place in characters summed up.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.hashing import mix

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

#: Of 100 texts, how many stay plain; of 100 others, how many have the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

TEXTS_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class _Lanes:
    """Which places are nodes of the upper lanes; the same for all lists, found once for the longest so far."""

    size, lanes = 0, []

    @classmethod
    def get(cls, n: int) -> list[np.ndarray]:
        if n > cls.size:
            cls.size = max(2 * n, 1 << 16)
            places = np.arange(cls.size, dtype=np.uint64)
            chance, cls.lanes = mix(places + np.uint64(1)), []
            while len(places) > 1:
                at = chance % np.uint64(16) == 0
                at[0] = True  # each lane begins at the first unit
                places, chance = places[at], chance[at] >> np.uint64(4)
                cls.lanes.append(places.astype(np.int64))
        found = []
        for lane in cls.lanes:
            found.append(lane[: np.searchsorted(lane, n)])
            if len(found[-1]) <= 1:
                break
        return found


class SkipList:
    """Units of a text by rank.  ``widths`` are the units' sizes in characters."""

    def __init__(self, widths: np.ndarray):
        self.size = len(widths)
        # per lane from the bottom: units and characters up to the next node, and each node's place one lane below
        self.lanes = [(np.ones(self.size, np.int64), widths, None)]
        below = np.arange(self.size)
        for places in _Lanes.get(self.size) if self.size else []:
            self.lanes.append((
                np.diff(places, append=self.size), np.add.reduceat(widths, places), np.searchsorted(below, places),
            ))
            below = places

    def characters_before(self, rank: int) -> int:
        """The number of characters in the first ``rank`` units."""
        units = characters = node = 0
        for unit_widths, character_widths, down in reversed(self.lanes):
            while node < len(unit_widths) and units + unit_widths[node] <= rank:
                units += int(unit_widths[node])
                characters += int(character_widths[node])
                node += 1
            if units == rank:
                break
            if down is not None:
                node = int(down[node])
        return characters


def unit_widths(text: str, unit: regex.Pattern | None) -> np.ndarray:
    """The sizes of a text's units; a unit reaches up to where the next match starts."""
    if unit is None:
        return np.ones(len(text), np.int64)
    starts = [m.start() for m in unit.finditer(text) if m.end() > m.start()]
    return np.diff([0, *starts[1:], len(text)]) if text else np.zeros(0, np.int64)


def rearrange(documents: DataFrame, seed: int = 1, unit: str | None = None) -> DataFrame:
    """Every text as prefix, suffix and middle behind their markers: doc_id, n, form, prefix_chars, middle_chars, output.

    A text has ``n`` units: characters, or the matches of the pattern
    ``unit``.  Cuts and forms follow from a hash of ``seed`` and ``doc_id``,
    so repeated rows and repeated runs give the same results.  ``form`` is
    ``psm`` (prefix first), ``spm`` (suffix first) or ``plain``: a null or
    empty text, one that holds a marker, and the share that stays as it is.  A
    plain text is its own output and has no numbers of characters.  A null
    ``doc_id`` counts as empty; other columns are not read.
    """
    p, s, m = MARKERS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(unit) if unit else None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    text = text or ""
                    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                    h1, h2, h3, h4 = struct.unpack(">4I", digest[:16])
                    widths = unit_widths(text, pattern)
                    n = len(widths)
                    if not text or h3 % 100 >= 100 - PLAIN_PERCENT or any(x in text for x in MARKERS):
                        rows.append((doc_id, n, "plain", None, None, text))
                        continue
                    units = SkipList(widths)
                    a, b = map(units.characters_before, sorted((h1 % (n + 1), h2 % (n + 1))))
                    prefix, middle, suffix = text[:a], text[a:b], text[b:]
                    if h4 % 100 < SUFFIX_FIRST_PERCENT:
                        rows.append((doc_id, n, "spm", a, b - a, f"{s}{suffix}{p}{prefix}{m}{middle}"))
                    else:
                        rows.append((doc_id, n, "psm", a, b - a, f"{p}{prefix}{s}{suffix}{m}{middle}"))
                doc_ids, counts, forms, prefixes, middles, outputs = zip(*rows)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "n": pa.array(counts, pa.int64()), "form": pa.array(forms, pa.string()),
                    "prefix_chars": pa.array(prefixes, pa.int64()), "middle_chars": pa.array(middles, pa.int64()),
                    "output": pa.array(outputs, pa.string()),
                })

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, TEXTS_SCHEMA)


def restored(output: str, form: str) -> Column:
    """The text before ``rearrange``, from its ``output`` and ``form`` columns."""
    # an empty part before the first marker, then the three parts in their order
    parts = F.split(output, "|".join(MARKERS))
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )


def document_infilling(spark: SparkSession, source: str) -> DataFrame:
    """Digests of the rearranged and the restored texts of the ``documents`` table under ``source``."""
    return rearrange(spark.read.parquet(f"{source}/documents.parquet")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
