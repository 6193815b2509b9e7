"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a sample of a
language; the fewer phrases it needs, the nearer it is to that language.  A
suffix automaton of the sample finds each longest match in one step per
character.  Texts are parsed in segments, many side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.labels import in_fold
from daybook.llm.pieces import text_blocks

#: Labelled texts sampled per language, and the size up to which a text is as good as a shorter one.
SAMPLE_TEXTS = 32
SAMPLE_CHARS = 8000

SEGMENT_CHARS = 256
BLOCK_CHARS = 1_000_000

LETTER = regex.compile(r"\p{L}")
LANGUAGES_SCHEMA = "doc_id long, lang_pred string, score double"


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring."""
    after, link, longest = [{}], [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(after)
        after.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at >= 0 and symbol not in after[at]:
            after[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = after[at][symbol]
            if longest[to] != longest[at] + 1:
                copy = len(after)
                after.append(dict(after[to]))
                link.append(link[to])
                longest.append(longest[at] + 1)
                while at >= 0 and after[at].get(symbol) == to:
                    after[at][symbol] = copy
                    at = link[at]
                link[to] = copy
                to = copy
            link[new] = to
        last = new
    return after


@dataclass
class CrossParser:
    """The languages' automata in one sparse table.

    The way from a state by a symbol is at ``base[state] + symbol`` of
    ``states`` and ``targets``, if ``states`` names the state there.  The rows
    of many states share the table, so it grows with the ways and not with
    states times symbols.  ``begins`` has the state after the first symbol of
    a phrase, per language.
    """

    languages: list[str]
    alphabet: np.ndarray
    base: np.ndarray
    states: np.ndarray
    targets: np.ndarray
    begins: np.ndarray
    bits: np.ndarray

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        data = [np.frombuffer(t.lower().encode("utf-32-le", "replace"), "<u4") for t in texts]
        parts = [-(-len(d) // SEGMENT_CHARS) for d in data]
        # filled up with a symbol that no state has a way by, and that isn't counted
        filling = self.begins.shape[1] - 1
        symbols = np.full((sum(parts), SEGMENT_CHARS), filling, np.int32)
        row = 0
        for d, n in zip(data, parts):
            symbols[row : row + n].reshape(-1)[: len(d)] = self.alphabet[np.minimum(d, len(self.alphabet) - 1)]
            row += n
        steps = np.ascontiguousarray(symbols.T)
        text_steps = steps != filling
        counts = np.ones((len(self.languages), len(symbols)), np.int32)
        for count, begin in zip(counts, self.begins):
            state = begin[steps[0]]
            for step, is_text in zip(steps[1:], text_steps[1:]):
                at = self.base[state] + step
                ends = self.states[at] != state
                state = np.where(ends, begin[step], self.targets[at])
                count += ends & is_text
        owner = np.repeat(np.arange(len(texts)), parts)
        return np.array([np.bincount(owner, count, len(texts)) for count in counts]).reshape(len(counts), len(texts)).T

    def predict(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """Language and score: the winner's share when a language loses half its weight per bit and 20 characters."""
        known = [bool(self.languages and LETTER.search(t)) for t in texts]
        needed = self.phrases([t for t, k in zip(texts, known) if k]) * self.bits if any(known) else np.zeros((0, 0))
        rows = iter(needed)
        for text, k in zip(texts, known):
            if not k:
                yield "und", 0.0
                continue
            bits = next(rows) / len(text)
            best = int(np.argmin(bits))
            yield self.languages[best], float(1 / np.exp2(20 * (bits[best] - bits)).sum())


def _place(automata: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay the states' ways into one table: ``base``, ``states`` and ``targets`` of a ``CrossParser``."""
    counts = np.fromiter(map(len, automata), np.int64, len(automata))
    first = np.cumsum(counts) - counts
    symbols = np.fromiter((symbol for ways in automata for symbol in ways), np.int64, counts.sum())
    to = np.fromiter((state for ways in automata for state in ways.values()), np.int32, counts.sum())
    size = 3 * len(symbols) + width
    base = np.zeros(len(automata), np.int64)
    states, targets = np.full(size + width, -1, np.int32), np.zeros(size + width, np.int32)
    rng = np.random.default_rng(3)
    # states with many ways first, each at a random place where all its ways are free
    for count in np.unique(counts[counts > 0])[::-1]:
        waiting = np.flatnonzero(counts == count)
        while len(waiting):
            tried = rng.integers(0, size, len(waiting))
            ways = first[waiting][:, None] + np.arange(count)
            at = tried[:, None] + symbols[ways]
            free = (states[at] < 0).all(axis=1)
            own, at, ways = waiting[free][:, None], at[free], ways[free]
            states[at] = own
            placed = (states[at] == own).all(axis=1)
            # where two met, the ways of those that have not all of theirs are freed again
            lost = at[~placed]
            states[lost[states[lost] == own[~placed]]] = -1
            base[own[placed, 0]] = tried[free][placed]
            targets[at[placed]] = to[ways[placed]]
            waiting = np.setdiff1d(waiting, own[placed, 0])
    return base, states, targets


def fit(samples: dict[str, str]) -> CrossParser:
    """Build the parser from one sample text per language; ties go to the language that sorts first."""
    languages = sorted(lang for lang, text in samples.items() if text)
    known = sorted({c for lang in languages for c in samples[lang].lower() if c.isalpha() and ord(c) < 0xFFFF})
    alphabet = np.zeros(0x10000, np.int32)
    # 0 stands for everything that is no letter of the samples
    alphabet[[ord(c) for c in known]] = np.arange(1, len(known) + 1)
    width = len(known) + 2
    # the first state has no ways; a symbol that a language lacks leads there and is a phrase of its own
    automata: list[dict[int, int]] = [{}]
    begins, bits = np.zeros((len(languages), width), np.int32), []
    for lang, begin in zip(languages, begins):
        codes = np.frombuffer(samples[lang].lower().encode("utf-32-le"), "<u4")
        after = suffix_automaton(alphabet[np.minimum(codes, 0xFFFF)].tolist())
        root = len(automata)
        begin[[*after[0]]] = np.array([*after[0].values()]) + root
        automata += [{symbol: to + root for symbol, to in ways.items()} for ways in after]
        bits.append(np.log2(len(codes) + 1))
    return CrossParser(languages, alphabet, *_place(automata, width), begins, np.array(bits))


def train(documents: DataFrame) -> CrossParser:
    """Learn from the ``text`` and non-null ``lang`` of ``documents``, by a bounded sample of each language.

    Ids are dealt into ``SAMPLE_TEXTS`` groups, and of each group one whole
    text is taken: that whose id has the smallest hash among the texts of up
    to ``SAMPLE_CHARS`` characters, or else the shortest.  Empty texts are not
    taken.  Of rows that repeat an id, the greatest text counts.
    """
    labelled = documents.where("lang is not null and text <> ''").select(
        "lang", "text", F.xxhash64("doc_id").alias("hash"), F.greatest(F.char_length("text"), F.lit(SAMPLE_CHARS)).alias("size")
    )
    chosen = (
        labelled.groupBy("lang", F.pmod("hash", F.lit(SAMPLE_TEXTS)).alias("group"))
        .agg(F.min(F.struct("size", "hash")).alias("least")).select("lang", "least.*")
    )
    rows = (
        labelled.join(F.broadcast(chosen), ["lang", "size", "hash"])
        .groupBy("lang", "hash").agg(F.max("text").alias("text"))
        .orderBy("lang", "hash").collect()
    )
    samples: dict[str, str] = {}
    for row in rows:
        samples[row.lang] = samples.get(row.lang, "") + row.text + "\n"
    return fit(samples)


def identify(documents: DataFrame, parser: CrossParser) -> DataFrame:
    """(doc_id, lang_pred, score) of every text; ``und`` with score 0 for null and for texts without a letter.

    Repeated rows give repeated results; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(parser)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_blocks(batches, BLOCK_CHARS):
            found = list(shared.value.predict(texts))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
                "score": pa.array([score for _, score in found], pa.float64()),
            })

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, LANGUAGES_SCHEMA)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Languages of the ``documents`` table under ``source``, with the fold that was not learned from."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    held_out = in_fold(4, 2)
    return identify(documents, train(documents.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
