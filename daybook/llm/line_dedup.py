"""Removal of repeated passages by overlapping windows of three lines.

A line ends at a line break or at the end of a sentence, since web text often
holds a whole paragraph between two breaks.  Where 12 words in a row hold no
such end, the one with the smallest hash ends a line.  The cuts depend on
nothing but the words around them, so any 50 words hold three whole lines,
the same ones wherever these words occur, even within a sentence.  Every three
consecutive lines are hashed; a window that occurs again later in the corpus
marks its three lines there, marks of overlapping windows merge, and merged
marks go unless they cover only a short phrase.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.components import stored
from daybook.session import run_folder

#: Characters inside a word.  White space ends one, and so does each letter of scripts that put no space between words.
_INSIDE = r"!-\u009f\u00a1-\u0dff"

#: A word with the white space behind it.
WORD = rf"[{_INSIDE}]*+[^{_INSIDE}][\s\u00a0]*+|[{_INSIDE}]++"

#: Cuts behind a line break and at the end of a sentence.
LINE_END = r"(?<=\n|[.!?] |[\u3002\uff01\uff1f])"

#: No line has more words than this, so that 50 words hold ``WINDOW`` whole lines.
LINE_WORDS = 12

#: Finds lines that may have more words.
LONG_LINE = rf"(?:[{_INSIDE}]*+[^{_INSIDE}]){{{LINE_WORDS}}}"

WINDOW = 3

#: Repeated passages of fewer characters are left alone: short phrases recur by chance.
MIN_CHARS = 40


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _shorter_lines(line: Column) -> Column:
    """A long line cut behind the word with the smallest hash of every ``LINE_WORDS`` words in a row."""
    # a rank holds the hash above the position, so that ranks differ and the first of equal words is the smallest
    def ranks(words: Column) -> Column:
        last = F.size(words) - 1
        return F.transform(words, lambda word, n: F.shiftleft(F.when(n == last, F.lit(-(1 << 31))).otherwise(F.hash(word)).cast("long"), 32) + n)

    def cut(words: Column) -> Column:
        smallest = _let(ranks(words), lambda r: F.array_distinct(F.transform(r, lambda _, n: F.array_min(F.slice(r, n + 1, LINE_WORDS)))))
        ends = F.transform(smallest, lambda r: r.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"))

        def lines(ends: Column) -> Column:
            start = lambda n: F.coalesce(F.get(ends, n - 1) + 1, F.lit(0))
            return F.transform(ends, lambda end, n: F.array_join(F.slice(words, start(n) + 1, end - start(n) + 1), ""))

        return _let(ends, lines)

    return _let(F.regexp_extract_all(line, F.lit(WORD), F.lit(0)), cut)


def _lines(text: Column) -> Column:
    """The lines of a text; they join to the same text."""
    return F.flatten(F.transform(F.split(text, LINE_END), lambda line: F.when(line.rlike(LONG_LINE), _shorter_lines(line)).otherwise(F.array(line))))


def _visible(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\n"))


def _windows(documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, row, position, hash_1, hash_2) of every window, by its first line's place among those that aren't blank."""
    visible = F.filter(F.transform(_lines(F.col("text")), _visible), lambda line: line != "")
    hashed = documents.select("doc_id", "row", F.transform(visible, lambda line: F.xxhash64(line)).alias("lines"))
    count = F.greatest(F.size("lines") - (window - 1), F.lit(0))
    at = [F.col(f"at.{n}") for n in range(window)]
    return hashed.select(
        "doc_id", "row", F.posexplode(F.arrays_zip(*(F.slice("lines", n + 1, count).alias(str(n)) for n in range(window)))).alias("position", "at")
    ).select("doc_id", "row", "position", F.xxhash64(*at).alias("hash_1"), F.hash(*at).alias("hash_2"))


def _passages(covered: Column, lines: Column, min_chars: int) -> Column:
    """(first, last) line of every unbroken run of ``covered`` places with ``min_chars`` visible characters.

    ``covered`` are sorted places among the lines that aren't blank.
    """
    places = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda n: _visible(F.get(lines, n)) != "")
    first = F.filter(covered, lambda at, n: F.coalesce(F.get(covered, n - 1) != at - 1, F.lit(True)))
    last = F.filter(covered, lambda at, n: F.coalesce(F.get(covered, n + 1) != at + 1, F.lit(True)))
    runs = _let(places, lambda places: F.transform(F.arrays_zip(first.alias("first"), last.alias("last")), lambda run: F.struct(
        F.get(places, run["first"]).alias("first"), F.get(places, run["last"]).alias("last")
    )))
    return F.filter(runs, lambda run: F.aggregate(
        F.slice(lines, run["first"] + 1, run["last"] - run["first"] + 1), F.lit(0), lambda size, line: size + F.length(_visible(line))
    ) >= min_chars)


def _without(passages: Column, lines: Column) -> Column:
    """The text of the ``lines`` between ``passages``."""
    def gap(n: Column) -> Column:
        start = F.coalesce(F.get(passages, n - 1)["last"] + 1, F.lit(0))
        return F.array_join(F.slice(lines, start + 1, F.coalesce(F.get(passages, n)["first"], F.size(lines)) - start), "")

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(passages)), gap), "")


def remove_repeated_lines(documents: DataFrame, folder: str, window: int = WINDOW, min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` without the lines of windows that occur earlier in the corpus.

    The occurrence with the smallest ``doc_id``, then the smallest position,
    stays.  A document of which no visible line is left is a copy and goes as
    well; a document that was null or blank before stays as it is.  Texts of
    fewer than ``window`` lines are never touched.  All columns are kept and
    ``n_chars``, where there is one, is counted anew for changed texts.  Rows
    with one ``doc_id`` are told apart by their text; rows equal in both count
    as one occurrence.  ``folder`` takes intermediate results and must be
    shared by all executors.
    """
    windows = stored(_windows(documents.select("doc_id", F.hash("text").alias("row"), "text"), window), f"{folder}/windows")
    # most windows occur once; a count by one hash turns them away
    repeated = windows.groupBy("hash_1").agg(F.count("*").alias("n")).where("n > 1").select("hash_1")
    windows = stored(windows.join(repeated, "hash_1", "left_semi"), f"{folder}/repeated")
    place = F.struct("doc_id", "row", "position")
    earliest = windows.groupBy("hash_1", "hash_2").agg(F.min(place).alias("earliest"))
    marked = (
        windows.join(earliest, ["hash_1", "hash_2"]).where(place != F.col("earliest"))
        .groupBy("doc_id", "row").agg(F.collect_set("position").alias("starts"))
    )
    # windows of a document merge into the set of places they cover
    covered = marked.select("doc_id", "row", F.array_sort(F.array_distinct(F.flatten(
        F.transform("starts", lambda at: F.sequence(at, at + (window - 1)))
    ))).alias("covered"))
    # a document's columns stay together, whatever their names
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("document"))
    joined = rows.join(
        covered, F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (F.hash("document.text") == F.col("row")), "left"
    )
    lines = F.when(F.col("covered").isNotNull(), _lines(F.col("document.text")))
    # each step is a column of its own, which is computed once for a text
    passages = joined.select("document", "covered", lines.alias("lines")).select(
        "document", "lines", _passages(F.col("covered"), F.col("lines"), min_chars).alias("passages")
    )
    changed = F.array(_without(F.col("passages"), F.col("lines")))
    # a document has one result, a null if it stays as it is, or none if nothing visible is left
    found = passages.select("document", F.explode(
        F.when(F.size("passages") > 0, F.filter(changed, lambda text: text.rlike(r"\S"))).otherwise(F.array(F.lit(None).cast("string")))
    ).alias("left"))
    columns = {"text": F.coalesce("left", "document.text")}
    if "n_chars" in documents.columns:
        columns["n_chars"] = F.coalesce(F.length("left"), "document.n_chars")
    return found.select(*(columns.get(c, F.col("document")[c]).alias(c) for c in documents.columns))


def document_lines(spark: SparkSession, source: str) -> DataFrame:
    """The ``documents`` table under ``source`` without repeated passages."""
    return remove_repeated_lines(spark.read.parquet(f"{source}/documents.parquet"), run_folder(spark, "line-dedup"))
