"""Removing passages that repeat across (or inside) documents.

Two kinds of overlapping windows find them: every three consecutive lines, and
``PASSAGE`` words, whatever the lines, from each word that its neighbours single
out.  Those words are the same wherever a passage stands, so it is also found
in mid-line.  A window that occurs more than once in the corpus keeps its first
occurrence, and what its later ones cover is removed.  A long repeated passage
so goes as a whole, or in mid-line up to some words at its ends, while short
lines that many documents share, like headings, stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowfit.llm.common import let, saved

LINES = 3
PASSAGE = 20
REACH = 5
SPACE = " \n"


def _words(text: Column) -> Column:
    """Words of a text, each with the space or newline before it; the first
    one has a newline, so that every line starts with one."""
    return F.split(F.concat(F.lit("\n"), F.coalesce(text, F.lit(""))), f"(?=[{SPACE}])")


def _window(content: Column, at: Column, until: Column) -> Column:
    return F.struct(at.alias("at"), until.alias("until"), F.xxhash64(content).alias("a"),
                    F.xxhash64(F.lit(1), content).alias("b"))


def _line_windows(text: Column, words: Column) -> Column:
    """Windows of lines that are not all blank; spaces around a line don't count."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line))
    starts = F.filter(F.transform(words, lambda w, i: F.when(w.startswith("\n"), i)), lambda i: i.isNotNull())
    return let(lines, lambda l: let(F.concat(starts, F.array(F.size(words))), lambda s: F.transform(
        F.filter(F.sequence(F.lit(0), F.greatest(F.size(l) - LINES, F.lit(0))),
                 lambda i: (F.size(l) >= LINES) & (F.array_join(F.slice(l, i + 1, LINES), "") != "")),
        lambda i: _window(F.slice(l, i + 1, LINES), F.get(s, i), F.get(s, i + LINES)))))


def _passage_windows(words: Column) -> Column:
    """Windows from each word whose hash is the smallest within ``REACH`` words."""
    def smallest(h: Column, i: Column) -> Column:
        found = F.lit(True)
        for k in range(1, REACH + 1):
            found = found & (F.get(h, i) < F.get(h, i - k)) & (F.get(h, i) <= F.get(h, i + k))
        return found

    return let(F.transform(words, lambda w: F.xxhash64(F.substring(w, 2, 2 ** 31 - 1))), lambda h: F.transform(
        F.filter(F.sequence(F.lit(0), F.greatest(F.size(h) - PASSAGE, F.lit(0))), lambda i: smallest(h, i)),
        lambda i: _window(F.slice(h, i + 1, PASSAGE), i, i + PASSAGE)))


def _kept(words: Column, covered: Column) -> Column:
    """The words outside the (sorted) windows ``covered``, as text that starts
    with a newline if anything is left.  The rest of a line stays apart from
    the line before."""
    gap = lambda after, start, end: F.array(F.struct(after.alias("after"), start.alias("start"), end.alias("end")))
    none = F.array().cast("array<struct<after:int,start:int,end:int>>")
    # ``run`` is where the current run of windows starts, ``until`` where it ends.
    merged = F.aggregate(
        F.concat(covered, F.array(F.struct(F.size(words).alias("at"), F.size(words).alias("until")))),
        F.struct(F.lit(0).alias("run"), F.lit(0).alias("until"), none.alias("gaps")),
        lambda done, x: F.struct(
            F.when(x["at"] > done["until"], x["at"]).otherwise(done["run"]).alias("run"),
            F.greatest(done["until"], x["until"]).alias("until"),
            F.when(x["at"] > done["until"], F.concat(done["gaps"], gap(done["run"], done["until"], x["at"])))
            .otherwise(done["gaps"]).alias("gaps")))

    def part(g: Column) -> Column:
        line_lost = F.exists(F.slice(words, g["after"] + 1, g["start"] - g["after"]), lambda w: w.startswith("\n"))
        return let(F.array_join(F.slice(words, g["start"] + 1, g["end"] - g["start"]), ""), lambda text: F.when(
            text.startswith(" ") & line_lost, F.concat(F.lit("\n"), F.substring(text, 2, 2 ** 31 - 1))).otherwise(text))

    return F.array_join(F.transform(merged["gaps"], part), "")


def without_repeated_lines(docs: DataFrame, broadcast_windows: int = 5_000_000) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``lines`` (number
    before) and ``removed`` (number of lines taken out whole) for every row.

    The first occurrence is the one in the document with the smallest
    ``doc_id``, and there the first.  Texts of fewer than three lines and
    ``PASSAGE`` words, null (which stays null) and empty ones have no window
    and stay as they are, as do rows without ``doc_id``.  Rows that repeat a
    ``doc_id`` are taken for one document and treated alike.

    The hashes of repeated windows are broadcast up to ``broadcast_windows`` of
    them, and joined otherwise.
    """
    text = F.col("text")
    windows = saved(docs.where(F.col("doc_id").isNotNull())
                    .select("doc_id", F.explode(let(_words(text), lambda w: F.concat(
                        _line_windows(text, w), _passage_windows(w)))).alias("window"))
                    .select("doc_id", "window.*"))
    # Few windows repeat: their hashes are found first, so that the others need not be moved again.
    repeated = saved(windows.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("a"))
    repeated = F.broadcast(repeated) if repeated.count() <= broadcast_windows else repeated
    windows = windows.join(repeated, "a", "left_semi")
    first = saved(windows.groupBy("a", "b").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > 1).drop("n"))
    later = (windows.join(first, ["a", "b"]).where(F.struct("doc_id", "at") > F.col("first"))
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("at", "until"))).alias("covered")))
    kept = let(_words(text), lambda w: let(F.col("covered"), lambda c: _kept(w, c)))
    lines = F.regexp_count(F.coalesce(text, F.lit("")), F.lit("\n")) + 1
    return (docs.select("doc_id", "text").join(later, "doc_id", "left")
            .select("doc_id", "text", lines.alias("lines"), F.when(F.col("covered").isNotNull(), kept).alias("kept"))
            .select("doc_id", F.when(F.col("kept").isNull(), text).otherwise(F.substring("kept", 2, 2 ** 31 - 1)).alias("text"),
                    "lines", F.when(F.col("kept").isNull(), 0).otherwise(
                        F.col("lines") - F.regexp_count("kept", F.lit("\n"))).alias("removed")))
