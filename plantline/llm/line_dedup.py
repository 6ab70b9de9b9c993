"""Delete passages that an earlier place in the corpus already has, wherever in a line they start and end.

A passage repeats if all its windows of ``min_words`` words do, so equal windows
are found by name.  Naming every window of a corpus would be too much.  Words
picked by their hash are anchors instead, and each stands for the few words from
there on.  Every window holds an anchor with its words, and equal windows hold
the same ones: where no word is picked for long, each place is an anchor.  So
only windows around anchors that occur more than once can repeat.  These are
named, the first place of each name in the corpus stays, and the windows at all
others join up to the deleted passages.

Later copies of a whole text need no windows.  Everything here is DataFrame
functions; equal windows are read in order of their places, so no task holds a
group in memory, and only texts with repeats are moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.storage import by_id, stored

#: White space between words.
SPACES = " \t\n\x0b\x0c\r"
#: White space within a line.
GAPS = SPACES.replace("\n", "")

RANGE = "struct<first: int, last: int, start: int, end: int>"


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(SPACES)), r"\s+")


def _width(min_words: int) -> int:
    """Words that an anchor stands for."""
    return max(1, min_words // 6)


def whole_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` of all texts that an earlier document repeats as a whole."""
    names = texts.where("text is not null").select("doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    groups = names.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("doc_id").alias("origin")).where("n > 1")
    return stored(names.join(groups, ["a", "b"]).where("doc_id <> origin").select("doc_id"), "whole-copies")


def anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, the word ``at`` which an anchor lies, its ``name``, and the picked words ``before`` and ``after`` it or the end of its reach.

    Both are null if the anchor itself is no picked word; it then stands for the window that starts there.
    """
    width = _width(min_words)
    reach = min_words + 1 - width  # an anchor among so many first words lies in the window with all its words
    rows = texts.select("doc_id", _words(F.col("text")).alias("words")).where(F.size("words") >= min_words)
    end = F.size("words") - width + 1
    picked = F.transform("words", lambda w, i: F.when(F.xxhash64(w) % max(1, reach // 4) == 0, i))
    rows = rows.withColumn("picked", F.filter(picked, lambda i: i < end))
    rows = rows.withColumn("borders", F.concat(F.array(F.lit(-1)), "picked", F.array(end)))

    def between(border: Column, n: Column) -> Column:
        following = F.get("borders", n + 1)
        return F.when(following - border > reach, F.sequence(border + 1, following - reach)).otherwise(F.array().cast("array<int>"))

    rows = rows.select("doc_id", "words", "picked", end.alias("end"), F.flatten(F.transform("borders", between)).alias("others"))

    def anchor(i: Column, before: Column, after: Column) -> Column:
        return F.struct(i.alias("at"), before.alias("before"), after.alias("after"), F.xxhash64(F.slice("words", i + 1, width)).alias("name"))

    def with_neighbours(i: Column, n: Column) -> Column:
        before = F.when(n > 0, F.get("picked", n - 1)).otherwise(-1)
        return anchor(i, F.greatest(before, i - reach), F.least(F.coalesce(F.get("picked", n + 1), "end"), i + reach))

    alone = F.lit(None).cast("int")
    named = F.concat(F.transform("picked", with_neighbours), F.transform("others", lambda i: anchor(i, alone, alone)))
    return rows.select("doc_id", F.explode(named).alias("anchor")).select("doc_id", "anchor.*")


def windows(texts: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, first word ``at`` and the name (``a``, ``b``) of all windows that may occur more than once."""
    reach = min_words + 1 - _width(min_words)
    every = stored(anchors(texts, min_words), "anchors")
    names = every.groupBy("name").count().where("count > 1").select("name")
    rows = every.join(names, "name").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("before").isNotNull(), F.struct("at", "before", "after")))).alias("picked"),
        F.collect_list(F.when(F.col("before").isNull(), F.struct(F.col("at").alias("first"), F.col("at").alias("last")))).alias("others"),
    )
    # A window repeats only if all picked words in its reach do: it lies between the nearest that don't.
    first = F.filter("picked", lambda x, n: (n == 0) | (F.get("picked", n - 1)["at"] != x["before"]))
    last = F.filter("picked", lambda x, n: (n == F.size("picked") - 1) | (F.get("picked", n + 1)["at"] != x["after"]))
    spans = F.zip_with(first, last, lambda a, b: F.struct((a["before"] + 1).alias("first"), (b["after"] - reach).alias("last")))
    spans = F.concat(F.filter(spans, lambda s: s["first"] <= s["last"]), "others")
    repeated = stored(rows.select("doc_id", spans.alias("spans")).where(F.size("spans") > 0), "repeated-anchors")
    rows = by_id(texts, repeated, "left_semi").join(repeated, "doc_id").select("doc_id", "spans", _words(F.col("text")).alias("words"))

    def named(i: Column) -> Column:
        window = F.slice("words", i + 1, min_words)
        return F.struct(i.alias("at"), F.xxhash64(window).alias("a"), F.hash(window).alias("b"))

    found = F.transform(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))), named)
    return rows.select("doc_id", F.explode(found).alias("w")).select("doc_id", "w.*")


def repeated_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """``doc_id`` and its ``runs`` of repeated words (``first``, ``last``, from 0), for documents with repeats."""
    origin = F.first(F.struct("doc_id", "at")).over(Window.partitionBy("a", "b").orderBy("doc_id", "at"))
    named = windows(texts, min_words).withColumn("origin", origin)
    # A window that overlaps its own first place, as in a word repeated many times, is part of that place.
    later = named.where((F.col("doc_id") != F.col("origin.doc_id")) | (F.col("at") >= F.col("origin.at") + min_words))
    places = later.groupBy("doc_id").agg(F.array_sort(F.collect_list("at")).alias("places"))
    # Windows that overlap or touch are one run.
    first = F.filter("places", lambda p, n: (n == 0) | (F.get("places", n - 1) < p - min_words))
    last = F.filter("places", lambda p, n: (n == F.size("places") - 1) | (F.get("places", n + 1) > p + min_words))
    return places.select("doc_id", F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), (b + min_words - 1).alias("last"))).alias("runs"))


def _deleted(run: Column) -> Column:
    """Lines and characters of a run, with the white space that would be left over."""
    text, words = F.col("text"), F.col("words")
    indent = F.length(text) - F.length(F.ltrim(text, F.lit(SPACES)))
    start = indent + F.length(F.array_join(F.slice(words, 1, run["first"]), ""))
    inside = F.rtrim(F.array_join(F.slice(words, run["first"] + 1, run["last"] - run["first"] + 1), ""), F.lit(SPACES))
    span = F.struct(F.substring(text, F.lit(1), start).alias("before"), inside.alias("inside"), F.substring(text, start + F.length(inside) + 1, F.length(text)).alias("after"))

    def extent(s: Column) -> Column:
        before, after = F.rtrim(s["before"], F.lit(GAPS)), F.ltrim(s["after"], F.lit(GAPS))
        opens, closes = (before == "") | before.endswith("\n"), (after == "") | after.startswith("\n")
        # Whole lines go with one line break, the one before them at the end of the text.
        start = F.length(F.when(closes, before).otherwise(s["before"])) - F.when(opens & (after == "") & (before != ""), 1).otherwise(0)
        end = F.length(text) - F.length(after) + F.when(opens & after.startswith("\n"), 1).otherwise(0)
        line = F.length(before) - F.length(F.replace(before, F.lit("\n"), F.lit("")))
        breaks = F.length(s["inside"]) - F.length(F.replace(s["inside"], F.lit("\n"), F.lit("")))
        return F.struct(line.alias("first"), (line + breaks).alias("last"), start.alias("start"), end.alias("end"))

    return F.get(F.transform(F.array(span), extent), F.lit(0))


def find_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id`` and the ``runs`` of words (``first``, ``last``, from 0) to delete, for documents with repeats; see ``remove_repeated_lines``."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    copies = whole_copies(texts)
    n_words = F.size(_words(F.col("text")))
    whole = F.array(F.struct(F.lit(0).alias("first"), (n_words - 1).alias("last"))).alias("runs")
    runs = by_id(texts, copies, "left_semi").where(n_words >= min_words).select("doc_id", whole)
    return stored(runs.unionByName(repeated_runs(by_id(texts, copies, "left_anti"), min_words)), "repeated-runs")


def without_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``n_lines`` and ``removed`` of the documents that ``runs`` names; see ``remove_repeated_lines``."""
    rows = by_id(docs.select(F.col("doc_id").cast("long"), "text"), runs, "left_semi").join(runs, "doc_id")
    # Each word with the white space after it.
    rows = rows.withColumn("words", F.split(F.ltrim("text", F.lit(SPACES)), r"(?<=\s)(?=\S)"))
    rows = rows.withColumn("removed", F.transform("runs", _deleted).cast(f"array<{RANGE}>"))

    def kept(r: Column, n: Column) -> Column:
        begin = F.when(n > 0, F.get("removed", n - 1)["end"]).otherwise(0)
        return F.substring("text", begin + 1, r["start"] - begin)

    rest = F.substring("text", F.element_at("removed", -1)["end"] + 1, F.length("text"))
    left = F.concat(F.array_join(F.transform("removed", kept), ""), rest)
    return rows.select("doc_id", left.alias("text"), _line_count(F.col("text")).alias("n_lines"), "removed")


def _line_count(text: Column) -> Column:
    return F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n")))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Texts without the passages of at least ``min_words`` words that an earlier place has.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.
    Places are ordered by ``doc_id``, then position.  A passage may start and end
    within a line; only its words matter for equality, not the white space
    between them.  Shorter repeats, such as a common greeting, stay.

    Returns ``doc_id``, ``text`` (what is left), ``n_lines`` (before) and
    ``removed``, the maximal deleted passages, empty if nothing repeats.  Each
    has the ``first`` and ``last`` line it touches, from 0, and its characters
    from ``start`` up to ``end``.  A null text stays null with no lines.
    """
    runs = find_repeats(docs, min_words)
    others = by_id(docs.select(F.col("doc_id").cast("long"), "text"), runs, "left_anti")
    nothing = F.array().cast(f"array<{RANGE}>").alias("removed")
    return without_runs(docs, runs).unionByName(others.select("doc_id", "text", _line_count(F.col("text")).alias("n_lines"), nothing))
