"""Mix sources to target weights along a curriculum.

Each source gets a share of the words to train on, by the mean of its weight
schedule, and at most a few repeats of its text.  Its documents are laid end to
end in a seeded order until the share is full.  A schedule's integral says what
part of the share is due by each moment of training; its inverse turns the place
of a document in its source into a moment, and sorting by it interleaves the
sources as the weights change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.numbering import number_in_order
from plantline.llm.storage import cut

#: A word: characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Documents that one task lays end to end, about.
ROWS_PER_RUN = 50_000


def moment(due: Column, first: Column, last: Column) -> Column:
    """The time from 0 to 1 by which the part ``due`` of a share is read.

    The weight moves evenly from ``first`` to ``last``, so the part read by
    time t is (1 - s) t + s t**2 with s = (last - first) / (last + first).
    """
    s = (last - first) / (last + first)
    root = F.sqrt((1 - s) * (1 - s) + 4 * s * due)
    return F.coalesce(F.try_divide(2 * due, 1 - s + root), F.lit(0.0))


def source_targets(sources: DataFrame, budget: float, most_repeats: float) -> DataFrame:
    """Add ``target``: ``budget`` times all words, dealt by ``weight`` with at most ``most_repeats`` times a source's own words.

    What a full source leaves goes to the others by weight, until none is over
    its limit.  Each pass is one aggregate over the sources.
    """
    most = F.col("source_size") * F.lit(float(most_repeats))
    wanted = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    full, per_weight = -1, 0.0
    while True:
        is_full = most <= F.col("weight") * per_weight
        n, held, weights = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, most)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if n == full or not weights:
            return sources.withColumn("target", F.least(most, F.col("weight") * per_weight))
        full, per_weight = n, (wanted - (held or 0.0)) / weights


def mix_sources(docs: DataFrame, schedule: list[tuple[float, float]], budget: float = 1.5, most_repeats: int = 2, seed: int = 0) -> DataFrame:
    """Decide for every document how many of its words are read, and when.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  ``schedule`` holds weights at the start and at the end of
    training, not both 0; sources take them in turn, in the order of their
    UTF-8 bytes with null last.  ``budget`` is the number of words to read, as a
    multiple of all words there are.

    Returns ``doc_id``, ``size`` in words (a null text has none),
    ``source_size``, ``target`` (of the source), ``taken`` (words read, repeats
    counted) and ``reads``, one entry per reading with its ``moment`` and the
    ``words`` read from the start of the text.  Rows are sorted by their first
    moment; documents that are not read come last.  The words taken from a
    source differ from its target by less than one: the last document in turn
    is read in part.  Repeated rows are a document each, and reruns agree.
    """
    # "0" sorts before "1", so the null source is last.
    source = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    measured = cut(docs.select("doc_id", source.alias("source"), size.alias("size")))

    sizes = cut(measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")).withColumn("all", F.lit(0)))
    turn = F.element_at(F.array(*[F.struct(F.lit(float(a)).alias("first"), F.lit(float(b)).alias("last")) for a, b in schedule]), (F.col("nth") % len(schedule) + 1).cast("int"))
    weighted = number_in_order(sizes, "all", ["source"]).select("source", "source_size", "rows", turn.alias("turn"))
    sources = source_targets(cut(weighted.withColumn("weight", (F.col("turn.first") + F.col("turn.last")) / 2)), budget, most_repeats)

    # A source is laid out in runs of documents; each run starts where the ones before it end.
    runs = -(-(sizes.agg(F.max("rows")).first()[0] or 1) // ROWS_PER_RUN)
    drawn = F.xxhash64(F.lit(seed), "doc_id")
    dealt = measured.withColumn("drawn", drawn).withColumn("run", F.pmod("drawn", F.lit(runs)))
    per_run = dealt.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    starts = per_run.withColumn("start", F.sum("run_size").over(Window.partitionBy("source").orderBy("run")) - F.col("run_size")).drop("run_size")
    laid = F.sum("size").over(Window.partitionBy("source", "run").orderBy("drawn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    placed = dealt.withColumn("laid", F.coalesce(laid, F.lit(0))).join(starts.join(sources, "source"), ["source", "run"])

    demand = F.floor(F.col("target") + 0.5)

    def reading(repeat: Column) -> Column:
        place = repeat * F.col("source_size") + F.col("start") + F.col("laid")
        words = F.greatest(F.lit(0), F.least("size", demand - place)).cast("long")
        due = F.coalesce(F.try_divide(place, demand), F.lit(0.0))
        return F.struct(moment(due, F.col("turn.first"), F.col("turn.last")).alias("moment"), words.alias("words"))

    reads = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), reading), lambda r: r["words"] > 0)
    taken = F.aggregate("reads", F.lit(0).cast("long"), lambda total, r: total + r["words"])
    mixed = placed.withColumn("reads", reads).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "reads")
    return mixed.orderBy(F.get(F.col("reads"), F.lit(0))["moment"].asc_nulls_last(), "doc_id")


def reading_order(mixed: DataFrame) -> DataFrame:
    """One row per reading in training order: ``doc_id``, ``moment`` and ``words``, from the result of ``mix_sources``."""
    return mixed.select("doc_id", F.explode("reads").alias("r")).select("doc_id", "r.moment", "r.words").orderBy("moment", "doc_id")
