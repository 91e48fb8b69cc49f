"""Mix sources to target weights by Pareto order sampling, with DataFrame operations only.

A source whose target is ``r`` times its size takes every document
``floor(r)`` times for certain; the rest of the target is a sample without
replacement in which each document has the same inclusion probability
``r - floor(r)``, so probabilities differ between sources.  The sample is
drawn by Pareto order: documents are ranked by their random odds divided by
their inclusion odds, and the first ones are taken until the words left of the
target are used up.  Random numbers come from hashes of id and text, so reruns
agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankfeeds.llm.tables import broadcast_if_small, save

#: Slices of the random order in which each source's words are summed.
SLICES = 1 << 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Column, max_repeats: float) -> DataFrame:
    """Share the total of all sizes over sources by weight, none above its cap.

    ``sizes`` has ``source`` and ``source_size``, one row per source.  Targets
    stop at ``max_repeats`` times the source's size; what is above goes to the
    other sources by weight, again and again, until none is above.  The fixed
    point is found in one pass over the sources in the order in which they
    reach their caps.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    # All sources are in one window: one short row each.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.withColumn("weight", weights.cast("double")).withColumn("cap", cap)
            .withColumn("total", F.sum("source_size").over(every))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("free", F.col("level") * F.col("weight") < F.col("cap"))
            # The first source below its cap has the largest level; it holds for all that follow.
            .withColumn("rate", F.max(F.when(F.col("free"), F.col("level"))).over(every))
            .select("source", "source_size",
                    F.when(F.col("free"), F.col("rate") * F.col("weight")).otherwise(F.col("cap")).alias("target")))


def by_rank(cycle: tuple[float, ...]) -> Column:
    """Weights that repeat over the sources in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (rank % len(cycle) + 1).cast("int"))


def mix_sources(docs: DataFrame, weights: Column, max_repeats: float = 3.0, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """All rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the document's number of words (0 for null or empty text),
    ``target`` the words its source should give, ``copies`` how often the mix
    takes the document: 0 up to ``ceil(max_repeats)``.  Each source's words
    come within half a document of its target.  ``weights`` is an expression
    over one row per source (see ``by_rank``); null is a source of its own.
    Rows that repeat id and text are ranked one after the other.  Input
    columns named like a result column are replaced.  Sources without words
    take nothing; an empty input gives an empty result.

    Texts stay where they are: a narrow table of sizes is summed per source
    and slice of the random order, the slice in which a source's sample ends is
    ranked row by row, and documents compare themselves with that cut.
    """
    results = {"size", "source_size", "target", "copies"}
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c not in results]).alias("row"),
                       F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       uniform.alias("u"))
    sizes = save(rows.select("source", "size", "u"))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (targets.withColumn("ratio", ratio)
            # Rounding must not turn a whole number of copies into one less and a full sample.
            .withColumn("certain", F.floor(F.col("ratio") + 1e-9))
            .withColumn("chance", F.greatest(F.col("ratio") - F.col("certain"), F.lit(0.0)))
            .withColumn("wanted", F.greatest(F.col("target") - F.col("certain") * F.col("source_size"), F.lit(0.0))))
    plan, few = broadcast_if_small(save(plan))

    # Within a source the Pareto value grows with u; it is cut into slices of equal probability.
    odds = (F.col("u") / (1 - F.col("u"))) / (F.col("chance") / (1 - F.col("chance")))
    drawn = (sizes.join(plan.select("source", "chance", "wanted").withColumnRenamed("source", "of"),
                        F.col("source").eqNullSafe(F.col("of")))
             .filter((F.col("chance") > 0) & (F.col("size") > 0))
             .withColumn("pareto", odds).withColumn("slice", F.floor(F.col("u") * SLICES)))
    slices = drawn.groupBy("of", "wanted", "slice").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (slices.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
            .filter((F.col("before") <= F.col("wanted")) & (F.col("before") + F.col("words") > F.col("wanted")))
            .select(F.col("of").alias("cut_of"), F.col("slice").alias("cut_slice"), "before"))
    place = Window.partitionBy("of").orderBy("pareto", "size").rowsBetween(Window.unboundedPreceding, -1)
    ends = (drawn.join(last, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("slice") == F.col("cut_slice")))
            .withColumn("used", F.col("before") + F.coalesce(F.sum("size").over(place), F.lit(0)))
            # The document in which the target is reached is taken if that comes nearer to it.
            .filter(F.col("used") + F.col("size") / 2 <= F.col("wanted"))
            .groupBy(F.col("of").alias("cut_of")).agg(F.max("u").alias("cut")))
    starts = last.select("cut_of", (F.col("cut_slice") / SLICES).alias("floor"))
    cuts = (plan.join(starts, F.col("source").eqNullSafe(F.col("cut_of")), "left").drop("cut_of")
            .join(ends, F.col("source").eqNullSafe(F.col("cut_of")), "left")
            # Without a slice in which the sample ends, all documents are needed.
            .select(F.col("source").alias("of"), "source_size", "target", "certain", "chance",
                    F.coalesce("cut", "floor", F.lit(1.0)).alias("cut")))
    cuts = save(cuts)
    cuts = F.broadcast(cuts) if few else cuts
    sampled = (F.col("chance") > 0) & (F.col("u") <= F.col("cut"))
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .select("row.*", "size", "source_size", "target",
                    (F.col("certain") + sampled.cast("long")).alias("copies")))


def take_mix(docs: DataFrame, weights: Column, max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it."""
    held = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text", "source")
    return (mix_sources(held, weights, max_repeats, seed).filter("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("document.*"))
