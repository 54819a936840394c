"""Mixing sources to target weights along a training curriculum.

Every source gets a share of the words to train on.  Its weight may change
while training runs: a tilt of +0.5 makes it half as frequent as on average
at the start and one and a half times as frequent at the end.  Integrating
that schedule gives the words the source must have delivered at each moment;
inverting it gives the moment at which each document is due.

Everything is built-in column expressions over one narrow row per document;
running sums go through blocks of documents, so that a source with a third
of all documents never meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawtally.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_BLOCK = 256
MOST_BLOCKS = 65536


def _cycle(values: Sequence[float], rank: Column) -> Column:
    """values[0] for rank 1, and so on, from the start again after the last."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.pmod(rank - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Words to take from each source.

    `sources` has one row per source: `source, source_size`.  Sources in
    code-point order, NULL last, take `weights` in turn and divide `share`
    times all words by weight.  No source gives more than `most_repeats`
    times its own words; what it cannot give is divided among the others.
    That division ends at one common level of words per weight, found from
    running sums over the sources in the order in which they fill up.
    """
    ranked = sources.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.select("*", _cycle(weights, F.col("_rank")).alias("_weight"), (F.col("source_size") * most_repeats).alias("_most"))
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), "_rank")
    full_before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("_most").over(full_before), F.lit(0.0))) / (
        F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    )
    # The level counts from the first source that it does not fill.
    open_level = F.when(F.col("_level") * F.col("_weight") < F.col("_most"), F.struct("_order", "_level"))
    leveled = ranked.withColumn("_level", level).withColumn("_order", F.row_number().over(filling))
    return leveled.withColumn("_common", F.min(open_level).over(everyone)["_level"]).select(
        "source", "source_size", "_rank", F.coalesce(F.least(F.col("_common") * F.col("_weight"), "_most"), "_most").alias("target")
    )


def due_time(fraction: Column, tilt: Column) -> Column:
    """The moment (0 to 1) by which a source has given `fraction` of its words.

    Its weight at moment t is 1 + tilt * (2t - 1), so it has given
    t + tilt * (t^2 - t) by then; this is the inverse.
    """
    return 2 * fraction / ((1 - tilt) + F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * fraction))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    tilts: Sequence[float] = (-0.5, 0.0, 0.5),
) -> DataFrame:
    """How much of each document the mix takes, and when.

    `docs` needs `doc_id, text, source`; other columns are ignored.  Returns one
    row per input row: `doc_id, source, size` (its words; a NULL text has
    none), `source_size, target` (words its source has and should give),
    `taken` (words taken, repeats counted) and `passes`: for each time that the
    document is used, `pass, words, position`, where position runs from
    0 (start of training) to 1.

    A source is gone through in an order fixed by a hash of doc_id, again and again until
    its target is reached; the last document of a target is cut to fit.
    Repeated rows count each.  Documents without words are never taken.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id").alias("_order"),
        ),
        "mix-sizes",
    )
    blocks = max(1, min(MOST_BLOCKS, sized.count() // DOCS_PER_BLOCK))
    sized = sized.withColumn("_block", F.pmod(F.shiftrightunsigned("_order", 20), F.lit(blocks)))

    sums = sized.groupBy("source", "_block").agg(F.sum("size").alias("_words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, most_repeats)
    running = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("_s"), F.col("_block").alias("_b"), F.coalesce(F.sum("_words").over(running), F.lit(0)).alias("_start")
    )
    starts = starts.join(targets, F.col("_s").eqNullSafe(F.col("source"))).drop("source")
    placed = sized.join(starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
    within = Window.partitionBy("_s", "_b").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_before", F.col("_start") + F.coalesce(F.sum("size").over(within), F.lit(0)))

    goal = F.round("target").cast("long")
    passes = F.array(
        *[
            F.struct(
                F.lit(k + 1).alias("pass"),
                F.greatest(F.lit(0), F.least("size", goal - F.col("source_size") * k - F.col("_before"))).alias("words"),
                due_time(
                    F.least(F.lit(1.0), (F.col("source_size") * k + F.col("_before")) / F.greatest(goal, F.lit(1))),
                    _cycle(tilts, F.col("_rank")),
                ).alias("position"),
            )
            for k in range(most_repeats)
        ]
    )
    placed = placed.withColumn("passes", F.filter(passes, lambda p: p["words"] > 0))
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "passes")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The training stream: every use of every document, in training order.

    Returns the columns of `docs` with `pass, position`, range-sorted by
    position; they replace columns of these names.  A document that is used
    twice appears twice.  The document that closes its source's target keeps
    only the words still wanted, one space apart.  Rows without a doc_id or
    without words are not used.  Options are those of `plan_mix`.
    """
    plan = plan_mix(docs, **options)
    uses = plan.where("taken > 0").groupBy(F.col("doc_id").alias("_used_id")).agg(F.first(F.struct("size", "passes")).alias("_plan"))
    rows = docs.join(uses, docs["doc_id"] == F.col("_used_id")).select(docs["*"], F.col("_plan.size").alias("_size"), F.explode("_plan.passes").alias("_use"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    cut = F.when(F.col("_use.words") < F.col("_size"), F.array_join(F.slice(words, F.lit(1), F.col("_use.words").cast("int")), " "))
    return rows.select(
        *[F.coalesce(cut, "text").alias(c) if c == "text" else F.col(c) for c in docs.columns if c not in ("pass", "position")],
        F.col("_use.pass").alias("pass"),
        F.col("_use.position").alias("position"),
    ).orderBy("position", "doc_id")
