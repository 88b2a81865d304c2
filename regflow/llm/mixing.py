"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. Its documents share the target by
preference, at most ``most_copies`` copies each. A document due 1.3 copies
gets one for certain and takes part in a draw for another with inclusion
probability 0.3. Pareto order sampling ranks the draw by

    (u / (1 - u)) / (p / (1 - p))

with ``u`` uniform and ``p`` the inclusion probability, and takes documents
from the lowest rank up until the words due are reached. So the size of the
sample is fixed while likelier documents come first. The last place goes to
the document that fills the remaining gap best.

``u`` is a hash of the document's key, so reruns agree. The ranking is never
sorted as a whole: words are summed by rank interval, and only the rows of the
one interval where a source's sample ends are put in order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.llm.tables import stored

# Rank intervals per source; an interval holds about this fraction of the source's rows.
_INTERVALS = 1 << 16


def share_out(rows: DataFrame, total: Column, weight: Column, cap: Column, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Share ``total`` among the rows of each ``by`` group in proportion to ``weight``, none above its ``cap``.

    What a capped row would have had over its cap goes to the others by
    weight, until none is above. If the caps add up to less than ``total``,
    every row gets its cap. Meant for summary tables: a group is one window.
    """
    facts = rows.withColumns({
        "_weight": weight.cast("double"), "_cap": cap.cast("double"), "_total": total.cast("double")
    }).withColumn("_full_at", F.try_divide("_cap", "_weight"))
    group = Window.partitionBy(*by)
    order = group.orderBy(F.col("_full_at").asc_nulls_first(), *[c for c in rows.columns if c not in by])
    capped_before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rate = F.try_divide(F.greatest(F.col("_total") - capped_before, F.lit(0.0)), weight_left)
    rated = facts.withColumn("_rate", rate).withColumn("_place", F.row_number().over(order))
    # The first row that stays under its cap sets the rate of all that follow it.
    final = F.min(F.when(F.col("_rate") < F.col("_full_at"), F.struct("_place", "_rate"))).over(group)
    share = F.least(F.col("_cap"), F.coalesce(final["_rate"] * F.col("_weight"), F.col("_cap")))
    return rated.withColumn(name, share).select(*rows.columns, name)


@dataclass(frozen=True)
class MixPlan:
    """What decides each document's copies: one row per (source, preference), and one per source.

    Both tables are stored, so Spark knows their sizes and can join them
    without shuffling the documents and their texts.
    """

    copies: DataFrame
    ends: DataFrame


def _same(left: DataFrame, right: DataFrame, *names: str) -> DataFrame:
    """Left join on equal values, NULL equal to NULL; the right side's keys are dropped."""
    renamed = right.withColumnsRenamed({n: f"_right_{n}" for n in names})
    condition = F.lit(True)
    for n in names:
        condition &= F.col(n).eqNullSafe(F.col(f"_right_{n}"))
    return left.join(renamed, condition, "left").drop(*(f"_right_{n}" for n in names))


def join_source(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of ``sources`` to each document of the same source, a NULL source included."""
    return _same(documents, sources, "source")


def length_preference(words: Column) -> Column:
    """Prefer documents that hold longer context: 1 plus 0.1 for each doubling of the length."""
    return F.lit(1.0) + F.floor(F.log2(F.greatest(words, F.lit(1)))) * 0.1


def _ranked(documents: DataFrame, copies: DataFrame, seed: int) -> DataFrame:
    """Add ``_whole`` copies and the draw's ``_rank`` between 0 and 1; NULL for documents without a draw."""
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11) + F.lit(0.5)) / float(1 << 53)
    odds = (draw / (1 - draw)) * (1 - F.col("_chance")) / F.col("_chance")
    joined = _same(documents, copies, "source", "preference")
    return joined.withColumn("_rank", F.when(F.col("_chance") > 0, odds / (1 + odds)))


def plan_mix(documents: DataFrame, targets: DataFrame, most_copies: int = 2, seed: int = 0) -> MixPlan:
    """Decide how often the mix takes each document.

    ``documents`` holds doc_id, source, size (words) and preference (relative
    chance, above 0, with few distinct values such as grades); it is read
    several times, so store it if it is costly. ``targets`` holds each
    source's ``target`` words. Rows that repeat doc_id and size are taken or
    left together.
    """
    levels = documents.groupBy("source", "preference").agg(F.sum("size").alias("_words"))
    shared = share_out(
        _same(levels, targets.select("source", "target"), "source"), F.coalesce("target", F.lit(0.0)),
        F.col("_words") * F.col("preference"), F.col("_words") * most_copies, "_share", by=("source",),
    )
    due = F.coalesce(F.try_divide("_share", "_words"), F.lit(0.0))
    due = F.when(F.abs(due - F.round(due)) < 1e-9, F.round(due)).otherwise(due)
    copies = stored(shared.select("source", "preference", "_words", due.alias("_due")).select(
        "source", "preference", "_words", F.floor("_due").alias("_whole"), (F.col("_due") - F.floor("_due")).alias("_chance")
    ), "mix_copies")
    wanted = copies.groupBy("source").agg(F.sum(F.col("_words") * F.col("_chance")).alias("_wanted"))
    copies = copies.drop("_words")

    drawn = _ranked(documents, copies, seed).where("_rank IS NOT NULL AND size > 0").withColumn(
        "_interval", F.floor(F.col("_rank") * _INTERVALS)
    )
    in_order = Window.partitionBy("source").orderBy("_interval")
    sums = _same(drawn.groupBy("source", "_interval").agg(F.sum("size").alias("_sum")), wanted, "source")
    last = sums.withColumn("_through", F.sum("_sum").over(in_order)).where(
        (F.col("_through") > F.col("_wanted")) & (F.col("_through") - F.col("_sum") <= F.col("_wanted"))
    ).select("source", "_interval", (F.col("_wanted") - F.col("_through") + F.col("_sum")).alias("_room"))

    edge = _same(drawn, last.withColumnRenamed("_interval", "_edge"), "source").where("_interval >= _edge")
    by_rank = Window.partitionBy("source").orderBy("_rank").rangeBetween(Window.unboundedPreceding, 0)
    taken = F.when(F.col("_taken") <= F.col("_room"), F.col("_taken"))
    limits = edge.where("_interval = _edge").withColumn("_taken", F.sum("size").over(by_rank)).groupBy("source").agg(
        F.min(F.when(F.col("_taken") > F.col("_room"), F.col("_rank"))).alias("_limit"),
        (F.max("_room") - F.coalesce(F.max(taken), F.lit(0))).alias("_gap"),
    )
    # The one document left out whose size is nearest to the words still due, if it brings the sum nearer.
    left_out = _same(edge, limits, "source").where("_rank >= _limit").withColumn("_miss", F.abs(F.col("size") - F.col("_gap")))
    filler = left_out.where("_miss < _gap").groupBy("source").agg(F.min(F.struct("_miss", "_rank", "doc_id")).alias("_filler"))
    ends = _same(_same(wanted.select("source"), limits, "source"), filler, "source").select(
        "source",
        F.coalesce("_limit", F.lit(2.0)).alias("_limit"),  # ranks are below 1: without a limit all are taken
        F.col("_filler._rank").alias("_fill_rank"),
        F.col("_filler.doc_id").alias("_fill_id"),
    )
    return MixPlan(copies, stored(ends, "mix_ends"))


def with_copies(documents: DataFrame, plan: MixPlan, seed: int = 0) -> DataFrame:
    """Add ``copies``, how often the mix takes each document; 0 leaves it out.

    ``documents`` needs the columns that :func:`plan_mix` reads; all others
    are kept. Documents without words are never drawn but keep their certain
    copies.
    """
    ranked = _same(_ranked(documents.drop("copies"), plan.copies, seed), plan.ends, "source")
    fills = (F.col("_rank") == F.col("_fill_rank")) & F.col("doc_id").eqNullSafe(F.col("_fill_id"))
    drawn = (F.col("_rank") < F.col("_limit")) | fills
    extra = F.when(drawn & (F.col("size") > 0), 1).otherwise(0)
    return ranked.withColumn("copies", (F.coalesce("_whole", F.lit(0)) + extra).cast("int")).select(
        *documents.drop("copies").columns, "copies"
    )
