"""Mixing sources to target weights by capped water-filling and seeded repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
_LEVEL_BITS = 10
_LEVELS = 6


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, epochs: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources in code-point order, null
    last, take the ``weights`` in turn, over and over. Together they get ``share`` times all words; no
    source gets more than ``epochs`` times its own, and what it leaves is dealt to the others by weight.

    Raising one common level fills all sources at the pace of their weights. Ordered by the level at which
    each is full, a source is clamped exactly if it is full before the words left for it and all later
    ones run out.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    kinds = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.element_at(kinds, (F.row_number().over(order) - 1) % len(weights) + 1))
    rows = rows.withColumn("most", F.col("source_size") * float(epochs)).withColumn(
        "full_at", F.col("most") / F.col("weight"))
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", left / open_weight)
    clamped = F.col("full_at") <= F.col("level")
    level = F.max(F.when(~clamped, F.col("level"))).over(everything)
    return rows.select("source", "source_size",
                       F.when(clamped, F.col("most")).otherwise(level * F.col("weight")).alias("target"))


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << _LEVEL_BITS * _LEVELS) - 1))


def _cuts(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """The draw at which each source's extra words are used up, found digit by digit.

    Every level sums the words of one digit of the draw per source and keeps the digit in which the extra
    words end, so no task orders the documents of a whole source.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = targets.withColumn("whole", whole.cast("bigint")).withColumn(
        "extra", F.round("target").cast("bigint") - F.col("whole") * F.col("source_size")).withColumn(
        "cut", F.lit(0).cast("bigint"))
    for level in range(_LEVELS):
        shift = _LEVEL_BITS * (_LEVELS - 1 - level)
        digits = draws.withColumn("upper", F.shiftright("draw", shift))
        if level:
            ends = cuts.select(F.col("source").alias("of"), F.col("cut").alias("at")).where(F.col("extra") > 0)
            digits = digits.join(ends, F.col("source").eqNullSafe(F.col("of"))
                                 & (F.shiftright("upper", _LEVEL_BITS) == F.col("at")), "left_semi")
        sums = digits.groupBy("source", "upper").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        running = Window.partitionBy("source").orderBy("upper")
        sums = sums.withColumn("upto", F.sum("words").over(running)).select(
            F.col("source").alias("of"), "upper", "words", "rows", "upto")
        found = (cuts.where(F.col("extra") > 0).select("source", "source_size", "target", "whole", "extra")
                 .join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("upto") >= F.col("extra"))
                       & (F.col("upto") - F.col("words") < F.col("extra")))
                 .select("source", "source_size", "target", "whole", F.col("upper").alias("cut"),
                         (F.col("extra") - F.col("upto") + F.col("words")).alias("extra"), "rows"))
        settled = cuts.where(F.col("extra") <= 0).select(
            "source", "source_size", "target", "whole", F.lit(-1).cast("bigint").alias("cut"), "extra",
            F.lit(1).cast("bigint").alias("rows"))
        cuts = stored(found.unionByName(settled), "mix-cuts")
    return cuts


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, epochs: int = 2,
                seed: int = 7) -> DataFrame:
    """Decide how many words the mix takes from every document.

    A document's size is its number of words between white space; null texts have none. Each source is
    taken whole as often as its target allows; what remains is filled with one more repetition of documents
    in a seeded order, the last of them in part, so a source gives its rounded target. Rows equal in id and
    text share the last part evenly. Reruns take the same words. Sources may be null; an empty table gives
    an empty mix.

    Returns all columns of ``docs`` in a struct ``document``, with ``size``, ``source_size``, ``target`` and
    ``taken``, the words the mix takes with repetitions counted.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col("source"), _draw(seed).alias("draw"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    draws = stored(rows.select("source", "draw", "size"), "mix-draws")
    sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = _cuts(draws, stored(source_targets(sizes, weights, share, epochs), "mix-targets"))
    cuts = cuts.select(F.col("source").alias("of"), "source_size", "target", "whole", "cut", "extra",
                       F.col("rows").alias("at_cut"))
    part = F.when(F.col("draw") < F.col("cut"), F.col("size")).when(
        F.col("draw") == F.col("cut"), F.least(F.col("size"), F.floor(F.col("extra") / F.col("at_cut")))
    ).otherwise(0)
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .select("document", "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + part).cast("bigint").alias("taken")))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The rows of a mix: every document as often as its taken words fill it, rounded; the rest are left out."""
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return (mixed.where(F.col("taken") * 2 >= F.col("size")).where(F.col("size") > 0)
            .select("document", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
            .select("document.*"))
