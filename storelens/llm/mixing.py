"""Mix sources to target weights by systematic sampling.

A training corpus seldom takes its sources in the proportions in which they were found.  Each
source gets a weight and with it a share of all words; a small source may be repeated, but only
so often.  Within a source every document is expected ``target / size`` times.  These expected
copies are summed over documents of like size after each other, one random offset is added, and
a document is taken once for each whole number that its own step crosses.  Short and long
documents so keep their proportions, and the words taken come near the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.ranking import ROW, global_order
from storelens.llm.words import word_count
from storelens.plans.storage import join_path, materialize


def source_targets(
    sources: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3
) -> DataFrame:
    """Add ``target`` and ``first_unit`` to a table of ``source, source_size, units``.

    Sources in code-point order, null last, take ``weights`` in turn.  A target stops at
    ``max_repeats`` times its source's size, and what is over is shared again by weight.
    """
    ordered = global_order(sources, [F.col("source").asc_nulls_last()], {"_through": F.col("units")})
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ordered = materialize(
        ordered.select(
            "source", "source_size", "units",
            (F.col("_through") - F.col("units")).alias("first_unit"),
            F.get(turn, ((F.col(ROW) - 1) % len(weights)).cast("int")).alias("_weight"),
            (F.col("source_size") * max_repeats).cast("double").alias("_most"),
        )
    )
    total, weight = ordered.agg(F.sum("source_size"), F.sum("_weight")).first()
    level = (total or 0) / (weight or 1)  # words per unit of weight
    while True:
        full = F.col("_most") < F.lit(level) * F.col("_weight")
        fixed, free = ordered.agg(
            F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))
        ).first()
        higher = (total - (fixed or 0)) / free if free else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    target = F.least(F.col("_most"), F.lit(level) * F.col("_weight"))
    return ordered.select("source", "source_size", "units", "first_unit", target.alias("target"))


def _crossed(step: Column, before: Column, offset: Column, most: int) -> Column:
    """Whole numbers crossed between ``before`` and ``before + 1`` steps."""
    crossed = F.floor((before + 1) * step + offset) - F.floor(before * step + offset)
    return F.least(crossed, F.lit(most))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 17, draws: int = 64
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, rows, source_size, target, copies``: one row for each
    different document (``rows`` counts repeated ones, which are taken equally often), its size
    in words, and the size and target of its source.  Of ``draws`` random offsets each source
    keeps the one whose words come nearest to the target.  The same input and seed give the same
    mix.  Documents without words have size 0 and count as documents of their source; a source
    without words has target 0 and is not taken.  An empty table gives an empty result.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    units = materialize(sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")))
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("units")
    )
    targets = source_targets(sources, weights, max_repeats).withColumnRenamed("source", "_source")
    # Documents of like size are neighbours, in random order: offsets then differ in the words taken.
    order = [
        F.col("source").asc_nulls_last(), F.floor(F.log2(F.col("size") + 1)), F.xxhash64(F.lit(seed), "doc_id"),
        F.col("doc_id"), F.col("size"),
    ]
    ranked = materialize(
        global_order(units, order)
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "doc_id", "source", "size", "rows", "source_size", "target",
            (F.col(ROW) - 1 - F.col("first_unit")).alias("_before"),
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_step"),
        )
    )

    def offset(draw: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(draw), F.col("source")), F.lit(1024)) / 1024.0

    def missed(draw: int) -> Column:
        taken = _crossed(F.col("_step"), F.col("_before"), offset(draw), max_repeats)
        return F.abs(F.sum(taken * F.col("size") * F.col("rows")) - F.first("target"))

    tried = ranked.groupBy("source").agg(
        F.min(F.lit(0)).alias("_any"), *[missed(d).alias(f"_miss{d}") for d in range(draws)]
    )
    best = tried.select(
        F.col("source").alias("_source"),
        F.array_min(
            F.array(*[F.struct(F.col(f"_miss{d}").alias("missed"), offset(d).alias("offset")) for d in range(draws)])
        )["offset"].alias("_offset"),
    )
    return ranked.join(best, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "rows", "source_size", "target",
        _crossed(F.col("_step"), F.col("_before"), F.col("_offset"), max_repeats).alias("copies"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, with all its columns."""
    copies = mix_sources(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "copies"
    )
    whole = docs.select(
        F.struct("*").alias("_doc"), F.col("doc_id").alias("_key"), F.col("source").alias("_of"),
        word_count(F.col("text")).alias("_words"),
    )
    same = (F.col("_key") == F.col("_id")) & F.col("_of").eqNullSafe(F.col("_source")) & (F.col("_words") == F.col("_size"))
    taken = whole.join(copies, same).select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("_doc.*")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the default mix takes from each document of ``documents``."""
    mix = mix_sources(spark.read.parquet(join_path(folder, "documents.parquet")))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", "copies", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("_row"),
    ).drop("_row")
