"""Chat formatting that keeps only the longest log of each conversation.

Chat services log a conversation again after every turn, so most logged conversations are
beginnings of longer ones.  Each turn gets a hash of all turns up to it, built as a running sum;
a conversation whose last hash is also the hash of an earlier turn elsewhere is the beginning of
a longer one.  Anti-joins leave the conversations that nothing continues, and those are rendered
with role marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.plans.storage import join_path, materialize

_PREFIX = ["_at", "_high", "_low"]


def _half(column: Column, high: bool) -> Column:
    """One half of a 64-bit hash as a number from 0, so that running sums can't overflow."""
    return F.shiftrightunsigned(column, 32) if high else column.bitwiseAND(F.lit(0xFFFFFFFF))


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """Turns in order with the hash of their conversation up to each turn.

    A turn repeated in all its columns counts once.  Null roles count as ``user``, null texts as
    empty; turns with no number come last, and turns with equal numbers follow role and text.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.withColumn("_at", F.row_number().over(order))
    hashed = numbered.withColumn("_hash", F.xxhash64("_at", "role", "text"))
    return hashed.select(
        "conv_id", "_at", "role", "text",
        F.sum(_half(F.col("_hash"), True)).over(running).alias("_high"),
        F.sum(_half(F.col("_hash"), False)).over(running).alias("_low"),
        F.lead("_at").over(order).isNull().alias("_last"),
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_logs`` of the conversations that no other one continues.

    Of equal conversations the smallest ``conv_id`` stays; ``n_logs`` counts them.
    """
    whole = prefixes.where("_last").groupBy(*_PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logs")
    )
    # Grouping first leaves one row for a first turn that very many conversations share.
    continued = prefixes.where(~F.col("_last")).select(*_PREFIX).distinct()
    return whole.join(continued, _PREFIX, "left_anti").select("conv_id", F.col("_at").alias("n_turns"), "n_logs")


def format_chats(
    conversations: DataFrame, start: str = "<|{role}|>\n", end: str = "<|end|>\n"
) -> DataFrame:
    """Render every maximal conversation: ``conv_id, n_turns, n_logs, text``.

    ``start`` and ``end`` surround each turn; ``{role}`` stands for its role.  Where a turn's own role
    or text holds what comes before a role, or the end mark, it is broken up with a blank, so that no
    text can pose as another turn.  So both marks need two characters or more.  A null ``conv_id`` is a
    conversation like any other.  No rows give no conversations.
    """
    prefixes = materialize(turn_prefixes(conversations))
    kept = maximal_conversations(prefixes).withColumnRenamed("conv_id", "_kept")
    before, _, after = start.partition("{role}")
    marks = [mark.strip() for mark in (before, end)]
    if min(map(len, marks)) < 2:
        raise ValueError("start needs two characters before {role}, and end two as well")

    def harmless(text: Column) -> Column:
        for mark in marks:
            text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
        return text

    turn = F.concat(F.lit(before), harmless(F.col("role")), F.lit(after), harmless(F.col("text")), F.lit("\n"), F.lit(end))
    turns = prefixes.join(kept, F.col("conv_id").eqNullSafe(F.col("_kept")))
    rendered = turns.groupBy("conv_id", "n_turns", "n_logs").agg(
        F.sort_array(F.collect_list(F.struct("_at", turn.alias("turn")))).alias("_turns")
    )
    return rendered.select("conv_id", "n_turns", "n_logs", F.array_join("_turns.turn", "").alias("text"))


def chat_report(spark: SparkSession, folder: str) -> DataFrame:
    """The maximal conversations of ``conversations``, ready as training texts."""
    return format_chats(spark.read.parquet(join_path(folder, "conversations.parquet")))
