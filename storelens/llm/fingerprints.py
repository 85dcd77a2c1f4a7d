"""Document fingerprints by winnowing.

A text's words are hashed in overlapping runs (grams).  Of every window of neighbouring grams the
smallest hash is kept, the rightmost one of equals, together with its position.  Two texts that
share a run of at least ``gram + window - 1`` words therefore share a kept hash, while only about
``2 / (window + 1)`` of all hashes are stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.plans.storage import join_path

_BLANKS = r"[\x20\x09-\x0D]+"
_PLACE = (1 << 30) - 1  # a string of at most 2 GB has fewer words than this


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _from_here(values: Column, length: int, join: Callable[[Column, Column], Column]) -> Column:
    """For each index ``join`` over ``length`` values from there on, by doubling the reach."""
    if length == 1:
        return values
    reach = 1 << ((length - 1).bit_length() - 1)
    step = length - reach
    return let(
        _from_here(values, reach, join),
        lambda half: F.transform(half, lambda x, i: join(x, F.get(half, i + step))),
    )


def fingerprint(text: Column, gram: int = 3, window: int = 8) -> Column:
    """The text's kept grams in order: an array of ``hash`` and ``position`` (in words, from 0).

    A text of fewer than ``gram`` words has one gram, of all its words; with fewer grams than a
    window holds, all are in one window.  A null text or one without words has an empty array.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), _BLANKS), lambda w: w != "")

    def grams(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - gram, F.lit(0))
        return F.transform(
            F.slice(hashes, F.lit(1), last + 1),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + j) for j in range(1, gram)]),
        )

    def kept(codes: Column) -> Column:
        # Hash above, place below: the least is the smallest hash and of equals the rightmost.
        ranked = F.transform(
            codes, lambda h, i: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(F.lit(_PLACE) - i.cast("long"))
        )
        windows = F.greatest(F.size(codes) - window + 1, F.least(F.size(codes), F.lit(1)))
        least = F.slice(_from_here(ranked, window, F.least), F.lit(1), windows)
        return F.transform(
            F.array_distinct(least),
            lambda x: let(
                (F.lit(_PLACE) - x.bitwiseAND(F.lit(_PLACE))).cast("int"),
                lambda place: F.struct(F.get(codes, place).alias("hash"), place.alias("position")),
            ),
        )

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(grams(hashes), kept))


def likeness(one: Column, other: Column) -> Column:
    """Shared over all different hashes of two fingerprints; two empty ones are alike (1.0)."""
    shared = F.size(F.array_intersect(one["hash"], other["hash"]))
    every = F.size(F.array_distinct(one["hash"])) + F.size(F.array_distinct(other["hash"])) - shared
    return F.when(every > 0, shared / every).otherwise(F.lit(1.0))


def as_text(marks: Column) -> Column:
    """A fingerprint as ``hash:position`` entries joined by commas, hashes in hexadecimal."""
    return F.array_join(F.transform(marks, lambda m: F.concat(F.hex(m["hash"]), F.lit(":"), m["position"])), ",")


def with_next(docs: DataFrame, buckets: int) -> tuple[DataFrame, Window]:
    """Place documents in ``doc_id`` order without a window over the whole table.

    Returns rows of ``doc_id, text, _guest`` and the window in which the next row is the next
    document.  Ids are cut into ``buckets`` ranges of about equal count.  The first document of
    each range is also a guest at the end of the range before it, and the first of all at the end
    of the last, so each row meets its successor after a single shuffle.  Drop the guests after use.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_key"))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = keyed.agg(F.min("_key"), F.percentile_approx("_key", shares or [0.5], 20 * buckets)).first()
    firsts = sorted({cuts[0], *(cuts[1] if shares else [])} - {None}) if cuts[0] is not None else [0]
    width = max(1, int(len(firsts) ** 0.5))
    groups = [firsts[i : i + width] for i in range(0, len(firsts), width)]
    table = F.array(*[F.array(*[F.lit(x) for x in g]) for g in groups])
    heads = F.array(*[F.lit(g[0]) for g in groups])
    reached = lambda bounds: F.size(F.filter(bounds, lambda first: first <= F.col("_key")))
    group = F.greatest(reached(heads) - 1, F.lit(0))
    placed = keyed.withColumn("_group", group).withColumn("_in", F.get(table, F.col("_group")))
    placed = placed.withColumn("_range", F.col("_group") * width + F.greatest(reached(F.col("_in")) - 1, F.lit(0)))
    first = F.array_contains(F.col("_in"), F.col("_key"))
    seats = F.when(
        first, F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
                       F.struct(F.pmod(F.col("_range") - 1, F.lit(len(firsts))).alias("range"), F.lit(True).alias("guest"))),
    ).otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))))
    seated = placed.select("doc_id", "text", "_key", F.explode(seats).alias("_seat"))
    rows = seated.select("doc_id", "text", "_key", F.col("_seat.range").alias("_range"), F.col("_seat.guest").alias("_guest"))
    return rows, Window.partitionBy("_range").orderBy("_guest", "_key", F.length("text"), F.xxhash64("text"))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints of ``documents`` follow an edit.

    Each text is compared with a copy whose second half comes from the next document, and with
    the next document itself.
    """
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, order = with_next(docs, buckets)
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), size - half), F.left(F.lead("text").over(order), half))
    marked = rows.withColumn("edited", edited).select(
        "doc_id", "_range", "_guest", "_key", "text", "edited",
        fingerprint(F.col("text")).alias("marks"), fingerprint(F.col("edited")).alias("edited_marks"),
    )
    following = marked.withColumn("next_marks", F.lead("marks").over(order)).where(~F.col("_guest"))
    return following.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("marks")).alias("fingerprint"),
        as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
