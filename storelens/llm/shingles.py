"""Near-duplicate documents: a Jaccard join on sets of word n-grams.

Two documents link when their sets of ``length``-word shingles share at least ``percent`` of their
union.  All sets are kept in one global order (by hash).  If two sets of similarity ``t`` are cut
to their first ``n - ceil(t * n) + m`` shingles, the cuts share at least ``m``.  So a document
may lengthen its prefix by ``m - 1``, demand ``m`` matches, and leave out its ``m - 1`` most
frequent shingles when it looks for partners: one shared shingle is still left.  Each document
picks the ``m`` with the fewest expected candidates, which steers clear of passages that very
many documents share.

Large groups of copies never become pairs.  Equal sets are joined into one first.  Then every
document is compared with the smallest document under each of its shingles, and only documents
that are still in different groups meet in the full join.  There, a parity signature of 512 bits
bounds the difference of two sets from below and drops most unlike pairs inside the join.  The
pairs left are checked on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.groups import bitmap, connected_groups, has
from storelens.llm.words import mix, runs, word_hashes
from storelens.plans.storage import join_path, materialize

_PARITY = [f"p{i}" for i in range(8)]
_ID_BITS = 27


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Distinct shingles of a document in order; a shorter one is a single shingle as a whole."""
    if not len(words):
        return words
    return np.unique(runs(words, min(length, len(words))))


def _shared_least(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares with any partner."""
    return -(-n * percent // 100)


def _longest(n: int, percent: int) -> int:
    """Most matches that a set of ``n`` may demand; never less for a larger set."""
    return max(1, min(8 + (n - _shared_least(n, percent)) // 2, _shared_least(n, percent)))


def profiles(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per document ``doc_id, n_shingles``, a 128-bit code of its set, its parity signature and the
    longest prefix it may need."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sizes, codes, parity, prefixes = [], [], [], []
            for _, _, _, words in word_hashes(batch.column(1), lower=True):
                own = shingle_set(words, length)
                n = len(own)
                sizes.append(n)
                codes.append((own.sum(dtype=np.uint64), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
                odd = np.bincount((mix(own) >> np.uint64(55)).astype(np.int64), minlength=512) & 1
                parity.append(np.packbits(odd.astype(bool)).view(np.int64))
                prefixes.append(own[: n - _shared_least(n, percent) + _longest(n, percent)].view(np.int64) if n else own.view(np.int64))
            codes_, parity_ = np.array(codes, np.uint64).reshape(-1, 2).view(np.int64), np.array(parity, np.int64).reshape(-1, 8)
            ends = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(codes_[:, 0].copy()), pa.array(codes_[:, 1].copy()),
                 *[pa.array(parity_[:, i].copy()) for i in range(8)], pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "n_shingles", "code", "code2", *_PARITY, "prefix"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    parity = ", ".join(f"{p} long" for p in _PARITY)
    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, n_shingles long, code long, code2 long, {parity}, prefix array<long>"
    )


def probes(postings: DataFrame, percent: int) -> DataFrame:
    """The shingles under which each document looks for partners: ``doc, shingle``.

    ``postings`` has ``doc, n, place, shingle, docs``: the place in the document's prefix and how
    many documents list the shingle.  Shingles that only one document lists are absent.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            who, what = [], []
            for i, (n, items) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
                fields = items.values
                count, place, shingle = (fields.field(k).to_numpy() for k in range(3))
                plain = n - _shared_least(n, percent) + 1
                # A partner may be smaller and list less; no more matches are asked for than it offers.
                most = _longest(_shared_least(n, percent), percent)
                best = None
                for matches in sorted({1, *(m for m in (2, 4, 8, 16, 32, 64, 128) if m < most), most}):
                    inside = np.flatnonzero(place < plain + matches - 1)
                    alone = plain + matches - 1 - len(inside)  # shingles of no other document are the rarest
                    left = inside[np.lexsort((shingle[inside], count[inside]))][: max(0, plain - alone)]
                    cost = int(count[left].sum()) + len(left)
                    if best is None or cost < best[0]:
                        best = (cost, left)
                who.append(np.full(len(best[1]), i))
                what.append(shingle[best[1]])
            if who:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(who))), pa.array(np.concatenate(what))], ["doc", "shingle"]
                )

    listed = postings.groupBy("doc", "n").agg(F.collect_list(F.struct("docs", "place", "shingle")).alias("items"))
    kind = postings.schema["doc"].dataType.simpleString()
    return listed.mapInArrow(batches, f"doc {kind}, shingle long")


def _may_link(percent: int) -> Column:
    """Whether sizes and parity signatures of ``x`` and ``y`` allow a link."""
    apart = sum((F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in _PARITY), F.lit(0))
    both = F.col("x.n") + F.col("y.n")
    return (apart * (100 + percent) <= both * (100 - percent)) & (
        F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent
    )


def linked(docs: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose whole sets are similar enough.

    Only the documents named in a pair are hashed again and moved; a bitmap of fixed size tells
    every task which they are.
    """
    cell = lambda column: F.shiftrightunsigned(F.xxhash64(column), 64 - _ID_BITS)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    named = docs.sparkSession.sparkContext.broadcast(bitmap(ids.select(cell(F.col("id")).alias("cell")), 1 << _ID_BITS))

    def sets(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            batch = batch.filter(pa.array(has(named.value, batch.column(2).to_numpy())))
            found = [shingle_set(words, length).tobytes() for _, _, _, words in word_hashes(batch.column(1), lower=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            alike = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, other))
                shared = len(x) + len(y) - len(np.union1d(x, y))
                alike.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(alike, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    hashed = docs.select("doc_id", "text", cell(F.col("doc_id")).alias("cell")).mapInArrow(sets, f"id {kind}, shingles binary")
    hashed = materialize(hashed.dropDuplicates(["id"]))
    first = pairs.join(hashed.select(F.col("id").alias("a"), F.col("shingles").alias("s")), "a")
    second = first.join(hashed.select(F.col("id").alias("b"), F.col("shingles").alias("t")), "b")
    return second.select("a", "b", "s", "t").mapInArrow(compare, f"a {kind}, b {kind}")


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the group of near-duplicates of each document.

    ``component_id`` is the smallest ``doc_id`` that links reach.  Letters A-Z are folded.  Texts
    shorter than a shingle link only with equal ones; null texts and texts without words have no
    shingles and stay alone.  Rows that repeat a ``doc_id`` are expected to repeat its text.
    """
    known = materialize(profiles(docs, length, percent))
    classes = materialize(
        known.where("n_shingles > 0").groupBy("code", "code2", "n_shingles").agg(F.min("doc_id").alias("doc"))
    )
    only = known.join(classes.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    marks = materialize(only.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), *_PARITY))
    # Most shingles belong to one document alone, so their many rows have no more than that takes.
    listed = only.select(F.col("doc_id").alias("doc"), F.posexplode("prefix").alias("place", "shingle"))
    shared = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"), F.min("doc").alias("center")).where("docs > 1")
    postings = materialize(listed.join(shared, "shingle"))
    seek = materialize(probes(postings.join(marks.select("doc", "n"), "doc"), percent))

    centers = shared_centers(postings, seek)
    stars = materialize(_possible(centers, marks, percent))
    links = materialize(linked(docs, stars, length, percent))
    rest = _possible_across(postings, seek, marks, connected_groups(links), percent)
    rest = materialize(rest.join(stars, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        links = links.unionByName(linked(docs, rest, length, percent))
    groups = connected_groups(links)
    members = known.join(classes, ["code", "code2", "n_shingles"], "left").join(groups, F.col("doc") == F.col("id"), "left")
    return members.select("doc_id", "n_shingles", F.coalesce("component", "doc", "doc_id").alias("component_id"))


def shared_centers(postings: DataFrame, seek: DataFrame) -> DataFrame:
    """Each document with the smallest document under each of its shingles: ``a, b``."""
    centers = postings.select("shingle", "center").distinct()
    return seek.join(centers, "shingle").where("doc <> center").select(
        F.greatest("doc", "center").alias("a"), F.least("doc", "center").alias("b")
    ).distinct()


def _possible(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose sizes and signatures allow a link."""
    return (
        pairs.join(marks.alias("x"), F.col("a") == F.col("x.doc")).join(marks.alias("y"), F.col("b") == F.col("y.doc"))
        .where(_may_link(percent)).select("a", "b")
    )


def _possible_across(postings: DataFrame, seek: DataFrame, marks: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a shingle and may link: ``a, b``.

    Members of a shingle's largest group don't meet each other, so one large group of copies with
    a few strangers costs as many comparisons as it has members.
    """
    grouped = marks.join(groups.withColumnRenamed("id", "doc"), "doc", "left").withColumn(
        "group", F.coalesce("component", "doc")
    ).drop("component")
    listed = materialize(postings.select("shingle", "doc").join(grouped.select("doc", "group"), "doc"))
    sizes = listed.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("size"))
    mixed = sizes.groupBy("shingle").agg(
        F.max(F.struct("size", "group")).alias("most"), F.count(F.lit(1)).alias("groups")
    ).where("groups > 1").select("shingle", F.col("most.group").alias("largest"))
    listed = materialize(listed.join(mixed, "shingle").select("shingle", "doc", (F.col("group") == F.col("largest")).alias("top")))
    ask = listed.join(seek, ["shingle", "doc"]).select(
        "shingle", "doc", F.explode(F.when(F.col("top"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("top")
    )
    x, y = ask.join(grouped, "doc").alias("x"), listed.join(grouped, "doc").alias("y")
    met = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.top") == F.col("y.top")) & (F.col("x.group") != F.col("y.group"))
    return x.join(y, met & _may_link(percent)).select(
        F.greatest("x.doc", "y.doc").alias("a"), F.least("x.doc", "y.doc").alias("b")
    ).distinct()


def one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, that have the smallest ``doc_id`` of their group."""
    copies = similar_documents(docs, length, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_id")).distinct()
    whole = docs.select(F.struct("*").alias("_doc"))
    return whole.join(copies, F.col("_doc.doc_id") == F.col("_id"), "left_anti").select("_doc.*")


def similar_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` whose three-word shingles agree to 90 percent."""
    return similar_documents(spark.read.parquet(join_path(folder, "documents.parquet")), length=3, percent=90)
