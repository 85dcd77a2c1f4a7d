"""Removal of long passages that occur in an earlier document.

A window is a run of ``length`` neighbouring words.  Nearly all windows of a corpus occur once,
and moving them all between machines costs several times the corpus.  A count-min sketch tells
most of them apart first:

1. Each window has an anchor, the least hash among the half-length runs inside it.  Equal windows
   have equal anchors, so an anchor's document count is never below that of its windows, and
   neighbouring windows mostly share one.  Every task sketches the anchors of its documents, and
   the sketches are added up by Spark.
2. A second pass keeps the windows whose anchor the sketch has seen in two documents or more and
   groups exactly those.  The sketch may overestimate, which costs time; it never underestimates,
   so no repeated window is lost.

The merged sketch is sent to every task as bits.  Its size is fixed by ``bits``, not by the data:
a sketch too small for a corpus lets more windows through and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.groups import bitmap, has
from storelens.llm.words import least_ahead, mix, runs, word_hashes
from storelens.plans.storage import join_path

ROWS = 2  # rows of the sketch, each with a hash function of its own


def _anchors(words: np.ndarray, length: int) -> np.ndarray:
    """The anchor of every window of a document."""
    part = (length + 1) // 2
    return least_ahead(runs(words, part), length - part + 1) if len(words) >= length else words[:0]


def _cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each anchor in each row of the sketch; rows follow one another."""
    width = np.uint64(64 - bits)
    return [
        (mix(anchors + np.uint64(0x9E3779B97F4A7C15 * (row + 1) % 2**64)) >> width).astype(np.int64) + (row << bits)
        for row in range(ROWS)
    ]


def sketch_repeats(docs: DataFrame, length: int, bits: int) -> np.ndarray:
    """One bit for each cell of the merged sketch: set where documents count two or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_anchors(code, length)) for _, _, _, code in word_hashes(batch.column(0))]
            anchors = np.concatenate(found) if found else np.zeros(0, np.uint64)
            cells, seen = np.unique(np.concatenate(_cells(anchors, bits)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.minimum(seen, 2).astype(np.int32))], ["cell", "seen"])

    counted = docs.select("text").mapInArrow(count, "cell long, seen int")
    repeated = counted.groupBy("cell").agg(F.sum("seen").alias("seen")).where("seen > 1")
    return bitmap(repeated, ROWS << bits)


def repeated_windows(docs: DataFrame, length: int, bits: int) -> DataFrame:
    """``doc_id, start``: windows whose words also start a window of a smaller ``doc_id``."""
    merged = docs.sparkSession.sparkContext.broadcast(sketch_repeats(docs, length, bits))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = merged.value
        for batch in batches:
            ids, starts, codes, checks = [], [], [], []
            for i, (_, _, _, words) in enumerate(word_hashes(batch.column(1))):
                anchors = _anchors(words, length)
                if not len(anchors):
                    continue
                turns = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
                often = np.ones(len(turns), dtype=bool)
                for cell in _cells(anchors[turns], bits):
                    often &= has(known, cell)
                if not often.any():
                    continue
                start = np.flatnonzero(np.repeat(often, np.diff(np.append(turns, len(anchors)))))
                ids.append(np.full(len(start), i))
                starts.append(start.astype(np.int32))
                codes.append(runs(words, length)[start].view(np.int64))
                checks.append((anchors[start] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(ids))), *(pa.array(np.concatenate(x)) for x in (starts, codes, checks))],
                    ["doc_id", "start", "code", "check"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Both uses below read the texts again: hashing them costs less than storing these rows.
    found = docs.select("doc_id", "text").mapInArrow(windows, f"doc_id {kind}, start int, code long, check int")
    # 96 bits tell windows apart.  Grouping adds up within tasks first, so a passage that very many
    # documents share is no burden, and the join can split it.
    firsts = found.groupBy("code", "check").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
    return found.join(firsts.where("_first < _last"), ["code", "check"]).where("doc_id > _first").select("doc_id", "start")


def remove_repeated_passages(docs: DataFrame, length: int = 50, bits: int = 27) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each text without the words of repeated windows.

    A word goes if a window over it also starts in a document with a smaller ``doc_id``; windows
    are judged on the texts as given.  Left words are joined by one blank.  A null text has no
    words.  Rows that repeat a ``doc_id`` lose nothing to each other, and all lose the words found
    in any of them.
    """
    starts = repeated_windows(docs, length, bits).groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    whole = docs.select("doc_id", "text").join(starts.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for (data, start, end, words), gone in zip(word_hashes(batch.column(1)), batch.column(2)):
                n = len(words)
                edges = np.zeros(n + length + 1, dtype=np.int32)
                if gone.is_valid:
                    at = gone.values.to_numpy()
                    at = at[at < n]
                    edges[at] += 1
                    edges[at + length] -= 1
                kept = np.cumsum(edges)[:n] == 0
                raw = data.tobytes()
                counts.append(n)
                removed.append(n - int(kept.sum()))
                texts.append(b" ".join([raw[i:j] for i, j in zip(start[kept].tolist(), end[kept].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return whole.select("doc_id", "text", "starts").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text string")


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """What ``documents`` keep when passages of 50 words and more stay only where they come first."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
