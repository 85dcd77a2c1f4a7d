"""Byte-level BPE: texts to token ids and back, as the tiktoken library would do it.

A text is first cut into short pieces: words, numbers, runs of signs, white space.  No pattern is
matched for that.  Every character gets a class, and each class is a function from what came before
to what comes next.  Such functions can be put together in any grouping, so a running composition
over blocks of characters gives the state at every place with a few vector operations, and with it
the places where pieces start.

The bytes of each piece are then merged pair by pair, lowest rank first.  Frequent pieces are
remembered.  Token ends are kept, so that decoding copies all bytes at once and a token's place in
the text is known.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans.storage import join_path

RANKS = "byte_bpe_50k.tiktoken"
_REMEMBERED = 200_000  # pieces per process, some 30 MB
_SHORT = 64  # bytes; longer pieces hardly ever come again
_CHARS = 1 << 18  # characters scanned at a time
_WIDTH = 64  # characters per block of the scan

# Classes of characters.  The last three are told by what follows: an apostrophe before s, t, m or
# d, one before re, ve or ll, and the gap after a text.
LETTER, NUMBER, SIGN, BLANK, SPACE, SHORT_FORM, LONG_FORM, GAP = range(8)
# States: inside a run of one of the first five classes, one or two letters before the end of a
# short form such as 's or 're, or at a fresh start.
ONE_LEFT, TWO_LEFT, FRESH = 5, 6, 7

# The next state by class and state.  A blank before an apostrophe takes it as a plain sign, and so
# does a run of signs.
_NEXT = np.array([
    [LETTER, LETTER, LETTER, LETTER, LETTER, FRESH, ONE_LEFT, LETTER],
    [NUMBER] * 8,
    [SIGN] * 8,
    [BLANK] * 8,
    [SPACE] * 8,
    [SIGN if state in (SIGN, BLANK) else ONE_LEFT for state in range(8)],
    [SIGN if state in (SIGN, BLANK) else TWO_LEFT for state in range(8)],
    [FRESH] * 8,
])


def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that compositions of the class functions can give, and their composition table."""
    known = [tuple(row) for row in _NEXT]
    number = {f: i for i, f in enumerate(known)}
    for f in known:  # grows until closed
        for g in _NEXT:
            both = tuple(g[list(f)])
            if both not in number:
                number[both] = len(known)
                known.append(both)
    functions = np.array(known)
    then = np.array([[number[tuple(g[f])] for g in functions] for f in functions], dtype=np.uint8)
    return functions.astype(np.uint8), then


_AFTER, _THEN = _functions()
_SIZE = len(_AFTER)
_THEN = _THEN.ravel()


def _running(steps: np.ndarray) -> np.ndarray:
    """Composition of all functions up to and including each one."""
    if len(steps) <= _WIDTH:
        out = steps.copy()
        for i in range(1, len(out)):
            out[i] = _THEN[int(out[i - 1]) * _SIZE + int(out[i])]
        return out
    rows = -(-len(steps) // _WIDTH)
    # One column per block, so that each step works on neighbouring numbers.
    padded = np.zeros(rows * _WIDTH, dtype=np.uint8)
    padded[: len(steps)] = steps
    blocks = np.ascontiguousarray(padded.reshape(rows, _WIDTH).T)
    for i in range(1, _WIDTH):
        blocks[i] = _THEN[blocks[i - 1].astype(np.intp) * _SIZE + blocks[i]]
    before = _running(blocks[-1])[:-1].astype(np.intp) * _SIZE
    blocks[:, 1:] = _THEN[before[None, :] + blocks[:, 1:]]
    return blocks.T.ravel()[: len(steps)]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point, by the tokenizer library's own tables of letters, numbers and spaces."""
    points = np.concatenate((np.arange(0xD800), np.arange(0xE000, 0x110000))).astype("<u4")
    every = points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, SIGN, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        # Encoding skips what the pattern doesn't match, and single bytes as tokens keep the rest as it is.
        plain = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        found = bytes(plain.encode_ordinary(every)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), dtype="<u4")] = kind
    classes[ord(" ")] = BLANK
    return classes


def _is(codes: np.ndarray, chars: str) -> np.ndarray:
    return np.isin(codes, [ord(c) for c in chars])


def piece_starts(codes: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Places where pieces start in code points ``codes``, where ``gaps`` (ascending places) part texts.

    Every gap starts a piece of its own, and the character after it another.
    """
    found, state = [], FRESH
    for at in range(0, len(codes), _CHARS):
        size = min(_CHARS, len(codes) - at)
        ahead = codes[at : at + size + 2]  # two characters more tell short forms and ends of white space
        kinds = _classes()[ahead]
        own = gaps[np.searchsorted(gaps, at) : np.searchsorted(gaps, at + len(ahead))] - at
        kinds[own] = GAP
        kinds = np.concatenate((kinds, np.full(size + 2 - len(ahead), GAP, dtype=np.uint8)))
        quotes = np.flatnonzero((ahead[:size] == ord("'")) & (kinds[:size] != GAP))
        if len(quotes):
            after = np.concatenate((ahead, [0, 0]))
            after[own] = 0
            first, second = after[quotes + 1], after[quotes + 2]
            kinds[quotes[_is(first, "stmd")]] = SHORT_FORM
            long = _is(first, "rv") & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
            kinds[quotes[long]] = LONG_FORM
        kind, follows = kinds[:size], kinds[1 : size + 1]
        states = _AFTER[_running(kind), state]
        before = np.concatenate(([state], states[:-1])).astype(np.uint8)
        # A sign-like class for runs: apostrophes that start no short form are signs.
        in_run = np.where(states == SIGN, SIGN, kind) == before
        white = (kind == BLANK) | (kind == SPACE)
        white_before = (before == BLANK) | (before == SPACE)
        # The last white space before other characters stands apart from what comes before it.
        last = (follows != BLANK) & (follows != SPACE) & (follows != GAP)
        joined = np.where(white, white_before & ~last, in_run | (before == BLANK) | (before == ONE_LEFT) | (before == TWO_LEFT))
        found.append(np.flatnonzero(~joined | (kind == GAP)) + at)
        state = int(states[-1])
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


class PairMerger:
    """Token ids of single pieces, and the bytes of all tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[bytes, bytes] = {}
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.sizes = np.array([len(token) for token in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _merge(self, piece: bytes) -> bytes:
        """Ids of one piece as bytes: the neighbours of lowest rank become one, the leftmost first."""
        ranks, n = self.ranks, len(piece)
        whole = ranks.get(piece)
        if whole is not None:
            return np.int32(whole).tobytes()
        # Each part is known by its first byte; `end` of a part swallowed by another is 0.
        end, back = list(range(1, n + 1)), list(range(-1, n))
        pairs = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, i, j = heapq.heappop(pairs)
            middle = end[i]
            if not middle or middle >= j or end[middle] != j:
                continue  # one of the two has changed since
            end[middle], end[i] = 0, j
            if j < n:
                back[j] = i
                rank = ranks.get(piece[i : end[j]])
                if rank is not None:
                    heapq.heappush(pairs, (rank, i, end[j]))
            if i:
                left = back[i]
                rank = ranks.get(piece[left:j])
                if rank is not None:
                    heapq.heappush(pairs, (rank, left, j))
        return np.array([ranks[piece[i:j]] for i, j in enumerate(end) if j], dtype=np.int32).tobytes()

    def merged(self, piece: bytes) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            ids = self._merge(piece)
            if len(piece) <= _SHORT:
                if len(self.known) >= _REMEMBERED:
                    self.known.clear()
                self.known[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as bytes, four for each."""
        joined = "\n".join([*texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        gaps = np.cumsum([len(text) + 1 for text in texts]) - 1
        starts = piece_starts(codes, gaps)
        places = np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))
        places = np.concatenate(([0], places))[starts].tolist()
        data, known, merged = joined.encode(), self.known, self.merged
        pieces = [data[i:j] for i, j in zip(places, places[1:])]
        ids = [known.get(piece) or merged(piece) for piece in pieces]
        ends = np.searchsorted(starts, gaps).tolist()  # the gap itself is no part of a text
        return [b"".join(ids[i:j]) for i, j in zip([0, *(end + 1 for end in ends)], ends)]

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        """Place in the text's bytes where each token ends."""
        return np.cumsum(self.sizes[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of a text from its ids and their ends."""
        sizes = np.diff(ends, prepend=0)
        return self.bytes[np.repeat(self.starts[ids] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


@lru_cache(maxsize=1)
def _merger(ranks: bytes) -> PairMerger:
    """One for each process, so that tasks find what earlier ones remember."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return PairMerger({base64.b64decode(token): int(rank) for token, rank in pairs})


def _blocks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of a batch with some 2**18 characters each; a longer text has one of its own."""
    texts = [text or "" for text in batch.column(column).to_pylist()]
    at, chars = 0, 0
    for i, text in enumerate(texts):
        if i > at and chars + len(text) > _CHARS:
            yield batch.slice(at, i - at), texts[at:i]
            at, chars = i, 0
        chars += len(text)
    if at < len(texts):
        yield batch.slice(at), texts[at:]


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.array(values, pa.list_(kind))


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids, ends`` for every row of ``docs`` (``doc_id, text``): token ids of the whole text
    and the byte where each token ends in it.

    Null and empty texts have no tokens.  Repeated rows each get a row, other columns don't matter,
    and an empty table gives no rows.  No special tokens are made: their strings are ordinary text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(sent.value)
        for batch in rows:
            for part, texts in _blocks(batch, 1):
                ids = [np.frombuffer(found, dtype=np.int32) for found in merger.encode(texts)]
                ends = [merger.token_ends(found) for found in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), _lists(ids, pa.int32()), _lists(ends, pa.int64())], ["doc_id", "ids", "ends"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, ids array<int>, ends array<bigint>")


def decode_texts(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (``doc_id, ids, ends``) with the text's UTF-8 bytes as ``text``."""
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(sent.value)
        for whole in rows:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                ids, ends = batch.column(1), batch.column(2)
                texts = [merger.decode(i.values.to_numpy(), e.values.to_numpy()) for i, e in zip(ids, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0), ids, ends, pa.array(texts, pa.binary())], ["doc_id", "ids", "ends", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids", "ends").mapInArrow(batches, f"doc_id {kind}, ids array<int>, ends array<bigint>, text binary")


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder`` or, without one, in the folder named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def byte_pairs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every text of ``documents``, with digests of its ids and of what they decode to."""
    ranks = read_ranks()
    encoded = encode_texts(spark.read.parquet(join_path(folder, "documents.parquet")), ranks)
    return decode_texts(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
