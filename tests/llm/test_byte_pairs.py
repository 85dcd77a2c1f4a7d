"""Byte-level BPE against the tokenizer library, and exact round trips."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from storelens.llm import byte_pairs
from storelens.llm.byte_pairs import PairMerger, byte_pairs_report, decode_texts, encode_texts, read_ranks

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts of characters that matter to the split, then whole odd ones."""
    rng = random.Random(11)
    parts = ["'", "s", "t", "re", "r", "ve", "ll", "l", "d", "m", "S", " ", " ", "\n", "\t", "\x0b", "\x1c", "\x85", " ", " ", "​",
             "a", "Zz", "é", "é", "ß", "門", "١", "²", "Ⅷ", "7", "42", "!", ".", "…", "😀", "\x00", "\U0001e900", "\U00010d40", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(3000)]
    long = " ".join(f"word{i}" for i in range(60_000))
    return texts + [None, "", " ", "\n\n", "'", "'s", "''s", "x'll'll", "aaaaaaa" * 9000, long, long, "퟿\U0010ffff"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, library, odd_texts):
    schema = "doc_id long, text string, ids string, ends int"  # clashing names
    docs = spark.createDataFrame([(i % 3030, t, "x", None) for i, t in enumerate(odd_texts)], schema)
    ranks = read_ranks()
    encoded = encode_texts(docs, ranks)
    rows = decode_texts(encoded, ranks).collect()
    got = sorted((r["doc_id"], bytes(r["text"]), r["ids"]) for r in rows)
    assert got == sorted((i % 3030, (t or "").encode(), library.encode_ordinary(t or "")) for i, t in enumerate(odd_texts))
    some = next(r for r in rows if len(r["ids"]) > 5)
    assert [bytes(some["text"])[a:b] for a, b in zip([0, *some["ends"]], some["ends"])] == library.decode_tokens_bytes(some["ids"])
    assert decode_texts(encode_texts(docs.limit(0), ranks), ranks).count() == 0


def test_pieces_are_those_of_the_pattern_across_blocks(library, odd_texts, monkeypatch):
    import regex

    monkeypatch.setattr(byte_pairs, "_CHARS", 97)  # many small blocks with a state carried over
    texts = [t for t in odd_texts[:800] if "\U00010d40" not in t]  # newer than the pattern library's tables
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), dtype="<u4")
    gaps = np.cumsum([len(t) + 1 for t in texts]) - 1
    want, at = [], 0
    for text in texts:
        want += [at + m.start() for m in regex.finditer(PATTERN, text)] + [at + len(text)]
        at += len(text) + 1
    assert byte_pairs.piece_starts(codes, gaps).tolist() == want


def test_lowest_rank_merges_first_and_leftmost():
    tokens = [*[bytes([i]) for i in range(256)], b"aa", b"ab", b"aab", b"ba"]
    merger = PairMerger({token: i for i, token in enumerate(tokens)})
    ids = lambda piece: [tokens[i] for i in np.frombuffer(merger.merged(piece), np.int32)]
    assert ids(b"aaab") == [b"aa", b"ab"] and ids(b"aaa") == [b"aa", b"a"] and ids(b"baab") == [b"b", b"aab"]


def test_report_over_documents(spark, library, odd_dir):
    import duckdb

    texts = dict(duckdb.sql(f"SELECT doc_id, text FROM '{odd_dir}/documents.parquet'").fetchall())
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for row in byte_pairs_report(spark, odd_dir).collect():
        text = texts[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert tuple(row)[1:] == (len(ids), sha(" ".join(map(str, ids)).encode()), sha(text.encode()))


def test_rank_folder_can_be_given():
    assert read_ranks(os.environ["TOKENIZER_DIR"]) == read_ranks()
