"""Personal data in texts by weak supervision.

Fixed rules find e-mail addresses, IP addresses, card numbers and phone numbers that are written
as usual.  To find others, such as numbers that run into the next one, wider patterns propose spans.
Three labelers vote on each span: the fixed rules, lists of known beginnings and endings, and cue words
in front.  No labeler is always right, so expectation-maximisation estimates how reliable each one is
from how they agree, which gives every combination of votes a probability.  A logistic classifier learns
these probabilities from the form of the spans and the word in front, without the votes.  So it also
knows words that no list holds, and it decides which of the proposed spans are added.

Votes and forms are small codes.  Spark counts them, and both models are fitted on the counts, so
their work doesn't grow with the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans.storage import join_path, materialize

KINDS = ("email", "ip", "card", "phone")
_EMAIL, _IP, _CARD, _PHONE = range(4)
_NO, _YES, _SILENT = range(3)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_QUAD = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PLUS = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPELLED = re.compile(r"\b[A-Za-z0-9._-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63}){1,4}", re.I)
_NATIONAL = re.compile(r"(?<![0-9+)-])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{3,4}[\x20.-][0-9]{3,5}(?![0-9])")

_BLOCK = re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])")
_AREA = re.compile(r"\+[0-9]{1,3}\x20?\([0-9]{1,5}\)\x20?[0-9]{2,8}(?:-[0-9]{2,8})*(?![0-9])")
_LETTERS = re.compile(r"[^\W\d_]+")
_WORDS = 63  # groups that words in front of spans fall into
_FORMS = 128 * (_WORDS + 1)

#: Cue words that speak for or against each kind when they stand within 24 characters before a span.
_FOR = (r"e-?mail|contact|write|address", r"\bip\b|host|server", r"card|visa|credit|payment", r"phone|tel\b|call|fax|mobile")
_AGAINST = (r"example of", r"version|section|chapter", r"order|invoice|isbn|serial", r"order|invoice|isbn|serial|date")
_CUES = [(re.compile(f, re.I), re.compile(a, re.I)) for f, a in zip(_FOR, _AGAINST)]
#: Usual endings of mail domains, and first digits of card issuers.
_ENDINGS = frozenset("com org net edu gov info io de fr es it uk eu ch at nl".split())
_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6(?:011|5)")


def luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    numbers = [int(c) for c in reversed(digits)]
    return (sum(numbers[::2]) + sum(double[n] for n in numbers[1::2])) % 10 == 0


def _count(text: str) -> int:
    return sum(c.isdigit() for c in text)


def ruled_spans(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """``kind, start, end, passed`` for the leftmost matches of each kind's usual form."""
    last, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            last = domain.end()
            yield _EMAIL, start, last, True
        at = text.find("@", max(at + 1, last))
    if not re.search(r"[0-9]", text):
        return
    for m in _QUAD.finditer(text):
        yield _IP, *m.span(), all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 13:
            digits = re.sub(r"[\x20-]", "", m[0])
            if len(digits) >= 13:
                yield _CARD, *m.span(), len(digits) <= 19 and luhn(digits)
    for m in _PLUS.finditer(text):
        yield _PHONE, *m.span(), 9 <= _count(m[0]) <= 15


def proposed_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans in less usual forms: spelled-out addresses, phone numbers without country code, and numbers
    that another one follows, so that the rules see one long number."""
    if "(at)" in text.lower() or "[at]" in text.lower():
        for m in _SPELLED.finditer(text):
            yield _EMAIL, *m.span()
    for m in _BLOCK.finditer(text):
        if luhn(re.sub(r"[\x20-]", "", m[0])):
            yield _CARD, *m.span()
    last = 0
    for pattern in (_AREA, _NATIONAL):
        for m in pattern.finditer(text, last):
            if 9 <= _count(m[0]) <= 15:
                yield _PHONE, *m.span()


def _votes(text: str, kind: int, start: int, end: int, rule: int) -> int:
    """The votes of rules, lists and context as one number."""
    span = text[start:end]
    if kind == _EMAIL:
        known = _YES if re.split(r"[.\x20\])]", span.rstrip(")]"))[-1].lower() in _ENDINGS else _SILENT
    elif kind == _IP:
        known = _YES if 0 < int(span.split(".")[0][-4:]) < 224 else _NO
    elif kind == _CARD:
        known = _YES if _ISSUERS.match(span) else _NO
    else:
        known = _YES if span[0] in "+(0" else _SILENT
    before = text[max(0, start - 24) : start]
    speaks, denies = (cue.search(before) for cue in _CUES[kind])
    context = _NO if denies else _YES if speaks else _SILENT
    return rule + 3 * known + 9 * context


def _form(text: str, kind: int, start: int, end: int, sound: bool) -> int:
    """Form of a span and the word in front as one number.

    The form is its digits in four steps, whether it has separators, stands free and is ``sound``: with a
    fitting check digit and length, and a country code.  Words fall into groups by their hash.
    """
    digits, span = _count(text[start:end]), text[start:end]
    free = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    words = _LETTERS.findall(text[max(0, start - 24) : start])
    word = 1 + zlib.crc32(words[-1].lower().encode("utf-8", "replace")) % _WORDS if words else 0
    return min(digits // 5, 3) + 4 * (not span.isalnum()) + 8 * free + 16 * kind + 64 * sound + 128 * word


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: every span that the rules or the wider patterns find in a whole text."""
    fields = ("kind", "start", "end", "passed", "votes", "form")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ends, found = [0], []
            for value in batch.column(1):
                text = value.as_py() or ""
                own = list(ruled_spans(text))
                ruled = sorted((s, e) for k, s, e, passed in own if passed)
                found += [(*x, _votes(text, *x[:3], _YES if x[3] else _NO), _form(text, *x)) for x in own]
                taken = [(kind, s, e) for kind, s, e, _ in own]
                if own or re.search("[0-9]|(?i:[(\\[]at)", text):
                    for x in proposed_spans(text):
                        if x not in taken and not any(x[1] < e and s < x[2] for s, e in ruled):
                            ruled.append(x[1:])  # of proposals that overlap, the first counts
                            found.append((*x, False, _votes(text, *x, _SILENT), _form(text, *x, x[0] != _PHONE or text[x[1]] == "+")))
                            own.append(x)
                ends.append(len(found))
            columns = [pa.array([x[i] for x in found], pa.bool_() if name == "passed" else pa.int32()) for i, name in enumerate(fields)]
            spans = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, spans array<struct<kind: int, start: int, end: int, passed: boolean, votes: int, form: int>>"
    return docs.select("doc_id", "text").mapInArrow(batches, schema)


def reliabilities(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans with these votes are personal data, by expectation-maximisation.

    Each labeler has, for each truth, a chance of every vote; labelers are taken to err
    independently, and silence says nothing.  The belief that a labeler is right nine times in ten counts
    as much as its votes do, as few spans have votes that contradict each other.
    """
    cast = np.stack([votes // 3**i % 3 for i in range(3)], axis=1)
    likely = ((cast == _YES).sum(axis=1) + 0.05) / ((cast != _SILENT).sum(axis=1) + 0.1)
    for _ in range(rounds):
        chance = np.zeros((2, len(counts)))
        for truth, weight, belief in ((0, counts * (1 - likely), (0.9, 0.1)), (1, counts * likely, (0.1, 0.9))):
            for kind in np.unique(kinds):
                own = kinds == kind
                total = weight[own].sum()
                chance[truth, own] = np.log((total + 1.0) / (counts[own].sum() + 2.0))
                for i in range(3):
                    seen = np.bincount(cast[own, i], weights=weight[own], minlength=3)[[_NO, _YES]]
                    chance[truth, own] += np.append(np.log((seen / (seen.sum() + 1e-9) + belief) / 2), 0.0)[cast[own, i]]
        likely = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -50, 50)))
    return likely


def _features(forms: np.ndarray) -> np.ndarray:
    """One column for each step of digits, kind and mark of a span's form, and for each word of each kind."""
    kinds, words = forms // 16 % 4, forms // 128
    columns = [forms % 4 == v for v in range(4)] + [forms // bit % 2 == 1 for bit in (4, 8, 64)]
    for kind in range(4):
        columns += [kinds == kind, *((kinds == kind) & (words == word) for word in range(1, _WORDS + 1))]
    return np.stack([np.ones(len(forms), dtype=bool), *columns], axis=1).astype(float)


def fit_classifier(forms: np.ndarray, likely: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression on soft labels, by Newton's method."""
    forms, own = np.unique(forms, return_inverse=True)
    likely = np.bincount(own, weights=likely * counts)
    counts = np.bincount(own, weights=counts)
    x = _features(forms)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (likely - counts * p) - weights
        bend = (x.T * (counts * p * (1 - p))) @ x + np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def find_private_data(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """``doc_id, spans``: an array of ``kind, start, end, ruled`` ordered by kind and start.

    Places count characters from 0, and ``end`` is exclusive.  Spans that pass the fixed rules are
    always there (``ruled``), and those that fail a rule's test never; proposed ones are there if the
    classifier gives them ``least`` or more.  Null texts
    have no spans; repeated rows give equal results.
    """
    found = materialize(candidates(docs))
    # There is a fixed number of forms and votes, whatever the size of the corpus.
    counted = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.form").count().toArrow()
    sure = np.zeros(_FORMS, dtype=bool)
    if len(counted):
        kinds, votes, forms, counts = (column.to_numpy() for column in counted.columns)
        weights = fit_classifier(forms, reliabilities(kinds, votes, counts), counts)
        sure = _features(np.arange(_FORMS)) @ weights >= np.log(least / (1 - least))
    marks = F.lit("".join("01"[int(mark)] for mark in sure))
    kept = F.filter("spans", lambda s: s["passed"] | (s["votes"] % 3 != _NO) & (F.substring(marks, s["form"] + 1, F.lit(1)) == "1"))
    plain = F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["passed"].alias("ruled")))
    return found.select("doc_id", F.array_sort(plain).alias("spans"))


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of ``documents``."""
    found = find_private_data(spark.read.parquet(join_path(folder, "documents.parquet")))
    ruled = F.filter("spans", lambda s: s["ruled"])
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[(F.size(ruled) - F.size(F.array_remove(ruled["kind"], k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(listed(ruled).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
