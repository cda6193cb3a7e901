"""Finds personal data: mail addresses, IP addresses, card and phone numbers.

Patterns find what is written in the usual way.  A character tagger trained on such spans,
also with phone numbers in their national forms, adds what the patterns miss.  It reads
overlapping windows; every span is judged by the one window in which it stands most central,
so the windows agree on one result for the whole text.  An added span always has an ``@`` or
seven digits, so windows without them are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from heapq import nsmallest
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.components import staged
from pricelens.llm.credentials import span_text
from pricelens.llm.sending import received, send
from pricelens.llm.tagger import Tagger, character_classes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 96, 48
# Fewest digits of a phone number that the tagger may add.
DIGITS = 7
# How phone numbers are written within Spain, Germany, France, Great Britain and North America.
NATIONAL_FORMS = ("### ### ###", "0## #######", "0# ## ## ## ##", "0## #### ####", "(###) ###-####")
# Labelled windows the tagger learns from.
SAMPLE = 2000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a number, as a match ends where its last number does.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Dates, and numbers whose thousands are set apart.
_OTHER_NUMBER = re.compile(r"[0-9]{1,2}(?:[\x20.][0-9]{3})+|(?:19|20)[0-9]{2}[-./ ][0-9]{1,2}[-./ ][0-9]{1,2}|[0-9]{1,2}[-./ ][0-9]{1,2}[-./ ](?:19|20)[0-9]{2}")
_DIGIT = re.compile(r"[0-9]")


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _luhn(digits: str) -> bool:
    odd, even = map(int, digits[::-1][::2]), (int(d) * 2 for d in digits[::-1][1::2])
    return (sum(odd) + sum(d - 9 if d > 9 else d for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything written in the usual way, in text order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p := g.lstrip("0")) < 4 and int(p or 0) < 256 for g in m.groups())]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
                  if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _windows(classes: np.ndarray) -> np.ndarray:
    """Starts of the windows that can hold an added span."""
    size = max(1, -(-(len(classes) - WINDOW) // STEP) + 1)
    starts = np.arange(size) * STEP
    ends = np.minimum(starts + WINDOW, len(classes))
    digits = np.r_[0, np.cumsum(classes == 1)]
    signs = np.r_[0, np.cumsum(classes == character_classes("@")[0])]
    return starts[(digits[ends] - digits[starts] >= DIGITS) | (signs[ends] > signs[starts])]


def _cut(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    padded = np.r_[classes, np.zeros(WINDOW, classes.dtype)]
    return padded[starts[:, None] + np.arange(WINDOW)]


def _labels(length: int, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """0 outside; 1 + 2 * kind begins a span, the next tag continues it."""
    tags = np.zeros(length, np.int64)
    for start, kind, end in reversed(spans):
        tags[start:end] = 2 + 2 * kind
        tags[start] = 1 + 2 * kind
    return tags


def _written_as(form: str, text: str, spans: list[tuple[int, int, int]]):
    """The text with its phone numbers in a national form, and its spans."""
    parts, moved, at, length = [], [], 0, 0
    for start, kind, end in spans:
        if start < at:  # inside the span before
            continue
        own = text[start:end]
        if kind == 3:
            left = cycle(_digits(own)[::-1])
            own = "".join(next(left) if c == "#" else c for c in form)
        length += start - at
        parts += [text[at:start], own]
        moved.append((length, kind, length + len(own)))
        length, at = length + len(own), end
    return "".join(parts) + text[at:], moved


def _examples(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of a text with their tags."""
    spans = pattern_spans(text)
    forms = NATIONAL_FORMS if any(kind == 3 for _, kind, _ in spans) else ()
    for own, marked in ((text, spans), *(_written_as(form, text, spans) for form in forms)):
        classes = character_classes(own)
        starts = _windows(classes)
        yield from zip(_cut(classes, starts), _cut(_labels(len(classes), marked), starts), strict=True)


def fit_tagger(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> Tagger | None:
    """Train on up to ``sample`` different windows drawn by hash from all texts that hold a digit or @.

    The patterns label them.  Each task hands on its own lowest hashes only, however often a
    text is repeated.  Without any such text there is nothing to learn: None.
    """
    def lowest(found):
        return dict(nsmallest(sample, found.items()))

    def cut(batches):
        found = {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for x, y in _examples(text):
                    row = x.astype(np.uint8).tobytes(), y.astype(np.uint8).tobytes()
                    found[blake2b(row[0] + row[1], digest_size=16).digest()] = row
                if len(found) > 4 * sample:
                    found = lowest(found)
        found = lowest(found)
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.binary()) for column in (
            list(found), [x for x, _ in found.values()], [y for _, y in found.values()])], names=["hash", "x", "y"])

    texts = docs.select(text_col).where(F.col(text_col).rlike("[0-9@]"))
    drawn = texts.mapInArrow(cut, "hash binary, x binary, y binary").distinct().orderBy("hash").limit(sample)
    rows = staged(drawn, "labelled").collect()  # collected at once, every task would send its own sample
    if not rows:
        return None
    x, y = (np.stack([np.frombuffer(r[k], np.uint8) for r in rows]).astype(np.int64) for k in ("x", "y"))
    tagger = Tagger(tags=1 + 2 * len(KINDS))
    # Few windows are gone through more often, so that small and large samples teach alike.
    tagger.train(x, y, passes=max(6, 6 * SAMPLE // len(x)))
    return tagger


def _plausible(text: str, start: int, kind: int, end: int) -> bool:
    """Holds for spans that may be added: whole, and valid for their kind."""
    part = text[start:end]
    if (start and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum()):
        return False
    digits = _digits(part)
    return (kind == 0 and "@" in part[1:-1] and "." in part.partition("@")[2][1:-1]
            or kind == 2 and 14 <= len(digits) <= 19 and _luhn(digits)
            or kind == 3 and DIGITS <= len(digits) <= 15 and not re.search(r"[^\x20().0-9+-]", part)
            and re.search(r"[0-9][\x20().-]+[0-9]", part) is not None and not _OTHER_NUMBER.fullmatch(part))


def _tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """Spans that the tagger sees, each in the window whose middle half holds its centre."""
    owner, starts, cuts, lengths = [], [], [], []
    for i, text in enumerate(texts):
        classes = character_classes(text)
        own = _windows(classes)
        lengths.append(len(classes))
        if len(own):
            owner += [i] * len(own)
            starts += own.tolist()
            cuts.append(_cut(classes, own))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not cuts:
        return out
    windows = np.concatenate(cuts)
    for lo in range(0, len(windows), 4096):
        tags = tagger.tag(windows[lo:lo + 4096])
        for w, a in zip(*np.nonzero(tags % 2 == 1), strict=True):
            inside, b = tags[w, a] + 1, a + 1
            while b < WINDOW and tags[w, b] == inside:
                b += 1
            i, start = owner[lo + w], starts[lo + w]
            middle = start + (a + b) // 2
            first, last = start == 0, start + WINDOW >= lengths[i]
            if (first or middle >= start + STEP // 2) and (last or middle < start + STEP // 2 + STEP):
                out[i].append((start + int(a), int(inside) // 2 - 1, start + int(b)))
    return out


def personal_spans(text: Column, tagger: Tagger | None, spark: SparkSession) -> Column:
    """Personal data of a text as an array of (start, kind, end, added), in text order.

    Positions count code points and exclude the end; ``kind`` indexes ``KINDS``; ``added``
    tells the tagger's spans from the patterns'.  Null and empty texts have none.
    """
    sent = send(spark, tagger)

    def find(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                                   ("added", pa.bool_())]))
        tagger = received(sent)
        for column in arrays:
            out: list = [[] for _ in range(len(column))]
            rows, texts = [], []
            for i, value in enumerate(column):
                value = value.as_py() or ""
                if _DIGIT.search(value) or "@" in value:
                    rows.append(i)
                    texts.append(value)
            for lo in range(0, len(rows), 256):
                part = texts[lo:lo + 256]
                seen = _tagged_spans(part, tagger) if tagger else [[]] * len(part)
                for i, value, more in zip(rows[lo:lo + 256], part, seen, strict=True):
                    known = pattern_spans(value)
                    spans = [(*s, False) for s in known]
                    spans += [(*s, True) for s in more if _plausible(value, *s)
                              and all(s[2] <= a or b <= s[0] for a, _, b in known)]
                    out[i] = sorted(spans)
            yield pa.array(out, kind)

    return F.arrow_udf(
        find, "array<struct<start:int,kind:int,end:int,added:boolean>>").asNondeterministic()(text)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document as counts, spans and a digest of the pattern matches."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_tagger(docs), spark).alias("found"))
    base = F.filter("found", lambda s: ~s["added"])

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
                        F.sha2(span_text(base, KINDS), 256).alias("base_sha256"),
                        span_text(F.col("found"), KINDS).alias("spans"),
                        F.size(F.filter("found", lambda s: s["added"])).cast("long").alias("n_added"))
