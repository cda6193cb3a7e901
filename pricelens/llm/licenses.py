"""Finds licence statements in texts and says how much of each is there.

The word trigrams of every template are thinned by winnowing and put into an inverted
index.  A text looks up all its trigrams, so any four words of a template in a row hit it.
Each hit names a template and the offset at which it would lie in the text.  For a short
notice a banded alignment around that offset gives the matched words and the span.  Of a
whole licence a text may hold any part, so runs of common words are chained instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.sending import received, send
from pricelens.llm.words import Words, word_blocks

_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License",
        "AGPL": "GNU Affero General Public License"}
_GNU_VERSIONS = {"GPL": ("1", "2", "3"), "LGPL": ("2.1", "3"), "AGPL": ("3",)}
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _versioned(name: str, license: str, versions: tuple[str, ...]) -> dict[str, tuple[str, ...]]:
    """Notices of a licence whose versions differ in their terms."""
    return {f"{name}-{v if '.' in v else v + '.0'}": tuple(
        f"Licensed under the [{license}{between}{v}]." for between in (", version ", " ", " v"))
        for v in versions}


def _gnu_headers(name: str) -> dict[str, tuple[str, ...]]:
    """The notice that the GNU licences ask for at the top of every file."""
    return {f"{name}-{v if '.' in v else v + '.0'}": (
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        f"the [{_GNU[name]}] as published by the Free Software Foundation, either "
        f"[version {v} of the License]",) for v in _GNU_VERSIONS[name]}


def _merged(*parts: dict[str, tuple[str, ...]]) -> dict[str, tuple[str, ...]]:
    out: dict[str, tuple[str, ...]] = {}
    for part in parts:
        for name, notices in part.items():
            out[name] = out.get(name, ()) + notices
    return out


# The statements of common licences, as their publishers word them.  Words in brackets tell
# a licence from others: a text must hold them as they stand, with nothing in between.
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "MIT": "Released under the [MIT License].",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the "
           "terms of the [GNU General Public License] as published by the Free Software Foundation",
    "BSD": ("Released under the [BSD License].",
            "Use of this source code is governed by a [BSD-style license] that can be found in the "
            "LICENSE file."),
    "ISC": "Released under the [ISC License].",
    "Unlicense": "This is free and unencumbered software released into the [public domain].",
    "CC0-1.0": ("Released under [CC0 1.0].", "Licensed under the [Creative Commons Zero] v1.0 Universal license."),
    "All rights reserved": "All rights reserved.",
    **_merged(_versioned("Apache", "Apache License", ("1.0", "1.1", "2.0")), {"Apache-2.0": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the "
        "License at http://[www.apache.org/licenses/LICENSE-2.0]",)}),
    **_versioned("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
    **_merged(*(_versioned(k, _GNU[k], _GNU_VERSIONS[k]) for k in _GNU), *map(_gnu_headers, _GNU)),
    **{f"CC-{kind}-{v}": (f"Licensed under [CC {kind} {v}].",
                          f"Licensed under a [Creative Commons {name} {v}] International License.")
       for kind, name in _CREATIVE.items() for v in ("2.0", "2.5", "3.0", "4.0")},
    # The whole licences.
    **{f"{file.name.removesuffix('.txt')} (text)": file.read_text().strip()
       for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name)
       if file.name.endswith(".txt")},
}
# Templates of more words are whole licences, of which a text may hold a part.
LONG = 80
# Fewer words in common with a whole licence don't count as a part of it.
PART = 20
GRAM = 3
BAND = 4

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _hashes(text: str) -> np.ndarray:
    return next(word_blocks(pa.array([text]), lower=True, separators=_BETWEEN)).hashes


def _winnowed(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams that are the smaller one of some two neighbours in the same text."""
    at, h = words.windows(GRAM)
    if not len(at):
        return at, h
    next_to = np.diff(at) == 1
    right = np.r_[next_to & (h[:-1] > h[1:]), False]
    left = np.r_[False, next_to & (h[1:] >= h[:-1])]
    # A trigram goes if both pairs it stands in have a smaller one.
    pairs = np.r_[next_to, False].astype(int) + np.r_[False, next_to]
    keep = (right.astype(int) + left < pairs) | (pairs == 0)
    return at[keep], h[keep]


def align(text: np.ndarray, template: np.ndarray, band: int) -> tuple[int, int, int]:
    """Most template words that occur in order in the text, and their span in the text.

    Word j of the template may stand at text positions j to j + 2 * band.  Of equally good
    alignments the one with the shortest span is taken.
    """
    best = (0, 0, 0)
    # row[d]: (matches, start, negative last match) of the best alignment that ends at offset d.
    row = [(0, 0, 0)] * (2 * band + 1)
    for j, word in enumerate(template):
        new = []
        for d in range(2 * band + 1):
            here = row[d]
            if j + d < len(text) and text[j + d] == word:
                here = (here[0] + 1, here[1] if here[0] else j + d, -(j + d))
            if d + 1 <= 2 * band:
                here = max(here, row[d + 1])  # the template word is missing
            if d:
                here = max(here, new[d - 1])  # the text has a word more
            new.append(here)
        row = new
        best = max(best, *row)
    matched, start, end = best
    return matched, start, -end


def _runs(text: np.ndarray, template: np.ndarray) -> np.ndarray:
    """Runs of at least four common words: start in the text, start in the template, words.

    Both are given as the fingerprints of their trigrams.
    """
    order = np.argsort(template, kind="stable")
    a = np.searchsorted(template[order], text, "left")
    n = np.searchsorted(template[order], text, "right") - a
    at = np.repeat(np.arange(len(text)), n)
    place = order[np.repeat(a - (np.cumsum(n) - n), n) + np.arange(n.sum())]
    by = np.lexsort((at, at - place))
    at, place = at[by], place[by]
    first = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(place) != 1)][:len(at)])
    size = np.diff(np.r_[first, len(at)]) + GRAM - 1
    runs = np.stack([at[first], place[first], size], axis=1)[size > GRAM]
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def common_parts(text: np.ndarray, template: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(matched words, first word, last word) of every part of the template in the text.

    A part is a chain of runs in the template's order; a run joins it if it has more words
    than lie between them in the text.
    """
    runs = _runs(text, template)
    while len(runs):
        at, place, size = runs.T
        score, before, lost = size.copy(), np.full(len(runs), -1), np.zeros(len(runs), int)
        for i in range(1, len(runs)):
            gap = at[i] - (at[:i] + size[:i])
            shared = np.maximum(0, np.maximum(-gap, place[:i] + size[:i] - place[i]))
            fits = (at[:i] < at[i]) & (place[:i] < place[i]) & (shared < size[i])
            total = np.where(fits, score[:i] - shared - np.maximum(gap, 0), 0)
            j = int(total.argmax())
            if total[j] > 0:
                score[i], before[i], lost[i] = size[i] + total[j], j, shared[j]
        i = int(score.argmax())
        end, matched = int(at[i] + size[i]), 0
        while i >= 0:
            start, matched, i = int(at[i]), matched + int(size[i] - lost[i]), before[i]
        if matched < PART:
            return
        yield matched, start, end - 1
        runs = runs[(at + size <= start) | (at >= end)]


class TemplateIndex:
    """Winnowed trigrams of all templates, sorted for lookup."""

    def __init__(self, templates: Mapping[str, str | tuple[str, ...]]):
        each = [(name, notice) for name, notices in templates.items()
                for notice in ([notices] if isinstance(notices, str) else notices)]
        self.names = [name for name, _ in each]
        self.decisive = [[_hashes(part).tobytes() for part in re.findall(r"\[(.*?)\]", notice)]
                         if len(_hashes(notice)) <= LONG else [] for _, notice in each]
        self.words, self.grams, keys, names, places = [], [], [], [], []
        for words in word_blocks(pa.array([notice for _, notice in each]), lower=True, separators=_BETWEEN):
            at, h = _winnowed(words)
            row = np.searchsorted(words.first, at, "right") - 1
            keys.append(h)
            names.append(row + len(self.words))
            places.append(at - words.first[row])
            self.words += np.split(words.hashes, words.first[1:-1])
            for first, end in zip(words.first[:-1], words.first[1:], strict=True):
                self.grams.append(words.fingerprints(np.arange(first, max(first, end - GRAM + 1)), GRAM))
        self.long = np.array([len(w) > LONG for w in self.words])
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.keys, self.template, self.place = (np.concatenate(x)[order] for x in (keys, names, places))

    def _named(self, template: int, part: np.ndarray) -> bool:
        """Whether the words hold all that tells the template's licence from others."""
        held = part.tobytes()
        return all(d in held for d in self.decisive[template])

    def _parts(self, words: Words, row: np.ndarray, template: np.ndarray) -> Iterator[tuple]:
        """Parts of whole licences in the rows that share enough trigrams with them."""
        pairs, hits = np.unique(np.stack([row, template]), axis=1, return_counts=True)
        for r, t in pairs.T[hits >= PART // 4]:
            first, end = words.first[r], words.first[r + 1]
            text = words.fingerprints(np.arange(first, end - GRAM + 1), GRAM)
            for matched, a, b in common_parts(text, self.grams[t]):
                yield matched, min(1.0, matched / len(self.words[t])), r, t, first + a, first + b

    def find(self, words: Words, percent: int) -> list[tuple[int, str, int, float, int, int]]:
        """(row, name, matched words, coverage, first byte, end byte) of every statement."""
        at, h = words.windows(GRAM)
        a = np.searchsorted(self.keys, h, "left")
        n = np.searchsorted(self.keys, h, "right") - a
        hit = np.repeat(a - (np.cumsum(n) - n), n) + np.arange(n.sum())
        at = np.repeat(at, n)
        row = np.searchsorted(words.first, at, "right") - 1
        # Hits with nearly the same offset belong to one alignment.
        begin, template = at - self.place[hit], self.template[hit]
        long = self.long[template]
        found = list(self._parts(words, row[long], template[long]))
        tried = np.unique(np.stack([row, template, begin])[:, ~long], axis=1).T if not long.all() else []
        last = (-1, -1, -1)
        for r, t, s in tried:
            template = self.words[t]
            band = min(BAND, len(template) // 2)
            if (r, t) == last[:2] and s - last[2] <= band:
                continue
            last = (r, t, s)
            lo, hi = max(words.first[r], s - band), min(words.first[r + 1], s + len(template) + band)
            if not self._named(t, words.hashes[lo:hi]):
                continue
            before = lo - (s - band)  # words that the text would need before its first one
            matched, a, b = align(np.r_[np.zeros(before, np.uint64), words.hashes[lo:hi]], template, band)
            a, b = s - band + a, s - band + b
            if 100 * matched >= percent * len(template) and self._named(t, words.hashes[a:b + 1]):
                found.append((matched, matched / len(template), r, t, a, b))
        out, taken = [], {}
        # A notice names its licence outright, so its words count double against those of a part.
        for matched, share, r, t, a, b in sorted(
                found, key=lambda x: (-x[0] * (1 if self.long[x[3]] else 2), -x[1], *x[2:])):
            if all(b < c or d < a for c, d in taken.get(r, [])):
                taken.setdefault(r, []).append((a, b))
                out.append((int(r), self.names[t], matched, share, int(words.start[a]), int(words.end[b])))
        return sorted(out, key=lambda x: (x[0], x[4]))


def find_licenses(docs: DataFrame, templates: Mapping[str, str | tuple[str, ...]] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per licence statement found: the id, ``license``, ``matched_words``,
    ``coverage`` (matched part of the template) and the span ``start`` to ``end`` in code
    points, end exclusive.  Parts of whole licences are found too, with their coverage of the
    whole.

    Case and punctuation don't matter.  A notice may differ from its template in a fifth of
    the words, but not in those that the template has in brackets.  Where statements overlap, the one with more matched
    words is reported; those of a notice count double.  Null and empty texts hold none; repeated rows and null ids are kept.
    """
    sent = send(docs.sparkSession, TemplateIndex(templates))
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batches):
        for batch in batches:
            rows, found = [], []
            for words in word_blocks(batch.column(1), lower=True, separators=_BETWEEN):
                for row, name, matched, share, a, b in received(sent).find(words, percent):
                    first = words.start[words.first[row]]
                    text = batch.column(1)[words.row + row].as_py().encode()
                    # Bytes before the first word belong to the text too.
                    lead = len(text) - len(text.lstrip(_LEADING))
                    start = len(text[:a - first + lead].decode())
                    end = start + len(text[a - first + lead:b - first + lead].decode())
                    rows.append(words.row + row)
                    found.append((name, matched, share, start, end))
            names, matched, shares, starts, ends = zip(*found, strict=True) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, pa.string()),
                 pa.array(matched, pa.int32()), pa.array(shares, pa.float64()),
                 pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                names=["id", "license", "matched_words", "coverage", "start", "end"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        find, f"id {kind}, license string, matched_words int, coverage double, start int, end int"
    ).withColumnRenamed("id", id_col)


_LEADING = bytes(np.flatnonzero(_BETWEEN).astype(np.uint8))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of all documents."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
