"""Finds test items of benchmarks inside documents, so they can be kept out of training.

A test item is short and a document may be long, so their sets of word shingles are never
similar as a whole.  Items are therefore divided by size, and each size class slides a
window over the documents that is little longer than its items.  A window and an item that
lies in it agree on some minwise value, which makes the item a candidate for that document.
Candidates are then verified: at least ``percent`` of the item's shingles must occur in the
document.  With 64 values a fully contained item is missed with a probability below 1e-11,
one at the threshold below 1e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.sending import received, send
from pricelens.llm.words import Words, mix, shingle_sets, word_blocks

VALUES = 64
# Items are searched in blocks of this many, each sent to every executor.
ITEMS_AT_ONCE = 20_000

_SEEDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64))
_FACTORS = (_SEEDS >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = _SEEDS.astype(np.uint32)
_NONE = np.uint32(0xFFFFFFFF)


def _fold(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(32))).astype(np.uint32)


class TestItems:
    """Shingles and minwise values of a block of items, by size class."""

    __test__ = False

    def __init__(self, texts: list[str | None], size: int, percent: int):
        self.size, self.percent = size, percent
        self.sets: list[np.ndarray] = []
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        short: dict[int, list[tuple[int, int]]] = {}
        for words in word_blocks(pa.array(texts, pa.string()), lower=True):
            offsets, h = shingle_sets(words, size)
            for i, n in enumerate(words.counts):
                self.sets.append(h[offsets[i]:offsets[i + 1]])
                if 0 < n < size:
                    short.setdefault(int(n), []).append((int(self.sets[-1][0]), len(self.sets) - 1))
        for n, found in short.items():
            found.sort()
            self.short[n] = tuple(np.array(x) for x in zip(*found, strict=True))
        scale = np.array([0 if i in {x for f in short.values() for _, x in f} else len(s).bit_length()
                          for i, s in enumerate(self.sets)])
        self.classes = [self._class(np.flatnonzero(scale == c), 1 << int(c))
                        for c in np.unique(scale[scale > 0])]

    def _class(self, items: np.ndarray, longest: int):
        """Longest item, and per minwise value a coarse filter and a sorted lookup."""
        low = np.array([[(_fold(self.sets[i]) * f + s).min() for i in items]
                        for f, s in zip(_FACTORS, _SHIFTS, strict=True)], np.uint32)
        order = np.argsort(low, axis=1)
        coarse = np.zeros((VALUES, 1 << 16), bool)
        coarse[np.arange(VALUES)[:, None], low >> np.uint32(16)] = True
        return longest, coarse, np.take_along_axis(low, order, 1), items[order]

    def _candidates(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of the block and items that may lie in them."""
        row, h = words.shingles(self.size)
        if len(h) and self.classes:
            folded = _fold(h)
            first = np.searchsorted(row, np.arange(len(words.counts) + 1))
            for longest, coarse, low, items in self.classes:
                # Windows of five parts, each a quarter of the longest item, begin at every part.
                part = max(1, longest // 4)
                within = np.arange(len(h)) - first[row]
                starts = np.flatnonzero(within % part == 0)
                for v in range(VALUES):
                    least = np.minimum.reduceat(folded * _FACTORS[v] + _SHIFTS[v], starts)
                    window = np.r_[least, np.full(4, _NONE)]
                    window = np.minimum(window[:-1], window[1:])
                    window = np.minimum(window[:-2], window[2:])
                    window = np.minimum(window[:len(least)], np.r_[least, np.full(4, _NONE)][4:])
                    hit = np.flatnonzero(coarse[v][window >> np.uint32(16)])
                    if len(hit):
                        a = np.searchsorted(low[v], window[hit], "left")
                        n = np.searchsorted(low[v], window[hit], "right") - a
                        at = np.repeat(a - (np.cumsum(n) - n), n) + np.arange(n.sum())
                        yield np.repeat(row[starts[hit]], n), items[v][at]
        for n, (values, items) in self.short.items():
            # An item of one shingle needs no sketch.
            at, h = words.windows(n)
            a = np.searchsorted(values.astype(np.uint64), h, "left")
            count = np.searchsorted(values.astype(np.uint64), h, "right") - a
            at, a, count = at[count > 0], a[count > 0], count[count > 0]
            rows = np.searchsorted(words.first, at, "right") - 1
            which = np.repeat(a - (np.cumsum(count) - count), count) + np.arange(count.sum())
            yield np.repeat(rows, count), items[which]

    def find(self, words: Words) -> dict[int, list[tuple[int, float]]]:
        """Row of the block -> (item, contained share) of every item found in it."""
        pairs = [np.asarray(r, np.int64) * len(self.sets) + i for r, i in self._candidates(words)]
        out: dict[int, list[tuple[int, float]]] = {}
        if not pairs:
            return out
        last, sets = -1, None
        for pair in np.unique(np.concatenate(pairs)):
            row, item = divmod(int(pair), len(self.sets))
            own = self.sets[item]
            if row != last:
                last, a, b = row, words.first[row], words.first[row + 1]
                sets = {n: np.unique(words.fingerprints(np.arange(a, b - n + 1), n))
                        for n in {self.size, *self.short} if b - a >= n}
            if len(own) == 1 and item in {i for _, x in self.short.values() for i in x}:
                share = 1.0
            else:
                share = float(np.isin(own, sets.get(self.size, own[:0]), assume_unique=True).mean())
            if 100 * share >= self.percent:
                out.setdefault(row, []).append((item, share))
        return out


def _finder(sent):
    def find(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())]))
        ids, items = received(sent)
        for texts in arrays:
            out: list = [[] for _ in range(len(texts))]
            for words in word_blocks(texts, lower=True):
                for row, hits in items.find(words).items():
                    out[words.row + row] = [(ids[i], share) for i, share in hits]
            yield pa.array(out, kind)
    return find


def contained_items(text: Column, items: DataFrame, id_col: str = "item_id",
                    text_col: str = "text", size: int = 5, percent: int = 75) -> Column:
    """The items that a text contains, as an array of (item_id, share of its shingles)."""
    spark = items.sparkSession
    items = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        sent = send(spark, ([r["id"] for r in rows], TestItems([r["text"] for r in rows], size, percent)))
        find = F.arrow_udf(_finder(sent), "array<struct<item_id:long,share:double>>")
        found.append(find.asNondeterministic()(text))  # so that Spark searches once
    return found[0] if blocks == 1 else F.concat(*found)


def contaminated_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """One row per document and test item found in it: the document's id, ``item_id`` and
    ``share``, the part of the item's word shingles that the document contains.

    A-Z are read as a-z.  Items with fewer than ``size`` words must occur as a whole.  Null,
    empty and blank texts contain nothing and are contained in nothing.  Repeated rows give
    repeated results; null ids are kept.
    """
    hits = docs.select(F.col(id_col), contained_items(F.col(text_col), items, size=size, percent=percent)
                       .alias("hits"))
    return hits.select(id_col, F.explode("hits").alias("hit")).select(id_col, "hit.*")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in any document."""
    return contaminated_documents(spark.read.parquet(f"{root}/documents.parquet"),
                                  spark.read.parquet(f"{root}/benchmark.parquet"))
