"""Ranked lexical search: the best documents for each of many queries, exactly.

Documents are cut down to the terms that some query holds.  A batch of these short vectors,
each with its terms in order of frequency, forms a tree in which equal beginnings share a
path.  A search walks the tree depth first.  The largest term counts and the smallest length
factor below a node bound every score there, so a query leaves out all subtrees that can't
reach its ten best documents.  All queries walk the tree together, each with its own bounds.

Queries are asked in blocks with a bounded number of terms, and every block reads all
documents.  Only sums over the corpus and document counts of query terms reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.components import staged
from pricelens.llm.sending import received, send
from pricelens.llm.words import word_blocks

QUERY_CHARACTERS_AT_ONCE = 4_000_000
LEAF = 32

_SEPARATOR = np.ones(256, bool)
_SEPARATOR[128:] = False
for _first, _last in ("09", "AZ", "az"):
    _SEPARATOR[ord(_first):ord(_last) + 1] = False


def _term_counts(texts: pa.Array, vocabulary: np.ndarray):
    """For blocks of rows: the first row, all terms of each, and its known terms with counts."""
    for words in word_blocks(texts, lower=True, separators=_SEPARATOR):
        row = np.repeat(np.arange(len(words.counts)), words.counts)
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), max(0, len(vocabulary) - 1))
        known = vocabulary[at] == words.hashes if len(vocabulary) else np.zeros(len(at), bool)
        pair, times = np.unique(row[known] * len(vocabulary) + at[known], return_counts=True)
        yield words.row, words.counts, pair // max(1, len(vocabulary)), pair % max(1, len(vocabulary)), times


def _restricted(sent):
    def restrict(batches):
        vocabulary = received(sent)
        for batch in batches:
            for row, n, doc, term, times in _term_counts(batch.column(1), vocabulary):
                offsets = np.searchsorted(doc, np.arange(len(n) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(t)))
                         for x, t in ((term, np.int32), (times, np.int64))]
                rows = pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(n)), pa.array(n), *lists],
                                                  names=["id", "n", "terms", "times"])
                yield rows.filter(pa.array(n > 0))
    return restrict


@dataclass
class Queries:
    """Queries over a common vocabulary whose terms are numbered by falling frequency."""

    keys: np.ndarray
    terms: np.ndarray      # the terms of all queries in turn
    owner: np.ndarray      # the query of each of these
    weights: np.ndarray
    number: np.ndarray     # from place in the vocabulary to number by frequency
    documents: int
    all_terms: int

    def length_factors(self, n: np.ndarray) -> np.ndarray:
        sizes, at = np.unique(n, return_inverse=True)
        return np.array([10 + 90 * int(s) * self.documents // self.all_terms for s in sizes], np.int64)[at]


class Best:
    """The ``k`` best documents of every query so far."""

    def __init__(self, queries: int, k: int):
        self.scores = np.zeros((queries, k), np.int64)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def reachable(self, bounds: np.ndarray, lowest_id: int) -> np.ndarray:
        last = self.scores[:, -1]
        return (bounds > last) | ((bounds == last) & (last > 0) & (lowest_id < self.ids[:, -1]))

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row per query and a column per document."""
        better = self.scores[queries, -1] <= scores.max(axis=1)
        queries, scores = queries[better], scores[better]
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, 1)
        self.ids[queries] = np.take_along_axis(ids, order, 1)


class Tree:
    """Documents sorted by their terms, so that every node of the tree is a range of them."""

    def __init__(self, ids, lengths, offsets, terms, times):
        doc = np.repeat(np.arange(len(ids)), np.diff(offsets))
        order = np.lexsort((terms, doc))
        terms, times = terms[order], times[order]
        coded = terms.astype(">u4").tobytes()
        paths = [coded[4 * a:4 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        sort = np.array(sorted(range(len(ids)), key=lambda i: (paths[i], ids[i])), np.int64)
        size = np.diff(offsets)[sort]
        self.begin = np.r_[0, np.cumsum(size)]
        take = np.repeat(offsets[:-1][sort] - self.begin[:-1], size) + np.arange(self.begin[-1])
        self.ids, self.lengths, self.terms, self.times = ids[sort], lengths[sort], terms[take], times[take]

    def children(self, lo: int, hi: int, depth: int) -> list[tuple[int, int, int]]:
        """Split a range where its documents first differ after ``depth`` common terms."""
        a, b = self.terms[self.begin[lo] + depth:self.begin[lo + 1]], self.terms[self.begin[hi - 1] + depth:self.begin[hi]]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        depth += int(differ[0]) if len(differ) else n
        at = self.begin[lo:hi] + depth
        ended = at >= self.begin[lo + 1:hi + 1]
        if ended.all():  # copies, sorted by id
            return [(i, min(i + LEAF, hi), depth) for i in range(lo, hi, LEAF)]
        following = np.where(ended, -1, self.terms[np.minimum(at, len(self.terms) - 1)])
        cuts = [lo, *(lo + 1 + np.flatnonzero(np.diff(following))).tolist(), hi]
        return [(i, j, depth) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


def _gain(weights: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
    return weights * (1_000_000_000 * times // (1000 * times + 8 * length))


def search_tree(tree: Tree, queries: Queries, best: Best) -> int:
    """Add the tree's documents to the best of every query; returns the nodes visited."""
    starts = np.flatnonzero(np.r_[True, np.diff(queries.owner) > 0])
    value = np.zeros(len(queries.weights), np.int64)
    table = np.zeros((LEAF, len(queries.weights)), np.int64)
    stack, visited = [(0, len(tree.ids), 0)] if len(tree.ids) else [], 0
    while stack:
        lo, hi, depth = stack.pop()
        visited += 1
        part = slice(tree.begin[lo], tree.begin[hi])
        terms, times = tree.terms[part], tree.times[part]
        np.maximum.at(value, terms, times)
        value[terms] = _gain(queries.weights[terms], value[terms], tree.lengths[lo:hi].min())
        bounds = np.add.reduceat(value[queries.terms], starts)
        value[terms] = 0
        open_queries = best.reachable(bounds, tree.ids[lo:hi].min())
        if not open_queries.any():
            continue
        if hi - lo > LEAF:
            stack.extend(reversed(tree.children(lo, hi, depth)))
            continue
        doc = np.repeat(np.arange(hi - lo), np.diff(tree.begin[lo:hi + 1]))
        table[doc, terms] = _gain(queries.weights[terms], times, tree.lengths[lo:hi][doc])
        chosen = open_queries[queries.owner]
        first = np.flatnonzero(np.r_[True, np.diff(queries.owner[chosen]) > 0])
        scores = np.add.reduceat(table[:hi - lo, queries.terms[chosen]], first, axis=1)
        best.add(np.flatnonzero(open_queries), scores.T, tree.ids[lo:hi])
        table[doc, terms] = 0
    return visited


def _searched(sent, k: int):
    def search(batches):
        queries = received(sent)
        best = Best(len(queries.keys), k)
        for batch in batches:
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            terms, times = batch.column(2), batch.column(3)
            offsets = np.r_[0, np.cumsum(terms.value_lengths().to_numpy())].astype(np.int64)
            search_tree(Tree(ids, queries.length_factors(n), offsets, queries.number[terms.flatten().to_numpy()],
                             times.flatten().to_numpy()), queries, best)
        query, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(queries.keys[query]), pa.array(best.ids[query, place]),
                                          pa.array(best.scores[query, place])], names=["key", "id", "score"])
    return search


def _best_of_block(texts: DataFrame, block: list, k: int) -> DataFrame | None:
    """The ``k`` best documents for a block of distinct query texts, one row each per task."""
    spark = texts.sparkSession
    asked = pa.array([r["text"] for r in block], pa.string())
    found = [(w.row + np.repeat(np.arange(len(w.counts)), w.counts), w.hashes)
             for w in word_blocks(asked, lower=True, separators=_SEPARATOR)]
    if not sum(len(h) for _, h in found):
        return None
    owner, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    vocabulary, place = np.unique(hashes, return_inverse=True)
    vectors = staged(texts.mapInArrow(_restricted(send(spark, vocabulary)),
                                      "id long, n long, terms array<int>, times array<long>"), "query-terms")
    documents, all_terms = vectors.agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    holding = np.zeros(len(vocabulary), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    order = np.argsort(-holding, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding[order]]
    once = np.unique(owner * len(vocabulary) + number[place])
    owners, owner = np.unique(once // len(vocabulary), return_inverse=True)
    keys = np.array([r["key"] for r in block], np.int64)[owners]
    queries = Queries(keys, once % len(vocabulary), owner, np.array(weights, np.int64), number, documents, all_terms)
    return vectors.mapInArrow(_searched(send(spark, queries), k), "key long, id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of every query, over all documents.

    A term is a run of letters and digits; every character outside ASCII counts as a letter,
    and only A-Z are lower-cased.  Rare terms weigh more, repeated ones gain less and less,
    and long documents need more of them.  Scores are whole numbers.

    Returns the query's id, ``rank`` (from 1), the document's id and ``score``; equal scores
    go to the smaller id, and documents without any of the terms are left out.  Null and
    empty texts hold no terms.  Documents with a null id take no part.  Documents that share
    an id are ranked each by itself, and repeated queries give repeated results.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    asked = staged(queries.select(F.col(query_id_col).alias("query"), F.xxhash64(query_text_col).alias("key"),
                                  F.col(query_text_col).alias("text")).where("text is not null"), "queries")
    distinct = asked.select("key", "text").dropDuplicates(["key"])
    blocks = -(-(distinct.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARACTERS_AT_ONCE)
    found = spark.createDataFrame([], "key long, id long, score long")
    for block in range(blocks):
        rows = distinct.where(F.pmod(F.hash("key"), F.lit(blocks)) == block).collect()
        best = _best_of_block(texts, rows, k)
        found = found if best is None else found.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))
    return (asked.select("query", "key").join(found.withColumn("rank", rank).where(F.col("rank") <= k), "key")
            .select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/benchmark.parquet"))
