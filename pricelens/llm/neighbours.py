"""Approximate nearest neighbours by cosine, with multi-probe p-stable hashing.

Unit vectors are projected on random Gaussian directions and cut into intervals.  One table
combines a few such cuts into a bucket.  A query looks into its own bucket of every table
and then into neighbouring ones, in the order in which they are expected to hold near
vectors: crossing a close border first.  Everything found in any table is ranked by its
exact cosine.

The number of buckets to visit is fitted on a bounded sample, so that its queries find
``recall`` of their true neighbours there; a sparser sample is the harder case.  If no number
does, queries are compared with all vectors.  All vectors are searched.  Queries go out in
blocks of bounded size and vectors stay where they are.  The buckets to visit are many times
larger than the queries, so each task works them out for a few queries at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.components import staged
from pricelens.llm.sending import received, send

TABLES, CUTS, WIDTH = 20, 8, 1.5
PROBES = (1, 5, 20, 60, 150, 400, 1000)
SAMPLE, SAMPLE_QUERIES = 2000, 100
QUERIES_AT_ONCE = 20_000
VECTORS_AT_ONCE = 50_000
VISITS_AT_ONCE = 5_000_000
CELLS_AT_ONCE = 10_000_000
PAIRS_AT_ONCE = 50_000
ROUNDING = 1e-9


def probe_order(cuts: int, probes: int) -> list[tuple[int, ...]]:
    """Sets of borders to cross, by rank of closeness, cheapest expected distance first."""
    n = 2 * cuts
    rank = np.arange(1, n + 1)
    cost = np.where(rank <= cuts, rank * (rank + 1) / (4 * (cuts + 1) * (cuts + 2)),
                    1 - (n + 1 - rank) / (cuts + 1) * (1 - (n + 2 - rank) / (4 * (cuts + 2))))
    order, open_sets = [()], [(cost[0], (0,))]
    while open_sets and len(order) < probes:
        total, chosen = heapq.heappop(open_sets)
        if all(n - 1 - c not in chosen for c in chosen):  # not both borders of one cut
            order.append(chosen)
        last = chosen[-1]
        if last + 1 < n:
            step = cost[last + 1]
            heapq.heappush(open_sets, (total + step, (*chosen, last + 1)))
            heapq.heappush(open_sets, (total + step - cost[last], (*chosen[:-1], last + 1)))
    return order


class Tables:
    """Random cuts of all tables; the same for every task of a search."""

    def __init__(self, dimension: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.directions = random.normal(size=(TABLES, dimension, CUTS))
        self.shift = random.uniform(0, 1, (TABLES, CUTS))
        self.factors = random.integers(1, 1 << 62, (TABLES, CUTS)) | 1

    def _cells(self, units: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        at = units @ self.directions[table] / WIDTH + self.shift[table]
        cell = np.floor(at)
        return (cell.astype(np.int64) * self.factors[table]).sum(axis=1), at - cell

    def buckets(self, units: np.ndarray) -> list[np.ndarray]:
        return [self._cells(units, t)[0] for t in range(TABLES)]

    def probes(self, units: np.ndarray, probes: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each table the buckets to visit, sorted, with the query that visits them."""
        order, out = probe_order(CUTS, probes), []
        for t in range(TABLES):
            key, inside = self._cells(units, t)
            near = np.argsort(np.concatenate([inside, 1 - inside], axis=1), axis=1, kind="stable")
            move = np.where(near < CUTS, -1, 1) * self.factors[t][near % CUTS]
            visited = np.stack([key + move[:, list(s)].sum(axis=1) if s else key for s in order], 1).ravel()
            sort = np.argsort(visited, kind="stable")
            out.append((visited[sort], sort // len(order)))
        return out


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _candidates(buckets: list[np.ndarray], probes, queries: int) -> np.ndarray:
    """Which query (row) meets which vector (column) in any table."""
    met = np.zeros((queries, len(buckets[0])), bool)
    for own, (visited, query) in zip(buckets, probes, strict=True):
        a, b = np.searchsorted(visited, own, "left"), np.searchsorted(visited, own, "right")
        n = b - a
        at = np.repeat(a - (np.cumsum(n) - n), n) + np.arange(n.sum())
        met[query[at], np.repeat(np.arange(len(own)), n)] = True
    return met


def _cosines(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors have equal cosines wherever they are computed."""
    return (q * v).sum(axis=1) / (np.sqrt((q * q).sum(axis=1)) * np.sqrt((v * v).sum(axis=1)))


def _promising(met: np.ndarray, cosine: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that may be among the ``keep`` best of their query.

    ``cosine`` comes from a matrix product, whose last digits depend on its shape, so
    everything within rounding distance of the last place stays in.
    """
    cosine[~met] = -np.inf
    if cosine.shape[1] > keep:
        last = np.partition(cosine, cosine.shape[1] - keep, axis=1)[:, cosine.shape[1] - keep]
        met = met & (cosine >= last[:, None] - ROUNDING)
    return np.nonzero(met)


def _first_copies(vectors: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """The ``keep`` smallest ids of every distinct vector; others can't be among the best."""
    same = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel(),
                     return_inverse=True)[1]
    order = np.lexsort((ids, same))
    begin = np.searchsorted(same[order], same[order])
    return np.sort(order[np.arange(len(order)) - begin < keep])


def _joined(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of several batches together, as each share costs one look at all queries."""
    ids, vectors = [], []
    for batch in batches:
        if batch.num_rows:
            ids.append(batch.column(0).to_numpy())
            vectors.append(np.asarray(batch.column(1).flatten(), np.float64).reshape(batch.num_rows, -1))
        if sum(map(len, ids)) >= VECTORS_AT_ONCE:
            yield np.concatenate(ids), np.concatenate(vectors)
            ids, vectors = [], []
    if ids:
        yield np.concatenate(ids), np.concatenate(vectors)


def _search(sent, keep: int):
    def search(batches):
        keys, queries, probes, tables = received(sent)
        units = _units(queries)
        together = max(1, VISITS_AT_ONCE // (TABLES * (probes or 1)))
        for ids, vectors in _joined(batches):
            first = _first_copies(vectors, ids, keep)
            ids, vectors = ids[first], vectors[first]
            own = _units(vectors)
            buckets = [] if probes is None else tables.buckets(own)
            for begin in range(0, len(keys), together):
                asked = slice(begin, begin + together)
                n = len(keys[asked])
                visits = None if probes is None else tables.probes(units[asked], probes)
                step = max(1, CELLS_AT_ONCE // n)
                for lo in range(0, len(ids), step):
                    part = slice(lo, lo + step)
                    if visits is None:
                        met = np.ones((n, len(ids[part])), bool)
                    else:
                        met = _candidates([b[part] for b in buckets], visits, n)
                    q, v = _promising(met, units[asked] @ own[part].T, keep)
                    q, v = q + begin, v + lo
                    score = np.concatenate([_cosines(queries[q[i:i + PAIRS_AT_ONCE]], vectors[v[i:i + PAIRS_AT_ONCE]])
                                            for i in range(0, len(q), PAIRS_AT_ONCE)] or [np.zeros(0)])
                    order = np.lexsort((ids[v], -score, q))
                    best = order[np.arange(len(q)) - np.searchsorted(q, q[order]) < keep]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[q[best]]), pa.array(ids[v[best]]), pa.array(score[best])],
                        names=["key", "id", "score"])
    return search


def _fitted_probes(sample: np.ndarray, tables: Tables, k: int, recall: float) -> int | None:
    """The buckets to visit in each table, or None if the most don't reach the recall."""
    units = _units(sample)
    queries = units[:SAMPLE_QUERIES]
    cosine = queries @ units.T
    np.fill_diagonal(cosine, -2)
    nearest = np.argsort(-cosine, axis=1)[:, :k]
    buckets = tables.buckets(units)
    for probes in PROBES:
        met = _candidates(buckets, tables.probes(queries, probes), len(queries))
        if np.take_along_axis(met, nearest, 1).mean() >= recall:
            return probes
    return None


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str,
                    k: int = 5, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for every row of ``queries`` except its own id.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``, the cosine in
    double precision.  Equal scores go to the smaller id.  A query for which the tables
    hold fewer than ``k`` others is compared with all vectors.

    Vectors that are null, zero, of another length than most of the sample, or hold a null
    or non-finite number take no part, nor do rows with a null id.  Repeated queries give
    repeated results; repeated vectors count as often as they occur.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"), v.alias("vector"))
                .where(F.col("id").isNotNull() & fine & F.exists("vector", lambda x: x != 0)))

    all_vectors, asked = usable(vectors), usable(queries)
    drawn = staged(all_vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE), "sample").collect()
    lengths = [len(r["vector"]) for r in drawn]
    dimension = max(set(lengths), key=lambda n: (lengths.count(n), n)) if lengths else 1
    all_vectors, asked = (x.where(F.size("vector") == dimension) for x in (all_vectors, asked))
    tables = Tables(dimension)
    sample = np.array([r["vector"] for r in drawn if len(r["vector"]) == dimension]).reshape(-1, dimension)
    probes = _fitted_probes(sample, tables, min(k, len(sample) - 1), recall) if len(sample) > 1 else 1

    # Equal queries are searched once, for one neighbour more than asked, as one may be itself.
    asked = staged(asked.withColumn("key", F.xxhash64("vector")), "queries")
    distinct = staged(asked.select("key", "vector").dropDuplicates(["key"]), "distinct-queries")
    ranked = Window.partitionBy("key").orderBy(F.desc("score"), "id")

    def found(wanted: DataFrame, probes: int | None) -> DataFrame:
        blocks = -(-wanted.count() // QUERIES_AT_ONCE)
        out = spark.createDataFrame([], "key long, id long, score double")
        for block in range(blocks):
            rows = wanted.where(F.pmod("key", F.lit(blocks)) == block).toArrow()
            points = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimension)
            sent = send(spark, (rows["key"].to_numpy(), points, probes, tables))
            out = out.union(all_vectors.mapInArrow(_search(sent, k + 1), "key long, id long, score double"))
        return staged(out.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1).drop("n"), "found")

    near = found(distinct, probes)
    full = near.groupBy("key").count().where(F.col("count") > k)
    lacking = distinct.join(full, "key", "left_anti")
    near = near.join(full, "key", "left_semi").union(found(lacking, None))
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id"))
    return (asked.select(F.monotonically_increasing_id().alias("row"), F.col("id").alias("query_id"), "key")
            .join(near, "key").where("id <> query_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), "vec_id", "embedding")
