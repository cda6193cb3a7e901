"""Names the language of a text by its nearest centroid.

A text becomes a vector of its letter trigrams, weighted by TF-IDF and scaled to length
one.  Each language has several centroids, found by spherical k-means over a bounded sample
of labelled texts.  The nearest centroid by cosine gives the language.  A text is rejected if
it lies farther from it than nearly all texts of its length and language do that had no part
in the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.sending import received, send
from pricelens.llm.words import buffers, row_blocks

BUCKET_BITS = 12
ROWS_AT_ONCE = 256
LENGTHS = 21
UNKNOWN = "und"

# ASCII letters and the bytes of all other characters carry the language; the rest are gaps.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def trigram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and trigram counts (rows by hashed trigrams) of consecutive texts."""
    offsets, data = buffers(column)
    for lo, hi in row_blocks(offsets):
        for a in range(lo, hi, ROWS_AT_ONCE):
            b = min(a + ROWS_AT_ONCE, hi)
            part = _LETTER[data[offsets[a]:offsets[b]]]
            rows = np.repeat(np.arange(b - a), np.diff(offsets[a:b + 1]))
            code = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
            use = (rows[:-2] == rows[2:]) & ((part[:-2] != 32) | (part[1:-1] != 32)) & (part[1:-1] != 32)
            code = (code[use] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            cells = (rows[:-2][use] << BUCKET_BITS) + code
            yield a, np.bincount(cells, minlength=(b - a) << BUCKET_BITS).reshape(b - a, -1)


@dataclass
class LanguageModel:
    """Centroids of the known languages; ``floor`` is the least accepted cosine by language and length."""

    names: list[str]
    owner: np.ndarray
    weights: np.ndarray
    centroids: np.ndarray
    floor: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        out = np.empty(counts.shape, np.float32)
        for a in range(0, len(counts), ROWS_AT_ONCE):
            v = np.log1p(counts[a:a + ROWS_AT_ONCE], dtype=np.float64).astype(np.float32) * self.weights
            out[a:a + ROWS_AT_ONCE] = v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)
        return out

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, cosine and acceptance of every row of trigram counts."""
        cosine = self.vectors(counts) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(np.float64)
        return self.owner[best], score, score >= self.floor[self.owner[best], _length_class(counts)]


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(counts.sum(axis=1) + 1).astype(int), LENGTHS - 1)


def _centroids(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means, started from vectors that lie far from each other."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(1, k):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(axis=1))])
    centres = np.array(chosen)
    for _ in range(10):
        near = (vectors @ centres.T).argmax(axis=1)
        for c in range(k):
            if (near == c).any():
                centres[c] = vectors[near == c].mean(axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  sample: int = 500, clusters: int = 3, rejected: float = 0.002, slack: float = 0.7) -> LanguageModel:
    """Learn centroids from about ``sample`` texts of every language.

    The sample is drawn by a hash of the text, so it does not depend on partitioning, and
    holds each text once.  Rows without a text or label are not used.  Every fifth sampled
    text only serves to set the bar for rejection: ``slack`` times the cosine that a share of
    ``rejected`` of them stays below, by language and length.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes)
    share = F.lit(0)
    for name in names:
        share = F.when(F.col("lang") == name, min(1 << 20, (sample << 20) // sizes[name] + 1)).otherwise(share)
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share).dropDuplicates(["lang", "text"])

    def count(batches):
        for batch in batches:
            for first, counts in trigram_counts(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, len(counts)),
                     pa.array([c.astype(np.uint16).tobytes() for c in np.minimum(counts, 65535)])],
                    names=["lang", "counts"])

    found = drawn.mapInArrow(count, "lang string, counts binary").toArrow().sort_by(
        [("lang", "ascending"), ("counts", "ascending")])
    width = 1 << BUCKET_BITS
    counts = np.empty((len(found), width), np.uint16)
    for i, row in enumerate(found["counts"]):
        counts[i] = np.frombuffer(row.as_buffer(), np.uint16)
    number = np.searchsorted(names, found["lang"].to_pylist()) if names else np.zeros(0, int)
    del found
    weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
    model = LanguageModel(names, np.zeros(0, int), weights, np.zeros((0, width), np.float32),
                          np.zeros((len(names), LENGTHS)))
    if not len(counts):
        return model
    owner, centres = [], []
    apart = counts.sum(axis=1) % 5 == 0
    for i in range(len(names)):
        # Only one language's vectors are held at a time.
        own = model.vectors(counts[(number == i) & ~apart if (~apart[number == i]).any() else number == i])
        if len(own):
            k = min(clusters, len(own))
            centres.append(_centroids(own, k))
            owner += [i] * k
    model.owner, model.centroids = np.array(owner), np.concatenate(centres).astype(np.float32)
    if apart.any():
        for i in range(len(names)):
            model.floor[i] = slack * _bars(model, counts[apart & (number == i)], rejected)
    return model


def _bars(model: LanguageModel, counts: np.ndarray, rejected: float) -> np.ndarray:
    """For every length the low quantile of cosines that texts of one language reach.

    Longer texts are thinned out to each length, as short texts lie farther from all
    centroids and there may be few of them.
    """
    bars, length, random = np.zeros(LENGTHS), _length_class(counts), np.random.default_rng(1)
    for c in range(1, LENGTHS):
        own = counts[length >= c]
        if not len(own):
            bars[c:] = bars[c - 1]
            break
        thinned = random.binomial(own.astype(np.int64), np.minimum(1, 1.4 * 2**c / own.sum(axis=1, keepdims=True)))
        bars[c] = np.quantile((model.vectors(thinned) @ model.centroids.T).max(axis=1), rejected)
    return bars


def predict_language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """The language of a text as a struct: ``lang``, ``score`` (cosine, 0 to 1), ``accepted``.

    A null text, one without letters, or a model without languages gives ``und`` with score
    0, not accepted.  Equal cosines go to the language first by name.
    """
    sent = send(spark, model)

    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = received(sent)
        for texts in arrays:
            lang = np.zeros(len(texts), int)
            score, accepted = np.zeros(len(texts)), np.zeros(len(texts), bool)
            if known.names:
                for a, counts in trigram_counts(texts):
                    b = a + len(counts)
                    lang[a:b], score[a:b], accepted[a:b] = known.nearest(counts)
            names = pa.array([*known.names, UNKNOWN][:max(1, len(known.names))], pa.string())
            yield pa.StructArray.from_arrays([names.take(pa.array(lang)), pa.array(score), pa.array(accepted)],
                                             names=["lang", "score", "accepted"])

    # Marked so that a filter on the result doesn't make Spark predict twice.
    once = F.arrow_udf(predict, "struct<lang:string,score:double,accepted:boolean>").asNondeterministic()
    found = once(F.lower(text))
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        predict_language(F.col("text"), model, spark).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))
