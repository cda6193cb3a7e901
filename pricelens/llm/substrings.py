"""Removes passages that a document with a smaller id already holds.

A passage is a window of ``window`` consecutive words.  Comparing every window of the
corpus would shuffle one row per word.  Instead only anchors are compared first: runs of
``window - PERIOD + 1`` words that start at a position whose remainder modulo ``PERIOD``
lies in a difference cover.  For any two positions some shift below ``PERIOD`` brings both
onto the cover, so two equal windows always share an anchor that both documents hash.

1. Anchors are hashed and grouped; the ones found in several documents are kept.
2. The windows around those anchors (the extension of the match) are fingerprinted with
   95 bits, and the smallest document of each is found.
3. Words of windows whose smallest document is another one are cut out.

Copies inside one batch settle among themselves before the shuffle, so one group holds a
row per batch at most, however many documents repeat a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.words import Words, mix, word_blocks

# A perfect difference set: every remainder modulo 31 is a difference of two members.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)


def _groups(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row: is it its key's first by id, the key's first id, has the key others."""
    if not len(keys):
        return np.zeros(0, bool), ids, np.zeros(0, bool)
    order = np.lexsort((ids, keys))
    k, d = keys[order], ids[order]
    leads = np.r_[True, k[1:] != k[:-1]]
    begin = np.flatnonzero(leads)
    size = np.diff(np.r_[begin, len(k)])
    back = np.empty(len(k), np.int64)
    back[order] = np.arange(len(k))
    shared = d[begin] != d[begin + size - 1]
    return leads[back], np.repeat(d[begin], size)[back], np.repeat(shared, size)[back]


def _anchor_positions(words: Words, size: int) -> np.ndarray:
    at = np.arange(len(words.hashes))
    within = at - np.repeat(words.first[:-1], words.counts)
    left = np.repeat(words.first[1:], words.counts) - at
    long_enough = np.repeat(words.counts >= size + PERIOD - 1, words.counts)
    return at[np.isin(within % PERIOD, COVER) & (left >= size) & long_enough]


def _hash_anchors(batches, window: int):
    size = window - PERIOD + 1
    for batch in batches:
        ids, valid = _ids(batch.column(0))
        keys, docs, starts = [], [], []
        for words in word_blocks(batch.column(1)):
            row = words.row + np.repeat(np.arange(len(words.counts)), words.counts)
            at = _anchor_positions(words, size)
            at = at[valid[row[at]]]
            keys.append(words.fingerprints(at, size))
            docs.append(ids[row[at]])
            starts.append(at - words.first[row[at] - words.row])
        if not keys:
            continue
        keys, docs, starts = map(np.concatenate, (keys, docs, starts))
        leads, _, shared = _groups(keys, docs)
        # One row of a key stays to be compared with other batches; the others are settled
        # and go anywhere, here by their document.
        keys = np.where(leads | ~shared, keys.view(np.int64), docs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(docs),
             pa.array(starts.astype(np.int32)), pa.array(shared)],
            names=["key", "id", "start", "shared"])


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    return column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), valid


def _row_marks(words: Words) -> np.ndarray:
    """A 31-bit mark of each row's words, to tell rows that share an id apart."""
    total = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes, out=total[1:])
    return (mix(total[words.first[1:]] - total[words.first[:-1]]) >> np.uint64(33)).astype(np.int64)


def _hash_windows(batches, window: int):
    """Fingerprints of the windows that contain a shared anchor."""
    reach = PERIOD - 1
    for batch in batches:
        found = batch.column(2).is_valid()
        batch = batch.filter(found)
        if not batch.num_rows:
            continue
        ids, _ = _ids(batch.column(0))
        anchors = batch.column(2)
        bounds, flat = np.asarray(anchors.offsets), np.asarray(anchors.values)
        parts = []
        for words in word_blocks(batch.column(1)):
            n = len(words.counts)
            lo, hi = bounds[words.row], bounds[words.row + n]
            row = np.repeat(np.arange(n), np.diff(bounds[words.row:words.row + n + 1]))
            last = words.first[row + 1] - window
            begin = np.maximum(words.first[row] + flat[lo:hi] - reach, words.first[row])
            end = np.minimum(words.first[row] + flat[lo:hi], last) + 1
            use = begin < end
            marks = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(marks, begin[use], 1)
            np.add.at(marks, end[use], -1)
            at = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
            row = np.searchsorted(words.first, at, "right") - 1
            parts.append((words.fingerprints(at, window), words.fingerprints(at, window, 1),
                          ids[words.row + row],
                          (_row_marks(words)[row] << 32) | (at - words.first[row])))
        a, b, docs, places = map(np.concatenate, zip(*parts, strict=True))
        _, first, _ = _groups(a ^ mix(b), docs)
        repeated = docs > first
        # What an earlier document of the batch holds needs no comparison any more.
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(repeated, docs, a.view(np.int64))),
             pa.array(np.where(repeated, 0, b >> np.uint64(33)).astype(np.int32)),
             pa.array(docs), pa.array(places), pa.array(repeated)],
            names=["key", "key2", "id", "place", "repeated"])


def _cut(batches, window: int):
    """The words outside the repeated windows, joined by one space."""
    for batch in batches:
        places = batch.column(2).fill_null([])
        bounds, flat = np.asarray(places.offsets), np.asarray(places.values)
        for words in word_blocks(batch.column(1)):
            n = len(words.counts)
            row = np.repeat(np.arange(n), np.diff(bounds[words.row:words.row + n + 1]))
            place = flat[bounds[words.row]:bounds[words.row + n]]
            own = (place >> 32) == _row_marks(words)[row]
            begin = words.first[row[own]] + (place[own] & 0xFFFFFFFF)
            marks = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(marks, begin, 1)
            np.add.at(marks, begin + window, -1)
            keep = np.cumsum(marks[:-1]) == 0
            kept = np.r_[0, np.cumsum(keep)][words.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.row, n), pa.array(words.counts),
                 pa.array(words.counts - np.diff(kept)), _joined(words, np.flatnonzero(keep), kept)],
                names=["id", "n_words", "n_removed", "kept_text"])


def _joined(words: Words, keep: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Texts of the kept words; ``kept`` bounds each row's words among them."""
    length = words.end[keep] - words.start[keep] + 1
    last = kept[1:][np.diff(kept) > 0] - 1
    length[last] -= 1
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    source = np.arange(total) + np.repeat(words.start[keep] - (ends - length), length)
    data = words.data[np.minimum(source, len(words.data) - 1)] if total else np.zeros(0, np.uint8)
    gaps = np.delete(ends, last) - 1
    data[gaps] = 32
    offsets = np.r_[0, ends][kept].astype(np.int32)
    return pa.StringArray.from_buffers(len(kept) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 50) -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller id.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept_text``
    (the remaining words joined by one space).  Windows are judged on the input, so a
    passage stays in the first document that holds it.

    A null or empty text has no words.  A row with a null id loses nothing and takes
    nothing from others.  Rows that share an id don't take passages from each other.
    Other columns are ignored.  ``window`` must be at least 32 words.
    """
    if window <= PERIOD:
        raise ValueError(f"window must exceed {PERIOD} words")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    anchors = texts.mapInArrow(lambda b: _hash_anchors(b, window),
                               "key long, id long, start int, shared boolean")
    same = Window.partitionBy("key")
    shared = (anchors.withColumn("low", F.min("id").over(same))
              .withColumn("high", F.max("id").over(same))
              .where(F.col("shared") | (F.col("low") < F.col("high")))
              .groupBy("id").agg(F.collect_set("start").alias("anchors")))
    windows = texts.join(shared, "id", "left").select("id", "text", "anchors").mapInArrow(
        lambda b: _hash_windows(b, window),
        "key long, key2 int, id long, place long, repeated boolean")
    first = F.min("id").over(Window.partitionBy("key", "key2"))
    repeated = (windows.withColumn("low", first)
                .where(F.col("repeated") | (F.col("low") < F.col("id")))
                .groupBy("id").agg(F.collect_set("place").alias("places")))
    return (texts.join(repeated, "id", "left").select("id", "text", "places")
            .mapInArrow(lambda b: _cut(b, window),
                        "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Repeated 50-word passages over all documents, with a digest of what is kept."""
    kept = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2("kept_text", 256).alias("kept_sha256"))
