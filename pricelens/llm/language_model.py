"""Scores texts with a language model learned from a corpus.

The model predicts a text byte by byte from the bytes before it, across word borders, with
a hierarchical Pitman-Yor process (:mod:`pricelens.llm.restaurants`).  N-grams are counted
over the whole corpus.  Contexts that end in the same two bytes share parents, so they are
sampled together, each such family in one task.  The few restaurants above them are sampled
in between.

Texts are read as lower-case words and one end mark.  A word that never occurred has to be
spelled out, which is costly even for a harmless new word.  So a fixed share of every token's
probability comes from a plain word-frequency model, in which all new words are one.  The
plain model's own probability of each text is returned for comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.components import staged
from pricelens.llm.restaurants import left_over, sampled
from pricelens.llm.sending import received, received_once, send
from pricelens.llm.words import Words, word_blocks

CONTEXT = 5                      # bytes before the predicted one, 6 at most
FAMILY_ROWS = 1_000_000          # n-grams that a task samples at once, on average
COUNTS_AT_ONCE = 1_000_000       # counts of n-grams that a task holds before it adds them up
PART_ROWS = 8_000_000            # entries of the model that an executor holds at once
FREQUENT_WORDS = 1 << 18         # words whose counts every executor holds
PLAIN_SHARE = 0.3                # of the plain model in a token's probability
END = 10                         # the end mark is a line feed, which no word contains
END_WORD = -1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _streams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's bytes after ``CONTEXT`` end marks: words, a space after each, an end mark.

    Returns all bytes, the place where each row begins and the one where each word begins.
    """
    size = words.end - words.start + 1
    ends = np.cumsum(size)
    begin = np.r_[0, ends][words.first] + np.arange(len(words.first)) * (CONTEXT + 1)
    out = np.full(begin[-1], END, np.uint8)
    word = ends - size + np.repeat(np.arange(len(words.counts)) * (CONTEXT + 1) + CONTEXT, words.counts)
    inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
    source = np.minimum(np.repeat(words.start, size) + inside, max(0, len(words.data) - 1))
    if len(source):
        out[np.repeat(word, size) + inside] = _LOWER[words.data[source]]
    out[word + size - 1] = 32
    return out, begin, word


def _grams(stream: np.ndarray) -> np.ndarray:
    """The byte at each place after the first ``CONTEXT``, with the bytes before it."""
    n = len(stream) - CONTEXT
    keys = np.zeros(max(n, 0), np.uint64)
    for i in range(CONTEXT + 1 if n > 0 else 0):
        keys = keys << np.uint64(8) | stream[i:i + n]
    return keys


def _predicted(begin: np.ndarray) -> np.ndarray:
    """Whether each place after the first ``CONTEXT`` belongs to a text, not to the marks before it."""
    inside = np.ones(begin[-1], bool)
    inside[(begin[:-1, None] + np.arange(CONTEXT)).ravel()] = False
    return inside[CONTEXT:]


def _counted(batches):
    """Words (by fingerprint) and n-grams with their numbers, put together for a few blocks at a time."""
    for batch in batches:
        found = {"word": [(np.array([END_WORD]), np.array([batch.num_rows]))] if batch.num_rows else [], "gram": []}
        for words in word_blocks(batch.column(0), lower=True):
            stream, begin, _ = _streams(words)
            found["word"].append(np.unique(words.hashes.view(np.int64), return_counts=True))
            found["gram"].append(np.unique(_grams(stream)[_predicted(begin)].view(np.int64), return_counts=True))
            if sum(len(keys) for keys, _ in found["gram"]) >= COUNTS_AT_ONCE:
                yield from _added_up(found)
                found = {"word": [], "gram": []}
        yield from _added_up(found)


def _added_up(found: dict[str, list[tuple[np.ndarray, np.ndarray]]]):
    for kind, parts in found.items():
        if sum(len(k) for k, _ in parts):
            keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([c for _, c in parts])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(keys)), pa.array(keys), pa.array(counts)],
                                             names=["kind", "key", "count"])


def _sampled_family(upper):
    """Samples the restaurants of one family and returns what to send up and what it learned."""
    def sample(key, table):
        above = received(upper)
        grams = table.column("key").to_numpy().view(np.uint64)
        order = np.argsort(grams)
        levels, sent, customers = sampled(
            grams[order], table.column("count").to_numpy()[order], CONTEXT, 2,
            lambda k: above[(k >> np.uint64(8)).astype(int), (k & np.uint64(255)).astype(int)],
            np.random.default_rng(key[0].as_py()))
        parts = [("sent", 1, sent, customers)]
        for i, level in enumerate(levels):
            up = levels[i + 1].mean if i + 1 < len(levels) else above[
                (sent >> np.uint64(8)).astype(int), (sent & np.uint64(255)).astype(int)]
            parts += [("dish", CONTEXT - i, level.keys, np.log10(level.mean)),
                      ("context", CONTEXT - i, level.contexts, np.log10(left_over(level, up[level.above])))]
        return pa.table({
            "kind": pa.array(np.repeat([p[0] for p in parts], [len(p[2]) for p in parts])),
            "length": pa.array(np.repeat([p[1] for p in parts], [len(p[2]) for p in parts]).astype(np.int32)),
            "key": pa.array(np.concatenate([p[2] for p in parts]).view(np.int64)),
            "value": pa.array(np.concatenate([p[3] for p in parts]))})
    return sample


def _upper_probabilities(keys: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """Probability of every byte after every single byte; at most 65,536 n-grams come in."""
    order = np.argsort(keys)
    (pairs, single), sent, _ = sampled(keys[order].view(np.uint64), np.maximum(1, np.rint(customers[order])), 1, 0,
                                       lambda k: np.full(len(k), 1 / 256), np.random.default_rng(0))
    alone = np.full(256, left_over(single, np.full(len(single.keys), 1 / 256))[0] / 256)
    alone[single.keys.astype(int)] = single.mean
    after = np.tile(alone, (256, 1))
    after[pairs.contexts.astype(int)] *= left_over(pairs, single.mean[pairs.above])[:, None]
    after[(pairs.keys >> np.uint64(8)).astype(int), (pairs.keys & np.uint64(255)).astype(int)] = pairs.mean
    return after


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).view(np.int64)


class Lookup:
    """Values of unsigned numbers other than 0, found at a place computed from the number."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        keys = keys.view(np.uint64)
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.zeros(1 << self.bits, values.dtype)
        left, slot = np.arange(len(keys)), _slots(keys, self.bits)
        while len(left):  # those whose place is taken try the next one
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[left[free]]
            won = self.keys[slot] == keys[left]
            self.values[slot[won]] = values[left[won]]
            left, slot = left[~won], slot[~won] + 1 & len(self.keys) - 1

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are known, and their values (0 for others)."""
        slot = _slots(keys, self.bits)
        there = self.keys[slot]
        found = there == keys
        values = np.where(found, self.values[slot], self.values.dtype.type(0))
        left = np.flatnonzero(~found & (there != 0))
        slot = slot[left]
        while len(left):
            slot = slot + 1 & len(self.keys) - 1
            there = self.keys[slot]
            hit = there == keys[left]
            found[left[hit]], values[left[hit]] = True, self.values[slot[hit]]
            going = ~hit & (there != 0)
            left, slot = left[going], slot[going]
        return found, values


def _marked(keys: np.ndarray, length, context: bool) -> np.ndarray:
    """N-grams and contexts of all lengths share one table; the top byte tells them apart."""
    return keys | (np.asarray(length, np.uint64) + np.uint64(8 * context) << np.uint64(56))


class Part:
    """The families of one part of the model: n-grams and contexts with logarithms."""

    def __init__(self, rows: pa.Table, upper: np.ndarray, part: int, parts: int):
        self.upper, self.part, self.parts = np.log10(upper), part, parts
        context = rows.column("kind").to_numpy() == "context"
        keys = rows.column("key").to_numpy().view(np.uint64)
        length = rows.column("length").to_numpy().astype(np.uint64)
        keys = np.where(context, _marked(keys, length, True), _marked(keys, length, False))
        self.table = Lookup(keys, rows.column("value").to_numpy().astype(np.float32))

    def logarithms(self, grams: np.ndarray) -> np.ndarray:
        """log10 of each last byte's probability, 0 for n-grams of other parts."""
        out = np.zeros(len(grams))
        left = np.flatnonzero(_part(grams, self.parts) == self.part) if self.parts > 1 else np.arange(len(grams))
        keys = grams[left]
        for n in range(CONTEXT, 1, -1):
            keys = keys & np.uint64((1 << 8 * (n + 1)) - 1)
            found, value = self.table.find(_marked(keys, n, False))
            out[left] += value
            left, keys = left[~found], keys[~found]
            out[left] += self.table.find(_marked(keys >> np.uint64(8), n, True))[1]
        out[left] += self.upper[(keys >> np.uint64(8) & np.uint64(255)).astype(int), (keys & np.uint64(255)).astype(int)]
        return out


def _part(grams, parts: int):
    return (grams >> np.uint64(8) & np.uint64(65535)) % np.uint64(parts)


def _family(key: F.Column, families: int) -> F.Column:
    """N-grams whose contexts end in the same two bytes belong to one family."""
    return F.pmod(F.shiftright(key, 8).bitwiseAND(65535), F.lit(families)).cast("int")


def _mixed(count, spelled, total: int, log10, power):
    """log10 of a token's probability from its count and its spelling."""
    return log10(PLAIN_SHARE * (count + 1.0) / total + (1 - PLAIN_SHARE) * power(10.0, spelled))


def _scored(parts, frequent, total: int):
    def score(batches):
        table, end = received(frequent)
        for batch in batches:
            blocks = list(word_blocks(batch.column(1), lower=True))
            for words, logs, begin, word in _spelled(blocks, parts):
                sums = np.r_[0, np.cumsum(logs)]
                spelled = sums[word + words.end - words.start + 1] - sums[word]
                hashes = words.hashes.view(np.int64)
                common, count = table.find(words.hashes)
                rare = pa.StructArray.from_arrays([pa.array(hashes[~common]), pa.array(spelled[~common])], ["key", "spelled"])
                rows = []
                for value in (np.log10(count + 1.0), _mixed(count, spelled, total, np.log10, np.power)):
                    rows.append(np.diff(np.r_[0, np.cumsum(np.where(common, value, 0))][words.first]))
                rows[0] += np.log10(end + 1.0)
                rows[1] += _mixed(end, logs[begin[1:] - 1], total, np.log10, np.power)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, len(begin) - 1), pa.array(words.counts), *map(pa.array, rows),
                     pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(~common)][words.first].astype(np.int32)), rare)],
                    names=["id", "words", "frequent_base", "frequent_score", "rare"])
    return score


def _spelled(blocks: list[Words], parts):
    """log10 of every byte's probability, for all blocks; only one part is held at a time."""
    for words in blocks if len(parts) == 1 else []:
        stream, begin, word = _streams(words)
        yield words, _logarithms(stream, begin, received(parts[0])), begin, word
    if len(parts) > 1:
        streams = [_streams(words) for words in blocks]
        logs = [np.zeros(len(stream)) for stream, _, _ in streams]
        for sent in parts:
            part = received_once(sent)
            for total, (stream, begin, _) in zip(logs, streams, strict=True):
                total += _logarithms(stream, begin, part)
            del part
        for words, total, (_, begin, word) in zip(blocks, logs, streams, strict=True):
            yield words, total, begin, word


def _logarithms(stream: np.ndarray, begin: np.ndarray, part: Part) -> np.ndarray:
    out, inside = np.zeros(len(stream)), np.flatnonzero(_predicted(begin))
    out[inside + CONTEXT] = part.logarithms(_grams(stream)[inside])
    return out


class LanguageModel:
    """Learns from all texts of ``docs`` and scores any texts."""

    def __init__(self, docs: DataFrame, text_col: str = "text"):
        self.spark = docs.sparkSession
        counts = (docs.select(F.col(text_col).alias("text")).mapInArrow(_counted, "kind string, key long, count long")
                  .groupBy("kind", "key").agg(F.sum("count").alias("count")))
        counts = staged(counts, "corpus-counts")
        self.words = counts.where("kind = 'word'").select("key", "count")
        self.tokens, self.distinct = self.words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        self._learn(counts.where("kind = 'gram'").select("key", "count"))

    def _learn(self, grams: DataFrame) -> None:
        size = grams.count()
        families = min(65536, max(16, -(-size // FAMILY_ROWS)))
        pairs = grams.groupBy(F.col("key").bitwiseAND(65535).alias("key")).agg(F.sum("count").alias("value"))
        for _ in range(2):
            upper = pairs.select("key", F.col("value").cast("double")).toArrow()
            upper = _upper_probabilities(*(c.to_numpy() for c in upper.columns)) if len(upper) else np.full((256, 256), 1 / 256)
            learned = staged(
                grams.groupBy(_family(F.col("key"), families).alias("family"))
                .applyInArrow(_sampled_family(send(self.spark, upper)), "kind string, length int, key long, value double"),
                "restaurants")
            pairs = learned.where("kind = 'sent'").groupBy("key").agg(F.sum("value").alias("value"))
        entries = learned.where("kind <> 'sent'")
        parts = max(1, -(-entries.count() // PART_ROWS))
        ending = F.when(F.col("kind") == "dish", F.shiftright("key", 8)).otherwise(F.col("key")).bitwiseAND(65535)
        self.parts = [send(self.spark, Part(entries.where(F.pmod(ending, F.lit(parts)) == i).toArrow(), upper, i, parts))
                      for i in range(parts)]

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Per row: the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        Tokens are the words and one end mark, known ones occur in the texts learned from.
        Both scores are log10 probabilities of the whole text; ``base_score`` only knows how
        often each word occurs.  A null text counts as empty and holds just the end mark.
        Repeated rows and rows without an id are scored like others.
        """
        top = self.words.where(F.col("key") != END_WORD).orderBy(F.desc("count"), "key").limit(FREQUENT_WORDS).toArrow()
        ends = self.words.where(F.col("key") == END_WORD).select("count").first()
        ends = ends[0] if ends else 0
        total = self.tokens + self.distinct + 1
        frequent = send(self.spark, (Lookup(*(c.to_numpy() for c in top.columns)), ends))
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        rows = staged(texts.mapInArrow(
            _scored(self.parts, frequent, total), f"id {texts.schema['id'].dataType.simpleString()}, words long, "
            "frequent_base double, frequent_score double, rare array<struct<key: long, spelled: double>>")
            .withColumn("row", F.monotonically_increasing_id()), "scored")
        count = F.coalesce("count", F.lit(0))
        others = (rows.select("row", F.inline("rare")).join(self.words, "key", "left").groupBy("row").agg(
            F.count("count").alias("seen"), F.sum(F.log10(count + 1)).alias("base"),
            F.sum(_mixed(count, F.col("spelled"), total, F.log10, F.pow)).alias("score")))
        tokens = F.col("words") + 1
        return rows.join(others, "row", "left").select(
            F.col("id").alias(id_col), tokens.alias("n_tokens"),
            (F.col("words") - F.size("rare") + F.coalesce("seen", F.lit(0)) + int(ends > 0)).alias("n_known"),
            (F.col("frequent_base") + F.coalesce("base", F.lit(0.0)) - tokens * float(np.log10(total))).alias("base_score"),
            (F.col("frequent_score") + F.coalesce("score", F.lit(0.0))).alias("score"))


def held_out(id_col: str = "doc_id") -> F.Column:
    """A seventh of all documents, which the model doesn't learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of those that aren't held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = LanguageModel(docs.where(~held_out()))
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
