"""Byte-level BPE encoding and decoding with a published vocabulary.

A word is encoded by following the longest tokens that an Aho-Corasick automaton finds in
it and stepping back where two neighbours could not have come out of the merge rules.
Two tokens are compatible if no merge across their border would have come before the
merges that built them; a sequence whose neighbours are all compatible is exactly the
sequence the merge rules produce.  A position that led nowhere is never tried again, so
the work grows with the length of the word.  Decoding copies byte ranges named by an
offset table.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.sending import received, send

BYTE_BPE = "byte_bpe_50k.json"

# How byte-level vocabularies of this kind cut text into words.
WORD = (r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same for texts of Latin characters only, with the letters, numbers and white space up to
# U+017F spelt out; the standard library then cuts several times as fast.
_LETTERS, _NUMBERS, _SPACES = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u017f", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN_WORD = (f"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
              f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
BEYOND_LATIN = "[^\0-\u017f]"
REMEMBERED_WORDS = 200_000
REMEMBERED_PAIRS = 200_000


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table, extra = {b: chr(b) for b in plain}, 256
    for b in range(256):
        if b not in table:
            table[b], extra = chr(extra), extra + 1
    return [table[b] for b in range(256)]


class Vocabulary:
    """Merge rules, automaton and byte ranges of one vocabulary file's content."""

    def __init__(self, content: str):
        import ahocorasick
        import regex

        self.source = content
        model = json.loads(content)
        ids, merges = model["model"]["vocab"], model["model"]["merges"]
        added = {x["content"]: x["id"] for x in model.get("added_tokens") or []}
        characters = _byte_characters()
        self.letters = dict(enumerate(characters))
        byte_of = {c: b for b, c in enumerate(characters)}

        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for n, merge in enumerate(merges):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[a], ids[b]
            if self.rank.setdefault(pair, n) == n:
                self.parts.setdefault(ids[a + b], (*pair, n))

        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if i in self.parts or len(token) == 1:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        # The next shorter token that a token begins with.
        self.shorter = {}
        for token, i in ids.items():
            length = next((n for n in range(len(token) - 1, 0, -1) if token[:n] in self.automaton), 0)
            if length:
                self.shorter[i] = ids[token[:length]], length

        content_of = {i: bytes(byte_of[c] for c in t) for t, i in ids.items() if t not in added}
        content_of |= {i: t.encode() for t, i in added.items()}
        size = max(content_of) + 1
        self.offsets = np.zeros(size + 1, np.int64)
        np.cumsum([len(content_of.get(i, b"")) for i in range(size)], out=self.offsets[1:])
        self.content = np.frombuffer(b"".join(content_of.get(i, b"") for i in range(size)), np.uint8)

        self.find_any_words = regex.compile(WORD).findall
        self.find_latin_words = re.compile(LATIN_WORD).findall
        self.beyond_latin = re.compile(BEYOND_LATIN).search
        self.added = {t: np.int32(i).tobytes() for t, i in added.items()}
        self.split_added = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")").split \
            if added else None
        self.words = _Memory(WeakMethod(self._encode_word), REMEMBERED_WORDS)
        self.pairs = _Memory(WeakMethod(self._compatible), REMEMBERED_PAIRS)

    def __reduce__(self):
        return type(self), (self.source,)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that were at one end of a token while it was built, outermost first,
        each with the rank of the merge that took it up."""
        edge, until = [(token, float("inf"))], float("inf")
        while token in self.parts:
            *halves, until = self.parts[token]
            token = halves[side]
            edge.append((token, until))
        return edge

    def _compatible(self, pair: int) -> bool:
        rank = self.rank.get
        right = self._edge(pair & 0xFFFFFFFF, 0)
        for a, a_until in self._edge(pair >> 32, 1):
            for b, b_until in right:
                merged = rank((a, b))
                # Equal merges are applied from the left.
                if merged is not None and merged < a_until and merged <= b_until:
                    return False
        return True

    def _encode_word(self, word: str) -> bytes:
        text = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
        longest = {}
        for end, found in self.automaton.iter(text):  # by end, so longer matches replace shorter
            longest[end + 1 - found[1]] = found
        chosen: list[tuple[int, int]] = []
        at, dead, pairs, shorter, match = 0, set(), self.pairs, self.shorter, longest.get(0)
        while at < len(text):
            while match:
                token, length = match
                if at + length not in dead and (not chosen or pairs[chosen[-1][0] << 32 | token]):
                    chosen.append(match)
                    at += length
                    match = longest.get(at)
                    break
                match = shorter.get(token)
            else:
                dead.add(at)
                token, length = chosen.pop()
                at -= length
                match = shorter.get(token)
        return array("i", [t for t, _ in chosen]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        parts = self.split_added(text) if self.split_added else [text]
        out = []
        for part in parts:
            if part in self.added:
                out.append(self.added[part])
            else:
                find = self.find_any_words if self.beyond_latin(part) else self.find_latin_words
                out.extend(map(self.words.__getitem__, find(part)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        length = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(length)
        source = np.arange(ends[-1] if len(ends) else 0)
        source += np.repeat(self.offsets[ids] - (ends - length), length)
        return self.content[source].tobytes().decode("utf-8", "replace")


class _Memory(dict):
    """Remembers results of a method: the last ``limit`` and, of the ``limit`` before them,
    those that are used again.

    The method is held weakly, so a vocabulary is freed as soon as nobody uses it.
    """

    def __init__(self, compute: WeakMethod, limit: int):
        super().__init__()
        self.compute, self.limit, self.before = compute, limit, {}

    def __missing__(self, key):
        value = self.before.get(key)
        if value is None:
            value = self.compute()(key)
        if len(self) >= self.limit:
            self.before = dict(self)
            self.clear()
        self[key] = value
        return value


class BytePairCodec:
    """Column functions for one vocabulary file, which the driver reads and sends out."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            sent = send(spark, Vocabulary(file.read()))

        def as_lists(ids: list[np.ndarray]) -> pa.Array:
            offsets = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(
                np.concatenate(ids) if ids else np.zeros(0, np.int32)))

        def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = received(sent)
            for texts in arrays:
                yield as_lists([vocabulary.encode(t.as_py() or "") for t in texts])

        def both(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = received(sent)
            for texts in arrays:
                ids = [vocabulary.encode(t.as_py() or "") for t in texts]
                yield pa.StructArray.from_arrays(
                    [as_lists(ids), pa.array(map(vocabulary.decode, ids), pa.string())], names=["tokens", "decoded"])

        def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = received(sent)
            for lists in arrays:
                lists = lists.fill_null([])
                bounds, flat = np.asarray(lists.offsets), np.asarray(lists.values)
                yield pa.array([vocabulary.decode(flat[a:b]) for a, b in
                                zip(bounds[:-1], bounds[1:], strict=True)], pa.string())

        self._encode = F.arrow_udf(encode, "array<int>")
        self._decode = F.arrow_udf(decode, "string")
        self._both = F.arrow_udf(both, "struct<tokens:array<int>,decoded:string>").asNondeterministic()

    def encode(self, text: str | Column) -> Column:
        """Token ids of a text; null and empty texts have none."""
        return self._encode(text)

    def round_trip(self, text: str | Column) -> Column:
        """A struct of a text's ``tokens`` and the text ``decoded`` from them, in one pass."""
        return self._both(text)

    def decode(self, ids: str | Column) -> Column:
        """The text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
        return self._decode(ids)


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: the id column and ``tokens`` (array of int).

    One row per input row, repeated and null ids included; a null or empty text has an
    empty array.  Added tokens written out in a text become their single id.
    """
    codec = BytePairCodec(docs.sparkSession, path)
    return docs.select(F.col(id_col), codec.encode(F.col(text_col)).alias("tokens"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", BytePairCodec(spark, path).round_trip("text").alias("x")).select("doc_id", "x.*").select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
