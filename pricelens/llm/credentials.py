"""Finds credentials in texts and tells live-looking ones from copied examples.

Patterns give the candidates.  How many repositories and owners hold the same value, over
the whole corpus, then decides: a key that few owners have looks live, one that many
owners have is an example from some manual.  Owners whose texts around the value are the
same copied it from each other and count as one.  Long mixed strings that fit no known pattern
count as credentials only if few owners have them.  Values are compared and shuffled as
digests, never in the clear.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import checkpoint_root

KINDS = ("assign", "access", "hex", "mixed")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

_ASSIGN = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A shorter run of hex digits holds no longer one, so only long runs are looked for.
_HEX = re.compile(r"[0-9a-f]{32,}")
_MIXED = re.compile(r"[A-Za-z0-9+/_-]{24,}")
_FOUND = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                             ("digest", pa.binary()), ("context", pa.binary())]))
# A value is an example if more independent owners hold it.
MAX_OWNERS = 3
# A passage quoted by a few may still show a live credential; one that so many have is public.
COPYING_OWNERS = 25
# Characters on each side of a value that tell a copied passage.
CONTEXT = 32


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(kind, start, end, value) of everything that may be a credential, in text order."""
    found = []
    lowered = text.lower()
    if any(k in lowered for k in KEYWORDS):
        found += [(0, m.start(), m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(2, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    known = sorted((a, b) for _, a, b, _ in found)
    for m in _MIXED.finditer(text):
        value = m[0]
        if (re.search("[a-z]", value) and re.search("[A-Z]", value)
                and len(re.findall("[0-9]", value)) >= 3
                and not any(a < m.end() and m.start() < b for a, b in known)):
            found.append((3, m.start(), m.end(), value))
    return sorted(found, key=lambda x: (x[1], x[0]))


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode(), digest_size=16).digest()


def _find_all(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in arrays:
        yield pa.array([[(k, a, b, _digest(v), _digest(t[max(0, a - CONTEXT):a] + "\0" + t[b:b + CONTEXT]))
                         for k, a, b, v in candidates(t)] for t in (x.as_py() or "" for x in texts)], _FOUND)


def _find(text: Column) -> Column:
    kind = "array<struct<kind:int,start:int,end:int,digest:binary,context:binary>>"
    # Marked so that a filter on the result doesn't make Spark search twice.
    return F.arrow_udf(_find_all, kind).asNondeterministic()(text)


def _judged(found: DataFrame, repository: Column, max_owners: int) -> DataFrame:
    """One row per row with candidates: ``row`` and its judged ``spans``."""
    each = found.select("row", F.coalesce(repository, F.lit("")).alias("repository"),
                        F.explode("found").alias("x")).select("row", "repository", "x.*")
    spread = each.groupBy("digest").agg(
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct(F.substring_index("repository", "/", 1)).alias("owners"),
        F.count_distinct("context").alias("contexts"), F.count("*").alias("uses"))
    live = (F.least("owners", "contexts") <= max_owners) & (F.col("owners") <= COPYING_OWNERS)
    span = F.struct("start", "kind", "end", "repositories", "owners", "uses", live.alias("live"))
    return (each.join(spread, "digest").where(live | (F.col("kind") != KINDS.index("mixed")))
            .groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans")))


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     repository_col: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """Credentials of every whole text, each with its spread over the corpus.

    Returns one row per input row: the id and ``spans``, an array of (start, kind, end,
    repositories, owners, uses, live) in text order.  Positions count code points and
    exclude the end; ``kind`` indexes ``KINDS``.  The owner is the part of the repository
    name before the first slash.  A value is ``live`` if at most ``max_owners`` hold it
    independently, that is, in different surroundings.  A value that more than
    ``COPYING_OWNERS`` hold is an example even if all of them copied the same passage.

    A null or empty text has no spans.  Null repositories count as one repository without
    a name.  Repeated rows each get their spans.
    """
    checkpoint_root(docs.sparkSession)
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.col(repository_col).cast("string").alias("repository"),
                        _find(F.col(text_col)).alias("found")).checkpoint()
    judged = _judged(found, F.col("repository"), max_owners)
    return found.join(judged, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType))
        .alias("spans"))


def mask_credentials(docs: DataFrame, text_col: str = "text", repository_col: str = "source",
                     max_owners: int = MAX_OWNERS, mark: str = "[credential]") -> DataFrame:
    """The same rows and columns with every live credential replaced by ``mark``.

    Only texts with candidates take part in a shuffle.  All other rows pass unchanged, so
    do widely copied examples.
    """
    checkpoint_root(docs.sparkSession)
    searched = docs.select(F.struct(*docs.columns).alias("doc"), _find(F.col(text_col)).alias("found"))
    some = F.size("found") > 0
    suspects = (searched.where(some)
                .select(F.monotonically_increasing_id().alias("row"), "doc", "found").checkpoint())
    judged = _judged(suspects, F.col("doc")[repository_col].cast("string"), max_owners)
    masked = (suspects.join(judged, "row", "left")
              .select("doc", F.filter("spans", lambda s: s["live"]).alias("spans"))
              .withColumn("text", _mask(mark)(F.col("doc")[text_col], F.col("spans"))))
    rest = searched.where(~some).select("doc.*")
    return rest.unionByName(masked.select(
        *[F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns]))


def _mask(mark: str):
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            parts, at = [], 0
            for span in found or []:
                if span["end"] > at:
                    parts += [text[at:max(at, span["start"])], mark if span["start"] >= at else ""]
                    at = span["end"]
            out.append(text if text is None else "".join(parts) + text[at:])
        return pa.array(out, pa.string())
    return F.arrow_udf(mask, "string")


def span_text(spans: Column, names: tuple[str, ...]) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, names))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def credential_report(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of all documents as counts, spans and a digest of the pattern matches."""
    found = find_credentials(spark.read.parquet(f"{root}/documents.parquet"))
    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(span_text(base, KINDS), 256).alias("base_sha256"),
        span_text(F.col("spans"), KINDS).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
