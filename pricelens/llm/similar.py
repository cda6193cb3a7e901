"""Groups documents whose sets of word shingles are similar, as an exact Jaccard join.

Documents with equal sets are one class from the start.  Minwise sketches then bring
similar classes together into neighbourhoods, and each neighbourhood is joined with a
token-group matrix: its documents are put into small groups, each group stores the union of
its members' shingles, the overlap of a document with that union bounds its overlap with
every member, and only groups whose bound reaches the threshold are opened and compared
exactly.

Neighbourhoods only have to be wide enough: two documents at the threshold itself miss each
other with a probability below 1e-6, and less the more alike they are.  A neighbourhood
too large for one task is cut into blocks; see ``_across_blocks`` for how no link between
blocks is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.components import component_links, connected_components, local_components, staged
from pricelens.llm.words import mix, shingle_sets, word_blocks

BANDS, ROWS = 44, 4
SKETCH = 128
# Sketches this similar are compared exactly; 0.75 lies five deviations above.
NEAR = 0.55
# Larger buckets are taken as one neighbourhood without a look at the sketches.
BUCKET = 512
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 1_000_000
GROUP = 32

_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) << np.uint64(20)) >> np.uint64(32)).astype(np.uint32)


def _lowest(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Minwise values of every set: one row per set, one column per permutation."""
    folded = (values ^ (values >> np.uint64(32))).astype(np.uint32)
    out = np.empty((len(starts), len(_FACTORS)), np.uint32)
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        out[:, i] = np.minimum.reduceat(folded * factor + shift, starts)
    return out


def _describe(batches, size: int):
    """Size, digest, band keys and sketch of every document's shingle set."""
    for batch in batches:
        for words in word_blocks(batch.column(1), lower=True):
            offsets, h = shingle_sets(words, size)
            n = np.diff(offsets)
            full = np.flatnonzero(n)
            digest = np.zeros((2, len(n)), np.int64)
            keys = pa.nulls(len(n), pa.list_(pa.int64()))
            sketch = pa.nulls(len(n), pa.binary(SKETCH))
            if len(full):
                starts = offsets[:-1][full]
                digest[0, full] = np.add.reduceat(mix(h), starts).view(np.int64)
                digest[1, full] = np.add.reduceat(mix(h ^ np.uint64(0x5851F42D4C957F2D)), starts).view(np.int64)
                low = _lowest(h, starts)
                band = np.zeros((len(full), BANDS), np.uint64)
                for r in range(ROWS):
                    band = mix(band + low[:, r::ROWS]) + np.arange(BANDS, dtype=np.uint64)
                place = np.full(len(n), -1)
                place[full] = np.arange(len(full))
                take = pa.array(place, mask=place < 0)
                keys = pa.FixedSizeListArray.from_arrays(
                    pa.array(band.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())).take(take)
                sketch = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(SKETCH), len(full),
                    [None, pa.py_buffer(low[:, :SKETCH].astype(np.uint8).tobytes())]).take(take)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.row, len(n)), pa.array(n.astype(np.int64)),
                 pa.array(digest[0]), pa.array(digest[1]), keys, sketch.cast(pa.binary())],
                names=["id", "n", "digest", "digest2", "keys", "sketch"])


def _near_in_buckets(batches):
    """Links that tie together the members of a bucket whose sketches are near.

    Rows arrive sorted by key; a bucket that a batch breaks off waits for the next one.
    """
    rest = None
    for batch in _with_end(batches):
        if batch is None:
            if rest is not None and rest.num_rows:
                yield _bucket_links(rest)
            return
        table = batch if rest is None else pa.concat_batches([rest, batch])
        keys = table.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        rest = table.slice(cut)
        if cut:
            yield _bucket_links(table.slice(0, cut))


def _with_end(batches):
    yield from (b for b in batches if b.num_rows)
    yield None


def _bucket_links(table: pa.RecordBatch) -> pa.RecordBatch:
    keys, ids = table.column(0).to_numpy(), table.column(1).to_numpy()
    sketches = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint8).reshape(-1, SKETCH)
    first, second, at, step = [], [], np.arange(len(keys)), 1
    while True:
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[(sketches[at] == sketches[at + step]).mean(axis=1) >= NEAR]
        first.append(near)
        second.append(near + step)
        step += 1
    a = np.concatenate(first) if first else at
    b = np.concatenate(second) if second else at
    root = local_components(len(keys), a, b)
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])],
                                      names=["a", "b"])


def _neighbourhoods(classes: DataFrame) -> DataFrame:
    """Every class that may have a similar one, with its neighbourhood."""
    keys = classes.select("id", F.explode("keys").alias("key"))
    buckets = (keys.groupBy("key").agg(F.count("*").alias("members"), F.min("id").alias("low"))
               .where("members > 1"))
    members = staged(keys.join(buckets, "key"), "buckets")
    large = members.where(F.col("members") > BUCKET).select(F.col("id").alias("a"), F.col("low").alias("b"))
    small = (members.where(F.col("members") <= BUCKET).select("key", "id")
             .join(classes.select("id", "sketch"), "id").select("key", "id", "sketch")
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(_near_in_buckets, "a long, b long"))
    return connected_components(large.union(small))


def matrix_links(sizes: np.ndarray, offsets: np.ndarray, tokens: np.ndarray,
                 percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose Jaccard similarity is at least ``percent`` / 100.

    Set i has ``sizes[i]`` members, ``tokens[offsets[i]:offsets[i + 1]]``.
    """
    n = len(sizes)
    _, codes, seen = np.unique(tokens, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), np.diff(offsets))
    # A token of one set adds to no overlap.
    shared = seen[codes] > 1
    row, codes = row[shared], np.unique(codes[shared], return_inverse=True)[1]
    width = int(codes.max()) + 1 if len(codes) else 0
    rank = np.empty(n, np.int64)
    rank[np.argsort(sizes, kind="stable")] = np.arange(n)
    group = rank // GROUP
    first, second = [], []
    bounds = np.searchsorted(row, np.arange(n + 1))
    for g in range(int(group.max()) + 1 if n else 0):
        members = np.flatnonzero(group == g)
        in_group = group[row] == g
        union = np.zeros(width, bool)
        union[codes[in_group]] = True
        total = np.r_[0, np.cumsum(union[codes])]
        bound = total[bounds[1:]] - total[bounds[:-1]]
        # Larger sets meet the group as queries; its own members meet each other.
        opens = np.flatnonzero((group >= g) & (bound > 0) & (100 * bound >= percent * sizes)
                               & (100 * sizes[members].max() >= percent * sizes))
        if not len(opens):
            continue
        slot = np.zeros(n, np.int64)
        slot[members] = np.arange(len(members))
        matrix = np.zeros((width, len(members)), bool)
        matrix[codes[in_group], slot[row[in_group]]] = True
        for q in opens:
            both = np.count_nonzero(matrix[codes[bounds[q]:bounds[q + 1]]], axis=0)
            hits = members[100 * both >= percent * (sizes[q] + sizes[members] - both)]
            hits = hits[hits != q]
            first.append(np.full(len(hits), q))
            second.append(hits)
    empty = np.zeros(0, np.int64)
    return np.concatenate([*first, empty]), np.concatenate([*second, empty])


def _join_block(size: int, percent: int):
    def join(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = [shingle_sets(w, size) for w in word_blocks(table.column("text"), lower=True)]
        counts = np.concatenate([np.diff(o) for o, _ in sets])
        tokens = np.concatenate([h for _, h in sets])
        a, b = matrix_links(counts, np.r_[0, np.cumsum(counts)], tokens, percent)
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        root = local_components(len(ids), place[a], place[b])
        return pa.table({"a": ids[order], "b": ids[order][root]})
    return join


def _blocks() -> Column:
    """The number of blocks that a group of documents with ``n`` shingles each needs."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n") / BLOCK_SHINGLES))


def _up_to(end: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(end) - 1)


def _across_blocks(members: DataFrame, links: DataFrame, join) -> DataFrame:
    """Links between the blocks of neighbourhoods that have several.

    Every block has been joined by itself.  First a few members of each component meet all
    blocks, which connects what is widely similar.  Then every document outside the
    neighbourhood's largest component meets all blocks.  After that no pair from different
    components is left uncompared.

    The documents that go round do so in parties of at most a block's size, so a task never
    holds more than two blocks.
    """
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    for leaders in (True, False):
        links = component_links(links)  # so that the next pass starts from what is known
        placed = (large.select("id", "area", "n").join(links.toDF("id", "component"), "id", "left")
                  .withColumn("component", F.coalesce("component", "id")))
        if leaders:
            spread = placed.groupBy("area", "component").agg(F.count("*").alias("size"))
            few = F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.col("size") / 16).cast("long")) == 0
            asked = placed.join(spread, ["area", "component"]).where(few)
        else:
            sizes = placed.groupBy("area", "component").agg(F.count("*").alias("size"))
            largest = sizes.groupBy("area").agg(F.max_by("component", F.struct("size", "component")).alias("most"))
            asked = placed.join(largest, "area").where("component <> most")
        asked = staged(asked.select("area", "id", "n"), "asked")
        if asked.isEmpty():
            continue
        parties = asked.groupBy("area").agg(_blocks().alias("parties"))
        party = F.pmod(F.xxhash64("id", F.lit("party")), F.col("parties"))
        guests = (large.join(asked.select("id"), "id", "left_semi").join(parties, "area")
                  .withColumn("party", party).withColumn("block", F.explode(_up_to("blocks"))))
        hosts = large.join(parties, "area").withColumn("party", F.explode(_up_to("parties")))
        met = hosts.unionByName(guests).dropDuplicates(["area", "block", "party", "id"])
        links = staged(links.union(met.groupBy("area", "block", "party").applyInArrow(join, "a long, b long")
                                   .where("a <> b")), "links")
    return links


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      size: int = 5, percent: int = 75) -> DataFrame:
    """Connected groups of documents whose word shingles are similar.

    A document's set holds its distinct runs of ``size`` words, with A-Z read as a-z; a
    shorter text is one run.  Two documents are linked if their sets' Jaccard similarity is
    at least ``percent`` / 100.  Returns one row per input row: the id, ``n_shingles`` and
    ``component_id``, the smallest id that links reach.

    Null, empty and blank texts have no shingles and are linked with nothing.  Rows that
    share an id are one node.  A row with a null id belongs to the component of the texts
    with equal shingles; without any, its component is null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = staged(texts.mapInArrow(lambda b: _describe(b, size),
                                   "id long, n long, digest long, digest2 long, "
                                   "keys array<long>, sketch binary"), "sets")
    same = ["digest", "digest2"]
    first = sets.where("n > 0").groupBy(same).agg(F.min("id").alias("class"))
    own = F.col("id") == F.col("class")
    rows = staged(sets.join(first, same, "left").select(
        "id", "n", "class", *[F.when(own, F.col(c)).alias(c) for c in ("keys", "sketch")]), "rows")
    classes = staged(rows.where(own).select("id", "n", "keys", "sketch").dropDuplicates(["id"]), "classes")
    areas = _neighbourhoods(classes)

    sized = areas.withColumnRenamed("node", "id").join(classes.select("id", "n"), "id")
    area = sized.groupBy("component").agg(_blocks().alias("blocks"))
    near = (sized.join(area, "component")
            .select("id", "n", F.col("component").alias("area"), "blocks",
                    F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")))
    members = staged(near.join(texts, "id"), "members")
    join = _join_block(size, percent)
    links = staged(members.groupBy("area", "block").applyInArrow(join, "a long, b long").where("a <> b"),
                   "links")
    links = _across_blocks(members, links, join)

    # Equal sets and equal ids tie rows together too.
    ties = rows.where("id <> class").select(F.col("id").alias("a"), F.col("class").alias("b"))
    found = component_links(links.union(ties)).toDF("node", "component")
    return (rows.withColumn("node", F.coalesce("class", "id")).join(found, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "node").alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents over the whole table."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
