"""Passages, similar documents and benchmark items against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import benchmarks, components, similar, substrings
from pricelens.llm.words import shingle_sets, word_blocks
from tests.llm import made_up

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text, lower=False):
    return WORD.findall((text or "").translate(LOWER) if lower else text or "")


def shingles(text, size=5):
    w = split(text, True)
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def test_words_are_cut_like_the_pattern():
    texts = [t for _, t in made_up.documents()] + ["a", "", None, " a", "a ", "é\x1fx\x85y"]
    seen = 0
    for block in word_blocks(pa.array(texts)):
        for i, n in enumerate(block.counts):
            a, b = block.first[i], block.first[i + 1]
            found = [bytes(block.data[s:e]).decode() for s, e in zip(block.start[a:b], block.end[a:b], strict=True)]
            assert found == split(texts[block.row + i]) and n == len(found)
            seen += 1
    assert seen == len(texts)


def test_shingle_sets_have_each_shingle_once():
    texts = [t for _, t in made_up.documents()]
    sizes = np.concatenate([np.diff(shingle_sets(b, 5)[0]) for b in word_blocks(pa.array(texts), lower=True)])
    assert sizes.tolist() == [len(shingles(t)) for t in texts]


@pytest.mark.parametrize("window", [50, 40])
def test_repeated_passages(spark, window):
    rows = made_up.documents()
    first = {}
    for i, text in rows:
        w = split(text)
        for s in range(len(w) - window + 1):
            k = tuple(w[s:s + window])
            first[k] = min(first.get(k, i), i)
    want = Counter()
    for i, text in [*rows, rows[0], (None, rows[1][1]), (None, None)]:
        w = split(text)
        keep = [True] * len(w)
        for s in range(len(w) - window + 1 if i is not None else 0):
            if first[tuple(w[s:s + window])] < i:
                keep[s:s + window] = [False] * window
        kept = [x for x, k in zip(w, keep, strict=True) if k]
        want[i, len(w), len(w) - len(kept), " ".join(kept)] += 1
    got = substrings.remove_repeated_passages(made_up.frame(spark, rows), window=window).collect()
    assert Counter(map(tuple, got)) == want
    assert sum(r.n_removed for r in got) > 300


def test_window_must_exceed_the_period(spark):
    with pytest.raises(ValueError):
        substrings.remove_repeated_passages(made_up.frame(spark, []), window=31)


def components_by_hand(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return sets, label


@pytest.mark.parametrize("small_blocks", [False, True])
def test_similar_documents(spark, monkeypatch, small_blocks):
    if small_blocks:  # a neighbourhood of several blocks gives the same groups
        monkeypatch.setattr(similar, "BLOCK_DOCUMENTS", 2)
        monkeypatch.setattr(similar, "BUCKET", 2)
    rows = made_up.documents()
    sets, label = components_by_hand(rows)
    got = similar.similar_documents(made_up.frame(spark, rows)).collect()
    assert len(got) == len(rows) + 3
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        (i, len(sets[i]), label[i]) for i in sets}
    assert len(set(label.values())) < len(rows) - 4
    unnamed = {r.n_shingles: r.component_id for r in got if r.doc_id is None}
    assert unnamed[0] is None and label[rows[1][0]] in unnamed.values() or not sets[rows[1][0]]


def test_unlike_documents_with_shared_passages_stay_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(similar, "BUCKET", 2)
    join_block = similar._join_block

    def bounded(size, percent):
        join = join_block(size, percent)

        def checked(table):
            if table.num_rows > 80:  # blocks are drawn by hash, so some are larger than others
                raise ValueError(f"{table.num_rows} documents in one task")
            return join(table)
        return checked

    monkeypatch.setattr(similar, "_join_block", bounded)
    r = random.Random(5)
    shared = made_up.words(r, 60)
    rows = [(i, " ".join(shared + made_up.words(r, 30))) for i in range(300)]
    rows += [(1000 + i, rows[i][1] + " end") for i in range(0, 300, 30)]
    got = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 1000 for i, _ in rows}


def test_matrix_links_equal_all_pairs():
    r = np.random.default_rng(4)
    sets = [np.unique(r.integers(0, 40, r.integers(1, 30))).astype(np.uint64) for _ in range(120)]
    sizes = np.array([len(s) for s in sets])
    a, b = similar.matrix_links(sizes, np.r_[0, np.cumsum(sizes)], np.concatenate(sets), 60)
    want = {(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets)
            if i < j and 100 * len(np.intersect1d(x, y)) >= 60 * len(np.union1d(x, y))}
    assert {(min(p), max(p)) for p in zip(a.tolist(), b.tolist(), strict=True)} == want and want


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
    assert len(got) == 81


def test_contained_items(spark):
    rows = made_up.documents()
    by_id = {i: split(t) for i, t in rows}
    long = by_id[9]
    items = [(1, " ".join(long[500:530]).upper()), (2, " ".join(long[900:912] + ["x"] + long[913:940])),
             (3, " ".join(long[10:14])), (4, "words that are nowhere to be found at all"), (5, None), (6, ""),
             (7, " ".join(by_id[6][-60:-20])), (None, " ".join(long[3:40]))]
    want = Counter()
    for i, text in [*rows, rows[0], (None, rows[1][1]), (None, None)]:
        for item, content in items:
            own = shingles(content)
            n = len(split(content))
            found = own & shingles(text, min(5, n)) if n else set()
            if own and 100 * len(found) >= 75 * len(own):
                want[i, item, round(len(found) / len(own), 9)] += 1
    got = benchmarks.contaminated_documents(
        made_up.frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter((r.doc_id, r.item_id, round(r.share, 9)) for r in got) == want
    assert {k[1] for k in want} >= {1, 2, 3, 7, None}


def test_empty_tables(spark):
    none = made_up.frame(spark, [])
    assert substrings.remove_repeated_passages(none).count() == 0
    assert similar.similar_documents(none).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmarks.contaminated_documents(none, items).count() == 0
    assert benchmarks.contaminated_documents(made_up.frame(spark, made_up.documents()), items).count() == 0


def test_links_that_are_stars_need_no_pass(spark, monkeypatch):
    written, write = [], components.staged
    monkeypatch.setattr(components, "staged", lambda df, name: written.append(name) or write(df, name))

    def found(pairs):
        written.clear()
        rows = components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
        return {r.node: r.component for r in rows}

    assert found([(5, 2), (2, 7), (9, 4), (4, 4), (None, 2)]) == {2: 2, 5: 2, 7: 2, 4: 4, 9: 4}
    assert len(written) == 1
    assert found([(n, n + 1) for n in range(1, 20)]) == dict.fromkeys(range(1, 21), 1)
    assert found([(9, 3), (9, 5)]) == {3: 3, 5: 3, 9: 3}


def test_a_pass_over_links_takes_few_jobs(spark):
    # Spark's driver remembers every task, so passes over many partitions fill its memory.
    links = spark.createDataFrame([(9, 3), (9, 5)], "a long, b long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.sparkContext.setJobGroup("one-pass", "components")
    try:
        components.component_links(links)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("one-pass")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert 0 < len(jobs) <= 14
