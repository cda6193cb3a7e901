"""Ranked search, language-model scores and whitening, against plain versions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import language_model, ranking, restaurants, whitening
from pricelens.llm.language_model import LanguageModel
from tests.llm import made_up

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def cut(pattern, text):
    return pattern.findall((text or "").translate(LOWER))


def best_by_hand(rows, query, k=10):
    docs = [(i, Counter(cut(TERM, t))) for i, t in rows if i is not None and cut(TERM, t)]
    n, total = len(docs), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    found = []
    for i, c in docs:
        m = 10 + 90 * sum(c.values()) * n // total
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                    * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(cut(TERM, query)) if t in c)
        found.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in found if x[0] < 0)[:k], 1)]


@pytest.mark.parametrize("at_once", [ranking.QUERY_CHARACTERS_AT_ONCE, 60])
def test_ranked_documents(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranking, "QUERY_CHARACTERS_AT_ONCE", at_once)
    rows = made_up.documents()
    # A run of copies makes equal scores; the smaller ids must win.
    rows += [(i, "Apple pie, apple-sauce and DOG") for i in range(200, 300)]
    texts = [rows[4][1], "apple pie", "DOG dog dog", "of nothing known", "", None, " ".join(t or "" for _, t in rows[:9])]
    queries = [*enumerate(texts), (1, "apple pie"), (None, "dog")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    got = defaultdict(list)
    for r in ranking.rank_documents(made_up.frame(spark, rows, repeated=False), items).collect():
        got[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    for i, text in enumerate(texts):
        want = best_by_hand(rows, text)
        assert sorted(got[i]) == (sorted(want * 2) if i == 1 else want)
    assert sorted(got[None]) == best_by_hand(rows, "dog")


def test_ranking_of_empty_tables(spark):
    docs, items = made_up.frame(spark, made_up.documents()), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.rank_documents(made_up.frame(spark, []), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0


def test_seating_follows_the_process():
    # One dish with certainty in an empty restaurant: the expected number of tables is known.
    n, d, s = 2000, restaurants.DISCOUNT, restaurants.STRENGTH
    expected = 1.0
    for i in range(1, n):
        expected += (s + d * expected) / (s + i)
    tables = restaurants.seat(np.full(4000, float(n)), np.ones(4000), np.zeros(4000), np.random.default_rng(1))
    assert abs(tables.mean() / expected - 1) < 0.02


def test_text_scores(spark, monkeypatch):
    rows = made_up.documents()
    taught, docs = rows[::2], made_up.frame(spark, rows)
    model = LanguageModel(made_up.frame(spark, taught, repeated=False))
    count = Counter(w for _, t in taught for w in [*cut(WORD, t), "\n"])
    total = sum(count.values())
    assert (model.tokens, model.distinct) == (total, len(count))
    # All words but the 20 most frequent now go through the join.
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)
    got = model.score(docs).collect()
    want = defaultdict(list)
    for i, t in [*rows, rows[0], (None, rows[1][1]), (None, None)]:
        words = [*cut(WORD, t), "\n"]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        want[i].append((len(words), sum(w in count for w in words), round(base, 6)))
    have = defaultdict(list)
    for r in got:
        assert r["score"] < 0
        have[r["doc_id"]].append((r["n_tokens"], r["n_known"], round(r["base_score"], 6)))
    assert {k: sorted(v) for k, v in have.items()} == {k: sorted(v) for k, v in want.items()}


def test_next_bytes_add_up_to_one_in_every_part(spark, monkeypatch):
    docs = made_up.frame(spark, made_up.documents()).where("length(text) < 5000")
    whole = LanguageModel(docs)
    monkeypatch.setattr(language_model, "PART_ROWS", 3000)
    split = LanguageModel(docs)
    assert len(whole.parts) == 1 and len(split.parts) > 1
    part = language_model.received(whole.parts[0])
    for context in (b"\n" * 5, b"ab cd", b"changed"[:5], b"\xff\x00zz?"):
        after = np.arange(256, dtype=np.uint64) | np.uint64(int.from_bytes(context, "big") << 8)
        assert abs((10 ** part.logarithms(after)).sum() - 1) < 1e-6
    a, b = ({(r["doc_id"], round(r["score"], 4)) for r in m.score(docs).collect()} for m in (whole, split))
    assert a == b


def test_model_knows_language_better_than_word_counts(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    held = docs.where(language_model.held_out())
    scores = LanguageModel(docs.where(~language_model.held_out())).score(held)
    total = scores.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert total[0] > total[1] + 0.1


def test_a_model_of_no_texts(spark):
    nothing = made_up.frame(spark, [])
    model = LanguageModel(nothing)
    assert model.score(nothing).count() == 0
    row = model.score(spark.createDataFrame([(1, "new words")], "doc_id long, text string")).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0) and row["score"] < 0


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector int, index int").repartition(3)


def test_whitening(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 50)
    random = np.random.default_rng(3)
    data = random.normal(size=(320, 6)) @ random.normal(size=(6, 8)) + 5  # eight entries, but only six directions
    data[7] = data[8]
    rows = [(i, v.tolist(), 1, 2) for i, v in enumerate(data)]
    odd = [(900, None, 1, 1), (901, [], 1, 1), (902, [1.0, None] * 4, 1, 1), (903, [float("nan")] * 8, 1, 1),
           (904, [float("inf")] * 8, 1, 1), (905, [1.0, 2.0], 1, 1)]
    result = whitening.whiten(vectors(spark, rows + odd), "vec_id", "embedding", components=7)
    got = {r["vec_id"]: r["whitened"] for r in result.rows.collect()}
    assert sorted(got) == list(range(320)) and result.n == 320
    own = np.array([got[i] for i in range(320)])
    assert own.shape == (320, 6) and result.identity_error < 1e-9
    centred = data - data.mean(axis=0)
    variance, directions = np.linalg.eigh(centred.T @ centred / 320)
    variance, directions = variance[::-1], directions[:, ::-1]
    want = centred @ directions[:, :6] / np.sqrt(variance[:6])
    assert np.allclose(own * np.sign((own * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(result.explained, variance[:6] / variance.sum())


def test_whitening_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0], 0, 0)], [(1, [1.0, 2.0], 0, 0)] * 3):
        result = whitening.whiten(vectors(spark, rows), "vec_id", "embedding")
        assert [r["whitened"] or [] for r in result.rows.collect()] == [[]] * len(rows)
        assert result.n == len(rows) and result.identity_error is None
