"""Made-up documents with the odd rows that every operator must bear."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key int, n int"


def words(random_: random.Random, n: int) -> list[str]:
    return ["".join(random_.choices("abcdefgh", k=random_.randint(2, 6))) for _ in range(n)]


def documents(seed: int = 1) -> list[tuple]:
    """(doc_id, text) with copies, near copies, shared passages, blank, short and long texts."""
    r = random.Random(seed)
    passage = words(r, 70)
    texts = [words(r, r.choice([3, 30, 120, 300])) for _ in range(30)]
    for i in (3, 7, 11, 20):
        texts[i] = texts[i] + passage + words(r, 5)
    base = words(r, 200)
    for step in (0, 3, 5, 60):
        near = list(base)
        for at in range(step, step * 4, 3):
            near[at % 200] = "changed"
        texts.append(near)
    texts += [texts[3], texts[3], ["one"], ["one"], passage[:55], ["same"] * 130, ["same"] * 90]
    rows = [(i * 2, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(1, None), (3, ""), (5, " \n\t "), (7, "  Ünï code  漢字 \x0b x "), (9, " ".join(words(r, 20_000)))]
    r.shuffle(rows)
    return rows


def frame(spark: SparkSession, rows: list[tuple], repeated: bool = True) -> DataFrame:
    """The documents with columns whose names operators use themselves, a repeated row, and
    two rows without an id."""
    if repeated and rows:
        rows = [*rows, rows[0], (None, rows[1][1]), (None, None)]
    data = [(i, t, None if n % 5 == 0 else "xx", f"org{n % 3}/repo{n % 4}", None, "other", n, -1)
            for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(3)
