"""Counting words and n-grams for the language model in bounded steps."""

import random

import pyarrow as pa

from pricelens.llm import language_model
from tests.llm import made_up


def test_counts_are_put_together_for_a_few_blocks_at_a_time(monkeypatch):
    r = random.Random(3)
    texts = pa.array([" ".join(made_up.words(r, 30_000)) for _ in range(6)])

    def counted():
        total, most = {}, 0
        for batch in language_model._counted([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            most = max(most, batch.num_rows)
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[row[:2]] = total.get(row[:2], 0) + row[2]
        return total, most

    whole, large = counted()
    monkeypatch.setattr(language_model, "COUNTS_AT_ONCE", 1)
    parts, small = counted()
    assert parts == whole and small < large
