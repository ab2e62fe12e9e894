import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, anchor int, score string"


def expected_rows(rows, step):
    """All pairs, one anchor at a time."""
    kept = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    result = set()
    for anchor in (i for i in kept if i % step == 0):
        vector, label = kept[anchor]
        scored = [(-sum(a * b for a, b in zip(vector, v, strict=False)), i, own) for i, (v, own) in kept.items() if i != anchor]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, i) for n, i, own in scored if own != label and -80 * p <= -100 * n <= -100 * p]
            result |= {(anchor, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(fits[:5])}
    return result


@pytest.fixture
def vectors():
    """Made-up vectors around a few directions, with ties, copies and rows without use."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(700):
        vector = [0.5] * 8 if i % 9 == 0 else (centres[i % 6] + rng.normal(size=8) / 3).tolist()
        rows.append((i, vector, i % 4, 0, "x"))
    rows += [(700, None, 1, 0, "x"), (710, [1.0, None], 1, 0, "x"), (720, [math.nan] * 8, 1, 0, "x")]
    rows += [(730, [math.inf] * 8, 1, 0, "x"), (740, [1.0] * 8, None, 0, "x"), (None, [1.0] * 8, 1, 0, "x")]
    return rows + [(750, [], 1, 0, "x"), (760, [0.9, 0.1], 1, 0, "x"), rows[10], rows[11]]


def test_negatives_equal_a_comparison_of_all_pairs(spark, vectors, monkeypatch):
    rows, expected = spark.createDataFrame(vectors, SCHEMA), expected_rows(vectors, 10)
    assert len(expected) > 1000
    assert {tuple(r) for r in mining.hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()} == expected
    monkeypatch.setattr(mining, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(mining, "ANCHORS_PER_BLOCK", 30)
    monkeypatch.setattr(mining, "SCORES", 1000)
    found = mining.hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_tables_without_pairs_give_nothing(spark, vectors):
    rows = spark.createDataFrame(vectors, SCHEMA)
    for some in (rows.limit(0), rows.where("vec_id = 0"), rows.where("label = 1")):
        assert mining.hard_negatives(some, F.col("vec_id") % 10 == 0).collect() == []
