"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from clickcredit.llm import negatives


def _plain(rows):
    usable = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    found = []
    for anchor, (label, mine) in usable.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(mine, other)), i, kind == label) for i, (kind, other) in usable.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            window = [(i, -s) for s, i, same in scored if not same and 80 * -p <= 100 * -s <= 100 * -p][:5]
            found += [(anchor, positive, rank + 1, i, -p, s) for rank, (i, s) in enumerate(window)]
    return sorted(found)


def _mined(spark, rows):
    vectors = spark.createDataFrame(rows, "id long, label int, vector array<float>").withColumn("rank", F.lit("x")).withColumn("across", F.lit(1))
    return sorted(map(tuple, negatives.hard_negatives(vectors.repartition(3), F.col("id") % 10 == 0).collect()))


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    for name, size in {"BLOCK_ROWS": 64, "BLOCK_ANCHORS": 16, "_TILE_ROWS": 40, "_TILE_ANCHORS": 8}.items():
        monkeypatch.setattr(negatives, name, size)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(9)] for _ in range(3)]
    rows = [(i, rng.randrange(3), [float(np.float32(c + rng.gauss(0, 0.5))) for c in rng.choice(centres)]) for i in range(200)]
    rows += [(200 + i, i % 3, [0.5] * 9) for i in range(60)]
    rows += [(300, 1, None), (310, None, [1.0] * 9), (None, 1, [1.0] * 9), (320, 1, [None] * 9), (330, 1, [float("nan")] * 9), (340, 0, [float("inf")] * 9)]
    rows += [(350, 1, []), (360, 2, [1.0, -1.0]), (370, 9, [1.0] * 9), rows[10], rows[20]]
    found = _mined(spark, rows)
    assert found == _plain(rows) and len(found) > 100


def test_results_can_be_counted_and_selected_from(spark):
    vectors = spark.createDataFrame([(i, i % 2, [1.0, i / 100]) for i in range(50)], "id long, label int, vector array<float>")
    found = negatives.hard_negatives(vectors, F.col("id") % 10 == 0)
    ranks = [r["rank"] for r in found.collect()]
    assert found.count() == len(ranks) > 0 and sorted(r[0] for r in found.select("rank").collect()) == sorted(ranks)


def test_no_vectors_give_no_rows(spark):
    assert _mined(spark, []) == [] and _mined(spark, [(1, 1, [1.0]), (2, 1, [1.0])]) == []


def test_strassen_is_exact_for_any_shape():
    rng = np.random.default_rng(1)
    for shape in ((1, 1, 1), (33, 64, 77), (70, 35, 129), (128, 128, 128), (40, 0, 50)):
        a, b = rng.integers(-(1 << 28), 1 << 28, shape[:2]), rng.integers(-(1 << 28), 1 << 28, shape[1:])
        assert (negatives.strassen(a, b) == a @ b).all()
