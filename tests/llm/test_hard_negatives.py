"""Hard negatives against a plain search on small made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from signalyard.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, tile int, score string"


def by_hand(rows, positives, negatives):
    whole = {}
    for i, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[i] = ([math.floor(256 * x) for x in vector], label)
    found = []
    for a in (i for i in whole if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(whole[a][0], v)) for i, (v, _) in whole.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if whole[i][1] == whole[a][1]][:positives]:
            near = [i for i in ranked if whole[i][1] != whole[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(a, p, n, i, score[p], score[i]) for n, i in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("size, scale", [(5, 1), (8, 1e6)])
def test_equal_to_a_plain_search(spark, monkeypatch, size, scale):
    monkeypatch.setattr(hard_negatives, "HELD", (40, 40))
    monkeypatch.setattr(hard_negatives, "PAGE", 4)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 60)
    rng = random.Random(size)
    values = [x * scale for x in (-0.5, -0.25, 0.0, 0.125, 0.5, 0.75)]  # exact in single precision, many ties
    centres = [[rng.choice(values) for _ in range(size)] for _ in range(6)]
    rows = []
    for i in range(500):
        vector = list(rng.choice(centres))
        for _ in range(rng.randrange(3)):
            vector[rng.randrange(size)] = rng.choice(values)
        rows.append((i, vector, rng.randrange(4)))
    rows += [(500 + i, centres[0], i % 2) for i in range(150)]  # one very common vector
    rows += [(700, None, 1), (710, [None] * size, 1), (720, [float("nan")] * size, 1), (730, [0.0] * size, 1),
             (740, [float("inf")] * size, 2), (750, centres[1], None)]
    vectors = spark.createDataFrame([(*r, 5, "x") for r in rows], SCHEMA)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, 4, 3)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 4, 3)


def test_small_and_empty_tables(spark):
    def mined(rows):
        return hard_negatives.mine(spark.createDataFrame([(*r, 5, "x") for r in rows], SCHEMA), F.lit(True)).collect()

    assert mined([]) == [] and mined([(1, None, 1)]) == [] and mined([(1, [1.0], 1)]) == []
    assert [tuple(r) for r in mined([(1, [1.0], 1), (2, [1.0], 1), (3, [0.9], 2)])] == [
        (1, 2, 1, 3, 65536, 58880), (2, 1, 1, 3, 65536, 58880)]
