import hashlib
import math

import numpy as np

from vidpulse.llm import centroids
from vidpulse.llm.centroids import clustered

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows):
    """Plain k-means in Python integers."""
    points = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
              if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(points, key=lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest())
    centres = [p[1] for p in order[:16]]
    apart = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    for step in range(4):
        found = [min((apart(p, c), n) for n, c in enumerate(centres)) for _, p in points]
        if step < 3:
            members = [[p for (_, p), (_, n) in zip(points, found) if n == c] for c in range(len(centres))]
            centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    total = [sum(d for d, n in found if n == c) for c in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, n, d, total[n], sum(total), digest[n]) for (i, _), (d, n) in zip(points, found))


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 64))
    vectors = [(centres[i % 12] * (i % 3 + 1) + 0.3 * rng.standard_normal(64)).astype(np.float32).tolist() for i in range(700)]
    vectors += [vectors[0]] * 30 + [[0.0] * 64] * 20
    vectors += [None, [], [1.0] * 63, [1.0, None] * 32, [float("nan")] * 64, [float("-inf")] * 64]
    rows = [(i - 5, v, 1) for i, v in enumerate(vectors)]
    found = clustered(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "7 cluster", "array(1) point"))
    assert sorted(map(tuple, found.collect())) == brute_force([r[:2] for r in rows])


def test_few_equal_and_no_vectors(spark):
    rows = [(i, [0.5] * 64, None) for i in range(5)]
    found = clustered(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == brute_force([r[:2] for r in rows])
    assert clustered(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_hold_and_filter():
    """Every true distance lies between the bounds of the apexes, and the bounds rule centroids out."""
    rng = np.random.default_rng(6)
    middles = (rng.standard_normal((16, 64)) * 100).astype(np.int64)
    points = np.repeat(middles, 20, axis=0) + rng.integers(-9, 9, (320, 64))
    simplex = centroids.simplex_of(middles)
    assert len(simplex.pivots) == centroids.PIVOTS
    a, b = simplex.apexes(points)[:, None], simplex.apexes(middles)[None]
    along = ((a - b)[..., :-1] ** 2).sum(axis=2)
    lower, upper = along + (a - b)[..., -1] ** 2, along + (a + b)[..., -1] ** 2
    true = ((points[:, None] - middles) ** 2).sum(axis=2)
    assert (lower <= true + 1e-3).all() and (true <= upper + 1e-3).all()
    assert (lower > upper.min(axis=1, keepdims=True)).mean() > 0.2
