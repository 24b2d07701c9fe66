import numpy as np

from vidpulse.llm import vector_dedup
from vidpulse.llm.vector_dedup import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows):
    valid = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    units = np.array([r[1] for r in valid], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in valid])
    links = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    group = np.array([r[0] for r in valid])
    while True:
        least = np.where(links, group, 10**9).min(axis=1)
        if (least == group).all():
            break
        group = least
    found = {r[0]: (n - 1, int(g)) for r, n, g in zip(valid, links.sum(axis=1).tolist(), group)}
    return sorted((r[0], *found.get(r[0], (0, r[0])), found.get(r[0], (0, r[0]))[1] == r[0]) for r in rows)


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = []
    for size, noise in ((1, 0), (300, 0), (1, 0), (60, 0.02), (40, 0.05), (30, 0.06), (5, 0.01), (3, 0.0)):
        centres = rng.standard_normal((150 if size == 1 else 3, 32))
        for centre in centres:
            unit = centre / np.linalg.norm(centre)
            for _ in range(size if size < 300 else 40):
                rows.append((unit + noise * rng.standard_normal(32)).tolist())
    rows = [(i, v, i % 2 if i % 50 else None) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32]
    rows += [(5000 + i, v, 1) for i, v in enumerate(odd)]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 ball", "2 node")).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_large_loose_group(spark):
    """All link with each other, but hardly any two are close enough to share a ball."""
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(64)
    group = centre / np.linalg.norm(centre) + 0.23 / 8 * rng.standard_normal((2500, 64))
    rows = [(i, v, 1) for i, v in enumerate([*group.tolist(), *rng.standard_normal((300, 64)).tolist()])]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_pairs_that_the_descent_misses(spark, monkeypatch):
    """One dense group has most of the links, so the many pairs hardly count among all links."""
    monkeypatch.setattr(vector_dedup, "ATTEMPTS", 1)
    monkeypatch.setattr(vector_dedup, "PROJECTIONS", 1)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((1001, 64))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    rows = np.concatenate([np.repeat(centres[:1], 45, axis=0), np.repeat(centres[1:], 2, axis=0)])
    rows += 0.2 / 8 * rng.standard_normal(rows.shape)
    rows = [(i, v, 1) for i, v in enumerate(rows.tolist())]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_few_pairs_among_many_vectors(spark):
    """So few near copies that a sample of the vectors holds none of them."""
    rng = np.random.default_rng(8)
    rows = rng.standard_normal((20_000, 64))
    rows[10_000:10_008] = rows[:8] + 0.1 * rng.standard_normal((8, 64))
    found = near_vectors(spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows.tolist())], SCHEMA))
    linked = {(r.vec_id, r.n_links, r.component_id) for r in found.where("n_links > 0").collect()}
    assert linked == {(i, 1, i % 10_000) for i in (*range(8), *range(10_000, 10_008))}


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
