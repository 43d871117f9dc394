import numpy as np

from shoplens.llm.neighbours import nearest_neighbours


def test_neighbours_are_found_and_ties_ordered(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(12, size=1500)] + rng.normal(scale=0.4, size=(1500, 16))).astype(np.float32)
    x[700:1000] = x[0]  # a fifth of all vectors are one
    rows = [(i, v.tolist(), "c") for i, v in enumerate(x)] + [(5, x[5].tolist(), "c")]
    rows += [(9000, None, "c"), (9001, [0.0] * 16, "c"), (9002, [None] * 16, "c"), (9003, [float("nan")] * 16, "c"), (9004, [1.0], "c")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 1500, 50))
    exact, hits = x.astype(float), 0
    for q, found in got.items():
        gap = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        gap[q] = np.inf
        best = np.lexsort((np.arange(len(x)), gap))[:10]
        hits += len(set(best.tolist()) & {v for _, v, _ in found})
        assert [r for r, _, _ in sorted(found)] == list(range(1, 11))
        assert all(abs(s - gap[v]) < 1e-9 for _, v, s in found)
    assert hits >= 0.9 * 10 * len(got)
    assert [v for _, v, _ in sorted(got[0])] == list(range(700, 710))


def test_small_and_empty_tables(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 5)], "vec_id long, embedding array<double>")
    assert nearest_neighbours(vectors, vectors).count() == 12
    assert nearest_neighbours(vectors.limit(1), vectors).count() == 3
    assert nearest_neighbours(vectors.where("false"), vectors).count() == 0
