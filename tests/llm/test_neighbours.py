import numpy as np

from cardrisk.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, score double, leaf int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 0.5, 2) for i, v in vectors], SCHEMA)


def exact(vectors, query, k):
    own = np.array(vectors[query], np.float32).astype(float)
    scores = [(-float(own @ np.array(v, np.float32).astype(float)), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_recall_against_all_vectors_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(rng.standard_normal((4000, 16)) * rng.uniform(0.5, 2, (4000, 1)))}
    data = table(spark, vectors.items())
    found = nearest(data, data.where("vec_id % 50 = 0"), 10).collect()
    hits = 0
    for query in range(0, 4000, 50):
        rows = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in rows] == list(range(1, 11))
        best = dict(exact(vectors, query, 10))
        hits += len(best.keys() & {r[1] for r in rows})
        assert all(abs(best[i] - score) < 1e-9 for _, i, score in rows if i in best)
    assert hits / 800 >= 0.9


def test_copies_odd_vectors_and_small_tables(spark):
    vectors = {i: [1.0, 2.0] for i in range(100, 300)} | {1: [0.5, 0.5], 2: [-1.0, 0.0]}
    odd = {3: None, 4: [0.0, 0.0], 5: [1.0, None], 6: [float("nan"), 1.0], 7: [float("inf"), 1.0], 8: [1.0]}
    data = table(spark, (vectors | odd).items())
    found = nearest(data, data.where("vec_id in (1, 3, 5, 8, 250)"), 5).orderBy("query_id", "rank").collect()
    for query in (1, 250):
        assert [(r.vec_id, r.score) for r in found if r.query_id == query] == exact(vectors, query, 5)
    assert len(found) == 10
    few = data.where("vec_id < 3 or vec_id = 100")
    assert nearest(few, few, 20).count() == 6
    assert nearest(data.limit(0), data.limit(0), 20).collect() == []
