"""Clustering against plain distances on random vectors, odd rows included."""

from __future__ import annotations

import hashlib

import numpy as np

from chatsieve.llm.centroids import cluster_vectors, nearest, sequency_order, walsh_hadamard


def test_transform_is_exact_and_keeps_distances():
    x = np.random.default_rng(1).integers(-(1 << 20), 1 << 20, (50, 64))
    assert (walsh_hadamard(walsh_hadamard(x)) == 64 * x).all()
    assert ((walsh_hadamard(x) ** 2).sum(axis=1) == 64 * (x**2).sum(axis=1)).all()
    assert sorted(sequency_order(16)) == list(range(16))


def test_search_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(2)
    for spread in (1, 3, 4000):  # small spreads give many ties
        x, c = rng.integers(-spread, spread + 1, (300, 64)), rng.integers(-spread, spread + 1, (17, 64))
        c[9] = c[3]
        x[:20, 4:] = 0
        far = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        number, distance = nearest(walsh_hadamard(x)[:, sequency_order(64)], walsh_hadamard(c)[:, sequency_order(64)])
        assert (number == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def plain_clusters(ids: list[int], x: np.ndarray, clusters: int, rounds: int) -> dict:
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(b"2:%d" % ids[i]).hexdigest())[:clusters]
    c = x[order].copy()
    for r in range(rounds + 1):
        far = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        own = far.argmin(axis=1)
        for k in set(own.tolist()) if r < rounds else ():
            c[k] = x[own == k].sum(axis=0) // (own == k).sum()
    least = far.min(axis=1)
    prints = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in c.tolist()]
    return {i: (k, d, least[own == k].sum(), least.sum(), prints[k]) for i, k, d in zip(ids, own.tolist(), least.tolist())}


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.2, (400, 8)).astype("float32")
    x[100:250] = x[100]  # one very common vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None, "x"), (901, [0.5] * 7, "x"), (902, [0.5] * 7 + [None], "x"), (903, [0.5] * 7 + [float("nan")], "x"), (904, [float("-inf")] * 8, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster string").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in cluster_vectors(spark, table, clusters=12, rounds=3, width=8).collect()}
    assert got == plain_clusters(list(range(400)), np.floor(x.astype(float) * 256).astype(int), 12, 3)
    few = cluster_vectors(spark, table.filter("vec_id < 3"), clusters=12, width=8).collect()
    assert {r["distance"] for r in few} == {0} and len(few) == 3
    assert cluster_vectors(spark, table.limit(0), width=8).count() == 0
