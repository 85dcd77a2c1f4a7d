"""Centroid clustering against a plain version in Python's own whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from storelens.llm.centroids import Bisectors, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, vector string, distance double"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, 9, "x", None) for i, v in vectors], SCHEMA)


def plain(vectors, k, rounds, width):
    """Rows as the operator returns them, for ``(id, vector)`` pairs."""
    sound = [
        (i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in vectors
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    centroids = [v for _, v in sorted(sound, key=lambda r: (digest(f"1:{r[0]}"), r[1]))[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for step in range(rounds + 1):
        best = [min((far(v, c), j) for j, c in enumerate(centroids)) for _, v in sound]
        if step == rounds:
            break
        for j in range(len(centroids)):
            own = [v for (_, v), (_, b) in zip(sound, best) if b == j]
            if own:
                centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    inertia = {j: sum(d for d, b in best if b == j) for j in range(len(centroids))}
    return sorted(
        (i, j, d, inertia[j], sum(inertia.values()), digest(",".join(map(str, centroids[j])))) for (i, _), (d, j) in zip(sound, best)
    )


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_clusters_equal_a_plain_version(spark, spread):
    rng = random.Random(3)
    # Coarse values make many ties between centroids.
    vectors = [(i, [round(rng.gauss(i % 5, spread) * 4) / 64 for _ in range(4)]) for i in range(300)]
    vectors += [(7, vectors[7][1]), (300, vectors[0][1]), (301, None), (302, []), (303, [1.0] * 5), (304, [1.0, None, 2.0, 3.0]),
                (305, [float("nan")] * 4), (306, [float("-inf"), 0.0, 0.0, 0.0]), (307, [0.0, -0.0, -0.01, 1e-30])]
    got = cluster_vectors(table(spark, vectors), k=6, width=4)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == plain(vectors, 6, 3, 4)


def test_few_vectors_and_empty_table(spark):
    few = [(5, [0.5, 1.0]), (2, [0.5, 1.0]), (9, [-8.0, 0.0])]
    assert sorted(map(tuple, cluster_vectors(table(spark, few), width=2).collect())) == plain(few, 16, 3, 2)
    assert cluster_vectors(table(spark, [])).count() == 0


def test_huge_components_stay_within_bounds(spark):
    rows = cluster_vectors(table(spark, [(1, [3e38] * 64), (2, [-3e38] * 64), (3, [0.0] * 64)]), k=2).collect()
    assert len(rows) == 3 and all(r["distance"] >= 0 for r in rows)


def test_points_halfway_go_to_the_smaller_number():
    planes = Bisectors(np.array([[4, 0], [0, 0], [2, 2], [0, 0]], dtype=np.int64))
    winner, distance = planes.nearest(np.array([[2, 0], [0, 0], [2, 1], [0, 2]], dtype=np.int64))
    assert winner.tolist() == [0, 1, 2, 1] and distance.tolist() == [4, 0, 1, 4]
