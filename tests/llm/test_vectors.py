"""Vector operators against brute force, with odd rows among them."""

import numpy as np

from aqflow.llm import ball_tree, vector_pairs
from pyspark.sql import functions as F


def vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 20))
    rows = [(i, (base[i % 40] + rng.normal(size=20) * 0.05 * (i % 4)).astype(float).tolist(), i % 3 if i % 40 else 0) for i in range(400)]
    nan = float("nan")
    rows += [(400, None, 0), (401, [0.0] * 20, 0), (402, [nan] * 20, 0), (403, [None] * 20, 0), (404, rows[0][1], None), (405, rows[0][1], 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), rows


def test_links_and_components_equal_brute_force(spark):
    table, rows = vectors(spark)
    found = {r.vec_id: r for r in vector_pairs.similar_vectors(table, tile=50).collect()}
    good = [r for r in rows if r[0] not in (400, 401, 402, 403, 404)]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels, ids = np.array([r[2] for r in good]), np.array([r[0] for r in good])
    links = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    root = ids
    while ((new := np.minimum(root, np.where(links, root, 10 ** 9).min(axis=1))) != root).any():
        root = new
    assert links.sum() > 100 and len(found) == len(rows)
    assert [(found[i].n_links, found[i].component_id) for i in ids] == list(zip(links.sum(axis=1), root))
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(400, 405))


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_ROWS", 100)
    monkeypatch.setattr(ball_tree, "LEAF", 8)
    table, rows = vectors(spark)
    found = {}
    for r in sorted(ball_tree.top_products(table, F.col("vec_id") % 50 == 0).collect(), key=lambda r: r.rank):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    good = {r[0]: np.floor(np.array(r[1]) * 256).astype(int) for r in rows if r[0] not in (400, 402, 403)}
    assert set(found) == {i for i in good if i % 50 == 0}
    for q, best in found.items():
        want = sorted((-int(v @ good[q]), i) for i, v in good.items() if i != q)[:5]
        assert best == [(-s, i) for s, i in want]


def test_tables_without_usable_vectors_have_no_links(spark):
    rows = [(1, None, "a"), (2, [0.0, 0.0], "a"), (3, [float("nan"), 1.0], "a"), (4, [1.0, 2.0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    assert sorted(map(tuple, vector_pairs.similar_vectors(table).collect())) == [(i, 0, i, True) for i in (1, 2, 3, 4)]
    assert vector_pairs.similar_vectors(table.where("false")).count() == 0
