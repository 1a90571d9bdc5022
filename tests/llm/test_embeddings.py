import numpy as np
import pytest

from blotter.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, node string"


def plain_links(rows):
    """Links and least member of each group, from all pairs."""
    good = {i: np.array(x, np.float32).astype(float) for i, x, _ in rows
            if x is not None and None not in x and np.isfinite(np.array(x, float)).all() and np.any(x)}
    ids = list(good)
    x = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    links = x @ x.T >= 0.95
    np.fill_diagonal(links, False)
    least = np.array(ids)
    for _ in range(len(ids)):
        new = np.minimum(least, np.where(links, least, 1 << 60).min(1))
        if (new == least).all():
            break
        least = new
    found = {i: (int(n), int(c)) for i, n, c in zip(ids, links.sum(1), least)}
    return {i: found.get(i, (0, i)) for i, _, _ in rows}


@pytest.mark.parametrize("block", [64, 7])
def test_links_equal_those_of_all_pairs(spark, block):
    random = np.random.default_rng(8)
    base = random.normal(size=(40, 16))
    near = [v + random.normal(size=16) * 0.04 for v in base[:12] for _ in range(4)]
    chain = [np.append([np.cos(a), np.sin(a)], np.zeros(14)) for a in np.arange(0, 2, 0.2)]  # only neighbours link
    rows = [(i, [float(c) for c in np.float32(v)], "x") for i, v in enumerate([*base, *near, *chain, *([base[0]] * 30)])]
    rows += [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [None] + [1.0] * 15, "x"), (904, [float("inf")] * 16, "x")]
    got = {row.vec_id: row for row in embeddings.link_vectors(spark.createDataFrame(rows, SCHEMA), block=block, reach=40.0).collect()}
    assert {i: (row.n_links, row.component_id) for i, row in got.items()} == plain_links(rows)
    assert all(row.kept == (i == row.component_id) for i, row in got.items())


def test_pairs_at_the_threshold_are_found_in_most_cells(spark):
    random = np.random.default_rng(9)
    x = random.normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = random.normal(size=x.shape)
    side -= (side * x).sum(1, keepdims=True) * x
    near = 0.955 * x + np.sqrt(1 - 0.955**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    rows = [(i, v, "x") for i, v in enumerate(np.concatenate([x, near]).tolist())]
    got = embeddings.link_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).agg({"n_links": "sum"}).first()[0]
    true = sum(n for n, _ in plain_links(rows).values())
    assert 0.97 * true <= got <= true


def test_no_vectors(spark):
    assert embeddings.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    (only,) = embeddings.link_vectors(spark.createDataFrame([(5, None, "x")], SCHEMA)).collect()
    assert (only.n_links, only.component_id, only.kept) == (0, 5, True)
