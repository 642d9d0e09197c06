"""Links and components equal brute force over all pairs."""

import math

import numpy as np
import pytest

from basketlens.llm import similar_vectors as sv


def brute_force(rows: list[tuple[int, list | None]]) -> dict[int, tuple[int, int]]:
    good = [(i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = {i: (0, i) for i, _ in rows}
    for length in {len(v) for _, v in good}:
        ids = np.array([i for i, v in good if len(v) == length])
        x = np.array([v for _, v in good if len(v) == length], float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        link = x @ x.T >= 0.95
        low = ids.copy()
        while True:
            new = np.array([low[row].min() for row in link])
            if (new == low).all():
                break
            low = new
        out |= {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, link.sum(1), low)}
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_vectors(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = {r.vec_id: (r.n_links, r.component_id) for r in sv.embedding_components(spark, data_dir).collect()}
    assert got == brute_force(rows)


def test_groups_split_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(sv, "BLOCK", 40)
    draw = np.random.default_rng(1)
    base = draw.normal(size=(5, 20))
    rows = [(i, (base[i % 5] + draw.normal(0, 0.12 + 0.05 * (i % 3), 20)).tolist()) for i in range(500)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 20), (2003, [float("nan")] * 20), (2004, [None] * 20), (2005, [1.0, 2.0]), (2006, [2.0, 4.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, kept int")
    result = sv.similar_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in result} == brute_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in result) and len(result) == len(rows)
    assert sv.similar_vectors(table.limit(0)).count() == 0


def test_no_list_with_a_link_is_left_out():
    """Vectors with few effective dimensions, whose near copies differ in the directions that part the lists."""
    draw = np.random.default_rng(4)
    base = draw.normal(size=(1000, 8))
    x = sv.unit(np.vstack([base, base + draw.normal(0, 0.28, base.shape)]) @ draw.normal(size=(8, 256)))
    index = sv.VectorIndex(x, 23, 3, 0.95)
    home = sv.nearest(x, index.centres)
    a, b = np.nonzero(x @ x.T >= 0.95)
    visited = index.probes(x, home)
    assert (home[a] != home[b]).any() and (visited[a, home[b]] | visited[b, home[a]]).all()
    looks = index.beyond(x[a], home[a], home[b]) <= index.beyond(x[b], home[b], home[a])
    assert visited[a, home[b]][looks].all()


@pytest.mark.parametrize("dim,rank", [(64, 64), (256, 16), (768, 32)])
def test_recall_of_near_copies(dim, rank):
    """Copies just within the limit, that differ like the vectors themselves do, are looked for in the right list."""
    draw = np.random.default_rng(dim)
    basis = draw.normal(size=(rank, dim)) / np.arange(1, rank + 1)[:, None] ** 0.5
    x, other = (sv.unit(draw.normal(size=(4000, rank)) @ basis) for _ in range(2))
    aside = sv.unit(other - (other * x).sum(1, keepdims=True) * x)
    copies = 0.951 * x + np.sqrt(1 - 0.951**2) * aside
    index = sv.VectorIndex(x, 127, 3, 0.95)
    home, away = sv.nearest(x, index.centres), sv.nearest(copies, index.centres)
    there = np.take_along_axis(index.probes(x, home), away[:, None], 1)[:, 0]
    back = np.take_along_axis(index.probes(copies, away), home[:, None], 1)[:, 0]
    looks = index.beyond(x, home, away) < index.beyond(copies, away, home)
    recall = np.where(looks, there, back).mean()
    assert recall > 0.999
