import numpy as np
import pytest

from panelcast.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, id bigint, filter string"


def _expected(rows, least):
    ok = [r for r in rows if r[1] and r[2] is not None and all(v is not None and np.isfinite(v) for v in r[1]) and any(r[1])]
    links = {r[0]: set() for r in rows}
    for i, a in enumerate(ok):
        for b in ok[:i]:
            if a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = (np.float32(v[1]).astype(float) for v in (a, b))
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    links[a[0]].add(b[0])
                    links[b[0]].add(a[0])
    component = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            if (v := todo.pop()) not in component:
                component[v] = start
                todo += links[v]
    return {v: (len(links[v]), component[v]) for v in links}


@pytest.mark.parametrize("block", [7, 2048])
def test_links_equal_brute_force(spark, block):
    draw = np.random.default_rng(4)
    rows = []
    for group in range(25):
        centre = draw.standard_normal(64)
        for _ in range(12):
            noise = draw.standard_normal(64) * draw.choice([0.05, 0.15, 0.25])
            rows.append([len(rows), (centre + noise).tolist(), group % 4, 0, "f"])
    rows += [[len(rows) + i, list(rows[3][1]), rows[3][2], 0, "f"] for i in range(15)]  # copies
    odd = [None, [], [0.0] * 64, [None, *[1.0] * 63], [float("nan"), *[1.0] * 63], [float("inf"), *[1.0] * 63], [1.0, 2.0], [2.0, 4.0]]
    rows += [[1000 + i, v, 1, 0, "f"] for i, v in enumerate(odd)] + [[2000, rows[0][1], None, 0, "f"]]
    got = vectors.link_vectors(spark.createDataFrame(rows, SCHEMA), least=0.93, block=block).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == _expected(rows, 0.93)


def _pairs(draw, count, dimensions, cosine):
    """Random unit vectors, each with another at the given cosine."""
    x = vectors._unit(draw.standard_normal((count, dimensions)))
    side = draw.standard_normal((count, dimensions))
    side = vectors._unit(side - (side * x).sum(axis=1, keepdims=True) * x)
    return x, cosine * x + np.sqrt(1 - cosine**2) * side


@pytest.mark.parametrize("dimensions", [2, 3, 16, 64, 300])
@pytest.mark.parametrize("count", [100, 100_000])
def test_filters_let_nearly_all_close_pairs_meet(dimensions, count):
    words = vectors.code_words(count)
    x, y = (vectors.exceeding_filters(v, words, 0.93) for v in _pairs(np.random.default_rng(8), 2000, dimensions, 0.93))
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(x, y)]) > 0.99


def test_comparisons_grow_with_the_vectors_not_their_square():
    def comparisons(count):
        x = np.random.default_rng(5).standard_normal((count, 64))
        sizes = np.unique(np.concatenate(vectors.exceeding_filters(x, vectors.code_words(count), 0.93)), return_counts=True)[1]
        return (sizes * (sizes - 1) // 2).sum()

    few, more, many = (comparisons(n) for n in (2000, 8000, 32000))
    assert more < 6 * few and many < 6 * more


def test_no_vectors(spark):
    assert vectors.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
