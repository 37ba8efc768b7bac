import numpy as np

from stationlake.llm import cover_tree
from stationlake.llm.cover_tree import near_vectors


def brute_force(rows, cosine):
    ids = [r[0] for r in rows]
    links, root = dict.fromkeys(ids, 0), {i: i for i in ids}
    find = lambda i: i if root[i] == i else find(root[i])
    usable = [(i, np.array(v, float), k) for i, v, k in rows if v and k is not None and None not in v and np.isfinite(v).all() and any(v)]
    for n, (i, a, k) in enumerate(usable):
        for j, b, other in usable[:n]:
            if k == other and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                links[i] += 1
                links[j] += 1
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (links[i], find(i)) for i in ids}


def test_links_and_classes_match_all_pairs(spark):
    """Scattered vectors, tight and loose groups, copies and odd rows."""
    rng = np.random.default_rng(2)
    vectors = [rng.standard_normal(8) for _ in range(150)]
    for spread, n in ((0.02, 150), (0.12, 120), (0.3, 60)):
        centre = rng.standard_normal(8)
        vectors += [centre + spread * rng.standard_normal(8) for _ in range(n)]
    vectors += [vectors[3]] * 5 + [vectors[200]] * 4 + [2 * vectors[200]]
    rows = [(int(i), [float(x) for x in v], int(n % 7 == 0)) for n, (i, v) in enumerate(zip(rng.permutation(len(vectors)), vectors, strict=True))]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0], [1.0, 2.0], [1e-200] * 8, [1e200] * 8]
    rows += [(9000 + i, v, 1) for i, v in enumerate(odd)] + [(9100, rows[0][1], None), (9101, rows[0][1], None)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, first int")
    expected = brute_force([r for r in rows if r[0] not in (9008, 9009)], 0.93)
    for per_cell in (4096, 30):
        found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(df, per_cell=per_cell).collect()}
        assert found.pop(9008) == (1, 9008) and found.pop(9009) == (1, 9008)  # lengths do not matter
        assert found == expected
    assert near_vectors(df.where("false")).count() == 0


def test_both_sides_of_a_comparison_are_bounded(spark, monkeypatch):
    """Scattered vectors of one label, all within reach of every cell."""
    link = cover_tree._link

    def bounded(cosine):
        run = link(cosine)

        def checked(frame):
            assert len(frame) <= 200, len(frame)
            return run(frame)

        return checked

    monkeypatch.setattr(cover_tree, "_link", bounded)
    vectors = np.random.default_rng(4).standard_normal((1000, 32))
    df = spark.createDataFrame([(i, [float(x) for x in v], 1) for i, v in enumerate([*vectors, vectors[0] + 0.01])], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(df, per_cell=30).collect()}
    assert found == {i: (int(i in (0, 1000)), i % 1000) for i in range(1001)}
