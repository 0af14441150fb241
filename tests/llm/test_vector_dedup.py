import random

import numpy as np

from tabsynth.llm.components import components
from tabsynth.llm.vector_dedup import near_duplicate_vectors


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    ids = list(range(400))
    rng.shuffle(ids)
    links = [*zip(ids[:60], ids[1:61]), *((ids[100], x) for x in ids[101:160]), *zip(ids[200:220], [*ids[201:220], ids[200]]), (ids[300], ids[300]), (ids[1], ids[0])]
    links += [(rng.choice(ids[320:]), rng.choice(ids[320:])) for _ in range(60)]
    got = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert got == smallest_reachable(nodes, [x for x in links if x[0] != x[1]])


def test_same_as_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    near = [b + rng.normal(size=16) * s for b in base[:20] for s in (0.1, 0.2, 0.3)]
    vectors = [v.tolist() for v in [*base, *near, base[0], base[0], base[1] * 3]]
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0], [0.0] * 16]
    rows = [(1000 - i, v, i % 3, 7) for i, v in enumerate(vectors)]
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(i, j) for i in unit for j in unit if i != j and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9]
    label = smallest_reachable([r[0] for r in rows], links)
    want = sorted((i, sum(a == i for a, _ in links), label[i], label[i] == i) for i, *_ in rows)
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key int, cell int").repartition(3)
    for block_rows in (1024, 16):
        assert sorted(map(tuple, near_duplicate_vectors(docs, block_rows=block_rows).collect())) == want


def test_finds_every_link_across_many_cells(spark):
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    base = unit(rng.normal(size=(3000, 16)))
    aside = rng.normal(size=base.shape)
    aside = unit(aside - (aside * base).sum(1, keepdims=True) * base)
    cosine = rng.uniform(0.901, 0.95, size=(3000, 1))
    vectors = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * aside])
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    want = ((vectors @ vectors.T) >= 0.9).sum(1) - 1
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(rows).collect()}
    assert want.min() >= 1
    assert got == dict(enumerate(want.tolist()))


def test_lengths_of_any_size(spark):
    rows = [(i, [x * scale, scale]) for i, (x, scale) in enumerate([(0.0, 1e-200), (0.1, 1e200), (0.1, 1.0), (-9.0, 1e-300), (-9.1, 1e300)])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3)}


def test_finds_the_links_of_real_embeddings(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet")
    data = rows.toPandas()
    unit = np.stack(data.embedding).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = ((unit @ unit.T) >= 0.9).sum() - len(unit)
    got = near_duplicate_vectors(rows).agg({"n_links": "sum"}).first()[0]
    assert got == want


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
