"""Density clustering checked against a brute-force DBSCAN on small point sets built here."""

from __future__ import annotations

import numpy as np
import pytest

from kassa.operators import segments

ZC = [f"z_{c}" for c in segments.CLUSTER_FEATURES]


def _points(seed: int = 3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    blobs = [rng.normal(loc, 0.12, size=(n, 7)) for loc, n in ((0.0, 120), (1.5, 80), (-2.0, 60))]
    chain = np.array([[0.3 * i] + [3.0] * 6 for i in range(40)])     # a long thin cluster
    noise = rng.uniform(-6, 6, size=(40, 7))
    dup = np.repeat(np.array([[4.0] * 7]), 55, axis=0)                # 55 identical customers
    return np.vstack([*blobs, chain, noise, dup])


def _brute_dbscan(x: np.ndarray, ids: np.ndarray, eps: float, min_samples: int):
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    near = d2 <= eps * eps
    core = near.sum(1) >= min_samples
    comp = -np.ones(len(x), dtype=int)
    label = {}
    for i in np.argsort(ids):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], i
            while stack:
                j = stack.pop()
                for k in np.nonzero(near[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = i
                        stack.append(k)
    roots = sorted({ids[c] for c in comp[core]})
    number = {r: n for n, r in enumerate(roots)}
    cluster = np.full(len(x), -1)
    for i in range(len(x)):
        if core[i]:
            cluster[i] = number[ids[comp[i]]]
    for i in range(len(x)):
        if not core[i]:
            nb = [cluster[k] for k in np.nonzero(near[i] & core)[0]]
            cluster[i] = min(nb) if nb else -1
    return cluster, core


@pytest.mark.parametrize("eps,min_samples", [(0.5, 50), (0.45, 10)])
def test_density_clusters_match_brute_force(spark, eps, min_samples):
    x = _points()
    ids = np.random.default_rng(1).permutation(len(x)) * 10 + 5
    rows = [(int(i), *map(float, p)) for i, p in zip(ids, x)]
    df = spark.createDataFrame(rows, ["customer_id", *ZC])
    got = {r["customer_id"]: (r["cluster"], r["is_core"]) for r in
           segments.density_clusters(df, eps, min_samples).collect()}
    cluster, core = _brute_dbscan(x, ids, eps, min_samples)
    expected = {int(i): (int(c), bool(k)) for i, c, k in zip(ids, cluster, core)}
    assert len(set(cluster)) > 2
    assert got == expected


def _crowded_points(seed: int = 8) -> np.ndarray:
    rng = np.random.default_rng(seed)
    tight = rng.normal(0.0, 0.02, size=(300, 7))                      # one crowded cell
    halo = rng.normal(0.0, 0.35, size=(150, 7))                       # sparse cells cut by eps-balls
    twin = rng.normal(0.0, 0.02, size=(120, 7)) + np.array([0.52] + [0.0] * 6)   # a blob just over eps away
    edge = np.array([[0.5 * k / 10] + [0.0] * 6 for k in range(11)])  # a line reaching exactly eps
    return np.vstack([tight, halo, twin, edge])


@pytest.mark.parametrize("eps,min_samples,few", [(0.5, 50, 4096), (0.3, 20, 40), (0.1, 60, 4), (0.5, 400, 10)])
def test_density_clusters_crowded_cells_match_brute_force(spark, eps, min_samples, few, monkeypatch):
    monkeypatch.setattr(segments, "FEW_COMPARISONS", few)  # small limits split the cells several times
    x = _crowded_points()
    ids = np.random.default_rng(2).permutation(len(x)) + 1
    df = spark.createDataFrame([(int(i), *map(float, p)) for i, p in zip(ids, x)], ["customer_id", *ZC])
    got = {r["customer_id"]: (r["cluster"], r["is_core"]) for r in
           segments.density_clusters(df, eps, min_samples).collect()}
    cluster, core = _brute_dbscan(x, ids, eps, min_samples)
    assert got == {int(i): (int(c), bool(k)) for i, c, k in zip(ids, cluster, core)}


def test_two_crowded_cells_are_not_compared_site_by_site(spark, monkeypatch):
    """Two discs of 2,000 sites whose boxes are within eps: 4 million pairs, nearly all settled by smaller boxes."""
    rng = np.random.default_rng(4)
    angle, radius = rng.uniform(0, 2 * np.pi, 4000), 0.05 * np.sqrt(rng.uniform(0, 1, 4000))
    x = np.stack([np.cos(angle), np.sin(angle)], axis=1) * radius[:, None] + np.repeat([[0.0, 0.0], [0.4, 0.4]], 2000, axis=0)
    sites = spark.createDataFrame([(i // 2000, i, p.tolist(), 1) for i, p in enumerate(x)], "g long, site long, v array<double>, w int")
    compared = []
    plain = segments._compared

    def counting(*args):
        seen = plain(*args)
        compared.append(seen.filter("few AND NOT near").count() * segments.FEW_COMPARISONS)
        return seen

    monkeypatch.setattr(segments, "_compared", counting)
    monkeypatch.setattr(segments, "FEW_COMPARISONS", 256)
    pair = spark.createDataFrame([(0, 1, 0, 1)], "u long, v_node long, g long, h long")
    for eps, linked in ((0.455, 0), (0.475, 1)):
        compared.clear()
        found = segments._touching(pair, sites.drop("w"), sites.withColumnRenamed("g", "h"), eps, 2).count()
        assert found == linked and len(compared) > 1 and sum(compared) < 400_000


@pytest.mark.parametrize("apart", [0.0, 1.6])
def test_few_pairs_of_cells_are_compared_in_thin_clusters(spark, apart, monkeypatch):
    """Two thin clouds in many blocks: their sites are linked within blocks, not by pairs of nearby cells."""
    rng = np.random.default_rng(6)
    x = rng.normal(0.0, 0.2, size=(1200, 7))
    x[600:, 0] += apart
    ids = rng.permutation(len(x)) + 1
    df = spark.createDataFrame([(int(i), *map(float, p)) for i, p in zip(ids, x)], ["customer_id", *ZC])
    compared = []
    plain = segments._compared

    def counting(pairs, *args):
        compared.append(pairs.count())
        return plain(pairs, *args)

    monkeypatch.setattr(segments, "_compared", counting)
    monkeypatch.setattr(segments, "BLOCK_SITES", 200, raising=False)
    got = {r["customer_id"]: (r["cluster"], r["is_core"]) for r in segments.density_clusters(df, 0.5, 10).collect()}
    cluster, core = _brute_dbscan(x, ids, 0.5, 10)
    assert got == {int(i): (int(c), bool(k)) for i, c, k in zip(ids, cluster, core)}
    assert sum(compared) < len(x)


def test_scale_features_constant_and_null_columns(spark):
    rows = [(1, 10.0, None), (2, 10.0, 4.0), (3, 10.0, 8.0)]
    df = spark.createDataFrame(rows, "customer_id long, total_revenue double, avg_order_value double")
    out = {r["customer_id"]: r for r in segments.scale_features(df, ("total_revenue", "avg_order_value")).collect()}
    assert all(out[i]["z_total_revenue"] == 0.0 for i in out)
    vals = np.array([0.0, 4.0, 8.0])
    z = (vals - vals.mean()) / vals.std()
    assert [out[i]["z_avg_order_value"] for i in (1, 2, 3)] == pytest.approx(list(z))


def test_noise_groups_nearest_own_mean(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(c, 0.3, size=(30, 7)) for c in (-3.0, 0.0, 3.0)])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)], ["customer_id", *ZC])
    groups = {r["customer_id"]: r["group"] for r in segments.noise_groups(df).collect()}
    labels = np.array([groups[i] for i in range(len(x))])
    means = {g: x[labels == g].mean(0) for g in set(labels)}
    assert len(means) == 3
    for i, p in enumerate(x):
        own = ((p - means[labels[i]]) ** 2).sum()
        assert all(own <= ((p - m) ** 2).sum() + 1e-12 for m in means.values())


def test_customer_segments_numbers_noise_after_clusters(spark):
    clusters = spark.createDataFrame([(1, 0, True), (2, 1, True), (3, -1, False), (4, -1, False)],
                                     "customer_id long, cluster int, is_core boolean")
    scaled = spark.createDataFrame([(i, *([float(i)] * 7)) for i in (1, 2, 3, 4)], ["customer_id", *ZC])
    seg = {r["customer_id"]: r["segment"] for r in segments.customer_segments(clusters, scaled).collect()}
    assert seg[1] == 0 and seg[2] == 1
    assert {seg[3], seg[4]} == {2, 3}
