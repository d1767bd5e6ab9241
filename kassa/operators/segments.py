"""Customer segmentation: scaled features, density-based clusters and k-means groups for noise.

``density_clusters`` is exact DBSCAN. Customers with identical feature vectors are collapsed into one
weighted site, and sites are dealt to blocks: boxes that hold a few thousand sites near each other.
The work then stays inside blocks wherever that is enough, so few rows have to meet others:

* a site with ``min_samples`` customers around it in its own block is core. Only the others are sent to
  the other blocks within eps, and so are the border sites that look for a cluster;
* core sites are first linked within blocks, for two sets of blocks with different borders. Groups that
  share a site belong together. This finds nearly all links at a cost that grows with the sites.

Links that both sets of blocks miss lie between groups that are still apart. They are searched among fine
cells of side eps / 3, which are parts of larger cells, like a tree. Each cell holds sites of one group.
A pair of cells is dropped if the boxes around its sites are more than eps apart. Pairs left at the
bottom are settled by their boxes where possible, and are otherwise replaced by the pairs of their
parts, down to so few sites that they are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.components import connected_components
from kassa.operators.customers import rank_ascending
from kassa.session import ensure_checkpoint_dir
from kassa.operators.values import with_values

# The seven behaviour features the segmentation works on.
CLUSTER_FEATURES = (
    "total_revenue", "avg_order_value", "avg_products_per_order", "avg_purchase_interval",
    "purchase_regularity", "seasonal_concentration", "lifetime_value_rate",
)
EPS = 0.5
MIN_SAMPLES = 50
NOISE_GROUPS = 3
SEED = 42


def scale_features(features: DataFrame, cols: tuple[str, ...] = CLUSTER_FEATURES) -> DataFrame:
    """z = (x − mean) / population deviation per column, nulls as 0; a constant column gives 0."""
    filled = features.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    stats = filled.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    return filled.transform(with_values, stats).select("customer_id", *[
        F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0))
        .alias(f"z_{c}") for c in cols])


def _z_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("z_")]


# Fine cells per eps along each axis: a fine cell's diagonal is sqrt(d) / 3 · eps, below eps for d ≤ 8.
FINE_SPLIT = 3
# Comparisons of single sites for one pair of groups at most; larger pairs are split into their parts.
FEW_COMPARISONS = 4096
# Larger blocks of sites are split.
BLOCK_SITES = 4096
# Where the first split of all sites is, as a share of them, for each of the two sets of blocks.
FIRST_SPLITS = (0.5, 0.3)


def _sum_sq(terms: list[F.Column]) -> F.Column:
    """Σ t², added in axis order (the order a point-by-point check uses)."""
    total = F.lit(0.0)
    for t in terms:
        total = total + t * t
    return total


def _point_sq(a: str, b: str, d: int) -> F.Column:
    """Squared Euclidean distance of two d-element array columns."""
    return _sum_sq([F.col(a)[i] - F.col(b)[i] for i in range(d)])


def _box_gap_sq(a: str, b: str, d: int) -> F.Column:
    """Squared smallest distance between boxes ``a`` and ``b`` (columns ``{a}_lo``, ``{a}_hi``, ...)."""
    return _sum_sq([F.greatest(F.lit(0.0), F.col(f"{b}_lo")[i] - F.col(f"{a}_hi")[i],
                               F.col(f"{a}_lo")[i] - F.col(f"{b}_hi")[i]) for i in range(d)])


def _box_span_sq(a: str, b: str, d: int) -> F.Column:
    """Squared largest distance between a point of box ``a`` and a point of box ``b``."""
    return _sum_sq([F.greatest(F.col(f"{b}_hi")[i] - F.col(f"{a}_lo")[i], F.col(f"{a}_hi")[i] - F.col(f"{b}_lo")[i])
                    for i in range(d)])


def _bounds(d: int, prefix: str) -> list[F.Column]:
    """Aggregates: the per-axis minimum and maximum of ``v`` as two arrays."""
    return [F.array(*[F.min(F.col("v")[i]) for i in range(d)]).alias(f"{prefix}_lo"),
            F.array(*[F.max(F.col("v")[i]) for i in range(d)]).alias(f"{prefix}_hi")]


def _in_blocks(sites: DataFrame, d: int, first_split: float) -> DataFrame:
    """``sites`` with their ``block``: boxes of at most ``BLOCK_SITES`` sites.

    Every larger block is split in four, at the middle of its two widest axes, until none is left."""
    placed, share = sites.withColumn("block", F.lit(0).cast("long")), first_split
    while True:
        axes = []
        for i in range(d):
            x = F.col("v")[i]
            low, high, middle = F.min(x), F.max(x), F.percentile_approx(x, share, 100)
            # Sites above the cut are split off, so it has to lie below the largest value.
            cut = F.when(middle < high, middle).when(F.avg(x) < high, F.greatest(low, F.avg(x))).otherwise(low)
            axes.append(F.struct((low < high).alias("splits"), F.stddev_pop(x).alias("width"), F.lit(i).alias("axis"), cut.alias("cut")))
        cuts = placed.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.array(*axes), asc=False).alias("cuts")) \
            .filter(F.col("n") > BLOCK_SITES).select("block", "cuts").checkpoint()
        if cuts.isEmpty():
            return placed
        above = [F.coalesce((F.get("v", F.get("cuts", F.lit(k))["axis"]) > F.get("cuts", F.lit(k))["cut"]).cast("long"), F.lit(0))
                 for k in range(2)]
        placed = placed.join(F.broadcast(cuts), "block", "left") \
            .withColumn("block", F.when(F.col("cuts").isNull(), F.col("block")).otherwise(
                F.xxhash64("block", *above))).drop("cuts")
        share = 0.5


def _within(a: np.ndarray, b: np.ndarray, eps: float) -> Iterator[np.ndarray]:
    """For some rows of ``a`` at a time: which rows of ``b`` are within eps of each."""
    for start in range(0, len(a), 256):
        some = a[start:start + 256]
        total = np.zeros((len(some), len(b)))
        for i in range(a.shape[1]):
            total += np.square(some[:, i, None] - b[None, :, i])
        yield total <= eps * eps


def _around(held: DataFrame, asked: DataFrame, eps: float, how: str) -> DataFrame:
    """``(site, n)``: the sum (``how`` "sum") or minimum ("min") of ``n`` over the rows of ``held`` (block, v, n)
    within eps of each row of ``asked`` (block, site, v) in its block; no row where there are none.

    A block's held rows come first and stay in memory; the rows asked for stream past them."""
    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, points, values = None, None, None
        for batch in batches:
            for (key, is_asked), rows in batch.groupby(["block", "is_asked"]):
                v = np.stack(rows["v"])
                if key != block:
                    block, points, values = key, v[:0], np.empty(0, dtype="int64")
                if not is_asked:
                    points, values = np.concatenate([points, v]), np.concatenate([values, rows["n"]])
                elif len(points):
                    found = [(near.any(axis=1), near @ values if how == "sum" else
                              np.where(near, values, np.iinfo("int64").max).min(axis=1)) for near in _within(v, points, eps)]
                    some, n = (np.concatenate(x) for x in zip(*found))
                    yield pd.DataFrame({"site": rows["site"].to_numpy()[some], "n": n[some]})

    rows = held.select("block", F.lit(False).alias("is_asked"), F.lit(0).cast("long").alias("site"), "v", F.col("n").cast("long")) \
        .unionByName(asked.select("block", F.lit(True).alias("is_asked"), "site", "v", F.lit(0).cast("long").alias("n")))
    found = rows.repartition("block").sortWithinPartitions("block", "is_asked").mapInPandas(answer, "site long, n long")
    return found.groupBy("site").agg((F.sum if how == "sum" else F.min)("n").alias("n"))


def _sent(asked: DataFrame, held: DataFrame, eps: float, d: int) -> DataFrame:
    """``asked`` (site, v, home) once for each block of ``held`` within eps, other than its home."""
    boxes = held.groupBy("block").agg(*_bounds(d, "h"))
    point = asked.select("site", "v", "home", F.col("v").alias("g_lo"), F.col("v").alias("g_hi"))
    return point.join(F.broadcast(boxes), (_box_gap_sq("g", "h", d) <= F.lit(eps * eps)) & ~F.col("block").eqNullSafe(F.col("home"))) \
        .select("block", "site", "v")


def _block_groups(core: DataFrame, eps: float) -> DataFrame:
    """``(site, part)`` of core sites (block, site, v): the linked group within the block, named by its smallest site."""
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("site")
        v, part = np.stack(rows["v"]), np.full(len(rows), -1)
        for first in range(len(rows)):
            reached = np.array([first]) if part[first] < 0 else np.empty(0, dtype=int)
            while len(reached):
                part[reached] = first
                left = np.flatnonzero(part < 0)
                near = np.zeros(len(left), dtype=bool)
                for some in _within(v[reached], v[left], eps):
                    near |= some.any(axis=0)
                reached = left[near]
        site = rows["site"].to_numpy()
        return pd.DataFrame({"site": site, "part": site[part]})

    return core.select("block", "site", "v").groupBy("block").applyInPandas(linked, "site long, part long")


def _near_cells(cells: DataFrame, eps: float, d: int) -> DataFrame:
    """Directed pairs ``(g, h)`` of fine cells with different labels whose point boxes come within eps.

    Found from the top of a tree: a pair of large cells within eps is replaced by the pairs of their
    parts within eps, down to the fine cells. A larger cell also holds one label only, so the boxes of
    separate groups stay apart. It is named by a hash of its label and index. A collision only adds
    candidates and loses none."""
    reach = cells.agg(F.max(F.array_max(F.transform("index", F.abs)))).first()[0] or 0
    scales = [1]
    while scales[-1] <= reach:
        scales.append(scales[-1] * 2)
    names = {n: _scaled_index(n) if n > 1 else F.col("cell") for n in scales}
    pairs = cells.sparkSession.range(1).select(F.lit(0).cast("long").alias("g"), F.lit(0).cast("long").alias("h"))
    above = F.lit(0).cast("long")
    for n in reversed(scales):
        parts = cells.groupBy(above.alias("in"), names[n].alias("part"), "label").agg(*_hull(d)).checkpoint()
        one, two = (parts.select(F.col("in").alias(x), *[F.col(c).alias(f"{x}_{c}") for c in ("part", "lo", "hi", "label")])
                    for x in "gh")
        pairs = pairs.join(one, "g").join(two, "h").filter("g_label <> h_label") \
            .filter(_box_gap_sq("g", "h", d) <= F.lit(eps * eps)) \
            .select(F.least("g_part", "h_part").alias("g"), F.greatest("g_part", "h_part").alias("h")).distinct().checkpoint()
        if pairs.isEmpty():
            break
        above = names[n]
    return pairs.unionByName(pairs.select(F.col("h").alias("g"), F.col("g").alias("h")))


def _scaled_index(n: int) -> F.Column:
    """A hash of the label and the index of the cell ``n`` times as wide that holds a fine cell."""
    return F.xxhash64("label", F.transform("index", lambda i: F.floor(i / F.lit(n))))


def _hull(d: int) -> list[F.Column]:
    """Aggregates: the box around the boxes ``g_lo`` to ``g_hi``."""
    return [F.array(*[F.min(F.col("g_lo")[i]) for i in range(d)]).alias("lo"),
            F.array(*[F.max(F.col("g_hi")[i]) for i in range(d)]).alias("hi")]


def _compared(pairs: DataFrame, left: DataFrame, right: DataFrame, eps: float, d: int) -> DataFrame:
    """``pairs`` of groups (g, h) whose boxes come within eps. ``near``: all of g is within eps of all of
    h. ``few``: so few sites that they can be compared one by one."""
    one = left.groupBy("g").agg(F.count(F.lit(1)).alias("n_g"), *_bounds(d, "g"))
    two = right.groupBy("h").agg(F.count(F.lit(1)).alias("n_h"), F.sum("w").alias("w_h"), *_bounds(d, "h"))
    return pairs.join(one, "g").join(two, "h").filter(_box_gap_sq("g", "h", d) <= F.lit(eps * eps)).select(
        *pairs.columns, "w_h", (_box_span_sq("g", "h", d) <= F.lit(eps * eps)).alias("near"),
        (F.col("n_g") * F.col("n_h") <= FEW_COMPARISONS).alias("few")).checkpoint()


def _parts(members: DataFrame, name: str, pairs: DataFrame, side: float) -> DataFrame:
    """The members of the groups still in ``pairs``, with the part of the group that holds them: a cell
    of width ``side``, named by its smallest site."""
    cut = members.join(pairs.select(name).distinct(), name).withColumn(
        "_index", F.transform("v", lambda x: F.floor(x / F.lit(side)).cast("long")))
    named = cut.groupBy(name, "_index").agg(F.min("site").alias("part"))
    return cut.join(named, [name, "_index"]).drop("_index").checkpoint()


def _refined(pairs: DataFrame, left: DataFrame, right: DataFrame, side: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The pairs of the parts of each pair's groups, and the members of these parts."""
    sides = []
    for name, members in (("g", left), ("h", right)):
        members = _parts(members, name, pairs, side)
        named = members.select(name, F.col("part").alias(f"{name}_part")).distinct()
        pairs = pairs.join(named, name).drop(name).withColumnRenamed(f"{name}_part", name)
        sides.append(members.drop(name).withColumnRenamed("part", name))
    return pairs, *sides


def _touching(pairs: DataFrame, left: DataFrame, right: DataFrame, eps: float, d: int) -> DataFrame:
    """The distinct ``(u, v_node)`` of the ``pairs`` (u, v_node, g, h) where a site of g is within eps of one of h."""
    side, found, key = eps / FINE_SPLIT, [], ["u", "v_node"]
    while True:
        seen = _compared(pairs, left, right, eps, d)
        sure = seen.filter("near").select(key).distinct()
        cut = seen.filter("NOT near").join(sure, key, "left_anti")
        single = cut.filter("few").select(*key, "g", "h").join(left, "g").join(right.select("h", F.col("v").alias("q_v")), "h") \
            .filter(_point_sq("v", "q_v", d) <= F.lit(eps * eps)).select(key).distinct().checkpoint()
        found += [sure, single]
        pairs = cut.filter("NOT few").join(single, key, "left_anti").select(*key, "g", "h").checkpoint()
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()
        side /= 2
        pairs, left, right = _refined(pairs, left, right, side)


def density_clusters(scaled: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """DBSCAN over the z columns: ``(customer_id, cluster, is_core)``, cluster −1 for noise.

    Clusters are numbered in order of their smallest core customer_id; a border customer takes the
    lowest-numbered cluster among its core neighbours."""
    zc = _z_columns(scaled)
    d = len(zc)
    ensure_checkpoint_dir(scaled.sparkSession)
    # Materialised once: sites and members are matched on the exact vector, and a recomputed
    # mean or deviation may differ in its last bits.
    pts = scaled.select("customer_id", F.array(*[F.col(c) for c in zc]).alias("v")).checkpoint()
    sites = pts.groupBy("v").agg(F.min("customer_id").alias("site"), F.count(F.lit(1)).alias("n")).checkpoint()
    placed = _in_blocks(sites, d, FIRST_SPLITS[0]).checkpoint()

    # Core status: a site's own block first, then the other blocks near the sites that need more.
    known = placed.filter("site IS NOT NULL")
    inside = known.select("site", "v", "block").join(_around(placed, known, eps, "sum"), "site").checkpoint()
    open_sites = inside.filter(F.col("n") < min_samples).select("site", "v", F.col("block").alias("home"))
    outside = _around(placed, _sent(open_sites, placed, eps, d), eps, "sum").withColumnRenamed("n", "more")
    flags = inside.join(outside, "site", "left").select(
        "site", "v", "block", (F.col("n") + F.coalesce("more", F.lit(0)) >= min_samples).alias("is_core")).checkpoint()

    core = flags.filter("is_core").select("site", "v", "block")
    labels = _core_labels(core, eps, d)
    ranked = rank_ascending(labels.select("label").distinct(), ["label"], "label", "_r")
    clustered = core.join(labels, "site").join(ranked, "label") \
        .select("site", "v", "block", (F.col("_r") - 1).alias("n")).checkpoint()

    loose = flags.filter(~F.col("is_core")).select("site", "v", F.lit(None).cast("long").alias("home"))
    border = _around(clustered, _sent(loose, clustered, eps, d), eps, "min")
    site_cluster = clustered.select("site", "n").unionByName(border).withColumnRenamed("n", "cluster")
    member = pts.join(sites.select("v", "site"), "v").select("customer_id", "site")
    return member.join(flags.select("site", "is_core"), "site").join(site_cluster, "site", "left").select(
        "customer_id", F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"), "is_core")


def _core_labels(core: DataFrame, eps: float, d: int) -> DataFrame:
    """``(site, label)`` of core sites (site, v, block): the smallest site of the site's linked group."""
    parts = _block_groups(core, eps).checkpoint()
    again = _block_groups(_in_blocks(core.drop("block"), d, FIRST_SPLITS[1]), eps).withColumnRenamed("part", "v")
    # A group is named by a site of its own, so groups of the same name share that site.
    shared = parts.join(again, "site").select(F.col("part").alias("a"), F.col("v").alias("b")).distinct()
    first = _joined(parts.withColumnRenamed("part", "label"), shared).checkpoint()

    # What is still apart is compared where it comes within eps.
    apart = first.select("label").distinct().checkpoint()
    if apart.count() < 2:
        return first
    side = F.lit(eps / FINE_SPLIT)
    indexed = core.select("site", "v").join(first, "site").withColumn("index", F.transform("v", lambda x: F.floor(x / side).cast("long")))
    cells = indexed.groupBy("index", "label").agg(F.min("site").alias("cell"), *_bounds(d, "g")).checkpoint()
    near = _near_cells(cells, eps, d)
    of_g, of_h = (cells.select(F.col("cell").alias(x), F.col("label").alias(name)) for x, name in (("g", "u"), ("h", "v_node")))
    between = near.join(of_g, "g").join(of_h, "h").filter("u < v_node").select("u", "v_node", "g", "h").checkpoint()
    if between.isEmpty():
        return first
    members = indexed.join(cells.select("index", "label", "cell"), ["index", "label"]).select("cell", "site", "v")
    links = _touching(between, members.withColumnRenamed("cell", "g"),
                      members.withColumnRenamed("cell", "h").withColumn("w", F.lit(1)), eps, d)
    return _joined(first, links.select(F.col("u").alias("a"), F.col("v_node").alias("b")))


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (site, label) with the smallest label of those linked by ``links`` (a, b)."""
    roots = connected_components(links).select(F.col("node").alias("label"), "root")
    return labels.join(roots, "label", "left").select("site", F.coalesce("root", "label").alias("label"))


def _nearest(points: DataFrame, means: list, zc: list[str]) -> DataFrame:
    """Each point's nearest group mean, ties to the lowest group number."""
    dist = [F.struct(sum(((F.col(c) - F.lit(float(m[f"_m_{c}"]))) ** 2 for c in zc), F.lit(0.0)).alias("d"),
                     F.lit(int(m["group"])).alias("group")) for m in means]
    return points.select("customer_id", *zc, F.array_min(F.array(*dist))["group"].alias("group"))


def _group_means(assigned: DataFrame, zc: list[str]) -> DataFrame:
    return assigned.groupBy("group").agg(*[F.avg(c).alias(f"_m_{c}") for c in zc])


def noise_groups(noise: DataFrame, k: int = NOISE_GROUPS, seed: int = SEED) -> DataFrame:
    """k-means groups ``(customer_id, group)`` of the noise customers, k = min(k, distinct points).

    MLlib's seeded k-means gives the groups; Lloyd steps then run until the assignment is stable,
    so every customer lies nearest its own group's mean. The k means (at most k rows) are read on
    the driver and applied as literals."""
    zc = _z_columns(noise)
    distinct_points = noise.select(*zc).distinct().count()
    k = min(k, distinct_points)
    if k == 0:
        return noise.select("customer_id", F.lit(0).alias("group")).limit(0)
    if k == 1:
        return noise.select("customer_id", F.lit(0).alias("group"))
    ensure_checkpoint_dir(noise.sparkSession)
    vec = VectorAssembler(inputCols=zc, outputCol="_features").transform(noise)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="group", maxIter=100, tol=0.0).fit(vec)
    assigned = model.transform(vec).select("customer_id", *zc, F.col("group").cast("int")).checkpoint()
    while True:
        means = _group_means(assigned, zc).orderBy("group").collect()
        moved = _nearest(assigned.select("customer_id", *zc), means, zc).checkpoint()
        changed = moved.alias("m").join(assigned.alias("o"), "customer_id") \
            .filter(F.col("m.group") != F.col("o.group")).count()
        assigned = moved
        if changed == 0:
            return assigned.select("customer_id", "group")


def customer_segments(clusters: DataFrame, scaled: DataFrame, k: int = NOISE_GROUPS, seed: int = SEED) -> DataFrame:
    """Density cluster of each customer; noise customers split by k-means, numbered after the clusters."""
    top = clusters.agg(F.max("cluster").alias("m")).first()["m"]
    first_noise_group = 0 if top is None or top < 0 else top + 1
    clustered = clusters.filter(F.col("cluster") >= 0).select("customer_id", F.col("cluster").alias("segment"))
    noise = clusters.filter(F.col("cluster") < 0).select("customer_id").join(scaled, "customer_id")
    grouped = noise_groups(noise, k, seed).select(
        "customer_id", (F.col("group") + F.lit(first_noise_group)).cast("int").alias("segment"))
    return clustered.unionByName(grouped)


def recency_segments(rfm_scores: DataFrame) -> DataFrame:
    """A simple segmentation: the customer's RFM recency score (1-5) as its segment."""
    return rfm_scores.select("customer_id", F.col("r_score").cast("int").alias("segment"))

