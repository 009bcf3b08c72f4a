"""Spatial weights and autocorrelation over zone units.

Units are rows (zoning, feature_no, value). Weights are an edge table (zoning, src, dst, w). All
statistics are joins and aggregations over those two tables; permutation tests compute their
shuffles from a seed, so results do not depend on partitioning and can be recomputed after
a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.shuffle import shuffled_place
from blotter.session import stage


def unit_vertices(units: DataFrame) -> DataFrame:
    """Distinct (zoning, feature_no, x, y) vertices of each unit's geometry."""
    verts = units.select(
        "zoning", "feature_no", F.explode(F.flatten(F.flatten("geometry"))).alias("v")
    )
    return verts.select("zoning", "feature_no", F.col("v")[0].alias("x"), F.col("v")[1].alias("y")).distinct()


def queen_neighbors(units: DataFrame) -> DataFrame:
    """Ordered pairs (zoning, src, dst) of different units sharing at least one exact vertex."""
    v = unit_vertices(units)
    a = v.select("zoning", "x", "y", F.col("feature_no").alias("src"))
    b = v.select("zoning", "x", "y", F.col("feature_no").alias("dst"))
    pairs = a.join(b, ["zoning", "x", "y"]).filter(F.col("src") != F.col("dst"))
    return pairs.select("zoning", "src", "dst").distinct()


def row_standardize(edges: DataFrame) -> DataFrame:
    """Adds w = 1 / neighbour count of src."""
    return edges.withColumn("w", 1.0 / F.count(F.lit(1)).over(Window.partitionBy("zoning", "src")))


def spatial_lag(units: DataFrame, weights: DataFrame, value: str, out: str = "lag") -> DataFrame:
    """Sum of w * neighbour value per unit; 0 for a unit without neighbours."""
    nb = units.select("zoning", F.col("feature_no").alias("dst"), F.col(value).alias("_v"))
    lag = weights.join(nb, ["zoning", "dst"]).groupBy("zoning", F.col("src").alias("feature_no")).agg(
        F.sum(F.col("w") * F.col("_v")).alias(out)
    )
    joined = units.join(lag, ["zoning", "feature_no"], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(0.0)))


def quantile_classes(df: DataFrame, value: str, by: str = "zoning", k: int = 10, out: str = "klass") -> DataFrame:
    """Class 0..k-1 = number of cut points (linear-interpolated k-quantiles) strictly below the value."""
    probs = [i / k for i in range(1, k)]
    cuts = df.groupBy(by).agg(F.percentile(value, probs).alias("_cuts"))
    joined = df.join(cuts, by, "left")
    klass = F.size(F.filter("_cuts", lambda c: c < F.col(value)))
    return joined.withColumn(out, klass.cast("int")).drop("_cuts")


def centered(units: DataFrame, value: str) -> DataFrame:
    """Adds z = value - mean, n and m2 = sum of z^2 per zoning."""
    stats = units.groupBy("zoning").agg(F.avg(value).alias("_mean"), F.count(F.lit(1)).alias("n"))
    out = units.join(stats, "zoning").withColumn("z", F.col(value) - F.col("_mean"))
    ss = out.groupBy("zoning").agg(F.sum(F.col("z") * F.col("z")).alias("ss"))
    return out.join(ss, "zoning").drop("_mean")


def global_moran(units: DataFrame, weights: DataFrame, value: str) -> DataFrame:
    """I = (n / S0) * sum_edges w z_src z_dst / sum z^2, and its expectation -1 / (n - 1)."""
    c = centered(units, value)
    zs = c.select("zoning", F.col("feature_no").alias("src"), F.col("z").alias("z_src"))
    zd = c.select("zoning", F.col("feature_no").alias("dst"), F.col("z").alias("z_dst"))
    cross = weights.join(zs, ["zoning", "src"]).join(zd, ["zoning", "dst"]).groupBy("zoning").agg(
        F.sum(F.col("w") * F.col("z_src") * F.col("z_dst")).alias("_num"), F.sum("w").alias("s0")
    )
    per = c.groupBy("zoning").agg(F.first("n").cast("long").alias("n"), F.first("ss").alias("_ss"))
    out = per.join(cross, "zoning", "left")
    # NULL when all values are equal or no unit has a neighbour.
    i = F.try_divide(F.col("n") * F.col("_num"), F.col("s0") * F.col("_ss"))
    return out.select("zoning", "n", "s0", i.alias("moran_i"), F.try_divide(F.lit(-1.0), F.col("n") - 1).alias("expected"))


def _numbered(units: DataFrame) -> DataFrame:
    """Adds ``place``, from 0 by feature number within a zoning."""
    return units.withColumn("place", F.row_number().over(Window.partitionBy("zoning").orderBy("feature_no")).cast("long") - 1)


def _every_permutation(df: DataFrame, permutations: int, seed: int) -> DataFrame:
    """Repeats ``df`` for each permutation, with the ``key`` that names its shuffle.

    The few rows there are at first would stay in few tasks, so they are dealt out again.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = df.withColumn("perm", F.explode(F.sequence(F.lit(1), F.lit(permutations)))).repartition(tasks, "zoning", "perm")
    return every.withColumn("key", F.xxhash64(F.lit(seed), "zoning", "perm"))


def _pseudo_p(greater_equal: F.Column, permutations: int) -> F.Column:
    return (F.least(greater_equal, permutations - greater_equal) + 1) / (permutations + 1)


def global_moran_test(units: DataFrame, weights: DataFrame, value: str,
                      permutations: int = 999, seed: int = 12345) -> DataFrame:
    """Permutation test of global Moran's I: values are reallocated among units, weights fixed.

    The unit at a place gets the value from where the permutation puts that place, which is computed for
    both ends of each pair of neighbours, so no ordering of the units is sorted, written or joined.
    """
    observed = global_moran(units, weights, value)
    c = stage(_numbered(centered(units, value)), "centered_units")
    end = lambda column, name: c.select("zoning", F.col("feature_no").alias(column), F.col("place").alias(name))
    # Both directions of an edge multiply the same two values.
    pairs = weights.join(end("src", "i"), ["zoning", "src"]).join(end("dst", "j"), ["zoning", "dst"]).groupBy(
        "zoning", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j")).agg(F.sum("w").alias("w"))
    per = c.groupBy("zoning").agg(F.first("n").alias("n"), F.first("ss").alias("ss"))
    drawn = _every_permutation(pairs.join(per.select("zoning", "n"), "zoning"), permutations, seed)
    drawn = drawn.select("zoning", "perm", "w", *(shuffled_place(F.col(x), F.col("n"), F.col("key")).alias(x) for x in "ij"))
    for x in "ij":
        drawn = drawn.join(c.select("zoning", F.col("place").alias(x), F.col("z").alias(f"z_{x}")), ["zoning", x])
    sims = drawn.groupBy("zoning", "perm").agg(F.sum(F.col("w") * F.col("z_i") * F.col("z_j")).alias("_num"))
    s0 = weights.groupBy("zoning").agg(F.sum("w").alias("s0"))
    sims = sims.join(per, "zoning").join(s0, "zoning").withColumn("i_sim", F.try_divide(F.col("n") * F.col("_num"), F.col("s0") * F.col("ss")))
    cmp = sims.join(observed.select("zoning", "moran_i"), "zoning").groupBy("zoning", "moran_i").agg(
        F.count_if(F.col("i_sim") >= F.col("moran_i") - 1e-12).alias("_g")
    )
    return cmp.select("zoning", "moran_i", _pseudo_p(F.col("_g"), permutations).alias("p_sim"))


def local_moran(units: DataFrame, weights: DataFrame, value: str) -> DataFrame:
    """I_i = (n - 1) * z_i * lag(z)_i / sum z^2, and the scatter-plot quadrant (1 HH, 2 LH, 3 LL, 4 HL)."""
    c = centered(units, value)
    lagged = spatial_lag(c, weights, "z", out="lag_z")
    li = F.try_divide((F.col("n") - 1) * F.col("z") * F.col("lag_z"), F.col("ss"))
    z, lz = F.col("z"), F.col("lag_z")
    quadrant = (
        F.when((z > 0) & (lz > 0), 1).when((z <= 0) & (lz > 0), 2).when((z <= 0) & (lz <= 0), 3).otherwise(4)
    )
    return lagged.withColumn("local_i", li).withColumn("quadrant", quadrant)


def local_moran_test(units: DataFrame, weights: DataFrame, value: str,
                     permutations: int = 999, seed: int = 12345) -> DataFrame:
    """Conditional permutation test of local Moran's I.

    For each unit its value stays put and its k neighbours are drawn without replacement from the
    other n - 1 units. One random ordering of all units per permutation serves every unit: a unit
    takes the first k units of the ordering, stepping over itself. So only as many units are drawn as
    the largest number of neighbours takes, and one more; their running sums serve every unit.
    A unit without neighbours draws what it has, so all its draws reach its own statistic.
    """
    degree = weights.groupBy("zoning", F.col("src").alias("feature_no")).agg(F.count(F.lit(1)).alias("k"))
    base = local_moran(units, weights, value).join(degree, ["zoning", "feature_no"], "left")
    base = stage(_numbered(base.withColumn("k", F.coalesce("k", F.lit(0)))), "local_moran_base")

    turns = base.groupBy("zoning", "n").agg(F.max("k").alias("most")).select("zoning", "n", F.explode(F.sequence(F.lit(0).cast("long"), "most")).alias("turn"))
    drawn = _every_permutation(turns, permutations, seed).select(
        "zoning", "perm", "turn", shuffled_place(F.col("turn"), F.col("n"), F.col("key")).alias("place"))
    before = Window.partitionBy("zoning", "perm").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    drawn = drawn.join(base.select("zoning", "place", F.col("z").alias("z_at")), ["zoning", "place"])
    drawn = stage(drawn.withColumn("sum_before", F.coalesce(F.sum("z_at").over(before), F.lit(0.0))), "drawn_units")

    focal = base.filter("k > 0").select("zoning", "feature_no", "place", "k", "z", "n", "ss", "local_i")
    sums = drawn.select("zoning", "perm", F.col("turn").alias("k"), "sum_before", "z_at")
    draws = focal.join(sums, ["zoning", "k"]).join(drawn.select("zoning", "perm", "place", "turn"), ["zoning", "perm", "place"], "left")
    # A unit among the first k draws takes one more and leaves itself out.
    drawn_sum = F.when(F.col("turn") < F.col("k"), F.col("sum_before") + F.col("z_at") - F.col("z")).otherwise(F.col("sum_before"))
    sim = F.try_divide((F.col("n") - 1) * F.col("z") * (drawn_sum / F.col("k")), F.col("ss"))
    reached = draws.groupBy("zoning", "feature_no").agg(F.count_if(sim >= F.col("local_i") - 1e-12).alias("_g"))
    out = base.join(reached, ["zoning", "feature_no"], "left")
    return out.withColumn("p_sim", _pseudo_p(F.coalesce("_g", F.lit(permutations)), permutations)).drop("_g", "place")


def hot_cold_spots(tested: DataFrame, alpha: float = 0.01) -> DataFrame:
    """spot = 1 (hot) for quadrant 1 and 2 (cold) for quadrant 3 when p_sim < alpha, else 0."""
    sig = F.col("p_sim") < alpha
    spot = F.when(sig & (F.col("quadrant") == 1), 1).when(sig & (F.col("quadrant") == 3), 2).otherwise(0)
    return tested.withColumn("spot", spot)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest node id) of each (zoning, node) under undirected ``edges``.

    Each round takes the smallest label among a node's neighbours, then jumps twice to the label of
    the current label. The round's labels are written once to the checkpoint folder (``stage``), which
    cuts the lineage, and carry a flag telling whether anything changed; rounds go on until nothing does.
    """
    labels = nodes.select("zoning", "node", F.col("node").alias("label"))
    und = edges.select("zoning", "src", "dst").unionByName(
        edges.select("zoning", F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct()
    und = stage(und, "component_edges")
    while True:
        nb = und.join(labels.select("zoning", F.col("node").alias("dst"), F.col("label").alias("nl")), ["zoning", "dst"])
        best = nb.groupBy("zoning", F.col("src").alias("node")).agg(F.min("nl").alias("nl"))
        step = labels.join(best, ["zoning", "node"], "left").select(
            "zoning", "node", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        for _ in range(2):
            target = step.select("zoning", F.col("node").alias("label"), F.col("label").alias("ll"))
            step = step.join(target, ["zoning", "label"], "left").select(
                "zoning", "node", "old", F.least("label", F.coalesce("ll", "label")).alias("label")
            )
        staged = stage(step.withColumn("changed", F.col("label") != F.col("old")), "component_labels")
        labels = staged.select("zoning", "node", "label")
        if staged.filter("changed").limit(1).count() == 0:
            break
    return labels
