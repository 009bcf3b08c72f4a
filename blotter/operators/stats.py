"""Statistical tests as aggregations: one output row per tested group."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.stats import t_test_p_value


def one_sample_t_test(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Tests the mean of ``value`` against 0 per group: t = mean / (sd / sqrt(n)), n - 1 df.

    t and the p-value are NULL when n < 2 or the sample deviation is 0.
    """
    agg = df.groupBy(*by).agg(
        F.count(value).cast("long").alias("n"),
        F.avg(value).alias("mean_diff"),
        F.stddev_samp(value).alias("sd"),
    )
    ok = (F.col("n") >= 2) & F.col("sd").isNotNull() & (F.col("sd") > 0)
    t = F.when(ok, F.col("mean_diff") / (F.col("sd") / F.sqrt(F.col("n"))))
    out = agg.withColumn("t", t).withColumn("df", (F.col("n") - 1).cast("long"))
    return out.withColumn("p_value", F.when(ok, t_test_p_value(F.col("t"), F.col("df"))))


def pearson_test(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Pearson r per group with t = r * sqrt((n - 2) / (1 - r^2)) and its two-sided p-value (n - 2 df).

    Rows with a NULL in either variable are skipped. Sums come from Spark's regression aggregates.
    """
    agg = df.groupBy(*by).agg(
        F.expr(f"regr_count({y}, {x})").cast("long").alias("n"),
        F.expr(f"regr_sxy({y}, {x})").alias("_sxy"),
        F.expr(f"regr_sxx({y}, {x})").alias("_sxx"),
        F.expr(f"regr_syy({y}, {x})").alias("_syy"),
    )
    r = F.when(
        (F.col("_sxx") > 0) & (F.col("_syy") > 0),
        F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")),
    )
    r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
    out = agg.withColumn("r", r)
    t = F.when(
        (F.col("n") > 2) & F.col("r").isNotNull(),
        F.when(F.abs(F.col("r")) >= 1.0, F.signum(F.col("r")) * F.lit(float("inf"))).otherwise(
            F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r")))
        ),
    )
    out = out.withColumn("t", t).withColumn("df", (F.col("n") - 2).cast("long"))
    out = out.withColumn("p_value", t_test_p_value(F.col("t"), F.col("df")))
    return out.drop("_sxy", "_sxx", "_syy")


def average_rank(df: DataFrame, value: str, by: Sequence[str], out: str) -> DataFrame:
    """Rank of ``value`` within each group, ties sharing their average rank.

    Distinct values are ranked and joined back, so each window sorts only distinct values.
    """
    distinct = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_ties"))
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = distinct.withColumn("_upto", F.sum("_ties").over(w))
    ranked = ranked.select(*by, value, (F.col("_upto") - (F.col("_ties") - 1) / 2.0).alias(out))
    return df.join(ranked, [*by, value], "left")


def spearman_test(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Spearman rho: Pearson on average ranks, NULLs dropped per pair first, with its p-value."""
    kept = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    ranked = average_rank(average_rank(kept, x, by, "_rx"), y, by, "_ry")
    return pearson_test(ranked, "_rx", "_ry", by).withColumnRenamed("r", "rho")


def linear_fit(df: DataFrame, y: str, x: str, by: Sequence[str]) -> DataFrame:
    """Least squares y = intercept + slope * x per group, with standard errors, t, p, R^2 and F.

    On an exact line t, p and F are NULL, and with a constant x everything but n and df is.
    """
    agg = df.groupBy(*by).agg(
        F.expr(f"regr_count({y}, {x})").cast("long").alias("n"),
        F.expr(f"regr_slope({y}, {x})").alias("slope"),
        F.expr(f"regr_intercept({y}, {x})").alias("intercept"),
        F.expr(f"regr_r2({y}, {x})").alias("r2"),
        F.expr(f"regr_sxx({y}, {x})").alias("_sxx"),
        F.expr(f"regr_syy({y}, {x})").alias("_syy"),
        F.expr(f"regr_avgx({y}, {x})").alias("_mx"),
    )
    n = F.col("n")
    sse = F.col("_syy") - F.col("slope") * F.col("slope") * F.col("_sxx")
    s2 = F.when(n > 2, F.greatest(sse, F.lit(0.0)) / (n - 2))
    se_slope = F.sqrt(F.try_divide(s2, "_sxx"))
    se_int = F.sqrt(s2 * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.col("_mx") * F.col("_mx"), "_sxx")))
    out = agg.withColumn("se_slope", se_slope).withColumn("se_intercept", se_int)
    out = out.withColumn("t_slope", F.try_divide("slope", "se_slope"))
    out = out.withColumn("t_intercept", F.try_divide("intercept", "se_intercept"))
    out = out.withColumn("df", (n - 2).cast("long"))
    out = out.withColumn("p_slope", t_test_p_value(F.col("t_slope"), F.col("df")))
    out = out.withColumn("p_intercept", t_test_p_value(F.col("t_intercept"), F.col("df")))
    out = out.withColumn("adj_r2", F.when(n > 2, 1 - (1 - F.col("r2")) * (n - 1) / (n - 2)))
    out = out.withColumn("f_stat", F.col("t_slope") * F.col("t_slope"))
    return out.drop("_sxx", "_syy", "_mx")


def partial_effects(df: DataFrame, y: str, measures: Sequence[str], factors: Sequence[str], by: str) -> DataFrame:
    """Least-squares effects of ``measures`` on ``y`` together, with a level of its own for each value of each factor.

    Columns: ``by``, ``measure``, ``n``, ``effect``, ``std_error`` and ``df``, the degrees of freedom. An effect that the
    rows do not determine is NULL, and so is a standard error without degrees of freedom. One task fits each value
    of ``by``, so a group's rows must fit in its memory, such as one row a day.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        levels = [rows[factor].to_numpy()[:, None] == np.unique(rows[factor]) for factor in factors]
        fixed = np.concatenate([np.ones((len(rows), 1)), *levels], 1).astype(float)
        free = lambda columns, x: x - columns @ np.linalg.lstsq(columns, x, rcond=None)[0]
        # What the factors leave of each measure; one they explain whole has only rounding errors left.
        centred = rows[list(measures)].to_numpy(float) - rows[list(measures)].to_numpy(float).mean(0)
        left = free(fixed, centred)
        scale = np.linalg.norm(centred, axis=0)
        left = np.where(np.linalg.norm(left, axis=0) > 1e-9 * scale, left, 0) / np.where(scale > 0, scale, 1)
        target = free(fixed, rows[y].to_numpy(float))
        rank = np.linalg.matrix_rank(left, tol=1e-9)
        degrees = len(rows) - np.linalg.matrix_rank(fixed) - rank
        residual = free(left, target)
        variance = residual @ residual / degrees if degrees > 0 else np.nan
        out = []
        for k, measure in enumerate(measures):
            own = free(np.delete(left, k, 1), left[:, k]) if len(measures) > 1 else left[:, k]
            size = own @ own
            known = size > 1e-18
            out.append((rows[by].iloc[0], measure, len(rows), own @ target / size / scale[k] if known else None,
                        np.sqrt(variance / size) / scale[k] if known and degrees > 0 else None, int(degrees)))
        return pd.DataFrame(out, columns=[by, "measure", "n", "effect", "std_error", "df"]).astype({"effect": float, "std_error": float})

    whole = df.select(by, F.col(y).cast("double").alias(y), *measures, *factors).dropna()
    fits = whole.groupBy(by).applyInPandas(fit, f"{by} string, measure string, n long, effect double, std_error double, df long")
    return fits.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("effect", "std_error")})
