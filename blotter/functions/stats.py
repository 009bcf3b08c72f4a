"""Student t tail probabilities for Spark columns.

Spark SQL has no t distribution. The two-sided tail of |t| with ``df`` degrees of freedom is the
regularised incomplete beta I(df / (df + t^2); df / 2, 1 / 2), evaluated here by its continued
fraction (modified Lentz method) in a vectorised pandas UDF. It runs on aggregated rows only: one
row per tested group.
"""

from __future__ import annotations

import sys

import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers receive this module's functions by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TINY = 1e-300
_EPS = 1e-15
_MAX_ITER = 500


def _beta_cf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, _MAX_ITER + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        step = d * c
        h = h * step
        if np.all(np.abs(step - 1.0) < _EPS):
            break
    return h


def regularized_incomplete_beta(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """I_x(a, b) for arrays with 0 <= x <= 1 and a, b > 0."""
    a, b, x = (np.asarray(v, dtype=float) for v in (a, b, x))
    out = np.full(x.shape, np.nan)
    out[x <= 0] = 0.0
    out[x >= 1] = 1.0
    mid = (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        lg = np.array([math.lgamma(p + q) - math.lgamma(p) - math.lgamma(q) for p, q in zip(am, bm)])
        front = np.exp(lg + am * np.log(xm) + bm * np.log1p(-xm))
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = front[direct] * _beta_cf(am[direct], bm[direct], xm[direct]) / am[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _beta_cf(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
        out[mid] = res
    return out


def t_two_sided_p(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Two-sided Student t tail probability P(|T| >= |t|); NaN where t or df is missing or df <= 0."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    ok = np.isfinite(df) & (df > 0) & ~np.isnan(t)
    out = np.full(t.shape, np.nan)
    if ok.any():
        tt, dd = t[ok], df[ok]
        x = np.where(np.isinf(tt), 0.0, dd / (dd + tt * tt))
        out[ok] = regularized_incomplete_beta(dd / 2.0, np.full(dd.shape, 0.5), x)
    return out


@F.pandas_udf(T.DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(t_two_sided_p(t.to_numpy(dtype=float, na_value=np.nan),
                                   df.to_numpy(dtype=float, na_value=np.nan)))


def t_test_p_value(t: Column, df: Column) -> Column:
    """Two-sided p-value column; NULL where ``t`` or ``df`` is NULL."""
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), _t_p_udf(t.cast("double"), df.cast("double")))
