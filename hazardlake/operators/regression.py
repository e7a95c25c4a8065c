"""Least-squares regression of GDP value on notification counts and youth
smoking, over country profile rows.

The fit is computed from sums: one Spark aggregate gives the Gram matrix
X'X and X'y (partial sums per task, combined in one small final task), the
normal equations are solved on the driver for two or three coefficients,
and one refinement pass (X'e from the residuals) removes most of the
rounding the normal equations add.  Residual statistics are a second
aggregate over the rows; Durbin-Watson uses ``lag`` in the stated row
order over the profile rows, which number one per country and GDP value.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlake.functions import distributions as dist

Y = "value"
XS = ["num_instances", "perc_smoke"]


def complete_rows(profile: DataFrame, y: str = Y, xs: list[str] = XS) -> DataFrame:
    """Rows with the target and every regressor non-null, as doubles."""
    cols = [y, *xs]
    out = profile
    for c in cols:
        out = out.where(F.col(c).isNotNull())
    return out.select(*[c for c in profile.columns if c not in cols], *[F.col(c).cast("double").alias(c) for c in cols])


def _design(xs: list[str], intercept: bool) -> list[Column]:
    return ([F.lit(1.0)] if intercept else []) + [F.col(c) for c in xs]


def gram(df: DataFrame, y: str, xs: list[str], intercept: bool) -> tuple[int, np.ndarray, np.ndarray, float]:
    """n, X'X, X'y and y'y from one aggregate."""
    cols = _design(xs, intercept)
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y) * F.col(y)).alias("yy")]
    for i in range(k):
        aggs.append(F.sum(cols[i] * F.col(y)).alias(f"xy{i}"))
        for j in range(i, k):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx{i}_{j}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    if n:
        for i in range(k):
            xty[i] = row[f"xy{i}"]
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"]
    return n, xtx, xty, float(row["yy"] or 0.0)


def _singular(xtx: np.ndarray) -> bool:
    d = np.sqrt(np.diag(xtx))
    if np.any(d == 0) or not np.all(np.isfinite(xtx)):
        return True
    scaled = xtx / np.outer(d, d)
    eig = np.linalg.eigvalsh(scaled)
    return eig.min() <= 1e-12 * eig.max()


def _residual(y: str, xs: list[str], intercept: bool, b: np.ndarray) -> Column:
    cols = _design(xs, intercept)
    fitted = F.lit(0.0)
    for c, coef in zip(cols, b):
        fitted = fitted + c * F.lit(float(coef))
    return F.col(y) - fitted


@dataclass
class Fit:
    n: int
    coefficients: np.ndarray | None
    xtx: np.ndarray
    inverse: np.ndarray | None
    rss: float | None
    tss: float


def fit(df: DataFrame, y: str = Y, xs: list[str] = XS, intercept: bool = False) -> Fit:
    """Least squares of ``y`` on ``xs`` over complete rows of ``df``."""
    rows = complete_rows(df, y, xs)
    n, xtx, xty, yy = gram(rows, y, xs, intercept)
    k = xtx.shape[0]
    if n < 3 or n <= k - (0 if intercept else 0) or _singular(xtx):
        return Fit(n, None, xtx, None, None, yy)
    inv = np.linalg.inv(xtx)
    b = inv @ xty
    e = _residual(y, xs, intercept, b)
    cols = _design(xs, intercept)
    corr = rows.agg(*[F.sum(c * e).alias(f"r{i}") for i, c in enumerate(cols)]).first()
    b = b + inv @ np.array([float(corr[f"r{i}"]) for i in range(k)])
    rss = float(rows.agg(F.sum(F.pow(_residual(y, xs, intercept, b), 2))).first()[0])
    return Fit(n, b, xtx, inv, rss, yy)


def _frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    def clean(v):
        if isinstance(v, (float, np.floating)):
            v = float(v)
            return None if math.isnan(v) or math.isinf(v) else v
        if isinstance(v, np.integer):
            return int(v)
        return v

    return spark.createDataFrame([tuple(clean(v) for v in r) for r in rows], schema)


def regression_with_intercept(profile: DataFrame, y: str = Y, xs: list[str] = XS) -> DataFrame:
    """Coefficients of the fit with an intercept: one row per term."""
    f = fit(profile, y, xs, intercept=True)
    terms = ["intercept", *xs]
    coefs = list(f.coefficients) if f.coefficients is not None else [None] * len(terms)
    return _frame(profile.sparkSession, list(zip(terms, coefs)), "term string, coefficient double")


def regression_through_origin(profile: DataFrame, y: str = Y, xs: list[str] = XS) -> DataFrame:
    """The reported model, no constant: coefficient, standard error, t, p and
    95% interval per term."""
    f = fit(profile, y, xs, intercept=False)
    rows = []
    schema = (
        "term string, coefficient double, std_error double, t_value double, "
        "p_value double, ci_low double, ci_high double"
    )
    if f.coefficients is None:
        rows = [(t, None, None, None, None, None, None) for t in xs]
    else:
        dof = f.n - len(xs)
        s2 = f.rss / dof
        q = dist.t_quantile(0.975, dof)
        for i, term in enumerate(xs):
            b = float(f.coefficients[i])
            se = math.sqrt(s2 * f.inverse[i, i])
            t = b / se if se > 0 else math.nan
            p = dist.t_two_sided_p(t, dof)
            rows.append((term, b, se, t, p, b - q * se, b + q * se))
    return _frame(profile.sparkSession, rows, schema)


def regression_fit_stats(profile: DataFrame, y: str = Y, xs: list[str] = XS) -> DataFrame:
    """Goodness of fit of the through-origin model, one row."""
    f = fit(profile, y, xs, intercept=False)
    k = len(xs)
    schema = (
        "n bigint, df_model bigint, df_resid bigint, r_squared double, adj_r_squared double, "
        "f_value double, f_p_value double, log_likelihood double, aic double, bic double"
    )
    if f.coefficients is None:
        row = (f.n, k, f.n - k, None, None, None, None, None, None, None)
    else:
        n, rss, tss = f.n, f.rss, f.tss
        r2 = 1.0 - rss / tss
        adj = 1.0 - (n / (n - k)) * (1.0 - r2)
        fv = ((tss - rss) / k) / (rss / (n - k)) if rss > 0 else math.inf
        fp = dist.f_sf(fv, k, n - k)
        ll = -(n / 2.0) * (math.log(2.0 * math.pi * rss / n) + 1.0) if rss > 0 else math.inf
        row = (n, k, n - k, r2, adj, fv, fp, ll, -2.0 * ll + 2 * k, -2.0 * ll + k * math.log(n))
    return _frame(profile.sparkSession, [row], schema)


def regression_diagnostics(
    profile: DataFrame, y: str = Y, xs: list[str] = XS, order_by: tuple[str, ...] = ("country", "value")
) -> DataFrame:
    """Residual skew, kurtosis, Jarque-Bera, omnibus, Durbin-Watson and
    condition number of the through-origin model, one row."""
    f = fit(profile, y, xs, intercept=False)
    schema = (
        "skew double, kurtosis double, jarque_bera double, jb_p_value double, omnibus double, "
        "omnibus_p_value double, durbin_watson double, condition_number double"
    )
    if f.coefficients is None:
        return _frame(profile.sparkSession, [(None,) * 8], schema)
    rows = complete_rows(profile, y, xs).select(
        *order_by, _residual(y, xs, False, f.coefficients).alias("e")
    )
    w = Window.orderBy(*[F.col(c).asc() for c in order_by])
    lagged = rows.select("e", F.lag("e").over(w).alias("prev"))
    mean_e = rows.agg(F.avg("e")).scalar()
    d = F.col("e") - mean_e
    m = lagged.agg(
        F.avg(F.pow(d, 2)).alias("m2"),
        F.avg(F.pow(d, 3)).alias("m3"),
        F.avg(F.pow(d, 4)).alias("m4"),
        F.sum(F.pow(F.col("e") - F.col("prev"), 2)).alias("dw_num"),
        F.sum(F.pow(F.col("e"), 2)).alias("ss"),
    ).first()
    n = f.n
    m2, m3, m4 = float(m["m2"]), float(m["m3"]), float(m["m4"])
    skew = m3 / m2 ** 1.5 if m2 > 0 else math.nan
    kurt = m4 / m2 ** 2 if m2 > 0 else math.nan
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    try:
        om = dist.omnibus(skew, kurt, n)
    except (ValueError, ZeroDivisionError):
        om = math.nan
    dw = float(m["dw_num"] or 0.0) / float(m["ss"]) if m["ss"] else math.nan
    eig = np.linalg.eigvalsh(f.xtx)
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else math.inf
    row = (skew, kurt, jb, math.exp(-jb / 2.0), om, math.exp(-om / 2.0), dw, cond)
    return _frame(profile.sparkSession, [row], schema)


REGRESSION_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("statistic", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def regression_report(profile: DataFrame, y: str = Y, xs: list[str] = XS) -> DataFrame:
    """Coefficients, fit statistics and diagnostics as one long summary."""
    once = profile.checkpoint()
    parts = []
    coef = regression_through_origin(once, y, xs)
    parts.append(
        coef.select(
            F.lit("coefficients").alias("section"),
            "term",
            F.explode(
                F.map_from_arrays(
                    F.array(*[F.lit(c) for c in coef.columns[1:]]),
                    F.array(*[F.col(c) for c in coef.columns[1:]]),
                )
            ).alias("statistic", "value"),
        )
    )
    for section, df in (
        ("fit", regression_fit_stats(once, y, xs)),
        ("diagnostics", regression_diagnostics(once, y, xs)),
        ("with_intercept", regression_with_intercept(once, y, xs)),
    ):
        if section == "with_intercept":
            parts.append(df.select(F.lit(section).alias("section"), "term", F.lit("coefficient").alias("statistic"), F.col("coefficient").alias("value")))
            continue
        parts.append(
            df.select(
                F.lit(section).alias("section"),
                F.lit(None).cast("string").alias("term"),
                F.explode(
                    F.map_from_arrays(
                        F.array(*[F.lit(c) for c in df.columns]),
                        F.array(*[F.col(c).cast("double") for c in df.columns]),
                    )
                ).alias("statistic", "value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
