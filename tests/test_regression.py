"""Regression against NumPy least squares on the same profile rows, and the
distribution routines against known values."""

import math

import numpy as np
import pytest

from hazardlake import jobs
from hazardlake.functions import distributions as dist
from hazardlake.operators import regression as G


def profile_arrays(df):
    rows = [r for r in df.collect() if r["value"] is not None and r["num_instances"] is not None and r["perc_smoke"] is not None]
    X = np.array([[float(r["num_instances"]), float(r["perc_smoke"])] for r in rows])
    y = np.array([float(r["value"]) for r in rows])
    return rows, X, y


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_coefficients_match_numpy(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    profile = jobs.country_profile(spark, folder).persist()
    rows, X, y = profile_arrays(profile)
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = {r["term"]: r for r in G.regression_through_origin(profile).collect()}
    assert got["num_instances"]["coefficient"] == pytest.approx(b[0], rel=1e-9)
    assert got["perc_smoke"]["coefficient"] == pytest.approx(b[1], rel=1e-9)
    n = len(y)
    e = y - X @ b
    s2 = e @ e / (n - 2)
    se = np.sqrt(s2 * np.diag(np.linalg.inv(X.T @ X)))
    assert got["num_instances"]["std_error"] == pytest.approx(se[0], rel=1e-6)
    Xi = np.column_stack([np.ones(n), X])
    bi, *_ = np.linalg.lstsq(Xi, y, rcond=None)
    inter = {r["term"]: r["coefficient"] for r in G.regression_with_intercept(profile).collect()}
    assert inter["intercept"] == pytest.approx(bi[0], rel=1e-6)
    assert inter["perc_smoke"] == pytest.approx(bi[2], rel=1e-6)
    fit = G.regression_fit_stats(profile).first()
    assert fit["n"] == n
    assert fit["r_squared"] == pytest.approx(1 - (e @ e) / (y @ y), rel=1e-9)
    diag = G.regression_diagnostics(profile).first()
    order = sorted(range(n), key=lambda i: (rows[i]["country"], rows[i]["value"]))
    eo = e[order]
    assert diag["durbin_watson"] == pytest.approx(np.sum(np.diff(eo) ** 2) / np.sum(eo ** 2), rel=1e-6)
    d = e - e.mean()
    assert diag["skew"] == pytest.approx(np.mean(d ** 3) / np.mean(d ** 2) ** 1.5, rel=1e-6)
    ev = np.linalg.eigvalsh(X.T @ X)
    assert diag["condition_number"] == pytest.approx(math.sqrt(ev.max() / ev.min()), rel=1e-6)


def test_singular_design_gives_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1, 2.0), ("b", 2.0, 2, 4.0), ("c", 3.0, 3, 6.0), ("d", 4.0, 4, 8.0)],
        "country string, value double, num_instances bigint, perc_smoke double",
    )
    assert all(r["coefficient"] is None for r in G.regression_through_origin(df).collect())
    assert all(r["coefficient"] is None for r in G.regression_with_intercept(df).collect())
    tiny = df.limit(2)
    assert G.regression_fit_stats(tiny).first()["r_squared"] is None


def test_distribution_values():
    assert dist.t_quantile(0.975, 10) == pytest.approx(2.228138851986, rel=1e-9)
    assert dist.t_quantile(0.975, 1) == pytest.approx(12.70620473617, rel=1e-9)
    assert dist.t_two_sided_p(2.0, 5) == pytest.approx(0.1019393, rel=1e-5)
    # F(2, d) has the closed-form tail (1 + 2f/d)^(-d/2).
    assert dist.f_sf(3.0, 2, 10) == pytest.approx((1 + 2 * 3.0 / 10) ** -5, rel=1e-10)
    # Closed forms for one and two degrees of freedom, far into the tail.
    assert dist.t_two_sided_p(1e6, 1) == pytest.approx(2 / math.pi * math.atan(1e-6), rel=1e-10)
    assert dist.t_two_sided_p(1e4, 2) == pytest.approx(1 / (1e8 + 2 + 1e4 * math.sqrt(1e8 + 2)) * 2, rel=1e-9)
    assert dist.f_sf(3.0, 4, 2) == pytest.approx(1 - (12 / 14) ** 2, rel=1e-10)
    assert dist.skew_z(0.0, 50) == 0
