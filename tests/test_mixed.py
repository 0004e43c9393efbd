import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from quadrat.operators.mixed import cross_products, fit_intercept
from quadrat.plans import mixed_models as MM
from quadrat.plans import surveys as S


def golden(f, lo, hi, iters=200):
    g = (math.sqrt(5) - 1) / 2
    a, b = lo, hi
    for _ in range(iters):
        c, d = b - g * (b - a), a + g * (b - a)
        if f(c) < f(d):
            b = d
        else:
            a = c
    return (a + b) / 2


def dense_reml(y, x, groups, lam):
    """REML criterion of the random-intercept model from the dense n x n covariance (relative scale)."""
    n, p = x.shape
    z = (groups[:, None] == np.unique(groups)[None, :]).astype(float)
    v = np.eye(n) + lam * z @ z.T
    vi = np.linalg.inv(v)
    xvx = x.T @ vi @ x
    beta = np.linalg.solve(xvx, x.T @ vi @ y)
    r = y - x @ beta
    s2 = r @ vi @ r / (n - p)
    crit = np.linalg.slogdet(v)[1] + np.linalg.slogdet(xvx)[1] + (n - p) * (1 + math.log(2 * math.pi * s2))
    return crit, beta, s2


def test_random_intercept_matches_dense_reml(spark, sf_small):
    pdf = S.survey_frame(spark, sf_small).toPandas()
    y = pdf["y"].to_numpy()
    x = np.column_stack([np.ones(len(pdf)), pdf[MM.X].to_numpy()])
    g = pdf["site_id"].to_numpy()
    lam = golden(lambda t: dense_reml(y, x, g, t)[0], 1e-6, 5.0)
    crit, beta, s2 = dense_reml(y, x, g, lam)
    rows = {(r.kind, r.term): r for r in MM.lmm_site_intercept(spark, sf_small).collect()}
    assert rows[("fixed", "(Intercept)")].reml_criterion == pytest.approx(crit, rel=1e-7)
    assert rows[("fixed", MM.X)].estimate == pytest.approx(beta[1], rel=1e-4)
    assert rows[("variance", "residual")].estimate == pytest.approx(s2, rel=1e-4)
    assert rows[("variance", "site")].estimate == pytest.approx(lam * s2, rel=1e-3)


def test_nested_models_and_icc(spark, sf_small):
    cmp = {r.model: r for r in MM.lmm_compare(spark, sf_small).collect()}
    assert cmp["lmm_site_intercept"].log_likelihood >= cmp["ols"].log_likelihood
    assert cmp["lmm_site_slope"].log_likelihood >= cmp["lmm_site_intercept"].log_likelihood - 1e-6
    icc = MM.site_intraclass_correlation(spark, sf_small).first()
    assert icc.icc == pytest.approx(icc.var_site / (icc.var_site + icc.var_resid))


def test_residuals_add_up(spark, sf_small):
    res = MM.lmm_residuals(spark, sf_small).toPandas()
    frame = S.survey_frame(spark, sf_small).toPandas().set_index("survey_id")
    y = frame.loc[res["survey_id"], "y"].to_numpy()
    assert np.allclose(res["fitted"] + res["residual"], y)
    assert len(res) == len(frame)


def test_intercept_model_equals_the_single_covariate_fit(spark, sf_small):
    frame = S.survey_frame(spark, sf_small)
    blocks = cross_products(frame, "site_id", {"one": F.lit(1.0), "x": F.col(MM.X) - 10, "y": F.col("y")})
    old = {r.term: r for r in MM.lmm_site_intercept(spark, sf_small).collect()}
    fit = fit_intercept(blocks, [0, 1], reml=True)
    slope = old[MM.X]
    assert fit.beta[1] == pytest.approx(slope.estimate, rel=1e-4)
    assert fit.cov_beta[1, 1] ** 0.5 == pytest.approx(slope.std_error, rel=1e-4) and fit.df[1] == pytest.approx(slope.df, rel=0.02)
    assert fit.var_group == pytest.approx(old["site"].estimate, rel=1e-3)
    assert -2 * fit.log_likelihood == pytest.approx(slope.reml_criterion, rel=1e-6)


def test_fixed_selection_keeps_the_best_candidate(spark, sf_small):
    rows = MM.lmm_fixed_selection(spark, sf_small).collect()
    found = {(r.term, r.with_term): r.correlation for r in rows}
    assert all(found[b, a] == pytest.approx(c) and (a != b or c == 1) for (a, b), c in found.items())
    pdf = S.survey_frame(spark, sf_small).toPandas()
    z = lambda c: ((pdf[c] - pdf[c].mean()) / pdf[c].std()).to_numpy()
    columns = {"(Intercept)": np.ones(len(pdf)), "zt": z(MM.X), "zp": z("annual_precipitation")}
    columns["zt:zp"] = columns["zt"] * columns["zp"]
    kept = sorted({r.term for r in rows}, key=list(columns).index)
    x, y, g = np.column_stack([columns[t] for t in kept]), pdf["y"].to_numpy(), pdf["site_id"].to_numpy()
    lam = math.exp(golden(lambda t: dense_reml(y, x, g, math.exp(t))[0], -12, 4, 25))
    beta = dense_reml(y, x, g, lam)[1]
    for r in rows:
        assert r.estimate == pytest.approx(beta[kept.index(r.term)], rel=1e-3, abs=1e-4)
