import math

import numpy as np
import pytest

from quadrat.plans import bayes as B
from quadrat.plans.surveys import distinct_surveys


def importance(logp, mean, cov, draws=200_000, seed=1):
    """Posterior means and sds by importance sampling from a wide multivariate t (df 5) proposal."""
    rng = np.random.default_rng(seed)
    k = len(mean)
    chol = np.linalg.cholesky(cov * 4.0)
    z = rng.standard_normal((draws, k))
    u = rng.chisquare(5, size=draws) / 5
    t = mean + (z @ chol.T) / np.sqrt(u)[:, None]
    q = -0.5 * (5 + k) * np.log1p(np.einsum("ij,jk,ik->i", t - mean, np.linalg.inv(cov * 4.0), t - mean) / 5)
    lw = logp(t) - q
    w = np.exp(lw - lw.max())
    w /= w.sum()
    m = w @ t
    return m, np.sqrt(w @ (t - m) ** 2)


def test_linear_posterior_against_importance_sampling(spark, sf_small):
    s = distinct_surveys(spark, sf_small).dropna(subset=B.LINEAR_X).toPandas()
    x = np.column_stack([np.ones(len(s))] + [s[c].to_numpy() for c in B.LINEAR_X])
    y = np.log1p(s["observed_abundance"].to_numpy(float))
    rows = {r.parameter: r for r in B.bayes_linear(spark, sf_small).collect()}

    def logp(t):
        b, ls2 = t[:, :3], t[:, 3]
        s2 = np.exp(ls2)
        r = y[None, :] - b @ x.T
        ll = -0.5 * len(y) * ls2 - 0.5 * (r * r).sum(axis=1) / s2
        return ll - (b * b).sum(axis=1) / 200.0 - 0.01 * s2 + ls2

    mean = np.array([rows["b0"].mean, rows["b1"].mean, rows["b2"].mean, math.log(rows["s2"].mean)])
    sds = np.array([rows["b0"].sd, rows["b1"].sd, rows["b2"].sd, rows["s2"].sd / rows["s2"].mean])
    cov = np.diag(sds ** 2)
    bcov = np.linalg.inv(x.T @ x / rows["s2"].mean + np.eye(3) / 100.0)
    cov[:3, :3] = bcov
    m, sd = importance(logp, mean, cov)
    for j, name in enumerate(["b0", "b1", "b2"]):
        assert rows[name].mean == pytest.approx(m[j], abs=0.02 * sd[j])
        assert rows[name].sd == pytest.approx(sd[j], rel=0.05)


def test_poisson_posterior_against_importance_sampling(spark, sf_small):
    s = distinct_surveys(spark, sf_small).dropna(subset=[B.POISSON_X]).toPandas()
    x = s[B.POISSON_X].to_numpy() - s[B.POISSON_X].mean()
    y = s["observed_abundance"].to_numpy(float)
    rows = {r.parameter: r for r in B.bayes_poisson(spark, sf_small).collect()}

    def logp(t):
        eta = t[:, :1] + t[:, 1:2] * x[None, :]
        return (y[None, :] * eta - np.exp(eta)).sum(axis=1) - (t * t).sum(axis=1) / 200.0

    mean = np.array([rows["a"].mean, rows["b"].mean])
    cov = np.diag([rows["a"].sd ** 2, rows["b"].sd ** 2])
    m, sd = importance(logp, mean, cov, draws=100_000)
    for j, name in enumerate(["a", "b"]):
        assert rows[name].mean == pytest.approx(m[j], abs=0.02 * sd[j])
        assert rows[name].sd == pytest.approx(sd[j], rel=0.05)
        r = rows[name]
        assert r.q025 < r.mean < r.q975


def test_hierarchical_marginal_matches_dense_covariance(spark, sf_small):
    s = distinct_surveys(spark, sf_small).dropna(subset=["mean_annual_temp"]).toPandas()
    x = np.column_stack([np.ones(len(s)), s["mean_annual_temp"].to_numpy()])
    y = np.log1p(s["observed_abundance"].to_numpy(float))
    g = s["site_id"].to_numpy()
    sites = np.unique(g)
    stats = tuple(np.array(v) for v in zip(*[
        (m.sum(), x[m, 1].sum(), (x[m, 1] ** 2).sum(), y[m].sum(), (x[m, 1] * y[m]).sum(), (y[m] ** 2).sum())
        for m in (g == k for k in sites)]))
    z = (g[:, None] == sites[None, :]).astype(float)
    values = []
    for su, se in [(0.4, 0.7), (0.1, 1.0), (1.0, 0.5)]:
        cov = se ** 2 * np.eye(len(y)) + su ** 2 * z @ z.T + B.PRIOR_VAR * x @ x.T
        dense = -0.5 * (np.linalg.slogdet(cov)[1] + y @ np.linalg.solve(cov, y))
        dense += -B.SD_RATE * (su + se) + math.log(su) + math.log(se)
        got = B.hierarchical_terms(stats, math.log(su), math.log(se))[0]
        values.append(got - dense)
    assert max(values) - min(values) < 1e-6
    rows = {r.parameter: r for r in B.bayes_hierarchical(spark, sf_small).collect()}
    assert rows["sd_site"].q025 < rows["sd_site"].mean < rows["sd_site"].q975
    assert rows["b1"].q025 < rows["b1"].mean < rows["b1"].q975
