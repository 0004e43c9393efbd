import math

import numpy as np
import pandas as pd
import pytest

from quadrat.operators.glmm import logistic_glmm_laplace, poisson_glmm_laplace
from quadrat.operators.site_logit import log_likelihoods, summarize_groups
from quadrat.plans import bayes
from quadrat.plans.presence import Z_TERMS, model_frame


def laplace_ll(y, x, g, beta, var, family):
    """Laplace log-likelihood of a random-intercept GLM, group by group with NumPy."""
    total = 0.0
    for grp in np.unique(g):
        yy, xx = y[g == grp], x[g == grp]
        eta0 = xx @ beta
        b = 0.0
        for _ in range(100):
            eta = eta0 + b
            mu = np.exp(eta) if family == "poisson" else 1 / (1 + np.exp(-eta))
            v = mu if family == "poisson" else mu * (1 - mu)
            step = ((yy - mu).sum() - b / var) / (v.sum() + 1 / var)
            b += step
            if abs(step) < 1e-12:
                break
        eta = eta0 + b
        if family == "poisson":
            mu = np.exp(eta)
            ll = (yy * eta - mu - np.array([math.lgamma(v + 1) for v in yy])).sum()
            d = mu.sum() + 1 / var
        else:
            p = 1 / (1 + np.exp(-eta))
            ll = (yy * eta - np.log1p(np.exp(eta))).sum()
            d = (p * (1 - p)).sum() + 1 / var
        total += ll - b * b / (2 * var) - 0.5 * math.log(var) - 0.5 * math.log(d)
    return total


@pytest.mark.parametrize("family", ["binomial", "poisson"])
def test_laplace_fit_is_the_maximum(spark, sf_small, family):
    frame = model_frame(spark, sf_small).select("site_id", "presence", *Z_TERMS)
    if family == "poisson":
        from pyspark.sql import functions as F

        frame = frame.withColumn("presence", F.col("presence") + F.round(F.abs(F.col("z_pprim")) * 3))
        fit = poisson_glmm_laplace(frame, "presence", Z_TERMS, "site_id")
    else:
        fit = logistic_glmm_laplace(frame, "presence", Z_TERMS, "site_id")
    pdf = frame.toPandas()
    y = pdf["presence"].to_numpy(float)
    x = np.column_stack([np.ones(len(pdf))] + [pdf[t].to_numpy() for t in Z_TERMS])
    g = pdf["site_id"].to_numpy()
    ll = laplace_ll(y, x, g, fit.beta, fit.var_group, family)
    assert fit.converged
    assert fit.log_likelihood == pytest.approx(ll, rel=1e-6)
    for j in range(len(fit.beta)):
        for h in (-0.01, 0.01):
            beta = fit.beta.copy()
            beta[j] += h
            assert laplace_ll(y, x, g, beta, fit.var_group, family) <= ll + 1e-6
    for f in (0.95, 1.05):
        assert laplace_ll(y, x, g, fit.beta, fit.var_group * f, family) <= ll + 1e-6


def test_site_intercepts_are_integrated_out(spark, sf_small):
    frame = model_frame(spark, sf_small).select("site_id", "presence", *Z_TERMS)
    thetas = np.array([[-0.6, 1.2, 0.9, -0.2, 0.3], [-0.9, 1.25, 0.85, -0.25, -3.0], [0.1, 1.15, 0.95, -0.2, 1.0]])
    found = log_likelihoods(spark, summarize_groups(frame, "presence", Z_TERMS, "site_id", np.array([1.2, 0.9, -0.2]), 0.0, 4), thetas)
    pdf = frame.toPandas()
    for theta, value in zip(thetas, found):
        sd, total = math.exp(theta[-1]), 0.0
        u = np.linspace(-9, 9, 4001)
        for _, own in pdf.groupby("site_id"):
            eta = (own[Z_TERMS] @ theta[1:-1]).to_numpy()[:, None] + theta[0] + sd * u
            ll = (own["presence"].to_numpy()[:, None] * eta - np.logaddexp(0, eta)).sum(0) - u ** 2 / 2
            total += np.log(np.exp(ll).sum() * (u[1] - u[0]) / math.sqrt(2 * math.pi))
        assert value == pytest.approx(total, abs=1e-3)


def test_caller_gets_no_summaries_of_groups(spark, monkeypatch):
    rng = np.random.default_rng(3)
    site, x = np.arange(6000) % 300, rng.normal(size=6000)
    seen = rng.random(6000) < 1 / (1 + np.exp(-x - rng.normal(size=300)[site]))
    frame = spark.createDataFrame(pd.DataFrame({"site": site, "seen": seen.astype(float), "x": x}))
    cells, whole = [], type(frame).toPandas

    def counted(self):
        found = whole(self)
        cells.append(found.size)
        return found

    monkeypatch.setattr(type(frame), "toPandas", counted)
    fit = logistic_glmm_laplace(frame, "seen", ["x"], "site")
    assert fit.converged and len(fit.effects) == 300 and abs(fit.beta[1] - 1) < 0.15
    assert max(cells) < 10 * 300


def test_hierarchical_posterior_is_near_a_random_walk(spark, sf_small):
    """A Metropolis walk over all intercepts and parameters, which shares nothing with the tested method."""
    pdf = model_frame(spark, sf_small).select("site_id", "presence", *Z_TERMS).toPandas()
    site, x, y = np.unique(pdf["site_id"], return_inverse=True)[1], pdf[Z_TERMS].to_numpy(), pdf["presence"].to_numpy()
    rng, m = np.random.default_rng(4), site.max() + 1
    alpha, b, a0, sd, kept = np.zeros(m), np.zeros(3), 0.0, 1.0, []
    rows = lambda alpha, b: y * (alpha[site] + x @ b) - np.logaddexp(0, alpha[site] + x @ b)
    for step in range(60_000):
        new = alpha + 0.9 * rng.normal(size=m)
        gain = np.bincount(site, rows(new, b) - rows(alpha, b)) - ((new - a0) ** 2 - (alpha - a0) ** 2) / (2 * sd ** 2)
        alpha = np.where(np.log(rng.random(m)) < gain, new, alpha)
        new = b + 0.12 * rng.normal(size=3)
        if np.log(rng.random()) < (rows(alpha, new) - rows(alpha, b)).sum() - (new @ new - b @ b) / 10:
            b = new
        precision = m / sd ** 2 + 0.5
        a0 = alpha.sum() / sd ** 2 / precision + rng.normal() / math.sqrt(precision)
        new = sd * math.exp(0.3 * rng.normal())
        value = lambda s: -m * math.log(s) - ((alpha - a0) ** 2).sum() / (2 * s * s) - s + math.log(s)
        if math.log(rng.random()) < value(new) - value(sd):
            sd = new
        if step > 5000:
            kept.append([a0, *b, sd])
    kept = np.array(kept)
    found = {r.parameter: r for r in bayes.bayes_hier_logistic(spark, sf_small).collect()}
    for k, name in enumerate(["alpha0", "b1", "b2", "b3", "sigma_site"]):
        r, mean, sd = found[name], kept[:, k].mean(), kept[:, k].std()
        low, high = np.quantile(kept[:, k], [0.025, 0.975])
        assert abs(r.mean - mean) < 0.12 * sd and r.sd == pytest.approx(sd, rel=0.12), (name, mean, sd, r)
        assert r.q025 - r.mean == pytest.approx(low - mean, rel=0.15) and r.q975 - r.mean == pytest.approx(high - mean, rel=0.15)
