import math

import numpy as np
import pytest

from quadrat.functions import distributions as D
from quadrat.operators.glm import glm, glm_batch
from quadrat.plans import counts as C
from quadrat.plans import surveys as S


@pytest.fixture(scope="module")
def frame_pd(spark, sf_small):
    return S.survey_frame(spark, sf_small).toPandas().sort_values("survey_id").reset_index(drop=True)


def numpy_poisson(x, y, iters=50):
    b = np.zeros(x.shape[1])
    b[0] = math.log(y.mean())
    for _ in range(iters):
        mu = np.exp(x @ b)
        z = x @ b + (y - mu) / mu
        b = np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (mu * z))
    mu = np.exp(x @ b)
    return b, np.linalg.inv(x.T @ (x * mu[:, None])), mu


def test_poisson_glm_matches_numpy(spark, sf_small, frame_pd):
    x = np.column_stack([np.ones(len(frame_pd))] + [frame_pd[c].to_numpy(float) for c in S.COVARIATES])
    y = frame_pd["observed_abundance"].to_numpy(float)
    b, cov, mu = numpy_poisson(x, y)
    rows = {r["term"]: r for r in C.abundance_poisson_glm(spark, sf_small).collect()}
    for i, t in enumerate(["(Intercept)"] + S.COVARIATES):
        assert rows[t]["estimate"] == pytest.approx(b[i], rel=1e-6, abs=1e-9)
        assert rows[t]["std_error"] == pytest.approx(math.sqrt(cov[i, i]), rel=1e-5)
    ll = (y * np.log(mu) - mu - np.array([math.lgamma(v + 1) for v in y])).sum()
    assert rows["(Intercept)"]["aic"] == pytest.approx(-2 * ll + 2 * x.shape[1], rel=1e-9)
    dev = 2 * (np.where(y > 0, y * np.log(np.where(y > 0, y, 1) / mu), 0) - (y - mu)).sum()
    assert rows["(Intercept)"]["residual_deviance"] == pytest.approx(dev, rel=1e-8)
    assert rows["(Intercept)"]["converged"]


def test_batch_engine_equals_single(spark, sf_small):
    frame = S.survey_frame(spark, sf_small)
    one = glm(frame, "observed_abundance", ["mean_annual_temp", "total_edge"])
    many = glm_batch(frame, "observed_abundance", S.COVARIATES,
                     {"a": ["mean_annual_temp", "total_edge"], "b": []})
    np.testing.assert_allclose(many["a"].coefficients, one.coefficients, rtol=1e-8)
    assert many["a"].log_likelihood == pytest.approx(one.log_likelihood, rel=1e-10)
    assert many["b"].coefficients[0] == pytest.approx(math.log(frame.toPandas()["observed_abundance"].mean()),
                                                      rel=1e-8)


def test_quantile_residual_laws(spark, sf_small):
    a = C.poisson_quantile_residuals(spark, sf_small).toPandas().sort_values("survey_id")
    assert ((a["lower"] <= a["residual"]) & (a["residual"] <= a["upper"])).all()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = C.poisson_quantile_residuals(spark, sf_small).toPandas().sort_values("survey_id")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    np.testing.assert_allclose(a["residual"].to_numpy(), b["residual"].to_numpy(), rtol=1e-12)
    # the Poisson CDF column against the scalar incomplete-gamma form
    flags = C.poisson_residual_flags(spark, sf_small).toPandas().set_index("survey_id")
    frame = S.survey_frame(spark, sf_small).toPandas().set_index("survey_id")
    for sid in a["survey_id"].head(50):
        y = int(frame.loc[sid, "observed_abundance"])
        mu = flags.loc[sid, "mu"]
        assert a.set_index("survey_id").loc[sid, "upper"] == pytest.approx(D.poisson_cdf(y, mu), rel=1e-9, abs=1e-12)


def test_uniformity_matches_numpy(spark, sf_small):
    res = np.sort(C.poisson_quantile_residuals(spark, sf_small).toPandas()["residual"].to_numpy())
    n = len(res)
    i = np.arange(1, n + 1)
    d = max((i / n - res).max(), (res - (i - 1) / n).max())
    row = C.residual_uniformity(spark, sf_small).first()
    assert row["n"] == n and row["ks_distance"] == pytest.approx(d, rel=1e-12)
    assert 0 <= row["ks_p_value"] <= 1


def test_zero_inflation_expected(spark, sf_small):
    flags = C.poisson_residual_flags(spark, sf_small).toPandas()
    row = C.zero_inflation_test(spark, sf_small).first()
    assert row["expected_zeros"] == pytest.approx(np.exp(-flags["mu"]).sum(), rel=1e-9)
    assert 0 <= row["p_value"] <= 1


def test_model_selection_weights(spark, sf_small):
    rows = C.abundance_model_selection(spark, sf_small).collect()
    assert len(rows) == 11
    assert sum(r["weight"] for r in rows) == pytest.approx(1.0)
    assert min(r["delta"] for r in rows) == 0.0
    subsets = C.abundance_all_subsets(spark, sf_small).collect()
    assert len(subsets) == 64 and sorted(r["rank"] for r in subsets) == list(range(1, 65))
    tw = {r["term"]: r for r in C.abundance_term_weights(spark, sf_small).collect()}
    assert all(r["models"] == 32 and 0 <= r["sum_weight"] <= 1 + 1e-12 for r in tw.values())
    by_name = {r["model"]: r for r in subsets}
    sel = {r["model"]: r for r in rows}
    for name in sel:
        assert sel[name]["log_likelihood"] == pytest.approx(by_name[name]["log_likelihood"], rel=1e-9)


def test_deviance_table_is_nested(spark, sf_small):
    rows = sorted(C.poisson_deviance_table(spark, sf_small).collect(), key=lambda r: r["step"])
    devs = [r["deviance"] for r in rows]
    assert all(a >= b - 1e-6 for a, b in zip(devs, devs[1:]))
    full = {r["term"]: r for r in C.abundance_poisson_glm(spark, sf_small).collect()}
    assert devs[-1] == pytest.approx(full["(Intercept)"]["residual_deviance"], rel=1e-8)
    assert devs[0] == pytest.approx(full["(Intercept)"]["null_deviance"], rel=1e-8)


def test_dispersion_test_against_simulation(spark, sf_small, frame_pd):
    x = np.column_stack([np.ones(len(frame_pd))] + [frame_pd[c].to_numpy(float) for c in S.COVARIATES])
    y = frame_pd["observed_abundance"].to_numpy(float)
    _, _, mu = numpy_poisson(x, y)
    rng = np.random.default_rng(5)
    sims = ((rng.poisson(mu, size=(4000, len(mu))) - mu) ** 2).sum(axis=1)
    r = C.dispersion_test(spark, sf_small).first()
    assert r.observed == pytest.approx(((y - mu) ** 2).sum(), rel=1e-6)
    assert r.expected == pytest.approx(sims.mean(), rel=0.02)
    assert r.ratio > 1.0
    assert r.p_value == pytest.approx(min(1.0, 2 * min((sims >= r.observed).mean(), (sims <= r.observed).mean())),
                                      abs=0.02)
