"""Additive models against the single-smooth fit and on planted shapes."""

import numpy as np
import pandas as pd
import pytest

from quadrat.operators.additive import basis, fit_additive, pattern_p_value
from quadrat.operators.splines import binomial_pspline
from quadrat.plans import presence as P


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(12)
    x, z, g = rng.random(3000), rng.random(3000), rng.choice(["a", "b", "c"], 3000)
    wave, noise = np.sin(6 * x), rng.normal(size=3000)
    frame = pd.DataFrame({"x": x, "z": z, "g": g, "wave": wave + (g == "b") + (2 * z - 1) ** 2 + 0.3 * noise,
                          "flat": noise, "fast": np.sin(90 * x) + 0.3 * noise})
    return frame, spark.createDataFrame(frame).persist()


def test_splines_sum_to_one():
    assert basis(np.linspace(0, 2, 50), 0, 2, 9).sum(1) == pytest.approx(1)


def test_binomial_fit_equals_the_single_smooth(spark, sf_mid):
    rows = P.plots(spark, sf_mid)
    one, fit = binomial_pspline(rows, "presence", "pprim_ssite"), fit_additive(rows, "presence", ["pprim_ssite"], family="binomial")
    assert fit.aic == pytest.approx(one.aic, abs=0.01) and fit.deviance_explained == pytest.approx(one.deviance_explained, abs=1e-5)


def test_two_smooths_and_a_factor(planted):
    frame, rows = planted
    fit = fit_additive(rows, "wave", ["x", "z"], ["g"])
    truth = np.sin(6 * frame["x"]) + (frame["g"] == "b") + (2 * frame["z"] - 1) ** 2
    assert np.abs(fit.fitted(frame) - truth).mean() < 0.03
    assert fit.scale == pytest.approx(0.09, rel=0.1) and max(fit.smooth_p.values()) < 1e-6
    assert fit.edf == pytest.approx(3 + sum(fit.smooth_edf.values()), abs=1e-3)
    assert fit.penalties["x"] != fit.penalties["z"]


def test_flat_and_stiff_smooths_show(planted):
    _, rows = planted
    flat, fast, wave = (fit_additive(rows, y, ["x"]) for y in ("flat", "fast", "wave"))
    assert flat.smooth_p["x"] > 0.01 and wave.smooth_p["x"] < 1e-6
    assert pattern_p_value(flat, rows, "flat", "x") > 0.01 and pattern_p_value(fast, rows, "fast", "x") < 1e-6


def test_compared_models(spark, sf_mid):
    rows = {r.model: r for r in P.presence_gam_compare(spark, sf_mid).collect()}
    assert set(rows) == {"gaussian", "binomial", "binomial_region"}
    assert rows["binomial_region"].deviance_explained > rows["binomial"].deviance_explained
    for r in rows.values():
        assert r.n == 3000 and 0.9 < r.edf <= 9 and 0 <= r.smooth_p_value <= 1 and 0 <= r.basis_p_value <= 1
