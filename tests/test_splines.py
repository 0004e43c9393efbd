import numpy as np
import pytest

from quadrat.operators.splines import LAMBDA_GRID, binomial_pspline, difference_penalty
from quadrat.plans import presence as PR


def dense_basis(x, lo, hi, k):
    h = (hi - lo) / (k - 3)
    out = np.zeros((len(x), k))
    for j in range(k):
        u = (x - (lo + (j - 3) * h)) / h
        out[:, j] = np.select([(u >= 0) & (u < 1), (u >= 1) & (u < 2), (u >= 2) & (u < 3), (u >= 3) & (u <= 4)],
                              [u ** 3 / 6, (-3 * u ** 3 + 12 * u ** 2 - 12 * u + 4) / 6,
                               (3 * u ** 3 - 24 * u ** 2 + 60 * u - 44) / 6, (4 - u) ** 3 / 6], 0.0)
    return out


def test_pspline_matches_dense_penalised_irls(spark, sf_mid):
    fit = binomial_pspline(PR.plots(spark, sf_mid), "presence", "pprim_ssite")
    pdf = PR.plots(spark, sf_mid).toPandas()
    x = pdf["pprim_ssite"].to_numpy()
    y = pdf["presence"].to_numpy(float)
    b = dense_basis(x, fit.lo, fit.hi, fit.k)
    assert np.allclose(b.sum(axis=1), 1.0)
    pen = difference_penalty(fit.k)
    beta = np.zeros(fit.k)
    for _ in range(100):
        eta = b @ beta
        p = 1 / (1 + np.exp(-eta))
        w = p * (1 - p)
        z = eta + (y - p) / w
        beta = np.linalg.solve(b.T @ (b * w[:, None]) + fit.lam * pen, b.T @ (w * z))
    np.testing.assert_allclose(fit.coef, beta, rtol=1e-4, atol=1e-5)
    assert fit.converged
    assert fit.lam in LAMBDA_GRID
    assert 2.0 <= fit.edf <= fit.k
    rows = PR.presence_gam_smooth(spark, sf_mid).collect()
    assert len(rows) == 100 and all(0 < r.probability < 1 for r in rows)
    assert rows[0].deviance_explained == pytest.approx(fit.deviance_explained)
