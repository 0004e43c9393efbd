import math

import numpy as np
import pandas as pd
import pytest
from quadrat.plans import presence as PR
from quadrat.plans import surveys as S
from tests.oracle import assert_matches


def test_sql_oracles(spark, sf_mid):
    assert_matches(PR.plot_binned_map(spark, sf_mid), sf_mid, PR.PLOT_BINNED_MAP_SQL)
    assert_matches(PR.standardize_plot_covariates(spark, sf_mid), sf_mid, PR.STANDARDIZE_PLOT_COVARIATES_SQL)
    assert_matches(PR.presence_proportion_profile(spark, sf_mid), sf_mid, PR.PRESENCE_PROPORTION_PROFILE_SQL)
    assert_matches(PR.presence_correlogram(spark, sf_mid), sf_mid, PR.CORRELOGRAM_SQL, rel=1e-9)


def test_logistic_matches_numpy(spark, sf_mid):
    pdf = PR.model_frame(spark, sf_mid).toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[t].to_numpy() for t in PR.Z_TERMS])
    y = pdf["presence"].to_numpy()
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        w = p * (1 - p)
        b = b + np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ b))
    cov = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
    rows = {r.term: r for r in PR.presence_logistic_glm(spark, sf_mid).collect()}
    for i, t in enumerate(["(Intercept)"] + PR.Z_TERMS):
        assert rows[t].estimate == pytest.approx(b[i], rel=1e-6)
        assert rows[t].std_error == pytest.approx(math.sqrt(cov[i, i]), rel=1e-5)
    dev = -2 * (y * np.log(p) + (1 - y) * np.log(1 - p)).sum()
    assert rows["z_pprim"].residual_deviance == pytest.approx(dev, rel=1e-8)
    assert not rows["z_pprim"].separation
    ladder = {r.model: r for r in PR.logistic_likelihood_ratio(spark, sf_mid).collect()}
    assert ladder["m3"].log_likelihood == pytest.approx(-dev / 2, rel=1e-8)


def test_spearman_matches_pandas(spark, sf_mid):
    pdf = PR.plots(spark, sf_mid).toPandas()[PR.SPEARMAN_COLUMNS].dropna()
    ranks = pdf.rank(method="average")
    got = {(r.var1, r.var2): r.rho for r in PR.plot_spearman_matrix(spark, sf_mid).collect()}
    for a in PR.SPEARMAN_COLUMNS:
        for b in PR.SPEARMAN_COLUMNS:
            assert got[(a, b)] == pytest.approx(np.corrcoef(ranks[a], ranks[b])[0, 1], rel=1e-9, abs=1e-12)


def test_loess_matches_brute_force(spark, sf_small):
    pdf = S.survey_frame(spark, sf_small).toPandas()
    x, y = pdf["mean_summer_temp"].to_numpy(), pdf["y"].to_numpy()
    q = int(math.floor(0.75 * len(x)))
    got = pd.DataFrame([r.asDict() for r in S.loess_trend(spark, sf_small).collect()]).sort_values("point")
    for _, r in got.iloc[::7].iterrows():
        d = np.abs(x - r["x"])
        h = np.sort(d)[q - 1]
        w = np.where(d <= h, (1 - (d / h) ** 3) ** 3, 0.0)
        t = x - r["x"]
        X = np.column_stack([np.ones_like(t), t, t * t])
        coef = np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (w * y))
        assert r["fit"] == pytest.approx(coef[0], rel=1e-8)


def test_held_out_sites(spark, sf_mid):
    rows = PR.presence_site_holdout(spark, sf_mid).join(
        PR.plots(spark, sf_mid).drop("presence"), "plot_id").toPandas()
    assert (rows.groupby("site_id")["fold"].nunique() == 1).all()
    sites = rows.groupby("fold")["site_id"].nunique()
    assert len(sites) == 5 and sites.max() - sites.min() <= 1
    x = np.column_stack([np.ones(len(rows)), rows[["pprim_ssite", "psec_ssite", "pdens_1km"]]])
    y = rows["presence"].to_numpy(float)
    for fold in range(1, 6):
        seen, coef = (rows["fold"] != fold).to_numpy(), np.zeros(4)
        for _ in range(50):
            mu = 1 / (1 + np.exp(-x[seen] @ coef))
            coef += np.linalg.solve((x[seen] * (mu * (1 - mu))[:, None]).T @ x[seen], x[seen].T @ (y[seen] - mu))
        assert np.allclose(rows["probability"][~seen], 1 / (1 + np.exp(-x[~seen] @ coef)), atol=1e-7)
    p = rows["probability"].to_numpy()
    above = p[y == 1][:, None] - p[y == 0]
    assert np.isclose(rows["auc"].iloc[0], ((above > 0) + 0.5 * (above == 0)).mean())


def test_separated_folds_have_no_fit(spark):
    rows = spark.createDataFrame([(i % 2 + 1, float(i), int(i > 9)) for i in range(20)], "fold int, x double, y int")
    assert PR.held_out_logits(rows, "y", ["x"], 2) == [None, None]
