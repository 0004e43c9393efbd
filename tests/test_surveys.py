import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrat.functions import distributions as D
from quadrat.plans import surveys as S
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def frame_pd(spark, sf_small):
    return S.survey_frame(spark, sf_small).toPandas().sort_values("survey_id").reset_index(drop=True)


def _design(pdf, cols):
    return np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in cols])


def test_ols_summary_matches_numpy(spark, sf_small, frame_pd):
    out = {r["term"]: r for r in S.abundance_ols_summary(spark, sf_small).collect()}
    x = _design(frame_pd, S.COVARIATES)
    y = frame_pd["y"].to_numpy()
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ b
    n, p = x.shape
    s2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ x)))
    for i, term in enumerate(["(Intercept)"] + S.COVARIATES):
        assert out[term]["estimate"] == pytest.approx(b[i], rel=1e-7, abs=1e-10)
        assert out[term]["std_error"] == pytest.approx(se[i], rel=1e-7)
    r2 = 1 - resid @ resid / ((y - y.mean()) ** 2).sum()
    assert out["(Intercept)"]["r_squared"] == pytest.approx(r2, rel=1e-9)
    assert out["(Intercept)"]["n"] == n


def test_intervals_and_influence_match_hat_matrix(spark, sf_small, frame_pd):
    x = _design(frame_pd, S.COVARIATES)
    y = frame_pd["y"].to_numpy()
    xtx_inv = np.linalg.inv(x.T @ x)
    h = np.einsum("ij,jk,ik->i", x, xtx_inv, x)
    b = xtx_inv @ x.T @ y
    n, p = x.shape
    sigma = math.sqrt(((y - x @ b) ** 2).sum() / (n - p))
    infl = S.ols_influence(spark, sf_small).toPandas().sort_values("survey_id").reset_index(drop=True)
    np.testing.assert_allclose(infl["leverage"], h, rtol=1e-6)
    r = (y - x @ b) / (sigma * np.sqrt(1 - h))
    np.testing.assert_allclose(infl["std_residual"], r, rtol=1e-6)
    np.testing.assert_allclose(infl["cooks_distance"], r ** 2 * h / (p * (1 - h)), rtol=1e-6)
    pi = S.ols_prediction_intervals(spark, sf_small).toPandas().sort_values("survey_id").reset_index(drop=True)
    np.testing.assert_allclose(pi["se_fit"], sigma * np.sqrt(h), rtol=1e-6)
    t = D.t_ppf(0.975, n - p)
    np.testing.assert_allclose(pi["pred_high"] - pi["fitted"], t * sigma * np.sqrt(1 + h), rtol=1e-6)


def test_vif_r2_path_and_standardized(spark, sf_small, frame_pd):
    vif = {r["term"]: r["vif"] for r in S.climate_vif(spark, sf_small).collect()}
    corr = np.corrcoef(frame_pd[S.COVARIATES].to_numpy(float).T)
    np.testing.assert_allclose([vif[c] for c in S.COVARIATES], np.diag(np.linalg.inv(corr)), rtol=1e-6)
    path = sorted(S.r2_path(spark, sf_small).collect(), key=lambda r: r["step"])
    y = frame_pd["y"].to_numpy()
    for k, row in enumerate(path):
        x = _design(frame_pd, S.COVARIATES[:k])
        b, *_ = np.linalg.lstsq(x, y, rcond=None)
        rss = ((y - x @ b) ** 2).sum()
        n = len(y)
        assert row["log_likelihood"] == pytest.approx(-n / 2 * (math.log(2 * math.pi * rss / n) + 1), rel=1e-9)
    r2s = [r["r_squared"] for r in path]
    assert all(a <= b + 1e-12 for a, b in zip(r2s, r2s[1:]))
    std = S.standardized_slopes(spark, sf_small).collect()
    z = (frame_pd[S.COVARIATES] - frame_pd[S.COVARIATES].mean()) / frame_pd[S.COVARIATES].std()
    zy = (y - y.mean()) / y.std(ddof=1)
    bz, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(z)), z.to_numpy()]), zy, rcond=None)
    got = {r["term"]: r["standardized_slope"] for r in std}
    np.testing.assert_allclose([got[c] for c in S.COVARIATES], bz[1:], rtol=1e-6)


@pytest.mark.parametrize("job,sql", [
    (S.abundance_describe, S.ABUNDANCE_DESCRIBE_SQL),
    (S.abundance_quantile_bins, S.ABUNDANCE_QUANTILE_BINS_SQL),
    (S.abundance_box_stats, S.ABUNDANCE_BOX_STATS_SQL),
    (S.piecewise_temperature_lines, S.PIECEWISE_TEMPERATURE_LINES_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_summaries_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_matches(job(spark, d), d, sql)


def test_normal_qq_positions(spark, sf_small):
    qq = S.abundance_normal_qq(spark, sf_small).toPandas()
    for region, g in qq.groupby("region"):
        n = len(g)
        assert sorted(g["i"]) == list(range(1, n + 1))
        g = g.sort_values("i")
        assert list(g["sample"]) == sorted(g["sample"])
        a = 3 / 8 if n <= 10 else 0.5
        expected = [D.norm_ppf((i - a) / (n + 1 - 2 * a)) for i in g["i"]]
        np.testing.assert_allclose(g["theoretical"], expected, rtol=1e-7, atol=1e-9)


def test_qq_same_under_repartition(spark, sf_small):
    a = sorted(S.abundance_normal_qq(spark, sf_small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(S.abundance_normal_qq(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_studentized_range_known_values():
    assert D.qtukey(0.95, 3, 1e9) == pytest.approx(3.314, abs=2e-3)
    assert D.qtukey(0.95, 2, 10) == pytest.approx(3.151, abs=2e-3)
    assert D.qtukey(0.95, 5, 20) == pytest.approx(4.232, abs=2e-3)


def test_levene_and_anova(spark, sf_small):
    df = S.surveys_with_region(spark, sf_small).toPandas()
    med = df.groupby("region")["y"].transform("median")
    d = (df["y"] - med).abs()
    groups = [d[df["region"] == r].to_numpy() for r in sorted(df["region"].unique())]
    n, k = len(d), len(groups)
    ssb = sum(len(g) * (g.mean() - d.mean()) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    lev = S.levene_by_region(spark, sf_small).first()
    assert lev["f_value"] == pytest.approx((ssb / (k - 1)) / (ssw / (n - k)), rel=1e-9)
    seq = {r["term"]: r for r in S.anova_sequential(spark, sf_small).collect()}
    e = df[df["effort_minutes"].notna()]
    tss = ((e["y"] - e["y"].mean()) ** 2).sum()
    total = sum(seq[t]["sum_sq"] for t in seq)
    assert total == pytest.approx(tss, rel=1e-9)
    assert seq["Residuals"]["sum_sq"] == pytest.approx(
        ((e["y"] - e.groupby(["region", "effort_minutes"])["y"].transform("mean")) ** 2).sum(), rel=1e-9)
    t3 = {r["term"]: r for r in S.anova_type3(spark, sf_small).collect()}
    assert t3["region:effort"]["sum_sq"] == pytest.approx(seq["region:effort"]["sum_sq"], rel=1e-6)


def test_type3_invariant_to_level_order():
    from quadrat.operators.anova import CellModel

    rng = np.random.default_rng(1)
    cells = [dict(a=a, b=b, n=int(rng.integers(2, 9)), sy=0.0, syy=0.0) for a in "xyz" for b in (1, 2)]
    for c in cells:
        vals = rng.normal(size=c["n"]) + (c["a"] == "y") * 0.7
        c["sy"], c["syy"] = float(vals.sum()), float((vals ** 2).sum())
    terms = [("a",), ("b",), ("a", "b")]
    one = {r["term"]: r["sum_sq"] for r in CellModel(cells, ["a", "b"], terms, "sum").type3()}
    renamed = [dict(c, a={"x": "q", "y": "a", "z": "m"}[c["a"]]) for c in cells]
    two = {r["term"]: r["sum_sq"] for r in CellModel(renamed, ["a", "b"], terms, "sum").type3()}
    for t in one:
        assert one[t] == pytest.approx(two[t], rel=1e-9, abs=1e-12)


def test_tukey_pairs_shape(spark, sf_small):
    rows = S.tukey_region_pairs(spark, sf_small).collect()
    regions = {r["region_a"] for r in rows} | {r["region_b"] for r in rows}
    assert len(rows) == len(regions) * (len(regions) - 1) // 2
    for r in rows:
        assert r["diff"] >= 0 and r["ci_low"] <= r["diff"] <= r["ci_high"] and 0 <= r["p_adj"] <= 1
