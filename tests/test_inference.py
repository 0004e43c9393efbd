import math

import numpy as np
import pytest

from quadrat.plans import inference as I
from quadrat.plans import pollination as PO
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def watch_pd(spark, sf_mid):
    return PO.watches(spark, sf_mid).toPandas()


def test_sql_oracles(spark, sf_mid):
    assert_matches(PO.gamma_moment_estimates(spark, sf_mid), sf_mid, PO.GAMMA_MOMENT_ESTIMATES_SQL)
    assert_matches(PO.pollen_histogram(spark, sf_mid), sf_mid, PO.POLLEN_HISTOGRAM_SQL)
    assert_matches(PO.visit_quantiles(spark, sf_mid), sf_mid, PO.VISIT_QUANTILES_SQL)


def test_bootstrap_mean_against_row_resampling(spark, sf_mid, watch_pd):
    rng = np.random.default_rng(7)
    got = {r.taxon: r for r in I.bootstrap_mean_interval(spark, sf_mid).collect()}
    for taxon, g in watch_pd.groupby("taxon"):
        x = g["visits"].to_numpy(float)
        reps = x[rng.integers(0, len(x), size=(10000, len(x)))].mean(axis=1)
        r = got[taxon]
        se = x.std(ddof=1) / math.sqrt(len(x))
        assert r.observed_mean == pytest.approx(x.mean(), rel=1e-12)
        assert abs(r.bootstrap_mean - x.mean()) < 0.05 * se
        assert r.q025 == pytest.approx(np.quantile(reps, 0.025), rel=0.02)
        assert r.q975 == pytest.approx(np.quantile(reps, 0.975), rel=0.02)


def test_permutation_against_brute_force(spark, sf_mid):
    from quadrat.plans.surveys import distinct_surveys
    from quadrat.sources.tables import load_table

    sites = load_table(spark, sf_mid, "field_sites").select("site_id", "region")
    s = distinct_surveys(spark, sf_mid).join(sites, "site_id").toPandas()
    a = s[s.region == I.REGION_A]["observed_abundance"].to_numpy(float)
    b = s[s.region == I.REGION_B]["observed_abundance"].to_numpy(float)
    pooled = np.concatenate([a, b])
    rng = np.random.default_rng(3)
    stats = np.empty(10000)
    for i in range(10000):
        perm = rng.permutation(pooled)
        stats[i] = perm[: len(a)].mean() - perm[len(a):].mean()
    obs = a.mean() - b.mean()
    r = I.permutation_mean_difference(spark, sf_mid).first()
    assert r.observed == pytest.approx(obs, rel=1e-12)
    assert r.p_greater == pytest.approx((stats >= obs).mean(), abs=0.01)
    assert r.p_less == pytest.approx((stats <= obs).mean(), abs=0.01)


def test_permute_within_laws(spark, sf_small):
    a = I.permute_within_margins(spark, sf_small).toPandas()
    for _, g in a.groupby(["site_id", "year"]):
        assert sorted(g["visits"]) == sorted(g["permuted_visits"])
    assert a["visit_id"].is_unique
    other = I.permute_within_margins(spark, sf_small, seed=5).toPandas().set_index("visit_id")
    assert (other.loc[a["visit_id"], "permuted_visits"].to_numpy() != a["permuted_visits"].to_numpy()).any()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = I.permute_within_margins(spark, sf_small).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    m = a.merge(b, on="visit_id")
    assert (m["permuted_visits_x"] == m["permuted_visits_y"]).all()


def test_compound_against_simulation(spark, sf_mid, watch_pd):
    lo = PO.loads(spark, sf_mid).where("plant = 'lamira fistella'").toPandas()["consp_grains"].to_numpy(float)
    k = watch_pd["visits"].to_numpy()
    rng = np.random.default_rng(11)
    totals = np.array([rng.permutation(lo)[: min(kk, len(lo))].sum() for kk in rng.choice(k, 10000)])
    r = I.pollination_compound_resample(spark, sf_mid).first()
    assert r.replicates == 10000
    assert r.mean == pytest.approx(totals.mean(), rel=0.05)
    assert r.sd == pytest.approx(totals.std(ddof=1), rel=0.05)
    assert r.q975 == pytest.approx(np.quantile(totals, 0.975), rel=0.05)
    assert r.share_zero == pytest.approx((totals == 0).mean(), abs=0.01)


def test_bootstrap_median_is_a_resampled_median(spark, sf_small):
    lo = PO.loads(spark, sf_small).toPandas()
    got = {r.plant: r for r in I.bootstrap_median_interval(spark, sf_small).collect()}
    for plant, g in lo.groupby("plant"):
        x = np.sort(g["consp_grains"].to_numpy(float))
        assert got[plant].observed_median == pytest.approx(np.median(x))
        assert x[0] <= got[plant].q025 <= got[plant].q975 <= x[-1]


def test_distribution_fits(spark, sf_mid, watch_pd):
    rows = {(r.distribution, r.parameter): r for r in PO.visit_distribution_fits(spark, sf_mid).collect()}
    x = watch_pd["visits"].to_numpy(float)
    lam = rows[("poisson", "lambda")]
    assert lam.estimate == pytest.approx(x.mean())
    ll = sum(v * math.log(x.mean()) - x.mean() - math.lgamma(v + 1) for v in x)
    assert lam.log_likelihood == pytest.approx(ll, rel=1e-10)
    size = rows[("nbinom", "size")].estimate
    mu = x.mean()

    def nb(r):
        return sum(math.lgamma(v + r) - math.lgamma(r) - math.lgamma(v + 1) + r * math.log(r / (r + mu))
                   + v * math.log(mu / (r + mu)) for v in x)

    assert nb(size) >= nb(size * 1.01) and nb(size) >= nb(size * 0.99)
    assert rows[("gamma", None)].status == "zero_values"
    freq = {r.value: r for r in PO.visit_fit_frequencies(spark, sf_mid).where("distribution = 'poisson'").collect()}
    assert freq[0].observed == (x == 0).sum()
    assert freq[max(freq)].observed_cdf == pytest.approx(1.0)
