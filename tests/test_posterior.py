import math

import numpy as np
import pytest

from quadrat.plans import posterior as P


@pytest.fixture(scope="module")
def chains(spark, sf_small):
    pdf = P.clean_draws(spark, sf_small).toPandas()
    out = {}
    for (run, par), g in pdf.groupby(["run_id", "parameter"]):
        seqs = [c.sort_values("iteration")["value"].to_numpy() for _, c in g.groupby("chain")]
        out[(run, par)] = seqs
    return out


def gelman(seqs):
    n = min(len(s) for s in seqs)
    x = np.array([s[:n] for s in seqs])
    w = x.var(axis=1, ddof=1).mean()
    b = n * x.mean(axis=1).var(ddof=1)
    v = (n - 1) / n * w + b / n
    return x, n, v, math.sqrt(v / w)


def test_rhat_and_ess_match_numpy(spark, sf_small, chains):
    rhat = {(r.run_id, r.parameter): r for r in P.chain_convergence(spark, sf_small).collect()}
    ess = {(r.run_id, r.parameter): r.ess for r in P.effective_sample_size(spark, sf_small).collect()}
    for key, seqs in chains.items():
        x, n, v, rh = gelman(seqs)
        assert rhat[key].rhat == pytest.approx(rh, rel=1e-9)
        assert rhat[key].draws_per_chain == n
        m = x.shape[0]
        rho = [1 - np.mean([((c[:-t] - c[t:]) ** 2).mean() for c in x]) / (2 * v) for t in range(1, n)]
        total = 0.0
        t = 1
        while t + 1 < n and rho[t - 1] + rho[t] >= 0:
            total += rho[t - 1] + rho[t]
            t += 2
        expected = min(m * n / (1 + 2 * total), m * n)
        assert ess[key] == pytest.approx(expected, rel=1e-9)


def test_shortest_interval_matches_brute_force(spark, sf_small, chains):
    rows = P.posterior_summary(spark, sf_small).collect()
    got = {(r.run_id, r.parameter, r.scale): r for r in rows}
    transforms = {"identity": lambda v: v, "exp": np.exp, "inv_logit": lambda v: 1 / (1 + np.exp(-v))}
    for key, seqs in chains.items():
        raw = np.sort(np.concatenate(seqs))
        k = math.ceil(0.95 * len(raw) - 1e-9)
        for scale, fn in transforms.items():
            x = fn(raw)
            widths = x[k - 1:] - x[: len(x) - k + 1]
            i = int(np.argmin(widths))
            r = got[(*key, scale)]
            assert r.draws == len(raw)
            assert r.hdi_low == pytest.approx(x[i], rel=1e-12)
            assert r.hdi_high == pytest.approx(x[i + k - 1], rel=1e-12)
            assert r.mean == pytest.approx(x.mean(), rel=1e-9)
            assert r.sd == pytest.approx(x.std(ddof=1), rel=1e-9)


def test_repeated_draws_count_once(spark, odd_dir):
    rows = P.chain_trace_windows(spark, odd_dir).collect()
    raw = P.clean_draws(spark, odd_dir)
    assert sum(r.draws for r in rows) == raw.count()
    assert raw.count() == raw.dropDuplicates(P.DRAW_KEY).count()
