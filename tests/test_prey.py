import numpy as np

from quadrat.functions import distributions as D
from quadrat.plans import prey


def test_power_equals_single_t_tests():
    rng = np.random.default_rng(5)
    a, b = np.log1p([0.0, 1, 2, 9]), np.log1p([1.0, 4, 20])
    na, nb = np.array([5, 3, 2, 1]), np.array([2, 4, 1])
    hits = 0
    for _ in range(4000):
        x, y = rng.choice(a, 12, p=na / na.sum()), rng.choice(b, 12, p=nb / nb.sum())
        vx, vy = x.var(ddof=1) / 12, y.var(ddof=1) / 12
        if vx + vy > 1e-20:
            hits += D.t_two_sided((x.mean() - y.mean()) / np.sqrt(vx + vy), (vx + vy) ** 2 * 11 / (vx ** 2 + vy ** 2)) < 0.05
    assert abs(prey.welch_power((a, na), (b, nb), 12, 10_000, np.random.default_rng(1)) - hits / 4000) < 0.03


def test_sides_without_spread_never_differ():
    one, two = (np.array([0.3]), np.array([4])), (np.array([0.7]), np.array([9]))
    assert prey.welch_power(one, two, 6, 100, np.random.default_rng(1)) == 0


def test_power_of_all_plans(spark, sf_mid):
    rows = prey.prey_sampling_power(spark, sf_mid).collect()
    assert len({(r["prey"], r["n_per_side"]) for r in rows}) == len(rows) == 40
    samples = prey.prey_by_sample(spark, sf_mid).toPandas()
    for r in rows:
        own = samples[samples["prey"] == r["prey"]]["side"].value_counts()
        assert (r["samples_inshore"], r["samples_offshore"]) == (own["Inshore"], own["Offshore"])
    again = prey.prey_sampling_power(spark, sf_mid).repartition(3).collect()
    assert sorted(rows) == sorted(again)
