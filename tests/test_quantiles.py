import numpy as np

from quadrat.operators.quantiles import exact_quantiles


def test_quantiles_with_a_value_that_fills_the_group(spark):
    rng = np.random.default_rng(3)
    groups = {"hot": np.r_[np.full(9000, 2.5), rng.normal(size=1000)], "few": np.array([4.0, 1.0, 9.0]), "one": np.array([7.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None), ("few", None)]
    probs = [0.0, 0.025, 0.08, 0.5, 0.99, 1.0]
    found = {r[0]: r[1:] for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", probs,
                                                  list("abcdef")).collect()}
    assert found.pop("none") == (0, *[None] * 6)
    for g, values in groups.items():
        assert found[g][0] == len(values) and np.allclose(found[g][1:], np.quantile(values, probs), rtol=1e-12)
