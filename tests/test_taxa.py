import numpy as np
import pytest

from quadrat.functions import distributions as D
from quadrat.plans import bees, taxa
from tests.oracle import duck


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_unknown_names_get_the_nearest_site(spark, folder, request):
    data = request.getfixturevalue(folder)
    clean = r"lower(trim(regexp_replace(site_name, '\s+', ' ', 'g')))"
    _, sites = duck(data, f"SELECT {clean}, site_id, site_name FROM field_sites")
    _, names = duck(data, f"""SELECT {clean} AS name, count(DISTINCT specimen_id) FROM bee_specimens
                              WHERE site_name IS NOT NULL AND name NOT IN (SELECT {clean} FROM field_sites) GROUP BY 1""")
    expected = {}
    for name, specimens in names:
        far = [edit_distance(name, s[0]) for s in sites]
        least = min(far)
        near = [s for s, d in zip(sites, far) if d == least]
        expected[name] = (specimens, least, len(near), *(near[0][1:] if len(near) == 1 else (None, None)))
    found = {r[0]: tuple(r[1:]) for r in taxa.unknown_site_suggestions(spark, data).collect()}
    assert found == expected and found


def poisson_by_newton(x, offset, y):
    design, coef = np.column_stack([np.ones(len(x)), x]), np.array([np.log(y.sum() / np.exp(offset).sum()), 0.0])
    for _ in range(100):
        mu = np.exp(design @ coef + offset)
        coef = coef + np.linalg.solve(design.T @ (design * mu[:, None]), design.T @ (y - mu))
    return coef, np.linalg.inv(design.T @ (design * mu[:, None])), mu


def test_cover_effects_equal_plain_regressions(spark, sf_mid):
    rows = bees.valid_specimens(spark, sf_mid).select("genus_species", "site_id", "collected_on").toPandas()
    _, sites = duck(sf_mid, "SELECT site_id, nat1600 FROM field_sites WHERE nat1600 IS NOT NULL AND NOT isnan(nat1600)")
    days = rows.groupby("site_id")["collected_on"].nunique()
    sites = [(i, x) for i, x in sites if i in days.index]
    ids, x = [i for i, _ in sites], np.array([x for _, x in sites])
    offset = np.log(days.loc[ids].to_numpy(float))
    found = {r["genus_species"]: r for r in taxa.taxon_landcover_effects(spark, sf_mid).collect()}
    checked = 0
    for taxon, own in rows[rows["site_id"].isin(ids)].groupby("genus_species"):
        y = own.groupby("site_id").size().reindex(ids, fill_value=0).to_numpy(float)
        assert (found[taxon]["specimens"], found[taxon]["sites_found"]) == (y.sum(), (y > 0).sum())
        if (y > 0).sum() >= 5:
            coef, cov, mu = poisson_by_newton(x, offset, y)
            dispersion = ((y - mu) ** 2 / mu).sum() / (len(x) - 2)
            error = np.sqrt(cov[1, 1] * max(1, dispersion))
            expected = [coef[1], dispersion, error, D.t_two_sided(coef[1] / error, len(x) - 2)]
            assert np.allclose([found[taxon][c] for c in ("slope", "dispersion", "std_error", "p_value")], expected, rtol=1e-6)
            checked += 1
    assert checked > 50
    p = sorted((r["p_value"], r["p_adjusted"]) for r in found.values() if r["p_value"] is not None)
    assert all(np.isclose(a, min(1, min(q * len(p) / (j + 1) for j, (q, _) in enumerate(p) if j >= i)))
               for i, (_, a) in enumerate(p))


def test_taxa_at_one_end_of_the_cover_have_no_slope():
    x, effort = np.array([0.1, 0.5, 0.9]), np.ones(3)
    assert taxa.poisson_slope(x, effort, np.array([0, 0, 4])) is None
    assert taxa.poisson_slope(x, effort, np.array([7, 0, 0])) is None
    assert taxa.poisson_slope(np.full(3, 0.5), effort, np.array([1, 2, 3])) is None
    slope, mu = taxa.poisson_slope(x, effort, np.array([1, 2, 4]))
    assert slope > 0 and np.isclose(mu.sum(), 7)
