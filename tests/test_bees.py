import pytest

from quadrat.plans import bees
from tests.oracle import assert_matches

CASES = [
    (bees.top_sites_by_specimens, bees.TOP_SITES_BY_SPECIMENS_SQL),
    (bees.site_taxon_richness, bees.SITE_TAXON_RICHNESS_SQL),
    (bees.specimens_by_site_round, bees.SPECIMENS_BY_SITE_ROUND_SQL),
    (bees.sex_method_crosstab, bees.SEX_METHOD_CROSSTAB_SQL),
    (bees.genus_year_margins, bees.GENUS_YEAR_MARGINS_SQL),
    (bees.factor_level_codes, bees.FACTOR_LEVEL_CODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_bee_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_matches(job(spark, d), d, sql)


def test_ingest_writes_clean_and_quarantine(spark, sf_small, tmp_path):
    out = str(tmp_path / "ingest")
    first = sorted(bees.ingest_bee_specimens(spark, sf_small, out).collect())
    again = sorted(bees.ingest_bee_specimens(spark, sf_small, out).collect())
    assert first == again
    assert_matches(bees.ingest_bee_specimens(spark, sf_small, out), sf_small, bees.INGEST_BEE_SPECIMENS_SQL)
    q = spark.read.parquet(out + "/quarantine")
    reasons = {r[0] for r in q.select("reason").distinct().collect()}
    assert reasons <= {"unknown_site", "bad_date"} and reasons
    ids = [r[0] for r in q.select("specimen_id").collect()]
    assert len(ids) == len(set(ids))


def test_site_regression_matches_closed_form(spark, sf_small):
    import numpy as np
    from quadrat.sources.tables import load_table
    from pyspark.sql import functions as F

    out = {r["term"]: r for r in bees.bee_site_landcover_regression(spark, sf_small).collect()}
    per = (bees.specimens_per_site(spark, sf_small)
           .join(load_table(spark, sf_small, "field_sites"), "site_id")
           .where(F.col("nat1600").isNotNull()).select("specimens", "nat1600").toPandas())
    slope, intercept = np.polyfit(per["nat1600"], per["specimens"], 1)
    assert out["nat1600"]["estimate"] == pytest.approx(slope, rel=1e-9)
    assert out["(Intercept)"]["estimate"] == pytest.approx(intercept, rel=1e-9)
    assert out["nat1600"]["n"] == len(per)
