import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrat.operators.quantiles import exact_quantiles
from quadrat.operators.rank import positions
from quadrat.sources.tables import load_table


def test_exact_quantiles_match_numpy_with_nulls_and_ties(spark, odd_dir):
    df = load_table(spark, odd_dir, "abundance_surveys")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r.site_id: r for r in exact_quantiles(df, ["site_id"], "mean_summer_temp", probs).collect()}
    pdf = df.toPandas()
    for site, g in pdf.groupby("site_id"):
        x = g["mean_summer_temp"].dropna().to_numpy()
        r = got[site]
        assert r.n == len(x)
        for p in probs:
            name = f"q{int(round(p * 100)):02d}"
            if len(x):
                assert getattr(r, name) == pytest.approx(np.quantile(x, p), rel=1e-12)
            else:
                assert getattr(r, name) is None


def test_positions_are_a_permutation_and_partition_free(spark, odd_dir):
    df = load_table(spark, odd_dir, "bee_specimens").select("site_name", "specimen_id", "entered_at")
    ranked = positions(df, ["site_name"], [F.col("entered_at"), F.col("specimen_id")], "pos").toPandas()
    for _, g in ranked.groupby("site_name", dropna=False):
        assert sorted(g["pos"]) == list(range(1, len(g) + 1))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = positions(df, ["site_name"], [F.col("entered_at"), F.col("specimen_id")], "pos").toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = ["site_name", "specimen_id", "entered_at"]
    a = ranked.sort_values(key + ["pos"]).reset_index(drop=True)
    b = again.sort_values(key + ["pos"]).reset_index(drop=True)
    assert (a["pos"].to_numpy() == b["pos"].to_numpy()).all()
