"""Bee taxa across sites: their response to land cover, and repair of unreadable site names."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrat.functions import distributions as D
from quadrat.functions.columns import clean_label
from quadrat.operators.rank import materialize
from quadrat.plans.bees import site_lookup, valid_specimens
from quadrat.sources.tables import load_table


def unknown_site_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known site nearest in spelling to every site name that the site list lacks.

    Specimens are first counted per distinct unknown name.  ``distance`` is the edit
    distance between cleaned names.  Where several sites are equally near, ``candidates`` counts them
    and none is suggested.  Records without a site name have nothing to compare and are left out.
    """
    sites = load_table(spark, data_dir, "field_sites")
    unknown = (load_table(spark, data_dir, "bee_specimens")
               .select("specimen_id", clean_label(F.col("site_name")).alias("_site_key"))
               .where(F.col("_site_key").isNotNull())
               .join(site_lookup(sites), "_site_key", "left_anti")
               .groupBy(F.col("_site_key").alias("name")).agg(F.count_distinct("specimen_id").alias("specimens")))
    # The site list holds a few thousand names at any scale, so it travels as one constant.
    known = [r.asDict() for r in sites.select("site_id", "site_name", clean_label(F.col("site_name")).alias("label")).collect()]
    listed = F.from_json(F.lit(json.dumps(known)), "array<struct<site_id: bigint, site_name: string, label: string>>")
    near = (unknown.withColumn("_all", F.transform(listed, lambda s: F.levenshtein("name", s["label"])))
            .withColumn("distance", F.array_min("_all"))
            .withColumn("candidates", F.size(F.filter("_all", lambda d: d == F.col("distance"))).cast("bigint"))
            .withColumn("_site", F.when(F.col("candidates") == 1,
                                        F.get(listed, (F.array_position("_all", F.col("distance")) - 1).cast("int")))))
    return near.select("name", "specimens", "distance", "candidates", "_site.site_id", "_site.site_name")


def poisson_slope(x: np.ndarray, effort: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray] | None:
    """Slope and fitted means of a Poisson regression of ``counts`` on ``x`` with offset ln(``effort``).

    The intercept follows from the total, so only the slope is searched: the one at which the mean of ``x``,
    weighted by the fitted means, equals its mean over the counted individuals.  None if no finite
    slope does, as when all individuals are at the least or greatest ``x``.
    """
    found = x[counts > 0]
    if not len(found) or found.max() <= x.min() or found.min() >= x.max():
        return None
    total = counts.sum()
    target = (counts * x).sum() / total

    def weights(slope: float) -> np.ndarray:
        power = slope * x + np.log(effort)
        w = np.exp(power - power.max())
        return w / w.sum()

    low, high = -1.0, 1.0
    while weights(low) @ x > target:
        low *= 2
    while weights(high) @ x < target:
        high *= 2
    slope = 0.0
    for _ in range(200):
        w = weights(slope)
        mean = w @ x
        low, high = (slope, high) if mean < target else (low, slope)
        spread = w @ (x - mean) ** 2
        new = slope + (target - mean) / spread if spread > 0 else np.inf
        if not low < new < high:
            new = (low + high) / 2
        if abs(new - slope) <= 1e-13 * max(1.0, abs(slope)):
            break
        slope = new
    return slope, total * weights(slope)


def adjust_p_values(tests: DataFrame, key: str) -> DataFrame:
    """Add ``p_adjusted`` (Benjamini-Hochberg) to one row per test with its ``p_value``; null stays null.

    The tests are ordered in one window, so there must be few: one per taxon, not one per record.
    """
    known = F.col("p_value").isNotNull()
    ordered = Window.partitionBy(known).orderBy("p_value", key)
    ranked = tests.withColumns({"_rank": F.row_number().over(ordered), "_tests": F.count("*").over(Window.partitionBy(known))})
    upward = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    least = F.min(F.col("p_value") * F.col("_tests") / F.col("_rank")).over(upward)
    return ranked.withColumn("p_adjusted", F.when(known, F.least(least, F.lit(1.0)))).drop("_rank", "_tests")


def taxon_landcover_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson regression of each taxon's count per site on natural cover, with collecting days as effort.

    Specimens are reduced to counts per taxon and site first, so a taxon brings at most one number
    for each site of the bounded site list.  Standard errors grow with overdispersion.
    """
    valid = valid_specimens(spark, data_dir).select("site_id", "collected_on", "genus_species")
    per_day = materialize(valid.groupBy("site_id", "genus_species", "collected_on").agg(F.count("*").alias("n")))
    days = per_day.groupBy("site_id").agg(F.count_distinct("collected_on").alias("days"))
    cover = load_table(spark, data_dir, "field_sites").where("nat1600 is not null").select("site_id", "nat1600")
    sites = cover.join(days, "site_id").orderBy("site_id").toPandas()
    ids, x, effort = sites["site_id"].to_numpy(), sites["nat1600"].to_numpy(float), sites["days"].to_numpy(float)

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for name, found in zip(frame["genus_species"], frame["found"]):
                counts = np.zeros(len(ids))
                counts[np.searchsorted(ids, [f["site_id"] for f in found])] = [f["n"] for f in found]
                row = [name, int(counts.sum()), len(found), None, None, None, None]
                fitted = poisson_slope(x, effort, counts) if len(ids) >= 3 else None
                if fitted:
                    slope, mu = fitted
                    here = mu > 0  # a mean can vanish where nothing was found
                    dispersion = ((counts - mu)[here] ** 2 / mu[here]).sum() / (len(ids) - 2)
                    centre = mu @ x / mu.sum()
                    error = np.sqrt(max(1.0, dispersion) / (mu @ (x - centre) ** 2))
                    row[3:] = slope, dispersion, error, D.t_two_sided(slope / error, len(ids) - 2)
                rows.append(row)
            yield pd.DataFrame(rows, columns=["genus_species", "specimens", "sites_found", "slope", "dispersion",
                                              "std_error", "p_value"])

    counts = (per_day.where("genus_species is not null").join(F.broadcast(cover), "site_id")
              .groupBy("genus_species", "site_id").agg(F.sum("n").alias("n"))
              .groupBy("genus_species").agg(F.collect_list(F.struct("site_id", "n")).alias("found")))
    fits = counts.mapInPandas(fit, "genus_species string, specimens bigint, sites_found bigint, slope double, "
                                   "dispersion double, std_error double, p_value double")
    return adjust_p_values(fits, "genus_species")
